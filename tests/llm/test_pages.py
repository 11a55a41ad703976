import random
import time
from collections import defaultdict

from feedlab.llm.pages import LEAST_PAGES, LEAST_SHARE, extract_text, main_text

PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>var t="</p><article>";</script></head>
<body><header>Site</header><nav><ul><li>Menu</ul></nav><!-- <p>gone</p> --><div class="cookie-notice">Cookies!</div>
<article><header><h1>Ti&eacute;tle</h1></header><p>One &amp; <b>two<br>three
four<p>five&nbsp;six<div class='ad banner'>Buy</div><table><tr><td>cell<td>next</table><form>Mail</form>
<section id="comments"><p>First!</p></section></article><aside>Side</aside><footer>&copy;</footer></body></html>"""


def test_only_the_article_stays():
    assert main_text(PAGE) == "Tiétle\nOne & two three four\nfive six\ncell\nnext"


def test_odd_markup():
    assert main_text("") == main_text("<<<") .replace("<", "") == ""
    assert main_text("plain & text") == "plain & text"
    assert main_text("<p>a</div></p><p title='x>y'>b") == "a\nb"
    assert main_text("<div>" * 20_000 + "deep") == "deep"
    assert main_text("<p>" + "long " * 100_000).count("long") == 100_000


def test_wrappers_of_the_article_stay():
    article = "<article><p>The whole story.</p></article>"
    rest = "<div class='comments'><article>First!</article></div><aside><article>Read this too</article></aside>"
    for wrapper in ("form id='aspnetForm'", "div class='content has-sidebar'", "div class='sidebar layout'"):
        assert main_text(f"<body><{wrapper}>{article}{rest}</{wrapper.split()[0]}><p>Elsewhere</p></body>") == "The whole story."
    assert main_text(f"<div class='widget'><main><p>The whole story.</p></main>{rest}</div><p>{'Elsewhere ' * 9}</p>") == "The whole story."
    assert main_text(f"<div><p>The whole story, without an article element.</p></div>{rest}") == "The whole story, without an article element."


def test_site_templates_go_but_shared_articles_stay(spark):
    shared = "<p>Said on every page.</p>"
    rows = [(i, f"https://User@Example.org:80/{i}", f"<div><div><p>Welcome back</p></div><p>Own text {i}</p></div>", "x") for i in range(30)]
    rows += [(100 + i, f"http://b.example/{i}", f"<article><p>No {i}</p>{shared}</article>", "x") for i in range(30)]
    rows += [(200 + i, "http://c.example/", "<div><p>One page, many copies</p></div>", "x") for i in range(30)]
    rows += [(300, None, "<p>Welcome back</p>", None), (301, "no url", None, "x"), (302, "http://d.example", "", "x")]
    found = extract_text(spark.createDataFrame(rows, "page_id long, url string, html string, text string"))
    assert found.columns == ["page_id", "url", "text"]
    texts = {r.page_id: r.text for r in found.collect()}
    assert all(texts[i] == f"Own text {i}" and texts[100 + i] == f"No {i}\nSaid on every page." and texts[200 + i] == "One page, many copies" for i in range(30))
    assert (texts[300], texts[301], texts[302]) == ("Welcome back", "", "")
    assert extract_text(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0


def test_boxes_on_most_pages_of_a_host_leave_the_article(spark):
    box = "<div class='x1'><p>Written by people who care.</p></div>"
    rows = [(i, f"http://a.example/{i}", f"<main><p>No {i}</p>{box}<div>Own box {i}</div>{'<div>Quoted by some</div>' if i % 3 == 0 else ''}</main>") for i in range(30)]
    rows += [(100 + i, f"http://b.example/{i}", f"<nav>{i}</nav><article><div>One story, many addresses</div></article>") for i in range(30)]
    texts = {r.page_id: r.text for r in extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert all(texts[i] == f"No {i}\nOwn box {i}" + "\nQuoted by some" * (i % 3 == 0) for i in range(30))
    assert all(texts[100 + i] == "One story, many addresses" for i in range(30))


def test_ids_and_names_of_an_article_stay():
    parts = ["<h2 id='search'>Search</h2>", "<h2 class='notice' id='notice-period'>Notice</h2>", "<section id='related-work'><h2>Related work</h2><p>Much.</p></section>",
             "<section id='search'><p>How to search.</p></section>", "<p class='ad notice'>A notice.</p>", "<table id='menu'><tr><td>Soup</table>", "<div id='social-contract'>Rousseau</div>"]
    boxes = ["<div class='ad'>Buy</div>", "<div class='share-buttons'>Share</div>", "<ul id='related-posts'><li>More</ul>", "<section id='comments'>First!</section>", "<section class='newsletter signup'>Mail</section>"]
    want = "Search\nNotice\nRelated work\nMuch.\nHow to search.\nA notice.\nSoup\nRousseau"
    assert main_text(f"<article>{''.join(parts)}{''.join(boxes)}</article>") == want
    assert main_text(f"<body>{''.join(boxes)}<div>{parts[0]}{parts[2]}</div></body>") == "Search\nRelated work\nMuch."


def test_shared_boxes_go_by_count_alone(spark):
    draw = random.Random(9)
    pages = [[draw.choice([f"own {i}-{k}", f"box {draw.randint(0, 8)}", f"rare {draw.randint(0, 90)}"]) for k in range(5)] for i in range(120)]
    pages += [pages[0]] * 30
    rows = [(i, f"http://a.example/{i}", "".join(f"<div><span><p>{t}</p></span></div>" for t in page)) for i, page in enumerate(pages)]
    on = defaultdict(set)
    for page in pages:
        for text in page:
            on[text].add(tuple(page))
    distinct = len(set(map(tuple, pages)))
    shared = {t for t, where in on.items() if len(where) >= max(LEAST_PAGES, LEAST_SHARE * distinct)}
    assert 5 < len(shared) < 12
    found = {r.page_id: r.text for r in extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found == {i: "\n".join(t for t in page if t not in shared) for i, page in enumerate(pages)}


def test_twice_the_tags_take_about_twice_the_time():
    def seconds(n):
        start = time.process_time()
        main_text("<b>" * n + "x</i>" * n)
        return time.process_time() - start

    assert min(seconds(16_000) for _ in range(3)) < 8 * min(seconds(4_000) for _ in range(3))
