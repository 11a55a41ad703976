"""Main text of web pages: site templates go, the article stays.

Two signs mark what isn't article text. The first is the site: a subtree that many different pages of
a host share belongs to its template. All subtrees are hashed on the executors and counted per host by
Spark. The second is the page's own markup: navigation, footers, forms, scripts, adverts, notices and
comments are named as such, also where they differ from page to page. Within what a page declares as its article only boxes that
stand on a large share of the host's pages go; its paragraphs never do, since articles quote and
repeat each other.
"""

from __future__ import annotations

import hashlib
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlab.llm import tables

LEAST_PAGES = 10
LEAST_SHARE = 0.05
ARTICLE_SHARE = 0.5

#: Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that never hold article text.
CHROME = frozenset("head script style noscript template nav footer aside form button select textarea iframe svg canvas dialog menu object audio video".split())
#: Elements that begin and end a block of text.
BLOCKS = frozenset("address article blockquote body caption dd details div dl dt fieldset figcaption figure h1 h2 h3 h4 h5 h6 header hr html li main ol p pre section summary table tbody td tfoot th thead tr ul".split())
#: Start tags that close an open p.
CLOSES_P = BLOCKS - {"body", "html", "caption", "tbody", "td", "tfoot", "th", "thead", "tr"} | {"nav", "footer", "aside", "form"}
#: Start tags that close an open element of the same kind, and where the search for it ends.
SIBLINGS = {"li": ("ul", "ol", "menu"), "dt": ("dl",), "dd": ("dl",), "tr": ("table",), "td": ("tr", "table"), "th": ("tr", "table"), "option": ("select",)}
#: Words in a class, id or role that name an advert, notice, menu, sidebar or reader comment.
NAMES = frozenset("ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie cookies disqus footer masthead menu modal nav navbar navigation newsletter notice notices pager pagination popup promo promoted related respond search share sharing sidebar signup skip social sponsor sponsored subscribe toolbar widget".split())
#: Words that may stand beside them in such a name: kinds and places of elements.
FORMS = frozenset("area bar block bottom box buttons container content footer form group header inner item items left link links list main outer panel post posts right section slot text top unit wrap wrapper".split())
#: Names of reader comments; the only ones that count as the id of a section, since other ids there repeat its heading.
REPLIES = frozenset("comment comments disqus respond".split())
#: Elements that a name can rule out within an article.
NAMED = frozenset("details div fieldset ol section ul".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
MAIN = frozenset(("article", "main"))
#: Elements that can be a site's box within an article.
BOXES = frozenset("details div dl fieldset figure ol section table ul".split())
#: Names that say what stands in or beside an element, not what it is.
FEATURE = re.compile(r"(?<!\S)(?:has|with|without|no)[-_]\S+")
#: Elements within which a start tag looks for an open p.
P_SCOPE = frozenset("article main section div td th li blockquote body".split())


#: A comment, a declaration, or a tag with its slash, name and attributes.
TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*+>?|<(/?)([A-Za-z][^\s/>]*+)((?:"[^"]*+"|'[^']*+'|[^>])*+)>?""", re.S)
ATTRIBUTE = re.compile(r"""([^\s=/"']+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"']+)))?""")
#: Elements whose content is text up to their own end tag.
RAW = {tag: re.compile(f"</{tag}", re.I) for tag in ("script", "style", "textarea", "title")}


@dataclass(slots=True)
class Node:
    """An element; its children are elements and text with character references still in it."""

    tag: str
    markup: str = ""
    children: list = field(default_factory=list)
    parent: Node | None = None

    @property
    def attrs(self) -> dict[str, str]:
        return {k.lower(): unescape(a or b or c) for k, a, b, c in ATTRIBUTE.findall(self.markup)}


def parse(html: str) -> Node:
    """A tree from any markup; what is left open ends with its parent."""
    root = at = Node("")
    done = 0
    opened: Counter[str] = Counter()

    def closed(tag: str, stops: tuple | frozenset = ()) -> Node:
        """Where the tree goes on after the end of the innermost open `tag` below `stops`."""
        node, passed = at, []
        while opened[tag] and node.parent is not None and node.tag not in stops:
            passed.append(node.tag)
            if node.tag == tag:
                opened.subtract(passed)
                return node.parent
            node = node.parent
        return at

    while found := TAG.search(html, done):
        if found.start() > done:
            at.children.append(html[done : found.start()])
        done = found.end()
        end, tag, markup = found.groups()
        if tag is None:
            continue
        tag = tag.lower()
        if end:
            at = closed(tag)
            continue
        if tag in CLOSES_P:
            at = closed("p", P_SCOPE)
        if tag in SIBLINGS:
            at = closed(tag, SIBLINGS[tag])
        node = Node(tag, markup, parent=at)
        at.children.append(node)
        if tag in RAW:
            stop = RAW[tag].search(html, done)
            node.children.append(html[done : stop.start() if stop else len(html)])
            done = stop.start() if stop else len(html)
        if tag not in VOID:
            at = node
            opened[tag] += 1
    at.children.append(html[done:])
    return root


def walk(root: Node) -> Iterator[tuple[Node, bool, bool]]:
    """Every element, parents first, whether it lies in declared article text, and whether it holds
    some from outside."""
    order, stack = [], [(root, False)]
    while stack:
        node, inside = stack.pop()
        inside = inside or node.tag in MAIN
        order.append((node, inside))
        stack += [(c, inside) for c in reversed(node.children) if isinstance(c, Node)]
    holds = set()
    for node, inside in reversed(order):
        if (inside or id(node) in holds) and node.parent is not None:
            holds.add(id(node.parent))
    return ((node, inside, not inside and id(node) in holds) for node, inside in order)


def digests(root: Node) -> dict[int, int]:
    """A 64-bit hash of every subtree that doesn't hold the declared article: tags, attributes and
    text, white space aside, and whether it lies within the article."""
    out: dict[int, int] = {}
    for node, inside in reversed([(n, inside) for n, inside, holds in walk(root) if not holds]):
        parts = ["article" if inside else "", node.tag, " ".join(node.markup.split()), *(str(out[id(c)]) if isinstance(c, Node) else " ".join(c.split()) for c in node.children)]
        digest = hashlib.blake2b("\0".join(parts).encode("utf-8", "replace"), digest_size=8).digest()
        out[id(node)] = int.from_bytes(digest, "little", signed=True)
    return out


def _names_chrome(name: str) -> bool:
    """Whether a class, id or role says advert, menu and so on, and nothing else: `related-posts` does,
    `related-work` doesn't."""
    parts = set(re.findall("[a-z]+", name))
    return not NAMES.isdisjoint(parts) and parts <= NAMES | FORMS


def is_chrome(node: Node, inside: bool = False) -> bool:
    """Whether the markup itself says that the element isn't article text. `inside` a declared article
    only boxes can be named so, not its headings, paragraphs and tables."""
    if node.tag in CHROME:
        return True
    if node.tag in ("html", "body", *MAIN):
        return False
    if node.tag == "header":
        up = node.parent
        while up is not None and up.tag not in MAIN:
            up = up.parent
        return up is None
    if not node.markup:
        return False
    attrs = node.attrs
    if "hidden" in attrs or attrs.get("aria-hidden") == "true":
        return True
    if node.tag in HEADINGS or (inside and node.tag not in NAMED):
        return False
    label = attrs.get("id", "").lower()
    names = FEATURE.sub("", f"{attrs.get('class', '')} {attrs.get('role', '')}".lower()).split()
    if node.tag != "section" or label in REPLIES:
        names.append(FEATURE.sub("", label))
    return any(map(_names_chrome, names))


def furniture(root: Node) -> tuple[set[int], bool]:
    """The elements to leave out with all they hold, and whether only declared article text counts.

    What wraps the page's article stays, whatever its name. Comments and teasers are often article
    elements too, within furniture of their own, so the page's article is the main element, or else
    the article, with the least furniture around it. If the page has more text outside all furniture
    than in articles within boxes named as such, those are teasers.
    """
    nodes = [node for node, *_ in walk(root)]
    named: dict[int, Node] = {}
    around, shut, within = {id(None): 0}, {id(None): False}, {id(None): False}
    for n in nodes:
        key, up = id(n), id(n.parent)
        if is_chrome(n, within[up]):
            named[key] = n
        around[key] = around[up] + (key in named)
        shut[key] = shut[up] or (n.tag in CHROME and n.tag != "form")
        within[key] = within[up] or n.tag in MAIN
    declared = [n for n in nodes if n.tag in MAIN and not shut[id(n)]]
    declared = [n for n in declared if n.tag == "main"] or declared
    least = min((around[id(n)] for n in declared), default=0)
    if not least:
        return set(named), bool(declared)
    wrappers: dict[int, Node] = {}
    for n in declared:
        up = n.parent if around[id(n)] == least else None
        while up is not None and id(up) not in wrappers:
            wrappers[id(up)] = up
            up = up.parent
    if declared[0].tag != "main" and any(n.tag != "form" for key, n in wrappers.items() if key in named):
        size = lambda some: sum(len(" ".join(c.split())) for n in some for c in n.children if isinstance(c, str))
        if size(n for n in nodes if not around[id(n)]) > size(n for n in nodes if within[id(n)] and around[id(n)] == least):
            return set(named), False
    return named.keys() - wrappers.keys(), True


def main_text(html: str, template: frozenset | set = frozenset()) -> str:
    """The article's text: one line per block, white space within a block as one space. With an
    article or main element only those count, else the whole body. `template` holds the hashes of
    subtrees to delete; a declared article that would lose all its text keeps it."""
    root = parse(html)
    left_out, only_main = furniture(root)
    hashes = digests(root) if template else {}
    shared = {key for key, digest in hashes.items() if digest in template}
    text = _text(root, left_out | shared, only_main)
    return text if text or not (only_main and shared) else _text(root, left_out, only_main)


def _text(root: Node, left_out: set[int], only_main: bool) -> str:
    blocks: list[list[str]] = [[]]
    stack: list = [(root, not only_main)]
    while stack:
        node, counts = stack.pop()
        if node is None:
            blocks.append([])
        elif isinstance(node, str):
            if counts:
                blocks[-1].append(node)
        elif node.tag == "br":
            blocks[-1].append(" ")
        elif id(node) not in left_out:
            counts = counts or node.tag in MAIN
            edge = [(None, counts)] if node.tag in BLOCKS else []
            stack += [*edge, *((c, counts) for c in reversed(node.children)), *edge]
    return "\n".join(t for t in (" ".join(unescape("".join(b)).split()) for b in blocks) if t)


def _subtrees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(host, subtree, inside, page): every subtree, once a page, and whether it lies within the
    article; there only boxes."""
    for batch in batches:
        rows: dict[str, list] = {"host": [], "subtree": [], "inside": [], "page": []}
        for host, html, page in zip(*(batch.column(c).to_pylist() for c in ("host", "html", "page")), strict=True):
            root = parse(html)
            hashes = digests(root)
            own = {(hashes[id(n)], inside) for n, inside, holds in walk(root)
                   if not holds and n.children and (n.tag in BOXES if inside else n.tag not in ("", "html", "body"))}
            for subtree, inside in own:
                for column, value in zip(rows, (host, subtree, inside, page), strict=True):
                    rows[column].append(value)
        kinds = pa.string(), pa.int64(), pa.bool_(), pa.int64()
        yield pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip(rows.values(), kinds, strict=True)], names=list(rows))


def site_templates(pages: DataFrame, least_pages: int = LEAST_PAGES, least_share: float = LEAST_SHARE, article_share: float = ARTICLE_SHARE) -> DataFrame:
    """(host, subtree) for every subtree on at least `least_pages` different pages of a host and
    `least_share` of them, or `article_share` if it lies within the article. `pages` has host and
    html. Copies of one page count once."""
    known = pages.where("host is not null and html is not null").withColumn("page", F.xxhash64("html"))
    seen = known.mapInArrow(_subtrees, "host string, subtree long, inside boolean, page long").distinct()
    seen = tables.stored(seen, "page-subtrees")
    sizes = known.select("host", "page").distinct().groupBy("host").agg(F.count("*").alias("n_pages"))
    share = F.when(F.col("inside"), article_share).otherwise(least_share)
    return (
        seen.groupBy("host", "subtree", "inside").agg(F.count("*").alias("n")).where(F.col("n") >= least_pages)
        .join(sizes, "host").where(F.col("n") >= share * F.col("n_pages")).select("host", "subtree")
    )


def extract_text(pages: DataFrame, url_col: str = "url", html_col: str = "html", **limits) -> DataFrame:
    """`pages` without its html but with text, the page's main text.

    Null and empty pages have an empty text. Without a host (null or odd urls) only the markup
    decides. Repeated rows stay. A column of `pages` named text is replaced.
    """
    keep = [c for c in pages.columns if c not in (html_col, "text")]
    host = F.lower(F.regexp_extract(F.col(url_col), r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1))
    source = pages.select(*keep, F.nullif(host, F.lit("")).alias("__host"), F.col(html_col).cast("string").alias("__html"))
    templates = site_templates(source.select(F.col("__host").alias("host"), F.col("__html").alias("html")), **limits)
    by_host = tables.stored(templates.groupBy(F.col("host").alias("__host")).agg(F.collect_list("subtree").alias("__template")), "page-templates")
    joined = source.join(by_host, "__host", "left").select(*keep, "__html", "__template")
    schema = joined.select(*keep, F.lit("").alias("text")).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(h or "", frozenset(t or ())) for h, t in zip(batch.column("__html").to_pylist(), batch.column("__template").to_pylist(), strict=True)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-2], pa.array(texts, pa.string())], names=schema.names)

    return joined.mapInArrow(run, schema)


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page of `pages`."""
    found = extract_text(tables.read(spark, tables_dir, "pages", "page_id", "url", "html"))
    return found.select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))
