import random
import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from feedlab.llm.phrases import KEPT_BITS, READ_BYTES, Summary, _counted, _packed, mine_phrases


def collocations(rows, least, top):
    """The same by plain counting."""
    counts, totals = Counter(), Counter()
    for lang, text in rows:
        lang = lang or "und"
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\t]+", piece)
            totals[lang] += len(words)
            counts.update((lang, tuple(words[i : i + n])) for n in (1, 2, 3, 4) for i in range(len(words) - n + 1))
    frequent = {k: a for k, a in counts.items() if len(k[1]) > 1 and a >= least}
    inner = Counter()
    for (lang, words), a in frequent.items():
        for n in range(2, len(words)):
            for i in range(len(words) - n + 1):
                inner[lang, words[i : i + n]] = max(inner[lang, words[i : i + n]], a)
    out = []
    for (lang, words), a in frequent.items():
        if 100 * inner[lang, words] < 80 * a:
            cuts = [(counts[lang, words[:k]], counts[lang, words[k:]]) for k in range(1, len(words))]
            score, _, left, right = min((2_000_000 * a // (x + y), k, x, y) for k, (x, y) in enumerate(cuts))
            out.append((lang, -score, -a, " ".join(words).encode(), left, right))
    out.sort()
    ranks = Counter()
    for lang, score, a, phrase, left, right in out:
        ranks[lang] += 1
        if ranks[lang] <= top:
            yield lang, ranks[lang], phrase.decode(), -a, left, right, totals[lang], -score


def test_equal_to_plain_counting(spark):
    draw = random.Random(3)
    words = ["the", "The", "red", "FOX", "fox", "été", "Été", "don't", "x", "-"]
    ends = [" ", " ", " ", "  ", "\t", ", ", ".", "\n", " \r", "\x0b"]
    rows = [(draw.choice(["en", "en", None, "fr"]), "".join(w + draw.choice(ends) for w in draw.choices(words, range(10, 0, -1), k=draw.randint(0, 60)))) for _ in range(300)]
    rows += [("en", "old red fox " * 40), ("fr", None), (None, ""), ("de", None), ("it", "word"), ("en", "very long " * 30_000)]
    rows += [("en", "old red fox " * 40)] * 3
    docs = spark.createDataFrame([(lang, text, 1, "x") for lang, text in rows], "lang string, text string, rank int, phrase string")
    for least, top in ((30, 2000), (3, 15), (1, 2000)):
        found = [tuple(r) for r in mine_phrases(docs, least=least, top=top).collect()]
        assert sorted(found) == sorted(collocations(rows, least, top))
    assert mine_phrases(docs.limit(0)).count() == 0


def test_summary_keeps_every_frequent_key():
    random = np.random.default_rng(5)
    keys = np.minimum(random.zipf(1.2, 200_000), 50_000).astype(np.uint64)
    true = Counter(keys.tolist())
    least = 100
    parts = [Summary(2 * len(keys) // least) for _ in range(4)]
    for i, some in enumerate(np.array_split(keys, 40)):
        parts[i % 4].add(some, np.ones(len(some), np.int64))
        parts[i % 4].settle()
    whole = parts[0]
    for other in parts[1:]:
        whole.merge(other)
    kept = set(whole.frequent(least).tolist())
    assert whole.error < least and len(whole.keys) <= whole.capacity
    assert {k for k, n in true.items() if n >= least} <= kept
    assert all(true[k] <= n + whole.error for k, n in zip(whole.keys.tolist(), whole.counts.tolist()))


def test_a_task_sends_the_text_of_a_phrase_once(spark):
    text = " ".join(f"word{i}" for i in range(1000))
    text += "." + " " * (READ_BYTES - len(text))
    every = np.full(1 << (KEPT_BITS - 3), 255, np.uint8)

    def sent(copies):
        docs = spark.createDataFrame([("en", text)] * copies, "lang string, text string").coalesce(1)
        packed = _packed(docs, every, 3, 2)
        counts = {r.phrase: r.n for r in _counted(packed, 1).collect()}
        assert counts.pop(None) == 1000 * copies and len(counts) == 1999 and set(counts.values()) == {copies}
        return packed.agg(F.sum(F.octet_length("texts"))).first()[0]

    assert sent(5) < 1.01 * sent(1)
