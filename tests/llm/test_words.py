import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from feedlab.llm.words import Words, gram_hashes, plain_bytes, shingle_sets, slices

TEXTS = st.lists(st.one_of(st.none(), st.text(alphabet="aAbBé \t\n.,", max_size=30)), min_size=1, max_size=6)


def words_of(text):
    return [w.lower() for w in re.findall(rb"[^\x20\x09-\x0d]+", (text or "").encode())]


@settings(max_examples=200, deadline=None)
@given(TEXTS)
def test_equal_words_and_only_they_have_equal_hashes(texts):
    found = Words(pa.array(texts, pa.string()))
    expected = [w for t in texts for w in words_of(t)]
    hashes = found.hashes().tolist()
    assert np.diff(found.at).tolist() == [len(words_of(t)) for t in texts]
    assert len(set(zip(expected, hashes, strict=True))) == len(set(expected)) == len(set(hashes))


@settings(max_examples=200, deadline=None)
@given(TEXTS, st.integers(1, 5))
def test_shingle_sets_have_the_size_of_python_sets(texts, n):
    _, at = shingle_sets(pa.array(texts, pa.string()), n)
    expected = []
    for words in map(words_of, texts):
        expected.append(len({tuple(words[i : i + n]) for i in range(max(1, len(words) - n + 1))}) if words else 0)
    assert np.diff(at).tolist() == expected


@settings(max_examples=100, deadline=None)
@given(TEXTS)
def test_plain_bytes_join_white_space_within_each_text(texts):
    data, at = plain_bytes(pa.array(texts, pa.string()))
    found = [data[a:b].tobytes() for a, b in zip(at, at[1:], strict=False)]
    assert found == [re.sub(rb"[\x20\x09-\x0d]+", b" ", (t or "").encode().lower() if (t or "").isascii() else re.sub(rb"[A-Z]", lambda m: m[0].lower(), (t or "").encode())) for t in texts]


def test_grams_match_wherever_they_stand():
    data = np.frombuffer(b"abcdefghij--abcdefghij", np.uint8)
    hashes = gram_hashes(data, 10)
    assert hashes[0] == hashes[12] and len(set(hashes.tolist())) == len(hashes) - 1


def test_slices_keep_all_rows_and_give_long_texts_their_own():
    batch = pa.RecordBatch.from_pydict({"text": ["a" * 5, None, "b" * 50, "c", "d"]})
    parts = [s.column("text").to_pylist() for s in slices(batch, "text", 10)]
    assert sum(parts, []) == batch.column("text").to_pylist() and len(parts) > 1
