import hashlib
import random
import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from feedlab.llm.bpe import TextEncoder, encode_texts, word_tokenizer
from feedlab.llm.sequences import BATCH, map_sequences, read_sequences, sequence, write_sequences

TEXTS = [None, "", " \n ", "Hello, World.", "it's 42... <|endoftext|> a<|startoftext|>b <|ENDOFTEXT|>", "é É ﬁ ß İ  x\u0085y é ,.. .,", "日本語テキスト", "a" * 3000, "ab1!" * 2000 + " end.", "Hello, World."]


@pytest.fixture(scope="module")
def library():
    tokenizer = Tokenizer.from_file(word_tokenizer())
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def test_ids_and_text_are_those_of_the_library(spark, library):
    rows = [(i, t, "extra", i) for i, t in enumerate(TEXTS)]
    found = encode_texts(spark.createDataFrame(rows, "doc_id long, text string, ids string, row int"), word_tokenizer())
    assert found.columns == ["doc_id", "row", "ids", "decoded"]
    for r in found.collect():
        ids = library.encode(TEXTS[r.doc_id] or "", add_special_tokens=False).ids
        assert r.ids == ids and r.decoded == library.decode(ids, skip_special_tokens=False)
    assert encode_texts(spark.createDataFrame([], "text string, k int"), word_tokenizer()).count() == 0


def test_joined_halves_equal_the_whole(library):
    encoder = TextEncoder(word_tokenizer(), leaf=4)
    draw = random.Random(2)
    for _ in range(500):
        word = "".join(draw.choice(["a", "aa", "the", "in", "ing", "é", "1", "!", "日", "er"]) for _ in range(draw.randint(1, 40)))
        assert encoder._long(word) == library.encode(word, add_special_tokens=False).ids


def test_a_small_cache_changes_nothing(library):
    import pyarrow as pa

    encoder = TextEncoder(word_tokenizer(), max_cached=3)
    texts = ["one two three four", "five six one", "two. Seven, one"]
    for _ in range(2):
        found = encoder.encode(pa.array(texts))
        assert [np.frombuffer(x, "<u4").tolist() for x in found] == [library.encode(t, add_special_tokens=False).ids for t in texts]


def test_sequences_hold_all_documents_in_order(spark, library, scratch):
    rows = [(100 - i, t, "x") for i, t in enumerate(TEXTS)]
    manifest = write_sequences(spark.createDataFrame(rows, "doc_id long, text string, start string"), f"{scratch}/tokens", word_tokenizer(), end_id=2, length=64)
    start, stream = 0, b""
    found = {r.doc_id: r for r in read_sequences(manifest).collect()}
    for doc_id, text, _ in sorted(rows):
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, 2], "<u4").tobytes()
        assert (found[doc_id].start, zlib.crc32(found[doc_id].ids)) == (start, zlib.crc32(ids))
        start, stream = start + len(ids) // 4, stream + ids
    real = []
    for shard in manifest.orderBy("shard").collect():
        mapped = map_sequences(shard.file)
        n = -(-shard.n_ids // 64)
        for i in range(n):
            ids, mask = sequence(mapped, i, BATCH)
            assert len(ids) == 64 and not ids.flags.owndata
            real += ids[np.unpackbits(mask, bitorder="little").astype(bool)].tolist()
    assert hashlib.sha256(np.array(real, "<u4").tobytes()).digest() == hashlib.sha256(stream).digest()


def test_no_documents_give_no_sequences(spark, scratch):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert read_sequences(write_sequences(empty, f"{scratch}/none", word_tokenizer(), end_id=2)).count() == 0


def test_halves_are_joined_in_texts_of_the_tables(library, data_root, monkeypatch):
    table = pq.read_table(f"{data_root}/sf0.01/documents.parquet", columns=["text"])
    texts = table["text"].combine_chunks()
    encoder, joins = TextEncoder(word_tokenizer()), []
    join = encoder.long._join
    monkeypatch.setattr(encoder.long, "_join", lambda *a: joins.append(a) or join(*a))
    ids = encoder.encode(texts)
    assert len(joins) > 20
    assert [np.frombuffer(i, "<u4").tolist() for i in ids] == [library.encode(t or "", add_special_tokens=False).ids for t in texts.to_pylist()]
