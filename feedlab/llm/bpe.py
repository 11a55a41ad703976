"""Byte-pair encoding and decoding of whole texts, exactly as the tokenizers library does it.

White space separates the pieces that the merges work on, so every distinct word is encoded once
and a text's ids are its words' ids one after another. A long word is encoded as a tree: fixed
leaves first, all at once, then neighbours are joined. At each join a window of tokens around it is
encoded again and grows until its first and last tokens are stable beside what lies outside. Byte
pairs merge locally: a sequence in which every two neighbours encode to themselves is the encoding
of the whole.
"""

from __future__ import annotations

import functools
import itertools
import json
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from feedlab.llm import tables
from feedlab.llm.words import slices, text_bytes

LEAF = 16
MAX_CACHED_WORDS = 600_000


class LongWords:
    """Ids of one piece of any length, given in the tokenizer's byte alphabet."""

    def __init__(self, definition: dict, leaf: int = LEAF):
        plain = definition | {"normalizer": None, "pre_tokenizer": None, "post_processor": None, "added_tokens": [], "truncation": None, "padding": None}
        self.suffix = definition["model"].get("end_of_word_suffix") or ""
        self.last = Tokenizer.from_str(json.dumps(plain))
        self.inner = Tokenizer.from_str(json.dumps(plain | {"model": plain["model"] | {"end_of_word_suffix": None}}))
        self.leaf = leaf

    def _encode(self, text: str, ends_word: bool) -> list[int]:
        return (self.last if ends_word else self.inner).encode(text, add_special_tokens=False).ids

    def _text(self, ids: list[int], ends_word: bool) -> str:
        text = "".join(map(self.last.id_to_token, ids))
        return text[: len(text) - len(self.suffix)] if ends_word else text

    def _stable(self, left: int, right: int, ends_word: bool) -> bool:
        return self._encode(self._text([left, right], ends_word), ends_word) == [left, right]

    def _join(self, left: list[int], right: list[int], ends_word: bool) -> list[int]:
        width = 1
        while True:
            i, j = min(width, len(left)), min(width, len(right))
            ends = ends_word and j == len(right)
            window = self._encode(self._text(left[len(left) - i :] + right[:j], ends), ends)
            if (i == len(left) or self._stable(left[-i - 1], window[0], ends and len(window) == 1)) and (
                j == len(right) or self._stable(window[-1], right[j], ends_word and j + 1 == len(right))
            ):
                return left[: len(left) - i] + window + right[j:]
            width *= 2

    def encode(self, piece: str) -> list[int]:
        leaves = [piece[i : i + self.leaf] for i in range(0, len(piece), self.leaf)]
        parts = [e.ids for e in self.inner.encode_batch(leaves[:-1], add_special_tokens=False)] + [self._encode(leaves[-1], True)]
        while len(parts) > 1:
            pairs = [self._join(parts[i], parts[i + 1], i + 2 == len(parts)) for i in range(0, len(parts) - 1, 2)]
            parts = pairs + parts[len(pairs) * 2 :]
        return parts[0]


class TextEncoder:
    """Ids of whole texts by a tokenizers file whose pieces never cross white space. It remembers
    the ids of up to `max_cached` distinct words."""

    def __init__(self, tokenizer_file: str, max_cached: int = MAX_CACHED_WORDS, leaf: int = LEAF):
        with open(tokenizer_file, encoding="utf-8") as f:
            definition = json.load(f)
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        one, two, both = (self._plain(t) for t in ("a", "b", " a \n\tb "))
        if both != one + two or self.tokenizer.decoder is not None:
            raise ValueError("a tokenizer that drops white space and has no decoder is needed")
        self.special = [t["content"] for t in definition["added_tokens"]]
        self.long = LongWords(definition, leaf)
        # capitals and final stops are split off only where the tokenizer treats them so
        self.any_case = [s.lower().encode() for s in self.special] if self._plain("Ab") == self._plain("ab") else []
        apart = all(self._plain("b" + c) == two + self._plain(c) for c in ".,") and not any(c in s for s in self.special for c in ".,")
        self.stops = {c.encode(): np.array(self._plain(c), "<u4").tobytes() for c in ".,"} if apart else {}
        self.ids: dict[bytes, bytes] = {}
        self.max_cached = max_cached
        size = self.tokenizer.get_vocab_size()
        self.vocabulary = pa.array([self.tokenizer.id_to_token(i) for i in range(size)], pa.string())

    def _plain(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def _long(self, word: str) -> list[int]:
        if any(s in word for s in self.special):
            return self._plain(word)
        pieces = self.tokenizer.pre_tokenizer.pre_tokenize_str(self.tokenizer.normalizer.normalize_str(word))
        return [i for piece, _ in pieces for i in self.long.encode(piece)]

    def _learn(self, words: list[bytes]) -> None:
        """Adds the ids of new words. A full stop or comma after a letter is a piece of its own."""
        stems = {w: w[:-1] for w in words if w[-1] in b".," and w[-2:-1].isalnum()} if self.stops else {}
        new = list({stems.get(w, w) for w in words}.difference(self.ids))
        texts = [w.decode("utf-8", "replace") for w in new]
        short = [i for i, t in enumerate(texts) if len(t) <= self.long.leaf]
        for i, e in zip(short, self.tokenizer.encode_batch_fast([texts[i] for i in short], add_special_tokens=False), strict=True):
            self.ids[new[i]] = np.array(e.ids, "<u4").tobytes()
        for word, text in zip(new, texts, strict=True):
            if len(text) > self.long.leaf:
                self.ids[word] = np.array(self._long(text), "<u4").tobytes()
        for word, stem in stems.items():
            self.ids[word] = self.ids[stem] + self.stops[word[-1:]]

    def encode(self, texts: pa.Array) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers. A null text is empty."""
        raw, at = text_bytes(texts)
        data = raw.tobytes()
        lower = data.lower()
        if self.any_case and not any(s in lower for s in self.any_case):
            data = lower
        words = [data[at[i] : at[i + 1]].split() for i in range(len(texts))]
        found = [list(map(self.ids.get, w)) for w in words]
        unknown = [[i for i, x in enumerate(f) if x is None] if None in f else [] for f in found]
        new = list({w[i] for w, u in zip(words, unknown, strict=True) for i in u})
        self._learn(new)
        for w, f, u in zip(words, found, unknown, strict=True):
            for i in u:
                f[i] = self.ids[w[i]]
        if len(self.ids) > self.max_cached:
            for word in list(itertools.islice(reversed(self.ids), len(self.ids) - self.max_cached)):
                del self.ids[word]
        return [b"".join(f) for f in found]

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """The text that the library's decode() gives for each list of ids, special tokens kept."""
        return pc.binary_join(pa.ListArray.from_arrays(ids.offsets, self.vocabulary.take(ids.values)), " ")


@functools.lru_cache(maxsize=1)
def text_encoder(tokenizer_file: str) -> TextEncoder:
    """The encoder of this Python process, shared by the tasks that it runs."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return TextEncoder(tokenizer_file)


def id_lists(ids: list[bytes]) -> pa.ListArray:
    offsets = np.zeros(len(ids) + 1, np.int32)
    np.cumsum([len(x) // 4 for x in ids], out=offsets[1:])
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.frombuffer(b"".join(ids), "<i4")))


def encode_texts(docs: DataFrame, tokenizer_file: str, text_col: str = "text", decoded: bool = True) -> DataFrame:
    """`docs` without its text but with ids, the text's token ids, and decoded, the text that they
    decode to (left out unless asked for).

    Null and empty texts have no ids and decode to an empty text. Repeated rows stay. A column of
    `docs` named ids or decoded is replaced. Special tokens are never added, but those written out
    in a text count as such, as in the library.
    """
    keep = [c for c in docs.columns if c not in (text_col, "ids", "decoded")]
    source = docs.select(*keep, F.col(text_col).cast("string").alias("__text"))
    schema = source.select(*keep, F.lit(None).cast("array<int>").alias("ids"), *[F.lit("").alias("decoded")] * decoded).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(tokenizer_file)
        for whole in batches:
            for batch in slices(whole, "__text"):
                ids = id_lists(encoder.encode(batch.column("__text")))
                out = [*batch.columns[:-1], ids]
                if decoded:
                    out.append(encoder.decode(ids).cast(pa.string()))
                yield pa.RecordBatch.from_arrays(out, names=schema.names)

    return source.mapInArrow(run, schema)


def word_tokenizer() -> str:
    """The word-piece file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every whole text of `documents` encoded and decoded again, as token counts and digests."""
    docs = tables.read(spark, tables_dir, "documents", "doc_id", "text")
    return encode_texts(docs, word_tokenizer()).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", " ").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )
