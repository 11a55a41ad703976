"""Benchmark passages in training texts, with edits, by the q-gram lemma and banded alignment.

A passage of m bytes with at most k edits still shares m - q + 1 - k * q of its q-grams with the
item, all within 2k + 1 neighbouring diagonals of the text-by-item grid. Shared q-grams are counted
in bands of diagonals that overlap, so that any such run of diagonals lies within one band; only
bands that reach the bound are aligned, and only within the band. Letter case and white space don't
count.

Texts often quote only part of an item. So every longer item is also searched for in parts of a fixed
length that overlap, each with a bound and an alignment of its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlab.llm import tables
from feedlab.llm.words import gram_hashes, plain_bytes, slices

Q = 10
EDITS = 0.06
BLOCK_BYTES = 8_000_000
FILTER_BITS = 22
#: Bytes of a part, some 17 words, and from one part's beginning to the next.
PART, STEP = 100, 25


@dataclass
class Items:
    """Benchmark items with an index of their q-grams: the grams sorted, and for each the places
    (item, position) where it stands, from `first[g]` to `first[g + 1]`. Units are what is searched
    for: all whole items, then their parts; `parts` and `first_part` say how many an item has and
    where they begin."""

    ids: list
    texts: list[np.ndarray]
    owner: np.ndarray
    begin: np.ndarray
    size: np.ndarray
    edits: np.ndarray
    parts: np.ndarray
    first_part: np.ndarray
    grams: np.ndarray
    first: np.ndarray
    item: np.ndarray
    position: np.ndarray
    maybe: np.ndarray

    @classmethod
    def of(cls, ids: list, texts: list[str | None], share: float) -> Items:
        data, at = plain_bytes(pa.array(texts, pa.string()))
        size = np.diff(at)
        hashes = gram_hashes(data, Q)
        item = np.repeat(np.arange(len(size)), size)[: len(hashes)]
        position = np.arange(len(hashes)) - at[item]
        inside = position + Q <= size[item]
        hashes, item, position = hashes[inside], item[inside], position[inside]
        order = np.argsort(hashes, kind="stable")
        grams, first = np.unique(hashes[order], return_index=True)
        maybe = np.zeros(1 << FILTER_BITS, bool)
        maybe[grams >> np.uint64(64 - FILTER_BITS)] = True
        parts = np.where(size > PART, (size - PART) // STEP + 1, 0)
        first_part = len(size) + np.cumsum(parts) - parts
        owner = np.concatenate([np.arange(len(size)), np.repeat(np.arange(len(size)), parts)])
        begin = np.concatenate([np.zeros(len(size), np.int64), (np.arange(len(size), len(owner)) - np.repeat(first_part, parts)) * STEP])
        sizes = np.concatenate([size, np.full(len(owner) - len(size), PART)])
        edits = np.minimum(np.floor(share * sizes), np.maximum(0, sizes // Q - 1)).astype(np.int64)
        return cls(ids, [data[at[i] : at[i + 1]] for i in range(len(size))], owner, begin, sizes, edits, parts, first_part, grams, np.append(first, len(order)), item[order], position[order], maybe)

    def least(self) -> np.ndarray:
        return self.size - Q + 1 - self.edits * Q

    def units(self, item: np.ndarray, position: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All units that hold the q-gram at each (item, position), and the place in `item` of each."""
        units, places = [item], [np.arange(len(item))]
        for k in range(-(-PART // STEP)):
            part = position // STEP - k
            inside = np.flatnonzero((part >= 0) & (part < self.parts[item]) & (position + Q <= part * STEP + PART))
            units.append(self.first_part[item[inside]] + part[inside])
            places.append(inside)
        return np.concatenate(units), np.concatenate(places)


def align(item: np.ndarray, text: np.ndarray, low: int, high: int) -> tuple[int, int]:
    """The fewest edits that turn the item into a passage of the text whose alignment keeps to the
    diagonals low..high-1 (text position minus item position), and the passage's end."""
    width = high - low
    padded = np.zeros(width + len(item) + 1, np.int16) - 1
    first, last = max(0, low), min(len(text), low + len(padded))
    padded[first - low : max(first, last) - low] = text[first : max(first, last)]
    steps = np.arange(width)
    outside = 1 << 20
    costs = np.where(steps + low >= 0, 0, outside)
    for i in range(len(item)):
        found = costs + (padded[i : i + width] != item[i])
        found[:-1] = np.minimum(found[:-1], costs[1:] + 1)
        found[(steps + low + i + 1 < 0) | (steps + low + i + 1 > len(text))] = outside
        costs = np.minimum.accumulate(found - steps) + steps
    costs = np.where(steps + low + len(item) <= len(text), costs, outside)
    best = int(costs.argmin())
    return int(costs[best]), low + best + len(item)


def _leaks(items: Items, data: np.ndarray, at: np.ndarray) -> dict[int, dict[int, tuple[int, str]]]:
    """For each text with leaks: for each item its fewest edits and the passage, of the whole item if
    the text holds it, else of a part."""
    found: dict[int, dict[int, tuple[bool, int, str]]] = {}
    hashes = gram_hashes(data, Q)
    place = np.flatnonzero(items.maybe[hashes >> np.uint64(64 - FILTER_BITS)])
    if not len(place) or not len(items.grams):
        return found
    gram = np.minimum(np.searchsorted(items.grams, hashes[place]), len(items.grams) - 1)
    text = np.searchsorted(at, place, "right") - 1
    real = (items.grams[gram] == hashes[place]) & (place + Q <= at[text + 1])
    place, gram, text = place[real], gram[real], text[real]
    n = items.first[gram + 1] - items.first[gram]
    hit = np.repeat(np.arange(len(place)), n)
    entry = np.arange(len(hit)) - np.repeat(np.cumsum(n) - n, n) + items.first[gram[hit]]
    unit, chosen = items.units(items.item[entry], items.position[entry])
    hit, entry = hit[chosen], entry[chosen]
    width = 2 * items.edits[unit] + 1
    band = (place[hit] - at[text[hit]] - items.position[entry] + items.begin[unit]) // width
    pairs, pair = np.unique(text[hit] * len(items.owner) + unit, return_inverse=True)
    both = np.concatenate([band, band - 1])
    shift = both.min(initial=0)
    bands, counts = np.unique(np.tile(pair, 2) * (1 << 32) + both - shift, return_counts=True)
    least = items.least()
    for key in bands[counts >= least[pairs[bands >> 32] % len(items.owner)]]:
        (t, u), b = divmod(int(pairs[key >> 32]), len(items.owner)), int(key & 0xFFFFFFFF) + int(shift)
        i, begin, size, most = (int(x[u]) for x in (items.owner, items.begin, items.size, items.edits))
        is_part = u >= len(items.texts)
        best = found.get(t, {}).get(i, (True, 1 << 20, ""))[:2]
        if best <= (is_part, 0):
            continue
        w = 2 * most + 1
        own = data[at[t] : at[t + 1]]
        edits, end = align(items.texts[i][begin : begin + size], own, b * w, (b + 2) * w)
        if edits <= most and (is_part, edits) < best:
            passage = own[max(0, end - size) : end].tobytes().decode("utf-8", "replace")
            found.setdefault(t, {})[i] = is_part, edits, passage
    return {t: {i: x[1:] for i, x in own.items()} for t, own in found.items()}


def find_leaks(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", item_id_col: str = "item_id",
               item_text_col: str = "text", edits: float = EDITS) -> DataFrame:
    """`docs` with leaks: for every benchmark item that stands in the text, its id, the edits it
    needs and the passage, lower-cased, with single spaces and as long as the item. Where only part
    of a longer item stands there, edits and passage are those of its best part of PART bytes; any
    quote of PART + STEP bytes holds a whole part.

    `edits` is the share of an item's bytes that may differ, but never so many that no q-gram need be
    left: items under 20 bytes must stand there exactly. Items are searched for in blocks of a few
    megabytes, one after another, each of them in every whole text. Null and
    empty texts have no leaks, nor can items under 10 bytes or with a null id leak. Repeated rows
    stay. A column of `docs` named leaks is replaced.
    """
    source = docs.drop("leaks")
    items = benchmark.select(F.col(item_id_col).cast("long").alias("id"), F.col(item_text_col).cast("string").alias("text")).where("id is not null and text is not null").distinct()
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = 1 + size // BLOCK_BYTES
    schema = source.select("*", F.lit(None).cast("array<struct<item_id:bigint,edits:int,passage:string>>").alias("leaks")).schema
    kind = pa.list_(pa.struct([("item_id", pa.int64()), ("edits", pa.int32()), ("passage", pa.string())]))
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).orderBy("id", "text").collect()
        shared = docs.sparkSession.sparkContext.broadcast(Items.of([r["id"] for r in rows], [r["text"] for r in rows], edits))

        def run(batches: Iterator[pa.RecordBatch], shared=shared, first=block == 0) -> Iterator[pa.RecordBatch]:
            known = shared.value
            for whole in batches:
                for batch in slices(whole, text_col):
                    found = _leaks(known, *plain_bytes(batch.column(text_col)))
                    before = [[]] * batch.num_rows if first else batch.column("leaks").to_pylist()
                    leaks = [b + [{"item_id": known.ids[i], "edits": e, "passage": p} for i, (e, p) in sorted(found.get(t, {}).items())] for t, b in enumerate(before)]
                    columns = batch.columns if first else batch.columns[:-1]
                    yield pa.RecordBatch.from_arrays([*columns, pa.array(leaks, kind)], names=schema.names)

        source = source.mapInArrow(run, schema)
        if block < blocks - 1:
            source = tables.stored(source, "leaks-so-far")
            shared.destroy()
    return source


def document_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every benchmark passage in `documents`: one row per document and item."""
    docs = tables.read(spark, tables_dir, "documents", "doc_id", "text")
    found = find_leaks(docs, tables.read(spark, tables_dir, "benchmark", "item_id", "text"))
    return found.select("doc_id", F.explode("leaks").alias("leak")).select("doc_id", "leak.*")
