"""Finds passages of benchmark items in documents by Wu-Manber multi-pattern search over words.

The patterns are the items' windows of ten words. At a place in a document, a
table tells from the last two words how far the next possible end of a pattern
is, so most words are never looked at. Where the distance is 0, those two words
select a few patterns, which are compared word for word.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerlake.llm.bytewords import ALNUM, Words, mixed, slices, word_hashes
from tickerlake.session import checkpointed

WINDOW = 10
#: Characters of benchmark text whose patterns are sent to the executors at once; more are searched in turns.
BLOCK_CHARS = 20_000_000
_TABLE_BITS = 18
#: Words that one search cursor covers; many cursors advance together.
_LANE = 256


class Patterns:
    """Word sequences of one length, with the tables to search for them."""

    def __init__(self, texts: dict[bytes, list[int]], length: int):
        self.length, self.block = length, min(2, length)
        words = next(slices(pa.array([t.decode() for t in texts]), ALNUM, 1 << 62))
        matrix = word_hashes(words).reshape(-1, length)
        ends = self._blocks(matrix, length - 1)
        order = np.argsort(ends, kind="stable")
        self.matrix, self.ends = matrix[order], ends[order]
        self.texts = [list(texts)[i] for i in order]
        self.items = [texts[t] for t in self.texts]
        self.shift = np.full(1 << _TABLE_BITS, length - self.block + 1, np.uint8)
        for last in range(self.block - 1, length):
            np.minimum.at(self.shift, self._slot(self._blocks(matrix, last)), length - 1 - last)

    def _blocks(self, hashes: np.ndarray, last: int) -> np.ndarray:
        """A hash of the block of words that ends at column ``last``."""
        return hashes[:, last] if self.block == 1 else mixed(hashes[:, last - 1] * np.uint64(3) + hashes[:, last])

    @staticmethod
    def _slot(blocks: np.ndarray) -> np.ndarray:
        return (blocks >> np.uint64(64 - _TABLE_BITS)).astype(np.int64)

    def search(self, words: Words, hashes: np.ndarray) -> Iterator[tuple[int, int]]:
        """(first word, pattern) of each occurrence; words of different rows never match together."""
        n, m = len(hashes), self.length
        if n < m:
            return
        lane = np.arange(m - 1, n, _LANE)
        at, stop, found = lane.copy(), np.minimum(lane + _LANE, n), []
        while len(at):
            pair = hashes[at] if self.block == 1 else mixed(hashes[at - 1] * np.uint64(3) + hashes[at])
            step = self.shift[self._slot(pair)].astype(np.int64)
            found.append(np.stack([at[step == 0], pair[step == 0].view(np.int64)]))
            at = at + np.maximum(step, 1)
            left = at < stop
            at, stop = at[left], stop[left]
        at, pair = np.concatenate(found, axis=1)
        low, high = (np.searchsorted(self.ends, pair.view(np.uint64), side) for side in ("left", "right"))
        first = at - m + 1
        inside = np.searchsorted(words.rows, first, "right") == np.searchsorted(words.rows, at, "right")
        for k in np.flatnonzero((high > low) & inside):
            for p in range(low[k], high[k]):
                i = int(first[k])
                if (self.matrix[p] == hashes[i : i + m]).all() and b" ".join(map(words.text, range(i, i + m))) == self.texts[p]:
                    yield i, p


def patterns(items: list[tuple[int, str | None]], window: int = WINDOW) -> list[Patterns]:
    """The windows of (item_id, text) pairs by length; an item of fewer words is one window."""
    by_length: dict[int, dict[bytes, list[int]]] = defaultdict(lambda: defaultdict(list))
    for words in slices(pa.array([t for _, t in items], pa.string()), ALNUM):
        for row, (a, b) in enumerate(zip(words.rows[:-1].tolist(), words.rows[1:].tolist(), strict=True), words.first_row):
            size = min(window, b - a)
            for i in range(a, b - size + 1) if size else ():
                by_length[size][b" ".join(map(words.text, range(i, i + size)))].append(items[row][0])
    return [Patterns(dict(texts), length) for length, texts in by_length.items()]


def _hits(docs: DataFrame, tables: Broadcast[list[Patterns]]) -> DataFrame:
    """doc_id, a hash of the text, n_words, hit (positions of covered words) and items for each document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n = np.zeros(len(batch), np.int64)
            hit: list[list[int]] = [[]] * len(batch)
            found: list[list[int]] = [[]] * len(batch)
            for words in slices(batch.column("text"), ALNUM):
                rows = words.rows
                n[words.first_row : words.first_row + len(rows) - 1] = np.diff(rows)
                hashes, per_row = word_hashes(words), defaultdict(lambda: (set(), set()))
                for table in tables.value:
                    for i, p in table.search(words, hashes):
                        row = int(np.searchsorted(rows, i, "right")) - 1
                        places, ids = per_row[row]
                        places.update(range(i - int(rows[row]), i - int(rows[row]) + table.length))
                        ids.update(table.items[p])
                for row, (places, ids) in per_row.items():
                    hit[words.first_row + row], found[words.first_row + row] = sorted(places), sorted(ids)
            arrays = [batch.column("doc_id"), batch.column("digest"), pa.array(n), pa.array(hit, pa.list_(pa.int32())), pa.array(found, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays(arrays, ["doc_id", "digest", "n_words", "hit", "items"])

    key = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text", F.xxhash64("text").alias("digest")).mapInArrow(run, f"doc_id {key}, digest long, n_words long, hit array<int>, items array<long>")


def contamination(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """The words of each document (doc_id, text) that stand in a window of a benchmark item (item_id, text).

    Returns doc_id, n_words, hit (positions of those words, from 0) and items
    (ids of the items with such windows). Null texts have no words; items
    without words match nothing; a repeated item counts once. An empty table of
    documents gives an empty result.
    """
    chars = benchmark.agg(F.sum(F.char_length("text"))).first()[0] or 0
    blocks = 1 + chars // BLOCK_CHARS
    items = benchmark.select("item_id", "text").where("item_id is not null")
    context, parts = docs.sparkSession.sparkContext, []
    for k in range(blocks):
        tables = context.broadcast(patterns([tuple(r) for r in items.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == k).collect()], window))
        found = _hits(docs, tables)
        if blocks == 1:
            return found.drop("digest")
        # Searched at once, so that only one block's patterns exist at a time.
        parts.append(checkpointed(found))
        tables.destroy()
    merged = {c: F.array_sort(F.array_distinct(F.flatten(F.collect_list(c)))).alias(c) for c in ("hit", "items")}
    every = reduce(DataFrame.union, parts).groupBy("doc_id", "digest", "n_words").agg(*merged.values(), (F.count("*") / blocks).cast("int").alias("rows"))
    # A repeated row stays repeated.
    return every.withColumn("row", F.explode(F.sequence(F.lit(1), "rows"))).select("doc_id", "n_words", "hit", "items")
