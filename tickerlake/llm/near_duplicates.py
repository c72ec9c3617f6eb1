"""Groups documents that share most of their word shingles.

A document's signature has a number of coordinates, each made of a few min-hash
values. Documents are posted under pairs of coordinate and value, and two of them
are compared only if they collide in several coordinates. So the last few
coordinates need no lists: whoever collides often enough does so in an earlier
one, too. Members of a posting list meet the list's smallest member first; a list
whose members are then all connected is skipped, and only the rest meet among
themselves. Every link is confirmed on the full sets of shingles.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerlake.llm.bytewords import LOWER, SPACED, Words, mixed, slices, window_hashes, word_hashes
from tickerlake.llm.components import components
from tickerlake.operators.joins import broadcast_if_small
from tickerlake.session import checkpointed

SHINGLE = 5
PERCENT = 80
#: With these, 7 in 100,000 links at exactly 80 % similarity have fewer collisions than MATCHES,
#: while three of five pairs at 60 % similarity, and 24 of 25 at 50 %, are never compared.
COORDINATES, VALUES, MATCHES = 48, 6, 3

_LOWERED = (LOWER, SPACED[1])
_TIMES, _PLUS = np.random.default_rng(5).integers(0, 1 << 32, (2, COORDINATES * VALUES), np.uint32)
_TIMES |= 1


def _shingle_sets(words: Words, length: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each row; fewer words are one shingle."""
    hashes = word_hashes(words)
    windows = window_hashes(hashes, length)
    for a, b in zip(words.rows[:-1].tolist(), words.rows[1:].tolist(), strict=True):
        if b - a >= length:
            yield np.unique(windows[a : b - length + 1])
        else:
            yield window_hashes(hashes[a:b], b - a) if b > a else hashes[:0]


def _signature(shingles: np.ndarray) -> np.ndarray:
    """One 64-bit value for each coordinate."""
    low = np.full(len(_TIMES), 0xFFFFFFFF, np.uint32)
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    for at in range(0, len(short), 256):
        np.minimum(low, (short[at : at + 256, None] * _TIMES + _PLUS).min(axis=0), out=low)
    value = np.arange(COORDINATES, dtype=np.uint64)
    for part in low.reshape(COORDINATES, VALUES).T:
        value = mixed(value * np.uint64(0x9E3779B97F4A7C15) + part)
    return value.view(np.int64)


def _signed(docs: DataFrame, shingle: int) -> DataFrame:
    """doc_id, n_shingles, whole (a hash of the set) and signature (null for an empty set)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size, whole, signature = [], [], []
            for words in slices(batch.column("text"), _LOWERED):
                for s in _shingle_sets(words, shingle):
                    size.append(len(s))
                    whole.append(int(mixed(s).sum().view(np.int64)) if len(s) else None)
                    signature.append(_signature(s) if len(s) else None)
            arrays = [batch.column("doc_id"), pa.array(size, pa.int64()), pa.array(whole, pa.int64()), pa.array(signature, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays(arrays, ["doc_id", "n_shingles", "whole", "signature"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, n_shingles long, whole long, signature array<long>")


def _confirmed(pairs: DataFrame, docs: DataFrame, shingle: int, percent: int) -> DataFrame:
    """Those of the ``pairs`` (a, b) of documents whose sets are similar enough."""

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [s.tobytes() for words in slices(batch.column("text"), _LOWERED) for s in _shingle_sets(words, shingle)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found, pa.binary())], ["doc_id", "shingles"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(batch.column("x"), batch.column("y"), strict=True):
                x, y = (np.frombuffer(s.as_buffer(), np.uint64) for s in (x, y))
                both = len(np.intersect1d(x, y, assume_unique=True))
                keep.append(100 * both >= percent * (len(x) + len(y) - both))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    pairs = checkpointed(pairs)
    ids = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    found = docs.select("doc_id", "text").join(broadcast_if_small(ids), "doc_id", "left_semi").mapInArrow(sets, "doc_id long, shingles binary")
    joined = pairs.join(found.toDF("a", "x"), "a").join(found.toDF("b", "y"), "b")
    return joined.select("a", "b", "x", "y").mapInArrow(compare, "a long, b long")


def _alike(percent: int) -> Column:
    """Whether two sets' sizes allow enough in common."""
    return 100 * F.least("n_shingles", "m") >= percent * F.greatest("n_shingles", "m")


def _colliding(pairs: DataFrame, signed: DataFrame) -> DataFrame:
    """Those of the ``pairs`` (a, b) whose signatures agree in enough coordinates."""
    mine = signed.select("doc_id", "signature")
    both = pairs.join(mine.toDF("a", "x"), "a").join(mine.toDF("b", "y"), "b")
    return both.where(F.size(F.array_intersect("x", "y")) >= MATCHES).select("a", "b").distinct()


def _linked_among_themselves(lists: DataFrame, docs: DataFrame, shingle: int, percent: int) -> DataFrame:
    """Links between a list's members that are not connected yet, each from the first list that both are in.

    The sets are compared inside the join, so only links come out of it.
    """

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [s for words in slices(batch.column("text"), _LOWERED) for s in _shingle_sets(words, shingle)]
            both = [pa.array([f(s) for s in found], pa.list_(pa.int64())) for f in (_signature, lambda s: s.view(np.int64))]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *both], ["a", "signature", "shingles"])

    ids = lists.select(F.col("a").alias("doc_id")).distinct()
    found = docs.select("doc_id", "text").join(broadcast_if_small(ids), "doc_id", "left_semi").mapInArrow(sets, "a long, signature array<long>, shingles array<long>")
    lists = lists.select("value", "a", "g", "n_shingles").join(found, "a")
    other = lists.toDF("b", "value", "h", "m", "signature2", "shingles2")
    wanted = (F.col("a") > F.col("b")) & (F.col("g") != F.col("h")) & _alike(percent)
    collisions = F.array_intersect("signature", "signature2")
    first = (F.get(collisions, F.lit(0)) == F.col("value")) & (F.size(collisions) >= MATCHES)
    shared = F.size(F.array_intersect("shingles", "shingles2"))
    similar = (100 + percent) * shared >= percent * (F.col("n_shingles") + F.col("m"))
    return lists.join(other, "value").where(wanted & first & similar).select("a", "b")


def near_duplicates(docs: DataFrame, shingle: int = SHINGLE, percent: int = PERCENT) -> DataFrame:
    """Connects documents (doc_id, text) whose shingle sets have at least ``percent`` % in common.

    Words lie between ASCII white space, with A-Z lower-cased; a set holds the
    distinct runs of ``shingle`` words, or the whole text if it has fewer.
    Returns doc_id, n_shingles and component_id, the smallest doc_id that the
    document is connected with, itself included. Documents without words are
    connected with nothing. An empty table gives an empty result.
    """
    signed = checkpointed(_signed(docs, shingle))
    # Documents with equal sets need only be compared once.
    first = signed.where("whole is not null").groupBy("whole", "n_shingles").agg(F.min("doc_id").alias("first"))
    same = signed.join(first, ["whole", "n_shingles"]).select(F.col("doc_id").alias("a"), F.col("first").alias("b"), "n_shingles", "signature")
    lists = F.slice("signature", 1, COORDINATES - MATCHES + 1)
    posted = same.where("a = b").select("a", "n_shingles", F.explode(lists).alias("value"))
    # A document alone under a value has no collision there.
    crowded = posted.groupBy("value").agg(F.count("*").alias("n")).where("n > 1").select("value")
    posted = checkpointed(posted.join(crowded, "value", "left_semi"))

    # Most groups are found by comparing each list's members with its smallest one.
    leaders = posted.groupBy("value").agg(F.min(F.struct("a", "n_shingles")).alias("l")).select("value", F.col("l.a").alias("b"), F.col("l.n_shingles").alias("m"))
    pairs = posted.join(leaders, "value").where((F.col("a") != F.col("b")) & _alike(percent)).select("a", "b").distinct()
    links = checkpointed(_confirmed(_colliding(pairs, signed), docs, shingle, percent))

    # Lists whose members are all connected by now are skipped.
    groups = components(links).withColumnRenamed("node", "a")
    grouped = posted.join(groups, "a", "left").withColumn("g", F.coalesce("component", "a"))
    several = grouped.groupBy("value").agg(F.min("g").alias("x"), F.max("g").alias("y"), F.count("*").alias("n")).where("x < y and n > 2").select("value")
    rest = checkpointed(grouped.join(several, "value", "left_semi"))
    links = links.union(_linked_among_themselves(rest, docs, shingle, percent)).union(same.where("a <> b").select("a", "b"))
    groups = components(links)
    return signed.join(groups.withColumnRenamed("node", "doc_id"), "doc_id", "left").select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))
