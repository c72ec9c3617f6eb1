"""Removes passages that stand earlier in the corpus, whatever document they are in.

Only what repeats at half the wanted length is looked at in the full length. At
the half length not even every window is counted: each full window stands for
itself with the half window in it that has the smallest hash. Equal full windows
choose equal half windows, so none is missed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerlake.llm.bytewords import SPACED, Words, slices, window_hashes, word_hashes

WINDOW = 20


def _windows(words: Words, window: int) -> tuple[np.ndarray, ...]:
    """Of each full window: its first word, row and hash, and the hash and place of the half window that it chooses."""
    half, hashes = window // 2, word_hashes(words)
    if len(hashes) < window:
        none = np.zeros(0, np.int64)
        return none, none, none, none, none
    halves = window_hashes(hashes, half)
    first = np.arange(len(hashes) - window + 1)
    row = np.repeat(np.arange(len(words.rows) - 1), np.diff(words.rows))
    inside = row[first] == row[first + window - 1]
    least = first + np.lib.stride_tricks.sliding_window_view(halves, window - half + 1).argmin(axis=1)
    first, least = first[inside], least[inside]
    return first, row[first], window_hashes(hashes, window).view(np.int64)[inside], halves.view(np.int64)[least], least


def _lists(values: np.ndarray, cuts: np.ndarray, kind: pa.DataType) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.append(cuts, len(values)), pa.int32()), pa.array(values, kind))


def _chosen(docs: DataFrame, window: int) -> DataFrame:
    """The half windows that each document's full windows choose, and how many places chose each."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("doc_id").to_numpy(zero_copy_only=False)
            for words in slices(batch.column("text"), SPACED):
                _, row, _, half, place = _windows(words, window)
                if len(row):
                    # Neighbours mostly choose the same place, which counts once.
                    new = np.flatnonzero(np.concatenate([[True], place[1:] != place[:-1]]))
                    yield pa.RecordBatch.from_arrays([pa.array(half[new]), pa.array(ids[words.first_row + row[new]])], ["half", "doc_id"])

    return docs.mapInArrow(run, "half long, doc_id long")


def _extended(found: DataFrame, window: int) -> DataFrame:
    """Full windows whose half windows repeat, by half window: doc_id, starts and hashes.

    Those that a batch of documents already shows to be repeated come with null hashes.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.sort_by("doc_id")
            ids, halves = batch.column("doc_id").to_numpy(), batch.column("halves")
            parts = []
            for words in slices(batch.column("text"), SPACED):
                first, row, full, half, _ = _windows(words, window)
                for r, (a, b) in enumerate(zip(np.searchsorted(row, np.arange(len(words.rows) - 1)), np.searchsorted(row, np.arange(1, len(words.rows))), strict=True)):
                    if b > a:
                        keep = a + np.flatnonzero(np.isin(half[a:b], halves[words.first_row + r].values.to_numpy()))
                        parts.append((np.full(len(keep), ids[words.first_row + r]), first[keep] - words.rows[r], full[keep], half[keep]))
            if not sum(len(p[0]) for p in parts):
                continue
            doc, start, full, half = map(np.concatenate, zip(*parts, strict=True))
            earliest = np.zeros(len(full), bool)
            earliest[np.unique(full, return_index=True)[1]] = True
            for pick, sure in ((earliest, False), (~earliest, True)):
                d, s, f, h = doc[pick], start[pick], full[pick], half[pick]
                if len(d):
                    h = d if sure else h
                    new = np.flatnonzero(np.concatenate([[True], (h[1:] != h[:-1]) | (d[1:] != d[:-1])]))
                    hashes = pa.nulls(len(new), pa.list_(pa.int64())) if sure else _lists(f, new, pa.int64())
                    yield pa.RecordBatch.from_arrays([pa.array(h[new]), pa.array(d[new]), _lists(s, new, pa.int32()), hashes], ["half", "doc_id", "starts", "hashes"])

    return found.select("doc_id", "text", "halves").mapInArrow(run, "half long, doc_id long, starts array<int>, hashes array<long>")


def _repeated(extended: DataFrame) -> DataFrame:
    """doc_id and the starts of windows that also start earlier."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Rows come by half window and then by place, so only the last half window's hashes are carried on.
        last, seen = None, np.zeros(0, np.int64)
        for batch in batches:
            known = batch.filter(batch.column("hashes").is_null())
            yield known.select(["doc_id", "starts"])
            batch = batch.filter(batch.column("hashes").is_valid())
            if not len(batch):
                continue
            half = batch.column("half").to_numpy()
            sizes = np.diff(batch.column("hashes").offsets.to_numpy())
            of, full, start = np.repeat(np.arange(len(batch)), sizes), batch.column("hashes").flatten().to_numpy(), batch.column("starts").flatten().to_numpy()
            again = np.ones(len(full), bool)
            again[np.unique(full, return_index=True)[1]] = False
            if half[0] == last:
                again |= np.isin(full, seen)
            mine = full[half[of] == half[-1]]
            seen = np.union1d(seen, mine) if half[-1] == last else np.unique(mine)
            last, of, start = half[-1], of[again], start[again]
            if len(of):
                new = np.flatnonzero(np.concatenate([[True], of[1:] != of[:-1]]))
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").take(pa.array(of[new])), _lists(start, new, pa.int32())], ["doc_id", "starts"])

    placed = extended.repartition("half").sortWithinPartitions("half", "doc_id", F.get("starts", F.lit(0)))
    return placed.mapInArrow(run, "doc_id long, starts array<int>")


def without_repeats(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Drops each word of ``docs`` (doc_id, text) that a repeated window covers.

    A window is ``window`` consecutive words, which lie between ASCII white
    space, of one document. It is repeated if its words also start at an earlier
    place: in a document with a smaller doc_id, or earlier in the same one.
    Windows are judged on the input, not on what is left. Returns doc_id,
    n_words, n_removed and kept, the other words joined by single spaces. Null
    text has no words. An empty table gives an empty result.
    """
    # coalesce() keeps the optimizer from filtering one of the two reads only, so both use one exchange.
    texts = docs.select(F.coalesce("doc_id", F.lit(-1)).alias("doc_id"), "text")
    chosen = _chosen(texts, window)
    repeated = chosen.groupBy("half").agg(F.count("*").alias("n")).where("n > 1").select("half")
    halves = chosen.join(repeated, "half").groupBy("doc_id").agg(F.collect_set("half").alias("halves"))
    starts = _repeated(_extended(texts.join(halves, "doc_id"), window)).groupBy("doc_id").agg(F.flatten(F.collect_list("starts")).alias("starts"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").cast(pa.binary())
            for at in range(0, len(batch), 500):
                total, removed, kept = [], [], []
                for text, drop in zip(texts[at : at + 500], batch.column("starts")[at : at + 500], strict=True):
                    words = (text.as_py() or b"").split()
                    total.append(len(words))
                    if drop.is_valid:
                        edges = np.zeros(len(words) + 1, np.int64)
                        begin = drop.values.to_numpy()
                        np.add.at(edges, begin, 1)
                        np.add.at(edges, begin + window, -1)
                        words = [words[i] for i in np.flatnonzero(np.cumsum(edges[:-1]) == 0).tolist()]
                    removed.append(total[-1] - len(words))
                    kept.append(b" ".join(words))
                arrays = [batch.column("doc_id")[at : at + 500], pa.array(total, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.binary()).cast(pa.string())]
                yield pa.RecordBatch.from_arrays(arrays, ["doc_id", "n_words", "n_removed", "kept"])

    return texts.join(starts, "doc_id", "left").select("doc_id", "text", "starts").mapInArrow(run, "doc_id long, n_words long, n_removed long, kept string")
