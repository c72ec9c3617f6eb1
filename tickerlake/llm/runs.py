"""Finds stretches of text that repeat themselves at a fixed distance, such as looped boilerplate.

Short periods are found by comparing each word with the one so many words later.
Longer ones are found by minimizers at growing scales: in every window, the
place whose next words have the smallest hash is marked. Inside a run the same
words are marked again one period later, so two neighbouring marks with equal
hashes give the period, and the stretch is extended from there to both sides.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tickerlake.llm.bytewords import SPACED, mixed, range_hasher, slices, word_hashes

#: A run holds its period at least so many times, and at least so many words.
LEAST_TIMES = 4
LEAST_WORDS = 6
#: Periods up to this many words are found by direct comparison.
SHORT_PERIOD = 8


def _window_minima(keys: np.ndarray, width: int) -> np.ndarray:
    """The smallest key among each one and the ``width`` - 1 after it."""
    blocks = np.full(-(-len(keys) // width) * width, np.iinfo(np.uint64).max, np.uint64)
    blocks[: len(keys)] = keys
    blocks = blocks.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[: len(keys) - width + 1], ahead[width - 1 : len(keys)])


def _same_words(hashed, a: np.ndarray, b: np.ndarray, most: np.ndarray, step: int) -> np.ndarray:
    """How many words from ``a`` and ``b`` on are equal, up to ``most``; ``step`` -1 counts backwards."""
    low, high = np.zeros(len(a), np.int64), most.copy()
    while (low < high).any():
        middle = (low + high + 1) // 2
        if step > 0:
            same = hashed(a, a + middle) == hashed(b, b + middle)
        else:
            same = hashed(a - middle, a) == hashed(b - middle, b)
        low, high = np.where(same, middle, low), np.where(same, high, middle - 1)
    return low


def _short(words: np.ndarray, period: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts and lengths of all stretches with this period that are long enough for a run."""
    breaks = np.concatenate([[-1], np.flatnonzero(words[:-period] != words[period:]), [len(words) - period]])
    same = np.diff(breaks) - 1
    long = same >= max(LEAST_WORDS, LEAST_TIMES * period) - period
    return breaks[:-1][long] + 1, same[long] + period


def _long(words: np.ndarray, low: int, high: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts, lengths and periods of runs whose period is over ``low`` and at most ``high``, each at least once."""
    hashed, length = range_hasher(words), high - 1
    begin = np.arange(len(words) - length + 1)
    place = np.uint64((1 << int(len(words)).bit_length()) - 1)
    # The place in the low bits makes the first of equal hashes the smallest.
    least = _window_minima((hashed(begin, begin + length) & ~place) | begin.astype(np.uint64), high)
    marks = least[np.flatnonzero(np.diff(least, prepend=least[:1] + np.uint64(1)))]
    at = (marks & place).astype(np.int64)
    period = np.diff(at)
    pair = np.flatnonzero(((marks[1:] ^ marks[:-1]) <= place) & (period > low) & (period <= high))
    at, period = at[pair], period[pair]
    after = _same_words(hashed, at, at + period, len(words) - at - period, 1)
    before = _same_words(hashed, at, at + period, at, -1)
    whole = before + after + period
    long = whole >= LEAST_TIMES * period
    return (at - before)[long], whole[long], period[long]


def find_runs(hashes: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Row, start within the row, length and smallest period of every run, in this order.

    ``hashes`` are the words of all rows; row i holds those from ``rows[i]`` up to ``rows[i + 1]``.
    """
    sizes, found = np.diff(rows), []
    # A different value after each row keeps stretches from crossing into the next one.
    row = np.arange(len(sizes))
    words = np.insert(hashes, rows[1:], mixed(row.astype(np.uint64) + np.uint64(1 << 60)))
    low, high = 0, SHORT_PERIOD
    while True:
        # Rows too short for any run at this scale are left out from here on.
        keep = sizes >= LEAST_TIMES * (low + 1)
        words, sizes, row = words[np.repeat(keep, sizes + 1)], sizes[keep], row[keep]
        if not len(row):
            break
        if low:
            parts = [_long(words, low, high)]
        else:
            parts = [(*_short(words, p), p) for p in range(1, min(high, len(words) - 1) + 1)]
        first = np.concatenate([[0], np.cumsum(sizes + 1)])
        for start, length, period in parts:
            of = np.searchsorted(first, start, "right") - 1
            found.append(np.stack([row[of], start - first[of], length, np.broadcast_to(period, len(start))]))
        # Windows of ``high`` places with ``high`` - 1 words each, in a stretch of four periods over
        # ``low``, still mark two places one period apart.
        low, high = high, (3 * high + 5) // 2
    every = np.concatenate(found, axis=1) if found else np.zeros((4, 0), np.int64)
    every = every[:, np.lexsort((every[3], every[2], every[1], every[0]))]
    # A stretch also has the multiples of its smallest period.
    new = np.ones(every.shape[1], bool)
    new[1:] = (every[:3, 1:] != every[:3, :-1]).any(axis=0)
    every = every[:, new]
    return tuple(every[:, np.lexsort((every[3], every[1], every[0]))])


def collapse_runs(docs: DataFrame) -> DataFrame:
    """The periodic runs of each text in ``docs`` (doc_id, text), and the text with one period of each.

    Words lie between ASCII white space. A run is a stretch of at least
    ``LEAST_WORDS`` words that holds its smallest period at least
    ``LEAST_TIMES`` times and cannot be extended. Returns doc_id, n_words, runs
    (structs of start, length and period in words, by start and period) and
    collapsed: the words that no run holds after its first period, joined by
    single spaces.

    Every row gives one row, repeated ones too; other columns are ignored. A
    null or empty text has no runs and collapses to an empty one. Texts of any
    length are searched whole; one text must fit into a task's memory.
    """
    kind = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in slices(batch.column("text"), SPACED):
                n = len(words.rows) - 1
                row, start, length, period = find_runs(word_hashes(words), words.rows)
                runs = pa.StructArray.from_arrays([pa.array(x, pa.int64()) for x in (start, length, period)], ["start", "length", "period"])
                lists = pa.ListArray.from_arrays(pa.array(np.searchsorted(row, np.arange(n + 1)), pa.int32()), runs)
                again = np.zeros(len(words.start) + 1, np.int64)
                np.add.at(again, words.rows[row] + start + period, 1)
                np.add.at(again, words.rows[row] + start + length, -1)
                dropped, texts = np.cumsum(again[:-1]) > 0, []
                for a, b in zip(words.rows[:-1].tolist(), words.rows[1:].tolist(), strict=True):
                    kept = a + np.flatnonzero(~dropped[a:b])
                    texts.append(b" ".join([words.data[s:e].tobytes() for s, e in zip(words.start[kept].tolist(), words.end[kept].tolist(), strict=True)]))
                arrays = [batch.column("doc_id")[words.first_row : words.first_row + n], pa.array(np.diff(words.rows), pa.int64()), lists.cast(kind), pa.array(texts, pa.binary()).cast(pa.string())]
                yield pa.RecordBatch.from_arrays(arrays, ["doc_id", "n_words", "runs", "collapsed"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed string")
