"""Scores texts for toxicity with a linear classifier over character n-grams.

An n-gram counts as present or absent. Its weight is learned on a feature that is
scaled by its naive Bayes log-count ratio: how much more often it stands in toxic
texts than in others. N-grams that tell nothing so start near zero, and a few
telling ones decide even in a long text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: N-grams have this many characters. They stay within a word and may hold the space before or after it.
SHORTEST, LONGEST = 5, 8
#: N-grams are told apart by this many bits of their hash.
BITS = 20
#: N-grams in fewer labelled texts are left out.
LEAST_TEXTS = 3
#: Weights are fitted on about this many texts of each label, chosen by hash, with so many of the
#: most telling n-grams of each. The ratios are counted over all labelled texts.
FIT_TEXTS = 3000
FIT_NGRAMS = 8192
EPOCHS = 12
#: Length of every text's feature vector.
NORM = 5.0

_OTHERS = re.compile(r"[\W\d_]+")
_PIECE = 1 << 20


class Model(NamedTuple):
    """A text's margin is the mean of ``weights`` over its ``ratios`` plus ``bias``; slope and shift turn it into a probability."""

    ratios: np.ndarray
    weights: np.ndarray
    bias: float
    slope: float
    shift: float


def ngrams(text: str | None) -> np.ndarray:
    """The distinct hashed n-grams of a text. Case, digits and punctuation don't count."""
    letters, found, at = f" {_OTHERS.sub(' ', (text or '').lower()).strip()} ", [], 0
    while at < len(letters) - 1:
        # Long texts are cut at spaces, which no n-gram crosses.
        end = len(letters) if len(letters) - at <= _PIECE else max(letters.rfind(" ", at + 1, at + _PIECE) + 1, at + 2)
        if end < len(letters) and letters[end - 1] != " ":
            end = letters.find(" ", end) + 1
        codes = np.frombuffer(letters[at:end].encode("utf-32-le", "replace"), np.uint32).astype(np.uint64)
        spaces = np.flatnonzero(codes == 32)
        # How long an n-gram from each place may be: up to the next space, included.
        room = np.repeat(spaces, np.diff(spaces, prepend=-1))[1:] - np.arange(len(codes) - 1) + 1
        start = np.flatnonzero(room >= SHORTEST)
        hashes = np.zeros(len(start), np.uint64)
        for k in range(LONGEST):
            if k >= SHORTEST:
                longer = room[start] > k
                start, hashes = start[longer], hashes[longer]
            hashes = (hashes ^ codes[start + k]) * np.uint64(0x9E3779B97F4A7C15)
            hashes ^= hashes >> np.uint64(29)
            if k >= SHORTEST - 1:
                found.append((hashes * np.uint64(0xBF58476D1CE4E5B9) >> np.uint64(64 - BITS)).astype(np.int32))
        at = end - 1
    return np.unique(np.concatenate(found)) if found else np.zeros(0, np.int32)


def _counts(labelled: DataFrame) -> np.ndarray:
    """How many texts of each fold and label hold each n-gram, as [fold, label, n-gram]; the last one counts the texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((4, (1 << BITS) + 1), np.int32)
        for batch in batches:
            for text, fold, toxic in zip(batch["text"], batch["fold"].to_pylist(), batch["toxic"].to_pylist(), strict=True):
                kind = counts[2 * fold + toxic]
                kind[ngrams(text.as_py())] += 1
                kind[-1] += 1
        held = np.flatnonzero(counts.any(axis=0)).astype(np.int32)
        for at in range(0, len(held), 1 << 16):
            part = held[at : at + (1 << 16)]
            yield pa.RecordBatch.from_arrays([pa.array(part), *(pa.array(c[part]) for c in counts)], ["ngram", "c0", "c1", "c2", "c3"])

    kinds = ["c0", "c1", "c2", "c3"]
    rows = labelled.mapInArrow(run, "ngram int, c0 int, c1 int, c2 int, c3 int").groupBy("ngram").agg(*(F.sum(c).alias(c) for c in kinds)).toArrow()
    counts = np.zeros((4, (1 << BITS) + 1))
    counts[:, rows["ngram"].to_numpy()] = [rows[c].to_numpy() for c in kinds]
    return counts.reshape(2, 2, -1)


def _ratios(counts: np.ndarray) -> np.ndarray:
    """Log ratio of each n-gram's share in toxic texts and in others, smoothed by one text that is like all."""
    texts, held = counts[:, -1:], counts[:, :-1]
    share = (held + texts / texts.sum()) / (2 * texts)
    return np.where(held.sum(axis=0) >= LEAST_TEXTS, np.log(share[1] / share[0]), 0)


def _vector(ngrams: np.ndarray, ratios: np.ndarray) -> np.ndarray:
    values = ratios[ngrams]
    return values * (NORM / max(float(np.sqrt(values @ values)), 1e-6))


def _separate(texts: list[np.ndarray], toxic: np.ndarray, ratios: np.ndarray) -> tuple[np.ndarray, float]:
    """Weights and bias of the widest margin between the two labels, by dual coordinate descent with squared loss."""
    weights, bias, dual = np.zeros(len(ratios)), 0.0, np.zeros(len(texts))
    slack = np.where(toxic, 0.5 * toxic.sum() / max(1, (~toxic).sum()), 0.5)
    order = np.random.default_rng(0)
    for _ in range(EPOCHS):
        for i in order.permutation(len(texts)):
            sign, values = 1 if toxic[i] else -1, _vector(texts[i], ratios)
            gradient = sign * (weights[texts[i]] @ values + bias) - 1 + slack[i] * dual[i]
            new = max(dual[i] - gradient / (values @ values + 1 + slack[i]), 0.0)
            if new != dual[i]:
                step = sign * (new - dual[i])
                weights[texts[i]] += step * values
                bias += step
                dual[i] = new
    return weights, bias


def _margins(texts: list[np.ndarray], ratios: np.ndarray, weights: np.ndarray, bias: float) -> np.ndarray:
    return np.array([weights[t] @ _vector(t, ratios) + bias for t in texts])


def _calibrated(margins: np.ndarray, toxic: np.ndarray, weight: np.ndarray) -> tuple[float, float]:
    """Slope and shift of the logistic curve from margins to the share of toxic texts."""
    inputs, curve = np.stack([margins, np.ones(len(margins))]), np.array([1.0, 0.0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(curve @ inputs, -30, 30)))
        # A weak pull towards slope 1 keeps the curve finite where the labels part cleanly.
        gradient = inputs @ (weight * (p - toxic)) + 0.01 * (curve - [1, 0])
        curve = curve - np.linalg.solve((inputs * (weight * p * (1 - p))) @ inputs.T + 0.01 * np.eye(2), gradient)
    return float(curve[0]), float(curve[1])


def fit(labelled: DataFrame) -> Model:
    """Learns from ``labelled`` (text, toxic 0 or 1). Rows without a label are left out.

    Half of the sample is scored with what the other half teaches, which gives
    honest margins for the step to probabilities. If there is only one label, or
    none, all texts get that label's probability: 1 or 0.
    """
    key = F.xxhash64(F.coalesce("text", F.lit("")))
    rows = labelled.where("toxic is not null").select("text", F.col("toxic").cast("int").alias("toxic"), F.pmod(key, F.lit(2)).cast("int").alias("fold"), F.shiftrightunsigned(key, 1).alias("key"))
    counts = _counts(rows)
    total = counts.sum(axis=0)
    sizes, none = total[:, -1], np.zeros(1 << BITS)
    if not sizes.all():
        return Model(none, none, 0.0, 0.0, 30.0 if sizes[1] else -30.0)
    ratios = _ratios(total)

    def telling(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = []
            for text in batch["text"]:
                found = ngrams(text.as_py())
                found = found[ratios[found] != 0]
                lists.append(np.sort(found[np.argsort(-np.abs(ratios[found]), kind="stable")[:FIT_NGRAMS]]))
            yield pa.RecordBatch.from_arrays([pa.array(lists, pa.list_(pa.int32())), batch["toxic"], batch["fold"], batch["key"]], ["ngrams", "toxic", "fold", "key"])

    share = F.when(F.col("toxic") == 1, float(FIT_TEXTS / sizes[1])).otherwise(float(FIT_TEXTS / sizes[0]))
    sample = rows.where(F.col("key") / float(1 << 63) < share).mapInArrow(telling, "ngrams array<int>, toxic int, fold int, key long").toArrow()
    # Sorted, so that the order in which tasks end changes nothing.
    sample = sample.sort_by([("key", "ascending"), ("toxic", "ascending")])
    texts = [t.values.to_numpy() for t in sample["ngrams"]]
    toxic, fold = sample["toxic"].to_numpy() == 1, sample["fold"].to_numpy()
    margins = np.zeros(len(texts))
    for f in (0, 1):
        if counts[1 - f, :, -1].all():
            others, mine = np.flatnonzero(fold != f), np.flatnonzero(fold == f)
            half = _ratios(counts[1 - f])
            margins[mine] = _margins([texts[i] for i in mine], half, *_separate([texts[i] for i in others], toxic[others], half))
    weight = np.where(toxic, sizes[1] / max(1, toxic.sum()), sizes[0] / max(1, (~toxic).sum()))
    return Model(ratios, *_separate(texts, toxic, ratios), *_calibrated(margins, toxic, weight / weight.max()))


def score(docs: DataFrame, model: Model) -> DataFrame:
    """doc_id and score for each row of ``docs`` (doc_id, text): the probability that the text is toxic.

    Each whole text is read, however long. Null and empty texts get the score of
    a text without known n-grams. Repeated rows stay; other columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            margins = _margins([ngrams(t.as_py()) for t in batch["text"]], model.ratios, model.weights, model.bias)
            scores = 1 / (1 + np.exp(-np.clip(model.slope * margins + model.shift, -30, 30)))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(scores, pa.float64())], ["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, score double")
