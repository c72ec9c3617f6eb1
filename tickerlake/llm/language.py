"""Names the language of texts, word by word, with a linear-chain conditional random field.

Each word is scored for each language by its first and last letters, its
three-letter sequences and the word itself. Learned transitions make neighbours
agree unless their spelling says otherwise, so text that switches languages is
labelled in runs. Forward-backward gives each word's probabilities; their mean
over a text's words is the text's language.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickerlake.llm.bytewords import ALNUM, Words, mixed, slices, word_hashes

UNKNOWN = "und"
#: The model is fitted on at most so many texts of each language, and on so many characters from the start of each.
TEXTS_PER_LANGUAGE, CHARS_PER_TEXT = 400, 4000
#: Words in a chain; a longer text is several chains.
CHAIN = 64
_CHAINS, _EPOCHS, _BATCH, _RATE = 3000, 4, 250, 0.3
_FEATURES = 1 << 16


class Model(NamedTuple):
    languages: list[str]
    weights: np.ndarray  # feature x language
    moves: np.ndarray  # language x next language


def _features(words: Words, hashes: np.ndarray, pick: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For the picked words: a column for each affix and the word itself; the three-byte sequences and whose they are."""
    start, end = words.start[pick], words.end[pick]
    columns, head, tail = [hashes[pick]], np.zeros(len(pick), np.uint64), np.zeros(len(pick), np.uint64)
    for k in range(4):
        inside = start + k < end
        head = head * np.uint64(257) + np.where(inside, words.data[np.minimum(start + k, end - 1)], 256).astype(np.uint64)
        tail = tail * np.uint64(257) + np.where(inside, words.data[np.maximum(end - 1 - k, start)], 256).astype(np.uint64)
        columns += [mixed(head + np.uint64((2 * k + 1) << 40)), mixed(tail + np.uint64((2 * k + 2) << 40))]
    count = np.maximum(end - start - 2, 0)
    owner = np.repeat(np.arange(len(pick)), count)
    at = np.arange(len(owner)) - np.repeat(np.cumsum(count) - count, count) + start[owner]
    code = sum(words.data[at + k].astype(np.uint64) << np.uint64(8 * k) for k in range(3)) if len(at) else np.zeros(0, np.uint64)
    slot = np.uint64(_FEATURES - 1)
    return (np.stack(columns, axis=1) & slot).astype(np.int64), (mixed(code + np.uint64(1 << 50)) & slot).astype(np.int64), owner


def _scores(weights: np.ndarray, features: tuple[np.ndarray, np.ndarray, np.ndarray]) -> np.ndarray:
    fixed, grams, owner = features
    out = weights[fixed].sum(axis=1)
    for k in range(weights.shape[1]):
        out[:, k] += np.bincount(owner, weights[grams, k], len(out))
    return out


def forward_backward(scores: np.ndarray, moves: np.ndarray, real: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each word's label probabilities, and the expected number of each transition.

    ``scores`` is chain x place x label; ``real`` tells the places that hold a
    word, which come first in each chain.
    """
    chains, places, labels = scores.shape
    step = np.exp(moves - moves.max())
    local = np.exp(scores - scores.max(axis=2, keepdims=True))
    ahead, back = np.empty_like(local), np.ones_like(local)
    for t in range(places):
        now = local[:, t] * (ahead[:, t - 1] @ step if t else 1)
        ahead[:, t] = now / now.sum(axis=1, keepdims=True)
    for t in range(places - 2, -1, -1):
        later = (local[:, t + 1] * back[:, t + 1]) @ step.T
        back[:, t] = np.where(real[:, t + 1, None], later / later.sum(axis=1, keepdims=True), 1)
    each = ahead * back
    each /= each.sum(axis=2, keepdims=True)
    pairs = np.zeros((labels, labels))
    for t in range(1, places):
        both = ahead[:, t - 1, :, None] * step * (local[:, t] * back[:, t])[:, None, :]
        pairs += (both / both.sum(axis=(1, 2), keepdims=True))[real[:, t]].sum(axis=0)
    return each, pairs


def fit(texts: list[tuple[str, str]], seed: int = 7) -> Model:
    """Learns from (text, language) pairs. Chains mix runs of several languages, as code-switched text does."""
    languages = sorted({lang for _, lang in texts})
    model = Model(languages, np.zeros((_FEATURES, len(languages))), np.zeros((len(languages),) * 2))
    words = next(slices(pa.array([t for t, _ in texts], pa.string()), ALNUM, 1 << 62), None)
    if words is None or not len(words.start):
        return Model([], model.weights, model.moves)
    label = np.repeat([languages.index(lang) for _, lang in texts], np.diff(words.rows))
    of = [np.flatnonzero(label == k) for k in range(len(languages))]
    of = [x for x in of if len(x)]
    random, line = np.random.default_rng(seed), []
    while sum(map(len, line)) < _CHAINS * CHAIN:
        own, n = of[random.integers(len(of))], int(random.integers(4, 40))
        at = int(random.integers(max(1, len(own) - n)))
        line.append(own[at : at + n])
    order = np.concatenate(line)[: _CHAINS * CHAIN]
    hashes = word_hashes(words)
    _, first, which = np.unique(hashes[order], return_index=True, return_inverse=True)
    fixed, grams, owner = _features(words, hashes, order[first])
    size = np.sqrt(fixed.shape[1] + np.bincount(owner, minlength=len(fixed)))[:, None]
    truth, which = label[order].reshape(-1, CHAIN), which.reshape(-1, CHAIN)
    squares, real = np.full(model.weights.shape, 1e-6), np.ones((_BATCH, CHAIN), bool)
    for _ in range(_EPOCHS):
        scores = _scores(model.weights, (fixed, grams, owner))
        for at in range(0, _CHAINS, _BATCH):
            w, y = which[at : at + _BATCH], truth[at : at + _BATCH]
            if at:
                scores = _scores(model.weights, (fixed, grams, owner))
            each, pairs = forward_backward(scores[w], model.moves, real)
            each = -each
            np.put_along_axis(each, y[..., None], np.take_along_axis(each, y[..., None], 2) + 1, 2)
            seen = np.stack([np.bincount(w.ravel(), each[..., k].ravel(), len(fixed)) for k in range(len(languages))], axis=1) / size
            slope = np.zeros_like(model.weights)
            for k in range(len(languages)):
                slope[:, k] = np.bincount(fixed.ravel(), np.repeat(seen[:, k], fixed.shape[1]), _FEATURES) + np.bincount(grams, seen[owner, k], _FEATURES)
            squares += slope**2
            model.weights[:] += _RATE * slope / np.sqrt(squares)
            moved = np.zeros_like(pairs)
            np.add.at(moved, (y[:, :-1].ravel(), y[:, 1:].ravel()), 1)
            model.moves[:] += _RATE * (moved - pairs) / (_BATCH * CHAIN / 10)
    return Model(languages, model.weights.astype(np.float32), model.moves.astype(np.float32))


def label_words(words: Words, model: Model) -> np.ndarray:
    """The language probabilities of each word."""
    hashes = word_hashes(words)
    _, first, which = np.unique(hashes, return_index=True, return_inverse=True)
    scores = _scores(model.weights, _features(words, hashes, first))[which]
    counts = np.diff(words.rows)
    chains = -(-counts // CHAIN)
    place = np.arange(len(hashes)) - np.repeat(words.rows[:-1], counts)
    chain = np.repeat(np.cumsum(chains) - chains, counts) + place // CHAIN
    block, real = np.zeros((int(chains.sum()), CHAIN, len(model.languages)), np.float32), np.zeros((int(chains.sum()), CHAIN), bool)
    block[chain, place % CHAIN], real[chain, place % CHAIN] = scores, True
    return forward_backward(block, model.moves, real)[0][chain, place % CHAIN]


def sample(docs: DataFrame, seed: int = 7) -> DataFrame:
    """text and lang of at most :data:`TEXTS_PER_LANGUAGE` texts of each language, chosen by a hash of their id."""
    named = docs.where(F.col("text").isNotNull() & F.col("lang").isNotNull())
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id", F.lit(seed)), "doc_id")
    ids = named.select("doc_id", "lang").withColumn("n", F.row_number().over(order)).where(F.col("n") <= TEXTS_PER_LANGUAGE)
    chosen = named.join(F.broadcast(ids.select("doc_id")), "doc_id", "left_semi")
    return chosen.select(F.substring("text", 1, CHARS_PER_TEXT).alias("text"), "lang")


def learn(docs: DataFrame) -> Model:
    """Learns every language that ``docs`` (doc_id, text, lang) names.

    One task fits the model on a :func:`sample`, which is bounded for each
    language; only the model reaches the driver.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts = sorted(pair for batch in batches for pair in zip(*batch.to_pydict().values(), strict=True))
        yield pa.RecordBatch.from_arrays([pa.array([pickle.dumps(tuple(fit(texts)))], pa.binary())], ["model"])

    made = sample(docs).repartition(1).mapInArrow(run, "model binary").first()
    # Without any text no task runs.
    return Model(*pickle.loads(made["model"])) if made else fit([])


def identify(docs: DataFrame, model: Model) -> DataFrame:
    """doc_id, lang_pred, score and sure for each document.

    score is the mean probability of that language over the words. sure is the
    mean of each word's likeliest language, so it is high for clean text in
    several languages too. ``und`` with score and sure 0 where the text is null or has no letter, or where no
    language was learned. An empty table gives an empty result.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = sent.value
        for batch in batches:
            named, score, sure = [UNKNOWN] * len(batch), np.zeros(len(batch)), np.zeros(len(batch))
            for words in slices(batch.column("text"), ALNUM) if model.languages else ():
                counts = np.diff(words.rows)
                if not len(words.start):
                    continue
                letters = np.concatenate([[0], np.cumsum(words.data >= 97)])
                spelled = letters[words.end] > letters[words.start]  # has a letter a-z or a character beyond ASCII
                each = np.where(spelled[:, None], label_words(words, model), 0)
                # The last column is the likeliest language's.
                total = np.zeros((len(words.start) + 1, each.shape[1] + 1))
                np.cumsum(np.column_stack([each, each.max(axis=1)]), axis=0, out=total[1:])
                total = total[words.rows[1:]] - total[words.rows[:-1]]
                known = np.cumsum(np.concatenate([[0], spelled]))
                known = known[words.rows[1:]] - known[words.rows[:-1]]
                plain = np.concatenate([[0], np.cumsum((words.data >= 97) & (words.data <= 122))])
                for row in np.flatnonzero((counts > 0) & (known > 0)).tolist():
                    at, a, b = words.first_row + row, words.start[words.rows[row]], words.end[words.rows[row + 1] - 1]
                    if plain[b] > plain[a] or any(map(str.isalpha, batch.column("text")[at].as_py())):
                        best = int(total[row, :-1].argmax())
                        named[at], score[at], sure[at] = model.languages[best], min(1.0, total[row, best] / known[row]), min(1.0, total[row, -1] / known[row])
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(named), pa.array(score), pa.array(sure)], ["doc_id", "lang_pred", "score", "sure"])

    key = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {key}, lang_pred string, score double, sure double")
