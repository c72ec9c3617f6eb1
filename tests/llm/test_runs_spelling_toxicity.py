"""Periodic runs, spelling variants and toxicity on small texts made up for these tests."""

from __future__ import annotations

import random

import numpy as np
import pytest

from tickerlake.llm import runs, spelling, toxicity
from tickerlake.llm.bytewords import mixed

SCHEMA = "doc_id long, text string, runs string, word string, score string"


def frame(spark, texts):
    """Texts with odd extra columns, whose names clash with those that the operators return."""
    return spark.createDataFrame([(i, t, "x", "y", "z") for i, t in enumerate(texts)], SCHEMA)


def plain_runs(words):
    """All runs by comparing every word with those at every distance."""
    found = {}
    for period in range(1, len(words) // runs.LEAST_TIMES + 1):
        at = 0
        while at + period < len(words):
            end = at
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end - at + period >= max(runs.LEAST_WORDS, runs.LEAST_TIMES * period):
                found.setdefault((at, end - at + period), period)
            at = end + 1
    return sorted((s, n, p) for (s, n), p in found.items())


def test_runs_of_random_repeating_words():
    chance = random.Random(1)
    for _ in range(300):
        texts = []
        for _ in range(chance.randint(1, 5)):
            words = []
            for _ in range(chance.randint(0, 5)):
                base = [chance.randrange(chance.choice([1, 2, 3, 50])) for _ in range(chance.choice([1, 2, 5, 8, 9, 14, 15, 23, 24, 37, 38]))]
                words += (base * 9)[: int(len(base) * chance.choice([0.5, 1, 3.9, 4, 4.2, 9]))]
            texts.append(words)
        hashes = mixed(np.array([w for t in texts for w in t], np.uint64) + np.uint64(1))
        found = runs.find_runs(hashes, np.concatenate([[0], np.cumsum([len(t) for t in texts])]))
        assert sorted(zip(*(f.tolist() for f in found), strict=True)) == [(i, *r) for i, t in enumerate(texts) for r in plain_runs(t)]


def test_collapsed_texts(spark):
    long = " ".join(f"w{i % 700}" for i in range(300_000))
    texts = [None, "", " \n", "a b", "a b " * 5 + "end", "é " * 6, "é " * 5, long, long]
    found = {r["doc_id"]: r for r in runs.collapse_runs(frame(spark, texts)).collect()}
    assert len(found) == len(texts)
    assert [found[i]["collapsed"] for i in range(7)] == ["", "", "", "a b", "a b end", "é", "é é é é é"]
    assert [tuple(r) for r in found[4]["runs"]] == [(0, 10, 2)] and found[6]["runs"] == []
    assert found[7]["collapsed"] == found[8]["collapsed"] == " ".join(f"w{i}" for i in range(700))
    assert runs.collapse_runs(frame(spark, [])).count() == 0


def one_apart(a, b):
    """Whether one inserted, deleted or replaced letter turns ``a`` into ``b``."""
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def test_spelling_variants(spark):
    chance = random.Random(2)
    words = ["".join(chance.choice("abé") for _ in range(chance.randint(4, 7))) for _ in range(150)]
    counts = {w: chance.choice([1, 2, 3, 4, 8, 20]) for w in words} | {"zzzzz": 3, "zzzzy": 8, "zzzyy": 20}
    texts = [None, "", "…!", " ".join(w.replace("a", "A") for w, n in counts.items() for _ in range(n))]
    known = {w: n for w, n in counts.items() if n >= 3 and len(w) >= 5}
    near = {w: sorted((-n, v) for v, n in known.items() if one_apart(w, v)) for w in known}
    form = {w: near[w][0][1] if near[w] and -near[w][0][0] >= 2 * n else None for w, n in known.items()}

    def root(word):
        return root(form[word]) if form[word] else word

    found = {r["word"]: (r["n"], r["n_near"], r["form"], r["form_n"], r["root"]) for r in spelling.spelling_variants(frame(spark, texts)).collect()}
    assert found == {w: (n, len(near[w]), form[w], known.get(form[w]), root(w)) for w, n in known.items()}
    assert found["zzzzz"][2:] == ("zzzzy", 8, "zzzyy")
    assert spelling.spelling_variants(frame(spark, [])).count() == 0


def test_words_of_long_texts_are_counted_whole(spark):
    text = "Straße und weiter " * 200_000
    assert {r["word"]: r["n"] for r in spelling.word_counts(frame(spark, [text, text])).collect()} == dict.fromkeys(["straße", "und", "weiter"], 400_000)


@pytest.fixture(scope="module")
def labelled():
    chance = random.Random(3)
    syllables = ["ba", "do", "ki", "lu", "me", "so", "ta", "vi"]

    def text(toxic):
        words = ["".join(chance.choices(syllables, k=chance.randint(1, 4))) for _ in range(60)]
        # The invented insults stand for real ones.
        return " ".join([*words, *(chance.choices(["grumpfhead", "zwockel"], k=2) if toxic else [])])

    return [(text(i % 4 == 0), int(i % 4 == 0)) for i in range(400)]


def test_toxicity_of_unseen_texts(spark, labelled):
    rows = [*labelled[:300], ("unlabelled", None), (None, 0)]
    model = toxicity.fit(spark.createDataFrame(rows, "text string, toxic int"))
    unseen = labelled[300:]
    found = {r["doc_id"]: r["score"] for r in toxicity.score(frame(spark, [t for t, _ in unseen] + [None, ""]), model).collect()}
    right = sum((found[i] >= 0.5) == bool(toxic) for i, (_, toxic) in enumerate(unseen))
    assert right >= 98 and found[100] == found[101] < 0.5
    assert toxicity.score(frame(spark, []), model).count() == 0


@pytest.mark.parametrize("label,expected", [(0, 0.0), (1, 1.0), (None, 0.0)])
def test_toxicity_with_at_most_one_label(spark, label, expected):
    model = toxicity.fit(spark.createDataFrame([("some words here", label)], "text string, toxic int"))
    assert abs(toxicity.score(frame(spark, ["some words here"]), model).first()["score"] - expected) < 1e-9


def test_ngrams_of_long_texts_do_not_depend_on_the_cuts(monkeypatch):
    text = " ".join(f"wort{'abcdefghij'[i % 10] * (i % 13)}" for i in range(3000))
    whole = toxicity.ngrams(text)
    monkeypatch.setattr(toxicity, "_PIECE", 50)
    assert np.array_equal(toxicity.ngrams(text), whole)
    assert len(toxicity.ngrams("x" * 300)) == len(toxicity.ngrams("x" * 30)) > 0
