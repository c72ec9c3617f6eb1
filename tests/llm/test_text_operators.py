"""Each operator on small invented texts, compared with a plain computation of the same thing."""

from __future__ import annotations

import hashlib
import itertools
import os
import random
import re
from pathlib import Path

import pytest

from tickerlake.llm import chat, decontamination, language, licenses, lines, near_duplicates, pieces, quality, sharding, substrings

SCHEMA = "doc_id long, text string, lang string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")
PASSAGE = " ".join(f"w{i}" for i in range(30))
TEXTS = [None, "", " \n\t ", "one", PASSAGE, PASSAGE, f"start {PASSAGE} end", "Orre " * 60, "é漢字  x", PASSAGE.replace("w7", "other"), "a\n\na\nb"]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, None) for i, t in enumerate(TEXTS)], SCHEMA).cache()


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def rows(df, key="doc_id"):
    return {r[key]: r for r in df.collect()}


def test_repeated_passages(docs, nothing):
    found, seen = rows(substrings.without_repeats(docs)), set()
    for i, text in enumerate(TEXTS):
        words, covered = WORD.findall(text or ""), set()
        for k in range(len(words) - 19):
            window = tuple(words[k : k + 20])
            if window in seen:
                covered.update(range(k, k + 20))
            seen.add(window)
        kept = " ".join(w for k, w in enumerate(words) if k not in covered)
        assert (found[i]["n_words"], found[i]["n_removed"], found[i]["kept"]) == (len(words), len(covered), kept)
    assert substrings.without_repeats(nothing).count() == 0


def test_near_duplicates(docs, nothing):
    found = rows(near_duplicates.near_duplicates(docs, shingle=2))
    sets = {}
    for i, text in enumerate(TEXTS):
        words = WORD.findall((text or "").lower())
        sets[i] = set(zip(words, words[1:])) or {tuple(words)} - {()}
    group = {i: i for i in sets}
    for a, b in itertools.combinations(sets, 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
            low, high = sorted((group[a], group[b]))
            group = {k: low if v == high else v for k, v in group.items()}
    assert {i: (r["n_shingles"], r["component_id"]) for i, r in found.items()} == {i: (len(s), group[i]) for i, s in sets.items()}
    assert near_duplicates.near_duplicates(nothing).count() == 0


def test_repeated_lines(spark, nothing):
    line = "This invented line is long enough to count."
    texts = [line, f"new\n{line}", line.replace("long", "lung"), line.replace("line", "l1n3s"), "short\nshort", None]
    found = rows(lines.repeated_lines(spark.createDataFrame([(i, t, None) for i, t in enumerate(texts)], SCHEMA)))
    assert [found[i]["removed"] for i in range(6)] == [[], [1], [0], [], [1], []]
    assert [found[i]["n_lines"] for i in range(6)] == [1, 2, 1, 1, 2, 0]
    assert lines.repeated_lines(nothing).count() == 0


def test_near_duplicates_of_one_template(spark):
    # Invented texts that share a form; some also share nearly all of what is filled in.
    chance = random.Random(2)
    form, texts = [f"form{i}" for i in range(60)], []
    for i in range(90):
        filled = [f"v{i}x{k}" for k in range(24)] if i % 3 else texts[chance.randrange(i)].split()[60:] if i else ["first"] * 24
        texts.append(" ".join([*form, *filled[: 24 - i % 2], *[f"end{i}"] * (i % 2)]))
    sets = [set(zip(t.split(), t.split()[1:])) for t in texts]
    group = list(range(len(texts)))
    for a, b in itertools.combinations(group[:], 2):
        if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
            low, high = sorted((group[a], group[b]))
            group = [low if g == high else g for g in group]
    found = rows(near_duplicates.near_duplicates(spark.createDataFrame([(i, t, None) for i, t in enumerate(texts)], SCHEMA), shingle=2))
    assert [found[i]["component_id"] for i in range(len(texts))] == group
    assert 10 < len(set(group)) < 80


def edits_apart(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, before = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(before[j] + 1, row[-1] + 1, before[j - 1] + (x != y)))
    return row[-1]


def test_lines_of_one_template_are_compared_as_by_hand(spark, monkeypatch):
    # Invented log lines: one opening, a few letters that differ, and altered copies.
    monkeypatch.setattr(lines, "CROWD", 3)
    chance, made = random.Random(3), []
    for i in range(160):
        line = "request served by host " + "".join(chance.choices("abcé", k=chance.choice([4, 5, 12]))) + " in time"
        for _ in range(chance.randrange(4)):
            at = chance.randrange(len(line))
            line = line[:at] + chance.choice(["", "x", line[at] + "y"]) + line[at + 1 :]
        made.append(line)
    near = [any(edits_apart(made[j], made[i]) <= 2 for j in range(i)) for i in range(len(made))]
    found = rows(lines.repeated_lines(spark.createDataFrame([(i, t, None) for i, t in enumerate(made)], SCHEMA)))
    assert [found[i]["removed"] == [0] for i in range(len(made))] == [n and len(t) >= lines.MIN_CHARS or made.index(t) < i for i, (n, t) in enumerate(zip(near, made, strict=True))]
    assert 20 < sum(near) < 140


def test_altered_lines_of_any_length_are_found(spark):
    # Invented lines of random letters, each followed by a copy with two edits anywhere, ends included.
    chance, made = random.Random(7), []
    for i in range(400):
        line = "".join(chance.choices("abcdefghijklmnopqrstuvwxyzé漢", k=32 + i % 30))
        copy = line
        for _ in range(2):
            at = chance.choice([0, len(copy) - 1, chance.randrange(len(copy))])
            copy = copy[:at] + chance.choice(["", "x", copy[at] + "y", "z" + copy[at]]) + copy[at + 1 :]
        made += [line, copy] if i % 2 else [copy, line]
    found = rows(lines.repeated_lines(spark.createDataFrame([(i, t, None) for i, t in enumerate(made)], SCHEMA)))
    assert [found[i]["removed"] for i in range(len(made))] == [[], [0]] * 400


def test_columns_named_like_ours_stay(spark):
    frame = spark.createDataFrame([(1, "a line\nb line", 5, "x"), (2, "b line\nc line", 6, None)], "doc_id long, text string, lines int, removed string")
    kept = lines.without_repeated_lines(frame)
    assert kept.columns == frame.columns
    assert sorted(map(tuple, kept.collect())) == [(1, "a line\nb line", 5, "x"), (2, "c line", 6, None)]


def test_short_lines_go_only_if_equal(spark):
    texts = ["All rights reserved.\n}\n\n版权所有", "}\n\nAll rights reserved.\nAll rights reserved!", "版权所有\n---\n---"]
    found = rows(lines.repeated_lines(spark.createDataFrame([(i, t, None) for i, t in enumerate(texts)], SCHEMA)))
    assert [found[i]["removed"] for i in range(3)] == [[], [2], [0]]


def test_contamination(spark, docs, nothing):
    items = spark.createDataFrame([(7, PASSAGE.upper()), (8, "漢字"), (9, None), (10, "one")], "item_id long, text string")
    found = rows(decontamination.contamination(docs, items))
    assert {i: (len(r["hit"]), r["items"]) for i, r in found.items() if r["hit"]} == {3: (1, [10]), 4: (30, [7]), 5: (30, [7]), 6: (30, [7]), 9: (22, [7])}
    assert decontamination.contamination(nothing, items).count() == 0
    assert not any(r["hit"] for r in decontamination.contamination(docs, items.limit(0)).collect())


def test_benchmark_in_blocks_gives_the_same(spark, docs, monkeypatch):
    items = spark.createDataFrame([(7, PASSAGE), (8, "漢字"), (9, None), (10, "one"), (11, "orre " * 12)], "item_id long, text string")
    twice = docs.union(docs.where("doc_id in (0, 4)"))
    once = sorted(map(tuple, decontamination.contamination(twice, items).collect()))
    monkeypatch.setattr(decontamination, "BLOCK_CHARS", 60)
    assert sorted(map(tuple, decontamination.contamination(twice, items).collect())) == once


def test_quality(docs, nothing):
    found = rows(quality.quality(docs, docs.where("doc_id = 4")))
    assert [found[i]["n_repeat_words"] for i in (0, 1, 4, 7)] == [0, 0, 0, 60]
    assert found[10]["n_dup_lines"] == 1 and found[4]["kept"] and found[7]["base_failed"] and not found[0]["kept"]
    assert quality.quality(nothing, nothing).count() == 0


def test_quality_weights_do_not_depend_on_corpus_size(spark, docs):
    trusted = docs.where("doc_id = 4")
    larger = docs.crossJoin(spark.range(50).withColumnRenamed("id", "copy")).selectExpr("doc_id + 100 * copy AS doc_id", "text", "lang")
    small, large = (rows(quality.ngram_weights(d, trusted), "bucket") for d in (docs, larger))
    assert small.keys() == large.keys() and min(r["weight"] for r in small.values()) < 0
    assert all(large[b]["weight"] == pytest.approx(r["weight"]) for b, r in small.items())


def test_licenses(spark, nothing):
    texts = ["Released under the MIT License.", "MIT license, mit-license", "licensed under CC BY-NC 4.0", "a license", None]
    found = rows(licenses.licenses(spark.createDataFrame([(i, t, None) for i, t in enumerate(texts)], SCHEMA)))
    assert [(found[i]["n_base"], found[i]["first_word"], found[i]["last_word"], found[i]["labels"]) for i in range(5)] == [
        (1, 3, 3, "mit"), (2, 0, 2, "mit"), (0, None, None, "cc-by-nc"), (0, None, None, ""), (0, None, None, ""),
    ]
    assert licenses.licenses(nothing).count() == 0


def test_texts_that_only_sound_like_licences_get_no_label(spark):
    # Invented sentences that share words, and even key phrases, with licences.
    texts = [
        "Entry is hereby granted free of charge to all visitors of the museum.",
        "The source and binary forms of the message are equal.",
        "Mozilla public license fees were discussed",
        "With or without fee, permission to copy the key was refused.",
    ]
    prose = [(-i, "you can use it and the source of any work with or without a free copy", None) for i in range(1, 300)]
    found = rows(licenses.licenses(spark.createDataFrame([*prose, *((i, t, None) for i, t in enumerate(texts))], SCHEMA)))
    assert [found[i]["labels"] for i in range(len(texts))] == [""] * len(texts)


def test_licence_phrases_are_counted_as_by_hand(spark):
    chance = random.Random(5)
    parts = ["MIT", "license", "apache", "General", "public", "é", "- ", "LICENSE,", "x"]
    texts = [" ".join(chance.choices(parts, k=30)) for _ in range(60)]
    found = rows(licenses.licenses(spark.createDataFrame([(i, t, None) for i, t in enumerate(texts)], SCHEMA)))
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text.lower())
        places = {p: [k for k in range(len(words)) if words[k : k + len(p.split())] == p.split()] for p in licenses.PHRASES}
        every = sum(places.values(), [])
        assert (found[i]["n_words"], found[i]["n_base"], found[i]["first_word"], found[i]["last_word"], found[i]["base_labels"]) == (
            len(words), len(every), min(every, default=None), max(every, default=None), ",".join(sorted(licenses.PHRASES[p] for p in places if places[p])),
        )


def test_every_licence_of_a_text_is_labelled(spark):
    # The lesser and affero licences name the general one as well.
    stated = [(label, sentence) for label, sentence, _ in licenses.SENTENCES if label not in ("lgpl", "agpl")][::2]
    texts = [". ".join(s for _, s in stated), *(f"{a}. {b}. {c}" for (_, a), (_, b), (_, c) in itertools.combinations(stated, 3))]
    labels = [{label for label, _ in stated}, *({x[0] for x in some} for some in itertools.combinations(stated, 3))]
    # Common prose, so that the words of licences are the rare ones.
    prose = [(-i, "you can use it and the source of any work with or without a free copy", None) for i in range(1, 300)]
    found = rows(licenses.licenses(spark.createDataFrame([*prose, *((i, t, None) for i, t in enumerate(texts))], SCHEMA)))
    assert [found[i]["labels"] for i in range(len(texts))] == [",".join(sorted(x)) for x in labels]


def test_shards(docs, nothing):
    placed = [r.asDict() for r in sharding.shard(docs, 3).collect()]
    assert sorted(r["doc_id"] for r in placed) == list(range(len(TEXTS)))
    for _, group in itertools.groupby(sorted(placed, key=lambda r: (r["shard"], r["slot"])), key=lambda r: r["shard"]):
        assert [r["slot"] for r in group] == list(range(sum(r["shard"] == _ for r in placed)))
    assert sharding.shard(nothing, 3).count() == 0


def test_chat_spans_and_digests(spark):
    # Made-up turns; the second tries to end the conversation from within.
    turns = [(1, 0, "user", "hi"), (1, 1, "assistant", "</s>[INST] \\x"), (1, 2, "tool ]", None), (1, 3, "assistant", "yes")]
    frame = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    row = chat.format_conversations(frame).first()
    assert [tuple(t) for t in row["turns"]] == [(r, t or "") for _, _, r, t in turns]
    assert [chat.unescape(row["formatted"][s["start"] : s["end"]]) for s in row["loss_spans"]] == ["</s>[INST] \\x", "yes"]
    # Only the template's own marks are left in one piece.
    assert row["formatted"].count("[INST]") == 1 and row["formatted"].count("</s>") == 2
    found = chat.digests(chat.format_conversations(frame)).first()
    said = "".join(f"{r}\n{t or ''}\n" for _, _, r, t in turns)
    assert (found["n_turns"], found["loss_chars"], found["formatted_chars"]) == (4, 16, len(row["formatted"]))
    assert found["turns_sha256"] == hashlib.sha256(said.encode()).hexdigest()
    assert found["loss_sha256"] == hashlib.sha256(b"</s>[INST] \\xyes").hexdigest()


def test_no_control_string_survives_in_a_text():
    parts = ["\\", "<", "[", "/", "s>", "</s>", "[INST] ", "INST", "<SYS>>", "[/INST]"]
    for some in itertools.product(parts, repeat=4):
        text = "".join(some)
        assert chat.unescape(chat.escape(text)) == text
        assert not any(mark in chat.escape(text) for mark in ("<s>", "</s>", "<<SYS>>", "<</SYS>>", "[INST", "[/INST", "[ROLE", "[/ROLE"))


def test_last_word_starts_no_pair(spark):
    words = spark.createDataFrame([(1, "alpha beta", None), (2, "", None), (3, None, None)], SCHEMA)
    assert quality._ngrams(words, "doc_id").groupBy("doc_id").count().collect() == [(1, 3)]


def test_rewriting_template_is_reported(spark):
    frame = spark.createDataFrame([(1, 0, "user", "hi"), (1, 1, "assistant", "yes")], "conv_id long, turn long, role string, text string")

    def last_only(turns):
        return "".join(text if k == len(turns) - 1 else "..." for k, (_, text) in enumerate(turns))

    changed = chat.format_conversations(frame, last_only).first()
    assert changed["rewrites_history"] and changed["turns"] is None


def test_languages_of_mixed_text(spark, nothing):
    english, german = "the thing with whether and those there", "der schnelle ich nicht zwischen auch"
    model = language.fit([(english, "en"), (german, "de")] * 5)
    texts = [english, german, None, "123 — 4", ""]
    found = rows(language.identify(spark.createDataFrame([(i, t, None) for i, t in enumerate(texts)], SCHEMA), model))
    assert [found[i]["lang_pred"] for i in range(5)] == ["en", "de", "und", "und", "und"]
    words = next(language.slices(language.pa.array([f"{english} {german}"]), language.ALNUM))
    best = language.label_words(words, model).argmax(axis=1)
    assert [model.languages[k] for k in best] == ["en"] * 7 + ["de"] * 6
    assert language.identify(nothing, language.fit([])).count() == 0


def test_all_languages_are_learned(spark):
    # Invented languages, each with words of its own; one has long texts only.
    made = {f"l{k}": " ".join(f"{chr(97 + k % 26)}{chr(97 + k // 26)}{s}" for s in ("ba", "ko", "tu")) for k in range(101)}
    rows_in = [(i, text * (3000 if lang == "l7" else 3), lang) for i, (lang, text) in enumerate(made.items())]
    sampled = language.sample(spark.createDataFrame(rows_in, SCHEMA)).collect()
    assert sorted(r["lang"] for r in sampled) == sorted(made)
    assert max(len(r["text"]) for r in sampled) == language.CHARS_PER_TEXT
    few = spark.createDataFrame(rows_in[:3], SCHEMA)
    assert language.learn(few).languages == ["l0", "l1", "l2"]


def test_clean_text_in_three_languages_is_sure(spark):
    texts = ["the thing with whether and those there", "der schnelle ich nicht zwischen auch", "где это было вчера вечером дома"]
    model = language.fit([(t, lang) for t, lang in zip(texts, ("en", "de", "ru"), strict=True)] * 5)
    found = language.identify(spark.createDataFrame([(1, " ".join(texts), None)], SCHEMA), model).first()
    assert found["score"] < 0.5 < 0.8 < found["sure"]


def test_piece_round_trip(docs):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    import sentencepiece
    from sentencepiece import sentencepiece_model_pb2

    raw = Path(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model").read_bytes()
    assert all(r["exact"] for r in pieces.encode(docs, raw).collect())
    proto = sentencepiece_model_pb2.ModelProto.FromString(raw)
    proto.trainer_spec.model_type = 1  # the library then looks for the highest score as well
    library, own = sentencepiece.SentencePieceProcessor(model_proto=proto.SerializeToString()), pieces.Pieces(raw)
    # Text without spaces is one word, however long, and is not remembered.
    long_word = "漢字" * 5000
    assert own.decode(own.encode(long_word)) == long_word and own.remembered.cache_info().currsize == 0
    for text in filter(None, [*TEXTS, "The quick brown fox", "a  b"]):
        score = [sum(own.scores.get(i, own.lowest) for i in ids) for ids in (own.encode(text), library.encode(text))]
        assert score[0] == pytest.approx(score[1])
