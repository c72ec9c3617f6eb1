"""Finds licence statements in texts with a positional index of rare words.

Each licence is given by sentences that state it. The rarest words of each
sentence are looked up in that index; words that stand at the same distance from each
other as in the sentence agree on where the sentence would begin. Enough
agreement makes a candidate, which counts only if the licence's key phrase
stands in the text.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Phrases that name a licence outright, and the label for each.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

#: (label, a sentence of the licence's text or usual notice, the key phrase that must stand in the text)
SENTENCES = [
    ("mit", "released under the mit license", "mit license"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files", "hereby granted free of charge"),
    ("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted", "with or without fee"),
    ("apache", "licensed under the apache license version 2 0", "apache license"),
    ("gpl", "licensed under the gnu general public license version 3", "general public license"),
    ("gpl", "you can redistribute it and or modify it under the terms of the gnu general public license", "general public license"),
    ("lgpl", "you can redistribute it and or modify it under the terms of the gnu lesser general public license", "gnu lesser general public license"),
    ("agpl", "you can redistribute it and or modify it under the terms of the gnu affero general public license", "gnu affero general public license"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted", "source and binary forms"),
    ("zlib", "this software is provided as is without any express or implied warranty in no event will the authors be held liable", "express or implied warranty"),
    ("mpl", "subject to the terms of the mozilla public license v 2 0", "mozilla public license"),
    ("epl", "made available under the terms of the eclipse public license", "eclipse public license"),
    ("unlicense", "this is free and unencumbered software released into the public domain", "unencumbered software"),
    ("cc0", "waived all copyright and related or neighboring rights to this work", "related or neighboring rights"),
    ("cc-by", "cc by 4 0", "cc by 4"),
    ("cc-by-sa", "cc by sa 4 0", "cc by sa"),
    ("cc-by-nc", "cc by nc 4 0", "cc by nc"),
    ("cc-by-nd", "cc by nd 4 0", "cc by nd"),
    ("cc-by", "creative commons attribution 4 0 international license", "creative commons attribution 4"),
    ("cc-by-sa", "creative commons attribution sharealike 4 0 international license", "creative commons attribution sharealike"),
    ("cc-by-nc", "creative commons attribution noncommercial 4 0 international license", "creative commons attribution noncommercial"),
]

#: How many of its rarest words are looked up for each licence sentence.
RAREST = 12
#: Part of a sentence's looked-up words that must stand in place. Words that the text lacks count as missing.
AGREEMENT = 0.75

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_GAPS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def plain_words(text: Column) -> Column:
    """Runs of digits, letters a-z and non-ASCII characters of lower-cased text; null has none."""
    return F.array_remove(F.split(text, _GAPS), "")


def _places(words: Column, phrase: str) -> Column:
    """The word positions at which the phrase stands."""
    parts = phrase.split()
    at = F.sequence(F.lit(0), F.greatest(F.size(words) - len(parts), F.lit(0)))

    def stands(i: Column) -> Column:
        found = F.get(words, i) == parts[0]
        for k, part in enumerate(parts[1:], 1):
            found = found & (F.get(words, i + k) == part)
        return F.coalesce(found, F.lit(False))

    return F.filter(at, stands)


def licenses(docs: DataFrame) -> DataFrame:
    """Licence labels for every document of ``docs`` (doc_id, text).

    Returns doc_id, n_words, n_base (places of :data:`PHRASES`), first_word and
    last_word (where the first and last of them start, null without any),
    base_labels, labels and score, the best agreement with a licence sentence.
    Labels are distinct, sorted and joined by commas, or empty. Null text is
    empty; an empty table gives an empty result.
    """
    vocabulary = sorted({w for _, sentence, _ in SENTENCES for w in sentence.split()})
    text = F.coalesce("text", F.lit(""))
    # lower() also changes letters beyond ASCII; that can only add texts to those looked at closely.
    words = docs.select("doc_id", "text", plain_words(F.lower(text)).alias("words"))
    seen = F.array_intersect(F.lit(vocabulary), "words")
    found = words.select("doc_id", "text", F.size("words").cast("long").alias("n_words"), seen.alias("seen"))

    # At most one row for each licence word, plus the number of documents.
    counts = dict(found.select(F.explode(F.concat("seen", F.array(F.lit("")))).alias("w")).groupBy("w").count().collect())
    everything = counts.pop("", 0)
    rarity = {w: math.log((1 + everything) / (1 + counts.get(w, 0))) for w in vocabulary}
    ranked = sorted(vocabulary, key=lambda w: (-rarity[w], w))

    # A sentence needs its own rarest words, so a text without any of these can't match one.
    rarest = [sorted(set(sentence.split()), key=ranked.index)[:RAREST] for _, sentence, _ in SENTENCES]
    index = [(w, n, at) for n, (_, sentence, _) in enumerate(SENTENCES) for at, w in enumerate(sentence.split()) if w in rarest[n]]
    needed = sorted({w for _, sentence, key in SENTENCES for w in [min(key.split(), key=ranked.index)]} | {"license"})
    near = docs.where(F.lower("text").rlike(rf"(?:^|[\x00-\x2F\x3A-\x60\x7B-\x7F])(?:{"|".join(needed)})(?:$|[\x00-\x2F\x3A-\x60\x7B-\x7F])"))
    near = near.select("doc_id", plain_words(F.translate("text", _UPPER, _LOWER)).alias("words"))
    near = near.withColumn("rare", F.array_intersect(F.lit(sorted({w for w, _, _ in index})), "words"))

    postings = F.broadcast(docs.sparkSession.createDataFrame(index, "word string, sentence int, place int"))
    hits = near.select("doc_id", "rare", F.posexplode("words").alias("at", "word")).where(F.array_contains("rare", F.col("word")))
    votes = hits.join(postings, "word").groupBy("doc_id", "sentence", (F.col("at") - F.col("place")).alias("begin"))
    wanted = F.lit([sum(n == at for _, at, _ in index) for n in range(len(SENTENCES))])
    votes = votes.agg(F.count_distinct("at").alias("agree")).withColumn("share", F.col("agree") / F.get(wanted, F.col("sentence"))).where(F.col("share") >= AGREEMENT)
    best = votes.groupBy("doc_id").agg(F.collect_set("sentence").alias("sentences"), F.max("share").alias("score"))

    joined = F.concat(F.lit(" "), F.array_join("words", " "), F.lit(" "))
    own = F.array(*(F.when(F.array_contains("sentences", n) & joined.contains(f" {key} "), F.lit(label)) for n, (label, _, key) in enumerate(SENTENCES)))
    near = near.join(best, "doc_id", "left").withColumns({f"p{n}": _places(F.col("words"), p) for n, p in enumerate(PHRASES)})
    places = F.concat(*(F.col(f"p{n}") for n in range(len(PHRASES))))
    base = F.array_compact(F.array(*(F.when(F.size(f"p{n}") > 0, F.lit(label)) for n, label in enumerate(PHRASES.values()))))
    near = near.select("doc_id", "score", places.alias("places"), base.alias("base"), F.array_compact(own).alias("own"))

    def listed(labels: Column) -> Column:
        return F.coalesce(F.array_join(F.array_sort(F.array_distinct(labels)), ","), F.lit(""))

    return found.select("doc_id", "n_words").join(near, "doc_id", "left").select(
        "doc_id",
        "n_words",
        F.when(F.col("places").isNull(), 0).otherwise(F.size("places")).cast("long").alias("n_base"),
        F.array_min("places").cast("long").alias("first_word"),
        F.array_max("places").cast("long").alias("last_word"),
        listed(F.col("base")).alias("base_labels"),
        listed(F.concat("base", "own")).alias("labels"),
        F.coalesce("score", F.lit(0.0)).alias("score"),
    )
