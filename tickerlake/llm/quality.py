"""Quality rules: hard limits on a text, then how much it resembles trusted text.

The second part compares two multinomials over hashed word n-grams, one counted
in trusted documents and one in the whole corpus. A document's score is its mean
log-likelihood ratio per n-gram, so length does not matter, and every document
is held to the same threshold.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerlake.operators.joins import broadcast_if_small

#: Hashed n-gram classes; also the most rows that the table of weights can have.
BUCKETS = 1 << 16
#: Added to a class's count in trusted text and to the count expected there, so that it takes some evidence to move a weight from 0.
SMOOTHING = 5.0
#: Documents below this mean log-likelihood ratio are not kept.
THRESHOLD = -0.1
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
REPEAT_WINDOW = 5

_SPACE = " \t\n\x0b\x0c\r"


def spaced_words(text: Column) -> Column:
    """The words between ASCII white space; null or blank text has none."""
    trimmed = F.btrim(F.coalesce(text, F.lit("")), F.lit(_SPACE))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, r"[ \t-\r]+"))


def _with_repeated_words(texts: DataFrame) -> DataFrame:
    """Adds n_repeat_words: how many ``words`` lie in a window of five words that the text holds twice or more.

    Each step is a column of its own, as an array expression used inside a
    lambda would be computed again for each element.
    """
    w = REPEAT_WINDOW
    words, n = F.col("words"), F.size("words") - w + 1
    hashes = F.transform(words, lambda x, i: F.xxhash64(x, *(F.get(words, i + k) for k in range(1, w))))
    texts = texts.withColumn("some", F.when(n > 1, F.size(F.array_distinct(F.slice(hashes, F.lit(1), n))) < n).otherwise(False))
    # Only in texts where two hashes agree are the windows themselves compared.
    window = F.transform(F.sequence(F.lit(0), n - 1), lambda i: F.struct(F.array_join(F.slice(words, i + 1, w), " ").alias("t"), i.alias("i")))
    texts = texts.withColumn("sorted", F.when(F.col("some"), F.sort_array(window)))

    def same(i: Column, j: Column) -> Column:
        return F.coalesce(F.get("sorted", i)["t"] == F.get("sorted", j)["t"], F.lit(False))

    again = F.filter("sorted", lambda x, i: same(i, i + 1) | F.when(i > 0, same(i, i - 1)).otherwise(False))
    texts = texts.withColumn("starts", F.sort_array(F.transform(again, lambda x: x["i"])))
    covered = F.aggregate(
        "starts",
        F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")),
        lambda a, i: F.struct((a["n"] + i + w - F.greatest(i, a["end"])).alias("n"), (i + w).alias("end")),
        lambda a: a["n"],
    )
    return texts.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0)).cast("long")).drop("some", "sorted", "starts")


def _lines_again(text: Column) -> Column:
    """How many lines with a word equal an earlier line of the text."""
    lines = F.filter(F.split(F.coalesce(text, F.lit("")), "\n"), lambda x: F.btrim(x, F.lit(_SPACE)) != "")
    return F.size(lines) - F.size(F.array_distinct(lines))


def base_rules(docs: DataFrame) -> DataFrame:
    """doc_id, the four counts that the hard limits look at, n_words and base_failed."""
    words = docs.select("doc_id", "text", spaced_words(F.col("text")).alias("words"))
    counts = _with_repeated_words(words).select(
        "doc_id",
        F.size("words").cast("long").alias("n_words"),
        F.char_length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.regexp_count(F.coalesce("text", F.lit("")), F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        _lines_again(F.col("text")).cast("long").alias("n_dup_lines"),
        "n_repeat_words",
    )
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    return counts.withColumn("base_failed", failed)


def _ngrams(docs: DataFrame, *keep: str) -> DataFrame:
    """A row for the hashed class of each word and of each pair of consecutive words."""
    words = docs.select(*keep, spaced_words(F.col("text")).alias("words"))
    pairs = words.select(*keep, F.explode(F.arrays_zip(F.col("words").alias("a"), F.slice("words", F.lit(2), F.greatest(F.size("words"), F.lit(1))).alias("b"))).alias("w"))
    # The last word starts no pair.
    both = F.when(F.col("w.b").isNull(), F.array(F.xxhash64("w.a"))).otherwise(F.array(F.xxhash64("w.a"), F.xxhash64("w.a", "w.b")))
    return pairs.select(*keep, F.explode(both).alias("h")).select(*keep, F.pmod("h", F.lit(BUCKETS)).cast("int").alias("bucket"))


def ngram_weights(docs: DataFrame, trusted: DataFrame) -> DataFrame:
    """The log-likelihood ratio of each n-gram class: bucket, weight. At most ``BUCKETS`` rows.

    ``trusted`` holds the doc_id of each trusted document. Without any, all weights are 0.
    A class's count in trusted text is compared with the count expected there from its
    share of the corpus, so a corpus of the same make-up gives the same weights at any size.
    """
    known = broadcast_if_small(trusted.select("doc_id").dropna().distinct().withColumn("t", F.lit(1)))
    counts = _ngrams(docs.join(known, "doc_id", "left"), "t").groupBy("bucket").agg(F.count("t").alias("target"), F.count("*").alias("corpus"))
    sums = counts.agg(F.sum("target"), F.sum("corpus")).first()
    if not sums[0]:
        return counts.select("bucket", F.lit(0.0).alias("weight"))
    ratio = (F.col("target") + SMOOTHING) / (F.col("corpus") * (sums[0] / sums[1]) + SMOOTHING)
    return counts.select("bucket", F.log(ratio).alias("weight"))


def quality(docs: DataFrame, trusted: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Judges every document of ``docs`` (doc_id, text).

    Adds to :func:`base_rules` score, the mean log-likelihood ratio (0 where
    there are no words), and kept: the hard limits hold and the score is at
    least ``threshold``. Null text counts as empty. An empty table gives an
    empty result.
    """
    weights = F.broadcast(ngram_weights(docs, trusted))
    scores = _ngrams(docs, "doc_id").join(weights, "bucket").groupBy("doc_id").agg(F.avg("weight").alias("score"))
    out = base_rules(docs).join(scores, "doc_id", "left")
    score = F.coalesce("score", F.lit(0.0))
    return out.withColumns({"score": score, "kept": ~F.col("base_failed") & (score >= threshold)})
