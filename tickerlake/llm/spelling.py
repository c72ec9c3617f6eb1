"""Groups spelling variants: words one letter apart, each led to its most frequent form.

All words form a trie read forwards and one read backwards. Whatever stands
before and after a letter is a node in each of them, so two words that differ in
that letter alone share the same pair of nodes, and so does the word without the
letter. A pair's group holds at most one word for each letter and one without,
so groups stay small however many words there are.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickerlake.session import checkpointed

#: Words have at least so many letters and stand at least so often in the corpus.
LEAST_LETTERS = 5
LEAST_COUNT = 3
#: A word's form is at least so many times as frequent.
FORM_TIMES = 2

#: Runs of letters in Latin-1, after A-Z are lower-cased.
_WORD = re.compile(rb"[a-z\xc0-\xff]+")
_GAP = re.compile(rb"[^a-z\xc0-\xff]")
#: Longer texts are read in parts of about this many characters, cut between words.
_PART = 1 << 20
#: A task hands on its counts when it has so many different words.
_HELD = 200_000


def word_counts(docs: DataFrame) -> DataFrame:
    """word and n for each run of the letters A-Z, a-z and U+00C0 to U+00FF in ``docs`` (text); only A-Z are lower-cased.

    Null and empty texts have no words. Each row counts, repeated ones too.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[bytes] = Counter()

        def held() -> pa.RecordBatch:
            words = pa.array([w.decode("latin-1") for w in counts], pa.string())
            return pa.RecordBatch.from_arrays([words, pa.array(counts.values(), pa.int64())], ["word", "n"])

        for batch in batches:
            for text in batch["text"]:
                # Every letter is one byte here; bytes.lower() changes A-Z alone.
                letters = (text.as_py() or "").encode("latin-1", "replace").lower()
                at = 0
                while at < len(letters):
                    gap = _GAP.search(letters, at + _PART)
                    end = gap.start() if gap else len(letters)
                    counts.update(_WORD.findall(letters, at, end))
                    at = end
                if len(counts) >= _HELD:
                    yield held()
                    counts.clear()
        yield held()

    return docs.select("text").mapInArrow(run, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def near_words(words: DataFrame) -> DataFrame:
    """word, n_near and near, for each of ``words`` (word, n) with a word one letter apart.

    One letter apart means one inserted, deleted or replaced code point. n_near
    counts such words; near is the most frequent of them, with its n (ties: the
    smallest in code-point order).
    """
    place, size = F.col("i"), F.char_length("word")
    # A node's number is a hash of the letters that lead to it. It is the same in every task and at every try,
    # and a pair of numbers has 128 bits, so different pairs are not mixed up.
    before = F.xxhash64(F.substring("word", F.lit(1), place))

    def node_after(skipped: int):
        return F.xxhash64(F.reverse(F.substring("word", place + 1 + skipped, size)))

    # Of equal neighbouring letters only the first counts as left out: leaving out another gives the same word.
    first = (place == 0) | (F.substring("word", place + 1, F.lit(1)) != F.substring("word", place, F.lit(1)))
    skip = F.struct(node_after(1).alias("after"), F.lit(1).alias("skips"), first.cast("int").alias("first"))
    whole = F.struct(node_after(0).alias("after"), F.lit(0).alias("skips"), F.lit(0).alias("first"))
    places = words.withColumn("i", F.explode(F.sequence(F.lit(0), size)))
    posts = places.withColumn("post", F.explode(F.when(place < size, F.array(skip, whole)).otherwise(F.array(whole))))
    posts = posts.select("word", "n", before.alias("before"), "post.*")
    group = Window.partitionBy("before", "after")
    ranked = group.orderBy(F.col("n").desc(), "word").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    this = F.struct("n", "word")
    found = posts.select(
        "word",
        F.when(F.col("skips") == 1, F.sum("skips").over(group) - 1 + F.col("first") * (F.count("*").over(group) - F.sum("skips").over(group)))
        .otherwise(F.sum("first").over(group))
        .alias("n_near"),
        F.first(this).over(ranked).alias("best"),
        F.nth_value(this, 2).over(ranked).alias("second"),
    )
    # The word itself may lead its group; then the next one is its best neighbour.
    near = F.when(F.col("best.word") == F.col("word"), F.col("second")).otherwise(F.col("best"))
    found = found.select("word", "n_near", near.alias("near")).where("near is not null")
    best = F.min(F.struct((-F.col("near.n")).alias("n"), F.col("near.word").alias("word"))).alias("b")
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best).select(
        "word", "n_near", F.struct((-F.col("b.n")).alias("n"), F.col("b.word").alias("word")).alias("near")
    )


def _roots(forms: DataFrame) -> DataFrame:
    """word and root, the last word reached by following ``forms`` (word, form), for each word in it.

    Each step doubles the distance covered. Forms double in frequency, so a
    chain has fewer than 64 words and six steps are enough.
    """
    led = checkpointed(forms.select("word", F.col("form").alias("root")))
    while True:
        onward = led.select(F.col("word").alias("root"), F.col("root").alias("further"))
        led = checkpointed(led.join(onward, "root", "left").select("word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")))
        if led.where("moved").isEmpty():
            return led.select("word", "root")
        led = led.drop("moved")


def spelling_variants(docs: DataFrame) -> DataFrame:
    """The frequent words of ``docs`` (text), each with its likely standard form.

    Returns word, n, n_near (words one letter apart), form (the most frequent of
    these, if at least ``FORM_TIMES`` as frequent as the word, else null), form_n
    and root (the last form reached from word to word; the word itself without a
    form). Whole texts are read, however long. Other columns are ignored, and a
    corpus without frequent words gives an empty table.
    """
    counted = word_counts(docs).where((F.col("n") >= LEAST_COUNT) & (F.char_length("word") >= LEAST_LETTERS))
    words = checkpointed(counted)
    formed = F.col("near.n") >= FORM_TIMES * F.col("n")
    found = words.join(near_words(words), "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(formed, F.col("near.word")).alias("form"), F.when(formed, F.col("near.n")).alias("form_n")
    )
    found = checkpointed(found)
    return found.join(_roots(found.where("form is not null")), "word", "left").withColumn("root", F.coalesce("root", "word"))
