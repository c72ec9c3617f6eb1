"""Removes lines that stand earlier in the corpus, word for word or almost.

Equal lines are found by hash. Almost means within two edits. A line is cut into one segment more than that, so
an almost equal line holds at least one of the segments unchanged, at most two
places off. Lines are indexed by length, segment number and segment; every line
looks up the parts of itself that could be another line's segment. What is found
is confirmed by edit distance, computed in a band around the diagonal.

Lines of one template share segments by the thousand. Where a segment is that
crowded, what stands beside it is cut into segments in the same way, and lines
must share one of those as well.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerlake.operators.joins import broadcast_if_small
from tickerlake.session import checkpointed

EDITS = 2
#: Shorter lines are removed only if they equal an earlier one: within two edits of each other they may well mean different things.
MIN_CHARS = 30
#: Lines under one segment that are still compared one by one, and how often a segment's surroundings are cut again.
CROWD, LEVELS = 64, 4
#: Lengths are rounded down to a multiple of this before segments are cut, so that lines of about the same length share them.
LENGTH_STEP = 4
#: Bytes of a character in UTF-32, where any part of a line is found without reading what stands before it.
_CHAR = 4
#: Shorter lines without a letter or digit, such as blank ones, brackets and rules, shape the text and stay.
_WORD = r"[\p{L}\p{N}]"


def _segment_keys(edits: int) -> Column:
    """Keys of the segments that a line (chars, size) holds itself, then of those that a line within ``edits`` edits of it may hold.

    Some segment i has at most i edits before it and edits - i after it, so it is
    looked for near its distance from the nearer end. A line may be in the next
    lower class of lengths than one that is a little longer; such keys are null
    where both are in the same class.
    """

    def key(length: Column, i: int, shift: int) -> Column:
        part = F.floor(length / (edits + 1)).cast("int")
        start = part * i if 2 * i <= edits else F.col("size") - part * (edits + 1 - i)
        return F.xxhash64(length, F.lit(i), F.substring("chars", (start + shift) * _CHAR + 1, part * _CHAR))

    own, lower = F.col("length"), F.col("lower")
    shifts = [(i, s) for i in range(edits + 1) for s in range(-min(i, edits - i), min(i, edits - i) + 1)]
    held = [key(own, i, 0) for i in range(edits + 1)]
    return F.array(*held, *(key(own, i, s) for i, s in shifts if s), *(F.when(lower < own, key(lower, i, s)) for i, s in shifts))


def _sharing(lines: DataFrame, edits: int) -> DataFrame:
    """h of the lines (h, line, size) that share a segment with another line; all lines that are within ``edits`` edits of one are among them."""
    step = max(LENGTH_STEP, edits)
    classes = {"length": F.col("size") - F.col("size") % step, "lower": F.col("size") - edits - F.pmod(F.col("size") - edits, F.lit(step))}
    keys = lines.withColumns({"chars": F.encode("line", "UTF-32"), **classes}).select("h", F.posexplode(_segment_keys(edits)).alias("at", "key")).where("key is not null")
    held = keys.groupBy("key").agg(F.min("h").alias("x"), F.max("h").alias("y"), F.min("at").alias("at")).where((F.col("x") < F.col("y")) & (F.col("at") <= edits))
    return checkpointed(keys.join(broadcast_if_small(checkpointed(held.select("key"))), "key", "left_semi").select("h").distinct())


def _cut(lines: DataFrame, looking: bool, edits: int) -> DataFrame:
    """A row for each segment of the part of a line that starts at ``start``, with what is left beside it as the next part.

    ``size`` is the part's length in the indexed line, ``less`` how much longer it
    is in the line that looks up, and ``left`` the number of edits that it can
    still hold. ``key`` gathers the segments so far.
    """
    shifts = range(-edits, edits + 1) if looking else [0]
    steps = F.array(*(F.struct(F.lit(i).alias("i"), F.lit(shift).alias("shift")) for i in range(edits + 1) for shift in shifts))
    # At most i edits stand before some segment i and the rest after it.
    possible = F.filter(steps, lambda x: (F.abs(x["shift"]) <= x["i"]) & (F.abs(F.col("less") - x["shift"]) <= F.col("left") - x["i"]))
    rest = [c for c in lines.columns if c not in ("key", "start", "size", "less", "left")]
    rows = lines.withColumn("step", F.explode(possible)).select("*", "step.*")
    count = F.col("left") + 1
    short = count - F.col("size") % count
    each = F.floor(F.col("size") / count).cast("int")
    rows = rows.withColumns({"at": each * F.col("i") + F.greatest(F.lit(0), F.col("i") - short), "length": each + (F.col("i") >= short).cast("int")})
    segment = F.col("line").substr(F.col("start") + F.col("at") + F.col("shift") + 1, F.col("length"))
    after = F.col("left") >= 2 * F.col("i")
    end = F.col("at") + F.col("length")
    return rows.select(
        *rest,
        F.xxhash64("key", "size", "i", segment).alias("key"),
        F.when(after, F.col("start") + end + F.col("shift")).otherwise(F.col("start")).alias("start"),
        F.when(after, F.col("size") - end).otherwise(F.col("at")).alias("size"),
        F.when(after, F.col("less") - F.col("shift")).otherwise(F.col("shift")).alias("less"),
        F.when(after, F.col("left") - F.col("i")).otherwise(F.col("i")).alias("left"),
    )


def _near(texts: DataFrame, edits: int) -> DataFrame:
    """h of the lines (h, first, line, size) that are within ``edits`` edits of an earlier one.

    Each line comes out once at most for each key, however many others share it.
    """
    whole = checkpointed(texts.select("h", "first", "line", _pair_parity(F.col("line")).alias("parity"), F.col("size").alias("chars")))
    whole = whole.withColumns({"key": F.lit(0), "start": F.lit(0), "left": F.lit(edits)})
    index = _cut(whole.withColumns({"size": F.col("chars"), "less": F.lit(0)}), False, edits)
    longer = whole.withColumn("less", F.explode(F.array(*map(F.lit, range(edits + 1)))))
    looked = _cut(longer.withColumn("size", F.col("chars") - F.col("less")), True, edits)
    # Few lines that share a segment are close; comparing 64 bits first rules out most others.
    close = (F.bit_count(F.col("parity").bitwiseXOR(F.col("parity2"))) <= 4 * edits) & (F.levenshtein("line", "line2", edits) >= 0)
    same = F.col("key") == F.col("key2")
    found = []
    for level in range(LEVELS):
        crowded = None
        if level < LEVELS - 1:
            crowded = checkpointed(index.groupBy("key").agg(F.count("*").alias("n")).where(F.col("n") > CROWD).select("key"))
            crowded = None if crowded.isEmpty() else broadcast_if_small(crowded)
        few, many = (df if crowded is None else df.join(crowded, "key", "left_anti") for df in (index, looked))
        x = few.select("key", "h", "first", "line", "parity")
        y = many.select(*(F.col(c).alias(f"{c}2") for c in x.columns))
        found += [x.join(y, same & (F.col("first") > F.col("first2")) & close, "left_semi").select("h")]
        found += [y.join(x, same & (F.col("first2") > F.col("first")) & close, "left_semi").select("h2")]
        if crowded is None:
            break
        index, looked = (checkpointed(_cut(df.join(crowded, "key", "left_semi"), side, edits)) for df, side in ((index, False), (looked, True)))
    return reduce(DataFrame.union, found).distinct()


def _pair_parity(line: Column) -> Column:
    """64 bits: for each class of hashed character pairs, whether the line holds an odd number of them.

    An edit takes away two pairs at most and adds two, so it changes four bits at most.
    """
    chars = F.split(line, "")
    pairs = F.zip_with(chars, F.slice(chars, F.lit(2), F.size(chars)), lambda x, y: F.xxhash64(x, y))
    return F.aggregate(pairs, F.lit(0).cast("long"), lambda bits, h: bits.bitwiseXOR(F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod(h, F.lit(64)).cast("int"))))


def _lines(docs: DataFrame) -> DataFrame:
    return docs.select("doc_id", F.posexplode(F.split("text", "\n")).alias("at", "line")).withColumns({"size": F.char_length("line"), "h": F.xxhash64("line")})


def repeated_lines(docs: DataFrame, edits: int = EDITS, min_chars: int = MIN_CHARS) -> DataFrame:
    """The lines of each document (doc_id, text) that repeat an earlier line.

    Earlier means in a document with a smaller doc_id, or before it in the same
    one. A line repeats another if at most ``edits`` characters are changed, put
    in or left out; a line under ``min_chars`` characters must hold a letter or
    digit and equal the earlier one. All lines are judged on the input. Returns doc_id, n_lines and removed
    (line numbers from 0, sorted). Null text has no lines. An empty table gives
    an empty result.
    """
    long_lines = _lines(docs).where(F.col("size") >= min_chars)
    place = F.struct("doc_id", "at")
    # Few lines share a segment with another at all; only those need their texts.
    some = _sharing(long_lines, edits)
    texts = long_lines.join(broadcast_if_small(some), "h", "left_semi").groupBy("h").agg(F.min(place).alias("first"), F.any_value("line").alias("line"), F.any_value("size").alias("size"))
    near = _near(texts, edits)

    places = _lines(docs).where((F.col("size") >= min_chars) | F.col("line").rlike(_WORD)).select("h", "doc_id", "at")
    first = places.groupBy("h").agg(F.min(place).alias("first"), F.count("*").alias("n"))
    gone = first.join(near.withColumn("near", F.lit(True)), "h", "left").where("n > 1 or near")
    removed = places.join(gone, "h").where(F.col("near") | (place != F.col("first"))).groupBy("doc_id").agg(F.sort_array(F.collect_list("at")).alias("removed"))
    count = F.coalesce(F.regexp_count("text", F.lit("\n")) + 1, F.lit(0)).cast("long")
    none = F.array().cast("array<int>")
    return docs.select("doc_id", count.alias("n_lines")).join(removed, "doc_id", "left").select("doc_id", "n_lines", F.coalesce("removed", none).alias("removed"))


def without_repeated_lines(docs: DataFrame, edits: int = EDITS, min_chars: int = MIN_CHARS) -> DataFrame:
    """``docs`` with the lines of :func:`repeated_lines` taken out of text; all columns, whatever their names, and rows stay."""
    removed = repeated_lines(docs, edits, min_chars).where(F.size("removed") > 0).select("doc_id", "removed").distinct()
    # Rows travel as one column, so that no name of theirs meets one of ours.
    cut = docs.select("doc_id", F.struct("*").alias("row")).join(removed, "doc_id", "left").withColumn("lines", F.when(F.col("removed").isNotNull(), F.split("row.text", "\n")))
    stay = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), "removed")
    kept = F.array_join(F.transform(stay, lambda i: F.get("lines", i)), "\n")
    text = F.when(F.col("lines").isNull(), F.col("row.text")).otherwise(kept)
    return cut.select(*(text.alias(c) if c == "text" else F.col("row").getField(c).alias(c) for c in docs.columns))
