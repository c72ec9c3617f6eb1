"""Deals documents out to training shards of nearly equal bytes, words and rows.

This is vector bin packing. Groups of documents with equal text are gathered
into parcels; each parcel goes to the shard whose remaining capacity has the
highest dot product with the parcel's own (bytes, words, rows). A group that is
large against a shard gets parcels of its own, small groups share parcels by
hash. So the number of parcels, which are placed one after another, depends on
the number of shards alone and never on the number of documents.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickerlake.session import checkpointed

SHARDS = 40
#: A shard's capacity is this many times the share from which a group gets parcels of its own.
PARCELS_PER_SHARD = 250
#: A parcel takes at most about this part of a shard; larger groups of copies are split by document id.
LARGEST_PARCEL = 0.25
#: Bytes are the law that holds; words and rows follow as well as they can.
WEIGHTS = (1.0, 0.2, 0.2)
ROW_OVERHEAD = 16

_SUMS = ("bytes", "words", "rows")


def measured(docs: DataFrame) -> DataFrame:
    """doc_id, size, words, text_crc32 and a hash of the text for each document."""
    text = F.coalesce("text", F.lit(""))
    return docs.select(
        "doc_id",
        (F.octet_length(text) + ROW_OVERHEAD).cast("long").alias("size"),
        F.regexp_count(text, F.lit(r"[^ \t-\r]+")).cast("long").alias("n_words"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.xxhash64("text").alias("copies"),
    )


def place(parcels: np.ndarray, shards: int) -> np.ndarray:
    """The shard of each parcel (a row of bytes, words and rows).

    Large parcels go first. Ties go to the lower shard, so the result depends
    on the parcels and their order only.
    """
    share = parcels / np.maximum(parcels.sum(axis=0), 1)
    share *= np.asarray(WEIGHTS)
    left = np.tile(share.sum(axis=0) / shards, (shards, 1))
    where = np.zeros(len(parcels), np.int64)
    for i in np.argsort(-share[:, 0], kind="stable"):
        # Once a shard has no bytes left for the parcel, only the emptiest takes it.
        fits = left[:, 0] >= share[i, 0]
        value = np.where(fits, left @ share[i], -np.inf) if fits.any() else left[:, 0]
        where[i] = int(np.argmax(value))
        left[where[i]] -= share[i]
    return where


def shard(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """Places every document of ``docs`` (doc_id, text) in one of ``shards`` shards.

    Returns doc_id, size (UTF-8 bytes plus 16), n_words, text_crc32, shard and
    slot, the document's place in its shard, without gaps from 0. A null text
    has no bytes. Equal texts share a shard unless their group alone would take
    more than about a quarter of one. An empty table gives an empty result.
    """
    spark = docs.sparkSession
    rows = checkpointed(measured(docs))
    total = rows.agg(F.sum("size"), F.sum("n_words"), F.count("*")).first()
    capacity = [max(1.0, (x or 0) / shards) for x in total]
    groups = rows.groupBy("copies").agg(F.sum("size").alias("bytes"), F.sum("n_words").alias("words"), F.count("*").alias("rows"))
    part = F.greatest(*(F.col(k) / F.lit(c) for k, c in zip(_SUMS, capacity, strict=True)))
    # At most 3 * shards * PARCELS_PER_SHARD groups can be this large.
    large = groups.where(part > 1 / PARCELS_PER_SHARD).select("copies", F.ceil(part / LARGEST_PARCEL).cast("int").alias("pieces"))
    parcel = F.when(F.col("pieces").isNull(), F.pmod("copies", F.lit(shards * PARCELS_PER_SHARD))).otherwise(F.col("copies"))
    piece = F.when(F.col("pieces").isNull(), -1).otherwise(F.pmod(F.xxhash64("doc_id"), F.greatest("pieces", F.lit(1)))).cast("int")
    rows = rows.join(F.broadcast(large), "copies", "left").withColumns({"parcel": parcel, "piece": piece})
    sums = rows.groupBy("parcel", "piece").agg(F.sum("size"), F.sum("n_words"), F.count("*")).orderBy("parcel", "piece").collect()
    vectors = np.array([r[2:] for r in sums], np.float64).reshape(-1, 3)
    where = place(vectors, shards)
    filled, placed = [0] * shards, []
    for r, s in zip(sums, where.tolist(), strict=True):
        placed.append((r[0], r[1], s, filled[s]))
        filled[s] += r[4]
    plan = spark.createDataFrame(placed, "parcel long, piece int, shard int, first long")
    within = Window.partitionBy("parcel", "piece").orderBy("doc_id", "text_crc32")
    return rows.join(F.broadcast(plan), ["parcel", "piece"]).select(
        "doc_id", "size", "n_words", "text_crc32", "shard", (F.col("first") + F.row_number().over(within) - 1).alias("slot")
    )
