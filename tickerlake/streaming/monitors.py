"""Stateful streaming views of landed deliveries.

Both keep their state in Spark's state store under a checkpoint, so a restart
resumes without counting a row twice, and both write their whole (small)
result to a snapshot table after every micro-batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlake import schemas
from tickerlake.operators import ingest, quality
from tickerlake.operators.joins import broadcast_if_small
from tickerlake.sources.bronze import SnapshotTable
from tickerlake.streaming.ingest import FILES_PER_TRIGGER, landed_feed


def _run_complete(agg: DataFrame, sink: SnapshotTable, checkpoint: str) -> None:
    def publish(batch: DataFrame, batch_id: int) -> None:
        sink.write(batch)

    query = (
        agg.writeStream.outputMode("complete")
        .foreachBatch(publish)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def dq_monitor(spark: SparkSession, landing: str, sink: SnapshotTable, checkpoint: str, files_per_trigger=FILES_PER_TRIGGER, glob=None) -> DataFrame:
    """Running rows, bad rows and late rows per landing day; returns the latest result.

    State holds one row per landing day.
    """
    stream = landed_feed(spark, landing, files_per_trigger, glob)
    _run_complete(quality.landing_quality(stream), sink, checkpoint)
    return sink.read()


def latest_bar_monitor(
    spark: SparkSession, landing: str, watchlist: DataFrame, sink: SnapshotTable, checkpoint: str, files_per_trigger=FILES_PER_TRIGGER, glob=None
) -> DataFrame:
    """Each listed symbol's newest delivered date and that date's first-delivered close.

    The state per symbol is the maximum of (date, earliest receipt, smallest
    batch id, close) — receipt time and batch id enter negated, so one ``max``
    picks the newest date and, within it, the first delivery.
    """
    stream = landed_feed(spark, landing, files_per_trigger, glob)
    listed = broadcast_if_small(ingest.universe(watchlist, "any"))
    rows = stream.join(listed, "ticker", "left_semi")
    normalized = ingest.normalize_delivery(rows, keep=("batch_id", "received_at"))
    key = F.struct(
        F.col("date"),
        (-F.unix_micros("received_at")).alias("neg_received"),
        F.bitwise_not("batch_id").alias("neg_batch"),
        F.col("close").cast(schemas.PRICE).alias("close"),
    )
    agg = normalized.groupBy("symbol").agg(F.max(key).alias("_best"))
    out = agg.select("symbol", F.col("_best.date").alias("date"), F.col("_best.close").alias("close"))
    _run_complete(out, sink, checkpoint)
    return sink.read()
