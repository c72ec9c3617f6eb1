"""Streaming ingest of landed feed files into the stored bars.

The landing folder is read as a file stream with the declared feed schema. The
stream's state holds the first delivery of each bar so far, so a file is read
once and never again. Each micro-batch passes on the bars it brought or changed,
and these go into the stored table at once: new bars are added, and a bar that
the stream itself stored is replaced when an earlier delivery turns up late.
Neither the order of the files nor their number per micro-batch matters. A
micro-batch replayed after a crash finds its bars stored and writes nothing. Row
frames and ``lag`` are not supported on streams, so the marts are refreshed in
batch from the stored table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlake import schemas
from tickerlake.operators import ingest
from tickerlake.operators.joins import broadcast_if_small
from tickerlake.sources.bronze import STREAMED, BronzeTable


# Files per micro-batch by default, so a backlog of landed files is taken in bounded steps.
FILES_PER_TRIGGER = 1000


def landed_feed(
    spark: SparkSession, landing: str, files_per_trigger: int | None = FILES_PER_TRIGGER, glob: str | None = None
) -> DataFrame:
    """A stream over the feed files landing in ``landing`` (and its sub-folders), oldest first."""
    reader = (
        spark.readStream.schema(schemas.BAR_FEED)
        .option("latestFirst", "false")
        .option("recursiveFileLookup", "true")
    )
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return reader.parquet(landing)


def incremental_ingest(
    spark: SparkSession,
    landing: str,
    watchlist: DataFrame,
    bronze: BronzeTable,
    checkpoint: str,
    files_per_trigger: int | None = FILES_PER_TRIGGER,
    glob: str | None = None,
) -> int:
    """Take every file landed so far into ``bronze`` once, then stop. Returns rows written.

    Rows of listed tickers (either universe) are normalised. The first delivery
    of a bar is the earliest received, then the smallest batch id, whichever
    file or run brought it. Bars that other loads stored always stay. A value
    that cannot be stored fails the micro-batch, which then writes nothing. The
    state grows by one row for each bar; see ``cluster_conf`` for keeping it on disk.
    """
    bronze.create_if_absent()
    listed = broadcast_if_small(ingest.universe(watchlist, "any"))
    deliveries = landed_feed(spark, landing, files_per_trigger, glob).join(listed, "ticker", "left_semi")
    normalized = ingest.storable(ingest.normalize_delivery(deliveries, keep=("batch_id", "received_at")))
    written = 0

    def store(batch: DataFrame, batch_id: int) -> None:
        nonlocal written
        first = batch.persist()
        try:
            values = ("open", "high", "low", "close", "volume")
            same = F.struct(*values).eqNullSafe(F.struct(*[F.col(f"old.{v}").alias(v) for v in values]))
            written += bronze.merge(first, F.col("old.load").contains(STREAMED) & ~same, STREAMED)
        finally:
            first.unpersist()

    query = (
        ingest.first_delivery(ingest.conform(normalized))
        .writeStream.outputMode("update")
        .foreachBatch(store)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return written
