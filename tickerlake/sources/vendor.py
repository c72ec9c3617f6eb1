"""Landed vendor deliveries: the wide backfill download and the long recent feed."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickerlake import schemas
from tickerlake.operators.joins import broadcast_if_small

log = logging.getLogger(__name__)

# Batch kinds that make up the recurring load.
RECENT_KINDS = ("daily", "retry")
# Columns a long-layout delivery must carry for a row to be usable.
REQUIRED_FEED_COLUMNS = ("batch_id", "ticker", "Date", "received_at")
RECENT_COLUMNS = ["batch_id", "ticker", "Date", "Open", "High", "Low", "Close", "Volume", "received_at"]


def scan_history(spark: SparkSession, path: str) -> DataFrame:
    """Read a wide backfill download: ``Date`` and one price struct per ticker.

    The schema is declared, never inferred; doubles, NaN and NULL are carried
    as stored.
    """
    return spark.read.schema(schemas.WIDE_DOWNLOAD).parquet(path)


@dataclass
class ScanResult:
    """Rows that fit the declared schema, and the rows set aside."""

    rows: DataFrame
    rejected: DataFrame

    def report(self) -> int:
        """Count the rows set aside (one aggregation) and log the count."""
        n = self.rejected.count()
        if n:
            log.warning("set aside %d delivered rows that do not fit the declared schema", n)
        return n


def scan_feed(spark: SparkSession, path: str, fmt: str = "parquet") -> ScanResult:
    """Read long-layout deliveries with a declared schema, setting aside rows that do not fit.

    Text formats (``csv``, ``json``) are read in permissive mode with a
    corrupt-record column, so a malformed line is set aside instead of failing
    the read. For every format, a row missing a required column is set aside too.
    """
    reader = spark.read.schema(schemas.BAR_FEED)
    if fmt in ("csv", "json"):
        schema = T.StructType(schemas.BAR_FEED.fields + [T.StructField("_corrupt_record", T.StringType())])
        raw = (
            spark.read.schema(schema)
            .option("mode", "PERMISSIVE")
            .option("columnNameOfCorruptRecord", "_corrupt_record")
            .option("header", "true")
            .format(fmt)
            .load(path)
        )
        malformed = F.col("_corrupt_record").isNotNull()
    else:
        raw = reader.format(fmt).load(path).withColumn("_corrupt_record", F.lit(None).cast("string"))
        malformed = F.lit(False)
    missing = F.lit(False)
    for c in REQUIRED_FEED_COLUMNS:
        missing = missing | F.col(c).isNull()
    bad = malformed | missing
    rows = raw.filter(~bad).drop("_corrupt_record")
    rejected = raw.filter(bad).withColumn(
        "reason", F.when(malformed, F.lit("malformed")).otherwise(F.lit("missing_required"))
    )
    return ScanResult(rows, rejected)


def recent_deliveries(feed: DataFrame, batches: DataFrame, kinds: tuple[str, ...] = RECENT_KINDS) -> DataFrame:
    """Feed rows of batches of the given kinds, repeats kept, vendor extras dropped."""
    wanted = batches.filter(F.col("kind").isin(list(kinds))).select("batch_id")
    return feed.join(broadcast_if_small(wanted), "batch_id", "left_semi").select(RECENT_COLUMNS)


def scan_recent(spark: SparkSession, feed_path: str, batches: DataFrame, fmt: str = "parquet") -> ScanResult:
    """Recent (daily and retry) deliveries in long layout, with the set-aside rows."""
    scanned = scan_feed(spark, feed_path, fmt)
    return ScanResult(recent_deliveries(scanned.rows, batches), scanned.rejected)
