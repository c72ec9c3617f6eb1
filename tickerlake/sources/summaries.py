"""Stored summaries of fetch batches that answer for any span of them without their deliveries.

A batch's summary holds its number of rows and a sketch of its symbols. Sketches
merge, so a symbol that several batches delivered counts once.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlake.functions.normalize import symbol_of
from tickerlake.operators.joins import broadcast_if_small
from tickerlake.session import checkpointed
from tickerlake.sources.files import delete, list_dirs, rename

SCHEMA = "batch_id long, as_of date, rows long, symbols binary"
#: 2^14 registers: about 0.8 % standard error, and at most 16 KB for a batch.
SKETCH_BITS = 14


class BatchSummaries:
    """One summary for each fetch batch, in the folder ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")

    def read(self) -> DataFrame:
        parts = [f"{self.path}/{d}" for d in list_dirs(self.spark, self.path) if d.startswith("added=")]
        return self.spark.read.schema(SCHEMA).parquet(*parts) if parts else self.spark.createDataFrame([], SCHEMA)

    def add(self, feed: DataFrame, batches: DataFrame) -> int:
        """Summarise the ``batches`` not summarised yet, all or none, and return their number.

        ``feed`` needs to hold the deliveries of these only. Batches without rows count too.
        """
        known = self.read().select("batch_id")
        new = checkpointed(batches.select("batch_id", "as_of").join(broadcast_if_small(known), "batch_id", "left_anti"))
        number = new.count()
        if number:
            rows = feed.join(broadcast_if_small(new.select("batch_id")), "batch_id", "left_semi")
            sketches = rows.groupBy("batch_id").agg(F.count("*").alias("rows"), F.hll_sketch_agg(symbol_of("ticker"), SKETCH_BITS).alias("symbols"))
            found = new.join(sketches, "batch_id", "left").select("batch_id", "as_of", F.coalesce("rows", F.lit(0)).alias("rows"), "symbols")
            name = f"{int(time.time() * 1000):015d}-{uuid.uuid4().hex[:8]}"
            hidden = f"{self.path}/_adding-{name}"
            try:
                found.write.parquet(hidden)
                rename(self.spark, hidden, f"{self.path}/added={name}")
            except BaseException:
                delete(self.spark, hidden)
                raise
        return number

    def reach(self, span: Column) -> DataFrame:
        """Batches, rows and estimated distinct symbols for each value of ``span``, an expression over ``as_of``."""
        symbols = F.hll_sketch_estimate(F.hll_union_agg("symbols"))
        return self.read().groupBy(span).agg(
            F.count("*").alias("batches"), F.sum("rows").alias("rows"), F.coalesce(symbols, F.lit(0)).cast("long").alias("symbols")
        )
