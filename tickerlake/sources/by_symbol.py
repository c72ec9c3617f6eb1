"""Bars stored by symbol in the session's catalog, so that per-symbol work needs no exchange.

The table is bucketed by symbol and sorted by date within it. Spark knows this
from the catalog and reads each bucket as one partition, already dealt out the
way every per-symbol window wants it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickerlake import schemas


class SymbolStore:
    """A catalog table ``name`` of staged bars in the folder ``path``.

    The folder outlives the session: naming it again registers the table anew,
    with the same ``buckets``. Take about one bucket for each core, so that a
    bucket's sort fits into a task.
    """

    def __init__(self, spark: SparkSession, name: str, path: str, buckets: int = 200):
        self.spark, self.name, self.buckets = spark, name, buckets
        columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schemas.STAGED.fields)
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {name} ({columns}) USING parquet "
            f"CLUSTERED BY (symbol) SORTED BY (symbol, date) INTO {buckets} BUCKETS LOCATION '{path}'"
        )

    def add(self, staged: DataFrame) -> None:
        """Add bars that the table does not hold yet; each bucket gets one file more."""
        rows = staged.select(schemas.STAGED.names).repartition(self.buckets, "symbol")
        rows.write.insertInto(self.name)

    def read(self) -> DataFrame:
        return self.spark.table(self.name)
