"""Publishing the models: views for staging and intermediate, tables for the marts.

Both marts are rebuilt in full from the whole stored table; the sector mart is
built from the indicator mart as written. :func:`incremental_refresh` gives the
same indicator rows as a rebuild while recomputing only symbols with new bars.
"""

from __future__ import annotations

from dataclasses import dataclass
from importlib import resources

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickerlake import schemas
from tickerlake.operators.indicators import MA_LONG
from tickerlake.operators.joins import broadcast_if_small
from tickerlake.plans import models
from tickerlake.plans.models import SECTOR_INPUTS
from tickerlake.session import checkpointed
from tickerlake.sources.bronze import SnapshotTable

STAGING_VIEW = "stg_stock_prices"
INTERMEDIATE_VIEW = "int_daily_returns"
# Bars before a changed bar that can still change its indicators: the longest frame less one.
CONTEXT_BARS = MA_LONG - 1


def publish_views(spark: SparkSession, bronze_path: str) -> DataFrame:
    """Register the staging and intermediate views over the stored table; return the intermediate view.

    Both views are SQL text, so every read analyses them again and lists the
    stored table afresh: they hold no copy and see rows written later. (A view
    made from a DataFrame would keep the file listing of the moment it was
    made.) The intermediate text computes exactly what
    :func:`models.int_daily_returns` computes.
    """
    spark.sql(
        f"""
        CREATE OR REPLACE TEMPORARY VIEW {STAGING_VIEW} AS
        SELECT CAST(date AS DATE) AS date, symbol,
               CAST(open AS DECIMAL(12,4)) AS open, CAST(high AS DECIMAL(12,4)) AS high,
               CAST(low AS DECIMAL(12,4)) AS low, CAST(close AS DECIMAL(12,4)) AS close,
               CAST(volume AS BIGINT) AS volume
        FROM parquet.`{bronze_path}`
        WHERE close > 0 AND high >= low AND date IS NOT NULL AND symbol IS NOT NULL
        """
    )
    body = resources.files("tickerlake.plans").joinpath("int_daily_returns_view.sql").read_text(encoding="utf-8")
    spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW {INTERMEDIATE_VIEW} AS\n" + body.replace("__STAGING__", STAGING_VIEW))
    return spark.table(INTERMEDIATE_VIEW)


@dataclass
class MartTables:
    indicators: SnapshotTable
    sectors: SnapshotTable

    @classmethod
    def at(cls, spark: SparkSession, root: str) -> "MartTables":
        return cls(
            SnapshotTable(spark, f"{root}/mart_technical_indicators"),
            SnapshotTable(spark, f"{root}/mart_sector_performance"),
        )

    def read_indicators(self) -> DataFrame:
        return self.indicators.read().select(schemas.INDICATOR_COLUMNS)

    def read_sectors(self) -> DataFrame:
        return self.sectors.read().select(schemas.SECTOR_MART_COLUMNS)


def publish_marts(staged: DataFrame, sector_map: DataFrame, tables: MartTables) -> DataFrame:
    """Rebuild the indicator mart, then the sector mart from the written indicator mart.

    Each table is replaced whole by a new snapshot. Readers see both or, if
    either write fails, the earlier ones. Returns the indicator mart as read back.
    """
    indicators = tables.indicators.write(models.mart_technical_indicators(staged), complete=False)
    written = staged.sparkSession.read.parquet(indicators).select(schemas.INDICATOR_COLUMNS)
    sectors = tables.sectors.write(models.mart_sector_performance(written, sector_map), complete=False)
    tables.indicators.mark_complete(indicators)
    tables.sectors.mark_complete(sectors)
    return written


def refresh_marts(spark: SparkSession, bronze_path: str, sector_map: DataFrame, tables: MartTables) -> DataFrame:
    """The transformation run: views, then both marts in full; returns the sector mart."""
    publish_views(spark, bronze_path)
    publish_marts(spark.table(STAGING_VIEW), sector_map, tables)
    return tables.read_sectors()


def changed_rows(staged: DataFrame, new_keys: DataFrame) -> tuple[DataFrame, DataFrame]:
    """What new bars change in the indicator mart: ``(rows, replaced)``.

    ``replaced`` lists each symbol with new staged bars and its first new
    date; ``rows`` are that symbol's indicator rows from that date on. A row
    depends on its own bar and at most the 49 bars before it, so only those
    bars are recomputed: the per-symbol top 49 before the first new bar (Spark
    limits each group before the shuffle) and every bar from it on.
    """
    new_staged = staged.join(new_keys.select("date", "symbol"), ["date", "symbol"], "left_semi")
    first_new = broadcast_if_small(new_staged.groupBy("symbol").agg(F.min("date").alias("from_date")))
    marked = staged.join(first_new, "symbol")
    before = marked.filter(F.col("date") < F.col("from_date"))
    recent = F.row_number().over(Window.partitionBy("symbol").orderBy(F.col("date").desc()))
    context = before.withColumn("_rn", recent).filter(F.col("_rn") <= CONTEXT_BARS).drop("_rn")
    span = context.unionByName(marked.filter(F.col("date") >= F.col("from_date")))
    rows = (
        models.mart_technical_indicators(span.drop("from_date"))
        .join(first_new, "symbol")
        .filter(F.col("date") >= F.col("from_date"))
        .select(schemas.INDICATOR_COLUMNS)
    )
    return rows, first_new


def incremental_refresh(mart: SnapshotTable, staged: DataFrame, new_keys: DataFrame) -> DataFrame:
    """Patch the stored indicator mart with the rows new bars change; return the mart.

    Only symbols with new bars are rewritten, from their first new bar on; all
    other stored rows stay where they are. The result equals a full rebuild
    over the loaded table.
    """
    rows, replaced = changed_rows(staged, new_keys)
    mart.write_patch(rows, replaced)
    return mart.read().select(schemas.INDICATOR_COLUMNS)


def changed_dates(before: DataFrame, after: DataFrame, since: DataFrame) -> DataFrame:
    """Dates on which an indicator row that the sector mart uses was added, changed or removed.

    ``after`` holds the recomputed rows of the symbols in ``since``, from each one's ``from_date`` on.
    """
    used = F.struct(*[c for c in SECTOR_INPUTS if c not in ("date", "symbol")])
    old = before.join(broadcast_if_small(since), "symbol").filter(F.col("date") >= F.col("from_date"))
    both = old.select("date", "symbol", used.alias("old")).join(after.select("date", "symbol", used.alias("new")), ["date", "symbol"], "full")
    return both.filter(~F.col("old").eqNullSafe(F.col("new"))).select("date").distinct()


def incremental_sector_refresh(tables: MartTables, staged: DataFrame, new_keys: DataFrame, sector_map: DataFrame) -> DataFrame:
    """Patch both stored marts with what new bars change; return the sector mart.

    One new bar moves its symbol's later indicators and, through the sector mean
    and the market rank, every row of the dates on which a return changed. So
    the indicator mart is patched by symbol and the sector mart by whole dates;
    dates without a changed row keep their stored rows. Readers see both patches
    or, if either fails, the marts as they were. Without new bars nothing is written.
    """
    if new_keys.isEmpty():
        return tables.read_sectors()
    before = tables.read_indicators()
    rows, since = changed_rows(staged, new_keys)
    patch = tables.indicators.write_patch(rows, since, complete=False)
    written, replaced = (staged.sparkSession.read.parquet(f"{patch}/{part}") for part in ("rows", "replaced"))
    dates = checkpointed(changed_dates(before, written, replaced))
    indicators = tables.indicators.read(at=patch)
    on_dates = indicators.join(broadcast_if_small(dates), "date", "left_semi")
    sectors = tables.sectors.write_patch(models.mart_sector_performance(on_dates, sector_map), dates, complete=False)
    tables.indicators.mark_complete(patch)
    tables.sectors.mark_complete(sectors)
    return tables.read_sectors()
