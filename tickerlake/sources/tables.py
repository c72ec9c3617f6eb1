"""Readers for the landed and stored tables, always with declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickerlake import schemas

TABLE_SCHEMAS = {
    "bar_feed": schemas.BAR_FEED,
    "fetch_batches": schemas.FETCH_BATCHES,
    "watchlist": schemas.WATCHLIST,
    "sector_map": schemas.SECTOR_MAP,
    "wide_download": schemas.WIDE_DOWNLOAD,
    "price_history": schemas.BRONZE,
    "unadjusted_bars": schemas.UNADJUSTED_BARS,
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet`` with the declared schema of ``name``."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(folder, name))


def bar_feed(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "bar_feed")


def fetch_batches(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "fetch_batches")


def watchlist(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "watchlist")


def sector_map(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "sector_map")


def wide_download(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "wide_download")


def price_history(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "price_history")


def unadjusted_bars(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "unadjusted_bars")
