"""Built-in default sector map and ticker universes, for callers without their own tables.

Jobs read ``sector_map`` and ``watchlist`` tables when they exist; these
defaults build the same shapes from fixed values.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tickerlake import schemas

# Default symbol-to-sector map: 49 (symbol, sector) pairs in 14 sectors, exact text.
DEFAULT_SECTOR_MAP: list[tuple[str, str]] = [
    ("HDFCBANK", "Banking"),
    ("ICICIBANK", "Banking"),
    ("KOTAKBANK", "Banking"),
    ("SBIN", "Banking"),
    ("AXISBANK", "Banking"),
    ("INDUSINDBK", "Banking"),
    ("BAJFINANCE", "Finance"),
    ("BAJAJFINSV", "Finance"),
    ("SHRIRAMFIN", "Finance"),
    ("TCS", "IT"),
    ("INFY", "IT"),
    ("HCLTECH", "IT"),
    ("WIPRO", "IT"),
    ("TECHM", "IT"),
    ("RELIANCE", "Energy"),
    ("ONGC", "Energy"),
    ("BPCL", "Energy"),
    ("COALINDIA", "Energy"),
    ("NTPC", "Energy"),
    ("POWERGRID", "Energy"),
    ("TATASTEEL", "Metals"),
    ("JSWSTEEL", "Metals"),
    ("HINDALCO", "Metals"),
    ("VEDL", "Metals"),
    ("HINDUNILVR", "FMCG"),
    ("ITC", "FMCG"),
    ("NESTLEIND", "FMCG"),
    ("BRITANNIA", "FMCG"),
    ("TATACONSUM", "FMCG"),
    ("MARUTI", "Auto"),
    ("HEROMOTOCO", "Auto"),
    ("EICHERMOT", "Auto"),
    ("M&M", "Auto"),
    ("BAJAJ-AUTO", "Auto"),
    ("SUNPHARMA", "Pharma"),
    ("DRREDDY", "Pharma"),
    ("CIPLA", "Pharma"),
    ("DIVISLAB", "Pharma"),
    ("LT", "Infrastructure"),
    ("ADANIPORTS", "Infrastructure"),
    ("ADANIENT", "Infrastructure"),
    ("ULTRACEMCO", "Cement"),
    ("GRASIM", "Cement"),
    ("ASIANPAINT", "Consumer"),
    ("TITAN", "Consumer"),
    ("BHARTIARTL", "Telecom"),
    ("SBILIFE", "Insurance"),
    ("HDFCLIFE", "Insurance"),
    ("UPL", "Chemicals"),
]

# The backfill universe is the daily one plus this ticker, which has no sector.
BACKFILL_ONLY_TICKERS = ["TATAMOTORS.NS"]
EXCHANGE_SUFFIX = ".NS"


def default_sector_map(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(DEFAULT_SECTOR_MAP, schemas.SECTOR_MAP)


def default_watchlist(spark: SparkSession, added_on: dt.date = dt.date(2024, 1, 1)) -> DataFrame:
    """Both universes as a watchlist: the 49 mapped symbols trade daily and in
    the backfill; the backfill-only tickers are in the backfill alone."""
    daily = [symbol + EXCHANGE_SUFFIX for symbol, _ in DEFAULT_SECTOR_MAP]
    rows = [(t, True, True, added_on) for t in daily] + [(t, True, False, added_on) for t in BACKFILL_ONLY_TICKERS]
    return spark.createDataFrame(rows, schemas.WATCHLIST)
