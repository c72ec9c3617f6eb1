"""Declared schemas for every relation the jobs read or write.

Inputs are always read with these schemas; nothing is inferred.
"""

from __future__ import annotations

from pyspark.sql import types as T

PRICE = T.DecimalType(12, 4)
RETURN = T.DecimalType(18, 4)
MEAN_2DP = T.DecimalType(12, 2)
VOLUME_MEAN = T.DecimalType(20, 0)
STDDEV = T.DecimalType(12, 4)
BAND = T.DecimalType(12, 2)
RSI = T.DecimalType(5, 2)
PCT_2DP = T.DecimalType(18, 2)

# Largest symbol length the stored table accepts.
MAX_SYMBOL_LENGTH = 20
# Stored prices are decimal(12,4): an absolute value of 10^8 or more does not fit.
PRICE_LIMIT = 10**8

VENDOR_PRICE_FIELDS = ["Open", "High", "Low", "Close"]
VENDOR_FIELDS = [*VENDOR_PRICE_FIELDS, "Volume"]
CANONICAL_COLUMNS = ["date", "symbol", "open", "high", "low", "close", "volume"]
PRICE_COLUMNS = ["open", "high", "low", "close"]

BAR_FEED = T.StructType(
    [
        T.StructField("batch_id", T.LongType()),
        T.StructField("ticker", T.StringType()),
        T.StructField("Date", T.TimestampType()),
        T.StructField("Open", T.DoubleType()),
        T.StructField("High", T.DoubleType()),
        T.StructField("Low", T.DoubleType()),
        T.StructField("Close", T.DoubleType()),
        T.StructField("Volume", T.DoubleType()),
        T.StructField("Dividends", T.DoubleType()),
        T.StructField("Stock_Splits", T.DoubleType()),
        T.StructField("received_at", T.TimestampType()),
    ]
)

FETCH_BATCHES = T.StructType(
    [
        T.StructField("batch_id", T.LongType()),
        T.StructField("kind", T.StringType()),
        T.StructField("as_of", T.DateType()),
        T.StructField("days_back", T.IntegerType()),
        T.StructField("requested_at", T.TimestampType()),
        T.StructField("tickers", T.ArrayType(T.StringType())),
    ]
)

WATCHLIST = T.StructType(
    [
        T.StructField("ticker", T.StringType()),
        T.StructField("in_backfill", T.BooleanType()),
        T.StructField("in_daily", T.BooleanType()),
        T.StructField("added_on", T.DateType()),
    ]
)

SECTOR_MAP = T.StructType(
    [
        T.StructField("symbol", T.StringType()),
        T.StructField("sector", T.StringType()),
    ]
)

WIDE_ENTRY = T.StructType(
    [
        T.StructField("ticker", T.StringType()),
        T.StructField("Open", T.DoubleType()),
        T.StructField("High", T.DoubleType()),
        T.StructField("Low", T.DoubleType()),
        T.StructField("Close", T.DoubleType()),
        T.StructField("Volume", T.DoubleType()),
    ]
)

WIDE_DOWNLOAD = T.StructType(
    [
        T.StructField("Date", T.TimestampType()),
        T.StructField("bars", T.ArrayType(WIDE_ENTRY)),
    ]
)

VENDOR_LONG = T.StructType(
    [
        T.StructField("ticker", T.StringType()),
        T.StructField("Date", T.TimestampType()),
        T.StructField("Open", T.DoubleType()),
        T.StructField("High", T.DoubleType()),
        T.StructField("Low", T.DoubleType()),
        T.StructField("Close", T.DoubleType()),
        T.StructField("Volume", T.DoubleType()),
    ]
)

BATCH = T.StructType(
    [
        T.StructField("date", T.TimestampType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("open", T.DoubleType()),
        T.StructField("high", T.DoubleType()),
        T.StructField("low", T.DoubleType()),
        T.StructField("close", T.DoubleType()),
        T.StructField("volume", T.DoubleType()),
    ]
)

BRONZE = T.StructType(
    [
        T.StructField("date", T.DateType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("open", PRICE),
        T.StructField("high", PRICE),
        T.StructField("low", PRICE),
        T.StructField("close", PRICE),
        T.StructField("volume", T.LongType()),
        T.StructField("loaded_at", T.TimestampType()),
    ]
)

UNADJUSTED_BARS = T.StructType(
    [
        T.StructField("date", T.DateType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("close", PRICE),
        T.StructField("dividend", PRICE),
        T.StructField("split", PRICE),
    ]
)

STAGED = T.StructType([f for f in BRONZE.fields if f.name != "loaded_at"])

INDICATOR_COLUMNS = [
    "date",
    "symbol",
    "open",
    "high",
    "low",
    "close",
    "volume",
    "daily_return_pct",
    "ma_20",
    "ma_50",
    "vol_ma_20",
    "bb_upper",
    "bb_lower",
    "rsi_14",
    "rsi_signal",
    "trend_signal",
    "pct_from_ma50",
]

INTERMEDIATE_COLUMNS = CANONICAL_COLUMNS + [
    "daily_return_pct",
    "ma_20",
    "ma_50",
    "vol_ma_20",
    "stddev_20",
]

SECTOR_MART_COLUMNS = [
    "date",
    "symbol",
    "sector",
    "close",
    "daily_return_pct",
    "rsi_14",
    "rsi_signal",
    "trend_signal",
    "ma_20",
    "ma_50",
    "bb_upper",
    "bb_lower",
    "sector_avg_return",
    "daily_return_rank",
]
