"""Which bars to fetch again."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickerlake.functions.normalize import is_missing, local_date, symbol_of
from tickerlake.operators.joins import broadcast_if_small

#: Calendar days, up to the latest market day, that a ticker without any bar is fetched for.
DAYS_BACK = 365


def usable_bars(stored: DataFrame, feed: DataFrame, wide: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Distinct symbol and date of the sound bars of listed tickers, from whatever load.

    A bar is sound if it has a positive close and a high that is not below its low.
    """
    download = wide.select("Date", F.inline("bars"))
    sent = [df.select(symbol_of("ticker").alias("symbol"), local_date("Date").alias("date"), *(F.col(c).alias(c.lower()) for c in ("High", "Low", "Close"))) for df in (feed, download)]
    prices = ("high", "low", "close")
    every = reduce(DataFrame.unionByName, sent, stored.select("symbol", "date", *(F.col(c).cast("double").alias(c) for c in prices)))
    sound = ~is_missing("high") & ~is_missing("low") & ~is_missing("close") & (F.col("close") > 0) & (F.col("high") >= F.col("low"))
    listed = watchlist.select(symbol_of("ticker").alias("symbol")).distinct()
    return every.where(sound & F.col("date").isNotNull()).select("symbol", "date").distinct().join(broadcast_if_small(listed), "symbol", "left_semi")


def backfill_plan(stored: DataFrame, feed: DataFrame, wide: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Runs of market days for which a ticker of the backfill universe has no usable bar.

    A market day is one on which any listed ticker has a usable bar. Runs are read
    off between one bar of a symbol and its next one, so the work grows with the
    bars, not with tickers times days. Days before a symbol's first bar are not
    missing; a ticker without any bar misses the market days of the last year.
    Without usable bars at all the plan is empty.
    """
    bars = usable_bars(stored, feed, wide, watchlist)
    # One row for each market day.
    by_day = Window.orderBy("date")
    days = bars.select("date").distinct().withColumns({"number": F.row_number().over(by_day), "before": F.lag("date").over(by_day), "after": F.lead("date").over(by_day)})
    latest, total = days.agg(F.max("date"), F.count("*")).first()
    recent = days.where(F.col("date") > F.date_sub(F.lit(latest).cast("date"), DAYS_BACK)).agg(F.min("date"), F.count("*")).first()

    of_symbol = Window.partitionBy("symbol").orderBy("date")
    placed = bars.join(broadcast_if_small(days), "date")
    until = F.coalesce(F.lead("before").over(of_symbol), F.lit(latest).cast("date"))
    missing = F.coalesce(F.lead("number").over(of_symbol), F.lit(total + 1)) - F.col("number") - 1
    runs = placed.select("symbol", F.col("after").alias("first_date"), until.alias("last_date"), missing.cast("long").alias("days")).where("days > 0")

    wanted = watchlist.where("in_backfill AND ticker IS NOT NULL").select("ticker", symbol_of("ticker").alias("symbol")).distinct()
    never = wanted.join(bars.select("symbol").distinct(), "symbol", "left_anti").where(F.lit(total > 0))
    whole = never.select("ticker", F.lit(recent[0]).cast("date").alias("first_date"), F.lit(latest).cast("date").alias("last_date"), F.lit(recent[1]).cast("long").alias("days"))
    return runs.join(broadcast_if_small(wanted), "symbol").select("ticker", "first_date", "last_date", "days").unionByName(whole)
