"""Dashboard queries over staged bars and the indicator mart.

The report date ``as_of`` defaults to the latest staged date. It is fetched as
one scalar so later filters on it are literals that reach the Parquet scan.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickerlake import schemas
from tickerlake.functions.exact import div_half_away
from tickerlake.operators.joins import broadcast_if_small

TOP_K = 10


def latest_date(df: DataFrame, date: str = "date") -> dt.date | None:
    return df.agg(F.max(date)).first()[0]


def returns_on(staged: DataFrame, as_of: dt.date) -> DataFrame:
    """Bars dated ``as_of`` with their daily return, without a window over all history.

    The previous close is each symbol's latest bar before ``as_of``, found with a
    map-side-combined ``max_by``; only one row per symbol is shuffled.
    """
    today = staged.filter(F.col("date") == F.lit(as_of))
    prev = (
        staged.filter(F.col("date") < F.lit(as_of))
        .groupBy("symbol")
        .agg(F.max_by("close", "date").alias("_prev"))
    )
    joined = today.join(prev, "symbol", "left")
    c = (F.col("close") * F.lit(10**4)).cast("decimal(38,0)")
    p = (F.col("_prev") * F.lit(10**4)).cast("decimal(38,0)")
    k = div_half_away((c - p) * F.lit(10**6), F.when(p != 0, p))
    ret = (k.cast("decimal(38,0)") / F.lit(10**4)).cast(schemas.RETURN)
    return joined.withColumn("daily_return_pct", ret).drop("_prev")


def latest_per_symbol(df: DataFrame, as_of: dt.date | None = None, columns: list[str] | None = None) -> DataFrame:
    """Each symbol's latest row dated on or before ``as_of`` (all rows when None)."""
    if as_of is not None:
        df = df.filter(F.col("date") <= F.lit(as_of))
    cols = columns or [c for c in df.columns if c not in ("symbol",)]
    best = F.max_by(F.struct(*[F.col(c) for c in cols]), F.col("date")).alias("_row")
    return df.groupBy("symbol").agg(best).select("symbol", *[F.col(f"_row.{c}").alias(c) for c in cols])


RSI_PANEL_COLUMNS = ["date", "close", "rsi_14", "rsi_signal", "trend_signal", "ma_20", "ma_50"]
# An indicator row depends on its bar and at most this many bars before it.
CONTEXT_BARS = 49


def rsi_signals(mart: DataFrame, as_of: dt.date | None) -> DataFrame:
    """Each stock's RSI, signals and averages from its latest mart row up to ``as_of``."""
    return latest_per_symbol(mart, as_of, RSI_PANEL_COLUMNS).select("symbol", *RSI_PANEL_COLUMNS)


def recent_bars(staged: DataFrame, as_of: dt.date | None, bars: int = CONTEXT_BARS + 1) -> DataFrame:
    """Each symbol's last ``bars`` staged bars up to ``as_of``.

    Written as ``row_number() <= bars``, which Spark turns into a per-partition
    limit before the shuffle, so only that many rows per symbol move.
    """
    if as_of is not None:
        staged = staged.filter(F.col("date") <= F.lit(as_of))
    rank = F.row_number().over(Window.partitionBy("symbol").orderBy(F.col("date").desc()))
    return staged.withColumn("_recent", rank).filter(F.col("_recent") <= bars).drop("_recent")


def rsi_signals_from_bars(staged: DataFrame, as_of: dt.date | None, mart_of) -> DataFrame:
    """The RSI panel computed from each symbol's last 50 bars only.

    The latest row's indicators need just the 49 bars before it, so this equals
    reading the full mart while computing windows over 50 rows per symbol.
    ``mart_of`` builds indicator rows from staged bars.
    """
    return rsi_signals(mart_of(recent_bars(staged, as_of)), None)


def sector_performance(returns_today: DataFrame, sectors: DataFrame) -> DataFrame:
    """Mean daily return per sector on one date; unmapped symbols form one NULL sector."""
    rows = returns_today.join(broadcast_if_small(sectors.select("symbol", "sector")), "symbol", "left")
    units = (F.col("daily_return_pct") * F.lit(10**4)).cast("decimal(38,0)")
    agg = rows.groupBy("sector").agg(
        F.count(F.lit(1)).alias("symbols"), F.sum(units).alias("_s"), F.count("daily_return_pct").alias("_n")
    )
    mean = (div_half_away(F.col("_s"), F.when(F.col("_n") > 0, F.col("_n"))).cast("decimal(38,0)") / F.lit(10**4)).cast(schemas.RETURN)
    return agg.select("sector", F.col("symbols").cast("bigint"), mean.alias("avg_return"))


def top_movers(returns_today: DataFrame, k: int = TOP_K, best_first: bool = True) -> DataFrame:
    """The ``k`` highest (or lowest) non-NULL returns, ties by symbol, with positions 1..k."""
    r = F.col("daily_return_pct")
    order = [r.desc() if best_first else r.asc(), F.col("symbol").asc()]
    top = returns_today.filter(r.isNotNull()).orderBy(*order).limit(k)
    # The window below runs over at most k rows.
    pos = F.row_number().over(Window.orderBy(*order)).cast("int")
    return top.select(pos.alias("position"), "symbol", "close", "daily_return_pct")


def price_history_chart(mart_rows: DataFrame, as_of: dt.date, months: int = 12) -> DataFrame:
    """Close and both means from ``as_of`` minus ``months`` calendar months to ``as_of``."""
    start = F.add_months(F.lit(as_of), -months)
    return (
        mart_rows.filter((F.col("date") >= start) & (F.col("date") <= F.lit(as_of)))
        .select("date", "close", "ma_20", "ma_50")
    )
