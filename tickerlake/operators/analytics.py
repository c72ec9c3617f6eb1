"""Reports over stored bars, deliveries and the indicator mart."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickerlake import schemas
from tickerlake.functions.exact import div_half_away
from tickerlake.functions.normalize import symbol_of
from tickerlake.operators.indicators import symbol_window
from tickerlake.operators.joins import broadcast_if_small
from tickerlake.session import checkpointed

VALUE_COLUMNS = ["open", "high", "low", "close", "volume"]


def market_breadth(returns: DataFrame) -> DataFrame:
    """Advancing, declining, unchanged and no-return bars per date."""
    r = F.col("daily_return_pct")
    return returns.groupBy("date").agg(
        F.count_if(r > 0).cast("bigint").alias("advancers"),
        F.count_if(r < 0).cast("bigint").alias("decliners"),
        F.count_if(r == 0).cast("bigint").alias("unchanged"),
        F.count_if(r.isNull()).cast("bigint").alias("no_return"),
    )


def signal_counts_by_date(mart: DataFrame) -> DataFrame:
    """Per date, stocks carrying each RSI signal and each trend signal."""
    rs, ts = F.col("rsi_signal"), F.col("trend_signal")
    return mart.groupBy("date").agg(
        F.count_if(rs == "Overbought").cast("bigint").alias("overbought"),
        F.count_if(rs == "Oversold").cast("bigint").alias("oversold"),
        F.count_if(rs == "Neutral").cast("bigint").alias("neutral_rsi"),
        F.count_if(ts == "Bullish").cast("bigint").alias("bullish"),
        F.count_if(ts == "Bearish").cast("bigint").alias("bearish"),
        F.count_if(ts == "Neutral").cast("bigint").alias("neutral_trend"),
    )


def trend_changes(mart: DataFrame) -> DataFrame:
    """Bars whose trend signal differs from the same symbol's previous bar."""
    prev = F.lag("trend_signal").over(symbol_window())
    return (
        mart.select("date", "symbol", "trend_signal", prev.alias("previous_trend"))
        .filter(F.col("previous_trend").isNotNull() & (F.col("previous_trend") != F.col("trend_signal")))
        .select("date", "symbol", "previous_trend", "trend_signal")
    )


def bollinger_breakouts(mart: DataFrame) -> DataFrame:
    """Bars closing strictly outside their bands."""
    c, up, lo = F.col("close"), F.col("bb_upper"), F.col("bb_lower")
    side = F.when(c > up, F.lit("above")).when(c < lo, F.lit("below"))
    return (
        mart.filter(up.isNotNull() & lo.isNotNull())
        .select("date", "symbol", "close", "bb_upper", "bb_lower", side.alias("side"))
        .filter(F.col("side").isNotNull())
    )


def sector_daily_summary(mart: DataFrame, sectors: DataFrame) -> DataFrame:
    """Per date and sector: stocks, advancers, decliners, exact mean return and RSI extremes."""
    rows = mart.join(broadcast_if_small(sectors.select("symbol", "sector")), "symbol", "left")
    r = F.col("daily_return_pct")
    agg = rows.groupBy("date", "sector").agg(
        F.count(F.lit(1)).alias("symbols"),
        F.count_if(r > 0).alias("advancers"),
        F.count_if(r < 0).alias("decliners"),
        F.sum((r * F.lit(10**4)).cast("decimal(38,0)")).alias("_s"),
        F.count(r).alias("_n"),
        F.count_if(F.col("rsi_signal") == "Overbought").alias("overbought"),
        F.count_if(F.col("rsi_signal") == "Oversold").alias("oversold"),
    )
    mean = (div_half_away(F.col("_s"), F.when(F.col("_n") > 0, F.col("_n"))).cast("decimal(38,0)") / F.lit(10**4)).cast(schemas.RETURN)
    return agg.select(
        "date",
        "sector",
        *[F.col(c).cast("bigint").alias(c) for c in ["symbols", "advancers", "decliners"]],
        mean.alias("avg_return"),
        *[F.col(c).cast("bigint").alias(c) for c in ["overbought", "oversold"]],
    )


def latest_bar_per_symbol(staged: DataFrame) -> DataFrame:
    """Each symbol's latest staged bar: date, close and volume."""
    best = F.max_by(F.struct("date", "close", "volume"), "date").alias("_b")
    return staged.groupBy("symbol").agg(best).select("symbol", "_b.date", "_b.close", "_b.volume")


def stale_symbols(watchlist: DataFrame, stored: DataFrame) -> DataFrame:
    """Daily-universe symbols whose stored history stops before the latest stored date, or is empty."""
    symbols = watchlist.filter(F.col("in_daily")).select(symbol_of("ticker").alias("symbol")).distinct()
    last = stored.groupBy("symbol").agg(F.max("date").alias("last_date"))
    latest = stored.agg(F.max("date")).first()[0]
    out = symbols.join(last, "symbol", "left")
    if latest is None:
        return out.select("symbol", "last_date")
    return out.filter(F.col("last_date").isNull() | (F.col("last_date") < F.lit(latest))).select("symbol", "last_date")


def trading_gaps(staged: DataFrame) -> DataFrame:
    """Market days missing from each symbol's history between its first and last bar.

    Market days are numbered once (their count is bounded by the calendar). Each
    bar's gap to the previous bar of its symbol, in market days, is expanded to
    the missing day numbers, which map back to dates by an equi-join: work is
    linear in the output, with no range or cross join.
    """
    days = staged.select("date").distinct()
    numbered = days.select("date", (F.row_number().over(Window.orderBy("date")) - 1).alias("day_no"))
    numbered = broadcast_if_small(checkpointed(numbered))
    bars = staged.select("symbol", "date").join(numbered, "date")
    prev = F.lag("day_no").over(Window.partitionBy("symbol").orderBy("day_no"))
    gaps = bars.withColumn("_prev", prev).filter(F.col("day_no") - F.col("_prev") > 1)
    missing = gaps.select("symbol", F.explode(F.sequence(F.col("_prev") + 1, F.col("day_no") - 1)).alias("day_no"))
    return missing.join(numbered, "day_no").select("symbol", "date")


def duplicate_deliveries(normalized: DataFrame) -> DataFrame:
    """Bars delivered more than once: deliveries, distinct batches, distinct versions."""
    version = F.struct(*[F.col(c) for c in VALUE_COLUMNS])
    agg = normalized.groupBy("date", "symbol").agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.count_distinct("batch_id").alias("batches"),
        F.count_distinct(version).alias("versions"),
    )
    return agg.filter(F.col("deliveries") > 1).select(
        "date", "symbol", *[F.col(c).cast("bigint").alias(c) for c in ["deliveries", "batches", "versions"]]
    )


def correction_audit(normalized: DataFrame, stored: DataFrame) -> DataFrame:
    """Deliveries whose normalised values differ from the stored bar (NULL equals NULL)."""
    delivered = normalized.groupBy("batch_id", "date", "symbol").agg(
        F.min(F.struct(*[F.col(c) for c in VALUE_COLUMNS])).alias("_v"),
        F.max(F.struct(*[F.col(c) for c in VALUE_COLUMNS])).alias("_w"),
    )
    s = stored.select("date", "symbol", *[F.col(c).alias(f"_s_{c}") for c in VALUE_COLUMNS])
    joined = delivered.join(s, ["date", "symbol"])

    def differs(v: str) -> F.Column:
        d = F.lit(False)
        for c in VALUE_COLUMNS:
            d = d | ~F.col(f"{v}.{c}").eqNullSafe(F.col(f"_s_{c}"))
        return d

    return joined.filter(differs("_v") | differs("_w")).select(
        "batch_id",
        "date",
        "symbol",
        F.col("_s_close").cast(schemas.PRICE).alias("stored_close"),
        F.col("_v.close").cast(schemas.PRICE).alias("delivered_close"),
    )


def sector_rotation(returns: DataFrame, sectors: DataFrame) -> DataFrame:
    """Per calendar month and sector: bars, exact 4-place mean daily return, and
    the sector's rank among the month's sectors (best first, ties share a rank,
    NULL means last). Unmapped symbols form one NULL sector.

    One aggregation per (month, sector), combined map-side; the rank window then
    runs over at most one row per sector and month.
    """
    rows = returns.join(broadcast_if_small(sectors.select("symbol", "sector")), "symbol", "left")
    r = F.col("daily_return_pct")
    agg = rows.groupBy(F.trunc("date", "month").alias("month"), "sector").agg(
        F.count(F.lit(1)).alias("bars"),
        F.sum((r * F.lit(10**4)).cast("decimal(38,0)")).alias("_s"),
        F.count(r).alias("_n"),
    )
    mean = (div_half_away(F.col("_s"), F.when(F.col("_n") > 0, F.col("_n"))).cast("decimal(38,0)") / F.lit(10**4)).cast(schemas.RETURN)
    means = agg.select("month", "sector", F.col("bars").cast("bigint"), mean.alias("avg_return"))
    rank = F.rank().over(Window.partitionBy("month").orderBy(F.col("avg_return").desc_nulls_last())).cast("bigint")
    return means.withColumn("sector_rank", rank)
