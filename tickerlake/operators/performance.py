"""Reports over a symbol's stored history: longer bars, risk, signals and total return."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickerlake.operators.indicators import running, symbol_window
from tickerlake.operators.joins import broadcast_if_small

#: Trading days that a yearly volatility is stated for.
DAYS_PER_YEAR = 252


def period_bars(staged: DataFrame) -> DataFrame:
    """One bar per week (from Monday) and per calendar month of each symbol.

    Open and close come from the period's first and last bar. One aggregation
    serves both periods and is combined before the shuffle.
    """
    periods = F.array(*(F.struct(F.lit(p).alias("period"), F.trunc("date", p).alias("start")) for p in ("week", "month")))
    rows = staged.withColumn("p", F.explode(periods)).select("p.*", *staged.columns)
    return rows.groupBy("period", "start", "symbol").agg(
        F.min(F.struct("date", "open"))["open"].alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        F.max(F.struct("date", "close"))["close"].alias("close"),
        F.sum("volume").alias("volume"),
        F.count("*").alias("bars"),
    )


def risk_profile(staged: DataFrame, benchmark: str) -> DataFrame:
    """Per symbol: bars, yearly volatility, worst fall from a peak, and beta against ``benchmark``.

    Volatility and beta are NULL where fewer than two returns exist; beta also
    where the benchmark did not move.
    """
    close = F.col("close").cast("double")
    rows = staged.select(
        "date",
        "symbol",
        (close / F.lag(close).over(symbol_window()) - 1).alias("r"),
        (1 - close / F.max(close).over(running())).alias("fall"),
    )
    # The benchmark has one row for each trading day. Its own filter reaches the scan.
    of_benchmark = staged.where(F.col("symbol") == benchmark)
    market = of_benchmark.select("date", (close / F.lag(close).over(symbol_window()) - 1).alias("m")).where("m is not null")
    both = rows.join(broadcast_if_small(market), "date", "left").withColumn("m", F.when(F.col("r").isNotNull(), F.col("m")))
    moved = (F.count("m") > 1) & (F.max("m") > F.min("m"))
    return both.groupBy("symbol").agg(
        F.count("*").alias("bars"),
        F.when(F.count("r") > 1, F.stddev_samp("r") * F.sqrt(F.lit(DAYS_PER_YEAR))).alias("volatility"),
        F.max("fall").alias("max_drawdown"),
        F.when(moved, F.covar_samp("r", "m") / F.when(moved, F.var_samp("m"))).alias("beta"),
    )


def signal_backtest(mart: DataFrame, horizons: tuple[int, ...] = (5, 20)) -> DataFrame:
    """What closes did in the bars after each signal: bars, winners and mean return in percent.

    Bars without a bar that many places later are left out.
    """
    ahead = mart.select("rsi_signal", "trend_signal", "close", *(F.lead("close", h).over(symbol_window()).alias(f"later_{h}") for h in horizons))
    cases = [
        F.struct(F.lit(s).alias("signal_type"), F.col(s).alias("signal"), F.lit(h).alias("horizon"), F.col(f"later_{h}").alias("later"))
        for s in ("rsi_signal", "trend_signal")
        for h in horizons
    ]
    rows = ahead.select("close", F.explode(F.array(*cases)).alias("c")).select("close", "c.*").where("later is not null")
    change = (F.col("later") - F.col("close")).cast("double") / F.col("close").cast("double") * 100
    return rows.groupBy("signal_type", "signal", "horizon").agg(
        F.count("*").alias("bars"), F.count_if(F.col("later") > F.col("close")).alias("winners"), F.avg(change).alias("mean_return_pct")
    )


def trend_portfolio(mart: DataFrame, benchmark: str) -> DataFrame:
    """Daily value of an equal-weight portfolio of the stocks in a bullish trend, and of the benchmark.

    A stock is held on a date if its bar before was bullish, so nothing is
    decided on prices of the day itself. Both values start from 100; a date
    without holdings, or without a benchmark return, leaves the value as it was.
    """
    close = F.col("close").cast("double")
    change = mart.select("date", "symbol", (close / F.lag(close).over(symbol_window()) - 1).alias("r"), F.lag("trend_signal").over(symbol_window()).alias("trend"))
    stock = F.col("symbol") != benchmark
    held = F.when(stock & (F.col("trend") == "Bullish"), F.col("r"))
    days = change.groupBy("date").agg(F.count(held).alias("holdings"), F.avg(held).alias("mean"), F.max(F.when(~stock, F.col("r"))).alias("market"))
    # One row for each trading day is left here.
    so_far = Window.orderBy("date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    grown = {name: 100 * F.product(1 + F.coalesce(r, F.lit(0.0))).over(so_far) for name, r in (("portfolio_value", F.col("mean")), ("benchmark_value", F.col("market")))}
    return days.withColumns(grown).select("date", "holdings", "portfolio_value", "benchmark_value")


def total_return_index(unadjusted: DataFrame) -> DataFrame:
    """Price return and total return of closes as traded, both 100 on a symbol's first usable bar.

    Splits are undone and dividends are reinvested at the next usable close.
    Rows without a positive close are not returned, but their splits and
    dividends count.
    """
    split = F.when(F.col("split") > 0, F.col("split").cast("double")).otherwise(1.0)
    dividend = F.when(F.col("dividend") > 0, F.col("dividend").cast("double")).otherwise(0.0)
    held = unadjusted.withColumn("shares", F.product(split).over(running()))
    paid = held.withColumn("paid", F.sum(dividend * F.col("shares")).over(running()))
    usable = paid.where("close > 0").withColumn("value", F.col("close").cast("double") * F.col("shares"))
    cash = F.col("paid") - F.lag("paid").over(symbol_window())
    # Each payment buys more of the stock, so the total is the price index times the growth in holdings.
    grown = usable.withColumn("growth", F.coalesce(1 + cash / F.col("value"), F.lit(1.0)))
    price = 100 * F.col("value") / F.first("value").over(running())
    return grown.select("date", "symbol", "close", price.alias("price_index"), (price * F.product("growth").over(running())).alias("total_return_index"))


def bar_version_history(normalized: DataFrame) -> DataFrame:
    """Every version of each delivered bar, with the time from which and until which it was the newest.

    ``normalized`` holds deliveries with batch_id and received_at. A version is
    an unbroken run of equal deliveries; the last one has no end.
    """
    values = ["open", "high", "low", "close", "volume"]
    newest = F.max(F.struct("batch_id", *values)).alias("d")
    bar = Window.partitionBy("date", "symbol").orderBy("received_at")
    rows = normalized.groupBy("date", "symbol", "received_at").agg(newest).select("date", "symbol", "received_at", F.struct(*(f"d.{v}" for v in values)).alias("v"))
    starts = rows.withColumn("before", F.lag("v").over(bar)).where(~F.col("v").eqNullSafe(F.col("before")))
    return starts.select("date", "symbol", "v.*", F.col("received_at").alias("valid_from"), F.lead("received_at").over(bar).alias("valid_to"))
