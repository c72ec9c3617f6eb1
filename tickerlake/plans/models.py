"""The layered models: staging -> intermediate -> indicator mart -> sector mart.

Each model is a ``DataFrame -> DataFrame`` function; chain them with
``DataFrame.transform``. The indicator mart costs one shuffle (by symbol) and
one sort; every window shares it. The sector mart costs one more, by date, which
serves both the market rank and the sector mean; the sector map is broadcast
after a size check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickerlake import schemas
from tickerlake.functions.exact import div_half_away
from tickerlake.operators import indicators as ind
from tickerlake.operators.joins import broadcast_if_small

# The indicator mart's columns that the sector mart is made from.
SECTOR_INPUTS = [
    "date", "symbol", "close", "daily_return_pct", "rsi_14", "rsi_signal", "trend_signal", "ma_20", "ma_50", "bb_upper", "bb_lower",
]


def stg_cast(bronze: DataFrame) -> DataFrame:
    """Stored bars cast to the staging types; values are unchanged."""
    return bronze.select(
        F.col("date").cast("date").alias("date"),
        F.col("symbol"),
        *[F.col(c).cast(schemas.PRICE).alias(c) for c in schemas.PRICE_COLUMNS],
        F.col("volume").cast("bigint").alias("volume"),
    )


def stg_filter(bars: DataFrame) -> DataFrame:
    """Keep bars with close > 0, high >= low, and a date and symbol.

    A NULL close, high or low fails its comparison and drops the bar; open and
    volume are not looked at. The comparisons reach the Parquet scan as pushed filters.
    """
    return bars.filter(
        (F.col("close") > 0)
        & (F.col("high") >= F.col("low"))
        & F.col("date").isNotNull()
        & F.col("symbol").isNotNull()
    )


def stg_stock_prices(bronze: DataFrame) -> DataFrame:
    """Staging model: the seven business columns of bars passing the defensive filter."""
    return stg_filter(stg_cast(bronze))


def int_daily_returns(staged: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Intermediate model: staged bars plus return, moving means and 20-bar deviation; ``keep`` names further columns to pass on."""
    return (
        staged.transform(ind.add_daily_return)
        .transform(ind.add_moving_averages)
        .select(*schemas.INTERMEDIATE_COLUMNS, *keep)
    )


def indicators_from_intermediate(intermediate: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    return ind.add_indicators(intermediate).select(*schemas.INDICATOR_COLUMNS, *keep)


def mart_technical_indicators(staged: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Indicator mart over staged bars: 17 columns, one row per bar; ``keep`` names further columns to pass on."""
    return indicators_from_intermediate(int_daily_returns(staged, keep), keep)


def sector_join(rows: DataFrame, sectors: DataFrame) -> DataFrame:
    """Attach ``sector`` by exact symbol; unmapped symbols get NULL."""
    dim = sectors.select("symbol", "sector")
    return rows.join(broadcast_if_small(dim), "symbol", "left")


def _ret_units(ret: str = "daily_return_pct"):
    return (F.col(ret) * F.lit(10**4)).cast("decimal(38,0)")


def add_sector_avg_return(rows: DataFrame, ret: str = "daily_return_pct") -> DataFrame:
    """Equal-weight mean return of the row's sector on its date; all unmapped symbols form one sector.

    Exact to four places, half away from zero; NULL returns are left out.
    """
    sector = Window.partitionBy("date", "sector")
    summed, count = F.sum(_ret_units(ret)).over(sector), F.count(ret).over(sector)
    sums = rows.withColumns({"_s": summed, "_c": count})
    mean = div_half_away(F.col("_s"), F.when(F.col("_c") > 0, F.col("_c"))).cast("decimal(38,0)") / F.lit(10**4)
    return sums.withColumn("sector_avg_return", mean.cast(schemas.RETURN)).drop("_s", "_c")


def add_daily_return_rank(rows: DataFrame, ret: str = "daily_return_pct") -> DataFrame:
    """Market-wide rank per date, best first, NULLs last, ties sharing a rank."""
    market = Window.partitionBy("date").orderBy(F.col(ret).desc_nulls_last())
    return rows.withColumn("daily_return_rank", F.rank().over(market).cast("bigint"))


def add_cross_section(rows: DataFrame, ret: str = "daily_return_pct") -> DataFrame:
    """The market rank and the sector mean. Rows are dealt out once, by date, for both.

    A date holds at most one row for each listed symbol, however long the history.
    """
    by_date = rows.repartition("date")
    return add_sector_avg_return(add_daily_return_rank(by_date, ret), ret)


def mart_sector_performance(indicators: DataFrame, sectors: DataFrame) -> DataFrame:
    """Sector mart: indicator rows with sector, sector mean return and market rank."""
    rows = sector_join(indicators.select(SECTOR_INPUTS), sectors)
    return add_cross_section(rows).select(schemas.SECTOR_MART_COLUMNS)
