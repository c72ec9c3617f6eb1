"""Data-quality checks over fetch batches and delivered rows.

Every per-batch figure comes from one aggregation of the feed by ``batch_id``
(combined map-side), joined to the batch list so empty batches appear with 0.
"Missing" means NULL or NaN throughout.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickerlake.functions.normalize import is_missing, local_date, nan_to_null, symbol_of, utc_date
from tickerlake.operators.joins import broadcast_if_small
from tickerlake.schemas import MAX_SYMBOL_LENGTH, PRICE_LIMIT, VENDOR_PRICE_FIELDS

CHECKS = ("non_empty", "positive_prices", "high_low", "critical_nulls")
ROW_CHECKS = ("positive_prices", "high_low", "critical_nulls")
# A delivery is late when its bar date is more than this many days before it landed.
LATE_AFTER_DAYS = 7


def positive_prices_violation(prices=("Open", "High", "Low", "Close")) -> Column:
    """Any of the prices present and <= 0 (missing values are not violations)."""
    bad = F.lit(False)
    for p in prices:
        bad = bad | (~is_missing(p) & (F.col(p) <= 0))
    return F.coalesce(bad, F.lit(False))


def high_low_violation(high: str = "High", low: str = "Low") -> Column:
    """High below Low with both present."""
    return F.coalesce(~is_missing(high) & ~is_missing(low) & (F.col(high) < F.col(low)), F.lit(False))


def critical_nulls_violation(date: str = "Date", ticker: str = "ticker", close: str = "Close") -> Column:
    """Date, ticker or close missing."""
    return F.col(date).isNull() | F.col(ticker).isNull() | is_missing(close)


def row_check_columns() -> dict[str, Column]:
    return {
        "positive_prices": positive_prices_violation(),
        "high_low": high_low_violation(),
        "critical_nulls": critical_nulls_violation(),
    }


def batch_profile(feed: DataFrame, batches: DataFrame, approximate_symbols: bool = False) -> DataFrame:
    """Per fetch batch: rows, distinct symbols and each row check's violations.

    Batches with no feed rows get 0 everywhere. ``approximate_symbols`` uses a
    HyperLogLog estimate (relative error about 1%) instead of an exact count.
    """
    checks = row_check_columns()
    sym = symbol_of("ticker")
    distinct = (
        F.approx_count_distinct(sym, rsd=0.01) if approximate_symbols else F.count_distinct(sym)
    ).alias("symbols")
    per_batch = feed.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("rows"),
        distinct,
        *[F.count_if(c).alias(name) for name, c in checks.items()],
    )
    out = batches.select("batch_id", "kind").join(per_batch, "batch_id", "left")
    zero = F.lit(0).cast("bigint")
    return out.select(
        "batch_id",
        "kind",
        *[F.coalesce(F.col(c).cast("bigint"), zero).alias(c) for c in ["rows", "symbols", *checks]],
    )


def batch_report(feed: DataFrame, batches: DataFrame) -> DataFrame:
    """One quality line per batch with the overall verdict."""
    p = batch_profile(feed, batches)
    passed = (F.col("rows") > 0) & (F.col("positive_prices") == 0) & (F.col("high_low") == 0) & (F.col("critical_nulls") == 0)
    return p.withColumn("passed", passed)


def gate_checks(profile: DataFrame) -> DataFrame:
    """Four rows per batch: ``batch_id, check, violations, passed``."""
    with_empty = profile.withColumn("non_empty", F.when(F.col("rows") == 0, 1).otherwise(0).cast("bigint"))
    long = with_empty.unpivot("batch_id", list(CHECKS), "check", "violations")
    return long.select("batch_id", "check", "violations", (F.col("violations") == 0).alias("passed"))


def batch_check(profile: DataFrame, check: str) -> DataFrame:
    """``batch_id, violations, passed`` for one row check."""
    return profile.select("batch_id", F.col(check).alias("violations"), (F.col(check) == 0).alias("passed"))


def empty_batches(profile: DataFrame) -> DataFrame:
    return profile.select("batch_id", "rows", (F.col("rows") == 0).alias("empty"))


class GateFailure(RuntimeError):
    """A batch failed one or more checks; it was not loaded."""

    def __init__(self, failed: dict[str, int]):
        self.failed = failed
        super().__init__("batch failed checks: " + ", ".join(f"{k} ({v})" for k, v in failed.items()))


def batch_gate(batch: DataFrame, date="date", symbol="symbol", prices=("open", "high", "low", "close")) -> dict[str, int]:
    """Violations of each gate check over one canonical batch, from one aggregation.

    ``non_empty`` is 1 for a batch with no rows. Nothing but the four counts
    reaches the driver.
    """
    row = batch.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(positive_prices_violation(prices)).alias("positive_prices"),
        F.count_if(high_low_violation(prices[1], prices[2])).alias("high_low"),
        F.count_if(critical_nulls_violation(date, symbol, prices[3])).alias("critical_nulls"),
    ).first()
    return {
        "non_empty": 1 if row["rows"] == 0 else 0,
        "positive_prices": int(row["positive_prices"]),
        "high_low": int(row["high_low"]),
        "critical_nulls": int(row["critical_nulls"]),
    }


def enforce_gate(batch: DataFrame, **kw) -> dict[str, int]:
    """Raise :class:`GateFailure` naming every failed check; return the counts otherwise."""
    counts = batch_gate(batch, **kw)
    failed = {k: v for k, v in counts.items() if v}
    if failed:
        raise GateFailure(failed)
    return counts


def failure_reasons() -> Column:
    """The failed row checks, in check order, as an array (empty when none failed)."""
    checks = row_check_columns()
    return F.array_compact(F.array(*[F.when(c, F.lit(name)) for name, c in checks.items()]))


def quarantine(feed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split delivered rows into (failing rows with their reasons, clean rows)."""
    tagged = feed.withColumn("reasons", failure_reasons())
    bad = tagged.filter(F.size("reasons") > 0)
    good = tagged.filter(F.size("reasons") == 0).drop("reasons")
    return bad, good


def missing_tickers(feed: DataFrame, batches: DataFrame) -> DataFrame:
    """Requested tickers for which a batch returned no rows at all."""
    requested = batches.select("batch_id", F.explode(F.array_distinct("tickers")).alias("ticker"))
    returned = feed.select("batch_id", "ticker").distinct()
    return requested.join(returned, ["batch_id", "ticker"], "left_anti")


def rows_per_ticker(feed: DataFrame) -> DataFrame:
    return feed.groupBy("batch_id", "ticker").agg(F.count(F.lit(1)).alias("rows"))


def batch_summary(profile: DataFrame) -> DataFrame:
    return profile.select("batch_id", "rows", "symbols")


def freshness(batches: DataFrame, stored: DataFrame, kinds=("daily",)) -> DataFrame:
    """Per run batch: stored rows dated its ``as_of``; a zero only warns."""
    runs = batches.filter(F.col("kind").isin(list(kinds))).select("batch_id", "as_of")
    per_date = stored.groupBy("date").agg(F.count(F.lit(1)).alias("rows_on_as_of"))
    out = runs.join(broadcast_if_small(per_date), runs.as_of == per_date.date, "left")
    n = F.coalesce(F.col("rows_on_as_of"), F.lit(0)).cast("bigint")
    return out.select("batch_id", "as_of", n.alias("rows_on_as_of"), (n == 0).alias("warning"))


def landing_quality(feed: DataFrame) -> DataFrame:
    """Per landing day (UTC date of ``received_at``): rows, bad rows and late rows."""
    checks = row_check_columns()
    bad = checks["positive_prices"] | checks["high_low"] | checks["critical_nulls"]
    landed = utc_date("received_at")
    late = F.datediff(landed, local_date("Date")) > LATE_AFTER_DAYS
    return (
        feed.withColumn("landing_date", landed)
        .groupBy("landing_date")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(bad).alias("bad_rows"),
            F.count_if(F.coalesce(late, F.lit(False))).alias("late_rows"),
        )
    )


def load_reconciliation(feed: DataFrame, batches: DataFrame, watchlist: DataFrame, stored: DataFrame) -> DataFrame:
    """What loading all deliveries does with the rows of each batch; the five counts add up to ``delivered``.

    A row counts under the first that applies: its ticker is not listed, it
    cannot be stored, its bar is stored already, it is the bar's first delivery,
    or it repeats one. Batches without rows have zeros.
    """
    # From here on a double rounds to the limit at four places.
    limit = F.lit(PRICE_LIMIT - 0.00005)
    too_big = reduce(or_, (F.coalesce(F.abs(nan_to_null(c)) >= limit, F.lit(False)) for c in VENDOR_PRICE_FIELDS))
    symbol = symbol_of("ticker")
    listed = watchlist.select("ticker").distinct().withColumn("listed", F.lit(True))
    rows = feed.join(broadcast_if_small(listed), "ticker", "left").select(
        "batch_id",
        "received_at",
        local_date("Date").alias("date"),
        symbol.alias("symbol"),
        F.when(F.col("listed").isNull(), "outside_universe").when(too_big | (F.length(symbol) > MAX_SYMBOL_LENGTH), "rejected").alias("fate"),
    )
    # Copies within a batch are counted before anything else is shuffled by bar.
    counted = rows.groupBy("date", "symbol", "batch_id", "received_at", "fate").agg(F.count("*").alias("n"))
    known = stored.select("date", "symbol").distinct().withColumn("stored", F.lit(True))
    judged = counted.join(known, ["date", "symbol"], "left").withColumn("fate", F.coalesce("fate", F.when(F.col("stored"), "already_stored"), F.lit("new")))
    order = Window.partitionBy("date", "symbol", "fate").orderBy("received_at", "batch_id")
    first = ((F.col("fate") == "new") & (F.row_number().over(order) == 1)).cast("long")
    fates = ("outside_universe", "rejected", "already_stored")
    sums = judged.withColumn("inserted", first).groupBy("batch_id").agg(
        F.sum("n").alias("delivered"),
        *(F.sum(F.when(F.col("fate") == f, F.col("n"))).alias(f) for f in fates),
        F.sum("inserted").alias("inserted"),
        F.sum(F.when(F.col("fate") == "new", F.col("n") - F.col("inserted"))).alias("repeated"),
    )
    return batches.select("batch_id").join(sums, "batch_id", "left").na.fill(0, sums.columns[1:])
