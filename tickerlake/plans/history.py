"""Marts as they were known at past times, from every version of the stored and delivered bars."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickerlake.operators import ingest
from tickerlake.operators.indicators import MA_LONG, symbol_window
from tickerlake.operators.joins import broadcast_if_small
from tickerlake.plans import models

VALUES = ["open", "high", "low", "close", "volume"]
#: Later bars looked at to tell that a bar has left the longest frame; some of them may be unusable.
LATER = MA_LONG + 10
#: Daily reports are made at this time (UTC).
REPORT_TIME = "INTERVAL '10:30' HOUR TO MINUTE"


def bar_versions(stored: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Each version of every bar with the times from and until which it was the valid one.

    ``stored`` are bars with loaded_at, ``deliveries`` clean normalised ones with
    received_at and batch_id. What came last is valid; a stored bar wins over a
    delivery of the same moment. A repeat of the same values is no new version.
    The last version has no end. Rows are dealt out once, by symbol, for this
    and for what follows.
    """
    kept = stored.select("symbol", "date", F.col("loaded_at").alias("since"), F.lit(1).alias("stored"), F.lit(0).cast("long").alias("batch_id"), *VALUES)
    sent = deliveries.select("symbol", "date", F.col("received_at").alias("since"), F.lit(0).alias("stored"), "batch_id", *VALUES)
    newest = F.max(F.struct("stored", "batch_id", *VALUES)).alias("v")
    bar = Window.partitionBy("symbol", "date").orderBy("since")
    versions = kept.unionByName(sent).repartition("symbol").groupBy("symbol", "date", "since").agg(newest)
    values = F.struct(*[F.col(f"v.{v}") for v in VALUES])
    versions = versions.withColumn("repeat", values.eqNullSafe(F.lag(values).over(bar)) & (F.row_number().over(bar) > 1)).where("not repeat")
    return versions.select("symbol", "date", "since", F.lead("since").over(bar).alias("until"), *[F.col(f"v.{v}").alias(v) for v in VALUES])


def _needed(versions: DataFrame, first_report: Column) -> DataFrame:
    """``versions`` that pass staging, with ``until`` cut to when 50 later bars are known for good.

    From then on a symbol's latest indicators no longer depend on the bar, so old
    bars drop out here and the rest of the work does not grow with history.
    ``replaced`` tells whether a version ended before that.
    """
    usable = (F.col("close") > 0) & (F.col("high") >= F.col("low"))
    marked = versions.withColumn("usable", F.coalesce(usable, F.lit(False)))
    # For good: usable since its first version, or since the last unusable one ended.
    since = F.when(F.count_if(~F.col("usable") & F.col("until").isNull()) == 0, F.greatest(F.min("since"), F.max(F.when(~F.col("usable"), F.col("until")))))
    later = Window.partitionBy("symbol").orderBy("date").rowsBetween(1, LATER)
    bars = marked.groupBy("symbol", "date").agg(since.alias("good"), F.collect_list(F.struct("since", "until", "usable", *VALUES)).alias("versions"))
    # Most bars are out of reach by the first report; running counts find them without looking at a frame for each.
    settled = F.count_if(F.col("good") <= first_report)
    symbol = Window.partitionBy("symbol").orderBy("date")
    after = settled.over(symbol.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)) - settled.over(symbol.rowsBetween(Window.unboundedPreceding, 0))
    bars = bars.withColumn("after", after).where(F.col("after") < MA_LONG)
    bars = bars.select("symbol", "date", "versions", F.when(F.count("good").over(later) >= MA_LONG, F.max("good").over(later)).alias("gone"))
    needed = bars.select("symbol", "date", "gone", F.inline("versions")).where("usable")
    needed = needed.withColumn("replaced", F.col("until").isNotNull() & F.coalesce(F.col("until") < F.col("gone"), F.lit(True)))
    return needed.withColumn("until", F.least("until", "gone")).where("until is null or until > since").drop("usable", "gone")


def _series(known: DataFrame, last: int) -> DataFrame:
    """``known`` bars as series that only grow at their end from report to report.

    A bar is known from report ``a`` to report ``b``. A symbol's series ends, and
    the next begins, at a report that finds a bar replaced or an older one added.
    Adds the series' first report ``first`` and last one ``end``, and ``start``,
    the first of its reports that knows the bar.
    """
    symbol = Window.partitionBy("symbol")
    newest_before = F.max("date").over(symbol.orderBy("a").rangeBetween(Window.unboundedPreceding, -1))
    marked = known.withColumn("inserted", F.when(newest_before > F.col("date"), F.col("a")))
    changed = F.array_union(F.collect_set("inserted").over(symbol), F.collect_set(F.when(F.col("replaced"), F.col("b") + 1)).over(symbol))
    marked = marked.withColumn("firsts", F.array_sort(F.array_union(F.array(F.lit(1)), changed)))
    spans = F.transform("firsts", lambda first, i: F.struct(first.alias("first"), (F.coalesce(F.get("firsts", i + 1), F.lit(last + 1)) - 1).alias("end")))
    met = F.filter(spans, lambda s: (s["first"] <= F.col("b")) & (s["end"] >= F.col("a")))
    return marked.select("symbol", "date", *VALUES, "a", F.inline(met)).withColumn("start", F.greatest("a", "first"))


def signals_as_known(stored: DataFrame, deliveries: DataFrame, reports: DataFrame) -> DataFrame:
    """Each symbol's latest signals at every report, from what was stored or received by then.

    ``reports`` has one ``as_of`` date for each; a report is made at 10:30 UTC on
    that date. A version of a bar is valid for a run of consecutive reports.
    Their numbers come from a calendar with one row for each day, by an equality
    join, so no version is compared with all reports. While a symbol only gains
    newer bars, its reports share one series, whose indicators are computed once.
    """
    numbered = reports.select("as_of").distinct().withColumn("number", F.row_number().over(Window.orderBy("as_of")))
    # The calendar: the number of the first report on each day or after it. One row for each day.
    previous = F.coalesce(F.lag("as_of").over(Window.orderBy("as_of")), F.lit("0001-01-01").cast("date"))
    spans = numbered.withColumn("previous", previous)
    last, first_day, last_day = numbered.agg(F.max("number"), F.min("as_of"), F.max("as_of")).first()
    if last is None:
        first_day, last_day, last = "2000-01-01", "2000-01-01", 0
    start = F.greatest(F.date_add("previous", 1), F.lit(first_day).cast("date"))
    calendar = spans.select("number", F.explode(F.sequence(start, "as_of")).alias("day"))

    def day_of(moment: str):
        """The first date whose report would be at or after the moment, not before the calendar's start; null stays null."""
        shifted = F.col(moment) - F.expr(REPORT_TIME)
        day = F.to_date(shifted)
        day = F.when(shifted > day.cast("timestamp"), F.date_add(day, 1)).otherwise(day)
        return F.when(day.isNotNull(), F.greatest(day, F.lit(first_day).cast("date")))

    needed = _needed(bar_versions(stored, deliveries), F.lit(first_day).cast("timestamp")).withColumns({"from_day": day_of("since"), "to_day": day_of("until")})
    needed = needed.where((F.col("from_day") <= F.lit(last_day).cast("date")) & (F.col("to_day").isNull() | (F.col("to_day") > F.lit(first_day).cast("date"))))
    found = needed.join(broadcast_if_small(calendar.select(F.col("day").alias("from_day"), F.col("number").alias("a"))), "from_day")
    found = found.join(broadcast_if_small(calendar.select(F.col("day").alias("to_day"), F.col("number").alias("next"))), "to_day", "left")
    known = found.withColumn("b", F.coalesce("next", F.lit(last + 1)) - 1).where("b >= a")
    series = _series(known, last).select("date", F.concat_ws("|", "first", "symbol").alias("symbol"), *VALUES, "start", "end")
    rows = models.mart_technical_indicators(series, keep=("start", "end"))
    # A bar is the latest one until the report that knows the next.
    until = F.coalesce(F.lead("start").over(symbol_window()), F.col("end") + 1) - 1
    rows = rows.withColumn("until", until).where("until >= start").withColumn("number", F.explode(F.sequence("start", "until")))
    named = rows.withColumn("symbol", F.expr("substring(symbol, length(substring_index(symbol, '|', 1)) + 2)"))
    return named.join(broadcast_if_small(numbered), "number").select("as_of", "symbol", "date", "close", "rsi_14", "rsi_signal", "trend_signal", "ma_20", "ma_50")
