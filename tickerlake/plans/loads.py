"""Batch load jobs: the first (backfill) load and the recurring daily load."""

from __future__ import annotations

import datetime as dt
import logging
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerlake.operators import ingest, quality
from tickerlake.session import checkpointed
from tickerlake.sources.bronze import BronzeTable, SnapshotTable

log = logging.getLogger(__name__)

# The backfill's run date and look-back, and the daily load's look-back.
BACKFILL_AS_OF = dt.date(2024, 12, 31)
BACKFILL_DAYS = 365
DAILY_DAYS = 2


@dataclass
class LoadReport:
    """What a load did; only counts and small per-batch tables."""

    batch_rows: int = 0
    batch_symbols: int = 0
    written: int = 0
    table_rows: int = 0
    gate: dict[str, int] = field(default_factory=dict)
    failed_batches: DataFrame | None = None
    freshness: DataFrame | None = None
    new_rows: DataFrame | None = None


def backfill_batch(wide: DataFrame, watchlist: DataFrame, as_of: dt.date = BACKFILL_AS_OF, days_back: int = BACKFILL_DAYS) -> DataFrame:
    """Normalised backfill bars from a wide download: universe, complete bars, window."""
    long = ingest.wide_to_long(wide)
    long = ingest.universe_filter(long, watchlist, "backfill")
    long = ingest.drop_incomplete(long)
    normalized = ingest.normalize_delivery(long)
    return ingest.fixed_window(normalized, as_of, days_back)


def backfill_load(wide: DataFrame, watchlist: DataFrame, bronze: BronzeTable, as_of: dt.date = BACKFILL_AS_OF, days_back: int = BACKFILL_DAYS) -> LoadReport:
    """Create the table if absent, gate the batch, strictly append it, report counts.

    Any gate failure, limit violation or key clash raises before anything is written.
    """
    bronze.create_if_absent()
    batch = backfill_batch(wide, watchlist, as_of, days_back).cache()
    try:
        report = LoadReport()
        report.gate = quality.enforce_gate(batch)
        ingest.check_storable(batch)
        summary = batch.agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("symbol").alias("symbols")).first()
        report.batch_rows, report.batch_symbols = int(summary["rows"]), int(summary["symbols"])
        report.written = bronze.append(ingest.conform(batch))
        report.table_rows = bronze.row_count()
        log.info(
            "backfill appended %d bars for %d symbols; the table now holds %d",
            report.batch_rows, report.batch_symbols, report.table_rows,
        )
        return report
    finally:
        batch.unpersist()


def daily_deliveries(feed: DataFrame, batches: DataFrame, watchlist: DataFrame, kinds=("daily", "retry")) -> DataFrame:
    """Feed rows of the recurring batches, in the daily universe and inside each batch's window.

    Keeps ``batch_id`` and ``received_at`` for choosing the first delivery.
    """
    runs = batches.filter(F.col("kind").isin(list(kinds)))
    rows = ingest.universe_filter(feed, watchlist, "daily")
    windowed = ingest.lookback_window(rows, runs)
    return windowed.drop("bar_date", "kind", "as_of", "days_back")


def daily_load(feed: DataFrame, batches: DataFrame, watchlist: DataFrame, bronze: BronzeTable, loaded_at=None) -> LoadReport:
    """Insert the first delivery of every bar not yet stored; stored bars are never replaced.

    The first delivery of a bar is the earliest received, then the smallest
    batch id, which equals applying the batches one by one in received order.
    Every batch is handled in one pass rather than a driver loop. Empty batches
    are reported as failed runs; the freshness count per daily run only warns.
    """
    rows = daily_deliveries(feed, batches, watchlist)
    normalized = ingest.normalize_delivery(rows, keep=("batch_id", "received_at")).cache()
    try:
        ingest.check_storable(normalized)
        first = ingest.first_delivery(ingest.conform(normalized))
        report = LoadReport()
        report.new_rows, report.written = bronze.insert_new(first, loaded_at)
        profile = quality.batch_profile(feed, batches.filter(F.col("kind").isin("daily", "retry")))
        report.failed_batches = profile.filter(F.col("rows") == 0).select("batch_id", "kind")
        report.freshness = quality.freshness(batches, bronze.read(), kinds=("daily", "retry"))
        report.table_rows = bronze.row_count()
        empty = report.failed_batches.count()
        stale = report.freshness.filter("warning").count()
        if empty:
            log.error("%d recurring batches returned no rows and count as failed runs", empty)
        if stale:
            log.warning("%d daily runs have no stored bar dated their run date (holiday or weekend?)", stale)
        log.info("daily load wrote %d bars; the table now holds %d", report.written, report.table_rows)
        return report
    finally:
        normalized.unpersist()


def insert_all_deliveries(feed: DataFrame, watchlist: DataFrame, bronze: BronzeTable, universe: str = "any", loaded_at=None) -> int:
    """Insert-if-absent of every delivered bar whose ticker is listed, all batch kinds."""
    rows = ingest.universe_filter(feed, watchlist, universe)
    normalized = ingest.normalize_delivery(rows, keep=("batch_id", "received_at")).persist()
    try:
        ingest.check_storable(normalized)
        first = ingest.first_delivery(ingest.conform(normalized))
        return bronze.insert_if_absent(first, loaded_at)
    finally:
        normalized.unpersist()


def apply_corrections(feed: DataFrame, watchlist: DataFrame, bronze: BronzeTable, loaded_at=None) -> int:
    """Let the newest clean delivery of a bar replace the stored one, if it arrived after that was stored.

    Bars not stored yet are added. The new bars and the log of what they
    replaced (``BronzeTable.changes``) are published together. Running again
    changes nothing, as every delivery is then older than the bar it led to.
    Returns the number of bars written.
    """
    rows = ingest.universe_filter(feed, watchlist, "any")
    normalized = ingest.normalize_delivery(rows, keep=("batch_id", "received_at"))
    ingest.check_storable(normalized)
    newest = checkpointed(ingest.conform(ingest.newest_delivery(ingest.clean_deliveries(normalized))))
    return bronze.merge(newest, F.col("received_at") > F.col("old.loaded_at"), loaded_at=loaded_at)


def gated_load(feed: DataFrame, batches: DataFrame, watchlist: DataFrame, bronze: BronzeTable, refusals: SnapshotTable, loaded_at=None) -> LoadReport:
    """Insert-if-absent of the batches that pass all four gate checks; the others write nothing.

    ``refusals`` gets every failed check of every refused batch before anything is loaded.
    """
    checks = quality.gate_checks(quality.batch_profile(feed, batches))
    refusals.write(checks.filter(~F.col("passed")))
    refused = refusals.read()
    accepted = batches.select("batch_id").join(refused, "batch_id", "left_anti")
    report = LoadReport(failed_batches=refused.select("batch_id").distinct())
    report.written = insert_all_deliveries(feed.join(accepted, "batch_id", "left_semi"), watchlist, bronze, loaded_at=loaded_at)
    log.info("gated load refused %d batches and wrote %d bars", report.failed_batches.count(), report.written)
    return report


def quarantined_load(feed: DataFrame, watchlist: DataFrame, bronze: BronzeTable, quarantine: SnapshotTable, loaded_at=None) -> LoadReport:
    """Set failing delivered rows aside in ``quarantine`` with their reasons, then
    insert-if-absent the clean rows of listed tickers, so one bad row never
    holds back a batch."""
    bad, clean = quality.quarantine(feed)
    quarantine.write(bad.select("batch_id", "ticker", "Date", "reasons"))
    report = LoadReport()
    report.written = insert_all_deliveries(clean, watchlist, bronze, loaded_at=loaded_at)
    return report
