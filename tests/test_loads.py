"""Ingest, quality gate and load behaviour on small invented deliveries."""

from __future__ import annotations

import datetime as dt
import tempfile
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from tickerlake import schemas
from tickerlake.functions.normalize import local_date, symbol_of
from tickerlake.operators import ingest, quality
from tickerlake.plans import loads, models
from tickerlake.sources import vendor
from tickerlake.sources.defaults import default_sector_map, default_watchlist
from tickerlake.sources.bronze import BronzeTable, DuplicateKeyError, SnapshotTable

UTC = dt.timezone.utc
NAN = float("nan")


def bar_time(day: dt.date) -> dt.datetime:
    """Exchange-local midnight of ``day`` as a UTC instant (18:30 the day before)."""
    return dt.datetime(day.year, day.month, day.day, tzinfo=UTC) - dt.timedelta(hours=5, minutes=30)


def feed_rows(spark, rows):
    """rows: (batch_id, ticker, day, open, high, low, close, volume, received_minute)."""
    out = []
    for batch_id, ticker, day, o, h, lo, c, v, minute in rows:
        received = dt.datetime(2024, 6, 1, tzinfo=UTC) + dt.timedelta(minutes=minute)
        out.append((batch_id, ticker, bar_time(day), o, h, lo, c, v, 0.0, 0.0, received))
    return spark.createDataFrame(out, schemas.BAR_FEED)


def fresh_bronze(spark, stored=()):
    table = BronzeTable(spark, tempfile.mkdtemp(prefix="bronze-") + "/price_history")
    rows = [(d, s, D(o), D(o), D(o), D(o), 100, dt.datetime(2024, 1, 1)) for d, s, o in stored]
    table.create_if_absent(initial=spark.createDataFrame(rows, schemas.BRONZE))
    return table


# ------------------------------------------------------------------ normalising


def test_symbols_lose_every_literal_suffix(spark):
    df = spark.createDataFrame([("M&M.NS",), ("BAJAJ-AUTO.NS",), ("XANS",), ("A.NSB.NS",), ("low.ns",)], "ticker string")
    got = [r[0] for r in df.select(symbol_of("ticker")).collect()]
    assert got == ["M&M", "BAJAJ-AUTO", "XANS", "AB", "low.ns"]


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Asia/Tokyo"])
def test_exchange_date_ignores_session_zone(spark, zone):
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        df = spark.createDataFrame([(dt.datetime(2024, 1, 1, 18, 30, tzinfo=UTC),)], "ts timestamp")
        assert df.select(local_date("ts")).first()[0] == dt.date(2024, 1, 2)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_window_excludes_run_date(spark):
    days = [dt.date(2024, 1, d) for d in range(6, 12)]
    df = spark.createDataFrame([(d,) for d in days], "date date")
    kept = [r[0] for r in ingest.fixed_window(df, dt.date(2024, 1, 10), 2).orderBy("date").collect()]
    assert kept == [dt.date(2024, 1, 8), dt.date(2024, 1, 9)]


def test_prices_round_from_decimal_text_and_volume_truncates(spark):
    feed = feed_rows(spark, [(1, "A.NS", dt.date(2024, 1, 2), 1.00005, 1.00005, 1.00005, 1.00005, 10.9, 0)])
    row = ingest.conform(ingest.normalize_delivery(feed)).first()
    assert row["open"] == D("1.0001") and row["volume"] == 10
    assert row["date"] == dt.date(2024, 1, 2) and row["symbol"] == "A"


def test_nan_becomes_null(spark):
    feed = feed_rows(spark, [(1, "A.NS", dt.date(2024, 1, 2), NAN, 2.0, 1.0, 1.5, NAN, 0)])
    row = ingest.conform(ingest.normalize_delivery(feed)).first()
    assert row["open"] is None and row["volume"] is None and row["close"] == D("1.5000")


@pytest.mark.parametrize(
    "ticker,price",
    [("A.NS", 123456789.0), ("ABCDEFGHIJKLMNOPQRSTU.NS", 10.0)],
)
def test_limits_fail_before_writing(spark, ticker, price):
    bronze = fresh_bronze(spark)
    feed = feed_rows(spark, [(1, ticker, dt.date(2024, 1, 2), price, price, price, price, 5.0, 0)])
    watch = spark.createDataFrame([(ticker, True, True, dt.date(2020, 1, 1))], schemas.WATCHLIST)
    with pytest.raises(ingest.StorageLimitError):
        loads.insert_all_deliveries(feed, watch, bronze)
    assert bronze.row_count() == 0


# ------------------------------------------------------------------ gate and staging

BASE = dict(open=100.0, high=105.0, low=95.0, close=102.0, volume=1000.0)
DIRTY = [
    # (change, gate passes, staging keeps)
    ({}, True, True),
    ({"close": 0.0}, False, False),
    ({"open": -1.0}, False, True),
    ({"high": 94.0}, False, False),
    ({"high": 95.0}, True, True),
    ({"close": None}, False, False),
    ({"close": NAN}, False, False),
    ({"high": None}, True, False),
    ({"low": None}, True, False),
    ({"open": None}, True, True),
    ({"volume": None}, True, True),
    ({"close": 200.0}, True, True),
    ({"volume": -5.0}, True, True),
]


@pytest.mark.parametrize("change,gate_passes,staging_keeps", DIRTY, ids=[str(c) for c, _, _ in DIRTY])
def test_gate_and_staging_differ(spark, change, gate_passes, staging_keeps):
    v = {**BASE, **change}
    feed = feed_rows(spark, [(1, "A.NS", dt.date(2024, 1, 2), v["open"], v["high"], v["low"], v["close"], v["volume"], 0)])
    batch = ingest.normalize_delivery(feed)
    failed = {k: n for k, n in quality.batch_gate(batch).items() if n}
    assert (not failed) == gate_passes, failed
    staged = models.stg_stock_prices(ingest.conform(batch))
    assert (staged.count() == 1) == staging_keeps


def test_empty_batch_fails_non_empty(spark):
    empty = ingest.normalize_delivery(feed_rows(spark, []))
    assert quality.batch_gate(empty)["non_empty"] == 1
    with pytest.raises(quality.GateFailure) as err:
        quality.enforce_gate(empty)
    assert "non_empty" in str(err.value)


def test_gate_reports_every_failed_check(spark):
    feed = feed_rows(
        spark,
        [
            (1, "A.NS", dt.date(2024, 1, 2), -1.0, 105.0, 95.0, 102.0, 1.0, 0),
            (1, "B.NS", dt.date(2024, 1, 2), 100.0, 90.0, 95.0, 92.0, 1.0, 0),
            (1, "C.NS", dt.date(2024, 1, 2), 100.0, 105.0, 95.0, None, 1.0, 0),
        ],
    )
    with pytest.raises(quality.GateFailure) as err:
        quality.enforce_gate(ingest.normalize_delivery(feed))
    assert set(err.value.failed) == {"positive_prices", "high_low", "critical_nulls"}


def test_quarantine_lists_reasons_in_check_order(spark):
    feed = feed_rows(
        spark,
        [
            (1, "A.NS", dt.date(2024, 1, 2), -1.0, 90.0, 95.0, NAN, 1.0, 0),
            (1, "B.NS", dt.date(2024, 1, 2), 100.0, 105.0, 95.0, 102.0, 1.0, 0),
        ],
    )
    bad, good = quality.quarantine(feed)
    assert [r["reasons"] for r in bad.collect()] == [["positive_prices", "high_low", "critical_nulls"]]
    assert [r["ticker"] for r in good.collect()] == ["B.NS"]


# ------------------------------------------------------------------ loads

D1, D2 = dt.date(2024, 1, 2), dt.date(2024, 1, 3)


def overlapping_batch(spark):
    return feed_rows(
        spark,
        [
            (7, "A.NS", D1, 999.0, 999.0, 999.0, 999.0, 1.0, 0),
            (7, "A.NS", D2, 101.0, 101.0, 101.0, 101.0, 1.0, 1),
            (8, "A.NS", D2, 555.0, 555.0, 555.0, 555.0, 1.0, 5),
        ],
    )


def watch_a(spark):
    return spark.createDataFrame([("A.NS", True, True, dt.date(2020, 1, 1))], schemas.WATCHLIST)


def closes(table):
    return sorted((r["date"], r["symbol"], r["close"]) for r in table.read().collect())


def test_insert_if_absent_keeps_stored_and_first_delivery(spark):
    bronze = fresh_bronze(spark, [(D1, "A", "100")])
    loads.insert_all_deliveries(overlapping_batch(spark), watch_a(spark), bronze)
    expected = [(D1, "A", D("100.0000")), (D2, "A", D("101.0000"))]
    assert closes(bronze) == expected
    assert loads.insert_all_deliveries(overlapping_batch(spark), watch_a(spark), bronze) == 0
    assert closes(bronze) == expected


def test_first_delivery_is_earliest_received_then_smallest_batch(spark):
    feed = feed_rows(
        spark,
        [
            (9, "A.NS", D2, 555.0, 555.0, 555.0, 555.0, 1.0, 3),
            (4, "A.NS", D2, 444.0, 444.0, 444.0, 444.0, 1.0, 3),
            (2, "A.NS", D2, 222.0, 222.0, 222.0, 222.0, 1.0, 9),
        ],
    )
    first = ingest.first_delivery(ingest.conform(ingest.normalize_delivery(feed, keep=("batch_id", "received_at"))))
    assert first.first()["close"] == D("444.0000")


def test_strict_append_rejects_stored_or_repeated_keys(spark):
    bronze = fresh_bronze(spark, [(D1, "A", "100")])
    batch = ingest.conform(ingest.normalize_delivery(overlapping_batch(spark)))
    with pytest.raises(DuplicateKeyError):
        bronze.append(batch)
    assert closes(bronze) == [(D1, "A", D("100.0000"))]
    repeated = batch.filter(F.col("date") == F.lit(D2))
    with pytest.raises(DuplicateKeyError):
        bronze.append(repeated)
    assert bronze.row_count() == 1


def test_freshness_warns_without_failing(spark):
    bronze = fresh_bronze(spark, [(D1, "A", "100")])
    batches = spark.createDataFrame(
        [
            (1, "daily", D1, 2, dt.datetime(2024, 1, 2, tzinfo=UTC), ["A.NS"]),
            (2, "daily", D2, 2, dt.datetime(2024, 1, 3, tzinfo=UTC), ["A.NS"]),
            (3, "retry", D2, 2, dt.datetime(2024, 1, 3, tzinfo=UTC), ["A.NS"]),
        ],
        schemas.FETCH_BATCHES,
    )
    got = {r["batch_id"]: (r["rows_on_as_of"], r["warning"]) for r in quality.freshness(batches, bronze.read()).collect()}
    assert got == {1: (1, False), 2: (0, True)}


def test_daily_load_replay_changes_nothing(spark):
    bronze = fresh_bronze(spark, [(D1, "A", "100")])
    feed = feed_rows(spark, [(5, "A.NS", D2, 101.0, 101.0, 101.0, 101.0, 1.0, 0), (6, "B.NS", D2, 7.0, 7.0, 7.0, 7.0, 1.0, 0)])
    batches = spark.createDataFrame(
        [
            (5, "daily", dt.date(2024, 1, 4), 2, dt.datetime(2024, 1, 4, tzinfo=UTC), ["A.NS"]),
            (6, "daily", dt.date(2024, 1, 4), 2, dt.datetime(2024, 1, 4, tzinfo=UTC), ["B.NS"]),
            (7, "daily", dt.date(2024, 1, 8), 2, dt.datetime(2024, 1, 8, tzinfo=UTC), ["A.NS"]),
        ],
        schemas.FETCH_BATCHES,
    )
    report = loads.daily_load(feed, batches, watch_a(spark), bronze)
    assert report.written == 1
    assert sorted(r["batch_id"] for r in report.failed_batches.collect()) == [7]
    after = closes(bronze)
    assert loads.daily_load(feed, batches, watch_a(spark), bronze).written == 0
    assert closes(bronze) == after == [(D1, "A", D("100.0000")), (D2, "A", D("101.0000"))]


def test_text_feed_sets_aside_rows_that_do_not_fit(spark):
    folder = tempfile.mkdtemp(prefix="landing-")
    # Invented JSON-lines delivery: one good row, one with a price that is not a number, one without a ticker.
    lines = [
        '{"batch_id": 1, "ticker": "A.NS", "Date": "2024-01-01T18:30:00Z", "Open": 1.5, "High": 2.0, "Low": 1.0, '
        '"Close": 1.8, "Volume": 10.0, "Dividends": 0.0, "Stock_Splits": 0.0, "received_at": "2024-01-03T10:00:00Z"}',
        '{"batch_id": 1, "ticker": "B.NS", "Date": "2024-01-01T18:30:00Z", "Open": "n/a", "High": 2.0, "Low": 1.0, '
        '"Close": 1.8, "Volume": 10.0, "Dividends": 0.0, "Stock_Splits": 0.0, "received_at": "2024-01-03T10:00:00Z"}',
        '{"batch_id": 1, "Date": "2024-01-01T18:30:00Z", "Open": 1.5, "High": 2.0, "Low": 1.0, '
        '"Close": 1.8, "Volume": 10.0, "Dividends": 0.0, "Stock_Splits": 0.0, "received_at": "2024-01-03T10:00:00Z"}',
    ]
    with open(f"{folder}/part-0.json", "w") as out:
        out.write("\n".join(lines) + "\n")
    scanned = vendor.scan_feed(spark, folder, fmt="json")
    assert [r["ticker"] for r in scanned.rows.collect()] == ["A.NS"]
    assert sorted(r["reason"] for r in scanned.rejected.collect()) == ["malformed", "missing_required"]


def test_quarantined_load_sets_aside_bad_rows_and_loads_clean_ones(spark):
    bronze = fresh_bronze(spark)
    feed = feed_rows(
        spark,
        [
            (1, "A.NS", D1, 100.0, 90.0, 95.0, 92.0, 1.0, 0),
            (1, "A.NS", D2, 100.0, 105.0, 95.0, 102.0, 1.0, 0),
        ],
    )
    q = SnapshotTable(spark, tempfile.mkdtemp(prefix="quarantine-") + "/bad")
    report = loads.quarantined_load(feed, watch_a(spark), bronze, q)
    assert [r["reasons"] for r in q.read().collect()] == [["high_low"]]
    assert report.written == 1 and closes(bronze) == [(D2, "A", D("102.0000"))]


def test_default_sector_map_and_watchlist(spark):
    sectors = {r["symbol"]: r["sector"] for r in default_sector_map(spark).collect()}
    assert len(sectors) == 49 and len(set(sectors.values())) == 14
    assert sectors["M&M"] == "Auto" and "TATAMOTORS" not in sectors
    watch = {r["ticker"]: (r["in_backfill"], r["in_daily"]) for r in default_watchlist(spark).collect()}
    assert len(watch) == 50 and watch["TATAMOTORS.NS"] == (True, False) and watch["BAJAJ-AUTO.NS"] == (True, True)


def test_create_if_absent_twice_changes_nothing(spark):
    table = BronzeTable(spark, tempfile.mkdtemp(prefix="create-") + "/price_history")
    assert table.create_if_absent() is True
    assert table.read().schema == schemas.BRONZE and table.row_count() == 0
    bronze = fresh_bronze(spark, [(D1, "A", "100")])
    assert bronze.create_if_absent() is False
    assert closes(bronze) == [(D1, "A", D("100.0000"))]


def test_second_snapshot_replaces_the_first_whole(spark):
    mart = SnapshotTable(spark, tempfile.mkdtemp(prefix="snap-") + "/mart")
    mart.write(spark.createDataFrame([(1, "old"), (2, "old")], "k int, v string"))
    mart.write(spark.createDataFrame([(3, "new")], "k int, v string"))
    assert sorted(map(tuple, mart.read().collect())) == [(3, "new")]


def test_load_that_fails_midway_leaves_the_table_as_it_was(spark):
    batch = spark.createDataFrame(
        [(dt.date(2024, 1, 2), "A"), (dt.date(2024, 2, 2), "B")], "date date, symbol string"
    ).selectExpr("*", *[f"cast(1 as decimal(12,4)) {c}" for c in ("open", "high", "low", "close")], "1L volume")
    bronze = fresh_bronze(spark)
    broken = F.when(F.col("symbol") == "B", F.raise_error(F.lit("made up for the test")).cast("timestamp")).otherwise(F.current_timestamp())
    with pytest.raises(Exception, match="made up for the test"):
        bronze.append(batch, loaded_at=broken)
    assert bronze.row_count() == 0
    assert bronze.append(batch) == 2
    assert bronze.row_count() == 2


@pytest.mark.parametrize("symbol", [None, "X" * 21])
def test_table_refuses_missing_and_long_symbols(spark, symbol):
    batch = spark.createDataFrame([(dt.date(2024, 1, 2), symbol)], "date date, symbol string")
    batch = batch.selectExpr("*", *[f"cast(1 as decimal(12,4)) {c}" for c in ("open", "high", "low", "close")], "1L volume")
    bronze = fresh_bronze(spark)
    with pytest.raises(ingest.StorageLimitError):
        bronze.append(batch)
    assert bronze.row_count() == 0


def test_gated_load_refuses_whole_batches(spark):
    day, other = dt.date(2024, 5, 2), dt.date(2024, 5, 3)
    feed = feed_rows(spark, [
        (1, "A.NS", day, 1.0, 1.0, 1.0, 1.0, 5.0, 1),
        (1, "A.NS", other, 0.0, 1.0, 2.0, NAN, 5.0, 1),
        (2, "A.NS", day, 2.0, 2.0, 2.0, 2.0, 5.0, 2),
    ])
    batches = spark.createDataFrame(
        [(i, "daily", other, 2, dt.datetime(2024, 5, 3), ["A.NS"]) for i in (1, 2, 3)], schemas.FETCH_BATCHES
    )
    bronze = fresh_bronze(spark)
    refusals = SnapshotTable(spark, tempfile.mkdtemp(prefix="refused-") + "/checks")
    for written in (1, 0):
        assert loads.gated_load(feed, batches, watch_a(spark), bronze, refusals).written == written
        assert [(r["date"], r["close"]) for r in bronze.read().collect()] == [(day, D("2.0000"))]
    failed = {(r["batch_id"], r["check"]) for r in refusals.read().collect()}
    assert failed == {(1, "positive_prices"), (1, "high_low"), (1, "critical_nulls"), (3, "non_empty")}
