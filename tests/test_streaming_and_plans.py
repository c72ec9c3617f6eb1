"""Streaming restarts, live views, and the shape of the physical plans."""

from __future__ import annotations

import datetime as dt
import re
import tempfile
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from tests.test_indicators import series_rows
from tests.test_loads import D1, D2, feed_rows, fresh_bronze, watch_a
from tickerlake import jobs, schemas
from tickerlake.operators import ingest, quality
from tickerlake.operators.ingest import wide_to_long
from tickerlake.plans import loads, marts, models
from tickerlake.sources.bronze import BronzeTable, SnapshotTable
from tickerlake.sources.tables import table_path
from tickerlake.streaming import monitors
from tickerlake.streaming.ingest import incremental_ingest

D3 = dt.date(2024, 1, 4)


def land(spark, folder, name, rows):
    feed_rows(spark, rows).coalesce(1).write.parquet(f"{folder}/{name}")


def landing_files(spark):
    """Three invented landed files, in receive order."""
    return [
        ("f1", [(1, "A.NS", D1, 100.0, 100.0, 100.0, 100.0, 5.0, 0), (1, "A.NS", D1, 100.0, 100.0, 100.0, 100.0, 5.0, 0)]),
        ("f2", [(2, "A.NS", D1, 999.0, 999.0, 999.0, 999.0, 5.0, 10), (2, "A.NS", D2, 101.0, 101.0, 101.0, 101.0, 5.0, 10)]),
        ("f3", [(3, "A.NS", D2, 555.0, 555.0, 555.0, 555.0, 5.0, 20), (3, "A.NS", D3, 102.0, 102.0, 102.0, 102.0, 5.0, 20)]),
    ]


def test_stream_restart_equals_one_batch_load(spark):
    root = tempfile.mkdtemp(prefix="stream-")
    landing, checkpoint = f"{root}/landing", f"{root}/checkpoint"
    files = landing_files(spark)
    bronze = BronzeTable(spark, f"{root}/bronze")
    for name, rows in files[:2]:
        land(spark, landing, name, rows)
    incremental_ingest(spark, landing, watch_a(spark), bronze, checkpoint, files_per_trigger=1)
    land(spark, landing, *files[2])
    incremental_ingest(spark, landing, watch_a(spark), bronze, checkpoint, files_per_trigger=1)
    # A run with nothing new takes no file twice.
    assert incremental_ingest(spark, landing, watch_a(spark), bronze, checkpoint) == 0

    batch = fresh_bronze(spark)
    all_rows = [r for _, rows in files for r in rows]
    loads.insert_all_deliveries(feed_rows(spark, all_rows), watch_a(spark), batch)
    key = ["date", "symbol", "open", "high", "low", "close", "volume"]
    assert sorted(map(tuple, bronze.read().select(key).collect())) == sorted(map(tuple, batch.read().select(key).collect()))
    assert bronze.row_count() == 3


def test_stream_monitors_resume_without_double_counting(spark):
    root = tempfile.mkdtemp(prefix="monitor-")
    landing = f"{root}/landing"
    files = landing_files(spark)
    sink = SnapshotTable(spark, f"{root}/quality")
    latest = SnapshotTable(spark, f"{root}/latest")
    land(spark, landing, *files[0])
    monitors.dq_monitor(spark, landing, sink, f"{root}/cp1")
    monitors.latest_bar_monitor(spark, landing, watch_a(spark), latest, f"{root}/cp2")
    for name, rows in files[1:]:
        land(spark, landing, name, rows)
    counts = monitors.dq_monitor(spark, landing, sink, f"{root}/cp1").collect()
    assert [(r["landing_date"], r["rows"]) for r in counts] == [(dt.date(2024, 6, 1), 6)]
    bar = monitors.latest_bar_monitor(spark, landing, watch_a(spark), latest, f"{root}/cp2").collect()
    assert [(r["symbol"], r["date"], float(r["close"])) for r in bar] == [("A", D3, 102.0)]


def stored_as_files(spark, files):
    """A folder of tables whose feed is a folder of ``files`` files. All rows are made up."""
    root = tempfile.mkdtemp(prefix="tables-")
    rows = [r for _, landed in landing_files(spark) for r in landed]
    feed_rows(spark, rows).repartition(files).write.parquet(table_path(root, "bar_feed"))
    watch_a(spark).write.parquet(table_path(root, "watchlist"))
    spark.createDataFrame([], schemas.BRONZE).write.parquet(table_path(root, "price_history"))
    return root


def test_streams_take_a_feed_stored_as_many_files(spark):
    root = stored_as_files(spark, 3)
    assert [(r["landing_date"], r["rows"]) for r in jobs.streaming_dq_monitor(spark, root).collect()] == [(dt.date(2024, 6, 1), 6)]
    assert sorted((r["date"], float(r["close"])) for r in jobs.incremental_ingest(spark, root).collect()) == [(D1, 100.0), (D2, 101.0), (D3, 102.0)]
    assert [tuple(r) for r in jobs.streaming_latest_bar(spark, root).collect()] == [("A", D3, D("102.0000"))]


def test_views_follow_the_stored_table(spark):
    bronze = fresh_bronze(spark, [(D1, "A", "100")])
    view = marts.publish_views(spark, bronze.path)
    assert view.count() == 1
    bronze.insert_if_absent(
        spark.createDataFrame([(D2, "A", 101, 101, 101, 101, 5)], "date date, symbol string, open int, high int, low int, close int, volume long")
        .select("date", "symbol", *[F.col(c).cast("decimal(12,4)").alias(c) for c in ["open", "high", "low", "close"]], "volume")
    )
    assert spark.table(marts.INTERMEDIATE_VIEW).count() == 2


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_indicator_mart_has_one_shuffle_and_no_python(spark, data_root):
    plan = _plan(jobs.indicator_rows(spark, f"{data_root}/sf0.01"))
    assert plan.count("Exchange hashpartitioning") == 1
    assert "hashpartitioning(symbol" in plan
    assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan
    assert "PushedFilters: [IsNotNull(close), IsNotNull(high), IsNotNull(low), GreaterThan(close,0.0000)" in plan


def test_sector_mart_deals_rows_out_once_by_date(spark, data_root):
    folder = f"{data_root}/sf0.01"
    staged = models.stg_stock_prices(spark.read.schema(schemas.BRONZE).parquet(table_path(folder, "price_history")))
    mart = SnapshotTable(spark, tempfile.mkdtemp(prefix="mart-") + "/m")
    mart.write(models.mart_technical_indicators(staged))
    sectors = spark.read.schema(schemas.SECTOR_MAP).parquet(table_path(folder, "sector_map"))
    plan = _plan(models.mart_sector_performance(mart.read(), sectors))
    assert plan.count("Exchange hashpartitioning(") == 1 and "Exchange hashpartitioning(date" in plan
    assert "SortMergeJoin" not in plan and plan.count("BroadcastHashJoin") == 1


def test_rank_and_sector_mean_with_ties_and_nulls(spark):
    rows = [(D1, "a", "x", D("2")), (D1, "b", "x", D("1")), (D1, "c", None, D("2")), (D1, "d", None, None), (D2, "a", "x", None)]
    frame = spark.createDataFrame(rows, "date date, symbol string, sector string, daily_return_pct decimal(18,4)")
    got = {(r["date"], r["symbol"]): (r["sector_avg_return"], r["daily_return_rank"]) for r in models.add_cross_section(frame).collect()}
    assert got == {(D1, "a"): (D("1.5"), 1), (D1, "b"): (D("1.5"), 3), (D1, "c"): (D("2"), 1), (D1, "d"): (D("2"), 4), (D2, "a"): (None, 1)}


@pytest.mark.parametrize("per_trigger", [1, 1000])
def test_stream_result_does_not_depend_on_file_order(spark, per_trigger):
    root = tempfile.mkdtemp(prefix="late-")
    bronze = BronzeTable(spark, f"{root}/bronze")
    # The delivery received last lands first; the earliest comes after a restart.
    for name, rows in reversed(landing_files(spark)):
        land(spark, f"{root}/landing", name, rows)
        incremental_ingest(spark, f"{root}/landing", watch_a(spark), bronze, f"{root}/checkpoint", files_per_trigger=per_trigger)
    assert sorted((r["date"], r["close"]) for r in bronze.read().collect()) == [(dt.date(2024, 1, 2) + dt.timedelta(days=k), D(v)) for k, v in enumerate(("100", "101", "102"))]


def test_failed_refresh_leaves_both_marts(spark, monkeypatch):
    staged = spark.createDataFrame(series_rows(), schemas.STAGED)
    sectors = spark.createDataFrame([("up", "x")], schemas.SECTOR_MAP)
    tables = marts.MartTables.at(spark, tempfile.mkdtemp(prefix="both-"))
    marts.publish_marts(staged, sectors, tables)
    before = tables.indicators.current_path(), tables.sectors.current_path()
    monkeypatch.setattr(models, "mart_sector_performance", lambda *_: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        marts.publish_marts(staged, sectors, tables)
    assert (tables.indicators.current_path(), tables.sectors.current_path()) == before


def test_ticker_with_volume_but_no_price_is_skipped(spark):
    bars = [("A", None, None, None, None, 0.0), ("B", 1.0, None, None, None, None)]
    wide = spark.createDataFrame([(dt.datetime(2024, 1, 1), bars)], "Date timestamp, bars array<struct<ticker string, Open double, High double, Low double, Close double, Volume double>>")
    assert [r["ticker"] for r in wide_to_long(wide).collect()] == ["B"]


def test_incremental_refresh_patches_only_changed_symbols(spark):
    rows = series_rows()
    staged = spark.createDataFrame(rows, schemas.STAGED)
    mart = SnapshotTable(spark, tempfile.mkdtemp(prefix="inc-") + "/mart")
    base = mart.write(models.mart_technical_indicators(staged))
    # Two invented new bars for one series, the first dated inside its history.
    extra = [(dt.date(2020, 1, 8), "up", *[D("150")] * 4, 1000), (dt.date(2020, 12, 1), "up", *[D("170")] * 4, 1000)]
    loaded = spark.createDataFrame(rows + extra, schemas.STAGED)
    new_keys = spark.createDataFrame([(d, s) for d, s, *_ in extra], "date date, symbol string")
    refreshed = marts.incremental_refresh(mart, loaded, new_keys)
    full = models.mart_technical_indicators(loaded)
    assert sorted(map(tuple, refreshed.collect())) == sorted(map(tuple, full.collect()))
    patch = mart.current_path()
    assert patch != base
    written = spark.read.parquet(f"{patch}/rows")
    assert written.select("symbol").distinct().collect() == [("up",)]
    assert written.filter(F.col("date") < F.lit(dt.date(2020, 1, 8))).count() == 0


def test_sector_refresh_rewrites_only_changed_dates(spark, monkeypatch):
    rows = series_rows()
    sectors = spark.createDataFrame([("up", "x"), ("down", "x")], schemas.SECTOR_MAP)
    tables = marts.MartTables.at(spark, tempfile.mkdtemp(prefix="sector-") + "/m")
    marts.publish_marts(spark.createDataFrame(rows, schemas.STAGED), sectors, tables)
    last = max(r[0] for r in rows if r[1] == "up")
    extra = [(last + dt.timedelta(days=k), "up", *[D("170")] * 4, 1000) for k in (1, 3)]
    loaded = spark.createDataFrame(rows + extra, schemas.STAGED)
    new_keys = spark.createDataFrame([(d, s) for d, s, *_ in extra], "date date, symbol string")
    before = tables.indicators.current_path(), tables.sectors.current_path()
    with monkeypatch.context() as broken:
        broken.setattr(models, "mart_sector_performance", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            marts.incremental_sector_refresh(tables, loaded, new_keys, sectors)
    assert (tables.indicators.current_path(), tables.sectors.current_path()) == before

    refreshed = marts.incremental_sector_refresh(tables, loaded, new_keys, sectors)
    full = models.mart_sector_performance(models.mart_technical_indicators(loaded), sectors)
    assert sorted(map(str, refreshed.collect())) == sorted(map(str, full.collect()))
    written = spark.read.parquet(f"{tables.sectors.current_path()}/rows")
    assert {r["date"] for r in written.collect()} == {d for d, *_ in extra}
    patched = tables.sectors.current_path()
    marts.incremental_sector_refresh(tables, loaded, new_keys.limit(0), sectors)
    assert tables.sectors.current_path() == patched


def test_hot_keys_are_combined_before_the_shuffle(spark, data_root):
    folder = f"{data_root}/sf0.01"
    feed = spark.read.schema(schemas.BAR_FEED).parquet(table_path(folder, "bar_feed"))
    first = ingest.first_delivery(ingest.conform(ingest.normalize_delivery(feed, keep=("batch_id", "received_at"))))
    assert "partial_min" in _plan(first)
    profile = quality.batch_profile(feed, spark.read.schema(schemas.FETCH_BATCHES).parquet(table_path(folder, "fetch_batches")))
    assert "partial_count" in _plan(profile)


def test_rsi_panel_limits_each_symbol_before_the_shuffle(spark, data_root):
    plan = _plan(jobs.panel_rsi_signals(spark, f"{data_root}/sf0.01"))
    assert "WindowGroupLimit" in plan


def test_top_movers_read_two_slices_without_history_windows(spark, data_root):
    plan = _plan(jobs.panel_top_gainers(spark, f"{data_root}/sf0.01"))
    # The previous close comes from an aggregation, not a lag over all history.
    assert "lag(" not in plan
    assert "partial_max_by" in plan
    assert "TakeOrderedAndProject" in plan
    # Both slices are cut by the report date right above their scans.
    assert re.search(r"date#\d+ = \d{4}-\d\d-\d\d", plan) and re.search(r"date#\d+ < \d{4}-\d\d-\d\d", plan)
