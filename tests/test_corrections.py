"""Loads that replace stored bars: corrections and late deliveries in a stream. All bars are made up for these tests."""

from __future__ import annotations

import datetime as dt
import glob
import tempfile
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from tests.test_loads import D1, D2, NAN, closes, feed_rows, fresh_bronze, watch_a
from tests.test_streaming_and_plans import D3, land
from tickerlake.plans import loads
from tickerlake.sources import bronze as bronze_module
from tickerlake.sources.bronze import BronzeTable
from tickerlake.sources.files import list_dirs
from tickerlake.streaming.ingest import incremental_ingest


def bar(batch, day, price, minute):
    return (batch, "A.NS", day, price, price, price, price, 5.0, minute)


def corrected(spark):
    """Two stored bars, one older than its newest clean delivery; the feed also brings a new bar and an unclean one."""
    bronze = fresh_bronze(spark, [(D1, "A", "100")])
    later = dt.datetime(2024, 7, 1, tzinfo=dt.timezone.utc)
    bronze.append(bronze.read().filter("false").select(*bronze_module.KEY, "open", "high", "low", "close", "volume").union(
        spark.range(1).select(F.lit(D2), F.lit("A"), *[F.lit(D("50")).cast("decimal(12,4)")] * 4, F.lit(5).cast("long"))
    ), loaded_at=F.lit(later))
    feed = feed_rows(spark, [bar(1, D1, 110.0, 0), bar(3, D1, 130.0, 5), bar(2, D1, 120.0, 5), bar(4, D1, NAN, 9), bar(4, D2, 55.0, 9), bar(4, D3, 7.0, 9)])
    return bronze, feed


def test_newest_clean_delivery_replaces_older_bars(spark):
    bronze, feed = corrected(spark)
    expected = [(D1, "A", D("130")), (D2, "A", D("50")), (D3, "A", D("7"))]
    assert loads.apply_corrections(feed, watch_a(spark), bronze) == 2
    assert closes(bronze) == expected
    log = bronze.changes().collect()
    assert [(r["date"], r["old_close"], r["new_close"], r["old_volume"], r["new_volume"]) for r in log] == [(D1, D("100"), D("130"), 100, 5)]
    folders = list_dirs(spark, bronze.path)
    assert loads.apply_corrections(feed, watch_a(spark), bronze) == 0
    assert closes(bronze) == expected and list_dirs(spark, bronze.path) == folders
    # A bar can be replaced more than once; the other loads still see it as stored.
    again = feed_rows(spark, [bar(9, D1, 140.0, 60 * 24 * 365 * 20)])
    assert loads.apply_corrections(again, watch_a(spark), bronze) == 1
    assert closes(bronze)[0] == (D1, "A", D("140")) and bronze.changes().count() == 2
    assert loads.insert_all_deliveries(feed, watch_a(spark), bronze) == 0


def test_bars_of_a_base_store_are_replaced_without_touching_it(spark):
    base, feed = corrected(spark)
    plain = tempfile.mkdtemp(prefix="base-") + "/bars"
    base.read().write.parquet(plain)
    bronze = BronzeTable(spark, tempfile.mkdtemp(prefix="over-") + "/bars", base=plain)
    bronze.create_if_absent()
    assert loads.apply_corrections(feed, watch_a(spark), bronze) == 2
    assert [c for _, _, c in closes(bronze)] == [D("130"), D("50"), D("7")]
    assert spark.read.parquet(plain).filter("close = 100").count() == 1


def test_failed_corrections_leave_table_and_log(spark, monkeypatch):
    bronze, feed = corrected(spark)
    before, folders = closes(bronze), list_dirs(spark, bronze.path)
    monkeypatch.setattr(bronze_module, "rename", lambda *_: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        loads.apply_corrections(feed, watch_a(spark), bronze)
    assert closes(bronze) == before and bronze.changes() is None and list_dirs(spark, bronze.path) == folders


def test_stream_stores_each_step_and_reads_no_file_twice(spark):
    root = tempfile.mkdtemp(prefix="steps-")
    bronze = BronzeTable(spark, f"{root}/bronze")
    bronze.create_if_absent()

    def take():
        before = set(list_dirs(spark, bronze.path))
        written = incremental_ingest(spark, f"{root}/landing", watch_a(spark), bronze, f"{root}/checkpoint", files_per_trigger=1)
        return written, len(set(list_dirs(spark, bronze.path)) - before)

    land(spark, f"{root}/landing", "f1", [bar(5, D1, 105.0, 50)])
    land(spark, f"{root}/landing", "f2", [bar(6, D2, 106.0, 60)])
    assert take() == (2, 2)
    # Files taken before are spoilt: whoever reads one again fails.
    for name in glob.glob(f"{root}/landing/*/part-*.parquet"):
        with open(name, "wb") as out:
            out.write(b"not a parquet file")
    # An earlier delivery of a streamed bar, a later one, and a new bar.
    land(spark, f"{root}/landing", "f3", [bar(1, D1, 101.0, 10), bar(9, D2, 109.0, 90), bar(9, D3, 109.0, 90)])
    assert take() == (2, 1)
    assert closes(bronze) == [(D1, "A", D("101")), (D2, "A", D("106")), (D3, "A", D("109"))]
    assert [(r["date"], r["old_close"], r["new_close"]) for r in bronze.changes().collect()] == [(D1, D("105"), D("101"))]


def test_stream_never_replaces_what_a_load_stored(spark):
    root = tempfile.mkdtemp(prefix="kept-")
    bronze = fresh_bronze(spark, [(D1, "A", "100")])
    for name, rows in (("f1", [bar(5, D1, 105.0, 50)]), ("f2", [bar(1, D1, 101.0, 10)])):
        land(spark, f"{root}/landing", name, rows)
        assert incremental_ingest(spark, f"{root}/landing", watch_a(spark), bronze, f"{root}/checkpoint") == 0
    assert closes(bronze) == [(D1, "A", D("100"))]


def test_stream_fails_on_a_price_that_cannot_be_stored(spark):
    root = tempfile.mkdtemp(prefix="limit-")
    bronze = fresh_bronze(spark)
    land(spark, f"{root}/landing", "f1", [bar(5, D1, 105.0, 50), bar(6, D1, 123456789.0, 60)])
    with pytest.raises(Exception, match="too large to be stored"):
        incremental_ingest(spark, f"{root}/landing", watch_a(spark), bronze, f"{root}/checkpoint")
    assert bronze.row_count() == 0
