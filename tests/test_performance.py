"""History reports on small invented series, with results worked out by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest

from tickerlake.operators import performance, quality
from tickerlake.schemas import STAGED, UNADJUSTED_BARS

DAY = dt.date(2024, 1, 30)  # a Tuesday


def bars(spark, closes, symbol="A", start=DAY):
    rows = [(start + dt.timedelta(days=i), symbol, None if i == 0 else D(c), D(c + 1), D(c - 1), D(c), 10 if i else None) for i, c in enumerate(closes)]
    return spark.createDataFrame(rows, STAGED)


def test_period_bars(spark):
    got = {(r["period"], str(r["start"])): tuple(r)[3:] for r in performance.period_bars(bars(spark, [10, 30, 20])).collect()}
    assert got == {
        ("week", "2024-01-29"): (None, D(31), D(9), D(20), 20, 3),
        ("month", "2024-01-01"): (None, D(31), D(9), D(30), 10, 2),
        ("month", "2024-02-01"): (D(20), D(21), D(19), D(20), 10, 1),
    }


def test_risk_profile(spark):
    market, stock = [100, 110, 99, 99], [100, 120, 96, 96]  # returns .1, -.1, 0 and twice that
    rows = bars(spark, market, "M").union(bars(spark, stock)).union(bars(spark, [5], "ONE"))
    got = {r["symbol"]: r for r in performance.risk_profile(rows, "M").collect()}
    assert got["A"]["beta"] == pytest.approx(2) and got["M"]["beta"] == pytest.approx(1)
    assert got["A"]["max_drawdown"] == pytest.approx(0.2) and got["A"]["volatility"] == pytest.approx(0.2 * 252**0.5)
    assert tuple(got["ONE"])[1:] == (1, None, 0.0, None)


def test_signal_backtest(spark):
    mart = spark.createDataFrame([("A", i, c, "Neutral", t) for i, (c, t) in enumerate([(10, "up"), (20, "up"), (15, "down")])], "symbol string, date int, close int, rsi_signal string, trend_signal string")
    got = {tuple(r)[:3]: tuple(r)[3:] for r in performance.signal_backtest(mart, (1, 2)).collect()}
    assert got == {
        ("rsi_signal", "Neutral", 1): (2, 1, 37.5),
        ("rsi_signal", "Neutral", 2): (1, 1, 50.0),
        ("trend_signal", "up", 1): (2, 1, 37.5),
        ("trend_signal", "up", 2): (1, 1, 50.0),
    }


def test_total_return_index(spark):
    # A dividend on a day without a close, then a two-for-one split.
    rows = [(100, None, None), (None, 10, 0), (100, -1, None), (50, None, 2)]
    frame = spark.createDataFrame([(DAY + dt.timedelta(days=i), "A", *(None if v is None else D(v) for v in r)) for i, r in enumerate(rows)], UNADJUSTED_BARS)
    got = performance.total_return_index(frame).orderBy("date").collect()
    assert [r["price_index"] for r in got] == pytest.approx([100, 100, 100])
    assert [r["total_return_index"] for r in got] == pytest.approx([100, 110, 110])


def test_bar_version_history(spark):
    deliveries = [(1, 1, 5), (2, 2, 5), (3, 3, 6), (3, 3, 6), (4, 5, 5), (5, 5, None)]  # batch, received, close
    rows = [(b, r, DAY, "A", 1, 1, 1, c, 1) for b, r, c in deliveries]
    frame = spark.createDataFrame(rows, "batch_id int, received_at int, date date, symbol string, open int, high int, low int, close int, volume int")
    got = performance.bar_version_history(frame).orderBy("valid_from").collect()
    assert [(r["close"], r["valid_from"], r["valid_to"]) for r in got] == [(5, 1, 3), (6, 3, 5), (None, 5, None)]


def test_load_reconciliation(spark):
    noon = dt.datetime(2024, 1, 30, 6, tzinfo=dt.timezone.utc)
    rows = [(1, "A.NS", 1.0), (1, "A.NS", 1.0), (2, "A.NS", float("nan")), (2, "B.NS", 2.0), (2, "X", 1.0), (2, None, 1.0), (2, "A.NS", 99999999.99995), (2, "A.NS", 99999999.9999)]
    feed = spark.createDataFrame([(b, t, noon, p, p, p, p, noon) for b, t, p in rows], "batch_id long, ticker string, Date timestamp, Open double, High double, Low double, Close double, received_at timestamp")
    batches, listed = spark.createDataFrame([(1,), (2,), (3,)], "batch_id long"), spark.createDataFrame([("A.NS",), ("B.NS",), (None,)], "ticker string")
    stored = spark.createDataFrame([(DAY, "B")], "date date, symbol string")
    got = quality.load_reconciliation(feed, batches, listed, stored).orderBy("batch_id")
    assert got.columns == ["batch_id", "delivered", "outside_universe", "rejected", "already_stored", "inserted", "repeated"]
    assert [tuple(r) for r in got.collect()] == [(1, 2, 0, 0, 0, 1, 1), (2, 6, 2, 1, 1, 0, 2), (3, 0, 0, 0, 0, 0, 0)]
