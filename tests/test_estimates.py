"""Jobs without a DuckDB statement: checked against brute force or exact counts."""

from __future__ import annotations

import datetime as dt
import tempfile
from decimal import Decimal as D

import pytest

from tests.test_loads import bar_time
from tickerlake import jobs, schemas
from tickerlake.operators import indicators
from tickerlake.plans import loads
from tickerlake.sources.bronze import BronzeTable


def brute_force_ema(values, span):
    alpha = 2.0 / (span + 1)
    out, prev = [], None
    for v in values:
        prev = v if prev is None else alpha * v + (1 - alpha) * prev
        out.append(prev)
    return out


def test_macd_matches_the_recursion(spark):
    # Invented closes for two symbols, unordered on input.
    closes = {"A": [100 + (i * 7) % 13 - i * 0.25 for i in range(80)], "B": [50.0, 51.5, 49.0], "C": [30 + (i * 11) % 17 for i in range(900)]}
    rows = []
    for sym, values in closes.items():
        for i, v in enumerate(values):
            p = D(str(round(v, 4)))
            rows.append((dt.date(2022, 1, 3) + dt.timedelta(days=i), sym, p, p, p, p, 10))
    staged = spark.createDataFrame(list(reversed(rows)), schemas.STAGED)
    got = {(r["symbol"], r["date"]): r for r in indicators.macd(staged).collect()}
    for sym, values in closes.items():
        xs = [float(D(str(round(v, 4)))) for v in values]
        fast, slow = brute_force_ema(xs, 12), brute_force_ema(xs, 26)
        line = [f - s for f, s in zip(fast, slow)]
        signal = brute_force_ema(line, 9)
        for i in range(len(xs)):
            r = got[(sym, dt.date(2022, 1, 3) + dt.timedelta(days=i))]
            assert r["macd"] == pytest.approx(line[i], rel=1e-9, abs=1e-9)
            assert r["macd_signal"] == pytest.approx(signal[i], rel=1e-9, abs=1e-9)
            assert r["macd_histogram"] == pytest.approx(line[i] - signal[i], rel=1e-9, abs=1e-9)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approximate_symbols_within_five_percent(spark, data_root, folder):
    path = f"{data_root}/{folder}"
    exact = {r["batch_id"]: r for r in jobs.batch_summary(spark, path).collect()}
    approx = {r["batch_id"]: r for r in jobs.approx_batch_summary(spark, path).collect()}
    assert exact.keys() == approx.keys()
    for bid, e in exact.items():
        a = approx[bid]
        assert a["rows"] == e["rows"]
        if e["symbols"] == 0:
            assert a["symbols"] == 0
        else:
            assert abs(a["symbols"] - e["symbols"]) <= 0.05 * e["symbols"]


def test_backfill_gate_failure_writes_nothing(spark):
    # An invented wide download with one negative open price.
    def entry(ticker, open_price):
        return (ticker, open_price, 105.0, 95.0, 102.0, 1000.0)

    day = dt.date(2024, 6, 3)
    wide = spark.createDataFrame(
        [(bar_time(day), [entry("A.NS", 100.0), entry("B.NS", -1.0)])], schemas.WIDE_DOWNLOAD
    )
    watch = spark.createDataFrame(
        [("A.NS", True, True, dt.date(2020, 1, 1)), ("B.NS", True, True, dt.date(2020, 1, 1))], schemas.WATCHLIST
    )
    bronze = BronzeTable(spark, tempfile.mkdtemp(prefix="backfill-") + "/price_history")
    with pytest.raises(Exception) as err:
        loads.backfill_load(wide, watch, bronze)
    assert "positive_prices" in str(err.value)
    assert bronze.exists() and bronze.row_count() == 0
    ok = spark.createDataFrame([(bar_time(day), [entry("A.NS", 100.0)])], schemas.WIDE_DOWNLOAD)
    report = loads.backfill_load(ok, watch, bronze)
    assert (report.batch_rows, report.batch_symbols, report.written, report.table_rows) == (1, 1, 1, 1)


def _series(spark, values, volumes=None):
    rows = []
    for i, v in enumerate(values):
        p = D(str(v))
        vol = None if volumes is None else volumes[i]
        rows.append((dt.date(2021, 1, 4) + dt.timedelta(days=i), "S", p, p, p, p, vol))
    return spark.createDataFrame(rows, schemas.STAGED)


@pytest.mark.parametrize("bars", [1, 2, 3, 5, 7])
def test_trailing_extremes_match_brute_force(spark, bars):
    # Invented closes with repeats, runs and jumps.
    values = [5, 3, 3, 9, 1, 4, 4, 8, 2, 7, 7, 7, 0.5, 6, 11, 2, 3, 10, 1, 1, 4]
    staged = _series(spark, values)
    got = indicators.add_trailing_extremes(staged, "close", bars, "hi", "lo").orderBy("date").collect()
    for i, r in enumerate(got):
        frame = [D(str(v)) for v in values[max(0, i - bars + 1): i + 1]]
        assert (r["hi"], r["lo"]) == (max(frame), min(frame)), i


def test_range_52_week_percentages(spark):
    staged = _series(spark, [100, 120, 90, 110])
    got = [(r["high_52w"], r["low_52w"], r["pct_below_high"], r["pct_above_low"])
           for r in indicators.range_52_week(staged, bars=3).orderBy("date").collect()]
    assert got[3] == (D("120.0000"), D("90.0000"), D("8.33"), D("22.22"))
    assert got[0] == (D("100.0000"), D("100.0000"), D("0.00"), D("0.00"))


def test_volume_spikes_match_brute_force(spark):
    volumes = [10, 12, None, 11, 40, 9, 10, 300, None, 10, 31, 0, 10]
    staged = _series(spark, [1] * len(volumes), volumes)
    got = {r["date"]: (r["prior_vol_ma_20"], r["volume_ratio"]) for r in indicators.volume_spikes(staged, bars=3).collect()}
    expected = {}
    for i, v in enumerate(volumes):
        prior = [x for x in volumes[max(0, i - 3): i] if x is not None]
        if v is None or not prior or sum(prior) <= 0:
            continue
        if v * len(prior) >= 3 * sum(prior):
            expected[dt.date(2021, 1, 4) + dt.timedelta(days=i)] = (
                D(int((2 * sum(prior) + len(prior)) // (2 * len(prior)))),
                (D(100 * v * len(prior) * 2 + sum(prior)) // D(2 * sum(prior))) / D(100),
            )
    assert got == expected
