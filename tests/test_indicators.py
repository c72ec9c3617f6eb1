"""Golden indicator series: warm-up, frame edges, RSI branches, exact bounds and rounding ties."""

from __future__ import annotations

import datetime as dt
import random
from decimal import ROUND_HALF_UP, localcontext
from decimal import Decimal as D

import pytest

from tickerlake.plans import models
from tickerlake.schemas import STAGED

# Closes of invented one-symbol series; open = high = low = close.
SERIES = {
    "short": ["100", "110", "99", "99", "108.9"],
    "up": [str(x) for x in range(101, 161)],
    "down": [str(x) for x in range(160, 100, -1)],
    "flat": ["50", "50", "50"],
    "evict": ["100"] + ["90"] * 15,
    "at70": ["100", "107", "103.79"],
    "over70": ["100", "107.0001", "103.7901"],
    "at30": ["100", "103", "95.79"],
    "tie": ["1.00", "1.01"],
    "tiny": ["0.004"],
}

COLUMNS = [
    "close", "daily_return_pct", "ma_20", "ma_50", "stddev_20", "bb_upper", "bb_lower",
    "rsi_14", "rsi_signal", "trend_signal", "pct_from_ma50",
]

N = None
# (series, bar number from 1, expected values in COLUMNS order)
EXPECTED = [
    ("short", 1, ["100", N, "100.00", "100.00", N, N, N, "100", "Overbought", "Neutral", "0.00"]),
    ("short", 2, ["110", "10.0000", "105.00", "105.00", "7.0711", "119.14", "90.86", "100", "Overbought", "Neutral", "4.76"]),
    ("short", 3, ["99", "-10.0000", "103.00", "103.00", "6.0828", "115.17", "90.83", "50.00", "Neutral", "Neutral", "-3.88"]),
    ("short", 4, ["99", "0.0000", "102.00", "102.00", "5.3541", "112.71", "91.29", "50.00", "Neutral", "Neutral", "-2.94"]),
    ("short", 5, ["108.9", "10.0000", "103.38", "103.38", "5.5697", "114.52", "92.24", "66.67", "Neutral", "Neutral", "5.34"]),
    ("up", 20, ["120", "0.8403", "110.50", "110.50", "5.9161", "122.33", "98.67", "100", "Overbought", "Neutral", "8.60"]),
    ("up", 21, ["121", "0.8333", "111.50", "111.00", "5.9161", "123.33", "99.67", "100", "Overbought", "Bullish", "9.01"]),
    ("up", 50, ["150", "0.6711", "140.50", "125.50", "5.9161", "152.33", "128.67", "100", "Overbought", "Bullish", "19.52"]),
    ("up", 51, ["151", "0.6667", "141.50", "126.50", "5.9161", "153.33", "129.67", "100", "Overbought", "Bullish", "19.37"]),
    ("down", 2, ["159", "-0.6250", "159.50", "159.50", "0.7071", "160.91", "158.09", "0.00", "Oversold", "Neutral", "-0.31"]),
    ("down", 21, ["140", "-0.7092", "149.50", "150.00", "5.9161", "161.33", "137.67", "0.00", "Oversold", "Bearish", "-6.67"]),
    ("down", 60, ["101", "-0.9804", "110.50", "125.50", "5.9161", "122.33", "98.67", "0.00", "Oversold", "Bearish", "-19.52"]),
    ("flat", 3, ["50", "0.0000", "50.00", "50.00", "0.0000", "50.00", "50.00", "100", "Overbought", "Neutral", "0.00"]),
    ("evict", 15, ["90", "0.0000", "90.67", "90.67", "2.5820", "95.83", "85.51", "0.00", "Oversold", "Neutral", "-0.74"]),
    ("evict", 16, ["90", "0.0000", "90.63", "90.63", "2.5000", "95.63", "85.63", "100", "Overbought", "Neutral", "-0.70"]),
    ("at70", 3, ["103.79", "-3.0000", "103.60", "103.60", "3.5040", "110.61", "96.59", "70.00", "Neutral", "Neutral", "0.18"]),
    ("over70", 3, ["103.7901", "-3.0000", "103.60", "103.60", "3.5041", "110.61", "96.59", "70.00", "Overbought", "Neutral", "0.18"]),
    ("at30", 3, ["95.79", "-7.0000", "99.60", "99.60", "3.6219", "106.84", "92.36", "30.00", "Neutral", "Neutral", "-3.83"]),
    ("tie", 2, ["1.01", "1.0000", "1.01", "1.01", "0.0071", "1.02", "1.00", "100", "Overbought", "Neutral", "0.00"]),
    ("tiny", 1, ["0.004", N, "0.00", "0.00", N, N, N, "100", "Overbought", "Neutral", N]),
]


def series_rows():
    """Bars on every third calendar day, so gaps between bars are visible."""
    rows = []
    start = dt.date(2020, 1, 1)
    for name, closes in SERIES.items():
        for i, c in enumerate(closes):
            p = D(c)
            rows.append((start + dt.timedelta(days=3 * i), name, p, p, p, p, 1000))
    return rows


@pytest.fixture(scope="module")
def mart(spark):
    staged = spark.createDataFrame(series_rows(), STAGED)
    out = models.indicators_from_intermediate(models.int_daily_returns(staged))
    inter = models.int_daily_returns(staged).select("date", "symbol", "stddev_20")
    joined = out.join(inter, ["date", "symbol"])
    got = {}
    for r in joined.collect():
        got[(r["symbol"], r["date"])] = r
    return got


@pytest.mark.parametrize("series,bar,values", EXPECTED, ids=[f"{s}-{b}" for s, b, _ in EXPECTED])
def test_golden_series(mart, series, bar, values):
    date = dt.date(2020, 1, 1) + dt.timedelta(days=3 * (bar - 1))
    row = mart[(series, date)]
    for col, want in zip(COLUMNS, values):
        got = row[col]
        if want is None:
            assert got is None, (col, got)
        elif isinstance(got, D):
            assert got == D(want), (col, got, want)
        else:
            assert got == want, (col, got, want)


def test_volume_mean_ignores_nulls(spark):
    rows = [(dt.date(2021, 1, 1) + dt.timedelta(days=i), "V", D("10"), D("10"), D("10"), D("10"), v)
            for i, v in enumerate([None, 1, 2, None])]
    staged = spark.createDataFrame(rows, STAGED)
    got = [r["vol_ma_20"] for r in models.int_daily_returns(staged).orderBy("date").collect()]
    assert got == [None, D(1), D(2), D(2)]


def test_bands_bracket_mean_and_rsi_in_range(mart):
    for r in mart.values():
        assert D(0) <= r["rsi_14"] <= D(100)
        if r["bb_upper"] is not None:
            assert r["bb_lower"] <= r["ma_20"] <= r["bb_upper"]


def test_later_bar_never_changes_earlier_rows(spark):
    rows = series_rows()
    full = spark.createDataFrame(rows, STAGED)
    cut = spark.createDataFrame([r for r in rows if r[0] <= dt.date(2020, 2, 15)], STAGED)
    a = models.mart_technical_indicators(full).filter("date <= date'2020-02-15'")
    b = models.mart_technical_indicators(cut)
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))


def test_result_independent_of_partitioning(spark):
    rows = series_rows()
    a = models.mart_technical_indicators(spark.createDataFrame(rows, STAGED).repartition(7))
    b = models.mart_technical_indicators(spark.createDataFrame(list(reversed(rows)), STAGED).coalesce(1))
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))


def exact_rounded_stddev(values):
    """Sample deviation of Decimal values, computed at 60 digits, rounded half up to 4 places."""
    with localcontext() as ctx:
        ctx.prec = 60
        n = len(values)
        mean = sum(values) / n
        var = sum((v - mean) ** 2 for v in values) / (n - 1)
        return var.sqrt().quantize(D("0.0001"), rounding=ROUND_HALF_UP)


def test_deviation_is_exact_on_ties_and_random_series(spark):
    rng = random.Random(7)
    series = {}
    # Invented series whose deviation lies exactly on a rounding tie (k/2 units of 1e-4 for odd k).
    for k in (1, 3, 5, 7, 101, 12345):
        series[f"tie{k}"] = [D("100"), D("100"), D("100"), D("100") + D(k) / D(10000)]
    series["tie9"] = [D("50") + D(u) / D(10000) for u in (0, 0, 1, 1, 1, 0, 0, 0, 0)]
    for i in range(40):
        base = D(rng.randint(1, 10**7)) / D(10000)
        series[f"r{i}"] = [base + D(rng.randint(-5000, 5000)) / D(10000) for _ in range(rng.randint(2, 20))]
    rows = []
    for name, values in series.items():
        for j, v in enumerate(values):
            p = max(v, D("0.0001"))
            rows.append((dt.date(2020, 1, 1) + dt.timedelta(days=j), name, p, p, p, p, 1))
    staged = spark.createDataFrame(rows, STAGED)
    last = {}
    for r in models.int_daily_returns(staged).collect():
        if r["symbol"] not in last or r["date"] > last[r["symbol"]][0]:
            last[r["symbol"]] = (r["date"], r["stddev_20"])
    for name, values in series.items():
        clipped = [max(v, D("0.0001")) for v in values]
        assert last[name][1] == exact_rounded_stddev(clipped), name
