"""Bars stored by symbol, stored batch summaries, and correlations in several blocks. All rows are made up for these tests."""

from __future__ import annotations

import datetime as dt
import itertools
import random
import tempfile
import uuid
from decimal import Decimal as D

import numpy as np
from pyspark.sql import functions as F

from tests.test_indicators import series_rows
from tests.test_loads import D1, feed_rows
from tickerlake import schemas
from tickerlake.operators import correlation
from tickerlake.plans import history, models
from tickerlake.sources.by_symbol import SymbolStore
from tickerlake.sources.summaries import BatchSummaries


def test_marts_over_bars_stored_by_symbol_need_no_exchange(spark):
    rows, path = series_rows(), tempfile.mkdtemp(prefix="by-symbol-") + "/bars"
    staged = spark.createDataFrame(rows, schemas.STAGED)
    store = SymbolStore(spark, f"bars_{uuid.uuid4().hex[:8]}", path, buckets=3)
    half = F.dayofmonth("date") % 2 == 0
    store.add(staged.where(half))
    store.add(staged.where(~half))
    # Another session would find the folder under a new name.
    again = SymbolStore(spark, f"bars_{uuid.uuid4().hex[:8]}", path, buckets=3)
    for table in (store, again):
        mart = models.mart_technical_indicators(table.read())
        assert "Exchange" not in mart._jdf.queryExecution().executedPlan().toString()
        assert sorted(map(tuple, mart.collect())) == sorted(map(tuple, models.mart_technical_indicators(staged).collect()))


def test_summaries_answer_without_old_deliveries(spark):
    summaries = BatchSummaries(spark, tempfile.mkdtemp(prefix="summaries-") + "/batches")
    assert summaries.read().count() == 0
    when = dt.datetime(2024, 1, 1)
    batches = [(i, "daily", dt.date(2024, month, 5), 2, when, ["A.NS"]) for i, month in ((1, 1), (2, 1), (3, 2), (4, 3))]
    deliveries = {i: [(i, f"{t}.NS", D1, 1.0, 1.0, 1.0, 1.0, 5.0, 0) for t in tickers] for i, tickers in ((1, "AAB"), (2, "BC"), (3, "D"))}
    assert summaries.add(feed_rows(spark, deliveries[1]), spark.createDataFrame(batches[:1], schemas.FETCH_BATCHES)) == 1
    # The first batch's deliveries are gone by now.
    later = feed_rows(spark, deliveries[2] + deliveries[3])
    assert summaries.add(later, spark.createDataFrame(batches, schemas.FETCH_BATCHES)) == 3
    assert summaries.add(later, spark.createDataFrame(batches, schemas.FETCH_BATCHES)) == 0
    found = {r["month"].month: tuple(r)[1:] for r in summaries.reach(F.trunc("as_of", "month").alias("month")).collect()}
    assert found == {1: (2, 5, 3), 2: (1, 1, 1), 3: (1, 0, 0)}


def test_correlations_across_blocks(spark, monkeypatch):
    monkeypatch.setattr(correlation, "BLOCK", 2)
    chance, start, rows = random.Random(4), dt.date(2020, 1, 1), []
    for name in "abcdefg":
        price = 100.0
        for day in range(60):
            if chance.random() < 0.9:
                # One stock never moves.
                price *= 1 if name == "g" else 1 + chance.uniform(-0.05, 0.05)
                rows.append((start + dt.timedelta(days=day), name, *[D(f"{price:.4f}")] * 4, 1))
    returns = {}
    for name, bars in itertools.groupby(rows, key=lambda r: r[1]):
        closes = [(r[0], float(r[5])) for r in bars]
        returns[name] = {b[0]: b[1] / a[1] - 1 for a, b in itertools.pairwise(closes)}
    expected = {}
    for name in "abcdef":
        pairs = []
        for other in set("abcdef") - {name}:
            days = sorted(returns[name].keys() & returns[other].keys())
            pairs.append((float(np.corrcoef([returns[name][d] for d in days], [returns[other][d] for d in days])[0, 1]), other, len(days)))
        expected[name] = sorted(pairs, reverse=True)[:3]
    found = {}
    for r in correlation.correlated_stocks(spark.createDataFrame(rows, schemas.STAGED), top=3, least_days=30).orderBy("symbol", "position").collect():
        found.setdefault(r["symbol"], []).append((r["correlation"], r["other_symbol"], r["days"]))
    assert found.keys() == expected.keys()
    for name, pairs in expected.items():
        assert [p[1:] for p in found[name]] == [p[1:] for p in pairs]
        assert np.allclose([p[0] for p in found[name]], [p[0] for p in pairs], atol=1e-12)


def test_bars_are_not_copied_for_each_pair_of_blocks(spark, monkeypatch):
    monkeypatch.setattr(correlation, "BLOCK", 2)
    found = correlation.correlated_stocks(spark.createDataFrame(series_rows(), schemas.STAGED))
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" in plan and "explode" not in plan


def test_reports_share_a_series_until_a_bar_is_replaced_or_inserted(spark):
    day = [dt.date(2024, 1, d) for d in range(1, 8)]
    # Bars known from report a to b. Report 4 finds the bar of day 1 replaced, report 6 one of day 4 added late.
    known = [(day[0], 1, 3, True, 10), (day[1], 1, 7, False, 20), (day[2], 2, 7, False, 30), (day[0], 4, 7, False, 11), (day[4], 5, 7, False, 50), (day[3], 6, 7, False, 40)]
    rows = spark.createDataFrame([("A", d, a, b, replaced, *[close] * 5) for d, a, b, replaced, close in known], "symbol string, date date, a int, b int, replaced boolean, open int, high int, low int, close int, volume int")
    found = {}
    for r in history._series(rows, 7).orderBy("first", "date").collect():
        found.setdefault((r["first"], r["end"]), []).append((r["close"], r["start"]))
    assert found == {(1, 3): [(10, 1), (20, 1), (30, 2)], (4, 5): [(11, 4), (20, 4), (30, 4), (50, 5)], (6, 7): [(11, 6), (20, 6), (30, 6), (40, 6), (50, 6)]}
