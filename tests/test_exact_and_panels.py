"""Exact rounding helper (property test) and dashboard panel edge cases."""

from __future__ import annotations

import datetime as dt
from decimal import ROUND_HALF_UP
from decimal import Decimal as D

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tickerlake import schemas
from tickerlake.__main__ import available_jobs, main
from tickerlake.functions.exact import div_half_away
from tickerlake.operators import panels
from tickerlake.session import cluster_conf


def half_away(num: int, den: int) -> int:
    return int((D(num) / D(den)).quantize(D(1), rounding=ROUND_HALF_UP))


@settings(max_examples=25, deadline=None)
@given(st.lists(st.tuples(st.integers(-(10**17), 10**17), st.integers(1, 10**6)), min_size=1, max_size=40))
def test_div_half_away_matches_decimal_rounding(spark, pairs):
    # Ties on purpose: odd multiples of den / 2 for even denominators.
    pairs = pairs + [(2 * 7 + 1, 2), (-(2 * 7 + 1), 2), (5, 10), (-5, 10), (0, 3)]
    df = spark.createDataFrame(pairs, "num long, den long")
    got = df.select(
        div_half_away(F.col("num"), F.col("den")).alias("wide"),
        div_half_away(F.col("num"), F.col("den"), wide=False).alias("narrow"),
    ).collect()
    for (num, den), row in zip(pairs, got):
        assert row["wide"] == row["narrow"] == half_away(num, den), (num, den)


def test_chart_year_clamps_to_month_end(spark):
    days = [dt.date(2023, 2, 27), dt.date(2023, 2, 28), dt.date(2023, 3, 1), dt.date(2024, 2, 29)]
    rows = spark.createDataFrame(
        [(d, D("1"), D("1"), D("1")) for d in days], "date date, close decimal(12,4), ma_20 decimal(12,2), ma_50 decimal(12,2)"
    )
    kept = [r["date"] for r in panels.price_history_chart(rows, dt.date(2024, 2, 29)).orderBy("date").collect()]
    assert kept == [dt.date(2023, 2, 28), dt.date(2023, 3, 1), dt.date(2024, 2, 29)]


def test_top_movers_break_ties_by_binary_symbol_order(spark):
    day = dt.date(2024, 5, 2)
    rets = [("b", "1.0000"), ("B", "1.0000"), ("a", "1.0000"), ("Z", "2.0000"), ("n", None), ("c", "-1.0000")]
    df = spark.createDataFrame(
        [(day, s, D("10"), None if r is None else D(r)) for s, r in rets],
        "date date, symbol string, close decimal(12,4), daily_return_pct decimal(18,4)",
    )
    best = [(r["position"], r["symbol"]) for r in panels.top_movers(df, k=4, best_first=True).collect()]
    assert best == [(1, "Z"), (2, "B"), (3, "a"), (4, "b")]
    worst = [r["symbol"] for r in panels.top_movers(df, k=10, best_first=False).collect()]
    assert worst == ["c", "B", "a", "b", "Z"]


def test_returns_on_report_date_use_latest_earlier_bar(spark):
    rows = [
        (dt.date(2024, 1, 1), "A", D("100")),
        (dt.date(2024, 1, 3), "A", D("110")),
        (dt.date(2024, 1, 8), "A", D("99")),
        (dt.date(2024, 1, 8), "NEW", D("5")),
    ]
    staged = spark.createDataFrame(
        [(d, s, c, c, c, c, 1) for d, s, c in rows], schemas.STAGED
    )
    got = {r["symbol"]: r["daily_return_pct"] for r in panels.returns_on(staged, dt.date(2024, 1, 8)).collect()}
    assert got == {"A": D("-10.0000"), "NEW": None}


def test_command_line_lists_every_job(capsys):
    assert main(["--list"]) == 0
    lines = capsys.readouterr().out.splitlines()
    listed = [line.split()[0] for line in lines]
    assert listed == sorted(available_jobs()) and "mart_technical_indicators" in listed and "staged" not in listed
    assert all(len(line.split()) > 1 for line in lines)


def test_cluster_settings_scale_with_cores():
    small, big = cluster_conf(8), cluster_conf(8000)
    assert small["spark.sql.shuffle.partitions"] == "200" and big["spark.sql.shuffle.partitions"] == "24000"
    assert big["spark.sql.adaptive.enabled"] == "true" and big["spark.sql.adaptive.skewJoin.enabled"] == "true"
