from __future__ import annotations

import datetime as dt
import decimal
import math
import os
import tempfile

import pytest

from tickerlake.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[4]",
        shuffle_partitions=8,
        **{
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.shuffle.partitions": "8",
        },
    )
    if session.sparkContext.getCheckpointDir() is None:
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tickerlake-tests-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


def normalize_value(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, decimal.Decimal):
        return v
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    if isinstance(v, dict):
        return tuple(normalize_value(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(normalize_value(x) for x in v)
    return v


def sort_key(row):
    return tuple((x is None, str(x)) for x in row)


def rows_of_spark(df):
    return sorted((tuple(normalize_value(v) for v in r) for r in df.collect()), key=sort_key)


def rows_of_duckdb(rel):
    return sorted((tuple(normalize_value(v) for v in r) for r in rel.fetchall()), key=sort_key)


def assert_same_rows(actual, expected, rel_tol=1e-9):
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    for a, e in zip(actual, expected):
        assert len(a) == len(e)
        for x, y in zip(a, e):
            if isinstance(x, float) and isinstance(y, float):
                assert math.isclose(x, y, rel_tol=rel_tol, abs_tol=1e-12), (a, e)
            else:
                assert x == y, (a, e)
