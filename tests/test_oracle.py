"""Each job with a DuckDB statement returns the same rows as DuckDB over the same tables."""

from __future__ import annotations

import duckdb
import pytest

from tests.conftest import assert_same_rows, rows_of_duckdb, rows_of_spark
from tickerlake import jobs
from tickerlake.sources.tables import TABLE_SCHEMAS, table_path
from tickerlake.sql import oracle_queries

ORACLE = oracle_queries()
# Every job runs on the odd tables (nulls, repeated rows, repeated keys); the
# models and loads also run on a regular folder.
CASES = [(name, "odd") for name in sorted(ORACLE)] + [
    (name, "sf0.01")
    for name in sorted(ORACLE)
    if name.startswith(("mart_", "int_", "daily_", "sector_", "panel_", "bronze_", "backfill", "load_", "incremental"))
]


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLE_SCHEMAS:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{table_path(folder, name)}')")
    return con


@pytest.mark.parametrize("name,folder", CASES)
def test_matches_duckdb(spark, data_root, name, folder):
    path = f"{data_root}/{folder}"
    rel = duck(path).sql(ORACLE[name])
    df = getattr(jobs, name)(spark, path)
    if df.columns != rel.columns:
        df = df.select(*rel.columns)
    actual = rows_of_spark(df)
    expected = rows_of_duckdb(rel)
    assert_same_rows(actual, expected)
