"""Join helpers that broadcast a side only after checking its size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest number of rows a side may have to be shipped whole to every executor.
BROADCAST_ROW_LIMIT = 2_000_000
# A side whose planned size is at most this many bytes is broadcast without counting it.
BROADCAST_BYTES_LIMIT = 64 * 1024 * 1024


def is_small(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> bool:
    """True when ``df`` has at most ``max_rows`` rows; stops counting past the limit."""
    return df.limit(max_rows + 1).count() <= max_rows


def planned_bytes(df: DataFrame) -> int | None:
    """The optimizer's size estimate of ``df``, or None where it cannot be read.

    Without cost-based statistics, filters and aggregates keep their input's
    size, so for scans of files and what is derived from them by filters,
    projections and aggregations this is an upper bound.
    """
    try:
        return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
    except Exception:
        return None


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """``broadcast(df)`` when it is provably small, else ``df`` unchanged.

    A side whose planned size is within :data:`BROADCAST_BYTES_LIMIT` is
    broadcast at once; otherwise its rows are counted up to ``max_rows``.
    Beyond the limit Spark plans a shuffle join, and adaptive execution splits
    skewed partitions.
    """
    size = planned_bytes(df)
    if size is not None and size <= BROADCAST_BYTES_LIMIT:
        return F.broadcast(df)
    return F.broadcast(df) if is_small(df, max_rows) else df
