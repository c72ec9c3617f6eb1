"""Normalising vendor deliveries into canonical and stored bars.

Flow: wide or long vendor rows -> canonical batch (7 columns, vendor doubles)
-> conformed rows (stored types, limits checked) -> first delivery per bar.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerlake.functions.normalize import (
    is_missing,
    local_date,
    price_out_of_range,
    stored_price,
    stored_volume,
    symbol_of,
)
from tickerlake.operators.joins import broadcast_if_small
from tickerlake.schemas import CANONICAL_COLUMNS, MAX_SYMBOL_LENGTH, PRICE, VENDOR_FIELDS, VENDOR_PRICE_FIELDS

LONG_COLUMNS = ["ticker", "Date"] + VENDOR_FIELDS


class StorageLimitError(ValueError):
    """A delivery holds a value the stored table cannot hold; nothing was written."""


def wide_to_long(wide: DataFrame) -> DataFrame:
    """One row per date and ticker entry of a wide download.

    Tickers whose entries are NULL in every price field of every row (the vendor
    had no data) are skipped; other NULL or NaN fields are kept.
    """
    long = wide.select("Date", F.inline("bars")).select(LONG_COLUMNS)
    has_value = F.lit(False)
    for c in VENDOR_PRICE_FIELDS:
        has_value = has_value | F.col(c).isNotNull()
    with_data = long.groupBy("ticker").agg(F.count_if(has_value).alias("_valued")).filter("_valued > 0")
    return long.join(broadcast_if_small(with_data.select("ticker")), "ticker", "left_semi")


def drop_incomplete(long: DataFrame) -> DataFrame:
    """Keep bars whose five vendor fields are all present (neither NULL nor NaN)."""
    keep = F.lit(True)
    for c in VENDOR_FIELDS:
        keep = keep & ~is_missing(c)
    return long.filter(keep)


def canonical_columns(long: DataFrame, date_col: str = "Date") -> DataFrame:
    """The seven canonical batch columns in fixed order; ``date`` is still the vendor timestamp."""
    return long.select(
        F.col(date_col).alias("date"),
        symbol_of("ticker").alias("symbol"),
        *[F.col(v).alias(v.lower()) for v in VENDOR_FIELDS],
    )


def trade_date(ts: str | Column = "Date") -> Column:
    """Exchange-local calendar date of a vendor bar time."""
    return local_date(ts)


def lookback_window(feed: DataFrame, batches: DataFrame) -> DataFrame:
    """Feed rows dated inside their batch's window ``as_of - days_back <= date < as_of``.

    Adds ``bar_date`` (exchange-local; column names are case-insensitive, so it
    cannot be called ``date`` beside the vendor's ``Date``) and the batch's
    ``as_of``, ``days_back`` and ``kind``.
    """
    windows = batches.select("batch_id", "kind", "as_of", "days_back")
    joined = feed.join(broadcast_if_small(windows), "batch_id")
    d = F.col("bar_date")
    return joined.withColumn("bar_date", trade_date("Date")).filter(
        (d >= F.date_sub(F.col("as_of"), F.col("days_back"))) & (d < F.col("as_of"))
    )


def fixed_window(df: DataFrame, as_of: dt.date, days_back: int, date_col: str = "date") -> DataFrame:
    """Rows with ``as_of - days_back <= date < as_of`` for one run date."""
    start = as_of - dt.timedelta(days=days_back)
    return df.filter((F.col(date_col) >= F.lit(start)) & (F.col(date_col) < F.lit(as_of)))


def universe(watchlist: DataFrame, which: str = "daily") -> DataFrame:
    """Tickers of the ``daily`` or ``backfill`` universe, or ``any`` listed ticker."""
    if which == "daily":
        wl = watchlist.filter(F.col("in_daily"))
    elif which == "backfill":
        wl = watchlist.filter(F.col("in_backfill"))
    elif which == "any":
        wl = watchlist
    else:
        raise ValueError(f"unknown universe {which!r}")
    return wl.select("ticker").distinct()


def universe_filter(rows: DataFrame, watchlist: DataFrame, which: str = "daily") -> DataFrame:
    """Rows whose ticker equals, exactly, a ticker of the chosen universe."""
    return rows.join(broadcast_if_small(universe(watchlist, which)), "ticker", "left_semi")


def union_batches(*batches: DataFrame) -> DataFrame:
    """Concatenate canonical batches by column name, keeping duplicates."""
    out = batches[0]
    for b in batches[1:]:
        out = out.unionByName(b)
    return out


def normalize_delivery(rows: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Vendor rows (``ticker, Date, Open..Volume``) to stored types.

    ``symbol`` loses every literal '.NS', ``date`` is the exchange-local date,
    NaN becomes NULL, prices are rounded to 4 places half away from zero and
    volume is truncated toward zero. Prices are kept one digit wider than
    stored so :func:`check_storable` can reject what does not fit. ``keep``
    names extra columns to carry along (batch id, receive time).
    """
    return rows.select(
        *[F.col(k) for k in keep],
        trade_date("Date").alias("date"),
        symbol_of("ticker").alias("symbol"),
        *[stored_price(v).alias(v.lower()) for v in VENDOR_PRICE_FIELDS],
        stored_volume("Volume").alias("volume"),
    )


def storable_violations(normalized: DataFrame) -> dict[str, int]:
    """Counts of rows the stored table cannot hold, in one pass."""
    too_big = F.lit(False)
    for c in ["open", "high", "low", "close"]:
        too_big = too_big | F.coalesce(price_out_of_range(c), F.lit(False))
    row = normalized.agg(
        F.count_if(F.length("symbol") > MAX_SYMBOL_LENGTH).alias("long_symbol"),
        F.count_if(too_big).alias("price_out_of_range"),
        F.count_if(F.col("symbol").isNull() | F.col("date").isNull()).alias("null_key"),
    ).first()
    return {k: int(row[k]) for k in ("long_symbol", "price_out_of_range", "null_key")}


def check_storable(normalized: DataFrame) -> None:
    """Raise :class:`StorageLimitError` if any row cannot be stored; writes nothing."""
    v = storable_violations(normalized)
    failed = {k: n for k, n in v.items() if n}
    if failed:
        raise StorageLimitError(f"delivery cannot be stored: {failed}")


def storable_prices(normalized: DataFrame) -> DataFrame:
    """Prices in the stored type; reading a row with one out of range fails the job, without a pass of its own."""
    failure = F.raise_error(F.lit("a delivered price is too large to be stored")).cast(PRICE)
    prices = {c: F.when(price_out_of_range(c), failure).otherwise(F.col(c).cast(PRICE)) for c in ["open", "high", "low", "close"]}
    return normalized.withColumns(prices)


def storable(normalized: DataFrame) -> DataFrame:
    """``storable_prices`` that also fails on a missing date or symbol and on a symbol too long to be stored.

    For streams, where the rows cannot be counted beforehand.
    """
    failure = F.raise_error(F.lit("a delivered bar has no date or symbol, or its symbol is too long to be stored")).cast("string")
    fits = F.col("date").isNotNull() & (F.length("symbol") <= MAX_SYMBOL_LENGTH)
    return storable_prices(normalized).withColumn("symbol", F.when(fits, F.col("symbol")).otherwise(failure))


def clean_deliveries(normalized: DataFrame) -> DataFrame:
    """Deliveries with every price and the volume present, prices above zero, and high not below low."""
    keep = F.col("volume").isNotNull() & (F.col("high") >= F.col("low"))
    for c in ["open", "high", "low", "close"]:
        keep = keep & (F.col(c) > 0)
    return normalized.filter(keep)


def newest_delivery(deliveries: DataFrame) -> DataFrame:
    """One row per ``(date, symbol)``: the delivery received last, then the greatest batch id."""
    values = ["received_at", "batch_id", "open", "high", "low", "close", "volume"]
    newest = deliveries.groupBy("date", "symbol").agg(F.max(F.struct(*values)).alias("_newest"))
    return newest.select("date", "symbol", *[F.col(f"_newest.{v}").alias(v) for v in values])


def conform(normalized: DataFrame) -> DataFrame:
    """Cast normalised rows to the stored column types (after :func:`check_storable`)."""
    extra = [c for c in normalized.columns if c not in CANONICAL_COLUMNS]
    return normalized.select(
        *extra,
        "date",
        "symbol",
        *[F.col(c).cast(PRICE).alias(c) for c in ["open", "high", "low", "close"]],
        F.col("volume").cast("bigint").alias("volume"),
    )


def first_delivery(deliveries: DataFrame, order: tuple[str, ...] = ("received_at", "batch_id")) -> DataFrame:
    """One row per ``(date, symbol)``: the delivery first in ``order``.

    Written as ``min`` over a struct led by the ordering columns, which Spark
    combines map-side, so a bar delivered many times (the benchmark rides along
    in every batch) is reduced before the shuffle instead of landing whole in
    one task.
    """
    values = ["open", "high", "low", "close", "volume"]
    best = F.min(F.struct(*[F.col(o) for o in order], *[F.col(v) for v in values])).alias("_first")
    return deliveries.groupBy("date", "symbol").agg(best).select(
        "date", "symbol", *[F.col(f"_first.{o}").alias(o) for o in order], *[F.col(f"_first.{v}").alias(v) for v in values]
    )
