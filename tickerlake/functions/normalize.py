"""Column expressions that turn vendor values into stored values.

All are built-in Spark expressions, so they run inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickerlake.schemas import PRICE_LIMIT

# The vendor's exchange suffix; removed literally (not as a pattern) from tickers.
EXCHANGE_SUFFIX = ".NS"
# Exchange-local dates are India time, a fixed UTC+05:30 with no daylight saving.
EXCHANGE_UTC_OFFSET_SECONDS = 5 * 3600 + 30 * 60
MICROS_PER_DAY = 86_400_000_000


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def symbol_of(ticker: str | Column) -> Column:
    """Ticker with every literal '.NS' removed; case-sensitive, no trimming."""
    return F.replace(col_of(ticker), F.lit(EXCHANGE_SUFFIX), F.lit(""))


def local_date(ts: str | Column, offset_seconds: int = EXCHANGE_UTC_OFFSET_SECONDS) -> Column:
    """Calendar date of an instant at a fixed UTC offset.

    Works on the instant's microseconds since the epoch, so the result does not
    depend on the session time zone.
    """
    micros = F.unix_micros(col_of(ts)) + F.lit(offset_seconds * 1_000_000)
    day = F.lit(MICROS_PER_DAY)
    days = (micros - F.pmod(micros, day)).cast("decimal(20,0)") / day
    return F.date_from_unix_date(days.cast("int"))


def utc_date(ts: str | Column) -> Column:
    """UTC calendar date of an instant, independent of the session time zone."""
    return local_date(ts, 0)


def nan_to_null(c: str | Column) -> Column:
    c = col_of(c)
    return F.when(~F.isnan(c), c)


def is_missing(c: str | Column) -> Column:
    """NULL, or NaN for floating-point values."""
    c = col_of(c)
    return c.isNull() | F.isnan(c)


def stored_price(c: str | Column) -> Column:
    """Vendor double to a 4-place decimal, half away from zero; NaN becomes NULL.

    The double is rounded through its decimal text form, so 1.00005 gives 1.0001.
    The result is wider than the stored decimal(12,4) so limits can be checked
    before anything is written.
    """
    return nan_to_null(c).cast("decimal(20,4)")


def stored_volume(c: str | Column) -> Column:
    """Vendor double volume to bigint, truncated toward zero; NaN becomes NULL."""
    return nan_to_null(c).cast("bigint")


def price_out_of_range(c: str | Column) -> Column:
    """True when a rounded price cannot be held by the stored decimal(12,4)."""
    return F.abs(col_of(c)) >= F.lit(PRICE_LIMIT)
