"""Exact decimal rounding, half away from zero, from built-in expressions.

Spark's decimal division keeps a bounded number of fraction digits, and its
standard deviation is a double. Where a value is rounded after such a step,
these helpers do the rounding on integers instead, so the last digit is exact
for any group size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WIDE_INT = "decimal(38,0)"


def div_half_away(num: Column, den: Column, wide: bool = True) -> Column:
    """round(num / den) to an integer, half away from zero, for integers, den > 0.

    ``wide=False`` computes in 64-bit integers, for callers whose operands are
    known to satisfy 2|num| + den < 2^63; otherwise decimal(38,0) is used.
    """
    kind = WIDE_INT if wide else "long"
    q = F.call_function(
        "div",
        (F.lit(2) * F.abs(num) + den).cast(kind),
        (F.lit(2) * den).cast(kind),
    )
    return F.signum(num).cast("int") * q


def add_sample_stddev_rounded(
    df: DataFrame, n: str, sum_x: str, sum_x2: str, out: str, scale: int, out_type: str
) -> DataFrame:
    """Add ``out``: the sample standard deviation rounded to ``scale`` places, exactly.

    ``sum_x`` and ``sum_x2`` are columns holding sums of the integer values
    x * 10^scale and of their squares over ``n`` rows. With
    N = n * sum_x2 - sum_x^2 the scaled deviation is sqrt(N / (n (n - 1))); its
    rounded value k satisfies (2k - 1)^2 n (n - 1) <= 4N < (2k + 1)^2 n (n - 1),
    which is checked on integers after a floating-point first guess that is
    off by at most one. NULL when n < 2.

    The steps are separate projections so that each intermediate value is
    computed once per row.
    """
    wide = WIDE_INT
    nd = F.col(n).cast(wide)
    staged = df.withColumns(
        {
            "_sd_4n": (F.lit(4) * (nd * F.col(sum_x2).cast(wide) - F.col(sum_x).cast(wide) * F.col(sum_x).cast(wide))).cast(wide),
            "_sd_m": (nd * (nd - F.lit(1))).cast(wide),
        }
    )
    staged = staged.withColumn(
        "_sd_k0",
        F.when(
            F.col("_sd_m") > 0,
            F.floor(F.sqrt(F.col("_sd_4n").cast("double") / (F.lit(4.0) * F.col("_sd_m").cast("double"))) + F.lit(0.5)),
        ).cast(wide),
    )

    def edge(k: Column) -> Column:
        two_k = (F.lit(2) * k + F.lit(1)).cast(wide)
        return (two_k * two_k).cast(wide) * F.col("_sd_m")

    k0 = F.col("_sd_k0")
    staged = staged.withColumns(
        {"_sd_hi": F.col("_sd_4n") >= edge(k0), "_sd_lo": (k0 > 0) & (F.col("_sd_4n") < edge(k0 - F.lit(1)))}
    )
    k = F.when(F.col("_sd_hi"), k0 + F.lit(1)).when(F.col("_sd_lo"), k0 - F.lit(1)).otherwise(k0)
    value = (k.cast(wide) / F.lit(10**scale)).cast(out_type)
    return staged.withColumn(out, F.when(F.col(n) >= 2, value)).drop("_sd_4n", "_sd_m", "_sd_k0", "_sd_hi", "_sd_lo")
