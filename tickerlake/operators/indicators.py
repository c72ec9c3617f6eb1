"""Per-symbol technical indicators over daily bars.

Every function takes staged bars (``date, symbol, close, volume, ...``) and adds
columns. All windows share ``partitionBy(symbol).orderBy(date)``, so a chain of
them costs one shuffle by symbol and one sort; frames count bars, not days.

Rounding is half away from zero and exact: values are carried as integers in
units of the last kept digit (prices and returns in 1e-4, means in 1e-2) and
divided with :func:`tickerlake.functions.exact.div_half_away`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.window import WindowSpec

from tickerlake.functions.exact import add_sample_stddev_rounded, div_half_away
from tickerlake.schemas import BAND, MEAN_2DP, PCT_2DP, PRICE, RETURN, RSI, STDDEV, VOLUME_MEAN

# Frame lengths, in bars, and the RSI signal bounds used by the marts.
MA_SHORT = 20
MA_LONG = 50
VOLUME_MA = 20
STDDEV_BARS = 20
RSI_BARS = 14
RSI_OVERBOUGHT = 70
RSI_OVERSOLD = 30
BAND_WIDTH = 2


def symbol_window(symbol: str = "symbol", date: str = "date") -> WindowSpec:
    return Window.partitionBy(symbol).orderBy(date)


def running(symbol: str = "symbol", date: str = "date") -> WindowSpec:
    return symbol_window(symbol, date).rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _units(c: str | Column, scale: int) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return (c * F.lit(10**scale)).cast("decimal(38,0)")


def _price_units(c: str) -> Column:
    """A 4-place price as a long count of 1e-4 units (exact below 10^14)."""
    return (F.col(c) * F.lit(10**4)).cast("long")


def _from_units(k: Column, scale: int, out_type) -> Column:
    """An integer count of 10^-scale units as a decimal of ``out_type``."""
    return (k.cast("decimal(18,0)") / F.lit(10**scale)).cast(out_type)


def add_trailing_sums(df: DataFrame, sums: dict[str, tuple[Column, int]]) -> DataFrame:
    """Add, per name, the sum of an integer expression over the bar and up to
    ``bars - 1`` preceding bars of the symbol.

    Each is a running sum minus the running sum ``bars`` rows back, so a row
    costs O(1) however long the frame is; Spark would otherwise re-aggregate
    the whole sliding frame for every row. Exact because the values are integers.
    """
    run = running()
    w = symbol_window()
    cumulative = df.withColumns({f"_cum_{name}": F.sum(expr).over(run) for name, (expr, _) in sums.items()})
    out = cumulative.withColumns(
        {
            name: F.col(f"_cum_{name}") - F.coalesce(F.lag(f"_cum_{name}", bars).over(w), F.lit(0))
            for name, (_, bars) in sums.items()
        }
    )
    return out.drop(*[f"_cum_{name}" for name in sums])


def frame_size(bars: int) -> Column:
    """Bars in the trailing frame: min(position in the symbol's history, bars)."""
    return F.least(F.row_number().over(symbol_window()), F.lit(bars))


def daily_return_expr(close: str = "close", symbol: str = "symbol", date: str = "date") -> Column:
    """(close - previous close) / previous close * 100 at 4 places; NULL on the first bar."""
    c = _price_units(close)
    prev = F.lag(c).over(symbol_window(symbol, date))
    # |c - prev| < 10^12 because stored prices are below 10^8, so the long path is safe.
    k = div_half_away((c - prev) * F.lit(10**6), F.when(prev != 0, prev), wide=False)
    return _from_units(k, 4, RETURN)


def add_daily_return(df: DataFrame) -> DataFrame:
    return df.withColumn("daily_return_pct", daily_return_expr())


def add_moving_averages(df: DataFrame) -> DataFrame:
    """ma_20, ma_50, vol_ma_20 and stddev_20 (the intermediate model's statistics).

    Means are exact: the frame sum in 1e-4 units divided by 100 times the
    frame size, rounded half away from zero. The deviation is rounded exactly
    from the frame's sum and sum of squares.
    """
    c = _price_units("close")
    wide_c = c.cast("decimal(38,0)")
    volume = F.col("volume").cast("decimal(38,0)")
    sums = add_trailing_sums(
        df.withColumns({"_n20": frame_size(MA_SHORT), "_n50": frame_size(MA_LONG)}),
        {
            "_s20": (c, MA_SHORT),
            "_s50": (c, MA_LONG),
            "_q20": ((wide_c * wide_c).cast("decimal(38,0)"), STDDEV_BARS),
            "_v20": (F.coalesce(volume, F.lit(0).cast("decimal(38,0)")), VOLUME_MA),
            "_vn20": (F.when(F.col("volume").isNotNull(), F.lit(1)).otherwise(F.lit(0)).cast("long"), VOLUME_MA),
        },
    )
    means = sums.withColumns(
        {
            "ma_20": _from_units(div_half_away(F.col("_s20"), F.lit(100) * F.col("_n20"), wide=False), 2, MEAN_2DP),
            "ma_50": _from_units(div_half_away(F.col("_s50"), F.lit(100) * F.col("_n50"), wide=False), 2, MEAN_2DP),
            "vol_ma_20": div_half_away(F.col("_v20"), F.when(F.col("_vn20") > 0, F.col("_vn20"))).cast(VOLUME_MEAN),
        }
    )
    with_sd = add_sample_stddev_rounded(means, "_n20", "_s20", "_q20", "_sd", 4, STDDEV)
    with_sd = with_sd.withColumn("stddev_20", computed_once("_sd"))
    return with_sd.drop("_sd", "_n20", "_n50", "_s20", "_s50", "_q20", "_v20", "_vn20")


def computed_once(c: str) -> Column:
    """The value of column ``c`` passed through a one-row window frame.

    The optimizer inlines projected expressions into later filters and
    projections; for the multi-step exact deviation that would repeat the whole
    computation several times per row. As the output of a window operator on
    the same partitioning and order (no extra shuffle or sort), the value is
    computed once and later operators read it as a plain column.
    """
    return F.first(F.col(c)).over(symbol_window().rowsBetween(Window.currentRow, Window.currentRow))


def gain_loss_exprs(ret: str = "daily_return_pct") -> tuple[Column, Column]:
    """Non-negative gain and loss parts of the rounded return; NULL gives 0 and 0."""
    r = F.col(ret)
    zero = F.lit(0).cast(RETURN)
    gain = F.when(r > 0, r).otherwise(zero).cast(RETURN)
    loss = F.when(r < 0, F.abs(r)).otherwise(zero).cast(RETURN)
    return gain, loss


def add_gain_loss(df: DataFrame) -> DataFrame:
    gain, loss = gain_loss_exprs()
    return df.withColumns({"gain": gain, "loss": loss})


def add_gain_loss_sums(df: DataFrame, bars: int = RSI_BARS) -> DataFrame:
    """Frame sums G and L of gain and loss in 1e-4 units, and the frame size n."""
    gain, loss = gain_loss_exprs()
    sized = df.withColumn("_rsi_bars", frame_size(bars))
    return add_trailing_sums(sized, {"_gain_units": (_units(gain, 4), bars), "_loss_units": (_units(loss, 4), bars)})


def rsi_exprs(g: str = "_gain_units", l: str = "_loss_units") -> tuple[Column, Column]:
    """RSI at 2 places and its signal from the frame sums G and L.

    RSI is 100 when L = 0, else 0 when G = 0, else 100 G / (G + L). The signal
    compares the unrounded value with strict bounds, written without division:
    RSI > 70 is 3G > 7L and RSI < 30 is 7G < 3L.
    """
    G, L = F.col(g), F.col(l)
    hundred = F.lit(100).cast(RSI)
    rsi = (
        F.when(L == 0, hundred)
        .when(G == 0, F.lit(0).cast(RSI))
        .otherwise(_from_units(div_half_away(F.lit(10**4) * G, G + L), 2, RSI))
    )
    lo, hi = RSI_OVERSOLD, RSI_OVERBOUGHT
    signal = (
        F.when((L == 0) | (F.lit(100 - hi) * G > F.lit(hi) * L), F.lit("Overbought"))
        .when((G == 0) | (F.lit(100 - lo) * G < F.lit(lo) * L), F.lit("Oversold"))
        .otherwise(F.lit("Neutral"))
    )
    return rsi, signal


def band_exprs(ma: str = "ma_20", sd: str = "stddev_20") -> tuple[Column, Column]:
    """Bollinger bands from the rounded mean and deviation, 2 places; NULL without a deviation."""
    width = F.lit(BAND_WIDTH) * F.col(sd)
    upper = F.round(F.col(ma) + width, 2).cast(BAND)
    lower = F.round(F.col(ma) - width, 2).cast(BAND)
    return upper, lower


def trend_expr(close: str = "close", short: str = "ma_20", long: str = "ma_50") -> Column:
    c, s, lg = F.col(close), F.col(short), F.col(long)
    return (
        F.when((c > s) & (s > lg), F.lit("Bullish"))
        .when((c < s) & (s < lg), F.lit("Bearish"))
        .otherwise(F.lit("Neutral"))
    )


def pct_from_mean_expr(close: str = "close", mean: str = "ma_50") -> Column:
    """(close - mean) / mean * 100 at 2 places; NULL when the rounded mean is 0."""
    c = _units(close, 4)
    m = _units(mean, 2)
    k = div_half_away(F.lit(100) * (c - F.lit(100) * m), F.when(m > 0, m))
    return _from_units(k, 2, PCT_2DP)


def add_indicators(intermediate: DataFrame) -> DataFrame:
    """Bands, RSI, signals and distance from the 50-bar mean over intermediate rows."""
    upper, lower = band_exprs()
    df = add_gain_loss_sums(intermediate)
    rsi, signal = rsi_exprs()
    return df.withColumns(
        {
            "bb_upper": upper,
            "bb_lower": lower,
            "rsi_14": rsi,
            "rsi_signal": signal,
            "trend_signal": trend_expr(),
            "pct_from_ma50": pct_from_mean_expr(),
        }
    )


def average_gain_loss(df: DataFrame) -> DataFrame:
    """Unrounded 14-bar means of gain and loss, as doubles."""
    df = add_gain_loss_sums(df)
    n = F.col("_rsi_bars")
    return df.withColumns(
        {
            "avg_gain_14": (F.col("_gain_units").cast("double") / F.lit(1e4)) / n,
            "avg_loss_14": (F.col("_loss_units").cast("double") / F.lit(1e4)) / n,
        }
    )


# Standard MACD spans: fast and slow exponential means of close, and the signal line.
MACD_FAST = 12
MACD_SLOW = 26
MACD_SIGNAL = 9

def add_exponential_means(df: DataFrame, means: dict[str, tuple[str, int]]) -> DataFrame:
    """Add, per name, the exponential mean of a double column over ``span`` bars,
    seeded with the symbol's first value.

    The mean m' = k * m + (1 - k) * value is linear, so a calendar year's bars
    can start from 0 on their own: what came before adds its last mean times
    k ** bars. Years are computed apart from each other, and only one row for
    each year is put in order for a symbol. Values must not be NULL.
    """
    keep = {name: 1 - 2 / (span + 1) for name, (_, span) in means.items()}
    year = Window.partitionBy("symbol", "_year").orderBy("date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = df.withColumn("_year", F.year("date")).withColumn("_bars", F.count(F.lit(1)).over(year))
    # Scaled up by k ** -bars, the terms of the mean do not change from bar to bar.
    own = {f"_{name}": F.sum(F.col(value) * F.pow(F.lit(keep[name]), -F.col("_bars"))).over(year) for name, (value, _) in means.items()}
    rows = rows.withColumns(own).withColumns({f"_{name}": F.col(f"_{name}") * (1 - k) * F.pow(F.lit(k), F.col("_bars")) for name, k in keep.items()})

    ends = F.array(*(F.struct(F.col(f"_{name}").alias("own"), F.pow(F.lit(k), F.col("_bars")).alias("left")) for name, k in keep.items()))
    years = rows.groupBy("symbol", "_year").agg(F.max_by(ends, "_bars").alias("ends"), F.min_by(F.array(*(v for v, _ in means.values())), "_bars").alias("first"))
    in_order = years.groupBy("symbol").agg(F.sort_array(F.collect_list(F.struct("_year", "ends", "first"))).alias("years"))
    before = F.aggregate(
        "years",
        F.array(F.get("years", F.lit(0))["first"]).cast("array<array<double>>"),
        lambda done, y: F.concat(done, F.array(F.zip_with(F.element_at(done, -1), y["ends"], lambda m, end: m * end["left"] + end["own"]))),
    )
    carried = in_order.withColumn("before", before).select("symbol", F.posexplode("years").alias("at", "y"), "before").select("symbol", F.col("y._year").alias("_year"), F.get("before", F.col("at")).alias("_before"))
    added = {name: F.col(f"_{name}") + F.get("_before", F.lit(i)) * F.pow(F.lit(k), F.col("_bars")) for i, (name, k) in enumerate(keep.items())}
    return rows.join(carried, ["symbol", "_year"]).withColumns(added).select(*df.columns, *means)


def macd(staged: DataFrame) -> DataFrame:
    """MACD per bar: 12- and 26-bar exponential means of close, their difference,
    its 9-bar exponential mean (signal) and the histogram."""
    closes = staged.select("date", "symbol", "close", F.col("close").cast("double").alias("_close"))
    both = add_exponential_means(closes, {"ema_12": ("_close", MACD_FAST), "ema_26": ("_close", MACD_SLOW)})
    line = both.withColumn("macd", F.col("ema_12") - F.col("ema_26"))
    signal = add_exponential_means(line, {"macd_signal": ("macd", MACD_SIGNAL)})
    return signal.select("date", "symbol", "close", "ema_12", "ema_26", "macd", "macd_signal", (F.col("macd") - F.col("macd_signal")).alias("macd_histogram"))


# Trading days in a year, for the 52-week range, and the volume multiple that counts as a spike.
YEAR_BARS = 252
SPIKE_MULTIPLE = 3


def add_trailing_extremes(df: DataFrame, value: str, bars: int, high: str, low: str) -> DataFrame:
    """Max and min of ``value`` over the bar and up to ``bars - 1`` preceding bars.

    Uses the van Herk / Gil-Werman decomposition so each row costs O(1): cut
    each symbol's bars into blocks of ``bars`` rows; the frame ending at row t
    is the tail of one block (a backward running extreme, read ``bars - 1``
    rows back with ``lag``) plus the head of the next (a forward running
    extreme). Spark would otherwise rescan the whole sliding frame per row.
    """
    w = symbol_window()
    numbered = df.withColumn("_pos", F.row_number().over(w) - 1)
    blocked = numbered.withColumn("_blk", F.floor(F.col("_pos") / F.lit(bars)))
    fwd = Window.partitionBy("symbol", "_blk").orderBy("_pos").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    bwd = Window.partitionBy("symbol", "_blk").orderBy("_pos").rowsBetween(Window.currentRow, Window.unboundedFollowing)
    runs = blocked.withColumns(
        {
            "_fmax": F.max(value).over(fwd),
            "_fmin": F.min(value).over(fwd),
            "_bmax": F.max(value).over(bwd),
            "_bmin": F.min(value).over(bwd),
        }
    )
    back = bars - 1
    start_max = F.lag("_bmax", back).over(w)
    start_min = F.lag("_bmin", back).over(w)
    # When the frame lies in one block (or the symbol has fewer rows), the forward extreme covers it.
    in_one = (F.col("_pos") < F.lit(back)) | (F.pmod(F.col("_pos"), F.lit(bars)) == F.lit(back))
    out = runs.withColumns(
        {
            high: F.when(in_one, F.col("_fmax")).otherwise(F.greatest(start_max, F.col("_fmax"))),
            low: F.when(in_one, F.col("_fmin")).otherwise(F.least(start_min, F.col("_fmin"))),
        }
    )
    return out.drop("_pos", "_blk", "_fmax", "_fmin", "_bmax", "_bmin")


def range_52_week(staged: DataFrame, bars: int = YEAR_BARS) -> DataFrame:
    """Each bar's highest and lowest close over the last ``bars`` bars and its
    distance from both, in percent at 2 places (exact, half away from zero)."""
    ranged = add_trailing_extremes(staged.select("date", "symbol", "close"), "close", bars, "high_52w", "low_52w")
    c, hi, lo = _units("close", 4), _units("high_52w", 4), _units("low_52w", 4)
    below = div_half_away(F.lit(10**4) * (hi - c), F.when(hi > 0, hi))
    above = div_half_away(F.lit(10**4) * (c - lo), F.when(lo > 0, lo))
    return ranged.select(
        "date",
        "symbol",
        "close",
        F.col("high_52w").cast(PRICE),
        F.col("low_52w").cast(PRICE),
        _from_units(below, 2, PCT_2DP).alias("pct_below_high"),
        _from_units(above, 2, PCT_2DP).alias("pct_above_low"),
    )


def volume_spikes(staged: DataFrame, bars: int = VOLUME_MA, multiple: int = SPIKE_MULTIPLE) -> DataFrame:
    """Bars whose volume is at least ``multiple`` times the mean volume of the
    ``bars`` bars before them (non-NULL volumes only), compared exactly on
    integers; the mean and the ratio are reported rounded half away from zero."""
    volume = F.col("volume").cast("decimal(38,0)")
    sums = add_trailing_sums(
        staged.select("date", "symbol", "volume"),
        {
            "_v": (F.coalesce(volume, F.lit(0).cast("decimal(38,0)")), bars + 1),
            "_n": (F.when(F.col("volume").isNotNull(), F.lit(1)).otherwise(F.lit(0)).cast("long"), bars + 1),
        },
    )
    own = F.coalesce(volume, F.lit(0).cast("decimal(38,0)"))
    own_n = F.when(F.col("volume").isNotNull(), F.lit(1)).otherwise(F.lit(0))
    prior = sums.withColumns({"_ps": F.col("_v") - own, "_pn": F.col("_n") - own_n}).filter(
        F.col("volume").isNotNull() & (F.col("_pn") > 0) & (F.col("_ps") > 0)
    )
    spikes = prior.filter(volume * F.col("_pn") >= F.lit(multiple) * F.col("_ps"))
    mean = div_half_away(F.col("_ps"), F.col("_pn")).cast(VOLUME_MEAN)
    ratio = _from_units(div_half_away(F.lit(100) * volume * F.col("_pn"), F.col("_ps")), 2, PCT_2DP)
    return spikes.select("date", "symbol", "volume", mean.alias("prior_vol_ma_20"), ratio.alias("volume_ratio"))
