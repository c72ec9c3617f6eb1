"""Ready-to-run jobs over a folder of landed and stored tables.

Each function takes a session and the folder holding ``bar_feed``,
``fetch_batches``, ``watchlist``, ``sector_map``, ``wide_download`` and
``price_history`` (one Parquet file each) and returns a DataFrame. Jobs that
write do so into a fresh folder under the session's shared root
(``spark.checkpoint.dir``) and return what they read back; the input folder is
only ever read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlake import schemas
from tickerlake.functions.normalize import symbol_of
from tickerlake.operators import analytics, correlation, indicators, ingest, panels, performance, quality
from tickerlake.plans import backfill, history, loads, marts, models
from tickerlake.session import new_run_dir
from tickerlake.sources import tables, vendor
from tickerlake.sources.bronze import BronzeTable, SnapshotTable
from tickerlake.sources.by_symbol import SymbolStore
from tickerlake.sources.summaries import BatchSummaries
from tickerlake.streaming import ingest as stream_ingest
from tickerlake.streaming import monitors

# The benchmark index shown on the price-history chart.
CHART_SYMBOL = "MKTIDX50"


# ---------------------------------------------------------------- inputs


def staged(spark: SparkSession, folder: str) -> DataFrame:
    """Stored bars that pass the staging filter, seven business columns."""
    return models.stg_stock_prices(tables.price_history(spark, folder))


def indicator_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Indicator mart rows over the staged bars, not written anywhere."""
    return models.mart_technical_indicators(staged(spark, folder))


def intermediate_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Intermediate model rows (return, moving means, deviation) over the staged bars."""
    return models.int_daily_returns(staged(spark, folder))


def _working_bronze(spark: SparkSession, folder: str, label: str, run: str | None = None) -> BronzeTable:
    """A writable stored table extending the folder's read-only ``price_history``."""
    root = run or new_run_dir(spark, label)
    bronze = BronzeTable(spark, f"{root}/price_history", base=tables.table_path(folder, "price_history"))
    bronze.create_if_absent()
    return bronze


def _normalized_feed(spark: SparkSession, folder: str, listed_only: bool = True) -> DataFrame:
    feed = tables.bar_feed(spark, folder)
    if listed_only:
        feed = ingest.universe_filter(feed, tables.watchlist(spark, folder), "any")
    return ingest.normalize_delivery(feed, keep=("batch_id", "received_at"))


def _feed_landing(folder: str) -> str:
    """Where a stream finds the landed feed, be it one file or a folder of files: a pattern matches both."""
    head, name = tables.table_path(folder, "bar_feed").rsplit("/", 1)
    return f"{head}/{{{name}}}"


def _profile(spark: SparkSession, folder: str, approximate: bool = False) -> DataFrame:
    return quality.batch_profile(tables.bar_feed(spark, folder), tables.fetch_batches(spark, folder), approximate)


# ---------------------------------------------------------------- sources and sinks


def scan_history(spark: SparkSession, folder: str) -> DataFrame:
    """The wide backfill download as stored: one row per date with every ticker's price struct."""
    return vendor.scan_history(spark, tables.table_path(folder, "wide_download"))


def scan_recent(spark: SparkSession, folder: str) -> DataFrame:
    """Daily and retry deliveries in long layout; rows that do not fit the schema are set aside and counted."""
    scanned = vendor.scan_recent(spark, tables.table_path(folder, "bar_feed"), tables.fetch_batches(spark, folder))
    scanned.report()
    return scanned.rows


def bronze_create(spark: SparkSession, folder: str) -> DataFrame:
    """The stored bar table, created empty only if absent; an existing table is returned unchanged."""
    bronze = BronzeTable(spark, tables.table_path(folder, "price_history"))
    bronze.create_if_absent()
    return bronze.read()


def bronze_append(spark: SparkSession, folder: str) -> DataFrame:
    """Stored bars after strictly appending the backfill bars; any repeated or stored key fails the load."""
    bronze = _working_bronze(spark, folder, "bronze-append")
    batch = loads.backfill_batch(tables.wide_download(spark, folder), tables.watchlist(spark, folder))
    ingest.check_storable(batch)
    bronze.append(ingest.conform(batch))
    return bronze.read()


def bronze_insert_if_absent(spark: SparkSession, folder: str) -> DataFrame:
    """Stored bars after inserting the first delivery of every unstored bar of listed tickers."""
    bronze = _working_bronze(spark, folder, "bronze-insert")
    loads.insert_all_deliveries(tables.bar_feed(spark, folder), tables.watchlist(spark, folder), bronze)
    return bronze.read()


def bronze_scan(spark: SparkSession, folder: str) -> DataFrame:
    """The seven business columns of every stored bar, dirty ones included."""
    return tables.price_history(spark, folder).select(schemas.CANONICAL_COLUMNS)


def bronze_row_count(spark: SparkSession, folder: str) -> DataFrame:
    """Number of stored bars."""
    return tables.price_history(spark, folder).agg(F.count(F.lit(1)).cast("bigint").alias("rows"))


def sector_map(spark: SparkSession, folder: str) -> DataFrame:
    """The symbol-to-sector relation as stored."""
    return tables.sector_map(spark, folder).select("symbol", "sector")


def publish_views(spark: SparkSession, folder: str) -> DataFrame:
    """Registers the staging and intermediate views and returns the intermediate view."""
    return marts.publish_views(spark, tables.table_path(folder, "price_history"))


def publish_marts(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuilds both marts as snapshots and returns the indicator mart as read back."""
    out = marts.MartTables.at(spark, new_run_dir(spark, "marts"))
    return marts.publish_marts(staged(spark, folder), tables.sector_map(spark, folder), out)


def refresh_marts(spark: SparkSession, folder: str) -> DataFrame:
    """The transformation run: views, both marts rebuilt in full; returns the sector mart."""
    out = marts.MartTables.at(spark, new_run_dir(spark, "marts"))
    return marts.refresh_marts(spark, tables.table_path(folder, "price_history"), tables.sector_map(spark, folder), out)


# ---------------------------------------------------------------- ingest


def lookback_window(spark: SparkSession, folder: str) -> DataFrame:
    """Deliveries dated inside their batch's look-back window (run date excluded)."""
    rows = ingest.lookback_window(tables.bar_feed(spark, folder), tables.fetch_batches(spark, folder))
    return rows.select("batch_id", "ticker", F.col("bar_date").alias("date"), "Close")


def wide_to_long(spark: SparkSession, folder: str) -> DataFrame:
    """One row per date and ticker of the wide download; tickers with no data at all are skipped."""
    return ingest.wide_to_long(tables.wide_download(spark, folder))


def drop_incomplete(spark: SparkSession, folder: str) -> DataFrame:
    """Long backfill bars with every vendor field present (neither NULL nor NaN)."""
    return ingest.drop_incomplete(ingest.wide_to_long(tables.wide_download(spark, folder)))


def symbol_normalize(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct delivered or listed ticker with its stored symbol."""
    tickers = tables.bar_feed(spark, folder).select("ticker").unionByName(tables.watchlist(spark, folder).select("ticker"))
    return tickers.filter(F.col("ticker").isNotNull()).distinct().select("ticker", symbol_of("ticker").alias("symbol"))


def canonical_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Feed rows in the seven canonical batch columns, vendor values unchanged."""
    return ingest.canonical_columns(tables.bar_feed(spark, folder))


def trade_date(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct vendor bar time with its exchange-local calendar date."""
    dates = tables.bar_feed(spark, folder).select("Date").distinct()
    return dates.select("Date", ingest.trade_date("Date").alias("trade_date"))


def union_batches(spark: SparkSession, folder: str) -> DataFrame:
    """All landed bars, wide and long, as one canonical batch; nothing de-duplicated."""
    wide = ingest.canonical_columns(ingest.wide_to_long(tables.wide_download(spark, folder)))
    long = ingest.canonical_columns(tables.bar_feed(spark, folder))
    return ingest.union_batches(wide, long)


def universe_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Feed rows of tickers in the daily universe."""
    feed = tables.bar_feed(spark, folder)
    return ingest.universe_filter(feed, tables.watchlist(spark, folder), "daily").select(feed.columns)


def bronze_conform(spark: SparkSession, folder: str) -> DataFrame:
    """Listed deliveries coerced to the stored types; values the table cannot hold fail the job."""
    normalized = _normalized_feed(spark, folder)
    ingest.check_storable(normalized)
    return ingest.conform(normalized).select(schemas.CANONICAL_COLUMNS)


# ---------------------------------------------------------------- quality


def dq_non_empty(spark: SparkSession, folder: str) -> DataFrame:
    """Per fetch batch: its row count and whether it came back empty."""
    return quality.empty_batches(_profile(spark, folder))


def dq_positive_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Per fetch batch: rows with a zero or negative price."""
    return quality.batch_check(_profile(spark, folder), "positive_prices")


def dq_high_low(spark: SparkSession, folder: str) -> DataFrame:
    """Per fetch batch: rows whose high is below the low."""
    return quality.batch_check(_profile(spark, folder), "high_low")


def dq_critical_nulls(spark: SparkSession, folder: str) -> DataFrame:
    """Per fetch batch: rows missing the date, ticker or close."""
    return quality.batch_check(_profile(spark, folder), "critical_nulls")


def dq_gate(spark: SparkSession, folder: str) -> DataFrame:
    """Four gate checks per fetch batch, each with its violations and verdict."""
    return quality.gate_checks(_profile(spark, folder))


def dq_freshness(spark: SparkSession, folder: str) -> DataFrame:
    """Per daily run: stored bars dated the run date; zero only warns."""
    return quality.freshness(tables.fetch_batches(spark, folder), tables.price_history(spark, folder))


def batch_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per fetch batch: rows and distinct symbols offered."""
    return quality.batch_summary(_profile(spark, folder))


def approx_batch_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per fetch batch: rows and an estimated distinct symbol count (about 1% error)."""
    return quality.batch_summary(_profile(spark, folder, approximate=True))


def batch_dq_report(spark: SparkSession, folder: str) -> DataFrame:
    """One quality line per fetch batch: size, symbols, each check's violations and the verdict."""
    return quality.batch_report(tables.bar_feed(spark, folder), tables.fetch_batches(spark, folder)).select(
        "batch_id", "kind", "rows", "symbols", "positive_prices", "high_low", "critical_nulls", "passed"
    )


def rows_per_ticker(spark: SparkSession, folder: str) -> DataFrame:
    """Rows each ticker returned in each fetch batch."""
    return quality.rows_per_ticker(tables.bar_feed(spark, folder))


def missing_tickers(spark: SparkSession, folder: str) -> DataFrame:
    """Requested tickers for which a batch returned no row at all."""
    return quality.missing_tickers(tables.bar_feed(spark, folder), tables.fetch_batches(spark, folder))


def gated_load(spark: SparkSession, folder: str) -> DataFrame:
    """Stored bars after loading only the fetch batches that pass every quality check."""
    run = new_run_dir(spark, "gated-load")
    bronze = _working_bronze(spark, folder, "gated-load", run)
    refusals = SnapshotTable(spark, f"{run}/refused_batches")
    loads.gated_load(tables.bar_feed(spark, folder), tables.fetch_batches(spark, folder), tables.watchlist(spark, folder), bronze, refusals)
    return bronze.read()


def quarantine_bad_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine failing rows, load the clean ones, return the quarantine table as read back."""
    run = new_run_dir(spark, "quarantine")
    target = SnapshotTable(spark, f"{run}/bad_rows")
    bronze = _working_bronze(spark, folder, "quarantine", run)
    loads.quarantined_load(tables.bar_feed(spark, folder), tables.watchlist(spark, folder), bronze, target)
    return target.read()


# ---------------------------------------------------------------- models and indicators


def stg_cast(spark: SparkSession, folder: str) -> DataFrame:
    """Stored bars cast to the staging types, unfiltered."""
    return models.stg_cast(tables.price_history(spark, folder))


def stg_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Stored bars passing the staging filter, seven business columns."""
    return models.stg_filter(tables.price_history(spark, folder)).select(schemas.CANONICAL_COLUMNS)


def stg_stock_prices(spark: SparkSession, folder: str) -> DataFrame:
    """The staging model."""
    return staged(spark, folder)


def int_daily_returns(spark: SparkSession, folder: str) -> DataFrame:
    """The intermediate model."""
    return intermediate_rows(spark, folder)


def mart_technical_indicators(spark: SparkSession, folder: str) -> DataFrame:
    """The indicator mart, written as a table (replaced whole) and read back."""
    table = SnapshotTable(spark, f"{new_run_dir(spark, 'indicators')}/mart_technical_indicators")
    table.write(indicator_rows(spark, folder))
    return table.read().select(schemas.INDICATOR_COLUMNS)


def mart_sector_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Both marts rebuilt; returns the sector mart as read back."""
    out = marts.MartTables.at(spark, new_run_dir(spark, "marts"))
    marts.publish_marts(staged(spark, folder), tables.sector_map(spark, folder), out)
    return out.read_sectors()


def daily_return_pct(spark: SparkSession, folder: str) -> DataFrame:
    """Daily percent return of each staged bar."""
    return indicators.add_daily_return(staged(spark, folder)).select("date", "symbol", "daily_return_pct")


def ma_20(spark: SparkSession, folder: str) -> DataFrame:
    """20-bar mean close of each staged bar."""
    return intermediate_rows(spark, folder).select("date", "symbol", "ma_20")


def ma_50(spark: SparkSession, folder: str) -> DataFrame:
    """50-bar mean close of each staged bar."""
    return intermediate_rows(spark, folder).select("date", "symbol", "ma_50")


def vol_ma_20(spark: SparkSession, folder: str) -> DataFrame:
    """20-bar mean of the non-NULL volumes of each staged bar."""
    return intermediate_rows(spark, folder).select("date", "symbol", "vol_ma_20")


def stddev_20(spark: SparkSession, folder: str) -> DataFrame:
    """20-bar sample standard deviation of close of each staged bar."""
    return intermediate_rows(spark, folder).select("date", "symbol", "stddev_20")


def avg_gain_loss_14(spark: SparkSession, folder: str) -> DataFrame:
    """Unrounded 14-bar means of gain and loss of each staged bar."""
    rows = indicators.add_daily_return(staged(spark, folder))
    return indicators.average_gain_loss(rows).select("date", "symbol", "avg_gain_14", "avg_loss_14")


def gain_loss(spark: SparkSession, folder: str) -> DataFrame:
    """Gain and loss parts of each staged bar's rounded return."""
    rows = indicators.add_gain_loss(indicators.add_daily_return(staged(spark, folder)))
    return rows.select("date", "symbol", "gain", "loss")


def bollinger_bands(spark: SparkSession, folder: str) -> DataFrame:
    """Upper and lower Bollinger bands of each staged bar."""
    return indicator_rows(spark, folder).select("date", "symbol", "bb_upper", "bb_lower")


def rsi_14(spark: SparkSession, folder: str) -> DataFrame:
    """14-bar RSI of each staged bar."""
    return indicator_rows(spark, folder).select("date", "symbol", "rsi_14")


def rsi_signal(spark: SparkSession, folder: str) -> DataFrame:
    """RSI signal of each staged bar."""
    return indicator_rows(spark, folder).select("date", "symbol", "rsi_signal")


def trend_signal(spark: SparkSession, folder: str) -> DataFrame:
    """Trend signal of each staged bar."""
    return indicator_rows(spark, folder).select("date", "symbol", "trend_signal")


def pct_from_ma50(spark: SparkSession, folder: str) -> DataFrame:
    """Percent distance of close from the 50-bar mean of each staged bar."""
    return indicator_rows(spark, folder).select("date", "symbol", "pct_from_ma50")


def macd(spark: SparkSession, folder: str) -> DataFrame:
    """MACD line, signal and histogram of each staged bar."""
    return indicators.macd(staged(spark, folder))


# ---------------------------------------------------------------- sectors


def sector_join(spark: SparkSession, folder: str) -> DataFrame:
    """Each staged bar's sector (NULL when unmapped)."""
    return models.sector_join(staged(spark, folder).select("date", "symbol"), tables.sector_map(spark, folder)).select(
        "date", "symbol", "sector"
    )


def sector_avg_return(spark: SparkSession, folder: str) -> DataFrame:
    """Each staged bar's sector mean return on its date."""
    rows = indicators.add_daily_return(staged(spark, folder)).select("date", "symbol", "daily_return_pct")
    rows = models.sector_join(rows, tables.sector_map(spark, folder))
    return models.add_sector_avg_return(rows).select("date", "symbol", "sector", "sector_avg_return")


def daily_return_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Each staged bar's market-wide return rank on its date."""
    rows = indicators.add_daily_return(staged(spark, folder)).select("date", "symbol", "daily_return_pct")
    return models.add_daily_return_rank(rows).select("date", "symbol", "daily_return_rank")


# ---------------------------------------------------------------- dashboard panels


def panel_rsi_signals(spark: SparkSession, folder: str) -> DataFrame:
    """Dashboard: each stock's latest RSI, signals and means."""
    bars = staged(spark, folder)
    return panels.rsi_signals_from_bars(bars, panels.latest_date(bars), models.mart_technical_indicators)


def panel_sector_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Dashboard: mean return per sector on the latest date."""
    bars = staged(spark, folder)
    today = panels.returns_on(bars, panels.latest_date(bars))
    return panels.sector_performance(today, tables.sector_map(spark, folder))


def panel_top_gainers(spark: SparkSession, folder: str) -> DataFrame:
    """Dashboard: the ten best returns on the latest date."""
    bars = staged(spark, folder)
    return panels.top_movers(panels.returns_on(bars, panels.latest_date(bars)), best_first=True)


def panel_top_losers(spark: SparkSession, folder: str) -> DataFrame:
    """Dashboard: the ten worst returns on the latest date."""
    bars = staged(spark, folder)
    return panels.top_movers(panels.returns_on(bars, panels.latest_date(bars)), best_first=False)


def panel_price_history(spark: SparkSession, folder: str, symbol: str = CHART_SYMBOL) -> DataFrame:
    """Dashboard chart: one year of close and both means for one stock."""
    bars = staged(spark, folder).filter(F.col("symbol") == F.lit(symbol))
    as_of = panels.latest_date(bars)
    if as_of is None:
        return spark.createDataFrame([], "date date, close decimal(12,4), ma_20 decimal(12,2), ma_50 decimal(12,2)")
    return panels.price_history_chart(models.int_daily_returns(bars), as_of)


# ---------------------------------------------------------------- reports


def signal_counts_by_date(spark: SparkSession, folder: str) -> DataFrame:
    """Per date: stocks carrying each RSI signal and each trend signal."""
    return analytics.signal_counts_by_date(indicator_rows(spark, folder))


def trend_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Bars whose trend signal differs from the symbol's previous bar."""
    return analytics.trend_changes(indicator_rows(spark, folder))


def bollinger_breakouts(spark: SparkSession, folder: str) -> DataFrame:
    """Bars closing outside their Bollinger bands."""
    return analytics.bollinger_breakouts(indicator_rows(spark, folder))


def market_breadth(spark: SparkSession, folder: str) -> DataFrame:
    """Per date: advancing, declining, unchanged and no-return bars."""
    return analytics.market_breadth(indicators.add_daily_return(staged(spark, folder)))


def sector_daily_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per date and sector: stocks, advancers, decliners, mean return, RSI extremes."""
    return analytics.sector_daily_summary(indicator_rows(spark, folder), tables.sector_map(spark, folder))


def latest_bar_per_symbol(spark: SparkSession, folder: str) -> DataFrame:
    """Each symbol's latest staged bar."""
    return analytics.latest_bar_per_symbol(staged(spark, folder))


def stale_symbols(spark: SparkSession, folder: str) -> DataFrame:
    """Daily-universe symbols whose stored history stops early or is empty."""
    return analytics.stale_symbols(tables.watchlist(spark, folder), tables.price_history(spark, folder))


def trading_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Market days missing from each symbol's history between its first and last bar."""
    return analytics.trading_gaps(staged(spark, folder))


def duplicate_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Bars delivered more than once: deliveries, batches and distinct versions."""
    return analytics.duplicate_deliveries(_normalized_feed(spark, folder, listed_only=False))


def correction_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Deliveries that disagree with the stored bar, for review."""
    return analytics.correction_audit(_normalized_feed(spark, folder), tables.price_history(spark, folder))


# ---------------------------------------------------------------- load jobs


def backfill_load(spark: SparkSession, folder: str) -> DataFrame:
    """Stored bars after the gated, strictly appended backfill."""
    bronze = _working_bronze(spark, folder, "backfill")
    loads.backfill_load(tables.wide_download(spark, folder), tables.watchlist(spark, folder), bronze)
    return bronze.read()


def daily_load(spark: SparkSession, folder: str) -> DataFrame:
    """Stored bars after inserting the first delivery of each new bar of the recurring batches."""
    bronze = _working_bronze(spark, folder, "daily")
    loads.daily_load(
        tables.bar_feed(spark, folder), tables.fetch_batches(spark, folder), tables.watchlist(spark, folder), bronze
    )
    return bronze.read()


def apply_corrections(spark: SparkSession, folder: str) -> DataFrame:
    """Stored bars after the newest clean deliveries replaced older bars; replaced bars are logged."""
    bronze = _working_bronze(spark, folder, "corrections")
    loads.apply_corrections(tables.bar_feed(spark, folder), tables.watchlist(spark, folder), bronze)
    return bronze.read()


def load_and_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Daily load, then both marts rebuilt in full; returns the indicator mart."""
    run = new_run_dir(spark, "daily-run")
    bronze = _working_bronze(spark, folder, "daily-run", run)
    loads.daily_load(
        tables.bar_feed(spark, folder), tables.fetch_batches(spark, folder), tables.watchlist(spark, folder), bronze
    )
    out = marts.MartTables.at(spark, run)
    return marts.publish_marts(models.stg_stock_prices(bronze.read()), tables.sector_map(spark, folder), out)


def incremental_mart_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Build the mart, run the daily load, then refresh only what the new bars change."""
    run = new_run_dir(spark, "incremental")
    bronze = _working_bronze(spark, folder, "incremental", run)
    mart = SnapshotTable(spark, f"{run}/mart_technical_indicators")
    mart.write(models.mart_technical_indicators(models.stg_stock_prices(bronze.read())))
    report = loads.daily_load(
        tables.bar_feed(spark, folder), tables.fetch_batches(spark, folder), tables.watchlist(spark, folder), bronze
    )
    return marts.incremental_refresh(mart, models.stg_stock_prices(bronze.read()), report.new_rows)


def incremental_sector_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Build both marts, run the daily load, then rewrite only the dates that the new bars change."""
    run = new_run_dir(spark, "sector-refresh")
    bronze = _working_bronze(spark, folder, "sector-refresh", run)
    out, sectors = marts.MartTables.at(spark, run), tables.sector_map(spark, folder)
    marts.publish_marts(models.stg_stock_prices(bronze.read()), sectors, out)
    report = loads.daily_load(
        tables.bar_feed(spark, folder), tables.fetch_batches(spark, folder), tables.watchlist(spark, folder), bronze
    )
    return marts.incremental_sector_refresh(out, models.stg_stock_prices(bronze.read()), report.new_rows, sectors)


# ---------------------------------------------------------------- streaming


def incremental_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Stored bars after a streaming insert-if-absent of the landed feed files."""
    run = new_run_dir(spark, "stream-ingest")
    bronze = _working_bronze(spark, folder, "stream-ingest", run)
    stream_ingest.incremental_ingest(
        spark, _feed_landing(folder), tables.watchlist(spark, folder), bronze, f"{run}/_checkpoint"
    )
    return bronze.read()


def streaming_dq_monitor(spark: SparkSession, folder: str) -> DataFrame:
    """Running quality counts per landing day from a stream of feed files."""
    run = new_run_dir(spark, "stream-dq")
    sink = SnapshotTable(spark, f"{run}/landing_quality")
    return monitors.dq_monitor(spark, _feed_landing(folder), sink, f"{run}/_checkpoint")


def streaming_latest_bar(spark: SparkSession, folder: str) -> DataFrame:
    """Each listed symbol's newest delivered bar, kept current from a stream."""
    run = new_run_dir(spark, "stream-latest")
    sink = SnapshotTable(spark, f"{run}/latest_bar")
    return monitors.latest_bar_monitor(
        spark, _feed_landing(folder), tables.watchlist(spark, folder), sink, f"{run}/_checkpoint"
    )


# ---------------------------------------------------------------- further reports


def range_52_week(spark: SparkSession, folder: str) -> DataFrame:
    """Each staged bar's 252-bar high and low close and its distance from both."""
    return indicators.range_52_week(staged(spark, folder))


def volume_spikes(spark: SparkSession, folder: str) -> DataFrame:
    """Bars trading at least three times the mean volume of the 20 bars before."""
    return indicators.volume_spikes(staged(spark, folder))


def sector_rotation(spark: SparkSession, folder: str) -> DataFrame:
    """Per month and sector: bars, mean return and rank among sectors."""
    rows = indicators.add_daily_return(staged(spark, folder)).select("date", "symbol", "daily_return_pct")
    return analytics.sector_rotation(rows, tables.sector_map(spark, folder))


def period_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Weekly and monthly bars of each symbol."""
    return performance.period_bars(staged(spark, folder))


def risk_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Each symbol's yearly volatility, worst fall from a peak and beta."""
    return performance.risk_profile(staged(spark, folder), CHART_SYMBOL)


def signal_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Returns in the 5 and 20 bars after each RSI and trend signal."""
    return performance.signal_backtest(indicator_rows(spark, folder))


def trend_portfolio(spark: SparkSession, folder: str) -> DataFrame:
    """What holding the stocks in a bullish trend would have earned, day by day, against the benchmark."""
    return performance.trend_portfolio(indicator_rows(spark, folder), CHART_SYMBOL)


def backfill_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Runs of market days to fetch again for each ticker of the backfill universe."""
    return backfill.backfill_plan(tables.price_history(spark, folder), tables.bar_feed(spark, folder), tables.wide_download(spark, folder), tables.watchlist(spark, folder))


def total_return_index(spark: SparkSession, folder: str) -> DataFrame:
    """Price return and total return of each stock, from closes as traded."""
    return performance.total_return_index(tables.unadjusted_bars(spark, folder))


def bar_version_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every delivered version of each bar and when it was valid; fails on a price that cannot be stored."""
    return performance.bar_version_history(ingest.storable_prices(_normalized_feed(spark, folder)))


def load_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """What loading every delivery does with the rows of each batch."""
    return quality.load_reconciliation(
        tables.bar_feed(spark, folder), tables.fetch_batches(spark, folder), tables.watchlist(spark, folder), tables.price_history(spark, folder)
    )


def correlated_stocks(spark: SparkSession, folder: str) -> DataFrame:
    """For each stock the ten others whose daily returns move most like its own."""
    return correlation.correlated_stocks(staged(spark, folder))


def monthly_symbol_reach(spark: SparkSession, folder: str) -> DataFrame:
    """Batches, rows and estimated distinct symbols of each month's fetches, from stored summaries of the batches."""
    summaries = BatchSummaries(spark, f"{new_run_dir(spark, 'summaries')}/batches")
    summaries.add(tables.bar_feed(spark, folder), tables.fetch_batches(spark, folder))
    return summaries.reach(F.trunc("as_of", "month").alias("month"))


def signals_as_known(spark: SparkSession, folder: str) -> DataFrame:
    """Each stock's signals as every past daily run would have seen them."""
    normalized = _normalized_feed(spark, folder)
    ingest.check_storable(normalized)
    daily = tables.fetch_batches(spark, folder).where("kind = 'daily'")
    return history.signals_as_known(tables.price_history(spark, folder), ingest.clean_deliveries(normalized), daily)


def indicators_by_symbol(spark: SparkSession, folder: str) -> DataFrame:
    """The indicator mart from bars stored by symbol, without dealing them out again."""
    run = new_run_dir(spark, "by-symbol")
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    store = SymbolStore(spark, f"bars_{run.rsplit('-', 1)[-1]}", f"{run}/bars", buckets)
    store.add(staged(spark, folder))
    return models.mart_technical_indicators(store.read())
