"""DuckDB statements of what some jobs return, kept as .sql files beside their code.

Each file reads the tables as views named like the tables. Jobs that return a
subset of another statement's columns are written as a projection of it. The
tests run these over the same Parquet files and compare with the Spark jobs.
"""

from __future__ import annotations

from importlib import resources

# Statement name -> (package holding the file, file name).
SQL_FILES: dict[str, tuple[str, str]] = {
    "indicator_base": ("tickerlake.plans", "mart_technical_indicators.sql"),
    "mart_sector_performance": ("tickerlake.plans", "mart_sector_performance.sql"),
    "daily_load": ("tickerlake.plans", "daily_load.sql"),
    "apply_corrections": ("tickerlake.plans", "apply_corrections.sql"),
    "bronze_insert_if_absent": ("tickerlake.plans", "bronze_insert_if_absent.sql"),
    "backfill_load": ("tickerlake.plans", "backfill_load.sql"),
    "batch_dq_report": ("tickerlake.operators", "batch_dq_report.sql"),
    "dq_gate": ("tickerlake.operators", "dq_gate.sql"),
    "missing_tickers": ("tickerlake.operators", "missing_tickers.sql"),
    "rows_per_ticker": ("tickerlake.operators", "rows_per_ticker.sql"),
    "dq_freshness": ("tickerlake.operators", "dq_freshness.sql"),
    "wide_to_long": ("tickerlake.operators", "wide_to_long.sql"),
    "symbol_normalize": ("tickerlake.operators", "symbol_normalize.sql"),
    "trade_date": ("tickerlake.operators", "trade_date.sql"),
    "lookback_window": ("tickerlake.operators", "lookback_window.sql"),
    "universe_filter": ("tickerlake.operators", "universe_filter.sql"),
    "canonical_columns": ("tickerlake.operators", "canonical_columns.sql"),
    "normalized_feed": ("tickerlake.operators", "normalized_feed.sql"),
    "market_breadth": ("tickerlake.operators", "market_breadth.sql"),
    "signal_counts_by_date": ("tickerlake.operators", "signal_counts_by_date.sql"),
    "trend_changes": ("tickerlake.operators", "trend_changes.sql"),
    "bollinger_breakouts": ("tickerlake.operators", "bollinger_breakouts.sql"),
    "sector_daily_summary": ("tickerlake.operators", "sector_daily_summary.sql"),
    "latest_bar_per_symbol": ("tickerlake.operators", "latest_bar_per_symbol.sql"),
    "stale_symbols": ("tickerlake.operators", "stale_symbols.sql"),
    "trading_gaps": ("tickerlake.operators", "trading_gaps.sql"),
    "duplicate_deliveries": ("tickerlake.operators", "duplicate_deliveries.sql"),
    "correction_audit": ("tickerlake.operators", "correction_audit.sql"),
    "quarantine_bad_rows": ("tickerlake.operators", "quarantine_bad_rows.sql"),
    "panel_rsi_signals": ("tickerlake.operators", "panel_rsi_signals.sql"),
    "panel_sector_performance": ("tickerlake.operators", "panel_sector_performance.sql"),
    "panel_top_gainers": ("tickerlake.operators", "panel_top_gainers.sql"),
    "panel_price_history": ("tickerlake.operators", "panel_price_history.sql"),
    "scan_recent": ("tickerlake.sources", "scan_recent.sql"),
    "scan_history": ("tickerlake.sources", "scan_history.sql"),
    "bronze_scan": ("tickerlake.sources", "bronze_scan.sql"),
    "bronze_create": ("tickerlake.sources", "bronze_create.sql"),
    "bronze_row_count": ("tickerlake.sources", "bronze_row_count.sql"),
    "sector_map": ("tickerlake.sources", "sector_map.sql"),
    "streaming_dq_monitor": ("tickerlake.streaming", "landing_quality.sql"),
    "streaming_latest_bar": ("tickerlake.streaming", "latest_bar.sql"),
    "range_52_week": ("tickerlake.operators", "range_52_week.sql"),
    "volume_spikes": ("tickerlake.operators", "volume_spikes.sql"),
    "sector_rotation": ("tickerlake.operators", "sector_rotation.sql"),
    "period_bars": ("tickerlake.operators", "period_bars.sql"),
    "risk_profile": ("tickerlake.operators", "risk_profile.sql"),
    "signal_backtest": ("tickerlake.operators", "signal_backtest.sql"),
    "total_return_index": ("tickerlake.operators", "total_return_index.sql"),
    "bar_version_history": ("tickerlake.operators", "bar_version_history.sql"),
    "load_reconciliation": ("tickerlake.operators", "load_reconciliation.sql"),
    "correlated_stocks": ("tickerlake.operators", "correlated_stocks.sql"),
    "signals_as_known": ("tickerlake.plans", "signals_as_known.sql"),
    "trend_portfolio": ("tickerlake.operators", "trend_portfolio.sql"),
    "backfill_plan": ("tickerlake.plans", "backfill_plan.sql"),
}

# Statements that only serve as building blocks of others.
BUILDING_BLOCKS = {"indicator_base", "normalized_feed"}

MART = (
    "date, symbol, open, high, low, close, volume, daily_return_pct, ma_20, ma_50, vol_ma_20, "
    "bb_upper, bb_lower, rsi_14, rsi_signal, trend_signal, pct_from_ma50"
)
INTERMEDIATE = "date, symbol, open, high, low, close, volume, daily_return_pct, ma_20, ma_50, vol_ma_20, stddev_20"
SEVEN = "date, symbol, open, high, low, close, volume"
COMPLETE = " AND ".join(f"{c} IS NOT NULL AND NOT isnan({c})" for c in ["Open", "High", "Low", "Close", "Volume"])
RSI_FRAME = "OVER (PARTITION BY symbol ORDER BY date ROWS BETWEEN 13 PRECEDING AND CURRENT ROW)"
GAIN = "CASE WHEN daily_return_pct > 0 THEN daily_return_pct ELSE 0 END"
LOSS = "CASE WHEN daily_return_pct < 0 THEN -daily_return_pct ELSE 0 END"

# Job name -> (statement it projects, selected columns, optional WHERE clause).
PROJECTIONS: dict[str, tuple[str, str, str]] = {
    "mart_technical_indicators": ("indicator_base", MART, ""),
    "publish_marts": ("indicator_base", MART, ""),
    "int_daily_returns": ("indicator_base", INTERMEDIATE, ""),
    "publish_views": ("indicator_base", INTERMEDIATE, ""),
    "stg_stock_prices": ("indicator_base", SEVEN, ""),
    "stg_filter": ("indicator_base", SEVEN, ""),
    "stg_cast": ("bronze_scan", SEVEN, ""),
    "daily_return_pct": ("indicator_base", "date, symbol, daily_return_pct", ""),
    "ma_20": ("indicator_base", "date, symbol, ma_20", ""),
    "ma_50": ("indicator_base", "date, symbol, ma_50", ""),
    "vol_ma_20": ("indicator_base", "date, symbol, vol_ma_20", ""),
    "stddev_20": ("indicator_base", "date, symbol, stddev_20", ""),
    "bollinger_bands": ("indicator_base", "date, symbol, bb_upper, bb_lower", ""),
    "rsi_14": ("indicator_base", "date, symbol, rsi_14", ""),
    "rsi_signal": ("indicator_base", "date, symbol, rsi_signal", ""),
    "trend_signal": ("indicator_base", "date, symbol, trend_signal", ""),
    "pct_from_ma50": ("indicator_base", "date, symbol, pct_from_ma50", ""),
    "gain_loss": (
        "indicator_base",
        f"date, symbol, CAST({GAIN} AS DECIMAL(18,4)) AS gain, CAST({LOSS} AS DECIMAL(18,4)) AS loss",
        "",
    ),
    "avg_gain_loss_14": (
        "indicator_base",
        f"date, symbol, CAST(AVG({GAIN}) {RSI_FRAME} AS DOUBLE) AS avg_gain_14, "
        f"CAST(AVG({LOSS}) {RSI_FRAME} AS DOUBLE) AS avg_loss_14",
        "",
    ),
    "indicators_by_symbol": ("indicator_base", MART, ""),
    "refresh_marts": ("mart_sector_performance", "*", ""),
    "sector_avg_return": ("mart_sector_performance", "date, symbol, sector, sector_avg_return", ""),
    "daily_return_rank": ("mart_sector_performance", "date, symbol, daily_return_rank", ""),
    "sector_join": ("mart_sector_performance", "date, symbol, sector", ""),
    "drop_incomplete": ("wide_to_long", "*", COMPLETE),
    "dq_non_empty": ("batch_dq_report", "batch_id, rows, rows = 0 AS empty", ""),
    "dq_positive_prices": ("batch_dq_report", "batch_id, positive_prices AS violations, positive_prices = 0 AS passed", ""),
    "dq_high_low": ("batch_dq_report", "batch_id, high_low AS violations, high_low = 0 AS passed", ""),
    "dq_critical_nulls": ("batch_dq_report", "batch_id, critical_nulls AS violations, critical_nulls = 0 AS passed", ""),
    "batch_summary": ("batch_dq_report", "batch_id, rows, symbols", ""),
    "bronze_conform": (
        "normalized_feed",
        "date, symbol, " + ", ".join(f"CAST({c} AS DECIMAL(12,4)) AS {c}" for c in ["open", "high", "low", "close"]) + ", volume",
        "",
    ),
    "bronze_append": ("backfill_load", "*", ""),
    "incremental_ingest": ("bronze_insert_if_absent", "*", ""),
}

# Statements over the stored bars after the daily load.
LOADED_MARTS = ("load_and_refresh", "incremental_mart_refresh")


def _read(package: str, filename: str) -> str:
    return resources.files(package).joinpath(filename).read_text(encoding="utf-8")


def _expand(sql: str, parts: dict[str, str]) -> str:
    for marker, text in parts.items():
        sql = sql.replace(marker, text)
    return sql


def oracle_queries() -> dict[str, str]:
    raw = {name: _read(pkg, fn) for name, (pkg, fn) in SQL_FILES.items()}
    listed = raw["normalized_feed"]
    parts = {
        "__INDICATORS__": raw["indicator_base"],
        "__NORMALIZED_DAILY__": listed.replace(
            "WHERE ticker IN (SELECT ticker FROM watchlist)", "WHERE ticker IN (SELECT ticker FROM watchlist WHERE in_daily)"
        ),
        "__NORMALIZED_ALL__": listed.replace("WHERE ticker IN (SELECT ticker FROM watchlist)", ""),
        "__NORMALIZED__": listed,
        "__BATCH_REPORT__": raw["batch_dq_report"],
        "__WIDE_TO_LONG__": raw["wide_to_long"],
    }
    full = {name: _expand(sql, parts) for name, sql in raw.items()}
    out = {name: sql for name, sql in full.items() if name not in BUILDING_BLOCKS}
    for name, (source, cols, where) in PROJECTIONS.items():
        clause = f" WHERE {where}" if where else ""
        out[name] = f"WITH base AS (\n{full[source]}\n)\nSELECT {cols} FROM base{clause}"
    over_loaded = full["indicator_base"].replace("FROM price_history", "FROM loaded")
    for name in LOADED_MARTS:
        out[name] = f"WITH loaded AS (\n{full['daily_load']}\n),\nmart AS (\n{over_loaded}\n)\nSELECT {MART} FROM mart"
    over_known = full["indicator_base"].replace("FROM price_history", "FROM known")
    out["signals_as_known"] = (
        f"WITH known AS (\n{full['signals_as_known']}\n),\nmart AS (\n{over_known}\n)\n"
        "SELECT CAST(split_part(symbol, '|', 1) AS DATE) AS as_of, substr(symbol, 12) AS symbol, date, close, rsi_14, rsi_signal, "
        "trend_signal, ma_20, ma_50 FROM mart QUALIFY ROW_NUMBER() OVER (PARTITION BY mart.symbol ORDER BY date DESC) = 1"
    )
    sectors = full["mart_sector_performance"].replace("FROM price_history", "FROM loaded")
    out["incremental_sector_refresh"] = f"WITH loaded AS (\n{full['daily_load']}\n),\nmart AS (\n{sectors}\n)\nSELECT * FROM mart"
    return out


# Statements that leave out ``loaded_at``: new rows carry the time of the load,
# which no statement can know, so they state every column but that one.
WITHOUT_LOAD_TIME = {"daily_load", "backfill_load", "bronze_append", "bronze_insert_if_absent", "incremental_ingest", "apply_corrections"}


def complete_oracle_queries() -> dict[str, str]:
    """The statements that give every column of their job's result."""
    return {name: sql for name, sql in oracle_queries().items() if name not in WITHOUT_LOAD_TIME}
