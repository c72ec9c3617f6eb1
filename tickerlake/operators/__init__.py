"""DataFrame operators: ingest, quality checks, indicators, panels, reports."""
