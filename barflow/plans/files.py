"""Jobs that ingest ticker lists, CSV files and raw trades, and that export bars."""

from pyspark.sql import DataFrame

from barflow.operators import trades
from barflow.operators.summaries import build_export_manifest
from barflow.sources import csv_files, ticker_lists
from barflow.sources.reports import hide_previous_versions, publish


def load_ticker_lists(
    ticker_files: DataFrame, target: str, quarantine: str
) -> DataFrame:
    """Publish the symbols from JSON ticker lists, and quarantine invalid files."""
    publish(ticker_lists.invalid_files(ticker_files), quarantine)
    return publish(ticker_lists.get_ticker_positions(ticker_files), target)


def load_csv_bars(csv_exports: DataFrame, target: str, quarantine: str) -> DataFrame:
    """Publish bars parsed from per-ticker CSV files, and quarantine malformed lines."""
    lines = csv_files.extract_data_lines(csv_exports)
    publish(csv_files.bad_lines(lines), quarantine)
    return publish(csv_files.parse_bars(lines), target)


def export_per_ticker(bars: DataFrame, target: str) -> DataFrame:
    """Export one CSV directory per ticker, replacing the previous export, and return a manifest of the output."""
    export_dir = csv_files.write_per_ticker(bars, target)
    hide_previous_versions(bars.sparkSession, target)
    return build_export_manifest(csv_files.read_export(bars.sparkSession, export_dir))


def load_trades(ticks: DataFrame, target: str, quarantine: str) -> DataFrame:
    """Publish daily bars aggregated from raw trades, and quarantine invalid trades."""
    publish(trades.get_invalid_trades(ticks), quarantine)
    return publish(trades.aggregate_daily_bars(trades.get_valid_trades(ticks)), target)
