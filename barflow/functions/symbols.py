"""Ticker symbol normalization and the per-ticker table names that downstream databases expect."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Naming convention suffixes for a ticker's bar table, bar table trigger and feature table.
BAR_TABLE_SUFFIX = "_daily_stock_data"
TRIGGER_SUFFIX = "_last_modified_trigger"
FEATURE_TABLE_SUFFIX = "_features_data"


def normalize_symbol(raw_symbol: Column | str) -> Column:
    """Trim and uppercase a symbol, returning null if the result is empty."""
    trimmed = F.trim(raw_symbol)
    return F.when(trimmed != "", F.upper(trimmed))


def table_names(ticker: Column | str) -> dict[str, Column]:
    """Return the source table, trigger and feature table names for a ticker."""
    prefix = F.lower(ticker)
    return {
        "source_table": F.concat(prefix, F.lit(BAR_TABLE_SUFFIX)),
        "trigger_name": F.concat(prefix, F.lit(BAR_TABLE_SUFFIX + TRIGGER_SUFFIX)),
        "feature_table": F.concat(prefix, F.lit(FEATURE_TABLE_SUFFIX)),
    }
