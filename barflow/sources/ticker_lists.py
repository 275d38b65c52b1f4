"""Read ticker lists from the watchlist table or from JSON files such as {"ticker": {"0": "ABC", "1": "XYZ"}}."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barflow.functions.symbols import normalize_symbol
from barflow.sources import layouts
from barflow.sources.tables import read_parquet
from barflow.sources.text_files import read_whole_files

# Variant values keep their JSON type, so the number 7 is not mistaken for the symbol "7".
_DOCUMENT_SCHEMA = "ticker map<string, variant>"
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_POSITION_PATTERN = r"\A[0-9]{1,9}\z"


def get_distinct_tickers(df: DataFrame) -> DataFrame:
    """Return the distinct normalized symbols from any DataFrame with a `ticker` column."""
    return df.select(normalize_symbol("ticker").alias("ticker")).dropna().distinct()


def read_ticker_files(spark: SparkSession, path: str) -> DataFrame:
    """Read raw JSON files as (file_id, body)."""
    return read_whole_files(spark, path).select(
        "file_id", F.col("content").alias("body")
    )


def read_tickers(spark: SparkSession, path: str) -> DataFrame:
    """Read the distinct tickers from a `.json` ticker list or a Parquet watchlist."""
    if path.endswith(".json"):
        return get_distinct_tickers(
            get_ticker_positions(read_ticker_files(spark, path))
        )
    return get_distinct_tickers(read_parquet(spark, path, layouts.WATCHLIST))


def _parse_ticker_map() -> Column:
    """Parse the "ticker" map from `body`. Returns null unless `body` is one complete JSON object with that field."""
    # from_json ignores trailing content and accepts truncated input; wrapping the body in an array detects both.
    is_valid_json = F.json_array_length(F.concat(F.lit("["), "body", F.lit(",0]"))) == 2
    return F.when(
        is_valid_json,
        F.from_json("body", _DOCUMENT_SCHEMA, _STRICT_JSON_OPTIONS)["ticker"],
    )


def invalid_files(files_df: DataFrame) -> DataFrame:
    """Return the files that cannot be parsed as a ticker list."""
    return files_df.filter(_parse_ticker_map().isNull())


def extract_list_entries(files_df: DataFrame) -> DataFrame:
    """Return (file_id, name, ticker) for each string entry in the valid files. Duplicate keys use the last value."""
    string_value = F.when(
        F.schema_of_variant("value") == "STRING", F.col("value").cast("string")
    )
    return (
        files_df.select(
            "file_id", F.posexplode(_parse_ticker_map()).alias("place", "name", "value")
        )
        .groupBy("file_id", "name")
        .agg(F.upper(F.trim(F.max_by(string_value, "place"))).alias("ticker"))
        .dropna(subset="ticker")
    )


def get_ticker_positions(files_df: DataFrame) -> DataFrame:
    """Return each file's distinct symbols with their lowest position and occurrence count."""
    return (
        extract_list_entries(files_df)
        .filter(F.col("name").rlike(_POSITION_PATTERN) & (F.col("ticker") != ""))
        .groupBy("file_id", "ticker")
        .agg(
            F.min(F.col("name").cast("int")).alias("idx"),
            F.count("*").alias("n_entries"),
        )
    )
