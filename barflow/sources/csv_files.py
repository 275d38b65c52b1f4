"""Per-ticker CSV files: `<ticker>_daily_stock_data.csv` with lines of date,open,high,low,close,volume."""

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barflow.functions.symbols import BAR_TABLE_SUFFIX, table_names
from barflow.schemas import BAR_KEY, BAR_VALUES
from barflow.sources.writes import save

_FILE_NAME_PATTERN = rf"(?s)\A(.+){re.escape(BAR_TABLE_SUFFIX)}\.csv\z"
_LINE_SCHEMA = (
    "date string, open double, high double, low double, close double, volume bigint"
)

# Spark's CSV parser alone would also accept quotes, spaces, exponents and "NaN".
_VALID_LINE_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d(,(-?\d+(\.\d+)?)?){4},(-?\d{1,18})?\z"


def extract_data_lines(files_df: DataFrame) -> DataFrame:
    """Extract non-empty lines after each header, skipping non-matching file names. `date` is null on invalid lines."""
    parsed_date = F.when(
        F.col("line").rlike(_VALID_LINE_PATTERN),
        F.substring("line", 1, 10).try_cast("date"),
    )
    return (
        files_df.filter(F.col("file_name").rlike(_FILE_NAME_PATTERN))
        .withColumn(
            "ticker", F.upper(F.regexp_extract("file_name", _FILE_NAME_PATTERN, 1))
        )
        .select(
            "file_id",
            "file_name",
            "ticker",
            F.posexplode(F.split("content", r"\r?\n")).alias("offset", "line"),
        )
        .filter((F.col("offset") > 0) & (F.col("line") != ""))
        .select(
            "file_id",
            "file_name",
            "ticker",
            (F.col("offset") + 1).alias("line_no"),
            "line",
            parsed_date.alias("date"),
        )
    )


def bad_lines(lines_df: DataFrame) -> DataFrame:
    return lines_df.filter(F.col("date").isNull()).select(
        "file_id", "file_name", "line_no", "line"
    )


def parse_bars(lines_df: DataFrame) -> DataFrame:
    """Parse valid lines into typed bars, deduplicated by ticker and date. Keep the lowest `file_id`, then `line_no`."""
    return (
        lines_df.dropna(subset="date")
        .groupBy(BAR_KEY)
        .agg(F.min(F.struct("file_id", "line_no", "line")).alias("winner"))
        .withColumn("fields", F.from_csv("winner.line", _LINE_SCHEMA))
        .select(*BAR_KEY, *[f"fields.{name}" for name in BAR_VALUES], "winner.file_id")
    )


def write_per_ticker(bars_df: DataFrame, path: str) -> str:
    """Write a `source_table=<name>` folder with one CSV file per ticker, in place of the previous export.

    Spark percent-encodes special signs in the folder names. Returns the folder that holds this export.
    """
    writer = (
        bars_df.select(
            table_names("ticker")["source_table"].alias("source_table"),
            "date",
            *BAR_VALUES,
        )
        .repartition("source_table")
        .sortWithinPartitions("source_table", "date")
        .write.partitionBy("source_table")
        .format("csv")
        .option("header", True)
    )
    return save(bars_df.sparkSession, writer, str(path), "replace").path


def read_export(spark: SparkSession, export_dir: str) -> DataFrame:
    """Read the bars from one version of an export. Tickers are lowercase, as in the partition directory names."""
    schema = _LINE_SCHEMA.replace("date string", "date date") + ", source_table string"
    ticker = F.left("source_table", F.length("source_table") - len(BAR_TABLE_SUFFIX))
    return spark.read.csv(export_dir, schema, header=True).select(
        ticker.alias("ticker"), "date", *BAR_VALUES
    )
