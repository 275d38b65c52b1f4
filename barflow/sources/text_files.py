"""Read small text files, such as ticker lists and per-ticker exports, as one row per file."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_whole_files(spark: SparkSession, path: str) -> DataFrame:
    """Return (file_id, file_name, content) for every file under `path`. `file_id` is a hash of the file path."""
    return spark.read.text(path, wholetext=True, recursiveFileLookup=True).select(
        F.xxhash64("_metadata.file_path").alias("file_id"),
        # Spark percent-encodes file names. Escape literal plus signs so they are not decoded as spaces.
        F.url_decode(F.replace("_metadata.file_name", F.lit("+"), F.lit("%2B"))).alias(
            "file_name"
        ),
        F.col("value").alias("content"),
    )
