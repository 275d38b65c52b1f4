"""Versioned reports, datasets and exports. Each run writes a complete new version; old versions are never deleted."""

from pyspark.sql import DataFrame, SparkSession

from barflow.sources.writes import list_committed_writes, resolve_hadoop_path, save


def publish(df: DataFrame, path: str) -> DataFrame:
    """Write `df` to Parquet as the current version of a report or dataset, and read it back."""
    spark = df.sparkSession
    commit = save(spark, df.write.format("parquet"), str(path), "replace")
    return spark.read.schema(df.schema).parquet(commit.path)


def get_published_path(spark: SparkSession, path: str) -> str:
    """Return the directory containing the current version of a report or export."""
    commits = list_committed_writes(spark, str(path))
    if not commits:
        raise FileNotFoundError(f"nothing has been published at {path}")
    return commits[-1].path


def hide_previous_versions(spark: SparkSession, path: str) -> None:
    """Hide all but the current version from external tools that read the whole directory.

    Older versions are renamed in place with a leading underscore, so Spark, Hive and pyarrow skip them.
    """
    fs, current_path = resolve_hadoop_path(spark, get_published_path(spark, path))
    for version_path in (
        status.getPath() for status in fs.listStatus(current_path.getParent())
    ):
        name = version_path.getName()
        if name.startswith("write=") and name != current_path.getName():
            if not fs.rename(
                version_path,
                version_path.getParent().suffix(name.replace("write=", "/_earlier-")),
            ):
                raise OSError(f"could not hide {version_path.toString()}")
