"""Helpers for reading landing directories as streams and running streaming queries."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType


def read_landing(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read the Parquet files under `path` recursively as a stream."""
    return (
        spark.readStream.schema(schema)
        .option("recursiveFileLookup", True)
        .parquet(str(path))
    )


def for_each_batch(
    stream_df: DataFrame, process_batch: Callable[[DataFrame], None]
) -> DataStreamWriter:
    return stream_df.writeStream.foreachBatch(
        lambda batch_df, _: process_batch(batch_df)
    )


def run_stream(
    writer: DataStreamWriter, checkpoint_path: str, trigger_interval: str | None = None
) -> None:
    """Process new data since the checkpoint and stop, or keep running given a `trigger_interval` such as '1 minute'."""
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    writer.option("checkpointLocation", str(checkpoint_path)).trigger(
        **trigger
    ).start().awaitTermination()
