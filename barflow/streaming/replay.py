"""Replay archived tables through a streaming job, for example to rebuild its output tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from barflow.functions.numbers import as_column
from barflow.sources.writes import resolve_hadoop_path
from barflow.streaming.running import read_landing

NUM_BATCHES = 3


class StreamReplay:
    """Stages rows unchanged in a new `work_dir` and replays them in batches of roughly equal size."""

    def __init__(
        self, spark: SparkSession, work_dir: str, num_batches: int = NUM_BATCHES
    ):
        self.spark = spark
        self.folder = str(work_dir)
        self.deliveries = num_batches

    def stream(self, name: str, df: DataFrame, order_by: Column | str) -> DataFrame:
        """Stage `df` in batches split on the numeric `order_by` column, and return a stream that reads them."""
        sort_key = as_column(order_by).cast("double")
        probabilities = [i / self.deliveries for i in range(1, self.deliveries)]
        bounds = df.select(sort_key.alias("position")).approxQuantile(
            "position", probabilities, 0.01
        )
        partition_cols = {
            "delivery": sum(
                ((sort_key > bound).cast("int") for bound in bounds), F.lit(0)
            ),
            "name": F.lit(name),
        }
        df.withColumns(partition_cols).write.partitionBy(*partition_cols).parquet(
            f"{self.folder}/staged", mode="append"
        )
        return read_landing(
            self.spark, f"{self.folder}/landed/*/name={name}", df.schema
        )

    def land(self, batch_id: int) -> None:
        """Move a staged batch into the landing directory. Empty batches have no directory and are skipped."""
        fs, work_dir = resolve_hadoop_path(self.spark, self.folder)
        staged, landed = (
            work_dir.suffix(f"/{stage}/delivery={batch_id}")
            for stage in ("staged", "landed")
        )
        if fs.exists(staged) and not (
            fs.mkdirs(landed.getParent()) and fs.rename(staged, landed)
        ):
            raise OSError(f"could not move {staged.toString()} into the landing folder")

    def run(self, writer: DataStreamWriter) -> None:
        """Start the streaming query, land and process one batch at a time, then stop the query."""
        query = writer.option("checkpointLocation", f"{self.folder}/progress").start()
        try:
            for batch_id in range(self.deliveries):
                self.land(batch_id)
                query.processAllAvailable()
        finally:
            query.stop()
