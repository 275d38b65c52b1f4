"""Global running totals without a single-partition sort."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barflow.session import checkpoint


def with_offsets(
    df: DataFrame, output_col: str, size: Column, *order_by: Column | str
) -> DataFrame:
    """Add `output_col`, the sum of `size` over all preceding rows. `order_by` must define a total order.

    Each range partition is summed locally. Only the totals, one row per partition, are combined and broadcast.
    """
    partitioned_df = checkpoint(
        df.repartitionByRange(*order_by).withColumn("_range", F.spark_partition_id())
    )

    def sum_preceding(value: Column, window: Window) -> Column:
        return (
            F.sum(value).over(window.rowsBetween(Window.unboundedPreceding, 0)) - value
        )

    partition_offsets = (
        partitioned_df.groupBy("_range")
        .agg(F.sum(size).alias("total"))
        .select(
            "_range",
            sum_preceding(F.col("total"), Window.orderBy("_range")).alias("_earlier"),
        )
    )
    offset = F.col("_earlier") + sum_preceding(
        size, Window.partitionBy("_range").orderBy(*order_by)
    )
    return (
        partitioned_df.join(F.broadcast(partition_offsets), "_range")
        .withColumn(output_col, offset)
        .drop("_range", "_earlier")
    )
