"""Scalable, skew-tolerant partitioning, joins and exact median."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barflow.operators.series import Series
from barflow.session import checkpoint

MAX_BROADCAST_ROWS = 1_000_000
MAX_HOT_KEYS = 10_000
ROWS_PER_PART = 500_000
ROWS_PER_WINDOW_TASK = 200_000

# Columns added by `assign_bucket_tiles` that identify a tile within its bucket.
TILE = ("_line", "_column")

# Values that differ only in this many low bits share a bucket, capping it at about a million distinct values.
_BUCKET_BITS = 20


def fits_broadcast(rows: DataFrame) -> bool:
    """Return whether `rows` is small enough to broadcast, assuming a narrow schema. Triggers a count."""
    return rows.count() <= MAX_BROADCAST_ROWS


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Checkpoint a narrow DataFrame and add a broadcast hint if it is small enough; otherwise joins shuffle it.

    Spark estimates anything derived from a large table as large, and by the time runtime statistics are available it
    has already shuffled the other side of the join.
    """
    rows = checkpoint(rows)
    return F.broadcast(rows) if fits_broadcast(rows) else rows


def repartition_for_windows(
    rows: DataFrame, series: Series, row_count: int | None = None
) -> DataFrame:
    """Repartition for windows over `series`, scaling the partition count with the row count.

    Each distinct window ordering sorts all rows of a task, and these sorts hold memory concurrently. Spark sizes
    tasks by compressed bytes and does not account for that. The windows reuse this shuffle. `row_count` may be an
    overestimate; if omitted, the rows are counted, which needs no scan for plain Parquet.
    """
    spark = rows.sparkSession
    n_cores = spark.sparkContext.defaultParallelism
    n_tasks = (rows.count() if row_count is None else row_count) / ROWS_PER_WINDOW_TASK
    if n_tasks <= min(n_cores, int(spark.conf.get("spark.sql.shuffle.partitions"))):
        return rows
    return rows.repartition(n_cores * math.ceil(n_tasks / n_cores), *series.keys)


def spread(rows: DataFrame, *keys: str, min_tasks: float = 0) -> DataFrame:
    """Repartition small but compute-heavy data. The explicit count stops Spark from coalescing the partitions.

    Callers that know the workload can set `min_tasks` to keep task duration stable as it grows.
    """
    spark = rows.sparkSession
    n_tasks = max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        2 * spark.sparkContext.defaultParallelism,
    )
    return rows.repartition(max(n_tasks, math.ceil(min_tasks)), *keys)


def _find_hot_keys(
    rows: DataFrame, keys: list[str], rows_per_part: int, size: str | None = None
) -> DataFrame:
    """Return the hot keys with their salt counts in `_parts`. The limit bounds the broadcast size."""
    return F.broadcast(
        rows.groupBy(keys)
        .agg(
            F.ceil((F.max(size) if size else F.count("*")) / rows_per_part).alias(
                "_parts"
            )
        )
        .filter(F.col("_parts") > 1)
        .orderBy(F.desc("_parts"), *keys)
        .limit(MAX_HOT_KEYS)
    )


def _hash_salt(spread_by: str) -> Column:
    return F.pmod(F.xxhash64(spread_by), F.coalesce("_parts", F.lit(1)))


def _explode_salts() -> Column:
    return F.explode(F.sequence(F.lit(0), F.coalesce("_parts", F.lit(1)) - 1))


def salted_join(
    many: DataFrame,
    one: DataFrame,
    on: Sequence[str],
    how: str,
    spread_by: str,
    rows_per_part: int = ROWS_PER_PART,
    size: str | None = None,
) -> DataFrame:
    """Run a salted inner, left, semi or anti join of `many` with `one`, which has few rows per key.

    Hot keys in `many` are salted with the hash of `spread_by`, and only their matching rows in `one` are
    replicated. All other keys join unsalted. If `one` already holds the per-key row count of `many`, pass that
    column as `size` to avoid recounting.
    """
    on = list(on)
    hot_keys = _find_hot_keys(one if size else many, on, rows_per_part, size)
    salted = (
        many.join(hot_keys, on, "left")
        .withColumn("_part", _hash_salt(spread_by))
        .drop("_parts")
    )
    replicated = (
        one.join(hot_keys, on, "left")
        .withColumn("_part", _explode_salts())
        .drop("_parts")
    )
    return salted.join(replicated, [*on, "_part"], how).drop("_part")


def lookup_join(
    many: DataFrame,
    one: DataFrame,
    key: str,
    how: str,
    spread_by: str,
    size: str | None = None,
) -> DataFrame:
    """Join `many` with the narrow, materialized lookup table `one`, using a broadcast join if it fits, else salting."""
    if fits_broadcast(one):
        return many.join(F.broadcast(one), key, how)
    return salted_join(many, one, [key], how, spread_by, size=size)


def self_join_buckets(
    rows: DataFrame, bucket: str, id_col: str, condition: Column, rows_per_part: int
) -> DataFrame:
    """Return same-bucket row pairs that satisfy `condition` as structs `a` and `b`, where `a` has the lower `id_col`.

    Oversized buckets are split into a grid of tiles, so that no task compares more than `rows_per_part` rows per side.
    """
    salted = rows.join(
        _find_hot_keys(rows, [bucket], rows_per_part), bucket, "left"
    ).select(
        bucket,
        F.struct(*rows.columns).alias("row"),
        _hash_salt(id_col).alias("own"),
        _explode_salts().alias("other"),
    )
    left = salted.toDF("a_bucket", "a", "a_line", "a_column")
    right = salted.toDF("b_bucket", "b", "b_column", "b_line")
    same_tile = [
        F.col(f"a_{name}") == F.col(f"b_{name}")
        for name in ("bucket", "line", "column")
    ]
    return left.join(
        right, [*same_tile, F.col("a")[id_col] < F.col("b")[id_col], condition]
    ).select("a", "b")


def assign_bucket_tiles(
    rows: DataFrame, bucket: str, id_col: str, is_member: Column, rows_per_part: int
) -> DataFrame:
    """Split each bucket into tiles so that every pair of query row (`seeker`) and `member` occurs in exactly one tile.

    All rows act as queries. A tile has at most about `rows_per_part` rows per role. Only rows in oversized buckets
    are replicated.
    """
    tiled = rows
    for axis, role, has_role in zip(
        TILE, ("seeker", "member"), (F.lit(True), is_member)
    ):
        tiled = (
            tiled.join(
                _find_hot_keys(rows.filter(has_role), [bucket], rows_per_part),
                bucket,
                "left",
            )
            .withColumn(axis, _explode_salts())
            .withColumn(role, has_role & (F.col(axis) == _hash_salt(id_col)))
            .drop("_parts")
        )
    return tiled.filter("seeker OR member")


def exact_median(rows: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Return (keys, median) for the non-null integers in `value`, for groups of any size.

    Spark's `median` collects a group's values in one task. This uses counts per coarse bucket to locate the two middle
    ranks, then sorts only the distinct values in the buckets that contain them.
    """
    keys = tuple(keys)
    counts = (
        rows.dropna(subset=value)
        .groupBy(*keys, value)
        .agg(F.count("*").alias("_n"))
        .withColumn("_bucket", F.shiftright(value, _BUCKET_BITS))
    )
    lower_rank = F.expr("(_total + 1) div 2")
    upper_rank = F.expr("_total div 2 + 1")
    contains_median_rank = (F.col("_upto") >= lower_rank) & (
        F.col("_upto") - F.col("_n") < upper_rank
    )

    buckets = Series(keys, ("_bucket",))
    median_buckets = (
        counts.groupBy(*keys, "_bucket")
        .agg(F.sum("_n").alias("_n"))
        .withColumns(
            {
                "_upto": F.sum("_n").over(buckets.so_far),
                "_total": F.sum("_n").over(buckets.whole),
            }
        )
        .filter(contains_median_rank)
        .select(
            *keys, "_bucket", "_total", (F.col("_upto") - F.col("_n")).alias("_below")
        )
    )
    values = Series((*keys, "_bucket"), (value,))
    return (
        counts.join(median_buckets, list(values.keys))
        .withColumn("_upto", F.col("_below") + F.sum("_n").over(values.so_far))
        .filter(contains_median_rank)
        .groupBy(*keys)
        .agg(F.avg(value).alias("median"))
    )
