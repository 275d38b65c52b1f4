"""Split a skewed group, whose build-side rows must be compared with all of its rows, into tiles of bounded size."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_tiles(
    df: DataFrame, is_build_side: Column, n_lines: Column, n_columns: Column
) -> DataFrame:
    """Replicate rows to their group's (`line`, `column`) tiles, flagged as build (`resides`) and probe (`visits`) side.

    Based on the hash of `node`, every row probes one column of tiles, and a build-side row is placed in one line of
    tiles. Each (build, probe) pair therefore occurs in exactly one tile, and a single-tile group is not replicated.
    """
    home_line = F.pmod(F.xxhash64("node"), n_lines)
    home_column = F.pmod(F.xxhash64("node"), n_columns)
    n_tiles = n_lines + F.when(is_build_side, n_columns - 1).otherwise(0)
    column_offset = F.greatest(F.col("turn") - n_lines, F.lit(0))
    line = F.when(column_offset == 0, F.col("turn") - 1).otherwise(home_line)
    return df.withColumn("turn", F.explode(F.sequence(F.lit(1), n_tiles))).select(
        *df.columns,
        line.alias("line"),
        F.pmod(home_column + column_offset, n_columns).alias("column"),
        (is_build_side & (line == home_line)).alias("resides"),
        (column_offset == 0).alias("visits"),
    )
