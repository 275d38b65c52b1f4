"""Connected components of a graph stored as an edge list."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barflow.operators.skew import lookup_join
from barflow.session import checkpoint


def stored(df: DataFrame, rows_per_partition: int = 100_000) -> DataFrame:
    """Checkpoint a narrow DataFrame and coalesce it based on row count, since tables shrink across iterations."""
    df = checkpoint(df)
    return df.coalesce(1 + df.count() // rows_per_partition)


def _orient_edge(src: Column, dst: Column) -> list[Column]:
    return [F.greatest(src, dst).alias("high"), F.least(src, dst).alias("low")]


def connected_components(links_df: DataFrame) -> DataFrame:
    """Return (node, component) for every node connected to a smaller id, given an edge list with two id columns.

    `component` is the smallest reachable id. In each iteration, every node takes its smallest neighbour as its parent,
    the edge to the parent is shortcut to the grandparent, and every other edge is rewired to the parents of its
    endpoints (Liu and Tarjan, "Simple concurrent connected components algorithms"). The edge count never grows, path
    lengths halve, and each iteration is checkpointed. The algorithm converges when every component is a star.
    """
    endpoints = _orient_edge(*map(F.col, links_df.columns))
    edges_df = stored(links_df.select(endpoints).filter(F.col("high") != F.col("low")))
    while True:
        parents_df = stored(edges_df.groupBy("high").agg(F.min("low").alias("parent")))
        joined_df = lookup_join(
            edges_df,
            parents_df.toDF("low", "low_parent"),
            "low",
            "left",
            spread_by="high",
        )
        joined_df = lookup_join(joined_df, parents_df, "high", "inner", spread_by="low")

        is_parent_edge = F.col("low") == F.col("parent")
        endpoints = _orient_edge(
            F.when(is_parent_edge, F.col("high")).otherwise(F.col("parent")),
            F.coalesce("low_parent", "low"),
        )
        rewired_df = checkpoint(
            joined_df.select(
                *endpoints, (is_parent_edge & F.isnull("low_parent")).alias("at_rest")
            )
        )
        if rewired_df.filter(~F.col("at_rest")).count() == 0:
            return parents_df.toDF("node", "component")
        edges_df = rewired_df.filter(F.col("high") != F.col("low")).drop("at_rest")


def with_component(
    df: DataFrame, components_df: DataFrame, spread_by: str
) -> DataFrame:
    """Add the `component` of each row's `node`, defaulting to the node's own id if no smaller id is reachable."""
    joined_df = lookup_join(df, components_df, "node", "left", spread_by)
    return joined_df.withColumn("component", F.coalesce("component", "node"))
