"""Helpers for converting named expressions into labels or rows."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def first_label(conditions: Mapping[str, Column]) -> Column:
    """Return the name of the first true condition, or null if there is none."""
    return F.coalesce(
        *[F.when(condition, name) for name, condition in conditions.items()]
    )


def all_labels(conditions: Mapping[str, Column]) -> Column:
    """Return an array of the names of all true conditions."""
    return F.array_compact(
        F.array(*[F.when(condition, name) for name, condition in conditions.items()])
    )


def unpivot_columns(
    columns: Mapping[str, Column], label_col: str, value_col: str = "value"
) -> Column:
    """Unpivot expressions of the same type into one (label, value) row each.

    Unlike `DataFrame.unpivot`, this preserves partitioning, so a subsequent groupBy needs no extra shuffle.
    """
    entries = [
        F.struct(F.lit(name).alias(label_col), column.alias(value_col))
        for name, column in columns.items()
    ]
    return F.inline(F.array(*entries))
