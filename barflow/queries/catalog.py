"""Query discovery and lookup by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from barflow.queries import (
    database,
    datasets,
    exploration,
    features,
    indicators,
    loading,
    operations,
    quality,
    streams,
    training,
)

Query = Callable[[SparkSession, str], DataFrame]

_MODULES = [
    loading,
    database,
    quality,
    features,
    indicators,
    exploration,
    datasets,
    training,
    operations,
    streams,
]


def discover_queries() -> dict[str, Query]:
    return {
        name: member
        for module in _MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
