"""Numeric helpers that handle nulls, NaN, infinities and division by zero consistently across jobs."""

import sys

from pyspark.sql import Column
from pyspark.sql import functions as F

# Relative tolerance within which differences are treated as floating-point rounding error.
ROUNDING_TOLERANCE = 1e-14


def as_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def is_finite(value: Column | str) -> Column:
    """Check that the value is not null, NaN or infinite.

    Spark orders NaN above infinity, so a range predicate is enough and can be pushed down to scans.
    """
    value = as_column(value)
    return value.isNotNull() & value.between(-sys.float_info.max, sys.float_info.max)


def is_positive(value: Column | str) -> Column:
    """Check that the value is finite and greater than zero."""
    value = as_column(value)
    return value.isNotNull() & (value > 0) & (value <= sys.float_info.max)


def finite_or_null(value: Column | str) -> Column:
    return F.when(is_finite(value), as_column(value))


def clip(value: Column, limit: Column | float) -> Column:
    """Clip the value to [-limit, limit], preserving nulls."""
    return F.when(
        value.isNotNull(), F.greatest(F.least(value, F.lit(limit)), -F.lit(limit))
    )


def relative_change(new: Column | str, old: Column | str) -> Column:
    """Return new/old - 1, or null if either input is null or `old` is 0."""
    return F.try_divide(new, old) - 1


def dot(left: Column | str, right: Column | str) -> Column:
    """Return the dot product of two arrays of equal length."""
    return F.aggregate(
        F.zip_with(left, right, lambda a, b: a * b), F.lit(0.0), lambda acc, x: acc + x
    )


def root_mean_square(value: Column) -> Column:
    """Aggregate function: return the root mean square of the non-null values."""
    return F.sqrt(F.avg(value * value))


def pearson(left: Column | str, right: Column | str) -> Column:
    """Aggregate function: return the Pearson correlation of two non-null columns, or null if either is constant."""

    def has_variance(value: Column | str) -> Column:
        return F.max(value) - F.min(value) > ROUNDING_TOLERANCE * F.abs(F.max(value))

    correlation = F.try_divide(
        F.covar_pop(left, right), F.stddev_pop(left) * F.stddev_pop(right)
    )
    return F.when(has_variance(left) & has_variance(right), correlation)
