"""Exponential moving averages (EMAs) computed as window sums, without row iteration or Python UDFs.

The recurrence s[t] = decay * s[t-1] + term[t] unrolls to the sum of term[i] * decay^(t-i). Weighting each term by
its decay up to a fixed later position turns that into an ordinary running sum, which is then divided by the current
row's weight. The weights would underflow on a long series, so it is summed in blocks: short enough to avoid
underflow, but long enough that terms older than the previous block are negligible at double precision.
"""

import math
from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barflow.operators.segments import (
    SEGMENT,
    Segments,
    join_previous_segment_summary,
    drop_consecutive_duplicates,
)
from barflow.operators.series import Series

_MIN_WEIGHT = 1e-200
_NEGLIGIBLE_WEIGHT = 1e-30


def decay_factor(span: float) -> float:
    """Return the weight of the previous EMA value for the given span: 1 - 2/(span+1)."""
    if span < 1:
        raise ValueError(f"a span must be at least 1, not {span}")
    return (span - 1) / (span + 1)


def _group_by_block_length(decays: Mapping[str, float]) -> dict[int, list[str]]:
    """Group columns by block length, so that those with similar decay factors share one pass over the rows."""
    groups: dict[int, list[str]] = {}
    block_length = 0
    for name in sorted(decays, key=decays.get):
        if decays[name] ** block_length > _NEGLIGIBLE_WEIGHT:
            block_length = int(math.log(_MIN_WEIGHT, decays[name]))
        groups.setdefault(block_length, []).append(name)
    return groups


def decayed_sums(
    df: DataFrame, series: Series, position_col: str, decays: Mapping[str, float]
) -> DataFrame:
    """Replace each column in `decays` with its running sum, decaying each value exponentially by distance.

    Distance is measured by the integer column `position_col`, which must be non-decreasing within a series. Nulls
    count as zero.
    """
    for block_length, names in _group_by_block_length(decays).items():
        steps_to_block_end = block_length - F.col(position_col) % block_length
        weights = {
            f"_weight_{name}": F.pow(decays[name], steps_to_block_end) for name in names
        }
        df = df.withColumns(
            {"_block": F.floor(F.col(position_col) / block_length), **weights}
        )

        block_window = series.split_by("_block").so_far
        weighted = {
            name: F.coalesce(F.col(name) * F.col(f"_weight_{name}"), F.lit(0.0))
            for name in names
        }
        running_sums = {
            f"_recent_{name}": F.sum(weighted[name]).over(block_window)
            for name in names
        }
        df = df.withColumns(running_sums)

        prev_block_window = (
            Window.partitionBy(*series.keys).orderBy("_block").rangeBetween(-1, -1)
        )
        sums = {}
        for name in names:
            weight = F.col(f"_weight_{name}")
            prev_block_sum = F.coalesce(
                F.sum(weighted[name]).over(prev_block_window), F.lit(0.0)
            )
            sums[name] = F.col(f"_recent_{name}") / weight + prev_block_sum * (
                decays[name] ** block_length / weight
            )
        df = df.withColumns(sums).drop("_block", *weights, *running_sums)
    return df


def with_emas(
    df: DataFrame, series: Series, value_col: str, spans: Mapping[str, float]
) -> DataFrame:
    """Add an EMA of `value_col`, which must hold finite or null doubles, for each (name, span).

    Each EMA is seeded with the first value and uses a smoothing factor of 2/(span+1). Null values are skipped and
    produce null. The EMA is derived from its lag behind the value, a decayed sum of first differences, so the
    result is exact for a constant series.
    """
    decays = {name: decay_factor(span) for name, span in spans.items()}
    value = F.col(value_col)
    delta = value - F.coalesce(
        F.last(value, ignorenulls=True).over(series.earlier), value
    )
    df = df.withColumns(
        {"_position": F.count(value).over(series.so_far), "_step": delta}
    )
    df = df.withColumns(dict.fromkeys(spans, F.col("_step")))
    df = decayed_sums(
        df,
        series,
        "_position",
        {name: decay for name, decay in decays.items() if decay},
    )
    emas = {name: value - F.col(name) * decay for name, decay in decays.items()}
    return df.withColumns(emas).drop("_position", "_step")


def resume_emas(df: DataFrame, spans: Mapping[str, float], steps_col: str) -> DataFrame:
    """Correct EMAs that were restarted in the middle of a series.

    `_gap_<name>` holds the true EMA minus the restarted EMA at the restart, or null if there is no earlier history.
    The correction is multiplied by the decay factor once per step since then, as counted by `steps_col`.
    """
    corrected_emas = {
        name: F.col(name)
        + F.coalesce(
            F.col(f"_gap_{name}") * F.pow(decay_factor(span), steps_col), F.lit(0.0)
        )
        for name, span in spans.items()
    }
    return df.withColumns(corrected_emas).drop(*[f"_gap_{name}" for name in spans])


def with_segmented_emas(
    segments: Segments, value_col: str, spans: Mapping[str, float]
) -> DataFrame:
    """Apply `with_emas` to the distinct rows of segmented series. `value_col` must be finite and the spans above 1.

    EMAs are computed independently per segment, then corrected with the true EMA at the preceding segment boundary.
    """
    series, df = segments.each, segments.distinct
    if not segments.any_cut:
        return with_emas(df, series, value_col, spans)
    df = df.withColumns(
        {"_steps": series.position(), "_start": F.first(value_col).over(series.so_far)}
    )
    df = join_previous_segment_summary(
        with_emas(df, series, value_col, spans),
        segments,
        _emas_at_boundaries(segments, value_col, spans),
    )
    corrections = {
        f"_gap_{name}": F.col(f"_gap_{name}") - F.col("_start") for name in spans
    }
    return resume_emas(df.withColumns(corrections), spans, "_steps").drop(
        "_steps", "_start"
    )


def _emas_at_boundaries(
    segments: Segments, value_col: str, spans: Mapping[str, float]
) -> DataFrame:
    """Compute the true EMAs, as `_gap_<name>`, at the end of each segment that has a successor.

    A segment's contribution to all later EMAs is a single weighted sum of its values. The decayed sum of these
    contributions, with one row per segment, is therefore the EMA of the whole series up to that point. For a long
    segment, only the trailing rows with non-negligible weight are shuffled.
    """
    decays = {f"_gap_{name}": decay_factor(span) for name, span in spans.items()}
    lookback = math.ceil(math.log(_NEGLIGIBLE_WEIGHT, max(decays.values())))
    series = segments.each
    value = F.col(value_col)
    row_count = F.count("*")
    age = F.col("_length") - F.col("_steps")
    seed = F.when(F.col(SEGMENT) == 0, F.min_by(value, "_steps")).otherwise(0.0)
    contributions = [
        (
            (1 - decay) * F.sum(value * F.pow(decay, age))
            + seed * F.pow(decay, row_count)
        ).alias(name)
        for name, decay in decays.items()
    ]
    summaries = (
        drop_consecutive_duplicates(series.latest(segments.followed, lookback), series)
        .withColumns(
            {"_steps": series.position(), "_length": F.count("*").over(series.whole)}
        )
        .groupBy(*series.keys)
        .agg(row_count.alias("_end"), *contributions)
        .withColumn("_end", F.sum("_end").over(segments.across.so_far))
    )
    return decayed_sums(summaries, segments.across, "_end", decays).drop("_end")
