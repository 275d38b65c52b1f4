"""Window functions on series that may be too long for one task.

One ticker can hold a third of all trades, and `Window.partitionBy("ticker")` would sort them in a single task.
`split_series` range-partitions long series into similarly sized segments using sampled boundaries. Boundaries use
the full sort key, so even a burst of rows with one timestamp is split up. Windows then run per segment, and state
from earlier segments is passed as a few overlapping rows (`with_lookback`) or as one summary row per segment
(`join_previous_segment_summary`). Boundary placement affects task balance, never the result.
"""

from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barflow.operators.series import Series
from barflow.operators.skew import repartition_for_windows
from barflow.session import checkpoint

SEGMENT = "_segment"
_FOLLOWED = "_followed"
_IN_TAIL = "_in_tail"

MAX_CUTS = 200_000
MIN_SEGMENT_ROWS = 10_000
MAX_SEGMENT_ROWS = 1_000_000
SEGMENTS_PER_CORE = 16

# Number of distinct sampled rows in every segment except a series' last. A segment's tail spans its last
# `_SAMPLES_PER_TAIL` samples, so it contains at least that many distinct rows.
_SAMPLES_PER_SEGMENT = 256
_SAMPLES_PER_TAIL = 20

# A row sampled more often than this has enough duplicates to skew its segment.
_MAX_DRAWS = _SAMPLES_PER_SEGMENT // 10


@dataclass(frozen=True)
class Segments:
    """Rows with a zero-based segment index. Duplicates remain until `drop_consecutive_duplicates` is applied."""

    rows: DataFrame
    series: Series
    row_count: int
    any_cut: bool

    @property
    def each(self) -> Series:
        """The series definition for windows within a single segment."""
        return self.series.split_by(SEGMENT)

    @property
    def across(self) -> Series:
        """The series definition for windows across segments, with one row per segment."""
        return Series(self.series.keys, (SEGMENT,))

    @property
    def followed(self) -> DataFrame:
        """The rows of segments that have an upper boundary. Unsplit series have none."""
        return self.rows.filter(_FOLLOWED)

    @property
    def distinct(self) -> DataFrame:
        """The deduplicated rows, partitioned for further windows over `each`."""
        # With no splits the segment is a constant. Spark prunes it from the window keys and would shuffle again.
        partitioning = self.each if self.any_cut else self.series
        return drop_consecutive_duplicates(
            repartition_for_windows(self.rows, partitioning, self.row_count), self.each
        )


def split_series(
    rows: DataFrame, series: Series, row_count: int, segment_rows: int | None = None
) -> Segments:
    """Split long series into segments. Key and order columns must be non-null, and rows tied on both must be duplicates.

    `row_count` may be an overestimate, such as the unfiltered table size, which Parquet provides without a scan.
    Deduplication reuses each segment's sort and needs no extra shuffle, unless the sample finds heavily duplicated
    rows. In that case they are deduplicated up front with map-side aggregation.
    """
    if segment_rows is None:
        target_rows = row_count // (
            SEGMENTS_PER_CORE * rows.sparkSession.sparkContext.defaultParallelism
        )
        segment_rows = max(
            MIN_SEGMENT_ROWS, min(target_rows, MAX_SEGMENT_ROWS), row_count // MAX_CUTS
        )
    n_boundaries = 0
    if row_count > segment_rows:
        bounds = checkpoint(_compute_boundaries(rows, series, segment_rows))
        n_boundaries, max_boundaries, max_draws = bounds.agg(
            F.sum("_n_cuts"), F.max("_n_cuts"), F.max("_draws")
        ).first()
        if (n_boundaries or 0) > MAX_CUTS:
            return split_series(rows, series, row_count, 2 * segment_rows)
        if (max_draws or 0) > _MAX_DRAWS:
            rows = rows.distinct()
    if not n_boundaries:
        unsplit = rows.withColumns({SEGMENT: F.lit(0), _FOLLOWED: F.lit(False)})
        return Segments(unsplit, series, row_count, any_cut=False)
    bounds = F.broadcast(
        bounds.filter(F.col("_n_cuts") > 0).select(*series.keys, "_cuts", "_tails")
    )
    return Segments(
        _assign_segments(rows, series, bounds, max_boundaries),
        series,
        row_count,
        any_cut=True,
    )


def _compute_boundaries(
    rows: DataFrame, series: Series, segment_rows: int
) -> DataFrame:
    """For each long or heavily duplicated series, return the ordered sort keys at which segments end and tails start."""
    is_segment_end = F.col("_sample") % _SAMPLES_PER_SEGMENT == 0
    is_tail_start = (F.col("_sample") + _SAMPLES_PER_TAIL) % _SAMPLES_PER_SEGMENT == 1

    def collect_sort_keys(condition: Column) -> Column:
        return F.sort_array(F.collect_list(F.when(condition, F.struct(*series.order))))

    return (
        rows.sample(min(1.0, _SAMPLES_PER_SEGMENT / segment_rows), seed=0)
        .groupBy(*series.keys, *series.order)
        .agg(F.count("*").alias("_draws"))
        .withColumn("_sample", series.position())
        .filter(is_segment_end | is_tail_start | (F.col("_draws") > _MAX_DRAWS))
        .groupBy(*series.keys)
        .agg(
            collect_sort_keys(is_segment_end).alias("_cuts"),
            collect_sort_keys(is_tail_start).alias("_tails"),
            F.count_if(is_segment_end).alias("_n_cuts"),
            F.max("_draws").alias("_draws"),
        )
    )


def _assign_segments(
    rows: DataFrame, series: Series, bounds: DataFrame, max_boundaries: int
) -> DataFrame:
    """Assign each row's segment by binary search over the boundaries, unrolled so that it stays in generated code.

    `_followed` is computed independently: a filter pushed down through the search would triple in size at every step.
    """
    sort_key = F.struct(*series.order)
    rows = rows.join(bounds, list(series.keys), "left").withColumns(
        {SEGMENT: F.lit(0), _FOLLOWED: sort_key <= F.try_element_at("_cuts", F.lit(-1))}
    )
    for bit in reversed(range(max_boundaries.bit_length())):
        candidate = F.col(SEGMENT) + (1 << bit)
        is_past_boundary = F.try_element_at("_cuts", candidate) < sort_key
        rows = rows.withColumn(
            SEGMENT, F.when(is_past_boundary, candidate).otherwise(F.col(SEGMENT))
        )
    in_tail = F.col(_FOLLOWED) & (F.get("_tails", SEGMENT) <= sort_key)
    return rows.withColumn(_IN_TAIL, in_tail).drop("_cuts", "_tails")


def drop_consecutive_duplicates(rows: DataFrame, series: Series) -> DataFrame:
    """Deduplicate consecutive rows with equal sort keys, reusing the sort required by the series' other windows."""
    is_new = F.lit(False)
    for name in series.order:
        is_new |= ~F.col(name).eqNullSafe(series.previous(name))
    return rows.withColumn("_is_new", is_new).filter("_is_new").drop("_is_new")


def with_lookback(
    segments: Segments,
    lookback: int,
    transform: Callable[[DataFrame, Series], DataFrame],
) -> Segments:
    """Apply `transform` as if on the unsplit, deduplicated series. Its windows may look back at most `lookback` rows."""
    if lookback > _SAMPLES_PER_TAIL:
        raise ValueError(
            f"a segment is only sure to lend {_SAMPLES_PER_TAIL} rows, not {lookback}"
        )
    offset = (
        F.explode(F.when(F.col(_IN_TAIL), F.lit([0, 1])).otherwise(F.lit([0])))
        if segments.any_cut
        else F.lit(0)
    )
    rows = segments.rows.withColumn("_ahead", offset).withColumn(
        SEGMENT, F.col(SEGMENT) + F.col("_ahead")
    )
    transformed = transform(replace(segments, rows=rows).distinct, segments.each)
    return replace(
        segments, rows=transformed.filter(F.col("_ahead") == 0).drop("_ahead")
    )


def join_previous_segment_summary(
    rows: DataFrame, segments: Segments, summaries: DataFrame
) -> DataFrame:
    """Join each row with the previous segment's summary.

    `summaries` has one row per segment with an upper boundary, so the broadcast is limited to `MAX_CUTS` rows.
    """
    shifted = summaries.withColumn(SEGMENT, F.col(SEGMENT) + 1)
    return rows.join(F.broadcast(shifted), list(segments.each.keys), "left")


def with_running_count(segments: Segments, flag_col: str, name: str) -> DataFrame:
    """Add column `name` with the running count of rows where `flag_col` is true, across all segments of a series."""
    rows = segments.rows.withColumn(
        name, F.count_if(flag_col).over(segments.each.so_far)
    )
    if not segments.any_cut:
        return rows
    totals = (
        segments.followed.groupBy(*segments.each.keys)
        .agg(F.count_if(flag_col).alias("_offset"))
        .withColumn("_offset", F.sum("_offset").over(segments.across.so_far))
    )
    rows = join_previous_segment_summary(rows, segments, totals)
    return rows.withColumn(name, F.col(name) + F.coalesce("_offset", F.lit(0))).drop(
        "_offset"
    )
