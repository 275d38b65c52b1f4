"""Tests that skewed keys are distributed across tasks and that split boundaries do not affect results."""

import random
import statistics
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from barflow import schemas
from barflow.operators import segments, skew
from barflow.operators.correlations import list_correlations
from barflow.operators.ema import with_segmented_emas
from barflow.operators.series import Series
from barflow.operators.skew import (
    broadcast_if_small,
    exact_median,
    self_join_buckets,
    salted_join,
)
from barflow.operators.trades import trade_bands, trade_macd
from barflow.operators.training_data import close_windows
from barflow.queries.workspace import QueryWorkspace
from barflow.sources.ticker_lists import extract_list_entries
from tests.support import (
    QUERIES,
    REFERENCE_SQL,
    assert_same_rows,
    make_bars_df,
    day,
    frame,
    run_sql,
    series,
    collect_sorted_tuples,
)

KEY_VALUE_SCHEMA = schemas.struct(key=schemas.STRING, value=schemas.LONG)
TIME_SERIES = Series(("key",), ("time", "id"))
SEGMENT_ROWS = [32, 700]


def test_long_span_ema_propagates_across_segments(spark):
    df = spark.range(5_000).selectExpr(
        "id", "1 AS key", "0 AS time", "double(id * id % 101) AS value"
    )
    segmented = segments.split_series(df, TIME_SERIES, 5_000, segment_rows=300)
    emas = (
        with_segmented_emas(segmented, "value", {"average": 2_000})
        .sort("id")
        .toArrow()
        .to_pandas()
    )
    assert segmented.any_cut
    assert emas.average.tolist() == pytest.approx(
        emas.value.ewm(span=2_000, adjust=False).mean(), rel=1e-10
    )


def get_max_segment_size(segmented: segments.Segments) -> int:
    return (
        segmented.rows.groupBy(*segmented.each.keys)
        .count()
        .agg(F.max("count"))
        .first()[0]
    )


def test_hot_key_with_identical_timestamps_is_split_evenly(spark):
    df = spark.range(90_000).selectExpr(
        "id", "if(id % 3 = 0, -1, id % 500) AS key", "0 AS time"
    )
    assert (
        get_max_segment_size(
            segments.split_series(df, TIME_SERIES, 90_000, segment_rows=2_000)
        )
        < 4_000
    )


def test_heavily_duplicated_rows_are_combined_before_shuffle(spark):
    df = spark.range(90_000).selectExpr(
        "if(id % 3 = 0, 0, id) AS id", "1 AS key", "0 AS time"
    )
    assert (
        get_max_segment_size(
            segments.split_series(df, TIME_SERIES, 90_000, segment_rows=2_000)
        )
        < 4_000
    )


def test_segment_size_grows_to_keep_boundaries_within_broadcast_limit(
    spark, monkeypatch
):
    monkeypatch.setattr(segments, "MAX_CUTS", 10)
    df = spark.range(30_000).selectExpr("id", "1 AS key", "0 AS time")
    segmented = segments.split_series(df, TIME_SERIES, 30_000, segment_rows=2_000)
    assert 0 < segmented.rows.agg(F.max(segments.SEGMENT)).first()[0] <= 10


def test_close_windows_span_block_boundaries(spark):
    lengths = {
        "SHORT": 64,
        "ONE": 65,
        "FULL_BLOCK": 1_064,
        "NEXT_BLOCK": 1_065,
        "LONG": 2_100,
    }
    bars_df = make_bars_df(
        spark,
        *[
            series(ticker, map(float, range(length)))
            for ticker, length in lengths.items()
        ],
    )
    assert collect_sorted_tuples(
        close_windows(bars_df), "ticker", "date", "inputs", "targets"
    ) == sorted(
        (
            ticker,
            day(end),
            list(range(end - 59, end + 1)),
            list(range(end + 1, end + 6)),
        )
        for ticker, length in lengths.items()
        for end in range(59, length - 5)
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, how):
    keys = ["hot"] * 60 + ["hot but absent"] * 30 + ["rare", "absent"] + [None] * 20
    skewed_df = frame(
        spark,
        KEY_VALUE_SCHEMA,
        [{"key": key, "value": i} for i, key in enumerate(keys)],
    )
    lookup_df = frame(
        spark,
        KEY_VALUE_SCHEMA,
        [{"key": key, "value": 7} for key in ("hot", "rare", "unused", None)],
    )
    lookup_df = lookup_df.withColumnRenamed("value", "other")
    assert_same_rows(
        salted_join(skewed_df, lookup_df, ["key"], how, "value", rows_per_part=10),
        skewed_df.join(lookup_df, "key", how),
    )


@pytest.mark.parametrize(
    "name", ["daily_bar_append", "listed_range_scan", "history_reconcile"]
)
def test_result_is_unchanged_when_tickers_exceed_broadcast_limit(
    spark, awkward, monkeypatch, name
):
    monkeypatch.setattr(skew, "MAX_BROADCAST_ROWS", 0)
    assert_same_rows(
        QUERIES[name](spark, awkward), run_sql(REFERENCE_SQL[name], awkward).to_pylist()
    )


def test_tiled_self_join_of_skewed_bucket_emits_each_pair_once(spark):
    buckets = {"crowded": range(40), "small": range(40, 44)}
    df = frame(
        spark,
        KEY_VALUE_SCHEMA,
        [{"key": key, "value": value} for key in buckets for value in buckets[key]],
    )
    pairs_df = self_join_buckets(
        df,
        "key",
        "value",
        (F.col("a.value") + F.col("b.value")) % 3 == 0,
        rows_per_part=7,
    )
    expected = [
        pair
        for values in buckets.values()
        for pair in combinations(values, 2)
        if sum(pair) % 3 == 0
    ]
    assert (
        collect_sorted_tuples(
            pairs_df.selectExpr("a.value AS a", "b.value AS b"), "a", "b"
        )
        == expected
    )


def test_correlation_matrices_are_independent_of_tile_size(spark, awkward):
    workspace = QueryWorkspace(spark, awkward)
    members_df = (
        extract_list_entries(workspace.read("ticker_files"))
        .select("file_id", "ticker")
        .distinct()
    )
    expected = run_sql(REFERENCE_SQL["list_return_correlations"], awkward).to_pylist()
    assert_same_rows(
        list_correlations(members_df, workspace.bars, tile_size=2), expected
    )


def test_exact_median(spark):
    rng = random.Random(0)
    groups = {
        "single": [5],
        "far apart": [-(2**40), 2**41 + 1],
        "repeated": [3] * 50 + [2**30] * 50,
        "wide": [rng.randrange(-(2**26), 2**26) for _ in range(1_000)],
        "narrow": [rng.randrange(100) for _ in range(999)],
    }
    df = frame(
        spark,
        KEY_VALUE_SCHEMA,
        [
            {"key": key, "value": value}
            for key in groups
            for value in [*groups[key], None]
        ],
    )
    medians = dict(
        collect_sorted_tuples(exact_median(df, ["key"], "value"), "key", "median")
    )
    assert medians == {key: statistics.median(values) for key, values in groups.items()}


@pytest.mark.parametrize("limit, broadcast", [(10, True), (9, False)])
def test_broadcast_hint_is_applied_only_within_row_limit(
    spark, capsys, monkeypatch, limit, broadcast
):
    monkeypatch.setattr(skew, "MAX_BROADCAST_ROWS", limit)
    broadcast_if_small(spark.range(10)).explain(extended=True)
    assert ("strategy=broadcast" in capsys.readouterr().out) == broadcast
