"""Tests for the physical plan properties that the jobs rely on to scale."""

import re

import pytest

from barflow.operators import skew
from barflow.operators.correlations import feature_correlations
from barflow.operators.features import (
    compute_features,
    continued_features,
    missing_features,
)
from barflow.operators.indicators import all_indicators, crossing_signals
from barflow.operators.trades import trade_bands, trade_macd
from barflow.operators.training_data import close_windows
from barflow.queries.workspace import QueryWorkspace
from barflow.schemas import FEATURES
from tests.support import QUERIES, assert_same_rows, collect_records


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def get_shuffle_keys(plan: str) -> list[str]:
    return [
        re.sub(r"#\d+L?", "", keys)
        for keys in re.findall(r"Arguments: hashpartitioning\((.*), \d+\)", plan)
    ]


@pytest.mark.parametrize("operator", [compute_features, all_indicators, close_windows])
def test_features_use_one_shuffle_and_no_python_udfs(spark, awkward, plan_of, operator):
    plan = plan_of(operator(QueryWorkspace(spark, awkward).bars))
    assert get_shuffle_keys(plan) == ["ticker"]
    assert not re.search("Python|Pandas|Arrow|Join|SinglePartition", plan)
    assert re.search(
        r"ReadSchema: struct<ticker:string,date:date,close:double(,volume:bigint)?>",
        plan,
    )
    assert re.search(r"PushedFilters: .*IsNotNull\(close\)", plan)


@pytest.mark.parametrize("operator", [missing_features, continued_features])
def test_incremental_feature_updates_avoid_joins(
    spark, awkward, plan_of, tmp_path, operator
):
    plan = plan_of(
        operator(
            QueryWorkspace(spark, awkward).bars,
            spark.read.schema(FEATURES).parquet(str(tmp_path)),
        )
    )
    assert get_shuffle_keys(plan) == ["ticker"]
    assert "Join" not in plan


@pytest.mark.parametrize(
    "name",
    [
        "calendar_gaps",
        "eda_summary",
        "ema_any_span",
        "feature_target_correlation",
        "frozen_price_runs",
        "indicator_signals",
        "model_drift",
        "period_bars",
        "price_jump_outliers",
        "return_distribution",
    ],
)
def test_query_uses_one_shuffle(spark, awkward, plan_of, name):
    plan = plan_of(QUERIES[name](spark, awkward))
    assert get_shuffle_keys(plan) == ["ticker"]
    assert not re.search("Join|SinglePartition", plan)


@pytest.mark.parametrize("name", ["last_60_days", "approx_latest_ema"])
def test_latest_bars_rank_limit_is_applied_before_shuffle(
    spark, awkward, plan_of, name
):
    assert re.search(
        r"dense_rank\(.*\), \d+, Partial", plan_of(QUERIES[name](spark, awkward))
    )


def test_date_range_filter_is_pushed_down(spark, awkward, plan_of):
    plan = plan_of(QUERIES["listed_range_scan"](spark, awkward))
    assert (
        "GreaterThanOrEqual(ts,2023-07-05T00:00), LessThan(ts,2024-04-02T00:00)" in plan
    )


def get_repartition_counts(plan: str) -> list[int]:
    return [
        int(count)
        for count in re.findall(
            r"hashpartitioning\(.*, (\d+)\), REPARTITION_BY_NUM", plan
        )
    ]


def test_ema_partition_count_scales_with_bar_count(
    spark, awkward, plan_of, monkeypatch
):
    expected = collect_records(QUERIES["ema_any_span"](spark, awkward))
    monkeypatch.setattr(
        skew, "ROWS_PER_WINDOW_TASK", QueryWorkspace(spark, awkward).bars.count() // 20
    )
    ema_df = QUERIES["ema_any_span"](spark, awkward)
    plan = plan_of(ema_df)
    assert (
        get_shuffle_keys(plan) == ["ticker"] and get_repartition_counts(plan)[0] >= 20
    )
    assert_same_rows(ema_df, expected)


@pytest.mark.parametrize(
    "operator",
    [all_indicators, compute_features, crossing_signals, feature_correlations],
)
def test_indicators_on_large_input_prune_columns_and_shuffle_once_into_many_partitions(
    spark, awkward, plan_of, monkeypatch, operator
):
    bars_df = QueryWorkspace(spark, awkward).bars
    monkeypatch.setattr(skew, "ROWS_PER_WINDOW_TASK", bars_df.count() // 100)
    plan = plan_of(operator(bars_df))
    assert (
        get_shuffle_keys(plan) == ["ticker"] and get_repartition_counts(plan)[0] >= 100
    )
    assert re.search(
        r"ReadSchema: struct<ticker:string,date:date,close:double(,volume:bigint)?>",
        plan,
    )
    assert re.search(r"PushedFilters: .*IsNotNull\(close\)", plan)


@pytest.mark.parametrize("operator", [trade_macd, trade_bands])
@pytest.mark.parametrize("segment_rows", [700, 10**9])
def test_partition_count_scales_with_trade_count(
    spark, awkward, monkeypatch, operator, segment_rows
):
    ticks_df = QueryWorkspace(spark, awkward).read("trade_ticks")
    expected = collect_records(operator(ticks_df, segment_rows))
    monkeypatch.setattr(skew, "ROWS_PER_WINDOW_TASK", ticks_df.count() // 20)
    rows = collect_records(
        operator(ticks_df, segment_rows).selectExpr("*", "spark_partition_id() AS task")
    )
    assert max([row.pop("task") for row in rows]) >= int(
        spark.conf.get("spark.sql.shuffle.partitions")
    )
    assert_same_rows(rows, expected)
