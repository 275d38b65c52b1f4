"""End-to-end test of the initial setup, from raw downloads to each ticker's first deployed model."""

from unittest import mock

import numpy as np
import pytest

from barflow import schemas
from barflow.plans.setup import run_setup
from barflow.queries.sql_parts import DATE_WINDOW_SPEC, LISTED_TICKERS, winners
from barflow.queries.workspace import RUN_TIME
from barflow.sources import layouts, tables
from barflow.sources.reports import get_published_path
from tests.stops import FaultInjector
from tests.support import (
    assert_same_rows,
    day,
    make_download,
    frame,
    collect_records,
    run_sql,
    make_tickers_df,
    collect_sorted_tuples,
)

_IS_VALID_BAR = "isfinite(open) AND isfinite(high) AND open > 0 AND low > 0 AND close BETWEEN low AND high AND volume > 0"

WINDOWS_SQL = f"""
WITH kept AS (
    SELECT ticker, close, row_number() OVER by_date >= 60 AND lead(date, 5) OVER by_date IS NOT NULL AS complete,
        complete AND lead(date, 5) OVER by_date < DATE '2024-01-01' AS trains,
        complete AND lead(date) OVER by_date >= DATE '2024-01-01' AS validates,
        list(close) OVER (by_date ROWS BETWEEN 1 FOLLOWING AND 5 FOLLOWING) AS targets
    FROM {winners("history_bars", where=_IS_VALID_BAR)} WINDOW by_date AS ({DATE_WINDOW_SPEC})
)
SELECT ticker, count(close) AS n_bars, count(*) FILTER (trains) AS n_train, count(*) FILTER (validates) AS n_valid,
    CASE WHEN n_train > 0 THEN
        sqrt(avg(list_avg([(target - close) ^ 2 FOR target IN targets])) FILTER (validates))
    END AS naive_rmse
FROM {LISTED_TICKERS} LEFT JOIN kept USING (ticker) GROUP BY ticker
"""


def test_setup_writes_exactly_once_when_interrupted_before_each_write(
    spark, new_table, tmp_path
):
    days_by_ticker = {
        "WAVE": range(400),
        "OLD": range(100),
        "YOUNG": range(290, 400),
        "UNLISTED": range(3),
    }
    fetched_bars = [
        (ticker, offset, 100 + 3 * np.sin(offset / 2))
        for ticker in days_by_ticker
        for offset in days_by_ticker[ticker]
    ]
    fetched_bars += [("WAVE", 401, -1.0), (None, 0, 1.0)]
    history_df = frame(
        spark,
        schemas.DOWNLOADS,
        [
            make_download(arrival_id, *bar)
            for arrival_id, bar in enumerate(fetched_bars)
        ],
    )
    table_names = ["bars", "rejects", "features", "networks", "registry"]
    output_tables = {
        name: new_table(name, getattr(layouts, name.upper())) for name in table_names
    }
    setup_args = (
        make_tickers_df(spark, "WAVE", "OLD", "YOUNG", "UNKNOWN"),
        history_df,
        *output_tables.values(),
        tmp_path / "reports",
    )

    fault_injector = FaultInjector()
    with mock.patch.object(tables, "save", fault_injector.save):
        summary_df = fault_injector.run(
            tmp_path, lambda: run_setup(*setup_args, day(300), RUN_TIME)
        )

    (wave_summary,) = collect_records(summary_df.dropna())
    assert (wave_summary["n_train"], wave_summary["n_valid"]) == (236, 96)
    assert wave_summary[f"{wave_summary['best_family']}_rmse"] == pytest.approx(
        0, abs=0.25 * wave_summary["naive_rmse"]
    )
    assert [table.read().count() for table in output_tables.values()] == [
        610,
        2,
        610,
        2,
        3,
    ]
    assert collect_sorted_tuples(
        output_tables["registry"].read().dropna(subset="deployed_at"), "family"
    ) == [(wave_summary["best_family"],)]
    assert collect_sorted_tuples(output_tables["rejects"].read(), "reason") == [
        ("missing_key",),
        ("price_not_positive",),
    ]
    assert collect_sorted_tuples(
        spark.read.parquet(
            get_published_path(spark, tmp_path / "reports" / "without_model")
        ),
        "*",
    ) == [
        ("OLD", "no_validation_window"),
        ("UNKNOWN", "no_bars"),
        ("YOUNG", "no_training_window"),
    ]
