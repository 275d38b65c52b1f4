"""End-to-end CLI tests, from input files to output tables."""

import inspect
import shlex
from pathlib import Path

import pytest
from pyspark.sql import DataFrame

from barflow import cli, schemas
from barflow.sources import layouts
from barflow.sources.reports import get_published_path
from barflow.sources.tables import Table
from barflow.streaming.bars import LIVE_BARS
from tests.support import (
    QUERIES,
    make_bars_df,
    day,
    make_download,
    frame,
    series,
    collect_sorted_tuples,
)


@pytest.fixture
def barflow(spark, tmp_path):
    """Return a CLI runner that expands `~` to the test's temporary directory."""
    return lambda command: cli.main(
        [arg.replace("~", str(tmp_path)) for arg in shlex.split(command)]
    )


@pytest.fixture
def land(spark, tmp_path):
    def write_downloads(subdir: str, *downloads: dict) -> None:
        frame(spark, schemas.DOWNLOADS, downloads).coalesce(1).write.parquet(
            str(tmp_path / subdir), mode="append"
        )

    return write_downloads


@pytest.mark.parametrize(
    "job", cli.BATCH_JOBS + cli.STREAMING_JOBS, ids=lambda job: job.__name__
)
def test_job_inputs_and_tables_have_layout_or_reader(job):
    for name, parameter in inspect.signature(job).parameters.items():
        if parameter.annotation in (Table, DataFrame, DataFrame | None):
            assert name in cli.LAYOUTS or name in cli.TEXT_READERS


def test_initial_load_then_morning_run(
    spark, barflow, land, new_table, tmp_path, capsys
):
    (tmp_path / "tickers.json").write_text(
        '{"ticker": {\n "0": "abc", "1": "UNKNOWN"}}'
    )
    land(
        "history",
        make_download(1, "ABC", 0, 10.0),
        make_download(2, "ABC", 1, 11.0),
        make_download(3, "UNLISTED", 0),
    )
    land("feed", make_download(1, "ABC", 2, 12.0), make_download(2, "ABC", 3))
    inputs = "--tickers ~/tickers.json --history ~/history --bars ~/bars"

    barflow(f"load-history {inputs} --rejects ~/rejects --run-time 2024-01-03T07:00")
    barflow(
        f"run-morning {inputs} --feed ~/feed --features ~/features --tails ~/tails --training ~/training"
        " --latest-dates ~/latest --unusable-bars ~/unusable --log ~/log --run-time 2024-01-04T07:00"
    )
    assert collect_sorted_tuples(
        new_table("training", layouts.TRAINING_FRAME).read(), "date", "SMA_20"
    ) == [(day(2), 11)]

    barflow("report-resume-points --log ~/log --report ~/due")
    resume_points = spark.read.parquet(get_published_path(spark, tmp_path / "due"))
    assert set(
        collect_sorted_tuples(resume_points, "ticker", "state", "still_due")
    ) == {("UNKNOWN", "failed", True)}

    barflow("compact bars ~/bars")
    assert len(capsys.readouterr().out.split()) == 2
    assert collect_sorted_tuples(new_table("bars", layouts.BARS).read(), "close") == [
        (10,),
        (11,),
        (12,),
    ]


def test_features_on_adjusted_prices(spark, barflow, new_table, tmp_path):
    bars = [
        bar | dict.fromkeys(schemas.PRICES, bar["close"])
        for bar in series("A", [60.0, 62.0, -1.0, 20.0, 41.0])
    ]
    make_bars_df(spark, bars).write.parquet(str(tmp_path / "bars"))
    quotes = [make_download(1, "A", 1, 62.0, adj_close=31.0)]
    frame(spark, schemas.ADJUSTED_DOWNLOADS, quotes).write.parquet(
        str(tmp_path / "feed")
    )

    def run_build_features(options: str) -> list[tuple]:
        barflow(
            f"build-features {options} --features ~/features --quarantine ~/unusable"
        )
        return [
            row[1:]
            for row in collect_sorted_tuples(
                new_table("features", layouts.FEATURES).read(),
                "date",
                "close",
                "volume",
            )
        ]

    barflow(
        "adjust-for-splits --bars ~/bars --target ~/even --report ~/splits --quarantine ~/left_out"
    )
    assert run_build_features("--bars ~/even") == [
        (40, 150),
        (62 / 1.5, 150),
        (40, 50),
        (41, 100),
    ]
    splits, quarantined = (
        spark.read.parquet(get_published_path(spark, tmp_path / name))
        for name in ("splits", "left_out")
    )
    assert collect_sorted_tuples(splits, "date", "split_ratio") == [
        (day(3), 3),
        (day(4), 0.5),
    ]
    assert collect_sorted_tuples(quarantined, "date", "reason") == [
        (day(2), "bad_price")
    ]

    barflow("load-adjusted-closes --bars ~/bars --quotes ~/feed --target ~/quoted")
    assert [close for close, _ in run_build_features("--bars ~/quoted --adjusted")] == [
        30,
        31,
        -1,
        20,
        41,
    ]


def test_csv_load_quarantines_malformed_rows(spark, barflow, tmp_path):
    (tmp_path / "csv").mkdir()
    # The last line intentionally has an invalid date.
    lines = [
        "Date,Open,High,Low,Close,Volume",
        "2024-01-01,1,2,1,1.5,",
        "2024-02-30,1,2,1,2,3",
    ]
    (tmp_path / "csv" / "^a+b_daily_stock_data.csv").write_bytes(
        "\r\n".join(lines).encode()
    )

    barflow("load-csv-bars --csv-exports ~/csv --target ~/bars --quarantine ~/bad")
    bars, quarantined = (
        spark.read.parquet(get_published_path(spark, tmp_path / name))
        for name in ("bars", "bad")
    )
    assert collect_sorted_tuples(bars, "ticker", "date", "close", "volume") == [
        ("^A+B", day(0), 1.5, None)
    ]
    assert collect_sorted_tuples(quarantined, "file_name", "line_no", "line") == [
        ("^a+b_daily_stock_data.csv", 3, lines[2])
    ]


def test_stream_resumes_from_checkpoint(barflow, land, new_table):
    for batch in (
        [make_download(5, "A", 0, 2.0)],
        [make_download(1, "A", 0, 1.0), make_download(6, "A", 40, 3.0)],
    ):
        land("feed", *batch)
        barflow(
            "keep-live-bars --feed ~/feed --live-bars ~/live --checkpoint ~/progress"
        )
    assert collect_sorted_tuples(
        new_table("live", LIVE_BARS).read(), "date", "close"
    ) == [(day(0), 2), (day(40), 3)]


def test_query_prints_results(barflow, awkward, capsys):
    barflow(f"query eda_summary --data {awkward}")
    assert "^FLAT" in capsys.readouterr().out


def test_help_describes_every_query(barflow, capsys):
    with pytest.raises(SystemExit):
        barflow("query --help")
    help_text = capsys.readouterr().out
    assert all(query.__doc__.splitlines()[0] in help_text for query in QUERIES.values())


def test_readme_lists_every_job():
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    assert [
        job
        for job in cli.BATCH_JOBS + cli.STREAMING_JOBS
        if job.__name__.replace("_", "-") not in readme
    ] == []
