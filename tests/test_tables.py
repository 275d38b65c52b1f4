"""Tests that table writes are atomic and stored files are immutable."""

from datetime import date
from pathlib import Path
from unittest import mock

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from barflow import schemas
from barflow.plans.features import append_features
from barflow.session import get_shared_dir
from barflow.sources import layouts, tables, writes
from barflow.sources.partitioning import TableLayout
from barflow.sources.reports import publish, get_published_path
from barflow.sources.tables import read_parquet
from tests.support import make_bars_df, frame, series, collect_sorted_tuples

SCHEMA = schemas.struct(date=schemas.DATE, value=schemas.LONG)
UNPARTITIONED_LAYOUT = TableLayout(SCHEMA, ["date"], time="date")
PARTITIONED_LAYOUT = TableLayout(SCHEMA, ["date"], time="date", partitioned=True)


@pytest.fixture
def rows(spark):
    """Return a factory that builds a DataFrame from a {year: value} mapping, with each row dated June 1."""
    return lambda values_by_year: frame(
        spark,
        SCHEMA,
        [
            {"date": date(year, 6, 1), "value": values_by_year[year]}
            for year in values_by_year
        ],
    )


def content(df) -> list[tuple[int, int]]:
    return [
        (row_date.year, value)
        for row_date, value in collect_sorted_tuples(df, "date", "value")
    ]


@pytest.mark.parametrize(
    "layout", [UNPARTITIONED_LAYOUT, PARTITIONED_LAYOUT], ids=["plain", "partitioned"]
)
def test_table_lifecycle(rows, new_table, tmp_path, layout):
    source_dir = tmp_path / "source"
    rows({2020: 0, 2022: 0}).write.parquet(str(source_dir))
    original_files = {file: file.read_bytes() for file in source_dir.iterdir()}
    table = new_table("table", layout)
    assert not table.exists()

    table.start_from(source_dir)
    with pytest.raises(FileExistsError):
        table.start_from(source_dir)
    assert content(table.insert_missing(rows({2020: 1, 2021: 1, 2023: 1}))) == [
        (2021, 1),
        (2023, 1),
    ]
    table.replace(rows({2024: 2}), layout.parts_of(rows({2022: 0, 2023: 0, 2024: 0})))
    period_filter = layout.in_periods(date(year, 3, 4) for year in range(2021, 2025))
    assert content(table.read(period_filter)) == [(2021, 1), (2024, 2)]
    assert table.superseded() == []

    table.compact()
    assert content(table.read()) == [(2020, 0), (2021, 1), (2024, 2)]
    assert table.superseded() == [write.path for write in table.writes()[:3]]
    assert {file: file.read_bytes() for file in source_dir.iterdir()} == original_files


def test_labelled_write_is_idempotent(rows, new_table):
    table = new_table("table", UNPARTITIONED_LAYOUT)
    table.append(rows({2020: 0}))
    table.append(rows({2021: 1}), "run-1")
    assert content(table.append(rows({2022: 2}), "run-1")) == [(2021, 1)]
    assert content(table.read(before="run-1")) == [(2020, 0)]
    assert content(table.read()) == [(2020, 0), (2021, 1)]


def test_uncommitted_write_is_ignored(rows, new_table):
    table = new_table("table", UNPARTITIONED_LAYOUT)
    table.append(rows({2020: 0}))
    writer_without_marker = rows({2021: 1}).write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
    )
    writer_without_marker.parquet(f"{table.path}/write=000002_replace_run-1")
    assert content(table.read()) == [(2020, 0)]

    table.replace(rows({2022: 2}), label="run-1")
    assert content(table.read()) == [(2022, 2)]


def test_incremental_summary_counts_each_row_once_across_compactions(rows, new_table):
    source = new_table("source", UNPARTITIONED_LAYOUT)
    totals = new_table("totals", UNPARTITIONED_LAYOUT)

    def sum_by_date(df):
        return df.groupBy("date").agg(F.sum("value").alias("value"))

    for operation in [
        lambda: source.append(rows({2020: 1, 2021: 1})),
        totals.compact,
        lambda: source.append(rows({2021: 10})),
        source.compact,
        lambda: source.append(rows({2021: 100})),
    ]:
        operation()
        totals.catch_up(
            source,
            sum_by_date,
            lambda existing_df, new_df: sum_by_date(existing_df.union(new_df)),
        )
    assert content(totals.read()) == [(2020, 1), (2021, 111)]


def test_many_small_writes_are_auto_compacted_and_commit_checks_are_cached(
    rows, new_table, monkeypatch
):
    monkeypatch.setattr(tables, "FOLD_WRITES", 3)
    is_finished_spy = mock.Mock(wraps=writes.is_finished)
    monkeypatch.setattr(writes, "is_finished", is_finished_spy)
    table = new_table("table", UNPARTITIONED_LAYOUT)
    expected = dict.fromkeys(range(2000, 2004), 0)
    table.append(rows(expected))
    for step in range(1, 14):
        if step % 3:
            table.merge(rows({2000 + step % 2: step}), lambda _, new_df: new_df)
        else:
            table.append(rows({2010 + step: step}))
        expected[2000 + step % 2 if step % 3 else 2010 + step] = step
    assert content(table.read()) == sorted(expected.items())
    assert len(table.writes()) - len(table.superseded()) <= 5
    assert is_finished_spy.call_count == len(table.writes())


def test_incremental_summary_reads_only_new_rows_after_source_auto_compaction(
    rows, new_table, monkeypatch
):
    monkeypatch.setattr(tables, "FOLD_WRITES", 2)
    source = new_table("source", UNPARTITIONED_LAYOUT)
    target = new_table("copy", UNPARTITIONED_LAYOUT)
    batch_sizes = []
    for year in range(2020, 2026):
        source.append(rows({year: 1}))
        target.catch_up(
            source,
            lambda new_df: batch_sizes.append(new_df.count()) or new_df,
            lambda existing_df, new_df: existing_df.union(new_df),
        )
    assert source.superseded() and batch_sizes == [1] * 6
    assert content(target.read()) == content(source.read())


def test_corrupt_feature_table_is_not_treated_as_missing(spark, new_table):
    features = new_table("features", layouts.FEATURES)
    write_dir = Path(features.path) / "write=000001_append"
    write_dir.mkdir(parents=True)
    (write_dir / "_SUCCESS").touch()
    # Simulate a corrupt Parquet file.
    (write_dir / "part-0.parquet").write_text("this is no Parquet file")
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        append_features(make_bars_df(spark, series("A", [1.0])), features)
    assert len(features.writes()) == 1


def test_table_rejects_directory_with_unrelated_contents(rows, new_table, tmp_path):
    (tmp_path / "table" / "photos").mkdir(parents=True)
    with pytest.raises(ValueError, match="folder of its own"):
        new_table("table", UNPARTITIONED_LAYOUT).replace(rows({2020: 0}))


def test_publish_creates_new_version_while_readers_keep_their_snapshot(
    spark, rows, tmp_path
):
    first_version_df = publish(rows({2020: 1}), tmp_path)
    publish(rows({2021: 2}), tmp_path)
    assert content(first_version_df) == [(2020, 1)]
    assert content(read_parquet(spark, tmp_path, UNPARTITIONED_LAYOUT)) == [(2021, 2)]


def test_missing_input_path_raises(spark, tmp_path):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        read_parquet(spark, tmp_path / "missing", UNPARTITIONED_LAYOUT)
    with pytest.raises(FileNotFoundError):
        get_published_path(spark, tmp_path / "missing")


def test_shared_dir_requires_checkpoint_dir_on_cluster():
    cluster_session = mock.Mock(
        conf={}, sparkContext=mock.Mock(master="yarn", getCheckpointDir=lambda: None)
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(cluster_session)
    cluster_session.conf["spark.checkpoint.dir"] = "hdfs:///shared/"
    assert get_shared_dir(cluster_session) == "hdfs:///shared"
