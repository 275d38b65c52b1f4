"""Test the SQL database jobs against an embedded in-memory database."""

import uuid
from dataclasses import replace
from datetime import datetime

import pytest
from py4j.protocol import Py4JJavaError

from barflow import schemas
from barflow.operators.features import compute_features
from barflow.operators.training_data import join_features
from barflow.plans.database import (
    append_database_bars,
    assemble_database_frame,
    create_database_bars,
    fill_database_gaps,
    import_ticker_tables,
    reload_database_tickers,
    update_database_features,
    upsert_database_bars,
)
from barflow.sources import layouts
from barflow.sources.database import ChangeSet, Database
from tests.support import (
    INF,
    NAN,
    assert_same_rows,
    make_bars_df,
    day,
    make_download,
    frame,
    midnight,
    series,
    make_tickers_df,
    collect_sorted_tuples,
)


@pytest.fixture
def database(spark) -> Database:
    return Database.embedded(spark, uuid.uuid4().hex)


def test_two_daily_runs_build_training_frame_from_downloads(spark, database, tmp_path):
    tickers = make_tickers_df(spark, "A", "B'C")
    quotes = [
        (ticker, day_offset, NAN if day_offset == 3 else 10.0 + day_offset % 4)
        for ticker in ("A", "B'C")
        for day_offset in range(30)
    ]
    history = frame(
        spark,
        schemas.DOWNLOADS,
        [make_download(arrival_id, *bar) for arrival_id, bar in enumerate(quotes)],
    )
    feed = frame(
        spark,
        schemas.DOWNLOADS,
        [
            make_download(day_offset, "A", day_offset, 20.0)
            for day_offset in (29, 30, 31)
        ],
    )

    for run_day in (30, 31):
        status = append_database_bars(
            tickers,
            feed,
            history,
            database,
            "bars",
            tmp_path / "s",
            midnight(day(run_day)),
        )
        update_database_features(database, "bars", "features")
    assert collect_sorted_tuples(status, "ticker", "status", "n_new") == [
        ("A", "Success", 1),
        ("B'C", "Empty", 0),
    ]

    bars = database.read("bars", schemas.BARS)
    assert collect_sorted_tuples(bars.groupBy("created_at").count(), "*") == [
        (midnight(day(30)), 60),
        (midnight(day(31)), 1),
    ]
    training = assemble_database_frame(
        tickers, database, "bars", "features", tmp_path / "frame", tmp_path / "absent"
    )
    assert_same_rows(training, join_features(bars, compute_features(bars)))


def test_rows_committed_by_failed_task_are_not_duplicated(spark, database):
    bars = make_bars_df(spark, series("A", [1.0, 2.0]), series("B", [3.0]))
    database.create_if_absent("bars", schemas.BARS)
    database.append("bars", bars.filter("ticker = 'A'"))
    stale_results = [bars]

    def find_missing():
        return (
            stale_results.pop()
            if stale_results
            else bars.exceptAll(database.read("bars", schemas.BARS))
        )

    database.append_missing("bars", find_missing)
    assert_same_rows(database.read("bars", schemas.BARS), bars)


def test_gap_fill_and_ticker_reload_preserve_other_rows(spark, database):
    def read_closes() -> list[tuple]:
        return collect_sorted_tuples(
            database.read("bars", schemas.BARS), "ticker", "close"
        )

    create_database_bars(
        make_bars_df(spark, series("A", [1.0], 5), series("B", [2.0], 5)),
        database,
        "bars",
    )
    downloads = [
        make_download(1, "A", 0, 7.0),
        make_download(2, "A", 0, 8.0),
        make_download(3, "A", 5),
        make_download(4, "B", 0, 9.0),
    ]
    inputs = (
        frame(spark, schemas.DOWNLOADS, downloads),
        database,
        "bars",
        midnight(day(9)),
    )
    for _ in range(2):
        fill_database_gaps(make_tickers_df(spark, "A"), *inputs)
        reload_database_tickers(make_tickers_df(spark, "B", "C"), *inputs)
    assert read_closes() == [("A", 1), ("A", 7), ("B", 9)]

    create_database_bars(make_bars_df(spark, series("B", [3.0, 4.0])), database, "bars")
    assert read_closes() == [("A", 1), ("A", 7), ("B", 4), ("B", 9)]
    create_database_bars(
        make_bars_df(spark, series("B", [3.0])), database, "bars", reset=True
    )
    assert read_closes() == [("B", 3)]


def test_upsert_is_idempotent_and_timestamps_only_changed_rows(spark, database):
    created_at = midnight(day(4))
    merged_at = midnight(day(5))
    create_database_bars(
        make_bars_df(spark, series("A", [None, None], created_at=created_at)),
        database,
        "bars",
    )
    feed = frame(
        spark,
        schemas.DOWNLOADS,
        [
            make_download(1, "A", 0, NAN),
            make_download(2, "A", 1),
            make_download(3, "A", 2),
        ],
    )
    for run_time in (merged_at, midnight(day(6))):
        upsert_database_bars(feed, database, "bars", run_time)
    assert collect_sorted_tuples(
        database.read("bars", schemas.BARS),
        "date",
        "close",
        "created_at",
        "last_modified_at",
    ) == [
        (day(0), None, created_at, None),
        (day(1), 10, created_at, merged_at),
        (day(2), 10, merged_at, merged_at),
    ]


def test_partially_failed_change_is_rolled_back(spark, database):
    existing_bars = make_bars_df(spark, series("A", [1.0, 2.0]))
    create_database_bars(existing_bars, database, "bars")
    reload = ChangeSet(
        "bars",
        make_bars_df(spark, series("A", [5.0])),
        schemas.BAR_KEY,
        replacing=["ticker"],
    )
    with pytest.raises(Py4JJavaError, match="does not exist"):
        database.apply(reload, replace(reload, table="absent"))
    assert_same_rows(database.read("bars", schemas.BARS), existing_bars)
    assert database._tables_like("%") == ["bars"]


def test_non_finite_values_become_null_only_for_derby(spark, database):
    bars = make_bars_df(spark, series("A", [INF]))
    assert collect_sorted_tuples(database.storable(bars), "close") == [(None,)]
    # Dummy JDBC URL; no connection is opened.
    assert collect_sorted_tuples(
        Database(spark, "jdbc:postgresql://db/prices").storable(bars), "close"
    ) == [(INF,)]


def test_imports_per_ticker_tables(database, new_table):
    columns = """
        "date" DATE PRIMARY KEY, "open" NUMERIC(12, 4), "high" NUMERIC(12, 4), "low" NUMERIC(12, 4),
        "close" NUMERIC(12, 4), "volume" BIGINT, "created_at" TIMESTAMP, "last_modified_at" TIMESTAMP
    """
    bar = "'2024-01-01', 1, 3, 1, 2.5, 9, '2024-03-10 02:30:00', NULL"
    for table in ("abc_daily_stock_data", "d-e_daily_stock_data", "abc_features_data"):
        database.execute(f'CREATE TABLE "{table}" ({columns})')
        database.execute(f'INSERT INTO "{table}" VALUES ({bar})')

    bars = new_table("bars", layouts.BARS)
    import_ticker_tables(database, bars)
    assert collect_sorted_tuples(
        bars.read(), "ticker", "date", "close", "created_at"
    ) == [
        (ticker, day(0), 2.5, datetime(2024, 3, 10, 2, 30)) for ticker in ("ABC", "D-E")
    ]


def test_has_table_raises_for_unreachable_database(spark):
    with pytest.raises(Py4JJavaError, match="not found"):
        Database(spark, "jdbc:derby:memory:nowhere").has_table("features")


def test_scratch_table_is_dropped(database):
    database = replace(
        database, properties={"driver": "org.apache.derby.jdbc.EmbeddedDriver"}
    )
    with database.scratch_table("bars") as table:
        database.create_if_absent(table, schemas.BARS)
        assert database.has_table(table)
    assert not database.has_table(table)


def test_repr_omits_credentials(spark):
    # The JDBC URL and password are dummy test values.
    assert "sesame" not in repr(
        Database(
            spark, "jdbc:postgresql://db/prices?password=sesame", {"password": "sesame"}
        )
    )
