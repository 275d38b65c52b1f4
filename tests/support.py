"""Helpers for building small test DataFrames and comparing results."""

import math
from collections.abc import Iterable
from concurrent.futures import Executor, Future
from datetime import date, datetime, timedelta
from importlib import import_module
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from barflow import schemas
from barflow.queries.catalog import discover_queries

NAN, INF = math.nan, math.inf
TOLERANCE = 1e-9

QUERIES = discover_queries()
REFERENCE_SQL = {
    name: statement
    for name, query in QUERIES.items()
    if (
        statement := getattr(
            import_module(f"{query.__module__}_sql"), name.upper(), None
        )
    )
}


def frame(spark, schema, rows) -> DataFrame:
    """Create a DataFrame from dicts, filling missing columns with nulls."""
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(schema)), schema
    )


def day(offset: int) -> date:
    """Return the date `offset` days after Monday, 2024-01-01."""
    return date(2024, 1, 1) + timedelta(days=offset)


def midnight(calendar_date: date) -> datetime:
    return datetime(calendar_date.year, calendar_date.month, calendar_date.day)


def series(ticker: str, closes, first_day: int = 0, **overrides) -> list[dict]:
    """Build one bar per close on consecutive days."""
    return [
        {"ticker": ticker, "date": day(day_offset), "close": close, "volume": 100}
        | overrides
        for day_offset, close in enumerate(closes, first_day)
    ]


def make_bars_df(spark, *all_series) -> DataFrame:
    return frame(spark, schemas.BARS, [bar for bars in all_series for bar in bars])


def make_download(
    arrival_id: int, ticker, day_offset: int | None, close=10.0, **overrides
) -> dict:
    """Build a valid downloaded bar for `day(day_offset)`, fetched the following day."""
    prices = dict.fromkeys(schemas.PRICES, close)
    timestamps = {
        "ts": None if day_offset is None else midnight(day(day_offset)),
        "fetched_at": midnight(day((day_offset or 0) + 1)),
    }
    return (
        {"arrival_id": arrival_id, "ticker": ticker, "volume": 100}
        | prices
        | timestamps
        | overrides
    )


def make_tickers_df(spark, *symbols) -> DataFrame:
    return frame(
        spark,
        schemas.struct(ticker=schemas.STRING),
        [{"ticker": symbol} for symbol in symbols],
    )


def collect_records(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns as tuples, sorted with nulls last."""
    values = [tuple(row.values()) for row in collect_records(df.select(*columns))]
    return sorted(values, key=lambda row: [(value is None, value) for value in row])


def submit_queries(
    pool: Executor, spark, data_dir: str, names: Iterable[str]
) -> dict[str, Future[pa.Table]]:
    def run_query(name: str) -> pa.Table:
        return QUERIES[name](spark, data_dir).toArrow()

    return {name: pool.submit(run_query, name) for name in names}


def get_selected_names(request, test) -> list[str]:
    """Return the distinct values of the `name` parameter selected for `test` in this pytest session."""
    names = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.function is test
    ]
    return list(dict.fromkeys(names))


def run_sql(statement: str, data_dir: str) -> pa.Table:
    """Run a SQL statement in DuckDB against the Parquet tables in `data_dir`."""
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(table_path)).create_view(table_path.stem)
        return connection.sql(statement).to_arrow_table()


def _values_match(actual, expected, abs_tol: float) -> bool:
    if isinstance(actual, list) and isinstance(expected, list):
        return len(actual) == len(expected) and all(
            _values_match(*pair, abs_tol) for pair in zip(actual, expected)
        )
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(
            actual, expected, rel_tol=TOLERANCE, abs_tol=abs_tol
        )
    return actual == expected


def _row_sort_key(row: dict) -> tuple[list, list]:
    """Return a sort key that orders rows by their non-float scalars and breaks ties on rounded floats."""
    values = [row[name] for name in sorted(row)]
    exact = [
        str(value)
        for value in values
        if not isinstance(value, (float, list, type(None)))
    ]
    return exact, [f"{value:.6g}" for value in values if isinstance(value, float)]


def assert_same_rows(
    actual: DataFrame | list[dict], expected: DataFrame | list[dict]
) -> None:
    """Assert rows match in any order. Floats may differ by `TOLERANCE`, relative to their value or the row's price."""
    actual, expected = (
        collect_records(rows) if isinstance(rows, DataFrame) else rows
        for rows in (actual, expected)
    )
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(
        sorted(actual, key=_row_sort_key), sorted(expected, key=_row_sort_key)
    ):
        assert actual_row.keys() == expected_row.keys()
        price = (
            expected_row.get("close")
            or expected_row.get("price")
            or (expected_row.get("closes") or [1.0])[-1]
        )
        abs_tol = TOLERANCE * (abs(price) if math.isfinite(price) else 1.0)
        mismatches = [
            name
            for name in expected_row
            if not _values_match(actual_row[name], expected_row[name], abs_tol)
        ]
        assert not mismatches, f"{mismatches} differ:\n{actual_row}\n{expected_row}"
