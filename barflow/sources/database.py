"""JDBC source and sink for SQL tables with primary keys.

Uses standard SQL with quoted identifiers, compatible with PostgreSQL 15+ and Derby.
"""

import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass, field
from datetime import date
from functools import reduce

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from barflow import schemas
from barflow.functions.numbers import finite_or_null
from barflow.session import checkpoint

_SQL_TYPES = {
    schemas.STRING: "VARCHAR(255)",
    schemas.DATE: "DATE",
    schemas.TIMESTAMP_NTZ: "TIMESTAMP",
    schemas.DOUBLE: "DOUBLE PRECISION",
    schemas.INT: "INTEGER",
    schemas.LONG: "BIGINT",
}
_JDBC_OPTIONS = {
    "fetchsize": "10000",
    "batchsize": "10000",
    "preferTimestampNTZ": "true",
}
_TABLES_PER_STATEMENT = 50
_MAX_APPEND_ATTEMPTS = 3
_MAX_IN_LIST_DATES = 500

# Date is the leading key column because parallel reads split on it and new rows are appended in date order.
DAILY_KEY = ("date", "ticker")


def _quote(text: str, quote: str = '"') -> str:
    return quote + text.replace(quote, 2 * quote) + quote


def _build_date_predicate(dates: Sequence[date] | None) -> str:
    """Build a predicate matching at least `dates`: an IN list, or a BETWEEN range if there are too many."""
    if not dates:
        return "1 = 1" if dates is None else "1 = 0"
    if len(dates) > _MAX_IN_LIST_DATES:
        return f"\"date\" BETWEEN '{min(dates)}' AND '{max(dates)}'"
    return (
        '"date" IN ('
        + ", ".join(f"CAST('{day}' AS DATE)" for day in sorted(dates))
        + ")"
    )


def _format_column_list(names: Sequence[str]) -> str:
    return ", ".join(map(_quote, names))


@dataclass(frozen=True)
class ChangeSet:
    """Rows to upsert into `table`, unique on `key`.

    If `replacing` is set to a prefix of `key`, the rows replace all existing rows that match on those columns.
    """

    table: str
    rows: DataFrame
    key: Sequence[str]
    replacing: Sequence[str] = ()

    def statements(self, staging_table: str) -> list[str]:
        """Build the SQL statements that apply the rows in `staging_table` to the target table."""
        target = _quote(self.table)
        source = _quote(staging_table)
        columns = _format_column_list(self.rows.columns)
        join_keys = map(_quote, self.replacing or self.key)
        join_condition = " AND ".join(
            f"{target}.{name} = {source}.{name}" for name in join_keys
        )
        if self.replacing:
            return [
                f"DELETE FROM {target} WHERE EXISTS (SELECT 1 FROM {source} WHERE {join_condition})",
                f"INSERT INTO {target} ({columns}) SELECT {columns} FROM {source}",
            ]
        values = {name: f"{source}.{_quote(name)}" for name in self.rows.columns}
        updates = ", ".join(
            f"{_quote(name)} = {value}"
            for name, value in values.items()
            if name not in self.key
        )
        return [
            f"MERGE INTO {target} USING {source} ON {join_condition} WHEN MATCHED THEN UPDATE SET {updates} "
            f"WHEN NOT MATCHED THEN INSERT ({columns}) VALUES ({', '.join(values.values())})"
        ]


@dataclass(frozen=True)
class Database:
    """JDBC database client. Connection settings are supplied by the caller and excluded from `repr`.

    `properties` holds JDBC properties such as user, password and driver. `connections` limits how many tasks connect
    to the database concurrently.
    """

    spark: SparkSession = field(repr=False)
    url: str = field(repr=False)
    properties: dict[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8

    @classmethod
    def embedded(cls, spark: SparkSession, name: str) -> "Database":
        """Create an embedded in-memory Derby database for local testing. It is not accessible from other hosts."""
        # Derby writers contend for the table's last page, so few connections and large pages perform best.
        database = cls(spark, f"jdbc:derby:memory:{name};create=true", connections=4)
        database.execute(
            "CALL SYSCS_UTIL.SYSCS_SET_DATABASE_PROPERTY('derby.storage.pageSize', '32768')"
        )
        return database

    def execute(self, *statements: str) -> None:
        """Execute the statements in a single transaction."""
        with self._connection() as connection:
            connection.setAutoCommit(False)
            try:
                for statement in statements:
                    connection.createStatement().execute(statement)
                connection.commit()
            except BaseException:
                connection.rollback()
                raise

    def has_table(self, table: str) -> bool:
        """Check whether `table` exists in the catalog. Errors propagate rather than being treated as a missing table."""
        return table in self._tables_like(table)

    def create_if_absent(
        self, table: str, schema: StructType, key_cols: Sequence[str] = DAILY_KEY
    ) -> None:
        """Create the table if it does not exist. Its primary key prevents task retries from inserting duplicates."""
        if not self.has_table(table):
            column_defs = ", ".join(
                f"{_quote(column.name)} {_SQL_TYPES[column.dataType]}"
                for column in schema
            )
            self.execute(
                f"CREATE TABLE {_quote(table)} ({column_defs}, PRIMARY KEY ({_format_column_list(key_cols)}))"
            )

    def drop_if_present(self, table: str) -> None:
        if self.has_table(table):
            self.execute(f"DROP TABLE {_quote(table)}")

    @contextmanager
    def scratch_table(self, prefix: str) -> Iterator[str]:
        """Yield a unique temporary table name, and drop the table on exit if it was created."""
        table = f"{prefix}_{uuid.uuid4().hex}"
        try:
            yield table
        finally:
            self.drop_if_present(table)

    def read(
        self, table: str, schema: StructType, dates: Sequence[date] | None = None
    ) -> DataFrame:
        """Read the `schema` columns in parallel over balanced date ranges, covering at least `dates` (default: all)."""
        return self._read(
            _quote(table), self._date_ranges(table, _build_date_predicate(dates))
        ).to(schema)

    def read_by_id(self, table: str, schema: StructType, id_col: str) -> DataFrame:
        """Read the `schema` columns in parallel, partitioned by the non-null integer `id_col` modulo `connections`."""
        predicates = [
            f"ABS(MOD({_quote(id_col)}, {self.connections})) = {i}"
            for i in range(self.connections)
        ]
        return self._read(_quote(table), predicates).to(schema)

    def read_latest_dates(self, table: str) -> DataFrame:
        """Return the latest (ticker, date) per ticker. The aggregation is pushed down, so only its result is fetched."""
        return self._read(
            f'(SELECT "ticker", MAX("date") AS "date" FROM {_quote(table)} GROUP BY "ticker") AS newest'
        )

    def read_ticker_tables(self, suffix: str, schema: StructType) -> DataFrame:
        """Union all tables named `<ticker><suffix>` into one DataFrame, adding an uppercase `ticker` column."""
        columns = ", ".join(_quote(name) for name in schema.names if name != "ticker")
        ticker_by_table = {
            table: table.removesuffix(suffix).upper()
            for table in self._tables_like(f"_%{suffix}")
        }
        selects = [
            f"""SELECT CAST({_quote(ticker, "'")} AS VARCHAR(255)) AS "ticker", {columns} FROM {_quote(table)}"""
            for table, ticker in ticker_by_table.items()
            if table.endswith(suffix)
        ]
        if not selects:
            raise LookupError(f"the database has no table named <ticker>{suffix}")
        batch_dfs = [
            self._read(
                f"({' UNION ALL '.join(selects[start : start + _TABLES_PER_STATEMENT])}) AS bars"
            ).to(schema)
            for start in range(0, len(selects), _TABLES_PER_STATEMENT)
        ]
        return reduce(DataFrame.union, batch_dfs).coalesce(self.connections)

    def storable(self, df: DataFrame) -> DataFrame:
        """Replace NaN and infinity with null for Derby, which cannot store them. No-op for other databases."""
        double_cols = [
            column.name for column in df.schema if column.dataType == schemas.DOUBLE
        ]
        return df.withColumns(
            {
                name: finite_or_null(name)
                for name in double_cols
                if self.url.startswith("jdbc:derby:")
            }
        )

    def append(
        self, table: str, df: DataFrame, key_cols: Sequence[str] = DAILY_KEY
    ) -> None:
        """Batch-insert in key order. Rows sharing a ticker (or else the first key column) commit in one transaction."""
        partition_col = "ticker" if "ticker" in key_cols else key_cols[0]
        df = (
            self.storable(df)
            .repartition(self.connections, partition_col)
            .sortWithinPartitions(*key_cols)
        )
        df.write.jdbc(
            self.url, _quote(table), "append", _JDBC_OPTIONS | self.properties
        )

    def append_missing(
        self,
        table: str,
        find_missing: Callable[[], DataFrame],
        key_cols: Sequence[str] = DAILY_KEY,
    ) -> None:
        """Append the rows missing from the table, retrying on duplicate key errors.

        If an executor is lost just after a task commits, Spark's retry conflicts with the rows already inserted.
        Each attempt therefore recomputes the missing rows.
        """
        for attempts_left in reversed(range(_MAX_APPEND_ATTEMPTS)):
            try:
                return self.append(table, find_missing(), key_cols)
            except Py4JJavaError as error:
                if not attempts_left or "duplicate key" not in str(error):
                    raise

    def apply(self, *changes: ChangeSet) -> None:
        """Apply the changes atomically: load staging tables in parallel, then merge them in a single transaction."""
        with ExitStack() as stack:
            statements = []
            for change in changes:
                staging_table = stack.enter_context(self.scratch_table("staged"))
                self._stage(staging_table, checkpoint(change.rows), list(change.key))
                statements += change.statements(staging_table)
            self.execute(*statements)

    def _stage(self, table: str, df: DataFrame, key_cols: list[str]) -> None:
        self.create_if_absent(table, df.schema, key_cols)
        self.append_missing(
            table,
            lambda: df.join(self._read(_quote(table)), key_cols, "left_anti"),
            key_cols,
        )

    def _read(self, source: str, predicates: list[str] | None = None) -> DataFrame:
        return self.spark.read.jdbc(
            self.url,
            source,
            predicates=predicates,
            properties=_JDBC_OPTIONS | self.properties,
        )

    def _date_ranges(self, table: str, wanted: str) -> list[str]:
        """Split the `wanted` predicate into disjoint date ranges, balanced by row count since most bars are recent."""
        count_query = f'SELECT "date", COUNT(*) AS "n" FROM {_quote(table)} WHERE {wanted} GROUP BY "date"'
        daily_counts = sorted(self._read(f"({count_query}) AS days").collect())
        target_size = sum(count for _, count in daily_counts) / self.connections
        ranges, lower_bound, current_size = [], "1 = 1", 0
        for day, count in daily_counts:
            if current_size >= target_size:
                ranges.append(f"{lower_bound} AND \"date\" < '{day}'")
                lower_bound, current_size = f"\"date\" >= '{day}'", 0
            current_size += count
        return [f"{wanted} AND {date_range}" for date_range in (*ranges, lower_bound)]

    def _tables_like(self, pattern: str) -> list[str]:
        with self._connection() as connection:
            result_set = connection.getMetaData().getTables(
                None, connection.getSchema(), pattern, None
            )
            return [
                result_set.getString("TABLE_NAME") for _ in iter(result_set.next, False)
            ]

    @contextmanager
    def _connection(self) -> Iterator:
        jvm = self.spark._jvm
        driver_class = self.properties.get("driver")
        properties = jvm.java.util.Properties()
        for name, value in self.properties.items():
            properties.setProperty(name, value)
        # DriverManager cannot find driver classes loaded through --jars.
        connect = (
            getattr(jvm, driver_class)().connect
            if driver_class
            else jvm.java.sql.DriverManager.getConnection
        )
        connection = connect(self.url, properties)
        try:
            yield connection
        finally:
            connection.close()
