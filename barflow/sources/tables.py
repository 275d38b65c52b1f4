"""Versioned Parquet tables with atomic appends and overwrites."""

from collections import defaultdict
from collections.abc import Callable, Sequence
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession

from barflow import schemas
from barflow.sources.partitioning import TableLayout
from barflow.sources.writes import (
    Write,
    list_committed_writes,
    is_versioned_path,
    link,
    save,
)

# Compact this many similarly sized writes at a time, so the number of active directories grows logarithmically.
FOLD_WRITES = 16

MergeFunction = Callable[[DataFrame, DataFrame], DataFrame]


class Table:
    """A directory of versioned Parquet writes, read as a single DataFrame.

    Writes with a label, such as a run ID, are idempotent: repeating one writes nothing and returns the rows of the
    original write. This lets a job with multiple outputs resume after a failure.
    """

    def __init__(self, spark: SparkSession, path: str, layout: TableLayout):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self.layout = layout
        self._known: tuple[Write, ...] = ()

    def writes(self, before: str | None = None) -> Sequence[Write]:
        self._known = list_committed_writes(self.spark, self.path, self._known)
        labels = [write.label for write in self._known]
        return (
            self._known[: labels.index(before)]
            if before and before in labels
            else self._known
        )

    def exists(self) -> bool:
        return bool(self.writes())

    def read(
        self, partition_filter: Column | None = None, before: str | None = None
    ) -> DataFrame:
        """Read the table, optionally with a partition filter or as it was prior to the write labelled `before`."""
        return self._scan(self.writes(before), partition_filter)

    def no_rows(self) -> DataFrame:
        return self.spark.read.schema(self.layout.schema).parquet().limit(0)

    def start_from(self, source: str) -> None:
        """Create this table as a shallow clone of a plain Parquet dataset. `source` is never modified."""
        if self.exists():
            raise FileExistsError(f"{self.path} already holds a table")
        link(self.spark, self.path, str(source))

    def append(self, rows: DataFrame, label: str | None = None) -> DataFrame:
        """Append `rows`, creating the table if needed, and return the written rows."""
        return self._write(rows, "append", label)

    def replace(
        self,
        rows: DataFrame,
        partitions: frozenset[int] | None = None,
        label: str | None = None,
    ) -> DataFrame:
        """Overwrite the whole table, or only the given `partitions`, and return the written rows."""
        if partitions is None:
            return self._write(rows, "replace", label)
        return (
            self._write(rows, "merge", label, partitions)
            if partitions
            else self.no_rows()
        )

    def insert_missing(
        self, rows: DataFrame, periods: Sequence[date] | None = None
    ) -> DataFrame:
        """Insert rows whose key is not in the table, scanning only their periods. `rows` must have unique keys."""
        if not self.exists():
            return self.append(rows)
        if self.layout.time and not (
            periods := self.layout.periods_of(rows) if periods is None else periods
        ):
            return self.no_rows()
        existing_df = self.read(self.layout.in_periods(periods) if periods else None)
        return self.append(rows.join(existing_df, list(self.layout.key), "left_anti"))

    def merge(
        self, rows: DataFrame, merge_fn: MergeFunction, label: str | None = None
    ) -> None:
        """Overwrite only the partitions affected by `rows` with `merge_fn(existing_df, rows)`."""
        partitions = self.layout.parts_of(rows)
        self.replace(
            merge_fn(self.read(self.layout.in_parts(partitions)), rows),
            partitions,
            label,
        )

    def catch_up(
        self,
        source: "Table",
        agg_fn: Callable,
        merge_fn: MergeFunction,
        before: str | None = None,
    ) -> None:
        """Incrementally refresh this aggregate of `source` with the rows appended since the last refresh.

        Each write is labelled with the last source version it includes, so rows are counted exactly once even if the
        job is interrupted. If rows in `source` were overwritten, the aggregate is fully recomputed.
        """
        writes = source.writes(before)
        last_processed = max(
            (int(write.label) for write in self.writes() if write.label), default=0
        )
        # A compaction directly after the last processed version contains no new rows.
        pending_writes = [
            write
            for write in writes
            if write.number > last_processed + bool(write.first_replaced)
        ]
        if pending_writes and (
            not last_processed
            or any(write.mode != "append" for write in pending_writes)
        ):
            self.replace(agg_fn(source._scan(writes)), label=str(writes[-1].number))
        elif pending_writes:
            updates_df = agg_fn(source._scan(pending_writes))
            self.merge(updates_df, merge_fn, str(writes[-1].number))
            # Record the label if there was nothing to merge; otherwise this is a no-op.
            self.append(updates_df, str(writes[-1].number))

    def compact(self, last_n: int = 0) -> None:
        """Compact the `last_n` active writes (default: all) into one, preserving an aggregate's progress label."""
        active_writes = list(_get_active_writes(self.writes()))
        to_compact = active_writes[-last_n:]
        if to_compact:
            progress_label = (
                to_compact[-1].label if (to_compact[-1].label or "").isdigit() else None
            )
            start_version = (
                1
                if to_compact == active_writes
                else to_compact[0].first_replaced or to_compact[0].number
            )
            partitions = frozenset(
                part
                for write in to_compact
                for part in _parts(write)
                if start_version > 1
            )
            self._save(
                self._scan(to_compact),
                f"replace-from-{start_version}",
                progress_label,
                partitions,
            )

    def superseded(self) -> list[str]:
        """Return the directories fully replaced by later writes, which a storage retention policy can expire."""
        active_writes = _get_active_writes(self.writes())
        return [write.path for write in self.writes() if write not in active_writes]

    def _scan(
        self, writes: Sequence[Write], partition_filter: Column | None = None
    ) -> DataFrame:
        path_groups, scans = defaultdict(list), []
        for write, overwritten in _get_active_writes(writes).items():
            path_groups[overwritten, write.mode == "link"].append(
                write.note if write.mode == "link" else write.path
            )
        for (overwritten, is_link), paths in path_groups.items():
            if self.layout.partitioned and not is_link:
                schema = schemas.struct(
                    self.layout.schema, bucket=schemas.INT, period=schemas.DATE
                )
                df = (
                    self.spark.read.schema(schema)
                    .option("basePath", self.path)
                    .parquet(*paths)
                )
            else:
                df = self.spark.read.schema(self.layout.schema).parquet(*paths)
                df = (
                    self.layout.placed(df)
                    if overwritten or partition_filter is not None
                    else df
                )
            df = df.filter(~self.layout.in_parts(overwritten)) if overwritten else df
            scans.append(
                (
                    df if partition_filter is None else df.filter(partition_filter)
                ).select(self.layout.schema.names)
            )
        return reduce(DataFrame.union, scans) if scans else self.no_rows()

    def _write(
        self,
        rows: DataFrame,
        mode: str,
        label: str | None,
        partitions: frozenset[int] | None = None,
    ) -> DataFrame:
        writes = self.writes()
        already_committed = [
            write for write in writes if label and write.label == label
        ]
        spans = [
            write.number - (write.first_replaced or write.number - 1)
            for write in _get_active_writes(writes)
        ]
        if (
            not already_committed
            and len(spans) > FOLD_WRITES
            and spans[-FOLD_WRITES] <= sum(spans[1 - FOLD_WRITES :])
        ):
            self.compact(FOLD_WRITES)
        return self._scan(
            already_committed[:1] or [self._save(rows, mode, label, partitions)]
        )

    def _save(
        self,
        rows: DataFrame,
        mode: str,
        label: str | None,
        partitions: frozenset[int] | None,
    ) -> Write:
        rows = rows.to(self.layout.schema)
        partition_cols = []
        if self.layout.partitioned:
            # Rebalancing coalesces small partitions and splits skewed ones to produce evenly sized files.
            rows = self.layout.placed(rows).hint(
                "rebalance", "period" if self.layout.time else "bucket"
            )
            rows = rows.sortWithinPartitions("period", "bucket")
            partition_cols = ["period"]
        note = None if partitions is None else " ".join(map(str, sorted(partitions)))
        return save(
            self.spark,
            rows.write.partitionBy(partition_cols).format("parquet"),
            self.path,
            mode,
            label,
            note,
        )


def _parts(write: Write) -> frozenset[int]:
    """Return the partitions overwritten by a merge, or by the merges included in a compaction."""
    return frozenset(
        map(
            int,
            write.note.split() if write.mode == "merge" or write.first_replaced else (),
        )
    )


def _get_active_writes(writes: Sequence[Write]) -> dict[Write, frozenset[int]]:
    """Map each active write, oldest first, to the partitions overwritten by later writes."""
    active_writes = {}
    overwritten = frozenset()
    superseded_from = float("inf")
    for write in reversed(writes):
        if write.number < superseded_from and not (
            write.mode == "merge" and _parts(write) <= overwritten
        ):
            active_writes[write] = overwritten
            overwritten |= _parts(write)
            superseded_from = (
                write.first_replaced if write.mode == "replace" else superseded_from
            )
    return dict(reversed(active_writes.items()))


def read_parquet(spark: SparkSession, path: str, layout: TableLayout) -> DataFrame:
    """Read a plain Parquet dataset or a `Table` with its declared schema. Raises if the path does not exist."""
    if is_versioned_path(spark, str(path)):
        return Table(spark, path, layout).read()
    return spark.read.schema(layout.schema).parquet(str(path))
