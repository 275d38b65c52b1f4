"""Versioned output directories that let jobs write without overwriting or deleting existing files.

Spark's overwrite mode deletes the old files before the new ones exist, and its append mode can leave a partial batch
behind. Instead, each write goes to its own directory and is committed once Spark creates the `_SUCCESS` marker:

    write=000001_link/              references the plain Parquet dataset named in its note (a sidecar metadata file)
    write=000002_append_run-7/      appends rows, labelled with a run ID
    write=000003_merge/             replaces the partitions listed in its note
    write=000004_replace-from-2/    replaces the writes from that version onward, or all writes if none is given

Each table supports a single writer at a time. Concurrent readers are unaffected.
"""

import logging
import re
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrameWriter, SparkSession

logger = logging.getLogger(__name__)

_FOLDER_NAME = re.compile(
    r"write=(\d+)_(append|merge|replace|link)(?:-from-(\d+))?(?:_([\w-]+))?"
)


@dataclass(frozen=True)
class Write:
    spark: SparkSession
    path: str
    number: int
    mode: str
    first_replaced: int
    label: str | None

    @property
    def note_path(self) -> str:
        return f"{self.path.rpartition('/')[0]}/_note-{self.number:06d}"

    @cached_property
    def note(self) -> str:
        fs, hadoop_path = resolve_hadoop_path(self.spark, self.note_path)
        stream = fs.open(hadoop_path)
        try:
            return stream.readAllBytes().decode()
        finally:
            stream.close()


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop `FileSystem` and `Path` for `path`. Works with any storage backend that Spark supports."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def _write_text(spark: SparkSession, path: str, text: str) -> None:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path)
    stream.write(text.encode())
    stream.close()


def _list_visible_entries(spark: SparkSession, path: str) -> list[str]:
    """List the non-hidden names in a directory. Returns an empty list if it is missing; other errors propagate."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return []
    # Fetch the listing as a single string: one Py4J call per entry would slow every access as writes accumulate.
    paths = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(
        fs.listStatus(hadoop_path)
    )
    lines = (
        getattr(spark._jvm, "scala.Predef")
        .genericWrapArray(paths)
        .mkString("\n")
        .splitlines()
    )
    return [
        name
        for name in (line.rpartition("/")[2] for line in lines)
        if not name.startswith((".", "_"))
    ]


def _parse_write(spark: SparkSession, root: str, name: str) -> Write:
    match = _FOLDER_NAME.fullmatch(name)
    if not match:
        raise ValueError(
            f"{root}/{name} is not a numbered write; a table needs a folder of its own"
        )
    version, mode, first_replaced, label = match.groups()
    return Write(
        spark, f"{root}/{name}", int(version), mode, int(first_replaced or 0), label
    )


def _start(
    spark: SparkSession, root: str, mode: str, label: str | None, note: str | None
) -> Write:
    """Allocate the next write and save its note, if any. Version numbers of uncommitted writes are not reused."""
    version = 1 + max(
        (
            _parse_write(spark, root, name).number
            for name in _list_visible_entries(spark, root)
        ),
        default=0,
    )
    write = _parse_write(
        spark, root, f"write={version:06d}_{mode}" + (f"_{label}" if label else "")
    )
    if note is not None:
        _write_text(spark, write.note_path, note)
    return write


def is_versioned_path(spark: SparkSession, root: str) -> bool:
    """Return whether `root` is a directory of versioned writes rather than a plain dataset."""
    return any(
        _FOLDER_NAME.fullmatch(name) for name in _list_visible_entries(spark, root)
    )


def is_finished(write: Write) -> bool:
    fs, success_marker = resolve_hadoop_path(write.spark, f"{write.path}/_SUCCESS")
    return fs.exists(success_marker)


def list_committed_writes(
    spark: SparkSession, root: str, known: tuple[Write, ...] = ()
) -> tuple[Write, ...]:
    """List committed writes, oldest first. Only those newer than the cached `known` are checked for `_SUCCESS`."""
    listed = {
        _parse_write(spark, root, name) for name in _list_visible_entries(spark, root)
    }
    new_writes = [
        write for write in listed if not known or write.number > known[-1].number
    ]
    return *filter(listed.__contains__, known), *sorted(
        filter(is_finished, new_writes), key=lambda write: write.number
    )


def save(
    spark: SparkSession,
    writer: DataFrameWriter,
    root: str,
    mode: str,
    label: str | None = None,
    note: str | None = None,
) -> Write:
    """Save the output of `writer` to the next versioned directory."""
    write = _start(spark, root, mode, label, note)
    writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true").save(
        write.path
    )
    logger.info("wrote %s", write.path)
    return write


def link(spark: SparkSession, root: str, source: str) -> None:
    """Commit a table's first write as a reference to existing Parquet data."""
    fs, source_path = resolve_hadoop_path(spark, source)
    write = _start(
        spark, root, "link", None, fs.getFileStatus(source_path).getPath().toString()
    )
    _write_text(spark, f"{write.path}/_SUCCESS", "")
