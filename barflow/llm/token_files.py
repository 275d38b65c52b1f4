"""Write a corpus as binary token shards (see `token_shards`) sorted by doc_id, and read it back.

Each task attempt writes uniquely named files, and readers use only the files in the manifest. Spark commits the
manifest last, so orphaned files from lost executors or cancelled jobs are never read, and a rerun replaces the corpus
atomically. Executors access the directory through pyarrow, which supports mounted filesystems, HDFS, S3 and GCS.
"""

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barflow.llm.columns import sanitize_text
from barflow.llm.tasks import split_bytes, cache_per_worker, slice_by_bytes
from barflow.llm.token_shards import ShardReader, ShardWriter
from barflow.llm.vocabulary import TokenizerFile, library_encoder
from barflow.operators.offsets import with_offsets
from barflow.operators.skew import spread
from barflow.schemas import LONG, STRING, struct
from barflow.session import checkpoint
from barflow.sources.partitioning import TableLayout
from barflow.sources.tables import Table
from barflow.sources.writes import resolve_hadoop_path

SHARD_TOKENS = 1 << 27

_MANIFEST = TableLayout(
    struct(file=STRING, start=LONG, n_documents=LONG, n_tokens=LONG)
)
_OFFSETS_PER_BATCH = 1 << 12
_TOKENS_PER_BATCH = 1 << 20


def _shard_dir_uri(spark: SparkSession, path: str) -> str:
    """Return a fully qualified URI, since Spark and Python workers may resolve a bare path differently."""
    filesystem, hadoop_path = resolve_hadoop_path(spark, f"{path}/shards")
    return filesystem.makeQualified(hadoop_path).toUri().toASCIIString()


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer: TokenizerFile,
    end_id: int,
    shard_tokens: int = SHARD_TOKENS,
) -> DataFrame:
    """Tokenize (doc_id, text) rows, append `end_id` to each, write them in doc_id order, and return the manifest.

    The manifest has (file, start, n_documents, n_tokens), where `start` is the shard's global token offset. A shard
    rolls over soon after reaching `shard_tokens` tokens, and documents are never split. Null or empty text encodes to
    just `end_id`. Every row is written: null ids sort first, and duplicate ids are ordered by text. Empty input
    produces an empty manifest.
    """
    spark = docs.sparkSession
    dir_uri = _shard_dir_uri(spark, path)
    encoder = cache_per_worker(spark, library_encoder, tokenizer.definition)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        attempt_id = uuid.uuid4().hex
        chunks = (
            batch[span]
            for batch in batches
            if len(batch)
            for span in slice_by_bytes(batch["text"])
        )
        for shard_index, chunk in enumerate(chunks):
            name = f"shard-{partition_id:08d}-{shard_index:06d}-{attempt_id}.tokens"
            shard = ShardWriter(
                f"{dir_uri}/{name}",
                2 if max(encoder().vocabulary_size - 1, end_id) < 1 << 16 else 4,
            )
            while chunk is not None:
                ids = encoder()(chunk["text"])
                offsets = ids.offsets.to_numpy()
                shard.add(
                    chunk["doc_id"],
                    np.diff(offsets) + 1,
                    np.insert(ids.values.to_numpy(), offsets[1:], end_id),
                )
                chunk = next(chunks, None) if shard.n_tokens < shard_tokens else None
            shard.finish()
            yield pa.record_batch(
                {
                    "file": [name],
                    "n_documents": [shard.n_documents],
                    "n_tokens": [shard.n_tokens],
                }
            )

    shards = checkpoint(
        docs.select(F.col("doc_id").cast("long"), "text")
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", "text")
        .withColumn("text", sanitize_text())
        .mapInArrow(write_partition, "file string, n_documents long, n_tokens long")
    )
    return Table(spark, f"{path}/manifest", _MANIFEST).replace(
        with_offsets(shards, "start", F.col("n_tokens"), "file")
    )


def _iter_document_batches(
    shard: ShardReader, shard_offset: int
) -> Iterator[pa.RecordBatch]:
    start = 0
    while start < len(shard):
        offsets = shard.offsets(start, min(len(shard), start + _OFFSETS_PER_BATCH))
        offsets = offsets[
            : max(2, np.searchsorted(offsets, offsets[0] + _TOKENS_PER_BATCH))
        ]
        stop = start + len(offsets) - 1
        ids = shard.ids(offsets[0], offsets[-1]).astype("<u4")
        yield pa.record_batch(
            {
                "doc_id": shard.doc_ids(start, stop),
                "start": shard_offset + offsets[:-1],
                "n_tokens": np.diff(offsets),
                "ids": split_bytes(ids, 4 * (offsets - offsets[0])).cast(pa.binary()),
            }
        )
        start = stop


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Return (doc_id, start, n_tokens, ids) for each document. `ids` holds little-endian uint32 token ids.

    `start` is the document's global token offset across all shards. Raises FileNotFoundError if there is no manifest.
    """
    dir_uri = _shard_dir_uri(spark, path)
    manifest = Table(spark, f"{path}/manifest", _MANIFEST)
    if not manifest.exists():
        raise FileNotFoundError(f"no token files have been finished at {path}")

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in (entry for batch in batches for entry in batch.to_pylist()):
            with ShardReader(f"{dir_uri}/{entry['file']}") as shard:
                yield from _iter_document_batches(shard, entry["start"])

    files = spread(manifest.read().select("file", "start"), "start")
    return files.mapInArrow(
        read_partition, "doc_id long, start long, n_tokens long, ids binary"
    )
