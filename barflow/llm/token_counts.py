"""Token totals by source, language and tokenizer version, maintained incrementally from signed deltas.

Each batch appends entries to a journal: an insert adds one document and its tokens, a delete reverses the recorded
entries, and an update does both. Only the sums of the new entries are merged into the totals, so no text is counted
twice and no total is recomputed from scratch.
"""

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barflow.llm.columns import sanitize_text
from barflow.llm.tasks import cache_per_worker
from barflow.llm.vocabulary import TokenizerFile, library_encoder
from barflow.operators.skew import broadcast_if_small
from barflow.schemas import LONG, STRING, struct
from barflow.session import checkpoint
from barflow.sources.partitioning import TableLayout
from barflow.sources.tables import Table

_GROUP_KEYS = ["source", "lang", "tokenizer"]
_TOTALS_SCHEMA = struct(
    source=STRING, lang=STRING, tokenizer=STRING, n_documents=LONG, n_tokens=LONG
)


def count_tokens(docs: DataFrame, tokenizer: TokenizerFile) -> DataFrame:
    """Return (doc_id, source, lang, tokenizer, n_tokens) for each row's full `text`. Null or empty text counts as 0."""
    get_encoder = cache_per_worker(
        docs.sparkSession, library_encoder, tokenizer.definition
    )

    @F.arrow_udf("long")
    def n_tokens(texts: pa.Array) -> pa.Array:
        return pc.list_value_length(get_encoder()(texts)).cast(pa.int64())

    version = F.lit(tokenizer.version).alias("tokenizer")
    return docs.select(
        "doc_id", "source", "lang", version, n_tokens(sanitize_text()).alias("n_tokens")
    )


def _sum_deltas(entries: DataFrame, *keys: str) -> DataFrame:
    """Sum signed entries by the group keys and any extra `keys`, dropping groups that net to zero."""
    sums = entries.groupBy(*_GROUP_KEYS, *keys).agg(
        *(F.sum(name).alias(name) for name in ("n_documents", "n_tokens"))
    )
    return sums.filter("n_documents != 0 or n_tokens != 0")


def _build_journal_entries(counts: DataFrame) -> DataFrame:
    """Build one positive entry per document and tokenizer. Null-id rows cannot be deduplicated, so they are summed."""
    n_tokens = F.coalesce("n_tokens", F.lit(0)).cast("long")
    is_null_id = F.isnull("doc_id")
    return (
        counts.groupBy(
            "doc_id", "tokenizer", F.when(is_null_id, F.struct("source", "lang"))
        )
        .agg(
            F.max(F.struct(n_tokens.alias("n_tokens"), "source", "lang")).alias("top"),
            F.count("*").alias("rows"),
            F.sum(n_tokens).alias("tokens"),
        )
        .select(
            "top.source",
            "top.lang",
            "tokenizer",
            "doc_id",
            F.when(is_null_id, F.col("rows")).otherwise(1).alias("n_documents"),
            F.when(is_null_id, F.col("tokens"))
            .otherwise(F.col("top.n_tokens"))
            .alias("n_tokens"),
        )
    )


class TokenLedger:
    """The journal and totals tables under one directory. Concurrent writers are not supported."""

    def __init__(self, spark: SparkSession, path: str):
        self._journal = Table(
            spark, f"{path}/journal", TableLayout(struct(_TOTALS_SCHEMA, doc_id=LONG))
        )
        self._totals = Table(
            spark, f"{path}/totals", TableLayout(_TOTALS_SCHEMA, _GROUP_KEYS)
        )

    def commit(
        self,
        batch_id: int,
        counts: DataFrame | None = None,
        deleted: DataFrame | None = None,
    ) -> None:
        """Commit a batch: remove the `deleted` doc_ids for every tokenizer, then upsert `counts`.

        `counts` has the output schema of `count_tokens`; an update may also change a document's source or language.
        Commits are idempotent: a batch's entries are appended atomically, and replaying its id, e.g. after a crash or
        from `foreachBatch`, only brings the totals up to date.

        Duplicate rows for a document and tokenizer within a batch resolve to the one with the most tokens, with ties
        broken by the greatest source and language. A null count is 0, and null is a valid source or language. Rows
        with a null id are all counted but can never be updated. Empty batches and deletes of unknown ids are no-ops.
        """
        label = f"batch-{batch_id}"
        empty_df = self._journal.no_rows()
        if all(write.label != label for write in self._journal.writes()):
            entries = empty_df if counts is None else _build_journal_entries(counts)
            if self._journal.exists():
                entries = checkpoint(entries)
                reversals = self._reversals(
                    entries, empty_df if deleted is None else deleted
                )
                entries = _sum_deltas(entries.unionByName(reversals), "doc_id")
            self._journal.append(entries, label)
        self._totals.catch_up(
            self._journal,
            _sum_deltas,
            lambda totals, delta: _sum_deltas(totals.unionByName(delta)),
        )

    def _reversals(self, upserts: DataFrame, deleted: DataFrame) -> DataFrame:
        """Return the existing journal entries of the upserted and deleted documents, with their counts negated."""
        upsert_keys = upserts.select(
            F.col("doc_id").alias("id"), F.xxhash64("tokenizer").alias("version")
        )
        changed = broadcast_if_small(
            upsert_keys.union(
                deleted.select("doc_id", F.lit(None).cast("long")).distinct()
            )
        )
        same_version = F.isnull("version") | (
            F.col("version") == F.xxhash64("tokenizer")
        )
        existing = self._journal.read().join(
            changed, (F.col("doc_id") == F.col("id")) & same_version, "left_semi"
        )
        return existing.withColumns(
            {"n_documents": -F.col("n_documents"), "n_tokens": -F.col("n_tokens")}
        )

    def totals(self) -> DataFrame:
        """Return (source, lang, tokenizer, n_documents, n_tokens) for every non-empty group."""
        return self._totals.read()

    def documents(self) -> DataFrame:
        """Return the totals per doc_id, aggregated from the journal."""
        return _sum_deltas(self._journal.read(), "doc_id")
