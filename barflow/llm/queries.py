"""Queries that run the corpus operators with production settings on the tables at `<folder>/<name>.parquet`."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barflow.llm import bpe
from barflow.llm.embedding_dedup import find_near_duplicate_vectors
from barflow.llm.html_extraction import extract_main_text
from barflow.llm.line_dedup import remove_boilerplate
from barflow.llm.minhash_dedup import find_near_duplicates
from barflow.llm.mixing import cyclic_weights, plan_mix
from barflow.llm.quality_rules import BASE_POLICY, apply_policy, write_ledger
from barflow.llm.tasks import limit_arrow_batch_size
from barflow.llm.token_counts import TokenLedger, count_tokens
from barflow.llm.token_files import read_token_files, write_token_files
from barflow.llm.toxicity import score_toxicity
from barflow.llm.vocabulary import TokenizerFile
from barflow.session import make_scratch_path

SOURCE_WEIGHTS = (5, 2, 1)
MIX_BUDGET = 1.5
MAX_COPIES = 2
TOXIC_FROM = 0.3
END_ID = 2


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    limit_arrow_batch_size(spark)
    return spark.read.parquet(f"{folder}/{name}.parquet")


def line_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove each source's boilerplate lines from its documents."""
    cleaned = remove_boilerplate(
        read_table(spark, sf_dir, "documents").select("doc_id", "source", "text")
    )
    return cleaned.withColumn("n_chars", F.length("text").cast("long"))


def embedding_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each vector's near-duplicate count and cluster."""
    return find_near_duplicate_vectors(read_table(spark, sf_dir, "embeddings"))


def _is_held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's toxicity score and evidence, holding out a quarter of the labels for evaluation."""
    train_labels = read_table(spark, sf_dir, "labels").filter(~_is_held_out())
    scores = score_toxicity(read_table(spark, sf_dir, "documents"), train_labels)
    predicted = (F.col("score") >= TOXIC_FROM).cast("int")
    return scores.select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        predicted.alias("predicted"),
        "neighbours",
        "terms",
    )


def plan_standard_mix(docs: DataFrame) -> DataFrame:
    """Build a mix plan for the documents using the production weights."""
    return plan_mix(docs, cyclic_weights(docs, SOURCE_WEIGHTS), MIX_BUDGET, MAX_COPIES)


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute how many words each document contributes to the training mix."""
    return plan_standard_mix(read_table(spark, sf_dir, "documents"))


def html_extraction(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract the main text from each page."""
    return extract_main_text(read_table(spark, sf_dir, "pages"))


def minhash_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign each document to a cluster of near duplicates."""
    return find_near_duplicates(read_table(spark, sf_dir, "documents"))


def quality_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the quality ledger for all documents and apply the base and current policies to it."""
    ledger = write_ledger(
        read_table(spark, sf_dir, "documents"), make_scratch_path(spark, "quality")
    )
    return apply_policy(ledger).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        BASE_POLICY.rejects().alias("base_failed"),
        "kept",
        "policy",
        "failure_bits",
        F.array_join("failed_rules", ",").alias("failed_rules"),
    )


def token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Commit the token counts of all documents to a new ledger and return its totals."""
    ledger = TokenLedger(spark, make_scratch_path(spark, "token-ledger"))
    ledger.commit(
        0, count_tokens(read_table(spark, sf_dir, "documents"), TokenizerFile.load())
    )
    return ledger.totals()


def bpe_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode and decode each document, returning SHA-256 digests of the token ids and the decoded text."""
    tokenizer = TokenizerFile.load()
    return bpe.decode(
        bpe.encode(read_table(spark, sf_dir, "documents"), tokenizer), tokenizer
    ).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(bpe.pack_token_ids("token_ids"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def token_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all documents as token shards, then read back each document's offset, length and checksum."""
    path = make_scratch_path(spark, "token-files")
    write_token_files(
        read_table(spark, sf_dir, "documents"), path, TokenizerFile.load(), END_ID
    )
    return read_token_files(spark, path).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )
