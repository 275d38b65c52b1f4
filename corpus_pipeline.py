"""Build a tokenised training mix from raw documents: filter, strip boilerplate, deduplicate, mix and encode.

Each stage takes (spark, docs, sf_dir) and processes the full output of the previous stage. All but the last preserve
the document schema. See the operator docstrings for edge cases; for example, null text fails the quality rules.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barflow.llm import bpe
from barflow.llm.line_dedup import remove_boilerplate
from barflow.llm.minhash_dedup import drop_near_duplicates
from barflow.llm.mixing import apply_mix
from barflow.llm.quality_rules import filter_by_policy
from barflow.llm.queries import plan_standard_mix
from barflow.llm.tasks import limit_arrow_batch_size
from barflow.llm.vocabulary import TokenizerFile
from barflow.session import build_session, make_scratch_path
from barflow.sources.reports import publish


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the current quality policy."""
    return filter_by_policy(docs)


def strip_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove per-source boilerplate lines and recompute `n_chars`. No documents are dropped."""
    return remove_boilerplate(docs, count_into=None).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest ID in each cluster of near duplicates."""
    limit_arrow_batch_size(spark)
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document zero, one or two times according to the standard mix. Blank documents are always dropped."""
    return apply_mix(docs, plan_standard_mix(docs))


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's `token_ids`, token count and round-trip decoding check. Null text yields no tokens."""
    limit_arrow_batch_size(spark)
    tokenizer = TokenizerFile.load()
    return bpe.decode(bpe.encode(docs, tokenizer), tokenizer).select(
        "doc_id",
        "lang",
        "source",
        "token_ids",
        F.size("token_ids").cast("long").alias("n_tokens"),
        (F.col("decoded") == F.coalesce("text", F.lit(""))).alias("decodes_to_text"),
    )


STAGES = [
    ("quality_rules", filter_quality),
    ("line_dedup", strip_boilerplate),
    ("minhash_dedup", deduplicate),
    ("source_mix", mix_sources),
    ("bpe_encoding", encode_texts),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Apply the stages to `<sf_dir>/documents.parquet`.

    Each result is published under `target`, by default a new place in the shared folder, and read again from there.
    """
    output_dir = output_dir or make_scratch_path(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = publish(stage(spark, docs, sf_dir), f"{output_dir}/{name}")
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument("data", help="the folder that holds documents.parquet")
    parser.add_argument(
        "target", help="the folder under which the result of each stage is published"
    )
    options = parser.parse_args()
    run(build_session("corpus-pipeline"), options.data, options.target)
