"""Remove boilerplate lines that appear on a large share of a host's pages.

Frequency is computed per host: a footer on most pages of a small site is removed, while a sentence quoted on a few
pages of many sites is kept. Counts and joins use 64-bit line hashes, never the line text.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barflow.llm.columns import pack_rows, trimmed, unpack_rows
from barflow.operators.skew import lookup_join
from barflow.session import checkpoint

BOILERPLATE_RATIO = 0.02
MIN_PAGES = 3

# Broadcast up to this many line positions (a few tens of MB) to avoid shuffling the document text.
MAX_BROADCAST_POSITIONS = 1_000_000


def _line_keys(host_col: str) -> Column:
    """Return an array with a hash of (host, trimmed line) for each line, or null for blank lines."""
    lines = F.transform(F.split("text", "\n"), trimmed)
    return F.transform(
        lines, lambda line: F.when(line != "", F.xxhash64(host_col, line))
    )


def find_boilerplate_lines(
    docs: DataFrame,
    host_col: str = "source",
    ratio: float = BOILERPLATE_RATIO,
    min_pages: int = MIN_PAGES,
) -> DataFrame:
    """Return (line_key, n_pages, share) for lines on more than `ratio` and at least `min_pages` of a host's pages."""
    host_hash = F.xxhash64(host_col).alias("site")
    host_totals = checkpoint(
        docs.select(host_hash).groupBy("site").agg(F.count("*").alias("site_pages"))
    )
    repeated_lines = (
        docs.select(
            host_hash,
            F.explode(F.array_distinct(F.array_compact(_line_keys(host_col)))).alias(
                "line_key"
            ),
        )
        .groupBy("site", "line_key")
        .agg(F.count("*").alias("n_pages"))
        .filter(F.col("n_pages") >= min_pages)
    )
    return (
        lookup_join(
            repeated_lines,
            host_totals,
            "site",
            "inner",
            spread_by="line_key",
            size="site_pages",
        )
        .select(
            "line_key",
            "n_pages",
            (F.col("n_pages") / F.col("site_pages")).alias("share"),
        )
        .filter(F.col("share") > ratio)
    )


def remove_boilerplate(
    docs: DataFrame,
    host_col: str = "source",
    ratio: float = BOILERPLATE_RATIO,
    min_pages: int = MIN_PAGES,
    count_into: str | None = "n_lines_removed",
) -> DataFrame:
    """Remove boilerplate lines from (doc_id, text, host) rows, writing the number removed to `count_into` if set.

    Lines are split on \\n and trimmed before comparison. Blank lines and lines with a share of exactly `ratio` are
    kept. `min_pages` protects small hosts, where a single page is a large share. Every row counts as a page and is
    returned, including duplicates. Ids may be null, and rows with a null host are grouped as one host. Null text stays
    null but counts towards the host's page total, and text that is all boilerplate becomes empty. The cost per
    document is linear in its length.
    """
    page_key = F.struct("doc_id", F.xxhash64(host_col, "text"))
    boilerplate_lines = checkpoint(
        find_boilerplate_lines(docs, host_col, ratio, min_pages).drop("share")
    )
    # Keep this select separate from the explode, or the page hash would be recomputed for every line.
    keyed_docs = docs.select(page_key.alias("page"), _line_keys(host_col).alias("keys"))
    lines = keyed_docs.select(
        "page", F.posexplode_outer("keys").alias("at", "line_key")
    )
    removals = checkpoint(
        lookup_join(
            lines,
            boilerplate_lines,
            "line_key",
            "left_semi",
            spread_by="page",
            size="n_pages",
        )
        .groupBy("page")
        .agg(F.collect_set("at").alias("cut"))
    )

    pages = pack_rows(docs, page=page_key)
    if (removals.agg(F.sum(F.size("cut"))).first()[0] or 0) <= MAX_BROADCAST_POSITIONS:
        removals = F.broadcast(removals)
    retained_positions = F.array_except(
        F.sequence(F.lit(0), F.size("lines") - 1), "cut"
    )
    cleaned_text = F.array_join(
        F.transform(retained_positions, lambda pos: F.get("lines", pos)), "\n"
    )
    count_cols = (
        {count_into: F.coalesce(F.array_size("cut"), F.lit(0)).cast("long")}
        if count_into
        else {}
    )
    return unpack_rows(
        pages.join(removals, "page", "left").withColumn(
            "lines", F.when(F.isnotnull("cut"), F.split("row.text", "\n"))
        ),
        text=F.when(F.isnotnull("cut"), cleaned_text).otherwise(F.col("row.text")),
        **count_cols,
    )
