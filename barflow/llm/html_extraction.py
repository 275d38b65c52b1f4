"""Extract the main text of web pages using per-host consensus on the content path.

Scoring a page in isolation is unreliable: an unlabelled list of teasers or comments can have more text than a short
article. Pages on a site share a template, so each page votes for the normalised tag-and-class path of its best
container, and text is then extracted from all of the host's pages using the consensus paths.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barflow.llm.columns import sanitize_text
from barflow.llm.html_content import ContentExtractor
from barflow.operators.skew import lookup_join, salted_join
from barflow.session import checkpoint

MIN_SHARE = 0.25
MIN_VOTES = 2

# Broadcast the consensus paths up to this size to avoid shuffling the pages.
MAX_BROADCAST_BYTES = 64 << 20
_PAGES_PER_PART = 10_000


def extract_host(url: Column) -> Column:
    """Return the lowercase host without user info, port or leading "www.", or null if the URL has no host."""
    host = F.regexp_extract(
        F.lower(F.trim(url)),
        r"^(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#]*@)?(?:www\.)?([^/?#:]*)",
        1,
    )
    return F.nullif(host, F.lit(""))


def find_consensus_paths(
    pages: DataFrame, min_share: float = MIN_SHARE, min_votes: int = MIN_VOTES
) -> DataFrame:
    """Return (host, n_pages, paths) for paths with at least `min_share` of a host's votes, most votes first.

    `min_share` bounds the number of paths per host. The bare "body" path is excluded because every page has it.
    """

    @F.arrow_udf("string")
    def best_path(htmls: pa.Array) -> pa.Array:
        return pa.array(
            [ContentExtractor(html.as_py()).best_path() for html in htmls], pa.string()
        )

    host_pages = pages.select(extract_host(F.col("url")).alias("host"), "html").dropna(
        subset="host"
    )
    votes = checkpoint(
        host_pages.select("host", best_path(sanitize_text("html")).alias("path"))
        .groupBy("host", "path")
        .count()
    )
    host_totals = checkpoint(votes.groupBy("host").agg(F.sum("count").alias("n_pages")))
    candidates = votes.filter((F.col("count") >= min_votes) & (F.col("path") != "body"))
    ranked = F.sort_array(F.collect_list(F.struct(-F.col("count"), "path")))
    return (
        lookup_join(
            candidates, host_totals, "host", "inner", spread_by="path", size="n_pages"
        )
        .filter(F.col("count") >= min_share * F.col("n_pages"))
        .groupBy("host", "n_pages")
        .agg(ranked["path"].alias("paths"))
    )


def _extract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        consensus = [paths or [] for paths in batch["paths"].to_pylist()]
        results = [
            ContentExtractor(html.as_py()).extract(paths)
            for html, paths in zip(batch["html"], consensus)
        ]
        yield pa.record_batch(
            {
                "page_id": batch["page_id"],
                "url": batch["url"],
                "text": pa.array([text for text, _ in results], pa.string()),
                "n_chars": pa.array([len(text) for text, _ in results], pa.int64()),
                "path": pa.array([path for _, path in results], pa.string()),
                "by_consensus": pa.array(
                    [path in paths for (_, path), paths in zip(results, consensus)],
                    pa.bool_(),
                ),
            }
        )


def extract_main_text(
    pages: DataFrame, min_share: float = MIN_SHARE, min_votes: int = MIN_VOTES
) -> DataFrame:
    """Extract the main text of (page_id, url, html) rows, returning (page_id, url, text, n_chars, path, by_consensus).

    `text` is the article and title found at `path`, without menus, headers, footers, sidebars, notices, ads, forms,
    scripts or comments. HTML entities are decoded, and block boundaries and whitespace runs collapse to one space.
    Pages of any length or depth are parsed in full, even with malformed markup. A null or empty page yields empty text.

    A page falls back to its own best container if its url is null or has no host, or if it has none of the host's
    consensus paths. Tied paths are ordered alphabetically. Duplicate rows each vote and are all returned, ids may be
    null, and empty input produces empty output.
    """
    pages = pages.select(
        F.col("page_id").cast("long"), F.col("url").cast("string"), "html"
    )
    consensus = checkpoint(
        find_consensus_paths(pages, min_share, min_votes).drop("n_pages")
    )
    host_pages = pages.withColumn(
        "host", F.coalesce(extract_host(F.col("url")), F.lit(""))
    )
    estimated_bytes = (
        consensus.agg(
            F.sum(F.octet_length(F.concat_ws(" ", "host", "paths")) + 64)
        ).first()[0]
        or 0
    )
    if estimated_bytes <= MAX_BROADCAST_BYTES:
        host_pages = host_pages.join(F.broadcast(consensus), "host", "left")
    else:
        host_pages = salted_join(
            host_pages, consensus, ["host"], "left", "page_id", _PAGES_PER_PART
        )
    return host_pages.select(
        "page_id", "url", sanitize_text("html").alias("html"), "paths"
    ).mapInArrow(
        _extract_batches,
        "page_id long, url string, text string, n_chars long, path string, by_consensus boolean",
    )
