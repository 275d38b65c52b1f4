"""Data quality queries for downloaded and stored bars."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barflow.operators import anomalies, revisions
from barflow.operators.downloads import with_bar_key
from barflow.plans import loading
from barflow.queries.workspace import RUN_TIME, QueryWorkspace
from barflow.sources import layouts


def quality_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the downloaded rows that violate each quality rule, per ticker."""
    workspace = QueryWorkspace(spark, sf_dir)
    return loading.check_quality(
        workspace.read("history_bars"),
        workspace.path("report"),
        workspace.path("quarantine"),
    )


def clean_bar_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load valid bars, quarantine the rest and return each record's outcome: `clean` or its rejection reason."""
    workspace = QueryWorkspace(spark, sf_dir)
    bars_table = workspace.table("bars", layouts.BARS)
    rejects_table = workspace.table("rejects", layouts.REJECTS)
    loading.load_clean_bars(
        workspace.read("history_bars"), bars_table, rejects_table, RUN_TIME
    )
    key_columns = ["arrival_id", "ticker", "date"]
    clean_bars = bars_table.read().select(*key_columns, F.lit("clean").alias("outcome"))
    return clean_bars.union(
        with_bar_key(rejects_table.read()).select(*key_columns, "reason")
    )


def stored_bar_repair(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Attempt to repair stored bars that violate a quality rule and report each action and any replacement values."""
    workspace = QueryWorkspace(spark, sf_dir)
    bars_table = workspace.copy("stored_bars", layouts.BARS)
    return loading.repair_bars(
        workspace.read("history_bars"), bars_table, workspace.path("report"), RUN_TIME
    )


def history_reconcile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Reconcile each downloaded ticker with its stored history, counting unchanged, restated and unmatched dates."""
    workspace = QueryWorkspace(spark, sf_dir)
    return revisions.reconcile(workspace.read("history_bars"), workspace.bars)


def bar_revision_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return every version of each bar in the feed with its validity interval (SCD Type 2)."""
    return revisions.version_history(QueryWorkspace(spark, sf_dir).read("feed_bars"))


def calendar_gaps(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find ranges of consecutive trading days with no valid stored bar."""
    workspace = QueryWorkspace(spark, sf_dir)
    return anomalies.find_history_gaps(workspace.bars, workspace.calendar)


def price_jump_outliers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find outliers in each ticker's returns, which can indicate bad prints or unadjusted splits."""
    return anomalies.find_price_jumps(QueryWorkspace(spark, sf_dir).bars)


def frozen_price_runs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find runs of five or more identical closes, which can indicate a stale feed or a trading halt."""
    return anomalies.find_stale_price_runs(QueryWorkspace(spark, sf_dir).bars)
