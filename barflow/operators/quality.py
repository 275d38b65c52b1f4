"""Data quality rules for downloaded and stored bars."""

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barflow.functions.labels import all_labels, first_label, unpivot_columns
from barflow.functions.numbers import is_finite, is_positive, relative_change
from barflow.operators.downloads import (
    has_key,
    is_finished,
    filter_keyed_downloads,
    with_bar_key,
)
from barflow.operators.series import DAILY, RETURN_LIMIT
from barflow.operators.skew import salted_join
from barflow.schemas import BAR_KEY, BAR_VALUES, PRICES
from barflow.session import checkpoint

DUPLICATE_KEY = "duplicate_key"

# A bar is late if fetched more than this many days after its date. The threshold allows for a long weekend.
LATE_AFTER_DAYS = 4

# A relative difference above this between two closes for the same date indicates a different price basis.
RESTATEMENT_THRESHOLD = 0.001


def value_rules() -> dict[str, Column]:
    """Return the failure conditions for a bar's prices and volume, most severe first."""
    high, low, close, volume = (
        F.col(name) for name in ("high", "low", "close", "volume")
    )
    finite = {name: is_finite(name) for name in PRICES}
    has_range = finite["high"] & finite["low"]
    return {
        "missing_value": ~reduce(operator.and_, finite.values()) | volume.isNull(),
        "high_below_low": has_range & (high < low),
        "close_outside_range": has_range & finite["close"] & ~close.between(low, high),
        "volume_not_positive": volume <= 0,
    }


def sign_rules() -> dict[str, Column]:
    """Return the additional rule that flags non-positive prices in bars used to compute returns."""
    return {"price_not_positive": F.least(*PRICES) <= 0}


def row_rules() -> dict[str, Column]:
    """Return the row-level failure conditions for downloads, most severe first."""
    return {"missing_key": ~has_key()} | value_rules()


def first_failed_rule() -> Column:
    """Return the most severe rule that a row violates, or null for a valid row."""
    return first_label(row_rules())


def count_rule_violations(downloads: DataFrame) -> DataFrame:
    """Count violations per ticker and rule, including duplicate rows. Rows without a ticker are grouped under ''."""
    rules = row_rules()
    daily_counts = (
        with_bar_key(downloads)
        .fillna("", "ticker")
        .groupBy(BAR_KEY)
        .agg(
            F.count("*").alias("n_rows"),
            *[F.count_if(condition).alias(rule) for rule, condition in rules.items()],
        )
        .withColumn(
            DUPLICATE_KEY,
            F.when(F.col("missing_key") == 0, F.col("n_rows") - 1).otherwise(0),
        )
    )
    rule_names = [*rules, DUPLICATE_KEY]
    return (
        daily_counts.groupBy("ticker")
        .agg(*[F.sum(name).alias(name) for name in ["n_rows", *rule_names]])
        .select(
            "ticker",
            unpivot_columns(
                {name: F.col(name) for name in rule_names}, "rule", "n_bad"
            ),
            "n_rows",
        )
    )


def find_invalid_rows(downloads: DataFrame) -> DataFrame:
    """Return each invalid arrival with its raw values, all violated `rules` and its number of copies."""
    first_arrivals = (
        filter_keyed_downloads(downloads)
        .groupBy(BAR_KEY)
        .agg(F.min("arrival_id").alias("arrival_id"))
    )
    is_duplicate = has_key() & (F.col("_first").isNull() | (F.col("n_copies") > 1))
    rules = row_rules() | {DUPLICATE_KEY: is_duplicate}
    return (
        downloads.groupBy(downloads.columns)
        .agg(F.count("*").alias("n_copies"))
        .join(
            first_arrivals.select("arrival_id", F.lit(True).alias("_first")),
            "arrival_id",
            "left",
        )
        .filter(first_label(rules).isNotNull())
        .withColumn("rules", all_labels(rules))
        .drop("_first")
    )


def _invalid_bars_with_neighbours(bars: DataFrame) -> DataFrame:
    """Return each invalid bar's key and `fault`, with the nearest valid (date, close) `before` and `after` it."""
    valid_bar = F.when(
        F.isnull("fault") & is_positive("close"), F.struct("date", "close")
    )
    return (
        bars.withColumn("fault", first_label(value_rules()))
        .select(
            *BAR_KEY,
            "fault",
            F.last(valid_bar, ignorenulls=True).over(DAILY.earlier).alias("before"),
            F.last(valid_bar, ignorenulls=True).over(DAILY.later).alias("after"),
        )
        .dropna(subset="fault")
    )


def plan_repairs(bars: DataFrame, downloads: DataFrame) -> DataFrame:
    """Return each invalid stored bar's key, `fault` and `action`, with values from the latest eligible download.

    A candidate download has a valid, finished bar for that date. It is eligible if its close is within
    `RETURN_LIMIT` of a valid neighbour's and it restates neither neighbour's stored close. If there are candidates
    but none is eligible, the history was restated (e.g. after a split) and the action is 'needs_reload'. Values and
    `arrival_id` are null unless the action is 'repaired'.
    """
    invalid_bars = checkpoint(_invalid_bars_with_neighbours(bars))
    valid_downloads = checkpoint(
        filter_keyed_downloads(downloads.filter(first_failed_rule().isNull()))
        .filter(is_finished())
        .groupBy(*BAR_KEY, "fetched_at")
        .agg(
            *[
                F.max_by(name, "arrival_id").alias(name)
                for name in [*BAR_VALUES, "arrival_id"]
            ]
        )
    )
    candidates = salted_join(
        valid_downloads, invalid_bars, BAR_KEY, "inner", spread_by="arrival_id"
    )
    is_within_limit = F.lit(False)
    is_restated = F.lit(False)
    for side in ("before", "after"):
        neighbours = valid_downloads.select(
            "ticker",
            "fetched_at",
            F.col("date").alias("day"),
            F.col("close").alias(f"seen_{side}"),
        )
        candidates = candidates.withColumn("day", F.col(f"{side}.date")).join(
            neighbours, neighbours.columns[:3], "left"
        )
        is_within_limit |= (
            F.abs(relative_change("close", f"{side}.close")) <= RETURN_LIMIT
        )
        is_restated |= (
            F.abs(relative_change(f"seen_{side}", f"{side}.close"))
            > RESTATEMENT_THRESHOLD
        )
    eligible_id = F.when(
        is_within_limit & ~F.coalesce(is_restated, F.lit(False)), F.col("arrival_id")
    )
    repairs = candidates.groupBy(BAR_KEY).agg(
        F.when(F.count(eligible_id) > 0, "repaired")
        .otherwise("needs_reload")
        .alias("action"),
        *[
            F.max_by(name, eligible_id).alias(name)
            for name in [*BAR_VALUES, "arrival_id"]
        ],
    )
    return (
        invalid_bars.drop("before", "after")
        .join(repairs, BAR_KEY, "left")
        .fillna("no_download", "action")
    )


def verdicts(downloads: DataFrame) -> DataFrame:
    """Return one narrow row per distinct arrival with its fetch date, most severe violation and bar age in days."""
    fetch_date = F.to_date("fetched_at")
    return downloads.select(
        "arrival_id",
        fetch_date.alias("fetch_date"),
        first_failed_rule().alias("fault"),
        F.datediff(fetch_date, F.to_date("ts")).alias("age_days"),
    ).distinct()


def daily_quality(judged: DataFrame) -> DataFrame:
    """Aggregate the validation results from `verdicts` into counts per fetch date."""
    failed_rule = F.col("fault")
    age_days = F.col("age_days")
    return judged.groupBy("fetch_date").agg(
        F.count("*").alias("n_rows"),
        F.count_if(failed_rule == "missing_key").alias("n_missing_key"),
        F.count_if(failed_rule == "missing_value").alias("n_missing_value"),
        F.count_if(~failed_rule.isin("missing_key", "missing_value")).alias(
            "n_implausible"
        ),
        F.count_if(failed_rule.isNull()).alias("n_valid"),
        F.count_if(failed_rule.isNull() & (age_days <= 0)).alias("n_unfinished"),
        F.count_if(failed_rule.isNull() & (age_days > LATE_AFTER_DAYS)).alias("n_late"),
    )
