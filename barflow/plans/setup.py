"""One-time bootstrap pipeline that loads the listed tickers' history and deploys their initial models."""

from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barflow.functions.labels import first_label
from barflow.functions.symbols import normalize_symbol
from barflow.functions.times import timestamp_ntz_literal
from barflow.models import first_models
from barflow.models.registry import MODEL_KEY
from barflow.operators.downloads import filter_by_tickers
from barflow.operators.quality import count_rule_violations
from barflow.operators.skew import lookup_join
from barflow.operators.summaries import summarize_closes
from barflow.plans.features import append_features
from barflow.plans.loading import load_clean_bars
from barflow.plans.runs import run_label
from barflow.session import checkpoint
from barflow.sources.reports import publish
from barflow.sources.tables import Table


def run_setup(
    tickers: DataFrame,
    history: DataFrame,
    bars: Table,
    rejects: Table,
    features: Table,
    networks: Table,
    registry: Table,
    reports: str,
    split_date: date,
    run_time: datetime,
) -> DataFrame:
    """Load clean bars, build features, train all three model families, and deploy the best model per listed ticker.

    Publishes `quality`, `summary`, `scores` and `without_model` under `reports`, and returns one row per listed ticker
    with its window counts and error metrics. A rerun with the same `run_time` writes no duplicates.
    """
    label = run_label("setup", run_time)
    tickers = checkpoint(tickers)
    downloads = _filter_listed_or_missing_ticker(history, tickers)
    load_clean_bars(downloads, bars, rejects, run_time, positive_prices=True)
    stored = filter_by_tickers(bars.read(), tickers)
    publish(count_rule_violations(downloads), f"{reports}/quality")
    publish(summarize_closes(stored), f"{reports}/summary")
    append_features(stored, features, label=label)

    counts = checkpoint(
        tickers.join(
            first_models.window_counts(stored, split_date), "ticker", "left"
        ).fillna(0)
    )
    count_cols_by_reason = {
        "no_bars": "n_bars",
        "no_training_window": "n_train",
        "no_validation_window": "n_valid",
    }
    skip_reason = first_label(
        {
            reason: F.col(count_col) == 0
            for reason, count_col in count_cols_by_reason.items()
        }
    )
    publish(
        counts.select("ticker", skip_reason.alias("reason")).dropna(),
        f"{reports}/without_model",
    )
    eligible_bars = filter_by_tickers(bars.read(), counts.filter(F.isnull(skip_reason)))

    trained_networks = networks.append(
        first_models.train_initial_networks(eligible_bars, split_date, run_time), label
    )
    linear_models = checkpoint(
        first_models.train_initial_linear_models(eligible_bars, split_date, run_time)
    )
    scores = first_models.score_linear_models(linear_models, eligible_bars, counts)
    scores = publish(
        first_models.with_best_flag(
            scores.union(trained_networks.select(scores.columns))
        ),
        f"{reports}/scores",
    )

    versions = linear_models.unionByName(
        trained_networks.select(*MODEL_KEY, "family", "params"),
        allowMissingColumns=True,
    )
    timestamps = {
        "trained_at": timestamp_ntz_literal(run_time),
        "deployed_at": F.when(F.col("best"), timestamp_ntz_literal(run_time)),
    }
    registry.append(
        versions.join(scores.select(*MODEL_KEY, "best"), MODEL_KEY).withColumns(
            timestamps
        ),
        label,
    )
    return first_models.summarize_scores(counts, scores)


def _filter_listed_or_missing_ticker(
    downloads: DataFrame, tickers: DataFrame
) -> DataFrame:
    """Keep rows with a listed or missing ticker. The latter may belong to a listed ticker and are quarantined later."""
    listed_symbols = tickers.select(
        F.col("ticker").alias("symbol"), F.lit(True).alias("listed")
    )
    df = downloads.withColumn(
        "symbol", F.coalesce(normalize_symbol("ticker"), F.lit(""))
    )
    df = lookup_join(df, listed_symbols, "symbol", "left", spread_by="arrival_id")
    return df.filter(F.col("listed") | (F.col("symbol") == "")).select(
        downloads.columns
    )
