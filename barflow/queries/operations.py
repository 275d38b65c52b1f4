"""Model operations queries: evaluation, drift detection, deployment, serving and run log monitoring."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barflow.models import scoring
from barflow.operators import drift, run_log
from barflow.plans import deployment, monitoring
from barflow.plans.serving import feed_dashboard, forecast_with_linear_models
from barflow.queries.workspace import REVIEW_DATE, RUN_TIME, SPLIT_DATE, QueryWorkspace
from barflow.sources import layouts


def model_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute RMSE, MAE and MAPE for each model's logged forecasts."""
    workspace = QueryWorkspace(spark, sf_dir)
    return monitoring.report_scores(
        workspace.read("forecasts"), workspace.bars, workspace.path("scores")
    )


def model_backtest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Backtest each valid linear model from its training date, comparing per-horizon error with the naive forecast."""
    workspace = QueryWorkspace(spark, sf_dir)
    return monitoring.backtest_models(
        workspace.read("model_versions"),
        workspace.bars,
        workspace.path("scores"),
        workspace.path("skipped"),
    )


def family_comparison(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare each model family's per-horizon error with the naive (no-change) forecast."""
    workspace = QueryWorkspace(spark, sf_dir)
    forecast_actual_pairs = scoring.forecast_pairs(
        workspace.read("forecasts"), workspace.bars
    )
    return scoring.compare_families(
        forecast_actual_pairs, workspace.read("model_versions")
    )


def best_model_selection(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Select the registered model with the lowest forecast error for each ticker."""
    workspace = QueryWorkspace(spark, sf_dir)
    selections_table = workspace.table("choices", layouts.MODEL_CHOICES)
    return deployment.choose_best_models(
        workspace.read("forecasts"),
        workspace.bars,
        workspace.read("model_versions"),
        selections_table,
    )


def data_drift(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measure data drift between the baseline and current periods per ticker and feature."""
    workspace = QueryWorkspace(spark, sf_dir)
    return monitoring.report_data_drift(
        workspace.bars, workspace.path("report"), SPLIT_DATE
    )


def approx_drift_distance(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Approximate the KS distance of each recent month's market-wide returns and volumes from the baseline period."""
    return drift.market_drift(QueryWorkspace(spark, sf_dir).bars, SPLIT_DATE)


def model_drift(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare the naive forecast's rolling RMSE with its RMSE over the baseline period."""
    return drift.naive_forecast_drift(QueryWorkspace(spark, sf_dir).bars, SPLIT_DATE)


def deployed_model_drift(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Check each ticker's deployed model for degraded forecast accuracy."""
    workspace = QueryWorkspace(spark, sf_dir)
    forecasts = workspace.read("forecasts")
    registry = workspace.read("model_versions")
    return monitoring.report_model_drift(
        forecasts, workspace.bars, registry, workspace.path("report"), REVIEW_DATE
    )


def retrain_on_drift(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train new baseline models for tickers that have no deployed model or whose returns have drifted."""
    workspace = QueryWorkspace(spark, sf_dir)
    registry = workspace.copy("model_versions", layouts.REGISTRY)
    retraining_log = workspace.table("retrainings", layouts.RETRAININGS)
    decisions = deployment.retrain_baselines(
        workspace.bars, registry, retraining_log, SPLIT_DATE, RUN_TIME
    )
    return decisions.filter(F.col("decision") == "trained").drop("run_time", "decision")


def model_promotion(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run champion/challenger promotion for each ticker and report the resulting deployed model."""
    workspace = QueryWorkspace(spark, sf_dir)
    registry = workspace.copy("model_versions", layouts.REGISTRY)
    return deployment.promote_models(
        workspace.read("forecasts"),
        workspace.bars,
        registry,
        workspace.path("report"),
        RUN_TIME,
    )


def tuned_network_release(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train, register and conditionally deploy networks using each ticker's best tracked hyperparameters."""
    workspace = QueryWorkspace(spark, sf_dir)
    networks_table = workspace.table("networks", layouts.NETWORKS)
    registry = workspace.copy("model_versions", layouts.REGISTRY)
    return deployment.release_networks(
        workspace.bars,
        workspace.read("tuning_trials"),
        networks_table,
        registry,
        RUN_TIME,
    )


def model_upkeep_run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run model maintenance for the listed tickers.

    Return each ticker's retraining reason, champion/challenger comparison and resulting deployed model.
    """
    workspace = QueryWorkspace(spark, sf_dir)
    return deployment.run_upkeep(
        workspace.tickers,
        workspace.bars,
        workspace.read("forecasts"),
        registry=workspace.copy("model_versions", layouts.REGISTRY),
        log=workspace.table("log", layouts.RUN_LOG),
        report=workspace.path("report"),
        split_date=SPLIT_DATE,
        review_date=REVIEW_DATE,
        run_time=RUN_TIME,
    )


def dashboard_feed(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each ticker's last 60 closes and a five-day forecast from its deployed linear model."""
    workspace = QueryWorkspace(spark, sf_dir)
    registry = workspace.read("model_versions")
    return feed_dashboard(
        workspace.bars,
        registry,
        workspace.calendar,
        workspace.path("dashboard"),
        workspace.path("unserved"),
    )


def forecast_log_append(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Append five-day forecasts from deployed and candidate linear models to the log and return the new rows."""
    workspace = QueryWorkspace(spark, sf_dir)
    forecast_log = workspace.copy("forecasts", layouts.FORECASTS)
    return forecast_with_linear_models(
        workspace.bars, workspace.read("model_versions"), forecast_log, RUN_TIME
    )


def run_step_health(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Aggregate run statuses, row counts and durations by day and step."""
    return run_log.step_health(QueryWorkspace(spark, sf_dir).read("run_events"))


def run_resume_points(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find failed or interrupted steps and flag those that still need a retry on restart."""
    return run_log.resume_points(QueryWorkspace(spark, sf_dir).read("run_events"))
