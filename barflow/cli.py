"""Command-line interface: `python -m barflow <job> --option ...`.

Subcommands and options are generated from the job function signatures, which keeps the two in sync. A parameter's
type annotation determines how its value is resolved, and its name selects the table layout.
"""

import argparse
import inspect
import logging
import os
from collections.abc import Callable, Sequence
from datetime import date, datetime
from typing import get_args

from pyspark.sql import DataFrame, SparkSession

from barflow.functions.trading_days import TradingCalendar
from barflow.operators.adjustments import apply_price_adjustment
from barflow.plans import (
    database,
    datasets,
    deployment,
    features,
    files,
    loading,
    monitoring,
    morning,
    serving,
    setup,
    training,
)
from barflow.queries.catalog import discover_queries
from barflow.session import build_session
from barflow.sources import layouts
from barflow.sources.database import Database
from barflow.sources.reports import publish
from barflow.sources.tables import Table, read_parquet
from barflow.sources.text_files import read_whole_files
from barflow.sources.ticker_lists import read_ticker_files, read_tickers
from barflow.streaming import bars, monitors, trades
from barflow.streaming.running import read_landing, run_stream

BATCH_JOBS = [
    setup.run_setup,
    loading.load_history,
    loading.reload_tickers,
    loading.append_daily_bars,
    loading.backfill_late_bars,
    loading.insert_bars,
    loading.upsert_bars,
    loading.check_quality,
    loading.load_clean_bars,
    loading.repair_bars,
    files.load_ticker_lists,
    files.load_csv_bars,
    files.load_trades,
    files.export_per_ticker,
    features.build_features,
    features.append_features,
    features.append_features_logged,
    features.extend_features,
    features.refresh_features,
    features.publish_indicators,
    morning.run_morning,
    database.import_ticker_tables,
    database.create_database_bars,
    database.reload_database_tickers,
    database.fill_database_gaps,
    database.append_database_bars,
    database.upsert_database_bars,
    database.store_database_models,
    database.update_database_features,
    database.assemble_database_frame,
    datasets.assemble_training_frame,
    datasets.adjust_for_splits,
    datasets.load_adjusted_closes,
    datasets.write_close_windows,
    datasets.write_indicator_windows,
    training.train_baselines,
    training.train_indicator_model,
    training.select_inputs,
    training.tune_linear_models,
    training.train_window_models,
    training.train_forecasters,
    training.tune_networks,
    training.choose_hyperparameters,
    monitoring.report_scores,
    monitoring.backtest_models,
    monitoring.report_data_drift,
    monitoring.report_model_drift,
    monitoring.report_step_health,
    monitoring.report_resume_points,
    deployment.choose_best_models,
    deployment.promote_models,
    deployment.retrain_baselines,
    deployment.release_networks,
    deployment.run_upkeep,
    serving.feed_dashboard,
    serving.forecast_with_linear_models,
    serving.forecast_with_networks,
]

STREAMING_JOBS = [
    bars.ingest_bars,
    bars.keep_live_bars,
    bars.keep_features,
    bars.keep_latest_closes,
    trades.keep_hourly_bars,
    monitors.monitor_quality,
    monitors.monitor_forecasts,
]

LAYOUTS = {
    "bars": layouts.BARS,
    "changes": layouts.CHANGES,
    "choices": layouts.MODEL_CHOICES,
    "daily_quality": monitors.DAILY_QUALITY,
    "downloads": layouts.DOWNLOADS,
    "features": layouts.FEATURES,
    "feed": layouts.DOWNLOADS,
    "forecast_errors": monitors.FORECAST_ERRORS,
    "forecasts": layouts.FORECASTS,
    "history": layouts.DOWNLOADS,
    "hourly_bars": trades.HOURLY_BARS,
    "latest_closes": bars.LATEST_CLOSES,
    "latest_dates": layouts.LATEST_DATES,
    "live_bars": bars.LIVE_BARS,
    "log": layouts.RUN_LOG,
    "networks": layouts.NETWORKS,
    "open_predictions": monitors.OPEN_PREDICTIONS,
    "quotes": layouts.QUOTES,
    "registry": layouts.REGISTRY,
    "rejects": layouts.REJECTS,
    "retrainings": layouts.RETRAININGS,
    "seen_closes": monitors.SEEN_CLOSES,
    "seen_trades": trades.SEEN_TRADES,
    "tails": layouts.TAILS,
    "ticks": layouts.TRADES,
    "training": layouts.TRAINING_FRAME,
    "trials": layouts.TUNING_TRIALS,
    "unusable_bars": layouts.UNUSABLE_BARS,
    "verdicts": monitors.VERDICTS,
}

TEXT_READERS = {
    "tickers": read_tickers,
    "ticker_files": read_ticker_files,
    "csv_exports": read_whole_files,
}
_PARSERS = {int: int, date: date.fromisoformat, datetime: datetime.fromisoformat}
_PLACEHOLDERS = {
    DataFrame: "PATH",
    Table: "TABLE",
    TradingCalendar: "HOLIDAYS",
    Database: "JDBC_URL",
    date: "YYYY-MM-DD",
    datetime: "YYYY-MM-DDTHH:MM",
}

_HELP = {
    "bar_table": "name of the bar table in the database",
    "calendar": "Parquet with the `closed_on` dates of the exchange's holidays",
    "csv_exports": "folder of <ticker>_daily_stock_data.csv files",
    "feature_table": "name of the feature table in the database",
    "model_table": "name of the model table in the database",
    "models": "folder in which the models are published",
    "quarantine": "folder in which the rows that were set aside are published",
    "report": "folder in which the report is published",
    "reports": "folder under which the reports are published",
    "review_date": "first day of the period on which live and new models are judged",
    "run_time": "stamps and names the run; the same time again resumes it",
    "split_date": "first day of the validation or current period",
    "target": "folder in which the result is published",
    "ticker_files": "folder of JSON ticker lists",
    "tickers": "a .json ticker list, or Parquet with a `ticker` column",
    "weight_table": "name of the table of model weights in the database",
}

# Read JDBC properties from environment variables: command-line arguments are visible to other users and get logged.
_DATABASE_VARIABLES = {
    "user": "BARFLOW_DB_USER",
    "password": "BARFLOW_DB_PASSWORD",
    "driver": "BARFLOW_DB_CLASS",
}


def _parameter_type(parameter: inspect.Parameter) -> type:
    """Return the parameter's annotated type, unwrapping `T | None` to `T`."""
    return next(iter(get_args(parameter.annotation)), parameter.annotation)


def _docstring_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0]


def _option_help(name: str) -> str | None:
    return (
        f"columns: {', '.join(LAYOUTS[name].schema.names)}"
        if name in LAYOUTS
        else _HELP.get(name)
    )


def _add_job(subparsers, job: Callable) -> None:
    job_parser = subparsers.add_parser(
        job.__name__.replace("_", "-"),
        help=_docstring_summary(job),
        description=inspect.getdoc(job),
    )
    job_parser.set_defaults(action=_run_job, job=job)
    for name, parameter in inspect.signature(job).parameters.items():
        option = f"--{name.replace('_', '-')}"
        param_type = _parameter_type(parameter)
        if (name, param_type) == ("bars", DataFrame) and job in BATCH_JOBS:
            help_text = "--bars was published by load-adjusted-closes; take adj_close as the price"
            job_parser.add_argument("--adjusted", action="store_true", help=help_text)
        if param_type is bool:
            job_parser.add_argument(option, action="store_true")
        else:
            kwargs = (
                {"required": True}
                if parameter.default is parameter.empty
                else {"default": parameter.default}
            )
            converter = _PARSERS.get(param_type, str)
            metavar = _PLACEHOLDERS.get(param_type)
            job_parser.add_argument(
                option,
                type=converter,
                metavar=metavar,
                help=_option_help(name),
                **kwargs,
            )
    if job in STREAMING_JOBS:
        job_parser.add_argument(
            "--checkpoint",
            required=True,
            metavar="PATH",
            help="where the stream notes its progress",
        )
        job_parser.add_argument(
            "--interval",
            help="keep running, with a batch this often, such as '1 minute'",
        )


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "barflow", description="Price bars, features and forecasting models on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in BATCH_JOBS + STREAMING_JOBS:
        _add_job(subparsers, job)

    queries = discover_queries()
    query_parser = subparsers.add_parser(
        "query",
        help=_docstring_summary(_run_query),
        epilog="\n".join(
            f"{name:28}{_docstring_summary(function)}"
            for name, function in queries.items()
        ),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    query_parser.set_defaults(action=_run_query)
    query_parser.add_argument(
        "name", choices=list(queries), metavar="NAME", help="one of those below"
    )
    query_parser.add_argument("--data", required=True, metavar="FOLDER")
    query_parser.add_argument(
        "--target",
        metavar="PATH",
        help="publish the result here instead of showing its first rows",
    )

    for name, action in {"compact": _compact, "adopt": _adopt}.items():
        maintenance_parser = subparsers.add_parser(
            name, help=_docstring_summary(action)
        )
        maintenance_parser.set_defaults(action=action)
        maintenance_parser.add_argument(
            "kind", choices=sorted(LAYOUTS), metavar="KIND", help="one of: %(choices)s"
        )
        maintenance_parser.add_argument("path", metavar="TABLE")
        if action is _adopt:
            maintenance_parser.add_argument("--source", required=True, metavar="PATH")
    return parser


def _open(spark: SparkSession, parameter: inspect.Parameter, value, is_streaming: bool):
    param_type = _parameter_type(parameter)
    name = parameter.name
    if value is None:
        return None
    if param_type is Table:
        return Table(spark, value, LAYOUTS[name])
    if param_type is DataFrame and is_streaming:
        return read_landing(spark, value, LAYOUTS[name].schema)
    if param_type is DataFrame:
        return (
            TEXT_READERS[name](spark, value)
            if name in TEXT_READERS
            else read_parquet(spark, value, LAYOUTS[name])
        )
    if param_type is TradingCalendar:
        return TradingCalendar.from_table(read_parquet(spark, value, layouts.HOLIDAYS))
    if param_type is Database:
        properties = {
            key: os.environ[env_var]
            for key, env_var in _DATABASE_VARIABLES.items()
            if env_var in os.environ
        }
        return Database(spark, value, properties)
    return value


def _run_job(spark: SparkSession, options: argparse.Namespace) -> None:
    is_streaming = options.job in STREAMING_JOBS
    parameters = inspect.signature(options.job).parameters.values()
    job_kwargs = {
        param.name: _open(spark, param, getattr(options, param.name), is_streaming)
        for param in parameters
    }
    if getattr(options, "adjusted", False):
        job_kwargs["bars"] = apply_price_adjustment(
            read_parquet(spark, options.bars, layouts.ADJUSTED_BARS)
        )
    result = options.job(**job_kwargs)
    if is_streaming:
        run_stream(result, options.checkpoint, options.interval)


def _run_query(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a ready-made query on a folder of Parquet tables."""
    result_df = discover_queries()[options.name](spark, options.data)
    if options.target:
        publish(result_df, options.target)
    else:
        result_df.show()


def _compact(spark: SparkSession, options: argparse.Namespace) -> None:
    """Merge a table's writes into one, and list the folders that are no longer needed."""
    table = Table(spark, options.path, LAYOUTS[options.kind])
    table.compact()
    print(*table.superseded(), sep="\n")


def _adopt(spark: SparkSession, options: argparse.Namespace) -> None:
    """Start a table from existing Parquet data, which stays where it is and is only ever read."""
    Table(spark, options.path, LAYOUTS[options.kind]).start_from(options.source)


def main(argv: Sequence[str] | None = None) -> None:
    options = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s %(message)s")
    logging.getLogger("barflow").setLevel(logging.INFO)
    options.action(SparkSession.getActiveSession() or build_session(), options)
