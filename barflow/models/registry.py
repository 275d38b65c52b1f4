"""Model registry: deployment tracking, model selection and champion/challenger promotion.

Models per ticker are unbounded, so they are selected by aggregation and joined back on their unique id.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barflow import schemas
from barflow.functions.times import timestamp_ntz_literal

MODEL_KEY = ["ticker", "model_id"]

# Scores based on fewer predictions than this are ignored.
MIN_PAIRS = 10

# A challenger is promoted only if its error is below this fraction of the champion's.
PROMOTION_ERROR_RATIO = 0.95


def deterministic_id(*key_columns: Column | str) -> Column:
    """Hash the key columns into a non-negative id that is stable across reruns."""
    return F.shiftrightunsigned(F.xxhash64(*key_columns), 1)


def version_id(family: Column, run_time: datetime, job: str) -> Column:
    """Build the id of a ticker's new model. `job` avoids collisions between jobs with the same family and run time."""
    return deterministic_id(
        "ticker", family, F.lit(job), timestamp_ntz_literal(run_time)
    )


def build_model_versions(
    models: DataFrame, family: Column | str, run_time: datetime, job: str = ""
) -> DataFrame:
    """Build registry rows for newly trained, undeployed models. Registry columns missing from `models` are null."""
    family = F.lit(family)
    version_columns = {
        "model_id": version_id(family, run_time, job),
        "family": family,
        "trained_at": timestamp_ntz_literal(run_time),
    }
    return models.withColumns(version_columns).to(schemas.MODEL_VERSIONS)


def deployed_models(registry: DataFrame, *columns: str) -> DataFrame:
    """Return ticker, id and `columns` of each ticker's most recently deployed model. Ties go to the highest id."""
    latest_model = F.max_by(
        F.struct("model_id", *columns), F.struct("deployed_at", "model_id")
    )
    deployed = registry.filter(F.col("deployed_at").isNotNull())
    return (
        deployed.groupBy("ticker")
        .agg(latest_model.alias("live"))
        .select("ticker", "live.*")
    )


def _filter_by_min_pairs(scores: DataFrame) -> DataFrame:
    return scores.filter(F.col("n_pairs") >= MIN_PAIRS)


def best_models(scores: DataFrame, registry: DataFrame) -> DataFrame:
    """Return each ticker's registered model with the lowest RMSE, deployed or not. Ties go to the lowest id."""
    best_model = F.min_by(
        F.struct("model_id", "family", "rmse", "n_pairs"), F.struct("rmse", "model_id")
    )
    return (
        registry.join(_filter_by_min_pairs(scores), MODEL_KEY)
        .groupBy("ticker")
        .agg(best_model.alias("winner"), F.count("*").alias("n_candidates"))
        .select("ticker", "winner.*", "n_candidates")
    )


def with_promotion_decision(
    comparisons: DataFrame, promotion_condition: Column
) -> DataFrame:
    """Add `action` and `live_id`, choosing the challenger if one exists and `promotion_condition` holds."""
    champion_id = F.col("champion_id")
    challenger_id = F.col("challenger_id")
    should_promote = challenger_id.isNotNull() & promotion_condition
    return comparisons.withColumns(
        {
            "action": F.when(should_promote, "deploy").otherwise("keep"),
            "live_id": F.when(should_promote, challenger_id).otherwise(champion_id),
        }
    )


def decide_promotions(scores: DataFrame, registry: DataFrame) -> DataFrame:
    """Compare each ticker's deployed model with its best challenger and decide which should be live."""
    champions = deployed_models(registry).withColumn("is_champion", F.lit(True))
    is_champion = F.col("is_champion").isNotNull()
    sort_key = F.struct("rmse", "model_id")
    comparisons = (
        registry.join(_filter_by_min_pairs(scores), MODEL_KEY, "left")
        .join(champions, MODEL_KEY, "left")
        .groupBy("ticker")
        .agg(
            F.max(F.when(is_champion, sort_key)).alias("champion"),
            F.min(F.when(~is_champion & F.col("rmse").isNotNull(), sort_key)).alias(
                "challenger"
            ),
        )
        .select(
            "ticker",
            "champion.model_id",
            "challenger.model_id",
            "champion.rmse",
            "challenger.rmse",
        )
        .toDF(
            "ticker", "champion_id", "challenger_id", "champion_rmse", "challenger_rmse"
        )
    )
    beats_champion = F.col("challenger_rmse") < PROMOTION_ERROR_RATIO * F.col(
        "champion_rmse"
    )
    return with_promotion_decision(
        comparisons, F.isnull("champion_id") | beats_champion
    )


def with_deployments(
    registry: DataFrame, decisions: DataFrame, run_time: datetime
) -> DataFrame:
    """Return the registry with `deployed_at` set to `run_time` for promoted challengers."""
    promotions = decisions.filter(F.col("action") == "deploy").select(
        F.col("live_id").alias("model_id"),
        timestamp_ntz_literal(run_time).alias("promoted_at"),
    )
    joined = registry.join(promotions, "model_id", "left")
    return joined.withColumn(
        "deployed_at", F.coalesce("promoted_at", "deployed_at")
    ).select(registry.columns)
