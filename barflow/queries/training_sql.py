"""DuckDB reference queries for the parts of `barflow.queries.training` that do not fit a model."""

_TRIAL_RESULTS = """(
    SELECT DISTINCT *, list_min(list_filter(val_loss, lambda x: isfinite(x))) AS loss
    FROM tuning_trials WHERE status = 'completed' AND loss IS NOT NULL
)"""

BEST_TUNING_TRIALS = f"""
SELECT ticker, family, trial_id, loss AS best_loss, list_position(val_loss, loss) AS best_epoch, params.units,
    params.dropout, params.learning_rate, count(*) OVER (PARTITION BY ticker, family) AS n_trials
FROM {_TRIAL_RESULTS} QUALIFY row_number() OVER (PARTITION BY ticker, family ORDER BY loss, trial_id) = 1
"""

TUNING_PARAMETER_EFFECTS = f"""
WITH settings AS (
    SELECT ticker, family, excess, unnest(['units', 'dropout', 'learning_rate']) AS parameter,
        unnest([params.units, params.dropout, params.learning_rate]) AS setting
    FROM (SELECT *, loss - min(loss) OVER (PARTITION BY ticker, family) AS excess FROM {_TRIAL_RESULTS})
)
SELECT family, parameter, setting, count(*) AS n_trials, count(DISTINCT ticker) AS n_tickers,
    count(*) FILTER (excess = 0) AS n_best, avg(excess) AS mean_excess
FROM settings WHERE isfinite(setting) GROUP BY ALL
"""
