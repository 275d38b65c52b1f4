"""DuckDB reference SQL for `barflow.queries.operations`. `EXACT_` queries are ground truth for approximate ones."""

from barflow.queries.sql_parts import (
    DATE_WINDOW_SPEC,
    FINITE_BARS,
    HOLIDAYS,
    POSITIVE_BARS,
    RUN_TIME,
    returns,
    trading_days,
    trailing,
)

_FORECAST_ACTUAL_PAIRS = f"""(
    SELECT ticker, model_id, as_of, horizon, predicted[horizon] AS prediction, close, prediction - close AS miss
    FROM (
        SELECT request.*, close, row_number() OVER (PARTITION BY forecast_id ORDER BY date) AS horizon
        FROM (
            SELECT * FROM forecasts WHERE model_id IS NOT NULL AND as_of IS NOT NULL
            QUALIFY row_number() OVER (PARTITION BY ticker, model_id, as_of ORDER BY forecast_id DESC) = 1
        ) AS request
        JOIN {FINITE_BARS} AS bar ON bar.ticker = request.ticker AND date > as_of
    )
    WHERE horizon <= 5 AND isfinite(prediction)
)"""

_DEPLOYED = """(
    SELECT ticker, model_id FROM model_versions WHERE deployed_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY deployed_at DESC, model_id DESC) = 1
)"""

_EVENTS = (
    "(SELECT DISTINCT * FROM run_events WHERE step IS NOT NULL AND ticker IS NOT NULL)"
)

MODEL_SCORES = f"""
SELECT ticker, model_id, count(*) AS n_pairs, sqrt(avg(miss * miss)) AS rmse, avg(abs(miss)) AS mae,
    avg(100 * abs(miss / close)) FILTER (close <> 0) AS mape
FROM {_FORECAST_ACTUAL_PAIRS} GROUP BY ALL
"""

_CANDIDATES = f"(SELECT * FROM model_versions JOIN ({MODEL_SCORES}) USING (ticker, model_id) WHERE n_pairs >= 10)"

BEST_MODEL_SELECTION = f"""
SELECT ticker, model_id, family, rmse, n_pairs, count(*) OVER (PARTITION BY ticker) AS n_candidates
FROM {_CANDIDATES} QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY rmse, model_id) = 1
"""

FAMILY_COMPARISON = f"""
WITH started AS (
    SELECT pair.*, bar.close AS base
    FROM {_FORECAST_ACTUAL_PAIRS} AS pair ASOF JOIN {FINITE_BARS} AS bar ON pair.ticker = bar.ticker AND as_of >= date
)
SELECT family, horizon::INTEGER AS horizon, count(*) AS n_pairs, avg(100 * abs(miss) / close) AS mape,
    avg(100 * abs(base - close) / close) AS naive_mape,
    count(*) FILTER (sign(prediction - base) = sign(close - base)) / count(*) AS hit_rate
FROM started JOIN model_versions USING (ticker, model_id) WHERE base > 0 AND close > 0 GROUP BY ALL
"""

DEPLOYED_MODEL_DRIFT = f"""
WITH errors AS (
    SELECT ticker, model_id, count(*) FILTER (early) AS n_base, count(*) FILTER (NOT early) AS n_current,
        sqrt(avg(miss * miss) FILTER (early)) AS base_rmse, sqrt(avg(miss * miss) FILTER (NOT early)) AS current_rmse
    FROM {_DEPLOYED} LEFT JOIN (SELECT *, as_of < DATE '2024-05-15' AS early FROM {_FORECAST_ACTUAL_PAIRS}) USING (ticker, model_id)
    GROUP BY ALL
)
SELECT *, current_rmse / nullif(base_rmse, 0) AS ratio, coalesce(ratio > 1.5, false) AS drifted FROM errors
"""

MODEL_PROMOTION = f"""
WITH scored AS {_CANDIDATES}, champions AS (
    SELECT ticker, model_id AS champion_id, rmse AS champion_rmse
    FROM {_DEPLOYED} LEFT JOIN scored USING (ticker, model_id)
), challengers AS (
    SELECT ticker, model_id AS challenger_id, rmse AS challenger_rmse FROM scored ANTI JOIN {_DEPLOYED} USING (model_id)
    QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY rmse, model_id) = 1
)
SELECT ticker, champion_id, challenger_id, champion_rmse, challenger_rmse,
    if(
        challenger_id IS NOT NULL AND (champion_id IS NULL OR challenger_rmse < 0.95 * champion_rmse), 'deploy', 'keep'
    ) AS action,
    if(action = 'deploy', challenger_id, champion_id) AS live_id
FROM (SELECT DISTINCT ticker FROM model_versions)
LEFT JOIN champions USING (ticker) LEFT JOIN challengers USING (ticker)
"""

DATA_DRIFT = f"""
WITH wide AS (
    SELECT ticker, date < DATE '2024-01-01' AS early, close, volume::DOUBLE AS volume, daily_return
    FROM {returns(FINITE_BARS)}
), long AS (
    UNPIVOT wide ON close, volume, daily_return INTO NAME feature VALUE x
), periods AS (
    SELECT ticker, feature, min(x) FILTER (early) AS lo, max(x) FILTER (early) AS hi,
        count(*) FILTER (early) AS n_base, count(*) FILTER (NOT early) AS n_current,
        avg(x) FILTER (NOT early) - avg(x) FILTER (early) AS mean_shift,
        stddev_samp(x) FILTER (NOT early) - stddev_samp(x) FILTER (early) AS std_shift
    FROM long GROUP BY ALL HAVING hi > lo AND n_base >= 2 AND n_current >= 2
), shares AS (
    SELECT ticker, feature, n_base, n_current, mean_shift, std_shift, bucket,
        (count(*) FILTER (early AND own = bucket) + 0.5) / (n_base + 5) AS base_share,
        (count(*) FILTER (NOT early AND own = bucket) + 0.5) / (n_current + 5) AS current_share
    FROM (
        SELECT *, least(9, greatest(0, floor(10 * (x - lo) / (hi - lo)))) AS own, unnest(range(10)) AS bucket
        FROM long JOIN periods USING (ticker, feature)
    )
    GROUP BY ticker, feature, n_base, n_current, mean_shift, std_shift, bucket
)
SELECT ticker, feature, n_base, n_current, sum((current_share - base_share) * ln(current_share / base_share)) AS psi,
    mean_shift, std_shift, psi > 0.2 AS drifted
FROM shares GROUP BY ticker, feature, n_base, n_current, mean_shift, std_shift
"""

EXACT_DRIFT_DISTANCE = f"""
WITH wide AS (
    SELECT date_trunc('month', date)::DATE AS own_month, volume::DOUBLE AS volume, daily_return
    FROM {returns(POSITIVE_BARS)}
), long AS (
    UNPIVOT wide ON volume, daily_return INTO NAME feature VALUE x
), compared AS (
    SELECT feature, month_start, x, own_month <> month_start AS early
    FROM long JOIN (
        SELECT DISTINCT feature, own_month AS month_start FROM long WHERE own_month >= DATE '2024-01-01'
    ) USING (feature)
    WHERE own_month < DATE '2024-01-01' OR own_month = month_start
), gaps AS (
    SELECT feature, month_start, count(*) FILTER (early) OVER whole AS n_base,
        count(*) FILTER (NOT early) OVER whole AS n_month,
        count(*) FILTER (early) OVER up_to / n_base - count(*) FILTER (NOT early) OVER up_to / n_month AS gap
    FROM compared WINDOW whole AS (PARTITION BY feature, month_start), up_to AS (whole ORDER BY x)
)
SELECT feature, month_start, n_base, n_month, max(abs(gap)) AS distance FROM gaps WHERE n_base > 0 GROUP BY ALL
"""

MODEL_DRIFT = f"""
WITH errors AS (
    SELECT ticker, date, (close - lag(close) OVER ({DATE_WINDOW_SPEC})) ^ 2 AS squared FROM {FINITE_BARS}
), rolling AS (
    SELECT ticker, date, sqrt(avg(squared) {trailing(20)}) AS rolling_rmse,
        sqrt(avg(squared) FILTER (date < DATE '2024-01-01') OVER (PARTITION BY ticker)) AS base_rmse
    FROM errors QUALIFY date >= DATE '2024-01-01' AND row_number() OVER ({DATE_WINDOW_SPEC}) > 20
)
SELECT *, rolling_rmse / nullif(base_rmse, 0) AS ratio, coalesce(ratio > 1.5, false) AS drifted FROM rolling
"""

_VALID_LINEAR_MODELS = """(
    SELECT * FROM model_versions
    WHERE family = 'linear' AND isfinite(intercept) AND len(weights) = 60
        AND len(list_filter(weights, lambda weight: isfinite(weight))) = 60
)"""

MODEL_BACKTEST = f"""
WITH RECURSIVE origins AS (
    SELECT ticker, date, close, list_reverse(list(close) OVER ({DATE_WINDOW_SPEC} ROWS 59 PRECEDING)) AS closes,
        list(close) OVER ({DATE_WINDOW_SPEC} ROWS BETWEEN 1 FOLLOWING AND 5 FOLLOWING) AS actuals
    FROM {FINITE_BARS} QUALIFY len(closes) = 60 AND len(actuals) = 5
), models AS {_VALID_LINEAR_MODELS}, ahead AS (
    SELECT model_id, 0 AS horizon, close, closes, actuals
    FROM origins JOIN models USING (ticker) WHERE date >= trained_at::DATE
    UNION ALL
    SELECT model_id, horizon + 1, close,
        list_prepend(intercept + list_dot_product(weights, closes[:60]), closes), actuals
    FROM ahead JOIN models USING (model_id) WHERE horizon < 5
)
SELECT model_id, horizon, ticker, count(close) AS n_origins, sqrt(avg((closes[1] - actuals[horizon]) ^ 2)) AS rmse,
    sqrt(avg((close - actuals[horizon]) ^ 2)) AS naive_rmse
FROM (SELECT model_id, ticker, unnest([1, 2, 3, 4, 5]) AS horizon FROM models) LEFT JOIN ahead USING (model_id, horizon)
GROUP BY ALL
"""

_RECURSIVE_FORECAST_CTE = f"""WITH RECURSIVE past AS (
    SELECT ticker, 1 - row_number() OVER (PARTITION BY ticker ORDER BY date DESC) AS step, date, close
    FROM {FINITE_BARS} QUALIFY step > -60
), models AS {_VALID_LINEAR_MODELS}, ahead AS (
    SELECT model_id, 0 AS step, max(date) AS as_of, list(close ORDER BY date DESC) AS closes
    FROM past JOIN models USING (ticker) GROUP BY model_id HAVING count(*) = 60
    UNION ALL
    SELECT model_id, step + 1, as_of, list_prepend(intercept + list_dot_product(weights, closes[:60]), closes)
    FROM ahead JOIN models USING (model_id) WHERE step < 5
)"""

DASHBOARD_FEED = f"""
{_RECURSIVE_FORECAST_CTE}, live AS (
    SELECT ticker, model_id FROM models WHERE deployed_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY deployed_at DESC, model_id DESC) = 1
)
SELECT ticker, step::INTEGER AS step, date, close, NULL::BIGINT AS model_id FROM past
UNION ALL
SELECT ticker, step, {trading_days("as_of + 1", "as_of + 60")}[step], closes[1], model_id
FROM ahead JOIN live USING (model_id), {HOLIDAYS} WHERE step > 0
"""

FORECAST_LOG_APPEND = f"""
{_RECURSIVE_FORECAST_CTE}
SELECT epoch_ns({RUN_TIME}) + row_number() OVER (ORDER BY model_id) - 1 AS forecast_id,
    ticker, model_id, as_of, {RUN_TIME} AS made_at, list_reverse(closes[:5]) AS predicted
FROM ahead JOIN models USING (model_id) ANTI JOIN forecasts USING (ticker, model_id, as_of) WHERE step = 5
"""

RUN_STEP_HEALTH = f"""
WITH timed AS (
    SELECT *,
        CASE WHEN lag(status) OVER tries = 'Started' THEN epoch(logged_at - lag(logged_at) OVER tries) END AS took
    FROM {_EVENTS} WINDOW tries AS (PARTITION BY run_id, step, ticker ORDER BY logged_at, event_id)
)
SELECT logged_at::DATE AS log_date, step, count(*) FILTER (status = 'Success') AS n_success,
    count(*) FILTER (status = 'Empty') AS n_empty, count(*) FILTER (status = 'Failed') AS n_failed,
    sum(coalesce(n_rows, 0))::BIGINT AS n_rows, median(took) AS median_seconds, max(took) AS max_seconds
FROM timed WHERE status IN ('Success', 'Empty', 'Failed') GROUP BY ALL
"""

RUN_RESUME_POINTS = f"""
WITH ends AS (
    SELECT run_id, step, ticker, last(status ORDER BY logged_at, event_id) AS last_status, max(logged_at) AS last_at,
        count(*) FILTER (status = 'Started') AS n_starts,
        last(message ORDER BY logged_at, event_id) FILTER (status = 'Failed') AS last_error
    FROM {_EVENTS} GROUP BY ALL
)
SELECT run_id, step, ticker, if(last_status = 'Started', 'interrupted', 'failed') AS state,
    last_at, n_starts, last_error,
    NOT EXISTS (
        SELECT 1 FROM run_events
        WHERE step = ends.step AND ticker = ends.ticker AND status IN ('Success', 'Empty') AND logged_at > last_at
    ) AS still_due
FROM ends WHERE last_status IN ('Started', 'Failed')
"""
