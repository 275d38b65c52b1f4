"""DuckDB reference queries for `barflow.queries.streams`, run as a single batch over the full input."""

from barflow.queries.sql_parts import (
    BAR_COLUMNS,
    HAS_VALUES,
    HOLIDAYS,
    HOURLY_BARS,
    features,
    select_keyed_downloads,
    trading_days,
    winners,
)

STREAM_BAR_INGEST = f"""
SELECT {BAR_COLUMNS}, arrival_id FROM {winners("feed_bars", where="fetched_at::DATE > date")}
ANTI JOIN stored_bars USING (ticker, date)
"""

STREAM_BAR_UPSERT = f"""
SELECT {BAR_COLUMNS}, arrival_id, min(fetched_at) OVER bar AS first_fetched_at, max(fetched_at) OVER bar AS last_fetched_at
FROM {select_keyed_downloads("feed_bars")} WINDOW bar AS (PARTITION BY ticker, date) QUALIFY arrival_id = max(arrival_id) OVER bar
"""

STREAM_FEATURES = f"""
WITH accepted AS (
    SELECT * FROM {select_keyed_downloads("feed_bars")} WHERE isfinite(close) AND fetched_at::DATE > date
    WINDOW earlier AS (PARTITION BY ticker ORDER BY arrival_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
    QUALIFY coalesce(date > max(date) OVER earlier, true)
)
SELECT * FROM {features("accepted")}
"""

STREAM_LAST_60_DAYS = f"""
WITH latest AS (
    SELECT * FROM {winners("history_bars", "arrival_id DESC", "isfinite(close)")}
    QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY date DESC) <= 60
)
SELECT ticker, min(date) AS first_date, max(date) AS last_date, count(*)::INTEGER AS n_bars,
    list(close ORDER BY date) AS closes, count(*) = 60 AS ready
FROM latest GROUP BY ticker
"""

STREAM_HOURLY_BARS = f"SELECT * FROM {HOURLY_BARS}"

STREAM_QUALITY_MONITOR = f"""
WITH judged AS (
    SELECT DISTINCT arrival_id, fetched_at::DATE AS fetch_date, ts::DATE AS date,
        CASE
            WHEN ts IS NULL OR coalesce(trim(ticker, ' '), '') = '' THEN 'key'
            WHEN NOT {HAS_VALUES} THEN 'value'
            WHEN high < low OR close < low OR close > high OR volume <= 0 THEN 'implausible'
            ELSE 'valid'
        END AS verdict
    FROM feed_bars
)
SELECT fetch_date, count(*) AS n_rows, count(*) FILTER (verdict = 'key') AS n_missing_key,
    count(*) FILTER (verdict = 'value') AS n_missing_value, count(*) FILTER (verdict = 'implausible') AS n_implausible,
    count(*) FILTER (verdict = 'valid') AS n_valid,
    count(*) FILTER (verdict = 'valid' AND date >= fetch_date) AS n_unfinished,
    count(*) FILTER (verdict = 'valid' AND date < fetch_date - 4) AS n_late
FROM judged GROUP BY fetch_date
"""

STREAM_FORECAST_ERRORS = f"""
WITH predictions AS (
    SELECT forecast_id, horizon, ticker, model_id, {trading_days("as_of + 1", "as_of + 60")}[horizon] AS target_date,
        predicted[horizon] AS prediction
    FROM (SELECT DISTINCT *, unnest([1, 2, 3, 4, 5]) AS horizon FROM forecasts), {HOLIDAYS}
)
SELECT predictions.*, close AS actual, prediction - close AS error
FROM predictions JOIN stored_bars ON stored_bars.ticker = predictions.ticker AND date = target_date
WHERE isfinite(prediction) AND isfinite(close)
"""
