"""DuckDB reference SQL for `barflow.queries.features`."""

from barflow.queries.sql_parts import (
    BAR_COLUMNS,
    EARLY_BARS,
    INCREMENTAL_BARS,
    LISTED_TICKERS,
    features,
)

ALL_FEATURES = f"SELECT * FROM {features('stored_bars')}"

FEATURE_APPEND = f"""
WITH first_run AS {features(EARLY_BARS)}
SELECT * FROM first_run UNION ALL {ALL_FEATURES} ANTI JOIN first_run USING (ticker, date)
"""

FEATURE_REFRESH = f"""
{ALL_FEATURES} AS fresh
WHERE date >= (
    SELECT min(date) FROM stored_bars
    WHERE ticker = fresh.ticker
        AND (created_at IS NULL OR created_at >= TIMESTAMP '2024-06-01' OR last_modified_at >= TIMESTAMP '2024-06-01')
)
"""

FEATURE_INCREMENT = f"""
SELECT *, CASE WHEN date < DATE '2024-01-01' THEN 1 WHEN date <= DATE '2024-05-31' THEN 2 ELSE 3 END AS batch
FROM {features("stored_bars")}
"""

DATABASE_FEATURE_UPDATE = f"{ALL_FEATURES} WHERE date >= DATE '2024-06-01'"

STALE_FEATURE_AUDIT = f"""
SELECT ticker, date, early.EMA_26 AS stored_ema_26, fresh.EMA_26 AS fresh_ema_26,
    early.SMA_20 AS stored_sma_20, fresh.SMA_20 AS fresh_sma_20
FROM {features(EARLY_BARS)} AS early JOIN {features("stored_bars")} AS fresh USING (ticker, date)
WHERE abs(stored_ema_26 - fresh_ema_26) > 1e-6 * abs(fresh_ema_26)
    OR abs(stored_sma_20 - fresh_sma_20) > 1e-6 * abs(fresh_sma_20)
"""

RUN_LOG_APPEND = f"""
WITH seen AS (
    SELECT 1 AS run_id, ticker, isfinite(close) AS written FROM {EARLY_BARS}
    UNION ALL
    SELECT 2, ticker, isfinite(close) AND (created_at IS NULL OR created_at >= TIMESTAMP '2024-06-01') FROM stored_bars
), counted AS (
    SELECT run_id, ticker, count(seen.ticker) AS n_seen, count(*) FILTER (written) AS n_rows
    FROM (SELECT unnest([1, 2]) AS run_id, ticker FROM {LISTED_TICKERS}) LEFT JOIN seen USING (run_id, ticker)
    GROUP BY run_id, ticker
)
SELECT run_id::BIGINT AS run_id, 'features' AS step, ticker,
    CASE WHEN n_seen = 0 THEN 'Failed' WHEN n_rows = 0 THEN 'Empty' ELSE 'Success' END AS status, n_rows
FROM counted
"""

MORNING_RUN = f"""
WITH gained AS {INCREMENTAL_BARS}, all_bars AS (SELECT {BAR_COLUMNS} FROM stored_bars UNION ALL SELECT * FROM gained)
SELECT * FROM (SELECT ticker, date, open, high, low FROM gained) JOIN {features("all_bars")} USING (ticker, date)
"""
