"""DuckDB reference SQL for `barflow.queries.datasets`."""

from barflow.queries.sql_parts import (
    BAR_COLUMNS,
    DATE_WINDOW_SPEC,
    FINITE_BARS,
    LISTED_TICKERS,
    features,
    trailing,
    winners,
)

_HORIZON_WINDOW = f"OVER ({DATE_WINDOW_SPEC} ROWS BETWEEN 1 FOLLOWING AND 5 FOLLOWING)"

TRAINING_FRAME = f"""
SELECT * FROM (SELECT ticker, date, open, high, low FROM stored_bars WHERE ticker IN {LISTED_TICKERS})
JOIN {features("stored_bars")} USING (ticker, date)
"""

MISSING_TICKERS = f"""
WITH marked AS (
    SELECT ticker, date, coalesce(isfinite(close) AND created_at < TIMESTAMP '2024-06-16', false) AS joined
    FROM stored_bars
), counted AS (
    SELECT ticker, count(date) AS n_bars, count(*) FILTER (joined) AS n_joined, count(*) FILTER (NOT joined) AS n_lost,
        min(date) FILTER (NOT joined) AS first_lost
    FROM {LISTED_TICKERS} LEFT JOIN marked USING (ticker) GROUP BY ticker
)
SELECT ticker,
    CASE
        WHEN n_bars = 0 THEN 'no_bars' WHEN n_joined = 0 THEN 'no_features' WHEN n_lost > 0 THEN 'partial'
        ELSE 'complete'
    END AS status,
    n_bars, n_joined, n_lost, first_lost
FROM counted
"""

LAST_60_DAYS = f"""
SELECT {BAR_COLUMNS}, (row_number() OVER (PARTITION BY ticker ORDER BY date DESC))::INTEGER AS recency
FROM stored_bars WHERE ticker IN {LISTED_TICKERS} QUALIFY recency <= 60
"""

SEQUENCES_60_5 = f"""
SELECT ticker, date, max(date) {_HORIZON_WINDOW} AS target_end, list(close) {trailing(60)} AS inputs,
    list(close) {_HORIZON_WINDOW} AS targets
FROM {FINITE_BARS} QUALIFY len(inputs) = 60 AND len(targets) = 5
"""

FEATURE_SEQUENCES = f"""
SELECT ticker, date,
    CASE
        WHEN max(date) {_HORIZON_WINDOW} < DATE '2024-01-01' THEN 'train'
        WHEN min(date) {_HORIZON_WINDOW} >= DATE '2024-01-01' THEN 'validation'
    END AS split,
    list(close) {trailing(60)} AS closes, list(f.EMA_10) {trailing(60)} AS ema_10, list(f.MACD) {trailing(60)} AS macd,
    list(f.SMA_20) {trailing(60)} AS sma_20, list(close) {_HORIZON_WINDOW} AS targets
FROM {features("stored_bars")} AS f QUALIFY len(closes) = 60 AND len(targets) = 5 AND split IS NOT NULL
"""

SPLIT_ADJUSTED_BARS = f"""
WITH sound AS (
    SELECT *, lag(close) OVER ({DATE_WINDOW_SPEC}) AS previous FROM stored_bars
    WHERE isfinite(high) AND low > 0 AND open BETWEEN low AND high AND close BETWEEN low AND high
), ratios AS (
    SELECT *, CASE
        WHEN previous / open >= 1.8 THEN floor(previous / open + 0.5)
        WHEN open / previous >= 1.8 THEN 1 / floor(open / previous + 0.5)
        ELSE 1
    END AS split_ratio
    FROM sound
)
SELECT ticker, date, close, split_ratio,
    coalesce(product(split_ratio) OVER ({DATE_WINDOW_SPEC} ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING), 1) AS factor,
    open / factor AS adj_open, high / factor AS adj_high, low / factor AS adj_low, close / factor AS adj_close,
    volume * factor AS adj_volume
FROM ratios
"""

_IS_QUOTE = "fetched_at::DATE > date AND isfinite(close) AND isfinite(adj_close) AND close > 0 AND adj_close > 0"

ADJ_CLOSE_LOAD = f"""
WITH quotes AS (
    SELECT ticker, date, adj_close / close AS ratio FROM {winners("feed_bars", "arrival_id DESC", _IS_QUOTE)}
)
SELECT bars.ticker, bars.date, close, CASE WHEN isfinite(close) THEN close * coalesce(ratio, 1) END AS adj_close,
    coalesce(ratio, 1) AS factor, quotes.date AS factor_date
FROM stored_bars AS bars ASOF LEFT JOIN quotes ON quotes.ticker = bars.ticker AND bars.date <= quotes.date
"""
