"""DuckDB reference SQL for `barflow.queries.exploration`. `EXACT_` queries are ground truth for approximate ones."""

from barflow.queries.sql_parts import (
    DATE_WINDOW_SPEC,
    FINITE_BARS,
    LIST_ENTRIES,
    POSITIVE_BARS,
    features,
    pearson,
    returns,
)

_RETURNS = f"(SELECT ticker, date, daily_return AS r FROM {returns(POSITIVE_BARS)} WHERE daily_return IS NOT NULL)"

EDA_SUMMARY = f"""
SELECT * FROM (
    SELECT ticker, count(*) AS n_rows, count(*) FILTER (isfinite(close)) AS n_closes FROM stored_bars GROUP BY ticker
) LEFT JOIN (
    SELECT ticker, min(date) AS first_date, max(date) AS last_date, min(close) AS min_close, max(close) AS max_close,
        avg(close) AS mean_close, stddev_samp(close) AS std_close, median(close) AS median_close
    FROM {FINITE_BARS} GROUP BY ticker
) USING (ticker)
"""

RETURN_DISTRIBUTION = f"""
WITH centred AS (
    SELECT ticker, year(date)::INTEGER AS year, r, r - avg(r) OVER (PARTITION BY ticker, year(date)) AS d
    FROM {_RETURNS}
)
SELECT ticker, year, count(*) AS n_returns, avg(r) AS mean_return, stddev_samp(r) AS std_return, min(r) AS min_return,
    max(r) AS max_return, count(*) FILTER (r > 0) / count(*) AS up_share,
    CASE WHEN avg(d ^ 2) >= 1e-18 THEN avg(d ^ 3) / avg(d ^ 2) ^ 1.5 END AS skewness,
    CASE WHEN avg(d ^ 2) >= 1e-18 THEN avg(d ^ 4) / avg(d ^ 2) ^ 2 - 3 END AS excess_kurtosis
FROM centred GROUP BY ticker, year
"""

PERIOD_BARS = """
WITH rolled AS (
    SELECT ticker, period, date_trunc(period, date)::DATE AS period_start, first(open ORDER BY date) AS open,
        max(high) AS high, min(low) AS low, last(close ORDER BY date) AS close, sum(volume)::BIGINT AS volume,
        count(*) AS n_bars
    FROM (SELECT *, unnest(['week', 'month', 'year']) AS period FROM stored_bars)
    WHERE isfinite(open) AND isfinite(high) AND isfinite(low) AND isfinite(close)
    GROUP BY ALL
)
SELECT *, close / nullif(lag(close) OVER (PARTITION BY ticker, period ORDER BY period_start), 0) - 1 AS period_return
FROM rolled
"""

FEATURE_TARGET_CORRELATION = f"""
WITH wide AS (
    SELECT ticker, lead(close) OVER ({DATE_WINDOW_SPEC}) / close - 1 AS target,
        COLUMNS(* EXCLUDE (ticker, date, close, volume))::DOUBLE
    FROM {features(POSITIVE_BARS)}
)
SELECT ticker, feature, count(*) AS n_rows, {pearson("x", "target")} AS correlation
FROM (UNPIVOT wide ON COLUMNS(* EXCLUDE (ticker, target)) INTO NAME feature VALUE x)
WHERE target IS NOT NULL GROUP BY ticker, feature HAVING n_rows >= 20
"""

LIST_RETURN_CORRELATIONS = f"""
WITH listed AS (SELECT * FROM (SELECT DISTINCT file_id, ticker FROM {LIST_ENTRIES}) JOIN {_RETURNS} USING (ticker))
SELECT file_id, a.ticker AS ticker_a, b.ticker AS ticker_b, count(*) AS n_days, {pearson("a.r", "b.r")} AS correlation
FROM listed AS a JOIN listed AS b USING (file_id, date)
WHERE a.ticker < b.ticker GROUP BY ALL HAVING n_days >= 20
"""

EXACT_CORRELATED_PAIRS = f"""
WITH recent AS (SELECT ticker, date, greatest(-0.2, least(r, 0.2)) AS r FROM {_RETURNS} WHERE date >= DATE '2024-01-01')
SELECT a.ticker AS ticker_a, b.ticker AS ticker_b, count(*) AS n_days, {pearson("a.r", "b.r")} AS correlation
FROM recent AS a JOIN recent AS b USING (date)
WHERE a.ticker < b.ticker GROUP BY ALL HAVING n_days >= 60 AND correlation >= 0.8
"""

EXACT_SORTED_MEASURES = f"""
WITH wide AS (SELECT year(date) AS year, close, volume::DOUBLE AS volume, daily_return FROM {returns(POSITIVE_BARS)})
SELECT year, measure, list(x ORDER BY x) AS ascending
FROM (UNPIVOT wide ON close, volume, daily_return INTO NAME measure VALUE x) GROUP BY ALL
"""

EXACT_DOWNLOAD_COVERAGE = """
WITH downloads AS (
    SELECT upper(trim(ticker, ' ')) AS ticker, ts::DATE AS date, strftime(ts, '%Y-%m') AS month
    FROM (SELECT ticker, ts FROM history_bars UNION ALL SELECT ticker, ts FROM feed_bars)
    WHERE trim(ticker, ' ') <> '' AND ts IS NOT NULL
)
SELECT coalesce(month, 'all') AS month, count(*) AS n_rows, count(DISTINCT ticker) AS n_tickers,
    count(DISTINCT (ticker, date)) AS n_bars
FROM downloads GROUP BY ROLLUP (downloads.month) HAVING n_rows > 0
"""
