"""DuckDB reference SQL for `barflow.queries.loading`."""

from barflow.queries.sql_parts import (
    BAR_COLUMNS,
    INCREMENTAL_BARS,
    HOLIDAYS,
    LATEST_BAR_DATES,
    LIST_ENTRIES,
    LISTED_TICKERS,
    RUN_TIME,
    AUDIT_COLUMNS,
    select_keyed_downloads,
    trading_days,
    winners,
)

FULL_HISTORY_LOAD = f"SELECT {BAR_COLUMNS}, {AUDIT_COLUMNS} FROM {winners('history_bars')} WHERE ticker IN {LISTED_TICKERS}"

TICKER_RELOAD = f"""
WITH newest AS (
    SELECT * FROM {select_keyed_downloads("history_bars")} WHERE ticker IN {LISTED_TICKERS}
    QUALIFY fetched_at = max(fetched_at) OVER (PARTITION BY ticker)
)
SELECT {BAR_COLUMNS}, {AUDIT_COLUMNS} FROM newest QUALIFY row_number() OVER (PARTITION BY ticker, date ORDER BY arrival_id) = 1
UNION ALL
SELECT * FROM stored_bars ANTI JOIN newest USING (ticker)
"""

DAILY_BAR_APPEND = f"SELECT * FROM stored_bars UNION ALL SELECT *, {AUDIT_COLUMNS} FROM {INCREMENTAL_BARS}"

INGEST_STATUS = f"""
SELECT ticker, CASE WHEN latest IS NULL THEN 'Failed' WHEN count(date) > 0 THEN 'Success' ELSE 'Empty' END AS status,
    count(date) AS n_new, latest AS latest_before, coalesce(max(date), latest) AS latest_after
FROM {LATEST_BAR_DATES} LEFT JOIN {INCREMENTAL_BARS} USING (ticker)
GROUP BY ticker, latest
"""

NEXT_FETCH_RANGE = f"""
WITH ranges AS (
    SELECT ticker, latest AS latest_date, latest + 1 AS start_date,
        CASE WHEN latest IS NOT NULL THEN greatest(latest + 1, DATE '2024-07-01') END AS end_date
    FROM {LATEST_BAR_DATES}
)
SELECT ranges.*, len({trading_days("start_date", "end_date")}) AS days_due, latest_date IS NULL AS full_reload
FROM ranges, {HOLIDAYS}
"""

LISTED_RANGE_SCAN = f"""
SELECT arrival_id, {BAR_COLUMNS} FROM {select_keyed_downloads("history_bars")}
WHERE ticker IN {LISTED_TICKERS} AND date >= DATE '2023-07-05' AND date < DATE '2024-04-02'
"""

INSERT_IGNORE = f"SELECT {BAR_COLUMNS}, {AUDIT_COLUMNS} FROM {winners('history_bars')} ANTI JOIN stored_bars USING (ticker, date)"

UPSERT_STAMP = f"""
WITH changed AS (
    SELECT {BAR_COLUMNS} FROM {winners("feed_bars", "arrival_id DESC", "date < DATE '2024-07-01'")}
    EXCEPT
    SELECT {BAR_COLUMNS} FROM stored_bars
)
SELECT * FROM stored_bars ANTI JOIN changed USING (ticker, date)
UNION ALL
SELECT changed.*, CASE WHEN known.ticker IS NULL THEN {RUN_TIME} ELSE created_at END, {RUN_TIME}
FROM changed LEFT JOIN stored_bars AS known ON known.ticker = changed.ticker AND known.date = changed.date
"""

LATE_BAR_BACKFILL = f"""
SELECT {BAR_COLUMNS}, date < latest AS late
FROM {winners("feed_bars")} JOIN {LATEST_BAR_DATES} USING (ticker) ANTI JOIN stored_bars USING (ticker, date)
WHERE date >= latest + 1 - 30 AND date < DATE '2024-07-01'
"""

TICKER_LIST_LOAD = f"""
SELECT file_id, ticker, min(name::INTEGER) AS idx, count(*) AS n_entries
FROM {LIST_ENTRIES} WHERE regexp_full_match(name, '[0-9]{{1,9}}') AND ticker <> ''
GROUP BY ALL
"""

CSV_BAR_LOAD = r"""
WITH files AS (
    SELECT file_id, upper(left(file_name, -length('_daily_stock_data.csv'))) AS ticker,
        regexp_split_to_array(content, '\r?\n') AS lines
    FROM csv_exports WHERE regexp_full_match(file_name, '.+_daily_stock_data\.csv')
), fields AS (
    SELECT file_id, ticker, generate_subscripts(lines, 1) AS line_no, string_split(unnest(lines), ',') AS f FROM files
)
SELECT ticker, try_cast(f[1] AS DATE) AS date, try_cast(f[2] AS DOUBLE) AS open, try_cast(f[3] AS DOUBLE) AS high,
    try_cast(f[4] AS DOUBLE) AS low, try_cast(f[5] AS DOUBLE) AS close, try_cast(f[6] AS BIGINT) AS volume, file_id
FROM fields
WHERE line_no > 1 AND len(f) = 6 AND regexp_full_match(f[1], '\d{4}-\d{2}-\d{2}') AND date >= DATE '0001-01-01'
    AND list_bool_and([regexp_full_match(price, '(-?\d+(\.\d+)?)?') FOR price IN f[2:5]])
    AND regexp_full_match(f[6], '(-?\d{1,18})?')
QUALIFY row_number() OVER (PARTITION BY ticker, date ORDER BY file_id, line_no) = 1
"""

PER_TICKER_EXPORT = """
SELECT stem || '_daily_stock_data' AS source_table, stem || '_daily_stock_data_last_modified_trigger' AS trigger_name,
    stem || '_features_data' AS feature_table, count(*) AS n_rows, min(date) AS first_date, max(date) AS last_date
FROM (SELECT lower(ticker) AS stem, date FROM stored_bars)
GROUP BY stem
"""
