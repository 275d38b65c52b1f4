"""DuckDB reference SQL for `barflow.queries.quality`."""

from barflow.queries.sql_parts import (
    DATE_WINDOW_SPEC,
    FINITE_BARS,
    HAS_VALUES,
    HOLIDAYS,
    POSITIVE_BARS,
    select_keyed_downloads,
    returns,
    trading_days,
    winners,
)

QUALITY_REPORT = f"""
WITH counts AS (
    SELECT ticker, count(*) AS n_rows,
        count(*) FILTER (ticker = '' OR ts IS NULL) AS missing_key,
        count(*) FILTER (NOT {HAS_VALUES}) AS missing_value,
        count(*) FILTER (isfinite(high) AND isfinite(low) AND high < low) AS high_below_low,
        count(*) FILTER (
            isfinite(high) AND isfinite(low) AND isfinite(close) AND (close < low OR close > high)
        ) AS close_outside_range,
        count(*) FILTER (volume <= 0) AS volume_not_positive,
        CASE WHEN ticker = '' THEN 0 ELSE count(ts) - count(DISTINCT ts::DATE) END AS duplicate_key
    FROM (SELECT * REPLACE (coalesce(upper(trim(ticker, ' ')), '') AS ticker) FROM history_bars)
    GROUP BY ticker
)
SELECT ticker, rule, n_bad, n_rows
FROM (UNPIVOT counts ON COLUMNS(* EXCLUDE (ticker, n_rows)) INTO NAME rule VALUE n_bad)
"""

_VALUE_VIOLATION = f"""CASE
    WHEN NOT {HAS_VALUES} THEN 'missing_value'
    WHEN high < low THEN 'high_below_low'
    WHEN close < low OR close > high THEN 'close_outside_range'
    WHEN volume <= 0 THEN 'volume_not_positive'
END"""

CLEAN_BAR_LOAD = f"""
WITH judged AS (
    SELECT arrival_id, ticker, ts::DATE AS date,
        if(ticker IS NULL OR ts IS NULL, 'missing_key', {_VALUE_VIOLATION}) AS fault
    FROM (SELECT DISTINCT * REPLACE (nullif(upper(trim(ticker, ' ')), '') AS ticker) FROM history_bars)
)
SELECT arrival_id, ticker, date,
    coalesce(fault, if(arrival_id = min(arrival_id) OVER same, 'clean', 'duplicate_key')) AS outcome
FROM judged WINDOW same AS (PARTITION BY ticker, date, fault)
"""

_IS_VALID_AND_FINALIZED = f"{_VALUE_VIOLATION} IS NULL AND fetched_at::DATE > date"

STORED_BAR_REPAIR = f"""
WITH judged AS (SELECT ticker, date, close, {_VALUE_VIOLATION} AS fault FROM stored_bars),
sound AS (SELECT * FROM judged WHERE fault IS NULL AND close > 0),
faulty AS (SELECT ticker, date, fault FROM judged WHERE fault IS NOT NULL),
neighbours AS (
    SELECT faulty.*, sound.date AS day, sound.close AS known
    FROM faulty ASOF JOIN sound ON sound.ticker = faulty.ticker AND faulty.date > sound.date
    UNION ALL
    SELECT faulty.*, sound.date, sound.close
    FROM faulty ASOF JOIN sound ON sound.ticker = faulty.ticker AND faulty.date < sound.date
), offers AS (
    SELECT * FROM {select_keyed_downloads("history_bars")} WHERE {_IS_VALID_AND_FINALIZED}
    QUALIFY row_number() OVER (PARTITION BY ticker, date, fetched_at ORDER BY arrival_id DESC) = 1
), fitting AS (
    SELECT offers.arrival_id FROM offers JOIN neighbours USING (ticker, date)
    LEFT JOIN offers AS seen ON seen.ticker = offers.ticker AND seen.date = day AND seen.fetched_at = offers.fetched_at
    GROUP BY ALL HAVING min(abs(offers.close / known - 1)) <= 0.2
        AND coalesce(max(abs(seen.close / known - 1)), 0) <= 0.001
), chosen AS (
    SELECT * FROM offers SEMI JOIN fitting USING (arrival_id)
    QUALIFY arrival_id = max(arrival_id) OVER (PARTITION BY ticker, date)
)
SELECT ticker, date, fault,
    CASE WHEN arrival_id IS NOT NULL THEN 'repaired' WHEN offered THEN 'needs_reload' ELSE 'no_download' END AS action,
    open, high, low, close, volume, arrival_id
FROM faulty LEFT JOIN chosen USING (ticker, date)
LEFT JOIN (SELECT DISTINCT ticker, date, true AS offered FROM offers) USING (ticker, date)
"""

HISTORY_RECONCILE = f"""
WITH fresh AS {winners("history_bars", "arrival_id DESC")}, compared AS (
    SELECT ticker, date, fresh.close AS new_close, known.close AS old_close,
        CASE
            WHEN fresh.ticker IS NULL THEN 'stored'
            WHEN known.ticker IS NULL THEN 'download'
            WHEN fresh.close IS NOT DISTINCT FROM known.close THEN 'same'
            ELSE 'changed'
        END AS kind
    FROM fresh FULL JOIN stored_bars AS known USING (ticker, date)
)
SELECT ticker, count(*) FILTER (kind = 'same') AS n_same, count(*) FILTER (kind = 'changed') AS n_changed,
    count(*) FILTER (kind = 'stored') AS n_only_stored, count(*) FILTER (kind = 'download') AS n_only_download,
    min(date) FILTER (kind = 'changed') AS first_changed, max(date) FILTER (kind = 'changed') AS last_changed,
    median(new_close / old_close) FILTER (
        kind = 'changed' AND isfinite(new_close) AND isfinite(old_close) AND new_close > 0 AND old_close > 0
    ) AS median_ratio
FROM compared WHERE ticker IN (SELECT ticker FROM fresh)
GROUP BY ticker
"""

BAR_REVISION_HISTORY = f"""
WITH marked AS (
    SELECT *, struct_pack(open, high, low, close, volume) AS bar, row_number() OVER arrivals AS place,
        count(*) OVER (PARTITION BY ticker, date) AS total
    FROM {select_keyed_downloads("feed_bars")} WINDOW arrivals AS (PARTITION BY ticker, date ORDER BY arrival_id)
    QUALIFY bar IS DISTINCT FROM lag(bar) OVER arrivals
)
SELECT ticker, date, (row_number() OVER versions)::INTEGER AS version, open, high, low, close, volume,
    fetched_at AS valid_from, lead(fetched_at) OVER versions AS valid_to,
    coalesce(lead(place) OVER versions, total + 1) - place AS n_arrivals
FROM marked WINDOW versions AS (PARTITION BY ticker, date ORDER BY arrival_id)
"""

CALENDAR_GAPS = f"""
WITH missed AS (
    SELECT ticker, {trading_days("previous + 1", "date")} AS days
    FROM (SELECT ticker, date, lag(date) OVER ({DATE_WINDOW_SPEC}) AS previous FROM {FINITE_BARS}), {HOLIDAYS}
)
SELECT ticker, days[1] AS gap_start, days[-1] AS gap_end, len(days) AS n_days FROM missed WHERE len(days) > 0
"""

PRICE_JUMP_OUTLIERS = f"""
WITH centred AS (
    SELECT *, daily_return - median(daily_return) OVER (PARTITION BY ticker) AS excess FROM {returns(POSITIVE_BARS)}
), scaled AS (
    SELECT *, median(abs(excess)) OVER (PARTITION BY ticker) AS deviation FROM centred
)
SELECT ticker, date, close, prev_close, daily_return, excess / deviation AS score
FROM scaled WHERE deviation >= 1e-9 AND abs(score) > 10
"""

FROZEN_PRICE_RUNS = f"""
WITH numbered AS (
    SELECT *, row_number() OVER ({DATE_WINDOW_SPEC}) - row_number() OVER (PARTITION BY ticker, close ORDER BY date) AS run
    FROM {FINITE_BARS}
)
SELECT ticker, min(date) AS start_date, max(date) AS end_date, close, count(*) AS n_bars,
    count(*) FILTER (volume = 0) AS n_idle
FROM numbered GROUP BY ticker, close, run HAVING n_bars >= 5
"""
