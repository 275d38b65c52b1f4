"""Shared DuckDB SQL fragments for the reference queries in the `_sql` modules.

The queries favour a direct implementation of each definition over performance, and share no code with the operators.
"""

RUN_TIME = "TIMESTAMP '2024-07-01 12:00:00'"
AUDIT_COLUMNS = f"{RUN_TIME} AS created_at, {RUN_TIME} AS last_modified_at"
BAR_COLUMNS = "ticker, date, open, high, low, close, volume"
DATE_WINDOW_SPEC = "PARTITION BY ticker ORDER BY date"

LISTED_TICKERS = "(SELECT DISTINCT upper(trim(ticker, ' ')) AS ticker FROM watchlist WHERE trim(ticker, ' ') <> '')"
LATEST_BAR_DATES = f"(SELECT ticker, max(date) AS latest FROM {LISTED_TICKERS} LEFT JOIN stored_bars USING (ticker) GROUP BY ticker)"

FINITE_BARS = "(SELECT * FROM stored_bars WHERE isfinite(close))"
POSITIVE_BARS = "(SELECT * FROM stored_bars WHERE isfinite(close) AND close > 0)"
EARLY_BARS = "(SELECT * FROM stored_bars WHERE created_at < TIMESTAMP '2024-06-01')"

HAS_VALUES = """coalesce(
    isfinite(open) AND isfinite(high) AND isfinite(low) AND isfinite(close) AND volume IS NOT NULL, false
)"""

TRADES = """(
    SELECT DISTINCT tick_id, ticker, ts, price, shares FROM trade_ticks
    WHERE ticker IS NOT NULL AND ts IS NOT NULL AND isfinite(price) AND price > 0 AND shares > 0
)"""

LIST_ENTRIES = """(
    SELECT file_id, entry.key AS name, upper(trim(entry.value ->> '$', ' ')) AS ticker
    FROM (SELECT file_id, json_extract(CASE WHEN json_valid(body) THEN body END, '$.ticker') AS list FROM ticker_files),
        json_each(list) AS entry
    WHERE json_type(list) = 'OBJECT' AND entry.type = 'VARCHAR'
)"""


def select_keyed_downloads(table: str) -> str:
    """Build a subquery for the distinct downloads that have a ticker and a date."""
    return f"""(
        SELECT DISTINCT * REPLACE (upper(trim(ticker, ' ')) AS ticker), ts::DATE AS date
        FROM {table} WHERE trim(ticker, ' ') <> '' AND ts IS NOT NULL
    )"""


def winners(table: str, order_by: str = "arrival_id", where: str = "true") -> str:
    """Build a subquery that deduplicates downloads by ticker and date, keeping the first row by `order_by`."""
    return f"""(
        SELECT * FROM {select_keyed_downloads(table)} WHERE {where}
        QUALIFY row_number() OVER (PARTITION BY ticker, date ORDER BY {order_by}) = 1
    )"""


INCREMENTAL_BARS = f"""(
    SELECT {BAR_COLUMNS} FROM {winners("feed_bars")} JOIN {LATEST_BAR_DATES} USING (ticker)
    WHERE date > latest AND date < DATE '2024-07-01'
    UNION ALL
    SELECT {BAR_COLUMNS} FROM {winners("history_bars")} JOIN {LATEST_BAR_DATES} USING (ticker) WHERE latest IS NULL
)"""


def trailing(window_size: int, window_spec: str = DATE_WINDOW_SPEC) -> str:
    return f"OVER ({window_spec} ROWS {window_size - 1} PRECEDING)"


def ema(expression: str, span: int, window_spec: str = DATE_WINDOW_SPEC) -> str:
    """Build an exponential moving average expression, recomputed from the start of the series for every row."""
    running_values = (
        f"list({expression}::DOUBLE) OVER ({window_spec} ROWS UNBOUNDED PRECEDING)"
    )
    return f"list_reduce({running_values}, lambda average, x: average + (x - average) * 2 / {span + 1})"


def features(bars: str, time_col: str = "date") -> str:
    """Build a subquery that computes the feature table from `bars`."""
    window_spec = f"PARTITION BY ticker ORDER BY {time_col}"
    return f"""(
        SELECT ticker, {time_col}, close, volume, EMA_10, EMA_12, EMA_26, EMA_12 - EMA_26 AS MACD, SMA_20, STD_20,
            SMA_20 + 2 * STD_20 AS Upper_Band, SMA_20 - 2 * STD_20 AS Lower_Band, Prev_Volume,
            100 * (volume - Prev_Volume) / nullif(Prev_Volume, 0) AS Volume_Change_Perc
        FROM (
            SELECT *, {ema("close", 10, window_spec)} AS EMA_10, {ema("close", 12, window_spec)} AS EMA_12,
                {ema("close", 26, window_spec)} AS EMA_26, avg(close) {trailing(20, window_spec)} AS SMA_20,
                list_stddev_samp(list(close) {trailing(20, window_spec)}) AS STD_20,
                lag(volume) OVER ({window_spec}) AS Prev_Volume
            FROM {bars} WHERE isfinite(close)
        )
    )"""


def returns(bars: str) -> str:
    """Build a subquery that adds the previous close and daily return to `bars`."""
    return f"""(
        SELECT *, lag(close) OVER ({DATE_WINDOW_SPEC}) AS prev_close, close / nullif(prev_close, 0) - 1 AS daily_return
        FROM {bars}
    )"""


def trade_bars(interval_expr: str, alias: str) -> str:
    return f"""(
        SELECT ticker, {interval_expr} AS {alias}, first(price ORDER BY ts, tick_id) AS open, max(price) AS high,
            min(price) AS low, last(price ORDER BY ts, tick_id) AS close, sum(shares)::BIGINT AS volume,
            count(*) AS n_ticks
        FROM {TRADES} GROUP BY ALL
    )"""


HOURLY_BARS = trade_bars("date_trunc('hour', ts)", "hour_start")


def trading_days(start: str, end: str) -> str:
    """Build an expression listing the trading days in [`start`, `end`). Requires `HOLIDAYS` in the FROM clause."""
    return f"""list_filter(
        range({start}, {end}, INTERVAL 1 DAY)::DATE[], lambda d: isodow(d) <= 5 AND NOT list_contains(holidays, d)
    )"""


HOLIDAYS = "(SELECT coalesce(list(closed_on), []) AS holidays FROM market_holidays)"


def pearson(left: str, right: str) -> str:
    """Build a Pearson correlation expression that is null if either input is constant."""
    return f"CASE WHEN min({left}) < max({left}) AND min({right}) < max({right}) THEN corr({left}, {right}) END"
