"""DuckDB reference SQL for `barflow.queries.indicators`."""

from barflow.queries.sql_parts import (
    DATE_WINDOW_SPEC,
    FINITE_BARS,
    HOURLY_BARS,
    TRADES,
    ema,
    features,
    returns,
    trade_bars,
    trailing,
)

_TRADE_WINDOW_SPEC = "PARTITION BY ticker ORDER BY ts, tick_id"

EMA_ANY_SPAN = f"""
SELECT * FROM (SELECT ticker, date FROM stored_bars)
LEFT JOIN (
    SELECT ticker, date, {ema("close", 2)} AS ema_close_2, {ema("close", 50)} AS ema_close_50,
        {ema("close", 200)} AS ema_close_200
    FROM {FINITE_BARS}
) USING (ticker, date)
LEFT JOIN (
    SELECT ticker, date, {ema("high", 10)} AS ema_high_10 FROM stored_bars WHERE isfinite(high)
) USING (ticker, date)
LEFT JOIN (
    SELECT ticker, date, {ema("volume", 10)} AS ema_volume_10 FROM stored_bars WHERE volume IS NOT NULL
) USING (ticker, date)
"""

MOVING_AVERAGES = f"""
SELECT ticker, date, close, avg(close) {trailing(5)} AS SMA_5, avg(close) {trailing(10)} AS SMA_10,
    avg(close) {trailing(50)} AS SMA_50, avg(close) {trailing(200)} AS SMA_200
FROM {FINITE_BARS}
"""


def _smoothed(values: str) -> str:
    return f"list_reduce({values}[16:], lambda average, x: (13 * average + x) / 14, list_avg({values}[2:15]))"


RSI_14 = f"""
WITH changes AS (
    SELECT ticker, date, close - lag(close) OVER ({DATE_WINDOW_SPEC}) AS change FROM {FINITE_BARS}
), history AS (
    SELECT ticker, date, list(greatest(change, 0)) OVER so_far AS gains,
        list(greatest(-change, 0)) OVER so_far AS losses
    FROM changes WINDOW so_far AS ({DATE_WINDOW_SPEC} ROWS UNBOUNDED PRECEDING)
), strengths AS (
    SELECT ticker, date, len(gains) AS n, list_sum(gains[-14:]) AS gain, list_sum(losses[-14:]) AS loss,
        {_smoothed("gains")} AS smooth_gain, {_smoothed("losses")} AS smooth_loss
    FROM history
)
SELECT ticker, date, CASE WHEN n > 14 THEN 100 * gain / nullif(gain + loss, 0) END AS RSI_14,
    CASE WHEN n > 14 THEN 100 * smooth_gain / nullif(smooth_gain + smooth_loss, 0) END AS RSI_14_smoothed
FROM strengths
"""

DAILY_RETURN = f"""
SELECT ticker, date, daily_return, stddev_samp(daily_return) {trailing(20)} AS volatility_20 FROM {returns(FINITE_BARS)}
"""

INDICATOR_TABLE = f"""
SELECT * FROM {features("stored_bars")}
JOIN ({MOVING_AVERAGES}) USING (ticker, date, close)
JOIN ({DAILY_RETURN}) USING (ticker, date)
JOIN ({RSI_14}) USING (ticker, date)
"""

INDICATOR_SIGNALS = f"""
WITH conditions AS (
    SELECT ticker, date, close, unnest(['macd_up', 'macd_down', 'above_band', 'below_band']) AS signal,
        unnest([MACD > 1e-6, MACD < -1e-6, close > Upper_Band + 1e-6, close < Lower_Band - 1e-6]) AS holds
    FROM {features("stored_bars")}
)
SELECT ticker, date, signal, close FROM conditions
QUALIFY holds AND lag(holds) OVER (PARTITION BY ticker, signal ORDER BY date) IS NOT TRUE
"""

TICKS_TO_DAILY_BARS = f"SELECT * FROM {trade_bars('ts::DATE', 'date')}"

HOURLY_FEATURES = f"SELECT * FROM {features(HOURLY_BARS, 'hour_start')}"

TICK_EMA_MACD = f"""
SELECT *, EMA_12 - EMA_26 AS MACD FROM (
    SELECT tick_id, ticker, ts, price, {ema("price", 10, _TRADE_WINDOW_SPEC)} AS EMA_10,
        {ema("price", 12, _TRADE_WINDOW_SPEC)} AS EMA_12, {ema("price", 26, _TRADE_WINDOW_SPEC)} AS EMA_26
    FROM {TRADES}
)
"""

TICK_BOLLINGER = f"""
SELECT tick_id, ticker, ts, avg(price) {trailing(20, _TRADE_WINDOW_SPEC)} AS SMA_20,
    stddev_samp(price) {trailing(20, _TRADE_WINDOW_SPEC)} AS STD_20, SMA_20 + 2 * STD_20 AS Upper_Band,
    SMA_20 - 2 * STD_20 AS Lower_Band, lag(shares) OVER ({_TRADE_WINDOW_SPEC}) AS Prev_Volume,
    100 * (shares - Prev_Volume) / Prev_Volume AS Volume_Change_Perc
FROM {TRADES}
"""

# The exact values that `approx_latest_ema` approximates.
EXACT_LATEST_EMA = f"""
SELECT ticker, date, close, EMA_10, EMA_12, EMA_26, max(abs(close)) OVER (PARTITION BY ticker) AS greatest_close
FROM {features("stored_bars")} QUALIFY date = max(date) OVER (PARTITION BY ticker)
"""
