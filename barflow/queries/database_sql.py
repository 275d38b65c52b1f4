"""DuckDB reference SQL for `barflow.queries.database`."""

from barflow.queries.loading_sql import DAILY_BAR_APPEND, TICKER_RELOAD
from barflow.queries.operations_sql import MODEL_SCORES
from barflow.queries.sql_parts import BAR_COLUMNS, LISTED_TICKERS, RUN_TIME, winners

_IS_FINALIZED = "date < DATE '2024-07-01'"
_RUN_TIME_PLUS_ONE_HOUR = "TIMESTAMP '2024-07-01 13:00:00'"


def _finite_or_null(expr: str) -> str:
    return f"CASE WHEN isfinite({expr}) THEN {expr} END"


def _with_finite_prices(bars_sql: str) -> str:
    price_exprs = ", ".join(
        f"{_finite_or_null(column)} AS {column}"
        for column in ("open", "high", "low", "close")
    )
    return f"SELECT * REPLACE ({price_exprs}) FROM ({bars_sql})"


DATABASE_BAR_LOAD = _with_finite_prices(f"""
WITH reloaded AS ({TICKER_RELOAD})
SELECT * FROM reloaded
UNION ALL
SELECT {BAR_COLUMNS}, {_RUN_TIME_PLUS_ONE_HOUR}, {_RUN_TIME_PLUS_ONE_HOUR}
FROM {winners("feed_bars", where=_IS_FINALIZED)} ANTI JOIN reloaded USING (ticker, date) WHERE ticker IN {LISTED_TICKERS}
""")

DATABASE_BAR_APPEND = _with_finite_prices(DAILY_BAR_APPEND)

DATABASE_BAR_UPSERT = f"""
WITH known AS ({_with_finite_prices("FROM stored_bars")}), changed AS (
    SELECT {BAR_COLUMNS} FROM ({_with_finite_prices(winners("feed_bars", "arrival_id DESC", _IS_FINALIZED))})
    EXCEPT
    SELECT {BAR_COLUMNS} FROM known
)
SELECT * FROM known ANTI JOIN changed USING (ticker, date)
UNION ALL
SELECT changed.*, CASE WHEN known.ticker IS NULL THEN {RUN_TIME} ELSE created_at END, {RUN_TIME}
FROM changed LEFT JOIN known ON known.ticker = changed.ticker AND known.date = changed.date
"""

DATABASE_MODEL_STORE = f"""
SELECT model_id, ticker, family, trained_at, deployed_at, params.units, {_finite_or_null("params.dropout")} AS dropout,
    {_finite_or_null("params.learning_rate")} AS learning_rate, {_finite_or_null("intercept")} AS intercept,
    [{_finite_or_null("weight")} FOR weight IN weights] AS weights, coalesce(n_pairs, 0) AS n_pairs, {_finite_or_null("rmse")} AS rmse
FROM model_versions LEFT JOIN ({MODEL_SCORES}) USING (ticker, model_id)
"""
