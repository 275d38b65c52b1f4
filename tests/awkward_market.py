"""A small market dataset of edge cases. All symbols, prices, files and log messages are synthetic test data.

Values are sampled from small pools so that ties, duplicates and all kinds of invalid data are common. Each table
that allows it is skewed, with one hot key holding a large share of the rows.
"""

import math
import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from barflow.queries.workspace import TABLES
from barflow.schemas import ADJUSTED_DOWNLOADS
from tests.support import INF, NAN, midnight

HOLIDAYS = [
    date(2024, 1, 1),
    date(2024, 6, 19),
    *(date(2024, 7, 1) + timedelta(days=n) for n in range(12)),
]
CALENDAR = [date(2023, 5, 1) + timedelta(days=n) for n in range(425)]
DAYS = [day for day in CALENDAR if day.weekday() < 5 and day not in HOLIDAYS]

INVALID_VALUES = [None, NAN, INF, -INF, 0.0, -3.0]
BOUNDARY_TIMESTAMPS = [
    datetime(2024, 5, 31, 23, 59, 59, 999999),
    datetime(2024, 6, 1),
    datetime(2024, 6, 16),
    None,
]
RAW_TICKERS = [
    "HOT",
    " hot ",
    "Twin",
    "NEW",
    "new ",
    "GONE",
    "AHEAD",
    "UNLISTED",
    "A-B.C",
    "lower",
    "\tHOT",
    "",
    "  ",
    None,
]


def _generate_random_walk(rng: random.Random, length: int, start: float) -> list[float]:
    closes = [start]
    for _ in range(length - 1):
        closes.append(closes[-1] * math.exp(rng.gauss(0, 0.02)))
    return closes


def _generate_stored_bars(rng: random.Random) -> list[dict]:
    n = len(DAYS)
    hot_closes = _generate_random_walk(rng, n, 50.0)
    histories = {
        "HOT": zip(DAYS, hot_closes),
        "TWIN": zip(DAYS, [close * (2 + rng.gauss(0, 0.004)) for close in hot_closes]),
        "ÜBER": list(
            zip(DAYS, [close * (3 + rng.gauss(0, 0.01)) for close in hot_closes])
        )[-90:],
        "A-B.C": [
            (day, rng.choice(INVALID_VALUES + [close * 100] + [close] * 60))
            for day, close in zip(DAYS, hot_closes[::-1])
        ],
        "^FLAT": zip(DAYS, [0.125] * n),
        "STEP": zip(DAYS, [8.0] * 171 + [9.0] * 60 + [7.0] * n),
        "PENNY": [
            bar
            for bar in zip(DAYS, _generate_random_walk(rng, n, 0.0004))
            if rng.random() < 0.8
        ],
        "DEAR": zip(DAYS[:-8], _generate_random_walk(rng, n, 480_000.0)),
        "GONE": zip(DAYS[:140], _generate_random_walk(rng, n, 20.0)),
        "AHEAD": [(date(2024, 6, 29), 5.0), (date(2024, 7, 20), 6.0)],
        "lower": zip(DAYS[-64:], _generate_random_walk(rng, n, 5.0)),
        "LOWER": zip(DAYS[-70:-5], _generate_random_walk(rng, n, 5.0)),
        "VOID": zip(DAYS[-30:], [None, NAN, INF] * 10),
        "ONE/../%": [(DAYS[100], 1.0)],
    }
    rows = []
    for ticker, history in histories.items():
        for day, close in history:
            price = close if close and math.isfinite(close) else 1.0
            on_time_ts = midnight(day) + timedelta(hours=30)
            rows.append(
                {
                    "ticker": ticker,
                    "date": day,
                    "open": rng.choice(INVALID_VALUES + [price] * 80),
                    "high": rng.choice(INVALID_VALUES + [price * 1.01] * 80),
                    "low": rng.choice(INVALID_VALUES + [price * 0.99] * 80),
                    "close": close,
                    "volume": rng.choice(
                        [None, 0, -1, 2**40] + [rng.randrange(1, 10_000)] * 30
                    ),
                    "created_at": rng.choice(BOUNDARY_TIMESTAMPS + [on_time_ts] * 150),
                    "last_modified_at": rng.choice(
                        BOUNDARY_TIMESTAMPS + [on_time_ts] * 150
                    ),
                }
            )
    return rows


def _generate_downloads(rng: random.Random, days: list[date]) -> list[dict]:
    rows = []
    for arrival_id in range(-5, 4_000):
        is_hot_key = arrival_id % 5 < 3
        day = date(2024, 6, 27) if is_hot_key else rng.choice(days)
        prices = rng.choice(
            [(10.0, 11.0, 9.0, 10.5), (10.0, 12.0, 9.0, 12.0), (10.0, 9.0, 11.0, 10.0)]
        )
        ohlcv = dict(
            zip(["open", "high", "low", "close"], prices),
            volume=rng.choice([100] * 12 + [0, -1, None]),
        )
        if rng.random() < 0.2:
            ohlcv[rng.choice(["open", "high", "low", "close"])] = rng.choice(
                INVALID_VALUES
            )
        ts = midnight(day) + rng.choice(
            [timedelta(0), timedelta(hours=23, minutes=59, seconds=59)]
        )
        rows.append(
            {
                "arrival_id": arrival_id * 2**40,
                "ticker": (
                    "HOT" if is_hot_key else rng.choice(RAW_TICKERS + ["DEAR"] * 4)
                ),
                "ts": None if rng.random() < 0.02 else ts,
                "fetched_at": datetime(2024, 6, 24, 8)
                + timedelta(days=arrival_id // 600 + rng.choice([0, 0, 1])),
                **ohlcv,
            }
        )
    return rows + [rows[7]] * 50 + rng.sample(rows, 200)


def _generate_trade_ticks(rng: random.Random) -> list[dict]:
    # Daylight saving time starts in New York on this day, so the hour after 02:00 does not exist.
    start_ts = datetime(2024, 3, 10, 1)
    rows = []
    for tick_id in rng.sample(range(-100, 100_000), 7_000):
        ts = start_ts + timedelta(
            minutes=90 if rng.random() < 0.4 else rng.randrange(0, 3_000, 5)
        )
        rows.append(
            {
                "tick_id": tick_id,
                "ticker": rng.choice(["HOT"] * 40 + ["hot", " HOT", "", "THIN", None]),
                "ts": None if rng.random() < 0.01 else ts,
                "price": rng.choice(
                    INVALID_VALUES + [5_000.0] + [round(rng.uniform(49, 51), 2)] * 200
                ),
                "shares": rng.choice([None, 0, -5] + [rng.randrange(1, 2**33)] * 100),
                "received_at": ts + timedelta(days=rng.choice([0] * 9 + [40])),
            }
        )
    return rows + [rows[3]] * 500 + rng.sample(rows, 300)


def _generate_params(rng: random.Random) -> dict | None:
    param_grid = {
        "units": [4, 8, None],
        "dropout": [0.0, 0.2, NAN, None],
        "learning_rate": [0.001, 0.01, INF],
    }
    return (
        None
        if rng.random() < 0.1
        else {name: rng.choice(options) for name, options in param_grid.items()}
    )


def _generate_model_versions(rng: random.Random) -> list[dict]:
    rows = []
    for model_id in range(60):
        weights = [0.9, *(rng.gauss(0.1 / 59, 0.01) for _ in range(59))]
        invalid_weights = [
            None,
            [],
            weights[1:],
            [*weights, 0.0],
            [NAN, *weights[1:]],
            [None, *weights[1:]],
        ]
        ticker = rng.choice(
            ["HOT"] * 4
            + [
                "TWIN",
                "A-B.C",
                "^FLAT",
                "GONE",
                "VOID",
                "AHEAD",
                "lower",
                "DEAR",
                "NONE",
            ]
        )
        deployment_times = (
            [None]
            if ticker == "DEAR"
            else [None, datetime(2024, 2, 1), datetime(2024, 3, 1)]
        )
        rows.append(
            {
                "model_id": model_id,
                "ticker": ticker,
                "family": rng.choice(["linear"] * 4 + ["cnn", "lstm", "Linear"]),
                "trained_at": datetime(2024, 1, 15),
                "deployed_at": rng.choice(deployment_times),
                "params": _generate_params(rng),
                "intercept": rng.choice([0.01] * 8 + [None, NAN]),
                "weights": rng.choice([weights] * 12 + invalid_weights),
            }
        )
    return rows


def _generate_forecasts(rng: random.Random, models: list[dict]) -> list[dict]:
    as_of_dates = [None, date(2020, 1, 1), date(2024, 12, 31), *CALENDAR[-70::2]]
    rows = []
    for forecast_id in range(2_000):
        model = models[0] if forecast_id % 3 == 0 else rng.choice(models[:-6])
        predicted = [
            rng.choice(INVALID_VALUES + [0.125] * 4 + [rng.uniform(1, 90)] * 30)
            for _ in range(7)
        ]
        rows.append(
            {
                "forecast_id": forecast_id,
                "ticker": rng.choice([model["ticker"]] * 20 + ["PENNY"]),
                "model_id": rng.choice([model["model_id"]] * 20 + [None, 999]),
                "as_of": rng.choice(as_of_dates),
                "made_at": datetime(2024, 4, 1) + timedelta(hours=rng.randrange(2_000)),
                "predicted": rng.choice(
                    [predicted[:5]] * 10 + [None, [], predicted[:2], predicted]
                ),
            }
        )
    return rows + rng.sample(rows, 100)


def _generate_tuning_trials(rng: random.Random) -> list[dict]:
    losses = INVALID_VALUES[:4] + [0.1, 0.2, 0.3]
    rows = [
        {
            "trial_id": trial_id,
            "ticker": rng.choice(["HOT", "HOT", "hot", "TWIN", "VOID"]),
            "family": rng.choice(["cnn", "lstm", "CNN"]),
            "params": _generate_params(rng),
            "status": rng.choice(
                ["completed"] * 12 + ["Completed", "stopped", "failed", "running"]
            ),
            "started_at": rng.choice(BOUNDARY_TIMESTAMPS),
            "val_loss": rng.choice(
                [None, *([rng.choice(losses) for _ in range(n)] for n in range(6))]
            ),
        }
        for trial_id in range(200)
    ]
    return rows + rng.sample(rows, 30)


def _generate_run_events(rng: random.Random) -> list[dict]:
    rows = []
    for event_id in rng.sample(range(100_000), 5_000):
        is_hot_key = rng.random() < 0.6
        elapsed = timedelta(
            seconds=rng.randrange(0, 200_000, 40),
            microseconds=rng.choice([0, 0, 250_001]),
        )
        rows.append(
            {
                "event_id": event_id,
                "run_id": 1 if is_hot_key else rng.randrange(150),
                "step": (
                    "features"
                    if is_hot_key
                    else rng.choice(["features", "Features", "sourcing", None])
                ),
                "ticker": (
                    "HOT"
                    if is_hot_key
                    else rng.choice(["HOT", "hot", "", None, f"T{rng.randrange(99)}"])
                ),
                "status": rng.choice(
                    ["Started"] * 4 + ["Success", "Empty", "Failed", "success"]
                ),
                "n_rows": rng.choice([None, 0, 7, 2**40]),
                "logged_at": datetime(2024, 3, 9, 12) + elapsed,
                "message": rng.choice([None, "timed out", "Zeile 3:\nungültig"]),
            }
        )
    return rows + rng.sample(rows, 300)


_TICKER_LISTS = [
    '{"ticker":{"0":"HOT","1":" twin ","2":"hot","10":"^flat","007":"A-B.C","3":"PENNY","4":"\\u00fcber","5":"STEP"}}',
    '{\n "note": "geprüft",\n "ticker": {"b": "DEAR", "1234567890": "HOT", "-1": "GONE", "1\\n": "TWIN", "2": "X"}\n}',
    '{"ticker":{"0":7,"1":null,"2":true,"3":["HOT"],"4":{"0":"HOT"},"5":"","6":"  ","7":"7","8":"\\tHOT"}}',
    '{"ticker":{"0":"HOT","1":"TWIN"},"note":',
    '{"ticker":{"0":"HOT","1":"TWIN"}',
    '{"ticker":{"0":"HOT","1":"TWIN"}} and more',
    '{"ticker":{"0":"HOT"}}{"ticker":{"0":"TWIN"}}',
    '[{"ticker":{"0":"HOT"}}]',
    "{'ticker':{'0':'HOT'}}",
    '{"Ticker":{"0":"HOT"}}',
    '{"ticker":["HOT","TWIN"]}',
    '{"ticker":"{\\"0\\":\\"HOT\\"}"}',
    '{"ticker":{}}',
    "null",
    "",
    None,
]

_CSV_LINES = [
    "2024-01-02,1.5,2,1,-1.75,100",
    "2024-01-02,9,9,9,9,9",
    "2024-02-29,,,,,",
    "2024-01-03,007.50,2,1,2,-999999999999999999",
    "",
    "date,open,high,low,close,volume",
    "2023-02-29,1,2,1,2,3",
    "0000-01-01,1,2,1,2,3",
    "2024-1-4,1,2,1,2,3",
    ",1,2,1,2,3",
    "2024-01-05,1,2,1,2",
    "2024-01-06,1,2,1,2,3,",
    "2024-01-07,1e3,2,1,2,3",
    "2024-01-08,.5,2,1,2,3",
    "2024-01-09,5.,2,1,NaN,3",
    '2024-01-10,"1",2,1,2,3',
    "2024-01-11, 1,2,1,2,3",
    "2024-01-12,1,2,1,2,3.0",
    "2024-01-13,1,2,1,2,1000000000000000000",
    "2024-01-14,١,2,1,2,3",
    "2024-01-15,+1,2,1,2,3",
    "2024-01-16,1,2,1,2,3\r",
]

_CSV_FILES = [
    (
        "a-b.c_daily_stock_data.csv",
        "\n".join(["Date,Open,High,Low,Close,Volume", *_CSV_LINES]),
    ),
    (
        "A-B.C_daily_stock_data.csv",
        "\r\n".join(["", "2024-03-01,1,1,1,1,1", *reversed(_CSV_LINES), ""]),
    ),
    ("^headless_daily_stock_data.csv", "\n".join(_CSV_LINES[:4])),
    ("_daily_stock_data.csv", "\n".join(_CSV_LINES)),
    ("x_daily_stock_data.csv.tmp", "\n".join(_CSV_LINES)),
    ("x_daily_stock_data.CSV", "\n".join(_CSV_LINES)),
    ("empty_daily_stock_data.csv", ""),
    ("null_daily_stock_data.csv", None),
]


def write_tables(output_dir: Path, rows_by_table: dict[str, list[dict]]) -> str:
    """Write every market table as Parquet. Tables missing from `rows_by_table` are written empty."""
    for name, schema in (TABLES | {"feed_bars": ADJUSTED_DOWNLOADS}).items():
        table = pa.Table.from_pylist(
            rows_by_table.get(name, []), to_arrow_schema(schema)
        )
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)


def write(output_dir: Path, seed: int = 1) -> str:
    rng = random.Random(seed)
    models = _generate_model_versions(rng)
    watchlist_tickers = [
        *RAW_TICKERS,
        "DEAR",
        "^flat",
        "VOID",
        "STEP",
        "PENNY",
        "über",
        "NEVER",
    ]
    watchlist_tickers.remove("UNLISTED")
    tables = {
        "watchlist": [
            {"idx": idx, "ticker": ticker}
            for idx, ticker in enumerate(watchlist_tickers)
        ],
        "ticker_files": [
            {"file_id": file_id, "body": body}
            for file_id, body in enumerate(_TICKER_LISTS)
        ],
        "csv_exports": [
            {"file_id": file_id, "file_name": name, "content": text}
            for file_id, (name, text) in enumerate(_CSV_FILES)
        ],
        "market_holidays": [{"closed_on": day} for day in HOLIDAYS],
        "stored_bars": _generate_stored_bars(rng),
        "history_bars": _generate_downloads(rng, CALENDAR[-100:]),
        "feed_bars": _generate_downloads(
            rng,
            [*CALENDAR[-50:], date(2024, 6, 30), date(2024, 7, 1), date(2024, 7, 2)],
        ),
        "trade_ticks": _generate_trade_ticks(rng),
        "model_versions": models,
        "forecasts": _generate_forecasts(rng, models),
        "tuning_trials": _generate_tuning_trials(rng),
        "run_events": _generate_run_events(rng),
    }
    for bar in tables["feed_bars"]:
        bar["adj_close"] = [None, 0.0, float("nan"), 9.5, 41.25, None, 77.0][
            bar["arrival_id"] % 7
        ]
    return write_tables(
        output_dir, {name: rng.sample(rows, len(rows)) for name, rows in tables.items()}
    )
