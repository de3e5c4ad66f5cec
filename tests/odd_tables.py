"""Builders for a test dataset of edge-case rows.

All series, prices and files are synthetic, and the invalid values are intentional.
"""

from __future__ import annotations

import math
import random
from datetime import date, datetime, time, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from panelcast.schemas import TABLES, log_csv_schema, log_schema

NAN, INF = math.nan, math.inf
LAST_DAY = date(2025, 6, 30)
SPECIAL_CHARS_ID = "Ünï/cö%de +*𝒳"

_ARROW_TYPES = {
    "STRING": pa.string(),
    "DATE": pa.date32(),
    "DOUBLE": pa.float64(),
    "INT": pa.int32(),
    "BIGINT": pa.int64(),
    "BOOLEAN": pa.bool_(),
    "TIMESTAMP": pa.timestamp("us", "UTC"),
    "TIMESTAMP_NTZ": pa.timestamp("us"),
    "ARRAY<STRING>": pa.list_(pa.string()),
    "ARRAY<STRUCT<q: DOUBLE, ret: DOUBLE>>": pa.list_(
        pa.struct({"q": pa.float64(), "ret": pa.float64()})
    ),
}


def make_arrow_table(name: str, rows: list[dict]) -> pa.Table:
    """Build an Arrow table with the schema of input table ``name``. Missing keys become null."""
    schema = pa.schema(
        {column: _ARROW_TYPES[dtype] for column, dtype in TABLES[name].items()}
    )
    return pa.Table.from_pylist(rows, schema)


def write_table(data_dir: Path, name: str, rows: list[dict]) -> None:
    """Write the input table ``name`` to ``data_dir`` as Parquet."""
    pq.write_table(make_arrow_table(name, rows), data_dir / f"{name}.parquet")


def last_weekdays(count: int, end_date: date = LAST_DAY) -> list[date]:
    """Return the last ``count`` weekdays on or before ``end_date``."""
    days = (end_date - timedelta(days=offset) for offset in range(2 * count + 2))
    return sorted(day for day in days if day.weekday() < 5)[-count:]


def nightly_fetch_time(day: date, days_later: int = 0, minutes: int = 0) -> datetime:
    """Return the nightly fetch timestamp for ``day``, plus an optional offset."""
    return datetime.combine(day, time(22)) + timedelta(days=days_later, minutes=minutes)


def bars(
    series_id: str, days: list[date], closes: list[float] | None = None
) -> list[dict]:
    """Generate one clean OHLCV bar per day, using a random walk unless ``closes`` is given."""
    rng = random.Random(series_id)
    if closes is None:
        closes = [100.0]
        for _ in days[1:]:
            closes.append(closes[-1] * math.exp(rng.gauss(0, 0.02)))
    return [
        {
            "series_id": series_id,
            "symbol": series_id,
            "date": day,
            "open": close * 0.995,
            "high": close * rng.uniform(1, 1.03),
            "low": close * rng.uniform(0.97, 1),
            "close": close,
            "adj_close": close / 2,
            "volume": rng.randrange(1, 2**33),
            "fetched_at": nightly_fetch_time(day),
        }
        for day, close in zip(days, closes, strict=True)
    ]


def _corrupt_rows(rows: list[dict], row_slice: slice, **values) -> list[dict]:
    for row in rows[row_slice]:
        row.update(values)
    return rows


def _make_refetched_rows(rows: list[dict], max_versions: int) -> list[dict]:
    """Generate refetches of ``rows``, some within an hour, many with revised or invalid values."""
    rng = random.Random(max_versions)
    overrides = [
        {},
        {},
        {"close": NAN},
        {"close": 101.5},
        {"volume": -1},
        {"high": INF, "low": 0.0},
    ]
    return [
        {
            **row,
            **rng.choice(overrides),
            "fetched_at": nightly_fetch_time(row["date"], 3 * (n // 4), n + 1),
        }
        for row in rows
        for n in range(rng.randrange(max_versions))
    ]


def daily_bars() -> list[dict]:
    null_ohlcv = dict.fromkeys(("open", "high", "low", "close", "volume"))
    busy_bars = bars("BUSY", last_weekdays(170, date(2025, 7, 1)))
    withdrawn_bars = bars("WITHDRAWN", last_weekdays(2, date(2025, 6, 20)))
    split_bars = bars("SPLIT", last_weekdays(35))
    return [
        *bars("CLEAN", last_weekdays(260)),
        *split_bars,
        *(
            {
                **row,
                "close": row["close"] / 3,
                "fetched_at": nightly_fetch_time(LAST_DAY, 1),
            }
            for row in split_bars
        ),
        *busy_bars,
        *busy_bars[::3],
        *_make_refetched_rows(busy_bars, 8),
        *bars("clean", last_weekdays(26)),
        *bars("CLEAN ", last_weekdays(27)),
        *bars("", last_weekdays(32)),
        *bars(
            SPECIAL_CHARS_ID, last_weekdays(40, date(2025, 1, 10)) + last_weekdays(45)
        ),
        *bars(
            "WEEKENDS",
            [LAST_DAY - timedelta(days=offset) for offset in range(60, 1, -1)],
        ),
        *bars("SUNDAYS", [date(2025, 6, 1), date(2025, 6, 8)]),
        *bars("EARLY", last_weekdays(5, date(2014, 12, 31))),
        *bars("DOUBLING", last_weekdays(30), [2.0**n for n in range(30)]),
        *bars("STEADY", last_weekdays(30), [100 * 1.01**n for n in range(30)]),
        *_corrupt_rows(
            bars("FLAT", last_weekdays(45), [7.0] * 45), slice(-3, None), volume=0
        ),
        *_corrupt_rows(
            bars("REOPENED", last_weekdays(7), [5.0, 5, 5, 5, 4, 4, 3]),
            slice(6),
            volume=0,
        ),
        *_corrupt_rows(bars("NO_CLOSE", last_weekdays(40)), slice(None), close=-1.0),
        *_corrupt_rows(bars("NO_VOLUME", last_weekdays(60)), slice(None), volume=None),
        *_corrupt_rows(bars("LATE_VOLUME", last_weekdays(80)), slice(-8), volume=None),
        *_corrupt_rows(bars("HALTED", last_weekdays(60)), slice(-12, None), volume=0),
        *_corrupt_rows(bars("SLOW_START", last_weekdays(50)), slice(9), **null_ohlcv),
        *_corrupt_rows(
            bars("GONE_DARK", last_weekdays(100)), slice(-60, None), **null_ohlcv
        ),
        *withdrawn_bars,
        *(
            {**row, **null_ohlcv, "fetched_at": nightly_fetch_time(LAST_DAY)}
            for row in withdrawn_bars
        ),
    ]


def context_bars() -> list[dict]:
    market = bars("MARKET", [*last_weekdays(250), date(2025, 6, 14)])
    volatility = _corrupt_rows(
        bars("^VOLIDX", last_weekdays(240)), slice(-50, -10), close=NAN
    )
    market_with_gaps = [row for n, row in enumerate(market) if n % 17]
    return [
        *market_with_gaps,
        *_make_refetched_rows(market_with_gaps, 3),
        *volatility,
        *bars("market", last_weekdays(300)),
    ]


def unadjusted_bars() -> list[dict]:
    closes = [
        1e4,
        100,
        1e4,
        100,
        1,
        100,
        8000,
        100,
        12001,
        100,
        1e4,
        1e4,
        100,
        NAN,
        1e4,
        100,
        1,
    ]
    rows = _corrupt_rows(
        bars("CENTS", last_weekdays(len(closes)), closes), slice(2, 4), adj_close=0.0
    )
    return [
        *rows,
        *rows[:3],
        *_make_refetched_rows(rows[-3:], 4),
        *bars("ALONE", last_weekdays(1)),
    ]


def earnings_dates() -> list[dict]:
    zones = [
        "America/New_York",
        "Asia/Tokyo",
        None,
        "",
        "Mars/Olympus",
        "asia/tokyo",
        "+09:00",
    ]
    start = datetime(2024, 8, 1, 1, tzinfo=timezone.utc)
    rows = [
        {
            "series_id": series_id,
            "event_ts": start + timedelta(hours=n * step_hours),
            "event_zone": zones[n % len(zones)],
        }
        for series_id, step_hours in (("CLEAN", 149), ("BUSY", 1001), ("UNSEEN", 10))
        for n in range(75)
    ]
    return [*rows, *rows[:9], {"series_id": "FLAT", "event_zone": "UTC"}]


def watchlist() -> list[dict]:
    names = {
        "CLEAN": 'Clean, "Inc."',
        "BUSY": None,
        " CLEAN": "Padded",
        SPECIAL_CHARS_ID: "Ü",
        "": "",
    }
    return [
        {"series_id": series_id, "display_name": name}
        for series_id, name in names.items()
    ]


def run_requests() -> list[dict]:
    rng = random.Random(1)
    choices = {
        "start_date": [None] * 4
        + [date(2025, 6, 10), date(2010, 1, 1), date(2026, 1, 1)],
        "end_date": [None] * 5 + [date(2025, 5, 15), date(2030, 1, 1)],
        "end_policy": [None] * 6 + ["today_plus_1"] * 5 + ["", "PREV_BDAY"],
        "retrain": [None] * 4 + ["weekly"] * 6 + ["always", "never "],
        "window_years": [None, -1, 0, 1, 2**31 - 1],
        "cv": [None, True, False],
    }
    series_ids = (
        sorted({row["series_id"] for row in daily_bars()}) * 5
        + ["BUSY"] * 60
        + ["UNSEEN"]
    )
    return [
        {
            "request_id": request_id,
            "series_id": series_id,
            "run_at": nightly_fetch_time(
                LAST_DAY, rng.randrange(-20, 3), rng.randrange(-1, 6)
            ),
            **{setting: rng.choice(values) for setting, values in choices.items()},
        }
        for request_id, series_id in enumerate(series_ids)
    ]


def model_scores() -> list[dict]:
    rng = random.Random(2)
    valid_bands = [
        {"q": 0.1, "ret": -0.03},
        {"q": 0.5, "ret": -1e-9},
        {"q": 0.9, "ret": 0.02},
    ]
    malformed_bands = [
        {"q": 0.9, "ret": INF},
        None,
        {"q": None, "ret": 0.5},
        *valid_bands,
    ]
    rows = [
        {
            "series_id": series_id,
            "run_seq": run_seq,
            "as_of_date": day,
            "horizon": horizon,
            "scored_at": nightly_fetch_time(day, 0, rng.randrange(3)),
            "last_close": rng.choice([10.125, 99.5, 250.0, NAN, INF]),
            "ret": rng.choice([0.0123456789, -0.02, None, NAN]),
            "bands": rng.choice(
                [
                    valid_bands,
                    valid_bands[::-1],
                    valid_bands[:1],
                    malformed_bands,
                    [],
                    None,
                ]
            ),
        }
        for series_id in ("CLEAN", SPECIAL_CHARS_ID)
        for day in (
            date(2025, 6, 26),
            date(2025, 6, 27),
            date(2025, 6, 28),
            date(2025, 6, 29),
        )
        for run_seq in (1, 2, 3)
        for horizon in ("t1", "t5", "T1", "t10")
        if rng.random() < 0.7
    ]
    return [*rows, *rows[::5]]


def forecast_log() -> list[dict]:
    rng = random.Random(3)
    closes = {(row["series_id"], row["date"]): row["close"] for row in daily_bars()}
    double_columns = [name for name, dtype in log_schema().items() if dtype == "DOUBLE"]

    def sample_value() -> float | None:
        return (
            rng.gauss(0, 0.03)
            if rng.random() < 0.9
            else rng.choice([None, NAN, INF, 0.0])
        )

    rows = [
        {
            **{name: sample_value() for name in double_columns},
            "series_id": series_id,
            "run_seq": run_seq,
            "date_generated": nightly_fetch_time(day, 0, rng.randrange(2)),
            "as_of_close_date": day,
            "last_close": rng.choice(
                [closes.get((series_id, day)) or 5.0] * 6 + [NAN, 0.0, 90.0]
            ),
            "pred_for_t1": day + timedelta(days=rng.choice([1, 1, 3])),
            "pred_for_t5": rng.choice([day + timedelta(days=7)] * 4 + [None]),
        }
        for series_id in (
            "CLEAN",
            "BUSY",
            "WEEKENDS",
            "UNSEEN",
            SPECIAL_CHARS_ID,
            "",
            "007",
        )
        for day in (LAST_DAY - timedelta(days=offset) for offset in range(2, 40))
        for run_seq in (1, 2, 3)
        if rng.random() < 0.35
    ]
    return [*rows, *rows[::7]]


def log_files() -> list[dict]:
    short_header = "as_of_close_date,date_generated,last_close"
    timestamp = "2025-06-20 22:01:00"
    edge_case_lines = [
        f"2025-06-20,{timestamp},1.5",
        "",
        f"2025-06-20,{timestamp}.5,+1e2",
        f"2025-06-19,{timestamp}.123456,",
        *(
            f"2025-06-18,{timestamp},{text}"
            for text in ("nan", "1e999", " 1", "1d", "0x10", "1,5")
        ),
        *(
            f"{text},{timestamp},1"
            for text in ("2025-02-30", "2025-6-1", "", "2025-06-01 00:00:00")
        ),
        *(
            f"2025-06-17,{text},1"
            for text in ("2025-06-20", f"{timestamp}.1234567", f"{timestamp}Z", "")
        ),
        "2025-06-17,2025-06-20 24:00:00,1",
        short_header,
        f"2025-06-16,{timestamp},2\r",
    ]
    samples = {"DATE": "2025-06-20", "TIMESTAMP_NTZ": timestamp, "DOUBLE": "-0.25"}
    schema = log_csv_schema()
    valid_csv = (
        ",".join(schema)
        + "\n"
        + ",".join(samples[dtype] for dtype in schema.values())
        + "\n"
    )
    contents = {
        "usual.csv": valid_csv,
        "usual copy.csv": valid_csv + valid_csv,
        "damaged.csv": "\r\n".join([short_header, *edge_case_lines]),
        "extra.csv": f"{short_header},last_close,my note,my_note,é𝒳,\n2025-01-02,{timestamp},1,x,a,b,c,d",
        "undated.csv": "last_close\n1.0\n",
        "header only.csv": short_header,
        "blank header.csv": f"\n{short_header}\n",
        "empty.csv": "",
        "null.csv": None,
    }
    return [
        {"file_path": path, "series_id": "CLEAN", "content": c}
        for path, c in contents.items()
    ]


def fold_predictions() -> list[dict]:
    rng = random.Random(4)

    def sample_value(mean: float) -> float | None:
        return (
            rng.gauss(mean, 0.02)
            if rng.random() < 0.8
            else rng.choice([0.0, 0.0, None, NAN])
        )

    means = {"actual": 0, "pred": 0, "q10": -0.02, "q50": 0, "q90": 0.02}
    rows = [
        {"series_id": series_id, "date": day, "horizon": horizon, "fold": n // 10}
        | {name: sample_value(mean) for name, mean in means.items()}
        for series_id in ("CLEAN", "BUSY", "FLAT")
        for horizon in ("t1", "t5", "T1")
        for n, day in enumerate(last_weekdays(50))
    ]
    copied_rows = [
        {**row, "series_id": SPECIAL_CHARS_ID}
        for row in rows
        if row["series_id"] == "CLEAN"
    ]
    zero_return_rows = [
        {**row, "series_id": "", "actual": 0.0, "q10": 1e-9, "q90": 0.0}
        for row in copied_rows
    ]
    return [*rows, *rows[::4], *copied_rows, *zero_return_rows]
