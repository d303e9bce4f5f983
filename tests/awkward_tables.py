"""Small input tables full of edge cases. All symbols, prices, notes and malformed lines are synthetic."""

import json
import random
from datetime import timedelta
from itertools import count

from barwright import schemas
from barwright.functions.clock import to_instant
from barwright.timeframes import BAR_SECONDS
from tests.support import write_table

SCHEMAS = {
    "ohlc": schemas.BARS,
    "landed_bars": schemas.LANDED_BARS,
    "fetch_requests": schemas.FETCH_REQUESTS,
    "landed_lines": schemas.LANDED_LINES,
    "bar_updates": schemas.BAR_UPDATES,
    "setup_labels": schemas.SETUP_LABELS,
    "instruments": schemas.INSTRUMENTS,
    "load_plan": schemas.LOAD_PLAN,
}

INSTRUMENTS = [
    ("AAA", "index", "AAA", "X1", "EUR", None, "FAAA", "plain"),
    ("AAA ", "index", "AAA", "X1", None, None, "FAAA", "differs by a trailing space"),
    ("Ünï", "index", None, "X1", "EUR", None, "Ünï", "its own volume source"),
    ("", "index", None, "X1", "EUR", None, "GHOST", "draws on an unlisted symbol"),
    ("LONE", "index", "LONE", None, "USD", None, None, None),
    ("IDLE", "index", "IDLE", "X2", "USD", None, "FIDLE", "has no bars"),
    ("FAAA", "future", "AAA", "X1", "EUR", "FAAA", "AAA", None),
    ("OPT", "option", "AAA", "X1", "EUR", None, "FAAA", None),
]
SYMBOLS = ["AAA", "AAA ", "Ünï", "", "LONE", "FAAA", "OPT", "GHOST"]

PLAN = [
    ("1D", "1 day", 86400, 40, 1, 5),
    ("1m", "1 min", 60, 1, 4, 1),
    ("1H", "1 hour", 3600, 2, 1, 2),
    ("5m", "5 mins", 300, 0, 2, 0),
    ("15m", "15 mins", 900, 2, 7, 3),
]

# (start time, bar count) ranges for each timeframe. They span the contract roll, the DST
# transition, local and UTC midnight, the lookback limits and the Unix epoch.
TIME_RANGES = {
    "1m": [
        ("2025-03-20 22:40", 100),
        ("2025-03-30 06:40", 70),
        ("2025-04-01 21:30", 50),
    ],
    "5m": [("2025-03-30 06:00", 30), ("2025-04-01 21:00", 45)],
    "15m": [("2025-03-20 22:00", 15)],
    "1H": [
        ("2024-11-27 00:00", 100),
        ("2025-03-02 20:00", 10),
        ("2025-03-25 20:00", 185),
    ],
    "3H": [("2025-03-25 00:00", 15)],
    "1D": [("1969-12-25", 12), ("2023-03-30", 10), ("2024-07-01", 280)],
    "1h": [("2025-03-31 00:00", 3)],
    "": [("2025-03-31 00:00", 1)],
}


def write_edge_case_tables(output_dir, seed):
    """Write all input tables to ``output_dir`` and return its path as a string."""
    rng = random.Random(seed)
    ohlc = [
        (ts, symbol, timeframe, *values)
        for timeframe in TIME_RANGES
        for symbol in SYMBOLS
        for ts, values in _generate_series(rng, timeframe, seed)
    ]
    landed_bars, requests = _loads(rng, seed)
    tables = {
        "ohlc": ohlc,
        "landed_bars": landed_bars,
        "fetch_requests": requests,
        "landed_lines": _generate_lines(rng),
        "bar_updates": _generate_updates(rng, seed),
        "setup_labels": _generate_labels(rng, ohlc),
        "instruments": INSTRUMENTS,
        "load_plan": PLAN,
    }
    for name, rows in tables.items():
        write_table(
            output_dir / f"{name}.parquet", SCHEMAS[name], rng.sample(rows, len(rows))
        )
    return str(output_dir)


def write_tables(output_dir, **rows):
    """Write all input tables, leaving those not given in ``rows`` empty."""
    for name, schema in SCHEMAS.items():
        write_table(output_dir / f"{name}.parquet", schema, rows.get(name, []))
    return str(output_dir)


def _generate_series(rng, timeframe, seed):
    """Yield a random walk driven by a shared market factor, with gaps, stale prices and invalid bars."""
    step = timedelta(seconds=BAR_SECONDS.get(timeframe, 3600))
    price = rng.uniform(50, 20_000)
    stale_bars = 0
    noise_stddev = rng.choice([0.002, 0.004, 0.02])
    for start, num_bars in TIME_RANGES[timeframe]:
        for i in range(num_bars):
            ts = to_instant(start) + i * step
            stale_bars = (
                rng.randint(3, 9) if rng.random() < 0.008 else max(stale_bars - 1, 0)
            )
            open_price = price
            if stale_bars:
                values = [price] * 4
            else:
                price *= (
                    1
                    + random.Random(f"{seed} {ts}").gauss(0, 0.012)
                    + rng.gauss(0, noise_stddev)
                )
                high = max(open_price, price) * (
                    1 + rng.expovariate(300) * rng.choice([1] * 60 + [30, 3000])
                )
                values = [
                    open_price,
                    high,
                    min(open_price, price) * (1 - rng.expovariate(300)),
                    price,
                ]
            values = [round(value, 5) for value in values] + [
                rng.choice([0, -1, None] + [rng.randint(1, 900)] * 25)
            ]
            if rng.random() < 0.05:
                values[rng.randrange(4)] = rng.choice(
                    [None, None, 0, -1, values[1], values[2]]
                )
            if rng.random() < 0.03:
                ts += timedelta(microseconds=rng.choice([1, 30_000_000]))
            if rng.random() > 0.06:
                yield ts, values


def _loads(rng, seed):
    landed_bars = []
    requests = []
    request_ids = count()
    for load_id in range(60):
        symbol = rng.choice(SYMBOLS + ["FAAA", "AAA"] * 4)
        timeframe = "1m" if symbol == "FAAA" else rng.choice(list(TIME_RANGES))
        month = (
            rng.choice(["202412", "202503", "202506", "202506", None])
            if symbol == "FAAA"
            else None
        )
        load_ts = to_instant("2025-04-01 12:00") + timedelta(hours=rng.randint(-40, 6))
        bars = list(_generate_series(rng, timeframe, seed)) or [(load_ts, [1] * 5)]
        for page in range(-1, 5):
            for _ in range(rng.choice([0, 1, 1, 2])):
                status = rng.choice(["ok"] * 40 + ["error", "timeout", None])
                request_ts = load_ts - timedelta(hours=rng.choice([0, 30]))
                requests.append(
                    (
                        next(request_ids),
                        load_id,
                        symbol,
                        timeframe,
                        page,
                        request_ts,
                        status,
                        None,
                    )
                )
            if rng.random() < 0.2 or load_id == 7:
                continue
            for seq in range(rng.randint(1, 25)):
                ts, values = rng.choice(bars)
                if rng.random() < 0.3:
                    ts = to_instant("2025-04-01")
                    values = [rng.choice([100.000001, 100.000004, 100.000005])] * 5
                values = list(values)
                if rng.random() < 0.08:
                    values[rng.randrange(5)] = rng.choice(
                        [float("nan"), float("-inf"), 1e13, -2.999995, 0.123455]
                    )
                row = (
                    load_id,
                    symbol,
                    timeframe,
                    month,
                    page,
                    seq,
                    rng.choice([ts] * 30 + [None]),
                    *values,
                    load_ts,
                )
                landed_bars += [row] * rng.choice([1] * 10 + [3])
    return landed_bars, requests


def _generate_lines(rng):
    dates = [
        "2025-03-31",
        "2025-03-31 02:00:00+02:00",
        "2025-03-30 21:30:00-05:00",
        "2024-02-29",
        "1969-12-31",
    ]
    invalid_dates = [
        "2025-02-29",
        "31.03.2025",
        "2025-03-31 09:00:00",
        "2025-03-31 24:00:00+00:00",
        " 2025-03-31",
    ]
    lines = []
    for file_id in range(16):
        file_format = ["csv", "json"][file_id % 2]
        symbol = rng.choice(SYMBOLS[:4])
        for line_no in range(1, 13):
            date = rng.choice(dates * 3 + invalid_dates)
            values = [
                rng.choice(
                    [7, -2.999995, 0.123455, round(rng.uniform(1, 9), 7)] * 9
                    + [1e12, "n/a"]
                )
                for _ in range(5)
            ]
            if file_format == "csv":
                line = ",".join(map(str, [date, *values]))
            else:
                line = json.dumps(
                    {
                        "date": date,
                        "extra": [1, {}],
                        **dict(zip(schemas.VALUE_COLUMNS, values)),
                    }
                )
            malformed = [
                None,
                "",
                line[:25],
                f"{line},1",
                f"{line}{line}",
                f"[{line}]",
                line.upper(),
                "date,open",
            ]
            lines.append(
                (
                    file_id,
                    line_no,
                    symbol,
                    "1H",
                    file_format,
                    rng.choice([line] * 20 + malformed),
                )
            )
    return lines


def _generate_updates(rng, seed):
    messages = []
    for symbol in SYMBOLS[:4] + ["FAAA"] * 3 + ["AAA", "GHOST"]:
        for ts, values in _generate_series(rng, "1m", seed):
            if rng.random() < (0.15 if symbol == "" else 0.6):
                delay = rng.choice([-5, 0, 20.25, 60, 300, 300.000001, 360, 86_400])
                messages.append((symbol, ts, *values, ts + timedelta(seconds=delay)))
    rng.shuffle(messages)
    return [
        (seq, *message)
        for seq, message in enumerate(messages)
        for _ in range(rng.choice([1, 1, 1, 2]))
    ]


def _generate_labels(rng, ohlc):
    notes = [
        None,
        "",
        " padded ",
        'a "quoted", comma',
        "back\\slash\\",
        "two\nlines\r\nand\rmore",
        "形 📉",
        '""',
    ]
    end_bars = [bar for bar in ohlc if bar[2] in ("1H", "1D", "1m")]
    labels = []
    for label_id in range(200):
        end, symbol, timeframe, *_ = (
            end_bars[-30] if rng.random() < 0.3 else rng.choice(end_bars)
        )
        start = end - timedelta(seconds=BAR_SECONDS[timeframe]) * rng.choice(
            [23] * 10 + [0, -3, 400, 200_000]
        )
        end += rng.choice(
            [timedelta(0)] * 12
            + [timedelta(seconds=7), timedelta(days=-30_000), timedelta(days=900)]
        )
        label = rng.choice(["W", "M", "none", " w ", "m", "", "W?", "\tW"])
        labelled_at = end + timedelta(microseconds=123_457)
        fields = [
            symbol,
            timeframe,
            start,
            end,
            label,
            "desk",
            labelled_at,
            rng.choice(notes),
        ]
        labels.append(
            (label_id, *(None if rng.random() < 0.03 else field for field in fields))
        )
    return labels
