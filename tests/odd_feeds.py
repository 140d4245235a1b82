"""Small test feeds covering edge cases. All names, titles and values are synthetic."""

import math
import random
from datetime import date, datetime, timedelta

from shockframe.columns import MODEL_FEATURES
from shockframe.sources.feeds import (
    ARTICLES,
    LEXICON,
    OBSERVATIONS,
    PAIRS,
    PANEL_LOADS,
    QUOTES,
    SCORES,
    Feed,
)

LATE_TIMESTAMP = datetime(2022, 1, 15)
NULL_AND_NON_FINITE_VALUES = (None, math.nan, math.inf, -math.inf)

LEXICON_ROWS = [
    ("good", "word", 2.0),
    ("strong", "word", 2.5),
    ("weak", "word", -1.5),
    ("bad", "word", -3.0),
    ("meh", "word", 0.1),
    ("kind", "word", 2.4),
    ("doubt", "word", -1.6),
    ("débâcle", "word", -3.5),
    ("sell-off", "word", -1.1),
    ("soft landing", "word", 2.3),
    ("x", "word", -1.5),
    (":-)", "word", 1.3),
    ("very", "booster", 0.293),
    ("slightly", "booster", -0.293),
    ("not", "negator", -0.74),
    ("never", "negator", -0.74),
    ("without", "negator", -0.74),
]

PAIR_ROWS = [
    (1, "FX/A/B", "AAA/BBB", "eng", "CPI/A", "CPI/B", "RATE/A", "RATE/B"),
    (2, "FX/A/B", "aaa/bbb", "eng", "CPI/A", "CPI/A", "RATE/OLD", "RATE/SHORT"),
    (3, "FX/C/B", "C.B (fix)", "eng", "RATE/A", None, "CPI/B", "RATE/NONE"),
    (4, "FX/D/B", "É", "fra", None, None, None, None),
    (5, "FX/E/B", " \t", "eng", "cpi/a", None, "RATE/SHORT", "RATE/LATE"),
    (6, "FX/F/B", None, "eng", "CPI/A", "CPI/B", "RATE/A", "RATE/B"),
    (7, "FX/G/B", "oo", "eng", "CPI/B", "CPI/A", "RATE/B", "RATE/A"),
    (8, "FX/H/B", "AAA/BBB", None, "CPI/A", "CPI/B", "RATE/A", "RATE/B"),
]


def generate_edge_case_rows() -> dict[Feed, list[tuple]]:
    rng = random.Random(7)
    return {
        PAIRS: PAIR_ROWS,
        LEXICON: LEXICON_ROWS,
        QUOTES: _generate_quotes(rng),
        OBSERVATIONS: _generate_observations(rng),
        ARTICLES: _generate_articles(rng),
        PANEL_LOADS: _generate_panel_loads(rng),
        SCORES: _generate_scores(rng),
    }


def _assign_row_ids(
    rows: list[tuple], rng: random.Random, repeats: int = 0
) -> list[tuple]:
    rows_with_ids = [(row_id, *row) for row_id, row in enumerate(rows)]
    rows_with_ids += rng.choices(rows_with_ids, k=repeats)
    rng.shuffle(rows_with_ids)
    return rows_with_ids


def _date_range(start_date: str, count: int, step: int = 1) -> list[datetime]:
    return [
        datetime.fromisoformat(start_date) + timedelta(step * index)
        for index in range(count)
    ]


def _generate_quotes(rng: random.Random) -> list[tuple]:
    timestamps_by_series = {
        1: [
            ts + timedelta(hours=hour)
            for ts in _date_range("2021-03-01", 306)
            for hour in (2.5, 3.25, 23.9)
        ],
        2: [ts for ts in _date_range("2021-06-10", 200) if ts.weekday() < 5],
        3: _date_range("2019-12-20", 60) + _date_range("2021-11-25", 30),
        4: _date_range("2021-08-01", 150),
        5: _date_range("2021-05-01", 120),
        6: _date_range("2021-12-10", 1),
        7: _date_range("2021-11-10", 32),
        99: _date_range("2021-10-01", 80),
    }
    rows = []
    for series_id, timestamps in timestamps_by_series.items():
        rate = 0.5 + series_id % 7
        for index, ts in enumerate(timestamps):
            is_flat = series_id == 4 and 40 < index < 100
            rate *= 1 if is_flat else math.exp(rng.gauss(0, 0.01))
            rows.append(
                (
                    series_id,
                    ts,
                    rate,
                    LATE_TIMESTAMP if rng.random() < 0.02 and series_id != 5 else ts,
                )
            )
    rows_to_correct = rng.sample([row for row in rows if row[0] not in (4, 5)], 12)
    rows += [
        (series_id, ts, rate * 1.03, LATE_TIMESTAMP)
        for series_id, ts, rate, _ in rows_to_correct
    ]
    rows += [
        (*rng.choice(rows)[:2], rate, LATE_TIMESTAMP)
        for rate in (*NULL_AND_NON_FINITE_VALUES, 0.0, -1.0)
    ]
    rows += [
        (2, datetime(2021, 6, 1), 2.5, LATE_TIMESTAMP),
        (1, None, 1.0, LATE_TIMESTAMP),
        (98, LATE_TIMESTAMP, None, LATE_TIMESTAMP),
    ]
    return _assign_row_ids(rows, rng, repeats=30)


def _generate_observations(rng: random.Random) -> list[tuple]:
    months = [
        datetime(year, month, 1)
        for year in (2019, 2020, 2021)
        for month in range(1, 13)
    ]
    timestamps_by_code = {
        "CPI/A": [month for month in months[:-2] if month != datetime(2020, 7, 1)],
        "CPI/B": [month - timedelta(1) for month in months] + [datetime(2020, 2, 28)],
        "RATE/A": _date_range("2019-12-01", 255, step=3)
        + months
        + [datetime(2021, 2, 28)],
        "RATE/B": _date_range("2021-04-01", 42, step=7),
        "RATE/OLD": _date_range("2019-01-01", 5),
        "RATE/SHORT": _date_range("2021-05-01", 10, step=10),
        "RATE/LATE": _date_range("2021-09-20", 4, step=5),
    }
    time_suffixes = (
        "",
        " 17:00:00",
        "T00:00:00Z",
        "T23:30:00-05:00",
        "T02:30:00+09:00",
        "T24:00:00",
        "x",
        " 17:00:00\n",
    )
    rows = []
    for code, timestamps in timestamps_by_code.items():
        for ts in timestamps + rng.sample(timestamps, len(timestamps) // 4):
            value = rng.choice(
                [0.0, *range(95, 110)]
                if code.startswith("CPI")
                else [-0.25, 0.0, 0.0, 1.5]
            )
            received_at = ts + timedelta(rng.choice([-3, 1, 1, 20, 45, 400]), hours=9)
            rows.append(
                (
                    code,
                    f"{ts:%Y-%m-%d}{rng.choice(time_suffixes)}",
                    float(value),
                    received_at,
                )
            )
    rows += [
        ("CPI/A", "2021-03-01", value, LATE_TIMESTAMP)
        for value in NULL_AND_NON_FINITE_VALUES
    ]
    invalid_timestamps = (
        None,
        "",
        "2021-02-30",
        "2021-3-1",
        " 2021-03-01",
        "01/03/2021",
        "2021-Q1",
        "0000-01-01",
    )
    rows += [("CPI/A", text, 1.0, LATE_TIMESTAMP) for text in invalid_timestamps]
    return _assign_row_ids(rows, rng, repeats=20)


def _generate_articles(rng: random.Random) -> list[tuple]:
    title_prefixes = [
        "AAA/BBB",
        "Aaa/Bbb:",
        "xAAA/BBBx AAA/BBB",
        "c.b (FIX)",
        "CxB (fix)",
        "été",
        "AAA/BB",
    ]
    words = [token for token, _, _ in LEXICON_ROWS] + [
        "GOOD",
        "BAD!",
        "(weak)",
        "but",
        "BUT",
        "a",
        "??",
        "📉",
        "“good”",
    ]
    separators = [" ", " ", " ", "\t", "\n", " ", "　"]

    def generate_title(prefix: str, n_words: int) -> str:
        return prefix + "".join(
            rng.choice(separators) + rng.choice(words) for _ in range(n_words)
        )

    def generate_seendate(ts: datetime) -> str:
        return f"{ts:%Y%m%d}" + rng.choice(["", "T083000Z", "T235959Z", "T99"])

    languages = ["eng"] * 5 + ["fra", "ENG", None]
    articles = [
        (
            generate_title(rng.choice(title_prefixes), rng.randrange(8)),
            generate_seendate(ts),
            rng.choice(languages),
        )
        for ts in rng.choices(_date_range("2021-02-20", 330), k=500)
    ]
    burst_dates = [datetime(2021, 9, 14)] * 270 + rng.choices(
        _date_range("2021-10-05", 12), k=280
    )
    articles += [
        (generate_title("AAA/BBB", 3), generate_seendate(ts), "eng")
        for ts in burst_dates
    ]
    articles += [
        (text, "20210701", "eng")
        for text in (None, "", "  ", generate_title("", 2000) + ' "AAA/BBB" \\')
    ]
    invalid_dates = (
        None,
        "",
        "2021115",
        "20210230",
        "2021-07-01",
        "20210701 083000",
        "20210701\n",
        "T20210701",
    )
    articles += [("AAA/BBB good", text, "eng") for text in invalid_dates]
    rows = [
        (
            rng.randrange(4),
            "https://news.example/1",
            text,
            seendate,
            None,
            lang,
            "",
            received_at,
        )
        for text, seendate, lang in articles
        for received_at in rng.sample(_date_range("2021-06-01", 200), 1)
    ]
    return _assign_row_ids(rows, rng)


def _generate_panel_loads(rng: random.Random) -> list[tuple]:
    rows = []
    for series_id, start_date, count in (
        (1, "2021-01-01", 330),
        (2, "2021-03-15", 280),
        (3, "2021-12-20", 3),
    ):
        for ts in _date_range(start_date, count):
            common_factor = rng.gauss(0, 1)
            values = {
                name: round(common_factor * (len(name) % 3) + rng.gauss(0, 1), 2)
                for name in MODEL_FEATURES
            }
            values.update(
                cluster=rng.choice([0, 0, 1, 2, 2, 7.5]),
                band_lower=1.25,
                pc_5=None,
                pc_6=1.0,
            )
            values["target"] = (
                rng.choice([values["sentiment"] > 0.5] * 18 + [2, None])
                if series_id < 3
                else 0
            )
            loaded_at = ts + timedelta(rng.randrange(40))
            rows += [
                (
                    series_id,
                    ts.date(),
                    name,
                    float(value),
                    rng.choice([loaded_at] * 30 + [LATE_TIMESTAMP]),
                )
                for name, value in values.items()
                if value is not None and rng.random() > 0.02
            ]
    for series_id, day, name, value, _ in rng.sample(rows, 60):
        rows.append(
            (
                series_id,
                day,
                name,
                rng.choice([value, 1.0, 0.0, *NULL_AND_NON_FINITE_VALUES]),
                LATE_TIMESTAMP,
            )
        )
    day = date(2021, 6, 1)
    rows += [
        (1, day, "CLOSE", 1.0, LATE_TIMESTAMP),
        (1, day, "close ", 2.0, LATE_TIMESTAMP),
        (4, day, "other", 3.0, LATE_TIMESTAMP),
    ]
    rows += [
        (None, day, "close", 1.0, LATE_TIMESTAMP),
        (1, None, "close", 1.0, LATE_TIMESTAMP),
        (1, day, None, 1.0, LATE_TIMESTAMP),
    ]
    rows += [
        (None, None, None, value, LATE_TIMESTAMP)
        for value in NULL_AND_NON_FINITE_VALUES
    ]
    return _assign_row_ids(rows, rng)


def _generate_scores(rng: random.Random) -> list[tuple]:
    run_specs = {
        1: (400, lambda label: rng.random() * 0.8 + 0.2 * label),
        2: (120, lambda label: rng.randrange(9 + 2 * label) / 10),
        3: (20, lambda label: 0.5),
        4: (30, lambda label: float(label)),
        5: (30, lambda label: 1.5 - 2 * label + rng.random() / 9),
        6: (30, lambda label: rng.choice([0.0, 0.3, *NULL_AND_NON_FINITE_VALUES])),
    }
    rows = []
    for run_id, (count, score_fn) in run_specs.items():
        for ts in rng.choices(_date_range("2021-07-01", 180), k=count):
            label = int(rng.random() < 0.35)
            rows.append(
                (
                    run_id,
                    ts.date(),
                    rng.choice([label] * 20 + [None, 2]),
                    score_fn(label),
                )
            )
    rows += [
        (7, date(2021, 11, 1), 0, 0.2),
        (8, date(2021, 8, 1), 1, 0.9),
        (9, date(2021, 8, 1), None, 0.9),
    ]
    return _assign_row_ids(rows, rng)
