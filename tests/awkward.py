"""Synthetic rows sampled from small value sets, so nulls, ties and boundary cases are common."""

from __future__ import annotations

import json
from datetime import datetime, timedelta
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq

from playmart.functions.time import DAY_MS, HOUR_MS
from playmart.schemas import STAGING_EVENTS, STAGING_SONGS
from playmart.sources.feeds import LOG_KEYS
from tests.rows import LOG_LINE_COLUMNS, SONG_FILE_COLUMNS, Record, create_arrow_table

# Midnight UTC on two Mondays: 2019-12-30, in ISO week 1 of 2020, and 2020-02-24.
NEW_YEAR_WEEK = 1_577_664_000_000
DELIVERY_WEEK = 1_582_502_400_000

# The last two titles sort in opposite orders by UTF-8 bytes and by UTF-16 code units.
TITLES = [
    "Tide",
    "tide",
    "Tide ",
    "Tyde",
    "Ti  de",
    "Café",
    "Café",
    "",
    " ",
    None,
    "ｱ",
    "🎐",
]
ARTISTS = ["Mora", "Mora", "Mora", "MORA\t", "Vell", "Nym", "", None]
LENGTHS = [None, -1, 0, "0.0005", 1, 2, "100.5", 150, "199.5", 3600, "90000.00001"]
COORDINATES = [
    None,
    "",
    " ",
    "41.1",
    "41.10",
    " -0.1 ",
    "2.5",
    "-2.5",
    "90.000004",
    "95",
    "-180",
]


def make_edge_case_event(rng: Random, week_start_ms: int) -> Record:
    choice = rng.choice
    ts = (
        choice([0, week_start_ms, week_start_ms, week_start_ms])
        + choice([-7, -1, 0, 0, 0, 1, 2, 6, 7, 27, 28]) * DAY_MS
    )
    ts += choice([0, 0, 1, 2, 12]) * HOUR_MS // 2 + choice(
        [-1500, -1, 0, 0, 1, 500, 1000, 2000]
    )
    return {
        "artist": choice(ARTISTS),
        "auth": choice(["Logged In", None]),
        "first_name": choice(["Ana", "Ana", "", None]),
        "gender": choice(["F", "M", "", None]),
        "item_in_session": choice([None, -1, 0, 0, 1, 2, 3, 5, 2**31 - 1]),
        "last_name": choice(["Orl", "7", "{x}", None]),
        "length": choice(LENGTHS),
        "level": choice(["free", "free", "paid", "paid", "Paid", None]),
        "location": choice(["Porto", "Oslo", "Lund", "Riga", "", None, None]),
        "method": "PUT",
        "page": choice(
            ["NextSong"] * 8 + ["nextsong", "Home", "Upgrade", "Submit Upgrade", None]
        ),
        "registration": choice(
            [None, -1.0, 5e12, week_start_ms - 0.5, float(week_start_ms)]
        ),
        "session_id": choice([None, 1, 1, 1, 1, *range(2**40, 2**40 + 30)]),
        "song": choice(TITLES),
        "status": choice([200, 399, 400, None]),
        "ts": choice([ts] * 15 + [None]),
        "user_agent": choice(
            ['"A/1 (X; y)"', '"A (X"', " B / (  ) (Z)", '""', "(\n)", None]
        ),
        "user_id": choice([None, -1, 0, 1, 1, 1, 2, 3, 2**62]),
    }


def make_edge_case_song(rng: Random) -> Record:
    choice = rng.choice
    return {
        "num_songs": 1,
        "artist_id": choice(["A1", "A2", "A3", "A4", "", None]),
        "artist_latitude": choice(COORDINATES),
        "artist_longitude": choice(COORDINATES),
        "artist_location": choice(["Porto", "Oslo", "", None]),
        "artist_name": choice(ARTISTS),
        "song_id": choice([f"S{n}" for n in range(12)] + ["", None]),
        "title": choice(TITLES),
        "duration": choice([None, "-0.5", 100, "100.5", 101, 199, 200]),
        "year": choice([None, -5, 0, 9, 1999, 2000]),
    }


def write_edge_case_snapshot(output_dir: Path, base_dir: Path, seed: int = 0) -> None:
    """Copy the snapshot in `base_dir` to `output_dir`, adding edge-case rows and duplicates."""
    rng = Random(seed)
    history = [make_edge_case_event(rng, NEW_YEAR_WEEK) for _ in range(900)]
    history += [
        {"user_id": 3, "page": "Close Account"},
        {"page": "Close Account", "ts": 5},
    ]
    songs = [make_edge_case_song(rng) for _ in range(45)]
    delivered_events = [
        make_edge_case_event(rng, DELIVERY_WEEK - 28 * DAY_MS) for _ in range(150)
    ]
    json_lines = [
        json.dumps(dict(zip(LOG_KEYS, e.values())))
        for e in delivered_events + history[:30]
    ]
    paths = [
        "log_data/2020/02/2020-02-25-x.json",
        "log_data/2020-02-30.json",
        "stray file.json",
    ]
    json_lines += [" {} ", "\r\n", ""]
    log_rows = [(rng.choice(paths), *line) for line in enumerate(json_lines, start=1)]
    # Intentionally malformed records.
    malformed_lines = [
        '{"ts":1.0}',
        '{"artist":[],"ts":"x"}',
        '{"status":2147483648}',
        '{"ts":1}]{}',
        "[]",
    ]
    suspect_rows = [
        ("bad.json", *line) for line in enumerate(malformed_lines + json_lines, start=1)
    ]
    arrival_time = datetime(2020, 3, 2)
    payloads = [
        json.dumps(make_edge_case_song(rng), indent=rng.choice([None, 2]))
        for _ in range(40)
    ]
    edge_case_tables = {
        "activity_log": create_arrow_table(
            STAGING_EVENTS.columns, history + history[:100]
        ),
        "song_catalog": create_arrow_table(STAGING_SONGS.columns, songs + songs[:10]),
        "log_lines": create_arrow_table(
            LOG_LINE_COLUMNS, [*log_rows, ("log_data/blank.json", 1, "")]
        ),
        "suspect_lines": create_arrow_table(
            LOG_LINE_COLUMNS, [("blank.json", 3, " "), *suspect_rows]
        ),
        "song_files": create_arrow_table(
            SONG_FILE_COLUMNS,
            [
                (
                    f"song_data/odd/{n}.json",
                    arrival_time - timedelta(days=rng.choice([0, 28])),
                    payload,
                )
                for n, payload in enumerate(
                    [*payloads, "", " \n", "{}", '{"source_path": 1}']
                )
            ],
        ),
    }
    for name in (*edge_case_tables, "nested_lines", "path_list"):
        table = pq.read_table(base_dir / f"{name}.parquet")
        if name in edge_case_tables:
            # Prepend half and append half, so that replays read them in different batches.
            extra_rows = edge_case_tables[name]
            midpoint = len(edge_case_tables[name]) // 2
            table = pa.concat_tables(
                [
                    extra_rows[:midpoint],
                    table.cast(extra_rows.schema),
                    extra_rows[midpoint:],
                ]
            )
        pq.write_table(table, output_dir / f"{name}.parquet")
