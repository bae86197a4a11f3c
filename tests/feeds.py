"""Synthetic source feeds small enough to derive the expected star schema by hand."""

from __future__ import annotations

import json
from datetime import datetime
from pathlib import Path

from tests.rows import write_file, write_json_lines

_TIDE_SONG = {
    "song_id": "SO1",
    "title": "Tide",
    "artist_id": "AR1",
    "artist_name": "Mora",
    "artist_location": "Porto",
    "artist_latitude": 41.14961,
    "artist_longitude": -8.61099,
    "duration": 200.75,
    "year": 2001,
}
_ECHO_SONG = {"title": "Echo", "artist_id": "AR2", "artist_name": "Vell"}
SONGS = [
    _TIDE_SONG,
    _TIDE_SONG,
    {
        **_ECHO_SONG,
        "song_id": "SO2",
        "artist_location": "",
        "duration": 100.5,
        "year": 0,
    },
    {
        **_ECHO_SONG,
        "song_id": "SO3",
        "artist_location": "Oslo",
        "duration": 310.25,
        "year": 1999,
    },
    {"song_id": None, "title": "Ghost", "artist_id": "AR3", "artist_name": "Nym"},
    {"song_id": "SO4", "title": "Stray", "artist_id": None, "artist_name": "Anon"},
]

_EVENT_KEYS = ("page", "artist", "song", "ts", "userId", "level", "sessionId")
EVENTS = [
    dict(zip(_EVENT_KEYS, values))
    for values in (
        ("NextSong", "Mora", "Tide", 1541894400100, "1", "free", 10),
        ("NextSong", "Mora", "Tide", 1541894400900, "1", "free", 10),
        ("NextSong", "Vell", "Echo", 1542499199999, "1", "paid", 11),
        ("NextSong", "mora", "Tide", 1546214400000, "2", "free", 20),
        ("Home", "Mora", "Tide", 1546214401000, "3", "free", 30),
        ("NextSong", "Mora", "Tide", 1582977600000, "", "free", 40),
        ("NextSong", "Nym", "Ghost", 1609459200000, "2", "free", 21),
        ("NextSong", None, None, 1520735400000, 2, "free", 19),
    )
]

# songplay_id, start_time, user_id, level, song_id, artist_id, session_id
EXPECTED_FACTS = [
    (0, datetime(2018, 11, 11), 1, "free", "SO1", "AR1", 10),
    (1, datetime(2018, 11, 17, 23, 59, 59), 1, "paid", "SO2", "AR2", 11),
    (2, datetime(2018, 11, 17, 23, 59, 59), 1, "paid", "SO3", "AR2", 11),
    (3, datetime(2020, 2, 29, 12), None, "free", "SO1", "AR1", 40),
    (4, datetime(2021, 1, 1), 2, "free", None, "AR3", 21),
]
EXPECTED_ROW_COUNTS = {
    "staging_events": 8,
    "staging_songs": 6,
    "songplays": 5,
    "users": 4,
    "songs": 4,
    "artists": 4,
    "time": 6,
}


def write_feeds(output_dir: Path) -> tuple[str, str]:
    """Write the feeds to nested directories, one song per file; return the log and song paths."""
    write_json_lines(output_dir / "log/2018/11/2018-11-11-events.json", EVENTS[:3])
    write_json_lines(output_dir / "log/2021/01/2021-01-01-events.json", EVENTS[3:])
    for i, song in enumerate(SONGS):
        write_file(
            output_dir / f"songs/A/B/{i % 2}/TR{i}.json", json.dumps(song, indent=1)
        )
    write_file(output_dir / "songs/A/B/0/empty.json", "")
    return str(output_dir / "log"), str(output_dir / "songs")
