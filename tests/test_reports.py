"""Check every exact report against hand-computed results on small synthetic datasets."""

from datetime import date, datetime, timedelta
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from playmart.analytics import queries as analytics
from playmart.functions.time import DAY_MS, HOUR_MS, epoch_ms
from playmart.ingest import queries as ingest
from playmart.matching import queries as matching
from playmart.quality import queries as quality
from playmart.schemas import STAGING_EVENTS, STAGING_SONGS
from playmart.session import session_settings
from tests.compare import assert_rows
from tests.rows import (
    LOG_LINE_COLUMNS,
    SONG_FILE_COLUMNS,
    create_arrow_table,
    play,
    make_song_record,
)
from tests.settings import get_executed_plan

MONDAY = date(2020, 1, 6)
JANUARY = date(2020, 1, 1)
T = epoch_ms(MONDAY)
# S1 has two distinct rows, so any join fan-out shows up in every play count.
CATALOG = [
    make_song_record(
        "S1", duration=100, year=1999, artist_latitude="-0.1", artist_longitude=" 12 "
    ),
    make_song_record(
        "S1", duration=120, year=0, artist_latitude="-95", artist_longitude="0"
    ),
    make_song_record("S2", "Echo", artist_id="AR2", artist_name="Vell"),
    make_song_record("S3", "Dust"),
]


def make_echo_play(user_id, ts, **fields):
    return play(user_id, ts, "Echo", artist="Vell", **fields)


def visit(user_id, ts, page, **fields):
    return {"user_id": user_id, "ts": ts, "page": page, **fields}


# Five fact rows: the second event is a retry of the first, and the last has no catalog match.
PLAY_HISTORY = [
    play(1, T, level="paid", location="Oslo", session_id=1),
    play(1, T + 900, level="paid", location="Oslo", session_id=1),
    play(1, T + DAY_MS, level="paid", location="Oslo", session_id=2),
    make_echo_play(1, T + 7 * DAY_MS, level="free", location="Oslo", session_id=3),
    make_echo_play(2, T + HOUR_MS, level="paid", location="Oslo"),
    play(None, None, location=""),
    play(3, T, "Unknown"),
]


@pytest.fixture
def run(spark, tmp_path):
    def run_query(query, history=PLAY_HISTORY, catalog=CATALOG, **options):
        for name, table, rows in [
            ("activity_log", STAGING_EVENTS, history),
            ("song_catalog", STAGING_SONGS, catalog),
        ]:
            pq.write_table(
                create_arrow_table(table.columns, rows), tmp_path / f"{name}.parquet"
            )
        return query(spark, str(tmp_path), **options)

    return run_query


EXPECTED_REPORT_ROWS = {
    analytics.top_songs: [("S1", 1, "Tide", 3, 1), ("S2", 2, "Echo", 2, 2)],
    analytics.top_artists_by_location: [
        ("Oslo", 1, "AR2", "Vell", 2, 2),
        ("Oslo", 2, "AR1", "Mora", 1, 2),
    ],
    analytics.weekly_song_chart: [
        (MONDAY, 1, "S1", 1, 2, None, 1),
        (MONDAY, 2, "S2", 1, 1, None, 1),
        (date(2020, 1, 13), 1, "S2", 1, 1, 2, 2),
    ],
    analytics.artist_play_share: [
        ("AR1", 1, 3, 360, 0.6, 0.6),
        ("AR2", 2, 2, 0, 0.4, 1.0),
    ],
    analytics.artist_royalty_shares: [
        (JANUARY, "AR1", 2, 1, 2 / 3, 0.5),
        (JANUARY, "AR2", 1, 1, 1 / 3, 0.5),
    ],
    analytics.unplayed_catalog: [("S3", "Dust", "AR1", 1)],
    analytics.plays_by_weekday_hour: [
        *(
            (weekday, hour, "paid", 1, 1, 1 / 3)
            for weekday, hour in [(1, 0), (1, 1), (2, 0)]
        ),
        (1, 0, "free", 1, 1, 1.0),
    ],
    analytics.plays_by_release_decade: [
        (JANUARY, 1990, 2, 1, 1, 0.5),
        (JANUARY, None, 2, 1, 2, 0.5),
    ],
    analytics.plays_by_artist_origin: [(-5, 10, 3, 1, 1), (None, None, 2, 1, 2)],
    analytics.active_listeners_rolling: [
        (MONDAY, 3, 3, 3, 3),
        (date(2020, 1, 7), 1, 3, 3, 0),
        (date(2020, 1, 13), 1, 1, 3, 0),
    ],
    analytics.user_listening_profile: [
        (1, 3, 2, 2, 3, 2 / 3, 3, 2, "AR1"),
        (2, 1, 1, 1, 0, 1.0, 1, 1, "AR2"),
    ],
    quality.primary_key_audit: [
        ("users", "1", 2),
        ("songs", "S1", 2),
        ("artists", "AR1", 3),
        ("time", None, 1),
    ],
    quality.daily_fact_reconciliation: [
        (MONDAY, 4, 4, 1, 5, 2, 0.75),
        (date(2020, 1, 7), 1, 1, 0, 2, 1, 1.0),
        (date(2020, 1, 13), 1, 1, 0, 1, 1, 1.0),
        (None, 1, 1, 0, 2, 1, 1.0),
    ],
}


@pytest.mark.parametrize(
    "query", EXPECTED_REPORT_ROWS, ids=lambda query: query.__name__
)
def test_report_matches_expected_rows(run, query):
    assert_rows(run(query), EXPECTED_REPORT_ROWS[query])


def test_cube_distinguishes_subtotals_from_nulls(run):
    assert_rows(
        run(analytics.listening_cube).where("rolled_up IN (3, 6, 7)"),
        [
            (3, JANUARY, None, None, 4, 2, 2),
            (3, None, None, None, 1, 0, 1),
            (6, None, None, "Oslo", 4, 2, 2),
            (6, None, None, "", 1, 0, 1),
            (7, None, None, None, 5, 2, 2),
        ],
    )


def test_cumulative_shares_are_computed_across_multiple_partitions(spark, run):
    catalog = [
        make_song_record(f"S{n}", artist_id=f"A{n:02}", artist_name=str(n))
        for n in range(50)
    ]
    history = [play(1, T, artist=str(n)) for n in range(50)]
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        shares_df = run(analytics.artist_play_share, history, catalog)
        rows = shares_df.selectExpr(
            "rank", "cumulative_share", "spark_partition_id()"
        ).collect()
    assert_rows([row[:2] for row in rows], [(rank, rank / 50) for rank in range(1, 51)])
    assert len({row[2] for row in rows}) > 2


def test_heavy_hitters_are_counted_without_python_udfs(run):
    heavy_hitters_df = run(
        analytics.approx_heavy_songs,
        [play(1, T)] * 1_997 + [make_echo_play(1, T)] * 2 + PLAY_HISTORY[-1:],
    )
    assert not any(
        node in get_executed_plan(heavy_hitters_df)
        for node in ("Python", "Arrow", "Pandas")
    )
    assert_rows(
        heavy_hitters_df, [("Mora", "Tide", 1_997, 2_000), ("Vell", "Echo", 2, 2_000)]
    )


def test_retention_counts_users_who_never_played(run):
    history = [
        play(1, T - DAY_MS, registration=float(T + DAY_MS)),
        play(1, T + 15 * DAY_MS, registration=-1.0),
        visit(2, T, "Home", registration=float(T)),
        play(3, T),
    ]
    assert_rows(
        run(analytics.weekly_cohort_retention, history), [(MONDAY, 2, 2, 1, 0.5)]
    )


def test_funnel_steps_must_be_strictly_ordered(run):
    history = [
        *(play(user, T + n, level="free") for user in (1, 2) for n in (0, 0, 2)),
        *(visit(user, T + 2, "Submit Upgrade") for user in (1, 2)),
        visit(1, T + 1, "Upgrade"),
        visit(2, T, "Upgrade"),
        play(1, T + 3, level="paid"),
        play(3, 5, level="free"),
    ]
    expected = [(1, T, T + 1, T + 2, T + 3, 4, 1), (2, T, None, None, None, 1, 2)]
    assert_rows(run(analytics.upgrade_funnel, history), expected)


def test_platform_is_parsed_from_user_agent(run):
    history = [
        *[play(1, T, user_agent='"App/2 ( Linux ; x64)"')] * 2,
        visit(2, T, "Home", user_agent="App/3 (Linux", status=404),
        visit(None, T, "Home", user_agent='""'),
    ]
    expected = [("App", "Linux", 2, 1, 2, 0.5), (None, None, 1, 0, 0, 0.0)]
    assert_rows(run(analytics.activity_by_platform, history), expected)


def test_session_summary_and_skip_rates(run):
    history = [
        visit(1, T, "Home", item_in_session=0),
        *[play(1, T, item_in_session=1, length=100)] * 2,
        play(1, T + 25_000, length=100),
        visit(1, T + 200_000, "Error", status=500),
        make_echo_play(1, T + 200_000, length=100),
    ]
    history = [event | {"session_id": 7} for event in history]
    summary = (1, 7, T, T + 200_000, 5, 3, 1, 2, "Home", "NextSong")
    assert_rows(run(analytics.session_summary, history), [summary])
    assert_rows(
        run(analytics.song_skip_rates, history), [("Mora", "Tide", 2, 1, 0.5, 0.625)]
    )


def test_concurrent_streams_span_hours_with_exclusive_end_time(run):
    history = [
        play(1, T - 1_000, length=2),
        play(2, T, length=9),
        play(None, T + 1_000, length=9),
    ]
    assert_rows(
        run(analytics.peak_concurrent_streams, [*history, play(3, T, length=0)]),
        [(datetime(2020, 1, 5, 23), 1, 1, T - 1_000), (datetime(2020, 1, 6), 2, 2, T)],
    )


def test_session_overlaps_include_endpoints_and_require_different_locations(run):
    sessions = [(0, 10, "Oslo"), (10, 20, "Rome"), (15, 30, "Rome"), (0, 99, "")]
    history = [
        visit(1, T + offset, "Home", session_id=session_id, location=location)
        for session_id, (*offsets, location) in enumerate(sessions)
        for offset in offsets
    ]
    assert_rows(run(analytics.shared_account_overlaps, history), [(1, 3, 2, 2, T + 10)])


def test_artists_are_merged_and_clustered(run):
    aliases = [("AR1", "Nym"), ("AR3", " NYM"), ("AR3", "Oak"), ("AR4", "oak")]
    catalog = CATALOG + [
        make_song_record(None, artist_id=artist, artist_name=name)
        for artist, name in aliases
    ]
    golden_records_df = run(matching.artist_golden_records, [], catalog).where(
        "artist_id IN ('AR1', 'AR3')"
    )
    assert_rows(
        golden_records_df,
        [
            ("AR1", "Mora", None, Decimal("-0.1"), 12, 2),
            ("AR3", " NYM", None, None, None, 0),
        ],
    )
    assert_rows(
        run(matching.artist_identity_clusters, [], catalog),
        [
            ("AR2", "AR2", 1, 1),
            *((artist, "AR1", 3, 3) for artist in ("AR1", "AR3", "AR4")),
        ],
    )


def test_session_item_gaps_are_detected_across_buckets(run):
    items = [(0, T), (0, T), (2, T), (2, T + 1), (100_000, T), (-1, T)]
    history = [play(1, ts, session_id=1, item_in_session=item) for item, ts in items]
    assert_rows(
        run(quality.session_item_gaps, history), [(1, 1, 100_000, 99_998, 1, 1)]
    )


def test_volume_alerts_report_missing_days_and_ignore_far_future_events(run):
    volumes = dict.fromkeys([*range(9), *range(10, 21), 56], 3) | {14: 1, 15: 7, 900: 1}
    history = [
        play(n, T + day * DAY_MS)
        for day, volume in volumes.items()
        for n in range(volume)
    ]
    period = {"first_day": MONDAY, "last_day": MONDAY + timedelta(days=57)}
    days = sorted(run(quality.daily_volume_alerts, history, **period).collect())
    assert [day.verdict for day in days] == [
        *["unknown"] * 9 + ["missing"] + ["unknown"] * 4,
        *["low", "high", "unknown"] + ["normal"] * 4,
        *["missing"] * 35 + ["unknown", "missing"],
    ]


def test_resent_events_are_distinguished_from_new_events(run, tmp_path):
    lines = [
        ("a", 1, '{"ts":1}'),
        ("a", 2, '{"ts":2}'),
        ("b", 1, '{"ts":"2"}'),
        ("b", 2, ""),
    ]
    pq.write_table(
        create_arrow_table(LOG_LINE_COLUMNS, lines), tmp_path / "log_lines.parquet"
    )
    assert_rows(
        run(quality.resent_events_report, [{"ts": 1}]),
        [("a", 2, 1, 0, 1), ("b", 1, 0, 1, 0)],
    )


def test_song_file_compaction_preserves_numeric_literals(run, tmp_path):
    song_files = [("a.json", None, '{"song_id":1e3,"title":"old","title":1.50}')]
    pq.write_table(
        create_arrow_table(SONG_FILE_COLUMNS, song_files),
        tmp_path / "song_files.parquet",
    )
    assert_rows(run(ingest.compact_song_files), [("a.json", "1e3", "1.50", 3)])


def test_incoming_foreign_keys_are_checked_against_existing_data(run, tmp_path):
    plays = [(1, T), (9, T), (9, T + 1000), ("", T)]
    template = (
        '{{"page":"NextSong","artist":"Nova","song":"Glow","userId":"{}","ts":{}}}'
    )
    lines = [
        ("a", line_number, template.format(*row))
        for line_number, row in enumerate(plays)
    ]
    song_json = '{"song_id":"S9","title":"Glow","artist_id":"","artist_name":"Nova"}'
    song_files = [
        ("a.json", None, song_json),
        ("b.json", None, '{"song_id":"S8","artist_id":"AR1"}'),
    ]
    pq.write_table(
        create_arrow_table(LOG_LINE_COLUMNS, lines), tmp_path / "log_lines.parquet"
    )
    pq.write_table(
        create_arrow_table(SONG_FILE_COLUMNS, song_files),
        tmp_path / "song_files.parquet",
    )
    assert_rows(
        run(quality.foreign_key_audit),
        [
            ("songplays.start_time", "2020-01-06 00:00:01", 1),
            ("songplays.user_id", "9", 2),
            ("songplays.song_id", "S9", 4),
            ("songplays.artist_id", "", 4),
            ("songs.artist_id", "", 1),
        ],
    )


def test_column_profiles_count_every_row_and_measure_bytes(run):
    history = [
        {"song": "é", "ts": 1},
        {"song": "é", "ts": 1},
        {"song": "", "ts": 2},
        {"ts": 1},
    ]
    profiles = {
        row[:2]: row[2:]
        for row in run(quality.profile_staging_columns, history).collect()
    }
    assert len(profiles) == 28
    assert profiles["activity_log", "song"] == (4, 1, 2, 2, 1, 2)
    assert profiles["activity_log", "ts"] == (4, 0, 2, 3, None, None)
    assert profiles["activity_log", "artist"] == (4, 4, 0, 0, 0, None)
    assert profiles["song_catalog", "artist_id"] == (4, 0, 2, 3, 0, 3)
