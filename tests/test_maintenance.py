"""Test the data that maintenance jobs persist; their results are checked against SQL elsewhere."""

import json
from datetime import date, datetime
from pathlib import Path

import pytest

from playmart.functions.time import DAY_MS
from playmart.maintenance import dimensions, privacy, queries
from playmart.plans import load, star
from playmart.plans.export import export_wide_songplays
from playmart.schemas import SONGPLAYS, STAGING_EVENTS, STAGING_SONGS, USERS
from playmart.sources.feeds import parse_songs
from playmart.storage import files
from tests.compare import assert_rows, fetch
from tests.rows import (
    SONG_FILE_COLUMNS,
    catalog,
    events,
    create_dataframe,
    play,
    make_song_record,
)


def test_erasure_preserves_other_rows_and_their_ids(spark, warehouse):
    close_event = {"user_id": 2, "page": "Close Account", "ts": 1}
    events_df = events(
        spark, [play(1, 40 * DAY_MS), play(2, 2_000), play(None, 3_000), close_event]
    )
    load.store_tables(
        warehouse,
        events_df,
        catalog(spark, [make_song_record("S1")]),
        STAGING_EVENTS,
        SONGPLAYS,
        USERS,
    )
    retained_rows = warehouse.read(SONGPLAYS).filter("NOT user_id <=> 2").collect()
    unaffected_files = {
        name for name in warehouse.read(SONGPLAYS).inputFiles() if "1970-02" in name
    }
    assert_rows(privacy.erase_closed_accounts(warehouse), [(2, 1, 2, 1, 1, 0)])
    assert_rows(warehouse.read(SONGPLAYS), retained_rows)
    assert set() < unaffected_files < set(warehouse.read(SONGPLAYS).inputFiles())
    commit = warehouse.last_commit(SONGPLAYS)
    assert privacy.erase_closed_accounts(warehouse).isEmpty()
    assert warehouse.last_commit(SONGPLAYS) == commit
    assert_rows(
        warehouse.read(STAGING_EVENTS), events_df.filter("NOT user_id <=> 2").collect()
    )
    assert warehouse.unused_folders(STAGING_EVENTS) == []


def test_listener_sampling_is_stable_when_data_is_added(spark, warehouse):
    songs = catalog(
        spark,
        [
            make_song_record("S1"),
            make_song_record("S1"),
            make_song_record("S2", "Unplayed"),
        ],
    )

    def sample_user_ids(users):
        privacy.copy_sample(
            warehouse, events(spark, [play(user, 0) for user in users]), songs
        )
        return {row.user_id for row in warehouse.read(STAGING_EVENTS).collect()}

    small_sample = sample_user_ids([None, *range(1_000)])
    large_sample = sample_user_ids(range(5_000))
    assert small_sample == {user for user in large_sample if user < 1_000}
    assert 430 < len(large_sample) < 570
    assert_rows(warehouse.read(STAGING_SONGS).select("song_id"), [("S1",), ("S1",)])


def test_sampled_listeners_have_all_their_events_and_songs(spark, snapshot_dir):
    all_user_counts = fetch(
        snapshot_dir,
        """
        SELECT user_id, count(*), count(*) FILTER (
            page = 'NextSong'
            AND EXISTS (FROM song_catalog WHERE artist_name = artist AND title = song)
        )
        FROM activity_log
        GROUP BY user_id
        """,
    )
    sample = set(map(tuple, queries.sample_listeners(spark, snapshot_dir).collect()))
    assert sample and sample < set(all_user_counts)


def test_export_is_partitioned_by_month_and_replaces_previous_export(spark, tmp_path):
    folder = f"{tmp_path}/wide"
    songs = catalog(
        spark, [make_song_record("S1", year=1999), make_song_record("S1", year=2001)]
    )

    def run_export(*timestamps):
        events_df = events(spark, [play(1, ts) for ts in timestamps])
        dimensions = (
            star.build_users(events_df),
            star.build_songs(songs),
            star.build_artists(songs),
        )
        return export_wide_songplays(
            folder, star.fact_rows(events_df, songs), *dimensions
        )

    assert run_export(400 * DAY_MS) is None
    assert (
        spark.read.parquet(f"{run_export(0, 40 * DAY_MS, None)}/year=1971").count() == 1
    )
    assert files.list_subfolders(spark, folder) == [
        "year=1970",
        "year=__HIVE_DEFAULT_PARTITION__",
    ]
    assert files.list_subfolders(spark, f"{folder}/year=1970") == ["month=1", "month=2"]
    assert spark.read.parquet(folder).count() == 3
    folder = str(tmp_path)
    with pytest.raises(FileExistsError, match="not an export"):
        run_export(0)


def test_song_upsert_is_idempotent_and_preserves_table_on_failure(spark, warehouse):
    def upsert(*bodies):
        rows = [
            (f"{n}.json", datetime(2020, 1, 1), body) for n, body in enumerate(bodies)
        ]
        song_files = create_dataframe(spark, rows, **SONG_FILE_COLUMNS)
        dimensions.upsert_song_files(
            warehouse, parse_songs(song_files, "modified_at", "file_path")
        )

    def read_current_songs():
        return warehouse.read(dimensions.CURRENT_SONGS).select(
            "song_id", "title", "change"
        )

    dimensions.upsert_staged_songs(
        warehouse, catalog(spark, [make_song_record("S1"), make_song_record("S2")])
    )
    bodies = [json.dumps(make_song_record("S1", title)) for title in ("Old", "New")]
    upsert(*bodies)
    assert_rows(
        read_current_songs(), [("S1", "New", "updated"), ("S2", "Tide", "kept")]
    )
    upsert(*bodies)
    # The JSON body is intentionally truncated.
    with pytest.raises(Exception, match="invalid record"):
        upsert('{"song_id":')
    assert_rows(
        read_current_songs(), [("S1", "New", "unchanged"), ("S2", "Tide", "kept")]
    )
