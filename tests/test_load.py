from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.sql.functions import spark_partition_id
from playmart.plain_sql import with_shared_definitions
from playmart.plans import load, queries, star, stored_reads
from playmart.schemas import (
    ALL_TABLES,
    ARTISTS,
    SONGPLAYS,
    SONGS,
    STAGING_EVENTS,
    STAGING_SONGS,
    TIME,
    USERS,
    TableSpec,
)
from playmart.session import session_settings
from playmart.storage.warehouse import Warehouse
from tests.compare import assert_matches_sql, assert_rows, fetch
from tests.feeds import EXPECTED_FACTS, EXPECTED_ROW_COUNTS, write_feeds
from tests.rows import catalog, events, play, make_song_record, write_file
from tests.settings import NO_BROADCAST_CONF, get_executed_plan


@pytest.fixture
def feeds(tmp_path):
    return write_feeds(tmp_path)


def sizes(warehouse):
    return {table.name: warehouse.read(table).count() for table in ALL_TABLES}


def test_full_load_builds_star_schema_and_overwrites_on_rerun(spark, warehouse, feeds):
    load.run(warehouse, *feeds)
    load.run(warehouse, *feeds)
    assert sizes(warehouse) == EXPECTED_ROW_COUNTS
    facts = warehouse.read(SONGPLAYS)
    assert_rows(
        facts.drop("songplay_id", "location", "user_agent"),
        [row[1:] for row in EXPECTED_FACTS],
    )
    assert_rows(facts.select("songplay_id"), zip(range(len(EXPECTED_FACTS))))
    staged = warehouse.read(STAGING_EVENTS), warehouse.read(STAGING_SONGS)
    assert_rows(
        star.build_songplays(*staged).drop("location", "user_agent"), EXPECTED_FACTS
    )
    for table in ALL_TABLES:
        parquet_df = spark.read.parquet(warehouse.read(table).inputFiles()[0])
        assert parquet_df.dtypes[: len(table.columns)] == list(table.columns.items())
    assert_rows(
        warehouse.read(ARTISTS),
        [
            ("AR1", "Mora", "Porto", Decimal("41.14961"), Decimal("-8.61099")),
            ("AR2", "Vell", "", None, None),
            ("AR2", "Vell", "Oslo", None, None),
            ("AR3", "Nym", None, None, None),
        ],
    )


def test_append_interrupted_between_commits_resumes_without_duplicate_writes(
    spark, warehouse, feeds, monkeypatch
):
    load.run(warehouse, *feeds, mode="append")
    original_commit = warehouse.commit

    def interrupt_songs_commit(write, note):
        if write.table is SONGS:
            raise KeyboardInterrupt
        original_commit(write, note)

    monkeypatch.setattr(warehouse, "commit", interrupt_songs_commit)
    with pytest.raises(KeyboardInterrupt):
        load.run(warehouse, *feeds, mode="append")

    restarted = Warehouse(spark, warehouse.root)
    committed_fact_paths = restarted.paths(SONGPLAYS)
    assert load.resume(restarted) == [SONGS, ARTISTS, TIME]
    assert load.resume(restarted) == []
    assert restarted.paths(SONGPLAYS) == committed_fact_paths
    assert restarted.unused_folders(SONGS) == []
    assert sizes(restarted) == {
        name: 2 * count for name, count in EXPECTED_ROW_COUNTS.items()
    }
    assert_rows(restarted.read(SONGPLAYS).select("songplay_id"), zip(range(10)))


# These records are intentionally invalid.
@pytest.mark.parametrize(
    ("feed", "text"),
    [
        (0, '{"ts":1}{"ts":2}'),
        (0, '{"userId":"abc"}'),
        (1, '{"year":1}\n{"year":2}'),
        (1, '{"year":1}\x1e{"year":2}'),
    ],
)
def test_invalid_record_fails_load_and_preserves_earlier_tables(
    warehouse, feeds, feed, text
):
    write_file(Path(feeds[feed]) / "deep/down/bad.json", text)
    with pytest.raises(Exception, match="invalid record in .*bad.json"):
        load.run(warehouse, *feeds)
    assert tuple(filter(warehouse.exists, ALL_TABLES)) == ALL_TABLES[:feed]


def test_invalid_coordinate_preserves_tables_loaded_before_artists(warehouse, feeds):
    write_file(
        Path(feeds[1]) / "bad.json", '{"artist_id":"AR9","artist_latitude":"41N"}'
    )
    with pytest.raises(Exception, match="artist_latitude is not a decimal"):
        load.run(warehouse, *feeds)
    assert tuple(filter(warehouse.exists, ALL_TABLES))[2:] == (SONGPLAYS, USERS, SONGS)
    assert warehouse.unused_folders(TIME) == []


def test_reset_truncates_only_staging_and_star_tables(spark, warehouse, feeds):
    unrelated_table = TableSpec("other", {"id": "bigint"})
    warehouse.write(unrelated_table, spark.range(3))
    load.stage(warehouse, *feeds)
    assert load.reset(warehouse) == []
    assert set(sizes(warehouse).values()) == {0}
    for table in ALL_TABLES:
        assert list(warehouse.last_commit(table).columns.items()) == list(
            table.columns.items()
        )
        if not table.bucket_by:
            parquet_df = spark.read.parquet(warehouse.folder(table)).drop("segment_id")
            assert (
                parquet_df.dtypes == list(table.columns.items())
                and parquet_df.isEmpty()
            )
    assert warehouse.read(unrelated_table).count() == 3
    with pytest.raises(LookupError, match="no load to resume"):
        load.resume(warehouse)


def test_regular_users_join_without_shuffle_and_hot_key_is_split_across_tasks(
    spark, tmp_path
):
    warehouse = Warehouse(spark, str(tmp_path), buckets=64)
    plays = [play(user, 0, level="free") for user in (None, *range(1_800))]
    plays += [play(0, second * 1_000, level="paid") for second in range(200)]
    high_parallelism_conf = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.shuffle.partitions": "24",
        "spark.sql.files.minPartitionNum": "48",
    }
    with session_settings(spark, high_parallelism_conf):
        songs = catalog(spark, [make_song_record("S1")])
        load.store_tables(warehouse, events(spark, plays), songs, SONGPLAYS, USERS)

    def count_hot_key_rows_per_task(facts, users):
        task = spark_partition_id().alias("task")
        return facts.filter("user_id = 0").select(task).groupBy("task").count()

    with session_settings(spark, NO_BROADCAST_CONF):
        join_inputs = (
            stored_reads.read_colocated(warehouse, table)
            for table in (SONGPLAYS, USERS)
        )
        actual_regular = stored_reads.user_join_inflation(*join_inputs)
        assert "Exchange" not in get_executed_plan(actual_regular)
    expected_regular = [(user, 1, 1, 1, 1) for user in range(1, 1_800)]
    assert_rows(actual_regular, expected_regular)
    assert stored_reads.join_by_user(warehouse, count_hot_key_rows_per_task).count() > 1
    assert_rows(
        stored_reads.stored_join_inflation(warehouse),
        [(0, 201, 2, 402, 201), *expected_regular],
    )


def test_initial_and_resumed_load_round_to_whole_numbers(warehouse, feeds):
    load.run(warehouse, *feeds, tables=ALL_TABLES[:5], whole_numbers=True)
    load.resume(warehouse)
    assert_rows(
        warehouse.read(SONGS).filter("song_id = 'SO1'").select("duration"), [(200,)]
    )
    assert_rows(
        warehouse.read(ARTISTS).select("latitude", "longitude").dropna(), [(41, -9)]
    )


@pytest.mark.parametrize(
    ("query", "rows", "earlier_rows"),
    [
        (queries.build_songplays, "facts", None),
        (queries.run_full_load, "delivered_facts", None),
    ],
)
def test_unordered_facts_match_sql_and_have_contiguous_ids(
    spark, snapshot_dir, query, rows, earlier_rows
):
    songplays = query(spark, snapshot_dir)
    statement = f"SELECT * FROM {rows}"
    assert songplays.dtypes == list(SONGPLAYS.columns.items())
    facts = songplays.drop("songplay_id")
    assert_matches_sql(facts, snapshot_dir, with_shared_definitions(statement))
    first_id = (
        len(fetch(snapshot_dir, f"SELECT * FROM {earlier_rows}")) if earlier_rows else 0
    )
    assert_rows(
        songplays.select("songplay_id"), zip(range(first_id, first_id + facts.count()))
    )


def test_build_artists_raises_on_invalid_coordinates(spark):
    with pytest.raises(Exception, match="artist_latitude is not a decimal"):
        star.build_artists(
            catalog(spark, [make_song_record("S1", artist_latitude="41N")])
        ).collect()
