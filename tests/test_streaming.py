"""Tests for late events, restarts and failure recovery in the streaming jobs."""

import json
import os
from collections import Counter
from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, substring_index

from playmart.functions.time import DAY_MS
from playmart.ingest.admission import QUARANTINE
from playmart.operators.frames import union_with_label
from playmart.operators.joins import find_new_rows
from playmart.schemas import TRACED_EVENTS, TableSpec
from playmart.sources.folders import stream_documents, stream_lines
from playmart.streaming import activity, sinks, songplays, staging, visits
from playmart.streaming.replay import Replay
from playmart.streaming.sinks import MicroBatch, UpsertTable
from tests.compare import assert_rows
from tests.rows import (
    events,
    create_dataframe,
    play,
    make_song_record,
    write_file,
    write_json_lines,
)
from tests.settings import count_shuffled_rows

IDLE = visits.IDLE_TIMEOUT_MS


@pytest.fixture(autouse=True)
def merge_segments_often(monkeypatch):
    monkeypatch.setattr(sinks, "MERGE_EVERY", 2)


def run_available_now(job):
    job.trigger(availableNow=True).start().awaitTermination()


def run_with_failure_and_restart(job, warehouse, table, monkeypatch):
    """Inject a failure right after the commit to `table`, then restart to replay the batch."""
    original_commit = warehouse.commit

    def commit_then_fail(write, note, replacing=()):
        original_commit(write, note, replacing)
        if write.table.name == table.name and not replacing:
            raise OSError("lost the cluster")

    with monkeypatch.context() as patch:
        patch.setattr(warehouse, "commit", commit_then_fail)
        with pytest.raises(StreamingQueryException, match="lost the cluster"):
            run_available_now(job)
    run_available_now(job)


@pytest.fixture
def run_batches(spark, warehouse, tmp_path, monkeypatch):
    """Run a streaming job over batches of events, injecting a failure in the second batch."""

    def run(build_job, fail_after_table, *batches):
        events_df = union_with_label(
            "batch", {str(n): events(spark, batch) for n, batch in enumerate(batches)}
        )
        replay = Replay.of_rows(events_df, str(tmp_path / "replay"), col("batch"))
        job = build_job(replay.stream.drop("batch"), warehouse)
        for batch_index, delivery in enumerate(replay.deliveries):
            replay.release(delivery)
            if batch_index == 1:
                run_with_failure_and_restart(
                    job, warehouse, fail_after_table, monkeypatch
                )
            else:
                run_available_now(job)

    return run


def test_late_event_merges_two_visits(warehouse, run_batches):
    initial_plays = [
        play(1, DAY_MS - IDLE),
        play(1, DAY_MS + IDLE),
        play(1, DAY_MS + 2 * IDLE + 1),
    ]
    run_batches(
        visits.track_visits,
        visits.VISIT_EVENTS,
        initial_plays,
        [play(1, DAY_MS), initial_plays[0]],
    )
    assert_rows(
        visits.get_visits_table(warehouse).read(),
        [
            (1, initial_plays[0]["ts"], initial_plays[1]["ts"], 3, 3),
            (1, initial_plays[2]["ts"], initial_plays[2]["ts"], 1, 1),
        ],
    )


def test_hourly_activity_deduplicates_across_batches(warehouse, run_batches):
    first_play = play(1, 0, length=10)
    late_events = [
        first_play,
        play(1, 0, length=10, auth="Guest"),
        {"ts": -1, "status": 500},
        play(1, None),
    ]
    run_batches(
        activity.count_hours, activity.HOURLY_ACTIVITY, [first_play], late_events
    )
    assert_rows(
        activity.hourly_activity(warehouse).read(),
        [
            (datetime(1970, 1, 1), None, 2, 2, 0, Decimal(20)),
            (datetime(1969, 12, 31, 23), None, 1, 0, 1, Decimal(0)),
        ],
    )


def test_counts_distinct_listeners_per_window_across_batches(warehouse, run_batches):
    def build_top_song_job(stream, target_warehouse):
        return activity.chart_trends(
            stream, target_warehouse, k=1, slot_hours=24, slots=2
        )

    initial_plays = [play(1, 0), play(2, 0), play(3, 0, "Echo")]
    later_plays = [play(1, DAY_MS), play(4, DAY_MS, "Echo"), play(5, DAY_MS, "Echo")]
    run_batches(build_top_song_job, activity.WINDOW_GAINS, initial_plays, later_plays)
    assert_rows(
        activity.trending_songs(warehouse)
        .read()
        .select(F.day("window_start"), "song", "listeners"),
        [(31, "Tide", 2), (1, "Echo", 3), (2, "Echo", 2)],
    )


def test_small_batch_prunes_by_hour_and_shuffles_only_relevant_rows(spark, warehouse):
    table = sinks.weekly_partitioned_table("seen", {"id": "bigint"})
    hour = expr("nullif(id div 100, 0) - 50")
    warehouse.write(
        table, sinks.with_time_partition_columns(spark.range(0, 10_000, 2), hour)
    )
    batch_df = sinks.with_time_partition_columns(
        create_dataframe(spark, zip([0, 1, 4_950, 4_951, 9_000]), id="bigint"), hour
    )
    existing_df = sinks.read_batch_hours(warehouse, table, batch_df)
    new_df = find_new_rows(batch_df, existing_df).select("id")
    assert existing_df.count() == 150 and count_shuffled_rows(new_df) < 20
    assert_rows(new_df, [(1,), (4_951,)])


def test_user_totals_are_idempotent_on_batch_replay(warehouse, run_batches):
    batches = [play(1, 9, level="paid")], [play(1, 1, level="free")], [{"user_id": 1}]
    run_batches(activity.track_users, activity.USER_TOTALS, *batches)
    assert_rows(
        activity.user_totals(warehouse).read(), [(1, None, None, None, "paid", 9, 3, 2)]
    )


def test_log_files_are_staged_exactly_once(spark, warehouse, tmp_path, monkeypatch):
    # The third line is intentionally malformed.
    write_file(tmp_path / "log/2020/02/a.json", '{"ts":1}\n{"ts":1}\n{"ts":\n\n')
    job = staging.stage_lines(stream_lines(spark, str(tmp_path / "log")), warehouse)
    run_with_failure_and_restart(job, warehouse, QUARANTINE, monkeypatch)
    write_file(tmp_path / "log/2020/03/b.json", '{"ts":2}\n')
    # A file moved into the source folder keeps its original modification time, however old.
    os.utime(tmp_path / "log/2020/03/b.json", (0, 1_583_020_800))
    run_available_now(job)
    staged_df = warehouse.read(TRACED_EVENTS).select(
        substring_index("file_path", "/", -1), "ts"
    )
    assert_rows(staged_df, [("a.json", 1), ("a.json", 1), ("b.json", 2)])
    quarantined_df = warehouse.read(QUARANTINE).select("line_text", "outcome")
    assert_rows(quarantined_df, [('{"ts":', "malformed")])


def test_late_event_routing_is_unaffected_by_backlog(
    spark, warehouse, tmp_path, monkeypatch
):
    def write_events(name, *timestamps):
        write_json_lines(
            tmp_path / f"log/{name}.json", [{"ts": ts} for ts in timestamps]
        )

    write_events("2020-01-01", 5 * DAY_MS, 0)
    job = staging.route_late_events(
        stream_lines(spark, str(tmp_path / "log")), warehouse
    )
    run_available_now(job)
    write_events("2020-01-02", 4 * DAY_MS, 4 * DAY_MS - 1, 9 * DAY_MS, "not a time")
    write_events("2020-01-03", 5 * DAY_MS, None)
    write_events("undated", 99 * DAY_MS)
    run_with_failure_and_restart(job, warehouse, staging.DIVERTED_EVENTS, monkeypatch)

    assert warehouse.read(staging.ON_TIME_EVENTS).count() == 4
    assert_rows(
        warehouse.read(staging.DIVERTED_EVENTS).select(
            "delivery_date", "route", "cutoff_ts", "ts"
        ),
        [
            (date(2020, 1, 2), "late", 4 * DAY_MS, 4 * DAY_MS - 1),
            (date(2020, 1, 3), "late", 8 * DAY_MS, 5 * DAY_MS),
            (date(2020, 1, 3), "undated", 8 * DAY_MS, None),
        ],
    )


def test_play_matches_song_arriving_up_to_a_week_late(
    spark, warehouse, tmp_path, monkeypatch
):
    def write_plays(name, *days):
        write_json_lines(
            tmp_path / f"log/{name}.json", [play(1, day * DAY_MS) for day in days]
        )

    def write_song(arrival_day):
        path = tmp_path / f"songs/A/{arrival_day}.json"
        write_file(path, json.dumps(make_song_record("S1"), indent=1))
        os.utime(path, (0, arrival_day * DAY_MS // 1_000))

    write_plays("early", 2, 3)
    (tmp_path / "songs").mkdir()
    log_stream = stream_lines(spark, f"{tmp_path}/log")
    job = songplays.match_feeds(
        log_stream, stream_documents(spark, f"{tmp_path}/songs"), warehouse
    )
    run_available_now(job)
    write_song(10)
    write_song(11)
    run_with_failure_and_restart(job, warehouse, songplays.ARRIVED_SONGS, monkeypatch)
    write_plays("later", 30)
    run_available_now(job)
    arrived_at = datetime(1970, 1, 11)
    assert_rows(
        songplays.read_feed_matches(warehouse).select("start_time", "song_arrived_at"),
        [(datetime(1970, 1, 4), arrived_at), (datetime(1970, 1, 31), arrived_at)],
    )


def test_upserts_skip_replayed_batches_and_are_compacted(spark, warehouse):
    spec = TableSpec("scores", {"id": "int", "score": "int"})
    table = UpsertTable(warehouse, spec, ["id"], compact_every=3)

    def make_scores_df(*rows):
        return create_dataframe(spark, rows, **spec.columns)

    def upsert(query_id, batch_id, *rows, deleted=None):
        batch = MicroBatch(warehouse, query_id, batch_id, make_scores_df(*rows))
        table.upsert(batch, batch.rows, deleted)

    upsert("query", 0, (1, 10), (2, 20), (None, 0))
    upsert("query", 1, (1, 11), deleted=make_scores_df((1, 10), (2, 20)))
    upsert("query", 1, (9, 99))
    assert_rows(table.read(), [(1, 11), (None, 0)])
    upsert("query with a new checkpoint", 0, (None, 1))
    assert_rows(warehouse.read(spec), [(1, 11), (None, 1)])


def test_trends_store_each_play_once_across_sliding_windows(warehouse, run_batches):
    slide_ms = DAY_MS // 4
    initial_plays = [
        play(1, 10 * slide_ms),
        play(1, 16 * slide_ms),
        play(2, 11 * slide_ms),
    ]
    late_plays = [
        play(1, 8 * slide_ms),
        play(1, 13 * slide_ms),
        play(2, 12 * slide_ms),
        play(3, 30 * slide_ms),
    ]
    run_batches(activity.chart_trends, activity.WINDOW_GAINS, initial_plays, late_plays)
    window_user_pairs = {
        (row["ts"] // slide_ms - n, row["user_id"])
        for row in initial_plays + late_plays
        for n in range(4)
    }
    expected_listeners = Counter(
        datetime(1970, 1, 1) + timedelta(hours=6 * start)
        for start, _ in window_user_pairs
    )
    trends_df = activity.trending_songs(warehouse).read()
    assert_rows(
        trends_df.select("window_start", "listeners"), list(expected_listeners.items())
    )
    # One row per play, plus two for each stored play whose predecessor is now a late play.
    assert warehouse.read(activity.WINDOW_GAINS).count() == 7 + 2 * 2
