"""Check that large micro-batches are written with minimal shuffling and bounded task sizes."""

from pyspark.sql.functions import expr, input_file_name, lit

from playmart.operators import joins, sizing
from playmart.streaming import sinks, visits
from playmart.streaming.replay import Replay
from tests.compare import assert_rows
from tests.rows import events, play
from tests.settings import count_rows_shuffled_by

SEEN_TABLE = sinks.weekly_partitioned_table("seen", {"id": "bigint"})


def test_large_batch_is_shuffled_once_without_shuffling_stored_rows(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_KEYS", 100)
    hour = expr("nullif(id div 1000, 0)")
    early_df = spark.range(3_000, 5_000, 400)
    late_df = spark.range(0, 4_000, 500)
    warehouse.write(
        SEEN_TABLE,
        sinks.with_time_partition_columns(spark.range(1, 3_000).union(early_df), hour),
    )
    batch_df = sinks.with_time_partition_columns(
        spark.range(3_000, 5_000).union(late_df), hour
    )
    batch = sinks.MicroBatch(warehouse, "query", 0, batch_df)
    shuffled_count = count_rows_shuffled_by(
        spark, lambda: batch.append_unseen(SEEN_TABLE, batch_df)
    )
    assert_rows(warehouse.read(SEEN_TABLE).select("id"), list(zip(range(5_000))))
    assert 2_000 <= shuffled_count < 3_000


def test_single_hour_batch_is_split_across_tasks(spark, warehouse, monkeypatch):
    monkeypatch.setattr(sizing, "ROWS_PER_TASK", 200)
    warehouse.create(SEEN_TABLE)
    batch_df = sinks.with_time_partition_columns(
        spark.range(4_000), lit(7).cast("bigint")
    )
    stored_df = sinks.MicroBatch(warehouse, "query", 0, batch_df).append_unseen(
        SEEN_TABLE, batch_df
    )
    assert_rows(stored_df.select("id"), list(zip(range(4_000))))
    rows_per_file_df = (
        stored_df.select(input_file_name().alias("file")).groupBy("file").count()
    )
    assert max(row["count"] for row in rows_per_file_df.collect()) < 400


def test_large_batch_visits_are_merged_across_multiple_tasks(
    spark, warehouse, tmp_path, monkeypatch
):
    monkeypatch.setattr(sizing, "ROWS_PER_TASK", 100)
    events_df = events(spark, [play(user, 5) for user in range(2_000)])
    replay = Replay.of_rows(events_df, str(tmp_path / "replay"), lit(0))
    replay.release(*replay.deliveries)
    stream_writer = visits.track_visits(replay.stream, warehouse)
    stream_writer.trigger(availableNow=True).start().awaitTermination()
    assert_rows(
        visits.get_visits_table(warehouse).read(),
        [(n, 5, 5, 1, 1) for n in range(2_000)],
    )
    files_df = warehouse.read(visits.VISITS).select(input_file_name().alias("file"))
    assert max(row["count"] for row in files_df.groupBy("file").count().collect()) < 200
