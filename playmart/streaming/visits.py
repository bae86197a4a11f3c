"""Sessionization of user events into visits, which late events may extend or merge."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if
from pyspark.sql.streaming import DataStreamWriter

from playmart.functions.events import is_play
from playmart.functions.time import HOUR_MS, utc_date, epoch_period_index
from playmart.operators.days import TouchedDays
from playmart.operators.dedup import FINGERPRINT_COLUMNS, fingerprint
from playmart.operators.sizing import write_task_count
from playmart.schemas import TableSpec
from playmart.storage.scratch import materialize
from playmart.storage.warehouse import Warehouse
from playmart.streaming.sinks import (
    MicroBatch,
    UpsertTable,
    weekly_partitioned_table,
    for_each_batch,
    with_time_partition_columns,
)

IDLE_TIMEOUT_MS = 30 * 60 * 1_000

VISITS = TableSpec(
    "visits",
    {
        "user_id": "bigint",
        "first_ts": "bigint",
        "last_ts": "bigint",
        "events": "bigint",
        "plays": "bigint",
    },
)
VISIT_EVENTS = weekly_partitioned_table(
    "visit_events",
    {"user_id": "bigint", "ts": "bigint", "play": "boolean", **FINGERPRINT_COLUMNS},
)


def get_visits_table(warehouse: Warehouse) -> UpsertTable:
    """Return the upsert table maintained by `track_visits`."""
    return UpsertTable(warehouse, VISITS, ["user_id", "first_ts", "last_ts"])


def track_visits(
    events: DataFrame, warehouse: Warehouse, idle_ms: int = IDLE_TIMEOUT_MS
) -> DataStreamWriter:
    """Maintain one row per visit: a sequence of a user's events with gaps of at most `idle_ms`.

    Each micro-batch merges its new events with stored visits nearby in time and replaces them.
    """
    visits = get_visits_table(warehouse)

    def process_batch(batch: MicroBatch) -> None:
        new_events = batch.append_unseen(VISIT_EVENTS, batch.rows)
        time_filter = TouchedDays(new_events, utc_date("ts")).come_near(
            "first_ts", "last_ts", idle_ms
        )
        user_ids = materialize(new_events.select("user_id").distinct())
        candidate_visits = visits.read(time_filter, user_ids)
        affected_visits = materialize(
            candidate_visits.join(user_ids, "user_id", "left_semi")
        )
        spans = aggregate_event_spans(new_events, idle_ms).unionByName(affected_visits)
        repartitioned = spans.repartition(
            write_task_count(new_events, affected_visits), "user_id"
        )
        visits.upsert(
            batch, merge_spans(repartitioned, idle_ms), deleted=affected_visits
        )

    activity = events.dropna(subset=["user_id", "ts"]).select(
        "user_id", "ts", is_play().alias("play"), *fingerprint(events)
    )
    with_partition_cols = with_time_partition_columns(
        activity, epoch_period_index("ts", HOUR_MS)
    )
    return for_each_batch(
        with_partition_cols, warehouse, "track_visits", process_batch, [VISIT_EVENTS]
    )


def aggregate_event_spans(activity: DataFrame, idle_ms: int) -> DataFrame:
    """Pre-aggregate each user's events into tumbling windows of `idle_ms`.

    Events in a window share a visit, so `merge_spans` sorts one row per window even for a hot key.
    """
    return (
        activity.groupBy("user_id", epoch_period_index("ts", idle_ms).alias("stretch"))
        .agg(
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
            count("*").alias("events"),
            count_if("play").alias("plays"),
        )
        .drop("stretch")
    )


def merge_spans(spans: DataFrame, idle_ms: int) -> DataFrame:
    """Merge each user's spans that overlap or are at most `idle_ms` apart."""
    user_window = Window.partitionBy("user_id").orderBy("first_ts")
    previous_max_ts = F.max("last_ts").over(
        user_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn("after_pause", col("first_ts") - previous_max_ts > idle_ms)
        .withColumn("visit", count_if("after_pause").over(user_window))
        .groupBy("user_id", "visit")
        .agg(
            F.min("first_ts").alias("first_ts"),
            F.max("last_ts").alias("last_ts"),
            F.sum("events").alias("events"),
            F.sum("plays").alias("plays"),
        )
        .drop("visit")
    )
