"""Streaming aggregations of events: user totals, hourly activity and trending songs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    desc,
    explode,
    isnotnull,
    lag,
    least,
    lit,
    sequence,
    when,
    zeroifnull,
)
from pyspark.sql.streaming import DataStreamWriter

from playmart.functions.events import is_error, is_play, latest_user_state
from playmart.functions.time import HOUR_MS, hour_start, epoch_period_index
from playmart.operators.days import touched_hours
from playmart.operators.dedup import FINGERPRINT_COLUMNS, fingerprint
from playmart.operators.frames import union_all
from playmart.operators.joins import prefilter_by_batch_keys
from playmart.operators.ranking import top_k
from playmart.operators.sizing import task_count_by_rows
from playmart.plans.star import MATCH_KEY, plays
from playmart.schemas import USERS, TableSpec
from playmart.storage.warehouse import Warehouse
from playmart.streaming.sinks import (
    MicroBatch,
    UpsertTable,
    weekly_partitioned_table,
    for_each_batch,
    read_batch_hours,
    with_time_partition_columns,
)

USER_TOTALS = TableSpec(
    "user_totals",
    {**USERS.columns, "last_ts": "bigint", "events": "bigint", "plays": "bigint"},
)
HOURLY_ACTIVITY = TableSpec(
    "hourly_activity",
    {
        "hour_start": "timestamp_ntz",
        "level": "string",
        "events": "bigint",
        "plays": "bigint",
        "errors": "bigint",
        "track_seconds": "decimal(28,5)",
    },
)
# Each event's contribution to the hourly metrics, stored so that duplicates are not counted again.
COUNTED_EVENTS = weekly_partitioned_table(
    "counted_events", {**HOURLY_ACTIVITY.columns, **FINGERPRINT_COLUMNS}
)
TRENDING_SONGS = TableSpec(
    "trending_songs",
    {
        "window_start": "timestamp_ntz",
        "rank": "int",
        "artist": "string",
        "song": "string",
        "listeners": "bigint",
    },
)
_SONG_KEY_COLUMNS = dict.fromkeys(MATCH_KEY, "string")
# Distinct (song, user) pairs per slot, the slide interval that starts at `hour`.
SLOT_LISTENERS = weekly_partitioned_table(
    "slot_listeners", {**_SONG_KEY_COLUMNS, "user_id": "bigint"}
)
# Per-batch deltas, positive or negative, to a song's listener count. Each applies to the window
# starting at `hour` and to the `earlier_windows` windows before it; null means zero.
WINDOW_GAINS = weekly_partitioned_table(
    "window_gains",
    {**_SONG_KEY_COLUMNS, "listeners": "bigint", "earlier_windows": "int"},
)


def user_totals(warehouse: Warehouse) -> UpsertTable:
    """Return the table maintained by `track_users`."""
    return UpsertTable(warehouse, USER_TOTALS, ["user_id"])


def track_users(events: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Maintain each user's latest profile and running request and play counts.

    State is one row per user, and partial aggregation prevents a hot key, such as a shared account,
    from causing skew.
    """
    totals = (
        events.filter(isnotnull("user_id"))
        .groupBy("user_id")
        .agg(
            latest_user_state().alias("latest"),
            count("*").alias("events"),
            count_if(is_play()).alias("plays"),
        )
        .select("user_id", "latest.*", "events", "plays")
    )
    table = user_totals(warehouse)

    def process_batch(batch: MicroBatch) -> None:
        if batch.is_committed(USER_TOTALS):
            # Spark saves state as the batch is consumed, so a retried batch must be consumed too.
            batch.rows.write.format("noop").mode("append").save()
        else:
            table.upsert(batch, batch.rows)

    return for_each_batch(totals, warehouse, "track_users", process_batch).outputMode(
        "update"
    )


def hourly_activity(warehouse: Warehouse) -> UpsertTable:
    """Return the table maintained by `count_hours`."""
    return UpsertTable(warehouse, HOURLY_ACTIVITY, ["hour_start", "level"])


def count_hours(events: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Aggregate requests, plays, errors and track time by hour and tier, including late events."""
    table = hourly_activity(warehouse)
    metrics = {
        "events": lit(1),
        "plays": when(is_play(), 1).otherwise(0),
        "errors": when(is_error(), 1).otherwise(0),
        "track_seconds": when(is_play() & (col("length") > 0), col("length")).otherwise(
            0
        ),
    }

    def process_batch(batch: MicroBatch) -> None:
        new_events = batch.append_unseen(COUNTED_EVENTS, batch.rows)
        updated_totals = (
            union_all(
                [new_events, table.read(keys=new_events.select("hour_start", "level"))]
            )
            .groupBy("hour_start", "level")
            .agg(
                count("hour").alias("added"),
                *(F.sum(name).alias(name) for name in metrics),
            )
        )
        table.upsert(batch, updated_totals.filter("added > 0"))

    event_metrics = with_time_partition_columns(
        events.dropna(subset="ts"), epoch_period_index("ts", HOUR_MS)
    ).select(
        hour_start("ts").alias("hour_start"),
        "level",
        *(metric.alias(name) for name, metric in metrics.items()),
        *fingerprint(events),
        "hour",
        "week",
    )
    return for_each_batch(
        event_metrics, warehouse, "count_hours", process_batch, [COUNTED_EVENTS]
    )


def trending_songs(warehouse: Warehouse) -> UpsertTable:
    """Return the table maintained by `chart_trends`."""
    return UpsertTable(warehouse, TRENDING_SONGS, ["window_start", "rank"])


def chart_trends(
    events: DataFrame,
    warehouse: Warehouse,
    k: int = 10,
    slot_hours: int = 6,
    slots: int = 4,
) -> DataStreamWriter:
    """Maintain the top `k` songs by distinct listeners per window of `slots * slot_hours` hours.

    Windows slide by one slot. Counts never decrease, so a batch aggregates only the songs with new
    listeners and ranks them against the stored top `k`. Each play is shuffled as a single row and
    exploded into its windows only in the task that aggregates them.
    """
    table = trending_songs(warehouse)
    hour = col("hour")
    lookback_hours = (slots - 1) * slot_hours
    window_start = hour_start(hour * HOUR_MS).alias("window_start")

    def explode_slots(df: DataFrame, min_offset: int, max_offset: int) -> DataFrame:
        """Repeat each row for every slot from `min_offset` to `max_offset` hours after its own."""
        return with_time_partition_columns(
            df, explode(sequence(hour + min_offset, hour + max_offset, lit(slot_hours)))
        )

    def count_earlier_windows(previous_slot: Column) -> Column:
        """Count the windows that start before a slot and contain it but not `previous_slot`."""
        return least((hour - previous_slot) / slot_hours, lit(slots)).cast("int") - 1

    def compute_listener_deltas(new_listeners: DataFrame) -> DataFrame:
        """Compute deltas, counting a listener at their first slot per window; late data can move it."""
        hour_filter = touched_hours(
            explode_slots(new_listeners.select(hour), -lookback_hours, lookback_hours),
            "hour",
            "week",
        )
        previous_folders = warehouse.last_commit(SLOT_LISTENERS).folders[:-1]
        history_df = warehouse.read(SLOT_LISTENERS, hour_filter, previous_folders)
        stored_listeners = prefilter_by_batch_keys(
            history_df, new_listeners, *MATCH_KEY, "user_id"
        ).withColumn("stored_hour", hour)
        window_spec = Window.partitionBy(*MATCH_KEY, "user_id").orderBy(hour)
        previous_stored_slot = F.max("stored_hour").over(
            window_spec.rowsBetween(Window.unboundedPreceding, -1)
        )
        return (
            union_all([stored_listeners, new_listeners])
            .withColumn("now", count_earlier_windows(lag(hour).over(window_spec)))
            .withColumn(
                "was",
                when(
                    isnotnull("stored_hour"),
                    count_earlier_windows(previous_stored_slot),
                ),
            )
            .filter("now IS DISTINCT FROM was")
            .selectExpr("*", "stack(2, now, 1, was, -1) AS (earlier_windows, change)")
            .dropna(subset="earlier_windows")
            .groupBy("hour", "week", *MATCH_KEY, "earlier_windows")
            .agg(F.sum("change").alias("listeners"))
        )

    def count_listeners(deltas: DataFrame) -> DataFrame:
        """Count listeners per song and window: exact where `deltas` apply, otherwise a lower bound."""
        deltas_in_range = read_batch_hours(
            warehouse,
            WINDOW_GAINS,
            explode_slots(deltas.select(hour), -lookback_hours, lookback_hours),
        )
        # Every slot within `lookback_hours` of a delta shares a time bin with one end of that range.
        time_bin = epoch_period_index("hour", 2 * lookback_hours + slot_hours)
        range_bounds = deltas.withColumn(
            "hour", explode(array(hour - lookback_hours, hour + lookback_hours))
        )
        first_window_hour = hour - zeroifnull("earlier_windows") * slot_hours
        return (
            prefilter_by_batch_keys(deltas_in_range, range_bounds, time_bin, *MATCH_KEY)
            .drop("week")
            .repartition(task_count_by_rows(deltas, slots), *MATCH_KEY)
            .withColumn(
                "hour", explode(sequence(first_window_hour, hour, lit(slot_hours)))
            )
            .groupBy("hour", *MATCH_KEY)
            .agg(F.sum("listeners").alias("listeners"))
            .select(window_start, *MATCH_KEY, "listeners")
        )

    def process_batch(batch: MicroBatch) -> None:
        batch.commit(
            {
                WINDOW_GAINS: compute_listener_deltas(
                    batch.append_unseen(SLOT_LISTENERS, batch.rows)
                )
            }
        )
        deltas = warehouse.read_last_append(WINDOW_GAINS)
        affected_windows = (
            explode_slots(deltas.select(hour).distinct(), -lookback_hours, 0)
            .select(window_start)
            .distinct()
        )
        rank_order = [desc("listeners"), *MATCH_KEY]
        top_updated_songs = top_k(
            count_listeners(deltas), ["window_start"], rank_order, k
        )
        candidates = (
            union_all([top_updated_songs, table.read(keys=affected_windows)])
            .groupBy("window_start", *MATCH_KEY)
            .agg(F.max("listeners").alias("listeners"))
            .join(affected_windows, "window_start")
        )
        table.upsert(batch, top_k(candidates, ["window_start"], rank_order, k))

    valid_plays = plays(events).dropna(subset=["ts", *MATCH_KEY, "user_id"])
    slot_start = epoch_period_index("ts", slot_hours * HOUR_MS) * slot_hours
    slot_listeners = with_time_partition_columns(valid_plays, slot_start).select(
        *SLOT_LISTENERS.columns
    )
    append_tables = [SLOT_LISTENERS, WINDOW_GAINS]
    return for_each_batch(
        slot_listeners, warehouse, "chart_trends", process_batch, append_tables
    )
