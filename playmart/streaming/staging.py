"""Streaming ingestion of log files into staging tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, unix_date, when
from pyspark.sql.streaming import DataStreamWriter

from playmart.functions.events import delivery_date
from playmart.functions.time import DAY_MS
from playmart.ingest.admission import QUARANTINE
from playmart.schemas import STAGING_EVENTS, TRACED_EVENTS, TableSpec
from playmart.sources.feeds import LOG_MAPPING, check_log_lines
from playmart.sources.json_records import (
    JsonMapping,
    invalid_records,
    filter_valid_records,
)
from playmart.storage.warehouse import Warehouse
from playmart.streaming.sinks import MicroBatch, cached, for_each_batch

_ROUTED_COLUMNS = {
    **STAGING_EVENTS.columns,
    "delivery_date": "date",
    "route": "string",
    "cutoff_ts": "bigint",
}
ON_TIME_EVENTS = TableSpec(STAGING_EVENTS.name, _ROUTED_COLUMNS)
DIVERTED_EVENTS = TableSpec("diverted_events", _ROUTED_COLUMNS)


def stage_lines(
    lines: DataFrame, warehouse: Warehouse, mapping: JsonMapping = LOG_MAPPING
) -> DataStreamWriter:
    """Append valid lines to `staging_events` with their source file and quarantine invalid ones."""
    if "line_no" not in lines.columns:
        lines = lines.withColumn("line_no", lit(None).cast("bigint"))

    def process_batch(batch: MicroBatch) -> None:
        with cached(batch.rows) as df:
            batch.commit(
                {
                    QUARANTINE: invalid_records(df),
                    TRACED_EVENTS: filter_valid_records(df),
                }
            )

    validated = check_log_lines(lines, mapping)
    return for_each_batch(
        validated, warehouse, "stage_lines", process_batch, [TRACED_EVENTS, QUARANTINE]
    )


def route_late_events(
    lines: DataFrame,
    warehouse: Warehouse,
    allowed_lateness_ms: int = DAY_MS,
    mapping: JsonMapping = LOG_MAPPING,
) -> DataStreamWriter:
    """Stage on-time events from daily deliveries and route the rest to `diverted_events`.

    An event is late if it is more than `allowed_lateness_ms` behind the maximum event time of
    earlier deliveries. Unlike a watermark, this retains late events, as well as those with a null
    timestamp. Deliveries must arrive complete and in order, but a micro-batch may contain several,
    e.g. after an outage. Invalid lines and files without a date in their name are skipped.
    """

    def process_batch(batch: MicroBatch) -> None:
        previous_max_ts = warehouse.last_commit(ON_TIME_EVENTS).note.get("newest_ts")
        with cached(batch.rows) as df:
            routed, max_ts = _route(df, previous_max_ts, allowed_lateness_ms)
            # The cutoff only advances with the last commit, so a retry routes the batch identically.
            outputs = {
                DIVERTED_EVENTS: routed.filter("route != 'on_time'"),
                ON_TIME_EVENTS: routed.filter("route = 'on_time'"),
            }
            batch.commit(outputs, newest_ts=max_ts)

    dated_lines = lines.withColumn("delivery_date", delivery_date()).dropna(
        subset="delivery_date"
    )
    events = filter_valid_records(check_log_lines(dated_lines, mapping)).drop(
        "line_text"
    )
    tables = [ON_TIME_EVENTS, DIVERTED_EVENTS]
    return for_each_batch(events, warehouse, "route_late_events", process_batch, tables)


def _route(
    events: DataFrame, max_ts: int | None, allowed_lateness_ms: int
) -> tuple[DataFrame, int | None]:
    """Return `events` with `cutoff_ts` and `route` added, and the updated maximum event time."""
    cutoff = lit(None).cast("bigint")
    delivery_day = unix_date("delivery_date")
    for day, daily_max_ts in sorted(events.groupBy(delivery_day).max("ts").collect()):
        if max_ts is not None:
            cutoff = when(delivery_day == day, max_ts - allowed_lateness_ms).otherwise(
                cutoff
            )
        max_ts = max(
            (ts for ts in (max_ts, daily_max_ts) if ts is not None), default=None
        )
    ts = col("ts")
    route = when(ts.isNull(), "undated").when(ts < cutoff, "late").otherwise("on_time")
    return events.withColumns({"cutoff_ts": cutoff, "route": route}), max_ts
