"""Checks for incomplete or duplicate log deliveries."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    date_add,
    expr,
    isnull,
    lit,
    median,
    when,
)

from playmart.functions.time import DAY_MS, epoch_ms, utc_date
from playmart.operators.dedup import FINGERPRINT_COLUMNS, fingerprint
from playmart.operators.joins import lookup_join
from playmart.storage.scratch import materialize


def check_daily_volume(
    events: DataFrame,
    first_day: date,
    last_day: date,
    weeks: int = 4,
    tolerance: float = 2.0,
) -> DataFrame:
    """Compare each day's event count with the same weekday over the preceding `weeks` weeks.

    `expected_events` is the median over baseline days that had events, or null if fewer than two
    did. `verdict` is 'missing' for a day without events, however long the outage. Otherwise it is
    'low' or 'high' beyond a factor of `tolerance`, 'normal' within it, or 'unknown' when there is
    no baseline.
    """
    lookback_start_ms = epoch_ms(first_day) - 7 * weeks * DAY_MS
    in_range = col("ts").between(lookback_start_ms, epoch_ms(last_day) + DAY_MS - 1)
    lagged_counts = (
        events.filter(in_range)
        .groupBy(utc_date("ts").alias("day"))
        .count()
        .selectExpr("*", f"explode(sequence(0, {weeks:d})) AS weeks_later")
        .selectExpr(
            "date_add(day, 7 * weeks_later) AS event_date", "weeks_later", "count"
        )
    )
    date_spine = events.sparkSession.range((last_day - first_day).days + 1).select(
        date_add(lit(first_day), col("id").cast("int")).alias("event_date")
    )
    baseline_count = when(col("weeks_later") > 0, col("count"))
    actual = col("events")
    expected = col("expected_events")
    verdict = (
        when(actual == 0, "missing")
        .when(expected.isNull(), "unknown")
        .when(actual * tolerance < expected, "low")
        .when(actual > expected * tolerance, "high")
        .otherwise("normal")
    )
    return (
        date_spine.unionByName(lagged_counts, allowMissingColumns=True)
        .filter(col("event_date").between(first_day, last_day))
        .groupBy("event_date")
        .agg(
            expr("sum(IF(weeks_later = 0, count, 0))").alias("events"),
            when(count(baseline_count) > 1, median(baseline_count)).alias(
                "expected_events"
            ),
        )
        .withColumn("verdict", verdict)
    )


def count_resent_events(delivery: DataFrame, history: DataFrame) -> DataFrame:
    """Count duplicate and new records per `file_path` in a delivery of parsed events.

    `already_staged` counts records identical to an event in `history`. Of the others, `repeated`
    counts duplicates of an event in the same or an earlier file, and `new_events` counts the rest.
    """
    join_keys = list(FINGERPRINT_COLUMNS)
    fingerprint_counts = materialize(
        delivery.groupBy("file_path", *fingerprint(history)).agg(
            count("*").alias("copies")
        )
    )
    first_occurrences = (
        fingerprint_counts.unionByName(
            history.select(*fingerprint(history)), allowMissingColumns=True
        )
        .groupBy(*join_keys)
        .agg(
            F.min("file_path").alias("first_file"),
            bool_or(isnull("copies")).alias("staged"),
        )
        .dropna(subset="first_file")
    )
    is_new = "int(NOT staged AND file_path = first_file)"
    return (
        lookup_join(fingerprint_counts, first_occurrences, join_keys)
        .groupBy("file_path")
        .agg(
            F.sum("copies").alias("records"),
            expr("sum(IF(staged, copies, 0))").alias("already_staged"),
            expr(f"sum(IF(staged, 0, copies - {is_new}))").alias("repeated"),
            expr(f"sum({is_new})").alias("new_events"),
        )
    )
