"""Completeness checks for rows lost before staging or between staging and the fact table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    isnull,
    to_date,
    try_divide,
    when,
    zeroifnull,
)

from playmart.functions.events import SESSION_KEY, is_play
from playmart.operators.dedup import deduplicate_by_fingerprint
from playmart.operators.scans import with_preceding
from playmart.plans.star import select_with_match_key, join_catalog, with_start_time


def reconcile_by_day(
    events: DataFrame, catalog: DataFrame, facts: DataFrame
) -> DataFrame:
    """Return daily row counts after staging, play filtering, the catalog join and deduplication."""
    event_date = to_date("start_time").alias("event_date")
    staged_counts = (
        join_catalog(with_start_time(events), select_with_match_key(catalog), "left")
        .groupBy(event_date)
        .agg(
            count("*").alias("staged_rows"),
            count_if(is_play()).alias("play_rows"),
            count_if(is_play() & isnull("catalog_rows")).alias("unmatched_rows"),
            F.sum(when(is_play(), col("catalog_rows"))).alias("joined_rows"),
        )
    )
    step_counts = staged_counts.unionByName(
        facts.groupBy(event_date).agg(count("*").alias("fact_rows")),
        allowMissingColumns=True,
    )
    return (
        step_counts.groupBy("event_date")
        .agg(*(zeroifnull(F.sum(name)).alias(name) for name in step_counts.columns[1:]))
        .withColumn("match_rate", 1 - try_divide("unmatched_rows", "play_rows"))
    )


def find_item_gaps(events: DataFrame) -> DataFrame:
    """Find sessions where `item_in_session` has gaps or is reused by different events.

    Gaps are computed between adjacent values, so a huge, corrupt sequence number adds no cost.
    """
    valid_events = events.dropna(subset=SESSION_KEY).filter("item_in_session >= 0")
    item = col("item_in_session").cast("bigint")
    item_counts = (
        deduplicate_by_fingerprint(valid_events, *SESSION_KEY, "item_in_session")
        .groupBy(*SESSION_KEY, "item_in_session")
        .agg(count("*").alias("versions"))
    )
    running_aggs = {"expected_item": (F.max, item + 1)}
    expected = zeroifnull("expected_item")
    return (
        with_preceding(item_counts, SESSION_KEY, item, running_aggs, slice_bits=14)
        .groupBy(*SESSION_KEY)
        .agg(
            F.max("item_in_session").alias("last_item"),
            F.sum(item - expected).alias("missing_items"),
            F.min(when(item > expected, expected)).cast("int").alias("first_missing"),
            count_if(col("versions") > 1).alias("conflicting_items"),
        )
        .filter("missing_items > 0 OR conflicting_items > 0")
    )
