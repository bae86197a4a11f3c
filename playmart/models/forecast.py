"""Forecast next week's play counts per hour and subscription tier.

Individual hourly counts are noisy, so the model estimates each hour's mean as the product of three
more stable factors: the tier's recent weekly volume, the day-of-week share and the hour-of-day
share. Plays cluster in sessions, so counts in low-traffic hours are right-skewed. The forecast is
therefore the median, which minimises absolute error.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    floor,
    greatest,
    lit,
    pmod,
    try_divide,
    when,
)

from playmart.functions.events import FREE_LEVEL, PAID_LEVEL
from playmart.functions.time import HOUR_MS, epoch_ms, hour_start, epoch_period_index
from playmart.models.tracking import report
from playmart.operators.dedup import deduplicate_by_fingerprint
from playmart.plans.star import plays
from playmart.storage.scratch import materialize
from playmart.storage.warehouse import Warehouse

LEVELS = [FREE_LEVEL, PAID_LEVEL]
WEEK_HOURS = 7 * 24
# Exponential decay factor for weekly volume: each week's weight relative to the following week.
WEEKLY_DECAY = 0.6


def forecast_week(
    warehouse: Warehouse, events: DataFrame, first_day: date
) -> DataFrame:
    """Forecast hourly plays for the week starting on `first_day`, using only earlier events.

    Also returns the actual plays and the previous week's plays as a baseline, and reports the total
    absolute error of both the forecast and the baseline.
    """
    start_ms = epoch_ms(first_day)
    hour = col("hour")
    forecast = materialize(
        _build_hourly_history(events, start_ms).select(
            "level",
            hour_start(start_ms + hour * HOUR_MS).alias("hour_start"),
            "actual_plays",
            "baseline_plays",
            F.round(_median_plays(), 6).alias("forecast_plays"),
        )
    )
    errors = forecast.selectExpr(
        "sum(abs(forecast_plays - actual_plays)) AS error",
        "sum(abs(baseline_plays - actual_plays)) AS baseline_error",
    )
    report(warehouse, "hourly_plays", **errors.first().asDict())
    return forecast


def _build_hourly_history(events: DataFrame, start_ms: int) -> DataFrame:
    """Aggregate play history into one row per tier and `hour` of the week from `start_ms`."""
    offset_ms = col("ts") - start_ms
    hourly_counts = materialize(
        deduplicate_by_fingerprint(
            plays(events).filter(col("level").isin(LEVELS)), "level", "ts"
        )
        .dropna()
        .groupBy(
            "level",
            epoch_period_index(offset_ms, WEEK_HOURS * HOUR_MS).alias("week"),
            pmod(epoch_period_index(offset_ms, HOUR_MS), lit(WEEK_HOURS)).alias("hour"),
        )
        .count()
    )
    week, count = col("week"), col("count")
    # Normalise the weights to sum to 1 over the available weeks of history.
    history_weeks = hourly_counts.select(greatest(-F.min(week), lit(1))).first()[0]
    weight = (
        (1 - WEEKLY_DECAY)
        * F.pow(WEEKLY_DECAY, -week - 1)
        / (1 - WEEKLY_DECAY**history_weeks)
    )
    hourly_stats = hourly_counts.groupBy("level", "hour").agg(
        F.sum(when(week == 0, count)).alias("actual_plays"),
        F.sum(when(week == -1, count)).alias("baseline_plays"),
        F.sum(when(week < 0, count)).alias("past"),
        F.sum(when(week < 0, weight * count)).alias("recent"),
        F.sum(when(week < 0, weight * count * count)).alias("recent_square"),
    )
    hour_spine = events.sparkSession.range(WEEK_HOURS, numPartitions=1).select(
        explode(lit(LEVELS)).alias("level"), col("id").alias("hour")
    )
    return hour_spine.join(hourly_stats, ["level", "hour"], "left").fillna(0)


def _median_plays() -> Column:
    """Estimate median plays using window functions over the 336 rows of `_build_hourly_history`."""
    hour = col("hour")
    tier_window = Window.partitionBy("level")
    total_past_plays = F.sum("past").over(Window.partitionBy())
    day_share, hour_share = (
        try_divide(
            F.sum("past").over(Window.partitionBy(partition_key)), total_past_plays
        )
        for partition_key in (floor(hour / 24), hour % 24)
    )
    volume = F.sum("recent").over(tier_window)
    variance = F.sum(col("recent_square") - col("recent") ** 2).over(tier_window)
    # Gamma distribution approximation: median = mean - (variance / mean) / 3.
    median = volume * day_share * hour_share - try_divide(variance, volume) / 3
    return greatest(median, lit(0.0))
