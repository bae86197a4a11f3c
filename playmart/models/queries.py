"""Predefined queries that train a model on a snapshot's history and return its output.

Models and their metrics are written to a temporary warehouse, and the metrics are also logged. To
persist them, call the underlying functions with your own warehouse.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from playmart.models import (
    forecast,
    fraud,
    propensity,
    recommender,
    release_year,
    screening,
    segments,
)
from playmart.plans.star import plays
from playmart.snapshot import Snapshot
from playmart.storage.warehouse import Warehouse


def recommend_songs(
    spark: SparkSession, data_dir: str, cutoff: date = date(2020, 2, 10)
) -> DataFrame:
    """Recommend ten unheard songs per listener, based on plays before the cutoff."""
    matched_plays = Snapshot(spark, data_dir).matched_plays
    return recommender.backtest(Warehouse.temporary(spark), matched_plays, cutoff)


def predict_listener_lapse(
    spark: SparkSession, data_dir: str, cutoff: date = date(2020, 2, 10)
) -> DataFrame:
    """Predict each listener's probability of being inactive for two weeks from the cutoff."""
    events = Snapshot(spark, data_dir).events
    return propensity.predict_lapse(Warehouse.temporary(spark), events, cutoff)


def predict_upgrade(
    spark: SparkSession, data_dir: str, cutoff: date = date(2020, 1, 27)
) -> DataFrame:
    """Predict each free listener's probability of upgrading within four weeks from the cutoff."""
    events = Snapshot(spark, data_dir).events
    return propensity.predict_upgrade(Warehouse.temporary(spark), events, cutoff)


def listener_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster listeners into four segments by their hour-of-day listening profile."""
    return segments.segment_listeners(
        Warehouse.temporary(spark), Snapshot(spark, data_dir).events
    )


def forecast_hourly_plays(
    spark: SparkSession, data_dir: str, first_day: date = date(2020, 2, 17)
) -> DataFrame:
    """Forecast one week of hourly plays per tier from the history before `first_day`."""
    events = Snapshot(spark, data_dir).events
    return forecast.forecast_week(Warehouse.temporary(spark), events, first_day)


def impute_release_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a release year for every song, imputing those missing from the catalog."""
    return release_year.impute_years(
        Warehouse.temporary(spark), Snapshot(spark, data_dir).catalog
    )


def detect_artificial_listening(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score accounts for automated listening that would distort charts and artist shares."""
    return fraud.score_accounts(Snapshot(spark, data_dir).events)


def screen_partner_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each partner account's probability of being a bot, using staff reviews as labels."""
    snapshot = Snapshot(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    return screening.screen_accounts(
        warehouse, snapshot.partner_events, snapshot.account_reviews
    )
