"""Predefined data quality checks on a snapshot."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from playmart.operators.diff import diff_tables
from playmart.operators.frames import union_with_label
from playmart.operators.profile import profile_columns
from playmart.plans import star
from playmart.quality import completeness, deliveries, keys
from playmart.schemas import ARTISTS, SONGPLAYS, SONGS, TIME, USERS
from playmart.snapshot import Snapshot
from playmart.sources.feeds import check_log_lines, parse_events, parse_songs
from playmart.sources.json_records import filter_valid_records
from playmart.storage.scratch import materialize


def profile_staging_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile nulls, width, cardinality and skew per staging column, to choose types and keys."""
    snapshot = Snapshot(spark, data_dir)
    tables = {"activity_log": snapshot.events, "song_catalog": snapshot.catalog}
    return union_with_label(
        "table_name", {name: profile_columns(df) for name, df in tables.items()}
    )


def session_item_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sessions whose `item_in_session` sequence shows missing or conflicting log records."""
    return completeness.find_item_gaps(Snapshot(spark, data_dir).events)


def primary_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find null and duplicate primary keys in the four dimensions."""
    return keys.audit_primary_keys(_build_dimensions(Snapshot(spark, data_dir)))


def foreign_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find foreign keys in the next delivery that are missing from the existing dimensions."""
    snapshot = Snapshot(spark, data_dir)
    new_songs = materialize(parse_songs(snapshot.song_files))
    new_facts = materialize(star.fact_rows(parse_events(snapshot.log_lines), new_songs))
    children = {SONGPLAYS: new_facts, SONGS: star.build_songs(new_songs)}
    return keys.audit_foreign_keys(children, _build_dimensions(snapshot))


def daily_fact_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile daily staging and fact row counts across filtering, joining and deduplication."""
    snapshot = Snapshot(spark, data_dir)
    return completeness.reconcile_by_day(
        snapshot.events, snapshot.catalog, snapshot.facts
    )


def daily_volume_alerts(
    spark: SparkSession,
    data_dir: str,
    first_day: date = date(2019, 11, 18),
    last_day: date = date(2020, 2, 23),
) -> DataFrame:
    """Compare daily event counts with a recent weekday baseline to catch missed or double loads."""
    return deliveries.check_daily_volume(
        Snapshot(spark, data_dir).events, first_day, last_day
    )


def resent_events_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new, duplicate and already staged records in each file of the log delivery."""
    snapshot = Snapshot(spark, data_dir)
    return deliveries.count_resent_events(
        filter_valid_records(check_log_lines(snapshot.log_lines)), snapshot.events
    )


def _build_dimensions(snapshot: Snapshot) -> keys.Tables:
    return {
        USERS: star.build_users(snapshot.events),
        SONGS: snapshot.songs,
        ARTISTS: snapshot.artists,
        TIME: star.build_time(snapshot.events),
    }
