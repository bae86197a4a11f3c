"""Predefined queries for matching a snapshot's plays and artists against its catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playmart.matching import artists, diagnostics, fuzzy
from playmart.plans.star import plays
from playmart.snapshot import Snapshot


def unmatched_plays_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the unmatched plays excluded from the fact table, with the likely cause."""
    data = Snapshot(spark, data_dir)
    return diagnostics.explain_unmatched(plays(data.events), data.catalog)


def ambiguous_catalog_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the artist and title pairs that match multiple songs and cause join fan-out."""
    data = Snapshot(spark, data_dir)
    return diagnostics.find_ambiguous_pairs(plays(data.events), data.catalog)


def fuzzy_title_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the closest song within two edits of each misspelled title by a known artist."""
    data = Snapshot(spark, data_dir)
    return fuzzy.suggest_titles(plays(data.events), data.catalog)


def artist_golden_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one golden record per artist id, so joins on that id do not fan out."""
    return artists.build_golden_records(Snapshot(spark, data_dir).catalog)


def artist_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster artist ids by shared names to identify merge candidates."""
    return artists.cluster_artist_ids(Snapshot(spark, data_dir).catalog)
