"""Predefined queries on the raw deliveries in a snapshot."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, size, zeroifnull

from playmart.ingest import admission, inventory
from playmart.ingest.compaction import SOURCE_KEY, compact_documents
from playmart.ingest.drift import profile_key_types
from playmart.operators.frames import union_with_label
from playmart.schemas import TRACED_EVENTS
from playmart.snapshot import Snapshot
from playmart.sources.feeds import LOG_KEYS, SONG_KEYS
from playmart.sources.json_records import member_text, with_members
from playmart.storage.scratch import scratch_folder
from playmart.storage.warehouse import Warehouse


def load_with_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage valid lines of malformed files and quarantine the rest; return each line's outcome."""
    warehouse = Warehouse.temporary(spark)
    admission.stage_with_quarantine(warehouse, Snapshot(spark, data_dir).suspect_lines)
    return admission.read_line_outcomes(warehouse)


def validate_log_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage only fully valid files; return each file's validation result and staged row count."""
    warehouse = Warehouse.temporary(spark)
    validation_results = admission.stage_valid_files(
        warehouse, Snapshot(spark, data_dir).suspect_lines
    )
    staged_counts = warehouse.read(TRACED_EVENTS).groupBy("file_path").count()
    return validation_results.join(staged_counts, "file_path", "left").select(
        *validation_results.columns, zeroifnull("count").alias("staged_rows")
    )


def source_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every non-empty file in both feeds with its size and record count."""
    snapshot = Snapshot(spark, data_dir)
    return inventory.build_archive_inventory(snapshot.log_lines, snapshot.song_files)


def feed_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the observed keys and value types of the raw feeds against their declared keys."""
    snapshot = Snapshot(spark, data_dir)
    return union_with_label(
        "feed",
        {
            "log": profile_key_types(snapshot.log_lines, "line_text", LOG_KEYS),
            "song": profile_key_types(snapshot.song_files, "body", SONG_KEYS),
        },
    )


def compact_song_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the song files into JSON Lines; return a summary of each line read back."""
    song_files = Snapshot(spark, data_dir).song_files
    compacted = compact_documents(song_files, scratch_folder(spark, "compacted"))
    members = col("members")
    return with_members(compacted, "line_text").select(
        *(
            member_text(members[key]).alias(key)
            for key in (SOURCE_KEY, "song_id", "title")
        ),
        size(members).alias("key_count"),
    )


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of events by days late for each daily log delivery."""
    return inventory.compute_lateness_by_delivery(Snapshot(spark, data_dir).log_lines)
