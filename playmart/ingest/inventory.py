"""Source file inventories and metrics on late-arriving events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, datediff, octet_length

from playmart.functions.events import delivery_date, is_play
from playmart.functions.text import is_blank
from playmart.functions.time import utc_date
from playmart.operators.frames import union_with_label
from playmart.sources.feeds import check_log_lines
from playmart.sources.folders import LINE_SEPARATOR, scan_text
from playmart.sources.json_records import filter_valid_records


def build_folder_inventory(
    spark: SparkSession, log_folder: str, song_folder: str
) -> DataFrame:
    """Return the size and record count of every non-empty file in the log and song folders."""

    def compute_file_stats(folder: str, separator: str | None) -> DataFrame:
        return (
            scan_text(spark, folder, separator)
            .groupBy(
                "_metadata.file_path", col("_metadata.file_size").alias("size_bytes")
            )
            .agg(count_if(~is_blank("value")).alias("records"))
        )

    return union_with_label(
        "feed",
        {
            "log": compute_file_stats(log_folder, LINE_SEPARATOR),
            "song": compute_file_stats(song_folder, None),
        },
    )


def build_archive_inventory(log_lines: DataFrame, song_files: DataFrame) -> DataFrame:
    """Build the same report as `build_folder_inventory` for an archived delivery."""
    log_stats = log_lines.groupBy("file_path").agg(
        F.sum(octet_length("line_text") + len(LINE_SEPARATOR)).alias("size_bytes"),
        count_if(~is_blank("line_text")).alias("records"),
    )
    song_stats = song_files.filter("body != ''").select(
        "file_path",
        octet_length("body").cast("bigint").alias("size_bytes"),
        (~is_blank("body")).cast("bigint").alias("records"),
    )
    return union_with_label("feed", {"log": log_stats, "song": song_stats})


def compute_lateness_by_delivery(log_lines: DataFrame) -> DataFrame:
    """Count valid events by delivery date and number of days late.

    The largest significant delay determines the lookback window for a reload.
    """
    delivery_total = F.sum("records").over(Window.partitionBy("delivery_date"))
    return (
        filter_valid_records(check_log_lines(log_lines))
        .groupBy("file_path", utc_date("ts").alias("event_date"))
        .agg(count("*").alias("records"), count_if(is_play()).alias("plays"))
        .withColumn("delivery_date", delivery_date())
        .groupBy(
            "delivery_date", datediff("delivery_date", "event_date").alias("days_late")
        )
        .agg(F.sum("records").alias("records"), F.sum("plays").alias("plays"))
        .withColumn("share", col("records") / delivery_total)
    )
