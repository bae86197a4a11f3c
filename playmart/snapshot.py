"""Input data for the predefined queries: a folder with one Parquet table per feed."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from playmart.operators.sizing import spread
from playmart.plans import star
from playmart.schemas import (
    ARTISTS,
    SONGPLAYS,
    SONGS,
    STAGING_EVENTS,
    STAGING_SONGS,
    TableSpec,
)
from playmart.sources.archive import restore_log_files, restore_song_files
from playmart.sources.json_records import JsonMapping
from playmart.storage.scratch import temporary_folder
from playmart.storage.warehouse import Warehouse


@dataclass
class Snapshot:
    """The staged history and the archived raw deliveries, each stored as `<name>.parquet`.

    `folder` may also be a loaded warehouse, in which case the history is read from its tables.
    """

    spark: SparkSession
    folder: str

    @cached_property
    def events(self) -> DataFrame:
        """Historical events from `activity_log`, with the `staging_events` schema."""
        return self._history("activity_log", STAGING_EVENTS)

    @cached_property
    def catalog(self) -> DataFrame:
        """Songs from `song_catalog`, with the `staging_songs` schema."""
        return self._history("song_catalog", STAGING_SONGS)

    @cached_property
    def matched_plays(self) -> DataFrame:
        """Historical plays, with one row per matching catalog song."""
        return star.match_catalog(star.plays(self.events), self.catalog)

    @cached_property
    def facts(self) -> DataFrame:
        """Historical fact rows, without surrogate keys."""
        facts = self._stored_or(
            SONGPLAYS, lambda: star.deduplicate_facts(self.matched_plays)
        )
        return facts.drop("songplay_id")

    @property
    def facts_to_merge(self) -> DataFrame:
        """`facts` without the deduplication step, for writing to a table with `merges_copies`."""
        facts = self._stored_or(
            SONGPLAYS, lambda: star.select_fact_columns(self.matched_plays)
        )
        return facts.drop("songplay_id")

    def select_facts(self, *columns: Column | str) -> DataFrame:
        """Select `columns` from `facts` without shuffling the other columns."""
        if Warehouse(self.spark, self.folder).exists(SONGPLAYS):
            return self.facts.select(*columns)
        return star.deduplicate_facts(self.matched_plays, *columns)

    @property
    def songs(self) -> DataFrame:
        """The song dimension of the catalog."""
        return self._stored_or(SONGS, lambda: star.build_songs(self.catalog))

    @property
    def artists(self) -> DataFrame:
        """The artist dimension of the catalog."""
        return self._stored_or(ARTISTS, lambda: star.build_artists(self.catalog))

    @property
    def log_lines(self) -> DataFrame:
        """The next delivery of log files, one row per line."""
        return self._lines("log_lines")

    @property
    def suspect_lines(self) -> DataFrame:
        """Potentially corrupt log files, one row per line."""
        return self._lines("suspect_lines")

    @property
    def nested_lines(self) -> DataFrame:
        """Log files with nested JSON objects and arrays, one row per line."""
        return self._lines("nested_lines")

    @property
    def song_files(self) -> DataFrame:
        """The next delivery of song files, one row per file."""
        schema = "file_path string, modified_at timestamp_ntz, body string"
        return spread(self._read("song_files", schema), "file_path")

    @property
    def partner_events(self) -> DataFrame:
        """Third-party player events from `partner_log`, with the `staging_events` schema.

        These events have not been through strict load validation. A `length` that overflows its
        decimal precision, which Parquet can store but most readers reject, is read as null.
        """
        fits_precision = F.abs(col("length").cast("double")) < 1e13
        staged = self._read("partner_log", STAGING_EVENTS.ddl)
        return staged.withColumn("length", when(fits_precision, col("length")))

    @property
    def match_reviews(self) -> DataFrame:
        """Manual catalog matches for some unmatched plays; `song_id` is null if none was found."""
        schema = "user_id bigint, session_id bigint, ts bigint, song_id string"
        return self._read("match_reviews", schema)

    @property
    def account_reviews(self) -> DataFrame:
        """Manual review labels for some partner accounts: 'human', 'automated' or 'unclear'."""
        return self._read("account_reviews", "user_id bigint, verdict string")

    @contextmanager
    def raw_folders(self) -> Iterator[tuple[str, str]]:
        """Yield temporary folders containing the next delivery's log files and bundled songs."""
        with temporary_folder(self.spark, "feeds") as folder:
            yield (
                restore_log_files(self.log_lines, f"{folder}/log_data"),
                restore_song_files(self.song_files, f"{folder}/song_data"),
            )

    def nested_mapping(self) -> JsonMapping:
        """Load the column-to-JSON-path mapping for `nested_lines` from `path_list`."""
        path_list = self.spark.read.parquet(f"{self.folder}/path_list.parquet")
        # Fetching one row beyond the column count is enough to reject a list that is too long.
        rows = path_list.orderBy("column_no").take(len(STAGING_EVENTS.columns) + 1)
        return JsonMapping(STAGING_EVENTS, [row.json_path for row in rows])

    def _history(self, name: str, table: TableSpec) -> DataFrame:
        return self._stored_or(table, lambda: self._read(name, table.ddl))

    def _stored_or(
        self, table: TableSpec, fallback: Callable[[], DataFrame]
    ) -> DataFrame:
        warehouse = Warehouse(self.spark, self.folder)
        return warehouse.read(table) if warehouse.exists(table) else fallback()

    def _lines(self, name: str) -> DataFrame:
        schema = "file_path string, line_no bigint, line_text string"
        return spread(self._read(name, schema), "file_path", "line_no")

    def _read(self, name: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(f"{self.folder}/{name}.parquet")
