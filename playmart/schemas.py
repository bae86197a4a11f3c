"""Definitions of the two staging tables and the five star schema tables."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

# Partition column and values that isolate null and hot bucket keys to prevent bucket skew.
LANE, HOT_LANE, EVEN_LANE = "lane", "hot", "even"


@dataclass(frozen=True, eq=False)
class TableSpec:
    """A table's columns, keys and physical layout.

    Keys are declared, not enforced: loads keep duplicate and null keys, and the audits in
    `playmart.quality.keys` report them.

    Attributes:
        columns: Column names and their SQL types, in order.
        primary_key: The declared primary key, also used as the sort key on write.
        foreign_keys: Maps each foreign key column to the table whose primary key it references.
        bucket_by: The column to hash-bucket rows by, so that joins on it need no shuffle.
        partition_by: The partition columns, which may include `LANE`.
        layout_columns: Type and SQL expression of derived columns, which are stored only for
            partition pruning and file skipping.
        numbered: Whether rows written without a primary key get the next sequential ids.
        merges_copies: Whether rows are deduplicated within each write. This reuses the layout
            shuffle, so writers need no separate shuffle to deduplicate.
        arranged: Whether the input is already partitioned so that each task writes to few
            partitions and buckets. If so, rows are written as is, without a shuffle.
    """

    name: str
    columns: Mapping[str, str]
    primary_key: str | None = None
    foreign_keys: Mapping[str, TableSpec] = field(default_factory=dict)
    bucket_by: str | None = None
    partition_by: tuple[str, ...] = ()
    layout_columns: Mapping[str, tuple[str, str]] = field(default_factory=dict)
    numbered: bool = False
    merges_copies: bool = False
    arranged: bool = False

    @property
    def ddl(self) -> str:
        """The schema as a DDL string for readers and `CREATE TABLE`."""
        return ", ".join(
            f"`{name}` {sql_type}" for name, sql_type in self.columns.items()
        )

    @property
    def stored_ddl(self) -> str:
        """The physical schema: `ddl` followed by the layout columns and `LANE`, if used."""
        layout_fields = [
            f"`{name}` {sql_type}"
            for name, (sql_type, _) in self.layout_columns.items()
        ]
        lane_fields = [f"{LANE} string"] if LANE in self.partition_by else []
        return ", ".join([self.ddl, *layout_fields, *lane_fields])


STAGING_EVENTS = TableSpec(
    "staging_events",
    {
        "artist": "string",
        "auth": "string",
        "first_name": "string",
        "gender": "string",
        "item_in_session": "int",
        "last_name": "string",
        "length": "decimal(18,5)",
        "level": "string",
        "location": "string",
        "method": "string",
        "page": "string",
        "registration": "double",
        "session_id": "bigint",
        "song": "string",
        "status": "int",
        "ts": "bigint",
        "user_agent": "string",
        "user_id": "bigint",
    },
)

STAGING_SONGS = TableSpec(
    "staging_songs",
    {
        "num_songs": "int",
        "artist_id": "string",
        "artist_latitude": "string",
        "artist_longitude": "string",
        "artist_location": "string",
        "artist_name": "string",
        "song_id": "string",
        "title": "string",
        "duration": "decimal(18,5)",
        "year": "int",
    },
)

# The staging tables with lineage columns for each record's source. These columns are null in
# rows from loads that do not record lineage.
SOURCED_EVENTS = TableSpec(
    STAGING_EVENTS.name, {**STAGING_EVENTS.columns, "file_path": "string"}
)
SOURCED_SONGS = TableSpec(
    STAGING_SONGS.name, {**STAGING_SONGS.columns, "file_path": "string"}
)
TRACED_EVENTS = TableSpec(
    STAGING_EVENTS.name, {**SOURCED_EVENTS.columns, "line_no": "bigint"}
)

USERS = TableSpec(
    "users",
    {
        "user_id": "bigint",
        "first_name": "string",
        "last_name": "string",
        "gender": "string",
        "level": "string",
    },
    primary_key="user_id",
    bucket_by="user_id",
)

ARTISTS = TableSpec(
    "artists",
    {
        "artist_id": "string",
        "name": "string",
        "location": "string",
        "latitude": "decimal(18,5)",
        "longitude": "decimal(18,5)",
    },
    primary_key="artist_id",
)

SONGS = TableSpec(
    "songs",
    {
        "song_id": "string",
        "title": "string",
        "artist_id": "string",
        "year": "int",
        "duration": "decimal(18,5)",
    },
    primary_key="song_id",
    foreign_keys={"artist_id": ARTISTS},
)

TIME = TableSpec(
    "time",
    {
        "start_time": "timestamp_ntz",
        "hour": "int",
        "day": "int",
        "week": "int",
        "month": "int",
        "year": "int",
        "weekday": "int",
    },
    primary_key="start_time",
)

# The eight columns that form the natural key of the fact table.
FACT_COLUMNS = {
    "start_time": "timestamp_ntz",
    "user_id": "bigint",
    "level": "string",
    "song_id": "string",
    "artist_id": "string",
    "session_id": "bigint",
    "location": "string",
    "user_agent": "string",
}

SONGPLAYS = TableSpec(
    "songplays",
    {"songplay_id": "bigint", **FACT_COLUMNS},
    primary_key="songplay_id",
    foreign_keys={
        "start_time": TIME,
        "user_id": USERS,
        "song_id": SONGS,
        "artist_id": ARTISTS,
    },
    bucket_by="user_id",
    partition_by=("play_month", LANE),
    layout_columns={
        "play_date": ("date", "to_date(start_time)"),
        "play_month": ("date", "trunc(to_date(start_time), 'month')"),
    },
    numbered=True,
    merges_copies=True,
)

STAGING_TABLES = (STAGING_EVENTS, STAGING_SONGS)
STAR_TABLES = (SONGPLAYS, USERS, SONGS, ARTISTS, TIME)
ALL_TABLES = STAGING_TABLES + STAR_TABLES
