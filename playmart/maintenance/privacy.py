"""User data erasure and user-level sampling."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    isnotnull,
    lit,
    shiftrightunsigned,
    xxhash64,
)

from playmart.functions.events import CLOSE_ACCOUNT_PAGE
from playmart.maintenance.loaded_files import remember_staged_files
from playmart.maintenance.removal import remove_rows
from playmart.operators.frames import union_with_label
from playmart.operators.joins import lookup_join
from playmart.plans.star import plays
from playmart.schemas import SONGPLAYS, STAGING_EVENTS, STAGING_SONGS, USERS, TableSpec
from playmart.storage.scratch import materialize
from playmart.storage.warehouse import Warehouse

# Staging holds the account closure events, so it is committed last to keep an erasure retryable.
_PERSONAL_DATA_TABLES = {
    "songplays_deleted": SONGPLAYS,
    "users_deleted": USERS,
    "events_deleted": STAGING_EVENTS,
}


def erase_closed_accounts(warehouse: Warehouse) -> DataFrame:
    """Delete users who closed their account from staging, the fact table and `users`.

    Only folders containing those users are rewritten, and all other rows keep their values and ids.
    Returns an audit record per user: the closure time, the rows deleted from each table, and
    `rows_left`, their remaining rows in any file of the three tables. A run deletes only files it
    wrote itself, so rows in superseded folders from earlier runs count towards `rows_left`, and the
    user appears in every later erasure audit until those folders are deleted.
    """

    def read_all_files(table: TableSpec) -> DataFrame:
        reader = warehouse.spark.read.schema(table.ddl)
        return reader.parquet(warehouse.folder(table), recursiveFileLookup=True)

    closures = (
        read_all_files(STAGING_EVENTS)
        .filter((col("page") == CLOSE_ACCOUNT_PAGE) & isnotnull("user_id"))
        .groupBy("user_id")
        .agg(F.min("ts").alias("closed_ts"))
        .transform(materialize)
    )

    def count_by_user(
        read: Callable[[TableSpec], DataFrame], *counts: Column
    ) -> DataFrame:
        ids = {
            name: read(table).select("user_id")
            for name, table in _PERSONAL_DATA_TABLES.items()
        }
        return union_with_label("counter", ids).groupBy("user_id").agg(*counts)

    count_cols = sorted(_PERSONAL_DATA_TABLES)
    counters = (count_if(col("counter") == name).alias(name) for name in count_cols)
    audit = materialize(
        closures.join(count_by_user(warehouse.read, *counters), "user_id", "left")
    )
    remember_staged_files(warehouse)
    for table in _PERSONAL_DATA_TABLES.values():
        remove_rows(warehouse, table, closures.select("user_id"))
    warehouse.report_leftovers("the erasure", _PERSONAL_DATA_TABLES.values())
    remaining = count_by_user(read_all_files, count("*").alias("rows_left"))
    return materialize(
        audit.join(remaining, "user_id", "left").fillna(0, [*count_cols, "rows_left"])
    )


def copy_sample(
    target: Warehouse,
    events: DataFrame,
    catalog: DataFrame,
    fraction: float = 0.1,
    seed: int = 0,
) -> None:
    """Stage a `fraction` of users with all their events and the songs they played.

    Sampling hashes the user id, so the same users stay selected across reruns and as data is added.
    """
    user_hash = shiftrightunsigned(xxhash64(lit(seed), "user_id"), 11) / 2.0**53
    target.write(
        STAGING_EVENTS, events.filter(isnotnull("user_id") & (user_hash < fraction))
    )
    played = plays(target.read(STAGING_EVENTS)).selectExpr(
        "artist AS artist_name", "song AS title"
    )
    songs = lookup_join(catalog, played.distinct(), played.columns, "left_semi")
    target.write(STAGING_SONGS, songs)
