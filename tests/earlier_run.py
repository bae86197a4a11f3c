"""Setup script that writes the warehouses and export read by `test_later_runs`."""

from __future__ import annotations

import sys
from pathlib import Path

from playmart.functions.time import DAY_MS
from playmart.plans import load, star
from playmart.plans.export import export_wide_songplays
from playmart.schemas import (
    ALL_TABLES,
    SONGPLAYS,
    SONGS,
    STAGING_EVENTS,
    STAGING_SONGS,
    USERS,
)
from playmart.session import build_session
from playmart.storage.warehouse import Warehouse
from tests.feeds import write_feeds
from tests.rows import catalog, events, play, make_song_record
from tests.settings import TEST_SPARK_CONF


def export(spark, output_dir: str, *timestamps: int) -> str | None:
    history = events(spark, [play(1, ts) for ts in timestamps])
    songs = catalog(spark, [make_song_record("S1")])
    dimensions = (
        star.build_users(history),
        star.build_songs(songs),
        star.build_artists(songs),
    )
    return export_wide_songplays(
        output_dir, star.fact_rows(history, songs), *dimensions
    )


def main(output_dir: Path) -> None:
    spark = build_session(
        "local[2]",
        TEST_SPARK_CONF | {"spark.sql.warehouse.dir": f"{output_dir}/catalog"},
    )
    history = events(
        spark, [play(1, 0), play(2, 0), {"user_id": 2, "page": "Close Account"}]
    )
    songs = catalog(spark, [make_song_record("S1")])
    load.store_tables(
        Warehouse(spark, f"{output_dir}/staged"), history, songs, STAGING_EVENTS
    )
    load.store_tables(
        Warehouse(spark, f"{output_dir}/live"),
        history,
        songs,
        STAGING_EVENTS,
        SONGPLAYS,
        USERS,
    )
    export(spark, f"{output_dir}/export", 400 * DAY_MS)

    partial_warehouse = Warehouse(spark, f"{output_dir}/stopped")
    load.run(
        partial_warehouse,
        *write_feeds(output_dir),
        tables=ALL_TABLES[: ALL_TABLES.index(SONGS)],
    )
    partial_warehouse.prepare(
        SONGS, star.build_songs(partial_warehouse.read(STAGING_SONGS)), "overwrite"
    )


if __name__ == "__main__":
    main(Path(sys.argv[1]))
