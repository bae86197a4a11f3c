"""Jobs must account for files written by another process and never delete them."""

import subprocess
import sys
from pathlib import Path

import pytest

from playmart.cli import main
from playmart.maintenance.privacy import erase_closed_accounts
from playmart.plans import load
from playmart.schemas import ALL_TABLES, ARTISTS, SONGS, STAGING_EVENTS, TIME, USERS
from playmart.storage.warehouse import Warehouse
from tests.compare import assert_rows
from tests.earlier_run import export
from tests.feeds import EXPECTED_ROW_COUNTS


@pytest.fixture(scope="module")
def left_behind(tmp_path_factory):
    folder = tmp_path_factory.mktemp("earlier")
    command = [sys.executable, "-m", "tests.earlier_run", str(folder)]
    subprocess.run(command, cwd=Path(__file__).parents[1], check=True, timeout=600)
    return folder


def test_erasure_reports_undeleted_row_count(spark, left_behind, caplog):
    warehouse = Warehouse(spark, f"{left_behind}/live")
    warehouse.publish(USERS, "users_of_an_earlier_run")
    assert_rows(erase_closed_accounts(warehouse), [(2, None, 2, 1, 1, 4)])
    assert "the erasure is incomplete" in caplog.text
    assert_rows(spark.sql("SELECT user_id FROM users_of_an_earlier_run"), [(1,)])
    assert_rows(erase_closed_accounts(warehouse), [(2, None, 0, 0, 0, 4)])


def test_reset_reports_undeleted_paths(spark, left_behind):
    warehouse = Warehouse(spark, f"{left_behind}/staged")
    (staging_path,) = warehouse.paths(STAGING_EVENTS)
    with pytest.raises(SystemExit, match="the reset is incomplete") as exc_info:
        main(["reset", "--target", warehouse.root])
    assert str(exc_info.value).splitlines()[1:] == [staging_path]
    assert warehouse.read(STAGING_EVENTS).isEmpty()


def test_export_reuses_output_path_and_archives_previous_export(spark, left_behind):
    archive_path = export(spark, f"{left_behind}/export", 0, 1_000)
    assert_rows(
        spark.read.parquet(f"{left_behind}/export").select("year"), [(1970,), (1970,)]
    )
    assert spark.read.parquet(f"{archive_path}/year=1971").count() == 1


def test_resumed_load_ignores_and_reports_uncommitted_output(
    spark, left_behind, caplog
):
    warehouse = Warehouse(spark, f"{left_behind}/stopped")
    (uncommitted_path,) = warehouse.unused_folders(SONGS)
    assert load.resume(warehouse) == [SONGS, ARTISTS, TIME]
    assert {
        table.name: warehouse.read(table).count() for table in ALL_TABLES
    } == EXPECTED_ROW_COUNTS
    assert uncommitted_path in caplog.text
