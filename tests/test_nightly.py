"""Check the nightly load, retraction and compaction against a full rebuild from the same files."""

import json
from pathlib import Path

import pytest
from pyspark.sql.functions import col, xxhash64

from playmart.maintenance import queries
from playmart.maintenance.compaction import compact_tables
from playmart.maintenance.retraction import retract_files
from playmart.plans import load
from playmart.schemas import (
    ALL_TABLES,
    SONGPLAYS,
    STAGING_EVENTS,
    STAGING_SONGS,
    TIME,
    TableSpec,
)
from playmart.storage import files
from tests.compare import assert_rows, fetch
from tests.feeds import EVENTS, EXPECTED_FACTS, write_feeds
from tests.rows import write_json_lines


def assert_equals_rebuild(warehouse):
    staging_dfs = warehouse.read(STAGING_EVENTS), warehouse.read(STAGING_SONGS)
    for table, build in load.star_builders(*staging_dfs).items():
        assert_rows(warehouse.read(table).drop("songplay_id"), build().collect())


def get_last_commits(warehouse, tables=ALL_TABLES):
    return [warehouse.last_commit(table) for table in tables]


def expect_injected_failure(table, warehouse, patch):
    original_commit = warehouse.commit

    def commit_or_fail(write, *args, **kwargs):
        if write.table.name == table.name:
            raise OSError("lost the cluster")
        original_commit(write, *args, **kwargs)

    patch.setattr(warehouse, "commit", commit_or_fail)
    return pytest.raises(OSError, match="lost the cluster")


def test_retraction_preserves_rows_from_other_files_and_is_idempotent(
    spark, warehouse, tmp_path, monkeypatch
):
    log_dir, _ = feeds = write_feeds(tmp_path / "raw feeds")
    write_json_lines(Path(log_dir, "2019/resent.json"), [EVENTS[1]])
    load.run(warehouse, *feeds)
    facts_before = set(warehouse.read(SONGPLAYS).collect())
    is_retracted = col("file_path").startswith(files.as_uri(spark, f"{log_dir}/2018/"))
    with monkeypatch.context() as patch, expect_injected_failure(
        TIME, warehouse, patch
    ):
        retract_files(warehouse, is_retracted)

    assert_rows(
        retract_files(warehouse, is_retracted),
        [("time", None, EXPECTED_FACTS[1][1], None, None, None)],
    )
    assert_equals_rebuild(warehouse)
    assert {
        row.song_id for row in facts_before ^ set(warehouse.read(SONGPLAYS).collect())
    } == {"SO2", "SO3"}
    commits_before_rerun = get_last_commits(warehouse)
    assert retract_files(warehouse, is_retracted).isEmpty()
    assert get_last_commits(warehouse) == commits_before_rerun


def test_compaction_uses_target_file_size_and_is_idempotent(spark, warehouse):
    table = TableSpec("sorted", {"id": "bigint", "noise": "bigint"}, primary_key="id")
    for offset in range(6):
        batch_df = spark.range(offset, 30_000, 6).withColumn("noise", xxhash64("id"))
        warehouse.write(table, batch_df, "append")
    report_df = compact_tables(warehouse, 150_000, [table])
    assert_rows(report_df, [("sorted", 30_000, 30_000, 30_000, 0, 6, 3, 0)])
    commits_before_rerun = get_last_commits(warehouse, [table])
    assert compact_tables(warehouse, 150_000, [table]).first().files_before == 3
    assert get_last_commits(warehouse, [table]) == commits_before_rerun


def test_star_table_compaction_preserves_rows_and_reduces_file_count(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    report = {
        row.table_name: row
        for row in queries.compact_star_tables(spark, data_dir, 2).collect()
    }
    ((fact_count,),) = fetch(data_dir, "SELECT count(*) FROM facts")
    assert len(report) == 5 and report["songplays"][1:4] == (
        fact_count,
        fact_count,
        fact_count,
    )
    for row in report.values():
        assert row.rows_before == row.rows_after and row.files_after < row.files_before
        assert row.changed_rows == row.unsorted_files == 0
