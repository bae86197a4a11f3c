from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, nullif, raise_error

from playmart.schemas import TableSpec
from playmart.session import session_settings
from playmart.storage import files
from playmart.storage.layout import unsorted_files
from playmart.storage.scratch import materialize, scratch_folder, scratch_scope
from playmart.storage.warehouse import Warehouse
from tests.compare import assert_rows
from tests.rows import create_dataframe, write_file

PLAIN_TABLE = TableSpec("plain", {"id": "bigint"})
SORTED_TABLE = TableSpec("sorted", {"id": "bigint"}, primary_key="id")
PARTITIONED_TABLE = TableSpec(
    "dated", {"id": "bigint", "day": "date"}, partition_by=("day",)
)
BUCKETED_TABLE = TableSpec(
    "bucketed", {"id": "bigint", "owner": "bigint"}, "id", bucket_by="owner"
)
NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def ids(warehouse, table=PLAIN_TABLE):
    return sorted(row.id for row in warehouse.read(table).collect())


def to_local_path(path):
    return Path(path.removeprefix("file:"))


def test_create_append_overwrite_and_drop(spark, warehouse):
    warehouse.create(PLAIN_TABLE)
    assert ids(warehouse) == []
    warehouse.write(PLAIN_TABLE, spark.range(2), "append")
    warehouse.create(PLAIN_TABLE)
    warehouse.write(PLAIN_TABLE, spark.range(1), "append")
    assert ids(warehouse) == [0, 0, 1]
    warehouse.write(PLAIN_TABLE, warehouse.read(PLAIN_TABLE).filter("id > 0"))
    assert ids(warehouse) == [1]

    warehouse.drop(PLAIN_TABLE)
    warehouse.drop(PLAIN_TABLE)
    assert not list(to_local_path(warehouse.root).rglob("*.parquet"))
    with pytest.raises(LookupError):
        warehouse.read(PLAIN_TABLE)


def test_uncommitted_write_is_invisible_and_can_be_discarded(spark, warehouse):
    warehouse.write(PLAIN_TABLE, spark.range(1))
    warehouse.prepare(PLAIN_TABLE, spark.range(5), "overwrite")
    assert ids(warehouse) == [0]
    assert len(warehouse.unused_folders(PLAIN_TABLE)) == 1
    warehouse.discard_unused(PLAIN_TABLE)
    assert warehouse.unused_folders(PLAIN_TABLE) == []
    assert ids(warehouse) == [0]


def test_truncated_commit_file_falls_back_to_previous_version(spark, warehouse):
    warehouse.write(PLAIN_TABLE, spark.range(1))
    # The JSON is intentionally truncated.
    write_file(
        to_local_path(warehouse.folder(PLAIN_TABLE)) / "_commit-0.json",
        '{"version": 2, "fold',
    )
    assert ids(warehouse) == [0]
    warehouse.write(PLAIN_TABLE, spark.range(1), "append")
    assert ids(warehouse) == [0, 0]


def test_overwrite_fails_on_concurrent_append(spark, warehouse):
    warehouse.write(PLAIN_TABLE, spark.range(1))
    pending_write = warehouse.prepare(
        PLAIN_TABLE, warehouse.read(PLAIN_TABLE), "overwrite"
    )
    warehouse.write(PLAIN_TABLE, spark.range(1, 2), "append")
    with pytest.raises(RuntimeError, match="another writer"):
        warehouse.commit(pending_write)
    assert ids(warehouse) == [0, 1]


def test_compaction_preserves_columns_from_all_writers(spark, warehouse):
    evolved_table = TableSpec(PLAIN_TABLE.name, {"id": "bigint", "source": "string"})
    warehouse.write(PLAIN_TABLE, spark.range(1))
    warehouse.write(
        evolved_table,
        create_dataframe(spark, [(1, "a.json")], **evolved_table.columns),
        "append",
    )
    warehouse.write(PLAIN_TABLE, spark.range(2, 3), "append")
    oldest_path = warehouse.paths(PLAIN_TABLE)[0]
    warehouse.compact(PLAIN_TABLE, keep=1)
    assert warehouse.paths(PLAIN_TABLE)[:-1] == [oldest_path]
    assert_rows(warehouse.read(evolved_table), [(0, None), (1, "a.json"), (2, None)])


def test_write_all_commits_earlier_tables_and_discards_later_ones_on_failure(
    spark, warehouse
):
    failing_df = spark.range(1).select(raise_error(lit("broken")).alias("id"))
    valid_df = spark.range(3).withColumn("owner", col("id"))
    with pytest.raises(Exception, match="broken"):
        warehouse.write_all(
            {
                SORTED_TABLE: lambda: valid_df,
                PLAIN_TABLE: lambda: failing_df,
                BUCKETED_TABLE: lambda: valid_df,
            }
        )
    assert ids(warehouse, SORTED_TABLE) == [0, 1, 2]
    assert not warehouse.exists(PLAIN_TABLE) and not warehouse.exists(BUCKETED_TABLE)
    assert not list(to_local_path(warehouse.folder(BUCKETED_TABLE)).rglob("*.parquet"))


def test_surrogate_keys_increment_across_appends_and_are_not_reused_after_rewrite(
    spark, warehouse
):
    table = TableSpec(
        "numbered", {"id": "bigint", "owner": "bigint"}, "id", numbered=True
    )
    df = spark.range(2).toDF("owner")
    warehouse.write(table, df)
    warehouse.write(table, df, "append")
    pending_write = warehouse.prepare(
        table, warehouse.read(table).filter("id < 3"), "append"
    )
    warehouse.commit(pending_write, replacing=warehouse.last_commit(table).folders)
    warehouse.write(table, df, "append")
    assert ids(warehouse, table) == [0, 1, 2, 4, 5]
    warehouse.write(table, df)
    assert ids(warehouse, table) == [0, 1]


def test_unused_folders_from_previous_run_are_reported_but_not_deleted(
    spark, warehouse, monkeypatch
):
    warehouse.write(PLAIN_TABLE, spark.range(1))
    previous_paths = warehouse.paths(PLAIN_TABLE)
    monkeypatch.setattr(files, "_made_by_this_run", set())
    warehouse.write(PLAIN_TABLE, spark.range(5, 6))
    warehouse.discard_unused(PLAIN_TABLE)
    assert ids(warehouse) == [5]
    assert warehouse.unused_folders(PLAIN_TABLE) == previous_paths


def test_deletes_only_folders_created_by_current_run(spark, tmp_path):
    write_file(tmp_path / "theirs/data.txt", "keep")
    owned_folder = files.new_unique_folder(str(tmp_path), "own-")
    write_file(Path(owned_folder) / "inner/data.txt", "scratch")
    for path in (
        str(tmp_path),
        f"{tmp_path}/theirs",
        f"{owned_folder}/../theirs",
        f"{owned_folder}/inner",
    ):
        files.delete_if_owned(spark, path)
    assert [path.read_text() for path in tmp_path.rglob("*.txt")] == ["keep"]


def test_partition_overwrite_preserves_files_in_other_partitions(spark, warehouse):
    first_day = date(2020, 1, 1)
    second_day = date(2020, 1, 2)
    warehouse.write(
        PARTITIONED_TABLE,
        create_dataframe(
            spark,
            [(1, first_day), (2, second_day), (3, None)],
            **PARTITIONED_TABLE.columns,
        ),
    )
    unchanged_files = {
        path
        for path in warehouse.read(PARTITIONED_TABLE).inputFiles()
        if "2020-01-01" in path
    }
    for new_rows in ([(4, second_day)], [(5, None)]):
        warehouse.write(
            PARTITIONED_TABLE,
            create_dataframe(spark, new_rows, **PARTITIONED_TABLE.columns),
            "replace_partitions",
        )

    expected = [(1, first_day), (4, second_day), (5, None)]
    assert_rows(warehouse.read(PARTITIONED_TABLE), expected)
    assert unchanged_files < set(warehouse.read(PARTITIONED_TABLE).inputFiles())
    assert warehouse.unused_folders(PARTITIONED_TABLE) == []
    assert_rows(warehouse.publish(PARTITIONED_TABLE, "published_days"), expected)


def test_sorted_tables_have_sorted_files_with_non_overlapping_key_ranges(
    spark, warehouse
):
    unsorted_df = spark.range(5_000).select(
        nullif(F.hash("id") % 1_000, lit(0)).alias("id")
    )
    with session_settings(spark, NO_COALESCE_CONF):
        warehouse.write(SORTED_TABLE, unsorted_df)
    warehouse.write(PLAIN_TABLE, unsorted_df)
    assert len(warehouse.read(SORTED_TABLE).inputFiles()) > 1
    assert unsorted_files(warehouse.read(SORTED_TABLE), "id").isEmpty()
    assert not unsorted_files(warehouse.read(PLAIN_TABLE), "id").isEmpty()
    warehouse.write(SORTED_TABLE, spark.range(-1_000, 1_000), "append")
    assert not unsorted_files(warehouse.read(SORTED_TABLE), "id").isEmpty()


def test_skewed_bucket_is_written_by_multiple_tasks(spark, warehouse):
    skewed_df = spark.range(9_000).selectExpr("id", "IF(id % 2 = 0, 7, id) AS owner")
    with session_settings(spark, NO_COALESCE_CONF):
        warehouse.write(BUCKETED_TABLE, skewed_df)
    rows_per_file_df = (
        warehouse.read(BUCKETED_TABLE).groupBy("_metadata.file_path").count()
    )
    assert rows_per_file_df.agg(F.max("count")).first()[0] < 2_000


def test_append_preserves_table_bucket_count(spark, warehouse):
    df = spark.range(100).withColumn("owner", col("id"))
    warehouse.write(BUCKETED_TABLE, df)
    Warehouse(spark, warehouse.root, buckets=7).write(BUCKETED_TABLE, df, "append")
    published_df = warehouse.publish(BUCKETED_TABLE, "published_buckets")
    assert_rows(
        published_df.groupBy("owner").count(), [(owner, 2) for owner in range(100)]
    )


def test_publish_syncs_catalog_on_commit_and_rejects_name_conflicts(spark, warehouse):
    warehouse.create(PLAIN_TABLE, SORTED_TABLE)
    warehouse.publish(PLAIN_TABLE, "published_plain")
    pending_write = warehouse.prepare(PLAIN_TABLE, spark.range(2), "overwrite")
    assert spark.table("published_plain").isEmpty()
    Warehouse(spark, warehouse.root).commit(pending_write)
    assert_rows(spark.sql("SELECT * FROM published_plain"), [(0,), (1,)])
    warehouse.drop(PLAIN_TABLE)
    assert not spark.catalog.tableExists("published_plain")
    warehouse.write(PLAIN_TABLE, spark.range(1), "append")
    assert_rows(spark.table("published_plain"), [(0,)])
    with pytest.raises(ValueError, match="another table"):
        warehouse.publish(SORTED_TABLE, "published_plain")


def test_scratch_data_uses_checkpoint_dir_and_is_deleted_on_scope_exit(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    session.conf.set("spark.checkpoint.dir", str(tmp_path))
    with scratch_scope(session):
        assert materialize(session.range(3)).count() == 3
        assert list(tmp_path.rglob("*.parquet"))
    assert not list(tmp_path.rglob("*.parquet"))


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_folder(SimpleNamespace(conf={}, sparkContext=spark_context), "rows")
