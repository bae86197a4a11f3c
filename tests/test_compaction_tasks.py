"""Compaction splits a table across tasks and checks the sort order of files in slices."""

from pyspark.sql.functions import substring_index

from playmart.maintenance.compaction import compact_tables
from playmart.schemas import TableSpec
from playmart.storage import layout
from tests.compare import assert_rows
from tests.rows import create_dataframe


def test_single_file_buckets_are_compacted_by_multiple_tasks(spark, warehouse):
    table = TableSpec("spread", {"id": "bigint"}, primary_key="id", bucket_by="id")
    for start in (0, 1):
        warehouse.write(table, spark.range(start, 400, 2), "append")
    report = compact_tables(warehouse, tables=[table])
    assert_rows(
        report.select("rows_after", "files_after", "unsorted_files"), [(400, 4, 0)]
    )
    task_prefix = substring_index("_metadata.file_name", "-", 2)
    assert warehouse.read(table).select(task_prefix).distinct().count() > 1


def test_detects_unsorted_keys_across_slice_boundary(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(layout, "ROWS_PER_SLICE", 2)
    for ids in ([1, 3, 2, 4], [5, 6, 7, 8]):
        create_dataframe(spark, zip(ids), id="int").coalesce(1).write.parquet(
            str(tmp_path), "append"
        )
    key_ranges = layout.file_key_ranges(spark.read.parquet(str(tmp_path)), "id")
    actual = key_ranges.selectExpr("low.id AS low", "high.id AS high", "descends")
    assert_rows(actual, [(1, 4, True), (5, 8, False)])
