"""Register a table's committed files in the Spark catalog, including bucketing metadata.

Each table is exposed as a view of its declared columns over an external backing table. A commit
registers its files under a second backing table and then replaces the view, so readers see either
the old commit or the new one. Dropping these views and tables never deletes data files.
"""

from __future__ import annotations

from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import SparkSession

from playmart.schemas import TableSpec

SEGMENT = "segment_id"
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def require_name_available(spark: SparkSession, name: str, folder: str) -> None:
    """Raise if `name` exists in the catalog and does not belong to the table in `folder`."""
    if (
        spark.catalog.tableExists(name)
        and spark.catalog.getTable(name).description != folder
    ):
        raise ValueError(f"the catalog already has another table called {name}")


def register_table(
    spark: SparkSession,
    name: str,
    columns: Sequence[str],
    table: TableSpec,
    folder: str,
    partitions: Sequence[str],
    buckets: int,
) -> None:
    """Register `name` as a view of `columns` over the leaf `partitions` under `folder`."""
    require_name_available(spark, name, folder)
    if database := name.rpartition(".")[0]:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    new_table, old_table = sorted(
        _backing_table_names(name), key=spark.catalog.tableExists
    )
    _drop_if_exists(spark, "TABLE", new_table, folder)
    bucket_clause = f"CLUSTERED BY ({table.bucket_by}) SORTED BY ({table.primary_key}) INTO {buckets} BUCKETS"
    location = _quote_sql_string(folder)
    spark.sql(
        f"CREATE TABLE {new_table} ({table.stored_ddl}, {SEGMENT} string) USING parquet "
        f"PARTITIONED BY ({', '.join((SEGMENT, *table.partition_by))}) "
        f"{bucket_clause if table.bucket_by else ''} COMMENT {location} LOCATION {location}"
    )
    if partitions:
        spark.sql(
            f"ALTER TABLE {new_table} ADD {' '.join(map(_partition_clause, partitions))}"
        )
    cols = ", ".join(f"`{column}`" for column in columns)
    spark.sql(
        f"CREATE OR REPLACE VIEW {name} COMMENT {location} AS SELECT {cols} FROM {new_table}"
    )
    _drop_if_exists(spark, "TABLE", old_table, folder)


def unregister_table(spark: SparkSession, name: str, folder: str) -> None:
    """Drop the view and backing tables created by `register_table`."""
    _drop_if_exists(spark, "VIEW", name, folder)
    for backing_table in _backing_table_names(name):
        _drop_if_exists(spark, "TABLE", backing_table, folder)


def _backing_table_names(name: str) -> tuple[str, str]:
    return f"{name}__files_a", f"{name}__files_b"


def _drop_if_exists(
    spark: SparkSession, object_type: str, name: str, folder: str
) -> None:
    if spark.catalog.tableExists(name):
        require_name_available(spark, name, folder)
        spark.sql(f"DROP {object_type} {name}")


def _partition_clause(leaf: str) -> str:
    pairs = (level.split("=", 1) for level in leaf.split("/"))
    assignments = (
        f"{column} = {'NULL' if value == NULL_PARTITION else _quote_sql_string(unquote(value))}"
        for column, value in pairs
    )
    return f"PARTITION ({', '.join(assignments)})"


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
