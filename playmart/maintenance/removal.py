"""Copy-on-write row deletion that rewrites only the affected folders of a table."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import regexp_extract, struct

from playmart.operators.joins import broadcast_or_salted_join
from playmart.schemas import TableSpec
from playmart.storage.catalog import SEGMENT
from playmart.storage.warehouse import Warehouse


def remove_rows(warehouse: Warehouse, table: TableSpec, delete_keys: DataFrame) -> None:
    """Delete rows that match `delete_keys` on all of its columns, using null-safe equality.

    All other rows keep their values and ids, and the previous version of the table stays readable
    until the single commit. `delete_keys` is evaluated several times.
    """
    if delete_keys.isEmpty():
        return
    spec = warehouse.as_stored(table)
    folder = regexp_extract("_metadata.file_path", f".*/({SEGMENT}=.*)/", 1).alias(
        "_folder"
    )
    matched = matching(
        warehouse.read(spec).select(*delete_keys.columns, folder), delete_keys
    )
    folders = sorted(row[0] for row in matched.select("_folder").distinct().collect())
    if folders:
        remaining = matching(
            warehouse.read(spec, folders=folders), delete_keys, "left_anti"
        )
        # Rows are already read by folder and bucket. Only a table that is sorted across its
        # files needs to be range-partitioned again.
        target = replace(spec, arranged=bool(table.bucket_by or not table.primary_key))
        warehouse.commit(
            warehouse.prepare(target, remaining, "append"), replacing=folders
        )


def matching(df: DataFrame, keys: DataFrame, how: str = "left_semi") -> DataFrame:
    """Apply a null-safe semi or anti join on all columns of the materialized `keys` DataFrame."""
    join_key = struct(*keys.columns).alias("_values")
    joined = broadcast_or_salted_join(
        df.select("*", join_key), keys.select(join_key), ["_values"], how, keys
    )
    return joined.drop("_values")
