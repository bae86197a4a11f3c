"""Schema drift detection for raw feeds."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_repeat,
    col,
    count,
    explode,
    lit,
    map_concat,
    map_from_arrays,
    map_keys,
    size,
    transform_values,
)

from playmart.sources.json_records import member_type, with_members


def profile_key_types(
    df: DataFrame, json_col: str, declared_keys: Sequence[str]
) -> DataFrame:
    """Count records and files by top-level key and JSON type.

    Declared keys absent from a record are counted under the type 'missing'. Text that is not
    exactly one JSON object is skipped.
    """
    members = col("members")
    declared_key_array = lit(list(declared_keys))
    missing_keys = array_except(declared_key_array, map_keys(members))
    types_by_key = map_concat(
        transform_values(members, lambda _, value: member_type(value)),
        map_from_arrays(missing_keys, array_repeat(lit("missing"), size(missing_keys))),
    )
    return (
        with_members(df, json_col)
        .filter(members.isNotNull())
        .select("file_path", explode(types_by_key).alias("json_key", "json_type"))
        .groupBy("json_key", "json_type", "file_path")
        .count()
        .groupBy(
            "json_key",
            "json_type",
            col("json_key").isin(*declared_keys).alias("declared"),
        )
        .agg(
            F.sum("count").alias("records"),
            count("*").alias("files"),
            F.min("file_path").alias("first_file"),
        )
    )
