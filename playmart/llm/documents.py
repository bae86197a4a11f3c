"""Helpers for keying documents and joining operator results back to them.

Results omit the text and use a join key derived from id and text. This distinguishes rows with
duplicate or null ids, and gives exact duplicate rows the same result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    lit,
    md5,
    regexp_count,
    struct,
    unhex,
    xxhash64,
    zeroifnull,
)


def text_bytes(column: str = "text") -> Column:
    """Cast a text column to UTF-8 bytes, treating null as empty."""
    return coalesce(col(column).cast("string"), lit("")).cast("binary")


def word_count(column: str = "text") -> Column:
    """Count the words separated by ASCII whitespace, returning 0 for null."""
    return zeroifnull(regexp_count(column, lit(r"[^\x20\x09-\x0D]+"))).cast("bigint")


def document_key() -> Column:
    """Hash a row's `doc_id` and `text` into a non-null 16-byte join key."""
    return unhex(md5(concat_ws(":", xxhash64(text_bytes()), "doc_id")))


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column of `df`."""
    existing_names = {column.lower() for column in df.columns}
    name = f"_{base_name}"
    while name in existing_names:
        name += "_"
    return name


def expand_struct(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add each field of a struct as a column, evaluating the struct once."""
    temp_col = unique_column_name(df, "fields")
    df = df.withColumn(temp_col, struct_col)
    field_cols = {
        field: col(temp_col)[field] for field in df.schema[temp_col].dataType.names
    }
    return df.withColumns(field_cols).drop(temp_col)


def join_by_document_key(docs: DataFrame, results: DataFrame) -> DataFrame:
    """Left join `results` (one row per `key`) to `docs`; unmatched documents get nulls."""
    key_col = unique_column_name(docs, "key")
    result_col = unique_column_name(docs, "found")
    values = struct(*(name for name in results.columns if name != "key"))
    packed = results.select(col("key").alias(key_col), values.alias(result_col))
    joined = docs.withColumn(key_col, document_key()).join(packed, key_col, "left")
    return expand_struct(joined, col(result_col)).drop(key_col, result_col)
