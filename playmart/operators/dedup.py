"""Row deduplication that shuffles a fingerprint instead of the full row."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

FINGERPRINT_COLUMNS = {"fingerprint_high": "bigint", "fingerprint_low": "bigint"}


def fingerprint(df: DataFrame) -> list[Column]:
    """Return two columns that together form a 128-bit hash of the full row."""
    # Spark's hash functions skip nulls, so null flags distinguish (x, null) from (null, x).
    hash_inputs = [f"`{name}`, isnull(`{name}`)" for name in df.columns]
    high, low = FINGERPRINT_COLUMNS
    return [
        expr(f"xxhash64(0, {', '.join(hash_inputs)})").alias(high),
        expr(f"xxhash64(1, {', '.join(reversed(hash_inputs))})").alias(low),
    ]


def deduplicate_by_fingerprint(df: DataFrame, *columns: Column | str) -> DataFrame:
    """Select `columns` from each distinct row of `df`, like `df.distinct().select(...)`.

    The remaining columns are shuffled as a 16-byte fingerprint, which makes the shuffle several
    times smaller for wide log rows.
    """
    return df.select(*columns, *fingerprint(df)).distinct().drop(*FINGERPRINT_COLUMNS)
