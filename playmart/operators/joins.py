"""Join strategies for skewed keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    ceil,
    col,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
)

from playmart.operators.sizing import (
    MAX_BROADCAST_BYTES,
    fits_broadcast,
    write_task_count,
)
from playmart.storage.scratch import materialize

# Fraction of rows that `salted_join` samples to detect hot keys.
HOT_KEY_SAMPLE = 0.001
# A key takes at most 64 bytes in the hash table that `prefilter_by_batch_keys` broadcasts.
MAX_BROADCAST_KEYS = MAX_BROADCAST_BYTES // 64
# Maximum number of keys whose lookup rows `broadcast_or_split_join` broadcasts.
MAX_FREQUENT_KEYS = MAX_BROADCAST_BYTES // 320


def lookup_join(
    rows: DataFrame, lookup: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join potentially skewed `rows` to a `lookup` of any size; null keys never match.

    Spark broadcasts the lookup if it is small at runtime, and otherwise splits skewed partitions.
    Splitting requires both sides to be shuffled specifically for this join, which is not the case
    if an aggregation on the same key directly precedes or follows it. Adding the key's hash to the
    join keys forces a dedicated shuffle without changing the result.
    """
    keys = [on] if isinstance(on, str) else list(on)
    left, right = (df.withColumn("_key_hash", F.hash(*keys)) for df in (rows, lookup))
    return left.join(right, [*keys, "_key_hash"], how).drop("_key_hash")


def broadcast_or_salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    size_bound: DataFrame | None = None,
) -> DataFrame:
    """Join raw `rows` to `lookup`, using a broadcast join if it fits and a salted join otherwise.

    If `lookup` is expensive to compute, pass the scan it aggregates as `size_bound`.
    """
    if fits_broadcast(lookup if size_bound is None else size_bound):
        return rows.join(broadcast(lookup), list(on), how)
    return salted_join(rows, lookup, on, how)


def broadcast_or_split_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    size_bound: DataFrame | None = None,
) -> DataFrame:
    """Join like `broadcast_or_salted_join`, for a flat `lookup` where few keys match most `rows`.

    If the full lookup is too large, only the entries for the most frequent keys in `rows` are
    broadcast, and the remaining rows are shuffled. In that case `rows` is scanned three times.
    """
    if fits_broadcast(lookup if size_bound is None else size_bound):
        return rows.join(broadcast(lookup), list(on), how)
    key = xxhash64(*on)
    frequent_keys = _find_frequent_keys(rows, key)
    # Equal values of different types would hash differently.
    if rows.select(*on).dtypes != lookup.select(*on).dtypes or not fits_broadcast(
        frequent_keys
    ):
        return salted_join(rows, lookup, on, how)

    def filter_keys(df: DataFrame, join_type: str) -> DataFrame:
        return df.join(broadcast(frequent_keys), key == col("_frequent"), join_type)

    hot_lookup = materialize(filter_keys(lookup, "left_semi"))
    if not fits_broadcast(hot_lookup):
        return salted_join(rows, lookup, on, how)
    # No hot keys remain, so a lookup that was just grouped by `on` can reuse its partitioning.
    cold_joined = filter_keys(rows, "left_anti").join(
        filter_keys(lookup, "left_anti"), list(on), how
    )
    return (
        filter_keys(rows, "left_semi")
        .join(broadcast(hot_lookup), list(on), how)
        .unionByName(cold_joined)
    )


def _find_frequent_keys(rows: DataFrame, key: Column) -> DataFrame:
    """Return up to about `MAX_FREQUENT_KEYS` of the most repeated `key` values, as `_frequent`."""
    counts = materialize(
        rows.groupBy(key.alias("_frequent")).count().filter("count > 1")
    )
    quantile = 1 - MAX_FREQUENT_KEYS / max(counts.count(), 1)
    cutoff = (
        counts.approxQuantile("count", [quantile], (1 - quantile) / 20)
        if quantile > 0
        else [0]
    )
    return counts.filter(col("count") > cutoff[0]).select("_frequent")


def salted_join(
    rows: DataFrame, lookup: DataFrame, on: Sequence[str], how: str
) -> DataFrame:
    """Run a `lookup_join`, first salting hot keys to distribute their rows across tasks.

    Each key gets one salt per shuffle partition it would fill, and only its own lookup rows are
    replicated that many times. Hot keys are detected by sampling, which affects balance but never
    the result. The salt is derived from the input partition id, which distributes even identical
    rows and, unlike a random salt, is stable across task retries.
    """
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    key = xxhash64(*on)
    counts = materialize(
        rows.sample(HOT_KEY_SAMPLE, seed=0).groupBy(key.alias("_key")).count()
    )
    num_salts = ceil(
        col("count") * num_partitions / counts.select(F.sum("count")).scalar()
    )
    # Safe to broadcast: there are fewer hot keys than partitions, and each row is two numbers.
    hot_keys = broadcast(
        counts.select("_key", num_salts.alias("_salts")).filter("_salts > 1")
    )

    def with_salt(df: DataFrame, salt: Column) -> DataFrame:
        joined = (
            df.withColumn("_key", key)
            .join(hot_keys, "_key", "left")
            .fillna({"_salts": 1})
        )
        return joined.select(*df.columns, salt.alias("_salt"))

    salted_rows = with_salt(rows, pmod(spark_partition_id(), "_salts"))
    replicated_lookup = with_salt(lookup, explode(sequence(lit(0), col("_salts") - 1)))
    return lookup_join(salted_rows, replicated_lookup, [*on, "_salt"], how).drop(
        "_salt"
    )


def prefilter_by_batch_keys(
    existing: DataFrame, batch: DataFrame, *on: Column | str
) -> DataFrame:
    """Filter `existing`, before any shuffle, to rows whose `on` key hash appears in `batch`.

    All matching rows are kept, treating nulls as equal, but false positives are possible. `batch`
    is scanned twice. If it has too many rows to broadcast their hashes, `existing` is returned
    unchanged.
    """
    if batch.count() > MAX_BROADCAST_KEYS:
        return existing
    batch_keys = batch.select(xxhash64(*on).alias("_batch_key")).distinct()
    keyed = existing.withColumn("_batch_key", xxhash64(*on))
    return keyed.join(broadcast(batch_keys), "_batch_key", "left_semi").drop(
        "_batch_key"
    )


def find_new_rows(
    rows: DataFrame, existing: DataFrame, period_col: str | None = None
) -> DataFrame:
    """Return the distinct `rows` not in `existing`, using null-safe equality on all their columns.

    `rows` is scanned several times. Only candidate duplicates from `existing` are shuffled, and one
    aggregation both deduplicates and detects existing rows. `period_col` names a time column that
    helps prefilter `existing` for large batches; if given, the result is range-partitioned by it.
    """
    existing = existing.select(*rows.columns)
    # Equal values of different types would hash differently.
    rows = rows.to(existing.schema.toNullable())
    candidates = _find_duplicate_candidates(existing, rows, period_col)
    combined = rows.withColumn("_stored", lit(False)).unionByName(
        candidates.withColumn("_stored", lit(True))
    )
    if period_col:
        num_tasks = write_task_count(rows, existing)
        combined = combined.repartitionByRange(
            num_tasks, period_col, *rows.drop(period_col).columns
        )
    deduplicated = combined.groupBy(*rows.columns).agg(
        bool_or("_stored").alias("_stored")
    )
    return deduplicated.filter("NOT _stored").drop("_stored")


def _find_duplicate_candidates(
    existing: DataFrame, rows: DataFrame, period_col: str | None
) -> DataFrame:
    """Apply `prefilter_by_batch_keys` on all columns, only in periods where `existing` is larger.

    Even a large batch has only a few late-arriving rows in those periods, so their hashes can be
    broadcast.
    """
    if not period_col:
        return prefilter_by_batch_keys(existing, rows, *rows.columns)
    key = xxhash64(period_col)
    signed = existing.withColumn("_sign", lit(1)).unionByName(
        rows.withColumn("_sign", lit(-1))
    )
    count_diffs = signed.groupBy(key.alias("_period")).agg(
        F.sum("_sign").alias("_surplus")
    )
    periods_to_filter = materialize(
        count_diffs.filter("_surplus > 0").select("_period")
    )
    if not fits_broadcast(periods_to_filter):
        return prefilter_by_batch_keys(existing, rows, *rows.columns)

    def filter_periods(df: DataFrame, join_type: str) -> DataFrame:
        return df.join(broadcast(periods_to_filter), key == col("_period"), join_type)

    filtered = prefilter_by_batch_keys(
        filter_periods(existing, "left_semi"),
        filter_periods(rows, "left_semi"),
        *rows.columns,
    )
    return filtered.unionByName(filter_periods(existing, "left_anti"))
