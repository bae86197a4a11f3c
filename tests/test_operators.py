"""Check DataFrame operators against brute-force reference implementations."""

from collections import Counter
from datetime import date
from itertools import product
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, spark_partition_id
from playmart.operators import joins, sizing
from playmart.operators.dedup import deduplicate_by_fingerprint
from playmart.operators.diff import diff_tables
from playmart.operators.edit_join import edit_distance_join
from playmart.operators.numbering import with_surrogate_key
from playmart.operators.profile import profile_columns
from playmart.session import session_settings
from tests.brute_force import edit_distance
from tests.compare import assert_rows
from tests.rows import create_dataframe
from tests.settings import NO_BROADCAST_CONF, get_executed_plan

# Lower the AQE thresholds so a few thousand rows count as a skewed partition.
AGGRESSIVE_SKEW_JOIN_CONF = {
    **NO_BROADCAST_CONF,
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    "spark.sql.shuffle.partitions": "64",
}


@pytest.mark.parametrize("partitions", ["1", "50"])
def test_surrogate_keys_do_not_depend_on_partitioning(spark, partitions):
    values = [None, *range(20)]
    df = create_dataframe(
        spark, zip(Random(0).sample(values, len(values))), value="int"
    )
    settings = {
        "spark.sql.shuffle.partitions": partitions,
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with session_settings(spark, settings):
        keyed_df = with_surrogate_key(df, "id", ["value"], start=2**40, step=2)
    assert_rows(
        keyed_df, [(2**40 + 2 * index, value) for index, value in enumerate(values)]
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_anti"])
def test_lookup_join_handles_skew_between_aggregations_on_join_key(spark, how):
    df = spark.range(150_000).selectExpr(
        "IF(id % 3 = 0, 0, id) key", "md5(string(id)) text"
    )
    lookup_df = spark.range(3_000).groupBy((col("id") % 1_000).alias("key")).count()
    with session_settings(spark, AGGRESSIVE_SKEW_JOIN_CONF):
        joined_df = joins.lookup_join(df, lookup_df, "key", how)
        aggregated_df = joined_df.groupBy("key").agg(
            F.sum(F.hash(*joined_df.columns)).alias("sum")
        )
        assert "skew=true" in get_executed_plan(aggregated_df.agg(F.max("sum")))


@pytest.mark.parametrize("how", ["inner", "left", "left_anti"])
def test_salted_join_matches_plain_join_and_reduces_skew(spark, monkeypatch, how):
    monkeypatch.setattr(joins, "HOT_KEY_SAMPLE", 0.1)
    # A third of the rows are duplicates of one row, and another third have a null join key.
    join_key = expr("get(array(0, NULL, id % 999), int(id % 3))").alias("key")
    df = spark.range(30_000, numPartitions=32).select(join_key)
    lookup_df = spark.range(1_000).selectExpr("id div 2 AS key", "id AS value")
    no_aqe_conf = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.shuffle.partitions": "64",
    }
    with session_settings(spark, NO_BROADCAST_CONF | no_aqe_conf):
        salted_df = joins.salted_join(df, lookup_df, ["key"], how)
        actual = salted_df.withColumn("task", spark_partition_id()).collect()
    assert_rows([row[:-1] for row in actual], df.join(lookup_df, "key", how).collect())
    assert max(Counter(row.task for row in actual).values()) < 0.15 * len(actual)


def test_broadcast_decision_uses_measured_size(spark, tmp_path, monkeypatch):
    spark.range(1_000).select(lit("x" * 1_000)).write.parquet(str(tmp_path / "t"))
    stored_df = spark.read.parquet(str(tmp_path / "t")).toDF("text")
    assert sizing.fits_broadcast(stored_df)
    monkeypatch.setattr(sizing, "MAX_BROADCAST_BYTES", 500_000)
    assert sizing.estimate_size_bytes(stored_df) < sizing.MAX_BROADCAST_BYTES
    assert not sizing.fits_broadcast(stored_df)


def test_deduplicate_by_fingerprint_uses_all_columns(spark):
    pairs = [
        ("x", None),
        (None, "x"),
        ("", "x"),
        ("x", ""),
        (None, None),
        ("ab", "c"),
        ("a", "bc"),
    ]
    df = create_dataframe(
        spark, [(1, *pair) for pair in pairs * 2], kept="int", a="string", b="string"
    )
    assert_rows(deduplicate_by_fingerprint(df, "kept"), [(1,)] * len(pairs))


def test_diff_counts_extra_and_missing_duplicates(spark):
    actual_df = create_dataframe(spark, zip([1, 1, 1, 2, None]), id="int")
    expected_df = create_dataframe(spark, zip([1, 2, None, None]), id="int")
    assert_rows(
        diff_tables(actual_df, expected_df), [(1, "extra", 2), (None, "missing", 1)]
    )
    assert diff_tables(actual_df, actual_df).isEmpty()


def test_profile_columns_handles_empty_table(spark):
    assert_rows(
        profile_columns(create_dataframe(spark, [], id="int", name="string")),
        [("id", 0, 0, 0, 0, None, None), ("name", 0, 0, 0, 0, 0, None)],
    )


@pytest.mark.parametrize("max_edits", [1, 2, 3])
def test_edit_distance_join_finds_all_pairs_within_max_edits(spark, max_edits):
    rng = Random(max_edits)
    texts = {"".join(rng.choices("ab🎐", k=rng.randint(0, 9))) for _ in range(150)}
    left_df = create_dataframe(
        spark,
        [(len(text) % 5 // 4, text) for text in texts],
        block="int",
        left="string",
    )
    right_df = left_df.toDF("block", "right")
    matches_df = edit_distance_join(
        left_df, right_df, ["block"], "left", "right", max_edits
    )
    pairs = [
        (a, b) for a, b in product(left_df.collect(), repeat=2) if a.block == b.block
    ]
    distances = [
        (a.block, a.left, b.left, edit_distance(a.left, b.left)) for a, b in pairs
    ]
    assert_rows(matches_df, [pair for pair in distances if pair[-1] <= max_edits])
