"""Check that replay setup writes rows to their delivery partitions without sorting."""

from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import col

from playmart.streaming.replay import DELIVERIES, Replay
from tests.compare import assert_rows

MAX_CONCURRENT_WRITERS_KEY = "spark.sql.maxConcurrentOutputFileWriters"


def test_replay_uses_concurrent_writers_to_avoid_sort(spark, tmp_path, monkeypatch):
    original_parquet = DataFrameWriter.parquet
    writer_limits = []
    original_limit = spark.conf.get(MAX_CONCURRENT_WRITERS_KEY)

    def parquet_spy(writer, path):
        writer_limits.append(int(spark.conf.get(MAX_CONCURRENT_WRITERS_KEY)))
        original_parquet(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", parquet_spy)
    Replay.of_rows(spark.range(30), str(tmp_path), col("id") % DELIVERIES)
    # Spark falls back to sorting as soon as a task reaches the concurrent writer limit.
    assert min(writer_limits) > DELIVERIES
    assert spark.conf.get(MAX_CONCURRENT_WRITERS_KEY) == original_limit
    assert_rows(
        spark.read.parquet(f"{tmp_path}/held"), [(n, n % DELIVERIES) for n in range(30)]
    )
