"""Shared Spark test configuration and helpers for inspecting plans and shuffle metrics."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

TEST_SPARK_CONF = {
    "spark.sql.shuffle.partitions": "8",
    "spark.ui.showConsoleProgress": "false",
    # Test jobs are too short to benefit from the optimising (C2) JIT compiler.
    "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
}
NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def get_executed_plan(df: DataFrame) -> str:
    """Execute `df` and return the final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def count_shuffled_rows(df: DataFrame) -> int:
    """Execute `df` and return the total number of shuffle records written."""

    def sum_shuffle_records(node) -> int:
        if node.nodeName() == "AdaptiveSparkPlan":
            return sum_shuffle_records(node.executedPlan())
        if node.nodeName().endswith("QueryStage"):
            return sum_shuffle_records(node.plan())
        metric = node.metrics().get("shuffleRecordsWritten")
        children = node.children()
        node_records = metric.get().value() if metric.isDefined() else 0
        return node_records + sum(
            sum_shuffle_records(children.apply(i)) for i in range(children.size())
        )

    df.collect()
    return sum_shuffle_records(df._jdf.queryExecution().executedPlan())


def count_rows_shuffled_by(spark: SparkSession, action: Callable[[], object]) -> int:
    """Call `action` and return the number of shuffle records written across all its jobs."""
    sc = spark.sparkContext._jsc.sc()
    tag = uuid.uuid4().hex
    sc.addJobTag(tag)
    try:
        action()
    finally:
        sc.removeJobTag(tag)
    sc.listenerBus().waitUntilEmpty()
    job_ids = sc.statusTracker().getJobIdsForTag(tag)
    tracker = spark.sparkContext.statusTracker()
    stages = {
        stage for job_id in job_ids for stage in tracker.getJobInfo(job_id).stageIds
    }
    tracked_stages = (stage for stage in stages if tracker.getStageInfo(stage))
    return sum(
        sc.statusStore().lastStageAttempt(stage).shuffleWriteRecords()
        for stage in tracked_stages
    )
