"""Check that recommender candidates are aggregated in tasks of bounded size."""

import re

from playmart.models import recommender
from playmart.operators import sizing
from tests.compare import assert_rows
from tests.rows import create_dataframe
from tests.settings import get_executed_plan


def test_task_count_scales_with_history_size(spark, warehouse, monkeypatch):
    monkeypatch.setattr(sizing, "ROWS_PER_TASK", 1)
    popularity_df = create_dataframe(
        spark, [(1, "S1"), (2, "S2")], place="bigint", song_id="string"
    )
    warehouse.write(recommender.SONG_POPULARITY, popularity_df)
    num_users = spark.sparkContext.defaultParallelism + 10
    history_df = spark.range(num_users).selectExpr(
        "id AS user_id", "concat('S', id % 2 + 1) AS song_id"
    )
    recommendations_df = recommender.recommend_popular(warehouse, history_df, k=1)
    assert re.search(
        rf"\(user_id#\w+, song_id#\w+, {num_users + 1}\)",
        get_executed_plan(recommendations_df),
    )
    assert_rows(
        recommendations_df.select("user_id", "song_id"),
        [(n, f"S{2 - n % 2}") for n in range(num_users)],
    )
