"""Test joining plays to a catalog that is too large to broadcast."""

import pytest

from playmart.operators import joins, sizing
from playmart.plans.star import MATCH_KEY, join_catalog
from playmart.session import session_settings
from tests.compare import assert_rows
from tests.settings import count_shuffled_rows


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_only_plays_of_rare_songs_are_shuffled(spark, monkeypatch, how):
    monkeypatch.setattr(sizing, "MAX_BROADCAST_BYTES", 30_000)
    monkeypatch.setattr(joins, "MAX_FREQUENT_KEYS", 50, raising=False)
    # A few hot keys, including unmatched songs and a null title, account for 90% of plays.
    song_expr = (
        "string(IF(id % 10 = 0, id div 10 % 700, nullif(id % 10 - 3, 0))) AS song"
    )
    plays = spark.range(20_000).selectExpr("'Mora' AS artist", song_expr, "id")
    songs = spark.range(1_000).selectExpr(
        "'Mora' artist", "string(id div 2) song", "id song_id"
    )
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1"}):
        joined = join_catalog(plays, songs, how).drop("catalog_rows")
        assert count_shuffled_rows(joined) < 5_000
    assert_rows(joined, plays.join(songs, list(MATCH_KEY), how).collect())
