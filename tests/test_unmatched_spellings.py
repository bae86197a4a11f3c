"""Tests that aggregating unmatched plays shuffles only the required columns."""

from playmart.matching.diagnostics import explain_unmatched, aggregate_unmatched_plays
from playmart.operators import sizing
from playmart.session import session_settings
from tests.compare import assert_rows
from tests.rows import catalog, events, play, make_song_record
from tests.settings import count_rows_shuffled_by


def get_shuffled_columns(node) -> str:
    if node.nodeName() == "AdaptiveSparkPlan":
        return get_shuffled_columns(node.executedPlan())
    exchange_ddl = node.schema().toDDL() if node.nodeName() == "Exchange" else ""
    children = node.children()
    return exchange_ddl + "".join(
        get_shuffled_columns(children.apply(n)) for n in range(children.size())
    )


def test_play_columns_are_pruned_before_joining_large_catalog(spark, monkeypatch):
    monkeypatch.setattr(sizing, "MAX_BROADCAST_BYTES", 10_000)
    plays = [play(1, 1, "Tyde", user_agent=agent) for agent in "aab"] + [
        play(2, 1, "Tide 7")
    ]
    songs_df = catalog(
        spark, [make_song_record(f"S{n}", f"Tide {n}") for n in range(500)]
    )
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1"}):
        unmatched_df = aggregate_unmatched_plays(events(spark, plays), songs_df)
        shuffled_columns = get_shuffled_columns(
            unmatched_df._jdf.queryExecution().executedPlan()
        )
    assert "user_id" in shuffled_columns
    assert "user_agent" not in shuffled_columns
    assert_rows(unmatched_df.select("song", "plays", "listeners"), [("Tyde", 2, 1)])


def test_large_catalog_is_not_reshuffled_after_aggregation(spark, monkeypatch):
    monkeypatch.setattr(sizing, "MAX_BROADCAST_BYTES", 10_000)
    events_df = events(
        spark, [play(1, 1, song) for song in ("Tyde", "tide 7", "Tide 7", None)]
    )
    songs_df = catalog(
        spark, [make_song_record(f"S{n}", f"Tide {n}") for n in range(1_000)]
    )
    unmatched_rows = []
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1"}):
        shuffled_row_count = count_rows_shuffled_by(
            spark,
            lambda: unmatched_rows.extend(
                explain_unmatched(events_df, songs_df).collect()
            ),
        )
    expected_causes = {
        ("Tyde", "unknown_title"),
        ("tide 7", "spelling"),
        (None, "missing_text"),
    }
    assert (
        len(unmatched_rows) == 3
        and {(row.song, row.cause) for row in unmatched_rows} == expected_causes
    )
    assert 1_000 <= shuffled_row_count < 3_500
