"""The wide export does not shuffle the fact table once per dimension."""

from playmart.plans import export, star
from playmart.session import session_settings
from tests.compare import assert_rows
from tests.rows import catalog, events, play, make_song_record
from tests.settings import count_shuffled_rows


def test_small_dimensions_are_joined_without_shuffle(spark, tmp_path, monkeypatch):
    original_write = export.write_parquet
    shuffled_counts = []
    folder = str(tmp_path / "export")

    def spy_write(df, *args):
        shuffled_counts.append(count_shuffled_rows(df))
        original_write(df, *args)

    monkeypatch.setattr(export, "write_parquet", spy_write)
    events_df = events(spark, [play(1, 1_000, gender="F"), play(None, 2_000)])
    songs = catalog(spark, [make_song_record("S1")])
    dimensions = (
        star.build_users(events_df),
        star.build_songs(songs),
        star.build_artists(songs),
    )
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1"}):
        export.export_wide_songplays(
            folder, star.fact_rows(events_df, songs), *dimensions
        )
    assert shuffled_counts == [0]
    exported = export.read_export(spark, folder).select(
        "user_id", "title", "artist_name", "gender"
    )
    assert_rows(exported, [(1, "Tide", "Mora", "F"), (None, "Tide", "Mora", None)])
