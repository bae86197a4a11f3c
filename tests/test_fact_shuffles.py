"""Writing and updating the fact table avoids unnecessary shuffles."""

from playmart.maintenance.removal import remove_rows
from playmart.plans import star
from playmart.schemas import SONGPLAYS
from playmart.storage.layout import file_key_ranges
from tests.compare import assert_rows
from tests.rows import catalog, events, create_dataframe, play, make_song_record
from tests.settings import count_rows_shuffled_by


def test_remove_rows_does_not_shuffle_retained_rows(spark, warehouse):
    events_df = events(spark, [play(user, 0) for user in range(1_000)])
    warehouse.write(
        SONGPLAYS, star.fact_rows(events_df, catalog(spark, [make_song_record("S1")]))
    )
    retained_rows = warehouse.read(SONGPLAYS).filter("user_id != 7").collect()
    delete_keys = create_dataframe(spark, [(7,)], user_id="bigint")
    shuffled_count = count_rows_shuffled_by(
        spark, lambda: remove_rows(warehouse, SONGPLAYS, delete_keys)
    )
    stored = warehouse.read(SONGPLAYS)
    assert_rows(stored, retained_rows)
    assert len(stored.inputFiles()) == warehouse.buckets
    assert file_key_ranges(stored, "songplay_id").filter("descends").isEmpty()
    assert 0 < shuffled_count < 100
