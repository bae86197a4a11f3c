"""Check that set similarity search limits intermediate data without dropping matches."""

from random import Random

from pyspark.sql.functions import lit

from playmart.operators import set_similarity
from tests.compare import assert_rows
from tests.rows import create_dataframe


def test_multi_pass_bitmap_pruning_reduces_comparisons_and_preserves_matches(
    spark, monkeypatch
):
    # Synthetic listeners skewed towards the same popular artists; 30 have a near-duplicate.
    rng = Random(0)
    rows = [(user, int(300 ** rng.random())) for user in range(300) for _ in range(16)]
    rows += [(user + 300, artist) for user, artist in rows[:480] if rng.random() < 0.7]
    members_df = create_dataframe(spark, rows, user="int", artist="int")
    original_measure = set_similarity._measure
    comparison_counts = []

    def measure_spy(pairs_df, sets_df):
        comparison_counts.append(pairs_df.count())
        return original_measure(pairs_df, sets_df)

    monkeypatch.setattr(set_similarity, "_measure", measure_spy)
    with monkeypatch.context() as patch:
        patch.setattr(set_similarity, "_may_reach", lambda _: lit(True))
        expected = set_similarity.find_similar_sets(members_df, 0.5).collect()
    monkeypatch.setattr(set_similarity, "BANDS_PER_PASS", 32)
    assert_rows(set_similarity.find_similar_sets(members_df, 0.5), expected)
    assert 20 < len(expected) <= comparison_counts[1] < comparison_counts[0] / 10
