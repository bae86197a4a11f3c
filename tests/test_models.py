"""Evaluate models on held-out data and check for data leakage past the cutoff."""

from collections import Counter
from datetime import date, timedelta
from itertools import islice
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from playmart.functions.time import DAY_MS, HOUR_MS, epoch_ms
from playmart.models import (
    forecast,
    fraud,
    propensity,
    queries,
    recommender,
    segments,
)
from playmart.models.release_year import impute_years
from playmart.plans import star
from playmart.snapshot import Snapshot
from tests.brute_force import sets_by_key
from tests.compare import assert_rows, fetch
from tests.rows import catalog, events, play, make_song_record

CUTOFF_DATE = date(2020, 2, 10)


@pytest.fixture(scope="module")
def large(spark, data_root):
    return Snapshot(spark, str(data_root / "sf0.1"))


@pytest.fixture(scope="module")
def small(spark, snapshot_dir):
    return Snapshot(spark, snapshot_dir)


def filter_before_date(df, cutoff):
    return df.filter(col("ts") < epoch_ms(cutoff))


def area_under_roc(rows, score_col, label_col):
    positives, negatives = (
        np.array([row[score_col] for row in rows if row[label_col] == label])
        for label in (1, 0)
    )
    return (np.sign(positives[:, None] - negatives).mean() + 1) / 2


def test_upgrade_model_beats_activity_baseline_without_leakage(spark, warehouse, large):
    rows = queries.predict_upgrade(spark, large.folder).collect()
    cutoff = date(2020, 1, 27)
    baseline_auc = area_under_roc(rows, "past_events", "upgraded")
    assert area_under_roc(rows, "probability", "upgraded") > max(
        0.7, baseline_auc + 0.05
    )
    past_only_df = propensity.predict_upgrade(
        warehouse, filter_before_date(large.events, cutoff), cutoff
    )
    assert_rows(
        past_only_df.drop("upgraded"), [(*row[:2], row.probability) for row in rows]
    )


def test_upgrade_model_scores_only_free_tier_users_at_cutoff(spark, warehouse):
    cutoff_ms = epoch_ms(CUTOFF_DATE)
    history = [
        *[play(1, cutoff_ms - 9, level="free")] * 2,
        play(1, cutoff_ms - 1),
        {"user_id": 1, "ts": cutoff_ms, "page": "Submit Upgrade"},
        play(2, cutoff_ms - 1, level="free"),
        {"user_id": 2, "ts": cutoff_ms + 28 * DAY_MS, "page": "Submit Upgrade"},
        play(3, cutoff_ms - 1, level="free"),
        play(3, cutoff_ms - 1, level="paid"),
        play(4, cutoff_ms, level="free"),
    ]
    scored_df = propensity.predict_upgrade(
        warehouse, events(spark, history), CUTOFF_DATE
    )
    assert_rows(scored_df, [(1, 2, True, 0.5), (2, 1, False, 0.5)])


def test_recommendations_exclude_played_songs_and_beat_popularity_baseline(
    spark, large
):
    recommendations = queries.recommend_songs(spark, large.folder).collect()
    train_songs, test_songs = (
        sets_by_key(
            fetch(
                large.folder,
                f"SELECT user_id, song_id FROM matched_plays WHERE {predicate}",
            )
        )
        for predicate in (
            f"ts < {epoch_ms(CUTOFF_DATE)}",
            f"ts >= {epoch_ms(CUTOFF_DATE)}",
        )
    )
    listener_counts = Counter(song for songs in train_songs.values() for song in songs)
    popular_songs = sorted(
        listener_counts, key=lambda song: (-listener_counts[song], song)
    )
    baseline_hits = sum(
        song in test_songs.get(user, ())
        for user, played in train_songs.items()
        for song in islice((song for song in popular_songs if song not in played), 10)
    )
    assert (
        sum(row.song_id in test_songs.get(row.user_id, ()) for row in recommendations)
        > 2 * baseline_hits
    )
    entries_by_user = sets_by_key(
        (row.user_id, (row.rank, -row.score, row.song_id)) for row in recommendations
    )
    assert entries_by_user.keys() == train_songs.keys()
    for user, entries in entries_by_user.items():
        ranks, negated_scores, songs = zip(*sorted(entries))
        assert ranks == tuple(range(1, 11)) and negated_scores == tuple(
            sorted(negated_scores)
        )
        assert len(set(songs) - train_songs[user]) == 10


def test_recommendations_match_brute_force_scoring(spark, warehouse):
    # User 0 has already played the artist's top 15 songs, so the recommender must look past them.
    rng = Random(0)
    song_artists = [(f"S{n:02}", "AR1" if n < 20 else f"AR{n}") for n in range(40)]
    plays = [(0, n) for n in range(15)] + [
        (user, n) for user in range(1, 21) for n in range(user)
    ]
    plays += [(user, rng.randrange(20, 40)) for user in range(21, 40) for _ in range(6)]
    songs_df = catalog(
        spark,
        [
            make_song_record(song, song, artist_id=artist)
            for song, artist in song_artists
        ],
    )
    history = [
        play(user, ts, f"S{n:02}", session_id=1) for ts, (user, n) in enumerate(plays)
    ]
    recommendations_df = recommender.backtest(
        warehouse, star.match_catalog(events(spark, history), songs_df), CUTOFF_DATE
    )

    tables = (
        recommender.SONG_POPULARITY,
        recommender.ARTIST_PICKS,
        recommender.SUCCESSOR_PICKS,
    )
    popularity, by_artist, by_song = (
        warehouse.read(table).collect() for table in tables
    )
    expected = []
    for user in range(40):
        played, artist_counts = map(
            Counter,
            zip(*(song_artists[n] for listener, n in plays if listener == user)),
        )
        candidates = [
            (recommender.POPULARITY_WEIGHT / row.place, row.song_id)
            for row in popularity
        ]
        candidates += [
            (artist_counts[row.artist_id] * row.weight, row.pick) for row in by_artist
        ]
        successors = (row for row in by_song if row.song_id in played)
        candidates += [
            (recommender.SUCCESSOR_WEIGHT * row.weight, row.pick) for row in successors
        ]
        ranked = sorted(
            (-score, song) for score, song in candidates if song not in played
        )
        top_songs = list(dict.fromkeys(song for _, song in ranked))[:10]
        expected += [(user, *entry) for entry in enumerate(top_songs, 1)]
    assert_rows(recommendations_df.drop("score"), expected)
    assert expected[0] == (0, 1, "S15")


def test_recommendation_candidates_are_all_songs_played_before_cutoff(spark, warehouse):
    songs_df = catalog(
        spark, [make_song_record(f"S{n:02}", str(n), artist_id=None) for n in range(14)]
    )
    history = [play(1, 0, str(n)) for n in range(12)]
    history += [
        play(2, 0, "12"),
        play(2, epoch_ms(CUTOFF_DATE), "13"),
        play(None, 0, "13"),
    ]
    matched_df = star.match_catalog(events(spark, history), songs_df)
    recommendations_df = recommender.backtest(warehouse, matched_df, CUTOFF_DATE)
    expected = [(1, 1, "S12"), *((2, n + 1, f"S{n:02}") for n in range(10))]
    assert_rows(recommendations_df.drop("score"), expected)


def test_segments_are_compact_and_deterministic(warehouse, small):
    assignments = (
        segments.segment_listeners(warehouse, small.events).orderBy("user_id").collect()
    )
    rows = segments.build_hourly_profiles(small.events, 20).orderBy("user_id").collect()
    profiles = np.array([r.profile for r in rows])
    labels = np.array([r.segment for r in assignments])
    centroids = np.array(
        [profiles[labels == segment].mean(axis=0) for segment in range(4)]
    )
    distances = ((profiles[:, None] - centroids) ** 2).sum(axis=2)

    assert np.allclose(
        [row.distance for row in assignments], distances[range(len(labels)), labels]
    )
    assert (distances.argmin(axis=1) == labels).mean() >= 0.99
    assert sum(row.distance for row in assignments) < 0.85 * profiles.var(
        axis=0
    ).sum() * len(profiles)
    stored = warehouse.read(segments.SEGMENT_PROFILES).orderBy("segment").collect()
    assert np.allclose([row.profile for row in stored], centroids)
    assert_rows(
        segments.segment_listeners(warehouse, small.events.repartition(3)), assignments
    )


def test_four_distinct_profiles_get_four_segments(spark, warehouse):
    hours = [0] * 50 + [1, 2, 3]
    history = [play(user, hour * HOUR_MS) for user, hour in enumerate(hours)]
    assignments = segments.segment_listeners(
        warehouse, events(spark, history), min_plays=1
    ).collect()
    assert Counter(row.segment for row in assignments) == {0: 50, 1: 1, 2: 1, 3: 1}


def test_forecast_beats_previous_week_baseline_without_leakage(spark, warehouse, large):
    first_day = date(2020, 2, 17)
    forecast_df = queries.forecast_hourly_plays(spark, large.folder)
    hourly_sql = (
        "SELECT level, date_trunc('hour', make_timestamp(ts * 1000)) FROM unique_plays"
    )
    play_counts = Counter(fetch(large.folder, hourly_sql))
    rows = forecast_df.collect()
    assert len(rows) == 336 and min(row.hour_start for row in rows).date() == first_day
    for level, hour, *counts, _ in rows:
        assert counts == [
            play_counts[level, hour],
            play_counts[level, hour - timedelta(days=7)],
        ]
    actual, baseline, predicted = np.array([row[2:] for row in rows]).T
    assert abs(predicted - actual).sum() < 0.8 * abs(baseline - actual).sum()
    past_only_df = forecast.forecast_week(
        warehouse, filter_before_date(large.events, first_day), first_day
    )
    assert_rows(
        past_only_df.drop("actual_plays"), forecast_df.drop("actual_plays").collect()
    )


def test_release_year_imputation_beats_median_baseline_without_leakage(
    spark, warehouse, large
):
    estimates_df = queries.impute_release_year(spark, large.folder)
    rows = estimates_df.collect()
    assert all(
        row.held_out == bool(row.known_year and row.song_id[-1:] in ("0", "1"))
        for row in rows
    )
    median = np.median(
        [row.known_year for row in rows if row.known_year and not row.held_out]
    )
    actual, estimated = np.array(
        [(r.known_year, r.estimated_year) for r in rows if r.held_out]
    ).T
    assert abs(estimated - actual).mean() < 0.3 * abs(median - actual).mean()
    is_held_out = col("song_id").rlike("[01]$") & (col("year") > 0)
    altered_df = large.catalog.withColumn(
        "year", when(is_held_out, 1).otherwise(col("year"))
    )
    assert_rows(
        impute_years(warehouse, altered_df).drop("known_year"),
        estimates_df.drop("known_year").collect(),
    )


def test_fraud_scoring_flags_automated_accounts(spark, small):
    # Synthetic fraud: one song on repeat, many concurrent sessions, and 31-second plays.
    start = epoch_ms(CUTOFF_DATE)
    repeat_plays = [
        play(-11, start + n * 200_000, session_id=1, length=200) for n in range(300)
    ]
    concurrent_plays = [
        play(
            -12, start + n * 4_000, str(n), artist=str(n), session_id=n % 50, length=200
        )
        for n in range(900)
    ]
    short_plays = [
        play(-13, start + n * 31_000, str(n), artist=str(n)) for n in range(200)
    ]
    benign_plays = [
        play(-14, start + n * 240_000, str(n), artist=str(n), length=240)
        for n in range(120)
    ]
    history_df = small.events.unionByName(
        events(spark, repeat_plays + concurrent_plays + short_plays + benign_plays)
    )
    scores = {row.user_id: row for row in fraud.score_accounts(history_df).collect()}

    signals = {
        user: scores[user].main_signal
        for user in range(-14, -10)
        if scores[user].flagged
    }
    assert signals == {-11: "top_song_share", -12: "peak_load", -13: "short_play_share"}
    assert sum(row.flagged for row in scores.values()) < 0.06 * len(scores)
