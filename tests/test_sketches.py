"""Check that sketch estimates match exact results within their error bounds."""

from itertools import combinations

from playmart.analytics import queries
from tests.brute_force import sets_by_key
from tests.compare import fetch


def test_monthly_listeners_from_daily_sketches(spark, snapshot_dir):
    exact_rows = fetch(
        snapshot_dir,
        """
        SELECT artist_id, date_trunc('month', day)::DATE,
            count(DISTINCT day), count(DISTINCT user_id)
        FROM (SELECT *, make_timestamp(ts * 1000)::DATE AS day FROM matched_plays)
        WHERE artist_id IS NOT NULL AND user_id IS NOT NULL AND ts IS NOT NULL
        GROUP BY ALL
        """,
    )
    approx_rows = queries.approx_artist_listeners(spark, snapshot_dir).collect()
    for row, expected in zip(sorted(approx_rows), sorted(exact_rows), strict=True):
        assert row[:3] == expected[:3]
        assert abs(row.listeners - expected[3]) <= 0.02 * expected[3]


def test_session_quantiles(spark, snapshot_dir):
    exact_rows = fetch(
        snapshot_dir,
        """
        SELECT date_trunc('week', make_timestamp(first_ts * 1000))::DATE, paid, list(duration)
        FROM (
            SELECT min(ts) AS first_ts, max(ts) - min(ts) AS duration,
                count(*) FILTER (level = 'paid') > 0 AS paid
            FROM session_events
            GROUP BY user_id, session_id
        )
        GROUP BY ALL
        """,
    )
    approx_rows = queries.approx_session_quantiles(spark, snapshot_dir).collect()
    for row, (week, paid, durations) in zip(
        sorted(approx_rows), sorted(exact_rows), strict=True
    ):
        assert row[:3] == (week, paid, len(durations))
        for quantile, estimate in zip((0.5, 0.9, 0.99), row[3:]):
            assert estimate in durations
            assert sum(d <= estimate for d in durations) >= (quantile - 0.001) * len(
                durations
            )
            assert sum(d < estimate for d in durations) <= (quantile + 0.001) * len(
                durations
            )


def test_heavy_hitter_songs(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    exact_counts = dict(
        fetch(
            data_dir,
            """
            SELECT (artist, song), count(*) FROM activity_log
            WHERE page = 'NextSong' AND artist IS NOT NULL AND song IS NOT NULL
            GROUP BY ALL
            """,
        )
    )
    total = sum(exact_counts.values())
    approx_rows = queries.approx_heavy_songs(spark, data_dir).collect()
    assert {song for song in exact_counts if exact_counts[song] >= total / 1_000} <= {
        row[:2] for row in approx_rows
    }
    for row in approx_rows:
        assert row.total_plays == total and exact_counts[row[:2]] >= total / 2_000
        assert 0 <= exact_counts[row[:2]] - row.estimated_plays <= total / 4_000


def test_audience_overlap(spark, snapshot_dir):
    listeners = sets_by_key(
        fetch(snapshot_dir, "SELECT artist_id, user_id FROM matched_plays")
    )
    top_artists = sorted(
        sorted(listeners, key=lambda artist: (-len(listeners[artist]), artist))[:50]
    )
    approx_rows = queries.approx_audience_overlap(spark, snapshot_dir).collect()
    for row, (a, b) in zip(
        sorted(approx_rows), combinations(top_artists, 2), strict=True
    ):
        assert row[:4] == (a, b, len(listeners[a]), len(listeners[b]))
        assert abs(
            row.shared_listeners - len(listeners[a] & listeners[b])
        ) <= 0.02 * len(listeners[a] | listeners[b])
