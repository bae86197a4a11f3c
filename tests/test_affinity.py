"""Test graph and matching queries that have no SQL equivalent against brute-force results."""

from collections import Counter
from itertools import combinations, permutations

import pytest

from playmart.affinity import queries
from playmart.matching.queries import fuzzy_title_candidates
from tests.brute_force import edit_distance, modularity, sets_by_key, similar_pairs
from tests.compare import assert_rows, fetch

SESSION_ARTISTS_SQL = """
    SELECT (user_id, session_id), artist_id FROM matched_plays
    WHERE user_id IS NOT NULL AND session_id IS NOT NULL
"""


def test_similar_listeners(spark, snapshot_dir):
    artists_by_user = sets_by_key(
        fetch(snapshot_dir, "SELECT user_id, artist_id FROM matched_plays")
    )
    expected = similar_pairs(artists_by_user, 0.5, 8)
    actual = set(map(tuple, queries.similar_listeners(spark, snapshot_dir).collect()))
    assert actual <= expected and len(actual) >= 0.9 * len(expected) > 0


def test_frequent_artist_sets(spark, snapshot_dir):
    session_artists = fetch(snapshot_dir, SESSION_ARTISTS_SQL)
    num_sessions = len(sets_by_key(session_artists))
    itemsets = {
        (artist,): sessions
        for artist, sessions in sets_by_key(map(reversed, session_artists)).items()
    }
    expected = []
    while itemsets:
        candidates = {
            (*a, b[-1]): itemsets[a] & itemsets[b]
            for a, b in combinations(sorted(itemsets), 2)
            if a[:-1] == b[:-1]
        }
        itemsets = {
            ids: sessions
            for ids, sessions in candidates.items()
            if len(sessions) >= max(15, num_sessions / 500)
        }
        expected += [
            (list(ids), len(ids), len(s), len(s) / num_sessions)
            for ids, s in itemsets.items()
        ]
    assert max(size for _, size, _, _ in expected) > 2
    assert_rows(queries.frequent_artist_sets(spark, snapshot_dir), expected)


def test_artist_communities_have_high_modularity(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    sessions = sets_by_key(fetch(data_dir, SESSION_ARTISTS_SQL))
    weights = Counter(
        pair for artists in sessions.values() for pair in permutations(artists, 2)
    )
    edges = [(a, b, weight) for (a, b), weight in weights.items() if weight >= 3]
    strengths = Counter()
    for artist, _, weight in edges:
        strengths[artist] += weight

    actual = queries.artist_communities(spark, data_dir).collect()
    community_by_artist = {row.artist_id: row.community for row in actual}
    assert {row.artist_id: row.strength for row in actual} == strengths
    members = sets_by_key(map(reversed, community_by_artist.items()))
    assert all(community_id == min(ids) for community_id, ids in members.items())
    assert actual[0].modularity == pytest.approx(modularity(edges, community_by_artist))
    assert actual[0].modularity > 0.4


def test_fuzzy_title_candidates(spark, snapshot_dir):
    same_artist_pairs = fetch(
        snapshot_dir,
        """
        SELECT artist, song, plays, p.n_title, c.n_title, song_id, title
        FROM (
            SELECT artist, song, n_artist, n_title, count(*) AS plays
            FROM lost_plays ANTI JOIN normal_catalog USING (n_artist, n_title)
            WHERE n_artist <> '' AND n_title <> ''
            GROUP BY ALL
        ) p
        JOIN normal_catalog c USING (n_artist)
        WHERE song_id IS NOT NULL AND abs(length(p.n_title) - length(c.n_title)) <= 2
        """,
    )
    candidates = sets_by_key(
        (
            (artist, song, plays),
            (edit_distance(play_title, catalog_title), song_id, title),
        )
        for artist, song, plays, play_title, catalog_title, song_id, title in same_artist_pairs
    )
    best_matches = [(*key, *min(songs)) for key, songs in candidates.items()]
    assert_rows(
        fuzzy_title_candidates(spark, snapshot_dir).select(
            "artist", "song", "plays", "edits", "song_id", "title"
        ),
        [row for row in best_matches if row[3] <= 2],
    )
