"""Song recommendations based on artist affinity, song transitions and overall popularity.

The model stores three kinds of untruncated ranked list: all songs by popularity, songs per artist,
and successors per song. A song's score is its maximum across the lists that apply to the user.
Each list is pruned at the depth beyond which it cannot affect the top k, so the result matches
exhaustive scoring while the candidate count scales with the user's history, not the catalog size.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, count_distinct, desc, least, lit

from playmart.affinity.transitions import count_transitions
from playmart.functions.time import epoch_ms
from playmart.models.tracking import report
from playmart.operators.frames import union_all
from playmart.operators.joins import lookup_join
from playmart.operators.numbering import with_surrogate_key
from playmart.operators.ranking import top_k
from playmart.operators.sizing import task_count_by_rows
from playmart.schemas import TableSpec
from playmart.storage.scratch import materialize
from playmart.storage.warehouse import Warehouse

SONG_POPULARITY = TableSpec("song_popularity", {"place": "bigint", "song_id": "string"})
_RANKED_COLUMNS = {"place": "bigint", "pick": "string", "weight": "double"}
ARTIST_PICKS = TableSpec("artist_picks", {"artist_id": "string", **_RANKED_COLUMNS})
SUCCESSOR_PICKS = TableSpec("successor_picks", {"song_id": "string", **_RANKED_COLUMNS})

# Successors are weighted below artist affinity, and shrinkage further discounts rare transitions.
SUCCESSOR_WEIGHT = 0.3
SUCCESSOR_SHRINKAGE = 5
POPULARITY_WEIGHT = 0.05


def train(warehouse: Warehouse, matched_plays: DataFrame) -> None:
    """Build the popularity, artist and successor rankings and write them to the warehouse."""
    user_count = count_distinct("user_id").alias("count")
    songs = matched_plays.groupBy("song_id").agg(user_count)
    by_artist = matched_plays.groupBy("artist_id", col("song_id").alias("pick")).agg(
        user_count
    )
    transitions = count_transitions(matched_plays).toDF("song_id", "pick", "count")
    popularity_order = [desc("count"), "song_id"]
    warehouse.write_all(
        {
            SONG_POPULARITY: lambda: with_surrogate_key(
                songs, "place", popularity_order, start=1
            ),
            ARTIST_PICKS: lambda: _rank_candidates(by_artist, "artist_id", 0),
            SUCCESSOR_PICKS: lambda: _rank_candidates(
                transitions, "song_id", SUCCESSOR_SHRINKAGE
            ),
        }
    )


def build_listening_history(matched_plays: DataFrame) -> DataFrame:
    """Count `plays` per user and song, as input for `recommend`."""
    return matched_plays.groupBy("user_id", "song_id").agg(count("*").alias("plays"))


def recommend(warehouse: Warehouse, history: DataFrame, k: int = 10) -> DataFrame:
    """Return the top `k` unheard songs for each user, with `rank` and `score`."""
    # Per artist, it is enough to read as many songs as the user has already heard, plus k.
    song_artists = warehouse.read(ARTIST_PICKS).selectExpr(
        "artist_id", "pick AS song_id"
    )
    user_artists = (
        lookup_join(history, song_artists, "song_id")
        .groupBy("user_id", "artist_id")
        .agg(F.sum("plays").alias("plays"), (count("*") + k).alias("depth"))
    )
    artist_recs = _join_top_candidates(
        user_artists, warehouse.read(ARTIST_PICKS), "artist_id"
    ).selectExpr("user_id", "pick AS song_id", "plays * weight AS score")
    initial_recs = materialize(
        _select_top_k_unheard(
            [artist_recs, _get_popular_candidates(warehouse, history, k)], history, k
        )
    )
    # Weights sum to at most 1, so the successor at rank p has weight at most 1/p. Use this upper
    # bound to prune successors that cannot reach the user's current k-th best score.
    depths = initial_recs.groupBy("user_id").agg(
        ceil(SUCCESSOR_WEIGHT / F.min("score")).alias("depth")
    )
    user_songs = lookup_join(history.select("user_id", "song_id"), depths, "user_id")
    successor_recs = _join_top_candidates(
        user_songs, warehouse.read(SUCCESSOR_PICKS), "song_id"
    ).selectExpr("user_id", "pick AS song_id", f"{SUCCESSOR_WEIGHT} * weight AS score")
    return _select_top_k_unheard(
        [initial_recs.drop("rank"), successor_recs], history, k
    )


def recommend_popular(
    warehouse: Warehouse, history: DataFrame, k: int = 10
) -> DataFrame:
    """Return the popularity baseline: each user's `k` unheard songs with the most listeners."""
    return _select_top_k_unheard(
        [_get_popular_candidates(warehouse, history, k)], history, k
    )


def backtest(
    warehouse: Warehouse, matched_plays: DataFrame, cutoff: date, k: int = 10
) -> DataFrame:
    """Recommend songs from plays before `cutoff` and report how many were played afterwards."""
    plays = materialize(
        matched_plays.dropna(subset=["user_id", "song_id", "ts"]).select(
            "user_id", "session_id", "ts", "song_id", "artist_id"
        )
    )
    is_before_cutoff = col("ts") < epoch_ms(cutoff)
    train(warehouse, plays.filter(is_before_cutoff))
    history = materialize(build_listening_history(plays.filter(is_before_cutoff)))
    recommendations = materialize(recommend(warehouse, history, k))

    test_plays = plays.filter(~is_before_cutoff).select("user_id", "song_id").distinct()
    hits, baseline_hits = (
        df.join(test_plays, test_plays.columns).count()
        for df in (recommendations, recommend_popular(warehouse, history, k))
    )
    report(warehouse, "recommender", hits=hits, baseline_hits=baseline_hits)
    return recommendations


def _rank_candidates(counts: DataFrame, key: str, shrinkage: int) -> DataFrame:
    """Rank candidates per key, using global row numbers to spread a skewed key across tasks."""
    ranked = with_surrogate_key(
        counts.dropna(subset=key), "row", [key, desc("count"), "pick"]
    )
    key_stats = ranked.groupBy(key).agg(
        F.min("row").alias("first"), F.sum("count").alias("total")
    )
    return lookup_join(ranked, key_stats, key).selectExpr(
        key,
        "row - first + 1 AS place",
        "pick",
        f"count / (total + {shrinkage}) AS weight",
    )


def _explode_ranks(df: DataFrame) -> DataFrame:
    """Explode each row into one per `place` from 1 to `depth`, in chunks to bound array size."""
    chunk_size = 1_000
    return df.selectExpr(
        "*", f"explode(sequence(1, depth, {chunk_size})) AS first"
    ).selectExpr(
        "*",
        f"explode(sequence(first, least(first + {chunk_size - 1}, depth))) AS place",
    )


def _join_top_candidates(df: DataFrame, rankings: DataFrame, key: str) -> DataFrame:
    """Join each row of `df` to the top `depth` entries in `rankings` for its `key`."""
    lengths = rankings.groupBy(key).agg(F.max("place").alias("length"))
    bounded = lookup_join(df, lengths, key).withColumn(
        "depth", least("depth", "length")
    )
    return lookup_join(_explode_ranks(bounded), rankings, [key, "place"])


def _get_popular_candidates(
    warehouse: Warehouse, history: DataFrame, k: int
) -> DataFrame:
    """Return enough of the most popular songs per user to include `k` unheard ones."""
    depths = history.groupBy("user_id").agg((count("*") + k).alias("depth"))
    return lookup_join(
        _explode_ranks(depths), warehouse.read(SONG_POPULARITY), "place"
    ).select("user_id", "song_id", (POPULARITY_WEIGHT / col("place")).alias("score"))


def _select_top_k_unheard(
    candidates: list[DataFrame], history: DataFrame, k: int
) -> DataFrame:
    heard = history.select("user_id", "song_id", lit(True).alias("heard"))
    # Repartition first: duplicates within a task are rare, so map-side aggregation wastes memory.
    scored = (
        union_all([*candidates, heard])
        .repartition(task_count_by_rows(history, k), "user_id", "song_id")
        .groupBy("user_id", "song_id")
        .agg(F.max("score").alias("score"), count("heard").alias("heard"))
        .filter("heard = 0")
    )
    top_songs = top_k(scored, ["user_id"], [desc("score"), "song_id"], k)
    return top_songs.select("user_id", "rank", "song_id", "score")
