"""Artist entity resolution: one golden record per id, and clusters of likely duplicate ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count_distinct, isnotnull

from playmart.functions.numbers import parse_coordinates
from playmart.functions.text import normalise_text, null_if_empty
from playmart.operators.components import connected_components
from playmart.operators.joins import lookup_join
from playmart.operators.ranking import most_frequent
from playmart.storage.scratch import materialize


def build_golden_records(catalog: DataFrame) -> DataFrame:
    """Return one row per artist id with its most frequent name, location and valid coordinates."""
    songs = materialize(catalog.filter(isnotnull("artist_id")).distinct().drop("title"))
    attributes = {
        "name": null_if_empty("artist_name"),
        "location": null_if_empty("artist_location"),
        "place": parse_coordinates(
            "artist_latitude", "artist_longitude", "decimal(18,5)"
        ),
    }
    artists = songs.groupBy("artist_id").agg(count_distinct("song_id").alias("songs"))
    for name, value in attributes.items():
        artists = artists.join(
            most_frequent(songs, "artist_id", value, name), "artist_id", "left"
        )
    return artists.select("artist_id", "name", "location", "place.*", "songs")


def cluster_artist_ids(catalog: DataFrame) -> DataFrame:
    """Cluster artist ids into connected components based on shared normalised names.

    Each id is linked only to the smallest id for each of its names, so the edge count is linear
    rather than quadratic in the number of ids that share a name.
    """
    names = materialize(
        catalog.filter("artist_id != ''")
        .select("artist_id", "artist_name")
        .distinct()
        .select("artist_id", normalise_text("artist_name").alias("name"))
        .withColumn("name", null_if_empty("name"))
    )
    min_ids = names.groupBy("name").agg(F.min("artist_id").alias("first_id"))
    edges = lookup_join(names, min_ids, "name").drop("name")
    components = connected_components(edges).toDF("artist_id", "component")
    members = lookup_join(names, components, "artist_id", "left").select(
        "artist_id", coalesce("component", "artist_id").alias("cluster_id"), "name"
    )
    clusters = members.groupBy("cluster_id").agg(
        count_distinct("artist_id").alias("cluster_size"),
        count_distinct("name").alias("cluster_names"),
    )
    return lookup_join(members.drop("name").distinct(), clusters, "cluster_id").select(
        "artist_id", *clusters.columns
    )
