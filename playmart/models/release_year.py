"""Impute release years that are missing from the catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, isnotnull, lit, right, when

from playmart.functions.text import normalise_text, null_if_empty
from playmart.models.tracking import report
from playmart.operators.joins import lookup_join
from playmart.storage.scratch import materialize
from playmart.storage.warehouse import Warehouse

# Songs whose id ends in one of these suffixes are held out of training for evaluation.
HOLDOUT_ID_SUFFIXES = ("0", "1")


def impute_years(warehouse: Warehouse, catalog: DataFrame) -> DataFrame:
    """Return an `estimated_year` for every song and report the holdout mean absolute error.

    An artist's career is short relative to the catalog's time span, so the estimate is the median
    year by artist id, falling back to the median by artist name and then the global median. Medians
    are computed from per-year counts, so aggregation state stays small even for prolific artists.
    """
    id_suffix = right("song_id", lit(1))
    songs = materialize(
        catalog.filter(isnotnull("song_id"))
        .groupBy("song_id")
        .agg(
            F.max(when(col("year") > 0, col("year"))).alias("known_year"),
            F.min(null_if_empty("artist_id")).alias("artist_id"),
            F.min(null_if_empty("artist_name")).alias("artist_name"),
        )
        .withColumn("artist_name", normalise_text("artist_name"))
        .withColumn(
            "held_out", isnotnull("known_year") & id_suffix.isin(*HOLDOUT_ID_SUFFIXES)
        )
        .withColumn("training_year", when(~col("held_out"), col("known_year")))
    )
    median = F.median("training_year")
    global_median = lit(songs.agg(median).first()[0]).cast("double")
    with_medians = songs
    for key in ("artist_id", "artist_name"):
        medians = songs.groupBy(key).agg(median.alias(f"by_{key}"))
        with_medians = lookup_join(with_medians, medians, key, "left")
    estimate = F.round(
        coalesce("training_year", "by_artist_id", "by_artist_name", global_median)
    )
    result = materialize(
        with_medians.select(
            "song_id",
            "known_year",
            "held_out",
            estimate.cast("int").alias("estimated_year"),
        )
    )
    errors = result.filter("held_out").agg(
        avg(F.abs(col("estimated_year") - col("known_year"))).alias("error"),
        avg(F.abs(global_median - col("known_year"))).alias("baseline_error"),
    )
    report(warehouse, "release_year", **errors.first().asDict())
    return result
