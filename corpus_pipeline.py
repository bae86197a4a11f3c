"""Five-stage pipeline that turns raw documents into stored training tokens.

Each stage takes the Spark session, the previous stage's output, and the corpus directory. All
stages except the last preserve the input schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import struct

from playmart.llm.decontamination import find_benchmark_matches, drop_contaminated
from playmart.llm.mixing import mix_sources
from playmart.llm.quality import train_quality_model
from playmart.llm.queries import STANDARD_MIX, read_table, store_and_verify_tokens
from playmart.llm.simhash import drop_near_duplicates
from playmart.llm.tasks import checkpoint_and_free_shuffles
from playmart.storage.scratch import release


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop empty and low-quality documents using a classifier trained on the input's weak labels."""
    scored = train_quality_model(docs).score(
        docs.select("text", struct("*").alias("row"))
    )
    return scored.filter("keep").select("row.*")


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by SimHash (Hamming distance <= 3), keeping the smallest id in each group."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain at least half of a benchmark item, in any order."""
    return drop_contaminated(
        docs, find_benchmark_matches(docs, read_table(spark, sf_dir, "benchmark"))
    )


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to the standard source mix. Upsampled copies keep the same id."""
    packed = docs.select("doc_id", "text", "source", struct("*").alias("row"))
    return mix_sources(packed, **STANDARD_MIX).documents().select("row.*")


def store_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write all rows, including duplicates, to a token store and return a read-back report."""
    return store_and_verify_tokens(docs)


STAGES = [
    ("quality_filter", filter_quality),
    ("simhash_near_dedup", remove_near_duplicates),
    ("decontamination", decontaminate),
    ("source_mix", mix),
    ("token_store", store_tokens),
]


def prepare(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages except the last, checkpointing each stage's output to Parquet."""
    docs = source = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES[:-1]:
        previous = docs
        docs = checkpoint_and_free_shuffles(stage(spark, docs, sf_dir))
        if previous is not source:
            release(previous)
    return docs


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir` and return the final stage's report."""
    _, last_stage = STAGES[-1]
    return last_stage(spark, prepare(spark, sf_dir), sf_dir)
