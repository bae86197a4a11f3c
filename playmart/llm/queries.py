"""Predefined corpus jobs over the `documents`, `embeddings`, `pages` and `benchmark` tables.

Each job applies one operator to a full table and returns one narrow row per input row, with
checksums in place of the texts and files the operator produced.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    crc32,
    expr,
    length,
    lit,
    lower,
    lpad,
    octet_length,
    replace,
    sha2,
    size,
    zeroifnull,
)

from playmart.llm import warc
from playmart.llm.decontamination import find_benchmark_matches, flag_contaminated
from playmart.llm.documents import text_bytes, word_count
from playmart.llm.embedding_dedup import cluster_by_embedding
from playmart.llm.line_dedup import drop_duplicate_lines
from playmart.llm.mixing import mix_sources
from playmart.llm.passage_dedup import remove_repeated_passages
from playmart.llm.quality import train_quality_model
from playmart.llm.sharding import shuffle_into_shards
from playmart.llm.simhash import cluster_by_simhash
from playmart.llm.tasks import checkpoint_and_free_shuffles
from playmart.llm.token_store import write_token_store
from playmart.operators.joins import lookup_join
from playmart.storage.scratch import scratch_folder

# The standard mix targets 1.5x the corpus size and samples each document at most twice.
STANDARD_MIX = {"weights": (5, 2, 1), "budget": 1.5, "max_epochs": 2}
STANDARD_TOKENIZER = "byte_bpe_50k.json"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from the corpus directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def shuffled_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's position after a uniform shuffle into 16 row-balanced shards."""
    shuffled = shuffle_into_shards(read_table(spark, data_dir, "documents"), shards=16)
    return shuffled.select(
        "doc_id",
        (length(text_bytes()).cast("bigint") + 1).alias("size"),
        crc32(text_bytes()).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count under the standard mix and its source's target."""
    docs = read_table(spark, data_dir, "documents")
    doc_sizes = checkpoint_and_free_shuffles(
        docs.select("doc_id", "source", word_count().alias("size"))
    )
    mix = mix_sources(doc_sizes, size=col("size"), **STANDARD_MIX)
    quotas = mix.quotas.withColumnRenamed("source", "quota_source")
    return mix.decisions.join(
        broadcast(quotas), expr("source <=> quota_source")
    ).selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "source",
        "copies",
    )


def embedding_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's links and cluster at a cosine similarity of at least 0.9."""
    return cluster_by_embedding(
        read_table(spark, data_dir, "embeddings"), min_cosine=0.9
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip pages through a WARC archive that stores large duplicates as revisit records."""
    archive_dir = scratch_folder(spark, "archive")
    index = warc.write_archive(
        read_table(spark, data_dir, "pages"), archive_dir, min_revisit_bytes=1000
    )
    records = checkpoint_and_free_shuffles(
        warc.read_records(index, archive_dir)
        .withColumn("stored_bytes", length("payload").cast("bigint"))
        .drop("payload", "url")
    )
    responses = records.filter("record_type = 'response'").selectExpr(
        "record_id AS refers_to_record",
        "page_id AS refers_to",
        "stored_bytes AS original_bytes",
    )
    revisits = lookup_join(
        records.filter("record_type = 'revisit'"),
        responses.distinct(),
        "refers_to_record",
        "left",
    )
    return (
        records.filter("record_type = 'response'")
        .unionByName(revisits, allowMissingColumns=True)
        .selectExpr(
            "page_id",
            "IF(record_type = 'revisit', original_bytes, stored_bytes) AS payload_bytes",
            "payload_digest",
            "record_type",
            "refers_to",
        )
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and `keep` flag from a weakly supervised classifier."""
    docs = read_table(spark, data_dir, "documents")
    return (
        train_quality_model(docs).score(docs).select("doc_id", "quality_score", "keep")
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document statistics after removing all repeated 400-byte substrings."""
    cleaned = remove_repeated_passages(
        read_table(spark, data_dir, "documents"), window=400
    )
    n_bytes = length(text_bytes()).cast("bigint")
    return cleaned.select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - length("kept_bytes")).alias("n_removed"),
        size("removed_spans").cast("bigint").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def shared_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document statistics after deduplicating long lines found in 3+ documents."""
    docs = read_table(spark, data_dir, "documents")
    cleaned = drop_duplicate_lines(docs, min_chars=20, min_documents=3)
    newline_count = octet_length("text") - octet_length(replace("text", lit("\n")))
    return cleaned.select(
        "doc_id",
        (zeroifnull(newline_count).cast("bigint") + 1).alias("n_lines"),
        "n_dropped",
        sha2("kept_text", 256).alias("kept_sha256"),
    )


def stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus to a token store and read back each document's offset and checksum."""
    return store_and_verify_tokens(read_table(spark, data_dir, "documents"))


def store_and_verify_tokens(
    docs: DataFrame, output_dir: str | None = None, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write a token store and read back each `doc_id`, `start`, `n_tokens` and `ids_crc32`.

    `output_dir` defaults to a scratch directory, and `tokenizer_dir` to the `TOKENIZER_DIR`
    environment variable.
    """
    tokenizer_file = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], STANDARD_TOKENIZER
    )
    output_dir = output_dir or scratch_folder(docs.sparkSession, "tokens")
    return write_token_store(docs, output_dir, tokenizer_file, end_id=0).checksums()


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents containing at least half of a benchmark item and report the best match."""
    docs = read_table(spark, data_dir, "documents")
    matches = find_benchmark_matches(docs, read_table(spark, data_dir, "benchmark"))
    return flag_contaminated(docs, matches).select(
        "doc_id", "contaminated", zeroifnull("coverage").alias("coverage"), "item_id"
    )


def simhash_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash of 3-word shingles and cluster at Hamming distance <= 3."""
    docs = read_table(spark, data_dir, "documents")
    clusters = cluster_by_simhash(docs, shingle_words=3, max_distance=3)
    return clusters.withColumn(
        "fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0")
    )
