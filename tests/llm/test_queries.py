"""Test the built-in corpus queries and the pipeline on a sample corpus."""

import os
import shutil
import zlib
from collections import Counter
from hashlib import sha256

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from playmart.llm import queries
from playmart.plain_sql import plain_sql
from playmart.storage.scratch import materialize
from tests.compare import assert_matches_sql, assert_rows
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.llm.test_passage_dedup import reference_passage_dedup
from tests.llm.test_simhash import reference_simhash


@pytest.fixture(scope="module")
def corpus_dir(data_root, tmp_path_factory):
    """Copy the smallest sample corpus, adding null values and duplicate pages."""
    output_dir = tmp_path_factory.mktemp("corpus")
    sample_dir = data_root / "sf0.001"
    for name in ("embeddings", "benchmark"):
        shutil.copyfile(sample_dir / f"{name}.parquet", output_dir / f"{name}.parquet")
    docs, pages = (
        pq.read_table(sample_dir / f"{name}.parquet") for name in ("documents", "pages")
    )
    extra_docs = [
        {"doc_id": 5000},
        {"doc_id": 5001, "text": ""},
        {"doc_id": -1, "text": generate_text(300, 1)},
    ]
    extra_pages = [
        page | {"page_id": 999 - page["page_id"]} for page in pages.to_pylist()[:20]
    ]
    for name, table, extra_rows in (
        ("documents", docs, extra_docs),
        ("pages", pages, [*extra_pages, {"page_id": -1}]),
    ):
        extended = pa.concat_tables(
            [table, pa.Table.from_pylist(extra_rows, table.schema)]
        )
        pq.write_table(extended, output_dir / f"{name}.parquet")
    return str(output_dir)


@pytest.fixture(scope="module")
def texts(corpus_dir):
    rows = pq.read_table(f"{corpus_dir}/documents.parquet").to_pylist()
    return {row["doc_id"]: row["text"] or "" for row in rows}


@pytest.mark.parametrize("query", [queries.archived_pages, queries.shared_lines])
def test_query_matches_reference_sql(spark, corpus_dir, query):
    assert_matches_sql(query(spark, corpus_dir), corpus_dir, plain_sql(query))


def test_shuffled_shards(spark, corpus_dir, texts):
    actual = queries.shuffled_shards(spark, corpus_dir).collect()
    expected = [
        (n, len(text.encode()) + 1, zlib.crc32(text.encode()), "rows")
        for n, text in texts.items()
    ]
    assert_rows([row[:4] for row in actual], expected)
    assert {(row.slot, row.shard) for row in actual} == {
        divmod(n, 16) for n in range(len(texts))
    }


def test_source_mix(spark, corpus_dir, texts):
    actual = queries.source_mix(spark, corpus_dir).collect()
    assert {row.doc_id: row.size for row in actual} == {
        n: len(t.encode().split()) for n, t in texts.items()
    }
    targets = {row.source: row.target for row in actual}
    assert sum(targets.values()) == pytest.approx(1.5 * sum(row.size for row in actual))
    for source, target in targets.items():
        rows = [row for row in actual if row.source == source]
        assert {row.source_size for row in rows} == {sum(row.size for row in rows)}
        assert (
            abs(sum(row.taken for row in rows) - target)
            <= max(row.size for row in rows) / 2 + 1
        )
        assert all(row.taken in (0, row.size, 2 * row.size) for row in rows)


def test_repeated_passages(spark, corpus_dir, texts):
    sizes = {n: len(text.encode()) for n, text in texts.items()}
    expected = [
        (
            n,
            sizes[n],
            sizes[n] - len(kept_bytes),
            len(spans),
            sha256(kept_bytes).hexdigest(),
        )
        for n, kept_bytes, spans in reference_passage_dedup(list(texts.items()), 400)
    ]
    assert_rows(queries.repeated_passages(spark, corpus_dir), expected)


def test_simhash_near_duplicates(spark, corpus_dir, texts):
    actual = queries.simhash_near_duplicates(spark, corpus_dir).drop("component_id")
    assert_rows(
        actual, [(n, f"{reference_simhash(text):016x}") for n, text in texts.items()]
    )


def test_stored_tokens(spark, corpus_dir, texts):
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], queries.STANDARD_TOKENIZER)
    )
    expected, start = [], 0
    for doc_id, text in sorted(texts.items()):
        ids = [*tokenizer.encode(text, add_special_tokens=False).ids, 0]
        expected.append(
            (
                doc_id,
                start,
                len(ids),
                zlib.crc32(b"".join(n.to_bytes(4, "little") for n in ids)),
            )
        )
        start += len(ids)
    assert_rows(queries.stored_tokens(spark, corpus_dir), expected)


def test_benchmark_leaks_include_all_exact_matches(spark, corpus_dir, texts):
    items = pq.read_table(f"{corpus_dir}/benchmark.parquet")["text"].to_pylist()
    exact_match_ids = {
        n for n, text in texts.items() if any(item in text for item in items)
    }
    flags = dict(
        queries.benchmark_leaks(spark, corpus_dir)
        .select("doc_id", "contaminated")
        .collect()
    )
    assert flags.keys() == texts.keys() and exact_match_ids
    assert all(flags[n] for n in exact_match_ids) and sum(flags.values()) < 0.1 * len(
        texts
    )


def test_each_stage_removes_only_expected_rows(spark, corpus_dir):
    # Synthetic data: clean prose, three kinds of low-quality text, an exact duplicate,
    # a near-duplicate and a document contaminated with a benchmark item.
    item = pq.read_table(f"{corpus_dir}/benchmark.parquet")["text"][0].as_py()
    clean = [generate_text(150, seed) for seed in range(60)] + [generate_text(4000, 60)]
    low_quality = [
        generate_text(80, seed).upper().replace(" ", "!! ") * 4
        for seed in range(70, 74)
    ]
    low_quality += [
        generate_text(90, seed).replace(" ", "### ") for seed in range(74, 78)
    ]
    low_quality += [
        "".join(f"{word} " * 12 for word in generate_text(9, seed).split())
        for seed in range(78, 82)
    ]
    injected = [
        (200, clean[0]),
        (201, clean[60] + " More."),
        (300, f"{generate_text(99, 90)} {item}"),
    ]
    rows = [
        (*row, f"s{n % 4}")
        for n, row in enumerate(
            [*enumerate(clean), *enumerate(low_quality, 100), *injected]
        )
    ]
    docs = with_conflicting_columns(
        documents(spark, rows + make_edge_case_rows()),
        "keep",
        "copies",
        "draws",
        "coverage",
    )
    removed_ids = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        input_docs = docs
        docs = materialize(stage(spark, docs, corpus_dir))
        assert docs.dtypes == input_docs.dtypes
        rows_before, rows_after = Counter(input_docs.collect()), Counter(docs.collect())
        assert rows_after.keys() <= rows_before.keys()
        removed_ids.append({row.doc_id for row in rows_before - rows_after})
    assert removed_ids[0] - {1003, 1004} == {*range(100, 112), 1000, 1001, 1002, None}
    assert removed_ids[1:3] == [{200, 201, 1010}, {300}]
    assert set(rows_after.values()) == {1, 2}
    report = corpus_pipeline.STAGES[-1][1](spark, docs, corpus_dir)
    assert_rows(
        report.select("doc_id"), [(row.doc_id,) for row in rows_after.elements()]
    )


def test_pipeline_on_an_empty_corpus(spark, corpus_dir, tmp_path):
    shutil.copyfile(f"{corpus_dir}/benchmark.parquet", tmp_path / "benchmark.parquet")
    pq.write_table(
        pq.read_table(f"{corpus_dir}/documents.parquet")[:0],
        tmp_path / "documents.parquet",
    )
    report = corpus_pipeline.run_pipeline(spark, str(tmp_path))
    assert (
        report.columns == ["doc_id", "start", "n_tokens", "ids_crc32"]
        and report.isEmpty()
    )
