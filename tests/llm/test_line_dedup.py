"""Test line deduplication against an in-memory reference implementation."""

import random
from collections import defaultdict

import pyarrow as pa
import pytest

from playmart.llm.line_dedup import apply_bitmaps, drop_duplicate_lines, encode_bitmaps
from playmart.session import session_settings
from tests.compare import assert_rows
from tests.llm.corpus import (
    SMALL_BATCH_CONF,
    assert_conflicting_columns_preserved,
    documents,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)


def reference_line_dedup(rows, min_documents):
    def normalize(line):
        return line.encode().strip().lower().decode()

    doc_ranks_by_line = defaultdict(set)
    ranked_docs = [
        (doc_id, -1 if doc_id is None else doc_id, (text or "").split("\n"))
        for doc_id, text in rows
    ]
    for _, rank, lines in ranked_docs:
        for line in lines:
            doc_ranks_by_line[normalize(line)].add(rank)
    for doc_id, rank, lines in ranked_docs:
        retained_lines = [
            line
            for line in lines
            if len(normalize(line)) < 20
            or len(doc_ranks_by_line[normalize(line)]) < min_documents
            or rank == max(doc_ranks_by_line[normalize(line)])
        ]
        yield doc_id, "\n".join(retained_lines), len(lines) - len(retained_lines)


def test_drops_duplicate_lines_in_known_example(spark):
    footer = "all rights are reserved"
    short_line = "é" * 19
    rows = [
        (1, f"first\n  ALL Rights are reserved\r\n{short_line}\n"),
        (2, f"{footer}"),
        (3, f"{footer}\n{short_line}\n{footer}\nonly two documents hold this"),
        (
            0,
            f"{short_line}\nonly two documents hold this\nonly two documents hold this\n{footer}\u00a0",
        ),
    ]
    result = drop_duplicate_lines(documents(spark, rows)).select(
        "doc_id", "kept_text", "n_dropped"
    )
    assert_rows(
        result,
        [(1, f"first\n{short_line}\n", 1), (2, "", 1), (*rows[2], 0), (*rows[3], 0)],
    )


@pytest.mark.parametrize("min_documents, partitions", [(3, 23), (1, 3), (6, 11)])
def test_deduplicates_across_batch_and_partition_boundaries(
    spark, min_documents, partitions
):
    rng = random.Random(min_documents)
    line_pool = (
        [generate_text(6, seed) for seed in range(25)]
        + [generate_text(7, 99)] * 12
        + ["", "short"]
    )
    rows = [
        (n, "\n".join(rng.choices(line_pool, k=rng.randint(1, 5)))) for n in range(40)
    ]
    rows += [
        *make_edge_case_rows(),
        rows[3],
        (5, line_pool[0]),
        (None, line_pool[30]),
        (41, "\n".join([line_pool[1]] * 40)),
    ]
    docs = with_conflicting_columns(
        documents(spark, rows), "kept_text", "n_dropped", "keep_bitmap", "position"
    )
    with session_settings(
        spark, SMALL_BATCH_CONF | {"spark.sql.shuffle.partitions": str(partitions)}
    ):
        result = drop_duplicate_lines(docs, min_documents=min_documents)
        actual = result.collect()
    assert_rows(
        [(r.doc_id, r.kept_text, r.n_dropped) for r in actual],
        reference_line_dedup(rows, min_documents),
    )
    assert_conflicting_columns_preserved(result, actual)


def test_bitmaps_are_compact_and_round_trip():
    bitmaps = encode_bitmaps(pa.array([[99_998, 3]]))
    lines = [b"%d" % n for n in range(100_020)]
    assert len(bitmaps[0].as_py()) < 60
    filtered_text = apply_bitmaps(pa.array([b"\n".join(lines)]), bitmaps)[0].as_py()
    assert filtered_text.split(b"\n") == lines[:3] + lines[4:99_998] + lines[99_999:]


def test_empty_table(spark):
    assert drop_duplicate_lines(documents(spark, [])).collect() == []
