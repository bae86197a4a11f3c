"""Test passage deduplication against a brute-force count of all sliding windows."""

import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from playmart.llm import suffix_array
from playmart.llm.anchors import split_into_chunks
from playmart.llm.passage_dedup import remove_repeated_passages
from playmart.llm.suffix_array import find_repeated_windows, build_suffix_array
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

byte_fragments = st.sampled_from([b"a", b"ab", b"\0", b"abcabcabc", b"\xff" * 6])
repetitive_texts = st.lists(byte_fragments, max_size=30).map(b"".join)
fast_settings = settings(max_examples=150, deadline=None, database=None)


def reference_passage_dedup(rows, window):
    bodies = [(text or "").encode() for _, text in rows]
    window_counts = Counter(
        hash(body[n : n + window])
        for body in bodies
        for n in range(len(body) - window + 1)
    )
    for (doc_id, _), body in zip(rows, bodies):
        removed = np.zeros(len(body), bool)
        for start in range(len(body) - window + 1):
            if window_counts[hash(body[start : start + window])] > 1:
                removed[start : start + window] = True
        span_bounds = np.flatnonzero(np.diff([False, *removed, False])).tolist()
        kept_bytes = np.frombuffer(body, np.uint8)[~removed].tobytes()
        yield doc_id, kept_bytes, list(zip(span_bounds[::2], span_bounds[1::2]))


def outcome(rows):
    return [
        (row.doc_id, bytes(row.kept_bytes), list(map(tuple, row.removed_spans)))
        for row in rows
    ]


def concat_with_offsets(texts):
    return np.frombuffer(b"".join(texts), np.uint8), np.cumsum([0, *map(len, texts)])


@pytest.mark.parametrize("step", [2, 2**15])
def test_suffix_array_is_sorted(monkeypatch, step):
    monkeypatch.setattr(suffix_array, "_STEP_SUFFIXES", step)
    text = "".join(
        random.Random(0).choices(["a", "b", "abaab" * 9, "c" * 40], k=150)
    ).encode()
    order = build_suffix_array(np.frombuffer(text, np.uint8), len(text))
    assert order.tolist() == sorted(range(len(text)), key=lambda start: text[start:])


@fast_settings
@given(st.lists(repetitive_texts, min_size=1, max_size=4), st.integers(2, 20))
def test_repeated_windows_match_brute_force(texts, window):
    texts = [text.ljust(window, b"z") for text in texts]
    windows = [text[n : n + window] for text in texts for n in range(len(text))]
    expected = [len(w) == window and windows.count(w) > 1 for w in windows]
    assert (
        find_repeated_windows(*concat_with_offsets(texts), window).tolist() == expected
    )


@fast_settings
@given(
    st.lists(repetitive_texts, min_size=1, max_size=4),
    st.integers(1, 12),
    st.integers(0, 12),
)
def test_equal_windows_share_an_anchor(texts, gram_size, slack):
    window = gram_size + slack + 1
    texts = [text.ljust(window, b"z") for text in texts]
    anchors, positions = {}, []
    for text_index, start, length, anchor, periodic in zip(
        *split_into_chunks(*concat_with_offsets(texts), window, gram_size)
    ):
        starts = range(start, start + length - window + 1)
        windows = [texts[text_index][n : n + window] for n in starts]
        assert all(anchors.setdefault(w, anchor) == anchor for w in windows)
        assert periodic or len(set(windows)) == len(windows)
        positions += [(text_index, n) for n in starts]
    assert positions == [
        (t, n) for t, text in enumerate(texts) for n in range(len(text) - window + 1)
    ]


def test_handles_thresholds_overlaps_and_edge_case_rows(spark):
    passage, other = (
        generate_text(200, seed).encode("ascii", "ignore").decode() for seed in (1, 2)
    )
    long_text = make_edge_case_rows()[5][1]
    texts = [
        f"<{passage[:400]}>",
        f"[{passage[:400]}]",
        f"<{other[:399]}>",
        f"[{other[:399]}]",
        "x" * 400,
        "y" * 401,
        "start " + "tick tock " * 300 + "end",
        f"{passage[500:950]}|{passage[500:950]}",
        "é" + other[500:900] + "!",
        "ɩ" + other[500:900] + "é",
        other[920:1150],
        other[1150:1400],
        other[920:1400],
        long_text[120_000:130_000],
    ]
    rows = [*enumerate(texts), *make_edge_case_rows()]
    result = remove_repeated_passages(
        with_conflicting_columns(documents(spark, rows), "kept_bytes", "removed_spans")
    )
    actual = result.collect()
    assert_rows(outcome(actual), reference_passage_dedup(rows, 400))
    kept_texts = {row.doc_id: row.kept_text for row in actual}
    assert [kept_texts[n] for n in (0, 2, 4, 5, 7, 8)] == [
        "<>",
        texts[2],
        texts[4],
        "",
        "|",
        "\ufffd!",
    ]
    assert_conflicting_columns_preserved(result, actual)


def test_splitting_skewed_buckets_preserves_result(spark):
    rng = random.Random(3)
    passage = generate_text(14, 4)

    def make_text_with_shared_passage():
        prefix, suffix = ("".join(rng.choices("ab", k=30)) for _ in range(2))
        shared = passage[: rng.choice([20, 44, 47, 200])]
        num_dashes = rng.choice([0, 47, 60])
        return prefix + shared + suffix + "-" * num_dashes

    rows = [(n, make_text_with_shared_passage()) for n in range(80)]
    with session_settings(
        spark, SMALL_BATCH_CONF | {"spark.sql.execution.arrow.maxRecordsPerBatch": "40"}
    ):
        result = remove_repeated_passages(
            documents(spark, rows), window=48, max_bucket_bytes=150
        )
        assert_rows(outcome(result.collect()), reference_passage_dedup(rows, 48))


def test_empty_table(spark):
    assert remove_repeated_passages(documents(spark, [])).collect() == []
