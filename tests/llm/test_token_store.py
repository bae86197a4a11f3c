"""Test the wavelet matrix against a NumPy array and the token store against tokenizer output."""

import os
import zlib
from collections import Counter
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from playmart.llm import encoding
from playmart.llm.token_store import TokenStore, write_token_store
from playmart.llm.wavelet import BLOCK_BITS, WaveletMatrix, write_matrix
from playmart.session import session_settings
from tests.compare import assert_rows
from tests.llm.corpus import (
    SMALL_BATCH_CONF,
    documents,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)

FRAGMENTS = [
    *" \n\t\r\x1c\x85\xa0\u1680\u180e\u2003\u2029\u205f\u3000.,'7aZé漢🙂\u0301",
    "  ",
    "'s",
    "'ll",
    "word",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def encoders(request):
    tokenizer_json = (Path(os.environ["TOKENIZER_DIR"]) / request.param).read_text()
    return encoding.Encoder(tokenizer_json), Tokenizer.from_str(tokenizer_json)


def serialize_tokens(tokens):
    out = pa.BufferOutputStream()
    write_matrix(out, tokens)
    return pa.BufferReader(out.getvalue())


def assert_same_ids(encoders, texts):
    encoder, tokenizer = encoders
    ids, end_offsets = encoder.encode(pa.array([text.encode() for text in texts]))
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [part.tolist() for part in np.split(ids, end_offsets[:-1])] == expected


@pytest.mark.parametrize(
    "size, alphabet",
    [(0, 1), (9, 1), (70, 2), (2 * BLOCK_BITS, 300), (150_001, 200_000)],
)
def test_wavelet_matrix_queries_match_numpy(size, alphabet):
    rng = np.random.default_rng(size)
    tokens = (rng.zipf(1.2, size) * 7919 % alphabet).astype(np.uint32)
    matrix = WaveletMatrix(serialize_tokens(tokens))
    positions = rng.permutation(size)[:500]
    assert len(matrix) == size and matrix.decode().tolist() == tokens.tolist()
    assert matrix.access(positions).tolist() == tokens[positions].tolist()
    for token in {*tokens[positions[:6]].tolist(), alphabet + 5}:
        expected = np.flatnonzero(tokens == token).tolist()
        assert matrix.positions(token).tolist() == expected
        assert matrix.positions(token, slice(2, 4)).tolist() == expected[2:4]
        for start, stop in [
            (0, None),
            (size // 3, size - 1),
            (BLOCK_BITS, 2 * BLOCK_BITS),
            (5, 2),
        ]:
            assert (
                matrix.count(token, start, stop) == (tokens[start:stop] == token).sum()
            )
    with pytest.raises(IndexError):
        matrix.access([size])


def test_shard_size_is_near_entropy_and_truncated_shard_is_rejected():
    tokens = (np.random.default_rng(0).zipf(1.5, 500_000) % 50_000).astype(np.uint16)
    probabilities = np.unique(tokens, return_counts=True)[1] / len(tokens)
    file = serialize_tokens(tokens)
    assert (
        8 * file.size() / len(tokens)
        < 1.25 * -(probabilities * np.log2(probabilities)).sum()
    )
    with pytest.raises(ValueError, match="not a complete"):
        WaveletMatrix(pa.BufferReader(file.read()[:-1]))


@settings(max_examples=300, deadline=None, database=None)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=14).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_per_word_encoding_matches_tokenizer(encoders, texts):
    assert_same_ids(encoders, texts)


def test_word_cache_eviction_preserves_token_ids(encoders, monkeypatch):
    monkeypatch.setattr(encoding, "_REMEMBERED_WORDS", 40)
    for seed in range(3):
        assert_same_ids(encoders, [generate_text(900, seed), "x" * 100])


def test_store_round_trip_and_searches(spark, tmp_path, tokenizer_file):
    rows = [
        (n * 37 % 101 - 20, generate_text(40, n)) for n in range(60)
    ] + make_edge_case_rows()
    tokenizer = Tokenizer.from_file(tokenizer_file)
    store_dir = f"{tmp_path}/tokens"
    docs = with_conflicting_columns(documents(spark, rows), "start", "ids", "text_hash")
    with session_settings(spark, SMALL_BATCH_CONF):
        write_token_store(
            docs, store_dir, tokenizer_file, end_id=70_000, shard_tokens=1500
        )
    # Simulate an orphaned partial file from a failed task attempt.
    Path(store_dir, "000000-00000-999999.wm").write_bytes(b"half a shard")
    store = TokenStore(spark, store_dir)
    actual = sorted(store.documents().collect(), key=lambda row: row.start)
    assert store.manifest.count() > 4
    assert_rows(
        [(row.doc_id, row.ids) for row in actual],
        [
            (n, [*tokenizer.encode(text or "", add_special_tokens=False).ids, 70_000])
            for n, text in rows
        ],
    )
    sorted_doc_ids = sorted(doc_id for doc_id, _ in rows if doc_id is not None)
    assert [row.doc_id for row in actual] == [None, None, *sorted_doc_ids]
    assert [row.start for row in actual] == [
        0,
        *accumulate(len(row.ids) for row in actual[:-1]),
    ]
    checksums = [
        (*row[:2], len(row.ids), zlib.crc32(np.array(row.ids, "<u4"))) for row in actual
    ]
    assert_rows(store.checksums(), checksums)

    stream = [token for row in actual for token in row.ids]
    period_id = tokenizer.token_to_id(".")
    assert_rows(store.tokens(900, 5000), list(enumerate(stream))[900:5000])
    assert_rows(
        store.counts([period_id, 70_000, 60_000]),
        [(period_id, Counter(stream)[period_id]), (70_000, len(rows))],
    )
    expected = [
        (row.start + n, row.doc_id, n)
        for row in actual
        for n, token in enumerate(row.ids)
        if token == period_id
    ]
    assert_rows(store.occurrences(period_id), expected)


def test_empty_table(spark, tmp_path, tokenizer_file):
    store = write_token_store(
        documents(spark, []), f"{tmp_path}/tokens", tokenizer_file
    )
    assert store.documents().collect() == []
