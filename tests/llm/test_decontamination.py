"""Test benchmark matching against a brute-force greedy tiling reference."""

import random
import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from playmart.llm.decontamination import (
    SeedTable,
    find_benchmark_matches,
    drop_contaminated,
    flag_contaminated,
)
from playmart.llm.tiling import find_greedy_tiles
from tests.compare import assert_rows
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    documents,
    make_edge_case_rows,
    generate_text,
    table,
    with_conflicting_columns,
)

token_lists = st.lists(st.integers(1, 3), max_size=25)
fast_settings = settings(max_examples=200, deadline=None, database=None)


def reference_greedy_tiling(item, doc, min_match):
    item, doc, tiles = [*item, "item end"], [*doc, "doc end"], []

    def match_length(i, j):
        return 1 + match_length(i + 1, j + 1) if item[i] == doc[j] else 0

    while True:
        neg_length, i, j = min(
            (-match_length(i, j), i, j)
            for i in range(len(item))
            for j in range(len(doc))
        )
        if -neg_length < min_match:
            return tiles
        tiles.append((i, j, -neg_length))
        item[i : i - neg_length], doc[j : j - neg_length] = [
            "item mark"
        ] * -neg_length, ["doc mark"] * -neg_length


def item_table(spark, rows):
    return table(spark, rows, item_id=pa.int64(), text=pa.string())


@fast_settings
@given(token_lists, token_lists, st.integers(1, 4))
def test_greedy_tiles_match_brute_force(item, doc, min_match):
    assert find_greedy_tiles(
        np.array(item), np.array(doc), min_match
    ) == reference_greedy_tiling(item, doc, min_match)


@fast_settings
@given(
    st.lists(token_lists, max_size=3),
    st.lists(st.lists(st.integers(1, 4), max_size=25), min_size=1, max_size=3),
)
def test_seed_join_finds_all_matching_pairs(items, docs):
    def encode_tokens(tokens):
        return " ".join(map(str, tokens)).encode()

    seeds = SeedTable([(n, encode_tokens(item)) for n, item in enumerate(items)], 3)
    actual = {
        (n, match["item_id"]): match["tiles"]
        for n, match in seeds.matches([*map(encode_tokens, docs)], 0.5)
    }
    reference_tiles = {
        (doc_id, item_id): reference_greedy_tiling(item, doc, 3)
        for doc_id, doc in enumerate(docs)
        for item_id, item in enumerate(items)
    }
    assert actual == {
        (doc_id, item_id): tiles
        for (doc_id, item_id), tiles in reference_tiles.items()
        if 2 * sum(t[2] for t in tiles) >= len(items[item_id]) > 0
    }


def test_detects_copied_reordered_and_edited_items_and_keeps_clean_documents(spark):
    item = generate_text(40, 1)
    words = re.findall(r"\w+", item)
    chunks = [" ".join(words[n : n + 5]) for n in range(0, 40, 5)]
    random.Random(0).shuffle(chunks)
    contaminated_docs = {
        1: (f"{generate_text(30_000, 2)} {item}", 1.0),
        2: (" ~ filler ~ ".join(chunks).upper(), 1.0),
        3: (
            " ".join("other" if n % 10 == 9 else word for n, word in enumerate(words)),
            0.9,
        ),
        4: (" ".join(words[:20]), 0.5),
    }
    clean_rows = [
        (5, " ".join(words[:19])),
        (6, " ".join(words[:10] * 9)),
        (7, " ".join(words[::-1])),
        *make_edge_case_rows(),
    ]
    rows = [(doc_id, text) for doc_id, (text, _) in contaminated_docs.items()]
    rows += [(None, item)] * 2 + [(8, "前文。天地玄黄宇宙洪荒。")]
    items = [
        (11, item),
        (10, item),
        (None, "天地玄黄宇宙洪荒"),
        (12, None),
        (13, ""),
        (14, words[0]),
    ]
    items += [(n, generate_text(30, n)) for n in range(20, 24)]
    docs = with_conflicting_columns(
        documents(spark, rows + clean_rows), "coverage", "item_id", "contaminated"
    )
    matches = find_benchmark_matches(
        docs, with_conflicting_columns(item_table(spark, items), "doc_id", "end")
    )

    flagged = flag_contaminated(docs, matches)
    actual = flagged.collect()
    expected = [
        (doc_id, 10, coverage) for doc_id, (_, coverage) in contaminated_docs.items()
    ]
    expected += [(None, 10, 1.0)] * 2 + [(8, None, 1.0)]
    assert_rows(
        [(r.doc_id, r.item_id, r.coverage) for r in actual if r.contaminated], expected
    )
    assert [tuple(*row.tiles) for row in actual if row.doc_id == 1] == [(0, 30_000, 40)]
    assert len(actual) == len(rows + clean_rows)
    assert_conflicting_columns_preserved(flagged, actual)
    assert_rows(drop_contaminated(docs, matches).select("doc_id", "text"), clean_rows)
    assert_rows(
        find_benchmark_matches(docs, item_table(spark, items), block_bytes=400),
        matches.collect(),
    )


def test_empty_tables(spark):
    docs = documents(spark, [(1, generate_text(9, 1))])
    items = item_table(spark, [(1, generate_text(9, 1))])
    assert find_benchmark_matches(documents(spark, []), items).collect() == []
    assert (
        drop_contaminated(
            docs, find_benchmark_matches(docs, item_table(spark, []))
        ).count()
        == 1
    )
