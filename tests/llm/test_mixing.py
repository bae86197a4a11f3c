"""Test source mixing: target allocation, min-cost flow against brute force, and sampling."""

import random
from collections import Counter
from itertools import product

import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from playmart.llm import mixing
from playmart.llm.flow import allocate_capped_shares, solve_min_cost_flow
from playmart.llm.mixing import mix_sources
from playmart.session import session_settings
from tests.compare import assert_rows
from tests.llm.corpus import (
    SMALL_BATCH_CONF,
    assert_conflicting_columns_preserved,
    documents,
    make_edge_case_rows,
    table,
    with_conflicting_columns,
)
from tests.settings import get_executed_plan


def test_excess_is_redistributed_until_no_cap_is_exceeded():
    shares = allocate_capped_shares(
        100, {"a": 5, "b": 2, "c": 1}, {"a": 20, "b": 50, "c": 500, "d": 9}
    )
    assert shares == {"a": 20, "b": 50, "c": 30, "d": 0}
    assert allocate_capped_shares(100, {"a": 1, None: 1}, {"a": 0, None: 30}) == {
        "a": 0,
        None: 30,
    }


def test_shared_documents_are_allocated_to_source_without_exclusive_documents():
    flow = solve_min_cost_flow(
        {("a",): 80, ("a", "b"): 80}, {"a": 80, "b": 80}, max_epochs=3
    )
    assert flow == {("a",): {"a": 80}, ("a", "b"): {"a": 0, "b": 80}}


def test_competing_sources_split_shortfall_evenly():
    flow = solve_min_cost_flow({("a", "b"): 80}, {"a": 160, "b": 160}, max_epochs=2)
    assert flow == {("a", "b"): {"a": 80, "b": 80}}


@pytest.mark.parametrize("seed", range(12))
def test_solver_finds_min_cost_max_flow(seed):
    rng = random.Random(seed)
    patterns = [tuple(names) for names in rng.sample("a b c ab bc ac abc".split(), 3)]
    quotas = {source: rng.randint(0, 20) for source in "abc"}

    def is_feasible(loads):
        subsets = (
            [p for p, selected in zip(patterns, mask) if selected]
            for mask in product((0, 1), repeat=3)
        )
        load_by_pattern = dict(zip(patterns, loads))
        return all(
            sum(load_by_pattern[p] for p in subset)
            <= sum(quotas[s] for s in set().union(*subset))
            for subset in subsets
        )

    def objective(loads):
        return sum(loads), -sum(load**2 for load in loads)

    flow = solve_min_cost_flow(dict.fromkeys(patterns, 8), quotas, max_epochs=2)
    assert all(
        sum(allocation.get(s, 0) for allocation in flow.values()) <= quotas[s]
        for s in quotas
    )
    assert all(
        tokens >= 0 for allocation in flow.values() for tokens in allocation.values()
    )
    optimum = max(map(objective, filter(is_feasible, product(range(17), repeat=3))))
    assert objective([sum(flow[pattern].values()) for pattern in patterns]) == optimum


def test_overlapping_sources_meet_targets_without_unnecessary_upsampling(spark):
    rng = random.Random(1)
    tag_choices = [["web"]] * 6 + [
        ["web", "news"],
        ["news", "web", "news"],
        ["code"],
        [],
    ]
    rows = [(n, rng.choice(tag_choices), rng.randint(1, 30)) for n in range(1500)]
    docs = table(
        spark, rows, doc_id=pa.int64(), tags=pa.list_(pa.string()), tokens=pa.int64()
    )
    mix_kwargs = {
        "weights": {"web": 5, "news": 3, "code": 4},
        "sources": "tags",
        "size": col("tokens"),
    }
    mix = mix_sources(docs, **mix_kwargs)
    decisions = mix.decisions.collect()
    sampled_tokens = Counter()
    for row in decisions:
        sampled_tokens.update(
            {draw.source: draw.copies * row.tokens for draw in row.draws}
        )
    quotas = {quota.source: quota for quota in mix.quotas.collect()}
    assert (
        quotas["code"].target
        == sampled_tokens["code"]
        == 2 * quotas["code"].source_size
    )
    assert quotas["web"].target / quotas["news"].target == pytest.approx(5 / 3)
    assert all(
        abs(sampled_tokens[name] - quota.target) <= 31 for name, quota in quotas.items()
    )
    assert {row.copies for row in decisions if row.tags == ["web"]} == {0, 1}
    assert {row.copies for row in decisions if "news" in row.tags} == {1, 2}
    assert {row.copies for row in decisions if not row.tags} == {0}

    sampled_docs = mix.documents()
    assert "ShuffleQueryStage" not in get_executed_plan(sampled_docs)
    assert_rows(
        sampled_docs.select("doc_id"),
        [row[:1] for row in decisions for _ in range(row.copies)],
    )
    with session_settings(spark, SMALL_BATCH_CONF):
        rerun = mix_sources(docs.repartition(5), **mix_kwargs)
        assert sorted(rerun.decisions.collect()) == sorted(decisions)


def test_edge_case_rows_have_defined_sizes_and_weights_follow_code_point_order(spark):
    rows = [(*row, "Z") for row in make_edge_case_rows()]
    rows += [(n, "one\ttwo\u00a0half", [None, "a", "é"][n % 3]) for n in range(30)]
    rows += [(99, None, "void")]
    mix = mix_sources(
        with_conflicting_columns(documents(spark, rows), "copies", "draws"),
        (1, 0, 1),
        budget=5,
    )
    word_count = sum(
        len((text or "").encode().split()) for _, text in make_edge_case_rows()
    )
    expected = [
        ("Z", word_count, 2.0 * word_count),
        ("a", 20, 0.0),
        ("void", 0, 0.0),
        ("é", 20, 40.0),
        (None, 20, 0.0),
    ]
    assert_rows(mix.quotas.drop("routed"), expected)
    decisions = mix.decisions.collect()
    assert_rows(
        [(row.source, row.copies) for row in decisions],
        [(s, 2 * (s in ("Z", "é"))) for *_, s in rows],
    )
    assert_conflicting_columns_preserved(mix.decisions, decisions)


def test_empty_table_returns_empty_mix(spark):
    mix = mix_sources(documents(spark, []), (1,))
    assert mix.documents().collect() == mix.quotas.collect() == []


def test_rejects_flow_network_exceeding_max_memberships(spark, monkeypatch):
    monkeypatch.setattr(mixing, "MAX_MEMBERSHIPS", 2)
    with pytest.raises(ValueError, match="more coarsely"):
        mix_sources(documents(spark, [(n, "x", str(n)) for n in range(3)]), (1,))
