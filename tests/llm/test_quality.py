"""Test the label model on simulated labellers and the quality scorer on held-out labels."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import avg, col

from playmart.llm.label_model import LabelModel
from playmart.llm.quality import LABELLERS, train_quality_model
from playmart.llm.queries import read_table
from playmart.llm.word_features import FEATURE_BITS, split_words
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    documents,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def model(spark, data_root):
    return train_quality_model(read_table(spark, data_root / "sf0.01", "documents"))


def test_label_model_recovers_accuracies_without_ground_truth():
    rng = np.random.default_rng(0)
    accuracy_on_good = np.array([0.95, 0.9, 0.7, 0.6, 0.85])
    accuracy_on_bad = np.array([0.9, 0.6, 0.8, 0.55, 0.95])
    true_labels = np.where(rng.random((60_000, 1)) < 0.7, 1, -1)
    is_correct = rng.random((60_000, 5)) < np.where(
        true_labels > 0, accuracy_on_good, accuracy_on_bad
    )
    votes = np.where(is_correct, true_labels, -true_labels) * (
        rng.random((60_000, 5)) < 0.8
    )
    label_model = LabelModel.fit(*np.unique(votes, axis=0, return_counts=True))
    assert label_model.good_share == pytest.approx(0.7, abs=0.01)
    assert label_model.accuracy_on_good == pytest.approx(accuracy_on_good, abs=0.02)
    assert label_model.accuracy_on_bad == pytest.approx(accuracy_on_bad, abs=0.02)
    is_good = true_labels[:, 0] > 0
    model_preds = label_model.posterior(votes) > 0.5
    majority_preds = votes.sum(axis=1) >= 0
    assert (model_preds == is_good).mean() > (majority_preds == is_good).mean()


def test_signals_match_hand_computed_values():
    (words,) = split_words(pa.array([b"", b"go go go NOW!\n| 12 far, far", b" "]))
    signals = {name: values.tolist() for name, values in words.signals().items()}
    assert signals.pop("variety")[1] == pytest.approx(np.log(7) / np.log(9))
    counts = {
        "words": 64,
        "plain": 5,
        "symbolic": 2,
        "shouted": 1,
        "stuttered": 2,
        "repeated_pairs": 1,
    }
    assert signals == {name: [0, count / 8, 0] for name, count in counts.items()}


@pytest.mark.parametrize("length", [1, 8, 9, 16, 17, 24, 25, 300])
def test_words_differing_in_any_byte_are_distinct(length):
    word = b"a" * length
    variants = [word[:i] + b"b" + word[i + 1 :] for i in range(length)]
    (words,) = split_words(
        pa.array([word + b" " + other for other in [word, *variants]])
    )
    assert words.signals()["stuttered"].tolist() == [0.5] + [0] * length


def test_long_words_with_same_prefix_and_suffix_are_distinct():
    # The URLs are synthetic test data.
    urls = [f"https://example.org/{n:03}/index.html".encode() for n in range(30)]
    (words,) = split_words(pa.array([b" ".join(urls), urls[0], urls[1], urls[0]]))
    signals = words.signals()
    assert [
        signals[name][0] for name in ("stuttered", "repeated_pairs", "variety")
    ] == [0, 0, 1]
    _, first_margin, second_margin, duplicate_margin = words.margins(
        np.random.default_rng(0).random(2**FEATURE_BITS)
    )
    assert first_margin == duplicate_margin != second_margin


def test_scoring_matches_training_features_regardless_of_batching():
    weights = np.random.default_rng(0).standard_normal(2**FEATURE_BITS)
    texts = [generate_text(50, 1).encode(), b"a a a b", generate_text(9, 2).encode()]
    (words,) = split_words(pa.array(texts))
    offsets, indices, values = words.sparse_features()
    expected = np.add.reduceat(weights[indices] * values, offsets[:-1])
    unbatched = [
        next(split_words(pa.array([text]))).margins(weights)[0] for text in texts
    ]
    assert words.margins(weights) == pytest.approx(
        expected
    ) and unbatched == pytest.approx(expected)


def test_held_out_accuracy(spark, data_root, model):
    docs, labels = (
        read_table(spark, data_root / "sf0.1", name) for name in ("documents", "labels")
    )
    scored = model.score(docs.join(labels, "doc_id"))
    keep_rates = dict(
        scored.groupBy("quality").agg(avg(col("keep").cast("int"))).collect()
    )
    assert keep_rates[1] > 0.995 and keep_rates[0] < 0.03
    assert all(
        accuracy_on_good > 0.95 for accuracy_on_good, _ in model.accuracies().values()
    )


def test_edge_case_rows_get_valid_scores(spark, model):
    scored = model.score(
        with_conflicting_columns(
            documents(spark, make_edge_case_rows()), "keep", "quality_score"
        )
    )
    actual = scored.collect()
    assert len(actual) == len(make_edge_case_rows()) and all(
        0 <= row.quality_score <= 1 for row in actual
    )
    assert {
        (row.quality_score, row.keep) for row in actual if not (row.text or "").strip()
    } == {(0, False)}
    assert all(row.keep for row in actual if len(row.text or "") > 100)
    assert_conflicting_columns_preserved(scored, actual)


def test_clean_corpus_is_retained_and_labellers_can_read_any_column(spark):
    rows = [
        (n, generate_text(20 + n, n), ["trusted", None][n % 2]) for n in range(80)
    ] + make_edge_case_rows()
    docs = with_conflicting_columns(documents(spark, rows), "votes", "words")
    labellers = {
        **LABELLERS,
        "trusted_source": lambda signals: col("source") == "trusted",
    }
    scored = train_quality_model(docs, labellers, max_training_words=40_000).score(docs)
    assert scored.filter("length(text) > 100 AND NOT keep").isEmpty()


def test_empty_table(spark):
    untrained_model = train_quality_model(documents(spark, []))
    assert untrained_model.score(documents(spark, [])).collect() == []
    assert untrained_model.score(documents(spark, [(1, "word")])).first().keep
