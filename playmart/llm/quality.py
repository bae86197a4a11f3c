"""A weakly supervised quality classifier that needs no labelled documents.

Overlapping heuristics vote on every document. Vote patterns are counted across the corpus, and a
label model uses the counts to estimate each heuristic's accuracy. Its posterior labels then train
a logistic regression on hashed words, word shapes and repetitions, which can also score documents
on which the heuristics abstain or disagree.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from playmart.llm.documents import unique_column_name, text_bytes
from playmart.llm.label_model import ABSTAIN, BAD, GOOD, LabelModel, logistic
from playmart.llm.linear_scorer import SparseMatrix, fit_soft_labels
from playmart.llm.tasks import (
    Batches,
    make_arrow_udf,
    map_batches,
    checkpoint_and_free_shuffles,
)
from playmart.llm.word_features import FEATURE_BITS, SIGNALS, split_words
from playmart.storage.scratch import release

# A labelling function takes the `SIGNALS` struct and may also read any document column. It returns
# true for good, false for bad, or null to abstain.
Labeller = Callable[[Column], Column]

# Limits the number of vote patterns (at most 3**MAX_LABELLERS), which are fitted on the driver.
MAX_LABELLERS = 12
_L2_PENALTY = 1e-5


def threshold_labeller(
    signal: str, good: float, bad: float, min_words: int = 5
) -> Labeller:
    """Build a labeller that votes beyond the `good` or `bad` threshold and abstains in between."""

    def vote(signals: Column) -> Column:
        scaled = (signals[signal] - bad) / (good - bad)
        return when((signals["words"] >= min_words) & ~scaled.between(0, 1), scaled > 1)

    return vote


LABELLERS: Mapping[str, Labeller] = {
    "mostly_plain_words": threshold_labeller("plain", good=0.85, bad=0.65),
    "few_symbols": threshold_labeller("symbolic", good=0.1, bad=0.3),
    "no_shouting": threshold_labeller("shouted", good=0.2, bad=0.5),
    "no_stutter": threshold_labeller("stuttered", good=0.1, bad=0.3, min_words=10),
    "few_repeated_pairs": threshold_labeller(
        "repeated_pairs", good=0.3, bad=0.55, min_words=20
    ),
    "varied_words": threshold_labeller("variety", good=0.8, bad=0.68, min_words=20),
}


@dataclass(frozen=True)
class QualityModel:
    """A linear scorer on hashed features, with the label model used to train it."""

    weights: np.ndarray
    bias: float
    labellers: tuple[str, ...]
    label_model: LabelModel

    def accuracies(self) -> dict[str, tuple[float, float]]:
        """Return each labeller's estimated accuracy on good and on bad documents."""
        on_good = self.label_model.accuracy_on_good
        on_bad = self.label_model.accuracy_on_bad
        return dict(zip(self.labellers, zip(on_good.tolist(), on_bad.tolist())))

    def score(self, docs: DataFrame, min_score: float = 0.5) -> DataFrame:
        """Add `quality_score` (the probability of being good) and `keep` (score >= `min_score`).

        Null, empty and blank texts score 0, long texts are scored in full, and identical texts get
        the same score. Only the text is read. Empty input yields empty output. Existing
        `quality_score` and `keep` columns are replaced.
        """
        weights, bias = self.weights, self.bias

        def score_texts(texts: pa.Array) -> pa.Array:
            margins = [words.margins(weights) for words in split_words(texts)]
            return pa.array(logistic(np.concatenate(margins) + bias))

        score = make_arrow_udf(docs.sparkSession, score_texts, "double")(text_bytes())
        scored = docs.withColumn("quality_score", score)
        return scored.withColumn("keep", col("quality_score") >= min_score)


def train_quality_model(
    docs: DataFrame,
    labellers: Mapping[str, Labeller] = LABELLERS,
    max_training_words: int = 2_000_000,
    seed: int = 0,
) -> QualityModel:
    """Train a quality classifier from the votes of `labellers` on `docs`.

    The label model uses every row, including duplicates. The scorer is fitted on the driver, on a
    seeded sample of whole, weakly labelled documents totalling about `max_training_words` words, or
    on the full corpus if it is smaller. A labeller abstains when it returns null, including when a
    null input propagates. Texts without words are excluded from scorer training. A model trained on
    no words, such as on empty input, keeps every text with at least one word.
    """
    if not 0 < len(labellers) <= MAX_LABELLERS:
        raise ValueError(f"there must be from 1 to {MAX_LABELLERS} labellers")
    vote_stats = (
        _apply_labellers(docs, labellers)
        .groupBy("votes")
        .agg(count("*"), F.sum("words"))
        .toArrow()
    )
    patterns, doc_counts, word_counts = (
        column.to_numpy() for column in vote_stats.sort_by("votes").columns
    )
    label_model = LabelModel.fit(_decode_votes(patterns, len(labellers)), doc_counts)

    sample = docs.sample(
        min(1.0, max_training_words / max(float(word_counts.sum()), 1)), seed
    )
    # Checkpoint here: chained in one task, these steps would each start a long-lived Python worker.
    labelled = checkpoint_and_free_shuffles(_apply_labellers(sample, labellers))
    examples = _features(labelled.filter("words > 0")).toArrow()
    release(labelled)
    weights = np.append(np.zeros(2**FEATURE_BITS), 1.0)
    if len(examples):
        soft_labels = label_model.posterior(
            _decode_votes(examples["votes"].to_numpy(), len(labellers))
        )
        weights = fit_soft_labels(
            _build_feature_matrix(examples), soft_labels, _L2_PENALTY
        )
    return QualityModel(weights[:-1], float(weights[-1]), tuple(labellers), label_model)


def _apply_labellers(docs: DataFrame, labellers: Mapping[str, Labeller]) -> DataFrame:
    """Return each `text` with its word count (`words`) and `votes` encoded as a base-3 integer."""

    def compute_signals(texts: pa.Array) -> pa.Array:
        signal_batches = [words.signals() for words in split_words(texts)]
        columns = [
            np.concatenate([batch[name] for batch in signal_batches])
            for name in SIGNALS
        ]
        return pa.StructArray.from_arrays(columns, SIGNALS)

    signals_col = unique_column_name(docs, "signals")
    schema = ", ".join(f"{name} double" for name in SIGNALS)
    signals_udf = make_arrow_udf(docs.sparkSession, compute_signals, schema)
    votes = (labeller(col(signals_col)) for labeller in labellers.values())
    digits = (
        when(is_good, GOOD).when(~is_good, BAD).otherwise(ABSTAIN) - BAD
        for is_good in votes
    )
    return docs.withColumn(signals_col, signals_udf(text_bytes())).select(
        text_bytes().alias("text"),
        col(signals_col)["words"].alias("words"),
        sum(digit * 3**position for position, digit in enumerate(digits)).alias(
            "votes"
        ),
    )


def _decode_votes(patterns: np.ndarray, num_labellers: int) -> np.ndarray:
    return patterns[:, None] // 3 ** np.arange(num_labellers) % 3 + BAD


def _features(labelled: DataFrame) -> DataFrame:
    """Return each document's `votes` and the `indices` and `values` of its hashed features."""

    def hash_features(batches: Batches) -> Batches:
        for batch in batches:
            votes = batch["votes"].to_numpy()
            for words in split_words(batch["text"]):
                bounds, indices, values = words.sparse_features()
                yield pa.record_batch(
                    {
                        "votes": votes[: words.texts],
                        "indices": pa.ListArray.from_arrays(
                            bounds, indices.astype(np.int32)
                        ),
                        "values": pa.ListArray.from_arrays(
                            bounds, values.astype(np.float32)
                        ),
                    }
                )
                votes = votes[words.texts :]

    return map_batches(
        labelled, hash_features, "votes int, indices array<int>, values array<float>"
    )


def _build_feature_matrix(examples: pa.Table) -> SparseMatrix:
    indices, values = (
        examples[name].combine_chunks() for name in ("indices", "values")
    )
    return SparseMatrix(
        shape=(len(examples), 2**FEATURE_BITS),
        rows=indices.value_parent_indices().to_numpy(),
        columns=indices.flatten().to_numpy().astype(np.int64),
        values=values.flatten().to_numpy(),
    )
