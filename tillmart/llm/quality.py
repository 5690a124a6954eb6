"""A weakly supervised document quality classifier that needs no manual labels.

Overlapping heuristics vote on every document. Expectation-maximisation estimates each heuristic's accuracy
from their agreement (Dawid and Skene, 1979), which converts the votes into the probability that a document
is good. A linear scorer trained on these soft labels with hashed features makes the final prediction.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillmart.llm.arrays import to_struct_array
from tillmart.llm.fitting import run_adagrad
from tillmart.llm.frames import (
    WORD_PATTERN,
    make_arrow_udf,
    bounded_sample,
    text_or_empty,
)
from tillmart.llm.text_signals import FEATURE_BITS, RATES, TextSignalExtractor

ABSTAIN, GOOD, JUNK = range(3)

# Documents are counted by vote pattern, so there are at most 3 ** MAX_LABELLERS groups.
MAX_LABELLERS = 12

# Rates are unreliable below this word count, so all labellers abstain.
_MIN_WORDS = 12

# Beta priors that stabilise estimates on a small or junk-free corpus. They assume that most texts are good,
# good texts are rarely flagged, and junk is flagged only by the labellers that target its type.
_PRIOR_SHARE = (3.0, 1.0)
_PRIOR_ON_GOOD = (4.0, 0.25)
_PRIOR_ON_JUNK = (1.0, 1.0)

_BATCH_ROWS = 64


@dataclass(frozen=True)
class Labeller:
    """Threshold rule on one of ``RATES``: votes good up to ``good_up_to``, junk from ``junk_from``, else abstains."""

    rate: str
    good_up_to: float
    junk_from: float


LABELLERS = (
    Labeller("symbol", 0.05, 0.2),
    Labeller("trailing", 0.08, 0.25),
    Labeller("letterless", 0.1, 0.25),
    Labeller("cluttered", 0.15, 0.3),
    Labeller("capitals", 0.1, 0.35),
    Labeller("exclaiming", 0.05, 0.25),
    Labeller("echo", 0.08, 0.2),
    Labeller("recent", 0.35, 0.5),
    Labeller("repeated_phrase", 0.15, 0.5),
)


@dataclass(frozen=True, eq=False)
class LabelModel:
    """The prior probability of a good document, and each labeller's accuracy on good and junk documents."""

    labellers: Sequence[Labeller]
    good_share: float
    accuracy_on_good: np.ndarray
    accuracy_on_junk: np.ndarray

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the probability of a good document for each row of votes, ignoring abstentions."""
        good_log_ratios = np.log(self.accuracy_on_good / (1 - self.accuracy_on_junk))
        junk_log_ratios = np.log(self.accuracy_on_junk / (1 - self.accuracy_on_good))
        prior_log_odds = np.log(self.good_share / (1 - self.good_share))
        return _sigmoid(
            prior_log_odds
            + (votes == GOOD) @ good_log_ratios
            - (votes == JUNK) @ junk_log_ratios
        )


@dataclass(frozen=True, eq=False)
class QualityScorer:
    weights: np.ndarray
    intercept: float


def classify_quality(docs: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Fit the label model and scorer on a corpus, then score that corpus; see ``score_quality``."""
    return score_quality(docs, train_scorer(docs, fit_label_model(docs)), threshold)


def fit_label_model(
    docs: DataFrame, labellers: Sequence[Labeller] = LABELLERS
) -> LabelModel:
    """Estimate the labellers' accuracies from their votes on all documents."""
    if not 0 < len(labellers) <= MAX_LABELLERS:
        raise ValueError(f"need between 1 and {MAX_LABELLERS} labellers")
    place_values = 3 ** np.arange(len(labellers))
    pattern_udf = make_arrow_udf(
        lambda texts: pa.array(
            _compute_votes(TextSignalExtractor(), labellers, texts) @ place_values
        ),
        "long",
    )
    pattern_counts = (
        docs.select(pattern_udf(text_or_empty()).alias("pattern"))
        .groupBy("pattern")
        .count()
    )
    patterns, counts = (
        column.to_numpy()
        for column in pattern_counts.toArrow().sort_by("pattern").columns
    )
    return estimate_accuracies(labellers, patterns[:, None] // place_values % 3, counts)


def estimate_accuracies(
    labellers: Sequence[Labeller],
    votes: np.ndarray,
    counts: np.ndarray,
    max_steps: int = 1000,
) -> LabelModel:
    """Run expectation-maximisation over the rows of ``votes``, weighted by their document ``counts``.

    Each type of junk triggers only some labellers, so rows with at least two junk votes are initialised as junk.
    """

    def smoothed_ratio(
        successes: np.ndarray, total: np.ndarray, prior: tuple[float, float]
    ) -> np.ndarray:
        return (successes + prior[0]) / (total + sum(prior))

    posterior = ((votes == JUNK).sum(axis=1) < 2).astype(float)
    for _ in range(max_steps):
        good_counts = counts * posterior
        junk_counts = counts * (1 - posterior)
        model = LabelModel(
            labellers,
            good_share=float(
                smoothed_ratio(good_counts.sum(), counts.sum(), _PRIOR_SHARE)
            ),
            accuracy_on_good=smoothed_ratio(
                good_counts @ (votes == GOOD),
                good_counts @ (votes != ABSTAIN),
                _PRIOR_ON_GOOD,
            ),
            accuracy_on_junk=smoothed_ratio(
                junk_counts @ (votes == JUNK),
                junk_counts @ (votes != ABSTAIN),
                _PRIOR_ON_JUNK,
            ),
        )
        previous_posterior = posterior
        posterior = model.posterior(votes)
        if np.allclose(posterior, previous_posterior, rtol=0, atol=1e-9):
            break
    return model


def train_scorer(
    docs: DataFrame, labels: LabelModel, sample_rows: int = 8000, steps: int = 1000
) -> QualityScorer:
    """Fit a logistic regression to the posterior labels of at most ``sample_rows`` distinct texts.

    Bounded-length feature vectors are collected to the driver, never the texts. If there is no training
    text, every document that contains words scores the prior, ``labels.good_share``.
    """
    texts = bounded_sample(
        docs.select(text_or_empty().alias("text")).filter(
            F.col("text").rlike(WORD_PATTERN)
        ),
        sample_rows,
    )
    example_udf = make_arrow_udf(
        partial(_build_training_examples, labels),
        "indices array<short>, values array<float>, good double",
    )
    examples = texts.select(
        F.xxhash64("text").alias("draw"), example_udf("text").alias("example")
    )
    batches = (
        examples.select("draw", "example.*")
        .toArrow()
        .sort_by("draw")
        .combine_chunks()
        .to_batches(_BATCH_ROWS)
    )
    intercept = np.log(labels.good_share / (1 - labels.good_share))

    def compute_gradient(weights: np.ndarray, batch: pa.RecordBatch) -> np.ndarray:
        row_ids = np.repeat(np.arange(len(batch)), batch["indices"].value_lengths())
        indices, values = (
            batch[name].flatten().to_numpy() for name in ("indices", "values")
        )
        margins = intercept + np.bincount(
            row_ids, weights[indices] * values, len(batch)
        )
        errors = _sigmoid(margins) - batch["good"].to_numpy()
        return (
            np.bincount(indices, errors[row_ids] * values, len(weights)) / _BATCH_ROWS
        )

    return QualityScorer(
        run_adagrad(
            compute_gradient, np.zeros(1 << FEATURE_BITS), batches, steps, rate=2.0
        ),
        intercept,
    )


def score_quality(
    docs: DataFrame, scorer: QualityScorer, threshold: float = 0.5
) -> DataFrame:
    """Add a ``quality`` score from 0 to 1 for each full text, and a ``kept`` flag. Texts with no words score 0."""

    def score_batch(texts: pa.Array) -> pa.Array:
        word_counts, margins = TextSignalExtractor().dot(texts, scorer.weights)
        return pa.array(
            np.where(word_counts > 0, _sigmoid(margins + scorer.intercept), 0.0)
        )

    scored = docs.withColumn(
        "quality", make_arrow_udf(score_batch, "double")(text_or_empty())
    )
    return scored.withColumn("kept", F.col("quality") >= threshold)


def _compute_votes(
    extractor: TextSignalExtractor, labellers: Sequence[Labeller], texts: pa.Array
) -> np.ndarray:
    word_counts, rates = extractor.rates(texts)
    rates = rates[:, [RATES.index(labeller.rate) for labeller in labellers]]
    good_thresholds, junk_thresholds = np.array(
        [(labeller.good_up_to, labeller.junk_from) for labeller in labellers]
    ).T
    conditions = (
        word_counts[:, None] < _MIN_WORDS,
        rates <= good_thresholds,
        rates >= junk_thresholds,
    )
    return np.select(conditions, (ABSTAIN, GOOD, JUNK), ABSTAIN)


def _build_training_examples(labels: LabelModel, texts: pa.Array) -> pa.Array:
    extractor = TextSignalExtractor()
    offsets, indices, values = extractor.features(texts)
    return to_struct_array(
        indices=pa.ListArray.from_arrays(offsets, indices.astype(np.int16)),
        values=pa.ListArray.from_arrays(offsets, values.astype(np.float32)),
        good=labels.posterior(_compute_votes(extractor, labels.labellers, texts)),
    )


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -margins))
