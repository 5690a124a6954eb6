"""Tests for the weakly supervised quality classifier, using known labeller accuracies and held-out hand labels."""

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import (
    assert_conflicting_columns_preserved,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import get_sample_data_path
from tillmart.llm import text_signals
from tillmart.llm.quality import (
    ABSTAIN,
    GOOD,
    JUNK,
    LABELLERS,
    classify_quality,
    estimate_accuracies,
)
from tillmart.llm.queries import quality_scores, read_corpus_table
from tillmart.llm.text_signals import FEATURE_BITS, RATES, TextSignalExtractor


def test_recovers_accuracies_from_labeller_agreement():
    rng = np.random.default_rng(0)
    accuracy_on_good = np.array([0.95, 0.9, 0.8, 0.99, 0.7])
    accuracy_on_junk = np.array([0.6, 0.9, 0.7, 0.4, 0.85])
    is_good = rng.random((50_000, 1)) < 0.7
    is_correct = rng.random((50_000, 5)) < np.where(
        is_good, accuracy_on_good, accuracy_on_junk
    )
    votes = np.where(
        rng.random(is_correct.shape) < 0.2,
        ABSTAIN,
        np.where(is_correct == is_good, GOOD, JUNK),
    )
    model = estimate_accuracies(
        LABELLERS[:5], *np.unique(votes, axis=0, return_counts=True)
    )
    assert model.good_share == pytest.approx(0.7, abs=0.02)
    assert [*model.accuracy_on_good, *model.accuracy_on_junk] == pytest.approx(
        [*accuracy_on_good, *accuracy_on_junk], abs=0.02
    )


def test_rates_are_word_fractions_computed_per_text():
    word_counts, rates = TextSignalExtractor().rates(
        pa.array(["BUY!! now now | 42", "", "now"])
    )
    assert list(word_counts) == [5, 0, 1]
    single_occurrences = dict.fromkeys(
        ["symbol", "trailing", "capitals", "exclaiming", "echo", "recent"], 1
    )
    assert dict(zip(RATES, rates[0] * 5)) == {
        **single_occurrences,
        "letterless": 2,
        "cluttered": 3,
        "repeated_phrase": 0,
    }
    assert not rates[1:].any()


def test_scoring_and_training_use_same_full_text_features():
    texts = pa.array([generate_text(1), "", generate_text(2, 100_000)])
    weights = np.random.default_rng(0).random(1 << FEATURE_BITS)
    offsets, indices, values = TextSignalExtractor().features(texts)
    dot_products = [
        values[start:stop] @ weights[indices[start:stop]]
        for start, stop in zip(offsets, offsets[1:])
    ]
    assert TextSignalExtractor().dot(texts, weights)[1] == pytest.approx(dot_products)


@pytest.mark.parametrize("block_size", [150_000, 300_000])
def test_counts_repeated_phrases_across_full_text(block_size):
    text = generate_text(3, 60_000)[:block_size] * 10
    words = text.split()
    trigrams = list(zip(words, words[1:], words[2:]))
    word_counts, rates = TextSignalExtractor().rates(pa.array([text]))
    assert rates[0, RATES.index("repeated_phrase")] == (
        len(trigrams) - len(set(trigrams))
    ) / len(words)
    assert list(word_counts) == [len(words)]


@pytest.mark.parametrize("piece_size", [1, 2, 7, 64, 500])
def test_signals_are_independent_of_chunk_size(monkeypatch, piece_size):
    # Synthetic edge cases: unusual words, plus words and whitespace runs that span several chunks.
    edge_case_text = (
        f"BUY!! now now | 42 Été… {'aB3#' * 40}?! {' ' * 150}{'ab3#' * 40}?!\n語 a b"
    )
    repetitive_text = f"{generate_text(1)} {edge_case_text} {generate_text(2)} {generate_text(1)} {edge_case_text} {generate_text(1)}"
    texts = pa.array(
        [
            "",
            "a b",
            repetitive_text,
            repetitive_text,
            " " * 70,
            "now",
            "x" * 64,
            "y" * 65,
            "a " * 200,
            "",
        ]
    )
    baseline = [
        *TextSignalExtractor().rates(texts),
        *TextSignalExtractor().features(texts),
    ]
    monkeypatch.setattr(text_signals, "PACK_SIZE", piece_size)
    for actual, expected in zip(
        [*TextSignalExtractor().rates(texts), *TextSignalExtractor().features(texts)],
        baseline,
    ):
        np.testing.assert_array_equal(actual, expected)


def test_predictions_match_hand_labels(spark):
    sf_dir = get_sample_data_path("sf0.01")
    labels = (
        read_corpus_table(spark, sf_dir, "labels")
        .toPandas()
        .set_index("doc_id")
        .quality
        == 1
    )
    predictions = (
        quality_scores(spark, sf_dir).toPandas().set_index("doc_id").kept[labels.index]
    )
    assert predictions[labels].mean() > 0.99 and predictions[~labels].mean() < 0.05


def test_rejects_only_null_and_blank_texts_in_clean_corpus(spark):
    texts = [
        None,
        "",
        " \n",
        "Hello.",
        generate_text(0, 60_000),
        *map(generate_text, range(20)),
    ]
    texts += [{"doc_id": None, "text": generate_text(1)}] * 2
    rows = classify_quality(
        with_conflicting_columns(documents(spark, texts), "quality")
    ).collect()
    assert [row.kept for row in rows] == [False] * 3 + [True] * (len(texts) - 3)
    assert_conflicting_columns_preserved(rows)
    assert classify_quality(documents(spark, [])).collect() == []
