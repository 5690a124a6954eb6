"""Tests for language identification on held-out documents and synthetic languages."""

import pyarrow as pa
import pytest

from tests.llm.support import (
    assert_conflicting_columns_preserved,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import get_sample_data_path
from tillmart.llm.languages import (
    NgramConfig,
    identify_languages,
    train_language_filters,
)
from tillmart.llm.queries import document_languages, read_corpus_table

# Eleven synthetic languages, so the bitmask needs more than one byte. Each has its own six-letter alphabet.
LETTERS_BY_LANGUAGE = {
    f"l{i}": " ".join(chr(0x4E00 + 6 * i + offset) for offset in range(6))
    for i in range(11)
}
TRAINING_DOCS = [
    {"lang": lang, "text": generate_text(seed, 300, letters)}
    for lang, letters in LETTERS_BY_LANGUAGE.items()
    for seed in range(9)
]


def test_identifies_language_of_held_out_documents(spark):
    sf_dir = get_sample_data_path("sf0.01")
    predictions = (
        document_languages(spark, sf_dir)
        .join(read_corpus_table(spark, sf_dir, "documents"), "doc_id")
        .toPandas()
    )
    assert (
        0.2 < predictions.held_out.mean() < 0.3
        and predictions.score.between(0, 1).all()
    )
    assert (predictions.lang_pred == predictions.lang)[
        predictions.held_out
    ].mean() > 0.98


def test_handles_edge_cases_and_long_mixed_language_text(spark):
    invalid_rows = [{"lang": None, "text": "unlabelled"}, {"text": None}]
    filters = train_language_filters(documents(spark, TRAINING_DOCS + invalid_rows))
    assert sorted(filters.languages) == sorted(LETTERS_BY_LANGUAGE)
    expected = {
        generate_text(99, 5, letters): lang
        for lang, letters in LETTERS_BY_LANGUAGE.items()
    }
    expected |= {
        f"{generate_text(1, 30_000, LETTERS_BY_LANGUAGE['l0'])} {generate_text(2, 40_000, LETTERS_BY_LANGUAGE['l9'])}": "l9"
    }
    expected |= {
        "unknown letters": filters.languages[0],
        **dict.fromkeys([None, "", "12 + 3 😀", "\u0301"], "und"),
    }
    rows = identify_languages(
        with_conflicting_columns(documents(spark, [*expected] * 2), "score"), filters
    ).collect()
    assert [row.lang_pred for row in rows] == [*expected.values()] * 2
    assert {row.score for row in rows if row.lang_pred == "und"} == {0}
    assert_conflicting_columns_preserved(rows)


def test_corrects_for_false_positives_in_overloaded_filters(spark):
    filters = train_language_filters(
        documents(spark, TRAINING_DOCS), NgramConfig(slot_bits=11)
    )
    assert filters.false_positive_rates.min() > 0.3
    unknown_language_text = generate_text(
        1, 5000, " ".join(map(chr, range(0x5000, 0x5100)))
    )
    assert filters.shares(pa.array([unknown_language_text])) == pytest.approx(
        0, abs=0.05
    )


def test_handles_empty_training_set(spark):
    filters = train_language_filters(documents(spark, []))
    assert identify_languages(documents(spark, []), filters).collect() == []
    assert (
        identify_languages(documents(spark, ["words"]), filters).first().lang_pred
        == "und"
    )
