"""End-to-end pipeline tests on a synthetic corpus with a test case for each stage."""

from collections import Counter

import numpy as np

import corpus_pipeline
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tillmart.llm.frames import stored
from tillmart.llm.vocabulary import Vocabulary


def test_each_stage_transforms_previous_stage_output(spark):
    passage = generate_text(100, 90)
    texts = {doc_id: generate_text(doc_id, 150) for doc_id in range(40)}
    # Synthetic text, deliberately corrupted for this test.
    low_quality_texts = {
        40: None,
        41: "spam " * 200,
        42: generate_text(42).upper().replace(" ", "!! "),
        43: generate_text(43).replace(" ", "### "),
    }
    duplicates = {44: texts[0], 45: f"{texts[1]} and more"}
    shared_passage_texts = {
        46: f"{generate_text(46)}({passage})",
        47: f"{generate_text(47)}[{passage}]",
        48: passage,
    }
    input_rows = [
        {
            "doc_id": doc_id,
            "text": text,
            "source": "web" if doc_id % 4 else None,
            "n_chars": text and len(text),
        }
        for doc_id, text in [
            *(texts | low_quality_texts | duplicates | shared_passage_texts).items(),
            (2, texts[2]),
        ]
    ]
    docs = with_conflicting_columns(
        documents(spark, input_rows), "kept", "spans", "size", "copies"
    )
    stage_outputs = []
    input_dtypes = docs.dtypes
    for _, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        docs = stored(stage(spark, docs, ""))
        stage_outputs.append(docs.collect())
    filtered, deduplicated, trimmed, mixed, encoded = stage_outputs

    assert sorted(row.doc_id for row in filtered) == sorted(
        [*texts, *duplicates, *shared_passage_texts, 2]
    )
    assert sorted(row.doc_id for row in deduplicated) == [*texts, *shared_passage_texts]
    expected_texts = texts | {
        46: f"{generate_text(46)}()",
        47: f"{generate_text(47)}[]",
    }
    assert {row.doc_id: row.text for row in trimmed} == expected_texts
    assert all(row.n_chars == len(row.text) for row in trimmed)
    assert_conflicting_columns_preserved(mixed)
    word_counts = Counter(row.source for row in mixed for _ in row.text.split())
    assert (
        abs(word_counts["web"] - 6200 / 3) <= 75
        and abs(word_counts[None] - 2 * 6200 / 3) <= 75
    )
    decode = Vocabulary.from_file().decode
    assert Counter(
        (row.doc_id, decode(np.array(row.ids))) for row in encoded
    ) == Counter((row.doc_id, expected_texts[row.doc_id]) for row in mixed)


def test_downstream_stages_handle_null_and_empty_text(spark):
    docs = documents(spark, [{"lang": None, "source": None}, "", generate_text(1)])
    assert [
        stage(spark, docs, "").count() for _, stage in corpus_pipeline.STAGES[1:]
    ] == [3, 3, 1, 3]


def test_handles_empty_corpus(spark, tmp_path):
    documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
