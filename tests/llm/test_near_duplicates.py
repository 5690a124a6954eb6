"""Tests for near-duplicate grouping, checked against a brute-force pairwise comparison."""

import re
from itertools import combinations
from random import Random

import pytest

from tests.llm.support import (
    assert_conflicting_columns_preserved,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import get_sample_data_path
from tillmart.llm.near_duplicates import (
    MinHash,
    drop_near_duplicates,
    group_near_duplicates,
)
from tillmart.llm.queries import read_corpus_table


def shingles(text: str | None) -> set[tuple]:
    words = re.findall(
        r"[^ \t-\r]+", re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    )
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1)) if words}


def assert_matches_brute_force(rows: list) -> None:
    shingle_sets = [shingles(row.text) for row in rows]
    groups = [{i} for i in range(len(rows))]
    for a, b in combinations(range(len(rows)), 2):
        overlap = len(shingle_sets[a] & shingle_sets[b])
        if overlap and 100 * overlap >= 75 * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
        ):
            for member in (merged := groups[a] | groups[b]):
                groups[member] = merged
    for row, row_shingles, group in zip(rows, shingle_sets, groups):
        min_id = min(
            (
                rows[member].doc_id
                for member in group
                if rows[member].doc_id is not None
            ),
            default=None,
        )
        assert (row.n_shingles, row.component_id, row.kept) == (
            len(row_shingles),
            min_id,
            row.doc_id == min_id,
        )


def apply_random_edits(text: str, n_edits: int, rng: Random) -> str:
    words = text.split()
    for i in rng.sample(range(len(words)), n_edits):
        words[i] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


def test_sample_corpus_groups_match_brute_force(spark):
    docs = read_corpus_table(spark, get_sample_data_path("sf0.001"), "documents")
    assert_matches_brute_force(group_near_duplicates(docs).collect())


def test_handles_edge_cases_and_pairs_at_similarity_threshold(spark):
    """A 79-word prefix of a 104-word text has a Jaccard similarity of exactly 0.75; a 78-word prefix falls short."""
    words_a = generate_text(1, 104).split()
    words_b = generate_text(2, 104).split()
    long_text = generate_text(3, 40_000)
    texts = [
        " ".join(words) for words in (words_a, words_a[:79], words_b, words_b[:78])
    ] + [long_text, f"{long_text} and more"]
    texts += [
        None,
        None,
        "",
        " \n",
        "Two Words",
        "two\twords ",
        "two words more",
        "É",
        "é",
        "a\u00a0b",
        "a b",
    ]
    texts += [
        {"doc_id": None, "text": generate_text(4)},
        {"doc_id": None, "text": "A B"},
        *[{"doc_id": -1, "text": "é"}] * 2,
    ]
    rows = group_near_duplicates(
        with_conflicting_columns(documents(spark, texts), "kept")
    ).collect()
    assert len(rows) == len(texts)
    assert_matches_brute_force(rows)
    assert_conflicting_columns_preserved(rows)


def test_finds_all_duplicates_in_oversized_buckets(spark, as_if_huge):
    """Short LSH bands produce large buckets, where many matching pairs do not include the bucket's representative."""
    rng = Random(1)
    original = generate_text(5)
    passage = generate_text(6, 60)
    variants = [apply_random_edits(original, rng.randint(0, 5), rng) for _ in range(80)]
    edited_variants = [apply_random_edits(text, 1, rng) for text in variants[:40]]
    shared_passage_texts = [
        f"{passage} {generate_text(100 + i // 2, 30)} {i}" for i in range(60)
    ]
    sliding_windows = [
        " ".join(generate_text(7, 300).split()[start : start + 100])
        for start in range(0, 200, 10)
    ]
    texts = rng.sample(
        all_texts := variants
        + edited_variants
        + shared_passage_texts
        + sliding_windows,
        len(all_texts),
    )
    minhash = MinHash(bands=12, band_rows=1, crowd=8, block=16)
    assert_matches_brute_force(
        group_near_duplicates(documents(spark, texts), minhash).collect()
    )


def test_keeps_one_row_per_group_with_identical_rows(spark):
    rows = [{"doc_id": 5, "text": generate_text(1)}] * 3
    rows += [
        {"doc_id": 7, "text": f"{generate_text(1)} more"},
        {"doc_id": 5, "text": generate_text(2)},
    ]
    docs = with_conflicting_columns(documents(spark, rows), "kept")
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    expected = [(5, generate_text(seed), "theirs") for seed in (1, 2)]
    assert sorted(deduplicated_df.select("doc_id", "text", "kept").collect()) == sorted(
        expected
    )


def test_handles_empty_input_and_rejects_invalid_config(spark):
    assert group_near_duplicates(documents(spark, [])).collect() == []
    with pytest.raises(ValueError, match="percent"):
        MinHash(percent=0)
