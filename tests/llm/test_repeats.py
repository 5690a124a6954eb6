"""Tests for suffix arrays and repeated-passage removal, checked against brute force."""

from collections import Counter
from itertools import groupby
from os.path import commonprefix
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    assert_conflicting_columns_preserved,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tillmart.llm.repeats import find_repeats
from tillmart.llm.suffix_arrays import build_lcp_array, merge_runs, build_suffix_array

chunks = st.lists(st.sampled_from([0, 1, 255]), min_size=1, max_size=6).map(bytes)
repetitive_bytes = st.lists(
    st.builds(bytes.__mul__, chunks, st.integers(1, 20)), min_size=1, max_size=8
).map(b"".join)


@settings(deadline=None, database=None, max_examples=300)
@given(repetitive_bytes, st.sampled_from([1, 7, 20, 1000]))
def test_suffix_and_lcp_arrays_match_brute_force(data, depth):
    suffix_array = build_suffix_array(data, depth)
    assert sorted(suffix_array) == list(range(len(data)))
    prefixes = [data[start : start + depth] for start in suffix_array]
    padded = [prefix.ljust(depth, b"\0") for prefix in prefixes]
    assert padded == sorted(padded)
    adjacent_pairs = zip([b"", *prefixes], prefixes)
    assert list(build_lcp_array(data, suffix_array, depth)) == [
        len(commonprefix(pair)) for pair in adjacent_pairs
    ]


def test_merge_runs_deduplicates_keys_and_reports_all_duplicates():
    keys = np.array([b"a", b"c", b"e", b"b", b"c", b"c", b"e", b"f"])
    merged, duplicate_indices = merge_runs(
        keys, [np.arange(3), np.arange(3, 5), np.arange(5, 8)]
    )
    assert b"".join(keys[merged]) == b"abcef"
    assert list(duplicate_indices) == [1, 2, 4, 5, 6]


def assert_matches_brute_force(rows: list, length: int) -> None:
    texts = [(row.text or "").encode() for row in rows]
    counts = Counter(
        text[i : i + length] for text in texts for i in range(len(text) - length + 1)
    )
    for row, text in zip(rows, texts):
        removed_mask = np.zeros(len(text), bool)
        for i in range(len(text) - length + 1):
            removed_mask[i : i + length] |= counts[text[i : i + length]] > 1
        runs = [
            list(offsets)
            for is_removed, offsets in groupby(
                range(len(text)), removed_mask.__getitem__
            )
            if is_removed
        ]
        assert row.spans == [(run[0], run[-1] + 1) for run in runs]
        assert row.kept_bytes == bytes(
            byte for byte, is_removed in zip(text, removed_mask) if not is_removed
        )


def test_handles_edge_cases_at_default_min_length(spark):
    passage = generate_text(1)[:400]
    short_passage = generate_text(2)[:399]
    texts = [
        None,
        "",
        f"a{passage}b",
        f"c{passage}d",
        f"a{short_passage}b",
        f"c{short_passage}d",
        short_passage,
        short_passage,
        "x" * 400,
        "y" * 401,
    ]
    texts += [
        f"{generate_text(3)} {generate_text(4)} {generate_text(3)}",
        f"{generate_text(5, 50_000)} {passage}",
    ]
    texts += [generate_text(6)[:200], generate_text(6)[200:], generate_text(6)[:500]]
    texts += [{"doc_id": None, "text": generate_text(7)}] * 2 + [
        {"doc_id": 2, "text": generate_text(8)}
    ]
    rows = find_repeats(
        with_conflicting_columns(documents(spark, texts), "spans")
    ).collect()
    assert len(rows) == len(texts)
    assert_matches_brute_force(rows, 400)
    assert_conflicting_columns_preserved(rows)


def test_handles_small_shards_and_skewed_anchors(spark, as_if_huge):
    """Most texts share a passage that only reaches the minimum length if the adjacent characters also match."""
    rng, passage = Random(1), generate_text(9)[:24]

    def generate_padding() -> str:
        return "".join(rng.choices("ab\0é", k=rng.randrange(30)))

    texts = [
        f"{generate_padding()}{passage}{generate_padding()}" for _ in range(120)
    ] + ["ab" * 300, "ba" * 15, generate_text(10, 200)]
    rows = find_repeats(
        documents(spark, texts), 30, shard_bytes=200, runs_per_merge=6
    ).collect()
    assert 0 < sum(not row.spans for row in rows) < len(texts) - 10
    assert_matches_brute_force(rows, 30)


@pytest.mark.parametrize(
    ("length", "shard_bytes", "size", "passage", "places"),
    [
        (400, 1 << 18, 300_000, 1000, [280_000, 261_500]),
        (30, 200, 900, 30, [170, 171, 185, 342, 870]),
    ],
)
def test_finds_repeats_across_chunks_of_one_document(
    spark, length, shard_bytes, size, passage, places
):
    """Each text repeats its prefix once, near a chunk boundary or well past it. The last text has no repeats."""
    *base_texts, unique_text = (
        Random(seed).randbytes(size // 2).hex() for seed in range(len(places) + 1)
    )
    texts = [
        text[:offset] + text[:passage] + text[offset + passage :]
        for text, offset in zip(base_texts, places)
    ]
    rows = (
        find_repeats(
            documents(spark, [*texts, unique_text]), length, shard_bytes=shard_bytes
        )
        .orderBy("doc_id")
        .collect()
    )
    assert [len(row.spans) for row in rows] == [2] * len(places) + [0]
    assert_matches_brute_force(rows, length)


def test_splitting_multibyte_character_leaves_valid_text(spark):
    """The two accented letters share the same leading UTF-8 byte."""
    rows = (
        find_repeats(documents(spark, ["1 repeated é.", "2 repeated è."]), 8)
        .orderBy("doc_id")
        .collect()
    )
    assert [(row.kept_bytes, row.kept_text) for row in rows] == [
        (b"1\xa9.", "1."),
        (b"2\xa8.", "2."),
    ]


def test_handles_empty_input_and_rejects_invalid_config(spark):
    assert find_repeats(documents(spark, [])).collect() == []
    with pytest.raises(ValueError, match="shard_bytes"):
        find_repeats(documents(spark, []), shard_bytes=500)
