"""Test BPE encoding and decoding against the tokenizers library."""

import os
from functools import cache
from itertools import pairwise

import numpy as np
import pytest
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    assert_conflicting_columns_preserved,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tillmart.llm.tokens import Tokenizer
from tillmart.llm.vocabulary import DEFAULT_FILE, Vocabulary

FRAGMENTS = [*"a \n \x1c'!=0é語😀", "ab", "the", "'s", "'ll", "<|endoftext|>"]
runs = st.builds(
    str.__mul__, st.sampled_from(FRAGMENTS), st.sampled_from([1, 1, 2, 3, 65, 700])
)
edge_case_texts = st.lists(runs).map("".join)


@cache
def load_vocabulary() -> Vocabulary:
    return Vocabulary.from_file()


@cache
def load_reference_tokenizer() -> tokenizers.Tokenizer:
    return tokenizers.Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)
    )


def encode_with_reference(text: str | None) -> list[int]:
    return load_reference_tokenizer().encode(text or "", add_special_tokens=False).ids


@settings(deadline=None, database=None, max_examples=200)
@given(edge_case_texts, st.lists(st.floats(0, 1), max_size=7))
def test_chunked_encoding_matches_full_text_encoding(text, split_fractions):
    offsets = [
        0,
        *sorted(int(fraction * len(text)) for fraction in split_fractions),
        len(text),
    ]
    ids = load_vocabulary().concatenate(
        [
            load_vocabulary().encode(text[start:stop])
            for start, stop in pairwise(offsets)
        ]
    )
    assert ids.tolist() == encode_with_reference(text)
    assert load_vocabulary().decode(ids) == text


def test_encodes_over_a_million_consecutive_newlines():
    assert load_vocabulary().encode(
        "\n" * 1_200_001 + "a"
    ).tolist() == encode_with_reference("\n\n") * 600_000 + encode_with_reference("\na")


def test_decoding_random_ids_matches_reference():
    ids = np.random.default_rng(0).integers(0, [300, 50_300], (500, 2)).ravel()
    assert load_vocabulary().decode(ids) == load_reference_tokenizer().decode(
        ids.tolist(), skip_special_tokens=False
    )


def test_rejects_non_byte_level_model():
    with pytest.raises(ValueError, match="byte-level"):
        Vocabulary.from_file(
            os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
        )


def test_long_texts_are_reassembled_across_multiple_shuffles(spark, as_if_huge):
    texts = [
        None,
        "",
        "short",
        generate_text(1, 5000),
        "a" * 9001,
        "😀語" * 500,
        generate_text(2).replace(" ", ""),
    ]
    texts += ["x<|endoftext|>" * 99, *[{"doc_id": None, "text": generate_text(3)}] * 2]
    tokenizer = Tokenizer(spark, load_vocabulary())
    encoded_df = tokenizer.encode(
        with_conflicting_columns(documents(spark, texts), "ids"), leaf_bytes=100
    )
    rows = encoded_df.withColumn("decoded", tokenizer.decode("ids")).collect()
    assert len(rows) == len(texts)
    assert all(
        (row.ids, row.decoded) == (encode_with_reference(row.text), row.text or "")
        for row in rows
    )
    assert_conflicting_columns_preserved(rows)
    assert tokenizer.encode(documents(spark, [])).collect() == []
