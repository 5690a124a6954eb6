"""Tests for the SHA-256 digests that jobs compute from operator output."""

import struct
from hashlib import sha256

import pytest

from tests.llm.support import documents, generate_text
from tests.support import collect_by_key
from tillmart.llm import queries

PASSAGE = generate_text(1)[:450]


def digest(data: bytes) -> str:
    return sha256(data).hexdigest()


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    path = tmp_path_factory.mktemp("corpus")
    documents(spark, [None, "Hello world", f"é{PASSAGE}-{PASSAGE}"]).write.parquet(
        str(path / "documents.parquet")
    )
    return str(path)


def test_repeated_passages_are_counted_in_bytes(spark, folder):
    result_df = queries.repeated_passages(spark, folder)
    assert collect_by_key(
        result_df, "doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"
    ) == {
        0: (0, 0, 0, digest(b"")),
        1: (11, 0, 0, digest(b"Hello world")),
        2: (903, 900, 2, digest("é-".encode())),
    }


def test_token_ids_are_hashed_as_little_endian_uint32(spark, folder):
    results = collect_by_key(
        queries.token_round_trip(spark, folder),
        "doc_id",
        "n_tokens",
        "ids_sha256",
        "decoded_sha256",
    )
    assert results[0] == (0, digest(b""), digest(b""))
    assert results[1] == (
        2,
        digest(struct.pack("<2I", 15496, 995)),
        digest(b"Hello world"),
    )
