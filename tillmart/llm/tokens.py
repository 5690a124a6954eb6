"""BPE encoding and decoding of a corpus, with long texts split and merged as a binary tree."""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillmart.llm.arrays import to_list_array, split_list_array, iter_values
from tillmart.llm.frames import (
    make_arrow_udf,
    broadcast_model,
    stored,
    text_digest,
    text_or_empty,
    with_lookup_columns,
)
from tillmart.llm.vocabulary import Vocabulary
from tillmart.session import shuffle_partitions

# Each shuffle groups the leaves of subtrees this many levels deep, and one task merges each group.
_LEVELS_PER_SHUFFLE = 6


class Tokenizer:
    """Encodes and decodes columns with a broadcast vocabulary, which each worker deserializes once."""

    def __init__(self, spark: SparkSession, vocabulary: Vocabulary) -> None:
        broadcast_vocab = broadcast_model(spark, vocabulary)
        self._encode = make_arrow_udf(partial(_encode, broadcast_vocab), "array<int>")
        self._concatenate = make_arrow_udf(
            partial(_concatenate, broadcast_vocab), "array<int>"
        )
        self._decode = make_arrow_udf(partial(_decode, broadcast_vocab), "string")

    def encode(self, docs: DataFrame, leaf_bytes: int = 1 << 15) -> DataFrame:
        """Add an ``ids`` column with each text's token ids. A null or empty text gets an empty array.

        A text longer than ``leaf_bytes`` is halved, at any character, until its chunks are about that size.
        Separate tasks encode the chunks, which are merged pairwise into exactly the ids of the whole
        text. Long texts are deduplicated before encoding. Shorter texts are encoded without a shuffle.
        """
        text = text_or_empty()
        num_bytes = F.octet_length(text)
        short_docs = docs.filter(num_bytes <= leaf_bytes).withColumn(
            "ids", self._encode(text)
        )
        levels = _count_split_levels(
            docs.agg(F.max(num_bytes)).first()[0] or 0, leaf_bytes
        )
        if not levels:
            return short_docs
        long_docs = docs.filter(num_bytes > leaf_bytes)
        split_udf = make_arrow_udf(
            partial(_split_into_leaves, leaf_bytes), "array<string>"
        )
        chunks = (
            long_docs.select(text_digest().alias("digest"), text.alias("text"))
            .dropDuplicates(["digest"])
            .select("digest", F.posexplode(split_udf("text")).alias("place", "leaf"))
            .repartition(shuffle_partitions(docs.sparkSession), "digest", "place")
            .select("digest", "place", self._encode("leaf").alias("ids"))
        )
        for _ in range(0, levels, _LEVELS_PER_SHUFFLE):
            chunks = (
                chunks.groupBy(
                    "digest", F.shiftright("place", _LEVELS_PER_SHUFFLE).alias("parent")
                )
                .agg(
                    F.sort_array(F.collect_list(F.struct("place", "ids"))).alias(
                        "parts"
                    )
                )
                .select(
                    "digest",
                    F.col("parent").alias("place"),
                    self._concatenate("parts.ids").alias("ids"),
                )
            )
        encoded = stored(chunks.select("digest", "ids"))
        return short_docs.union(
            with_lookup_columns(
                long_docs, text_digest(), encoded, lambda lookup: {"ids": lookup.ids}
            )
        )

    def decode(self, ids: Column | str) -> Column:
        """Decode each array of ids to text, including special tokens. Null arrays and null ids produce no text."""
        return self._decode(ids)


def _count_split_levels(num_bytes: int, leaf_bytes: int) -> int:
    """Return how many times a text of ``num_bytes`` must be halved to fit in ``leaf_bytes``."""
    return (max(num_bytes - 1, 0) // leaf_bytes).bit_length()


def _split_into_leaves(leaf_bytes: int, texts: pa.Array) -> pa.Array:
    def split_text(text: str) -> list[str]:
        levels = _count_split_levels(len(text.encode()), leaf_bytes)
        offsets = [leaf * len(text) >> levels for leaf in range((1 << levels) + 1)]
        return [text[start:stop] for start, stop in zip(offsets, offsets[1:])]

    return pa.array(
        map(split_text, iter_values(texts)), pa.list_(pa.string()), size=len(texts)
    )


def _encode(shared: Broadcast, texts: pa.Array) -> pa.Array:
    return to_list_array(
        [shared.value.encode(text) for text in iter_values(texts)], np.int32
    )


def _concatenate(shared: Broadcast, groups: pa.Array) -> pa.Array:
    return to_list_array(
        [
            shared.value.concatenate(split_list_array(chunks.values))
            for chunks in groups
        ],
        np.int32,
    )


def _decode(shared: Broadcast, ids: pa.Array) -> pa.Array:
    return pa.array(
        map(shared.value.decode, split_list_array(ids)), pa.string(), size=len(ids)
    )
