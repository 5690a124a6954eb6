"""Language identification with bit-sliced Bloom filters of character n-grams.

Each language has a Bloom filter of its typical n-grams. The filters share their hash functions and
are stored slot by slot, one bit per language, so the AND of an n-gram's slots is a bitmask of all
languages that contain it. A text is assigned the language with the most hits, corrected for false positives.
"""

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillmart.llm.arrays import (
    GOLDEN_GAMMA,
    PACK_SIZE,
    CharacterMap,
    sizes_to_offsets,
    to_code_points,
    hash_ngrams,
    mix64,
    batch_by_size,
    pieces,
    to_struct_array,
    iter_values,
)
from tillmart.llm.frames import (
    make_arrow_udf,
    broadcast_model,
    joined,
    stored,
    text_or_empty,
    with_derived_columns,
)

UNDETERMINED = "und"

# Bounds the broadcast size: at the maximum slot count, the filters for this many languages take 64 MB.
MAX_LANGUAGES = 256

# All slot indices for an n-gram are derived from a single 64-bit hash.
_HASHES, _MAX_SLOT_BITS = 3, 21

# A task flushes its partial counts once it has buffered this many.
_MAX_BUFFERED_COUNTS = 1 << 21

_BLANK = 0


@dataclass(frozen=True)
class NgramConfig:
    """Criteria for adding n-grams of letters and word boundaries to a language's filter of ``2 ** slot_bits`` slots.

    An n-gram's relative frequency must be at least ``min_share``, which caps a filter at ``1 / min_share`` n-grams.
    It must also be at least ``min_ratio`` times that in any other language, which filters out noise from
    foreign quotations and mislabelled documents.
    """

    lengths: tuple[int, ...] = (2, 4)
    min_share: float = 2e-6
    min_ratio: float = 0.2
    slot_bits: int = 20

    def slots(self, grams: np.ndarray) -> list[np.ndarray]:
        hashes = mix64(grams).view(np.int64)
        return [
            hashes >> hash_index * self.slot_bits & (1 << self.slot_bits) - 1
            for hash_index in range(_HASHES)
        ]


@dataclass(frozen=True, eq=False)
class LanguageFilters:
    """Bit-sliced Bloom filters for ``languages``, which are sorted by descending amount of training text.

    ``masks[byte, slot]`` holds one bit for each of eight languages.
    """

    profile: NgramConfig
    languages: list[str]
    masks: np.ndarray
    false_positive_rates: np.ndarray

    def shares(self, texts: pa.Array) -> np.ndarray:
        """Estimate the fraction of each text's n-grams contained in each language's filter."""
        bit_table = np.unpackbits(
            np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
        ).astype(float)
        hits = np.zeros((len(texts), len(self.masks), 8))
        totals = np.zeros((len(texts), 1))
        for row_indices, sizes, grams in _iter_ngram_batches(
            texts, self.profile.lengths
        ):
            slots, bin_offsets = self.profile.slots(grams), np.repeat(
                np.arange(len(row_indices)) << 8, sizes
            )
            np.add.at(totals[:, 0], row_indices, sizes)
            for byte_index, masks in enumerate(self.masks):
                hit_masks = np.bitwise_and.reduce([masks.take(slot) for slot in slots])
                # Build a histogram of the masks first to get the popcounts of eight languages in one pass.
                mask_counts = np.bincount(
                    bin_offsets | hit_masks, minlength=len(row_indices) << 8
                ).reshape(-1, 256)
                np.add.at(hits[:, byte_index], row_indices, mask_counts @ bit_table)
        hit_rates = hits.reshape(len(texts), -1)[:, : len(self.languages)] / np.maximum(
            totals, 1
        )
        return np.maximum(hit_rates - self.false_positive_rates, 0) / np.maximum(
            1 - self.false_positive_rates, 1e-9
        )


def train_language_filters(
    docs: DataFrame, profile: NgramConfig = NgramConfig()
) -> LanguageFilters:
    """Count n-grams over the full text of documents with a non-null ``lang`` and build a Bloom filter per language."""
    if not 3 <= profile.slot_bits <= _MAX_SLOT_BITS:
        raise ValueError(f"slot_bits must lie between 3 and {_MAX_SLOT_BITS}")
    labelled_df = docs.filter(F.col("lang").isNotNull()).select(
        F.col("lang").cast("string"), text_or_empty().alias("text")
    )
    counts_df = labelled_df.mapInArrow(
        partial(_count_ngrams, profile), "lang string, gram long, count long"
    )
    counts_df = stored(
        counts_df.groupBy("lang", "gram").agg(F.sum("count").alias("count"))
    )
    totals_df = stored(counts_df.groupBy("lang").agg(F.sum("count").alias("total")))
    if totals_df.count() > MAX_LANGUAGES:
        raise ValueError(f"the filters hold at most {MAX_LANGUAGES} languages")
    relative_frequency = F.col("count") / F.col("total")
    selected_ngrams_df = (
        joined(counts_df, totals_df, "lang")
        .filter(relative_frequency >= profile.min_share)
        .withColumn(
            "highest", F.max(relative_frequency).over(Window.partitionBy("gram"))
        )
        .filter(relative_frequency >= profile.min_ratio * F.col("highest"))
        .groupBy("lang", "total")
        .agg(F.collect_list("gram").alias("grams"))
    )
    build_filters_udf = make_arrow_udf(partial(_build_filters, profile), "binary")
    filter_rows = sorted(
        selected_ngrams_df.select(
            -F.col("total"), "lang", build_filters_udf("grams").alias("bits")
        ).collect()
    )
    masks = np.zeros((len(filter_rows) // 8 + 1, 1 << profile.slot_bits), np.uint8)
    false_positive_rates = np.zeros(len(filter_rows))
    for lang_index, row in enumerate(filter_rows):
        bits = np.unpackbits(np.frombuffer(row.bits, np.uint8))
        masks[lang_index // 8] |= bits << lang_index % 8
        false_positive_rates[lang_index] = bits.mean() ** _HASHES
    return LanguageFilters(
        profile, [row.lang for row in filter_rows], masks, false_positive_rates
    )


def identify_languages(docs: DataFrame, filters: LanguageFilters) -> DataFrame:
    """Add ``lang_pred`` and ``score``, the fraction of the full text's n-grams that are typical of that language.

    Only the ``text`` column is read. Ties go to the language with more training text. A text with no letters
    gets ``und`` with a score of 0, as does every text if ``filters`` contains no languages.
    """
    broadcast_filters = broadcast_model(docs.sparkSession, filters)
    predict_udf = make_arrow_udf(
        lambda texts: _predict_languages(broadcast_filters.value, texts),
        "lang string, score double",
    )
    return with_derived_columns(
        docs,
        predict_udf(text_or_empty()),
        lambda prediction: {"lang_pred": prediction.lang, "score": prediction.score},
    )


def _predict_languages(filters: LanguageFilters, texts: pa.Array) -> pa.Array:
    has_letter = np.array(
        [any(map(str.isalpha, text)) for text in iter_values(texts)], bool
    )
    scores = np.where(has_letter[:, None], filters.shares(texts), -1)
    scores = np.column_stack((scores, np.zeros(len(texts))))
    labels = pa.array([*filters.languages, UNDETERMINED])
    return to_struct_array(
        lang=labels.take(scores.argmax(axis=1)), score=np.minimum(scores.max(axis=1), 1)
    )


def _iter_ngram_batches(
    texts: pa.Array, lengths: tuple[int, ...]
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield batches of (row index per text chunk, n-gram count per chunk, hashed n-grams).

    Letters are lowercased and all other characters become blanks, which may only start or end an n-gram.
    """
    character_map = CharacterMap(_normalize_character)
    overlap = max(lengths) - 1
    padded_texts = (f" {text}{' ' * overlap}" for text in iter_values(texts))
    indexed_chunks = (
        (row_index, chunk)
        for row_index, text in enumerate(padded_texts)
        for _, chunk in pieces(text, PACK_SIZE // 4, overlap)
    )
    for batch in batch_by_size(
        indexed_chunks, lambda item: len(item[1]) + 64, PACK_SIZE // 4
    ):
        row_indices, chunks = zip(*batch)
        characters = character_map(to_code_points("".join(chunks))).view(np.uint32)
        offsets = sizes_to_offsets([len(chunk) for chunk in chunks])
        is_letter = characters != _BLANK
        num_starts = len(characters) - overlap
        character_hashes = characters * GOLDEN_GAMMA
        in_chunk = np.ones(len(characters), bool)
        in_chunk[offsets[1:, None] - np.arange(1, overlap + 1)] = False
        for length in lengths:
            is_valid_start = in_chunk[:num_starts] & (
                is_letter[:num_starts] | is_letter[min(length - 1, 1) :][:num_starts]
            )
            for inner_offset in range(1, length - 1):
                is_valid_start &= is_letter[inner_offset : inner_offset + num_starts]
            starts = np.flatnonzero(is_valid_start)
            grams = hash_ngrams(character_hashes, length)[starts] + np.uint64(length)
            yield np.array(row_indices), np.diff(
                np.searchsorted(starts, offsets)
            ), grams


def _normalize_character(character: str) -> int:
    return (
        ord(character.lower()[0])
        if unicodedata.category(character)[0] in "LM"
        else _BLANK
    )


def _count_ngrams(
    profile: NgramConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def iter_partial_counts() -> Iterator[pa.Table]:
        for batch in batches:
            for lang in batch["lang"].unique():
                for _, _, grams in _iter_ngram_batches(
                    batch["text"].filter(pc.equal(batch["lang"], lang)), profile.lengths
                ):
                    grams, counts = np.unique_counts(grams.view(np.int64))
                    yield pa.table(
                        {
                            "lang": pa.repeat(lang, len(grams)),
                            "gram": grams,
                            "count": counts,
                        }
                    )

    for buffered_tables in batch_by_size(
        iter_partial_counts(), len, _MAX_BUFFERED_COUNTS
    ):
        aggregated = (
            pa.concat_tables(buffered_tables)
            .group_by(["lang", "gram"], use_threads=False)
            .aggregate([("count", "sum")])
        )
        yield from aggregated.rename_columns({"count_sum": "count"}).select(
            ["lang", "gram", "count"]
        ).to_batches()


def _build_filters(profile: NgramConfig, grams: pa.Array) -> pa.Array:
    def build_filter(language_grams: pa.ListScalar) -> bytes:
        bits = np.zeros(1 << profile.slot_bits, bool)
        bits[
            np.concatenate(
                profile.slots(language_grams.values.to_numpy().view(np.uint64))
            )
        ] = True
        return np.packbits(bits).tobytes()

    return pa.array(
        [build_filter(language_grams) for language_grams in grams], pa.binary()
    )
