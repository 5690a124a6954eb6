"""Text signals for the quality classifier: rates for its labelling functions, and hashed features for its scorer.

All signals are language-independent. Long texts are processed in chunks, with words and phrases
tracked across chunks, so every signal reflects the whole text.
"""

import unicodedata
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa

from tillmart.llm.arrays import (
    GOLDEN_GAMMA,
    PACK_SIZE,
    CharacterMap,
    SubstringHasher,
    sizes_to_offsets,
    to_code_points,
    hash_ngrams,
    mix64,
    batch_by_size,
    pieces,
    iter_values,
)

FEATURE_BITS = 14

# Each rate is the fraction of a text's words that have the corresponding flag.
RATES = (
    "symbol",
    "trailing",
    "letterless",
    "cluttered",
    "capitals",
    "exclaiming",
    "echo",
    "recent",
    "repeated_phrase",
)

_SPACE, _LOWER, _UPPER, _DIGIT, _PUNCTUATION, _EXCLAMATION, _SYMBOL = range(7)
_KIND_BITS = 3

# Characters that Unicode classifies as punctuation but that are rare in prose.
_SYMBOLS = "#%&*@\\_{}"

# A word is flagged "echo" if it repeats one of the last two words, and "recent" if one of the last 64.
_ECHO_WORDS, _RECENT_WORDS = 2, 64

# Smoothing term added to the word count when normalizing features, so that short texts are weak evidence.
_PRIOR_WORDS = 8

# Per-word record: length, hash, a bitmask of character classes, and the classes of the last two characters.
_SPELLING_DTYPE = np.dtype(
    [
        ("length", np.int64),
        ("hash", np.uint64),
        ("kinds", np.uint8),
        ("last", np.uint8),
        ("last_but_one", np.uint8),
    ],
    align=True,
)


class TextSignalExtractor:
    """Extracts quality signals from batches of texts."""

    def __init__(self) -> None:
        self._characters = CharacterMap(
            lambda character: ord(character.lower()[0]) << _KIND_BITS
            | _classify_character(character)
        )
        self._hasher = SubstringHasher(PACK_SIZE + 1)

    def rates(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's word count, and its ``RATES`` as a row."""
        counts = np.zeros((len(RATES) + 1, len(texts)))
        for words in self._words(texts):
            for row, mask in zip(counts, (slice(None), *words.flags())):
                row += np.bincount(words.texts[mask], minlength=len(texts))
        return counts[0], (counts[1:] / np.maximum(counts[0], 1)).T

    def features(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the texts' sparse feature vectors in CSR format: row offsets, feature indices and values."""
        word_counts = np.zeros(len(texts))
        keys = [np.empty(0, np.int64)]
        counts = [np.empty(0)]
        for words in self._words(texts):
            word_counts += np.bincount(words.texts, minlength=len(texts))
            unique = np.unique_counts(
                words.texts << FEATURE_BITS | np.stack(words.features())
            )
            keys.append(unique.values)
            counts.append(unique.counts)
        keys, inverse = np.unique(np.concatenate(keys), return_inverse=True)
        text_indices, feature_indices = np.divmod(keys, 1 << FEATURE_BITS)
        values = np.bincount(inverse, np.concatenate(counts)) / (
            word_counts[text_indices] + _PRIOR_WORDS
        )
        return (
            sizes_to_offsets(np.bincount(text_indices, minlength=len(texts))),
            feature_indices,
            values,
        )

    def dot(
        self, texts: pa.Array, weights: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's word count, and the dot product of its feature vector with ``weights``."""
        word_counts, totals = np.zeros((2, len(texts)))
        for words in self._words(texts):
            word_counts += np.bincount(words.texts, minlength=len(texts))
            totals += np.bincount(
                words.texts, sum(map(weights.take, words.features())), len(texts)
            )
        return word_counts, totals / (word_counts + _PRIOR_WORDS)

    def _words(self, texts: pa.Array) -> Iterator["_Words"]:
        for batch in batch_by_size(
            enumerate(iter_values(texts)), lambda item: len(item[1]) + 1, PACK_SIZE
        ):
            rows, batch_texts = zip(*batch)
            if len(batch_texts[0]) > PACK_SIZE:
                yield from self._words_of_long_text(rows[0], batch_texts[0])
            else:
                yield self._words_of_short_texts(rows, batch_texts)

    def _words_of_short_texts(
        self, rows: Sequence[int], texts: Sequence[str]
    ) -> "_Words":
        starts, spellings = self._spell(" ".join(texts))
        offsets = sizes_to_offsets([len(text) + 1 for text in texts])
        text_indices = np.repeat(
            np.array(rows, np.int64), np.diff(np.searchsorted(starts, offsets))
        )
        salted_hashes = (
            mix64(spellings["hash"]) + text_indices.view(np.uint64) * GOLDEN_GAMMA
        )
        return _Words(
            text_indices,
            spellings,
            _compute_repeat_gaps(salted_hashes),
            _compute_repeat_gaps(hash_ngrams(salted_hashes, 3)),
        )

    def _words_of_long_text(self, row: int, text: str) -> Iterator["_Words"]:
        word_tracker = _GapTracker()
        phrase_tracker = _GapTracker()
        window = np.empty(0, np.uint64)
        for spellings in self._spell_in_pieces(text):
            hashes = mix64(spellings["hash"])
            window = np.concatenate((window[-2:], hashes))
            yield _Words(
                np.full(len(hashes), row),
                spellings,
                word_tracker.gaps(hashes),
                phrase_tracker.gaps(hash_ngrams(window, 3)),
            )

    def _spell(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's start offset and its ``_SPELLING_DTYPE`` record."""
        characters = self._characters(to_code_points(text + " "))
        char_classes = characters.astype(np.uint8) & (1 << _KIND_BITS) - 1
        boundaries = np.flatnonzero(np.diff(char_classes != _SPACE, prepend=False))
        starts, stops = boundaries[::2], boundaries[1::2]
        spellings = np.empty(len(starts), _SPELLING_DTYPE)
        spellings["length"] = stops - starts
        spellings["hash"] = self._hasher(
            characters.view(np.uint32) >> _KIND_BITS, starts, stops
        )
        spellings["kinds"] = np.bitwise_or.reduceat(np.uint8(1) << char_classes, starts)
        spellings["last"], spellings["last_but_one"] = (
            char_classes[stops - 1],
            char_classes[stops - 2],
        )
        return starts, spellings

    def _spell_in_pieces(self, text: str) -> Iterator[np.ndarray]:
        """Yield the records of the words that end in each chunk. A split word is carried over to the next chunk."""
        partial_word = np.empty(0, _SPELLING_DTYPE)
        for offset, chunk in pieces(text, PACK_SIZE):
            _, spellings = self._spell(chunk)
            if len(partial_word):
                word = spellings[:1]
                word["hash"] = self._hasher.joined(
                    partial_word["hash"], partial_word["length"].item(), word["hash"]
                )
                word["last_but_one"] = np.where(
                    word["length"] == 1, partial_word["last"], word["last_but_one"]
                )
                word["kinds"] |= partial_word["kinds"]
                word["length"] += partial_word["length"]
            stop = offset + len(chunk)
            ends_mid_word = stop < len(text) and not (
                text[stop - 1].isspace() or text[stop].isspace()
            )
            complete_words, partial_word = np.split(
                spellings, [len(spellings) - ends_mid_word]
            )
            yield complete_words


class _GapTracker:
    """Incremental ``_compute_repeat_gaps`` for a chunked sequence. Tracks the last position of each value."""

    def __init__(self) -> None:
        self._length = 0
        # Sorted values and their positions, oldest first. Only similar-sized tables are merged, to limit copying.
        self._tables: list[tuple[np.ndarray, np.ndarray]] = []

    def gaps(self, hashes: np.ndarray) -> np.ndarray:
        gaps = _compute_repeat_gaps(hashes)
        positions = self._length + np.arange(len(hashes))
        for seen_hashes, last_positions in reversed(self._tables):
            unmatched = np.flatnonzero(gaps == 0)
            indices = np.searchsorted(seen_hashes, hashes[unmatched]).clip(
                max=len(seen_hashes) - 1
            )
            gaps[unmatched] = np.where(
                seen_hashes[indices] == hashes[unmatched],
                positions[unmatched] - last_positions[indices],
                0,
            )
        self._length += len(hashes)
        if len(hashes):
            self._remember(hashes, positions)
        return gaps

    def _remember(self, hashes: np.ndarray, positions: np.ndarray) -> None:
        while self._tables and len(self._tables[-1][0]) <= 2 * len(hashes):
            hashes, positions = map(
                np.concatenate, zip(self._tables.pop(), (hashes, positions))
            )
        unique_hashes, latest_indices = np.unique(hashes[::-1], return_index=True)
        self._tables.append((unique_hashes, positions[::-1][latest_indices]))


class _Words:
    """The words of several short texts, or of one chunk of a long text. ``texts`` holds each word's text index."""

    def __init__(
        self,
        text_indices: np.ndarray,
        spellings: np.ndarray,
        word_gaps: np.ndarray,
        phrase_gaps: np.ndarray,
    ) -> None:
        self.texts = text_indices
        self._lengths = spellings["length"]
        self._hashes = mix64(spellings["hash"])
        self._kinds = spellings["kinds"]
        self._last = spellings["last"]
        self._last_but_one = spellings["last_but_one"]
        self._word_gaps = word_gaps
        # A phrase (trigram) is counted at its third word, so the first two words have no phrase gap.
        self._phrase_gaps = np.pad(
            phrase_gaps, (len(text_indices) - len(phrase_gaps), 0)
        )

    def flags(self) -> list[np.ndarray]:
        """Return a boolean mask of the matching words for each of ``RATES``."""
        flags = {
            "symbol": self._has(_SYMBOL),
            "trailing": (self._last >= _PUNCTUATION)
            & (self._last_but_one >= _PUNCTUATION),
            "letterless": ~self._has(_LOWER, _UPPER),
            "cluttered": self._has(_DIGIT, _EXCLAMATION, _SYMBOL),
            "capitals": self._has(_UPPER) & ~self._has(_LOWER) & (self._lengths > 2),
            "exclaiming": self._has(_EXCLAMATION),
            "echo": (self._word_gaps > 0) & (self._word_gaps <= _ECHO_WORDS),
            "recent": (self._word_gaps > 0) & (self._word_gaps <= _RECENT_WORDS),
            "repeated_phrase": self._phrase_gaps > 0,
        }
        return [flags[name] for name in RATES]

    def features(self) -> list[np.ndarray]:
        """Return hashed feature indices for each word's identity, shape, length, and word and phrase repeat gaps."""
        shapes = (
            self._kinds.astype(np.int64) << 8 | self._last << 4 | self._last_but_one
        )
        magnitudes = (
            np.frexp(values)[1]
            for values in (self._lengths, self._word_gaps, self._phrase_gaps)
        )
        return [
            (
                mix64(values.astype(np.uint64) + np.uint64(namespace << 32))
                >> 64 - FEATURE_BITS
            ).view(np.int64)
            for namespace, values in enumerate((self._hashes, shapes, *magnitudes))
        ]

    def _has(self, *char_classes: int) -> np.ndarray:
        return self._kinds & sum(1 << char_class for char_class in char_classes) > 0


def _classify_character(character: str) -> int:
    if character.isspace():
        return _SPACE
    if character == "!":
        return _EXCLAMATION
    if character in _SYMBOLS:
        return _SYMBOL
    letter_class = _UPPER if character.isupper() else _LOWER
    return {"L": letter_class, "M": letter_class, "N": _DIGIT, "P": _PUNCTUATION}.get(
        unicodedata.category(character)[0], _SYMBOL
    )


def _compute_repeat_gaps(hashes: np.ndarray) -> np.ndarray:
    """Return each value's distance from its previous occurrence, or 0 for a first occurrence."""
    index_bits = len(hashes).bit_length()
    sorted_keys = np.sort(
        hashes.view(np.int64) >> index_bits << index_bits | np.arange(len(hashes))
    )
    repeats = np.flatnonzero((sorted_keys[1:] ^ sorted_keys[:-1]) >> index_bits == 0)
    gaps = np.zeros(len(hashes), np.int64)
    gaps[sorted_keys[repeats + 1] & (1 << index_bits) - 1] = (
        sorted_keys[repeats + 1] - sorted_keys[repeats]
    )
    return gaps
