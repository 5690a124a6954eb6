"""A byte-level BPE vocabulary: encoding a chunk of text, merging two encodings, and decoding."""

import json
import os
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken

DEFAULT_FILE = "byte_bpe_50k.json"

# Pre-tokenization regex for byte-level tokenizers. Possessive quantifiers avoid backtracking on long runs.
_PRETOKENIZE_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|(?:\s{64}(?=\s\s))*+\s+(?!\S)|\s"

# Bytes that a vocabulary file stores as is. The others map to code points from 256 on, in order.
_PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))

# A split can shift word boundaries within four characters of it. This many tokens span at least eight characters.
_MARGIN = 32


class Vocabulary:
    """A byte-level BPE model loaded from a ``tokenizers`` JSON file. Produces the same ids as that library."""

    def __init__(self, config: dict) -> None:
        _validate_byte_level_bpe(config)
        non_printable = [byte for byte in range(256) if byte not in _PRINTABLE_BYTES]
        to_latin = dict(enumerate(non_printable, 256))
        added_tokens = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        ranks = {
            token.translate(to_latin).encode("latin-1"): rank
            for token, rank in config["model"]["vocab"].items()
            if token not in added_tokens
        }
        self._encoder = tiktoken.Encoding(
            "byte_bpe",
            pat_str=_PRETOKENIZE_PATTERN,
            mergeable_ranks=ranks,
            special_tokens=added_tokens,
        )
        id_to_bytes = {rank: token for token, rank in ranks.items()} | {
            rank: token.encode() for token, rank in added_tokens.items()
        }
        tokens = [id_to_bytes.get(rank, b"") for rank in range(max(id_to_bytes) + 1)]
        self._tokens = pa.array(tokens, pa.large_binary())
        self._starts_character = [
            not b"\x80" <= token[:1] <= b"\xbf" for token in tokens
        ]
        self._margin = max(
            [_MARGIN, *(2 * len(token.encode()) for token in added_tokens)]
        )

    @classmethod
    def from_file(cls, path: str | None = None) -> "Vocabulary":
        """Load a vocabulary from ``path``, which defaults to ``DEFAULT_FILE`` in the TOKENIZER_DIR directory."""
        return cls(
            json.loads(
                Path(
                    path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)
                ).read_bytes()
            )
        )

    def encode(self, text: str) -> np.ndarray:
        """Encode text to token ids. Special tokens in the text get their own ids; none are added."""
        return self._encoder.encode_to_numpy(text, allowed_special="all").view(np.int32)

    def decode(self, ids: np.ndarray) -> str:
        """Decode token ids to text. Unknown ids are skipped, and invalid UTF-8 is replaced with U+FFFD."""
        tokens = self._tokens.take(
            ids[(ids >= 0) & (ids < len(self._tokens))].astype(np.int32)
        )
        return (
            str(tokens.buffers()[2][: tokens.total_values_length], "utf-8", "replace")
            if len(tokens)
            else ""
        )

    def concatenate(self, chunks: list[np.ndarray]) -> np.ndarray:
        """Recursively merge consecutive, separately encoded chunks into the token ids of the combined text."""
        if len(chunks) == 1:
            return chunks[0]
        mid = len(chunks) // 2
        return self.join(self.concatenate(chunks[:mid]), self.concatenate(chunks[mid:]))

    def join(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Re-encode a window around the boundary, doubling each side until its end matches the existing tokens.

        A token sequence is the BPE encoding of its text if and only if the same holds for every adjacent
        pair. So once a window begins with the left side's tokens and ends with the right side's,
        nothing outside it can change.
        """
        margin = self._margin
        starts = self._edges(left, len(left), -1)
        stops = self._edges(right, 0, 1)
        start, stop = next(starts), next(stops)
        while True:
            window = self.encode(
                self.decode(np.concatenate((left[start:], right[:stop])))
            )
            left_matches = start == 0 or np.array_equal(
                window[:margin], left[start : start + margin]
            )
            right_matches = stop == len(right) or np.array_equal(
                window[-margin:], right[stop - margin : stop]
            )
            if left_matches and right_matches:
                return np.concatenate((left[:start], window, right[stop:]))
            start = start if left_matches else next(starts)
            stop = stop if right_matches else next(stops)

    def _edges(self, ids: np.ndarray, origin: int, direction: int) -> Iterator[int]:
        """Yield token offsets on character boundaries, roughly doubling the distance from ``origin`` each time."""
        distance = self._margin
        while True:
            distance *= 2
            boundary = min(max(origin + direction * distance, 0), len(ids))
            while 0 < boundary < len(ids) and not self._starts_character[ids[boundary]]:
                boundary += direction
            yield boundary


def _validate_byte_level_bpe(config: dict) -> None:
    """Reject a model that needs more than ``_PRETOKENIZE_PATTERN`` and merges applied in token id order."""
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_options = [
        config["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
        *(
            model.get(name)
            for name in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
        ),
        *(
            token[name]
            for token in config["added_tokens"]
            for name in ("single_word", "lstrip", "rstrip")
        ),
    ]
    if (
        model["type"] != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or any(unsupported_options)
    ):
        raise ValueError("only plain byte-level BPE models are supported")
    merged_ids = [
        model["vocab"]["".join(merge).replace(" ", "")] for merge in model["merges"]
    ]
    if merged_ids != sorted(set(merged_ids)):
        raise ValueError("the model's ids must follow the order of its merges")
