"""NumPy and Arrow helpers for code that runs on executors."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import AnyStr, TypeVar

import numpy as np
import pyarrow as pa

Item = TypeVar("Item")

# Odd-valued constants from the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

# Texts are processed in batches of about this many characters or bytes to bound array sizes per task.
PACK_SIZE = 1 << 18


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to uint64 values, so each output bit depends on all input bits."""
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MIX_MULTIPLIERS[1]
    return values ^ (values >> 31)


def hash_ngrams(values: np.ndarray, length: int) -> np.ndarray:
    """Return a uint64 hash for each n-gram of ``length`` consecutive values."""
    num_ngrams = max(len(values) - length + 1, 0)
    hashes = values[:num_ngrams].astype(np.uint64)
    for offset in range(1, length):
        hashes *= GOLDEN_GAMMA
        hashes += values[offset : offset + num_ngrams]
    return hashes


def sizes_to_offsets(sizes: Sequence[int] | np.ndarray) -> np.ndarray:
    """Return the start offset of each concatenated segment, followed by the total size."""
    return np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    return np.flatnonzero(
        np.concatenate(([True], values[1:] != values[:-1]))[: len(values)]
    )


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and sizes."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def batch_by_size(
    items: Iterable[Item], size: Callable[[Item], int], limit: int
) -> Iterator[list[Item]]:
    """Batch consecutive items up to a total size of ``limit``. An oversized item gets its own batch."""
    batch, batch_size = [], 0
    for item in items:
        item_size = size(item)
        if batch and batch_size + item_size > limit:
            yield batch
            batch, batch_size = [], 0
        batch.append(item)
        batch_size += item_size
    if batch:
        yield batch


def pieces(text: AnyStr, size: int, overlap: int = 0) -> Iterator[tuple[int, AnyStr]]:
    """Split text into (offset, chunk) pairs, so each n-gram of length ``overlap + 1`` is in exactly one chunk."""
    for offset in range(0, len(text) - overlap, size - overlap):
        yield offset, text[offset : offset + size]


def iter_values(array: pa.Array) -> Iterator:
    """Yield an Arrow array's values as Python objects, converting small slices to limit memory use."""
    for start in range(0, len(array), 128):
        yield from array.slice(start, 128).to_pylist()


def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*map(iter_values, batch.columns))


def to_list_array(arrays: Sequence[np.ndarray], dtype: type) -> pa.ListArray:
    values = np.concatenate(
        [np.empty(0, dtype), *arrays], dtype=dtype, casting="unsafe"
    )
    return pa.ListArray.from_arrays(
        sizes_to_offsets([len(array) for array in arrays]), values
    )


def split_list_array(list_array: pa.ListArray) -> list[np.ndarray]:
    """Return one NumPy array per list. Null lists become empty arrays."""
    offsets = sizes_to_offsets(
        list_array.value_lengths().fill_null(0).to_numpy()
    ).tolist()
    values = list_array.flatten().to_numpy(zero_copy_only=False)
    return [values[start:stop] for start, stop in zip(offsets, offsets[1:])]


def to_struct_array(**fields: pa.Array | np.ndarray) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), names=list(fields))


def to_code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


class CharacterMap:
    """Applies a per-character function to arrays of code points, caching the result for each character."""

    def __init__(self, function: Callable[[str], int]) -> None:
        self._function = function
        self._known = np.full(0x110000, -1, np.int32)

    def __call__(self, code_points: np.ndarray) -> np.ndarray:
        values = self._known.take(code_points)
        if values.min(initial=0) >= 0:
            return values
        uncached = np.unique(code_points[values < 0])
        self._known[uncached] = [
            self._function(chr(code_point)) for code_point in uncached.tolist()
        ]
        return self._known.take(code_points)


class SubstringHasher:
    """Computes polynomial hashes, modulo 2**64, of arbitrary substrings of an array of up to ``size`` values."""

    def __init__(self, size: int, seed: int = 0) -> None:
        base = int(mix64(np.array([seed + 1], np.uint64))[0]) & ~7 | 5
        self._powers = np.cumprod(np.full(size + 1, base, np.uint64))
        self._inverses = np.cumprod(
            np.full(size + 1, pow(base, -1, 1 << 64), np.uint64)
        )

    def __call__(
        self, values: np.ndarray, starts: np.ndarray | slice, stops: np.ndarray | slice
    ) -> np.ndarray:
        prefix_sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(self._powers[: len(values)] * values, out=prefix_sums[1:])
        return (prefix_sums[stops] - prefix_sums[starts]) * self._inverses[starts]

    def joined(
        self, prefix_hashes: np.ndarray, prefix_length: int, suffix_hashes: np.ndarray
    ) -> np.ndarray:
        """Combine prefix and suffix hashes into hashes of the concatenated strings, which may be of any length."""
        return prefix_hashes + suffix_hashes * np.uint64(
            pow(int(self._powers[0]), prefix_length, 1 << 64)
        )
