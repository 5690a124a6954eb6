"""Per-shard suffix arrays, longest common prefix (LCP) arrays, and merging of sorted runs."""

import numpy as np

from tillmart.llm.arrays import find_run_starts

# Two ranks and a position are packed into one 64-bit sort key, which limits the shard size.
_FIELD_BITS = 21
MAX_SHARD_BYTES = (1 << _FIELD_BITS) - 1

# The first sort orders suffixes by as many bytes as fit in the key alongside a position.
_INITIAL_DEPTH = 5

# Kasai's algorithm is vectorized across blocks of this many positions.
_LANE = 32


def build_suffix_array(data: bytes, depth: int) -> np.ndarray:
    """Return the positions in ``data``, sorted by at least the first ``depth`` bytes of their suffixes.

    Uses prefix doubling from Larsson and Sadakane, "Faster suffix sorting" (2007). Suffixes that
    are tied so far form a group, whose rank is its position in the array. Each pass sorts the groups
    by the rank of the bytes that follow, and skips groups that contain a single suffix. The data is
    treated as zero-padded.
    """
    size = len(data)
    if size > MAX_SHARD_BYTES:
        raise ValueError(f"a shard holds at most {MAX_SHARD_BYTES} bytes")
    suffix_array = np.empty(size, np.int64)
    rank = np.zeros(size + depth, np.int32)
    unsorted = np.arange(size)
    keys = (_words(data, ">u8")[:size] >> (64 - 8 * _INITIAL_DEPTH)).view(
        np.int64
    ) << _FIELD_BITS | unsorted
    sorted_depth = _INITIAL_DEPTH
    while len(keys):
        keys.sort()
        suffix_array[unsorted] = suffixes = keys & MAX_SHARD_BYTES
        if sorted_depth >= depth:
            break
        group_starts = find_run_starts(keys >> _FIELD_BITS)
        group_sizes = np.diff(group_starts, append=len(keys))
        rank[suffixes] = group_ranks = np.repeat(
            unsorted[group_starts] + 1, group_sizes
        )
        tied = np.flatnonzero(np.repeat(group_sizes > 1, group_sizes))
        unsorted = unsorted[tied]
        suffixes = suffixes[tied]
        keys = (
            group_ranks[tied] << _FIELD_BITS | rank[suffixes + sorted_depth]
        ) << _FIELD_BITS | suffixes
        sorted_depth *= 2
    return suffix_array


def build_lcp_array(data: bytes, suffix_array: np.ndarray, limit: int) -> np.ndarray:
    """Return the LCP length of each suffix and its predecessor in ``suffix_array``, capped at ``limit`` bytes.

    Uses the algorithm of Kasai et al. (2001): in text order, the LCP drops by at most one byte
    from one suffix to the next, so the comparison resumes there.
    """
    size = len(data)
    words = np.ascontiguousarray(_words(data, "<u8", limit))
    rank = np.full(size + 2, -1, np.int32)
    rank[suffix_array] = np.arange(size, dtype=np.int32)
    predecessors = np.concatenate(([size], suffix_array))[rank[:size]]
    # An array sorted only to depth ``limit`` may swap two tied suffixes from one position to the next.
    can_reuse_lcp = rank[predecessors + 1] < rank[1 : size + 1]
    lcp = np.empty(size, np.int32)
    match_lengths = np.zeros(-(-size // _LANE), np.int64)
    for step in range(_LANE):
        left = np.arange(step, size, _LANE)
        right = predecessors[step::_LANE]
        match_lengths = _extend_common_prefixes(
            words, left, right, match_lengths[: len(left)], limit
        )
        lcp[step::_LANE] = match_lengths = np.minimum(
            match_lengths, size - np.maximum(left, right)
        )
        match_lengths = np.maximum(match_lengths - 1, 0) * can_reuse_lcp[step::_LANE]
    return lcp[suffix_array]


def merge_runs(
    keys: np.ndarray, runs: list[np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    """Merge runs of indices into ``keys`` pairwise. Each run's keys must be distinct and ascending.

    Every key of one run is looked up in the other by binary search. Returns a single sorted,
    deduplicated run, and the indices of all duplicate keys.
    """
    is_duplicate = np.zeros(len(keys), bool)

    def merge(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        left_keys, right_keys = keys[left], keys[right]
        positions = np.searchsorted(left_keys, right_keys)
        is_match = left_keys[np.minimum(positions, len(left) - 1)] == right_keys
        is_duplicate[left[positions[is_match]]] = is_duplicate[right[is_match]] = True
        return np.insert(left, positions[~is_match], right[~is_match])

    while len(runs) > 1:
        runs = [*map(merge, runs[::2], runs[1::2]), *runs[len(runs) // 2 * 2 :]]
    return runs[0], np.flatnonzero(is_duplicate)


def _words(data: bytes, dtype: str, padding: int = 0) -> np.ndarray:
    """Return the 8-byte word at each offset, including ``padding`` zero-filled offsets past the end."""
    return np.ndarray(
        (len(data) + padding + 1,), dtype, data + bytes(padding + 8), strides=(1,)
    )


def _extend_common_prefixes(
    words: np.ndarray,
    left: np.ndarray,
    right: np.ndarray,
    match_lengths: np.ndarray,
    limit: int,
) -> np.ndarray:
    """Extend the known ``match_lengths`` of suffix pairs, comparing eight bytes at a time."""
    match_lengths = match_lengths.copy()
    pending = np.arange(len(left))
    while len(pending):
        offsets = match_lengths[pending]
        difference = words[left[pending] + offsets] ^ words[right[pending] + offsets]
        match_lengths[pending] = offsets = offsets + (
            np.bitwise_count((difference - 1) & ~difference) >> 3
        )
        pending = pending[(difference == 0) & (offsets < limit)]
    return np.minimum(match_lengths, limit)
