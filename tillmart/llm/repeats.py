"""Exact substring deduplication with suffix arrays: remove every passage that occurs more than once.

A *window* is a ``min_bytes``-byte substring of one text. A suffix array is built for each shard of the
corpus, and its longest common prefix (LCP) array identifies duplicate windows within the shard. To find
duplicates across shards, the suffix arrays are split into sorted runs, and runs that may contain equal
windows are shuffled to the same partition and merged by binary search.

Runs are split by *anchor*, the minimum hash of a window's fixed-length substrings (a minimizer). Equal
windows have equal anchors and adjacent windows usually share one, so a run is shuffled as one short
excerpt plus one byte per window. A text is one *piece*, or several if it is longer than a shard, and a
run is not shuffled if its anchor occurs in no other piece. Hashes only determine where bytes are
compared, never whether they are equal.
"""

from collections.abc import Iterable, Iterator
from functools import partial, reduce
from itertools import count, groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tillmart.functions.measures import rows_before_current
from tillmart.llm.arrays import (
    GOLDEN_GAMMA,
    SubstringHasher,
    sizes_to_offsets,
    to_list_array,
    batch_by_size,
    pieces,
    iter_rows,
    find_run_starts,
    iter_values,
)
from tillmart.llm.frames import (
    make_arrow_udf,
    joined,
    stored,
    text_digest,
    text_or_empty,
    with_lookup_columns,
)
from tillmart.llm.suffix_arrays import (
    MAX_SHARD_BYTES,
    build_lcp_array,
    merge_runs,
    build_suffix_array,
)
from tillmart.scaling.lookups import join_lookup

# All windows in a run start within this many bytes, so each offset fits in one byte.
_RUN_WIDTH = 256

# Runs with a skewed anchor are split again, reducing the number of windows per anchor by this factor.
_NARROWING_FACTOR = 6

# Each row is either a duplicate span (``stop`` is set) or a run (``anchor`` is set).
_FINDINGS_SCHEMA = pa.schema(
    {
        "digest": pa.binary(),
        "start": pa.int64(),
        "stop": pa.int64(),
        "anchor": pa.int64(),
        "excerpt": pa.binary(),
        "windows": pa.binary(),
    }
)


def find_repeats(
    docs: DataFrame,
    min_bytes: int = 400,
    *,
    shard_bytes: int = 1 << 18,
    runs_per_merge: int = 256,
) -> DataFrame:
    """Find all bytes covered by a ``min_bytes``-byte substring that also occurs elsewhere in any text.

    Texts are compared as UTF-8 bytes. Every occurrence counts, including the first and any that overlap,
    so duplicate rows have their entire text removed if it is at least ``min_bytes`` long. Adds:

    - ``spans``: the maximal ranges of duplicate bytes, as sorted ``start`` and ``stop`` offsets;
    - ``kept_bytes``: the remaining bytes, concatenated;
    - ``kept_text``: the remaining text, dropping partial characters at span boundaries.

    ``shard_bytes`` and ``runs_per_merge`` bound memory use per task and never affect the result.
    """
    if not 0 < 2 * min_bytes <= shard_bytes <= MAX_SHARD_BYTES or runs_per_merge < 2:
        raise ValueError(
            f"need 0 < 2 * min_bytes <= shard_bytes <= {MAX_SHARD_BYTES} and runs_per_merge >= 2"
        )
    text_bytes = text_or_empty().cast("binary")
    texts = docs.select(text_digest().alias("digest"), text_bytes.alias("data")).where(
        F.length("data") >= min_bytes
    )
    distinct_texts = texts.groupBy("digest").agg(
        F.first("data").alias("data"), F.count("*").alias("copies")
    )
    texts_with_anchors = join_lookup(
        distinct_texts, _find_shared_anchors(texts, min_bytes, shard_bytes), "digest"
    )
    index_partition = partial(_index_shards, length=min_bytes, shard_bytes=shard_bytes)
    findings = [
        stored(
            texts_with_anchors.mapInArrow(
                index_partition, from_arrow_schema(_FINDINGS_SCHEMA)
            )
        )
    ]
    for level in count(1):
        runs = findings[-1].where("anchor IS NOT NULL")
        if runs.isEmpty():
            break
        findings.append(
            stored(_merge_anchor_runs(runs, min_bytes, runs_per_merge, level))
        )
    spans = stored(
        _merge_overlapping_spans(
            reduce(DataFrame.union, findings).where("stop IS NOT NULL")
        )
    )
    docs_with_spans = with_lookup_columns(
        docs,
        text_digest(),
        spans,
        lambda lookup: {"spans": F.coalesce(lookup.spans, F.array())},
    )
    return docs_with_spans.withColumns(
        {
            "kept_bytes": make_arrow_udf(_remove_spans_as_bytes, "binary")(
                text_bytes, "spans"
            ),
            "kept_text": make_arrow_udf(_remove_spans_as_text, "string")(
                text_bytes, "spans"
            ),
        }
    )


def _find_shared_anchors(texts: DataFrame, length: int, shard_bytes: int) -> DataFrame:
    """Return each text's ``anchors`` that also occur in another piece of any text, omitting texts with none."""
    anchors_udf = make_arrow_udf(
        partial(_compute_piece_anchors, length=length, shard_bytes=shard_bytes),
        "array<array<long>>",
    )
    occurrences = stored(texts.select("digest", anchors_udf("data").alias("pieces")))
    occurrences = occurrences.select(
        "digest", F.posexplode("pieces").alias("piece", "anchors")
    )
    occurrences = occurrences.select(
        "digest", "piece", F.explode("anchors").alias("anchor")
    )
    piece_hash = F.xxhash64("digest", "piece")
    shared_anchors = (
        occurrences.groupBy("anchor")
        .agg((F.min(piece_hash) < F.max(piece_hash)).alias("shared"))
        .where("shared")
    )
    shared_occurrences = joined(
        occurrences.drop("piece"),
        stored(shared_anchors.select("anchor")),
        "anchor",
        "left_semi",
    )
    return stored(
        shared_occurrences.groupBy("digest").agg(
            F.collect_set("anchor").alias("anchors")
        )
    )


def _merge_anchor_runs(
    runs: DataFrame, length: int, runs_per_merge: int, level: int
) -> DataFrame:
    """Merge the runs of each anchor.

    Skewed anchors are salted into buckets. Each bucket deduplicates its windows and emits the distinct
    ones as narrower runs for the next level, until each anchor corresponds to a single window.
    """
    num_buckets = F.ceil(F.count("*") / runs_per_merge).alias("parts")
    skewed_anchors = stored(runs.groupBy("anchor").agg(num_buckets).where("parts > 1"))
    return (
        joined(runs, skewed_anchors, "anchor", "left")
        .withColumn("salt", F.pmod(F.xxhash64("digest", "start"), F.col("parts")))
        .select(*_Run._fields)
        .repartition("anchor", "salt")
        .sortWithinPartitions("anchor", "salt")
        .mapInArrow(
            partial(_merge_groups, length=length, level=level),
            from_arrow_schema(_FINDINGS_SCHEMA),
        )
    )


def _merge_overlapping_spans(spans: DataFrame) -> DataFrame:
    """Merge each text's adjacent or overlapping spans and collect them into a sorted array."""
    window_spec = Window.partitionBy("digest").orderBy("start", "stop")
    starts_island = F.col("start") > F.max("stop").over(
        rows_before_current(window_spec)
    )
    return (
        spans.withColumn("apart", starts_island)
        .withColumn("island", F.count_if("apart").over(window_spec))
        .groupBy("digest", "island")
        .agg(
            F.struct(F.min("start").alias("start"), F.max("stop").alias("stop")).alias(
                "span"
            )
        )
        .groupBy("digest")
        .agg(F.sort_array(F.collect_list("span")).alias("spans"))
    )


class _Piece(NamedTuple):
    digest: bytes
    start: int
    excerpt: bytes
    copies: int
    anchors: np.ndarray


class _Run(NamedTuple):
    digest: bytes
    start: int
    excerpt: bytes
    windows: bytes
    anchor: int
    salt: int | None


class _AnchorIndex:
    """Computes the anchor of the window at each position. At higher levels, fewer windows share an anchor."""

    def __init__(self, length: int, level: int) -> None:
        self._choices = max(
            min(_RUN_WIDTH, 2 * length // 3) // _NARROWING_FACTOR**level, 1
        )
        self._gram = length - self._choices + 1
        self._level = level
        self._capacity = 0

    def __call__(self, data: bytes) -> np.ndarray:
        size = len(data)
        if size > self._capacity:
            self._capacity, self._hasher = 2 * size, SubstringHasher(
                2 * size, self._level
            )
        ngram_bounds = slice(0, size - self._gram + 1), slice(self._gram, size + 1)
        min_hashes = (
            self._hasher(np.frombuffer(data, np.uint8), *ngram_bounds) * GOLDEN_GAMMA
        ).view(np.int64)
        covered = 1
        while covered < self._choices:
            step = min(covered, self._choices - covered)
            min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
            covered = covered + step
        return min_hashes


class _Shard:
    """A buffer of concatenated text excerpts. Windows are identified by their start offset."""

    def __init__(self, parts: list[_Piece] | list[_Run], length: int) -> None:
        self.data = b"".join(part.excerpt for part in parts)
        self.bounds = sizes_to_offsets([len(part.excerpt) for part in parts])
        self._parts, self._length = parts, length

    def spans(self, duplicates: np.ndarray) -> Iterator[tuple]:
        """Yield span rows for the bytes covered by the given duplicate windows."""
        duplicates = np.sort(duplicates)
        part_ids = self._owners(duplicates)
        # This difference is constant across consecutive windows in the same excerpt.
        span_starts = find_run_starts(
            duplicates + part_ids - np.arange(len(duplicates))
        )
        sizes = np.diff(span_starts, append=len(duplicates)) + self._length - 1
        for part_id, position, size in zip(
            part_ids[span_starts].tolist(),
            duplicates[span_starts].tolist(),
            sizes.tolist(),
        ):
            digest, start = self._in_text(part_id, position)
            yield digest, start, start + size, None, None, None

    def runs(self, windows: np.ndarray, anchors: np.ndarray) -> Iterator[tuple]:
        """Split sorted, distinct windows into runs of neighbours that share an anchor, yielding one row per run."""
        boundaries = np.union1d(find_run_starts(anchors), self.bounds[:-1])
        segment_starts = boundaries[np.searchsorted(boundaries, windows, "right") - 1]
        run_keys = windows - (windows - segment_starts) % _RUN_WIDTH
        run_order = np.argsort(run_keys, kind="stable")
        windows = windows[run_order]
        run_starts = find_run_starts(run_keys[run_order])
        sizes = np.diff(run_starts, append=len(windows))
        min_positions = np.minimum.reduceat(windows, run_starts)
        max_positions = np.maximum.reduceat(windows, run_starts)
        offsets = (windows - np.repeat(min_positions, sizes)).astype(np.uint8).tobytes()
        run_metadata = np.stack(
            (
                self._owners(min_positions),
                min_positions,
                max_positions + self._length,
                anchors[min_positions],
                run_starts,
                run_starts + sizes,
            ),
            1,
        )
        for part_id, start, stop, anchor, run_start, run_stop in run_metadata.tolist():
            yield *self._in_text(part_id, start), None, anchor, self.data[
                start:stop
            ], offsets[run_start:run_stop]

    def _owners(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.bounds, positions, "right") - 1

    def _in_text(self, part_id: int, position: int) -> tuple[bytes, int]:
        part = self._parts[part_id]
        return part.digest, part.start + position - int(self.bounds[part_id])


def _compute_piece_anchors(texts: pa.Array, length: int, shard_bytes: int) -> pa.Array:
    """Return the anchors of each piece of each text. Texts must be split exactly as in ``_index_shards``."""
    compute_anchors = _AnchorIndex(length, 0)

    def get_text_anchors(text: bytes) -> list[np.ndarray]:
        piece_anchors = (
            compute_anchors(piece) for _, piece in pieces(text, shard_bytes, length - 1)
        )
        return [anchors[find_run_starts(anchors)] for anchors in piece_anchors]

    anchors_by_text = [get_text_anchors(text) for text in iter_values(texts)]
    anchors_by_piece = to_list_array(
        [piece for text in anchors_by_text for piece in text], np.int64
    )
    return pa.ListArray.from_arrays(
        sizes_to_offsets([len(text) for text in anchors_by_text]), anchors_by_piece
    )


def _index_shards(
    batches: Iterator[pa.RecordBatch], length: int, shard_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Build each shard's suffix array, and yield its duplicate spans and the runs to compare across shards."""

    def iter_pieces() -> Iterator[_Piece]:
        for digest, data, copies, anchors in iter_rows(batches):
            shared_anchors = np.array(anchors or [], np.int64)
            yield from (
                _Piece(digest, *piece, copies, shared_anchors)
                for piece in pieces(data, shard_bytes, length - 1)
            )

    compute_anchors = _AnchorIndex(length, 0)
    for parts in batch_by_size(
        iter_pieces(), lambda piece: len(piece.excerpt), shard_bytes
    ):
        shard = _Shard(parts, length)
        copies = np.zeros(len(shard.data), np.uint8)
        for piece, start, stop in zip(parts, shard.bounds, shard.bounds[1:]):
            copies[start : stop - length + 1] = min(piece.copies, 2)
        distinct, duplicates = _compare_windows(shard.data, copies, length)
        anchors = compute_anchors(shard.data)
        anchor_starts = find_run_starts(anchors)
        is_shared = np.isin(
            anchors[anchor_starts], np.concatenate([piece.anchors for piece in parts])
        )
        needs_shuffle = np.repeat(
            is_shared, np.diff(anchor_starts, append=len(anchors))
        )
        yield from _to_record_batches(
            [
                *shard.spans(duplicates),
                *shard.runs(distinct[needs_shuffle[distinct]], anchors),
            ]
        )


def _compare_windows(
    data: bytes, copies: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the first position of each distinct window, in suffix order, and all positions of duplicate windows.

    ``copies`` is the number of occurrences each position represents, or 0 where a window would overrun its excerpt.
    """
    suffix_array = build_suffix_array(data, length)
    group_ids = np.cumsum(
        build_lcp_array(data, suffix_array, length) < length, dtype=np.int32
    )
    weights = copies[suffix_array]
    is_complete = weights > 0
    windows = suffix_array[is_complete]
    group_starts = find_run_starts(group_ids[is_complete])
    sizes = np.diff(group_starts, append=len(windows))
    return (
        np.minimum.reduceat(windows, group_starts),
        windows[np.repeat(sizes > 1, sizes) | (weights[is_complete] > 1)],
    )


def _merge_groups(
    batches: Iterator[pa.RecordBatch], length: int, level: int
) -> Iterator[pa.RecordBatch]:
    """Merge runs by anchor and salt. Sort keys are prefixed with a group id so that one pass merges many groups."""
    by_anchor = groupby(
        map(_Run._make, iter_rows(batches)), lambda run: (run.anchor, run.salt)
    )
    groups = (list(group) for _, group in by_anchor)
    groups = (group for group in groups if len(group) > 1 or group[0].salt is not None)
    compute_anchors = _AnchorIndex(length, level)
    for group_batch in batch_by_size(
        groups, lambda group: length * sum(len(run.windows) for run in group), 1 << 23
    ):
        runs = [run for group in group_batch for run in group]
        shard = _Shard(runs, length)
        sizes = [len(run.windows) for run in runs]
        windows = np.repeat(shard.bounds[:-1], sizes) + np.frombuffer(
            b"".join(run.windows for run in runs), np.uint8
        )
        run_keys = [
            (group_id, run_index)
            for group_id, group in enumerate(group_batch)
            for run_index in range(len(group))
        ]
        group_ids, run_indices = np.repeat(run_keys, sizes, axis=0).T
        run_order = np.argsort(run_indices, kind="stable")
        sort_keys = _build_sort_keys(shard.data, windows, group_ids, length)
        merged, duplicates = merge_runs(
            sort_keys, np.split(run_order, find_run_starts(run_indices[run_order])[1:])
        )
        yield from _to_record_batches(shard.spans(windows[duplicates]))
        is_salted = np.array([group[0].salt is not None for group in group_batch])
        if is_salted.any():
            yield from _to_record_batches(
                shard.runs(
                    windows[merged[is_salted[group_ids[merged]]]],
                    compute_anchors(shard.data),
                )
            )


def _build_sort_keys(
    data: bytes, windows: np.ndarray, group_ids: np.ndarray, length: int
) -> np.ndarray:
    keys = np.empty(len(windows), [("group", ">u4"), ("window", f"V{length}")])
    keys["group"] = group_ids
    keys["window"] = np.ndarray(
        (len(data) - length + 1,), f"V{length}", data, strides=(1,)
    )[windows]
    return keys.view(f"S{keys.itemsize}")


def _to_record_batches(findings: Iterable[tuple]) -> Iterator[pa.RecordBatch]:
    if columns := list(zip(*findings)):
        yield pa.record_batch(
            [
                pa.array(values, field.type)
                for values, field in zip(columns, _FINDINGS_SCHEMA)
            ],
            _FINDINGS_SCHEMA,
        )


def _iter_retained_parts(texts: pa.Array, spans: pa.Array) -> Iterator[list[bytes]]:
    for data, removed_spans in zip(iter_values(texts), iter_values(spans)):
        boundaries = [
            0,
            *(span[field] for span in removed_spans for field in ("start", "stop")),
            len(data),
        ]
        yield [
            data[start:stop] for start, stop in zip(boundaries[::2], boundaries[1::2])
        ]


def _remove_spans_as_bytes(texts: pa.Array, spans: pa.Array) -> pa.Array:
    return pa.array(
        map(b"".join, _iter_retained_parts(texts, spans)), pa.binary(), size=len(texts)
    )


def _remove_spans_as_text(texts: pa.Array, spans: pa.Array) -> pa.Array:
    retained_texts = (
        "".join(part.decode(errors="ignore") for part in parts)
        for parts in _iter_retained_parts(texts, spans)
    )
    return pa.array(retained_texts, pa.string(), size=len(texts))
