"""Group near-duplicate documents with MinHash locality-sensitive hashing (LSH).

Texts whose signatures match on a whole band share a bucket. Two texts in a bucket get an edge if their
signatures are similar enough and their exact Jaccard similarity confirms it. Connected components need
only one path between any two texts, which avoids enumerating all pairs in a bucket:

1. Exact duplicates are collapsed into one node.
2. Each text is compared with the leader of each of its buckets. This connects most of each group.
3. Texts still outside their leader's group are compared with the rest of their bucket,
   unless their shared shingle count rules out any further edge.
"""

from dataclasses import dataclass
from functools import partial
from math import floor, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from tillmart.llm.arrays import (
    sizes_to_offsets,
    hash_ngrams,
    to_list_array,
    split_list_array,
    mix64,
    batch_by_size,
    find_run_starts,
    to_struct_array,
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
from tillmart.scaling.graphs import connected_components
from tillmart.scaling.skew import Skew, salted_join

# Drop a pair if its signature similarity is more than this many standard deviations below the threshold.
_SIGNATURE_MARGIN = 5

# Approximate number of shingles per MinHash batch, sized to fit in the CPU cache.
_SHINGLES_PER_BATCH = 1 << 15


@dataclass(frozen=True)
class MinHash:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    Texts match if the Jaccard similarity of their ``shingle_words``-word shingles is at least ``percent``
    percent. With the defaults, the false negative rate is 6 in a million at the threshold and under
    1 in ten million at 80% similarity. Buckets with more than ``crowd`` texts are pruned by shared
    shingle count and compared in blocks of ``block`` texts; neither setting changes the result.
    """

    shingle_words: int = 5
    percent: int = 75
    bands: int = 32
    band_rows: int = 4
    crowd: int = 32
    block: int = 256
    seed: int = 0

    def __post_init__(self) -> None:
        if not (
            0 < self.percent <= 100
            and 0 < self.band_rows <= 8
            and min(self.shingle_words, self.bands) > 0
        ):
            raise ValueError(
                "need 0 < percent <= 100, 0 < band_rows <= 8, and at least one word and band"
            )

    def shingles(self, text: bytes) -> np.ndarray:
        """Return the distinct shingles as sorted 64-bit hashes. A text shorter than a shingle counts as one."""
        words = text.lower().split()
        hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
        shingles = np.sort(
            hash_ngrams(hashes, max(min(self.shingle_words, len(words)), 1))
        )
        return shingles[find_run_starts(shingles)]

    def signatures(self, shingle_sets: list[np.ndarray]) -> np.ndarray:
        """Compute signatures, packing each band's truncated MinHash values into an integer. Sets must be non-empty."""
        hash_params = np.random.default_rng(self.seed).integers(
            0, 1 << 64, (self.bands * self.band_rows, 2), np.uint64
        )
        shingles = mix64(np.concatenate(shingle_sets))
        starts = sizes_to_offsets([len(s) for s in shingle_sets])[:-1]
        minhashes = np.empty((len(hash_params), len(shingle_sets)), np.uint64)
        hashes = np.empty_like(shingles)
        for row, (multiplier, offset) in zip(minhashes, hash_params):
            np.multiply(shingles, multiplier | np.uint64(1), out=hashes)
            hashes += offset
            np.minimum.reduceat(hashes, starts, out=row)
        fields = (
            (mix64(minhashes) >> (65 - self._field_bits))
            .view(np.int64)
            .T.reshape(len(shingle_sets), self.bands, -1)
        )
        return (fields << self._field_bits * np.arange(self.band_rows)).sum(axis=2)

    def signatures_agree(self, left: str, right: str) -> Column:
        """Check whether two signatures share enough MinHash values to justify an exact comparison.

        The top bit of each packed field is reserved. After the XOR, adding all ones to the lower bits
        carries into it if any bit differs.
        """
        low_bits = sum(1 << self._field_bits * row for row in range(self.band_rows))
        carry_bits = low_bits << (self._field_bits - 1)
        mismatch_count_sql = " + ".join(
            f"bit_count((({left}[{band}] ^ {right}[{band}]) + {carry_bits - low_bits}L) & {carry_bits}L)"
            for band in range(self.bands)
        )
        n_hashes = self.bands * self.band_rows
        p_mismatch = 1 - self.percent / 100
        return F.expr(mismatch_count_sql) <= floor(
            n_hashes * p_mismatch
            + _SIGNATURE_MARGIN * sqrt(n_hashes * p_mismatch * (1 - p_mismatch))
        )

    def first_shared_band(self, left: str, right: str) -> Column:
        cases = " ".join(
            f"WHEN {left}[{band}] = {right}[{band}] THEN {band}"
            for band in range(self.bands)
        )
        return F.expr(f"CASE {cases} END")

    def enough(self, overlap, size, other_size):
        """Check whether sets with these sizes and overlap meet the Jaccard threshold. Accepts numbers or columns."""
        return (100 + self.percent) * overlap >= self.percent * (size + other_size)

    @property
    def _field_bits(self) -> int:
        return 63 // self.band_rows


def group_near_duplicates(docs: DataFrame, method: MinHash = MinHash()) -> DataFrame:
    """Group documents into connected components of near duplicates.

    Text is tokenized on ASCII whitespace, and only A to Z are lowercased. Adds:

    - ``n_shingles``: the number of distinct shingles in the document;
    - ``component_id``: the smallest ``doc_id`` in its group, or null if all ids in the group are null;
    - ``kept``: whether ``doc_id`` equals ``component_id``.

    Documents with no words never match. Rows with duplicate ids are each grouped by their own text.
    """
    return with_lookup_columns(
        docs, text_digest(), _group_distinct_texts(docs, method), _dedup_columns
    )


def drop_near_duplicates(docs: DataFrame, method: MinHash = MinHash()) -> DataFrame:
    """Keep exactly one row per group: the one with the smallest id, breaking ties by the smallest text."""
    packed = docs.select("doc_id", "text", F.struct("*").alias("row"))
    groups = _group_distinct_texts(packed, method)
    deduped = with_lookup_columns(
        packed,
        text_digest(),
        groups,
        lambda text: {**_dedup_columns(text), "group": text.group},
    ).filter("kept")
    # Unique ids need no tie-breaking, which avoids shuffling the texts.
    if (
        not docs.groupBy("doc_id")
        .agg(F.count("*").alias("rows"))
        .filter("rows > 1")
        .isEmpty()
    ):
        row_num = F.row_number().over(
            Window.partitionBy("group", "doc_id").orderBy("text")
        )
        deduped = deduped.withColumn("turn", row_num).filter("turn = 1")
    return deduped.select("row.*")


def _dedup_columns(text: Column) -> dict[str, Column]:
    component_id = F.when(text.isNull(), F.col("doc_id")).otherwise(text.component_id)
    return {
        "n_shingles": F.coalesce(text.size, F.lit(0)),
        "component_id": component_id,
        "kept": F.col("doc_id").eqNullSafe(component_id),
    }


def _group_distinct_texts(docs: DataFrame, method: MinHash) -> DataFrame:
    """Return the ``digest``, ``size``, ``group`` and ``component_id`` of each distinct text with at least one word."""
    doc_texts = docs.select(
        text_digest().alias("digest"),
        "doc_id",
        text_or_empty().cast("binary").alias("text"),
    )
    signature_udf = make_arrow_udf(
        partial(_compute_signatures, method), "size long, signature array<long>"
    )
    nodes = stored(
        doc_texts.select("digest", "doc_id", signature_udf("text").alias("sketch"))
        .filter("sketch.size > 0")
        .groupBy("digest")
        .agg(F.min("doc_id").alias("first_id"), F.first("sketch").alias("sketch"))
        .select(
            F.monotonically_increasing_id().alias("node"),
            "digest",
            "first_id",
            "sketch.*",
        )
    )
    members = _get_bucket_members(nodes)
    candidates = stored(
        joined(nodes, members.select("node").distinct(), "node", "left_semi")
    )
    texts = joined(
        doc_texts, candidates.select("digest", "node", "first_id"), "digest"
    ).filter("doc_id <=> first_id")
    texts = stored(texts.select("node", "text").dropDuplicates(["node"]))
    signatures = candidates.select("node", "signature")

    leader_pairs = (
        members.filter("node <> leader")
        .select("leader", "node")
        .toDF("a", "b")
        .distinct()
    )
    leader_pairs = _join_pair_values(stored(leader_pairs), signatures).filter(
        method.signatures_agree("of_a", "of_b")
    )
    edges = _verify_candidate_pairs(leader_pairs, texts, method)
    groups = _compute_components(edges)
    extra_edges = _verify_candidate_pairs(
        _find_remaining_candidate_pairs(members, groups, signatures, texts, method),
        texts,
        method,
    )
    if not extra_edges.isEmpty():
        groups = _compute_components(
            stored(
                extra_edges.union(
                    groups.filter("node <> `group`").select("group", "node")
                )
            )
        )

    grouped = _with_group(nodes, groups)
    component_ids = (
        joined(nodes, groups, "node")
        .groupBy("group")
        .agg(F.min("first_id").alias("component_id"))
    )
    labelled = joined(grouped, component_ids, "group", "left")
    return stored(
        labelled.select(
            "digest",
            "size",
            "group",
            F.coalesce("component_id", "first_id").alias("component_id"),
        )
    )


def _get_bucket_members(nodes: DataFrame) -> DataFrame:
    """Return the members of each bucket with multiple texts, along with its member count and ``leader``.

    The leader is the member with the largest total size across its buckets. Among edited copies of a
    document, that is the one closest to the original, and therefore to most of the others.
    """
    bands = nodes.select(
        "node", "size", F.posexplode("signature").alias("band", "minima")
    )
    bucketed = bands.select(
        F.xxhash64("band", "minima").alias("bucket"), "band", "node", "size"
    )
    bucket_sizes = stored(
        bucketed.groupBy("bucket")
        .agg(F.count("*").alias("members"))
        .filter("members > 1")
    )
    total_bucket_size = F.sum("members").over(Window.partitionBy("node"))
    members = stored(
        joined(bucketed, bucket_sizes, "bucket").withColumn(
            "company", total_bucket_size
        )
    )
    leaders = stored(
        members.groupBy("bucket").agg(F.max_by("node", "company").alias("leader"))
    )
    return joined(members.drop("company"), leaders, "bucket")


def _find_remaining_candidate_pairs(
    members: DataFrame,
    groups: DataFrame,
    signatures: DataFrame,
    texts: DataFrame,
    method: MinHash,
) -> DataFrame:
    """Find candidate pairs that share a bucket, belong to different groups and have not been compared yet.

    Every such pair has a text outside the leader's group, flagged as ``outsider``. Blocks of these are joined
    to blocks of members in separate tasks, so a bucket with none needs no comparisons, whatever its size.
    Each pair is evaluated only in its first shared bucket. In large buckets, shingle sets are compared
    during the join, and only one edge is kept per pair of groups.
    """
    non_leaders = _with_group(members.filter("members > 2 AND node <> leader"), groups)
    non_leaders = joined(non_leaders, groups.toDF("leader", "home"), "leader", "left")
    non_leaders = stored(
        non_leaders.withColumn(
            "outsider", F.col("group") != F.coalesce("home", "leader")
        )
    )
    unresolved = joined(
        non_leaders,
        non_leaders.filter("outsider").select("bucket").distinct(),
        "bucket",
        "left_semi",
    )
    is_large_bucket = F.col("members") > method.crowd
    large_buckets = stored(unresolved.filter(is_large_bucket))
    cross_group_shingles = _find_cross_group_shingles(large_buckets, texts, method)
    candidates = stored(
        unresolved.filter(~is_large_bucket).unionByName(
            _prune_bucket_members(large_buckets, cross_group_shingles, method)
        )
    )
    block_counts = candidates.groupBy("bucket").agg(
        F.ceil(F.count_if("outsider") / method.block).alias("rows"),
        F.ceil(F.count("*") / method.block).alias("columns"),
    )
    enriched = joined(candidates, block_counts.filter("rows > 0"), "bucket")
    enriched = stored(
        _join_payload(
            enriched,
            signatures.join(cross_group_shingles.hint("merge"), "node", "left"),
            "node",
            candidates,
        )
    )

    def build_join_side(
        df: DataFrame, side: str, hash_axis: str, replicate_axis: str
    ) -> DataFrame:
        return df.select(
            "bucket",
            "band",
            F.pmod(F.xxhash64("node"), F.col(hash_axis)).alias(hash_axis),
            F.explode(F.sequence(F.lit(0), F.col(replicate_axis) - 1)).alias(
                replicate_axis
            ),
            F.col("node").alias(side),
            *(
                F.col(column).alias(f"{column}_{side}")
                for column in ("group", "size", "signature")
            ),
            F.when(is_large_bucket, F.col("shingles")).alias(f"shingles_{side}"),
        )

    overlap = F.size(F.array_intersect("shingles_a", "shingles_b")).cast("long")
    is_candidate_pair = (
        F.when(F.col("group_a") == F.col("group_b"), False)
        .when(
            method.first_shared_band("signature_a", "signature_b") != F.col("band"),
            False,
        )
        .when(~method.signatures_agree("signature_a", "signature_b"), False)
        .otherwise(
            F.col("shingles_a").isNull()
            | method.enough(overlap, F.col("size_a"), F.col("size_b"))
        )
    )
    return (
        build_join_side(enriched.filter("outsider"), "a", "rows", "columns")
        .join(
            build_join_side(enriched, "b", "columns", "rows").hint("merge"),
            ["bucket", "band", "rows", "columns"],
        )
        .filter(is_candidate_pair)
        .groupBy(
            "group_a",
            "group_b",
            F.when(F.col("shingles_a").isNull(), F.struct("a", "b")),
        )
        .agg(F.first("a").alias("a"), F.first("b").alias("b"))
    )


def _find_cross_group_shingles(
    members: DataFrame, texts: DataFrame, method: MinHash
) -> DataFrame:
    """Return each member's ``shingles`` that also occur in another group. Only these can overlap across groups.

    Texts are hashed into batches, and each batch looks up a shingle once, however many of its texts contain it.
    """
    nodes = members.select("node", "group", "size").distinct()
    n_batches = (nodes.agg(F.sum("size")).first()[0] or 0) // _SHINGLES_PER_BATCH + 1
    group_ranges_udf = make_arrow_udf(
        partial(_compute_shingle_group_ranges, method),
        "array<struct<shingle: long, low: long, high: long>>",
    )
    batches = stored(
        joined(texts, nodes, "node")
        .groupBy(F.pmod(F.xxhash64("node"), F.lit(n_batches)).alias("pack"))
        .agg(F.collect_list(F.struct("node", "group", "text")).alias("held"))
        .withColumn("seen", group_ranges_udf("held.text", "held.group"))
    )
    batch_shingles = batches.select("pack", F.inline("seen"))
    cross_group = (
        batch_shingles.groupBy("shingle")
        .agg((F.min("low") < F.max("high")).alias("crosses"))
        .filter("crosses")
    )
    matches = joined(
        batch_shingles, stored(cross_group.select("shingle")), "shingle", "left_semi"
    )
    filter_shingles_udf = make_arrow_udf(
        partial(_filter_shingle_sets, method), "array<array<long>>"
    )
    return stored(
        batches.join(
            matches.groupBy("pack")
            .agg(F.collect_list("shingle").alias("crossing"))
            .hint("merge"),
            "pack",
        )
        .select(
            "held.node", filter_shingles_udf("held.text", "crossing").alias("shingles")
        )
        .select(F.inline(F.arrays_zip("node", "shingles")))
    )


def _prune_bucket_members(
    members: DataFrame, cross_group_shingles: DataFrame, method: MinHash
) -> DataFrame:
    """Drop members that cannot match a text from another group in their bucket.

    A widely quoted passage fills buckets with otherwise dissimilar texts. A text's cross-group shingle
    count is an upper bound on its overlap with any single text from another group.
    """
    max_overlap, size = F.col("shared"), F.col("size")
    candidates = joined(
        members,
        cross_group_shingles.select(
            "node", F.size("shingles").cast("long").alias("shared")
        ),
        "node",
    )
    candidates = candidates.filter(method.enough(max_overlap, size, max_overlap))
    candidates = joined(
        candidates,
        candidates.groupBy("bucket").agg(F.min("size").alias("smallest")),
        "bucket",
    )
    return candidates.filter(method.enough(max_overlap, size, F.col("smallest"))).drop(
        "shared", "smallest"
    )


def _verify_candidate_pairs(
    pairs: DataFrame, texts: DataFrame, method: MinHash
) -> DataFrame:
    """Return the distinct pairs ``a < b`` whose exact Jaccard similarity meets the threshold."""
    pairs = stored(
        pairs.select(F.least("a", "b"), F.greatest("a", "b")).toDF("a", "b").distinct()
    )
    is_similar_udf = make_arrow_udf(partial(_check_similarity, method), "boolean")
    return stored(
        _join_pair_values(pairs, texts)
        .filter(is_similar_udf("of_a", "of_b"))
        .select("a", "b")
    )


def _join_pair_values(pairs: DataFrame, values: DataFrame) -> DataFrame:
    """Join the values of both nodes onto each pair as ``of_a`` and ``of_b``."""
    return _join_payload(
        _join_payload(pairs, values.toDF("b", "of_b"), "b", pairs),
        values.toDF("a", "of_a"),
        "a",
        pairs,
    )


def _join_payload(
    df: DataFrame, payload: DataFrame, join_key: str, keys_df: DataFrame
) -> DataFrame:
    """Attach texts, shingle sets or signatures using a salted shuffle join.

    ``keys_df`` is a materialized projection of the narrow columns of ``df``, used to detect hot keys.
    Millions of its rows fit in one partition, so the salt is derived from their values.
    """
    return salted_join(
        df,
        payload.hint("merge"),
        Skew(keys_df).of(join_key),
        "inner",
        spread_by=keys_df.columns,
    )


def _compute_components(edges: DataFrame) -> DataFrame:
    return stored(
        connected_components(edges).select("node", F.col("component").alias("group"))
    )


def _with_group(df: DataFrame, groups: DataFrame) -> DataFrame:
    return joined(df, groups, "node", "left").withColumn(
        "group", F.coalesce("group", "node")
    )


def _compute_signatures(method: MinHash, texts: pa.Array) -> pa.Array:
    sizes, signatures = [], []
    for shingle_sets in batch_by_size(
        map(method.shingles, iter_values(texts)), len, _SHINGLES_PER_BATCH
    ):
        sizes += map(len, shingle_sets)
        signatures += list(
            method.signatures(
                [s if len(s) else np.zeros(1, np.uint64) for s in shingle_sets]
            )
        )
    return to_struct_array(
        size=np.array(sizes, np.int64), signature=to_list_array(signatures, np.int64)
    )


def _compute_shingle_group_ranges(
    method: MinHash, texts: pa.Array, groups: pa.Array
) -> pa.Array:
    """Return each batch's distinct shingles with the minimum and maximum group id they occur in."""
    results = []
    for batch_texts, batch_groups in zip(texts, split_list_array(groups)):
        shingle_sets = [
            method.shingles(text).view(np.int64) for text in batch_texts.as_py()
        ]
        shingles = np.concatenate(shingle_sets)
        group_ids = np.repeat(batch_groups, [len(s) for s in shingle_sets])
        order = np.lexsort((group_ids, shingles))
        starts = find_run_starts(shingles[order])
        first_idx = order[starts]
        last_idx = order[np.append(starts[1:], len(order)) - 1]
        results.append(
            to_struct_array(
                shingle=shingles[first_idx],
                low=group_ids[first_idx],
                high=group_ids[last_idx],
            )
        )
    return pa.ListArray.from_arrays(
        sizes_to_offsets([len(result) for result in results]), pa.concat_arrays(results)
    )


def _filter_shingle_sets(
    method: MinHash, texts: pa.Array, wanted: pa.Array
) -> pa.Array:
    """Intersect each text's shingles with the ``wanted`` shingles for its batch."""
    filtered = [
        [
            np.intersect1d(
                method.shingles(text).view(np.int64), allowed, assume_unique=True
            )
            for text in batch_texts
        ]
        for batch_texts, allowed in zip(iter_values(texts), split_list_array(wanted))
    ]
    return pa.array(filtered, pa.list_(pa.list_(pa.int64())))


def _check_similarity(method: MinHash, ours: pa.Array, theirs: pa.Array) -> pa.Array:
    set_pairs = zip(
        map(method.shingles, iter_values(ours)),
        map(method.shingles, iter_values(theirs)),
    )
    is_similar = [
        method.enough(len(np.intersect1d(a, b, assume_unique=True)), len(a), len(b))
        for a, b in set_pairs
    ]
    return pa.array(is_similar, pa.bool_())
