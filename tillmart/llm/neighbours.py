"""Approximate nearest neighbour search by cosine similarity, using multiprobe p-stable LSH.

The buckets of all hash tables are hash-partitioned into cells, and indexed rows and queries are cogrouped
by cell. Each cell's rows are split into shards and its queries into blocks, both of bounded size, so even
a bucket with a third of all rows causes no skew. When there are too few queries to justify replicating
the rows for each table, all buckets share one cell. The number of cells never changes the result.

Indexed rows and queries are ignored if the id is null, or if the vector is null, is all zeros, has a null
or non-finite component, or does not match the index dimension.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import repeat
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from tillmart.llm.arrays import (
    to_list_array,
    split_list_array,
    concat_ranges,
    find_run_starts,
)
from tillmart.llm.frames import make_arrow_udf, bounded_sample, joined, stored
from tillmart.llm.stable_hashes import (
    HashTables,
    make_random_tables,
    rescale_vectors,
    tune_tables,
    l2_normalize,
)

# Number of vectors a task hashes per batch.
_VECTORS_PER_BATCH = 256

# Vectors above this cosine similarity have the same direction, up to floating-point error.
_SAME_DIRECTION_COSINE = 1 - 1e-12


@dataclass(frozen=True)
class VectorIndex:
    """LSH index: all valid rows, materialized with their ``buckets``, and the hash tables that produced them."""

    rows: DataFrame
    hashing: HashTables

    @property
    def dimension(self) -> int:
        return len(self.hashing.projections)


def build_index(
    vectors: DataFrame,
    k: int = 5,
    target_recall: float = 0.98,
    *,
    tables: int = 24,
    hashes: int = 12,
    max_probes: int = 256,
    trial_queries: int = 256,
    seed: int = 0,
) -> VectorIndex:
    """Build an index over the ``vec_id`` and ``embedding`` rows that have the most common dimension.

    First runs a brute-force search for a sample of up to ``trial_queries`` distinct vectors. The bucket width
    and probe count are tuned to reach ``target_recall`` on their ``k`` nearest neighbours, so denser
    data gets narrower buckets.
    """
    if not 0 < target_recall <= 1:
        raise ValueError("recall must lie above 0 and at most at 1")
    dimension_counts = (
        _filter_valid_vectors(vectors)
        .groupBy(F.size("embedding").alias("dimension"))
        .count()
    )
    dimension, _ = dimension_counts.orderBy(F.desc("count"), "dimension").first() or (
        1,
        0,
    )
    rows = _filter_valid_vectors(vectors).filter(F.size("embedding") == dimension)
    sample_queries = bounded_sample(rows.select("embedding"), trial_queries).withColumn(
        "draw", F.xxhash64("embedding")
    )
    sample_queries = _to_matrix(
        sample_queries.toArrow().sort_by("draw")["embedding"], dimension
    )
    untuned_tables = make_random_tables(dimension, tables, hashes, max_probes, seed)
    hashing = tune_tables(
        untuned_tables,
        sample_queries,
        *_find_exact_neighbours(rows, sample_queries, k),
        target_recall,
    )
    buckets_udf = make_arrow_udf(partial(_compute_buckets, hashing), "array<long>")
    return VectorIndex(
        stored(rows.withColumn("buckets", buckets_udf("embedding"))), hashing
    )


def find_nearest_neighbours(
    index: VectorIndex,
    queries: DataFrame,
    k: int = 5,
    *,
    exact: bool = False,
    shard_values: int = 1 << 20,
) -> DataFrame:
    """Return the top ``k`` neighbours found for each query as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Candidates from all tables are merged and ranked by exact cosine similarity, breaking ties by the smaller id.
    Rows with the query's own id are excluded, and duplicate ids count once, with their best score.
    Queries with fewer than ``k`` candidates fall back to brute force; setting ``exact`` forces it for all
    queries. Each row shard and query block holds about ``shard_values`` vector components.
    """
    queries = stored(
        _filter_valid_vectors(queries)
        .filter(F.size("embedding") == index.dimension)
        .distinct()
    )
    search = partial(
        _search,
        _drop_excess_duplicates(index.rows, k),
        k=k,
        part_rows=ceil(shard_values / index.dimension),
    )
    if exact:
        return search(queries, None)
    results = stored(search(queries, index.hashing))
    complete_ids = results.filter(F.col("rank") == k).select("query_id")
    fallback_queries = stored(
        joined(queries, complete_ids.toDF("vec_id"), "vec_id", "left_anti")
    )
    return (
        results
        if fallback_queries.isEmpty()
        else joined(results, complete_ids, "query_id", "left_semi").union(
            search(fallback_queries, None)
        )
    )


def measure_recall(index: VectorIndex, queries: DataFrame, k: int = 5) -> float:
    """Return the index's recall at ``k`` against brute-force search, or 1 if there are no true neighbours."""
    approximate = find_nearest_neighbours(index, queries, k).select(
        "query_id", "vec_id", F.lit(True).alias("found")
    )
    ground_truth = find_nearest_neighbours(index, queries, k, exact=True).join(
        approximate, ["query_id", "vec_id"], "left"
    )
    hits, total = ground_truth.agg(F.count("found"), F.count("*")).first()
    return hits / total if total else 1.0


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    is_finite = F.forall("embedding", lambda value: F.abs(value) < float("inf"))
    is_nonzero = F.exists("embedding", lambda value: value != 0)
    rows = vectors.select(F.col("vec_id").cast("long"), "embedding")
    return rows.filter(F.col("vec_id").isNotNull() & is_finite & is_nonzero)


def _find_exact_neighbours(
    rows: DataFrame, sample_queries: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each sample query's ``k`` nearest vectors and the query index for each, in a single scan of the rows.

    Vectors with the same direction as the query are excluded, since any bucket width finds them.
    """
    dimension = sample_queries.shape[1]
    unit_queries = l2_normalize(sample_queries)

    def find_partition_top_k(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        query_idx = np.empty(0, np.int64)
        scores = np.empty(0)
        neighbours = np.empty((0, dimension))
        for batch in batches:
            vectors = np.unique(
                np.concatenate((neighbours, _to_matrix(batch["embedding"], dimension))),
                axis=0,
            )
            cosines = unit_queries @ l2_normalize(vectors).T
            cosines[cosines > _SAME_DIRECTION_COSINE] = -np.inf
            top_k = np.argpartition(-cosines, min(k, len(vectors)) - 1, axis=1)[:, :k]
            query_idx, positions = np.nonzero(
                np.take_along_axis(cosines, top_k, axis=1) > -np.inf
            )
            scores = cosines[query_idx, top_k[query_idx, positions]]
            neighbours = vectors[top_k[query_idx, positions]]
        yield pa.record_batch(
            {
                "trial": query_idx,
                "score": scores,
                "embedding": to_list_array(list(neighbours), np.float64),
            }
        )

    rank = F.row_number().over(
        Window.partitionBy("trial").orderBy(F.desc("score"), "embedding")
    )
    results = (
        rows.select("embedding")
        .mapInArrow(
            find_partition_top_k, "trial long, score double, embedding array<double>"
        )
        .groupBy("trial", "embedding")
        .agg(F.max("score").alias("score"))
        .withColumn("turn", rank)
        .filter(F.col("turn") <= k)
        .toArrow()
    )
    return _to_matrix(results["embedding"], dimension), results["trial"].to_numpy()


def _drop_excess_duplicates(rows: DataFrame, k: int) -> DataFrame:
    """Keep the ``k + 1`` smallest ids per vector. Ties go to the smaller id, so the rest never reach the top ``k``."""
    hashed = rows.withColumn("mark", F.xxhash64("embedding"))
    hot_hashes = stored(
        hashed.groupBy("mark").count().filter(F.col("count") > k + 1).select("mark")
    )
    if hot_hashes.isEmpty():
        return rows
    # Spark also applies the row_number limit within each task, before the shuffle.
    row_num = F.row_number().over(Window.partitionBy("embedding").orderBy("vec_id"))
    duplicates = (
        joined(hashed, hot_hashes, "mark", "left_semi")
        .distinct()
        .withColumn("turn", row_num)
    )
    capped_duplicates = stored(
        duplicates.filter(F.col("turn") <= k + 1).select(*rows.columns)
    )
    return (
        joined(hashed, hot_hashes, "mark", "left_anti")
        .select(*rows.columns)
        .union(capped_duplicates)
    )


def _search(
    rows: DataFrame,
    queries: DataFrame,
    hashing: HashTables | None,
    k: int,
    part_rows: int,
) -> DataFrame:
    """Return each query's top ``k`` rows from its probed buckets, or from all rows if ``hashing`` is None."""
    n_rows, n_queries = rows.count(), queries.count()
    n_cells = (
        _choose_cell_count(n_rows, n_queries, hashing, part_rows) if hashing else 1
    )
    if n_cells > 1:
        schema = queries.withColumn("buckets", F.lit(None).cast("array<long>")).schema
        query_probes = queries.mapInArrow(partial(_with_probes, hashing), schema)
        rows, queries = _assign_cells(rows, query_probes, n_cells, part_rows)
    else:
        n_shards, n_blocks = (
            F.lit(max(ceil(count / part_rows), 1)) for count in (n_rows, n_queries)
        )
        cell_columns = {"cell": F.lit(0), "shards": n_shards, "blocks": n_blocks}
        rows = rows.withColumns(cell_columns)
        queries = queries.withColumns(cell_columns)

    def build_cogroup_side(
        df: DataFrame, hash_axis: str, replicate_axis: str
    ) -> GroupedData:
        partition_id = F.pmod(
            F.hash("vec_id", "embedding"), F.col(f"{hash_axis}s")
        ).cast("int")
        replica_id = F.explode(
            F.sequence(F.lit(0), F.col(f"{replicate_axis}s").cast("int") - 1)
        )
        replicated = (
            df.withColumn(hash_axis, partition_id)
            .withColumn(replicate_axis, replica_id)
            .drop("shards", "blocks")
        )
        return replicated.groupBy("cell", "shard", "block")

    def search_shard(shard: pa.Table, query_block: pa.Table) -> pa.Table:
        return _search_shard(shard, query_block, hashing, k)

    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return (
        build_cogroup_side(rows, "shard", "block")
        .cogroup(build_cogroup_side(queries, "block", "shard"))
        .applyInArrow(search_shard, "query_id long, vec_id long, score double")
        .groupBy("query_id", "vec_id")
        .agg(F.max("score").alias("score"))
        .select("query_id", rank.alias("rank"), "vec_id", "score")
        .filter(F.col("rank") <= k)
    )


def _choose_cell_count(
    rows: int, queries: int, hashing: HashTables, part_rows: int
) -> int:
    """Choose either one cell or enough cells for about one shard each, whichever shuffles fewer vectors.

    Shuffle volume grows with rows times queries for one cell, but only with rows plus probes for many.
    """

    def estimate_shuffle(n_rows: int, n_queries: int, n_cells: int) -> int:
        return n_rows * ceil(n_queries / n_cells / part_rows) + n_queries * ceil(
            n_rows / n_cells / part_rows
        )

    n_entries = rows * len(hashing.offsets)
    n_probes = queries * len(hashing.offsets) * len(hashing.perturbations)
    n_cells = max(ceil(n_entries / part_rows), 1)
    return (
        n_cells
        if estimate_shuffle(n_entries, n_probes, n_cells)
        < estimate_shuffle(rows, queries, 1)
        else 1
    )


def _assign_cells(
    rows: DataFrame, queries: DataFrame, n_cells: int, part_rows: int
) -> list[DataFrame]:
    """Explode both sides by bucket, adding the bucket's ``cell`` and that cell's ``shards`` and ``blocks`` counts."""
    cell = F.pmod(F.xxhash64("buckets"), F.lit(n_cells))
    sides = [
        side.withColumn("buckets", F.explode("buckets")).withColumns(
            {"cell": cell, "buckets": F.array("buckets")}
        )
        for side in (rows, queries)
    ]
    shard_counts, block_counts = (
        side.groupBy("cell").agg(F.ceil(F.count("*") / part_rows).alias(name))
        for side, name in zip(sides, ("shards", "blocks"))
    )
    cell_shapes = stored(shard_counts.join(block_counts, "cell"))
    return [joined(side, cell_shapes, "cell") for side in sides]


def _search_shard(
    shard: pa.Table, query_block: pa.Table, hashing: HashTables | None, k: int
) -> pa.Table:
    results = {"query_id": [], "vec_id": [], "score": []}
    if len(shard) and len(query_block):
        dimension = len(shard["embedding"][0])
        ids = shard["vec_id"].to_numpy()
        vectors, queries = (
            rescale_vectors(_to_matrix(side["embedding"], dimension))
            for side in (shard, query_block)
        )
        norms = np.linalg.norm(vectors, axis=1)
        # Over-fetch by the number of duplicate ids so that k distinct ids remain after deduplication.
        fetch_count = k + len(ids) - len(np.unique(ids))
        if not hashing:
            candidate_lists = repeat(np.arange(len(ids)))
        elif "buckets" in query_block.column_names:
            candidate_lists = _iter_candidates(
                shard, split_list_array(query_block["buckets"].combine_chunks())
            )
        else:
            candidate_lists = _iter_candidates(shard, _iter_probes(hashing, queries))
        for query_id, query, row_idx in zip(
            query_block["vec_id"].to_pylist(), queries, candidate_lists
        ):
            row_idx = row_idx[ids[row_idx] != query_id]
            if len(row_idx):
                scores = np.einsum("ij,j->i", vectors[row_idx], query) / (
                    norms[row_idx] * np.linalg.norm(query)
                )
                top_k = _top_k_indices(scores, ids[row_idx], fetch_count)[:k]
                results["query_id"] += [query_id] * len(top_k)
                results["vec_id"] += ids[row_idx[top_k]].tolist()
                results["score"] += scores[top_k].tolist()
    return pa.table(
        results,
        pa.schema(
            {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
        ),
    )


def _iter_candidates(
    shard: pa.Table, probe_lists: Iterable[np.ndarray]
) -> Iterator[np.ndarray]:
    """For each probe list, yield the distinct indices of the shard rows in any of the probed buckets."""
    bucket_lists = shard["buckets"].combine_chunks()
    entries = bucket_lists.flatten().to_numpy()
    row_idx = np.repeat(np.arange(len(shard)), bucket_lists.value_lengths())
    order = np.argsort(entries)
    starts = find_run_starts(entries[order])
    buckets = entries[order[starts]]
    sizes = np.diff(starts, append=len(order))
    members = row_idx[order]
    for probes in map(np.sort, probe_lists):
        bucket_idx = np.minimum(np.searchsorted(buckets, probes), len(buckets) - 1)
        bucket_idx = bucket_idx[buckets[bucket_idx] == probes]
        is_candidate = np.zeros(len(shard), bool)
        is_candidate[members[concat_ranges(starts[bucket_idx], sizes[bucket_idx])]] = (
            True
        )
        yield np.flatnonzero(is_candidate)


def _top_k_indices(scores: np.ndarray, ids: np.ndarray, count: int) -> np.ndarray:
    """Return the indices of the ``count`` highest scores, best first, keeping only the first occurrence of each id."""
    min_score = np.partition(scores, -count)[-count] if len(scores) > count else -np.inf
    candidates = np.flatnonzero(scores >= min_score)
    top_k = candidates[np.lexsort((ids[candidates], -scores[candidates]))[:count]]
    return top_k[np.sort(np.unique(ids[top_k], return_index=True)[1])]


def _iter_probes(hashing: HashTables, queries: np.ndarray) -> Iterator[np.ndarray]:
    for start in range(0, len(queries), _VECTORS_PER_BATCH):
        yield from map(
            np.ravel, hashing.probes(queries[start : start + _VECTORS_PER_BATCH])
        )


def _with_probes(
    hashing: HashTables, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Add the ``buckets`` each query probes. Probe lists are much larger than vectors, so batches are kept small."""
    for batch in batches:
        for start in range(0, len(batch), _VECTORS_PER_BATCH):
            chunk = batch.slice(start, _VECTORS_PER_BATCH)
            probes = _iter_probes(
                hashing, _to_matrix(chunk["embedding"], len(hashing.projections))
            )
            yield chunk.append_column("buckets", to_list_array(list(probes), np.int64))


def _compute_buckets(hashing: HashTables, embeddings: pa.Array) -> pa.Array:
    return to_list_array(
        list(hashing.buckets(_to_matrix(embeddings, len(hashing.projections)))),
        np.int64,
    )


def _to_matrix(list_array: pa.Array | pa.ChunkedArray, dimension: int) -> np.ndarray:
    combined = (
        list_array.combine_chunks()
        if isinstance(list_array, pa.ChunkedArray)
        else list_array
    )
    return (
        combined.flatten()
        .to_numpy(zero_copy_only=False)
        .astype(np.float64)
        .reshape(-1, dimension)
    )
