"""Tests for nearest-neighbour search, checked against brute force."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame

from tests.llm.support import with_conflicting_columns
from tests.support import get_sample_data_path
from tillmart.llm.neighbours import (
    _choose_cell_count,
    build_index,
    measure_recall,
    find_nearest_neighbours,
)
from tillmart.llm.queries import read_corpus_table
from tillmart.llm.stable_hashes import perturbation_sets

EMBEDDINGS_SCHEMA = pa.schema(
    {"vec_id": pa.int64(), "embedding": pa.list_(pa.float64())}
)


def make_embeddings_df(spark, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(
        pa.Table.from_pylist(
            [dict(zip(EMBEDDINGS_SCHEMA.names, row)) for row in rows], EMBEDDINGS_SCHEMA
        )
    )


def make_clustered_vectors(clusters: int, members: int) -> np.ndarray:
    rng = np.random.default_rng(0)
    centres = np.tile(rng.standard_normal((clusters, 32)), (members, 1))
    return centres + 0.2 * rng.standard_normal(centres.shape)


def test_sharded_search_has_high_recall_and_exact_scores(spark):
    embeddings_df = read_corpus_table(
        spark, get_sample_data_path("sf0.1"), "embeddings"
    )
    index = build_index(embeddings_df)
    queries_df = embeddings_df.where("vec_id % 4 = 0")
    neighbours = (
        find_nearest_neighbours(index, queries_df, shard_values=64 * 400)
        .toPandas()
        .sort_values(["query_id", "rank"])
    )

    vectors = np.stack(embeddings_df.toPandas().sort_values("vec_id").embedding).astype(
        float
    )
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    similarities = vectors @ vectors.T - 9 * np.eye(len(vectors))
    assert np.allclose(
        neighbours.score,
        similarities[neighbours.query_id, neighbours.vec_id],
        rtol=0,
        atol=1e-12,
    )
    assert (np.diff(neighbours.score.to_numpy().reshape(500, 5)) <= 0).all()
    assert (
        neighbours.score >= np.sort(similarities)[neighbours.query_id, -5] - 1e-12
    ).mean() >= 0.95
    assert measure_recall(index, queries_df) >= 0.95


def test_probes_scan_small_fraction_of_clustered_data(spark):
    vectors = make_clustered_vectors(clusters=200, members=20)
    lsh = build_index(make_embeddings_df(spark, list(enumerate(vectors)))).hashing
    buckets = lsh.buckets(vectors)
    assert (
        np.mean(
            [
                np.isin(buckets, probes).any(axis=1).mean()
                for probes in lsh.probes(vectors[-20:])
            ]
        )
        < 0.02
    )


def test_candidate_count_stays_bounded_as_table_grows(spark):
    def compute_mean_candidate_count(vectors: np.ndarray) -> float:
        lsh = build_index(make_embeddings_df(spark, list(enumerate(vectors)))).hashing
        buckets = lsh.buckets(vectors)
        return np.mean(
            [
                np.isin(buckets, probes).any(axis=1).sum()
                for probes in lsh.probes(vectors[:5])
            ]
        )

    vectors = np.random.default_rng(0).standard_normal((60_000, 5))
    assert compute_mean_candidate_count(vectors) < 2 * compute_mean_candidate_count(
        vectors[:10_000]
    )


def test_routing_queries_by_bucket_does_not_change_results(spark):
    """Shards of 20 rows simulate a large table and split the bucket holding the 60 near-identical vectors."""
    vectors = make_clustered_vectors(clusters=100, members=12)
    vectors[:60] = vectors[0] + 1e-3 * vectors[60:120]
    embeddings_df = make_embeddings_df(spark, list(enumerate(vectors)))
    index = build_index(embeddings_df, tables=4, hashes=6, max_probes=4)
    assert (
        _choose_cell_count(1200, 1200, index.hashing, 20)
        > 1
        == _choose_cell_count(1200, 1200, index.hashing, 1 << 15)
    )
    routed = sorted(
        find_nearest_neighbours(index, embeddings_df, shard_values=32 * 20).collect()
    )
    baseline = sorted(find_nearest_neighbours(index, embeddings_df).collect())
    assert [row[:3] for row in routed] == [row[:3] for row in baseline] and len(
        routed
    ) == 5 * len(vectors)
    assert [row.score for row in routed] == pytest.approx(
        [row.score for row in baseline], abs=1e-12
    )


def test_breaks_ties_between_duplicate_vectors_by_smallest_id(spark, as_if_huge):
    rows = [
        *((vec_id, [3.0, 4.0]) for vec_id in range(300, 0, -1)),
        *[(2, [3.0, 4.0])] * 50,
        (0, [4.0, 3.0]),
    ]
    embeddings_df = make_embeddings_df(spark, rows)
    neighbours = sorted(
        find_nearest_neighbours(
            build_index(embeddings_df), embeddings_df.where("vec_id IN (0, 2, 300)")
        ).collect()
    )
    assert [row.vec_id for row in neighbours] == [
        1,
        2,
        3,
        4,
        5,
        1,
        3,
        4,
        5,
        6,
        1,
        2,
        3,
        4,
        5,
    ]


def test_probes_start_at_query_bucket_then_cross_nearest_boundaries():
    perturbations = [
        tuple(np.flatnonzero(probe)) for probe in perturbation_sets(hashes=3, count=100)
    ]
    assert perturbations[:4] == [(), (0,), (1,), (0, 1)]
    assert len(set(perturbations)) == len(perturbations) == 3**3


def test_handles_edge_case_vectors_ties_and_too_few_candidates(spark):
    valid_rows = [
        (0, [1, 0]),
        (3, [2, 0]),
        (2, [1e300, 0]),
        (4, [-1, 0]),
        (4, [-1, 0]),
        (5, [0, 1e-300]),
        (5, [-1, 1]),
    ]
    invalid_vectors = [
        None,
        [],
        [0, 0],
        [1, None],
        [1, float("nan")],
        [float("inf"), 0],
        [1, 0, 0],
    ]
    embeddings_df = with_conflicting_columns(
        make_embeddings_df(
            spark, [*valid_rows, *enumerate(invalid_vectors, 10), (None, [1, 0])]
        ),
        "buckets",
    )
    neighbours_df = find_nearest_neighbours(
        build_index(embeddings_df), embeddings_df.where("vec_id = 0 OR vec_id >= 10")
    )
    assert sorted(neighbours_df.collect()) == [
        (0, 1, 2, 1.0),
        (0, 2, 3, 1.0),
        (0, 3, 5, 0.0),
        (0, 4, 4, -1.0),
    ]


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]])
def test_returns_no_neighbours_for_fewer_than_two_vectors(spark, rows):
    embeddings_df = make_embeddings_df(spark, rows)
    assert (
        find_nearest_neighbours(build_index(embeddings_df), embeddings_df).collect()
        == []
    )
