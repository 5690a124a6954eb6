"""Locality-sensitive hashing (LSH) of unit vectors, with multi-probe bucket ordering.

Hashing follows Datar et al., "Locality-Sensitive Hashing Scheme Based on p-Stable
Distributions" (2004). Probing follows Lv et al., "Multi-Probe LSH" (2007).
"""

from dataclasses import dataclass, replace
from heapq import heappop, heappush

import numpy as np

# Minimum slot width, which applies when nearly all neighbours are duplicates.
_MIN_WIDTH = 0.05


@dataclass(frozen=True, eq=False)
class HashTables:
    """LSH tables that quantize Gaussian projections into slots of equal ``width`` and combine them into bucket ids.

    ``projections`` has shape (dimension, table, hash); ``offsets`` and ``factors`` have shape (table, hash).
    Each row of ``perturbations`` is one probe: a mask of the slot boundaries to cross, from nearest to farthest.
    """

    projections: np.ndarray
    offsets: np.ndarray
    factors: np.ndarray
    width: float
    perturbations: np.ndarray

    def buckets(self, vectors: np.ndarray) -> np.ndarray:
        """Return the bucket id of each vector in each table. Ids differ between tables."""
        return self._bucket_at(self._positions(vectors))

    def probes(self, vectors: np.ndarray) -> np.ndarray:
        """Return the bucket ids to probe, with shape (vector, table, probe), most likely to hold a neighbour first."""
        positions = self._positions(vectors)
        fractions = positions % 1
        nearest_first = np.argsort(
            np.concatenate((fractions, 1 - fractions), axis=2), axis=2
        )
        deltas = np.take_along_axis(
            np.concatenate((-self.factors, self.factors), axis=1)[None],
            nearest_first,
            axis=2,
        )
        return self._bucket_at(positions)[:, :, None] + deltas @ self.perturbations.T

    def _positions(self, vectors: np.ndarray) -> np.ndarray:
        return (
            np.tensordot(l2_normalize(vectors), self.projections, 1) / self.width
            + self.offsets
        )

    def _bucket_at(self, positions: np.ndarray) -> np.ndarray:
        return (np.floor(positions).astype(np.int64) * self.factors).sum(
            axis=2
        ) + np.arange(len(self.factors))


def make_random_tables(
    dimension: int, num_tables: int, hashes: int, max_probes: int, seed: int
) -> HashTables:
    """Create tables of ``hashes`` projections each, with the minimum slot width and all probes, for ``tune_tables``."""
    rng = np.random.default_rng(seed)
    return HashTables(
        projections=rng.standard_normal((dimension, num_tables, hashes)),
        offsets=rng.random((num_tables, hashes)),
        factors=rng.integers(1 << 32, 1 << 62, (num_tables, hashes)),
        width=_MIN_WIDTH,
        perturbations=perturbation_sets(hashes, max_probes),
    )


def tune_tables(
    tables: HashTables,
    queries: np.ndarray,
    neighbours: np.ndarray,
    query_indices: np.ndarray,
    target_recall: float,
) -> HashTables:
    """Find the smallest slot width, then the fewest probes, that reach ``target_recall`` on known ``neighbours``.

    ``query_indices`` maps each neighbour to its row in ``queries``.
    """
    if not len(neighbours):
        return tables
    width = max(
        np.median(
            np.linalg.norm(
                l2_normalize(neighbours) - l2_normalize(queries)[query_indices], axis=1
            )
        ),
        _MIN_WIDTH,
    )
    while True:
        tables = replace(tables, width=float(width))
        hits = (
            tables.probes(queries)[query_indices]
            == tables.buckets(neighbours)[:, :, None]
        ).any(axis=1)
        meets_target = (
            np.logical_or.accumulate(hits, axis=1).mean(axis=0) >= target_recall
        )
        if meets_target.any():
            return replace(
                tables, perturbations=tables.perturbations[: meets_target.argmax() + 1]
            )
        width *= 1.15


def perturbation_sets(hashes: int, count: int) -> np.ndarray:
    """Return up to ``count`` sets of slot boundaries, by ascending sum of expected squared distances from a query.

    The smaller the sum, the more likely a neighbour lies across exactly those boundaries. Boundaries
    ``j`` and ``2 * hashes - 1 - j`` are the two sides of one slot, and are never crossed together.
    """
    rank = np.arange(1, hashes + 1)
    near_costs = rank * (rank + 1) / (4 * (hashes + 1) * (hashes + 2))
    costs = np.concatenate((near_costs, (1 - rank / (hashes + 1) + near_costs)[::-1]))
    selected, heap = [()], [(costs[0], (0,))]
    while heap and len(selected) < count:
        _, boundaries = heappop(heap)
        if not any(2 * hashes - 1 - boundary in boundaries for boundary in boundaries):
            selected.append(boundaries)
        if (next_boundary := boundaries[-1] + 1) < 2 * hashes:
            for candidate in (
                (*boundaries[:-1], next_boundary),
                (*boundaries, next_boundary),
            ):
                heappush(heap, (costs[list(candidate)].sum(), candidate))
    return np.array(
        [np.isin(np.arange(2 * hashes), boundaries) for boundaries in selected],
        np.int64,
    )


def rescale_vectors(vectors: np.ndarray) -> np.ndarray:
    """Scale each vector by a power of two so that squaring cannot overflow. Cosine similarity is unchanged."""
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    vectors = rescale_vectors(vectors)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
