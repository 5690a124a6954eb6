"""Member segmentation by k-means clustering on product line mix."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillmart.operators.sales import filter_member_sales
from tillmart.sources import Source, materialize, read_table

# K-means has converged once an iteration reduces the mean squared distance by less than this.
CONVERGENCE_TOLERANCE = 5e-5

# A vector within this distance of a centroid is treated as equal to it.
DISTANCE_EPSILON = 1e-9


def member_clusters(
    spark: SparkSession, source: Source, num_clusters: int = 8
) -> DataFrame:
    """Cluster members using k-means on each product line's share of their order lines.

    ``distance`` is the Euclidean distance from a member's vector to its cluster centroid. Centroids are
    initialized by grouping members by their top product line, which ``pyspark.ml`` does not support.
    The fit is therefore never worse than that grouping, and cluster IDs are stable across reruns.
    """
    lines = filter_member_sales(
        read_table(spark, source, "order_lines"), "product_line"
    )
    mix_vectors = materialize(_build_product_mix_vectors(lines))
    top_product_lines = (
        mix_vectors.groupBy("favourite")
        .count()
        .orderBy(F.desc("count"), "favourite")
        .take(num_clusters)
    )
    if not top_product_lines:
        return spark.createDataFrame(
            [], "member_id bigint, line_count bigint, cluster_id int, distance double"
        )
    seed_product_lines = F.lit(
        [row.favourite for row in top_product_lines[: num_clusters - 1]]
    ).cast("array<string>")
    product_lines, _, centroids = _compute_centroids(
        mix_vectors,
        F.pmod(
            F.array_position(seed_product_lines, F.col("favourite")) - 1,
            F.lit(num_clusters),
        ),
    )

    converged = False
    while not converged:
        prev_centroids = centroids
        assignments = mix_vectors.withColumn(
            "cluster_id", _nearest_centroid(product_lines, prev_centroids)
        )
        _, cluster_sizes, centroids = _compute_centroids(
            assignments, F.col("cluster_id")
        )
        distance = _centroid_distances(product_lines, centroids)[
            F.col("cluster_id")
        ].alias("distance")
        no_empty_clusters = len(centroids) == len(prev_centroids)
        converged = (
            no_empty_clusters
            and np.average(
                ((centroids - prev_centroids) ** 2).sum(axis=1), weights=cluster_sizes
            )
            < CONVERGENCE_TOLERANCE
        )
        if no_empty_clusters and len(centroids) < num_clusters:
            outlier = assignments.agg(
                F.max(F.struct(distance, "lines", "shares"))
            ).first()[0]
            if outlier.distance > DISTANCE_EPSILON:
                new_centroid = np.bincount(
                    pc.index_in(outlier.lines, product_lines),
                    outlier.shares,
                    len(product_lines),
                )
                centroids = np.vstack([centroids, new_centroid])
                converged = False
    return assignments.select("member_id", "line_count", "cluster_id", distance)


def _build_product_mix_vectors(lines: DataFrame) -> DataFrame:
    """Build a sparse vector per member as parallel arrays of purchased product ``lines`` and their ``shares``."""
    counts = F.col("bought.count")
    return (
        lines.groupBy("member_id", "product_line")
        .count()
        .groupBy("member_id")
        .agg(
            F.sum("count").alias("line_count"),
            F.sort_array(F.collect_list(F.struct("product_line", "count"))).alias(
                "bought"
            ),
        )
        .select(
            "member_id",
            "line_count",
            F.col("bought.product_line").alias("lines"),
            F.transform(counts, lambda count: count / F.col("line_count")).alias(
                "shares"
            ),
            F.col("bought.product_line")[
                F.array_position(counts, F.array_max(counts)) - 1
            ].alias("favourite"),
        )
    )


def _compute_centroids(
    mix_vectors: DataFrame, cluster_id: Column
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the sorted product line names, the cluster sizes and the cluster centroids."""
    share_sums = (
        mix_vectors.withColumn("group", cluster_id)
        .select("group", F.inline(F.arrays_zip("lines", "shares")))
        .groupBy("group", "lines")
        .agg(F.sum("shares").alias("shares"))
        .toArrow()
    )
    product_lines = share_sums["lines"].unique().sort()
    cluster_ids, row_indices = np.unique(share_sums["group"], return_inverse=True)
    totals = np.zeros((len(cluster_ids), len(product_lines)))
    totals[row_indices, pc.index_in(share_sums["lines"], product_lines).to_numpy()] = (
        share_sums["shares"].to_numpy()
    )
    cluster_sizes = totals.sum(axis=1).round()
    return product_lines, cluster_sizes, totals / cluster_sizes[:, None]


def _nearest_centroid(product_lines: pa.Array, centroids: np.ndarray) -> Column:
    distances = _centroid_distances(product_lines, centroids)
    return (F.array_position(distances, F.array_min(distances)) - 1).cast("int")


def _centroid_distances(product_lines: pa.Array, centroids: np.ndarray) -> Column:
    """Return the Euclidean distance from a sparse product mix vector to each centroid.

    Product lines absent from the vector contribute the centroid's squared value to the squared distance.
    """

    @F.arrow_udf("array<double>")
    def compute_distances(member_product_lines: pa.Array, shares: pa.Array) -> pa.Array:
        row_indices = np.repeat(
            np.arange(len(member_product_lines)), member_product_lines.value_lengths()
        )
        feature_indices = pc.index_in(
            member_product_lines.flatten(), product_lines
        ).to_numpy()
        shares = shares.flatten().to_numpy()
        squared_distances = np.empty((len(centroids), len(member_product_lines)))
        for distance_row, centroid in zip(squared_distances, centroids):
            centroid_shares = centroid[feature_indices]
            has_absent_features = np.bincount(
                row_indices, centroid_shares > 0
            ) < np.count_nonzero(centroid)
            absent_sum_squares = np.maximum(
                centroid @ centroid - np.bincount(row_indices, centroid_shares**2), 0
            )
            distance_row[:] = (
                np.bincount(row_indices, (shares - centroid_shares) ** 2)
                + has_absent_features * absent_sum_squares
            )
        return pa.ListArray.from_arrays(
            np.arange(len(member_product_lines) + 1) * len(centroids),
            np.sqrt(squared_distances.T).ravel(),
        )

    return compute_distances("lines", "shares")
