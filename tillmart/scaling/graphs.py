"""Connected components and PageRank implemented with joins and aggregations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillmart.scaling.lookups import fits_broadcast, join_lookup
from tillmart.scaling.skew import Skew, broadcast_or_salted_join
from tillmart.session import override_settings, shuffle_partitions
from tillmart.sources import materialize

# Number of PageRank iterations to run before materializing the scores and checking convergence.
STEPS_PER_CHECK = 8

# Iterations have the same plan and known sizes, so avoid the cost of replanning and recompiling each one.
STEP_SETTINGS = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.codegen.useIdInClassName": "false",
}


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` with its ``component`` id (the minimum node) and the component's ``size``.

    ``edges`` must be materialized and satisfy ``a < b``.

    This alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014), until every component is a star around its minimum node. A long chain
    takes a logarithmic number of iterations, and no step collects a high-degree node's neighbours.
    """
    while not _is_star_forest(edges):
        edges = materialize(_small_star(materialize(_large_star(edges))))
    roots = edges.groupBy("a").agg((F.count("*") + 1).alias("size"))
    leaves = broadcast_or_salted_join(edges, roots, Skew(edges), "a")
    return (
        leaves.select("b", "a", "size")
        .union(roots.select("a", "a", "size"))
        .toDF("node", "component", "size")
    )


def _with_min_neighbour(edges: DataFrame, node_col: str) -> DataFrame:
    min_neighbours = edges.groupBy("b").agg(F.min("a")).toDF(node_col, "lowest")
    return broadcast_or_salted_join(edges, min_neighbours, Skew(edges), node_col)


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    return _with_min_neighbour(edges, "a").select(
        F.coalesce("lowest", "a").alias("a"), "b"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    relinked_node = F.when(F.col("a") == F.col("lowest"), F.col("b")).otherwise(
        F.col("a")
    )
    return (
        _with_min_neighbour(edges, "b")
        .select("lowest", relinked_node)
        .toDF("a", "b")
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether the graph is a star forest: every node with a smaller neighbour has degree 1."""
    endpoints = edges.select(F.posexplode(F.array("a", "b")).alias("is_larger", "node"))
    nodes = endpoints.groupBy("node").agg(
        F.max("is_larger").alias("is_larger"), F.count("*").alias("degree")
    )
    return nodes.filter("is_larger = 1 AND degree > 1").isEmpty()


def pagerank(
    nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-9
) -> DataFrame:
    """Compute the PageRank ``score`` of each ``node``.

    ``edges`` must be materialized and directed from ``a`` to ``b``, with a positive ``weight``.

    Teleportation goes through a virtual null node. Each iteration is then one join and one sum, with
    no separate pass for dangling nodes, and the relative scores of the real nodes are unchanged.
    Iteration stops when the L1 change in scores over one step is below ``tolerance``.
    """
    if not 0 < damping < 1:
        raise ValueError("damping must lie between 0 and 1")
    # A node has at most one transition from each other node, so partitioning by destination cannot
    # overload a task, and lets every iteration aggregate without a shuffle.
    transitions = (
        _build_transitions(nodes, edges, damping)
        .repartition(shuffle_partitions(nodes.sparkSession), "b")
        .persist()
    )
    try:
        with override_settings(nodes.sparkSession, STEP_SETTINGS):
            scores = _run_power_iteration(transitions, tolerance).filter(
                "node IS NOT NULL"
            )
    finally:
        transitions.unpersist()
    return scores.withColumn(
        "score", F.col("score") / scores.agg(F.sum("score")).scalar()
    )


def _run_power_iteration(transitions: DataFrame, tolerance: float) -> DataFrame:
    """Run power iteration from uniform scores until the L1 change over one step is below ``tolerance``."""
    scores = materialize(
        transitions.filter("a IS NULL").select(
            F.col("b").alias("node"), F.col("chance").alias("score")
        )
    )
    # Every iteration has one score per node, so the broadcast size only needs checking once.
    can_broadcast = fits_broadcast(scores)

    def propagate_scores(scores: DataFrame) -> DataFrame:
        contributions = transitions.join(
            F.broadcast(scores) if can_broadcast else scores,
            F.col("a").eqNullSafe(F.col("node")),
        )
        return (
            contributions.groupBy("b")
            .agg(F.sum(F.col("chance") * F.col("score")))
            .toDF("node", "score")
        )

    while True:
        for _ in range(STEPS_PER_CHECK):
            scores = propagate_scores(scores)
        scores = materialize(scores)
        signed_scores = propagate_scores(scores).union(
            scores.withColumn("score", -F.col("score"))
        )
        deltas = signed_scores.groupBy("node").agg(F.abs(F.sum("score")).alias("shift"))
        if deltas.agg(F.sum("shift")).first()[0] < tolerance:
            return scores


def _build_transitions(nodes: DataFrame, edges: DataFrame, damping: float) -> DataFrame:
    """Build the transition probabilities (``chance``) from ``a`` to ``b``, including the virtual null node's."""
    null_node = F.lit(None).cast(nodes.schema["node"].dataType)
    out_weights = edges.groupBy("a").agg(F.sum("weight").alias("outgoing"))
    edge_transitions = join_lookup(edges, out_weights, "a").select(
        "a", "b", damping * F.col("weight") / F.col("outgoing")
    )
    to_null_node = join_lookup(
        nodes.select(F.col("node").alias("a")), out_weights, "a"
    ).select(
        "a", null_node, F.when(F.col("outgoing").isNull(), 1.0).otherwise(1 - damping)
    )
    from_null_node = nodes.select(
        null_node, "node", F.lit(damping / max(nodes.count(), 1))
    )
    # A self-loop on the null node keeps the scores from oscillating when few nodes have outgoing edges.
    self_loop = nodes.sparkSession.range(1, numPartitions=1).select(
        null_node, null_node, F.lit(1 - damping)
    )
    return (
        edge_transitions.union(to_null_node)
        .union(from_null_node)
        .union(self_loop)
        .toDF("a", "b", "chance")
    )
