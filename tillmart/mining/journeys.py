"""SKU transitions between members' consecutive purchases."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillmart.functions.measures import zero_if_null
from tillmart.operators.sales import filter_member_sales
from tillmart.scaling.graphs import pagerank
from tillmart.scaling.pairs import count_pairs_between_arrays
from tillmart.scaling.skew import Skew
from tillmart.scaling.timelines import pair_consecutive_events
from tillmart.sources import Source, materialize, read_table


def next_purchase_centrality(
    spark: SparkSession, source: Source, damping: float = 0.85
) -> DataFrame:
    """Score SKUs by their centrality in the graph of transitions between members' consecutive purchases.

    Each transition links every SKU of the earlier purchase to every other SKU of the later one.
    ``in_weight`` is a SKU's weighted in-degree and ``score`` is its weighted PageRank.
    """
    lines = filter_member_sales(
        read_table(spark, source, "order_lines"), "sku_id", "paid_ts"
    )
    purchases = lines.groupBy("member_id", "paid_ts").agg(
        F.collect_set("sku_id").alias("skus")
    )
    transitions = pair_consecutive_events(
        purchases, ["member_id"], "paid_ts", "skus", Skew(lines).of("member_id")
    )
    transition_counts = transitions.groupBy("earlier", "later").agg(
        F.count("*").alias("weight")
    )
    edges = materialize(
        count_pairs_between_arrays(
            transition_counts, "earlier", "later", F.col("a") != F.col("b")
        )
    )
    skus = materialize(lines.select(F.col("sku_id").alias("node")).distinct())
    in_weights = edges.groupBy(F.col("b").alias("node")).agg(
        F.sum("weight").alias("in_weight")
    )
    return (
        pagerank(skus, edges, damping)
        .join(in_weights, "node", "left")
        .select(
            F.col("node").alias("sku_id"),
            zero_if_null("in_weight").alias("in_weight"),
            "score",
        )
    )
