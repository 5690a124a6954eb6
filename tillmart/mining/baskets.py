"""Market basket analysis of SKUs bought in the same order."""

from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillmart.functions.conditions import all_not_null
from tillmart.functions.measures import zero_if_null, safe_divide
from tillmart.operators.sales import filter_effective_sales
from tillmart.scaling.graphs import connected_components
from tillmart.scaling.lookups import join_lookup
from tillmart.scaling.pairs import build_item_sets, count_cooccurrences
from tillmart.sources import Source, materialize, read_table


def sku_pair_affinity(
    spark: SparkSession, source: Source, min_orders: int = 2
) -> DataFrame:
    """Find the pairs of SKUs that are bought together, with attach rates and lift.

    ``attach_a`` is the fraction of orders with ``sku_a`` that also contain ``sku_b``. A ``lift`` above
    1 means that the two co-occur more often than expected by chance.
    """
    baskets = _load_baskets(spark, source)
    count_product = F.col("groups_a").cast("double") * F.col("groups_b")
    total_baskets = baskets.agg(F.sum("weight").cast("double")).scalar()
    return count_cooccurrences(baskets, F.lit(min_orders)).select(
        F.col("a").alias("sku_a"),
        F.col("b").alias("sku_b"),
        F.col("shared").alias("pair_orders"),
        F.col("groups_a").alias("orders_a"),
        F.col("groups_b").alias("orders_b"),
        safe_divide("shared", "groups_a").alias("attach_a"),
        safe_divide("shared", "groups_b").alias("attach_b"),
        safe_divide(F.col("shared") * total_baskets, count_product).alias("lift"),
    )


def frequent_sku_sets(
    spark: SparkSession,
    source: Source,
    max_size: int = 4,
    min_orders: int = 3,
    one_order_in: int = 10_000,
) -> DataFrame:
    """Find bundle candidates: frequent itemsets of two or more SKUs bought in the same order.

    An itemset needs at least ``min_orders`` orders and a support of at least ``1 / one_order_in``.
    Itemsets grow one SKU at a time, and only those that are already frequent are extended, which
    avoids enumerating every subset of a bulk order.
    """
    baskets = _load_baskets(spark, source)
    total_baskets = baskets.agg(zero_if_null(F.sum("weight"))).first()[0]
    min_support_count = max(min_orders, ceil(total_baskets / one_order_in))

    pairs = count_cooccurrences(baskets, F.lit(min_support_count))
    frequent_itemsets = all_itemsets = materialize(
        pairs.select(
            F.array("a", "b").alias("sku_ids"), F.col("shared").alias("orders")
        )
    )
    projected_baskets = (
        baskets.filter(F.size("items") > 2)
        .withColumn("first", F.explode("items"))
        .select(F.array("first").alias("stem"), F.col("items").alias("rest"), "weight")
    )
    for _ in range(2, max_size):
        projected_baskets = _extend_prefixes(projected_baskets, frequent_itemsets)
        frequent_itemsets = materialize(
            projected_baskets.withColumn("last", F.explode("rest"))
            .groupBy(F.array_append("stem", F.col("last")).alias("sku_ids"))
            .agg(F.sum("weight").alias("orders"))
            .filter(F.col("orders") >= min_support_count)
        )
        all_itemsets = all_itemsets.union(frequent_itemsets)
    return all_itemsets.select(
        "sku_ids",
        F.size("sku_ids").alias("set_size"),
        "orders",
        safe_divide("orders", F.lit(total_baskets)).alias("support"),
    )


def _extend_prefixes(
    projected_baskets: DataFrame, frequent_itemsets: DataFrame
) -> DataFrame:
    """Extend each prefix (``stem``) by one SKU from its remaining candidates (``rest``).

    Each row represents the baskets that contain its prefix and candidates. A SKU stays a candidate only
    if it completes a frequent itemset both with the old prefix and with the new one minus its first SKU.
    """
    size = F.size("sku_ids")
    extensions = frequent_itemsets.groupBy(
        F.slice("sku_ids", 1, size - 1).alias("start")
    ).agg(F.sort_array(F.collect_list(F.element_at("sku_ids", -1))).alias("endings"))

    def prune_candidates(df: DataFrame, min_candidates: int) -> DataFrame:
        candidates = F.array_intersect("endings", "rest")
        pruned = join_lookup(df, extensions, "start", "inner").select(
            "stem", candidates.alias("rest"), "weight"
        )
        return pruned.filter(F.size("rest") >= min_candidates)

    return prune_candidates(
        prune_candidates(projected_baskets.withColumn("start", F.col("stem")), 2)
        .groupBy("stem", "rest")
        .agg(F.sum("weight").alias("weight"))
        .withColumn("next", F.explode("rest"))
        .withColumn("stem", F.array_append("stem", F.col("next")))
        .withColumn("start", F.slice("stem", 2, F.size("stem"))),
        1,
    )


def sku_families(
    spark: SparkSession, source: Source, min_orders: int = 2, min_percent: int = 2
) -> DataFrame:
    """Group SKUs into families, the connected components of the co-purchase graph.

    Two SKUs are linked if they share at least ``min_orders`` orders and their Jaccard similarity reaches ``min_percent``.
    """
    baskets = _load_baskets(spark, source)
    union_count = F.col("groups_a") + F.col("groups_b") - F.col("shared")
    edges = materialize(
        count_cooccurrences(baskets, F.lit(min_orders))
        .filter(F.col("shared") * 100 >= union_count * min_percent)
        .select("a", "b")
    )
    degrees = (
        edges.select(F.explode(F.array("a", "b")).alias("node")).groupBy("node").count()
    )
    return (
        baskets.select(F.explode("items").alias("node"))
        .distinct()
        .join(connected_components(edges), "node", "left")
        .join(degrees, "node", "left")
        .select(
            F.col("node").alias("sku_id"),
            F.coalesce("component", "node").alias("family_id"),
            F.coalesce("size", F.lit(1)).alias("family_size"),
            zero_if_null("count").alias("links"),
        )
    )


def _load_baskets(spark: SparkSession, source: Source) -> DataFrame:
    lines = filter_effective_sales(read_table(spark, source, "order_lines")).filter(
        all_not_null("sku_id")
    )
    return build_item_sets(lines, "order_id", "sku_id")
