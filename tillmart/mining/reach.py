"""Greedy selection of the SKUs that maximize unique buyer reach."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillmart.functions.measures import safe_divide, rows_through_current
from tillmart.operators.sales import filter_member_sales
from tillmart.scaling.lookups import join_lookup
from tillmart.sources import Source, materialize, read_table


def widest_reach_skus(spark: SparkSession, source: Source, picks: int = 5) -> DataFrame:
    """Select up to ``picks`` SKUs per product line to maximize buyer reach when shelf space is limited.

    Best sellers often have overlapping buyers, so this uses greedy maximum coverage. Each iteration
    selects the SKU with the most ``new_buyers``: members who bought no previously selected SKU.
    ``reach_share`` is the cumulative fraction of the product line's buyers covered. Selection stops
    early for a product line once all its buyers are covered.
    """
    if picks < 1:
        raise ValueError("picks must be at least 1")
    buyer_groups = materialize(
        filter_member_sales(
            read_table(spark, source, "order_lines"), "product_line", "sku_id"
        )
        .groupBy("product_line", "member_id")
        .agg(F.sort_array(F.collect_set("sku_id")).alias("skus"))
        .groupBy("product_line", "skus")
        .agg(F.count("*").alias("members"))
    )
    uncovered_buyers, selections = buyer_groups, []
    for pick_rank in range(1, picks + 1):
        top_skus = materialize(_get_top_sku_per_product_line(uncovered_buyers))
        selections.append(top_skus.withColumn("pick_rank", F.lit(pick_rank)))
        buyers_with_top_sku = join_lookup(
            uncovered_buyers, top_skus, "product_line", "inner"
        )
        uncovered_buyers = buyers_with_top_sku.filter(
            ~F.array_contains("skus", F.col("sku_id"))
        ).select(*buyer_groups.columns)

    buyer_totals = buyer_groups.groupBy("product_line").agg(
        F.sum("members").alias("line_buyers")
    )
    cumulative_buyers = F.sum("new_buyers").over(
        rows_through_current(Window.partitionBy("product_line").orderBy("pick_rank"))
    )
    return (
        reduce(DataFrame.union, selections)
        .join(buyer_totals, "product_line")
        .select(
            "product_line",
            "pick_rank",
            "sku_id",
            "new_buyers",
            safe_divide(cumulative_buyers, "line_buyers").alias("reach_share"),
        )
    )


def _get_top_sku_per_product_line(buyer_groups: DataFrame) -> DataFrame:
    """Return the SKU with the most buyers in each product line, breaking ties by lowest ``sku_id``."""
    return (
        buyer_groups.select(
            "product_line", F.explode("skus").alias("sku_id"), "members"
        )
        .groupBy("product_line", "sku_id")
        .agg(F.sum("members").alias("members"))
        .groupBy("product_line")
        .agg(
            F.min_by("sku_id", F.struct(-F.col("members"), "sku_id")).alias("sku_id"),
            F.max("members").alias("new_buyers"),
        )
    )
