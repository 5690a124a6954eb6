"""Approximate distinct counts of buyers and orders, using sketches that can be persisted and merged."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillmart.functions.conditions import all_not_null
from tillmart.functions.dates import campaign_window
from tillmart.operators.sales import (
    filter_effective_sales,
    filter_member_sales,
    filter_reportable_lines,
)
from tillmart.rules import DEFAULT_RULES, Rules
from tillmart.sources import Source, open_target, read_table

# Sketches have 2 ** 13 buckets, for a standard error of about 1.1% at any cardinality.
SKETCH_BITS = 13


def approx_buyer_cube(
    spark: SparkSession, source: Source, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Estimate distinct buyers and orders for every combination of year, store and product line.

    ``rolled_up`` is the grouping ID bitmask: 4 for year, 2 for store and 1 for product line. Sketches
    are built once, at the finest grain, and merged to produce the subtotals.
    """
    dimensions = ["cal_year", "store_id", "product_line"]
    return (
        filter_effective_sales(
            filter_reportable_lines(read_table(spark, source, "order_lines"), rules)
        )
        .groupBy(*dimensions)
        .agg(
            F.count("*").alias("lines"),
            _sketch("member_id").alias("buyers"),
            _sketch("order_id").alias("orders"),
        )
        .cube(*dimensions)
        .agg(
            F.grouping_id().cast("int").alias("rolled_up"),
            F.sum("lines").alias("line_count"),
            _merged_estimate("buyers").alias("buyers"),
            _merged_estimate("orders").alias("orders"),
        )
        .select("rolled_up", *dimensions, "line_count", "buyers", "orders")
    )


def approx_campaign_reach(
    spark: SparkSession,
    source: Source,
    sketches: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Publish daily buyer sketches to the ``sketches`` path and estimate campaign reach from that table alone."""
    daily_buyers = build_daily_buyer_sketches(
        read_table(spark, source, "order_lines"), rules
    )
    table = open_target(spark, sketches, "daily_buyers")
    table.replace(daily_buyers)
    return estimate_campaign_reach(table.read(), rules)


def build_daily_buyer_sketches(
    order_lines: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Build one HyperLogLog sketch of buyers per day and product line, each at most about 4 KB."""
    member_sales = filter_member_sales(
        filter_reportable_lines(order_lines, rules), "txn_date"
    )
    return member_sales.groupBy("txn_date", "product_line").agg(
        _sketch("member_id").alias("buyers")
    )


def estimate_campaign_reach(
    sketches: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Estimate distinct buyers per campaign and product line. To query another date range, define it as a campaign."""
    return (
        sketches.withColumn("window", campaign_window(F.col("txn_date"), rules))
        .filter(all_not_null("window"))
        .groupBy("window.campaign", "window.campaign_year", "product_line")
        .agg(F.count("*").alias("sale_days"), _merged_estimate("buyers").alias("reach"))
    )


def approx_line_overlap(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the yearly buyer overlap for each pair of product lines, to measure cross-selling.

    Theta sketches support intersection, so the self-join pairs product lines rather than buyer-level rows.
    """
    line_sketches = (
        filter_member_sales(
            read_table(spark, source, "order_lines"), "product_line", "txn_date"
        )
        .groupBy(F.year("txn_date").alias("sale_year"), "product_line")
        .agg(F.theta_sketch_agg("member_id", SKETCH_BITS).alias("buyers"))
    )
    union_size = F.theta_sketch_estimate(
        F.theta_union("buyers_a", "buyers_b", SKETCH_BITS)
    )
    overlap_size = F.theta_sketch_estimate(F.theta_intersection("buyers_a", "buyers_b"))
    return (
        line_sketches.toDF("sale_year", "line_a", "buyers_a")
        .join(line_sketches.toDF("sale_year", "line_b", "buyers_b"), "sale_year")
        .filter(F.col("line_a") < F.col("line_b"))
        .select(
            "sale_year",
            "line_a",
            "line_b",
            union_size.alias("either_buyers"),
            overlap_size.alias("shared_buyers"),
        )
        .withColumn("shared_buyers", F.least("shared_buyers", "either_buyers"))
    )


def _sketch(column: str) -> Column:
    return F.hll_sketch_agg(column, SKETCH_BITS)


def _merged_estimate(sketch_col: str) -> Column:
    """Merge HyperLogLog sketches and estimate the distinct count.

    The estimate of an incrementally built sketch depends on insertion order. Unioning the sketch
    with itself removes that dependency, so the result is deterministic for a given set of values.
    """
    merged = F.hll_union_agg(sketch_col)
    return F.hll_sketch_estimate(F.hll_union(merged, merged))
