"""Reconcile the mart's totals with the source order lines."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillmart.functions.conditions import (
    all_not_null,
    is_excluded,
    is_list_sale,
    is_reportable,
)
from tillmart.functions.measures import to_money_total, zero_if_null
from tillmart.operators.baskets import ORDER_DAY_KEY, aggregate_order_quantities
from tillmart.operators.geography import with_geography
from tillmart.operators.sales import filter_list_price_sales
from tillmart.rules import DEFAULT_RULES, Rules
from tillmart.scaling.lookups import join_lookup
from tillmart.scaling.skew import Skew, broadcast_or_salted_join
from tillmart.sources import Source, materialize, read_table


def sales_mart_reconciliation(
    spark: SparkSession, source: Source, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Count, per month, the order lines that the mart excludes (by reason), retains or fans out.

    The mart emits a line once per combination of store location and member on its order that day.
    This computes the fan-out factor without generating the rows, so ``mart_rows`` and ``mart_amount``
    predict the mart's totals at a fraction of the cost of building it.
    """
    order_lines = read_table(spark, source, "order_lines")
    lines = join_lookup(
        order_lines, _count_locations_per_store(spark, source), "store_id"
    )
    lines = broadcast_or_salted_join(
        lines,
        _find_multi_member_order_days(order_lines),
        Skew(order_lines),
        ORDER_DAY_KEY,
    )

    reportable = is_reportable(rules)
    fan_out = _coalesce_to_one("places") * _coalesce_to_one("members")
    return lines.groupBy("cal_year", "cal_month").agg(
        F.count("*").alias("source_lines"),
        F.count_if(~is_list_sale().eqNullSafe(True)).alias("not_list_sale"),
        F.count_if(is_list_sale() & ~all_not_null("distributor")).alias(
            "no_distributor"
        ),
        F.count_if(is_list_sale() & is_excluded(rules)).alias("excluded_distributor"),
        F.count_if(reportable).alias("reportable_lines"),
        zero_if_null(F.sum(F.when(reportable, fan_out))).alias("mart_rows"),
        to_money_total(F.sum(F.when(reportable, F.col("list_amount")))).alias(
            "reportable_amount"
        ),
        to_money_total(F.sum(F.when(reportable, F.col("list_amount") * fan_out))).alias(
            "mart_amount"
        ),
    )


def _count_locations_per_store(spark: SparkSession, source: Source) -> DataFrame:
    stores, maturity, tiers = (
        read_table(spark, source, table)
        for table in ("stores", "city_maturity", "city_tiers")
    )
    locations = with_geography(
        stores.select("store_id").distinct(), stores, maturity, tiers
    )
    return materialize(locations.groupBy("store_id").agg(F.count("*").alias("places")))


def _find_multi_member_order_days(order_lines: DataFrame) -> DataFrame:
    """Find orders with multiple members on one day. They are rare, so a broadcast join often avoids a shuffle."""
    member_counts = (
        aggregate_order_quantities(filter_list_price_sales(order_lines))
        .groupBy(*ORDER_DAY_KEY)
        .agg(F.count("*").alias("members"))
    )
    return materialize(member_counts.filter(F.col("members") > 1))


def _coalesce_to_one(column: str) -> Column:
    return F.coalesce(column, F.lit(1))
