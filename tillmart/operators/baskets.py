"""Basket features derived from the other lines in the same order.

Both operators require all list-price lines of the relevant orders, because non-reportable
lines are still part of a basket. Filter the result, not the input.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillmart.functions.conditions import all_not_null, is_true
from tillmart.functions.measures import if_effective
from tillmart.scaling.skew import Skew, broadcast_or_salted_join, with_group_totals
from tillmart.sources import materialize

ORDER_DAY_KEY = ("order_id", "txn_date")
ORDER_PRODUCT_LINE_KEY = ("order_id", "product_line")


def with_basket_variety(lines: DataFrame, skew: Skew) -> DataFrame:
    """Add the booleans ``basket_other_sku``, ``basket_other_sku_same_line`` and ``basket_other_line``.

    A basket contains a value other than the line's own if and only if its minimum or maximum
    differs from that value, so no pairwise comparison of lines is needed.
    """
    aggs_by_key = {
        ORDER_PRODUCT_LINE_KEY: _min_max_aggregates("sku_id", "line"),
        ("order_id",): _min_max_aggregates("sku_id", "order")
        | _min_max_aggregates("product_line", "order"),
    }
    return with_group_totals(lines, skew, "order_id", aggs_by_key).select(
        *lines.columns,
        is_true(_has_other_value("sku_id", "order")).alias("basket_other_sku"),
        is_true(
            all_not_null("product_line") & _has_other_value("sku_id", "line")
        ).alias("basket_other_sku_same_line"),
        is_true(_has_other_value("product_line", "order")).alias("basket_other_line"),
    )


def aggregate_order_quantities(lines: DataFrame) -> DataFrame:
    """Sum the quantity per order, day and member, net of returns and including non-effective lines."""
    member_lines = lines.filter(all_not_null("member_id"))
    return member_lines.groupBy(*ORDER_DAY_KEY, "member_id").agg(
        F.sum("qty").alias("order_qty")
    )


def with_order_quantity(lines: DataFrame, skew: Skew) -> DataFrame:
    """Add ``order_qty``, a member's total quantity per order and day, and the boolean ``basket_multi_unit``.

    Each line fans out to one row per member on its order that day. Guest quantities are excluded,
    so an order without a member is never flagged as multi-unit.
    """

    def add_quantity_via_window(df: DataFrame) -> DataFrame:
        member_qty = F.sum("qty").over(Window.partitionBy(*ORDER_DAY_KEY, "member_id"))
        member_qty_struct = F.when(
            all_not_null("member_id", "txn_date"), F.struct("member_id", "order_qty")
        )
        return (
            df.repartition("order_id")
            .withColumn("order_qty", member_qty)
            .withColumn(
                "totals",
                F.collect_set(member_qty_struct).over(
                    Window.partitionBy(*ORDER_DAY_KEY)
                ),
            )
            .withColumn("order_qty", F.explode_outer("totals.order_qty"))
            .drop("totals")
        )

    def add_quantity_via_join(df: DataFrame) -> DataFrame:
        return broadcast_or_salted_join(
            df,
            materialize(aggregate_order_quantities(df).drop("member_id")),
            skew,
            ORDER_DAY_KEY,
        )

    lines_with_qty = skew.of("order_id").split(
        lines, add_quantity_via_window, add_quantity_via_join
    )
    return lines_with_qty.withColumn(
        "basket_multi_unit", is_true(F.col("order_qty") >= 2)
    )


def with_baskets(lines: DataFrame, skew: Skew) -> DataFrame:
    """Apply both basket operators, splitting off hot orders once so the remaining orders share one shuffle.

    Lines of hot orders are repartitioned round-robin. They may be exact duplicates, which compress
    to almost nothing on disk and which salting could not separate if they stayed in one partition.
    """
    hot_orders = skew.of("order_id")

    def add_basket_features(df: DataFrame, subset_skew: Skew) -> DataFrame:
        return with_order_quantity(with_basket_variety(df, subset_skew), subset_skew)

    return hot_orders.split(
        lines,
        ordinary=lambda df: add_basket_features(df, skew.without_hot("order_id")),
        hot=lambda df: add_basket_features(df, skew).repartition(hot_orders.pieces),
    )


def _min_max_aggregates(column: str, scope: str) -> dict[str, Column]:
    effective_value = if_effective(column)
    return {
        f"{scope}_min_{column}": F.min(effective_value),
        f"{scope}_max_{column}": F.max(effective_value),
    }


def _has_other_value(column: str, scope: str) -> Column:
    current_value = F.col(column)
    return (current_value != F.col(f"{scope}_min_{column}")) | (
        current_value != F.col(f"{scope}_max_{column}")
    )
