"""Views of basket-level attributes for order lines."""

from pyspark.sql import DataFrame, SparkSession

from tillmart.functions.labels import flags
from tillmart.operators.baskets import (
    aggregate_order_quantities,
    with_basket_variety,
    with_order_quantity,
)
from tillmart.operators.sales import filter_list_price_sales, filter_reportable_lines
from tillmart.rules import DEFAULT_RULES, Rules
from tillmart.scaling.skew import Skew
from tillmart.sources import Source, read_table

_LINE_COLUMNS = ("order_id", "sku_id", "product_line")


def order_quantity(spark: SparkSession, source: Source) -> DataFrame:
    """Return the quantity each member bought per order and day, net of returns."""
    return aggregate_order_quantities(
        filter_list_price_sales(read_table(spark, source, "order_lines"))
    )


def basket_multi_unit(
    spark: SparkSession, source: Source, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return reportable lines with the member quantity per order and day, and a flag for two or more units."""
    order_lines = read_table(spark, source, "order_lines")
    return filter_reportable_lines(
        with_order_quantity(filter_list_price_sales(order_lines), Skew(order_lines)),
        rules,
    ).select(
        "order_id",
        "member_id",
        "sku_id",
        "txn_date",
        "qty",
        "order_qty",
        *flags("basket_multi_unit")
    )


def basket_variety(
    spark: SparkSession, source: Source, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Flag reportable lines bought with another SKU, one in the same product line, or another product line."""
    order_lines = read_table(spark, source, "order_lines")
    return filter_reportable_lines(
        with_basket_variety(filter_list_price_sales(order_lines), Skew(order_lines)),
        rules,
    ).select(
        *_LINE_COLUMNS,
        "is_effective",
        *flags("basket_other_sku", "basket_other_sku_same_line", "basket_other_line")
    )


def basket_other_sku(
    spark: SparkSession, source: Source, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Flag reportable lines whose order contains another SKU."""
    return basket_variety(spark, source, rules).select(
        *_LINE_COLUMNS, "basket_other_sku"
    )


def basket_other_sku_same_line(
    spark: SparkSession, source: Source, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Flag reportable lines whose order contains another SKU in the same product line."""
    return basket_variety(spark, source, rules).select(
        *_LINE_COLUMNS, "basket_other_sku_same_line"
    )


def basket_other_line(
    spark: SparkSession, source: Source, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Flag reportable lines whose order contains another product line."""
    return basket_variety(spark, source, rules).select(
        *_LINE_COLUMNS, "basket_other_line"
    )
