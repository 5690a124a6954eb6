"""Measures and aggregate expressions used in reports."""

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F

from tillmart.functions.conditions import is_guest

MONEY_TOTAL_TYPE = "decimal(28,2)"


def line_net_amount() -> Column:
    """Return the signed amount of an order line, negative for returns.

    Distributors use different signs for returned amounts, so the sign is taken from the quantity.
    """
    amount = F.coalesce(F.abs("list_amount"), F.lit(0))
    return F.when(F.col("qty") > 0, amount).when(F.col("qty") < 0, -amount).otherwise(0)


def zero_if_null(value: Column | str) -> Column:
    return F.coalesce(value, F.lit(0))


def to_money_total(total: Column | str) -> Column:
    """Cast a total to the decimal type used in reports, replacing null (an empty sum) with 0."""
    return zero_if_null(total).cast(MONEY_TOTAL_TYPE)


def net_amount() -> Column:
    return to_money_total(F.sum(line_net_amount())).alias("net_amount")


def member_amount() -> Column:
    return to_money_total(F.sum(F.when(~is_guest(), line_net_amount()))).alias(
        "member_amount"
    )


def net_qty() -> Column:
    return zero_if_null(F.sum("qty")).alias("net_qty")


def if_effective(column: str) -> Column:
    """Return the column for lines that count as a valid purchase, and null otherwise."""
    return F.when(F.col("is_effective"), F.col(column))


def count_orders_and_buyers() -> list[Column]:
    """Count distinct orders and members among valid purchases."""
    return [
        F.count_distinct(if_effective("order_id")).alias("orders"),
        F.count_distinct(if_effective("member_id")).alias("buyers"),
    ]


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``numerator / denominator`` as a double, or null when ``denominator`` is 0."""
    numerator, denominator = (
        F.col(value) if isinstance(value, str) else value
        for value in (numerator, denominator)
    )
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def rows_through_current(window: WindowSpec) -> WindowSpec:
    """Set an ordered window's frame to all rows up to and including the current row."""
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def rows_before_current(window: WindowSpec) -> WindowSpec:
    """Set an ordered window's frame to all rows before the current row."""
    return window.rowsBetween(Window.unboundedPreceding, -1)
