"""Sales views that require no joins."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tillmart.operators.sales import (
    filter_effective_sales,
    filter_reportable_lines,
    with_load_metadata,
    with_sale_labels,
)
from tillmart.rules import DEFAULT_RULES, DEFAULT_RUN_TIME, Rules
from tillmart.sources import Source, open_target, read_table

_SALE_COLUMNS = """
    txn_date cal_year cal_month fiscal_year fiscal_month fiscal_week campaign distributor store_id store_name
    sale_type is_effective member_id order_id sku_id qty list_amount join_date
""".split()


def scan_order_lines(spark: SparkSession, source: Source) -> DataFrame:
    """Read all order lines and validate their schema."""
    return read_table(spark, source, "order_lines")


def scan_dimension(
    spark: SparkSession, source: Source, table: str = "members"
) -> DataFrame:
    """Read a dimension table and validate its schema."""
    return read_table(spark, source, table)


def effective_sales(spark: SparkSession, source: Source) -> DataFrame:
    """Return effective list-price lines across all distributors, the basis for purchase history."""
    return filter_effective_sales(read_table(spark, source, "order_lines"))


def reportable_sales(
    spark: SparkSession, source: Source, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return reportable lines with their marketing campaign and sale type (member or guest)."""
    lines = filter_reportable_lines(read_table(spark, source, "order_lines"), rules)
    return with_sale_labels(lines, rules).select(*_SALE_COLUMNS)


def transaction_attributes(
    spark: SparkSession, source: Source, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the mart's pass-through columns. Calendar and fiscal periods are never recomputed."""
    return reportable_sales(spark, source, rules).drop("campaign", "sale_type")


def campaign_calendar(
    spark: SparkSession, source: Source, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the campaign active on each reportable line's transaction date, or 'OTHERS'."""
    return reportable_sales(spark, source, rules).select(
        "order_id", "sku_id", "txn_date", "campaign"
    )


def member_sale_type(
    spark: SparkSession, source: Source, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Label each reportable line as a member or guest sale."""
    return reportable_sales(spark, source, rules).select(
        "order_id", "member_id", "sku_id", "sale_type"
    )


def load_stamp(
    spark: SparkSession,
    source: Source,
    run_time: datetime = DEFAULT_RUN_TIME,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return reportable lines with the run date and time as load metadata."""
    return with_load_metadata(reportable_sales(spark, source, rules), run_time)


def full_refresh(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Overwrite the target with reportable lines and load metadata, as an extract for consumers needing no joins."""
    table = open_target(spark, target, "reportable_sales")
    table.replace(load_stamp(spark, source, run_time, rules))
    return table.read()
