"""Base order line filters shared by jobs, and derived columns that require no joins."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillmart.functions import labels
from tillmart.functions.conditions import all_not_null, is_list_sale, is_reportable
from tillmart.functions.dates import timestamp_ntz_literal
from tillmart.rules import DEFAULT_RULES, Rules


def filter_list_price_sales(order_lines: DataFrame) -> DataFrame:
    """Keep lines sold or returned at list price, from any distributor."""
    return order_lines.filter(is_list_sale())


def filter_reportable_lines(
    order_lines: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Keep lines that appear in reports, including guest sales, returns, non-effective orders and duplicates."""
    return order_lines.filter(is_reportable(rules))


def filter_effective_sales(order_lines: DataFrame) -> DataFrame:
    """Keep list-price lines that count as valid purchases (``is_effective``)."""
    return order_lines.filter(is_list_sale() & F.col("is_effective"))


def filter_member_sales(order_lines: DataFrame, *required_columns: str) -> DataFrame:
    """Keep effective member sales with no nulls in ``required_columns``."""
    return filter_effective_sales(order_lines).filter(
        all_not_null("member_id", *required_columns)
    )


def with_sale_labels(lines: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Add ``campaign`` and ``sale_type``."""
    return lines.withColumns(
        {"campaign": labels.campaign(rules), "sale_type": labels.sale_type()}
    )


def with_load_metadata(rows: DataFrame, run_time: datetime) -> DataFrame:
    """Add the audit columns ``batch_date`` and ``load_ts``, which indicate data freshness."""
    return rows.withColumns(
        {
            "batch_date": F.lit(f"{run_time:%Y%m%d}"),
            "load_ts": timestamp_ntz_literal(run_time),
        }
    )
