"""Flags for the buyer's purchases in the calendar year before a sale."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillmart.functions.conditions import is_true
from tillmart.operators.products import adult_skus, with_catalog
from tillmart.operators.sales import filter_member_sales
from tillmart.rules import DEFAULT_RULES, Rules
from tillmart.scaling.skew import Skew, salted_join
from tillmart.scaling.tasks import hint_hash_join_if


def with_prior_year_lines(
    lines: DataFrame, order_lines: DataFrame, skew: Skew, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Add the booleans ``prior_year_same_line`` and ``prior_year_core_line``."""
    return _with_prior_year_flags(
        lines, filter_member_sales(order_lines, "txn_date"), skew, rules
    )


def with_prior_year(
    lines: DataFrame,
    order_lines: DataFrame,
    products: DataFrame,
    skew: Skew,
    rules: Rules = DEFAULT_RULES,
    hashed: bool = False,
) -> DataFrame:
    """Add both product line flags, plus ``prior_year_adult`` and ``prior_year_kids``, in a single join.

    A purchase with a null SKU counts as a kids product only if the catalog has no adult SKUs.
    ``hashed`` enables a hash join hint; see ``fits_hash_joins``.
    """
    history = with_catalog(
        filter_member_sales(order_lines, "txn_date"), products, rules
    )
    is_audience_known = F.col("sku_id").isNotNull() | F.lit(
        adult_skus(products, rules).isEmpty()
    )
    is_adult = F.col("is_adult")
    conditions = {
        "prior_year_adult": is_adult,
        "prior_year_kids": is_audience_known & ~is_adult,
    }
    return _with_prior_year_flags(lines, history, skew, rules, hashed, **conditions)


def _with_prior_year_flags(
    lines: DataFrame,
    history: DataFrame,
    skew: Skew,
    rules: Rules,
    hashed: bool = False,
    **conditions: Column
) -> DataFrame:
    """Aggregate the history to one row per member and year, and join it to the following year's lines.

    Each of ``conditions`` becomes a flag that is true if any prior-year line satisfies it. The collected
    set is bounded by the number of distinct product lines, so it does not grow with sales volume.
    """
    conditions["prior_year_core_line"] = F.col("product_line").isin(*rules.core_lines)
    yearly_summary = history.groupBy(
        "member_id", (F.year("txn_date") + 1).alias("sale_year")
    ).agg(
        F.collect_set("product_line").alias("prior_lines"),
        *(F.bool_or(condition).alias(name) for name, condition in conditions.items()),
    )
    lines_with_year = lines.withColumn("sale_year", F.year("txn_date"))
    flags = {name: is_true(F.col(name)) for name in conditions}
    flags["prior_year_same_line"] = is_true(
        F.array_contains("prior_lines", F.col("product_line"))
    )
    joined = salted_join(
        lines_with_year,
        hint_hash_join_if(hashed, yearly_summary),
        skew.of("member_id"),
        also_on=["sale_year"],
    )
    return joined.withColumns(flags).drop("sale_year", "prior_lines")
