"""Views of member purchase history."""

from pyspark.sql import DataFrame, SparkSession

from tillmart.functions.labels import flags
from tillmart.operators.prior_year import with_prior_year, with_prior_year_lines
from tillmart.operators.purchases import (
    PURCHASE,
    TIMELINE_KEYS,
    distinct_purchases,
    rank_purchases,
    with_purchase_ranks,
    with_purchase_types,
)
from tillmart.operators.sales import filter_reportable_lines
from tillmart.rules import DEFAULT_RULES, Rules
from tillmart.scaling.skew import Skew
from tillmart.sources import Source, read_table


def purchase_events(spark: SparkSession, source: Source) -> DataFrame:
    """Return distinct purchases, with one row per member, order and payment time."""
    return distinct_purchases(read_table(spark, source, "order_lines"))


def purchase_ranks(spark: SparkSession, source: Source) -> DataFrame:
    """Return the lifetime and year-to-date ranks of each member's purchases, by payment time."""
    order_lines = read_table(spark, source, "order_lines")
    ranked = rank_purchases(
        distinct_purchases(order_lines), Skew(order_lines, TIMELINE_KEYS)
    )
    return ranked.select(
        "member_id", "order_id", "paid_ts", "lifetime_rank", "ytd_rank"
    )


def lifetime_purchase_rank(spark: SparkSession, source: Source) -> DataFrame:
    """Return each purchase's rank within the member's full history."""
    return purchase_ranks(spark, source).drop("ytd_rank")


def ytd_purchase_rank(spark: SparkSession, source: Source) -> DataFrame:
    """Return each purchase's rank per member and calendar year of payment."""
    return purchase_ranks(spark, source).drop("lifetime_rank")


def first_vs_repeat(
    spark: SparkSession, source: Source, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Label each reportable line as a first or repeat purchase, both lifetime and year-to-date."""
    order_lines = read_table(spark, source, "order_lines")
    lines = filter_reportable_lines(order_lines, rules).select(
        "order_id", "member_id", "sku_id", "paid_ts"
    )
    ranked = with_purchase_ranks(
        lines, order_lines, Skew(order_lines, [PURCHASE, *TIMELINE_KEYS])
    )
    return with_purchase_types(
        ranked.select(*lines.columns, "lifetime_rank", "ytd_rank")
    )


def prior_year_lines(
    spark: SparkSession, source: Source, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Flag reportable lines whose buyer bought the same product line, or a core line, in the prior year."""
    order_lines = read_table(spark, source, "order_lines")
    lines = filter_reportable_lines(order_lines, rules).select(
        "order_id", "member_id", "sku_id", "txn_date", "product_line"
    )
    flagged = with_prior_year_lines(lines, order_lines, Skew(order_lines), rules)
    return flagged.select(
        *lines.columns, *flags("prior_year_same_line", "prior_year_core_line")
    )


def prior_year_same_line(
    spark: SparkSession, source: Source, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Flag reportable lines whose buyer bought the same product line in the prior calendar year."""
    return prior_year_lines(spark, source, rules).drop("prior_year_core_line")


def prior_year_core_line(
    spark: SparkSession, source: Source, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Flag reportable lines whose buyer bought from a core product line in the prior calendar year."""
    return prior_year_lines(spark, source, rules).drop(
        "product_line", "prior_year_same_line"
    )


def prior_year_audience(
    spark: SparkSession, source: Source, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Whether each reported line's buyer bought an adult product, or a kids product, the year before."""
    order_lines = read_table(spark, source, "order_lines")
    products = read_table(spark, source, "products")
    flagged = with_prior_year(
        filter_reportable_lines(order_lines, rules),
        order_lines,
        products,
        Skew(order_lines),
        rules,
    )
    return flagged.select(
        "order_id",
        "member_id",
        "sku_id",
        "txn_date",
        *flags("prior_year_adult", "prior_year_kids")
    )


def prior_year_adult(
    spark: SparkSession, source: Source, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Whether each reported line's buyer bought an adult product in the calendar year before."""
    return prior_year_audience(spark, source, rules).drop("prior_year_kids")


def prior_year_kids(
    spark: SparkSession, source: Source, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Flag reportable lines whose buyer bought a kids product in the prior calendar year."""
    return prior_year_audience(spark, source, rules).drop("prior_year_adult")
