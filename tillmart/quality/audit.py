"""Audit of the published mart, intended to be scheduled after each refresh or merge."""

from datetime import datetime
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillmart.functions.conditions import all_not_null, is_true, is_guest
from tillmart.functions.measures import to_money_total, zero_if_null
from tillmart.plans.mart import MART_FLAGS, get_or_create_mart
from tillmart.quality.reconciliation import sales_mart_reconciliation
from tillmart.rules import DEFAULT_RULES, DEFAULT_RUN_TIME, Rules
from tillmart.sources import Source

_MONTH_KEYS = ["cal_year", "cal_month"]


def sales_mart_audit(
    spark: SparkSession,
    source: Source,
    mart: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Compare the monthly totals of the table at ``mart`` with the totals expected from the sources.

    ``passed`` is true if a month's row count and amount match and none of its rows violates an
    invariant. A failure indicates unmerged lines or corrupted data. If no mart exists at that
    path, one is built first.
    """
    actual_totals = (
        get_or_create_mart(spark, source, mart, run_time, rules)
        .groupBy(*_MONTH_KEYS)
        .agg(
            F.count("*").alias("found_rows"),
            F.sum("list_amount").alias("found_amount"),
            F.count_if(~is_true(_is_consistent())).alias("inconsistent_rows"),
        )
    )
    totals_match = (F.col("found_rows") == F.col("expected_rows")) & (
        F.col("found_amount") == F.col("expected_amount")
    )
    return (
        sales_mart_reconciliation(spark, source, rules)
        .unionByName(actual_totals, allowMissingColumns=True)
        .groupBy(*_MONTH_KEYS)
        .agg(
            zero_if_null(F.sum("mart_rows")).alias("expected_rows"),
            zero_if_null(F.sum("found_rows")).alias("found_rows"),
            to_money_total(F.sum("mart_amount")).alias("expected_amount"),
            to_money_total(F.sum("found_amount")).alias("found_amount"),
            zero_if_null(F.sum("inconsistent_rows")).alias("inconsistent_rows"),
        )
        .withColumn("passed", totals_match & (F.col("inconsistent_rows") == 0))
    )


def _is_consistent() -> Column:
    """Check the invariants that every mart row must satisfy, regardless of the source data."""
    invariants = [
        *(F.col(name).isin("Y", "N") for name in MART_FLAGS),
        (F.col("basket_other_sku_same_line") == "N")
        | (F.col("basket_other_sku") == "Y"),
        ~all_not_null("lifetime_rank")
        | (~is_guest() & F.col("ytd_rank").between(1, F.col("lifetime_rank"))),
    ]
    return reduce(and_, invariants)
