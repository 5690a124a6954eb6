"""Data quality checks for late-arriving and missing order lines."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillmart.functions.conditions import all_not_null, is_true
from tillmart.functions.dates import truncate_to_month
from tillmart.functions.measures import (
    rows_before_current,
    line_net_amount,
    to_money_total,
)
from tillmart.operators.sales import (
    filter_list_price_sales,
    filter_member_sales,
    filter_reportable_lines,
)
from tillmart.rules import DEFAULT_RULES, Rules
from tillmart.sources import Source, materialize, read_table


def late_arrival_restatement(
    spark: SparkSession, source: Source, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Report how each distributor's monthly sales changed because of lines ingested after month end."""
    ingest_date = F.col("ingest_ts").cast("date")
    is_late = ingest_date > F.last_day("txn_date")
    return (
        filter_reportable_lines(read_table(spark, source, "order_lines"), rules)
        .filter(all_not_null("txn_date"))
        .groupBy("distributor", truncate_to_month("txn_date").alias("sale_month"))
        .agg(
            F.count("*").alias("line_count"),
            F.count_if(is_late).alias("late_lines"),
            to_money_total(F.sum(F.when(~is_late, line_net_amount()))).alias(
                "amount_at_close"
            ),
            to_money_total(F.sum(line_net_amount())).alias("final_amount"),
            F.max(F.datediff(ingest_date, "txn_date")).alias("max_delay_days"),
        )
    )


def first_purchase_restatement(spark: SparkSession, source: Source) -> DataFrame:
    """Report how each month's count of first-time buyers changed after month-end close.

    ``at_close`` counts the buyers who were new according to the lines ingested by month end. Buyers
    are ``withdrawn`` if an earlier purchase arrived afterwards, and ``added`` if their first purchase
    arrived late. ``final`` is the count after both adjustments.
    """
    month = F.col("paid_month")
    prior_months_window = rows_before_current(
        Window.partitionBy("member_id").orderBy(month)
    )
    was_new_at_close = (F.col("known_from") <= month) & ~is_true(
        F.col("past_known_from") <= month
    )
    is_new = ~all_not_null("past_known_from")
    return (
        filter_member_sales(read_table(spark, source, "order_lines"), "paid_ts")
        .groupBy("member_id", truncate_to_month("paid_ts").alias("paid_month"))
        .agg(F.min(truncate_to_month("ingest_ts")).alias("known_from"))
        .withColumn("past_known_from", F.min("known_from").over(prior_months_window))
        .filter(was_new_at_close | is_new)
        .groupBy(month)
        .agg(
            F.count_if(was_new_at_close).alias("at_close"),
            F.count_if(~is_new).alias("withdrawn"),
            F.count_if(~was_new_at_close).alias("added"),
            F.count_if(is_new).alias("final"),
        )
    )


def store_sales_gaps(
    spark: SparkSession, source: Source, max_chance: float = 0.01
) -> DataFrame:
    """Detect unusually long gaps in a store's daily sales, which suggest a closure or a feed outage.

    Either one distorts like-for-like growth. ``is_open`` marks a gap that extends to the table's last
    date. A gap is reported if, given the store's sales frequency outside it, the estimated probability
    of one that long in the store's lifetime is below ``max_chance``. ``missing_lines`` is estimated
    from the store's average daily line count outside the gap.
    """
    daily_counts = materialize(
        filter_list_price_sales(read_table(spark, source, "order_lines"))
        .filter(all_not_null("store_id", "txn_date"))
        .groupBy("store_id", "txn_date")
        .agg(F.count("*").alias("lines"), F.max("ingest_ts").alias("arrived"))
    )
    # Cap at the latest ingest date so a future-dated line does not create a gap for every store.
    cutoff_date = daily_counts.agg(
        F.least(F.max("txn_date"), F.to_date(F.max("arrived")))
    ).scalar()
    store_window = Window.partitionBy("store_id")
    next_sale_date = F.lead("txn_date").over(store_window.orderBy("txn_date"))
    gap_days = F.col("silent_days")
    trading_days = F.count("*").over(store_window)
    lifetime_days = (
        F.datediff(
            F.max("txn_date").over(store_window), F.min("txn_date").over(store_window)
        )
        + 1
    )
    baseline_days = lifetime_days - F.when(F.col("is_open"), 0).otherwise(gap_days)
    # Laplace smoothing: add one day with sales and one without to avoid false positives on short histories.
    no_sales_probability = (baseline_days - trading_days + 1) / (baseline_days + 2)
    return (
        daily_counts.withColumn("is_open", next_sale_date.isNull())
        .withColumn(
            "silent_days",
            F.datediff(
                F.coalesce(F.date_sub(next_sale_date, 1), cutoff_date), "txn_date"
            ),
        )
        .select(
            "store_id",
            F.date_add("txn_date", 1).alias("first_day"),
            F.date_add("txn_date", gap_days).alias("last_day"),
            gap_days,
            (F.sum("lines").over(store_window) / baseline_days * gap_days).alias(
                "missing_lines"
            ),
            "is_open",
            (trading_days * F.pow(no_sales_probability, gap_days)).alias("chance"),
        )
        .filter((gap_days > 0) & (F.col("chance") < max_chance))
        .drop("chance")
    )
