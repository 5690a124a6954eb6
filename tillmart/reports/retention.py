"""Reports on member acquisition, retention, migration and churn.

Each report first aggregates order lines to one row per member and day, month or year. This bounds
each member's window partition by the number of periods, regardless of their order line count.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillmart.functions.conditions import all_not_null
from tillmart.functions.dates import campaign_window, truncate_to_month
from tillmart.functions.labels import NO_CAMPAIGN, first_matching_label
from tillmart.functions.measures import (
    rows_before_current,
    to_money_total,
    net_amount,
    zero_if_null,
    safe_divide,
    rows_through_current,
)
from tillmart.operators.members import shopper_segment_agg
from tillmart.operators.products import with_catalog
from tillmart.operators.sales import filter_member_sales
from tillmart.rules import DEFAULT_RULES, DEFAULT_RUN_TIME, Rules
from tillmart.sources import Source, materialize, read_table

ACTIVITY_WINDOW_DAYS = (30, 90, 365)
INACTIVE = "inactive"


def product_line_buyer_flow(spark: SparkSession, source: Source) -> DataFrame:
    """Count each product line's yearly buyers by origin, and prior-year buyers who switched out or lapsed."""
    member_window = Window.partitionBy("member_id").orderBy("sale_year")
    member_years = (
        filter_member_sales(read_table(spark, source, "order_lines"), "txn_date")
        .groupBy("member_id", F.year("txn_date").alias("sale_year"))
        .agg(F.collect_set("product_line").alias("lines"))
        .withColumns(
            {
                "last_year": _value_at_year_offset(-1, "lines", "member_id"),
                "next_year": _value_at_year_offset(1, "lines", "member_id"),
                "bought_before": F.lag("sale_year").over(member_window).isNotNull(),
            }
        )
    )
    origin_conditions = {
        "retained": F.array_contains("last_year", F.col("product_line")),
        "switched_in": all_not_null("last_year"),
        "reactivated": F.col("bought_before"),
        "new_buyers": F.lit(True),
    }
    origin = first_matching_label(
        (condition, name) for name, condition in origin_conditions.items()
    )
    churn_conditions = {
        "switched_out": ~F.array_contains("next_year", F.col("product_line")),
        "lapsed": ~all_not_null("next_year"),
    }
    return (
        member_years.withColumn("product_line", F.explode("lines"))
        .withColumn("origin", origin)
        .groupBy("product_line", "sale_year")
        .agg(
            F.count("*").alias("buyers"),
            *(
                F.count_if(F.col("origin") == name).alias(name)
                for name in origin_conditions
            ),
            *(
                F.count_if(condition).alias(name)
                for name, condition in churn_conditions.items()
            ),
        )
        .withColumns(
            {
                name: zero_if_null(_value_at_year_offset(-1, name, "product_line"))
                for name in churn_conditions
            }
        )
    )


def segment_migration(
    spark: SparkSession, source: Source, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Count year-over-year member transitions between the kids, adult, mixed and inactive segments."""
    lines = filter_member_sales(read_table(spark, source, "order_lines"), "txn_date")
    year = F.col("sale_year")
    segment = F.col("shopper_segment")
    transition_counts = materialize(
        with_catalog(lines, read_table(spark, source, "products"), rules)
        .groupBy("member_id", F.year("txn_date").alias("sale_year"))
        .agg(shopper_segment_agg())
        .withColumns(
            {
                "came_from": F.coalesce(
                    _value_at_year_offset(-1, "shopper_segment", "member_id"),
                    F.lit(INACTIVE),
                ),
                "pauses": _value_at_year_offset(
                    1, "shopper_segment", "member_id"
                ).isNull(),
            }
        )
        .groupBy(year, segment, "came_from", "pauses")
        .count()
    )
    first_year, last_year = transition_counts.agg(F.min(year), F.max(year)).first()
    transitions_to_active = transition_counts.filter(year > first_year).select(
        year, "came_from", segment, "count"
    )
    transitions_to_inactive = transition_counts.filter(
        F.col("pauses") & (year < last_year)
    ).select(year + 1, segment, F.lit(INACTIVE), "count")
    return (
        transitions_to_active.union(transitions_to_inactive)
        .toDF("sale_year", "from_segment", "to_segment", "count")
        .groupBy("sale_year", "from_segment", "to_segment")
        .agg(F.sum("count").alias("member_count"))
    )


def _value_at_year_offset(offset: int, column: str, partition_key: str) -> Column:
    """Return ``column`` for the previous (-1) or next (1) year, or null if the key has no row for that year."""
    year_window = Window.partitionBy(partition_key).orderBy("sale_year")
    is_adjacent_year = (
        F.lead("sale_year", offset).over(year_window) == F.col("sale_year") + offset
    )
    return F.when(is_adjacent_year, F.lead(column, offset).over(year_window))


def cohort_retention(spark: SparkSession, source: Source) -> DataFrame:
    """Compute retention and cumulative spend by month for each monthly cohort of first-time buyers."""
    activity = materialize(
        filter_member_sales(read_table(spark, source, "order_lines"), "paid_ts")
        .groupBy("member_id", truncate_to_month("paid_ts").alias("month"))
        .agg(net_amount())
        .withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy("member_id"))
        )
        .groupBy("cohort_month", "month")
        .agg(F.count("*").alias("active"), F.sum("net_amount").alias("amount"))
    )
    last_month = activity.agg(F.max("month")).scalar()
    month_spine = (
        activity.filter(F.col("month") == F.col("cohort_month"))
        .select(
            "cohort_month",
            F.col("active").alias("cohort_size"),
            F.months_between(last_month, "cohort_month")
            .cast("int")
            .alias("last_offset"),
        )
        .withColumn("month_offset", F.explode(F.sequence(F.lit(0), "last_offset")))
        .withColumn("month", F.add_months("cohort_month", "month_offset"))
    )
    cumulative_window = rows_through_current(
        Window.partitionBy("cohort_month").orderBy("month_offset")
    )
    return month_spine.join(activity, ["cohort_month", "month"], "left").select(
        "cohort_month",
        "month_offset",
        "cohort_size",
        zero_if_null("active").alias("active_members"),
        safe_divide(zero_if_null("active"), "cohort_size").alias("retention"),
        to_money_total(F.sum("amount").over(cumulative_window)).alias(
            "cumulative_amount"
        ),
    )


def repurchase_intervals(
    spark: SparkSession, source: Source, purchase_number_cap: int = 10
) -> DataFrame:
    """Summarize the days between consecutive purchases by year and purchase number.

    Purchases numbered ``purchase_number_cap`` or higher share one bucket. Intervals are whole days,
    so the median and 90th percentile are computed exactly from a histogram of intervals.
    """
    member_window = Window.partitionBy("member_id").orderBy("day")
    daily_purchases = (
        filter_member_sales(read_table(spark, source, "order_lines"), "paid_ts")
        .groupBy("member_id", F.col("paid_ts").cast("date").alias("day"))
        .agg(F.count_distinct("paid_ts").alias("paid"))
        .select(
            F.year("day").alias("paid_year"),
            F.datediff("day", F.lag("day").over(member_window)).alias("wait"),
            (
                zero_if_null(F.sum("paid").over(rows_before_current(member_window))) + 1
            ).alias("first_number"),
            "paid",
        )
    )
    # Only a day's first purchase has a nonzero interval. The step at the cap counts all remaining purchases that day.
    step = F.col("step")
    interval_histogram = (
        daily_purchases.withColumn(
            "step",
            F.explode(
                F.sequence(
                    F.lit(0), F.least(F.col("paid") - 1, F.lit(purchase_number_cap))
                )
            ),
        )
        .select(
            "paid_year",
            F.least(F.col("first_number") + step, F.lit(purchase_number_cap))
            .cast("int")
            .alias("purchase_number"),
            F.when(step == 0, F.col("wait")).otherwise(0).alias("gap"),
            F.when(step == purchase_number_cap, F.col("paid") - step)
            .otherwise(1)
            .alias("purchases"),
        )
        .filter(all_not_null("gap"))
        .groupBy("paid_year", "purchase_number", "gap")
        .agg(F.sum("purchases").alias("purchases"))
    )
    bucket_window = Window.partitionBy("paid_year", "purchase_number")

    def percentile(percent: int) -> Column:
        return F.min(
            F.when(F.col("reached") * 100 >= F.col("total") * percent, F.col("gap"))
        )

    return (
        interval_histogram.withColumn(
            "reached",
            F.sum("purchases").over(rows_through_current(bucket_window.orderBy("gap"))),
        )
        .withColumn("total", F.sum("purchases").over(bucket_window))
        .groupBy("paid_year", "purchase_number")
        .agg(
            F.sum("purchases").alias("purchases"),
            safe_divide(
                F.sum(F.col("gap") * F.col("purchases")), F.sum("purchases")
            ).alias("mean_days"),
            percentile(50).alias("median_days"),
            percentile(90).alias("p90_days"),
        )
    )


def second_purchase_curve(
    spark: SparkSession,
    source: Source,
    run_time: datetime = DEFAULT_RUN_TIME,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Estimate the cumulative repurchase rate of first-time buyers by week and first-day shopper segment.

    A naive repurchase rate is biased against recent buyers, who have been observed for less time.
    This uses the Kaplan-Meier estimator: a member is at risk (``waiting``) only in weeks completed
    before the run date. Weeks with no repeat buyers (``returned``) are omitted.
    """
    run_date = F.lit(run_time.date())
    lines = filter_member_sales(read_table(spark, source, "order_lines")).filter(
        F.col("txn_date") < run_date
    )
    member_window = Window.partitionBy("member_id").orderBy("txn_date")
    segment_window = Window.partitionBy("first_segment")
    return (
        with_catalog(lines, read_table(spark, source, "products"), rules)
        .groupBy("member_id", "txn_date")
        .agg(shopper_segment_agg())
        .select(
            F.col("shopper_segment").alias("first_segment"),
            F.row_number().over(member_window).alias("visit"),
            F.ceil(
                F.datediff(F.lead("txn_date").over(member_window), "txn_date") / 7
            ).alias("weeks_waited"),
            F.floor((F.datediff(run_date, "txn_date") - 1) / 7).alias("weeks_seen"),
        )
        .filter(F.col("visit") == 1)
        .groupBy(
            "first_segment",
            F.least("weeks_waited", "weeks_seen").cast("int").alias("week"),
        )
        .agg(
            F.count("*").alias("leaving"),
            F.count_if(F.col("weeks_waited") <= F.col("weeks_seen")).alias("returned"),
        )
        .withColumn(
            "waiting",
            F.sum("leaving").over(
                rows_through_current(segment_window.orderBy(F.desc("week")))
            ),
        )
        .filter(F.col("returned") > 0)
        .withColumn(
            "away_share",
            F.product(1 - safe_divide("returned", "waiting")).over(
                rows_through_current(segment_window.orderBy("week"))
            ),
        )
        .select(
            "first_segment",
            "week",
            "waiting",
            "returned",
            (1 - F.col("away_share")).alias("returned_share"),
        )
    )


def campaign_recruits(
    spark: SparkSession,
    source: Source,
    observation_days: int = 180,
    run_time: datetime = DEFAULT_RUN_TIME,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Compare retention of buyers acquired in each campaign with those acquired outside campaigns that year.

    Each new buyer is tracked for ``observation_days`` after their first purchase date and is included
    only once that period has ended. Buyers who repurchased (``returned``), but never between
    campaigns, may be buying only during promotions.
    """
    run_date = F.lit(run_time.date())
    is_repeat_purchase = F.col("txn_date") > F.col("first_day")
    members = (
        filter_member_sales(read_table(spark, source, "order_lines"))
        .filter(F.col("txn_date") < run_date)
        .groupBy("member_id", "txn_date")
        .agg(net_amount())
        .withColumn(
            "first_day", F.min("txn_date").over(Window.partitionBy("member_id"))
        )
        .filter(
            (F.datediff(run_date, "first_day") > observation_days)
            & (F.datediff("txn_date", "first_day") <= observation_days)
        )
        .groupBy("member_id", "first_day")
        .agg(
            F.bool_or(is_repeat_purchase).alias("returned"),
            F.bool_or(
                is_repeat_purchase & campaign_window(F.col("txn_date"), rules).isNull()
            ).alias("between_campaigns"),
            F.sum(F.when(~is_repeat_purchase, F.col("net_amount"))).alias(
                "first_day_amount"
            ),
            F.sum(F.when(is_repeat_purchase, F.col("net_amount"))).alias(
                "later_amount"
            ),
        )
        .withColumn("window", campaign_window(F.col("first_day"), rules))
    )
    return (
        members.groupBy(
            F.coalesce("window.campaign", F.lit(NO_CAMPAIGN)).alias("campaign"),
            F.coalesce("window.campaign_year", F.year("first_day")).alias(
                "campaign_year"
            ),
        )
        .agg(
            F.count("*").alias("recruits"),
            F.count_if("returned").alias("returned"),
            F.count_if("between_campaigns").alias("returned_between_campaigns"),
            *(
                to_money_total(F.sum(name)).alias(name)
                for name in ("first_day_amount", "later_amount")
            ),
        )
        .withColumn("return_rate", safe_divide("returned", "recruits"))
    )


def rolling_active_members(spark: SparkSession, source: Source) -> DataFrame:
    """Compute daily counts of rolling 30-, 90- and 365-day active members, and of lapsed members.

    Each purchase date opens an activity interval that ends when the rolling window expires or the
    member next purchases, whichever comes first. A member's intervals never overlap, so a running sum
    of +1 at each start and -1 at each end gives exact distinct counts.
    """
    intervals = materialize(
        filter_member_sales(read_table(spark, source, "order_lines"), "txn_date")
        .select("member_id", F.col("txn_date").alias("start"))
        .distinct()
        .withColumn(
            "next_start",
            F.lead("start").over(Window.partitionBy("member_id").orderBy("start")),
        )
        .groupBy("start", "next_start")
        .count()
    )
    end_dates = {
        f"active_{days}d": F.least(F.date_add("start", days), "next_start")
        for days in ACTIVITY_WINDOW_DAYS
    }
    end_dates["ever"] = F.col("next_start")
    daily_deltas = (
        intervals.unpivot(
            ["start", "count"],
            [end.alias(name) for name, end in end_dates.items()],
            "measure",
            "end",
        )
        .unpivot(["measure", "count"], ["start", "end"], "edge", "report_date")
        .groupBy("measure", "report_date")
        .agg(
            F.sum(
                F.when(F.col("edge") == "start", 1).otherwise(-1) * F.col("count")
            ).alias("change")
        )
    )
    date_spine = intervals.select(
        F.explode(F.sequence(F.min("start"), F.max("start"))).alias("report_date")
    )
    cumulative_window = rows_through_current(
        Window.partitionBy("measure").orderBy("report_date")
    )
    return (
        date_spine.withColumn("measure", F.explode(F.lit(list(end_dates))))
        .join(daily_deltas, ["measure", "report_date"], "left")
        .withColumn("members", F.sum("change").over(cumulative_window))
        .groupBy("report_date")
        .pivot("measure", list(end_dates))
        .agg(F.max("members"))
        .withColumn(
            "lapsed", F.col("ever") - F.col(f"active_{max(ACTIVITY_WINDOW_DAYS)}d")
        )
        .drop("ever")
    )
