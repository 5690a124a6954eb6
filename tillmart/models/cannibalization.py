"""Cannibalization of existing SKUs by launches in the same product group."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillmart.functions.conditions import all_not_null
from tillmart.functions.measures import (
    line_net_amount,
    to_money_total,
    zero_if_null,
    safe_divide,
)
from tillmart.operators.products import catalog
from tillmart.operators.sales import filter_effective_sales, filter_reportable_lines
from tillmart.rules import DEFAULT_RULES, Rules
from tillmart.scaling.lookups import join_lookup
from tillmart.sources import Source, materialize, read_table

_PRODUCT_GROUP_KEYS = ["catalog_line", "price_band"]


def launch_cannibalization(
    spark: SparkSession,
    source: Source,
    window_weeks: int = 8,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Estimate how much of each new SKU's launch sales was cannibalized from older SKUs in its product group.

    A product group is a catalog line and price band. Older SKUs are those launched more than
    ``window_weeks`` earlier. To account for natural decline, their expected sales follow the trend of
    similarly aged SKUs in control groups (groups with no launch in the pre- or post-launch window),
    falling back to all control SKUs if none match in age. The shortfall against that expectation is
    divided by the combined sales gain of the group's newer SKUs, and this rate is applied to each launch.

    ``taken_amount`` is negative when older SKUs outperform expectations, which keeps its sums
    unbiased. ``taken_error`` is one standard error. ``cannibalization_rate`` is the cannibalized fraction
    of ``launch_amount``, clamped to [0, 1]. All three are null if there is no control group or the
    newer SKUs had no sales gain. Launches without complete pre- and post-launch windows are excluded.
    """
    skus = catalog(read_table(spark, source, "products"), rules).filter(
        all_not_null(*_PRODUCT_GROUP_KEYS)
    )
    lines = filter_effective_sales(
        filter_reportable_lines(read_table(spark, source, "order_lines"), rules)
    ).filter(all_not_null("txn_date"))
    weekly_sales = materialize(
        join_lookup(lines, skus, "sku_id", "inner")
        .groupBy(
            "sku_id",
            *_PRODUCT_GROUP_KEYS,
            "launch_date",
            _week_number("txn_date").alias("week"),
        )
        .agg(
            F.sum(line_net_amount()).alias("amount"),
            F.sum(line_net_amount().cast("double") ** 2).alias("squares"),
        )
    )
    first_week, last_week = weekly_sales.agg(
        zero_if_null(F.min("week")), zero_if_null(F.max("week"))
    ).first()
    launches = (
        weekly_sales.withColumn("launch_week", _week_number("launch_date"))
        .filter((F.col("week") - F.col("launch_week")).between(0, window_weeks - 1))
        .filter(
            F.col("launch_week").between(
                first_week + window_weeks, last_week - window_weeks + 1
            )
        )
        .groupBy("sku_id", *_PRODUCT_GROUP_KEYS, "launch_date", "launch_week")
        .agg(to_money_total(F.sum("amount")).alias("launch_amount"))
        .filter("launch_amount > 0")
    )
    rate = F.col("rate")
    launch_share = F.col("launch_amount") / F.col("gained")
    return launches.join(
        _estimate_sales_shifts(weekly_sales, window_weeks),
        [*_PRODUCT_GROUP_KEYS, "launch_week"],
    ).select(
        "sku_id",
        *_PRODUCT_GROUP_KEYS,
        "launch_date",
        "launch_amount",
        to_money_total("before").alias("older_amount_before"),
        to_money_total("after").alias("older_amount_after"),
        F.col("expected").alias("older_amount_expected"),
        (rate * F.col("launch_amount")).alias("taken_amount"),
        (launch_share * F.sqrt("variance")).alias("taken_error"),
        F.when(rate < 0, 0.0)
        .when(rate > 1, 1.0)
        .otherwise(rate)
        .alias("cannibalization_rate"),
    )


def _week_number(date_col: str) -> Column:
    """Return the Monday-based week index since the Unix epoch, adjusting for the epoch being a Thursday."""
    return F.floor((F.unix_date(date_col) + 3) / 7)


def _estimate_sales_shifts(weekly_sales: DataFrame, window_weeks: int) -> DataFrame:
    """Compute older SKU sales, newer SKU gains and the cannibalization ``rate`` per product group and week.

    Newer SKUs already on sale were cannibalizing sales before the launch week, and those sales are
    assumed to follow the trend. Only sales above that level count toward ``gained``.
    """
    trend = F.col("trend")
    expected = F.col("expected")
    sales_gain = F.col("newer_after") - F.coalesce(
        safe_divide(expected, "before"), F.lit(1.0)
    ) * F.col("newer_before")
    variance = (
        trend.value**2 * F.col("squares_before")
        + F.col("squares_after")
        + trend.variance * F.col("before") ** 2
    )
    return (
        _aggregate_by_age_bucket(weekly_sales, window_weeks)
        .withColumn(
            "is_control",
            ~F.bool_or("has_launch").over(
                Window.partitionBy(*_PRODUCT_GROUP_KEYS, "launch_week")
            ),
        )
        .withColumn(
            "trend",
            F.coalesce(
                _control_trend("launch_week", "age_class"),
                _control_trend("launch_week"),
            ),
        )
        .groupBy(*_PRODUCT_GROUP_KEYS, "launch_week")
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("before", "after", "newer_before", "newer_after")
            ),
            F.sum(trend.value * F.col("before")).alias("expected"),
            F.sum(variance).alias("variance"),
        )
        .withColumn("gained", F.when(sales_gain > 0, sales_gain))
        .withColumn("rate", (expected - F.col("after")) / F.col("gained"))
    )


def _aggregate_by_age_bucket(weekly_sales: DataFrame, window_weeks: int) -> DataFrame:
    """Sum sales before and after each week by product group and log2 age bucket, with a null bucket for unknown ages.

    Each sales week is exploded to the surrounding candidate launch weeks to avoid joining launches to SKUs.
    """
    is_post_launch = F.col("offset") >= 0
    age_weeks = F.col("launch_week") - _week_number("launch_date")
    is_older = age_weeks.isNull() | (age_weeks > window_weeks)

    def sum_if(column: str, condition: Column) -> Column:
        return zero_if_null(F.sum(F.when(condition, F.col(column))))

    return (
        weekly_sales.withColumn(
            "offset",
            F.explode(F.sequence(F.lit(-window_weeks), F.lit(window_weeks - 1))),
        )
        .withColumn("launch_week", F.col("week") - F.col("offset"))
        .groupBy(
            *_PRODUCT_GROUP_KEYS,
            "launch_week",
            F.floor(F.log2(age_weeks)).alias("age_class"),
        )
        .agg(
            sum_if("amount", is_older & ~is_post_launch).alias("before"),
            sum_if("amount", is_older & is_post_launch).alias("after"),
            sum_if("squares", is_older & ~is_post_launch).alias("squares_before"),
            sum_if("squares", is_older & is_post_launch).alias("squares_after"),
            sum_if("amount", ~is_older & ~is_post_launch).alias("newer_before"),
            sum_if("amount", ~is_older & is_post_launch).alias("newer_after"),
            F.bool_or(~is_older & (age_weeks > -window_weeks)).alias("has_launch"),
        )
    )


def _control_trend(*partition_cols: str) -> Column:
    """Return the control groups' post/pre sales ratio as a struct of ``value`` and ``variance``.

    The result is null unless their pre-launch sales are positive.
    """
    before, after, squares_before, squares_after = (
        F.sum(F.when(F.col("is_control"), F.col(name)))
        .over(Window.partitionBy(*partition_cols))
        .cast("double")
        for name in ("before", "after", "squares_before", "squares_after")
    )
    variance = (squares_after + (after / before) ** 2 * squares_before) / before**2
    return F.when(
        before > 0,
        F.struct((after / before).alias("value"), variance.alias("variance")),
    )
