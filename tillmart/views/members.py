"""Views of member attributes, at member and order line grain."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tillmart.functions.labels import age_in_run_year
from tillmart.operators import children
from tillmart.operators.members import (
    demographic_columns,
    build_member_profiles,
    build_shopper_segments,
    with_cohorts,
    with_member_profile,
    with_sign_up,
    with_tier,
)
from tillmart.operators.sales import filter_reportable_lines
from tillmart.rules import DEFAULT_RULES, DEFAULT_RUN_TIME, Rules
from tillmart.scaling.skew import Skew
from tillmart.sources import Source, read_table
from tillmart.views.products import read_lines_with_catalog


def member_demographics(
    spark: SparkSession,
    source: Source,
    run_time: datetime = DEFAULT_RUN_TIME,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return each member's gender, age, age band and tier, and whether they have a child."""
    child_summary = children.summarize_child_records(
        read_table(spark, source, "birthday_history")
    )
    return (
        read_table(spark, source, "members")
        .join(child_summary.select("member_id", "child_records"), "member_id", "left")
        .select(
            "member_id",
            *(
                column.alias(name)
                for name, column in demographic_columns(run_time, rules).items()
            ),
        )
    )


def member_age_band(
    spark: SparkSession,
    source: Source,
    run_time: datetime = DEFAULT_RUN_TIME,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return each member's age and age band as of the end of the run year."""
    return member_demographics(spark, source, run_time, rules).select(
        "member_id", "age", "age_band"
    )


def member_has_kid(spark: SparkSession, source: Source) -> DataFrame:
    """Flag members who have declared a child or entered a child's birthday."""
    return member_demographics(spark, source).select("member_id", "has_kid")


def preferred_child_record(
    spark: SparkSession,
    source: Source,
    run_time: datetime = DEFAULT_RUN_TIME,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return each member's highest-priority usable child record, with the child's age and age band."""
    return (
        children.summarize_child_records(
            read_table(spark, source, "birthday_history").filter(children.is_usable())
        )
        .select("member_id", "birthday", "created_ts")
        .withColumn("kid_age", age_in_run_year("birthday", run_time))
        .withColumn("kid_age_band", children.kid_age_band("birthday", run_time, rules))
    )


def kid_age_band(
    spark: SparkSession,
    source: Source,
    run_time: datetime = DEFAULT_RUN_TIME,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return the age and age band of each member's child."""
    return preferred_child_record(spark, source, run_time, rules).select(
        "member_id", "kid_age", "kid_age_band"
    )


def shopper_segment(
    spark: SparkSession, source: Source, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Each buying member's segment: only kids products, only adult products, or both."""
    return build_shopper_segments(
        read_table(spark, source, "order_lines"),
        read_table(spark, source, "products"),
        rules,
    )


def member_audience_flags(
    spark: SparkSession, source: Source, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Whether each buying member ever bought an adult product, and a kids product, as 1 or 0."""
    return shopper_segment(spark, source, rules).drop("shopper_segment")


def member_profile(
    spark: SparkSession,
    source: Source,
    run_time: datetime = DEFAULT_RUN_TIME,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return reportable lines with the buyer's demographics, child age band and shopper segment."""
    order_lines = read_table(spark, source, "order_lines")
    lines = filter_reportable_lines(order_lines, rules).select(
        "order_id", "member_id", "sku_id"
    )
    return with_member_profile(
        lines, read_profiles(spark, source, run_time, rules), Skew(order_lines)
    ).select(
        *lines.columns,
        "gender",
        "age",
        "has_kid",
        "kid_age_band",
        "shopper_segment",
        "age_band",
        "has_birthday_info",
        "tier",
    )


def member_tier(
    spark: SparkSession, source: Source, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return reportable lines with the buyer's loyalty tier. Merged tiers share one label."""
    order_lines = read_table(spark, source, "order_lines")
    lines = filter_reportable_lines(order_lines, rules).select(
        "order_id", "member_id", "sku_id"
    )
    members = read_table(spark, source, "members")
    return with_tier(lines, members, Skew(order_lines), rules).select(
        *lines.columns, "tier"
    )


def member_cohorts(
    spark: SparkSession, source: Source, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Label each reportable line's buyer as new or existing, relative to the product launch and the sale year."""
    return with_cohorts(
        with_sign_up(read_lines_with_catalog(spark, source, rules), rules)
    ).select(
        "order_id",
        "member_id",
        "sku_id",
        "join_date",
        "launch_date",
        "cohort_at_launch",
        "cohort_ytd",
    )


def cohort_at_launch(
    spark: SparkSession, source: Source, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Label reportable lines by whether the buyer signed up in a store since the product launched."""
    return member_cohorts(spark, source, rules).drop("cohort_ytd")


def cohort_ytd(
    spark: SparkSession, source: Source, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Label reportable lines by whether the buyer signed up in the sale year or an earlier one."""
    return member_cohorts(spark, source, rules).select(
        "order_id", "member_id", "sku_id", "cohort_ytd"
    )


def read_profiles(
    spark: SparkSession, source: Source, run_time: datetime, rules: Rules
) -> DataFrame:
    members, birthday_history = (
        read_table(spark, source, table) for table in ("members", "birthday_history")
    )
    return build_member_profiles(
        members,
        birthday_history,
        shopper_segment(spark, source, rules),
        run_time,
        rules,
    )
