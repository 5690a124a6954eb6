"""Buyer attributes: demographics, shopper segment and cohort."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillmart.functions import labels
from tillmart.functions.conditions import (
    is_true,
    is_registered_in_store,
    is_registered_since_launch,
)
from tillmart.operators.children import summarize_child_records, kid_age_band
from tillmart.operators.products import with_catalog
from tillmart.operators.sales import filter_member_sales
from tillmart.rules import DEFAULT_RULES, Rules
from tillmart.scaling.skew import Skew, broadcast_or_salted_join, salted_join

# Default values for guests and for members without profile data.
UNKNOWN_BUYER_DEFAULTS = {
    "age_band": "age_unknown",
    "kid_age_band": "unknown",
    "has_birthday_info": "N",
}

# Columns that are set to a placeholder label for guests.
GUEST_PLACEHOLDER_COLUMNS = ("gender", "age", "has_kid", "tier", "shopper_segment")


def demographic_columns(run_time: datetime, rules: Rules) -> dict[str, Column]:
    """Return demographic column expressions for members already joined to their ``child_records`` count."""
    age = labels.age_in_run_year("birthday", run_time)
    has_kid = (F.col("has_kid_flag") == 1) | (F.col("child_records") > 0)
    return {
        "gender": labels.gender(),
        "age": age,
        "age_band": labels.band_label(
            age, rules.age_bands, UNKNOWN_BUYER_DEFAULTS["age_band"]
        ),
        "has_kid": F.when(has_kid, "has kid").otherwise("no kid"),
        "has_birthday_info": labels.yes_no_flag(
            F.col("beneficiary_birthday").isNotNull()
        ),
        "tier": labels.tier(rules),
    }


def shopper_segment_agg() -> Column:
    """Return the aggregate expression for the shopper segment. Requires ``is_adult``."""
    return labels.shopper_segment(
        F.bool_or("is_adult"), F.bool_or(~F.col("is_adult"))
    ).alias("shopper_segment")


def first_purchase_date_aggs() -> list[Column]:
    """Return aggregate expressions for the first kids and first adult purchase dates. Requires ``is_adult``."""
    return [
        F.min(F.when(~F.col("is_adult"), F.col("txn_date"))).alias("first_kids_date"),
        F.min(F.when(F.col("is_adult"), F.col("txn_date"))).alias("first_adult_date"),
    ]


def build_shopper_segments(
    order_lines: DataFrame, products: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """One row per buying member: whether they ever bought adult products, kids products or both."""
    return (
        with_catalog(filter_member_sales(order_lines), products, rules)
        .groupBy("member_id")
        .agg(
            F.bool_or("is_adult").cast("int").alias("bought_adult"),
            F.bool_or(~F.col("is_adult")).cast("int").alias("bought_kids"),
            shopper_segment_agg(),
        )
    )


def build_member_profiles(
    members: DataFrame,
    birthday_history: DataFrame,
    segments: DataFrame,
    run_time: datetime,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Combine all attributes of a member into one row, so sales can be enriched with a single join.

    For an ID missing from ``members``, every attribute except ``kid_age_band`` is null, including
    the shopper segment.
    """
    known_members = members.withColumn("listed", F.lit(True)).join(
        segments, "member_id", "left"
    )
    children = summarize_child_records(birthday_history).withColumnRenamed(
        "birthday", "child_birthday"
    )
    attributes = {
        **demographic_columns(run_time, rules),
        "shopper_segment": F.col("shopper_segment"),
    }
    return known_members.join(children, "member_id", "full").select(
        "member_id",
        *(
            F.when(F.col("listed"), attribute).alias(name)
            for name, attribute in attributes.items()
        ),
        kid_age_band("child_birthday", run_time, rules).alias("kid_age_band"),
    )


def with_member_profile(lines: DataFrame, profiles: DataFrame, skew: Skew) -> DataFrame:
    """Add the attributes from ``build_member_profiles``, with defaults for guests and unknown members."""
    return (
        salted_join(lines, profiles, skew.of("member_id"))
        .fillna(UNKNOWN_BUYER_DEFAULTS)
        .withColumns(
            {
                name: labels.member_label_or_guest(F.col(name))
                for name in GUEST_PLACEHOLDER_COLUMNS
            }
        )
    )


def with_tier(
    lines: DataFrame, members: DataFrame, skew: Skew, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Add only the buyer's ``tier``, which needs no history."""
    tiers = members.select("member_id", labels.tier(rules).alias("tier"))
    return broadcast_or_salted_join(lines, tiers, skew, "member_id").withColumn(
        "tier", labels.member_label_or_guest(F.col("tier"))
    )


def with_sign_up(lines: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Parse the two sign-up string columns into the nullable booleans ``joined_in_store`` and ``new_this_year``."""
    label = F.col("ytd_member_label")
    is_known_label = label.isin(rules.new_member_label, rules.existing_member_label)
    return lines.withColumns(
        {
            "joined_in_store": is_registered_in_store(rules),
            "new_this_year": F.when(is_known_label, label == rules.new_member_label),
        }
    )


def with_cohorts(lines: DataFrame) -> DataFrame:
    """Label the buyer as new or existing, since ``launch_date`` and year to date. Requires ``with_sign_up``."""
    is_new_since_launch = is_true(
        F.col("joined_in_store") & is_registered_since_launch()
    )
    return lines.withColumns(
        {
            "cohort_at_launch": labels.cohort(is_new_since_launch),
            "cohort_ytd": labels.cohort(F.col("new_this_year")),
        }
    )
