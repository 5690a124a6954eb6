"""Select one child record per member from the birthday change log."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillmart.functions.labels import age_in_run_year, band_label
from tillmart.rules import Rules

# Change log codes: the person type for a child, the status to skip and the status to prefer.
CHILD_PERSON_TYPE = 2
SKIPPED_STATUS = 0
PREFERRED_STATUS = 2


def is_child() -> Column:
    return F.col("person_type") == CHILD_PERSON_TYPE


def is_usable() -> Column:
    return F.col("status") != SKIPPED_STATUS


def record_priority_struct() -> Column:
    """Build a sortable struct whose maximum is the highest-priority record.

    Records rank by preferred status, then latest ``created_ts`` (null counts as latest), then latest
    birthday. Using a plain ``max`` allows map-side aggregation and is independent of row order.
    """
    return F.struct(
        (F.col("status") == PREFERRED_STATUS).alias("preferred"),
        F.col("created_ts").isNull().alias("undated"),
        "created_ts",
        "birthday",
    )


def summarize_child_records(birthday_history: DataFrame) -> DataFrame:
    """Return record counts and the highest-priority usable record for each member with child records."""
    return (
        birthday_history.filter(is_child())
        .groupBy("member_id")
        .agg(
            F.count("*").alias("child_records"),
            F.count_if(is_usable()).alias("usable_records"),
            F.max(F.when(is_usable(), record_priority_struct())).alias("best"),
        )
        .select(
            "member_id",
            "child_records",
            "usable_records",
            "best.birthday",
            "best.created_ts",
        )
    )


def kid_age_band(birthday: Column | str, run_time: datetime, rules: Rules) -> Column:
    return band_label(
        age_in_run_year(birthday, run_time), rules.kid_age_bands, "unknown"
    )
