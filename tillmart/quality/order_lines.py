"""Row-level validation of order lines."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillmart.functions.conditions import all_not_null
from tillmart.scaling.skew import Skew, broadcast_or_salted_join, with_group_totals
from tillmart.sources import Source, materialize, open_target, read_table

# Narrow columns hashed to find duplicate candidates. Non-duplicates rarely match on all of them.
_FINGERPRINT_COLUMNS = ("order_id", "member_id", "sku_id", "paid_ts", "qty")


def order_lines_validation(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """List the lines that would be mislabelled, dropped or double-counted, with the reasons.

    Invalid lines are published with all their columns to the review table at ``target``. The
    returned DataFrame contains only their identifying columns and ``problems``.
    """
    order_lines = read_table(spark, source, "order_lines")
    review_table = open_target(spark, target, "order_lines_review")
    review_table.replace(find_invalid_lines(order_lines))
    return review_table.read().select(
        "order_id",
        "member_id",
        "sku_id",
        "store_id",
        "txn_date",
        "ingest_ts",
        "problems",
    )


def find_invalid_lines(order_lines: DataFrame) -> DataFrame:
    """Return the lines that fail validation, with the names of all failed checks in ``problems``.

    Full-row duplicate detection is expensive. Duplicates share a fingerprint, so fingerprints are
    counted first and only the few potentially invalid lines are compared in full.
    """
    lines = order_lines.withColumn("fingerprint", F.xxhash64(*_FINGERPRINT_COLUMNS))
    skew = Skew(lines)
    duplicate_fingerprints = materialize(
        lines.groupBy("fingerprint")
        .agg(F.count("*").alias("copies"))
        .filter("copies > 1")
    )
    candidates = (
        broadcast_or_salted_join(lines, duplicate_fingerprints, skew, "fingerprint")
        .filter(_failed_checks() != "")
        .drop("copies")
    )

    comparison_key = (
        "fingerprint",
        *(name for name in order_lines.columns if name != "ingest_ts"),
    )
    candidates_with_counts = with_group_totals(
        candidates, skew, "fingerprint", {comparison_key: {"copies": F.count("*")}}
    )
    return candidates_with_counts.select(
        *order_lines.columns, _failed_checks().alias("problems")
    ).filter(F.col("problems") != "")


def _failed_checks() -> Column:
    """Return the comma-separated names of the checks a line fails. Requires the ``copies`` column."""
    checks = {
        "missing_key": ~all_not_null("sku_id", "store_id"),
        "missing_time": ~all_not_null("txn_date", "paid_ts"),
        "missing_measure": ~all_not_null("qty", "list_amount"),
        "missing_distributor": ~all_not_null("distributor"),
        "bad_flag": ~all_not_null("is_effective", "is_list_sale")
        | ~F.col("is_list_sale").isin(0, 1),
        "calendar_mismatch": (F.col("cal_year") != F.year("txn_date"))
        | (F.col("cal_month") != F.month("txn_date")),
        "before_join": F.col("txn_date") < F.col("join_date"),
        "repeated": F.col("copies") > 1,
    }
    return F.concat_ws(",", *(F.when(failed, name) for name, failed in checks.items()))
