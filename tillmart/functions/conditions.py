"""Predicates on order lines."""

from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillmart.rules import Rules


def is_list_sale() -> Column:
    """Return whether the line was sold at list price rather than given away."""
    return F.col("is_list_sale") == 1


def is_excluded(rules: Rules) -> Column:
    return F.col("distributor").isin(*rules.excluded_distributors)


def is_reportable(rules: Rules) -> Column:
    """Return whether the line is a list-price sale whose distributor is neither null nor excluded."""
    return is_list_sale() & F.col("distributor").isNotNull() & ~is_excluded(rules)


def is_guest() -> Column:
    return F.col("member_id").isNull()


def is_registered_in_store(rules: Rules) -> Column:
    return F.col("reg_channel").contains(rules.store_channel_marker)


def is_registered_since_launch() -> Column:
    """Return whether the buyer registered on or after the product's launch date."""
    return F.col("join_date") >= F.col("launch_date")


def is_true(condition: Column) -> Column:
    """Return the condition as a non-null boolean, treating null as false."""
    return condition.eqNullSafe(True)


def all_not_null(*columns: str) -> Column:
    """Return whether all columns are non-null. Unlike ``dropna``, this is pushed down to the Parquet scan."""
    return reduce(and_, (F.col(name).isNotNull() for name in columns))
