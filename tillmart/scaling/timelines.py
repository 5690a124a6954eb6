"""Skew-aware window operations over each key's time-ordered events.

A regular key's events fit in one window partition. Hot keys are bucketed by hour: each bucket is
processed independently, and a second window over the hourly aggregates propagates results across buckets.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillmart.functions.conditions import all_not_null
from tillmart.functions.dates import hour_index
from tillmart.functions.measures import rows_before_current
from tillmart.scaling.skew import HotKeys, Skew, salted_join


def pair_consecutive_events(
    events: DataFrame,
    key: Sequence[str],
    time_col: str,
    value_col: str,
    hot_keys: HotKeys,
) -> DataFrame:
    """Pair each event's ``value_col`` with that of the key's next event, as ``earlier`` and ``later``.

    Assumes at most one event per key and timestamp, and no null timestamps or values.
    """

    def pair_with_next(
        df: DataFrame,
        partition_cols: Sequence[str],
        order_col: str,
        first_col: str,
        last_col: str,
    ) -> DataFrame:
        next_value = F.lead(first_col).over(
            Window.partitionBy(*partition_cols).orderBy(order_col)
        )
        return df.select(
            *key, F.col(last_col).alias("earlier"), next_value.alias("later")
        ).filter(all_not_null("later"))

    def process_regular_keys(df: DataFrame) -> DataFrame:
        return pair_with_next(df, key, time_col, value_col, value_col)

    def process_hot_keys(df: DataFrame) -> DataFrame:
        df = df.withColumn("hour", hour_index(time_col))
        hourly_df = df.groupBy(*key, "hour").agg(
            F.min_by(value_col, time_col).alias("first"),
            F.max_by(value_col, time_col).alias("last"),
        )
        intra_hour_pairs = pair_with_next(
            df, [*key, "hour"], time_col, value_col, value_col
        )
        return intra_hour_pairs.unionByName(
            pair_with_next(hourly_df, key, "hour", "first", "last")
        )

    return hot_keys.split(events, process_regular_keys, process_hot_keys)


def with_running_max(
    df: DataFrame,
    history_df: DataFrame,
    key: str,
    time_col: str,
    value_col: str,
    skew: Skew,
) -> DataFrame:
    """As-of join: add the key's maximum ``value_col`` in ``history_df`` up to each row's ``time_col``.

    Both inputs are unioned into one timeline to avoid a many-to-many join. ``skew`` should
    cover both, as either can make a key hot. Timestamps must not be null.
    """
    timeline = df.withColumn("is_row", F.lit(True)).unionByName(
        history_df, allowMissingColumns=True
    )

    def process_regular_keys(events: DataFrame) -> DataFrame:
        return events.withColumn(
            value_col, F.max(value_col).over(Window.partitionBy(key).orderBy(time_col))
        ).filter("is_row")

    def process_hot_keys(events: DataFrame) -> DataFrame:
        timestamp_max = (
            events.groupBy(key, time_col)
            .agg(F.max(value_col).alias(value_col))
            .withColumn("hour", hour_index(time_col))
        )
        prior_hours_max = (
            timestamp_max.groupBy(key, "hour")
            .agg(F.max(value_col).alias("earlier"))
            .withColumn(
                "earlier",
                F.max("earlier").over(
                    rows_before_current(Window.partitionBy(key).orderBy("hour"))
                ),
            )
        )
        running_max = (
            timestamp_max.withColumn(
                value_col,
                F.max(value_col).over(
                    Window.partitionBy(key, "hour").orderBy(time_col)
                ),
            )
            .join(prior_hours_max, [key, "hour"], "left")
            .select(key, time_col, F.greatest(value_col, "earlier").alias(value_col))
        )
        return salted_join(
            events.filter("is_row").drop(value_col), running_max, skew.of(key, time_col)
        )

    return (
        skew.of(key)
        .split(timeline, process_regular_keys, process_hot_keys)
        .drop("is_row")
    )
