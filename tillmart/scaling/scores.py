"""Exact quantile scores without a single-partition sort."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillmart.functions.measures import rows_before_current, zero_if_null

# Values are ranked within log-scale buckets, each with a relative width of about 1 / BUCKETS_PER_LOG_UNIT.
BUCKETS_PER_LOG_UNIT = 1024


def with_quantile_scores(
    df: DataFrame, measures: Mapping[str, Column], grades: int
) -> DataFrame:
    """Score each measure from 1 to ``grades`` by the fraction of rows that have a smaller value.

    Ties get the same score. Rows are counted per value and then per log-scale bucket, which needs no
    prior knowledge of the distribution. Only each grade's lower bound is collected to the driver.
    ``df`` is scanned twice, and measures must be non-null.
    """
    value = F.col("value")
    value_counts = (
        df.select(*(measure.alias(name) for name, measure in measures.items()))
        .unpivot([], list(measures), "measure", "value")
        .groupBy("measure", "value")
        .count()
        .withColumn(
            "range",
            F.floor(F.signum(value) * F.log1p(F.abs(value)) * BUCKETS_PER_LOG_UNIT),
        )
    )
    measure_window = Window.partitionBy("measure")
    bucket_counts = (
        value_counts.groupBy("measure", "range")
        .agg(F.sum("count").alias("in_range"))
        .withColumn(
            "below_range",
            zero_if_null(
                F.sum("in_range").over(
                    rows_before_current(measure_window.orderBy("range"))
                )
            ),
        )
        .withColumn("total", F.sum("in_range").over(measure_window))
    )
    rank_in_bucket = zero_if_null(
        F.sum("count").over(
            rows_before_current(Window.partitionBy("measure", "range").orderBy("value"))
        )
    )
    lower_bounds = (
        value_counts.withColumn("below_in_range", rank_in_bucket)
        .join(bucket_counts, ["measure", "range"], "left")
        .groupBy(
            "measure",
            F.expr(f"1 + {grades} * (below_range + below_in_range) DIV total AS grade"),
        )
        .agg(F.min("value").alias("floor"))
        .collect()
    )

    def build_score_expr(name: str) -> Column:
        bounds_desc = sorted(
            ((row.grade, row.floor) for row in lower_bounds if row.measure == name),
            reverse=True,
        )
        return F.coalesce(
            *(F.when(measures[name] >= bound, grade) for grade, bound in bounds_desc),
            F.lit(1),
        )

    return df.withColumns({name: build_score_expr(name) for name in measures})
