"""Approximate quantiles of order values."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillmart.functions.labels import sale_type
from tillmart.functions.measures import net_amount
from tillmart.operators.sales import filter_effective_sales, filter_reportable_lines
from tillmart.rules import DEFAULT_RULES, Rules
from tillmart.sources import Source, read_table

PERCENTILES = (25, 50, 90, 99)

# Each estimate is an actual order value, with a relative rank error of at most 1 / ACCURACY.
ACCURACY = 2000


def approx_order_value_quantiles(
    spark: SparkSession, source: Source, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Estimate order value percentiles by distributor, year and sale type (member or guest)."""
    group_cols = ["distributor", "cal_year", "sale_type"]
    estimates = F.percentile_approx(
        "net_amount", [percentile / 100 for percentile in PERCENTILES], ACCURACY
    )
    return (
        filter_effective_sales(
            filter_reportable_lines(read_table(spark, source, "order_lines"), rules)
        )
        .withColumn("sale_type", sale_type())
        .groupBy(*group_cols, "order_id")
        .agg(net_amount())
        .groupBy(*group_cols)
        .agg(
            F.count("*").alias("orders"),
            *(
                estimates[index].alias(f"p{percentile}")
                for index, percentile in enumerate(PERCENTILES)
            ),
        )
    )
