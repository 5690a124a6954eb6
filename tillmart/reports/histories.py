"""SCD Type 2 label histories. The mart itself applies the current label to all order lines.

Each report has one row per validity period, from ``valid_from`` through ``valid_to`` (null for the
current period). Join sales to these periods by transaction date to get point-in-time labels.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillmart.functions.conditions import all_not_null
from tillmart.functions.labels import band_label, shopper_segment
from tillmart.operators.members import first_purchase_date_aggs
from tillmart.operators.products import with_catalog
from tillmart.operators.sales import filter_effective_sales, filter_member_sales
from tillmart.rules import DEFAULT_RULES, Rules
from tillmart.sources import Source, read_table


def member_segment_history(
    spark: SparkSession, source: Source, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the validity periods of each member's shopper segment (kids, adult or mixed).

    A segment can only change to mixed, so the first kids and adult purchase dates determine the history.
    """
    lines = filter_member_sales(read_table(spark, source, "order_lines"), "txn_date")
    first_kids_date = F.col("first_kids_date")
    first_adult_date = F.col("first_adult_date")
    valid_from = F.col("valid_from")
    last_change_date = F.greatest(first_kids_date, first_adult_date)
    return (
        with_catalog(lines, read_table(spark, source, "products"), rules)
        .groupBy("member_id")
        .agg(*first_purchase_date_aggs())
        .withColumn(
            "valid_from",
            F.explode(
                F.array_distinct(
                    F.array(
                        F.least(first_kids_date, first_adult_date), last_change_date
                    )
                )
            ),
        )
        .select(
            "member_id",
            valid_from,
            F.when(
                valid_from < last_change_date, F.date_sub(last_change_date, 1)
            ).alias("valid_to"),
            shopper_segment(
                first_adult_date <= valid_from, first_kids_date <= valid_from
            ).alias("shopper_segment"),
        )
    )


def sku_price_history(
    spark: SparkSession, source: Source, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Reconstruct each SKU's list price history from sales, since the catalog stores only the latest price.

    The daily price is the most frequent price across that day's order lines, with ties going to the
    higher price. Where ``price_band`` differs from ``catalog_band``, the mart reports the period's
    sales under the current band rather than the band at the time of sale.
    """
    sku_window = Window.partitionBy("sku_id").orderBy("valid_from")
    price = F.col("unit_price")
    periods = (
        filter_effective_sales(read_table(spark, source, "order_lines"))
        .filter(all_not_null("sku_id", "txn_date", "product_rrp") & (F.col("qty") > 0))
        .groupBy("sku_id", F.col("txn_date").alias("valid_from"), "product_rrp")
        .count()
        .groupBy("sku_id", "valid_from")
        .agg(F.max(F.struct("count", "product_rrp")).product_rrp.alias("unit_price"))
        .withColumn("changed", ~price.eqNullSafe(F.lag(price).over(sku_window)))
        .filter("changed")
        .withColumn("valid_to", F.date_sub(F.lead("valid_from").over(sku_window), 1))
    )
    return with_catalog(periods, read_table(spark, source, "products"), rules).select(
        "sku_id",
        "valid_from",
        "valid_to",
        price,
        band_label(price, rules.price_bands).alias("price_band"),
        F.col("price_band").alias("catalog_band"),
    )
