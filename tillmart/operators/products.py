"""SKU attributes from the product catalog and the assortment."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillmart.functions.labels import band_label, minimum_age
from tillmart.rules import DEFAULT_RULES, Rules
from tillmart.scaling.lookups import join_lookup


def catalog(products: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return one row per product, with its derived launch date, price band and minimum age."""
    min_age = minimum_age("age_mark")
    return products.select(
        "sku_id",
        "sku_name",
        "catalog_line",
        F.coalesce("on_street_date", "planned_launch_date").alias("launch_date"),
        "list_price",
        band_label(F.col("list_price"), rules.price_bands).alias("price_band"),
        "age_mark",
        min_age.alias("min_age"),
        F.coalesce(min_age >= rules.adult_age, F.lit(False)).alias("is_adult"),
    )


def adult_skus(products: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return the SKUs whose minimum age is at least ``rules.adult_age``."""
    return catalog(products, rules).filter("is_adult").select("sku_id")


def with_catalog(
    lines: DataFrame, products: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Add the ``catalog`` columns and ``audience``. Unknown SKUs count as kids products."""
    return join_lookup(lines, catalog(products, rules), "sku_id").withColumns(
        {
            "is_adult": F.coalesce("is_adult", F.lit(False)),
            "audience": F.when(F.col("is_adult"), "adult product").otherwise(
                "kids product"
            ),
        }
    )


def with_product_status(rows: DataFrame, assortment: DataFrame) -> DataFrame:
    """Add the SKU's ``product_status`` from the assortment, defaulting to 'NOT FOUND'."""
    status = F.coalesce("product_status", F.lit("NOT FOUND"))
    return join_lookup(rows, assortment, "sku_id").withColumn("product_status", status)
