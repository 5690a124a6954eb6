"""Views of product attributes and store geography."""

from pyspark.sql import DataFrame, SparkSession

from tillmart.operators.geography import store_places, with_geography
from tillmart.operators.products import catalog, with_catalog, with_product_status
from tillmart.operators.sales import filter_reportable_lines
from tillmart.rules import DEFAULT_RULES, Rules
from tillmart.sources import Source, read_table


def sku_age_marks(
    spark: SparkSession, source: Source, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return each SKU's minimum age, parsed from the free-text ``age_mark``, and its adult flag."""
    return catalog(read_table(spark, source, "products"), rules).select(
        "sku_id", "age_mark", "min_age", "is_adult"
    )


def adult_skus(
    spark: SparkSession, source: Source, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """The SKUs whose age mark makes them adult products."""
    return sku_age_marks(spark, source, rules).filter("is_adult").drop("is_adult")


def product_attributes(
    spark: SparkSession, source: Source, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return reportable lines with catalog attributes, launch date, price band, assortment status and audience."""
    return with_product_status(
        read_lines_with_catalog(spark, source, rules),
        read_table(spark, source, "assortment"),
    ).select(
        "order_id",
        "sku_id",
        "txn_date",
        "sku_name",
        "catalog_line",
        "launch_date",
        "product_status",
        "list_price",
        "price_band",
        "age_mark",
        "audience",
    )


def price_band(
    spark: SparkSession, source: Source, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return each reportable line's price band, based on the current catalog price."""
    return read_lines_with_catalog(spark, source, rules).select(
        "order_id", "sku_id", "list_price", "price_band"
    )


def sku_audience(
    spark: SparkSession, source: Source, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Label each reportable line as an adult or kids product."""
    return read_lines_with_catalog(spark, source, rules).select(
        "order_id", "sku_id", "audience"
    )


def product_status(
    spark: SparkSession, source: Source, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the assortment status of each reportable line's SKU, or 'NOT FOUND'."""
    lines = filter_reportable_lines(read_table(spark, source, "order_lines"), rules)
    assortment = read_table(spark, source, "assortment")
    return with_product_status(lines, assortment).select(
        "order_id", "sku_id", "product_status"
    )


def store_geography(spark: SparkSession, source: Source) -> DataFrame:
    """Return each store's distinct locations. In the mart, a store's lines fan out to one row per location."""
    return store_places(
        read_table(spark, source, "stores"), read_table(spark, source, "city_maturity")
    )


def sale_geography(
    spark: SparkSession, source: Source, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return reportable lines with the store's city, province, city tier and market maturity."""
    lines = filter_reportable_lines(read_table(spark, source, "order_lines"), rules)
    lookups = (
        read_table(spark, source, table)
        for table in ("stores", "city_maturity", "city_tiers")
    )
    return with_geography(lines, *lookups).select(
        "order_id",
        "sku_id",
        "store_id",
        "city",
        "province",
        "city_tier",
        "city_maturity",
    )


def read_lines_with_catalog(
    spark: SparkSession, source: Source, rules: Rules
) -> DataFrame:
    lines = filter_reportable_lines(read_table(spark, source, "order_lines"), rules)
    return with_catalog(lines, read_table(spark, source, "products"), rules)
