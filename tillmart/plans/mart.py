"""The sales mart: reportable lines enriched with buyer, product, location, history and basket attributes."""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillmart.functions.labels import yes_no_flag
from tillmart.operators.baskets import with_baskets
from tillmart.operators.geography import with_geography
from tillmart.operators.members import (
    build_member_profiles,
    build_shopper_segments,
    with_cohorts,
    with_member_profile,
    with_sign_up,
)
from tillmart.operators.prior_year import with_prior_year
from tillmart.operators.products import with_catalog, with_product_status
from tillmart.operators.purchases import (
    PURCHASE,
    TIMELINE_KEYS,
    with_purchase_ranks,
    with_purchase_types,
)
from tillmart.operators.sales import (
    filter_list_price_sales,
    filter_reportable_lines,
    with_load_metadata,
    with_sale_labels,
)
from tillmart.rules import DEFAULT_RULES, DEFAULT_RUN_TIME, Rules
from tillmart.scaling.skew import Skew
from tillmart.scaling.tasks import fits_hash_joins, hint_hash_join_if, sized_tasks
from tillmart.session import filter_unset_settings, override_settings
from tillmart.sources import PublishedTable, Source, open_target, read_tables

MART_COLUMNS = """
    txn_date cal_year cal_month fiscal_year fiscal_month fiscal_week campaign
    distributor store_id store_name sale_type is_effective member_id order_id sku_id sku_name qty list_amount
    gender age has_kid kid_age_band shopper_segment city province city_tier city_maturity
    join_date age_band has_birthday_info tier cohort_at_launch cohort_ytd
    prior_year_same_line prior_year_adult prior_year_kids prior_year_core_line
    catalog_line launch_date product_status list_price price_band age_mark audience
    lifetime_rank ytd_rank purchase_type_lifetime purchase_type_ytd
    basket_multi_unit basket_other_sku basket_other_sku_same_line basket_other_line
    batch_date load_ts
""".split()

# Columns that are computed as booleans and published as 'Y' or 'N'.
MART_FLAGS = [
    name for name in MART_COLUMNS if name.startswith(("prior_year_", "basket_"))
]

# Low-cardinality string columns. Nearly every Parquet page contains all of their values.
_LABEL_COLUMNS = """
    sale_type gender age has_kid kid_age_band shopper_segment city_tier city_maturity age_band has_birthday_info tier
    cohort_at_launch cohort_ytd catalog_line product_status price_band age_mark audience
    purchase_type_lifetime purchase_type_ytd
""".split()

# The mart's grouping and join keys, which must be checked for skew.
MART_KEYS = (("order_id",), PURCHASE, *TIMELINE_KEYS)

MART_SETTINGS = {
    # Lets the join on (order, member, time) reuse the basket step's partitioning by order, and the
    # join on (member, year) reuse the partitioning by member.
    "spark.sql.requireAllClusterKeysForCoPartition": "false",
    # Keeping one file open per year partition avoids sorting the output before the write.
    "spark.sql.maxConcurrentOutputFileWriters": "8",
    # Min/max statistics on label columns cost two comparisons per value and enable no page skipping.
    **{
        f"parquet.column.statistics.enabled#{name}": "false"
        for name in (*_LABEL_COLUMNS, *MART_FLAGS)
    },
    "parquet.size.statistics.enabled": "false",
}


def sales_mart(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
    rules: Rules = DEFAULT_RULES,
    catalog_name: str | None = None,
    convert_ids: bool = False,
) -> DataFrame:
    """Rebuild the mart from the eight source tables, publish it and read it back.

    All schemas are validated before anything is written and the target is replaced atomically, so a
    failed run is safe to retry. If ``catalog_name`` is given, the view with that name serves the new
    data from then on. ``convert_ids`` accepts IDs stored as strings or narrower integer types.
    """
    tables = read_tables(spark, source, convert_ids)
    table = open_target(spark, target, "sales_mart", catalog_name)
    rebuild_mart(table, tables, run_time, rules)
    return table.read()


def get_or_create_mart(
    spark: SparkSession,
    source: Source,
    path: str | None,
    run_time: datetime,
    rules: Rules,
) -> DataFrame:
    """Read the published mart at ``path``, building and publishing it first if it does not exist."""
    table = open_target(spark, path, "sales_mart")
    if not table.exists():
        rebuild_mart(table, read_tables(spark, source), run_time, rules)
    return table.read()


def rebuild_mart(
    table: PublishedTable,
    tables: Mapping[str, DataFrame],
    run_time: datetime,
    rules: Rules,
) -> None:
    with sized_tasks(*tables.values()):
        publish_mart(build_mart(tables, run_time, rules), table)


def publish_mart(df: DataFrame, table: PublishedTable) -> None:
    """Overwrite the table with ``df``, partitioned by year to allow partition pruning."""
    with override_settings(
        table.spark, filter_unset_settings(table.spark, MART_SETTINGS)
    ):
        table.replace(df.select(*MART_COLUMNS), partition_by=["cal_year"])


def upsert_orders(df: DataFrame, table: PublishedTable) -> None:
    """Upsert ``df`` by ``order_id``, replacing all stored rows of its orders and leaving other files untouched."""
    with override_settings(
        table.spark, filter_unset_settings(table.spark, MART_SETTINGS)
    ):
        table.upsert(df.select(*MART_COLUMNS), ["order_id"])


def build_mart(
    tables: Mapping[str, DataFrame],
    run_time: datetime = DEFAULT_RUN_TIME,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Build the mart DataFrame without publishing it."""
    order_lines = tables["order_lines"]
    return enrich_orders(
        order_lines, tables, Skew(order_lines, MART_KEYS), run_time, rules
    )


def enrich_orders(
    complete_orders: DataFrame,
    tables: Mapping[str, DataFrame],
    skew: Skew,
    run_time: datetime,
    rules: Rules,
) -> DataFrame:
    """Build the mart rows for the given orders. ``tables`` must contain all order lines of their members.

    The lines are shuffled twice: by order for baskets and ranks, then by member for prior-year flags and
    profiles. When the rank, prior-year and profile summaries are small enough per task, hash joins avoid
    sorting the lines. Lookups and string labels widen the rows, so they are added after the last shuffle.
    """
    order_lines = tables["order_lines"]
    products = tables["products"]
    segments = build_shopper_segments(order_lines, products, rules)
    profiles = build_member_profiles(
        tables["members"], tables["birthday_history"], segments, run_time, rules
    )
    hot_members = skew.of("member_id")
    use_hash_joins = fits_hash_joins(
        order_lines, tables["members"], tables["birthday_history"]
    )
    return (
        filter_list_price_sales(complete_orders)
        .transform(with_sign_up, rules)
        .transform(with_baskets, skew)
        .transform(filter_reportable_lines, rules)
        .transform(hot_members.salted)
        .transform(with_purchase_ranks, order_lines, skew, use_hash_joins)
        .transform(hot_members.shuffled)
        .transform(with_prior_year, order_lines, products, skew, rules, use_hash_joins)
        .transform(
            with_member_profile, hint_hash_join_if(use_hash_joins, profiles), skew
        )
        .transform(with_catalog, products, rules)
        .transform(with_product_status, tables["assortment"])
        .transform(with_purchase_types)
        .transform(with_cohorts)
        .transform(with_sale_labels, rules)
        .transform(
            with_geography,
            tables["stores"],
            tables["city_maturity"],
            tables["city_tiers"],
        )
        .transform(with_load_metadata, run_time)
        .withColumns({name: yes_no_flag(F.col(name)) for name in MART_FLAGS})
        .select(*MART_COLUMNS)
    )
