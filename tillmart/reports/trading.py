"""Sales reports by period, campaign, product mix and geography."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillmart.functions.conditions import all_not_null
from tillmart.functions.dates import campaign_window, truncate_to_month
from tillmart.functions.measures import (
    if_effective,
    member_amount,
    to_money_total,
    net_amount,
    net_qty,
    zero_if_null,
    count_orders_and_buyers,
    safe_divide,
    rows_through_current,
)
from tillmart.operators.products import with_catalog
from tillmart.operators.sales import filter_member_sales, filter_reportable_lines
from tillmart.plans.mart import get_or_create_mart
from tillmart.rules import DEFAULT_RULES, DEFAULT_RUN_TIME, Rules
from tillmart.scaling.lookups import join_lookup
from tillmart.scaling.rollups import expand_cube_levels, roll_up
from tillmart.sources import Source, read_table

_ORDERS_AND_BUYERS = {"orders": "order_id", "buyers": "member_id"}


def mart_dashboard_summary(
    spark: SparkSession,
    source: Source,
    mart: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Aggregate net sales, valid orders and buyers by year, city maturity, shopper segment and purchase type.

    To match the dashboard, this reads only the published table at ``mart`` and counts all its rows,
    including duplicates from lookup join fan-out. The mart is built first if it does not exist yet.
    """
    return (
        get_or_create_mart(spark, source, mart, run_time, rules)
        .groupBy("cal_year", "city_maturity", "shopper_segment", "purchase_type_ytd")
        .agg(net_amount(), net_qty(), *count_orders_and_buyers())
        .withColumns(
            {
                "amount_per_order": safe_divide("net_amount", "orders"),
                "units_per_order": safe_divide("net_qty", "orders"),
            }
        )
    )


def campaign_performance(
    spark: SparkSession, source: Source, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Report each campaign's sales, orders and buyers, with a year-over-year sales ratio.

    Campaigns vary in length, so ``daily_ratio`` compares sales per day.
    """
    daily_sales = safe_divide("net_amount", "window_days")
    prior_year_window = (
        Window.partitionBy("campaign").orderBy("campaign_year").rangeBetween(-1, -1)
    )
    return (
        filter_reportable_lines(read_table(spark, source, "order_lines"), rules)
        .filter(F.col("txn_date").between(*rules.campaign_span))
        .withColumn("window", campaign_window(F.col("txn_date"), rules))
        .filter(all_not_null("window"))
        .groupBy("window.campaign", "window.campaign_year", "window.window_days")
        .agg(net_amount(), net_qty(), *count_orders_and_buyers())
        .withColumn(
            "daily_ratio",
            safe_divide(daily_sales, F.avg(daily_sales).over(prior_year_window)),
        )
    )


def fiscal_week_sales(
    spark: SparkSession, source: Source, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Report sales by distributor and fiscal week, with year-to-date (YTD) sales and buyers and prior-year sales.

    Each buyer is counted only in their first purchase week of the year, so a running sum gives the
    distinct YTD buyers. Prior-year weeks are shifted forward a year and unioned as separate rows,
    because they contribute to the prior YTD total even when the current year has no matching week.
    """
    week_keys = ["distributor", "fiscal_year", "fiscal_week"]
    lines = filter_reportable_lines(
        read_table(spark, source, "order_lines"), rules
    ).filter(all_not_null(*week_keys))
    sales = lines.groupBy(*week_keys).agg(net_amount())
    prior_sales = sales.select(
        "distributor",
        (F.col("fiscal_year") + 1).alias("fiscal_year"),
        "fiscal_week",
        F.col("net_amount").alias("prior_amount"),
    )
    first_purchase_weeks = (
        filter_member_sales(lines)
        .groupBy("distributor", "fiscal_year", "member_id")
        .agg(F.min("fiscal_week").alias("fiscal_week"))
    )
    ytd_window = rows_through_current(
        Window.partitionBy("distributor", "fiscal_year").orderBy("fiscal_week")
    )
    return (
        sales.unionByName(prior_sales, allowMissingColumns=True)
        .unionByName(first_purchase_weeks, allowMissingColumns=True)
        .groupBy(*week_keys)
        .agg(
            F.sum("net_amount").alias("own"),
            F.sum("prior_amount").alias("prior"),
            F.count("member_id").alias("arrivals"),
        )
        .select(
            *week_keys,
            "own",
            to_money_total("own").alias("net_amount"),
            to_money_total(F.sum("own").over(ytd_window)).alias("ytd_amount"),
            to_money_total("prior").alias("prior_amount"),
            to_money_total(F.sum("prior").over(ytd_window)).alias("prior_ytd_amount"),
            zero_if_null(F.sum("arrivals").over(ytd_window)).alias("ytd_buyers"),
        )
        .filter(all_not_null("own"))
        .drop("own")
    )


def same_store_growth(
    spark: SparkSession, source: Source, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute monthly like-for-like growth for stores that also traded in the same month of the prior year."""
    prior_year_window = (
        Window.partitionBy("store_id", "month").orderBy("year").rangeBetween(-1, -1)
    )
    monthly_store_sales = (
        filter_reportable_lines(read_table(spark, source, "order_lines"), rules)
        .filter(all_not_null("store_id", "txn_date"))
        .groupBy("store_id", truncate_to_month("txn_date").alias("sale_month"))
        .agg(net_amount(), F.bool_or("is_effective").alias("trades"))
        .withColumns({"year": F.year("sale_month"), "month": F.month("sale_month")})
        .withColumns(
            {
                "comparable": F.col("trades")
                & F.bool_or("trades").over(prior_year_window),
                "prior_amount": F.sum("net_amount").over(prior_year_window),
            }
        )
    )
    is_comparable = F.col("comparable")
    return (
        monthly_store_sales.groupBy("sale_month")
        .agg(
            F.count_if("trades").alias("trading_stores"),
            F.count_if(is_comparable).alias("comparable_stores"),
            to_money_total(F.sum("net_amount")).alias("net_amount"),
            to_money_total(F.sum(F.when(is_comparable, F.col("net_amount")))).alias(
                "comparable_amount"
            ),
            to_money_total(F.sum(F.when(is_comparable, F.col("prior_amount")))).alias(
                "prior_amount"
            ),
        )
        .withColumn("like_for_like", safe_divide("comparable_amount", "prior_amount"))
    )


def product_mix_cube(
    spark: SparkSession, source: Source, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Aggregate yearly sales over a cube of product line, price band and audience.

    ``rolled_up`` is a bitmask of the rolled-up dimensions: 4, 2 and 1 respectively. Orders, buyers
    and SKUs are exact distinct counts, computed separately for each output row.
    """
    dimensions = ["catalog_line", "price_band", "audience"]
    lines = filter_reportable_lines(read_table(spark, source, "order_lines"), rules)
    return roll_up(
        with_catalog(lines, read_table(spark, source, "products"), rules),
        cell=["cal_year", *dimensions],
        to_groups=lambda cells: expand_cube_levels(cells, dimensions),
        group=["cal_year", "rolled_up", *dimensions],
        sums=[net_amount(), net_qty()],
        distinct=_mask_invalid_lines({**_ORDERS_AND_BUYERS, "skus": "sku_id"}),
    )


def geography_rollup(
    spark: SparkSession, source: Source, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Aggregate sales, member sales, orders and buyers by store, city and province, with a grand total.

    A store that is listed in two cities counts in both, but only once in their province.
    """
    store_locations = (
        read_table(spark, source, "stores")
        .groupBy("store_id")
        .agg(F.collect_set(F.struct("province", "city")).alias("places"))
    )
    store_areas = store_locations.select(
        "store_id", _rollup_areas(F.col("places")).alias("areas")
    )
    default_areas = _rollup_areas(
        F.array(
            F.struct(_null_string().alias("province"), _null_string().alias("city"))
        )
    )

    def expand_geo_levels(cells: DataFrame) -> DataFrame:
        expanded = join_lookup(cells, store_areas, "store_id").select(
            *cells.columns, F.inline(F.coalesce("areas", default_areas))
        )
        return expanded.withColumn(
            "store_id", F.when(F.col("geo_level") == "store", F.col("store_id"))
        )

    return roll_up(
        filter_reportable_lines(read_table(spark, source, "order_lines"), rules),
        cell=["store_id"],
        to_groups=expand_geo_levels,
        group=["geo_level", "province", "city", "store_id"],
        sums=[net_amount(), member_amount()],
        distinct=_mask_invalid_lines(_ORDERS_AND_BUYERS),
    )


def _rollup_areas(locations: Column) -> Column:
    """Return an array of the distinct rollup groups for a store's locations."""

    def build_area(level: str, province: Column, city: Column) -> Column:
        return F.struct(
            F.lit(level).alias("geo_level"),
            province.alias("province"),
            city.alias("city"),
        )

    def build_levels(location: Column) -> Column:
        return F.array(
            build_area("store", location.province, location.city),
            build_area("city", location.province, location.city),
            build_area("province", location.province, _null_string()),
            build_area("total", _null_string(), _null_string()),
        )

    return F.array_distinct(F.flatten(F.transform(locations, build_levels)))


def _null_string() -> Column:
    return F.lit(None).cast("string")


def _mask_invalid_lines(distinct_cols: dict[str, str]) -> dict[str, Column]:
    return {name: if_effective(column) for name, column in distinct_cols.items()}
