"""Product range reports: sales growth drivers, range freshness, SKU distribution and store range gaps."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillmart.functions.conditions import all_not_null
from tillmart.functions.dates import truncate_to_month
from tillmart.functions.labels import band_label
from tillmart.functions.measures import to_money_total, net_amount, net_qty, safe_divide
from tillmart.operators.geography import store_tiers
from tillmart.operators.products import with_catalog, with_product_status
from tillmart.operators.sales import filter_effective_sales, filter_reportable_lines
from tillmart.rules import DEFAULT_RULES, DEFAULT_RUN_TIME, Rules
from tillmart.scaling.lookups import join_lookup
from tillmart.sources import Source, materialize, read_table
from tillmart.views.products import read_lines_with_catalog


def sales_bridge(
    spark: SparkSession, source: Source, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Build a year-over-year price-volume-mix bridge of monthly sales for each catalog line.

    Comparable SKUs (positive net units in both months) contribute three effects: ``volume_effect``
    is the change in units at the prior-year average price, ``mix_effect`` is the shift between
    lower- and higher-priced SKUs, and ``price_effect`` is the change in per-SKU prices.
    ``gained_effect`` covers SKUs with positive net units only in the current month, and
    ``lost_effect`` covers SKUs with none in the current month.

    The five effects reconcile ``prior_amount`` to ``net_amount`` to the cent. Order lines with a null
    SKU or date are excluded, as is the first year.
    """
    monthly_sales = materialize(
        filter_reportable_lines(read_table(spark, source, "order_lines"), rules)
        .filter(all_not_null("sku_id", "txn_date"))
        .groupBy("sku_id", truncate_to_month("txn_date").alias("sale_month"))
        .agg(net_amount(), net_qty())
    )
    first_month, last_month = monthly_sales.agg(
        F.add_months(F.min("sale_month"), 12), F.max("sale_month")
    ).first()
    prior_year_sales = monthly_sales.withColumn(
        "sale_month", F.add_months("sale_month", 12)
    )
    yoy_sales = (
        monthly_sales.join(
            prior_year_sales.toDF("sku_id", "sale_month", "prior_amount", "prior_qty"),
            monthly_sales.columns[:2],
            "full",
        )
        .filter(F.col("sale_month").between(first_month, last_month))
        .fillna(0)
    )

    def sum_if(value: Column, condition: Column) -> Column:
        return F.sum(F.when(condition, value).otherwise(0))

    amount, qty, prior_amount, prior_qty = map(
        F.col, ("net_amount", "net_qty", "prior_amount", "prior_qty")
    )
    is_comparable = (qty > 0) & (prior_qty > 0)
    value_at_avg_price = _value_at_average_price(
        sum_if(qty, is_comparable),
        sum_if(prior_amount, is_comparable),
        sum_if(prior_qty, is_comparable),
    )
    value_at_sku_prices = sum_if(
        _value_at_average_price(qty, prior_amount, prior_qty), is_comparable
    )
    measures = {
        "prior_amount": F.sum(prior_amount),
        "volume_effect": value_at_avg_price - sum_if(prior_amount, is_comparable),
        "mix_effect": value_at_sku_prices - value_at_avg_price,
        "price_effect": sum_if(amount, is_comparable) - value_at_sku_prices,
        "gained_effect": sum_if(amount - prior_amount, (qty > 0) & ~is_comparable),
        "lost_effect": sum_if(amount - prior_amount, qty <= 0),
        "net_amount": F.sum(amount),
    }
    return (
        with_catalog(yoy_sales, read_table(spark, source, "products"), rules)
        .groupBy("sale_month", "catalog_line")
        .agg(
            *(to_money_total(measure).alias(name) for name, measure in measures.items())
        )
    )


def _value_at_average_price(
    units: Column, amount: Column, units_sold: Column
) -> Column:
    """Return the value of ``units`` at the average price ``amount / units_sold``, truncated to whole cents."""
    cents = F.call_function("div", units * amount * 100, F.nullifzero(units_sold))
    return to_money_total(cents.cast("decimal(20,0)") / 100)


def range_freshness(
    spark: SparkSession, source: Source, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Break down each catalog line's yearly sales by product life stage (time from launch to sale).

    A catalog line whose ``sales_share`` is concentrated in early life stages depends on new launches.
    The life stage is fixed at the time of sale, whereas assortment status reflects the current state.
    """
    life_stage = band_label(
        F.datediff("txn_date", "launch_date"), rules.life_stage_bands, "unknown"
    )
    catalog_line_total = F.sum("net_amount").over(
        Window.partitionBy("cal_year", "catalog_line")
    )
    return (
        read_lines_with_catalog(spark, source, rules)
        .groupBy("cal_year", "catalog_line", life_stage.alias("life_stage"))
        .agg(F.count_distinct("sku_id").alias("skus"), net_qty(), net_amount())
        .withColumn("sales_share", safe_divide("net_amount", catalog_line_total))
    )


def sku_distribution(
    spark: SparkSession, source: Source, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute monthly distribution metrics per SKU to distinguish low demand from limited distribution.

    ``store_share`` (numeric distribution) is the share of the month's active stores that sold the SKU.
    ``weighted_share`` (weighted distribution) is those stores' share of total units. ``rate_of_sale``
    is the SKU's share of units within those stores, so it is independent of the store count.
    """
    sales = materialize(
        _read_valid_sales(spark, source, rules)
        .groupBy(
            truncate_to_month("txn_date").alias("sale_month"), "store_id", "sku_id"
        )
        .agg(F.sum("qty").alias("units"))
        .withColumn(
            "store_units",
            F.sum("units").over(Window.partitionBy("sale_month", "store_id")),
        )
    )
    chain_totals = sales.groupBy("sale_month").agg(
        F.count_distinct("store_id").alias("all_stores"),
        F.sum("units").alias("all_units"),
    )
    sku_totals = sales.groupBy("sale_month", "sku_id").agg(
        F.count("*").alias("stores"),
        F.sum("units").alias("units"),
        F.sum("store_units").alias("store_units"),
    )
    return join_lookup(sku_totals, materialize(chain_totals), "sale_month").select(
        "sale_month",
        "sku_id",
        "stores",
        "units",
        safe_divide("stores", "all_stores").alias("store_share"),
        safe_divide("store_units", "all_units").alias("weighted_share"),
        safe_divide("units", "store_units").alias("rate_of_sale"),
    )


def store_range_gaps(
    spark: SparkSession,
    source: Source,
    top: int = 50,
    lookback_days: int = 91,
    run_time: datetime = DEFAULT_RUN_TIME,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """For each active store, list the best sellers of its city tier that it has not sold recently.

    A tier's best sellers are its ``top`` SKUs by units in the ``lookback_days`` before the run date.
    ``expected_units`` is the store's total units times the SKU's share of units in the tier. A high
    value suggests the SKU is out of stock or not listed; a low value is likely noise.
    """
    run_date = run_time.date()
    recent_sales = (
        _read_valid_sales(spark, source, rules)
        .filter(
            F.col("txn_date").between(
                run_date - timedelta(lookback_days), run_date - timedelta(1)
            )
        )
        .groupBy("store_id", "sku_id")
        .agg(F.sum("qty").alias("units"))
    )
    tiers = store_tiers(
        read_table(spark, source, "stores"), read_table(spark, source, "city_tiers")
    )
    sales = materialize(join_lookup(recent_sales, tiers, "store_id", "inner"))

    tier_window = Window.partitionBy("city_tier")
    best_sellers = materialize(
        sales.groupBy("city_tier", "sku_id")
        .agg(F.sum("units").alias("tier_units"))
        .withColumn(
            "tier_share",
            safe_divide("tier_units", F.sum("tier_units").over(tier_window)),
        )
        .withColumn(
            "tier_rank",
            F.row_number().over(tier_window.orderBy(F.desc("tier_units"), "sku_id")),
        )
        .filter(F.col("tier_rank") <= top)
    )
    store_totals = sales.groupBy("city_tier", "store_id").agg(
        F.sum("units").alias("store_units")
    )
    gaps = join_lookup(store_totals, best_sellers, "city_tier", "inner").join(
        sales, ["store_id", "sku_id"], "left_anti"
    )
    return with_product_status(gaps, read_table(spark, source, "assortment")).select(
        "city_tier",
        "store_id",
        "sku_id",
        "tier_rank",
        "product_status",
        (F.col("store_units") * F.col("tier_share")).alias("expected_units"),
    )


def _read_valid_sales(spark: SparkSession, source: Source, rules: Rules) -> DataFrame:
    """Read valid, reportable sales with a non-null store, SKU and date, excluding returns."""
    lines = filter_effective_sales(
        filter_reportable_lines(read_table(spark, source, "order_lines"), rules)
    )
    return lines.filter(
        all_not_null("store_id", "sku_id", "txn_date") & (F.col("qty") > 0)
    )
