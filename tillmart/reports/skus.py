"""SKU-level reports on sales performance, buyer profiles and each SKU's role in the product range."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillmart.functions.conditions import (
    all_not_null,
    is_registered_in_store,
    is_registered_since_launch,
)
from tillmart.functions.labels import first_matching_label
from tillmart.functions.measures import (
    net_amount,
    net_qty,
    zero_if_null,
    safe_divide,
    rows_through_current,
)
from tillmart.operators.baskets import with_basket_variety
from tillmart.operators.geography import store_tiers
from tillmart.operators.members import UNKNOWN_BUYER_DEFAULTS
from tillmart.operators.prior_year import with_prior_year_lines
from tillmart.operators.products import with_product_status
from tillmart.operators.sales import (
    filter_effective_sales,
    filter_list_price_sales,
    filter_member_sales,
    filter_reportable_lines,
)
from tillmart.rules import DEFAULT_RULES, DEFAULT_RUN_TIME, Rules
from tillmart.scaling.lookups import join_lookup
from tillmart.scaling.skew import Skew, salted_join
from tillmart.scaling.tasks import sized_tasks
from tillmart.sources import Source, materialize, read_table
from tillmart.views.members import read_profiles
from tillmart.views.products import read_lines_with_catalog

BUYER_ATTRIBUTES = [
    "gender",
    "age_band",
    "has_kid",
    "kid_age_band",
    "tier",
    "shopper_segment",
]

# A SKU gets the first class whose threshold exceeds the cumulative sales percentage of higher-ranked SKUs.
ABC_CLASSES = {"A": 80, "B": 95}


def top_skus_by_city_tier(
    spark: SparkSession, source: Source, top: int = 10, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """List the best-selling SKUs per city tier and year. Stores without a tier are grouped under null."""
    stores, city_tiers, products = (
        read_table(spark, source, table)
        for table in ("stores", "city_tiers", "products")
    )
    lines = filter_reportable_lines(
        read_table(spark, source, "order_lines"), rules
    ).filter(all_not_null("sku_id", "cal_year"))
    rank_window = Window.partitionBy("cal_year", "city_tier").orderBy(
        F.desc("net_amount"), "sku_id"
    )
    top_skus = (
        join_lookup(lines, store_tiers(stores, city_tiers), "store_id")
        .groupBy("cal_year", "city_tier", "sku_id")
        .agg(net_amount())
        .withColumn("sales_rank", F.row_number().over(rank_window))
        .filter(F.col("sales_rank") <= top)
    )
    return join_lookup(top_skus, products, "sku_id").select(
        "cal_year", "city_tier", "sales_rank", "sku_id", "sku_name", "net_amount"
    )


def sku_abc_classes(
    spark: SparkSession, source: Source, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Classify each store's SKUs as A, B or C by cumulative yearly sales share, and add their assortment status."""
    store_year_window = Window.partitionBy("store_id", "cal_year")
    rank_window = store_year_window.orderBy(F.desc("net_amount"), "sku_id")
    ranked = (
        filter_reportable_lines(read_table(spark, source, "order_lines"), rules)
        .filter(all_not_null("store_id", "cal_year", "sku_id"))
        .groupBy("store_id", "cal_year", "sku_id")
        .agg(net_amount())
        .filter(F.col("net_amount") > 0)
        .withColumns(
            {
                "sales_rank": F.row_number().over(rank_window),
                "reached": F.sum("net_amount").over(rows_through_current(rank_window)),
            }
        )
        .withColumn("total", F.max("reached").over(store_year_window))
    )
    higher_ranked_amount = F.col("reached") - F.col("net_amount")
    class_conditions = (
        (higher_ranked_amount * 100 < F.col("total") * percent, name)
        for name, percent in ABC_CLASSES.items()
    )
    return with_product_status(ranked, read_table(spark, source, "assortment")).select(
        "store_id",
        "cal_year",
        "sku_id",
        "net_amount",
        "sales_rank",
        safe_divide("reached", "total").alias("cumulative_share"),
        first_matching_label(class_conditions, "C").alias("abc_class"),
        "product_status",
    )


def launch_performance(
    spark: SparkSession, source: Source, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Track each SKU's units, cumulative buyers and cumulative new-member buyers by week since launch.

    Each buyer is counted in the week they first bought the SKU, and separately in the week they first
    bought it as a new member, so running sums give the distinct counts.
    """
    days_since_launch = F.datediff("txn_date", "launch_date")
    lines = (
        read_lines_with_catalog(spark, source, rules)
        .filter(days_since_launch >= 0)
        .withColumn("launch_week", F.floor(days_since_launch / 7).cast("int") + 1)
    )
    first_purchase_counts = (
        filter_member_sales(lines)
        .groupBy("sku_id", "member_id")
        .agg(
            F.min("launch_week").alias("buyer"),
            F.min(
                F.when(
                    is_registered_in_store(rules) & is_registered_since_launch(),
                    F.col("launch_week"),
                )
            ).alias("new_buyer"),
        )
        .unpivot("sku_id", ["buyer", "new_buyer"], "arrives_as", "launch_week")
        .groupBy("sku_id", "launch_week")
        .agg(
            *(
                F.count_if(F.col("arrives_as") == buyer_type).alias(buyer_type)
                for buyer_type in ("buyer", "new_buyer")
            )
        )
    )
    cumulative_window = rows_through_current(
        Window.partitionBy("sku_id").orderBy("launch_week")
    )
    return (
        lines.groupBy("sku_id", "launch_week")
        .agg(net_qty())
        .join(first_purchase_counts, ["sku_id", "launch_week"], "left")
        .select(
            "sku_id",
            "launch_week",
            "net_qty",
            F.sum("net_qty").over(cumulative_window).alias("cumulative_qty"),
            zero_if_null(F.sum("buyer").over(cumulative_window)).alias(
                "cumulative_buyers"
            ),
            zero_if_null(F.sum("new_buyer").over(cumulative_window)).alias(
                "cumulative_new_buyers"
            ),
        )
    )


def sku_buyer_profile(
    spark: SparkSession,
    source: Source,
    run_time: datetime = DEFAULT_RUN_TIME,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Profile each SKU's buyers by six attributes.

    A ``share_index`` above 1 means the attribute value is overrepresented relative to all buyers. That
    baseline is computed as an extra group with a null ``sku_id``. Rows are deduplicated by member and
    SKU before the profile join, so high-volume member cards cannot skew it.
    """
    lines = filter_member_sales(
        filter_reportable_lines(read_table(spark, source, "order_lines"), rules),
        "sku_id",
    )
    buyers = lines.select(
        "member_id", F.explode(F.array("sku_id", F.lit(None))).alias("sku_id")
    ).distinct()
    overall_share = F.max(F.when(~all_not_null("sku_id"), F.col("buyer_share")))
    return (
        buyers.join(read_profiles(spark, source, run_time, rules), "member_id", "left")
        .fillna(UNKNOWN_BUYER_DEFAULTS)
        .unpivot("sku_id", BUYER_ATTRIBUTES, "trait", "trait_value")
        .groupBy("sku_id", "trait", "trait_value")
        .agg(F.count("*").alias("buyers"))
        .withColumn(
            "buyer_share",
            safe_divide(
                "buyers", F.sum("buyers").over(Window.partitionBy("sku_id", "trait"))
            ),
        )
        .withColumn(
            "share_index",
            safe_divide(
                "buyer_share",
                overall_share.over(Window.partitionBy("trait", "trait_value")),
            ),
        )
        .filter(all_not_null("sku_id"))
    )


def sku_role_scorecard(
    spark: SparkSession, source: Source, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute yearly acquisition, retention and cross-sell metrics for each SKU."""
    order_lines = read_table(spark, source, "order_lines")
    with sized_tasks(order_lines):
        return materialize(_aggregate_sku_roles(order_lines, rules))


def _aggregate_sku_roles(order_lines: DataFrame, rules: Rules) -> DataFrame:
    skew = Skew(order_lines)

    def filter_scorecard_lines(lines: DataFrame) -> DataFrame:
        return filter_reportable_lines(lines, rules).filter(
            all_not_null("sku_id", "cal_year")
        )

    order_counts = _count_per_sku_year(
        filter_scorecard_lines(
            with_basket_variety(filter_effective_sales(order_lines), skew)
        ),
        "order_id",
        orders=F.lit(True),
        solo_orders=~F.col("basket_other_sku"),
        cross_line_orders=F.col("basket_other_line"),
    )
    first_payments = (
        filter_member_sales(order_lines)
        .groupBy("member_id")
        .agg(F.min("paid_ts").alias("first_paid_ts"))
    )
    member_lines = salted_join(
        filter_scorecard_lines(filter_member_sales(order_lines)),
        first_payments,
        skew.of("member_id"),
    )
    buyer_conditions = {
        "buyers": F.lit(True),
        "first_time_buyers": F.col("paid_ts") == F.col("first_paid_ts"),
        "same_line_buyers": F.col("prior_year_same_line"),
        "core_line_buyers": F.col("prior_year_core_line"),
    }
    buyer_counts = _count_per_sku_year(
        with_prior_year_lines(member_lines, order_lines, skew, rules),
        "member_id",
        **buyer_conditions
    )
    return buyer_counts.join(order_counts, ["sku_id", "cal_year"], "right").fillna(
        0, list(buyer_conditions)
    )


def _count_per_sku_year(
    lines: DataFrame, id_column: str, **conditions: Column
) -> DataFrame:
    """Count distinct ``id_column`` values matching each condition per SKU and year.

    All conditions share the same shuffle.
    """
    return (
        lines.groupBy("sku_id", "cal_year", id_column)
        .agg(
            *(
                F.bool_or(condition).alias(name)
                for name, condition in conditions.items()
            )
        )
        .groupBy("sku_id", "cal_year")
        .agg(*(F.count_if(name).alias(name) for name in conditions))
    )


def recruiting_skus(spark: SparkSession, source: Source) -> DataFrame:
    """For each SKU in a first purchase, report members acquired, repeat buyers and time to second purchase.

    Spark also applies the rank filter before the shuffle (window group limit), so each task emits
    only the rows for a member's first two payment timestamps.
    """
    member_window = Window.partitionBy("member_id")
    second_paid_ts = F.max(F.when(F.col("purchase") == 2, F.col("paid_ts"))).over(
        member_window
    )
    return (
        filter_member_sales(read_table(spark, source, "order_lines"), "paid_ts")
        .select("member_id", "paid_ts", "sku_id")
        .distinct()
        .withColumn("purchase", F.dense_rank().over(member_window.orderBy("paid_ts")))
        .filter(F.col("purchase") <= 2)
        .withColumn("wait", F.datediff(second_paid_ts, "paid_ts"))
        .filter((F.col("purchase") == 1) & all_not_null("sku_id"))
        .groupBy("sku_id")
        .agg(
            F.count("*").alias("recruits"),
            F.count("wait").alias("repeat_members"),
            F.count_if(F.col("wait") <= 90).alias("repeat_90d"),
            F.avg("wait").alias("mean_wait_days"),
        )
    )


def return_matching(spark: SparkSession, source: Source) -> DataFrame:
    """Match returns to sales by order and SKU, and classify them as partial, full, excess or unmatched."""
    is_sale = F.col("qty") > 0
    is_return = F.col("qty") < 0
    sold_qty = F.col("sold_qty")
    returned_qty = F.col("returned_qty")
    outcomes = [
        (sold_qty == 0, "unmatched"),
        (returned_qty < sold_qty, "partial"),
        (returned_qty == sold_qty, "full"),
    ]
    return (
        filter_list_price_sales(read_table(spark, source, "order_lines"))
        .filter(all_not_null("sku_id") & (F.col("qty") != 0))
        .groupBy("order_id", "sku_id")
        .agg(
            zero_if_null(F.sum(F.when(is_sale, F.col("qty")))).alias("sold_qty"),
            F.negative(F.sum(F.when(is_return, F.col("qty")))).alias("returned_qty"),
            F.min(F.when(is_sale, F.col("txn_date"))).alias("sale_date"),
            F.min(F.when(is_return, F.col("txn_date"))).alias("return_date"),
        )
        .filter(returned_qty > 0)
        .withColumn("days_to_return", F.datediff("return_date", "sale_date"))
        .withColumn("outcome", first_matching_label(outcomes, "excess"))
    )
