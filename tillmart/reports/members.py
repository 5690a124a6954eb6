"""Member-level and purchase-level reports, including transitions between consecutive purchases."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillmart.functions.conditions import all_not_null
from tillmart.functions.labels import band_label
from tillmart.functions.measures import net_amount, safe_divide
from tillmart.operators import children
from tillmart.operators.purchases import PAYMENT, TIMELINE_KEYS, distinct_purchases
from tillmart.operators.sales import filter_member_sales
from tillmart.rules import DEFAULT_RULES, DEFAULT_RUN_TIME, Rules
from tillmart.scaling.lookups import join_lookup
from tillmart.scaling.scores import with_quantile_scores
from tillmart.scaling.skew import Skew
from tillmart.scaling.timelines import pair_consecutive_events, with_running_max
from tillmart.sources import Source, materialize, read_table


def member_rfm(
    spark: SparkSession, source: Source, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Assign each purchasing member quintile scores (1 to 5) for recency, frequency and monetary value."""
    run_date = F.lit(run_time.date())
    member_metrics = materialize(
        filter_member_sales(read_table(spark, source, "order_lines"))
        .filter(F.col("txn_date") < run_date)
        .groupBy("member_id")
        .agg(
            F.datediff(run_date, F.max("txn_date")).alias("recency_days"),
            F.count_distinct("order_id").alias("orders"),
            net_amount(),
        )
    )
    score_inputs = {
        "recency_score": -F.col("recency_days"),
        "frequency_score": F.col("orders"),
        "monetary_score": F.col("net_amount"),
    }
    return with_quantile_scores(member_metrics, score_inputs, grades=5)


def shared_card_screen(spark: SparkSession, source: Source) -> DataFrame:
    """Find member cards used in multiple stores on the same day. Shared cards distort repurchase metrics."""
    lines = filter_member_sales(
        read_table(spark, source, "order_lines"), "store_id", "paid_ts"
    )
    card_usage = materialize(
        lines.select(
            "member_id", "store_id", "order_id", F.to_date("paid_ts").alias("day")
        ).distinct()
    )
    flagged_members = (
        card_usage.groupBy("member_id", "day")
        .agg(
            F.count_distinct("store_id").alias("stores"),
            F.count_distinct("order_id").alias("orders"),
        )
        .groupBy("member_id")
        .agg(
            F.count("*").alias("active_days"),
            F.count_if(F.col("stores") > 1).alias("multi_store_days"),
            F.max("stores").alias("max_daily_stores"),
            F.max("orders").alias("max_daily_orders"),
        )
        .filter(F.col("multi_store_days") > 0)
    )
    order_counts = card_usage.groupBy("member_id").agg(
        F.count_distinct("order_id").alias("orders")
    )
    total_orders = card_usage.agg(F.count_distinct("order_id")).scalar()
    return flagged_members.join(order_counts, "member_id").withColumn(
        "order_share", safe_divide("orders", total_orders)
    )


def member_home_store(spark: SparkSession, source: Source) -> DataFrame:
    """Assign each member a home store for local offers: the store with the most distinct purchase dates.

    The mart only records the store of each sale. Ties are broken by latest visit, then by highest
    store ID. ``home_share`` is the home store's share of the member's visits across all ``stores``.
    """
    return (
        filter_member_sales(
            read_table(spark, source, "order_lines"), "store_id", "txn_date"
        )
        .groupBy("member_id", "store_id")
        .agg(
            F.count_distinct("txn_date").alias("visits"),
            F.max("txn_date").alias("last_visit"),
        )
        .groupBy("member_id")
        .agg(
            F.max(F.struct("visits", "last_visit", "store_id")).alias("home"),
            F.count("*").alias("stores"),
            F.sum("visits").alias("all_visits"),
        )
        .select(
            "member_id",
            "home.store_id",
            F.col("home.visits").alias("home_visits"),
            F.col("home.last_visit").alias("last_home_visit"),
            "stores",
            safe_divide("home.visits", "all_visits").alias("home_share"),
        )
    )


def child_age_at_purchase(spark: SparkSession, source: Source) -> DataFrame:
    """Enrich each purchase with the highest-priority child record and the child's age as of payment time.

    Unlike the mart's age band, this age does not change each January or when a record is added.
    """
    order_lines = read_table(spark, source, "order_lines")
    child_records = (
        read_table(spark, source, "birthday_history")
        .filter(children.is_child() & children.is_usable() & all_not_null("created_ts"))
        .select(
            "member_id",
            F.col("created_ts").alias("paid_ts"),
            children.record_priority_struct().alias("best"),
        )
    )
    skew = Skew(
        filter_member_sales(order_lines)
        .select(*PAYMENT)
        .union(child_records.select(*PAYMENT)),
        TIMELINE_KEYS,
    )
    purchases = distinct_purchases(order_lines, "paid_ts")
    return with_running_max(
        purchases, child_records, "member_id", "paid_ts", "best", skew
    ).select(
        *purchases.columns,
        F.col("best.created_ts").alias("record_ts"),
        F.col("best.birthday").alias("child_birthday"),
        (F.year("paid_ts") - F.year("best.birthday")).alias("kid_age"),
    )


def price_band_trade_up(
    spark: SparkSession, source: Source, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Count price band transitions between a member's consecutive purchases of a product line.

    A purchase takes the band of its highest-priced product in that line.
    """
    lines = filter_member_sales(
        read_table(spark, source, "order_lines"), "paid_ts", "product_line"
    )
    prices = (
        read_table(spark, source, "products")
        .filter(F.col("list_price") > 0)
        .select("sku_id", "list_price")
    )
    purchases = (
        join_lookup(lines, prices, "sku_id", "inner")
        .groupBy("member_id", "product_line", "paid_ts")
        .agg(F.max("list_price").alias("price"))
    )
    transitions = pair_consecutive_events(
        purchases,
        ["member_id", "product_line"],
        "paid_ts",
        "price",
        Skew(lines).of("member_id"),
    )
    from_band_total = F.sum("transitions").over(
        Window.partitionBy("product_line", "from_band")
    )
    return (
        transitions.groupBy(
            "product_line",
            band_label(F.col("earlier"), rules.price_bands).alias("from_band"),
            band_label(F.col("later"), rules.price_bands).alias("to_band"),
        )
        .agg(
            F.count("*").alias("transitions"),
            F.count_distinct("member_id").alias("member_count"),
        )
        .withColumn("transition_share", safe_divide("transitions", from_band_total))
    )
