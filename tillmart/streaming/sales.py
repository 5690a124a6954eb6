"""Streaming jobs that incrementally update sales tables."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillmart.functions.measures import if_effective, member_amount, net_amount, net_qty
from tillmart.operators.members import with_tier
from tillmart.operators.products import with_catalog
from tillmart.operators.sales import (
    filter_effective_sales,
    filter_list_price_sales,
    filter_reportable_lines,
    with_sale_labels,
)
from tillmart.rules import DEFAULT_RULES, Rules
from tillmart.scaling.skew import Skew
from tillmart.sources import PublishedTable, Source, open_target, read_table
from tillmart.streaming.feeds import Sink, open_feed, order_line_feed

LATENESS_THRESHOLD = timedelta(hours=24)
LATE_LINES_FOLDER = "late_lines"


def stream_enriched_sales(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    inbox: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Append incoming reportable lines to a table, enriched with campaign, price band, audience and tier."""
    products = read_table(spark, source, "products")
    members = read_table(spark, source, "members")
    table = open_target(spark, target, "enriched_sales")
    line_columns = [
        "order_id",
        "member_id",
        "sku_id",
        "txn_date",
        "qty",
        "list_amount",
        "ingest_ts",
    ]
    feed = order_line_feed(source, inbox, table, *line_columns)

    def enrich(lines: DataFrame) -> DataFrame:
        return (
            with_tier(lines, members, Skew(lines), rules)
            .transform(with_catalog, products, rules)
            .transform(with_sale_labels, rules)
            .select(*line_columns, "campaign", "price_band", "audience", "tier")
        )

    feed.drain(
        Sink(
            filter_reportable_lines(feed.rows, rules).select(*line_columns),
            table,
            per_batch=enrich,
        )
    )
    return table.read()


def stream_store_daily_sales(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    inbox: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Upsert daily sales per store. Late lines update their transaction date's totals, with no lateness limit."""
    table = open_target(spark, target, "store_daily_sales")
    key_columns = ["store_id", "txn_date"]
    feed = order_line_feed(
        source, inbox, table, *key_columns, "member_id", "qty", "list_amount"
    )
    daily_sales = (
        filter_reportable_lines(feed.rows, rules)
        .groupBy(*key_columns)
        .agg(F.count("*").alias("line_count"), net_qty(), net_amount(), member_amount())
    )
    feed.drain(Sink(daily_sales, table, key_columns))
    return table.read()


def stream_line_sales_windows(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    inbox: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Aggregate demand per product line over 24-hour payment-time windows that slide every six hours.

    Only lines ingested within a day of payment are counted. The rest are routed to the ``late_lines``
    table in the target directory. Lateness is computed from each line's timestamps rather than a
    watermark, so it is independent of batch boundaries. Windows never expire, at the cost of one
    small state entry per window and product line, so arbitrarily delayed files are still counted.
    """
    table = open_target(spark, target, "line_sales_windows")
    feed = open_feed(source, inbox, table, "order_lines")
    lines = filter_effective_sales(filter_reportable_lines(feed.rows, rules))
    is_on_time = (
        (F.col("ingest_ts") - F.col("paid_ts"))
        .between(timedelta(0), LATENESS_THRESHOLD)
        .eqNullSafe(True)
    )
    windowed_sales = (
        lines.filter(is_on_time)
        .groupBy(F.window("paid_ts", "24 hours", "6 hours"), "product_line")
        .agg(F.count("*").alias("line_count"), net_qty())
        .select(
            F.col("window.start").alias("window_start"),
            "product_line",
            "line_count",
            "net_qty",
        )
    )
    late_table = PublishedTable(spark, table.folder.child(LATE_LINES_FOLDER))
    feed.drain(
        Sink(windowed_sales, table, ["window_start", "product_line"]),
        Sink(lines.filter(~is_on_time), late_table),
    )
    return table.read()


def stream_baskets(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    inbox: str | None = None,
) -> DataFrame:
    """Aggregate each order's basket across batches, including returns that arrive weeks later.

    State holds only each order's totals and distinct SKUs and product lines, not its individual lines.
    """
    table = open_target(spark, target, "baskets")
    feed = order_line_feed(
        source, inbox, table, "order_id", "sku_id", "product_line", "qty", "ingest_ts"
    )
    baskets = (
        filter_list_price_sales(feed.rows)
        .groupBy("order_id")
        .agg(
            F.count("*").alias("line_count"),
            net_qty(),
            (F.count_if(F.col("qty") < 0) > 0).alias("has_return"),
            F.size(F.collect_set(if_effective("sku_id"))).cast("long").alias("skus"),
            F.size(F.collect_set(if_effective("product_line")))
            .cast("long")
            .alias("product_lines"),
            F.max("ingest_ts").alias("last_ingest_ts"),
        )
    )
    feed.drain(Sink(baskets, table, ["order_id"]))
    return table.read()
