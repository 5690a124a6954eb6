"""Streaming jobs that incrementally update member tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillmart.functions.measures import zero_if_null
from tillmart.operators.children import summarize_child_records
from tillmart.operators.members import first_purchase_date_aggs, shopper_segment_agg
from tillmart.operators.products import with_catalog
from tillmart.operators.purchases import TIMELINE_KEYS, rank_purchases
from tillmart.operators.sales import filter_member_sales
from tillmart.rules import DEFAULT_RULES, Rules
from tillmart.scaling.skew import Skew, broadcast_or_salted_join
from tillmart.sources import (
    PublishedTable,
    Source,
    materialize,
    open_target,
    read_table,
)
from tillmart.streaming.feeds import Sink, open_feed, order_line_feed

_PURCHASE_KEYS = ["member_id", "order_id", "paid_ts"]
_STORED_RANKS = ["stored_rank", "stored_ytd_rank"]

# For batches with at most this many members, push an IN filter down to the scan of stored purchases.
MAX_LISTED_MEMBERS = 1000


def stream_purchase_events(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    inbox: str | None = None,
) -> DataFrame:
    """Deduplicate order lines into an append-only table with one row per member purchase.

    A purchase is new when its earliest and latest batch timestamps are equal. Unlike
    ``dropDuplicates``, this aggregation combines duplicates before the shuffle.
    """
    table = open_target(spark, target, "purchase_events")
    feed = order_line_feed(source, inbox, table, *_PURCHASE_KEYS)
    new_purchases = (
        filter_member_sales(feed.rows)
        .withColumn("batch_time", F.current_timestamp())
        .groupBy(*_PURCHASE_KEYS)
        .agg((F.min("batch_time") == F.max("batch_time")).alias("is_new"))
        .filter("is_new")
        .drop("is_new")
    )
    feed.drain(Sink(new_purchases, table))
    return table.read()


def stream_purchase_ranks(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    inbox: str | None = None,
) -> DataFrame:
    """Upsert members' purchase ranks, re-ranking later purchases when an earlier one arrives late.

    The target table is the only state, so no member's history has to fit into one state entry.
    """
    table = open_target(spark, target, "purchase_ranks")
    feed = order_line_feed(source, inbox, table, *_PURCHASE_KEYS)
    lines = filter_member_sales(feed.rows, "paid_ts").select(*_PURCHASE_KEYS)
    feed.drain(
        Sink(
            lines,
            table,
            _PURCHASE_KEYS,
            lambda batch_df: _get_rank_updates(batch_df, table),
        )
    )
    return table.read()


def _get_rank_updates(lines: DataFrame, table: PublishedTable) -> DataFrame:
    """Re-rank from each member's earliest purchase in the batch and return the new or changed ranks.

    The member's latest prior purchase is ranked first, and its stored ranks provide the offsets.
    """
    purchases = materialize(get_purchases_to_rank(lines, table))
    skew = Skew(purchases, TIMELINE_KEYS)
    is_earlier = F.col("is_earlier")
    baselines = purchases.filter(is_earlier).select(
        "member_id", F.struct("paid_ts", *_STORED_RANKS).alias("start")
    )
    baseline = F.col("start")
    ytd_offset = F.when(
        F.year("paid_ts") == F.year(baseline.paid_ts), baseline.stored_ytd_rank - 1
    )
    return (
        broadcast_or_salted_join(
            rank_purchases(purchases, skew).filter(~is_earlier),
            baselines,
            skew,
            "member_id",
        )
        .withColumn(
            "lifetime_rank",
            F.col("lifetime_rank") + zero_if_null(baseline.stored_rank - 1),
        )
        .withColumn("ytd_rank", F.col("ytd_rank") + zero_if_null(ytd_offset))
        .filter(~F.col("stored_rank").eqNullSafe(F.col("lifetime_rank")))
        .select(*_PURCHASE_KEYS, "lifetime_rank", "ytd_rank")
        .sortWithinPartitions("member_id")
    )


def get_purchases_to_rank(lines: DataFrame, table: PublishedTable) -> DataFrame:
    """Return the batch's purchases, stored purchases it may re-rank, and one ``is_earlier`` summary row per member.

    Ranks only increase, so the highest stored rank is the current one. Earlier purchases are aggregated
    map-side to avoid shuffling them. Files are sorted by member, so the scan can skip most of them
    for a batch with few members.
    """
    null_ranks = dict.fromkeys(_STORED_RANKS, F.lit(None).cast("long"))
    purchases = lines.withColumns({**null_ranks, "is_earlier": F.lit(False)})
    if table.exists():
        cutoffs = materialize(
            lines.groupBy("member_id").agg(F.min("paid_ts").alias("since"))
        )
        stored = table.read_with_outdated().toDF(*_PURCHASE_KEYS, *_STORED_RANKS)
        if (
            len(batch_members := cutoffs.take(MAX_LISTED_MEMBERS + 1))
            <= MAX_LISTED_MEMBERS
        ):
            stored = stored.filter(
                F.col("member_id").isin([member.member_id for member in batch_members])
            )
        is_earlier = F.col("paid_ts") < F.col("since")
        history = broadcast_or_salted_join(
            stored, cutoffs, Skew(stored), "member_id", "inner"
        )
        history = history.withColumns(
            {
                "is_earlier": is_earlier,
                "order_id": F.when(~is_earlier, F.col("order_id")),
            }
        )
        purchases = purchases.unionByName(history.drop("since"))
    return (
        purchases.withColumn("time", F.when(~F.col("is_earlier"), F.col("paid_ts")))
        .groupBy("member_id", "order_id", "is_earlier", "time")
        .agg(
            F.max("paid_ts").alias("paid_ts"),
            F.max("stored_rank").alias("stored_rank"),
            F.max_by("stored_ytd_rank", "stored_rank").alias("stored_ytd_rank"),
        )
        .drop("time")
    )


def stream_shopper_segment(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    inbox: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Upsert each member's shopper segment and the dates of their first kids and adult purchases."""
    products = read_table(spark, source, "products")
    table = open_target(spark, target, "shopper_segment")
    feed = order_line_feed(source, inbox, table, "member_id", "sku_id", "txn_date")
    lines = with_catalog(filter_member_sales(feed.rows), products, rules)
    segments = lines.groupBy("member_id").agg(
        shopper_segment_agg(), *first_purchase_date_aggs()
    )
    feed.drain(Sink(segments, table, ["member_id"]))
    return table.read()


def stream_child_record(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    inbox: str | None = None,
) -> DataFrame:
    """Upsert each member's preferred child record from the birthday change log, which may arrive out of order."""
    table = open_target(spark, target, "child_record")
    feed = open_feed(source, inbox, table, "birthday_history")
    feed.drain(Sink(summarize_child_records(feed.rows), table, ["member_id"]))
    return table.read()
