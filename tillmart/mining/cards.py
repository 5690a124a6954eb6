"""Grouping of loyalty cards that appear on the same orders."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillmart.functions.conditions import all_not_null
from tillmart.scaling.graphs import connected_components
from tillmart.scaling.pairs import count_pairs_in_groups, select_widest_groups
from tillmart.scaling.skew import Skew, broadcast_or_salted_join, with_group_totals
from tillmart.sources import Source, materialize, read_table


def linked_card_groups(spark: SparkSession, source: Source) -> DataFrame:
    """Group cards that share orders, directly or transitively, into candidate households.

    ``links`` counts the cards that share an order with this one. An edge from each card to the lowest
    ``member_id`` on its order is enough to find the connected components.
    """
    lines = (
        read_table(spark, source, "order_lines")
        .filter(all_not_null("member_id"))
        .select("order_id", "member_id")
    )
    shared_orders = materialize(
        lines.groupBy("order_id")
        .agg(F.min("member_id").alias("lowest"), F.max("member_id").alias("highest"))
        .filter("lowest < highest")
        .drop("highest")
    )
    cards = materialize(
        broadcast_or_salted_join(
            lines, shared_orders, Skew(lines), "order_id", "inner"
        ).distinct()
    )
    edges = cards.filter("lowest < member_id").select(
        F.col("lowest").alias("a"), F.col("member_id").alias("b")
    )
    groups = connected_components(edges).toDF("member_id", "group_id", "group_size")
    return groups.join(_links(cards), "member_id")


def _links(cards: DataFrame) -> DataFrame:
    """Count each card's distinct partners, the cards it shares an order with.

    Most cards appear on only one shared order, so they have no duplicate partners. Links that involve
    such a card are derived from the order's card count, and only the other cards need deduplication.
    """
    skew = Skew(cards, [("member_id",), ("order_id",)])
    has_single_order = F.col("orders") == 1
    card_aggs = {("member_id",): {"orders": F.count("*")}}
    order_aggs = {
        ("order_id",): {"cards": F.count("*"), "one_offs": F.count_if(has_single_order)}
    }
    with_card_totals = with_group_totals(cards, skew, "member_id", card_aggs)
    with_totals = materialize(
        with_group_totals(with_card_totals, skew, "order_id", order_aggs)
    )
    return (
        with_totals.select(
            "member_id",
            F.when(has_single_order, F.col("cards") - 1)
            .otherwise(F.col("one_offs"))
            .alias("links"),
        )
        .unionByName(_count_card_links(with_totals.filter(~has_single_order)))
        .groupBy("member_id")
        .agg(F.sum("links").alias("links"))
    )


def _count_card_links(cards: DataFrame) -> DataFrame:
    """Return partial partner counts per card: from group sizes for the widest orders, from pairs for the rest."""
    wide_orders = select_widest_groups(
        cards.groupBy("order_id").count().toDF("group", "width")
    )
    is_wide = F.col("order_id").isin(wide_orders)
    pairs = count_pairs_in_groups(
        cards.filter(~is_wide).select("order_id", "member_id").toDF("group", "item")
    )
    if not wide_orders:
        return _count_partners(pairs)

    wide_order_sets = materialize(
        cards.filter(is_wide)
        .groupBy("member_id")
        .agg(F.sort_array(F.collect_list("order_id")).alias("circle"))
    )
    pairs = materialize(pairs)
    skew = Skew(pairs)
    for side in ("a", "b"):
        pairs = broadcast_or_salted_join(
            pairs, wide_order_sets.toDF(side, f"circle_{side}"), skew, side
        )
    narrow_only_pairs = pairs.filter(
        ~F.arrays_overlap("circle_a", "circle_b").eqNullSafe(True)
    )
    return _count_partners(narrow_only_pairs).unionByName(
        _count_wide_order_partners(wide_order_sets)
    )


def _count_partners(pairs: DataFrame) -> DataFrame:
    endpoints = pairs.select(F.explode(F.array("a", "b")).alias("member_id"))
    return endpoints.groupBy("member_id").agg(F.count("*").alias("links"))


def _count_wide_order_partners(wide_order_sets: DataFrame) -> DataFrame:
    """Group cards by their set of wide orders (``circle``), and count partners across all overlapping sets."""
    group_sizes = materialize(wide_order_sets.groupBy("circle").count())
    groups_by_order = group_sizes.select(
        F.explode("circle").alias("group"), F.struct("circle", "count").alias("item")
    )
    both_directions = F.array(
        F.struct("a.circle", "b.count"), F.struct("b.circle", "a.count")
    )
    overlaps = (
        count_pairs_in_groups(groups_by_order)
        .select(F.inline(both_directions))
        .union(group_sizes)
    )
    partner_counts = materialize(
        overlaps.groupBy("circle").agg((F.sum("count") - 1).alias("links"))
    )
    return broadcast_or_salted_join(
        wide_order_sets, partner_counts, Skew(wide_order_sets), "circle"
    ).drop("circle")
