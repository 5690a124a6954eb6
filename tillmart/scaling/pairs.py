"""Item co-occurrence counts that avoid enumerating all pairs in the widest groups.

The number of pairs is quadratic in a group's width (its item count). The widest groups, such as a
house card or a bulk order, are therefore handled separately: each item lists the wide groups it
belongs to, and their contribution to a pair's count comes from intersecting two short arrays. The
remaining groups are split into tiles of bounded size, distributed across the cluster and
aggregated map-side. All counts are exact.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillmart.functions.measures import zero_if_null
from tillmart.scaling.lookups import join_lookup
from tillmart.scaling.skew import Skew, broadcast_or_salted_join
from tillmart.session import shuffle_partitions
from tillmart.sources import materialize

WIDE_GROUP_ITEMS_SETTING = "spark.tillmart.wideGroupItems"
DEFAULT_WIDE_GROUP_ITEMS = 128

# Maximum number of wide groups handled separately, which bounds each item's array of group ids.
MAX_SET_ASIDE = 64

# Maximum number of items on each side of a tile.
TILE_SIDE = 128


def select_widest_groups(group_widths: DataFrame) -> list[int]:
    """Return the ids of the widest groups above the threshold, given rows of ``group`` and ``width``."""
    threshold = int(
        group_widths.sparkSession.conf.get(
            WIDE_GROUP_ITEMS_SETTING, str(DEFAULT_WIDE_GROUP_ITEMS)
        )
    )
    widest_groups = (
        group_widths.filter(F.col("width") > threshold)
        .orderBy(F.desc("width"), "group")
        .take(MAX_SET_ASIDE)
    )
    return [row.group for row in widest_groups]


def build_item_sets(df: DataFrame, group: str, item: str) -> DataFrame:
    """Materialize each distinct set of ``items`` with its group count (``weight``) and a representative ``group`` id.

    Items must have bounded cardinality, as SKUs do, because each set is stored in a single row.
    """
    return materialize(
        df.groupBy(group)
        .agg(F.sort_array(F.collect_set(item)).alias("items"))
        .groupBy("items")
        .agg(F.count("*").alias("weight"), F.min(group).alias("group"))
    )


def count_cooccurrences(item_sets: DataFrame, min_support: Column) -> DataFrame:
    """Count ``shared``, ``groups_a`` and ``groups_b`` for item pairs ``a < b`` in the output of ``build_item_sets``.

    ``min_support`` is an item's minimum co-occurrence count, expressed in terms of its own ``groups``
    count. Every pair that meets the minimum for both of its items is returned.
    """
    group_widths = item_sets.filter(F.col("weight") == 1).select(
        "group", F.size("items").alias("width")
    )
    wide_group_ids = select_widest_groups(group_widths)
    is_wide_group = F.col("group").isin(wide_group_ids)
    item_stats = materialize(
        item_sets.select("group", "weight", F.explode("items").alias("item"))
        .groupBy("item")
        .agg(
            F.sum("weight").alias("groups"),
            F.collect_list(F.when(is_wide_group, F.col("group"))).alias("wide"),
        )
        .withColumn("needed", min_support)
    )
    candidate_sets = item_sets.filter(~is_wide_group).select("items", "weight")
    if wide_group_ids:
        # Items that could reach minimum support in wide groups alone must still be paired there, with zero weight.
        candidate_items = item_stats.filter(F.size("wide") >= F.col("needed")).select(
            "item", F.explode("wide").alias("group")
        )
        candidate_sets = candidate_sets.union(
            candidate_items.groupBy("group")
            .agg(F.collect_list("item"), F.lit(0))
            .drop("group")
        )

    pairs = count_pairs_within_sets(candidate_sets)
    for side in ("a", "b"):
        pairs = join_lookup(
            pairs,
            item_stats.toDF(side, f"groups_{side}", f"wide_{side}", f"needed_{side}"),
            side,
            "inner",
        )
    shared_count = F.col("weight") + zero_if_null(
        F.size(F.array_intersect("wide_a", "wide_b"))
    )
    return (
        pairs.withColumn("shared", shared_count)
        .filter(F.col("shared") >= F.greatest("needed_a", "needed_b"))
        .select("a", "b", "shared", "groups_a", "groups_b")
    )


def count_pairs_within_sets(item_sets: DataFrame) -> DataFrame:
    """For each pair ``a < b``, sum ``weight`` over the sets of ``items`` that contain both."""
    tiles = _split_into_tiles(item_sets.filter(F.size("items") > 1), "items", "items")
    # Prune tiles with no pair a < b. For a sorted set, these are the tiles below the diagonal.
    return _count_pairs(
        tiles.filter(F.array_min("left") < F.array_max("right")),
        F.col("a") < F.col("b"),
    )


def count_pairs_in_groups(df: DataFrame) -> DataFrame:
    """Count pairs like ``count_pairs_within_sets``, for groups that may be too large for a single array.

    ``df`` must contain distinct rows of ``group`` and ``item``. Each group's items are hashed into
    buckets of about ``TILE_SIDE`` items. Each pair of buckets is joined once on its own join key,
    so the tiles of a wide group are distributed across all tasks.
    """
    bucket_counts = materialize(
        df.groupBy("group").agg(F.ceil(F.count("*") / TILE_SIDE).alias("lists"))
    )
    buckets = (
        broadcast_or_salted_join(df, bucket_counts, Skew(df), "group", "inner")
        .groupBy("group", "lists", F.pmod(F.hash("item"), F.col("lists")).alias("list"))
        .agg(F.collect_list("item").alias("items"))
    )
    column_index = F.explode(F.sequence("list", F.col("lists") - 1))
    row_index = F.explode(F.sequence(F.lit(0), "list"))
    left = buckets.select("group", "list", column_index, "items").toDF(
        "group", "row", "column", "left"
    )
    right = buckets.select("group", row_index, "list", "items").toDF(
        "group", "row", "column", "right"
    )
    tiles = left.join(right, ["group", "row", "column"]).withColumn("weight", F.lit(1))
    pairs = _explode_pairs(tiles).filter(
        (F.col("row") < F.col("column")) | (F.col("a") < F.col("b"))
    )
    return (
        pairs.groupBy(F.least("a", "b"), F.greatest("a", "b"))
        .agg(F.sum("weight"))
        .toDF("a", "b", "weight")
    )


def count_pairs_between_arrays(
    df: DataFrame, left_col: str, right_col: str, condition: Column
) -> DataFrame:
    """Sum ``weight`` for each pair of ``a`` in ``left_col`` and ``b`` in ``right_col`` that satisfies ``condition``."""
    return _count_pairs(_split_into_tiles(df, left_col, right_col), condition)


def _split_into_tiles(df: DataFrame, left_col: str, right_col: str) -> DataFrame:
    def explode_slice_starts(array_col: str) -> Column:
        return F.explode(F.sequence(F.lit(1), F.size(array_col), F.lit(TILE_SIDE)))

    return (
        df.withColumn("left_start", explode_slice_starts(left_col))
        .withColumn("right_start", explode_slice_starts(right_col))
        .select(
            F.slice(left_col, "left_start", TILE_SIDE).alias("left"),
            F.slice(right_col, "right_start", TILE_SIDE).alias("right"),
            "weight",
        )
    )


def _explode_pairs(tiles: DataFrame) -> DataFrame:
    # Tiles are small but expensive to process, so fix the partition count to prevent adaptive coalescing.
    repartitioned = tiles.repartition(
        shuffle_partitions(tiles.sparkSession), "left", "right"
    )
    return repartitioned.withColumn("a", F.explode("left")).withColumn(
        "b", F.explode("right")
    )


def _count_pairs(tiles: DataFrame, condition: Column) -> DataFrame:
    return (
        _explode_pairs(tiles)
        .filter(condition)
        .groupBy("a", "b")
        .agg(F.sum("weight").alias("weight"))
    )
