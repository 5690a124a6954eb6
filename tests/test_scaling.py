"""Test the skew, pair counting and graph helpers against brute-force results."""

import random
import re
from collections import Counter, defaultdict
from datetime import datetime, timedelta
from itertools import combinations, pairwise, product

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import collect_by_key, make_order_line, get_query_plan, write_tables
from tillmart import mining
from tillmart.scaling import pairs
from tillmart.scaling.graphs import connected_components
from tillmart.scaling.lookups import join_lookup, split_by_bloom_filter
from tillmart.scaling.scores import with_quantile_scores
from tillmart.scaling.skew import Skew, broadcast_or_salted_join, salted_join
from tillmart.session import override_settings
from tillmart.sources import materialize, read_table

NUM_ROWS = 600_000

NO_BROADCAST_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def make_df(spark: SparkSession, columns: str, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(pa.table(dict(zip(columns.split(), zip(*rows)))))


@pytest.fixture(scope="module")
def lopsided(spark) -> DataFrame:
    """Return skewed orders: a third belong to one card and a sixth to guests (null member_id)."""
    member_expr = (
        "CASE WHEN id % 3 = 0 THEN -1 WHEN id % 6 != 1 THEN id % 5000 END AS member_id"
    )
    return spark.range(NUM_ROWS).selectExpr("id AS order_id", member_expr)


def test_skew_detects_only_hot_keys(lopsided):
    skew = Skew(lopsided)
    assert {
        row.member_id
        for row in lopsided.filter(skew.of("member_id").matches()).distinct().collect()
    } == {-1, None}
    assert not skew.of("order_id")
    assert not skew.without_hot("member_id").of("member_id")


def test_hot_key_detection_is_deterministic_at_threshold(spark):
    uniform_df = spark.range(NUM_ROWS).selectExpr("id % 12 AS member_id")
    assert Skew(uniform_df).of("member_id") == Skew(uniform_df).of("member_id")


def test_salted_join_preserves_rows_and_balances_partitions(spark, lopsided):
    cards_df = spark.range(-1, 5000).selectExpr("id AS member_id", "id * 2 AS doubled")
    with override_settings(spark, NO_BROADCAST_CONF):
        joined_df = salted_join(lopsided, cards_df, Skew(lopsided).of("member_id"))
        is_correct = F.col("doubled").eqNullSafe(F.col("member_id") * 2)
        partition_stats = (
            joined_df.groupBy(F.spark_partition_id())
            .agg(F.count("*").alias("rows"), F.every(is_correct))
            .collect()
        )
    assert all(stats[2] for stats in partition_stats)
    assert sum(stats.rows for stats in partition_stats) == NUM_ROWS
    assert max(stats.rows for stats in partition_stats) < NUM_ROWS / 5


def test_salting_by_other_endpoint_balances_single_partition_hub(spark):
    edges_df = spark.range(NUM_ROWS, numPartitions=1).selectExpr(
        "id AS a", "id DIV 1000000 AS b"
    )
    with override_settings(spark, NO_BROADCAST_CONF):
        joined_df = salted_join(
            edges_df, spark.range(3).toDF("b"), Skew(edges_df).of("b"), spread_by=["a"]
        )
        partition_sizes = [
            row["count"]
            for row in joined_df.groupBy(F.spark_partition_id()).count().collect()
        ]
    assert sum(partition_sizes) == NUM_ROWS and max(partition_sizes) < NUM_ROWS / 3


def test_salted_join_rejects_mismatched_key_types(spark, lopsided):
    with pytest.raises(TypeError, match="member_id"):
        salted_join(
            lopsided,
            spark.range(3).selectExpr("int(id) AS member_id"),
            Skew(lopsided).of("member_id"),
        )


@pytest.mark.parametrize(("limit", "broadcast"), [(10**6, True), (100, False)])
def test_lookup_is_broadcast_only_within_size_limit(spark, lopsided, limit, broadcast):
    cards_df = materialize(spark.range(5000).toDF("member_id"))
    with override_settings(
        spark, {**NO_BROADCAST_CONF, "spark.tillmart.broadcastBytes": str(limit)}
    ):
        assert (
            "BroadcastHashJoin"
            in get_query_plan(join_lookup(lopsided, cards_df, "member_id"))
        ) == broadcast


@pytest.mark.parametrize(
    "bulk", ["repeat('x', 50000)", "array_repeat(struct(repeat('x', 500)), 100)"]
)
def test_table_with_large_uncompressed_size_is_not_broadcast(spark, lopsided, bulk):
    """100 MB of repeated text compresses to a file below Spark's auto-broadcast threshold."""
    cards_df = materialize(
        spark.range(2000).selectExpr("id AS member_id", f"{bulk} AS bulk")
    )
    assert "BroadcastHashJoin" in get_query_plan(
        lopsided.join(cards_df, "member_id", "left")
    )
    assert "Broadcast" not in get_query_plan(
        join_lookup(lopsided, cards_df, "member_id")
    )
    assert "Broadcast" not in get_query_plan(
        broadcast_or_salted_join(lopsided, cards_df, Skew(lopsided), "member_id")
    )


@pytest.mark.parametrize(("limit", "most"), [(-1, 10_000), (3200, 400)])
def test_bloom_filter_has_no_false_negatives_regardless_of_size(spark, limit, most):
    df = spark.range(-5000, 5000).selectExpr("nullif(id, 1) AS id")
    keys_df = df.filter("id % 100 = 0 OR id IS NULL")
    with override_settings(spark, {"spark.tillmart.broadcastBytes": str(limit)}):
        candidates, unmatched = (
            split_df.collect()
            for split_df in split_by_bloom_filter(df, keys_df, ["id"])
        )
    assert Counter(candidates + unmatched) == Counter(df.collect())
    assert set(keys_df.collect()) <= set(candidates) and len(candidates) <= most


def test_string_keys_bypass_bloom_filter(spark):
    df, keys_df = (
        spark.sql(f"SELECT '{text}' COLLATE UTF8_LCASE AS name") for text in "aA"
    )
    assert [
        split_df.count() for split_df in split_by_bloom_filter(df, keys_df, ["name"])
    ] == [1, 0]


def test_connected_components_on_path_and_star_graphs(spark):
    path_nodes = random.Random(1).sample(range(1000, 2000), 200)
    edges = [tuple(sorted(edge)) for edge in pairwise(path_nodes)] + [
        (leaf, 500) for leaf in range(-3, 40)
    ]
    actual = collect_by_key(
        connected_components(materialize(make_df(spark, "a b", edges))),
        "node",
        "component",
        "size",
    )
    assert actual == dict.fromkeys(path_nodes, (min(path_nodes), 200)) | dict.fromkeys(
        [500, *range(-3, 40)], (-3, 44)
    )


@pytest.mark.parametrize("set_aside", [0, 2])
def test_pair_counts_are_exact_across_tiles_and_large_groups(
    spark, as_if_huge, monkeypatch, set_aside
):
    monkeypatch.setattr(pairs, "TILE_SIDE", 4)
    monkeypatch.setattr(pairs, "MAX_SET_ASIDE", set_aside)
    rng = random.Random(2)
    groups = [
        rng.sample(range(30), size) for size in (30, 25, 17, 9, 5, 4, 2, 2, 1)
    ] + [[3, 4]] * 3
    df = make_df(
        spark,
        "group item",
        [(group, item) for group, items in enumerate(groups) for item in items],
    )
    expected = Counter(
        pair for items in groups for pair in combinations(sorted(items), 2)
    )

    cooccurrences = pairs.count_cooccurrences(
        pairs.build_item_sets(df.union(df), "group", "item"), F.lit(2)
    ).collect()
    assert {(row.a, row.b): row.shared for row in cooccurrences} == {
        pair: n for pair, n in expected.items() if n >= 2
    }
    assert {
        (row.a, row.b): row.weight for row in pairs.count_pairs_in_groups(df).collect()
    } == expected


def test_linked_cards_on_large_orders_avoid_pair_explosion(spark, odd_data):
    """100 orders each have 2,000 unique cards plus house card -1, which would expand to 200 million pairs."""
    template_df = read_table(spark, odd_data, "order_lines").limit(1)
    numbered_df = template_df.withColumn(
        "number", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(200_099)))
    )
    card_id = F.when(F.col("number") < 100, -1).otherwise(F.col("number"))
    lines_df = materialize(
        numbered_df.withColumns(
            {"order_id": F.col("number") % 100, "member_id": card_id}
        )
    )
    groups_df = mining.linked_card_groups(spark, {"order_lines": lines_df})
    actual = collect_by_key(
        groups_df.groupBy("links", "group_id", "group_size").count(),
        "links",
        "group_size",
        "count",
    )
    assert actual == {2000: (200_001, 200_000), 200_000: (200_001, 1)}


def test_large_group_tiles_are_not_partitioned_by_group_alone(spark):
    with override_settings(spark, NO_BROADCAST_CONF):
        pair_counts_df = pairs.count_pairs_in_groups(
            spark.range(1000).selectExpr("1 AS group", "id AS item")
        )
        assert not re.search(
            r"hashpartitioning\(group#\d+, \d+\)", get_query_plan(pair_counts_df)
        )
        assert pair_counts_df.agg(F.count("*"), F.max("weight")).first() == (
            1000 * 999 // 2,
            1,
        )


def test_quantile_scores_are_exact_for_close_and_equal_values(spark):
    rng = random.Random(3)
    values = [
        rng.choice([0, -5, 10**12 + rng.randrange(9), rng.randrange(-99, 99)])
        for _ in range(400)
    ]
    scored_df = with_quantile_scores(
        make_df(spark, "id size", list(enumerate(values))), {"score": F.col("size")}, 5
    )
    expected = [
        1 + 5 * sum(other < value for other in values) // len(values)
        for value in values
    ]
    assert collect_by_key(scored_df, "id", "score") == dict(enumerate(expected))


@pytest.mark.parametrize("huge", [False, True])
def test_centrality_matches_pagerank_stationary_distribution(
    spark, tmp_path, request, huge
):
    """Member 0 is a hot key. SKU 20 is a dangling node (only bought last), and SKU 21 is isolated."""
    if huge:
        request.getfixturevalue("as_if_huge")
    rng = random.Random(4)
    purchases = [
        (
            rng.choice([0, rng.randrange(9)]),
            datetime(2024, 1, 1) + timedelta(minutes=25 * rng.randrange(40)),
            sku,
        )
        for sku in rng.choices(range(12), k=150)
    ] + [(0, datetime(2025, 1, 1), 20), (99, datetime(2025, 1, 1), 21)]
    rows = [
        make_order_line(1, member, sku, "2024-01-01", paid_ts=paid_ts)
        for member, paid_ts, sku in purchases + purchases[:30]
    ]
    rows += [
        make_order_line(2, None, 30, "2024-01-01"),
        make_order_line(3, 0, None, "2024-01-01"),
        make_order_line(4, 0, 31, None),
    ]

    skus = sorted({sku for *_, sku in purchases})
    baskets = defaultdict(set)
    for member, paid_ts, sku in purchases:
        baskets[member, paid_ts].add(skus.index(sku))
    weights = np.zeros((len(skus), len(skus)))
    for earlier, later in pairwise(sorted(baskets)):
        for a, b in product(baskets[earlier], baskets[later]):
            weights[a, b] += earlier[0] == later[0] and a != b
    out_weights = weights.sum(axis=1, keepdims=True)
    transition_matrix = np.where(
        out_weights > 0,
        0.85 * weights / np.maximum(out_weights, 1) + 0.15 / len(skus),
        1 / len(skus),
    )

    actual = (
        mining.next_purchase_centrality(spark, write_tables(tmp_path, order_lines=rows))
        .orderBy("sku_id")
        .collect()
    )
    assert [(row.sku_id, row.in_weight) for row in actual] == list(
        zip(skus, weights.sum(axis=0))
    )
    assert [row.score for row in actual] == pytest.approx(
        np.linalg.matrix_power(transition_matrix, 500)[0], abs=1e-8
    )
