"""Test widest-reach SKU selection against a greedy maximum coverage search on Python sets."""

from collections import defaultdict

from tests.odd_tables import generate_edge_case_tables
from tests.support import collect_by_key, make_order_line, write_tables
from tillmart import mining


def test_skips_best_seller_with_no_incremental_reach(spark, tmp_path):
    buyers_by_sku = {1: [1, 2, 3, 4], 2: [1, 2, 3], 3: [5]}
    rows = [
        make_order_line(1, member, sku, "2024-01-01")
        for sku, members in buyers_by_sku.items()
        for member in members
    ]
    result_df = mining.widest_reach_skus(
        spark, write_tables(tmp_path, order_lines=rows)
    )
    assert collect_by_key(
        result_df, "pick_rank", "sku_id", "new_buyers", "reach_share"
    ) == {1: (1, 4, 0.8), 2: (3, 1, 1.0)}


def test_matches_greedy_reference_on_edge_case_data(spark, odd_data, as_if_huge):
    buyers_by_line_and_sku = defaultdict(lambda: defaultdict(set))
    for row in generate_edge_case_tables(seed=1)["order_lines"]:
        product_line, sku, member = map(
            row.get, ("product_line", "sku_id", "member_id")
        )
        if (
            row.get("is_list_sale") == 1
            and row.get("is_effective")
            and None not in (product_line, sku, member)
        ):
            buyers_by_line_and_sku[product_line][sku].add(member)

    expected = []
    for product_line, buyers_by_sku in buyers_by_line_and_sku.items():
        all_buyers, reached = set().union(*buyers_by_sku.values()), set()
        for pick_rank in range(1, 6):
            sku = max(
                sorted(buyers_by_sku),
                key=lambda candidate: len(buyers_by_sku[candidate] - reached),
            )
            if new_buyers := buyers_by_sku[sku] - reached:
                reached |= new_buyers
                expected.append(
                    (
                        product_line,
                        pick_rank,
                        sku,
                        len(new_buyers),
                        len(reached) / len(all_buyers),
                    )
                )
    assert sorted(mining.widest_reach_skus(spark, odd_data).collect()) == sorted(
        expected
    )
