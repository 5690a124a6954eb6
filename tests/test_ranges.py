"""Test the product range and member acquisition reports against hand-calculated results."""

from datetime import date
from decimal import Decimal

import pytest

from tests.support import collect_by_key, make_order_line, write_tables
from tillmart import reports

EFFECT_COLUMNS = [
    "volume_effect",
    "mix_effect",
    "price_effect",
    "gained_effect",
    "lost_effect",
]


def test_sales_bridge_separates_volume_mix_price_and_range_effects(spark, tmp_path):
    """SKU 1's price rises from 10 to 12, SKU 2 sells two more units at 40, SKU 3 is dropped and SKU 4 is new."""
    sales_by_date = {
        "2023-05-09": [(1, 2, 20), (2, 1, 40), (3, 1, 7)],
        "2024-05-20": [(1, 2, 24), (2, 3, 120), (4, 1, 9), (None, 1, 1000)],
    }
    rows = [
        make_order_line(1, None, sku, day, qty=qty, list_amount=Decimal(amount))
        for day, sales in sales_by_date.items()
        for sku, qty, amount in sales
    ]
    bridge_df = reports.sales_bridge(spark, write_tables(tmp_path, order_lines=rows))
    assert collect_by_key(
        bridge_df, "sale_month", "prior_amount", *EFFECT_COLUMNS, "net_amount"
    ) == {date(2024, 5, 1): (67, 40, 40, 4, 9, -7, 153)}


def test_sales_bridge_reconciles_exactly_on_edge_case_data(spark, odd_data):
    rows = reports.sales_bridge(spark, odd_data).collect()
    assert rows and all(
        row.prior_amount + sum(row[name] for name in EFFECT_COLUMNS) == row.net_amount
        for row in rows
    )


@pytest.fixture(scope="module")
def two_stores(tmp_path_factory) -> str:
    """In August, store 1 sells eight units across three SKUs and store 2 sells two units of one SKU."""
    sales = [(1, 1, 4), (1, 2, 3), (1, 3, 1), (2, 1, 2), (2, 2, -1)]
    rows = [
        make_order_line(1, None, sku, "2025-08-15", store_id=store, qty=qty)
        for store, sku, qty in sales
    ]
    return write_tables(
        tmp_path_factory.mktemp("two_stores"),
        order_lines=[*rows, make_order_line(2, None, 2, "2025-06-01", store_id=2)],
        stores=[{"store_id": store, "city": "成都"} for store in (1, 2, 2, 3)],
        city_tiers=[{"city": "成都", "city_tier": "T2"}] * 2,
    )


def test_sku_distribution_weights_stores_by_size(spark, two_stores):
    august_df = reports.sku_distribution(spark, two_stores).filter(
        "sale_month = '2025-08-01'"
    )
    assert collect_by_key(
        august_df, "sku_id", "store_share", "weighted_share", "rate_of_sale"
    ) == {
        1: (1.0, 1.0, 0.6),
        2: (0.5, 0.8, 0.375),
        3: (0.5, 0.8, 0.125),
    }


def test_range_gaps_ignore_returns_and_old_sales(spark, two_stores):
    gaps_df = reports.store_range_gaps(spark, two_stores, top=2)
    assert gaps_df.collect() == [("T2", 2, 2, 2, "NOT FOUND", 0.6)]


def test_campaign_recruits_use_fixed_observation_window(spark, tmp_path):
    """Member 1 repurchases on day 180 and member 2 on day 181. Member 4 has under 180 days of history."""
    purchase_dates = {
        1: ["2023-12-30", "2023-12-30", "2024-06-27"],
        2: ["2023-12-30", "2024-06-28"],
        3: ["2024-02-29", "2024-03-01", None],
        4: ["2025-03-05", "2025-03-06"],
    }
    rows = [
        make_order_line(1, member, 1, day)
        for member, days in purchase_dates.items()
        for day in days
    ]
    recruits_df = reports.campaign_recruits(
        spark, write_tables(tmp_path, order_lines=rows)
    )
    assert recruits_df.collect() == [("CNY", 2024, 3, 2, 1, 400, 200, 2 / 3)]
