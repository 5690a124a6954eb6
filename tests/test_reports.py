"""Test reports on small inputs against hand-calculated results. Order line amounts default to 100."""

from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from tests.support import make_order_line, get_query_plan, write_tables
from tillmart import quality, reports, views


@pytest.fixture
def report(spark, tmp_path):
    def run_report(job, lines: list[dict], *args) -> set[tuple]:
        return set(
            map(
                tuple,
                job(spark, write_tables(tmp_path, order_lines=lines), *args).collect(),
            )
        )

    return run_report


def test_returns_are_matched_by_order_and_sku(report):
    lines = [
        *[
            make_order_line(1, 1, 1, "2024-03-01", qty=2),
            make_order_line(1, 1, 1, "2024-03-11", qty=-1, distributor="LBR"),
        ],
        *[
            make_order_line(2, 1, 1, "2024-03-05"),
            make_order_line(2, 1, 1, "2024-03-02", qty=-1),
            make_order_line(2, 1, 2, "2024-03-06", qty=-1),
        ],
        *[
            make_order_line(3, 1, 1, "2024-03-01"),
            *[make_order_line(3, 1, 1, None, qty=-1)] * 2,
        ],
        *[
            make_order_line(4, 1, 1, "2024-03-01"),
            make_order_line(4, 1, 1, "2024-03-02", qty=-1, is_list_sale=0),
        ],
    ]
    assert report(reports.return_matching, lines) == {
        (1, 1, 2, 1, date(2024, 3, 1), date(2024, 3, 11), 10, "partial"),
        (2, 1, 1, 1, date(2024, 3, 5), date(2024, 3, 2), -3, "full"),
        (2, 2, 0, 1, None, date(2024, 3, 6), None, "unmatched"),
        (3, 1, 1, 2, date(2024, 3, 1), None, None, "excess"),
    }


def test_prior_ytd_includes_weeks_missing_from_current_year(report):
    lines = [
        *[
            make_order_line(1, 1, 1, "2023-01-03"),
            make_order_line(2, 2, 1, "2023-01-10", list_amount=Decimal(50)),
        ],
        *[
            make_order_line(3, 1, 1, "2024-01-02"),
            make_order_line(4, 1, 1, "2024-01-16"),
            make_order_line(5, None, 1, "2024-01-16"),
        ],
        make_order_line(
            6, 2, 1, "2024-01-17", qty=-1, list_amount=Decimal(30), is_effective=False
        ),
    ]
    assert report(reports.fiscal_week_sales, lines) == {
        ("D1", 2023, 1, 100, 100, 0, 0, 1),
        ("D1", 2023, 2, 50, 150, 0, 0, 2),
        ("D1", 2024, 1, 100, 100, 100, 100, 1),
        ("D1", 2024, 3, 170, 270, 0, 150, 1),
    }


def test_same_store_growth_requires_sales_in_both_years(report):
    """Store 1 doubles its sales. Store 2 has only a return in its second year, and store 3 is new."""
    lines = [make_order_line(1, 1, 1, "2023-05-09", store_id=store) for store in (1, 2)]
    lines += [
        make_order_line(2, 1, 1, "2024-05-20", store_id=store) for store in (1, 1, 3)
    ]
    lines += [
        make_order_line(3, 1, 1, "2024-05-21", store_id=2, qty=-1, is_effective=False)
    ]
    assert report(reports.same_store_growth, lines) == {
        (date(2023, 5, 1), 2, 0, 200, 0, 0, None),
        (date(2024, 5, 1), 2, 1, 200, 200, 100, 2.0),
    }


def test_cohort_retention_includes_months_without_purchases(report):
    purchases = [
        (1, "2024-01-31"),
        (2, "2024-01-01"),
        (1, "2024-03-01"),
        (1, "2024-03-02"),
        (3, "2024-03-31"),
    ]
    assert report(
        reports.cohort_retention,
        [make_order_line(1, member, 1, day) for member, day in purchases],
    ) == {
        (date(2024, 1, 1), 0, 2, 2, 1.0, 200),
        (date(2024, 1, 1), 1, 2, 0, 0.0, 200),
        (date(2024, 1, 1), 2, 2, 1, 0.5, 400),
        (date(2024, 3, 1), 0, 1, 1, 1.0, 100),
    }


def test_second_purchase_curve_right_censors_recent_buyers(report):
    """One of four buyers repurchases in week 1. By week 3 the newest is censored and one of the other two repurchases."""
    purchases = [
        (1, "01-01"),
        (1, "01-08"),
        (2, "01-01"),
        (2, "01-20"),
        (3, "01-01"),
        (4, "02-20"),
    ]
    lines = [make_order_line(1, member, 1, f"2024-{day}") for member, day in purchases]
    assert report(reports.second_purchase_curve, lines, datetime(2024, 3, 1)) == {
        ("only_kids", 1, 4, 1, 1 - 3 / 4),
        ("only_kids", 3, 2, 1, 1 - 3 / 4 * 1 / 2),
    }


def test_late_arriving_line_restates_first_purchase_month(report):
    late_line = make_order_line(3, 1, 1, "2024-01-10", ingest_ts=datetime(2024, 3, 1))
    lines = [
        make_order_line(1, 1, 1, "2024-02-10"),
        make_order_line(2, 2, 1, "2024-02-10"),
        late_line,
    ]
    assert report(quality.first_purchase_restatement, lines) == {
        (date(2024, 1, 1), 0, 0, 1, 1),
        (date(2024, 2, 1), 2, 1, 0, 1),
    }


def test_detects_temporary_and_ongoing_sales_gaps(report):
    """All three stores sell one line a day. Store 1 pauses for 100 days, and store 2 stops permanently."""
    days = [date(2024, 1, 1) + timedelta(offset) for offset in range(300)]
    days_by_store = {1: days[:100] + days[200:], 2: days[:200], 3: days}
    lines = [
        make_order_line(1, 1, 1, day, store_id=store)
        for store, open_days in days_by_store.items()
        for day in open_days
    ]
    lines += [
        make_order_line(
            2, 1, 1, "2099-01-01", store_id=4, ingest_ts=datetime(2024, 1, 1)
        )
    ]
    assert report(quality.store_sales_gaps, lines) == {
        (1, days[100], days[199], 100, 100.0, False),
        (2, days[200], days[299], 100, 100.0, True),
    }


def test_jobs_push_down_filters_and_skip_unused_tables(spark, odd_data):
    assert "GreaterThanOrEqual(txn_date,2021-12-26)" in get_query_plan(
        reports.campaign_performance(spark, odd_data)
    )
    for job in (views.adult_skus, views.store_geography):
        assert "order_lines" not in get_query_plan(job(spark, odd_data))
