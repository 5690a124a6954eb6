"""Test that sketch estimates match exact results within their error bounds."""

import random
from bisect import bisect_left, bisect_right
from itertools import combinations

import pytest

from tests.support import make_order_line, run_sql, get_sample_data_path, write_tables
from tillmart import sketches
from tillmart.definitions import load_sql_definition
from tillmart.sketches.distinct import estimate_campaign_reach
from tillmart.sources import PublishedTable, read_tables

REPORTED_LINES_SQL = (
    f"(FROM ({load_sql_definition('reported_lines')}) WHERE is_effective)"
)
MEMBER_LINES_SQL = f"({load_sql_definition('member_lines')})"


@pytest.fixture(params=["odd rows", "sf0.1"])
def folder(request, odd_data) -> str:
    return (
        odd_data if request.param == "odd rows" else get_sample_data_path(request.param)
    )


def index_by_key(rows, num_key_columns: int) -> dict[tuple, tuple]:
    rows_by_key = {
        tuple(row[:num_key_columns]): tuple(row[num_key_columns:]) for row in rows
    }
    assert len(rows_by_key) == len(rows)
    return rows_by_key


def query_exact_results(
    data_dir: str, sql: str, num_key_columns: int
) -> dict[tuple, tuple]:
    return index_by_key(
        [list(row.values()) for row in run_sql(data_dir, sql).to_pylist()],
        num_key_columns,
    )


def approx_count(count: int, scale: int | None = None):
    return pytest.approx(count, abs=max(2, 0.05 * (scale or count)))


def test_buyer_cube(spark, folder):
    sql = f"""
        SELECT grouping(cal_year, store_id, product_line), cal_year, store_id, product_line,
            count(*), count(DISTINCT member_id), count(DISTINCT order_id)
        FROM {REPORTED_LINES_SQL} GROUP BY CUBE (cal_year, store_id, product_line)"""
    expected = {
        key: (n, approx_count(buyers), approx_count(orders))
        for key, (n, buyers, orders) in query_exact_results(folder, sql, 4).items()
    }
    assert (
        index_by_key(sketches.approx_buyer_cube(spark, folder).collect(), 4) == expected
    )


def test_duplicate_lines_do_not_change_estimates(spark):
    lines_df = read_tables(spark, get_sample_data_path("sf0.01"))["order_lines"]
    original_result, duplicated_result = (
        index_by_key(
            sketches.approx_buyer_cube(spark, {"order_lines": df})
            .drop("line_count")
            .collect(),
            4,
        )
        for df in (lines_df, lines_df.union(lines_df).repartition(5))
    )
    assert original_result == duplicated_result


def test_campaign_reach_from_stored_sketches(spark, folder, tmp_path):
    sql = f"""
        SELECT campaign, year(last_day), product_line, count(DISTINCT txn_date), count(DISTINCT member_id)
        FROM {REPORTED_LINES_SQL} JOIN ({load_sql_definition("campaign_windows")}) ON txn_date BETWEEN first_day AND last_day
        WHERE member_id IS NOT NULL GROUP BY ALL"""
    expected = {
        key: (days, approx_count(reach))
        for key, (days, reach) in query_exact_results(folder, sql, 3).items()
    }
    assert (
        index_by_key(
            sketches.approx_campaign_reach(spark, folder, str(tmp_path)).collect(), 3
        )
        == expected
    )
    assert (
        index_by_key(
            estimate_campaign_reach(
                PublishedTable(spark, str(tmp_path)).read()
            ).collect(),
            3,
        )
        == expected
    )


def test_line_overlap(spark, folder):
    sql = f"""
        SELECT year(txn_date), product_line, list(DISTINCT member_id) FROM {MEMBER_LINES_SQL}
        WHERE txn_date IS NOT NULL AND product_line IS NOT NULL GROUP BY ALL"""
    buyers = {
        key: set(members)
        for key, (members,) in query_exact_results(folder, sql, 2).items()
    }
    expected = {
        (*a, b[1]): (
            approx_count(len(buyers[a] | buyers[b])),
            approx_count(len(buyers[a] & buyers[b]), len(buyers[a] | buyers[b])),
        )
        for a, b in combinations(sorted(buyers), 2)
        if a[0] == b[0]
    }
    assert (
        index_by_key(sketches.approx_line_overlap(spark, folder).collect(), 3)
        == expected
    )


def test_order_value_quantiles(spark, folder):
    sql = f"""
        SELECT distributor, cal_year, if(is_guest, 'non_member', 'member'), list(value ORDER BY value)
        FROM (
            SELECT distributor, cal_year, member_id IS NULL AS is_guest, order_id, sum(net) AS value
            FROM {REPORTED_LINES_SQL} GROUP BY ALL
        ) GROUP BY ALL"""
    expected = query_exact_results(folder, sql, 3)
    actual = index_by_key(
        sketches.approx_order_value_quantiles(spark, folder).collect(), 3
    )
    assert actual.keys() == expected.keys()
    for key, (order_count, *estimates) in actual.items():
        (values,) = expected[key]
        assert order_count == len(values)
        for percentile, estimate in zip((25, 50, 90, 99), estimates):
            lower_rank = bisect_left(values, estimate)
            upper_rank = bisect_right(values, estimate)
            assert lower_rank < upper_rank
            assert (
                100 * lower_rank <= (percentile + 1) * order_count
                and 100 * upper_rank >= (percentile - 1) * order_count
            )


def test_similar_skus_are_exact_for_any_number_of_buyers(spark, tmp_path):
    """Member -1 is a house card that buys every SKU. SKU 9 has too few buyers to be compared."""
    id_ranges = [
        (0, 9000),
        (1000, 4000),
        (3300, 6000),
        (0, 800),
        (5950, 9000),
        (9000, 9010),
        (9005, 9015),
        (8000, 8020),
    ]
    buyers = {sku: {-1, *range(*bounds)} for sku, bounds in enumerate(id_ranges)} | {
        9: {-1, 9000, 9001, 9002}
    }
    rows = [
        make_order_line(1, member, sku, "2024-01-01")
        for sku, members in buyers.items()
        for member in members
    ]
    rows += random.Random(5).choices(rows, k=500) + [
        make_order_line(2, None, 9, "2024-01-01"),
        make_order_line(3, 1, None, None),
    ]
    result_df = sketches.similar_skus(spark, write_tables(tmp_path, order_lines=rows))
    jaccard_by_pair = {
        (a, b): len(buyers[a] & buyers[b]) / len(buyers[a] | buyers[b])
        for a, b in combinations(range(8), 2)
    }
    assert index_by_key(result_df.collect(), 2) == {
        (a, b): (len(buyers[a]), len(buyers[b]), jaccard)
        for (a, b), jaccard in jaccard_by_pair.items()
        if jaccard >= 0.1
    }
