"""Test counting the raw ID variants that normalize to the same value."""

import re

from tests.support import get_query_plan
from tillmart.sources import ids, materialize


def test_counts_id_variants_without_grouping_by_table_or_column_name(
    spark, monkeypatch
):
    captured_plans = []

    def capture_plan_and_materialize(df):
        captured_plans.append(get_query_plan(df))
        return materialize(df)

    monkeypatch.setattr(ids, "materialize", capture_plan_and_materialize)
    raw_ids = ["7", "7", "007", "007", " 7 ", "+7", "08", "0", "-0", None, None]
    variant_counts_df = ids.count_id_variants(
        {
            "members": spark.createDataFrame(
                [(raw_id,) for raw_id in raw_ids], "member_id string"
            ),
            "stores": spark.createDataFrame([(7,), (7,), (None,)], "store_id int"),
        }
    )
    assert variant_counts_df.orderBy("table_name", "id_value").collect() == [
        ("members", "member_id", None, 2, 0),
        ("members", "member_id", 0, 2, 2),
        ("members", "member_id", 7, 6, 4),
        ("members", "member_id", 8, 1, 1),
        ("stores", "store_id", None, 1, 0),
        ("stores", "store_id", 7, 2, 1),
    ]
    grouping_keys = " ".join(re.findall(r"Keys \[\d+\]: (.*)", captured_plans[0]))
    assert (
        "id_value#" in grouping_keys
        and "table_name#" not in grouping_keys
        and "id_column#" not in grouping_keys
    )
