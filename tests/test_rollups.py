"""Test rollup subtotals with exact distinct counts."""

import re

import pytest
from pyspark.sql import functions as F

from tests.support import get_query_plan
from tillmart.scaling import rollups
from tillmart.scaling.lookups import BROADCAST_BYTES_SETTING, DEFAULT_BROADCAST_BYTES
from tillmart.session import override_settings
from tillmart.sources import materialize


@pytest.mark.parametrize("broadcast_bytes", [DEFAULT_BROADCAST_BYTES, -1])
def test_distinct_counts_exclude_group_labels_from_aggregation_keys(
    spark, monkeypatch, broadcast_bytes
):
    """A null store is grouped separately from the total, and store 3 has sales but no identified buyers."""
    query_plans = []

    def record_plan_and_materialize(df):
        query_plans.append(get_query_plan(df))
        return materialize(df)

    def explode_areas(cells_df):
        return cells_df.withColumn(
            "area", F.explode(F.array(F.col("store_id").cast("string"), F.lit("total")))
        )

    monkeypatch.setattr(rollups, "materialize", record_plan_and_materialize)
    sales = [(1, 7, 1), (1, 7, 2), (1, 71, 4), (2, 7, 8), (None, -1, 16), (3, None, 32)]
    with override_settings(spark, {BROADCAST_BYTES_SETTING: str(broadcast_bytes)}):
        result_df = rollups.roll_up(
            spark.createDataFrame(sales, "store_id long, member_id long, qty int"),
            cell=["store_id"],
            to_groups=explode_areas,
            group=["area"],
            sums=[F.sum("qty").alias("units")],
            distinct={"buyers": F.col("member_id")},
        )
    assert result_df.columns == ["area", "units", "buyers"]
    assert result_df.orderBy("area").collect() == [
        (None, 16, 1),
        ("1", 7, 2),
        ("2", 8, 1),
        ("3", 32, 0),
        ("total", 63, 3),
    ]
    bitmap_agg_keys = re.findall(r"Keys \[\d+\]: (.*word#.*)", "\n".join(query_plans))
    assert bitmap_agg_keys and not any("area#" in keys for keys in bitmap_agg_keys)
