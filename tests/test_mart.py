"""Test the sales mart against hand-calculated results, and verify its refresh and merge guarantees."""

import re
from datetime import date, datetime
from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_matches_definition,
    collect_by_key,
    make_order_line,
    get_query_plan,
    get_sample_data_path,
    write_tables,
)
from tillmart import Band, Campaign, Rules, plans, quality, reports, views
from tillmart.plans.mart import MART_COLUMNS, MART_SETTINGS, build_mart, publish_mart
from tillmart.plans.restart import InjectedWriteError, FaultInjectingTable
from tillmart.session import override_settings
from tillmart.sources import PublishedTable, SchemaError, read_tables

# store_name uniquely identifies each order line. Member 3 and SKU 9 have no match in members and products.
LINES = [
    make_order_line(
        100,
        1,
        1,
        "2023-01-31",
        store_name="excluded",
        product_line="ART",
        distributor="LBR",
    ),
    make_order_line(101, 1, 2, "2024-02-29", store_name="pair"),
    make_order_line(101, 1, 3, "2024-02-29", store_name="its partner"),
    make_order_line(
        102, 1, 1, "2024-02-29", store_name="same instant", product_line="ART"
    ),
    make_order_line(103, 2, 2, "2024-06-07", store_name="two units", qty=2),
    make_order_line(
        103,
        2,
        1,
        "2024-06-07",
        store_name="return",
        product_line="ART",
        qty=-1,
        is_effective=False,
    ),
    make_order_line(104, None, 2, "2024-06-08", store_name="guest", qty=5),
    make_order_line(
        104,
        None,
        1,
        "2024-06-08",
        store_name="no distributor",
        product_line="ART",
        distributor=None,
    ),
    make_order_line(
        105, 3, 9, "2024-12-26", store_name="unknown", product_line=None, store_id=9
    ),
    make_order_line(106, 1, 2, "2025-01-05", store_name="not valid", is_effective=None),
    make_order_line(
        107, 2, 1, "2023-07-01", store_name="gift", product_line="ART", is_list_sale=0
    ),
]
LOOKUPS = {
    "products": [
        {
            "sku_id": 1,
            "age_mark": "18+",
            "list_price": Decimal(800),
            "on_street_date": date(2023, 3, 1),
        },
        {
            "sku_id": 2,
            "age_mark": "6-12",
            "list_price": Decimal("299.99"),
            "planned_launch_date": date(2022, 1, 1),
        },
        {"sku_id": 3, "age_mark": "1 1/2", "list_price": Decimal(300)},
    ],
    "members": [
        {
            "member_id": 1,
            "gender_code": 1,
            "birthday": date(1990, 12, 31),
            "beneficiary_birthday": date(2015, 1, 1),
            "tier_code": "VIP1",
        },
        {"member_id": 2, "gender_code": 3, "has_kid_flag": 0, "tier_code": "VIP3"},
    ],
    "birthday_history": [
        {
            "member_id": member_id,
            "person_type": 2,
            "status": status,
            "birthday": birthday,
            "created_ts": created_ts,
        }
        for member_id, status, birthday, created_ts in [
            (1, 2, date(2012, 6, 1), datetime(2020, 1, 1)),
            (1, 1, date(2020, 6, 1), datetime(2024, 1, 1)),
            (2, 0, date(2018, 6, 1), datetime(2021, 1, 1)),
            (3, 1, date(2021, 6, 1), None),
        ]
    ],
    "stores": [{"store_id": 1, "city": "成都", "province": "四川"}] * 2,
    "city_maturity": [{"city": "成都", "maturity": "growing"}],
    "city_tiers": [{"city": "成都", "city_tier": "T2"}],
    "assortment": [{"sku_id": 1, "product_status": "NOVELTY"}],
}

NO_AUTO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def get_shuffle_keys(plan: str, column: str) -> list[str]:
    """Return the hash partitioning keys of each shuffle whose input includes ``column``."""
    shuffles = re.findall(
        r"\) Exchange\nInput \[\d+\]: (.*)\nArguments: hashpartitioning\((.*), \d+\)",
        plan,
    )
    return [
        re.sub(r"#\d+L?", "", keys) for columns, keys in shuffles if column in columns
    ]


@pytest.fixture(scope="module")
def scenario(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("scenario"), order_lines=LINES, **LOOKUPS
    )


@pytest.fixture(scope="module")
def mart(spark, scenario):
    return plans.sales_mart(spark, scenario)


def test_purchase_history_and_basket_flags(mart):
    prior_year_flags = F.concat(
        "prior_year_same_line",
        "prior_year_adult",
        "prior_year_kids",
        "prior_year_core_line",
    )
    basket_flags = F.concat(
        "basket_multi_unit",
        "basket_other_sku",
        "basket_other_sku_same_line",
        "basket_other_line",
    )
    assert collect_by_key(
        mart,
        "store_name",
        "campaign",
        "lifetime_rank",
        "ytd_rank",
        prior_year_flags,
        basket_flags,
    ) == {
        "pair": ("CNY", 2, 1, "NYNN", "YYYN"),
        "its partner": ("CNY", 2, 1, "NYNN", "YYYN"),
        "same instant": ("CNY", 2, 1, "YYNN", "NNNN"),
        "two units": ("CD", 1, 1, "NNNN", "NNNN"),
        "return": ("CD", 1, 1, "NNNN", "NYNY"),
        "guest": ("SUMMER", None, None, "NNNN", "NYNY"),
        "unknown": ("OTHERS", 1, 1, "NNNN", "NNNN"),
        "not valid": ("OTHERS", None, None, "YYYY", "NNNN"),
    }


def test_member_attributes(mart):
    member_columns = [
        "gender",
        "age",
        "age_band",
        "has_kid",
        "kid_age_band",
        "has_birthday_info",
        "tier",
        "shopper_segment",
    ]
    guest_label = "non_member"
    assert collect_by_key(
        mart.select("member_id", *member_columns).distinct(),
        "member_id",
        *member_columns,
    ) == {
        1: (
            "male",
            "35",
            "31-35",
            "has kid",
            "unknown",
            "Y",
            "VIP2",
            "both_kids_and_adult",
        ),
        2: (None, None, "age_unknown", "has kid", "unknown", "N", "VIP3", "only_kids"),
        3: (None, None, "age_unknown", None, "3-5", "N", None, None),
        None: (
            guest_label,
            guest_label,
            "age_unknown",
            guest_label,
            "unknown",
            "N",
            guest_label,
            guest_label,
        ),
    }


def test_product_and_store_attributes(mart):
    product_columns = ["audience", "price_band", "launch_date", "product_status"]
    assert collect_by_key(
        mart.select("sku_id", *product_columns).distinct(), "sku_id", *product_columns
    ) == {
        1: ("adult product", "HPP", date(2023, 3, 1), "NOVELTY"),
        2: ("kids product", "LPP", date(2022, 1, 1), "NOT FOUND"),
        3: ("kids product", "MPP", None, "NOT FOUND"),
        9: ("kids product", None, None, "NOT FOUND"),
    }
    store_columns = ["city", "province", "city_tier", "city_maturity"]
    assert collect_by_key(
        mart.select("store_id", *store_columns).distinct(), "store_id", *store_columns
    ) == {
        1: ("成都", "四川", "T2", "growing"),
        9: (None, None, None, "not specified"),
    }


def test_applies_custom_rules_and_run_time(spark, scenario):
    rules = Rules(
        excluded_distributors=(),
        adult_age=6,
        kid_age_bands=(Band("teen", 13, 20),),
        merged_tiers=(),
    )
    mart_df = build_mart(
        read_tables(spark, scenario), datetime(2026, 3, 5, 10, 47), rules
    )
    actual = collect_by_key(
        mart_df,
        "store_name",
        "audience",
        "age",
        "kid_age_band",
        "tier",
        "batch_date",
        "load_ts",
    )
    assert actual["excluded"] == actual["pair"]
    assert actual["pair"] == (
        "adult product",
        "36",
        "teen",
        "VIP1",
        "20260305",
        datetime(2026, 3, 5, 10, 47),
    )
    assert "no distributor" not in actual


def test_refresh_removes_stale_rows(spark, mart, no_data, tmp_path):
    table = PublishedTable(spark, str(tmp_path))
    publish_mart(mart, table)
    publish_mart(mart.filter("cal_year = 2025"), table)
    assert [row.store_name for row in table.read().collect()] == ["not valid"]
    empty_df = plans.sales_mart(spark, no_data, str(tmp_path))
    assert (empty_df.columns, empty_df.count()) == (MART_COLUMNS, 0)


def test_writes_parquet_statistics_for_dates_and_ids_but_not_labels(mart):
    row_group = pq.read_metadata(mart.inputFiles()[0]).row_group(0)
    columns_with_stats = {
        column.path_in_schema
        for column in map(row_group.column, range(row_group.num_columns))
        if column.is_stats_set
    }
    assert {"txn_date", "order_id", "store_id", "sku_id"} <= columns_with_stats
    assert not {"audience", "sale_type", "basket_other_sku"} & columns_with_stats


def test_invalid_source_schema_fails_before_writing(spark, scenario, tmp_path):
    tables = read_tables(spark, scenario)
    with pytest.raises(SchemaError, match="city_tier is missing"):
        plans.sales_mart(
            spark,
            {**tables, "city_tiers": tables["city_tiers"].drop("city_tier")},
            str(tmp_path),
        )
    assert not list(tmp_path.iterdir())


def test_failed_refresh_leaves_published_table_unchanged(spark, mart, tmp_path):
    table = PublishedTable(spark, str(tmp_path))
    publish_mart(mart, table)
    replicated_df = mart.withColumn(
        "copy", F.explode(F.sequence(F.lit(1), F.lit(5000)))
    )
    with pytest.raises(InjectedWriteError):
        publish_mart(replicated_df, FaultInjectingTable(spark, str(tmp_path)))
    assert table.read().count() == mart.count()


def test_reconciliation_matches_mart_totals(spark, odd_data):
    month_columns = ["cal_year", "cal_month"]
    totals_df = (
        build_mart(read_tables(spark, odd_data))
        .groupBy(*month_columns)
        .agg(F.count("*"), F.sum("list_amount"))
    )
    reconciliation_df = quality.sales_mart_reconciliation(spark, odd_data).filter(
        "mart_rows > 0"
    )
    assert set(totals_df.fillna(0, totals_df.columns[2:]).collect()) == set(
        reconciliation_df.select(*month_columns, "mart_rows", "mart_amount").collect()
    )


def test_audit_flags_months_with_missing_or_inconsistent_rows(
    spark, scenario, mart, tmp_path
):
    """February is missing an order line, and June has an invalid year-to-date rank."""
    corrupted_rank = F.when(F.col("store_name") == "two units", 7).otherwise(
        F.col("ytd_rank")
    )
    publish_mart(
        mart.filter("store_name != 'pair'").withColumn("ytd_rank", corrupted_rank),
        PublishedTable(spark, str(tmp_path)),
    )
    failed_df = quality.sales_mart_audit(spark, scenario, str(tmp_path)).filter(
        "NOT passed"
    )
    assert collect_by_key(
        failed_df, "cal_month", "expected_rows", "found_rows", "inconsistent_rows"
    ) == {
        2: (3, 2, 0),
        6: (3, 3, 1),
    }


def test_dashboard_requires_only_published_mart(spark, mart, tmp_path):
    publish_mart(mart, PublishedTable(spark, str(tmp_path)))
    summary_df = reports.mart_dashboard_summary(spark, {}, str(tmp_path))
    assert collect_by_key(
        summary_df.groupBy("cal_year").sum("net_qty"), "cal_year", "sum(net_qty)"
    ) == {2024: 10, 2025: 1}


def test_duplicate_order_lines_do_not_skew_partitions(spark, scenario):
    """A third of the order lines are exact duplicates, all from a single input partition."""
    tables = read_tables(spark, scenario)
    single_line_df = tables["order_lines"].filter("store_name = 'pair'")
    numbered_df = single_line_df.withColumn(
        "number", F.explode(F.sequence(F.lit(1), F.lit(90_000)))
    )
    skewed_id = F.greatest("number", F.lit(30_000)).cast("long")
    order_lines_df = numbered_df.withColumns(
        {"order_id": skewed_id, "member_id": skewed_id}
    )
    large_scale_conf = {
        "spark.tillmart.hotKeyRows": "1000",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with override_settings(spark, large_scale_conf):
        partition_counts = (
            build_mart({**tables, "order_lines": order_lines_df})
            .groupBy(F.spark_partition_id())
            .count()
            .collect()
        )
    assert sum(row_count for _, row_count in partition_counts) == 90_000
    assert max(row_count for _, row_count in partition_counts) < 90_000 / 5


def test_plan_shuffles_full_rows_twice_and_avoids_python_udfs(spark):
    large_scale_conf = {
        **MART_SETTINGS,
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.tillmart.hotKeyRows": "300",
    }
    with override_settings(spark, large_scale_conf):
        plan = get_query_plan(
            build_mart(read_tables(spark, get_sample_data_path("sf0.001")))
        )
    assert not re.search("Python|CartesianProduct|NestedLoop|SinglePartition", plan)
    shuffle_inputs = re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", plan)
    assert sum("store_name" in columns for columns in shuffle_inputs) == 2
    assert not any(
        "sku_name" in columns or "reg_channel" in columns for columns in shuffle_inputs
    )
    assert "EqualTo(is_list_sale,1)" in plan and "ingest_ts" not in plan


@pytest.mark.parametrize("hot_key_rows", ["2", "50000"])
@pytest.mark.parametrize(("hashed_rows", "sorted_joins"), [("1000000", 0), ("1", 3)])
def test_full_rows_use_sort_merge_join_only_above_hash_join_threshold(
    spark, odd_data, hot_key_rows, hashed_rows, sorted_joins
):
    threshold_conf = {
        "spark.tillmart.hotKeyRows": hot_key_rows,
        "spark.tillmart.hashedRows": hashed_rows,
    }
    with override_settings(
        spark, {**MART_SETTINGS, **NO_AUTO_BROADCAST_CONF, **threshold_conf}
    ):
        mart_df = build_mart(read_tables(spark, odd_data))
        join_outputs = re.findall(
            r"\) SortMergeJoin\n(?:.+\n)+\n\(\d+\) Project\n(.*)",
            get_query_plan(mart_df),
        )
        assert sum("store_name" in columns for columns in join_outputs) == sorted_joins
        assert_matches_definition(mart_df, odd_data, "sales_mart")


def test_avoids_null_member_skew_when_only_order_id_has_hot_key(spark, scenario):
    """One order with many members and payments has a third of the lines; a quarter of the rest have no member."""
    tables = read_tables(spark, scenario)
    single_line_df = tables["order_lines"].filter("store_name = 'pair'")
    numbered_df = single_line_df.withColumn(
        "number", F.explode(F.sequence(F.lit(1).cast("long"), F.lit(90_000)))
    )
    row_number = F.col("number")
    order_lines_df = numbered_df.withColumns(
        {
            "order_id": F.greatest(row_number, F.lit(30_000)),
            "member_id": F.when(
                (row_number <= 30_000) | (row_number % 4 > 0), row_number
            ),
        }
    )
    with override_settings(
        spark,
        {
            **MART_SETTINGS,
            **NO_AUTO_BROADCAST_CONF,
            "spark.tillmart.hotKeyRows": "1000",
        },
    ):
        plan = get_query_plan(build_mart({**tables, "order_lines": order_lines_df}))
    shuffle_keys = get_shuffle_keys(plan, "store_name")
    assert shuffle_keys and "member_id" not in shuffle_keys


def test_larger_lookups_do_not_shuffle_order_lines_by_store(spark, tmp_path):
    """The planner estimates the join of two small lookup tables as the product of their sizes."""
    stores = [
        {
            "store_id": store_id,
            "city": f"city {store_id % 900}",
            "city_en": f"{store_id**3}",
        }
        for store_id in range(5000)
    ]
    cities = [
        {
            "city": f"city {city_id}",
            "maturity": f"{city_id**3}",
            "city_tier": f"{city_id**3}",
        }
        for city_id in range(900)
    ]
    data_dir = write_tables(
        tmp_path,
        order_lines=LINES,
        stores=stores,
        city_maturity=cities,
        city_tiers=cities,
    )
    with override_settings(spark, NO_AUTO_BROADCAST_CONF):
        result_dfs = build_mart(read_tables(spark, data_dir)), views.sale_geography(
            spark, data_dir
        )
        for df in (*result_dfs, reports.top_skus_by_city_tier(spark, data_dir)):
            assert "store_id" not in get_shuffle_keys(get_query_plan(df), "sku_id")


def test_string_ids_require_convert_ids_and_produce_same_mart(
    spark, scenario, mart, tmp_path
):
    tables = read_tables(spark, scenario)
    padded_id_tables = {
        **tables,
        "members": tables["members"].withColumn(
            "member_id", F.expr("' 00' || member_id")
        ),
    }
    with pytest.raises(SchemaError, match="member_id is string"):
        plans.sales_mart(spark, padded_id_tables, str(tmp_path))
    assert set(
        plans.sales_mart(
            spark, padded_id_tables, str(tmp_path), convert_ids=True
        ).collect()
    ) == set(mart.collect())


def test_large_campaign_calendar_keeps_generated_methods_within_jit_limit(
    spark, scenario
):
    """The JVM interprets methods larger than 8,000 bytes instead of JIT-compiling them."""
    months = [(year, month) for year in range(2021, 2031) for month in range(1, 13)]
    rules = Rules(
        campaigns=tuple(
            Campaign("PAYDAY", date(*month, 1), date(*month, 5)) for month in months
        )
    )
    with override_settings(
        spark, {**MART_SETTINGS, "spark.sql.adaptive.enabled": "false"}
    ):
        codegen_output = get_query_plan(
            build_mart(read_tables(spark, scenario), rules=rules), "codegen"
        )
    assert max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", codegen_output))) <= 8000
