"""Tests for schema validation on read and for atomic table publishing."""

import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import collect_by_key, make_order_line, get_query_plan, write_tables
from tillmart import quality
from tillmart.session import override_settings
from tillmart.sources import (
    SCHEMAS,
    PublishedTable,
    SchemaError,
    catalog_source,
    materialize,
    read_table,
)
from tillmart.sources.published import APPENDS_PER_COMPACTION, MAX_UPSERT_FOLDERS


def make_key_value_df(spark: SparkSession, values: str) -> DataFrame:
    return spark.sql(f"SELECT int(k) AS k, v FROM VALUES {values} AS rows(k, v)")


@pytest.fixture
def table(spark, tmp_path) -> PublishedTable:
    return PublishedTable(spark, str(tmp_path / "table"))


def test_schema_error_names_missing_table(spark, tmp_path):
    for source in (str(tmp_path), {}, catalog_source("nowhere")):
        with pytest.raises(SchemaError, match="table stores is missing"):
            read_table(spark, source, "stores")


def test_schema_error_lists_all_mismatches(spark, odd_data):
    members_df = read_table(spark, odd_data, "members")
    invalid_df = members_df.withColumn(
        "member_id", F.col("member_id").cast("string")
    ).drop("tier_code")
    with pytest.raises(
        SchemaError, match="member_id is string, not bigint; tier_code is missing"
    ):
        read_table(spark, {"members": invalid_df}, "members")


def test_convert_ids_preserves_precision(spark):
    raw_df = spark.sql(
        "SELECT explode(array(' +007 ', '-9223372036854775808', NULL)) AS sku_id, 'x' AS product_status"
    )
    converted_df = read_table(
        spark, {"assortment": raw_df}, "assortment", convert_ids=True
    )
    assert [row.sku_id for row in converted_df.collect()] == [7, -(2**63), None]


@pytest.mark.parametrize(
    "value",
    ["''", "'7.0'", "'1e3'", "'7\\n'", "'７'", "'9223372036854775808'", "double(7)"],
)
def test_convert_ids_rejects_invalid_integers(spark, value):
    raw_df = spark.sql(f"SELECT {value} AS sku_id, 'x' AS product_status")
    with pytest.raises(SchemaError, match="table assortment: sku_id"):
        read_table(spark, {"assortment": raw_df}, "assortment", convert_ids=True)


def test_read_table_ignores_extra_columns_and_column_order(spark, odd_data):
    stores_df = read_table(spark, odd_data, "stores")
    stores_df.select(
        F.lit(1).alias("floor"), *reversed(stores_df.columns)
    ).createOrReplaceTempView("shops")
    assert (
        read_table(spark, {"stores": "shops"}, "stores").columns
        == SCHEMAS["stores"].names
    )


def test_reader_keeps_its_snapshot_after_replace(spark, table):
    with pytest.raises(FileNotFoundError):
        table.read()
    table.replace(make_key_value_df(spark, "(1, 'old')"))
    snapshot_df = table.read()
    table.replace(
        make_key_value_df(spark, "(2, 'new'), (NULL, 'new')"), partition_by=["k"]
    )
    assert collect_by_key(snapshot_df, "k", "v") == {1: "old"}
    assert table.read().columns == ["k", "v"]
    assert collect_by_key(table.read(), "k", "v") == {2: "new", None: "new"}
    assert len(table.unused_folders()) == 1


def test_failed_write_is_not_published(spark, table):
    table.replace(make_key_value_df(spark, "(1, 'old')"))
    with pytest.raises(Exception, match="disk full"):
        table.replace(
            spark.range(10).withColumn(
                "v", F.when(F.col("id") == 9, F.raise_error("disk full")).cast("int")
            )
        )
    assert collect_by_key(table.read(), "k", "v") == {1: "old"}


def test_append_keeps_duplicate_rows(spark, table):
    for delivery in ("first", "second"):
        table.append(make_key_value_df(spark, "(1, 'a')"), delivery)
    assert (table.read().count(), table.current().delivery) == (2, "second")


def test_compaction_merges_small_appends_and_skips_large_ones(
    spark, table, monkeypatch
):
    monkeypatch.setattr("tillmart.sources.published.FOLDED_APPEND_BYTES", 100_000)
    table.append(spark.range(100_000).selectExpr("int(id) AS k", "hash(id) AS v"))
    (large_folder,) = table.current().folders
    for batch_id in range(APPENDS_PER_COMPACTION):
        table.append(make_key_value_df(spark, "(NULL, 1)"), f"batch {batch_id}")
    assert (
        table.current().folders[0] == large_folder and len(table.current().folders) == 2
    )
    assert table.current().delivery == f"batch {APPENDS_PER_COMPACTION - 1}"
    assert (table.read().count(), table.read().where("k IS NULL").count()) == (
        100_000 + APPENDS_PER_COMPACTION,
        APPENDS_PER_COMPACTION,
    )


def test_restore_republishes_earlier_version(spark, table):
    table.replace(make_key_value_df(spark, "(1, 'good')"), partition_by=["k"])
    table.replace(make_key_value_df(spark, "(2, 'bad')"))
    with pytest.raises(FileNotFoundError, match="no version 7"):
        table.restore(7)
    table.restore(1)
    assert (collect_by_key(table.read(), "k", "v"), table.current().number) == (
        {1: "good"},
        3,
    )


def test_restore_rejects_table_written_by_stream(spark, table):
    for delivery in ("first", "second"):
        table.append(make_key_value_df(spark, "(1, 'a')"), delivery)
    with pytest.raises(ValueError, match="kept by a stream"):
        table.restore(1)


def test_upsert_keeps_latest_row_per_key_before_and_after_compaction(spark, table):
    table.upsert(make_key_value_df(spark, "(NULL, -1), (100, -1)"), ["k"])
    expected = {100: -1}
    for batch_id in range(MAX_UPSERT_FOLDERS + 2):
        table.upsert(
            make_key_value_df(
                spark, f"(NULL, {batch_id}), ({batch_id % 5}, {batch_id})"
            ),
            ["k"],
        )
        expected |= {None: batch_id, batch_id % 5: batch_id}
        if batch_id in (2, MAX_UPSERT_FOLDERS + 1):
            assert collect_by_key(table.read(), "k", "v") == expected
    assert len(table.current().folders) == 3


def test_small_upserts_never_rewrite_a_large_table(spark, table):
    table.upsert(
        spark.range(100_000).selectExpr("int(id) AS k", "hash(id) AS v"), ["k"]
    )
    (large_folder,) = table.current().folders
    for batch_id in range(MAX_UPSERT_FOLDERS + 1):
        table.upsert(make_key_value_df(spark, f"({batch_id % 2}, {batch_id})"), ["k"])
    assert (
        table.current().folders[0] == large_folder and len(table.current().folders) == 3
    )
    assert table.read().count() == 100_000
    assert collect_by_key(table.read().where("k < 2"), "k", "v") == {
        0: MAX_UPSERT_FOLDERS,
        1: MAX_UPSERT_FOLDERS - 1,
    }


def test_expose_as_creates_catalog_view(spark, table):
    table.replace(make_key_value_df(spark, "(1, 'a'), (2, 'b')"), partition_by=["k"])
    table.expose_as("published_pairs")
    assert sorted(spark.sql("SELECT * FROM published_pairs").collect()) == [
        (1, "a"),
        (2, "b"),
    ]


def test_catalog_view_reflects_every_write_and_reads_no_replaced_files(spark, tmp_path):
    table = PublishedTable(spark, str(tmp_path), "named_pairs")
    reader_session = spark.newSession()
    table.replace(make_key_value_df(spark, "(1, 'a')").limit(0), partition_by=["v"])
    assert reader_session.table("named_pairs").collect() == []
    table.replace(
        make_key_value_df(spark, "(1, 'a'), (1, 'b'), (2, 'a'), (NULL, 'a')"),
        partition_by=["v"],
    )
    for values in ("(1, 'c'), (NULL, 'c')", "(1, 'd'), (1, 'd')"):
        table.upsert(make_key_value_df(spark, values), ["k"])
    for df in (table.read(), reader_session.table("named_pairs")):
        assert sorted(df.collect(), key=str) == [
            (1, "d"),
            (1, "d"),
            (2, "a"),
            (None, "c"),
        ]
    (replaced_folder,) = table.unused_folders()
    assert replaced_folder not in get_query_plan(reader_session.table("named_pairs"))
    table.restore(2)
    assert reader_session.table("named_pairs").count() == 4


@pytest.mark.parametrize(
    ("key_type", "limit", "join", "sifted"),
    [
        ("int", 10**6, "BroadcastHashJoin", False),
        ("int", 64, "SortMergeJoin", True),
        ("string", 64, "SortMergeJoin", False),
    ],
)
def test_catalog_view_picks_anti_join_strategy_from_measured_key_size(
    spark, tmp_path, key_type, limit, join, sifted
):
    """The reader's broadcast threshold favours the opposite join. Many keys collide in a two-word bitmap filter."""

    def make_range_df(num_rows: int, value: str) -> DataFrame:
        return spark.range(num_rows).selectExpr(
            f"{key_type}(nullif(id, 0)) AS k", f"'{value}' AS v"
        )

    table = PublishedTable(spark, str(tmp_path), f"sized_pairs_{key_type}")
    reader_session = spark.newSession()
    reader_session.conf.set(
        "spark.sql.autoBroadcastJoinThreshold",
        "-1" if join == "BroadcastHashJoin" else "1g",
    )
    with override_settings(spark, {"spark.tillmart.broadcastBytes": str(limit)}):
        table.replace(make_range_df(500, "old"), partition_by=["v"])
        table.upsert(make_range_df(50, "new"), ["k"])
    view_df = reader_session.table(table.catalog_name)
    plan = get_query_plan(view_df, "simple")
    assert [join in node for node in plan.splitlines() if "LeftAnti" in node] == [True]
    assert ("bit_or" in plan) == sifted
    assert collect_by_key(
        view_df.withColumn("k", F.col("k").cast("int")), "k", "v"
    ) == {key or None: "new" if key < 50 else "old" for key in range(500)}


def test_materialize_writes_to_configured_checkpoint_dir(spark, tmp_path):
    with override_settings(
        spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
    ):
        with override_settings(spark, {"spark.checkpoint.dir": str(tmp_path)}):
            materialized_df = materialize(spark.range(3))
    assert materialized_df.count() == 3
    assert all(str(tmp_path) in path for path in materialized_df.inputFiles())


def test_validation_publishes_invalid_lines_with_all_columns(spark, table, tmp_path):
    rows = [
        make_order_line(1, None, 1, "2024-05-01"),
        *[make_order_line(2, 1, None, "2024-05-01", cal_month=4, store_name="Main")]
        * 2,
    ]
    quality.order_lines_validation(
        spark, write_tables(tmp_path, order_lines=rows), table.folder.path
    )
    invalid_df = table.read()
    assert invalid_df.columns == [*SCHEMAS["order_lines"].names, "problems"]
    assert (
        invalid_df.select("store_name", "problems").collect()
        == [("Main", "missing_key,calendar_mismatch,repeated")] * 2
    )


def test_read_skips_shuffle_for_rows_that_cannot_match_upsert_keys(spark, table):
    """The upsert keys exceed the broadcast limit. Rows that are not shuffled stay in a single partition."""
    df = spark.range(20_000, numPartitions=1).withColumn("replaced", F.lit(False))
    table.replace(df)
    table.upsert(df.where("id % 100 = 0").withColumn("replaced", F.lit(True)), ["id"])
    no_broadcast_settings = {
        "spark.tillmart.broadcastBytes": "3000",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with override_settings(spark, no_broadcast_settings):
        result_pdf = table.read().withColumn("task", F.spark_partition_id()).toPandas()
    assert sorted(zip(result_pdf.id, result_pdf.replaced)) == [
        (key, key % 100 == 0) for key in range(20_000)
    ]
    assert result_pdf.task.value_counts().max() > 18_000
