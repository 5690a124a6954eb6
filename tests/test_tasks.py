"""Tests that task counts scale with input size, regardless of the session's shuffle partition setting."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from pathlib import Path
from uuid import uuid4

import pytest

from tests.support import assert_matches_definition
from tillmart import plans, reports
from tillmart.scaling.tasks import (
    MAX_TASKS,
    TASK_BYTES_SETTING,
    sized_tasks,
    task_count,
)
from tillmart.session import override_settings, shuffle_partitions
from tillmart.sources import PublishedTable, read_table
from tillmart.sources.ids import count_id_variants


def get_order_lines_file_size(folder: str) -> int:
    return Path(folder, "order_lines.parquet").stat().st_size


@pytest.fixture
def dealt_by_size(spark, odd_data) -> Callable:
    """Return a context manager that checks that work is partitioned by input size.

    It lowers the bytes per task so the order lines need more tasks than there are cores, then
    asserts that some stage used at least that many.
    """
    sc, job_group = spark.sparkContext, uuid4().hex
    min_tasks = max(sc.defaultParallelism, shuffle_partitions(spark)) + 32
    small_task_settings = {
        TASK_BYTES_SETTING: str(get_order_lines_file_size(odd_data) // min_tasks),
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.files.openCostInBytes": "0",
    }

    @contextmanager
    def assert_min_tasks():
        sc.setLocalProperty("spark.jobGroup.id", job_group)
        try:
            with override_settings(spark, small_task_settings):
                yield
        finally:
            sc.setLocalProperty("spark.jobGroup.id", None)
        tracker = sc.statusTracker()
        jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
        stages = filter(
            None,
            (
                tracker.getStageInfo(stage_id)
                for job in jobs
                for stage_id in job.stageIds
            ),
        )
        assert max(stage.numTasks for stage in stages) >= min_tasks

    return assert_min_tasks


def test_sized_tasks_scales_with_input_and_restores_session_settings(spark, odd_data):
    lines_df = read_table(spark, odd_data, "order_lines")
    original_partitions = shuffle_partitions(spark)
    min_copies = max(spark.sparkContext.defaultParallelism, original_partitions) + 1
    with override_settings(
        spark, {TASK_BYTES_SETTING: str(get_order_lines_file_size(odd_data))}
    ):
        for num_copies in (min_copies, 3 * min_copies):
            with sized_tasks(*[lines_df] * num_copies):
                assert shuffle_partitions(spark) == num_copies
    assert shuffle_partitions(spark) == original_partitions
    with override_settings(spark, {TASK_BYTES_SETTING: "1"}):
        assert task_count(*[lines_df] * 10) == MAX_TASKS


def test_input_of_unknown_size_gets_one_task_per_core(spark):
    df = spark.createDataFrame(spark.sparkContext.parallelize([(1,)]), "id long")
    assert task_count(df) == spark.sparkContext.defaultParallelism


def test_product_mix_cube_scales_partitions_with_input(spark, odd_data, dealt_by_size):
    with dealt_by_size():
        assert_matches_definition(
            reports.product_mix_cube(spark, odd_data), odd_data, "product_mix_cube"
        )


def test_sku_role_scorecard_scales_partitions_with_input(
    spark, odd_data, dealt_by_size
):
    with dealt_by_size():
        assert_matches_definition(
            reports.sku_role_scorecard(spark, odd_data), odd_data, "sku_role_scorecard"
        )


def test_geography_rollup_scales_partitions_with_input(spark, odd_data, dealt_by_size):
    with dealt_by_size():
        assert_matches_definition(
            reports.geography_rollup(spark, odd_data), odd_data, "geography_rollup"
        )


def test_count_id_variants_scales_partitions_with_input(spark, odd_data, dealt_by_size):
    lines_df = read_table(spark, odd_data, "order_lines")
    with dealt_by_size():
        variant_counts = count_id_variants({"order_lines": lines_df}).collect()
    assert sum(row.row_count for row in variant_counts) == 4 * lines_df.count()
    assert all(row.spellings == (row.id_value is not None) for row in variant_counts)


@pytest.fixture
def partitions_at_each_write(spark, odd_data, monkeypatch) -> Iterator[list[int]]:
    """Record how many shuffle partitions each table write uses above the session default.

    The bytes per task are set so the order lines need one more partition than the default.
    """
    extra_partitions = []
    default_partitions = shuffle_partitions(spark)
    original_write = PublishedTable.write_folder

    def record_partitions(table, *args):
        extra_partitions.append(shuffle_partitions(spark) - default_partitions)
        return original_write(table, *args)

    monkeypatch.setattr(PublishedTable, "write_folder", record_partitions)
    with override_settings(
        spark,
        {
            TASK_BYTES_SETTING: str(
                get_order_lines_file_size(odd_data) // (default_partitions + 1)
            )
        },
    ):
        yield extra_partitions


def test_sales_mart_restart_scales_partitions_on_every_run(
    spark, odd_data, partitions_at_each_write
):
    assert_matches_definition(
        plans.sales_mart_restart(spark, odd_data), odd_data, "sales_mart_restart"
    )
    assert len(partitions_at_each_write) == 3 and min(partitions_at_each_write) > 0


def test_named_mart_table_scales_partitions_on_refresh_and_merge(
    spark, odd_data, partitions_at_each_write
):
    assert_matches_definition(
        plans.named_mart_table(spark, odd_data), odd_data, "named_mart_table"
    )
    assert len(partitions_at_each_write) == 3 and min(partitions_at_each_write) > 0
