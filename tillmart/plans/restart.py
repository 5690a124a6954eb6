"""Recovery drill: inject a write failure into a refresh and report what readers of the mart see."""

from collections.abc import Sequence
from contextlib import suppress
from datetime import datetime

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillmart.functions.measures import to_money_total
from tillmart.plans.late_merge import as_known_at
from tillmart.plans.mart import build_mart, publish_mart, rebuild_mart
from tillmart.rules import DEFAULT_RULES, DEFAULT_RUN_TIME, Rules
from tillmart.scaling.tasks import sized_tasks
from tillmart.sources import (
    PublishedTable,
    Source,
    materialize,
    open_target,
    read_tables,
)

DEFAULT_FIRST_RUN_TIME = datetime(2025, 1, 1)

_ROWS_BEFORE_FAILURE = 1000
_INJECTED_FAILURE_MESSAGE = "refresh stopped by the recovery drill"

# monotonically_increasing_id() stores the row index within the partition in the lower 33 bits.
_IDS_PER_TASK = 2**33


class InjectedWriteError(RuntimeError):
    """Raised when the recovery drill deliberately fails a write."""


class FaultInjectingTable(PublishedTable):
    """A table whose writes always fail: once a task exceeds ``_ROWS_BEFORE_FAILURE`` rows, or else at the end."""

    def write_folder(self, df: DataFrame, partition_by: Sequence[str] = ()) -> str:
        partition_row_index = F.monotonically_increasing_id().bitwiseAND(
            _IDS_PER_TASK - 1
        )
        row_limit_guard = F.assert_true(
            partition_row_index < _ROWS_BEFORE_FAILURE, _INJECTED_FAILURE_MESSAGE
        ).isNull()
        try:
            super().write_folder(df.filter(row_limit_guard), partition_by)
        except (PySparkException, Py4JJavaError) as error:
            if _INJECTED_FAILURE_MESSAGE not in str(error):
                raise
        raise InjectedWriteError(_INJECTED_FAILURE_MESSAGE)


def sales_mart_restart(
    spark: SparkSession,
    source: Source,
    first_run_time: datetime = DEFAULT_FIRST_RUN_TIME,
    run_time: datetime = DEFAULT_RUN_TIME,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Publish a mart, fail its refresh mid-write, retry it, and return the metrics visible after each stage.

    The drill uses a dedicated table in the shared directory. On storage that publishes atomically,
    the 'stopped' metrics match 'first', and the 'restarted' metrics match an uninterrupted run.
    """
    tables = read_tables(spark, source)
    table = open_target(spark, None, "sales_mart_drill")

    rebuild_mart(table, as_known_at(tables, first_run_time), first_run_time, rules)
    initial_metrics = _snapshot_metrics(table, "first")

    with sized_tasks(*tables.values()):
        refreshed_mart = build_mart(tables, run_time, rules)
        with suppress(InjectedWriteError):
            publish_mart(refreshed_mart, FaultInjectingTable(spark, table.folder.path))
        post_failure_metrics = _snapshot_metrics(table, "stopped")

        publish_mart(refreshed_mart, table)
    return initial_metrics.unionByName(post_failure_metrics).unionByName(
        _snapshot_metrics(table, "restarted")
    )


def _snapshot_metrics(table: PublishedTable, stage: str) -> DataFrame:
    """Materialize the table's current summary metrics before the next stage can modify it."""
    return materialize(
        table.read()
        .groupBy(F.lit(stage).alias("stage"), "batch_date", "cal_year")
        .agg(
            F.count("*").alias("mart_rows"),
            F.count_if(F.col("purchase_type_lifetime") == "lifetime_initial").alias(
                "initial_rows"
            ),
            to_money_total(F.sum("list_amount")).alias("list_amount"),
        )
    )
