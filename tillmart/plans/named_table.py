"""Catalog drill: query the mart by name, as a dashboard would, across a refresh and a merge."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillmart.functions.measures import if_effective, to_money_total
from tillmart.plans.late_merge import (
    DEFAULT_DELIVERY_START,
    as_known_at,
    sales_mart_late_merge,
)
from tillmart.plans.mart import sales_mart
from tillmart.plans.restart import DEFAULT_FIRST_RUN_TIME
from tillmart.rules import DEFAULT_RULES, DEFAULT_RUN_TIME, Rules
from tillmart.sources import Source, materialize, open_target, read_tables


def named_mart_table(
    spark: SparkSession,
    source: Source,
    catalog_name: str = "sales_mart_drill",
    first_run_time: datetime = DEFAULT_FIRST_RUN_TIME,
    since: datetime = DEFAULT_DELIVERY_START,
    run_time: datetime = DEFAULT_RUN_TIME,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Publish, refresh and merge a mart under one catalog name, querying its metrics via SQL after each stage.

    Queries run in a separate session that resolves the mart by name and never refreshes it. The drill
    uses a dedicated table in the shared directory, so choose a ``catalog_name`` that no dashboard relies on.
    """
    tables = read_tables(spark, source)
    reader_session = spark.newSession()
    target = open_target(spark, None, "sales_mart_drill").folder.path

    def snapshot_metrics(stage: str) -> DataFrame:
        metrics = materialize(
            reader_session.sql("SELECT * FROM IDENTIFIER(?)", [catalog_name])
            .groupBy(F.lit(stage).alias("stage"), "batch_date", "cal_year")
            .agg(
                F.count("*").alias("mart_rows"),
                F.count_distinct(if_effective("member_id")).alias("buyers"),
                to_money_total(F.sum("list_amount")).alias("list_amount"),
            )
        )
        return spark.read.schema(metrics.schema).parquet(*metrics.inputFiles())

    sales_mart(
        spark,
        as_known_at(tables, first_run_time),
        target,
        first_run_time,
        rules,
        catalog_name,
    )
    initial_metrics = snapshot_metrics("first")
    sales_mart(spark, as_known_at(tables, since), target, run_time, rules, catalog_name)
    refreshed_metrics = snapshot_metrics("refreshed")
    sales_mart_late_merge(spark, tables, target, since, run_time, rules, catalog_name)
    return initial_metrics.union(refreshed_metrics).union(snapshot_metrics("merged"))
