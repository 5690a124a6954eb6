"""Key uniqueness and referential integrity checks for the lookup tables."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillmart.functions.conditions import all_not_null
from tillmart.functions.measures import to_money_total, zero_if_null
from tillmart.operators.sales import filter_reportable_lines
from tillmart.rules import DEFAULT_RULES, Rules
from tillmart.scaling.skew import Skew, broadcast_or_salted_join
from tillmart.sources import LOOKUP_TABLES, Source, read_table

# Maps each lookup table referenced by order lines to its foreign key column.
FOREIGN_KEYS = {
    "members": "member_id",
    "products": "sku_id",
    "assortment": "sku_id",
    "stores": "store_id",
}


def lookup_key_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Count the null, duplicate and conflicting keys in each lookup table.

    A duplicate key fans out the sales joined to it. A conflicting key, whose rows differ,
    also gives those sales inconsistent labels.
    """
    lookup_rows = reduce(
        DataFrame.union,
        (
            _normalize_lookup(read_table(spark, source, table), table)
            for table in LOOKUP_TABLES
        ),
    )
    key_counts = (
        lookup_rows.groupBy("table_name", "key", "content")
        .count()
        .groupBy("table_name", "key")
        .agg(F.sum("count").alias("rows"), F.count("*").alias("variants"))
    )
    # Add a placeholder row per table so empty tables still appear in the audit.
    placeholder_rows = spark.range(1, numPartitions=1).select(
        F.explode(F.lit(list(LOOKUP_TABLES))).alias("table_name")
    )
    has_key = all_not_null("key")
    return (
        key_counts.unionByName(placeholder_rows, allowMissingColumns=True)
        .groupBy("table_name")
        .agg(
            zero_if_null(F.sum("rows")).alias("row_count"),
            zero_if_null(F.sum(F.col("rows") - F.col("variants"))).alias(
                "surplus_rows"
            ),
            zero_if_null(F.sum(F.when(~has_key, F.col("rows")))).alias("null_key_rows"),
            F.count("key").alias("distinct_keys"),
            F.count_if(has_key & (F.col("rows") > 1)).alias("repeated_keys"),
            F.count_if(has_key & (F.col("variants") > 1)).alias("conflicting_keys"),
            zero_if_null(F.max(F.when(has_key, F.col("rows")))).alias(
                "max_rows_per_key"
            ),
        )
    )


def _normalize_lookup(df: DataFrame, table: str) -> DataFrame:
    """Convert a lookup table to a common schema, so all lookups can be audited in one pass."""
    key_column, *value_columns = (F.col(name).cast("string") for name in df.columns)
    return df.select(
        F.lit(table).alias("table_name"),
        key_column.alias("key"),
        F.array(*value_columns).alias("content"),
    )


def unmatched_keys(
    spark: SparkSession, source: Source, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """List the members, SKUs and stores that have reportable sales but no lookup row, with their sales totals."""
    order_lines = read_table(spark, source, "order_lines")
    skew = Skew(order_lines)
    lines = filter_reportable_lines(order_lines, rules)
    unmatched_key_columns = []
    for table, key in FOREIGN_KEYS.items():
        lookup_keys = (
            read_table(spark, source, table)
            .select(key)
            .distinct()
            .withColumn(f"in_{table}", F.lit(True))
        )
        lines = broadcast_or_salted_join(lines, lookup_keys, skew, key)
        unmatched_key_columns.append(
            F.when(~all_not_null(f"in_{table}"), F.col(key)).alias(table)
        )
    return (
        lines.unpivot(
            ["order_id", "list_amount", "txn_date"],
            unmatched_key_columns,
            "table_name",
            "missing_id",
        )
        .filter(all_not_null("missing_id"))
        .groupBy("table_name", "missing_id")
        .agg(
            F.count("*").alias("line_count"),
            F.count_distinct("order_id").alias("orders"),
            to_money_total(F.sum("list_amount")).alias("list_amount"),
            F.min("txn_date").alias("first_date"),
            F.max("txn_date").alias("last_date"),
        )
    )
