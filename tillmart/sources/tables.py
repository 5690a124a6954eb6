"""Read source tables and validate them against their declared schemas."""

from collections.abc import Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from tillmart.sources.ids import with_normalized_ids
from tillmart.sources.schemas import SCHEMAS, SchemaError, check_schema

# A folder containing ``<table>.parquet``, or a mapping from table name to DataFrame or catalog name.
Source = str | Mapping[str, DataFrame | str]


def catalog_source(database: str) -> Source:
    """Return a ``Source`` that maps each table to ``<database>.<table>`` in the catalog."""
    return {table: f"{database}.{table}" for table in SCHEMAS}


def read_table(
    spark: SparkSession, source: Source, table: str, convert_ids: bool = False
) -> DataFrame:
    """Read the declared columns of a table, or raise ``SchemaError`` before any row is read.

    The stored schema is validated against the declared one rather than overridden by it, since Spark
    would fill a missing column with nulls and every order line would silently get a default label. IDs
    stored as strings or narrower integers are also rejected, unless ``convert_ids`` is set.
    """
    try:
        df = _load_source_table(spark, source, table)
        actual_schema = df.schema
    except (KeyError, AnalysisException) as error:
        raise SchemaError(f"table {table} is missing or unreadable") from error
    df = with_normalized_ids(table, df) if convert_ids else df
    check_schema(table, df.schema)
    expected_cols = SCHEMAS[table].names
    return df if actual_schema.names == expected_cols else df.select(*expected_cols)


def read_tables(
    spark: SparkSession, source: Source, convert_ids: bool = False
) -> dict[str, DataFrame]:
    """Read and validate all eight tables. The result is itself a ``Source``."""
    return {table: read_table(spark, source, table, convert_ids) for table in SCHEMAS}


def _load_source_table(spark: SparkSession, source: Source, table: str) -> DataFrame:
    if not isinstance(source, Mapping):
        return spark.read.parquet(f"{source}/{table}.parquet")
    df_or_name = source[table]
    return spark.table(df_or_name) if isinstance(df_or_name, str) else df_or_name
