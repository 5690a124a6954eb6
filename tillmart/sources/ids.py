"""Strict normalization of source IDs stored as strings or narrower integer types."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StringType

from tillmart.scaling.tasks import sized_tasks
from tillmart.sources.schemas import ID, SCHEMAS, SchemaError
from tillmart.sources.workspace import materialize

_INTEGER_PATTERN = r"\A *[+-]?[0-9]+ *\z"


def with_normalized_ids(table: str, df: DataFrame) -> DataFrame:
    """Cast a source table's IDs to 64-bit integers, so that '007' and 7 match as join keys.

    Strings must be an optional sign and ASCII digits within the 64-bit range, ignoring surrounding spaces.
    All rows are validated eagerly, including those a job would filter out, and any invalid value raises a
    ``SchemaError``. Types that may have lost precision, such as doubles, are left to schema validation.
    """
    dtypes = {field.name: field.dataType for field in df.schema}
    castable_cols = [
        name
        for name in _id_columns(table)
        if isinstance(dtypes.get(name), StringType | IntegralType)
    ]
    if string_cols := [
        name for name in castable_cols if isinstance(dtypes[name], StringType)
    ]:
        raw_ids = df.unpivot([], string_cols, "name", "value").filter(
            "value IS NOT NULL"
        )
        for name, value in raw_ids.filter(
            ~F.col("value").rlike(_INTEGER_PATTERN) | _try_cast_id("value").isNull()
        ).take(1):
            raise SchemaError(
                f"table {table}: {name} holds {value!r}, which is not a 64-bit integer"
            )
    return df.withColumns({name: _try_cast_id(name) for name in castable_cols})


def count_id_variants(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count the rows and distinct raw representations (``spellings``) of each normalized ID in the raw tables.

    Nearly every ID becomes a hash table entry, so the grouping key is kept narrow: the table and column
    are encoded as an index, and the raw value is only included where it differs from the canonical form.
    """
    table_columns = [(table, name) for table in tables for name in _id_columns(table)]

    def build_id_struct(table: str, name: str) -> Column:
        if isinstance(tables[table].schema[name].dataType, IntegralType):
            raw_variant = F.lit(None).cast("string")
        else:
            raw_variant = F.nullif(
                F.col("stored")[name].cast("string"), F.col(name).cast("string")
            )
        column_index = F.lit(table_columns.index((table, name)))
        return F.struct(
            column_index.alias("place"),
            F.col(name).alias("id_value"),
            raw_variant.alias("spelling"),
        )

    def unpivot_ids(table: str, df: DataFrame) -> DataFrame:
        id_cols = _id_columns(table)
        normalized_df = with_normalized_ids(
            table, df.withColumn("stored", F.struct(*id_cols))
        )
        return normalized_df.select(
            F.inline(F.array(*(build_id_struct(table, name) for name in id_cols)))
        )

    table_name, id_column = (
        F.lit(list(names))[F.col("place")] for names in zip(*table_columns)
    )
    variant_counts = (
        reduce(
            DataFrame.union, (unpivot_ids(table, df) for table, df in tables.items())
        )
        .groupBy("place", "id_value", "spelling")
        .count()
        .groupBy("place", "id_value")
        .agg(F.sum("count").alias("row_count"), F.count("id_value").alias("spellings"))
        .select(
            table_name.alias("table_name"),
            id_column.alias("id_column"),
            "id_value",
            "row_count",
            "spellings",
        )
    )
    with sized_tasks(*tables.values()):
        return materialize(variant_counts)


def _id_columns(table: str) -> list[str]:
    return [field.name for field in SCHEMAS[table] if field.dataType == ID]


def _try_cast_id(name: str) -> Column:
    return F.col(name).try_cast(ID)
