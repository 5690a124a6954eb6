"""DataFrame utilities shared by the corpus operators."""

from collections.abc import Callable, Mapping
from uuid import uuid4

import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from tillmart.scaling.skew import Skew, broadcast_or_salted_join
from tillmart.session import filter_unset_settings, override_settings
from tillmart.sources import materialize

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Upstream shuffle files are no longer needed once a DataFrame is materialized.
_MATERIALIZE_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
}

# Lower Spark's 64 MB default: a worker holds several copies of its batch, and a task may have two workers.
_ARROW_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": "4m"}


def text_or_empty(column_name: str = "text") -> Column:
    return F.coalesce(F.col(column_name).cast("string"), F.lit(""))


def text_digest() -> Column:
    """Return a 128-bit hash of ``text``. Unlike an id, it is never null and is effectively collision-free."""
    return F.unhex(F.substring(F.sha2(text_or_empty(), 256), 1, 32))


def evaluate_once(expr: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``expr`` once per row, however often ``func`` references it, including inside lambdas."""
    return F.transform(F.array(expr), func)[0]


def stored(df: DataFrame) -> DataFrame:
    """Materialize ``df`` to shared storage so it survives executor loss, and clean up its shuffle files."""
    with override_settings(df.sparkSession, _MATERIALIZE_CONF):
        return materialize(df)


def joined(
    df: DataFrame,
    lookup_df: DataFrame,
    on: str,
    how: str = "inner",
    *,
    nulls_match: bool = False,
) -> DataFrame:
    """Join a materialized table, broadcasting it if its measured size allows or else shuffling with hot keys salted."""
    return broadcast_or_salted_join(
        df, lookup_df, Skew(df), on, how, nulls_match=nulls_match
    )


def with_derived_columns(
    df: DataFrame,
    expr: Column,
    derive_columns: Callable[[Column], Mapping[str, Column]],
) -> DataFrame:
    """Add columns derived from one expensive ``expr``, using a unique temporary column to avoid name collisions."""
    temp_name = f"_{uuid4().hex}"
    return (
        df.withColumn(temp_name, expr)
        .withColumns(dict(derive_columns(F.col(temp_name))))
        .drop(temp_name)
    )


def with_lookup_columns(
    df: DataFrame,
    join_key: Column,
    lookup_df: DataFrame,
    derive_columns: Callable[[Column], Mapping[str, Column]],
) -> DataFrame:
    """Add columns derived from the row of the materialized ``lookup_df`` whose first column equals ``join_key``.

    ``derive_columns`` receives the matching row as a struct, or null if there is no match. The join is null-safe.
    Both sides are wrapped in structs for the join to avoid column name collisions.
    """
    temp_name = f"_{uuid4().hex}"
    key_name, *value_names = lookup_df.columns
    left_df = df.select(join_key.alias("key"), F.struct("*").alias("row"))
    right_df = lookup_df.select(
        F.col(key_name).alias("key"), F.struct(*value_names).alias(temp_name)
    )
    joined_df = joined(left_df, right_df, "key", "left", nulls_match=True).select(
        "row.*", temp_name
    )
    return joined_df.withColumns(dict(derive_columns(F.col(temp_name)))).drop(temp_name)


def bounded_sample(df: DataFrame, limit: int) -> DataFrame:
    """Sample up to ``limit`` distinct rows by hash, so the result is independent of partitioning."""
    hashed_df = df.select(
        F.xxhash64(F.struct("*")).alias("draw"), F.struct("*").alias("row")
    )
    max_hash = (
        hashed_df.select("draw")
        .distinct()
        .orderBy("draw")
        .limit(limit)
        .agg(F.max("draw"))
        .first()[0]
    )
    return (
        hashed_df.filter(F.col("draw") <= F.lit(max_hash))
        .dropDuplicates(["draw"])
        .select("row.*")
    )


def make_arrow_udf(
    func: Callable[..., pa.Array], return_type: DataType | str
) -> Callable[..., Column]:
    """Wrap ``func`` in a vectorized UDF that operates on Arrow arrays.

    The UDF is marked non-deterministic only to stop the optimizer from evaluating it twice per row.
    Also sets a small Arrow batch size limit on the session, unless one is already configured.
    """
    spark = SparkSession.active()
    for name, value in filter_unset_settings(spark, _ARROW_BATCH_CONF).items():
        spark.conf.set(name, value)
    return F.arrow_udf(lambda *arrays: func(*arrays), return_type).asNondeterministic()


def broadcast_model(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast a model of bounded size, using cloudpickle to include its class definition."""
    return spark.sparkContext.broadcast(_CloudpickleWrapper(model))


class _CloudpickleWrapper:
    def __init__(self, value: object) -> None:
        self._pickled = cloudpickle.dumps(value)

    def __reduce__(self) -> tuple:
        return cloudpickle.loads, (self._pickled,)
