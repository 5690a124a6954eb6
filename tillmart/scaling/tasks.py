"""Scale a job's task count with its input size so that the data per task stays constant."""

from contextlib import AbstractContextManager, nullcontext
from functools import reduce
from math import ceil

from pyspark.sql import DataFrame

from tillmart.scaling.lookups import get_input_sizes
from tillmart.session import override_settings, shuffle_partitions

# Target on-disk input bytes per post-shuffle task. The data expands 50x in sorts and hash tables.
TASK_BYTES_SETTING = "spark.tillmart.taskBytes"
DEFAULT_TASK_BYTES = 8 * 1024 * 1024

# Shuffle block count grows quadratically with task count. Only the session's own settings can exceed this cap.
MAX_TASKS = 10_000

# Unlike a sort, a join's hash table cannot spill, so the build side is limited to this many rows per partition.
HASHED_ROWS_SETTING = "spark.tillmart.hashedRows"
DEFAULT_HASHED_ROWS = 1_000_000

# Sentinel that Spark reports when an input's size is unknown.
_UNKNOWN_SIZE = 2**63 - 1


def task_count(*tables: DataFrame) -> int:
    """Return the task count for the input size of ``tables``, with at least one task per core."""
    return max(_get_default_parallelism(tables[0]), _compute_task_sizing(*tables)[0])


def sized_tasks(*tables: DataFrame) -> AbstractContextManager:
    """Return a context manager that sizes scan and shuffle partitions from the input size of ``tables``.

    By default, Spark uses a fixed number of partitions and coalesces them by compressed size,
    so sorts and hash tables grow with the input until they spill. Only actions inside the block are affected.
    """
    spark, (num_tasks, task_bytes) = tables[0].sparkSession, _compute_task_sizing(
        *tables
    )
    if num_tasks <= min(_get_default_parallelism(tables[0]), shuffle_partitions(spark)):
        return nullcontext()
    overrides = {
        "spark.sql.shuffle.partitions": max(num_tasks, shuffle_partitions(spark)),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": task_bytes,
        "spark.sql.files.maxPartitionBytes": 2 * task_bytes,
        "spark.sql.files.maxPartitionNum": max(MAX_TASKS, shuffle_partitions(spark)),
    }
    return override_settings(
        spark, {name: str(value) for name, value in overrides.items()}
    )


def fits_hash_joins(*tables: DataFrame) -> bool:
    """Return whether a per-key aggregate of ``tables`` is small enough for a shuffle hash join's build side.

    Uses row counts rather than file sizes, since repeated values compress to almost nothing on disk.
    """
    spark = tables[0].sparkSession
    max_rows = int(spark.conf.get(HASHED_ROWS_SETTING, str(DEFAULT_HASHED_ROWS)))
    return reduce(
        DataFrame.union, (df.select() for df in tables)
    ).count() <= max_rows * shuffle_partitions(spark)


def hint_hash_join_if(use_hash_join: bool, build_df: DataFrame) -> DataFrame:
    """Add a shuffle hash join hint if ``use_hash_join`` is set, which avoids sorting the other side."""
    return build_df.hint("shuffle_hash") if use_hash_join else build_df


def _compute_task_sizing(*tables: DataFrame) -> tuple[int, int]:
    """Return the task count for the input and the target bytes per task."""
    task_bytes = int(
        tables[0].sparkSession.conf.get(TASK_BYTES_SETTING, str(DEFAULT_TASK_BYTES))
    )
    input_bytes = sum(
        size for df in tables for size in get_input_sizes(df) if size < _UNKNOWN_SIZE
    )
    return min(ceil(input_bytes / task_bytes), MAX_TASKS), task_bytes


def _get_default_parallelism(df: DataFrame) -> int:
    return df.sparkSession.sparkContext.defaultParallelism
