"""Lookup joins with broadcast size checks and Bloom filtering."""

from collections import deque
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    IntegralType,
    StringType,
    StructType,
)

BROADCAST_BYTES_SETTING = "spark.tillmart.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 32 * 1024 * 1024

# Fixed in-memory size of each field in a row. Strings, arrays and structs add a variable-length payload.
_SLOT_BYTES = 8

# On-disk and in-memory sizes of recently measured tables, cached because a job may join a lookup several times.
_size_cache: deque[tuple[DataFrame, int, int]] = deque(maxlen=32)


def fits_broadcast(df: DataFrame) -> bool:
    """Check whether a table is within the broadcast threshold both on disk and in memory.

    The on-disk size rules out large tables without running a Spark job. Repeated values compress
    to almost nothing on disk, so the in-memory size of a table that passes is also measured.
    """
    disk_bytes = _estimate_disk_bytes(df)
    threshold = _get_broadcast_threshold(df)
    return (
        disk_bytes <= threshold and _measure_memory_bytes(df, disk_bytes) <= threshold
    )


def disable_auto_broadcast(df: DataFrame) -> DataFrame:
    """Prevent Spark from auto-broadcasting a table that is small on disk but failed ``fits_broadcast``."""
    return (
        df.hint("merge")
        if _estimate_disk_bytes(df) <= _get_broadcast_threshold(df)
        else df
    )


def join_lookup(
    df: DataFrame, lookup_df: DataFrame, on: str | list[str], how: str = "left"
) -> DataFrame:
    """Join a lookup table that is expected to be small, such as the catalog or the store list.

    The lookup is broadcast if it fits. Otherwise this uses a shuffle join with adaptive skew handling.
    """
    return df.join(
        (
            F.broadcast(lookup_df)
            if fits_broadcast(lookup_df)
            else disable_auto_broadcast(lookup_df)
        ),
        on,
        how,
    )


def split_by_bloom_filter(
    df: DataFrame, keys_df: DataFrame, on: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``df``, without shuffling it, into possible matches and definite non-matches against ``keys_df``.

    Intended for key sets too large to broadcast: each key sets one bit in a Bloom filter sized to
    fit the broadcast threshold. Possible matches still need an exact join. More keys raise the
    false positive rate but never cause false negatives.
    """
    if not supports_bloom_filter(df, keys_df, on):
        return df, df.limit(0)
    word_index, bit_mask = map(F.expr, bloom_filter_position_sql(df, on))
    bloom_filter = keys_df.groupBy(word_index.alias("_word")).agg(
        F.bit_or(bit_mask).alias("_bits")
    )
    joined = df.withColumn("_word", word_index).join(
        F.broadcast(bloom_filter), "_word", "left"
    )
    might_match = F.coalesce("_bits", F.lit(0)).bitwiseAND(bit_mask) != 0
    return joined.filter(might_match).drop(*bloom_filter.columns), joined.filter(
        ~might_match
    ).drop(*bloom_filter.columns)


def supports_bloom_filter(df: DataFrame, keys_df: DataFrame, on: Sequence[str]) -> bool:
    """Check whether each join key has the same integral type on both sides.

    Other values, such as collated strings, can compare equal but hash differently.
    """
    key_types = [
        (df.schema[name].dataType, keys_df.schema[name].dataType) for name in on
    ]
    return all(
        left_type == right_type and isinstance(left_type, IntegralType)
        for left_type, right_type in key_types
    )


def bloom_filter_position_sql(df: DataFrame, on: Sequence[str]) -> tuple[str, str]:
    """Return the word index and bit mask expressions used by ``split_by_bloom_filter``.

    They are SQL strings so that they can also be used in a view definition.
    """
    hash_sql = f"xxhash64({', '.join(f'`{name}`' for name in on)})"
    num_words = max(1, _get_broadcast_threshold(df) // (4 * _SLOT_BYTES))
    return (
        f"pmod(shiftright({hash_sql}, 6), {num_words})",
        f"shiftleft(1L, int({hash_sql} & 63))",
    )


def get_input_sizes(df: DataFrame) -> list[int]:
    """Return the stored size in bytes of each table that ``df`` reads, without running a Spark job."""
    leaves = _get_optimized_plan(df).collectLeaves()
    return [_estimate_plan_bytes(leaves.apply(index)) for index in range(leaves.size())]


def _get_optimized_plan(df: DataFrame):
    return df._jdf.queryExecution().optimizedPlan()


def _estimate_plan_bytes(plan) -> int:
    return int(str(plan.stats().sizeInBytes()))


def _get_broadcast_threshold(df: DataFrame) -> int:
    return int(
        df.sparkSession.conf.get(BROADCAST_BYTES_SETTING, str(DEFAULT_BROADCAST_BYTES))
    )


def _estimate_disk_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, capped at the total input size.

    The cap is needed because Spark estimates a join's size as the product of its input sizes.
    """
    return min(_estimate_plan_bytes(_get_optimized_plan(df)), sum(get_input_sizes(df)))


def _measure_memory_bytes(df: DataFrame, disk_bytes: int) -> int:
    for cached_df, cached_disk_bytes, memory_bytes in tuple(_size_cache):
        if cached_disk_bytes == disk_bytes and df.sameSemantics(cached_df):
            return memory_bytes
    memory_bytes = (
        df.agg(F.sum(_estimate_value_bytes(F.struct("*"), df.schema))).collect()[0][0]
        or 0
    )
    _size_cache.appendleft((df, disk_bytes, memory_bytes))
    return memory_bytes


def _estimate_value_bytes(value: Column, data_type: DataType) -> Column:
    zero = F.lit(0).cast("long")
    if isinstance(data_type, StringType | BinaryType):
        payload_bytes = F.octet_length(value)
    elif isinstance(data_type, ArrayType):
        payload_bytes = F.aggregate(
            value,
            zero,
            lambda acc, item: acc + _estimate_value_bytes(item, data_type.elementType),
        )
    elif isinstance(data_type, StructType):
        payload_bytes = sum(
            (
                _estimate_value_bytes(value[field.name], field.dataType)
                for field in data_type
            ),
            zero,
        )
    else:
        return F.lit(_SLOT_BYTES)
    return _SLOT_BYTES + F.coalesce(payload_bytes, zero)
