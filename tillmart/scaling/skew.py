"""Hot key detection and data skew mitigation.

A house card, the null member id of guests or an abnormally large order can account for a third of
all order lines. Adaptive query execution does not split skewed partitions for a window, or for a
join whose other side comes directly from an aggregation, so such keys are handled here. The choice
of hot keys only affects where rows are processed, never the results.
"""

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillmart.scaling.lookups import fits_broadcast, disable_auto_broadcast
from tillmart.session import shuffle_partitions
from tillmart.sources import materialize

# Minimum row count for a hot key. Smaller keys are not worth salting.
HOT_KEY_ROWS_SETTING = "spark.tillmart.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 50_000

# Salt buckets per shuffle partition for a hot key. Using several evens out the partition sizes.
SPLITS_PER_PARTITION = 4

# The sampling fraction is chosen so that a key at the threshold is sampled about this many times.
SAMPLES_PER_HOT_KEY = 100

# The value xxhash64 returns for null.
_NULL_HASH = 42

Key = tuple[str, ...]
Transform = Callable[[DataFrame], DataFrame]

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class HotKeys:
    """The hot values of a key, stored as hashes so that nulls and all data types are handled uniformly."""

    key: Key
    hashes: tuple[int, ...] = ()
    pieces: int = 1

    def __bool__(self) -> bool:
        return bool(self.hashes)

    @property
    def salt(self) -> str:
        return "_salt_" + "_".join(self.key)

    def without_null(self) -> "HotKeys":
        """Return the hot keys that remain after rows with a null key are filtered out."""
        return replace(
            self,
            hashes=tuple(
                key_hash for key_hash in self.hashes if key_hash != _NULL_HASH
            ),
        )

    def matches(self) -> Column:
        return F.xxhash64(*self.key).isin(*self.hashes) if self else F.lit(False)

    def split(self, df: DataFrame, ordinary: Transform, hot: Transform) -> DataFrame:
        """Apply the skew-aware ``hot`` transform to hot-key rows and the cheaper ``ordinary`` to the rest, then union."""
        if not self:
            return ordinary(df)
        return ordinary(df.filter(~self.matches())).unionByName(
            hot(df.filter(self.matches()))
        )

    def salted(self, df: DataFrame, spread_by: Sequence[str] = ()) -> DataFrame:
        """Add the salt column, which is 0 unless the row's key is hot.

        The salt hashes the ``spread_by`` columns (by default the other id columns) with the input
        partition id, so that exact duplicates can also be distributed. Unlike a random salt, both
        inputs are stable across task retries.
        """
        if not self or self.salt in df.columns:
            return df
        other_id_cols = [
            name for name in df.columns if name.endswith("_id") and name not in self.key
        ]
        salt_value = F.pmod(
            F.hash(F.spark_partition_id(), *(spread_by or other_id_cols)),
            F.lit(self.pieces),
        )
        return df.withColumn(self.salt, F.when(self.matches(), salt_value).otherwise(0))

    def shuffled(self, df: DataFrame) -> DataFrame:
        """Salt and repartition ``df`` once so that subsequent joins on the key can reuse the shuffle."""
        return (
            self.salted(df).repartition(*self.key, self.salt)
            if self
            else df.repartition(*self.key)
        )

    def replicated(self, df: DataFrame) -> DataFrame:
        """Replicate each hot-key row once per salt value."""
        max_salt = F.when(self.matches(), self.pieces - 1).otherwise(0)
        return df.withColumn(self.salt, F.explode(F.sequence(F.lit(0), max_salt)))


class Skew:
    """Lazily detects and caches the hot keys of a DataFrame.

    All keys listed in ``expected`` are profiled together in the first scan.
    """

    def __init__(self, df: DataFrame, expected: Sequence[Key] = ()) -> None:
        self._rows = df
        self._expected = expected
        self._found: dict[Key, HotKeys] = {}

    def of(self, *key: str) -> HotKeys:
        if any(
            not hot and set(cached_key) <= set(key)
            for cached_key, hot in self._found.items()
        ):
            return HotKeys(key)
        if key not in self._found:
            uncached_keys = sorted({key, *self._expected} - self._found.keys())
            for hot in _find_hot_keys(self._rows, uncached_keys):
                self._found[hot.key] = hot
                if hot:
                    _log.info(
                        "spreading %d hot values of %s",
                        len(hot.hashes),
                        ", ".join(hot.key),
                    )
        return self._found[key]

    def without_hot(self, *key: str) -> "Skew":
        """Return a ``Skew`` for the rows that remain after the hot values of ``key`` are filtered out."""
        remaining_skew = Skew(self._rows, self._expected)
        remaining_skew._found = {**self._found, key: HotKeys(key)}
        return remaining_skew


def _find_hot_keys(df: DataFrame, keys: Sequence[Key]) -> list[HotKeys]:
    """Sample the key columns in one scan to estimate which values exceed one salt bucket's share of the rows.

    At most ``num_salts`` values of a key can each have ``1 / num_salts`` of the rows, which bounds the result size.
    """
    spark = df.sparkSession
    num_salts = SPLITS_PER_PARTITION * shuffle_partitions(spark)
    threshold = int(spark.conf.get(HOT_KEY_ROWS_SETTING, str(DEFAULT_HOT_KEY_ROWS)))
    min_sample_count = min(SAMPLES_PER_HOT_KEY, threshold)
    top_counts = (
        df.select(*{name for key in keys for name in key})
        .sample(fraction=min_sample_count / threshold, seed=0)
        .select(
            F.posexplode(F.array(*(F.xxhash64(*key) for key in keys), F.lit(0))).alias(
                "key", "hash"
            )
        )
        .groupBy("key", "hash")
        .agg(F.count("*").alias("seen"))
        .filter(F.col("seen") >= min_sample_count)
        .orderBy(F.desc("seen"))
        .take(len(keys) * num_salts + 1)
    )
    # The constant appended to the key hashes occurs in every row, so the top count is the sample size.
    hot_counts = [
        row for row in top_counts if row.seen * num_salts >= top_counts[0].seen
    ]
    return [
        HotKeys(
            key,
            tuple(sorted(row.hash for row in hot_counts if row.key == index)),
            num_salts,
        )
        for index, key in enumerate(keys)
    ]


def salted_join(
    left_df: DataFrame,
    right_df: DataFrame,
    hot: HotKeys,
    how: str = "left",
    *,
    also_on: Sequence[str] = (),
    spread_by: Sequence[str] = (),
    nulls_match: bool = False,
) -> DataFrame:
    """Join ``right_df`` to ``left_df`` on ``hot.key``, salting hot keys to distribute them across tasks.

    ``right_df`` may be any size, but should have few rows per key because its hot-key rows are
    replicated. Supports any join type that drops unmatched right rows: left, inner, semi or anti.
    """
    _require_same_types(left_df, right_df, hot.key)
    join_keys = [*hot.key, *also_on]
    if not hot:
        return _join(left_df, right_df, join_keys, how, nulls_match)
    join_keys.insert(len(hot.key), hot.salt)
    # Repartition the right side explicitly, or the join could reuse its partitioning on the unsalted key.
    joined = _join(
        hot.salted(left_df, spread_by),
        hot.replicated(right_df).repartition(*join_keys),
        join_keys,
        how,
        nulls_match,
    )
    return joined if hot.salt in left_df.columns else joined.drop(hot.salt)


def broadcast_or_salted_join(
    left_df: DataFrame,
    right_df: DataFrame,
    skew: Skew,
    on: str | Sequence[str],
    how: str = "left",
    *,
    nulls_match: bool = False,
) -> DataFrame:
    """Join a materialized ``right_df`` that grows with the data, broadcasting it if it fits and salting otherwise."""
    join_keys = [on] if isinstance(on, str) else list(on)
    if fits_broadcast(right_df):
        return _join(left_df, F.broadcast(right_df), join_keys, how, nulls_match)
    return salted_join(
        left_df,
        disable_auto_broadcast(right_df),
        skew.of(*join_keys),
        how,
        nulls_match=nulls_match,
    )


def with_group_totals(
    df: DataFrame,
    skew: Skew,
    key: str,
    aggregations: Mapping[Key, Mapping[str, Column]],
) -> DataFrame:
    """Add group-level aggregates to each row. Every grouping must include ``key``.

    ``aggregations`` maps grouping columns to named aggregates. Non-skewed keys are shuffled once and
    aggregated with window functions. Hot keys are aggregated map-side and the results joined back; if
    those are small enough to broadcast, the hot-key rows are not shuffled at all.
    """

    def aggregate_with_windows(subset_df: DataFrame) -> DataFrame:
        subset_df = subset_df.repartition(key)
        for group_cols, agg_exprs in aggregations.items():
            window = Window.partitionBy(*group_cols)
            subset_df = subset_df.withColumns(
                {name: expr.over(window) for name, expr in agg_exprs.items()}
            )
        return subset_df

    def aggregate_with_joins(subset_df: DataFrame) -> DataFrame:
        joined = subset_df
        for group_cols, agg_exprs in aggregations.items():
            group_totals = subset_df.groupBy(*group_cols).agg(
                *(expr.alias(name) for name, expr in agg_exprs.items())
            )
            joined = broadcast_or_salted_join(
                joined, materialize(group_totals), skew, group_cols, nulls_match=True
            )
        return joined

    return skew.of(key).split(df, aggregate_with_windows, aggregate_with_joins)


def _join(
    left_df: DataFrame, right_df: DataFrame, on: list[str], how: str, nulls_match: bool
) -> DataFrame:
    if not nulls_match:
        return left_df.join(right_df, on, how)
    right_aliases = {name: f"_their_{name}" for name in on}
    join_conditions = [
        F.col(name).eqNullSafe(F.col(right_name))
        for name, right_name in right_aliases.items()
    ]
    return left_df.join(
        right_df.withColumnsRenamed(right_aliases), join_conditions, how
    ).drop(*right_aliases.values())


def _require_same_types(
    left_df: DataFrame, right_df: DataFrame, join_keys: Sequence[str]
) -> None:
    """Raise ``TypeError`` if a join key's type differs between the two sides.

    Equal values of different types hash differently and would be salted on one side only.
    """
    for name in join_keys:
        if (
            left_df.schema[name].dataType.simpleString()
            != right_df.schema[name].dataType.simpleString()
        ):
            raise TypeError(f"join key {name} must have the same type on both sides")
