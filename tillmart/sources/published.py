"""Versioned Parquet tables with atomic commits.

Overwriting a Parquet folder deletes its contents first, so a failed run leaves readers with no data.
Instead, each write goes to a new folder under ``data/`` and is committed by a small numbered manifest
under ``_versions/``. Readers use the highest version. An interrupted write is never committed,
so a restart needs no cleanup. Each table supports only one writer at a time.
"""

import dataclasses
import json
import logging
from collections.abc import Sequence
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillmart.scaling.lookups import (
    supports_bloom_filter,
    fits_broadcast,
    disable_auto_broadcast,
    bloom_filter_position_sql,
    split_by_bloom_filter,
)
from tillmart.sources.folders import Folder
from tillmart.sources.workspace import shared_folder

# Upserts are stored alongside the table's base folder and compacted once there are this many.
MAX_UPSERT_FOLDERS = 16

# Compaction only rewrites the base folder once the upserts reach this fraction of its size.
MAX_UPSERT_FRACTION = 0.1

# This many consecutive appends are compacted into one folder if their total size is within the byte limit.
APPENDS_PER_COMPACTION = 16
FOLDED_APPEND_BYTES = 1024**3

_WRITE_VERSION_COLUMN = "_written_in"

_log = logging.getLogger(__name__)


@dataclasses.dataclass(frozen=True)
class Version:
    """Metadata for a committed table snapshot. Version 0 is the state before the first write."""

    number: int = 0
    schema: dict = dataclasses.field(default_factory=dict)
    folders: Sequence[str] = ()
    key: Sequence[str] = ()
    delivery: str | None = None
    partition_by: Sequence[str] = ()


class PublishedTable:
    """A versioned table under ``path`` that supports replace, append and upsert.

    An append or upsert can identify its source batch with ``delivery``. This ID is committed atomically
    with the data, so a restarted caller can check whether its last batch was written. If
    ``catalog_name`` is given, every write also refreshes the catalog view of that name.
    """

    def __init__(
        self, spark: SparkSession, path: str, catalog_name: str | None = None
    ) -> None:
        self.spark = spark
        self.folder = Folder(spark, path)
        self.catalog_name = catalog_name

    def current(self) -> Version:
        version_number = self._latest_number()
        return self._version(version_number) if version_number else Version()

    def exists(self) -> bool:
        return self.folder.exists(_version_file(1))

    def read(self, version_number: int | None = None) -> DataFrame:
        """Read a snapshot of the given version, or the latest by default. Later writes do not affect the result."""
        return self._resolve(
            self._published()
            if version_number is None
            else self._version(version_number)
        ).drop(_WRITE_VERSION_COLUMN)

    def read_with_outdated(self) -> DataFrame:
        """Read all stored rows, including those superseded by upserts. Requires no shuffle."""
        version = self._published()
        return self._scan(version, version.folders).drop(_WRITE_VERSION_COLUMN)

    def replace(self, df: DataFrame, partition_by: Sequence[str] = ()) -> None:
        """Atomically overwrite the table with ``df``."""
        version_number = self._latest_number() + 1
        folder = self.write_folder(df, partition_by)
        self._publish(
            Version(
                version_number,
                df.schema.jsonValue(),
                [folder],
                partition_by=partition_by,
            )
        )

    def append(self, df: DataFrame, delivery: str | None = None) -> None:
        """Append ``df`` without deduplicating."""
        previous = self.current()
        folders = [*previous.folders, self.write_folder(df)]
        version = Version(
            previous.number + 1, df.schema.jsonValue(), folders, delivery=delivery
        )
        self._publish(dataclasses.replace(version, folders=self._fold_appends(version)))

    def upsert(
        self, df: DataFrame, key: Sequence[str], delivery: str | None = None
    ) -> None:
        """Write ``df`` as a merge-on-read delta that supersedes all rows with matching keys. Matching is null-safe."""
        previous = self.current()
        df = df.withColumn(_WRITE_VERSION_COLUMN, F.lit(previous.number + 1))
        folders = [*previous.folders, self.write_folder(df)]
        version = Version(
            previous.number + 1,
            df.schema.jsonValue(),
            folders,
            key,
            delivery,
            previous.partition_by,
        )
        if len(folders) > MAX_UPSERT_FOLDERS:
            version = dataclasses.replace(version, folders=self._fold_upserts(version))
        self._publish(version)

    def restore(self, version_number: int) -> None:
        """Republish an earlier version, such as the last one that passed its audit. No data is copied.

        Streaming targets cannot be restored, as the checkpoint would prevent later batches from being replayed.
        """
        latest_version = self._published()
        target_version = self._version(version_number)
        if latest_version.delivery:
            raise ValueError(
                f"{self.folder.path} is kept by a stream and cannot be restored"
            )
        if not all(map(self.folder.exists, target_version.folders)):
            raise FileNotFoundError(
                f"the files of version {version_number} of {self.folder.path} have expired"
            )
        self._publish(
            dataclasses.replace(target_version, number=latest_version.number + 1)
        )

    def write_folder(self, df: DataFrame, partition_by: Sequence[str] = ()) -> str:
        """Stage ``df`` in a new folder that is not yet visible to readers, and return its relative path."""
        name = f"data/{uuid4().hex}"
        df.write.partitionBy(*partition_by).parquet(self.folder.child(name))
        return name

    def expose_as(self, view: str) -> None:
        """Atomically create or update a catalog view of the current snapshot, for SQL-only clients."""
        command = (
            "ALTER VIEW" if self.spark.catalog.tableExists(view) else "CREATE VIEW"
        )
        self.spark.sql(f"{command} {view} AS {self._statement(self._published())}")

    def unused_folders(self) -> list[str]:
        """List folders left by superseded versions and failed runs, for a retention policy to expire."""
        active_folders = set(self.current().folders)
        all_folders = (f"data/{name}" for name in self.folder.names("data"))
        return [
            self.folder.child(name)
            for name in all_folders
            if name not in active_folders
        ]

    def _publish(self, version: Version) -> None:
        self.folder.create_text(
            _version_file(version.number), json.dumps(dataclasses.asdict(version))
        )
        _log.info("published version %d of %s", version.number, self.folder.path)
        if self.catalog_name:
            self.expose_as(self.catalog_name)

    def _version(self, version_number: int) -> Version:
        if not self.folder.exists(_version_file(version_number)):
            raise FileNotFoundError(
                f"{self.folder.path} has no version {version_number}"
            )
        return Version(
            **json.loads(self.folder.read_text(_version_file(version_number)))
        )

    def _published(self) -> Version:
        version = self.current()
        if not version.number:
            raise FileNotFoundError(
                f"nothing has been published under {self.folder.path}"
            )
        return version

    def _latest_number(self) -> int:
        """Find the latest version by exponential search. Versions are contiguous, so no listing is needed."""
        version_number, step = 0, 1
        while step:
            if self.folder.exists(_version_file(version_number + step)):
                version_number = version_number + step
                step = step * 2
            else:
                step //= 2
        return version_number

    def _scan(self, version: Version, folders: Sequence[str]) -> DataFrame:
        schema = StructType.fromJson(version.schema)
        return (
            self.spark.read.schema(schema)
            .parquet(*map(self.folder.child, folders))
            .select(*schema.names)
        )

    def _resolve(self, version: Version) -> DataFrame:
        base, *upserts = version.folders
        if not (version.key and upserts):
            return self._scan(version, version.folders)
        return _anti_join_keys(
            self._scan(version, [base]), self._replaced_keys(version)
        ).union(self._latest_upserts(version))

    def _replaced_keys(self, version: Version) -> DataFrame:
        return self._scan(version, version.folders[1:]).select(*version.key).distinct()

    def _latest_upserts(self, version: Version) -> DataFrame:
        df = self._scan(version, version.folders[1:])
        if len(version.folders) == 2:
            return df
        return _filter_by_keys(
            df,
            df.groupBy(*version.key).agg(
                F.max(_WRITE_VERSION_COLUMN).alias(_WRITE_VERSION_COLUMN)
            ),
            "left_semi",
        )

    def _statement(self, version: Version) -> str:
        """Build the SQL equivalent of ``read``. An empty partitioned folder has no file to infer a schema from."""
        dtypes = {
            f"`{field.name}`": field.dataType.simpleString()
            for field in StructType.fromJson(version.schema)
        }
        dtypes.pop(f"`{_WRITE_VERSION_COLUMN}`", None)
        columns = ", ".join(
            f"CAST({name} AS {dtype}) AS {name}" for name, dtype in dtypes.items()
        )

        def build_relation_sql(folder: str) -> str:
            if all(name.startswith(("_", ".")) for name in self.folder.names(folder)):
                return f"(SELECT {', '.join(f'NULL AS {name}' for name in dtypes)} WHERE false)"
            return f"parquet.`{self.folder.qualified(folder)}`"

        base, *upserts = map(build_relation_sql, version.folders)
        if not (version.key and upserts):
            return " UNION ALL ".join(
                f"SELECT {columns} FROM {relation}" for relation in (base, *upserts)
            )
        join_condition = " AND ".join(
            f"earlier.`{name}` <=> later.`{name}`" for name in version.key
        )
        key_sql = ", ".join(f"`{name}`" for name in version.key)
        changes_sql = " UNION ALL ".join(
            f"SELECT {columns}, {_WRITE_VERSION_COLUMN} FROM {relation}"
            for relation in upserts
        )
        unchanged_sql = _build_anti_join_sql(
            f"(SELECT {columns} FROM {base})",
            self._replaced_keys(version),
            join_condition,
        )
        return f"""
            WITH changes AS ({changes_sql}), later AS (SELECT {key_sql}, max({_WRITE_VERSION_COLUMN}) AS _last FROM changes GROUP BY ALL)
            SELECT {columns} FROM ({unchanged_sql})
            UNION ALL
            SELECT {columns} FROM changes earlier LEFT SEMI JOIN later ON {join_condition} AND {_WRITE_VERSION_COLUMN} = _last
        """

    def _fold_appends(self, version: Version) -> Sequence[str]:
        """Compact consecutive small appends, so the folder count scales with data volume rather than batch count."""
        recent_folders = version.folders[-APPENDS_PER_COMPACTION:]
        if (
            len(recent_folders) < APPENDS_PER_COMPACTION
            or sum(map(self.folder.size, recent_folders)) > FOLDED_APPEND_BYTES
        ):
            return version.folders
        return [
            *version.folders[:-APPENDS_PER_COMPACTION],
            self.write_folder(self._scan(version, recent_folders).hint("rebalance")),
        ]

    def _fold_upserts(self, version: Version) -> list[str]:
        """Compact the table into one or two folders. Small upserts never trigger a rewrite of a large base."""
        base, *upserts = version.folders
        if sum(map(self.folder.size, upserts)) < MAX_UPSERT_FRACTION * self.folder.size(
            base
        ):
            return [base, self.write_folder(self._latest_upserts(version))]
        return [self.write_folder(self._resolve(version), version.partition_by)]


def open_target(
    spark: SparkSession, target: str | None, name: str, catalog_name: str | None = None
) -> PublishedTable:
    """Open the table at ``target``, defaulting to a temporary table in the shared folder that is deleted on exit."""
    return PublishedTable(
        spark, target or f"{shared_folder(spark).make_temporary()}/{name}", catalog_name
    )


def _version_file(version_number: int) -> str:
    return f"_versions/{version_number:010d}.json"


def _anti_join_keys(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Drop rows matching ``keys_df``. If it is too large to broadcast, shuffle only the Bloom filter candidates."""
    if fits_broadcast(keys_df):
        return _filter_by_keys(df, keys_df, "left_anti")
    candidates_df, unmatched_df = split_by_bloom_filter(df, keys_df, keys_df.columns)
    return _filter_by_keys(candidates_df, keys_df, "left_anti").union(unmatched_df)


def _build_anti_join_sql(relation: str, keys_df: DataFrame, join_condition: str) -> str:
    """Build ``_anti_join_keys`` as SQL. The outer query must expose the keys as ``later``. May add helper columns."""

    def build_hinted_join(left_relation: str, hint: str) -> str:
        return f"SELECT /*+ {hint}(later) */ * FROM {left_relation} earlier LEFT ANTI JOIN later ON {join_condition}"

    if fits_broadcast(keys_df):
        return build_hinted_join(relation, "BROADCAST")
    if not supports_bloom_filter(keys_df, keys_df, keys_df.columns):
        return build_hinted_join(relation, "MERGE")
    word_index, bit_mask = bloom_filter_position_sql(keys_df, keys_df.columns)
    might_match = f"(coalesce(_bits, 0) & {bit_mask}) != 0"
    return f"""
        WITH sieve AS (SELECT {word_index} AS _word, bit_or({bit_mask}) AS _bits FROM later GROUP BY ALL),
            marked AS (SELECT /*+ BROADCAST(sieve) */ * FROM {relation} LEFT JOIN sieve ON _word = {word_index})
        {build_hinted_join(f"(SELECT * FROM marked WHERE {might_match})", "MERGE")}
        UNION ALL
        SELECT * FROM marked WHERE NOT {might_match}
    """


def _filter_by_keys(df: DataFrame, keys_df: DataFrame, how: str) -> DataFrame:
    """Semi- or anti-join ``df`` against all columns of ``keys_df``, using null-safe equality."""
    join_conditions = [
        F.col(f"rows.{name}").eqNullSafe(F.col(f"keys.{name}"))
        for name in keys_df.columns
    ]
    keys_df = (
        F.broadcast(keys_df)
        if fits_broadcast(keys_df)
        else disable_auto_broadcast(keys_df)
    )
    return df.alias("rows").join(keys_df.alias("keys"), join_conditions, how)
