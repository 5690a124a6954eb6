"""File-based streaming sources and exactly-once sinks."""

import logging
import re
from collections.abc import Sequence
from dataclasses import dataclass
from uuid import NAMESPACE_URL, uuid4, uuid5

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillmart.functions.dates import minute_index
from tillmart.scaling.skew import Transform
from tillmart.session import is_local, filter_unset_settings, override_settings
from tillmart.sources import SCHEMAS, PublishedTable, SchemaError, Source, read_table
from tillmart.sources.folders import Folder
from tillmart.sources.schemas import check_schema

REPLAY_DELIVERIES_SETTING = "spark.tillmart.replayDeliveries"
DEFAULT_REPLAY_DELIVERIES = 3

STREAM_SETTINGS = {
    # Late data is never dropped, so most state is retained indefinitely and must be stored off-heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
}

# With one concurrent writer per delivery partition, tasks avoid sorting their input rows.
REPLAY_SPLIT_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "8"}

INBOX_OPTIONS = {
    "recursiveFileLookup": "true",
    # By default Spark ignores files over a week older than the newest one, which could drop delayed deliveries.
    "maxFileAge": "36500d",
}

# Spark ignores files and directories with these prefixes.
_HIDDEN_PREFIXES = ("_", ".")

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Sink:
    """A streaming sink that upserts into a table if ``key`` is set, and appends otherwise.

    ``per_batch`` optionally transforms each micro-batch as a static DataFrame before the write.
    The checkpoint is stored in the table's directory to keep the two in sync.
    """

    rows: DataFrame
    table: PublishedTable
    key: Sequence[str] = ()
    per_batch: Transform | None = None

    def start(self, **trigger: str | bool) -> StreamingQuery:
        spark = self.table.spark
        # The state partition count is fixed when a stream first starts. A cluster may have few
        # executors at that point, so only local sessions derive it from the core count.
        local_conf = {
            "spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism)
        }
        with override_settings(
            spark,
            filter_unset_settings(
                spark, STREAM_SETTINGS | (local_conf if is_local(spark) else {})
            ),
        ):
            return (
                self.rows.writeStream.outputMode("update")
                .foreachBatch(
                    lambda batch_df, batch_id: self.write(batch_df, f"batch {batch_id}")
                )
                .option("checkpointLocation", self.table.folder.child("_checkpoint"))
                .trigger(**trigger)
                .start()
            )

    def write(self, batch_df: DataFrame, delivery: str) -> None:
        """Write a micro-batch idempotently, skipping it if it was already committed before a restart."""
        if self.table.current().delivery == delivery:
            _log.info("%s is already in %s", delivery, self.table.folder.path)
            # Spark only commits a batch's state once its rows are consumed.
            batch_df.write.format("noop").mode("append").save()
            return
        output_df = self.per_batch(batch_df) if self.per_batch else batch_df
        if self.key:
            self.table.upsert(output_df, self.key, delivery)
        else:
            self.table.append(output_df, delivery)


class Feed:
    """A streaming source that reads a table's ``columns`` from Parquet files anywhere under ``inbox``."""

    def __init__(
        self, spark: SparkSession, table: str, columns: Sequence[str], inbox: str
    ) -> None:
        self.spark = spark
        self.rows = (
            spark.readStream.schema(SCHEMAS[table])
            .options(**INBOX_OPTIONS)
            .parquet(inbox)
            .select(*columns)
        )

    def drain(self, *sinks: Sink) -> None:
        """Process all files that have arrived since the sinks last ran, then stop."""
        queries = []
        try:
            for sink in sinks:
                queries.append(sink.start(availableNow=True))
            for query in queries:
                query.awaitTermination()
        finally:
            for query in queries:
                query.stop()
        for sink in sinks:
            if not sink.table.exists():
                sink.write(
                    self.spark.createDataFrame([], sink.rows.schema), "nothing yet"
                )


class Replay(Feed):
    """A feed that backfills a stream's target by replaying a stored table as multiple deliveries.

    The stream restarts from its checkpoint between deliveries. Deliveries contain only the feed's
    columns and are staged in the target's directory, so an interrupted replay can resume.
    """

    def __init__(
        self,
        history: DataFrame,
        table: str,
        columns: Sequence[str],
        target: PublishedTable,
    ) -> None:
        self._history = history
        self._folder = target.folder
        super().__init__(target.spark, table, columns, self._folder.make("_inbox"))

    def drain(self, *sinks: Sink) -> None:
        if not self._folder.exists("_waiting"):
            self._cut_deliveries()
        pending = [
            name
            for name in self._folder.names("_waiting")
            if name.startswith("delivery=")
        ]
        for name in pending:
            self._folder.move(
                f"_waiting/{name}", f"_inbox/{name.removeprefix('delivery=')}"
            )
            super().drain(*sinks)
        if not pending:
            super().drain(*sinks)

    def _cut_deliveries(self) -> None:
        temp_dir = f"_cutting-{uuid4().hex}"
        delivery = F.lpad(self._delivery_number().cast("string"), 6, "0").alias(
            "delivery"
        )
        deliveries = self._history.select(*self.rows.columns, delivery)
        with override_settings(
            self.spark, filter_unset_settings(self.spark, REPLAY_SPLIT_SETTINGS)
        ):
            deliveries.write.parquet(
                self._folder.child(temp_dir), partitionBy="delivery"
            )
        self._folder.move(temp_dir, "_waiting")

    def _delivery_number(self) -> Column:
        """Bucket rows into equal-width ``ingest_ts`` ranges, or by hash if the table lacks that column."""
        num_deliveries = int(
            self.spark.conf.get(
                REPLAY_DELIVERIES_SETTING, str(DEFAULT_REPLAY_DELIVERIES)
            )
        )
        if "ingest_ts" not in self._history.columns:
            return F.pmod(F.hash(*self._history.columns), F.lit(num_deliveries))
        ingest_minute = minute_index("ingest_ts")
        lower_bound, upper_bound = self._history.agg(
            F.min(ingest_minute), F.max(ingest_minute) + 1
        ).first()
        return F.width_bucket(
            ingest_minute, F.lit(lower_bound), F.lit(upper_bound), num_deliveries
        )


def open_feed(
    source: Source,
    inbox: str | None,
    target: PublishedTable,
    table: str,
    columns: Sequence[str] = (),
) -> Feed:
    """Stream from ``inbox`` if given, otherwise replay the source table. Selects all columns by default."""
    columns = columns or SCHEMAS[table].names
    if inbox:
        _validate_new_deliveries(table, Folder(target.spark, inbox), target)
        return Feed(target.spark, table, columns, inbox)
    return Replay(read_table(target.spark, source, table), table, columns, target)


def order_line_feed(
    source: Source, inbox: str | None, target: PublishedTable, *columns: str
) -> Feed:
    """Open an order line feed with ``columns`` plus the three used to filter reportable and effective lines."""
    return open_feed(
        source,
        inbox,
        target,
        "order_lines",
        ["is_list_sale", "is_effective", "distributor", *columns],
    )


def _validate_new_deliveries(table: str, inbox: Folder, target: PublishedTable) -> None:
    """Reject schema mismatches before the stream checkpoints a delivery and reads missing columns as null.

    A delivery is a top-level file or directory in the inbox. Validated deliveries get a marker in
    the target directory, so each run only opens new ones.
    """
    validated_markers = set(target.folder.names("_checked"))
    reader = target.spark.read.options(**INBOX_OPTIONS)
    for name in inbox.names(""):
        marker = uuid5(NAMESPACE_URL, inbox.child(name)).hex
        if marker in validated_markers or name.startswith(_HIDDEN_PREFIXES):
            continue
        try:
            check_schema(table, reader.parquet(_escape_glob(inbox.child(name))).schema)
        except SchemaError as error:
            raise SchemaError(f"delivery {inbox.child(name)} of {error}") from None
        except AnalysisException as error:
            # An empty directory is checked again on the next run.
            if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
                raise
        else:
            target.folder.make(f"_checked/{marker}")


def _escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark treats the path literally."""
    return re.sub(r"[][{}*?\\]", r"\\\g<0>", path)
