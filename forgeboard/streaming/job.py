"""Write streams to tables with exactly-once semantics across restarts."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from inspect import signature
from threading import Lock

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import nullif
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType

from forgeboard.runtime.files import FileSystemClient
from forgeboard.runtime.session import is_local, run_concurrently, with_defaults
from forgeboard.schemas import SOURCES, Source
from forgeboard.sources.exports import read_raw_stream
from forgeboard.storage.table import Table

_BATCH_LABEL_PREFIX = "batch-"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)
_query_start_lock = Lock()


@dataclass(frozen=True)
class StreamJob:
    """A stream of ``rows`` and a ``store`` callback that writes each micro-batch under a label.

    ``store`` may write several tables, and must write the job's main ``table`` last. When Spark
    replays an interrupted batch it has the same label, so tables that already committed it skip it.
    ``summary`` derives the result from the main table, and ``folder`` holds the checkpoint.
    """

    rows: DataFrame
    store: Callable[[DataFrame, str], None]
    table: Table
    folder: str
    summary: Callable[[DataFrame], DataFrame] | None = None
    stateful: bool = False

    def start(self, **trigger) -> StreamingQuery:
        """Start or resume the job, with a trigger such as ``processingTime="1 hour"``."""
        spark = self.rows.sparkSession
        checkpoint_paths = FileSystemClient(spark, self.folder).glob(
            self.folder, "checkpoint"
        )
        if not checkpoint_paths and any(
            load.label.startswith(_BATCH_LABEL_PREFIX) for load in self.table.loads()
        ):
            # Batch IDs would restart at 0, so new batches would be skipped as already committed.
            raise RuntimeError(
                f"{self.table.path} was streamed into, but its checkpoint is gone"
            )
        writer = self.rows.writeStream.option(
            "checkpointLocation", f"{self.folder}/checkpoint"
        )
        writer = writer.outputMode("update").foreachBatch(self._take)
        # A streaming query copies the session config when it starts.
        with _query_start_lock, with_defaults(
            spark, _state_store_settings(spark) if self.stateful else {}
        ):
            return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self) -> None:
        """Process all available data, then stop."""
        self.start(availableNow=True).awaitTermination()

    def result(self) -> DataFrame:
        """Return the job's result for the batches processed so far."""
        return self.summary(self.table.read()) if self.summary else self.table.read()

    def _take(self, batch_df: DataFrame, batch_id: int) -> None:
        label = f"{_BATCH_LABEL_PREFIX}{batch_id}"
        if not self.table.has(label):
            self.store(batch_df, label)
        elif self.stateful:
            # The batch is already committed, but must still be computed to update the state store.
            batch_df.write.format("noop").mode("append").save()


def catch_up_concurrently(spark: SparkSession, jobs: Iterable[StreamJob]) -> None:
    """Run several jobs concurrently over their backlogs, which may span a large number of files."""
    # Spark lists a batch's files a second time, by default with one task per file.
    parallelism_key = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    with with_defaults(spark, {parallelism_key: spark.sparkContext.defaultParallelism}):
        run_concurrently(spark, [job.catch_up for job in jobs])


def get_job_sources(define: Callable[..., StreamJob]) -> list[Source]:
    """Return the raw sources that a job reads, based on the parameter names of ``define``."""
    return [source for source in SOURCES if source.name in signature(define).parameters]


def watching(
    spark: SparkSession, data_dir: str, define: Callable[..., StreamJob], folder: str
) -> StreamJob:
    """Create a job that streams new files from the raw tables in ``data_dir``."""
    streams = {
        source.name: read_raw_stream(spark, data_dir, source)
        for source in get_job_sources(define)
    }
    return define(**streams, folder=folder)


def deduplicate_with_counts(stream_df: DataFrame, value: str, count: str) -> DataFrame:
    """Deduplicate a stream without a watermark, and union the result with partial row counts.

    Deduplicated rows have a null ``count`` and count rows have a null ``value``, so a single
    aggregation can compute both the total row count and the number of distinct values.

    Streaming ``dropDuplicates`` shuffles every row, so a hot key would overload one task.
    Duplicates are therefore pre-aggregated within each Arrow batch before the shuffle.
    """
    columns = stream_df.columns

    def preaggregate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = pa.table(batch).group_by(columns, use_threads=False)
            counts = groups.aggregate([([], "count_all")])
            yield from counts.rename_columns([*columns, count]).to_batches()

    schema = StructType([*stream_df.schema, StructField(count, LongType())])
    counts_df = stream_df.mapInArrow(preaggregate, schema).repartition(*columns)
    # Both union branches reuse this shuffle and its scan only if they reference the same columns.
    deduplicated_df = counts_df.dropDuplicates(columns).withColumn(
        count, nullif(count, count)
    )
    return deduplicated_df.unionByName(
        counts_df.withColumn(value, nullif(value, value))
    )


def _state_store_settings(spark: SparkSession) -> dict[str, str | int]:
    cores = spark.sparkContext.defaultParallelism
    return {
        # State is never evicted and would outgrow the heap, so keep it on disk in RocksDB.
        "spark.sql.streaming.stateStore.providerClass": _ROCKSDB_PROVIDER,
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
        # Tracking the number of state rows would add a lookup to every write.
        "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
        # Without this, Spark still scans a streaming source behind an always-false filter.
        "spark.sql.optimizer.pruneFiltersCanPruneStreamingSubplan": "true",
        # Every batch opens and commits all state partitions. Their count can't be changed later, so
        # leave headroom for a cluster to scale out.
        "spark.sql.shuffle.partitions": cores if is_local(spark) else max(cores, 200),
    }
