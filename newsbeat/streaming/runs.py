"""Streaming query setup: checkpoints, triggers, state stores and idempotent writes."""

from __future__ import annotations

import logging
import threading
import uuid
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field, replace
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import (
    DataStreamWriter,
    StreamingQuery,
    StreamingQueryListener,
)
from pyspark.sql.types import StructType

from newsbeat import files
from newsbeat.workspace import session_settings

_log = logging.getLogger(__name__)

_CONF_PREFIX = "spark.sql.streaming."
_PACKAGE = "org.apache.spark.sql.execution.streaming."

# Use RocksDB so that state is bounded by disk rather than heap. With changelog checkpointing, each
# batch uploads only its changes.
STATE_DEFAULTS = {
    _CONF_PREFIX
    + "stateStore.providerClass": _PACKAGE
    + "state.RocksDBStateStoreProvider",
    _CONF_PREFIX + "stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# On local disk, the default checkpoint file manager spawns a process for every file it renames.
LOCAL_DISK_DEFAULTS = {
    _CONF_PREFIX
    + "checkpointFileManagerClass": (
        _PACKAGE + "checkpointing.FileSystemBasedCheckpointFileManager"
    )
}

# A query copies the session config at startup, so queries must be started one at a time.
_start_lock = threading.Lock()


@dataclass(frozen=True)
class Batch:
    """A micro-batch. Its `write_id` is stable across retries and unique across jobs."""

    rows: DataFrame
    number: int
    write_id: str


@dataclass(frozen=True)
class StreamRun:
    """The checkpoint location, trigger and settings of a streaming job.

    `trigger` holds the arguments to `DataStreamWriter.trigger`; if empty, batches run back to back
    until the job is stopped. `settings` are Spark SQL config overrides for this job only.
    """

    checkpoint: str
    trigger: Mapping[str, Any] = field(default_factory=dict)
    settings: Mapping[str, str] = field(default_factory=dict)
    logs_drops: bool = False

    @classmethod
    def until_caught_up(cls, checkpoint: str) -> StreamRun:
        """Create a run that processes all available data and then stops."""
        return cls(checkpoint, {"availableNow": True})

    def with_settings(self, settings: Mapping[str, str]) -> StreamRun:
        """Return a copy with additional SQL settings."""
        return replace(self, settings={**self.settings, **settings})

    def part(self, name: str) -> StreamRun:
        """Return a copy with its own checkpoint subfolder, for one query of a multi-query job."""
        return replace(self, checkpoint=f"{self.checkpoint}/{name}")

    def logging_drops(self) -> StreamRun:
        """Return a copy that logs a warning for each batch in which a watermark drops late rows."""
        return replace(self, logs_drops=True)

    def to_folder(self, stream: DataFrame, path: str) -> StreamingQuery:
        """Append the stream to a Parquet folder with exactly-once semantics."""
        writer = stream.writeStream.format("parquet").option("path", path)
        return self._start(stream.sparkSession, writer)

    def for_each_batch(
        self,
        stream: DataFrame,
        process_batch: Callable[[Batch], bool],
        mode: str = "append",
    ) -> StreamingQuery:
        """Call `process_batch` on each micro-batch. It returns False if it skips a replayed one."""

        def handle_batch(batch_df: DataFrame, batch_id: int) -> None:
            query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
                "sql.streaming.queryId"
            )
            if (
                process_batch(Batch(batch_df, batch_id, f"{query_id}-{batch_id}"))
                is False
            ):
                # Force evaluation of the skipped batch, or its state would not be updated.
                batch_df.write.format("noop").mode("append").save()

        writer = stream.writeStream.outputMode(mode).foreachBatch(handle_batch)
        return self._start(stream.sparkSession, writer)

    def fixed_at_first_start(
        self, spark: SparkSession, name: str, compute_value: Callable[[], str]
    ) -> str:
        """Return a value persisted with the checkpoint, computing it on first use."""
        value_path = f"{self.checkpoint}/{name}"
        if not files.exists(spark, value_path):
            files.write_text_atomic(spark, value_path, compute_value())
        return files.read_text_file(spark, value_path)

    def has_state(self, spark: SparkSession) -> bool:
        """Return whether the job has run a stateful batch yet."""
        return files.exists(spark, f"{self.checkpoint}/state")

    def saved_state(self, spark: SparkSession, **options: str) -> DataFrame:
        """Read the latest committed `key` and `value` rows of the job's last stateful operator."""
        return spark.read.format("statestore").options(**options).load(self.checkpoint)

    def _start(self, spark: SparkSession, writer: DataStreamWriter) -> StreamingQuery:
        if not self.logs_drops:
            return self._launch(spark, writer)
        listener = _DroppedRowsListener(spark)
        spark.streams.addListener(listener)
        try:
            return self._launch(spark, writer.queryName(listener.name))
        except Exception:
            spark.streams.removeListener(listener)
            raise

    def _launch(self, spark: SparkSession, writer: DataStreamWriter) -> StreamingQuery:
        defaults = dict(STATE_DEFAULTS)
        if files.get_scheme(spark, self.checkpoint) == "file":
            defaults |= LOCAL_DISK_DEFAULTS
        if self.trigger:
            writer = writer.trigger(**self.trigger)
        with _start_lock:
            unset_defaults = {
                k: v for k, v in defaults.items() if not spark.conf.get(k, None)
            }
            with session_settings(spark, {**unset_defaults, **self.settings}):
                return writer.option("checkpointLocation", self.checkpoint).start()


class _DroppedRowsListener(StreamingQueryListener):
    """Logs the number of rows dropped by watermarks during one run of the query called `name`.

    Rows that Spark has already aggregated together are counted as one.
    """

    def __init__(self, spark: SparkSession):
        self.name = f"newsbeat_{uuid.uuid4().hex}"
        self._streams = spark.streams
        self._run_id = None

    def onQueryStarted(self, event) -> None:
        if event.name == self.name:
            self._run_id = event.runId

    def onQueryProgress(self, event) -> None:
        progress = event.progress
        num_dropped = sum(
            op.numRowsDroppedByWatermark for op in progress.stateOperators
        )
        if num_dropped and progress.name == self.name:
            _log.warning(
                "batch %d dropped %d rows that came out of order",
                progress.batchId,
                num_dropped,
            )

    def onQueryTerminated(self, event) -> None:
        if event.runId == self._run_id:
            self._streams.removeListener(self)


def read_output(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read the committed rows from a folder written by `StreamRun.to_folder`."""
    return spark.read.schema(schema).parquet(path)
