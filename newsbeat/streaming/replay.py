"""Replay historical data through streaming jobs."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from contextlib import ExitStack, contextmanager
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from newsbeat import files
from newsbeat.functions.times import utc_month_name
from newsbeat.operators.distribution import repartition_if_needed
from newsbeat.sources.tables import read_table
from newsbeat.streaming.runs import StreamRun
from newsbeat.workspace import get_conf_bytes, input_paths, new_folder, stored_bytes

MONTH, QUARTER = 1, 3

# The arrival-time column of each input table.
ARRIVAL_COLUMNS = {
    "articles": "pub_date",
    "topic_messages": "appended_at",
    "poll_snapshots": "polled_at",
    "collection_changes": "changed_at",
}

_BYTES_PER_TASK = 2 * 1024 * 1024
_SPLITS_PER_CORE_AND_BATCH = 8
_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
_NO_EMPTY_BATCH_CONF = {"spark.sql.streaming.noDataMicroBatches.enabled": "false"}

StartJob = Callable[[StreamRun], StreamingQuery]


class Backlog:
    """Streams stored tables in place, for jobs that do not depend on order or batch boundaries.

    No data is copied. Each batch reads enough files to give every core a few input splits.
    """

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folder = new_folder(spark, "stream")
        self._files: list[str] = []
        self.run = StreamRun.until_caught_up(self.path("checkpoint"))

    def path(self, name: str) -> str:
        """Return the path for the job output called `name`."""
        return f"{self._folder}/{name}"

    def table(self, folder: str, name: str) -> DataFrame:
        """Read the input table `name` in `folder` as a stream."""
        num_splits = (
            self._spark.sparkContext.defaultParallelism * _SPLITS_PER_CORE_AND_BATCH
        )
        batch_bytes = num_splits * get_conf_bytes(
            self._spark, "spark.sql.files.maxPartitionBytes"
        )
        reader = self._spark.readStream.schema(self._open(folder, name).schema)
        # A streaming source path must be a directory or a glob, but a table may be a single file.
        pattern = f"{folder}/{{{name}.parquet}}"
        return reader.option("maxBytesPerTrigger", batch_bytes).parquet(pattern)

    def play(self, *jobs: StartJob) -> None:
        """Run `jobs` concurrently until they have processed all available data."""
        _run_to_completion(jobs, self._sized_run())

    def _open(self, folder: str, name: str) -> DataFrame:
        table = read_table(self._spark, folder, name)
        self._files += input_paths(table)
        return table

    def _sized_run(self) -> StreamRun:
        """Return the run with shuffle partitions sized to the input, up to the session setting.

        Small inputs get fewer partitions because state partitions cannot be coalesced. Every
        stateful task reports a metric for every partition to the driver, so beyond one partition
        per core the count grows only with the square root of the input size.
        """
        limit = int(self._spark.conf.get(_SHUFFLE_PARTITIONS_KEY))
        cores = self._spark.sparkContext.defaultParallelism
        input_bytes = stored_bytes(
            self._spark, self._files, max(limit, limit**2 // cores) * _BYTES_PER_TASK
        )
        partitions = limit
        if input_bytes:
            num_tasks = math.ceil(input_bytes / _BYTES_PER_TASK)
            partitions = min(limit, num_tasks, math.isqrt(num_tasks * cores))
        return self.run.with_settings({_SHUFFLE_PARTITIONS_KEY: str(partitions)})


class Replay(Backlog):
    """Replays stored tables in time order, `months_per_batch` UTC months per micro-batch.

    Source files are not ordered by time, so each table is first copied and partitioned by month.
    The copies are deleted afterwards, so a replay can run only once. With `restarts`, the job is
    stopped after every batch and resumed from its checkpoint to test recovery.
    """

    def __init__(
        self, spark: SparkSession, months_per_batch: int = MONTH, restarts: bool = False
    ):
        super().__init__(spark)
        self._months_per_batch = months_per_batch
        self._restarts = restarts
        self._cleanup = ExitStack()
        self._copies: list[str] = []

    def table(self, folder: str, name: str) -> DataFrame:
        table = self._open(folder, name)
        copy_dir = self._cleanup.enter_context(
            files.scratch_folder(self._spark, self._folder)
        )
        self._copies.append(copy_dir)
        month = utc_month_name(ARRIVAL_COLUMNS[name])
        with_month = repartition_if_needed(table, _BYTES_PER_TASK).withColumn(
            "month", month
        )
        with_month.write.partitionBy("month").parquet(f"{copy_dir}/waiting")
        files.make_folder(self._spark, f"{copy_dir}/arrived")
        reader = self._spark.readStream.schema(table.schema)
        return reader.option("recursiveFileLookup", "true").parquet(
            f"{copy_dir}/arrived"
        )

    def play(self, *jobs: StartJob) -> None:
        """Release each batch in turn and run `jobs` on it concurrently.

        Queries stay running between batches. Spark's no-data micro-batches are disabled because
        the next batch applies the watermark anyway. They cannot be re-enabled on a running query,
        so jobs with a watermark are restarted once, for the last batch.
        """
        run = self._sized_run()
        data_only_run = run.with_settings(_NO_EMPTY_BATCH_CONF)
        *earlier_batches, last_batch = self._batches()
        with self._cleanup:
            # A running query could see one table's batch before another's, so restart per batch.
            if self._restarts or len(self._copies) > 1:
                for months in earlier_batches:
                    self._release(months)
                    _run_to_completion(jobs, data_only_run)
            elif earlier_batches:
                with _running_queries(
                    jobs, replace(data_only_run, trigger={})
                ) as queries:
                    for months in earlier_batches:
                        self._feed(queries, months)
                    if not any(map(_has_watermark, queries)):
                        self._feed(queries, last_batch)
                        return
            self._release(last_batch)
            _run_to_completion(jobs, run)

    def _feed(self, queries: Sequence[StreamingQuery], months: Sequence[str]) -> None:
        self._release(months)
        for query in queries:
            # The first call may return based on a file listing taken before the release.
            query.processAllAvailable()
            query.processAllAvailable()

    def _waiting(self, copy_dir: str) -> list[str]:
        return files.partition_values(self._spark, f"{copy_dir}/waiting", "month")

    def _batches(self) -> list[list[str]]:
        months = sorted(
            {month for copy_dir in self._copies for month in self._waiting(copy_dir)}
        )
        step = self._months_per_batch
        return [
            months[start : start + step] for start in range(0, len(months), step)
        ] or [[]]

    def _release(self, months: Sequence[str]) -> None:
        """Make `months` visible with one rename per table, so no job reads a partial batch."""
        for copy_dir in self._copies:
            files.make_folder(self._spark, f"{copy_dir}/next")
            for month in set(months).intersection(self._waiting(copy_dir)):
                files.rename(
                    self._spark,
                    f"{copy_dir}/waiting/month={month}",
                    f"{copy_dir}/next/of-{month}",
                )
            files.rename(
                self._spark,
                f"{copy_dir}/next",
                f"{copy_dir}/arrived/from-{min(months, default='')}",
            )


@contextmanager
def _running_queries(
    jobs: Sequence[StartJob], run: StreamRun
) -> Iterator[list[StreamingQuery]]:
    """Start `jobs` and yield their queries, stopping them all on exit even if one has failed."""
    queries = []
    try:
        for start_job in jobs:
            queries.append(start_job(run))
        yield queries
    finally:
        for query in queries:
            if query.isActive:
                query.stop()


def _run_to_completion(jobs: Sequence[StartJob], run: StreamRun) -> None:
    with _running_queries(jobs, run) as queries:
        for query in queries:
            query.awaitTermination()


def _has_watermark(query: StreamingQuery) -> bool:
    return "watermark" in query.lastProgress.eventTime
