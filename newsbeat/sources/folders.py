"""File-based output tables with atomic writes.

Spark writes the files to a staging folder, and a single rename commits them. Committed files are
never modified or deleted, so a job can safely stop at any point and readers can run concurrently.
The file system must support atomic folder renames.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from newsbeat import files
from newsbeat.schemas import LONG, record
from newsbeat.workspace import NO_SUCCESS_MARKER, literal_table

_DIGITS = 12


class AppendTable:
    """An append-only Parquet table of `commit=<number>` folders, numbered consecutively from 1.

    A write whose id is already committed is skipped, which makes batch replays idempotent. Writes
    need no directory listing: each commit records its write id, and every commit except the latest
    also has a marker file for its id in `_writes`.
    """

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        self.spark = spark
        self.path = path
        self.schema = schema
        self._last_seen = 0

    def append(self, rows: DataFrame, write_id: str | None = None) -> bool:
        """Commit `rows` if non-empty. Return False if `write_id` was already committed."""
        if self.has_write(write_id):
            return False
        last_commit = self.last_commit()
        if last_commit and not files.exists(
            self.spark, marker_path := self._entry(self._write_id(last_commit))
        ):
            files.write_text_atomic(self.spark, marker_path, str(last_commit))
        next_commit = _zero_pad(last_commit + 1)
        with files.scratch_folder(self.spark, self.path) as staging_path:
            commit_rows = rows.select(
                *self.schema.names, F.lit(next_commit).alias("commit")
            )
            commit_rows.write.options(**NO_SUCCESS_MARKER).partitionBy(
                "commit"
            ).parquet(f"{staging_path}/rows")
            partition_path = f"{staging_path}/rows/commit={next_commit}"
            if files.exists(self.spark, partition_path):
                files.write_text_atomic(
                    self.spark,
                    f"{partition_path}/_write-id",
                    write_id or uuid.uuid4().hex,
                )
                files.rename(self.spark, partition_path, self._folder(last_commit + 1))
        return True

    def has_write(self, write_id: str | None) -> bool:
        """Return whether a write with this id has been committed."""
        if write_id is None:
            return False
        has_marker = files.exists(self.spark, self._entry(write_id))
        return has_marker or self._write_id(self.last_commit()) == write_id

    def last_commit(self) -> int:
        """Return the latest commit number, or 0 if there are no commits.

        Uses exponential search, starting from the previous result.
        """
        step = 1
        while step:
            if files.exists(self.spark, self._folder(self._last_seen + step)):
                self._last_seen, step = self._last_seen + step, 2 * step
            else:
                step //= 2
        return self._last_seen

    def read(self) -> DataFrame:
        """Read all committed rows."""
        return self.read_commits(range(1, self.last_commit() + 1)).drop("commit_no")

    def read_commits(self, commit_numbers: Iterable[int]) -> DataFrame:
        """Read the rows of the given commits, including a `commit_no` column."""
        paths = [self._folder(commit_no) for commit_no in commit_numbers]
        read_schema = record(self.schema, commit=LONG)
        if paths:
            rows = (
                self.spark.read.schema(read_schema)
                .option("basePath", self.path)
                .parquet(*paths)
            )
        else:
            rows = literal_table(self.spark, [], read_schema)
        return rows.withColumnRenamed("commit", "commit_no")

    def stream(self) -> DataFrame:
        """Read the table as a stream that picks up each new commit."""
        files.make_folder(self.spark, self.path)
        reader = self.spark.readStream.schema(self.schema)
        return reader.option("recursiveFileLookup", "true").parquet(self.path)

    def _folder(self, commit_no: int) -> str:
        return f"{self.path}/commit={_zero_pad(commit_no)}"

    def _write_id(self, commit_no: int) -> str | None:
        return files.read_text_file(self.spark, f"{self._folder(commit_no)}/_write-id")

    def _entry(self, write_id: str) -> str:
        if not re.fullmatch(r"[\w.-]+", write_id, re.ASCII):
            raise ValueError(
                f"a write id may hold only letters, digits and ._-, got {write_id!r}"
            )
        return f"{self.path}/_writes/id-{write_id}"


@dataclass(frozen=True)
class SnapshotTable:
    """A table of versioned full snapshots. Reads use the highest `version=<number>` folder."""

    spark: SparkSession
    path: str
    schema: StructType
    format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)
    partition_by: Sequence[str] = ()

    def replace(self, rows: DataFrame, version: int | None = None) -> None:
        """Commit `rows` as a new version. They may be derived from the current version."""
        version = self.version() + 1 if version is None else version
        with files.scratch_folder(self.spark, self.path) as staging_path:
            writer = rows.select(*self.schema.names).write.partitionBy(
                *self.partition_by
            )
            writer.save(f"{staging_path}/rows", self.format, **self.options)
            files.rename(self.spark, f"{staging_path}/rows", self.folder(version))

    def version(self) -> int:
        """Return the current version number, or 0 if there are no versions."""
        return max(
            map(int, files.partition_values(self.spark, self.path, "version")),
            default=0,
        )

    def folder(self, version: int) -> str:
        """Return the path of a version, for readers that do not use this class."""
        return f"{self.path}/version={_zero_pad(version)}"

    def read(self, version: int | None = None) -> DataFrame:
        """Read the given version, defaulting to the current one."""
        version = self.version() if version is None else version
        if version == 0:
            return literal_table(self.spark, [], self.schema)
        rows = self.spark.read.load(
            self.folder(version), self.format, self.schema, **self.options
        )
        return rows.select(*self.schema.names)


def save_snapshot(rows: DataFrame, path: str) -> DataFrame:
    """Replace the Parquet snapshot table at `path` with `rows`, and read them back."""
    table = SnapshotTable(rows.sparkSession, path, rows.schema)
    table.replace(rows)
    return table.read()


def _zero_pad(number: int) -> str:
    return f"{number:0{_DIGITS}d}"
