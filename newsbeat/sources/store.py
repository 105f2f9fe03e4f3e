"""A merge-on-read table with one current row per key, backed by an append-only change log.

Writes append rows and never rewrite existing ones; reads select the latest change per key in one
aggregation. The log also serves as the insert feed. Only one job may write at a time.

Compaction is tiered: every 16 commits are merged into a sorted run with one row per key, every 16
runs into a larger run, and so on. A store with a million commits is therefore read from a few dozen
folders, and write amplification stays low. Runs are sorted by a hash of the key, so key lookups
during a write can skip Parquet pages that cannot contain the incoming keys.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from newsbeat import files
from newsbeat.operators.distribution import fits_broadcast
from newsbeat.schemas import INT, LONG, STRING, record
from newsbeat.sources.folders import AppendTable

INSERT = "insert"
REPLACE = "replace"
DELETE = "delete"

# A filter with more keys than this would match most Parquet pages in a run anyway.
MOST_KEYS_IN_FILTER = 20_000


class KeyedStore:
    """A table with the given `schema`, whose primary key is the `key` columns.

    Conflicts are resolved by last-write-wins. If `version` columns are given, the highest version
    takes precedence regardless of write order, so a late change cannot overwrite a newer one.

    Each write expects at most one row per key, drops rows with a null key, and returns False if
    its `write_id` was already committed.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        key: Sequence[str] = ("_id",),
        version: Sequence[str] = (),
        fold_every: int = 16,
    ):
        self.schema = schema
        self.key = list(key)
        self._precedence = [*version, "commit_no"]
        self._values = [name for name in schema.names if name not in key]
        change_schema = record(schema, op=STRING)
        self._log = AppendTable(spark, f"{path}/log", change_schema)
        self._spark = spark
        self._runs = f"{path}/runs"
        self._run_schema = record(change_schema, commit_no=LONG, _bucket=INT)
        self._fold_every = fold_every

    def apply(self, changes: DataFrame, write_id: str | None = None) -> bool:
        """Apply changes whose `op` is already set to insert, replace or delete."""
        missing_columns = {
            field.name: F.lit(None).cast(field.dataType)
            for field in self.schema
            if field.name not in changes.columns
        }
        is_new = self._log.append(
            changes.dropna(subset=self.key).withColumns(missing_columns), write_id
        )
        self.compact()
        return is_new

    def upsert(
        self, rows: DataFrame, write_id: str | None = None, bulk: bool = False
    ) -> bool:
        """Upsert `rows`, recording each as an insert or a replace.

        Use `bulk` for batches that may affect much of the store. It joins against all stored keys
        in one pass, instead of first caching and counting the batch to prune the scan.
        """
        return self._write_new_or_known(rows, write_id, [INSERT, REPLACE], bulk)

    def insert_missing(self, rows: DataFrame, write_id: str | None = None) -> bool:
        """Insert only the rows whose key is not in the store."""
        return self._write_new_or_known(rows, write_id, [INSERT])

    def read(self) -> DataFrame:
        """Return the latest row for each key, excluding deleted keys."""
        latest = self._newest(self.changes(), [*self._values, "op"])
        return latest.filter(F.col("op") != DELETE).select(*self.schema.names)

    def history(self) -> DataFrame:
        """Return the full change log, including `op` and `commit_no`."""
        return self._log.read_commits(range(1, self.last_commit() + 1))

    def has_write(self, write_id: str | None) -> bool:
        """Return whether a write with this id has been committed."""
        return self._log.has_write(write_id)

    def last_commit(self) -> int:
        """Return the latest commit number, or 0 if there are no commits."""
        return self._log.last_commit()

    def compare_with(
        self, commit_no: int, fields: Sequence[Column | str] = ()
    ) -> DataFrame:
        """Return each key's row as of `commit_no` (`before`) and now (`after`), or null if absent.

        `written` indicates whether a later commit wrote the key. Full rows are read and shuffled
        unless `fields` specifies a projection; a downstream `select` cannot prune the columns.
        """
        row = F.when(F.col("op") != DELETE, F.struct(*(fields or self._values)))
        precedence = F.struct(*self._precedence)
        in_baseline = F.col("commit_no") <= commit_no
        return (
            self.changes(split_at=commit_no)
            .groupBy(*self.key)
            .agg(
                F.max_by(row, F.when(in_baseline, precedence)).alias("before"),
                F.max_by(row, precedence).alias("after"),
                F.bool_or(~in_baseline).alias("written"),
            )
        )

    def inserts(self) -> DataFrame:
        """Stream rows as they were originally inserted, excluding replacements."""
        return self._log.stream().filter(F.col("op") == INSERT).drop("op")

    def changes(self, after: int = 0, split_at: int = 0) -> DataFrame:
        """Return changes since commit `after`, excluding superseded ones removed by compaction.

        Runs that span both commit `split_at` and a later commit are not used.
        """
        last_commit = self.last_commit()
        run_paths = []
        commit_numbers = []
        while after < last_commit:
            max_size = (split_at if after < split_at else last_commit) - after
            compacted_sizes = [
                size
                for size in self._run_sizes(after, max_size)
                if files.exists(self._spark, self._run(after, size))
            ]
            if compacted_sizes:
                run_paths.append(self._run(after, compacted_sizes[-1]))
            else:
                commit_numbers.append(after + 1)
            after += max(compacted_sizes, default=1)
        rows = self._log.read_commits(commit_numbers).withColumn(
            "_bucket", self._bucket()
        )
        if run_paths:
            rows = rows.unionByName(
                self._spark.read.schema(self._run_schema).parquet(*run_paths)
            )
        return rows

    def absent(self, rows: DataFrame) -> DataFrame:
        """Return the rows whose key is not in the store. `rows` should be staged or cached."""
        latest_ops = self._newest(self._narrowed(self.changes(), rows), ["op"])
        return rows.join(
            latest_ops.filter(F.col("op") != DELETE), self.key, "left_anti"
        )

    def compact(self) -> None:
        """Compact the runs that end at the latest commit. Called automatically on every write."""
        last_commit = self.last_commit()
        for size in self._run_sizes(last_commit, last_commit):
            if files.exists(
                self._spark, run_path := self._run(last_commit - size, size)
            ):
                continue
            columns = [*self._values, "op", "commit_no", "_bucket"]
            latest = self._newest(self.changes(after=last_commit - size), columns)
            with files.scratch_folder(self._spark, self._runs) as staging_path:
                sorted_rows = latest.repartitionByRange("_bucket").sortWithinPartitions(
                    "_bucket"
                )
                sorted_rows.write.parquet(f"{staging_path}/rows")
                files.rename(self._spark, f"{staging_path}/rows", run_path)

    def _run_sizes(self, boundary: int, max_size: int) -> list[int]:
        """Return the sizes, up to `max_size`, of runs that can start or end at a commit boundary."""
        sizes = (self._fold_every**level for level in range(1, max_size.bit_length()))
        return [size for size in sizes if size <= max_size and boundary % size == 0]

    def _run(self, after: int, size: int) -> str:
        return f"{self._runs}/{after + 1}-{after + size}"

    def _bucket(self) -> Column:
        return F.hash(
            *(F.col(name).cast(self.schema[name].dataType) for name in self.key)
        )

    def _newest(self, changes: DataFrame, columns: Sequence[str]) -> DataFrame:
        row = F.max_by(F.struct(*columns), F.struct(*self._precedence))
        return (
            changes.groupBy(*self.key).agg(row.alias("row")).select(*self.key, "row.*")
        )

    def _write_new_or_known(
        self,
        rows: DataFrame,
        write_id: str | None,
        allowed_ops: list[str],
        bulk: bool = False,
    ) -> bool:
        """Classify each row as an insert or a replace, and write those in `allowed_ops`.

        Only the store's key columns are read. A large store is first filtered to the batch's keys.
        """
        if self.has_write(write_id):
            return False

        def classify_and_write(changes: DataFrame) -> bool:
            classified = rows.join(self._newest(changes, ["op"]), self.key, "left")
            classified = classified.withColumn("op", _next_op(F.col("op")))
            return self.apply(
                classified.filter(F.col("op").isin(allowed_ops)), write_id
            )

        changes = self.changes()
        if bulk or self.last_commit() == 0 or fits_broadcast(changes):
            return classify_and_write(changes)
        rows.persist()
        try:
            return classify_and_write(self._narrowed(changes, rows))
        finally:
            rows.unpersist()

    def _narrowed(self, changes: DataFrame, rows: DataFrame) -> DataFrame:
        """Filter `changes` to the keys in the cached `rows`; hash collisions may add other keys.

        The bucket filter is pushed down to the scan. Large batches fall back to a left semi join.
        """
        if rows.count() > MOST_KEYS_IN_FILTER:
            return changes.join(rows.select(*self.key), self.key, "left_semi")
        buckets = ", ".join(
            str(row[0]) for row in rows.select(self._bucket()).collect()
        )
        return changes.filter(f"_bucket IN ({buckets or 'NULL'})")


def _next_op(previous_op: Column) -> Column:
    return F.when(previous_op != DELETE, REPLACE).otherwise(INSERT)
