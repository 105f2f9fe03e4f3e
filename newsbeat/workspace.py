"""Working directories, staging tables and size checks.

Intermediate results are stored under `spark.checkpoint.dir`, which all executors can access,
so they survive executor loss.
"""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from urllib.parse import unquote
from weakref import WeakKeyDictionary

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from newsbeat import files

# Directories that are only read once complete do not need a _SUCCESS marker.
NO_SUCCESS_MARKER = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}

# Upstream shuffle files are no longer needed once a table is written.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

_staging_folder: ContextVar[str | None] = ContextVar("staging_folder", default=None)
_staged: WeakKeyDictionary[DataFrame, files.ScratchFolder] = WeakKeyDictionary()


def shared_folder(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a local session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="newsbeat-"))
    return sc.getCheckpointDir()


def new_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def stage(rows: DataFrame) -> DataFrame:
    """Materialize `rows` as a Parquet table in the shared directory and read it back.

    This truncates the lineage, survives executor loss, and lets Spark plan downstream joins
    with the actual table size instead of an estimate.
    """
    spark = rows.sparkSession
    staging_dir = files.ScratchFolder(
        spark, _staging_folder.get() or shared_folder(spark), "staged"
    )
    with session_settings(spark, _SHUFFLE_CLEANUP_CONF):
        rows.write.options(**NO_SUCCESS_MARKER).parquet(staging_dir.path)
    staged_df = spark.read.schema(rows.schema).parquet(staging_dir.path)
    _staged[staged_df] = staging_dir
    return staged_df


def stage_columns(rows: DataFrame, key_col: str) -> dict[str, DataFrame]:
    """Stage `rows` in one pass as a table per column, holding `key_col` and the non-null values.

    Each table has its own files, so a sparse column can be read and broadcast independently.
    """
    spark = rows.sparkSession
    value_cols = rows.drop(key_col).columns
    exploded_df = (
        rows.withColumn("part", F.explode(F.lit(value_cols)))
        .withColumns(
            {name: F.when(F.col("part") == name, F.col(name)) for name in value_cols}
        )
        .dropna(how="all", subset=value_cols)
    )
    staging_dir = files.ScratchFolder(
        spark, _staging_folder.get() or shared_folder(spark), "staged"
    )
    with session_settings(spark, _SHUFFLE_CLEANUP_CONF):
        exploded_df.write.options(**NO_SUCCESS_MARKER).partitionBy("part").parquet(
            staging_dir.path
        )
    tables = {}
    for name in value_cols:
        path = f"{staging_dir.path}/part={name}"
        # Spark does not create a directory for an empty partition.
        files.make_folder(spark, path)
        tables[name] = spark.read.schema(rows.select(key_col, name).schema).parquet(
            path
        )
    return tables


def release(*tables: DataFrame) -> None:
    """Delete tables returned by `stage` that are no longer needed. Other DataFrames are ignored."""
    for table in tables:
        if staging_dir := _staged.pop(table, None):
            staging_dir.remove()


@contextmanager
def staging_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the tables staged in the block on exit. Write or collect results inside the block."""
    with files.scratch_folder(spark, shared_folder(spark)) as staging_dir:
        token = _staging_folder.set(staging_dir)
        try:
            yield
        finally:
            _staging_folder.reset(token)


def input_paths(rows: DataFrame) -> list[str]:
    """Return the URL-decoded input file paths of `rows`."""
    return [unquote(uri) for uri in rows.inputFiles()]


def stored_bytes(
    spark: SparkSession, paths: Sequence[str], max_bytes: int
) -> int | None:
    """Return the total file size, or None if it exceeds `max_bytes` or there are no files."""
    total_bytes = 0
    for path in paths:
        total_bytes += files.get_file_size(spark, path)
        if total_bytes > max_bytes:
            return None
    return total_bytes if paths else None


def get_conf_bytes(spark: SparkSession, key: str) -> int:
    """Parse a session config value such as `10MB` or `-1` into bytes."""
    number, unit = re.fullmatch(
        r"(-?\d+)([kmgtp]?)b?", spark.conf.get(key).lower()
    ).groups()
    return int(number) * 1024 ** ["", "k", "m", "g", "t", "p"].index(unit)


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply SQL settings, restoring the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def literal_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType
) -> DataFrame:
    """Create a small DataFrame from Python rows that can be read without a Python worker."""
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
