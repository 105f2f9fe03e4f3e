"""Metadata operations for any Hadoop-compatible file system. No row data is read or written."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


def _get_jvm_class(spark: SparkSession, class_name: str):
    return getattr(spark._jvm, class_name)


def _resolve_path(spark: SparkSession, path: str):
    hadoop_path = _get_jvm_class(spark, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def get_scheme(spark: SparkSession, path: str) -> str:
    """Return the scheme of the file system that `path` resolves to, such as `hdfs` or `file`."""
    return _resolve_path(spark, path)[0].getUri().getScheme()


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.exists(hadoop_path)


def get_file_size(spark: SparkSession, path: str) -> int:
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.getFileStatus(hadoop_path).getLen()


def count_row_groups(spark: SparkSession, path: str) -> int:
    """Return the number of row groups in a Parquet file, which limits its read parallelism."""
    input_file = _get_jvm_class(
        spark, "org.apache.parquet.hadoop.util.HadoopInputFile"
    ).fromPath(_resolve_path(spark, path)[1], spark._jsc.hadoopConfiguration())
    reader = _get_jvm_class(spark, "org.apache.parquet.hadoop.ParquetFileReader").open(
        input_file
    )
    try:
        return reader.getRowGroups().size()
    finally:
        reader.close()


def partition_values(spark: SparkSession, folder: str, column: str) -> list[str]:
    """Return the sorted partition values for `column`, or an empty list if `folder` is missing."""
    fs, hadoop_path = _resolve_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    # Fetch the listing as a single `{a,b}` string to avoid several Py4J calls per entry.
    paths = _get_jvm_class(spark, "org.apache.hadoop.fs.FileUtil").stat2Paths(
        fs.listStatus(hadoop_path)
    )
    listing = _get_jvm_class(spark, "org.apache.commons.lang3.ArrayUtils").toString(
        paths
    )
    return sorted(re.findall(rf"/{column}=([^/,}}]+)[,}}]", listing))


def make_folder(spark: SparkSession, folder: str) -> None:
    fs, hadoop_path = _resolve_path(spark, folder)
    fs.mkdirs(hadoop_path)


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or folder, raising `FileExistsError` if `target` already exists."""
    fs, target_path = _resolve_path(spark, target)
    if fs.exists(target_path):
        raise FileExistsError(target)
    if not fs.rename(_resolve_path(spark, source)[1], target_path):
        raise OSError(f"could not rename {source} to {target}")


class ScratchFolder:
    """A unique temporary folder under `parent`. The library never deletes anything else."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str) -> None:
        self.path = f"{parent}/{prefix}-{uuid.uuid4().hex}"
        self._system, self._located = _resolve_path(spark, self.path)

    def remove(self) -> None:
        self._system.delete(self._located, True)


@contextmanager
def scratch_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Yield a temporary folder path hidden from readers of `parent`, and delete it on exit."""
    folder = ScratchFolder(spark, parent, "_scratch")
    try:
        yield folder.path
    finally:
        folder.remove()


def write_text_atomic(spark: SparkSession, path: str, text: str) -> None:
    """Create a small text file atomically by writing a temporary file and renaming it."""
    folder, name = path.rsplit("/", 1)
    temp_path = f"{folder}/.{name}.{uuid.uuid4().hex}"
    fs, hadoop_path = _resolve_path(spark, temp_path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    rename(spark, temp_path, path)


def read_text_file(spark: SparkSession, path: str) -> str | None:
    """Read a file written by `write_text_atomic`, or return None if it does not exist."""
    fs, hadoop_path = _resolve_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()
