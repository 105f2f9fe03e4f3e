"""Run vectorized kernels over texts in chunks of bounded byte size."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Takes a list of texts as bytes, then any extra columns as Arrow arrays; returns columns by name.
Kernel = Callable[..., Mapping[str, object]]

CHUNK_BYTES = 1 << 20


def utf8(text: Column | str) -> Column:
    """Cast a text column to UTF-8 bytes, treating null as empty."""
    column = F.col(text) if isinstance(text, str) else text
    return F.coalesce(column.cast("binary"), F.lit(b""))


def map_texts(
    kernel: Kernel, fields: str, text: Column | str, *extra_cols: Column | str
) -> Column:
    """Apply a kernel that produces one row per text, returning a struct column of `fields`."""
    return_type = StructType.fromDDL(fields)
    schema = to_arrow_schema(return_type)

    def apply(*columns: pa.Array) -> pa.Array:
        batches = _run_in_chunks(kernel, columns, schema, CHUNK_BYTES)
        return pa.concat_arrays([batch.to_struct_array() for batch in batches])

    # Mark the UDF nondeterministic so Spark does not re-evaluate it for every filter on its result.
    return F.arrow_udf(apply, return_type).asNondeterministic()(utf8(text), *extra_cols)


def flat_map_texts(
    df: DataFrame,
    kernel: Kernel,
    fields: str,
    text: Column | str,
    *extra_cols: Column | str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Apply a kernel that emits any number of rows per text, returning a DataFrame of `fields`."""
    schema = to_arrow_schema(StructType.fromDDL(fields))

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _run_in_chunks(kernel, batch.columns, schema, chunk_bytes)

    return df.select(utf8(text).alias("_bytes"), *extra_cols).mapInArrow(apply, fields)


def _run_in_chunks(
    kernel: Kernel, columns: list[pa.Array], schema: pa.Schema, chunk_bytes: int
) -> Iterator[pa.RecordBatch]:
    texts, *extra_cols = columns
    for chunk in chunk_by_size(pc.binary_length(texts).to_numpy(), chunk_bytes):
        result = kernel(
            texts[chunk].to_pylist(), *(column[chunk] for column in extra_cols)
        )
        yield pa.RecordBatch.from_pydict(dict(result), schema)


def chunk_by_size(sizes: np.ndarray, limit: int) -> list[slice]:
    """Split items into consecutive slices, each smaller than `limit` plus its last item's size."""
    chunk_ids = sizes_to_offsets(sizes)[:-1] // limit
    boundaries = [*np.flatnonzero(np.diff(chunk_ids, prepend=-1)).tolist(), len(sizes)]
    return [slice(start, stop) for start, stop in pairwise(boundaries)]


def sizes_to_offsets(sizes) -> np.ndarray:
    """Return the prefix sums of `sizes`: each item's start offset, followed by the total size."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def expand_counts(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return every index pair (i, j) with `j < counts[i]`, in order, as two arrays."""
    parent_indices = np.repeat(np.arange(len(counts)), counts)
    return (
        parent_indices,
        np.arange(len(parent_indices)) - sizes_to_offsets(counts)[parent_indices],
    )


def merge_ranges(
    starts: np.ndarray, stops: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent half-open ranges into sorted, disjoint ranges."""
    starts, stops = np.sort(starts), np.sort(stops)
    is_range_start = np.ones(len(starts), bool)
    is_range_start[1:] = starts[1:] > stops[:-1]
    return starts[is_range_start], stops[np.roll(is_range_start, -1)]
