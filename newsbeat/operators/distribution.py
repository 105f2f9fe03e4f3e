"""Join, aggregation and partitioning helpers for handling data skew."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.types import MapType

from newsbeat import files
from newsbeat.workspace import get_conf_bytes, input_paths, literal_table, stored_bytes

# Keys with more rows than this are hot. A salted join splits them into buckets of about this size.
ROWS_PER_SLICE = 100_000

# Only the most frequent keys need salting: any other key has under 1/10,000 of the rows.
MAX_HOT_KEYS = 10_000


def fits_broadcast(table: DataFrame) -> bool:
    """Return whether the input files of `table` fit within the session's broadcast threshold.

    `table` must not be larger than its files: a stored or staged table, or a projection, filter
    or aggregate of one.
    """
    spark = table.sparkSession
    threshold = get_conf_bytes(spark, "spark.sql.autoBroadcastJoinThreshold")
    return stored_bytes(spark, input_paths(table), threshold) is not None


def find_hot_keys(sizes: DataFrame, threshold: int) -> list[Row]:
    """Collect up to `MAX_HOT_KEYS` rows of `sizes` with `count` over `threshold`, largest first."""
    return (
        sizes.filter(F.col("count") > threshold)
        .orderBy(F.desc("count"))
        .take(MAX_HOT_KEYS)
    )


def lookup(
    rows: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    rows_per_key: str | None = None,
) -> DataFrame:
    """Join skewed `rows` to a stored `table`, broadcasting it if small or using `salted_join`."""
    if fits_broadcast(table):
        return rows.join(F.broadcast(table), list(on), how)
    return salted_join(rows, table, on, how, rows_per_key)


def salted_join(
    rows: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    rows_per_key: str | None = None,
    strategy: str | None = None,
) -> DataFrame:
    """Run an inner, left, semi or anti join, salting hot keys in `rows` to spread them over tasks.

    Only `table` rows with hot keys are replicated. `rows_per_key` names a column of `table` with an
    upper bound on each key's row count, and requires `table` to have one row per key. If omitted,
    counting takes an extra pass. `strategy` is a join hint for when Spark's size estimate is wrong.
    """

    def apply_hint(df: DataFrame) -> DataFrame:
        return df.hint(strategy) if strategy else df

    on = list(on)
    if rows_per_key:
        sizes = table.select(*on, F.col(rows_per_key).alias("count"))
    else:
        sizes = rows.groupBy(*on).count()
    hot_keys = find_hot_keys(sizes, ROWS_PER_SLICE)
    if not hot_keys:
        return rows.join(apply_hint(table), on, how)

    hot_df = literal_table(rows.sparkSession, hot_keys, sizes.schema)
    hot_df = F.broadcast(
        hot_df.select(*on, F.ceil(F.col("count") / ROWS_PER_SLICE).alias("_slices"))
    )
    n_buckets = F.coalesce("_slices", F.lit(1))
    # Hashing the partition ID spreads identical rows and, unlike a random salt, is stable on retry.
    hash_cols = [
        f"`{name}`"
        for name, dtype in rows.dtypes
        if not re.search("map<|variant", dtype)
    ]
    salt = F.xxhash64(*hash_cols, F.spark_partition_id())
    salted = rows.join(hot_df, on, "left").withColumn("_slice", F.pmod(salt, n_buckets))
    replicated = table.join(hot_df, on, "left").withColumn(
        "_slice", F.explode(F.sequence(F.lit(0), n_buckets - 1))
    )
    joined = salted.join(apply_hint(replicated.drop("_slices")), [*on, "_slice"], how)
    return joined.drop("_slice", "_slices")


def greatest_per_key(
    rows: DataFrame,
    key: Sequence[str],
    order_by: Sequence[str],
    count_as: str | None = None,
) -> DataFrame:
    """Return the greatest row per key by `order_by`. Nulls sort lowest; other columns break ties.

    Uses an aggregate rather than a window, so each task shuffles only one row per key. If set,
    `count_as` names an extra column with the key's row count.
    """
    value_cols = [name for name in rows.columns if name not in key]
    other_cols = [name for name in value_cols if name not in order_by]
    if any(isinstance(rows.schema[name].dataType, MapType) for name in other_cols):
        tie_break = F.xxhash64(F.to_json(F.struct(*other_cols)))
        greatest = F.max_by(F.struct(*value_cols), F.struct(*order_by, tie_break))
    else:
        greatest = F.max(F.struct(*order_by, *other_cols))
    count_cols = [count_as] if count_as else []
    return (
        rows.groupBy(*key)
        .agg(greatest.alias("_row"), *(F.count("*").alias(name) for name in count_cols))
        .select(*key, *(f"_row.{name}" for name in value_cols), *count_cols)
    )


def top_per_group(
    rows: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
    size: int,
) -> DataFrame:
    """Return the top `size` rows per group by `order_by`, with a 1-based row number in `place`.

    Spark applies small rank limits in each task before the shuffle, so no task receives all of a
    large group. Above the threshold for that optimisation, groups are first limited per salt bucket.
    """

    def take_top(df: DataFrame, *partition_cols: Column | str) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*partition_cols).orderBy(*order_by)
        )
        return df.withColumn("place", row_number).filter(F.col("place") <= size)

    conf = rows.sparkSession.conf
    if size > int(conf.get("spark.sql.optimizer.windowGroupLimitThreshold")):
        n_buckets = int(conf.get("spark.sql.shuffle.partitions"))
        rows = take_top(
            rows, *group_by, F.pmod(F.xxhash64(*rows.columns), F.lit(n_buckets))
        )
    return take_top(rows, *group_by)


def repartition_if_needed(
    rows: DataFrame, bytes_per_task: int = 512 * 1024
) -> DataFrame:
    """Repartition a Parquet table that has too few row groups to use the available cores.

    A table with at least one row group per core, as any large table has, is returned unchanged.
    """
    spark = rows.sparkSession
    n_cores = spark.sparkContext.defaultParallelism
    paths = input_paths(rows)
    if not 0 < 2 * len(paths) <= n_cores:
        return rows
    max_bytes = n_cores * get_conf_bytes(spark, "spark.sql.files.maxPartitionBytes")
    n_tasks = min(
        n_cores, (stored_bytes(spark, paths, max_bytes) or 0) // bytes_per_task
    )
    n_row_groups = sum(files.count_row_groups(spark, path) for path in paths)
    # The shuffle is only worth its cost if it at least doubles the number of tasks.
    return rows.repartition(n_tasks) if n_tasks >= 2 * n_row_groups > 0 else rows


def with_column_no_pushdown(rows: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column like `withColumn`, but prevent downstream filters from recomputing it.

    Predicate pushdown moves a filter below a projection by inlining the column's expression. Spark
    cannot do that with the output of a generator.
    """
    return rows.withColumn(name, F.explode(F.array(value)))
