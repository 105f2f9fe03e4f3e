"""Global ordering operations that never put a whole table or group in one window partition."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate
from math import isqrt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from newsbeat.workspace import literal_table, stage

BLOCK_ROWS = 256


def with_sparse_rank(
    rows: DataFrame, order_by: Sequence[Column | str], name: str, distinct: bool = False
) -> DataFrame:
    """Return a staged copy of `rows` with a non-consecutive rank that increases with `order_by`.

    Tied rows must be interchangeable so that a retried task assigns the same ranks. With
    `distinct`, ties are deduplicated without an extra shuffle, and `order_by` must be column names.
    """
    partitioned = rows.repartitionByRange(*order_by)
    partitioned = (
        partitioned.dropDuplicates(list(order_by)) if distinct else partitioned
    ).sortWithinPartitions(*order_by)
    return stage(partitioned.withColumn(name, F.monotonically_increasing_id()))


def with_global_index(
    rows: DataFrame, order_by: Sequence[Column | str], distinct: bool = False
) -> DataFrame:
    """Add `place`, a consecutive 0-based row index ordered by `order_by`.

    One row count per sorted partition is collected and broadcast.
    """
    # `with_sparse_rank` puts the partition id in the upper bits and the row number in the lower 33.
    ranked = with_sparse_rank(rows, order_by, "place", distinct).withColumn(
        "_task", F.shiftright("place", 33)
    )
    partition_counts = dict(sorted(ranked.groupBy("_task").count().collect()))
    partition_starts = zip(
        partition_counts, accumulate(partition_counts.values(), initial=0), strict=False
    )
    offsets = literal_table(
        rows.sparkSession,
        [
            (partition_id, start - (partition_id << 33))
            for partition_id, start in partition_starts
        ],
        StructType.fromDDL("_task long, _shift long"),
    )
    indexed = ranked.join(F.broadcast(offsets), "_task").withColumn(
        "place", F.expr("place + _shift")
    )
    return indexed.drop("_task", "_shift")


def with_lag_and_lead(rows: DataFrame, value: Column) -> DataFrame:
    """Add the previous and next row's `value` as `before` and `after`, null at either end.

    `rows` must have the `place` column added by `with_global_index`.
    """
    block_id = F.expr(f"place div {BLOCK_ROWS}")
    neighbour_block_ids = [
        F.expr(f"(place + {offset}) div {BLOCK_ROWS}") for offset in (-1, 0, 1)
    ]
    block_window = Window.partitionBy("_block").orderBy("place")
    return (
        rows.withColumn(
            "_block", F.explode(F.array_distinct(F.array(*neighbour_block_ids)))
        )
        .withColumns(
            {
                "before": F.lag(value).over(block_window),
                "after": F.lead(value).over(block_window),
            }
        )
        .filter(F.col("_block") == block_id)
        .drop("_block")
    )


def forward_fill(
    rows: DataFrame, group_col: str, value_col: str, n_positions: int
) -> DataFrame:
    """Fill nulls in `value_col` with the group's last non-null value at an earlier `place`.

    The `n_positions` positions are split into blocks. Values are filled within each block and then
    across blocks, so a window partition holds at most about the square root of the row count.
    """
    rows = rows.withColumn(
        "_block", F.expr(f"place div {max(BLOCK_ROWS, isqrt(n_positions))}")
    )
    last_non_null = F.max_by(
        value_col, F.when(F.col(value_col).isNotNull(), F.col("place"))
    )
    preceding_window = (
        Window.partitionBy(group_col)
        .orderBy("_block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carryover = (
        rows.groupBy(group_col, "_block")
        .agg(last_non_null.alias("_last"))
        .withColumn("_last", F.last("_last", ignorenulls=True).over(preceding_window))
    )
    block_window = Window.partitionBy(group_col, "_block").orderBy("place")
    filled = F.coalesce(F.last(value_col, ignorenulls=True).over(block_window), "_last")
    joined = rows.join(carryover, [group_col, "_block"])
    return joined.withColumn(value_col, filled).drop("_block", "_last")
