"""DataFrame helpers for reading a corpus and adding result columns, regardless of its schema."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from newsbeat.operators.distribution import salted_join, repartition_if_needed


def read_corpus(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read `<folder>/<name>.parquet`, repartitioning if needed to use all cores."""
    return repartition_if_needed(spark.read.parquet(f"{folder}/{name}.parquet"))


def deduplicate_by_doc_id(docs: DataFrame) -> DataFrame:
    """Keep the row with the maximum `text` for each `doc_id`, plus all rows with a null id.

    Only the ids are shuffled unless there are duplicates.
    """
    with_id = docs.filter("doc_id IS NOT NULL")
    if with_id.groupBy("doc_id").count().filter("count > 1").isEmpty():
        return docs
    max_row = F.expr("max_by(struct(*), struct(text, to_json(struct(*))))")
    deduplicated = with_id.groupBy("doc_id").agg(max_row.alias("row")).select("row.*")
    return deduplicated.union(docs.filter("doc_id IS NULL"))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to `name` until it does not collide with a column of `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Expand a struct into top-level columns, replacing existing columns of the same name."""
    temp_col = unique_column_name(df, "_fields")
    df = df.withColumn(temp_col, struct_col)
    return (
        df.drop(*df.schema[temp_col].dataType.names)
        .select("*", f"{temp_col}.*")
        .drop(temp_col)
    )


def left_join_results(
    df: DataFrame, results: DataFrame, on: str = "doc_id"
) -> DataFrame:
    """Left join `results`, which must have at most one row per key. Unmatched rows get nulls.

    Hints a shuffle hash join on the narrow results to avoid sorting the wide rows. Join keys other
    than `doc_id` may repeat in `df`, so their hot values are salted.
    """
    result_cols = [name for name in results.columns if name != on]
    df, results = df.drop(*result_cols), results.hint("shuffle_hash")
    join_fn = DataFrame.join if on == "doc_id" else salted_join
    return join_fn(df, results, [on], "left").select(
        *(f"`{name}`" for name in df.columns), *result_cols
    )
