"""Readers for the input tables, each stored as `<folder>/<name>.parquet`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from newsbeat import schemas
from newsbeat.operators.distribution import repartition_if_needed

TABLES = {
    "articles": schemas.ARTICLE,
    "topic_messages": schemas.MESSAGE,
    "archive_responses": schemas.ARCHIVE_RESPONSE,
    "poll_snapshots": schemas.POLL_SNAPSHOT,
    "collection_changes": schemas.CHANGE_EVENT,
    "relevance_labels": schemas.VERDICT,
    "watchlists": schemas.WATCHLIST,
}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(TABLES[name]).parquet(f"{folder}/{name}.parquet")


def read_repartitioned(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table, repartitioning if needed so that parsing or tokenization uses all cores."""
    return repartition_if_needed(read_table(spark, folder, name))
