"""Group articles that mention the same people and organisations into story threads."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from newsbeat.functions.times import HOUR, time_bucket_index, seconds_between
from newsbeat.graphs.components import connected_components, relabel_nodes
from newsbeat.operators.distribution import lookup
from newsbeat.workspace import stage

# Keyword types that represent named entities.
ENTITY_TYPES = ("persons", "organizations")


def thread_articles(
    articles: DataFrame,
    max_gap: int = 48 * HOUR,
    entity_types: Sequence[str] = ENTITY_TYPES,
) -> DataFrame:
    """Assign each dated article to a thread: a connected component of articles that mention the
    same entity within `max_gap` seconds. The thread id is the component's minimum `_id`.
    """
    dated_articles = articles.dropna(subset=["_id", "pub_date"])
    components = connected_components(
        _build_story_edges(dated_articles, max_gap, entity_types)
    )
    time_spans = dated_articles.groupBy("_id").agg(
        F.min("pub_date").alias("first_at"), F.max("pub_date").alias("last_at")
    )
    members = stage(
        relabel_nodes(time_spans.withColumn("label", F.col("_id")), "label", components)
    )
    threads = members.groupBy("label").agg(
        F.min("_id").alias("thread_id"),
        F.count("*").alias("thread_size"),
        F.min("first_at").alias("thread_start"),
        F.max("last_at").alias("thread_end"),
    )
    article_labels = members.select("_id", "label")
    return lookup(article_labels, threads, ["label"], rows_per_key="thread_size").drop(
        "label"
    )


def _build_story_edges(
    articles: DataFrame, max_gap: int, entity_types: Sequence[str]
) -> DataFrame:
    """Build one edge per mention, with the same connectivity as linking all pairs within `max_gap`.

    Each entity's mentions are sessionized using time buckets of `max_gap` seconds. Mentions in one
    bucket are always within the gap, and two buckets merge if their nearest mentions are too. Every
    mention is linked to one representative article of its session. The window partition for an
    entity holds one row per bucket, however often the entity is mentioned.
    """
    mentions = (
        articles.select("_id", "pub_date", F.inline("keywords"))
        .filter(F.col("name").isin(list(entity_types)) & (F.col("value") != ""))
        .groupBy("value", time_bucket_index("pub_date", max_gap).alias("period"), "_id")
        .agg(F.min("pub_date").alias("first_at"), F.max("pub_date").alias("last_at"))
    )
    mentions = stage(mentions)
    periods = mentions.groupBy("value", "period").agg(
        F.min("first_at").alias("first_at"),
        F.max("last_at").alias("last_at"),
        F.min("_id").alias("least_id"),
        F.count("*").alias("mentions"),
    )
    entity_window = Window.partitionBy("value").orderBy("period")
    gap = seconds_between(F.lag("last_at").over(entity_window), "first_at")
    session_start_id = F.when(gap.isNull() | (gap > max_gap), F.col("least_id"))
    sessions = periods.withColumn("opener", session_start_id).select(
        "value",
        "period",
        "mentions",
        F.last("opener", True).over(entity_window).alias("neighbour"),
    )
    edges = lookup(mentions, sessions, ["value", "period"], rows_per_key="mentions")
    return edges.selectExpr("_id AS node", "neighbour")
