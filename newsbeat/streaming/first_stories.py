"""First story detection: classify live articles as new stories or follow-ups."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from newsbeat.functions.times import time_bucket_index
from newsbeat.operators.articles import head_main, filter_with_id
from newsbeat.operators.parsing import MESSAGE_ORDER, extract_message_articles
from newsbeat.schemas import INT, LONG, STRING, STRINGS, TIMESTAMP, record
from newsbeat.sources.folders import AppendTable
from newsbeat.sources.store import INSERT, KeyedStore
from newsbeat.streaming.runs import Batch, StreamRun
from newsbeat.workspace import stage, staging_scope

DEFAULT_LOOKBACK = timedelta(hours=48)

STORY_ALERT = record(_id=STRING, appended_at=TIMESTAMP, head_main=STRING, names=STRINGS)
CLASSIFIED_ARTICLE = record(
    STORY_ALERT, partition_no=INT, msg_offset=LONG, follows_id=STRING
)

_ENTITY_NAMES_SQL = """array_distinct(filter(
    keywords, keyword -> keyword.name IN ('persons', 'organizations') AND keyword.value != ''
).value)"""

# An entity's mentions are sorted within time buckets of this length, and then across buckets.
_PERIOD_SECONDS = 60


class FirstStoryMonitor:
    """Classifies each article once, on its first message that names a person or organisation.

    An article is a follow-up to the latest earlier article within `lookback` that shares an entity
    name. An article with no predecessor is a new story and is also appended to `alerts`. Messages
    must arrive in order.
    """

    def __init__(
        self, spark: SparkSession, path: str, lookback: timedelta = DEFAULT_LOOKBACK
    ):
        self.judged = KeyedStore(spark, f"{path}/judged", CLASSIFIED_ARTICLE)
        self.alerts = AppendTable(spark, f"{path}/alerts", STORY_ALERT)
        self._memory = lookback

    def start(self, messages: DataFrame, run: StreamRun) -> StreamingQuery:
        articles = filter_with_id(
            extract_message_articles(messages, ["_id", "headline", "keywords"])
        )
        enriched = articles.withColumns(
            {"head_main": head_main(), "names": F.expr(_ENTITY_NAMES_SQL)}
        )
        return run.for_each_batch(
            enriched.filter("size(names) > 0").select(
                "_id", *MESSAGE_ORDER, "head_main", "names"
            ),
            self._deliver,
        )

    def _deliver(self, batch: Batch) -> bool:
        if self.judged.has_write(batch.write_id):
            return False
        with staging_scope(batch.rows.sparkSession):
            earliest = F.min(F.struct(*MESSAGE_ORDER, "head_main", "names")).alias(
                "first"
            )
            first_messages = stage(
                batch.rows.groupBy("_id").agg(earliest).select("_id", "first.*")
            )
            new_articles = stage(self.judged.absent(first_messages))
            start_micros = new_articles.agg(
                F.min(F.unix_micros("appended_at"))
            ).first()[0]
            cutoff = F.timestamp_micros(F.lit(start_micros).cast("long")) - self._memory
            recent = self.judged.changes().filter(F.col("appended_at") >= cutoff)
            predecessors = _find_predecessors(
                new_articles.union(recent.select(*new_articles.columns)), self._memory
            )
            classified = stage(new_articles.join(predecessors, "_id", "left"))
            # Write alerts first, so a retry between the two writes yields the same classifications.
            self.alerts.append(classified.filter("follows_id IS NULL"), batch.write_id)
            return self.judged.apply(
                classified.withColumn("op", F.lit(INSERT)), batch.write_id
            )


def _find_predecessors(articles: DataFrame, lookback: timedelta) -> DataFrame:
    """Map each `_id` to the latest earlier article within `lookback` that shares an entity name."""
    mentions = articles.select(
        F.explode("names").alias("name"),
        time_bucket_index("appended_at", _PERIOD_SECONDS).alias("period"),
        F.struct(*MESSAGE_ORDER, "_id").alias("article"),
    )
    last_in_previous_bucket = (
        mentions.groupBy("name", "period")
        .agg(F.max("article").alias("last"))
        .withColumn(
            "last", F.lag("last").over(Window.partitionBy("name").orderBy("period"))
        )
    )
    bucket_window = Window.partitionBy("name", "period").orderBy("article")
    return (
        mentions.join(last_in_previous_bucket, ["name", "period"])
        .withColumn("before", F.coalesce(F.lag("article").over(bucket_window), "last"))
        .filter(F.col("before.appended_at") >= F.col("article.appended_at") - lookback)
        .groupBy("article._id")
        .agg(F.max("before")["_id"].alias("follows_id"))
    )
