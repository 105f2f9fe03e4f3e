"""Streaming topic and keyword aggregations over hourly, sliding and session windows.

Sliding and session windows are written once finalized. Their readers add the open windows from the
state store, so complete results need no flush and the job can resume afterwards. Read between runs:
while a batch is committing, the windows it finalizes may be duplicated or missing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from newsbeat.functions.scoring import score_summary
from newsbeat.functions.times import utc_hour
from newsbeat.operators.articles import distinct_keywords
from newsbeat.operators.parsing import extract_message_articles
from newsbeat.operators.relevance import score_rows
from newsbeat.schemas import DOUBLE, LONG, STRING, TIMESTAMP, record
from newsbeat.sources.store import REPLACE, KeyedStore
from newsbeat.streaming.runs import Batch, StreamRun, read_output
from newsbeat.topic import DEFAULT_TOPIC, Topic

# Allowed lateness for messages that arrive out of `appended_at` order.
ARRIVAL_WATERMARK_DELAY = "1 minute"

HOURLY_COVERAGE = record(
    hour_start=TIMESTAMP,
    messages=LONG,
    relevant=LONG,
    mean_score=DOUBLE,
    top_score=DOUBLE,
)
KEYWORD_WINDOW = record(window_start=TIMESTAMP, keyword=STRING, mentions=LONG)
KEYWORD_SESSION = record(
    keyword=STRING, first_at=TIMESTAMP, last_at=TIMESTAMP, mentions=LONG
)

# Merge sessions within each partition first, to avoid shuffling every mention of a hot keyword.
_MERGE_SESSIONS_LOCALLY_CONF = {
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true"
}


def hourly_store(spark: SparkSession, path: str) -> KeyedStore:
    """Return the store that holds the latest metrics for each publication hour."""
    return KeyedStore(spark, path, HOURLY_COVERAGE, key=["hour_start"])


def start_hourly_coverage(
    messages: DataFrame, store: KeyedStore, run: StreamRun, topic: Topic = DEFAULT_TOPIC
) -> StreamingQuery:
    """Aggregate scores by publication hour and upsert the hours that each batch changed.

    There is no watermark, so late articles always update their hour. State is one row per hour.
    """
    scored = score_rows(extract_message_articles(messages), topic).dropna(
        subset=["pub_date", "relativity"]
    )
    hourly_metrics = scored.groupBy(utc_hour("pub_date").alias("hour_start")).agg(
        *score_summary(count_as="messages"), F.max("relativity").alias("top_score")
    )

    def upsert_batch(batch: Batch) -> bool:
        return store.apply(batch.rows.withColumn("op", F.lit(REPLACE)), batch.write_id)

    return run.for_each_batch(hourly_metrics, upsert_batch, mode="update")


def keyword_mentions(
    messages: DataFrame, watermark_delay: str = ARRIVAL_WATERMARK_DELAY
) -> DataFrame:
    """Return one row per message and distinct `keyword`, watermarked on `appended_at`."""
    mentions = extract_message_articles(messages, ["keywords"]).select(
        "appended_at", F.explode(distinct_keywords()).alias("keyword")
    )
    return mentions.withWatermark("appended_at", watermark_delay)


def start_keyword_windows(
    messages: DataFrame,
    path: str,
    run: StreamRun,
    length: str = "24 hours",
    slide: str = "6 hours",
    min_mentions: int = 3,
    watermark_delay: str = ARRIVAL_WATERMARK_DELAY,
) -> StreamingQuery:
    """Write the keywords with at least `min_mentions` in each finalized sliding window."""
    window = F.window("appended_at", length, slide)
    counts = (
        keyword_mentions(messages, watermark_delay).groupBy(window, "keyword").count()
    )
    return run.logging_drops().to_folder(
        _filter_frequent_keywords(counts, min_mentions), path
    )


def read_keyword_windows(
    spark: SparkSession, path: str, run: StreamRun, min_mentions: int = 3
) -> DataFrame:
    """Read the finalized windows, plus any open windows from the state store."""
    finalized = read_output(spark, path, KEYWORD_WINDOW)
    if not run.has_state(spark):
        return finalized
    open_windows = run.saved_state(spark).select("key.*", "value.count")
    return finalized.unionByName(_filter_frequent_keywords(open_windows, min_mentions))


def _filter_frequent_keywords(counts: DataFrame, min_mentions: int) -> DataFrame:
    frequent = counts.filter(F.col("count") >= min_mentions)
    return frequent.selectExpr(
        "window.start AS window_start", "keyword", "count AS mentions"
    )


def start_keyword_sessions(
    messages: DataFrame,
    path: str,
    run: StreamRun,
    gap: str = "24 hours",
    watermark_delay: str = ARRIVAL_WATERMARK_DELAY,
) -> StreamingQuery:
    """Write each keyword's session window once more than `gap` has passed without a mention."""
    sessions = (
        keyword_mentions(messages, watermark_delay)
        .groupBy("keyword", F.session_window("appended_at", gap))
        .agg(
            F.min("appended_at").alias("first_at"),
            F.max("appended_at").alias("last_at"),
            F.count("*").alias("mentions"),
        )
        .select(*KEYWORD_SESSION.names)
    )
    return (
        run.with_settings(_MERGE_SESSIONS_LOCALLY_CONF)
        .logging_drops()
        .to_folder(sessions, path)
    )


def read_keyword_sessions(spark: SparkSession, path: str, run: StreamRun) -> DataFrame:
    """Read the finalized sessions, plus any open sessions from the state store."""
    finalized = read_output(spark, path, KEYWORD_SESSION)
    if not run.has_state(spark):
        return finalized
    open_sessions = run.saved_state(spark).selectExpr(
        "key.keyword",
        "value.min AS first_at",
        "value.max AS last_at",
        "value.count AS mentions",
    )
    return finalized.unionByName(open_sessions)
