"""Plans that run the streaming jobs against the recorded input tables."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsbeat.functions.times import utc_month
from newsbeat.jobs.documents import DOCUMENT_SCHEMA, document_store, recover_dropped
from newsbeat.jobs.publishing import message_log, publish_archive, publish_articles
from newsbeat.months import MonthRange
from newsbeat.operators.articles import VERSION_KEY
from newsbeat.operators.distribution import greatest_per_key
from newsbeat.plans.archive import BACKFILL_END, BACKFILL_START
from newsbeat.schemas import INT, LONG, SCORED_ARTICLE, STRING, TIMESTAMP
from newsbeat.sources.folders import AppendTable
from newsbeat.sources.store import KeyedStore
from newsbeat.sources.tables import read_repartitioned, read_table
from newsbeat.streaming import (
    activity,
    alerts,
    changes,
    latency,
    live,
    scoring,
    subscription,
)
from newsbeat.streaming.dedup import start_redelivery_dedup
from newsbeat.streaming.first_stories import FirstStoryMonitor
from newsbeat.streaming.ingest import start_ingest, start_relay
from newsbeat.streaming.replay import MONTH, QUARTER, Backlog, Replay
from newsbeat.streaming.runs import Batch, StreamRun, read_output
from newsbeat.workspace import new_folder

SUBSCRIBED_AT = datetime(2022, 1, 1, tzinfo=timezone.utc)


def relevance_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Score messages and write them to the document store, using a one-minute watermark."""
    replay = Replay(spark, MONTH)
    messages = replay.table(folder, "topic_messages")
    store = document_store(spark, replay.path("documents"))
    replay.play(lambda run: scoring.start_relevance_stream(messages, store, run))
    return store.read().select(*SCORED_ARTICLE.names)


def stream_stateful_regroup(spark: SparkSession, folder: str) -> DataFrame:
    """Log each article version finalized by the watermark, with its duplicates merged."""
    return _log_versions(spark, folder)[0].read()


def stream_watermark(spark: SparkSession, folder: str) -> DataFrame:
    """Report watermark progress and dropped rows for each micro-batch."""
    return scoring.read_batch_reports(spark, _log_versions(spark, folder)[1])


def _log_versions(spark: SparkSession, folder: str) -> tuple[AppendTable, StreamRun]:
    replay = Replay(spark, MONTH)
    messages = replay.table(folder, "topic_messages")
    versions = AppendTable(spark, replay.path("versions"), SCORED_ARTICLE)
    replay.play(lambda run: scoring.start_version_log(messages, versions, run))
    return versions, replay.run


def stream_late_drop(spark: SparkSession, folder: str) -> DataFrame:
    """List the late messages dropped by the watermark, so that they can be backfilled."""
    replay = Replay(spark, MONTH)
    messages = replay.table(folder, "topic_messages")
    dropped = AppendTable(spark, replay.path("dropped"), scoring.DROPPED_MESSAGE)
    replay.play(lambda run: scoring.start_late_audit(messages, dropped, run))
    return dropped.read()


def late_article_recovery(spark: SparkSession, folder: str) -> DataFrame:
    """Score and store messages, then backfill the articles dropped by the watermark."""
    replay = Replay(spark, MONTH)
    messages = replay.table(folder, "topic_messages")
    store = document_store(spark, replay.path("documents"))
    dropped = AppendTable(spark, replay.path("dropped"), scoring.DROPPED_MESSAGE)
    replay.play(
        lambda run: scoring.start_relevance_stream(
            messages, store, run.part("scoring")
        ),
        lambda run: scoring.start_late_audit(messages, dropped, run.part("audit")),
    )
    recover_dropped(read_table(spark, folder, "topic_messages"), dropped.read(), store)
    return store.read().select(*SCORED_ARTICLE.names, "origin")


def document_sink(spark: SparkSession, folder: str) -> DataFrame:
    """Store scored messages and report each document's last batch and write count."""
    last_batch = utc_month("appended_at").alias("last_batch")
    writes = _store_messages(spark, folder).history()
    writes = writes.select(*VERSION_KEY, "relativity", last_batch, "commit_no")
    return greatest_per_key(writes, ["_id"], ["commit_no"], count_as="writes").drop(
        "commit_no"
    )


def stream_batch_delivery(spark: SparkSession, folder: str) -> DataFrame:
    """Count the documents that each micro-batch inserted and replaced in the store."""
    writes = _store_messages(spark, folder).history()
    return writes.groupBy(
        "commit_no", utc_month("appended_at").alias("batch_month")
    ).agg(
        F.expr("count_if(op = 'insert') AS inserted"),
        F.expr("count_if(op = 'replace') AS replaced"),
    )


def store_insert_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Stream from the document store and emit each article when it is first inserted."""
    feed_path = new_folder(spark, "feed")
    run = StreamRun.until_caught_up(new_folder(spark, "checkpoint"))
    changes.start_store_feed(
        _store_messages(spark, folder), feed_path, run
    ).awaitTermination()
    return read_output(spark, feed_path, DOCUMENT_SCHEMA).select(
        "_id",
        utc_month("appended_at").alias("batch_month"),
        "head_main",
        "pub_date",
        "relativity",
    )


def _store_messages(spark: SparkSession, folder: str) -> KeyedStore:
    replay = Replay(spark, MONTH)
    messages = replay.table(folder, "topic_messages")
    store = document_store(spark, replay.path("documents"))
    replay.play(lambda run: scoring.start_document_sink(messages, store, run))
    return store


def live_poll_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Stream poll snapshots and publish each article that is at most one poll interval old."""
    backlog = Backlog(spark)
    polls = backlog.table(folder, "poll_snapshots")
    headers = {"poll_id": LONG, "doc_index": INT, "_id": STRING, "pub_date": TIMESTAMP}
    log = message_log(spark, backlog.path("log"), **headers)
    backlog.play(lambda run: live.start_forwarding(polls, log, run))
    return log.read().withColumn("value", F.col("value").cast("string"))


def live_poll_to_store(spark: SparkSession, folder: str) -> DataFrame:
    """Score each poll's recent articles and upsert them into the document store."""
    backlog = Backlog(spark)
    polls = backlog.table(folder, "poll_snapshots")
    store = document_store(spark, backlog.path("documents"))
    backlog.play(lambda run: live.start_live_scoring(polls, store, run))
    return store.read().select(*SCORED_ARTICLE.names)


def backfill_then_live_run(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill, then ingest live polls; report which mode inserted and last wrote each article."""
    backlog = Backlog(spark)
    store = document_store(spark, backlog.path("documents"))
    feed_path = backlog.path("feed")
    settings = {
        "responses": read_repartitioned(spark, folder, "archive_responses"),
        "polls": backlog.table(folder, "poll_snapshots"),
        "start_month": BACKFILL_START,
        "end_month": BACKFILL_END,
        "archive": True,
        "live": True,
    }
    backlog.play(lambda run: start_ingest(store, feed_path, run, **settings)["feed"])
    inserts = read_output(spark, feed_path, DOCUMENT_SCHEMA).selectExpr(
        "_id", "origin AS inserted_by"
    )
    documents = store.read().join(inserts, "_id")
    return documents.selectExpr(
        "_id",
        "head_main",
        "pub_date",
        "relativity",
        "inserted_by",
        "origin AS written_by",
    )


def ingest_via_topic_to_collection(spark: SparkSession, folder: str) -> DataFrame:
    """Publish a backfill and then polls to a topic; write the scored messages to a collection."""
    backlog = Backlog(spark)
    log = message_log(spark, backlog.path("log"))
    collection = KeyedStore(spark, backlog.path("collection"), SCORED_ARTICLE)
    months = MonthRange.parse(BACKFILL_START, BACKFILL_END)
    publish_archive(read_repartitioned(spark, folder, "archive_responses"), months, log)
    streams = {
        "polls": backlog.table(folder, "poll_snapshots"),
        "messages": log.stream(),
    }
    backlog.play(
        lambda run: start_relay(log, run, collection=collection, **streams)["scoring"]
    )
    return collection.read()


def topic_publish(spark: SparkSession, folder: str) -> DataFrame:
    """Publish each incoming article to the message log as a message without a key."""
    backlog = Backlog(spark)
    articles = backlog.table(folder, "articles")
    log = message_log(spark, backlog.path("log"), _id=STRING)

    def publish_batch(batch: Batch) -> bool:
        return publish_articles(batch.rows, log, batch.write_id)

    backlog.play(lambda run: run.for_each_batch(articles, publish_batch))
    return log.read().withColumn("value", F.col("value").cast("string"))


def topic_stream_scan(
    spark: SparkSession, folder: str, start: subscription.StartPosition = SUBSCRIBED_AT
) -> DataFrame:
    """Subscribe to the message log at `start` and read all subsequent messages as text."""
    backlog = Backlog(spark)
    log = read_table(spark, folder, "topic_messages")
    output_path = backlog.path("texts")
    messages = subscription.subscribe(
        backlog.table(folder, "topic_messages"), log, backlog.run, start
    )
    backlog.play(lambda run: subscription.start_text_reader(messages, output_path, run))
    return read_output(spark, output_path, subscription.RECEIVED_TEXT)


def stream_redelivery_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate redelivered messages, regardless of how late the duplicates arrive."""
    replay = Replay(spark, QUARTER)
    messages = replay.table(folder, "topic_messages")
    position_fields = {
        "partition_no": INT,
        "msg_offset": LONG,
        "appended_at": TIMESTAMP,
    }
    log = message_log(
        spark, replay.path("log"), **position_fields, _id=STRING, head_main=STRING
    )
    replay.play(lambda run: start_redelivery_dedup(messages, log, run))
    return log.read().drop("value")


def insert_change_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Consume a collection's change events and emit each insert once."""
    backlog = Backlog(spark)
    events = backlog.table(folder, "collection_changes")
    inserts = AppendTable(spark, backlog.path("inserts"), changes.CHANGED_DOCUMENT)
    backlog.play(lambda run: changes.start_insert_feed(events, inserts, run))
    return inserts.read()


def stream_collection_mirror(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain a queryable replica of a collection by applying its change events."""
    backlog = Backlog(spark)
    events = backlog.table(folder, "collection_changes")
    mirror = changes.mirror_store(spark, backlog.path("mirror"))
    backlog.play(lambda run: changes.start_mirror(events, mirror, run))
    return mirror.read().selectExpr("article_id", "* EXCEPT (article_id)")


def stream_hourly_relevance(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate topic coverage by publication hour, updating it as late articles arrive."""
    backlog = Backlog(spark)
    messages = backlog.table(folder, "topic_messages")
    store = activity.hourly_store(spark, backlog.path("hours"))
    backlog.play(lambda run: activity.start_hourly_coverage(messages, store, run))
    return store.read()


def stream_keyword_sliding_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count frequent keywords in 24-hour windows that slide every six hours."""
    replay = Replay(spark, QUARTER)
    messages = replay.table(folder, "topic_messages")
    output_path = replay.path("windows")
    replay.play(lambda run: activity.start_keyword_windows(messages, output_path, run))
    return activity.read_keyword_windows(spark, output_path, replay.run)


def stream_keyword_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Group each keyword's mentions into session windows with a 24-hour inactivity gap."""
    replay = Replay(spark, QUARTER)
    messages = replay.table(folder, "topic_messages")
    output_path = replay.path("spells")
    replay.play(lambda run: activity.start_keyword_sessions(messages, output_path, run))
    return activity.read_keyword_sessions(spark, output_path, replay.run)


def stream_watchlist_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Emit one alert per watchlist for each article that meets the watchlist's threshold."""
    replay = Replay(spark, QUARTER)
    messages = replay.table(folder, "topic_messages")
    watchlists = read_table(spark, folder, "watchlists")
    store = alerts.alert_store(spark, replay.path("alerts"))
    replay.play(
        lambda run: alerts.start_watchlist_alerts(messages, watchlists, store, run)
    )
    return store.read()


def stream_coverage_spikes(spark: SparkSession, folder: str) -> DataFrame:
    """Alert on days when a term is in at least twice as many articles as in the week before."""
    replay = Replay(spark, QUARTER)
    messages = replay.table(folder, "topic_messages")
    monitor = alerts.SpikeMonitor(spark, replay.path("spikes"))
    replay.play(lambda run: monitor.start(messages, run))
    return monitor.read(replay.run)


def stream_first_story_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Flag an article as a new story if no recent article mentions its people or organisations."""
    replay = Replay(spark, QUARTER)
    messages = replay.table(folder, "topic_messages")
    monitor = FirstStoryMonitor(spark, replay.path("stories"))
    replay.play(lambda run: monitor.start(messages, run))
    return monitor.judged.read().selectExpr(
        "_id",
        "appended_at",
        "head_main",
        "follows_id IS NULL AS new_story",
        "follows_id",
    )


def stream_store_latency(spark: SparkSession, folder: str) -> DataFrame:
    """Join messages to insert events to measure write latency and find messages never stored."""
    replay = Replay(spark, QUARTER)
    messages = replay.table(folder, "topic_messages")
    events = replay.table(folder, "collection_changes")
    output_path = replay.path("latencies")
    replay.play(
        lambda run: latency.start_latency_join(messages, events, output_path, run)
    )
    return latency.read_latencies(spark, output_path, replay.run)
