"""Live mode: poll the archive service and process the resulting snapshots."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace
from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from newsbeat.jobs.documents import POLL_ORDER, DocumentSink, as_documents
from newsbeat.jobs.publishing import MessageSink
from newsbeat.months import MONTH_COLUMNS, MonthRange
from newsbeat.operators.articles import VERSION_KEY, VERSION_ORDER, filter_scorable
from newsbeat.operators.parsing import SCORING_FIELDS
from newsbeat.operators.polls import POLL_INTERVAL_SECONDS, get_recent_articles
from newsbeat.operators.relevance import count_duplicates, merge_duplicates
from newsbeat.sources.archive_service import ArchiveService, fetch_months
from newsbeat.sources.folders import AppendTable
from newsbeat.streaming.runs import Batch, StreamRun
from newsbeat.topic import DEFAULT_TOPIC, Topic


def start_polling(
    service: ArchiveService,
    access_key: str,
    snapshots: AppendTable,
    run: StreamRun,
    interval: int = POLL_INTERVAL_SECONDS,
    now: Callable[[], datetime] = lambda: datetime.now(timezone.utc),
) -> StreamingQuery:
    """Poll the service every `interval` seconds and append its responses as snapshots.

    Each poll requests every month that overlaps the last interval, so articles published just
    before a month ends are not missed. A failed request is stored as a snapshot without a body.
    """
    spark = snapshots.spark

    def poll(batch: Batch) -> bool:
        polled_at = now()
        months = MonthRange.covering(polled_at - timedelta(seconds=interval), polled_at)
        poll_id = F.coalesce(
            "fetch_id", F.xxhash64(F.lit(batch.write_id), *MONTH_COLUMNS)
        )
        responses = fetch_months(spark, service, months, access_key)
        responses = responses.withColumns(
            {"poll_id": poll_id, "polled_at": F.lit(polled_at)}
        )
        return snapshots.append(responses, batch.write_id)

    rate_stream = (
        spark.readStream.format("rate-micro-batch").option("rowsPerBatch", 1).load()
    )
    polling_run = replace(
        run, trigger=run.trigger or {"processingTime": f"{interval} seconds"}
    )
    return polling_run.for_each_batch(rate_stream, poll)


def start_forwarding(
    polls: DataFrame,
    sink: MessageSink,
    run: StreamRun,
    interval: int = POLL_INTERVAL_SECONDS,
) -> StreamingQuery:
    """Publish each poll's recent articles to the message log, with all their fields."""
    messages = get_recent_articles(polls, interval=interval).select(
        "poll_id",
        "doc_index",
        "_id",
        "pub_date",
        F.col("doc").cast("binary").alias("value"),
    )
    return run.for_each_batch(
        messages, lambda batch: sink.append(batch.rows, batch.write_id)
    )


def start_live_scoring(
    polls: DataFrame,
    store: DocumentSink,
    run: StreamRun,
    topic: Topic = DEFAULT_TOPIC,
    interval: int = POLL_INTERVAL_SECONDS,
) -> StreamingQuery:
    """Score each poll's recent articles and upsert them, keeping the latest poll's version.

    A snapshot is a single row and never spans batches, so merging its duplicates needs no state.
    """

    def process_batch(batch: Batch) -> bool:
        scored = merge_duplicates(
            count_duplicates(batch.rows, POLL_ORDER), topic, POLL_ORDER
        )
        documents = as_documents(scored, "live", [*POLL_ORDER, *VERSION_ORDER])
        return store.upsert(documents, batch.write_id)

    articles = filter_scorable(get_recent_articles(polls, SCORING_FIELDS, interval))
    return run.for_each_batch(
        articles.select(*POLL_ORDER, *VERSION_KEY, "keyword_values"), process_batch
    )
