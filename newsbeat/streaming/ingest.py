"""End-to-end ingestion: backfill, then live updates, either directly or through a message topic."""

from __future__ import annotations

import hashlib
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from newsbeat import files
from newsbeat.jobs.archive import land_missing_months, read_landed
from newsbeat.jobs.documents import DocumentSink, backfill, document_store
from newsbeat.jobs.publishing import MessageSink, publish_archive
from newsbeat.months import DEFAULT_START, MonthRange
from newsbeat.schemas import POLL_SNAPSHOT
from newsbeat.sources.archive_service import ArchiveService, request_path
from newsbeat.sources.folders import AppendTable
from newsbeat.sources.store import KeyedStore
from newsbeat.streaming.changes import start_store_feed
from newsbeat.streaming.live import start_forwarding, start_live_scoring, start_polling
from newsbeat.streaming.runs import StreamRun
from newsbeat.streaming.scoring import start_relevance_stream
from newsbeat.topic import DEFAULT_TOPIC, Topic

Queries = dict[str, StreamingQuery]


def start_ingest(
    store: KeyedStore,
    feed_path: str,
    run: StreamRun,
    *,
    responses: DataFrame | None = None,
    polls: DataFrame | None = None,
    start_month: str = DEFAULT_START,
    end_month: str | None = None,
    archive: bool = True,
    live: bool = False,
    topic: Topic = DEFAULT_TOPIC,
) -> Queries:
    """Populate the store and write each inserted article once to the feed at `feed_path`.

    With `archive`, the `responses` in the month range are scored first; a restart with the same
    months and topic skips this backfill. With `live`, the `polls` stream is then upserted into the
    same store. Returns the started queries, keyed by `live` and `feed`.
    """
    months = MonthRange.parse(start_month, end_month)
    if archive and responses is None:
        raise ValueError("archive mode needs responses")
    if live and polls is None:
        raise ValueError("live mode needs a stream of polls")

    if archive:
        backfill(
            responses, months, store, topic, _digest(run.checkpoint, months, topic)
        )
    queries = {}
    if live:
        queries["live"] = _await_if_bounded(
            start_live_scoring(polls, store, run.part("live"), topic), run
        )
    queries["feed"] = start_store_feed(store, feed_path, run.part("feed"))
    return queries


def start_relay(
    sink: MessageSink,
    run: StreamRun,
    *,
    polls: DataFrame | None = None,
    messages: DataFrame | None = None,
    collection: DocumentSink | None = None,
    topic: Topic = DEFAULT_TOPIC,
) -> Queries:
    """Start the queries that write to and read from the message log.

    If `polls` is given, `forwarding` publishes their articles to `sink`. If `collection` is given,
    `scoring` scores `messages` and writes the results to it.
    """
    queries = {}
    if polls is not None:
        queries["forwarding"] = _await_if_bounded(
            start_forwarding(polls, sink, run.part("forwarding")), run
        )
    if collection is not None:
        queries["scoring"] = start_relevance_stream(
            messages, collection, run.part("scoring"), topic
        )
    return queries


class ServiceIntake:
    """Ingests from the archive service, storing raw responses under `folder`.

    Responses are written to the `landing` and `polls` subfolders. `months` is the optional range
    to backfill, and `live` enables polling. A restart refetches only months that failed or had not
    ended, and parses only months with a new response.
    """

    def __init__(
        self,
        spark: SparkSession,
        service: ArchiveService,
        access_key: str,
        folder: str,
        months: MonthRange | None,
        live: bool,
    ):
        self._spark = spark
        self._service = service
        self._access_key = access_key
        self._folder = folder
        self._months = months
        self._live = live
        self._snapshots = AppendTable(spark, f"{folder}/polls", POLL_SNAPSHOT)

    def start_into_store(self, run: StreamRun, topic: Topic = DEFAULT_TOPIC) -> Queries:
        """Run `start_ingest` with the store under `documents` and the feed under `inserts`."""
        store = document_store(self._spark, f"{self._folder}/documents")

        def score_responses(responses: DataFrame, write_id: str) -> None:
            backfill(responses, self._months, store, topic, write_id, keep_greater=True)

        self._catch_up(_digest(run.checkpoint, topic), score_responses)
        options = {
            "archive": False,
            "live": self._live,
            "polls": self._snapshots.stream(),
        }
        polling = self._start_polling(run)
        return polling | start_ingest(
            store, f"{self._folder}/inserts", run, topic=topic, **options
        )

    def start_into_log(
        self, sink: MessageSink, run: StreamRun, **relay_kwargs
    ) -> Queries:
        """Publish the archive months, then the polls. `relay_kwargs` is passed to `start_relay`."""

        def publish_responses(responses: DataFrame, write_id: str) -> None:
            publish_archive(responses, self._months, sink, write_id)

        self._catch_up(_digest(run.checkpoint), publish_responses)
        polls = self._snapshots.stream() if self._live else None
        return self._start_polling(run) | start_relay(
            sink, run, polls=polls, **relay_kwargs
        )

    def _catch_up(
        self, consumer_id: str, handler: Callable[[DataFrame, str], None]
    ) -> None:
        """Land missing months, then call `handler` on those this consumer has not processed."""
        if self._months is None:
            return
        spark = self._spark
        landing = f"{self._folder}/landing"
        usable = land_missing_months(
            spark, self._service, self._months, self._access_key, landing
        )
        markers = {
            path: f"{self._folder}/receipts/{consumer_id}/{path}-{n}"
            for path, n in usable.items()
        }
        pending = {
            path: marker
            for path, marker in sorted(markers.items())
            if not files.exists(spark, marker)
        }
        if pending:
            responses = read_landed(spark, landing).filter(
                request_path().isin(list(pending))
            )
            handler(responses, _digest(pending))
        for marker in pending.values():
            files.write_text_atomic(spark, marker, "")

    def _start_polling(self, run: StreamRun) -> Queries:
        if not self._live:
            return {}
        query = start_polling(
            self._service, self._access_key, self._snapshots, run.part("polling")
        )
        return {"polling": _await_if_bounded(query, run)}


def _await_if_bounded(query: StreamingQuery, run: StreamRun) -> StreamingQuery:
    """Wait for an `availableNow` query to finish, so downstream queries see all of its output."""
    if run.trigger.get("availableNow"):
        query.awaitTermination()
    return query


def _digest(*parts: object) -> str:
    return hashlib.sha256(repr(parts).encode()).hexdigest()[:32]
