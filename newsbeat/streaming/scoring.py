"""Streaming jobs that score the message log and write to the document store."""

from __future__ import annotations

import json
import logging
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from newsbeat import files
from newsbeat.functions.times import DAY, truncate_to_seconds
from newsbeat.jobs.documents import DocumentSink, as_documents, score_rows_independently
from newsbeat.operators.articles import VERSION_ORDER, filter_scorable
from newsbeat.operators.parsing import extract_message_articles, parse_messages
from newsbeat.operators.relevance import count_duplicates, merge_duplicates
from newsbeat.schemas import INT, LONG, SCORED_ARTICLE, STRING, TIMESTAMP, record
from newsbeat.sources.folders import AppendTable
from newsbeat.streaming.runs import Batch, StreamRun
from newsbeat.topic import DEFAULT_TOPIC, Topic

_log = logging.getLogger(__name__)

WATERMARK_DELAY_SECONDS = 60

# Spark's watermark cannot be earlier than 1970, so shift event times forward by 2,000 years.
_EVENT_TIME_OFFSET_SECONDS = 730_485 * DAY

DROPPED_MESSAGE = record(
    partition_no=INT,
    msg_offset=LONG,
    _id=STRING,
    pub_date=TIMESTAMP,
    watermark=TIMESTAMP,
    reason=STRING,
)
BATCH_REPORT = record(
    batch_no=LONG, watermark=TIMESTAMP, articles=LONG, undated=LONG, late=LONG
)

# By default Spark filters late rows with the previous batch's watermark to support chained
# stateful operators. With a single operator, the watermark can reflect all preceding batches.
_SINGLE_WATERMARK_CONF = {"spark.sql.streaming.statefulOperator.allowMultiple": "false"}


def count_finalized_duplicates(
    messages: DataFrame, delay_seconds: int = WATERMARK_DELAY_SECONDS
) -> DataFrame:
    """Count each version's duplicates across batches, emitting once the watermark reaches it.

    All keyword lists of a version share its event time, so they are emitted in the same batch.
    """
    shifted_event_time = F.timestamp_seconds(
        F.unix_seconds("pub_date") + _EVENT_TIME_OFFSET_SECONDS
    )
    dated_df = filter_scorable(extract_message_articles(messages)).filter(
        "pub_date IS NOT NULL"
    )
    watermarked_df = dated_df.withColumn("clock", shifted_event_time).withWatermark(
        "clock", f"{delay_seconds} seconds"
    )
    return count_duplicates(watermarked_df, within=["clock"]).drop("clock")


def start_relevance_stream(
    messages: DataFrame,
    store: DocumentSink,
    run: StreamRun,
    topic: Topic = DEFAULT_TOPIC,
    delay_seconds: int = WATERMARK_DELAY_SECONDS,
) -> StreamingQuery:
    """Merge the duplicates of each article version, score it and upsert it into the store.

    A version is written once a message `delay_seconds` newer has arrived. Articles older than
    that, or undated, are dropped and logged; see also `read_batch_reports` and `start_late_audit`.
    """

    def upsert_documents(duplicate_counts: DataFrame, write_id: str) -> bool:
        return store.upsert(
            as_documents(merge_duplicates(duplicate_counts, topic), "log"), write_id
        )

    return _start_merge_query(messages, upsert_documents, run, delay_seconds)


def start_version_log(
    messages: DataFrame,
    table: AppendTable,
    run: StreamRun,
    topic: Topic = DEFAULT_TOPIC,
    delay_seconds: int = WATERMARK_DELAY_SECONDS,
) -> StreamingQuery:
    """Like `start_relevance_stream`, but append every finalized version, with or without `_id`."""

    def append_versions(duplicate_counts: DataFrame, write_id: str) -> bool:
        return table.append(merge_duplicates(duplicate_counts, topic), write_id)

    return _start_merge_query(messages, append_versions, run, delay_seconds)


def _start_merge_query(
    messages: DataFrame,
    write_fn: Callable[[DataFrame, str], bool],
    run: StreamRun,
    delay_seconds: int,
) -> StreamingQuery:
    """Pass each batch of `count_finalized_duplicates` to `write_fn` and report dropped rows.

    Spark counts late rows only after partial aggregation. To get exact counts, the dates of all
    messages bypass the aggregation and are unioned into the same batches.
    """

    def process_batch(batch: Batch) -> bool:
        batch_df = batch.rows.persist()
        try:
            write_fn(batch_df.filter("copies IS NOT NULL"), batch.write_id)
            _BatchAudit(batch, run, delay_seconds).report(
                batch_df.filter("copies IS NULL")
            )
        finally:
            batch_df.unpersist()
        return True

    arrivals = _parse_arrivals(messages).select("is_scorable", "pub_date")
    combined_df = count_finalized_duplicates(messages, delay_seconds).unionByName(
        arrivals, allowMissingColumns=True
    )
    return run.with_settings(_SINGLE_WATERMARK_CONF).for_each_batch(
        combined_df, process_batch
    )


def _parse_arrivals(messages: DataFrame, *extra_fields: str) -> DataFrame:
    parsed_df = parse_messages(messages, [*extra_fields, "keywords", "pub_date"])
    return parsed_df.withColumn("is_scorable", F.size("keywords") > 0)


class _BatchAudit:
    """Applies the watermark to one batch and saves a report in the checkpoint directory.

    Each report also stores the maximum event time so far, which sets the next batch's watermark.
    """

    def __init__(self, batch: Batch, run: StreamRun, delay_seconds: int):
        self._spark = batch.rows.sparkSession
        self._number = batch.number
        self._path = f"{_reports_path(run)}/{batch.number}.json"
        previous_report = files.read_text_file(
            self._spark, f"{_reports_path(run)}/{batch.number - 1}.json"
        )
        self._newest = F.lit(
            previous_report and json.loads(previous_report)["newest"]
        ).cast("long")
        self.watermark = F.timestamp_seconds(self._newest - delay_seconds)

    def reason(self) -> Column:
        """Return a message's drop reason: `undated`, `late` or null."""
        is_late = truncate_to_seconds("pub_date") <= self.watermark
        drop_reason = F.when(F.isnull("pub_date"), "undated").when(is_late, "late")
        return F.when(F.col("is_scorable"), drop_reason)

    def report(self, arrivals: DataFrame) -> None:
        if files.exists(self._spark, self._path):
            return
        event_time = F.when(F.col("is_scorable"), F.unix_seconds("pub_date"))
        report = arrivals.agg(
            F.lit(self._number).alias("batch_no"),
            F.unix_seconds(self.watermark).alias("watermark"),
            F.count("*").alias("messages"),
            F.count_if("is_scorable").alias("articles"),
            *(
                F.count_if(self.reason() == name).alias(name)
                for name in ("undated", "late")
            ),
            F.greatest(F.max(event_time), self._newest).alias("newest"),
        ).first()
        files.write_text_atomic(self._spark, self._path, json.dumps(report.asDict()))
        if report.late or report.undated:
            log_args = self._number, report.late, report.undated
            _log.warning("batch %d dropped %d late and %d undated articles", *log_args)


def read_batch_reports(spark: SparkSession, run: StreamRun) -> DataFrame:
    """Read the report of every non-empty batch the job has run: its `watermark`, the number of
    scorable `articles`, and how many of those were dropped as `undated` or `late`.
    """
    files.make_folder(spark, _reports_path(run))
    reports = spark.read.schema(record(BATCH_REPORT, messages=LONG)).json(
        _reports_path(run)
    )
    return reports.filter("messages > 0").drop("messages")


def _reports_path(run: StreamRun) -> str:
    return f"{run.checkpoint}/reports"


def start_document_sink(
    messages: DataFrame,
    store: DocumentSink,
    run: StreamRun,
    topic: Topic = DEFAULT_TOPIC,
) -> StreamingQuery:
    """Score each message on arrival, however late, and upsert it into the store.

    If a batch has several messages for an article, the highest version is written.
    """
    scored_df = score_rows_independently(extract_message_articles(messages), topic)

    def process_batch(batch: Batch) -> bool:
        documents = as_documents(batch.rows, "log", [*VERSION_ORDER, "relativity"])
        return store.upsert(documents, batch.write_id)

    return run.for_each_batch(
        scored_df.select(*SCORED_ARTICLE.names, "appended_at"), process_batch
    )


def start_late_audit(
    messages: DataFrame,
    table: AppendTable,
    run: StreamRun,
    delay_seconds: int = WATERMARK_DELAY_SECONDS,
) -> StreamingQuery:
    """Write each message that the watermark drops to an audit table, as `late` or `undated`.

    Spark has no side output for late rows, so this job reapplies the watermark logic.
    """

    def process_batch(batch: Batch) -> bool:
        audit = _BatchAudit(batch, run, delay_seconds)
        batch_df = batch.rows.persist()
        try:
            audited_df = batch_df.withColumns(
                {"watermark": audit.watermark, "reason": audit.reason()}
            )
            table.append(audited_df.filter("reason IS NOT NULL"), batch.write_id)
            audit.report(batch_df)
        finally:
            batch_df.unpersist()
        return True

    columns = ["partition_no", "msg_offset", "_id", "pub_date", "is_scorable"]
    return run.for_each_batch(
        _parse_arrivals(messages, "_id").select(*columns), process_batch
    )
