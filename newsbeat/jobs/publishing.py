"""Publish articles to the message log, quarantine unparseable messages, and export JSON."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from newsbeat.functions.times import utc_month_name
from newsbeat.functions.wire import encode_article
from newsbeat.jobs.archive import write_docs
from newsbeat.months import MonthRange
from newsbeat.operators.articles import filter_with_id
from newsbeat.operators.distribution import greatest_per_key
from newsbeat.operators.parsing import parse_messages
from newsbeat.operators.relevance import filter_relevant, score_rows
from newsbeat.schemas import ARTICLE, BINARY, DOUBLE, MESSAGE, STRING, TIMESTAMP, record
from newsbeat.sources.connectors import Connector
from newsbeat.sources.folders import AppendTable, SnapshotTable
from newsbeat.topic import Topic

MessageSink = AppendTable | Connector

PARSED_MESSAGE_SCHEMA = record(MESSAGE, ARTICLE, status=STRING, destination=STRING)
EXPORTED_ARTICLE_SCHEMA = record(
    _id=STRING,
    pub_month=STRING,
    pub_date=TIMESTAMP,
    head_main=STRING,
    web_url=STRING,
    relativity=DOUBLE,
)


def message_log(spark: SparkSession, path: str, **headers: DataType) -> AppendTable:
    """Return a file-backed log of keyless messages, with `headers` as columns alongside `value`."""
    return AppendTable(spark, path, record(**headers, value=BINARY))


def publish_archive(
    responses: DataFrame,
    months: MonthRange,
    sink: MessageSink,
    write_id: str | None = None,
) -> dict[str, int]:
    """Publish every raw doc in the responses for `months`. Returns failure counts by status."""

    def append_docs(docs: DataFrame) -> bool:
        return sink.append(
            docs.withColumn("value", F.col("doc").cast("binary")), write_id
        )

    return write_docs(responses, months, append_docs)


def publish_articles(
    articles: DataFrame, sink: MessageSink, write_id: str | None = None
) -> bool:
    """Publish typed rows in the source's JSON wire format. Returns False if skipped as a replay."""
    return sink.append(
        articles.withColumn("value", encode_article().cast("binary")), write_id
    )


def parsed_message_table(spark: SparkSession, path: str) -> SnapshotTable:
    """Parsed messages in two folders, `destination=articles` and `destination=quarantine`."""
    return SnapshotTable(
        spark, path, PARSED_MESSAGE_SCHEMA, partition_by=["destination"]
    )


def parse_or_quarantine(messages: DataFrame, table: SnapshotTable) -> None:
    """Write parseable messages as typed rows and quarantine the rest as raw bytes, in one pass."""
    routing = {
        "destination": F.expr("if(readable, 'articles', 'quarantine')"),
        "value": F.expr("if(readable, NULL, value)"),
    }
    table.replace(parse_messages(messages).withColumns(routing))


def export_table(spark: SparkSession, path: str) -> SnapshotTable:
    """Return a JSON Lines table partitioned by `pub_month`, with microsecond timestamps."""
    options = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX", "timeZone": "UTC"}
    return SnapshotTable(
        spark, path, EXPORTED_ARTICLE_SCHEMA, "json", options, ["pub_month"]
    )


def export_relevant(articles: DataFrame, topic: Topic, table: SnapshotTable) -> None:
    """Overwrite the export with the top-scoring row of each article that meets the threshold."""
    order = ["relativity", "pub_date", "head_main", "web_url"]
    relevant = filter_relevant(
        score_rows(filter_with_id(articles), topic), topic.threshold
    )
    deduplicated = greatest_per_key(relevant.select("_id", *order), ["_id"], order)
    month = F.coalesce(utc_month_name("pub_date"), F.lit("unknown"))
    # Rebalance to avoid small files while still splitting months that are too large for one task.
    table.replace(
        deduplicated.withColumn("pub_month", month).hint("rebalance", "pub_month")
    )
