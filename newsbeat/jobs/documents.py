"""The document store of scored articles, and the batch jobs that load and repair it."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsbeat.functions.times import truncate_to_seconds
from newsbeat.jobs.archive import write_docs
from newsbeat.months import MonthRange
from newsbeat.operators.articles import VERSION_ORDER, filter_with_id, filter_scorable
from newsbeat.operators.change_log import get_latest_state_events
from newsbeat.operators.distribution import greatest_per_key
from newsbeat.operators.parsing import MESSAGE_ORDER, extract_message_articles
from newsbeat.operators.relevance import (
    count_duplicates,
    filter_relevant,
    merge_duplicates,
    score_rows,
)
from newsbeat.operators.responses import parse_doc_articles
from newsbeat.schemas import LONG, SCORED_ARTICLE, STRING, TIMESTAMP, record
from newsbeat.sources.connectors import Connector
from newsbeat.sources.store import DELETE, INSERT, REPLACE, KeyedStore
from newsbeat.topic import DEFAULT_TOPIC, Topic
from newsbeat.workspace import stage

# A scored article and its origin: the `archive`, the message `log`, a `live` poll or a `recovery`.
DOCUMENT_SCHEMA = record(
    SCORED_ARTICLE,
    origin=STRING,
    appended_at=TIMESTAMP,
    polled_at=TIMESTAMP,
    poll_id=LONG,
)
POLL_ORDER = ["polled_at", "poll_id"]

DocumentSink = KeyedStore | Connector


def document_store(spark: SparkSession, path: str) -> KeyedStore:
    """Return the store of scored articles, keyed by `_id`.

    A row written by a poll can be overwritten only by a later poll, never by a backfill.
    """
    return KeyedStore(spark, path, DOCUMENT_SCHEMA, version=POLL_ORDER)


def as_documents(
    scored: DataFrame, origin: str, order: Sequence[str] = VERSION_ORDER
) -> DataFrame:
    """Deduplicate scored rows by `_id`, keeping the highest by `order`, and add `origin`."""
    return greatest_per_key(filter_with_id(scored), ["_id"], order).withColumn(
        "origin", F.lit(origin)
    )


def backfill(
    responses: DataFrame,
    months: MonthRange,
    store: DocumentSink,
    topic: Topic = DEFAULT_TOPIC,
    write_id: str | None = None,
    keep_greater: bool = False,
) -> dict[str, int]:
    """Score and upsert the articles for `months` in one write. Returns failure counts by status.

    History is scored as a batch because a streaming watermark would drop most of it as late data.
    With a `write_id`, rerunning a completed backfill is a no-op. With `keep_greater`, higher
    versions already in a keyed store are preserved, so months can be rescored independently.
    """

    def score_and_upsert(docs: DataFrame) -> bool:
        documents = as_documents(
            _score_parsed(parse_doc_articles(docs), topic), "archive"
        )
        if keep_greater:
            with_versions = _with_stored_version(documents, store)
            documents = with_versions.filter("held IS NULL OR version >= held")
        return store.upsert(documents, write_id)

    return write_docs(responses, months, score_and_upsert)


def recover_dropped(
    messages: DataFrame,
    dropped: DataFrame,
    store: KeyedStore,
    topic: Topic = DEFAULT_TOPIC,
) -> None:
    """Score the messages that a stream `dropped` and upsert new or higher-version articles.

    A recovered article is written only if it is missing from the store or the stored version is
    lower, so the job is idempotent.
    """
    dropped_messages = messages.join(
        dropped, ["partition_no", "msg_offset"], "left_semi"
    )
    documents = as_documents(
        _score_parsed(extract_message_articles(dropped_messages), topic), "recovery"
    )
    store.upsert(
        _with_stored_version(documents, store).filter("held IS NULL OR version > held")
    )


def _with_stored_version(documents: DataFrame, store: KeyedStore) -> DataFrame:
    version = F.struct(*VERSION_ORDER)
    stored_versions = store.read().select("_id", version.alias("held"))
    return documents.withColumn("version", version).join(stored_versions, "_id", "left")


def score_rows_independently(
    articles: DataFrame, topic: Topic = DEFAULT_TOPIC
) -> DataFrame:
    """Score each row independently and return those meeting the threshold as scored articles."""
    return filter_relevant(score_rows(articles, topic), topic.threshold).withColumns(
        {
            "timestamp": truncate_to_seconds("pub_date"),
            "keywords": F.array_compact("keyword_values"),
        }
    )


def repair_collection(
    messages: DataFrame,
    events: DataFrame,
    collection: DocumentSink,
    topic: Topic = DEFAULT_TOPIC,
) -> DataFrame:
    """Upsert each article's latest message if the change `events` show it is missing or stale.

    The `action` is `insert` if the collection never had the article, and `replace` if its last
    write predates the message and has different content. Deleted documents are not restored.
    Returns the upserted rows with their `action`.
    """
    articles = (
        filter_with_id(extract_message_articles(messages))
        .filter("size(keywords) > 0")
        .drop("value")
    )
    latest = score_rows_independently(
        greatest_per_key(articles, ["_id"], MESSAGE_ORDER), topic
    )
    action = """CASE WHEN change_id IS NULL THEN 'insert'
        WHEN operation_type != 'delete' AND changed_at < appended_at
            AND full_document IS DISTINCT FROM struct(head_main, pub_date, keywords)
        THEN 'replace' END AS action"""
    current_state = get_latest_state_events(events).withColumnRenamed(
        "article_id", "_id"
    )
    with_action = latest.join(current_state, "_id", "left").selectExpr(
        *SCORED_ARTICLE.names, action
    )
    repairs = stage(with_action.filter("action IS NOT NULL"))
    collection.upsert(repairs.drop("action"))
    return repairs


def _score_parsed(articles: DataFrame, topic: Topic) -> DataFrame:
    return merge_duplicates(count_duplicates(filter_scorable(articles)), topic)


def synchronize(store: KeyedStore, source: DataFrame) -> None:
    """Update the store to match `source` exactly, writing only the rows that differ.

    After the terms or the threshold change, this inserts, updates and deletes in one commit.
    """
    value_cols = [name for name in source.columns if name not in store.key]
    old = store.read().select(*store.key, F.struct(*value_cols).alias("old"))
    new = source.select(*store.key, F.struct(*value_cols).alias("new"))
    op = (
        F.when(F.isnull("old"), INSERT).when(F.isnull("new"), DELETE).otherwise(REPLACE)
    )
    changes = old.join(new, store.key, "full").filter("old IS DISTINCT FROM new")
    store.apply(changes.select(*store.key, "new.*", op.alias("op")))
