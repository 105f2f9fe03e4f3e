"""Batch jobs that process the message log, poll snapshots and change log."""

from __future__ import annotations

from datetime import datetime, timezone
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsbeat.analytics import quality
from newsbeat.analytics.revisions import revision_history
from newsbeat.jobs import publishing, purge
from newsbeat.operators import polls
from newsbeat.operators.articles import with_flat_fields
from newsbeat.operators.change_log import compact_changes
from newsbeat.operators.parsing import parse_messages
from newsbeat.sources.folders import save_snapshot
from newsbeat.sources.tables import read_repartitioned, read_table
from newsbeat.workspace import new_folder

KEEP_CHANGES_FROM = datetime(2022, 3, 1, tzinfo=timezone.utc)


def article_json_publish(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the typed articles to the message log and return each message's contents."""
    log = publishing.message_log(spark, new_folder(spark, "log"))
    publishing.publish_articles(read_repartitioned(spark, folder, "articles"), log)
    published = with_flat_fields(
        parse_messages(log.read(), ["_id", "headline", "keywords"])
    )
    return published.select(
        "_id",
        "head_main",
        "pub_date_text",
        F.array_size("keywords").alias("n_keywords"),
        F.col("value").cast("string"),
    )


def message_parse_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Parse messages into a typed table and quarantine those that fail to parse."""
    table = publishing.parsed_message_table(spark, new_folder(spark, "parsed-messages"))
    publishing.parse_or_quarantine(
        read_repartitioned(spark, folder, "topic_messages"), table
    )
    return with_flat_fields(table.read()).select(
        "partition_no",
        "msg_offset",
        "status",
        "_id",
        "abstract",
        "web_url",
        "lead_paragraph",
        "source",
        "head_main",
        "keyword_values",
        F.col("keywords.rank").alias("keyword_ranks"),
        "pub_date",
        "section_name",
        "subsection_name",
        "type_of_material",
    )


def ingest_loss_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Count each day's messages by outcome: unparseable, missing a field, or scored."""
    return quality.loss_funnel(read_repartitioned(spark, folder, "topic_messages"))


def message_field_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Report monthly schema drift in the source: added fields, dropped fields and type changes."""
    return quality.schema_drift_report(
        read_repartitioned(spark, folder, "topic_messages")
    )


def approx_arrival_lag_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate arrival lag quantiles per publisher to help choose a watermark delay."""
    return quality.arrival_lags(read_repartitioned(spark, folder, "topic_messages"))


def watermark_delay_tradeoff(spark: SparkSession, folder: str) -> DataFrame:
    """Count the messages that each candidate watermark delay would drop."""
    return quality.evaluate_watermark_delays(
        read_repartitioned(spark, folder, "topic_messages")
    )


def article_revision_history(spark: SparkSession, folder: str) -> DataFrame:
    """Write every article revision with its validity interval and score."""
    history = revision_history(read_repartitioned(spark, folder, "topic_messages"))
    return save_snapshot(history, new_folder(spark, "revisions"))


def archive_topic_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile the archive with the message log to find missing or mismatched articles."""
    responses = read_repartitioned(spark, folder, "archive_responses")
    return quality.reconcile(
        responses, read_repartitioned(spark, folder, "topic_messages")
    )


def poll_recency_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Report why each polled article is forwarded or skipped."""
    return polls.classify_recency(read_repartitioned(spark, folder, "poll_snapshots"))


def poll_missed_articles(spark: SparkSession, folder: str) -> DataFrame:
    """Find articles that were polled but never forwarded."""
    return polls.find_missed_articles(
        read_repartitioned(spark, folder, "poll_snapshots")
    )


def poll_coverage_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Find gaps in time coverage caused by late or failed polls."""
    return polls.find_coverage_gaps(read_table(spark, folder, "poll_snapshots"))


def change_log_compaction(
    spark: SparkSession, folder: str, retention_cutoff: datetime = KEEP_CHANGES_FROM
) -> DataFrame:
    """Write a compacted change log that produces the same documents when replayed."""
    compacted = compact_changes(
        read_table(spark, folder, "collection_changes"), retention_cutoff
    )
    return save_snapshot(compacted, new_folder(spark, "compacted-changes")).select(
        "change_id",
        "operation_type",
        "changed_at",
        "article_id",
        "full_document.head_main",
        "full_document.keywords",
    )


def withdrawn_article_purge(spark: SparkSession, folder: str) -> DataFrame:
    """Snapshot the landed tables with deleted articles purged.

    Return the number of copies of each article per table, before and after the purge.
    """
    deleted_ids = purge.find_deleted_ids(
        read_table(spark, folder, "collection_changes")
    )
    output_path = new_folder(spark, "purged")
    id_dfs = []
    for name in purge.LANDED_TABLES:
        original = read_repartitioned(spark, folder, name)
        ids_before, locations = purge.locate_article_copies(name, original, deleted_ids)
        purged = save_snapshot(
            purge.purge(name, original, deleted_ids, locations), f"{output_path}/{name}"
        )
        for ids, is_after in (
            (ids_before, False),
            (purge.extract_article_ids(name, purged), True),
        ):
            audit_columns = {"table_name": F.lit(name), "is_after": F.lit(is_after)}
            id_dfs.append(ids.withColumns(audit_columns))
    return (
        reduce(DataFrame.union, id_dfs)
        .groupBy("table_name", "_id")
        .agg(
            F.expr("count_if(NOT is_after) AS copies_before"),
            F.expr("count_if(is_after) AS copies_after"),
        )
    )
