"""Jobs that process landed responses from the monthly archive API."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsbeat.jobs import archive, publishing
from newsbeat.jobs.documents import backfill, document_store
from newsbeat.months import MONTH_COLUMNS, MonthRange
from newsbeat.operators.articles import FLAT_FIELDS, with_flat_fields
from newsbeat.operators.responses import (
    summarise_month_health,
    extract_response_articles,
    response_outcomes,
)
from newsbeat.schemas import INT, LONG, SCORED_ARTICLE
from newsbeat.sources.folders import save_snapshot
from newsbeat.sources.tables import read_repartitioned, read_table
from newsbeat.workspace import new_folder

BACKFILL_START = "2022-01"
BACKFILL_END = "2022-03"
BACKFILL_MONTHS = MonthRange.parse(BACKFILL_START, BACKFILL_END)
AUDITED_MONTHS = MonthRange.parse("2021-10", "2022-04")


def month_range_backfill(
    spark: SparkSession, folder: str, start: str = "2021-11", end: str = "2022-02"
) -> DataFrame:
    """List the articles that a backfill of the given month range would read."""
    months = MonthRange.parse(start, end)
    responses = read_repartitioned(spark, folder, "archive_responses").filter(
        months.contains()
    )
    articles = extract_response_articles(responses, ["_id", "pub_date"])
    return articles.select(*MONTH_COLUMNS, "fetch_id", "doc_index", "_id", "pub_date")


def archive_month_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Land the responses and build a typed article table partitioned by year and month."""
    landing_path = new_folder(spark, "landing")
    table_path = new_folder(spark, "archived-articles")
    archive.land_responses(read_table(spark, folder, "archive_responses"), landing_path)
    archive.build_article_table(spark, landing_path, table_path)
    return with_flat_fields(archive.read_article_table(spark, table_path)).select(
        "fetch_id", "doc_index", *MONTH_COLUMNS, *FLAT_FIELDS
    )


def archive_fault_isolation(
    spark: SparkSession, folder: str, months: MonthRange = AUDITED_MONTHS
) -> DataFrame:
    """Record each response's status and report which months are valid, failed or missing."""
    responses = read_repartitioned(spark, folder, "archive_responses").filter(
        months.contains()
    )
    outcomes = save_snapshot(
        response_outcomes(responses), new_folder(spark, "response-outcomes")
    )
    return summarise_month_health(outcomes, months)


def archive_to_topic(
    spark: SparkSession, folder: str, months: MonthRange = BACKFILL_MONTHS
) -> DataFrame:
    """Publish every raw article in the given month range to the message log."""
    log = publishing.message_log(
        spark, new_folder(spark, "log"), fetch_id=LONG, doc_index=INT
    )
    publishing.publish_archive(
        read_repartitioned(spark, folder, "archive_responses"), months, log
    )
    value = F.col("value").cast("string")
    fields = F.json_tuple(value, "_id", "pub_date").alias("_id", "pub_date_text")
    return log.read().select("fetch_id", "doc_index", fields, value.alias("value"))


def backfill_to_store(
    spark: SparkSession, folder: str, months: MonthRange = BACKFILL_MONTHS
) -> DataFrame:
    """Backfill the document store with scored articles for `months`, skipping failed responses."""
    store = document_store(spark, new_folder(spark, "documents"))
    backfill(read_repartitioned(spark, folder, "archive_responses"), months, store)
    return store.read().select(*SCORED_ARTICLE.names)


def archive_refetch_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert fetched responses into the article store and report the outcome for each article."""
    store = archive.article_store(spark, new_folder(spark, "articles"))
    archive.load_articles(read_repartitioned(spark, folder, "articles"), store)
    baseline_commit = store.last_commit()
    archive.upsert_responses(
        read_repartitioned(spark, folder, "archive_responses"), store, bulk=True
    )
    return archive.merge_report(store, baseline_commit)
