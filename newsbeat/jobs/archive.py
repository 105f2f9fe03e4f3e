"""Land raw archive responses and load them into the typed article tables."""

from __future__ import annotations

import logging
from collections.abc import Callable

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from newsbeat import files
from newsbeat.functions.times import utc_month
from newsbeat.months import MONTH_COLUMNS, MonthRange
from newsbeat.operators.articles import VERSION_ORDER, head_main, filter_with_id
from newsbeat.operators.distribution import greatest_per_key
from newsbeat.operators.parsing import ALL_FIELDS
from newsbeat.operators.responses import (
    FETCH_ORDER,
    parse_responses,
    extract_response_articles,
    unnest_docs,
)
from newsbeat.schemas import ARTICLE, INT, LONG, STRING, record
from newsbeat.sources.archive_service import (
    FETCHED,
    ArchiveService,
    fetch_months,
    request_path,
)
from newsbeat.sources.store import KeyedStore

_log = logging.getLogger(__name__)

FAILURE_STATUSES = ("missing", "corrupt", "no_docs")
ARCHIVED_ARTICLE_SCHEMA = record(
    ARTICLE, fetch_id=LONG, doc_index=INT, archive_year=INT, archive_month=INT
)


def write_docs(
    responses: DataFrame, months: MonthRange, write: Callable[[DataFrame], bool]
) -> dict[str, int]:
    """Pass the unnested docs for `months` to `write`, skipping failed responses.

    Failures are counted in the same pass, logged, and returned by status. The result is empty if
    `write` returns False, meaning the write had already been committed.
    """
    parsed = parse_responses(responses.filter(months.contains()))
    metrics = [
        F.count_if(F.col("status") == status).alias(status)
        for status in FAILURE_STATUSES
    ]
    observation = Observation()
    if not write(unnest_docs(parsed.observe(observation, *metrics))):
        return {}
    try:
        counts = observation.get
    except Py4JJavaError:
        # Spark discards observed metrics when it prunes a plan that produces no rows.
        counts = parsed.agg(*metrics).first().asDict()
    failures = {status: count for status, count in counts.items() if count}
    if failures:
        _log.warning("skipped failed archive responses in %s: %s", months, failures)
    return failures


def land_responses(responses: DataFrame, landing_path: str) -> None:
    """Append raw responses to `landing_path`, partitioned by year and month."""
    # A body can be tens of megabytes, so Parquet must check its buffer size after every row.
    writer = responses.write.option("parquet.page.size.row.check.min", 1)
    writer.mode("append").partitionBy(*MONTH_COLUMNS).parquet(landing_path)


def land_missing_months(
    spark: SparkSession,
    service: ArchiveService,
    months: MonthRange,
    access_key: str,
    landing_path: str,
) -> dict[str, int]:
    """Fetch and land each month that has no valid response fetched after the month ended.

    Each response is stored with its `status` to avoid parsing the body again. Returns the current
    number of valid responses per `request_path`.
    """

    def read_valid_responses() -> DataFrame:
        landed = _read_months(
            spark, landing_path, record(FETCHED, status=STRING), months
        )
        return landed.filter("status = 'ok'")

    files.make_folder(spark, landing_path)
    complete = read_valid_responses().filter(
        utc_month("fetched_at") > F.make_date(*MONTH_COLUMNS, F.lit(1))
    )
    complete_paths = [
        row[0] for row in complete.select(request_path()).distinct().collect()
    ]
    responses = fetch_months(spark, service, months, access_key, skip=complete_paths)
    with_status = parse_responses(responses.withColumn("raw", F.col("body"))).drop(
        "docs"
    )
    land_responses(with_status.withColumnRenamed("raw", "body"), landing_path)
    return dict(read_valid_responses().groupBy(request_path()).count().collect())


def read_landed(
    spark: SparkSession, landing_path: str, months: MonthRange | None = None
) -> DataFrame:
    """Read landed responses, pruning partitions to `months` if given."""
    return _read_months(spark, landing_path, FETCHED, months)


def landing_report(
    spark: SparkSession, landing_path: str, months: MonthRange
) -> DataFrame:
    """Report whether each response landed and its size in bytes.

    A month with no responses gets a single row with `landed` set to false.
    """
    responses = read_landed(spark, landing_path, months).select(
        *MONTH_COLUMNS, "fetch_id", F.octet_length("body").cast("long").alias("n_bytes")
    )
    fetched_months = responses.select(*MONTH_COLUMNS).distinct()
    missing_months = months.table(spark).join(
        fetched_months, MONTH_COLUMNS, "left_anti"
    )
    return responses.unionByName(missing_months, allowMissingColumns=True).select(
        *MONTH_COLUMNS,
        "fetch_id",
        request_path().alias("request_path"),
        F.isnotnull("n_bytes").alias("landed"),
        "n_bytes",
    )


def build_article_table(
    spark: SparkSession,
    landing_path: str,
    table_path: str,
    months: MonthRange | None = None,
) -> None:
    """Parse landed responses into a typed table with the same year and month partitions.

    Only missing articles are appended, so a rerun completes its months without creating duplicates
    or modifying other partitions.
    """
    articles = extract_response_articles(
        read_landed(spark, landing_path, months), ALL_FIELDS
    )
    if files.exists(spark, table_path):
        existing = read_article_table(spark, table_path, months)
        articles = articles.join(existing, ["fetch_id", "doc_index"], "left_anti")
    writer = articles.select(*ARCHIVED_ARTICLE_SCHEMA.names).write
    writer.mode("append").partitionBy(*MONTH_COLUMNS).parquet(table_path)


def read_article_table(
    spark: SparkSession, table_path: str, months: MonthRange | None = None
) -> DataFrame:
    """Read the table written by `build_article_table`, optionally filtered to `months`."""
    return _read_months(spark, table_path, ARCHIVED_ARTICLE_SCHEMA, months)


def _read_months(
    spark: SparkSession, path: str, schema: StructType, months: MonthRange | None
) -> DataFrame:
    df = spark.read.schema(schema).parquet(path)
    return df if months is None else df.filter(months.contains())


def article_store(spark: SparkSession, path: str) -> KeyedStore:
    """Return the store holding the current version of each article, with all 11 fields."""
    return KeyedStore(spark, path, ARTICLE)


def load_articles(articles: DataFrame, store: KeyedStore) -> None:
    """Upsert the highest version of each article into the store."""
    versions = filter_with_id(articles).withColumn("head_main", head_main())
    store.upsert(greatest_per_key(versions, ["_id"], VERSION_ORDER))


def upsert_responses(
    responses: DataFrame, store: KeyedStore, bulk: bool = False
) -> None:
    """Upsert the most recently fetched copy of each article.

    `bulk` is cheaper for a full archive load; the default suits a few responses and a large store.
    """
    articles = filter_with_id(extract_response_articles(responses, ALL_FIELDS))
    articles = articles.select(*ALL_FIELDS, *FETCH_ORDER)
    store.upsert(greatest_per_key(articles, ["_id"], FETCH_ORDER), bulk=bulk)


def merge_report(store: KeyedStore, since_commit: int) -> DataFrame:
    """Report the `action` applied to each stored article since `since_commit`.

    The action is inserted, updated, unchanged (rewritten with equal content) or kept (not written).
    """
    action = (
        F.when(~F.col("written"), "kept")
        .when(F.isnull("before"), "inserted")
        .when(F.col("before") == F.col("after"), "unchanged")
        .otherwise("updated")
    )
    content_cols = [
        "abstract",
        "lead_paragraph",
        head_main().alias("head_main"),
        "pub_date",
    ]
    comparison = store.compare_with(since_commit, content_cols)
    return comparison.select("_id", "after.*", action.alias("action"))
