"""Determine which polled articles are recent enough to forward.

Ages are measured against the poll's `polled_at` rather than wall-clock time, so a replay gives the
same results as the live run.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from newsbeat.functions.times import (
    parse_offset_time,
    time_bucket_index,
    seconds_between,
)
from newsbeat.months import MONTH_COLUMNS
from newsbeat.operators.articles import filter_with_id
from newsbeat.operators.responses import parse_responses, extract_response_articles

POLL_INTERVAL_SECONDS = 1800


def extract_polled_articles(
    polls: DataFrame,
    fields: Sequence[str] = ("_id",),
    interval: int = POLL_INTERVAL_SECONDS,
) -> DataFrame:
    """Extract the articles from each poll, with a strictly parsed `pub_date` and `age_seconds`.

    `forwarded` is true if the article is at most `interval` seconds old or dated in the future.
    """
    pub_date = parse_offset_time(F.col("pub_date_text"))
    return (
        extract_response_articles(polls, fields)
        .withColumn("pub_date", pub_date)
        .withColumn("age_seconds", seconds_between("pub_date", "polled_at"))
        .withColumn(
            "forwarded", F.coalesce(F.col("age_seconds") <= interval, F.lit(False))
        )
    )


def get_recent_articles(
    polls: DataFrame,
    fields: Sequence[str] = ("_id",),
    interval: int = POLL_INTERVAL_SECONDS,
) -> DataFrame:
    """Return the polled articles that are forwarded, without deduplicating across polls."""
    return extract_polled_articles(polls, fields, interval).filter("forwarded")


def classify_recency(
    polls: DataFrame, interval: int = POLL_INTERVAL_SECONDS
) -> DataFrame:
    """Classify each polled article as `future` or `recent` (forwarded), `bad_date` or `stale`."""
    verdict = F.expr("""CASE WHEN pub_date IS NULL THEN 'bad_date'
                WHEN age_seconds < 0 THEN 'future'
                WHEN forwarded THEN 'recent'
                ELSE 'stale' END AS verdict""")
    return extract_polled_articles(polls, interval=interval).select(
        "poll_id", "doc_index", "_id", "pub_date", "age_seconds", verdict, "forwarded"
    )


def find_missed_articles(
    polls: DataFrame, interval: int = POLL_INTERVAL_SECONDS
) -> DataFrame:
    """Return the articles that were polled but never forwarded, with the `reason`."""
    return (
        filter_with_id(extract_polled_articles(polls, interval=interval))
        .groupBy("_id")
        .agg(
            F.count("*").alias("sightings"),
            F.min("polled_at").alias("first_polled_at"),
            F.min("age_seconds").alias("least_age_seconds"),
            F.bool_or("forwarded").alias("forwarded"),
        )
        .filter("NOT forwarded")
        .withColumn(
            "reason", F.expr("if(least_age_seconds IS NULL, 'bad_date', 'too_old')")
        )
        .drop("forwarded")
    )


def find_coverage_gaps(
    polls: DataFrame, interval: int = POLL_INTERVAL_SECONDS
) -> DataFrame:
    """Return the time ranges between a month's successful polls that no lookback window covers.

    Articles published in a gap are never forwarded. Polls in the same `interval`-second bucket have
    no gap between them, so the window function needs one row per bucket at any polling frequency.
    """
    time_buckets = (
        parse_responses(polls)
        .filter("status = 'ok'")
        .groupBy(
            *MONTH_COLUMNS, time_bucket_index("polled_at", interval).alias("period")
        )
        .agg(F.min("polled_at").alias("first_at"), F.max("polled_at").alias("last_at"))
    )
    month_window = Window.partitionBy(*MONTH_COLUMNS).orderBy("period")
    candidate_gaps = time_buckets.select(
        *MONTH_COLUMNS,
        F.lag("last_at").over(month_window).alias("gap_start"),
        (F.col("first_at") - timedelta(seconds=interval)).alias("gap_end"),
    )
    gaps = candidate_gaps.filter("gap_start < gap_end")
    return gaps.withColumn("gap_seconds", seconds_between("gap_start", "gap_end"))
