"""Streaming alerts for watchlist matches and daily spikes in a term's article count."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from newsbeat.functions.times import utc_date
from newsbeat.operators.articles import filter_with_id, with_flat_fields
from newsbeat.operators.parsing import MESSAGE_ORDER, extract_message_articles
from newsbeat.operators.relevance import terms_mentioned
from newsbeat.operators.watchlists import WatchlistMatcher
from newsbeat.schemas import DATE, DOUBLE, LONG, STRING, TIMESTAMP, record
from newsbeat.sources.folders import AppendTable
from newsbeat.sources.store import KeyedStore
from newsbeat.streaming.activity import ARRIVAL_WATERMARK_DELAY
from newsbeat.streaming.runs import Batch, StreamRun
from newsbeat.topic import DEFAULT_TOPIC, Topic

WATCHLIST_ALERT = record(
    watchlist_id=LONG, _id=STRING, alerted_at=TIMESTAMP, relativity=DOUBLE
)
TERM_DAY = record(term=STRING, arrival_day=DATE, articles=LONG)
SPIKE = record(TERM_DAY, baseline=DOUBLE)


def alert_store(spark: SparkSession, path: str) -> KeyedStore:
    """Return the store of sent alerts, keyed by watchlist and article."""
    return KeyedStore(spark, path, WATCHLIST_ALERT, key=["watchlist_id", "_id"])


def start_watchlist_alerts(
    messages: DataFrame, watchlists: DataFrame, alerts: KeyedStore, run: StreamRun
) -> StreamingQuery:
    """Start a query that emits at most one alert per watchlist and article.

    An alert fires on the first message whose score is positive and meets the watchlist's
    threshold. Watchlists are read at startup. Alerts are deduplicated against the alert store, so
    none are resent even with a new checkpoint.
    """
    matcher = WatchlistMatcher(watchlists, zero_scores=False)

    def process_batch(batch: Batch) -> bool:
        first_matches = (
            matcher.match(batch.rows, ["_id", *MESSAGE_ORDER])
            .groupBy(*alerts.key)
            .agg(F.min(F.struct(*MESSAGE_ORDER, "relativity")).alias("first"))
            .selectExpr(
                *alerts.key, "first.appended_at AS alerted_at", "first.relativity"
            )
        )
        return alerts.insert_missing(first_matches, batch.write_id)

    return run.for_each_batch(
        filter_with_id(extract_message_articles(messages)).drop("value"), process_batch
    )


class SpikeMonitor:
    """Detects daily spikes in the number of articles that mention a term.

    A day is a spike when its count is at least `min_articles` and at least `factor` times the
    daily average over the preceding `baseline_days`.

    Streaming state holds only the articles in open daily windows. When a window closes, its
    per-term counts are appended to a table that is used to compute later baselines.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        min_articles: int = 3,
        factor: float = 2,
        baseline_days: int = 7,
    ):
        self.alerts = AppendTable(spark, f"{path}/alerts", SPIKE)
        self._days = AppendTable(spark, f"{path}/days", TERM_DAY)
        self._spark = spark
        self._min_articles = min_articles
        self._factor = factor
        self._baseline_days = baseline_days

    def start(
        self,
        messages: DataFrame,
        run: StreamRun,
        topic: Topic = DEFAULT_TOPIC,
        watermark_delay: str = ARRIVAL_WATERMARK_DELAY,
    ) -> StreamingQuery:
        """Append alerts as each UTC arrival-day window closes, and log dropped late mentions."""
        mentions = (
            with_flat_fields(filter_with_id(extract_message_articles(messages)))
            .withWatermark("appended_at", watermark_delay)
            .select(
                "appended_at", "_id", F.explode(terms_mentioned(topic)).alias("term")
            )
        )
        article_mentions = mentions.groupBy(
            F.window("appended_at", "1 day"), "term", "_id"
        ).count()
        return run.logging_drops().for_each_batch(article_mentions, self._close_days)

    def read(self, run: StreamRun) -> DataFrame:
        """Return the alerts for closed windows, plus provisional alerts for open windows."""
        if not run.has_state(self._spark):
            return self.alerts.read()
        open_windows = run.saved_state(self._spark).select("key.*")
        return self.alerts.read().unionByName(
            self._spikes(_count_articles(open_windows))
        )

    def _close_days(self, batch: Batch) -> bool:
        # The counts are committed last, so their presence means the whole batch was committed.
        if self._days.has_write(batch.write_id):
            return False
        daily_counts = _count_articles(batch.rows).persist()
        try:
            self.alerts.append(self._spikes(daily_counts), batch.write_id)
            return self._days.append(daily_counts, batch.write_id)
        finally:
            daily_counts.unpersist()

    def _spikes(self, daily_counts: DataFrame) -> DataFrame:
        """Return the spikes in `daily_counts`. A term's window partition has one row per day."""
        history = self._days.read().withColumn("is_new", F.lit(False))
        term_window = Window.partitionBy("term").orderBy(F.unix_date("arrival_day"))
        rolling_sum = F.sum("articles").over(
            term_window.rangeBetween(-self._baseline_days, -1)
        )
        article_count = F.col("articles")
        baseline_total = F.col("before")
        return (
            history.unionByName(daily_counts.withColumn("is_new", F.lit(True)))
            .withColumn("before", F.coalesce(rolling_sum, F.lit(0)))
            .filter(F.col("is_new") & (article_count >= self._min_articles))
            .filter(
                article_count * self._baseline_days >= baseline_total * self._factor
            )
            .select(
                *TERM_DAY.names,
                (baseline_total / self._baseline_days).alias("baseline"),
            )
        )


def _count_articles(article_mentions: DataFrame) -> DataFrame:
    arrival_day = utc_date("window.start").alias("arrival_day")
    return article_mentions.groupBy("term", arrival_day).agg(
        F.count("*").alias("articles")
    )
