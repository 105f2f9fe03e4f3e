"""Measure the latency between a message and its insert into the document collection."""

from __future__ import annotations

from datetime import timedelta
from math import isqrt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from newsbeat.functions.times import HOUR, time_bucket_index, seconds_between
from newsbeat.operators.articles import filter_with_id
from newsbeat.operators.parsing import extract_message_articles
from newsbeat.schemas import DOUBLE, INT, LONG, STRING, record
from newsbeat.sources.store import INSERT
from newsbeat.streaming.activity import ARRIVAL_WATERMARK_DELAY
from newsbeat.streaming.runs import StreamRun, read_output

STORE_LATENCY = record(
    partition_no=INT,
    msg_offset=LONG,
    change_id=LONG,
    _id=STRING,
    latency_seconds=DOUBLE,
)
_MESSAGE_KEY = ["partition_no", "msg_offset"]

# Each time bucket spans several timeouts, so few inserts need to be replicated to two buckets.
_TIMEOUTS_PER_BUCKET = 6


def start_latency_join(
    messages: DataFrame,
    events: DataFrame,
    path: str,
    run: StreamRun,
    timeout_seconds: int = HOUR,
    watermark_delay: str = ARRIVAL_WATERMARK_DELAY,
) -> StreamingQuery:
    """Left join each message to every insert of its article in the next `timeout_seconds`.

    Results are appended to `path`; unmatched messages are emitted once the timeout expires. The
    join key is the article id plus a time bucket and a salt, so a hot key is spread across tasks
    and compared only with inserts close in time. Each insert is replicated once per salt, so the
    number of salts is only about the square root of the number of state partitions.
    """
    spark = messages.sparkSession
    conf_key = "spark.sql.shuffle.partitions"
    partitions = int(run.settings.get(conf_key) or spark.conf.get(conf_key))
    num_salts = int(
        run.fixed_at_first_start(spark, "salts", lambda: str(isqrt(partitions) + 1))
    )
    bucket_seconds = _TIMEOUTS_PER_BUCKET * timeout_seconds
    timeout = timedelta(seconds=timeout_seconds)
    salted_messages = (
        filter_with_id(extract_message_articles(messages, ["_id"]))
        .select(
            *_MESSAGE_KEY,
            "_id",
            "appended_at",
            time_bucket_index("appended_at", bucket_seconds).alias("period"),
            F.pmod(F.hash(*_MESSAGE_KEY), F.lit(num_salts)).alias("salt"),
        )
        .withWatermark("appended_at", watermark_delay)
    )
    changed_at = F.col("changed_at")
    buckets = F.sequence(
        *(
            time_bucket_index(bound, bucket_seconds)
            for bound in (changed_at - timeout, changed_at)
        )
    )
    inserts = (
        events.filter((F.col("operation_type") == INSERT) & F.isnotnull("article_id"))
        .select(
            "change_id",
            "article_id",
            "changed_at",
            F.spark_partition_id().alias("split"),
        )
        .withWatermark("changed_at", watermark_delay)
        # Deduplicate per input partition first to avoid skew from a heavily duplicated event.
        .dropDuplicates(["change_id", "changed_at", "split"])
        .dropDuplicates(["change_id", "changed_at"])
        .withColumn("sent_period", F.explode(buckets))
        .withColumn("sent_salt", F.explode(F.lit(list(range(num_salts)))))
    )
    appended_at = F.col("appended_at")
    keys_match = F.expr(
        "_id = article_id AND period = sent_period AND salt = sent_salt"
    )
    within_timeout = changed_at.between(appended_at, appended_at + timeout)
    latencies = salted_messages.join(
        inserts, keys_match & within_timeout, "left"
    ).withColumn("latency_seconds", seconds_between("appended_at", "changed_at"))
    return run.logging_drops().to_folder(latencies.select(*STORE_LATENCY.names), path)


def read_latencies(spark: SparkSession, path: str, run: StreamRun) -> DataFrame:
    """Return the written results, plus unmatched rows for messages still awaiting an insert."""
    written = read_output(spark, path, STORE_LATENCY)
    if not run.has_state(spark):
        return written
    buffered = (
        run.saved_state(spark, joinSide="left")
        .select("value.*")
        .select(*_MESSAGE_KEY, "_id")
    )
    # Force a sort-merge join: message keys are so small on disk that Spark would otherwise
    # broadcast them even for a long history.
    pending = buffered.join(written.hint("merge"), _MESSAGE_KEY, "left_anti")
    return written.unionByName(pending, allowMissingColumns=True)
