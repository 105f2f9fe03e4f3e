"""Build each article's revision history from the message log."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from newsbeat.functions.text import fingerprint
from newsbeat.operators.articles import VERSION_ORDER, filter_with_id
from newsbeat.operators.distribution import lookup
from newsbeat.operators.parsing import MESSAGE_ORDER, extract_message_articles
from newsbeat.operators.relevance import score_rows
from newsbeat.topic import DEFAULT_TOPIC, Topic
from newsbeat.workspace import stage


def revision_history(
    messages: DataFrame, topic: Topic = DEFAULT_TOPIC, n_blocks: int | None = None
) -> DataFrame:
    """Build an SCD Type 2 history with one row per run of an article's messages with equal content.

    A window over `_id` would skew on articles with many messages. Instead, messages are range
    partitioned into equal-sized blocks, by default one per shuffle partition, and ordered within
    each block. Articles that span several blocks are merged using one summary row per block.
    """
    keywords = F.coalesce("keyword_values", F.array())
    scored = score_rows(
        filter_with_id(extract_message_articles(messages)), topic
    ).select(
        "_id",
        *MESSAGE_ORDER,
        fingerprint(*VERSION_ORDER, keywords).alias("content"),
        "head_main",
        "pub_date",
        "relativity",
    )
    n_blocks = n_blocks or int(
        messages.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    partitioned = stage(scored).repartitionByRange(n_blocks, "_id", *MESSAGE_ORDER)
    runs = stage(
        _runs_within_blocks(partitioned.withColumn("block", F.spark_partition_id()))
    )
    return (
        lookup(
            runs, _merge_block_boundaries(runs), ["_id", "block"], rows_per_key="runs"
        )
        .filter("run_no > 1 OR NOT continues")
        .selectExpr(
            "_id",
            "int(versions_so_far - runs + run_no) AS version_no",
            "appended_at AS valid_from",
            "coalesce(next_run_at, next_block_version_at) AS valid_to",
            "head_main",
            "pub_date",
            "relativity",
        )
    )


def _runs_within_blocks(messages: DataFrame) -> DataFrame:
    """Return the first message of each run of equal content, numbered per article and block."""
    block_window = Window.partitionBy("_id", "block").orderBy(*MESSAGE_ORDER)
    return (
        messages.withColumn("previous", F.lag("content").over(block_window))
        .filter("content IS DISTINCT FROM previous")
        .select(
            "*",
            F.row_number().over(block_window).alias("run_no"),
            F.lead("appended_at").over(block_window).alias("next_run_at"),
        )
        .drop("previous", "partition_no", "msg_offset")
    )


def _merge_block_boundaries(runs: DataFrame) -> DataFrame:
    """Compute, per article and block, whether the first run `continues` the previous block, the
    cumulative version count (`versions_so_far`), and when the next version in a later block starts.
    """
    block_summaries = runs.groupBy("_id", "block").agg(
        F.count("*").alias("runs"),
        F.min_by("content", "run_no").alias("first_content"),
        F.max_by("content", "run_no").alias("last_content"),
        F.min("appended_at").alias("first_run_at"),
        F.expr("min(appended_at) FILTER (WHERE run_no = 2) AS second_run_at"),
    )
    article_window = Window.partitionBy("_id").orderBy("block")
    lookahead_window = Window.partitionBy("_id").orderBy(F.desc("block"))
    lookahead_window = lookahead_window.rowsBetween(Window.unboundedPreceding, -1)
    is_continuation = F.col("first_content").eqNullSafe(
        F.lag("last_content").over(article_window)
    )
    first_version_at = F.expr("if(continues, second_run_at, first_run_at)")
    return block_summaries.withColumn("continues", is_continuation).select(
        "_id",
        "block",
        "runs",
        "continues",
        F.sum(F.expr("runs - int(continues)"))
        .over(article_window)
        .alias("versions_so_far"),
        F.min(first_version_at).over(lookahead_window).alias("next_block_version_at"),
    )
