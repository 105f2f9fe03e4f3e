"""Streaming deduplication with no limit on how often or how late duplicates arrive."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from newsbeat.jobs.publishing import MessageSink
from newsbeat.operators.articles import head_main, filter_with_id
from newsbeat.operators.parsing import MESSAGE_ORDER, extract_message_articles
from newsbeat.streaming.runs import Batch, StreamRun


def start_deduplicated_stream(
    stream: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    process_batch: Callable[[Batch], bool],
    run: StreamRun,
) -> StreamingQuery:
    """Emit one row per key: the first by `order_by` in the first batch containing that key.

    `dropDuplicates` would keep an arbitrary row and shuffle all duplicates of a key to one task.
    Here the state is only a running count per key, and a key is new when its count in the current
    batch equals its total. Duplicates are partially aggregated before each shuffle, and the cost
    of a batch does not grow with the history.
    """
    value_cols = [
        *order_by,
        *(name for name in stream.columns if name not in [*keys, *order_by]),
    ]
    keyed_rows = stream.select(*keys, F.struct(*value_cols).alias("row"))
    running_counts = stream.groupBy(*keys).agg(F.count("*").alias("total"))

    def process_new_keys(batch: Batch) -> bool:
        first_rows = batch.rows.groupBy(*keys).agg(
            F.min("row").alias("row"),
            (F.count("row") == F.max("total")).alias("is_new"),
        )
        return process_batch(
            replace(batch, rows=first_rows.filter("is_new").select(*keys, "row.*"))
        )

    rows_and_counts = keyed_rows.unionByName(running_counts, allowMissingColumns=True)
    return run.for_each_batch(rows_and_counts, process_new_keys, mode="update")


def start_redelivery_dedup(
    messages: DataFrame, sink: MessageSink, run: StreamRun
) -> StreamingQuery:
    """Append article messages that have an `_id`, dropping byte-identical redeliveries.

    Messages are tracked in state by digest only, and only the first occurrence is parsed.
    """

    def process_batch(batch: Batch) -> bool:
        articles = filter_with_id(
            extract_message_articles(batch.rows, ["_id", "headline"])
        )
        return sink.append(
            articles.withColumn("head_main", head_main()), batch.write_id
        )

    hashed_messages = messages.withColumn("digest", F.unhex(F.sha2("value", 256)))
    return start_deduplicated_stream(
        hashed_messages, ["digest"], MESSAGE_ORDER, process_batch, run
    )
