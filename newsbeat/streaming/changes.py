"""Change data capture (CDC) streams for stores and document collections."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from newsbeat.functions.times import parse_iso_time
from newsbeat.operators.change_log import determines_document_state
from newsbeat.operators.distribution import greatest_per_key, with_column_no_pushdown
from newsbeat.schemas import CHANGE_EVENT, LONG, STRING, STRINGS, TIMESTAMP, record
from newsbeat.sources.folders import AppendTable
from newsbeat.sources.store import INSERT, KeyedStore
from newsbeat.streaming.dedup import start_deduplicated_stream
from newsbeat.streaming.runs import Batch, StreamRun

CHANGED_DOCUMENT = record(
    record(change_id=LONG, article_id=STRING, changed_at=TIMESTAMP),
    CHANGE_EVENT["full_document"].dataType,
)

_RAW_EVENT = record(
    _id=record(_data=STRING),
    operationType=STRING,
    wallTime=STRING,
    documentKey=record(_id=STRING),
    fullDocument=record(head_main=STRING, pub_date=STRING, keywords=STRINGS),
)


def start_change_ingest(
    raw_df: DataFrame,
    table: AppendTable,
    run: StreamRun,
    operations: Collection[str] | None = None,
) -> StreamingQuery:
    """Deduplicate a change stream's JSON `event` values and append them as `CHANGE_EVENT` rows.

    If `operations` is given, other operation types are filtered out. `change_id` is the resume
    token if it is numeric, and otherwise the cluster time encoded after the hex token's first byte.
    """
    events = with_column_no_pushdown(
        raw_df, "event", F.from_json("event", _RAW_EVENT)
    ).select("event.*")
    token = F.col("_id._data")
    cluster_time = F.conv(F.substring(token, 3, 16), 16, 10)
    document = F.col("fullDocument").withField(
        "pub_date", _parse_extended_json_date(F.col("fullDocument.pub_date"))
    )
    typed_events = events.filter(token.isNotNull()).select(
        token.alias("token"),
        F.coalesce(token.try_cast("long"), cluster_time.try_cast("long")).alias(
            "change_id"
        ),
        F.col("operationType").alias("operation_type"),
        _parse_extended_json_date(F.col("wallTime")).alias("changed_at"),
        F.col("documentKey._id").alias("article_id"),
        document.alias("full_document"),
    )
    if operations is not None:
        typed_events = typed_events.filter(
            F.col("operation_type").isin(list(operations))
        )

    def process_batch(batch: Batch) -> bool:
        return table.append(batch.rows, batch.write_id)

    return start_deduplicated_stream(
        typed_events, ["token"], ["changed_at"], process_batch, run
    )


def _parse_extended_json_date(json: Column) -> Column:
    """Parse an Extended JSON `$date`: epoch milliseconds (plain or `$numberLong`) or ISO 8601."""
    plain, wrapped = (
        F.get_json_object(json, path) for path in ("$.$date", "$.$date.$numberLong")
    )
    epoch_millis = F.coalesce(wrapped, plain).try_cast("long")
    return F.coalesce(F.timestamp_millis(epoch_millis), parse_iso_time(plain))


def start_store_feed(store: KeyedStore, path: str, run: StreamRun) -> StreamingQuery:
    """Write each row of the store to `path` once, with its originally inserted values."""
    return run.to_folder(store.inserts(), path)


def start_insert_feed(
    events: DataFrame, table: AppendTable, run: StreamRun
) -> StreamingQuery:
    """Append a collection's insert events to `table`, deduplicated by `change_id`."""
    inserts = _flatten(events.filter(F.col("operation_type") == INSERT)).drop("op")

    def process_batch(batch: Batch) -> bool:
        return table.append(batch.rows, batch.write_id)

    return start_deduplicated_stream(
        inserts, ["change_id"], ["changed_at"], process_batch, run
    )


def mirror_store(spark: SparkSession, path: str) -> KeyedStore:
    """Return a store that mirrors a collection, keeping each document's highest `change_id`."""
    return KeyedStore(
        spark, path, CHANGED_DOCUMENT, key=["article_id"], version=["change_id"]
    )


def start_mirror(
    events: DataFrame, mirror: KeyedStore, run: StreamRun
) -> StreamingQuery:
    """Merge inserts, replaces and deletes into the mirror, tolerating out-of-order events.

    Deletes are kept as tombstones, so a late-arriving older event cannot restore a document.
    """

    def process_batch(batch: Batch) -> bool:
        latest_changes = greatest_per_key(batch.rows, ["article_id"], ["change_id"])
        return mirror.apply(latest_changes, batch.write_id)

    return run.for_each_batch(
        _flatten(events.filter(determines_document_state())), process_batch
    )


def _flatten(events: DataFrame) -> DataFrame:
    return events.selectExpr(
        "change_id",
        "article_id",
        "changed_at",
        "full_document.*",
        "operation_type AS op",
    )
