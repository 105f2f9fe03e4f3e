from __future__ import annotations

import json
from dataclasses import replace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from newsbeat import Topic, files
from newsbeat.jobs import publishing
from newsbeat.jobs.documents import repair_collection, synchronize
from newsbeat.schemas import CHANGE_EVENT, INT, MESSAGE, SCORED_ARTICLE, STRING, record
from newsbeat.sources import connectors
from newsbeat.sources.folders import AppendTable, SnapshotTable
from newsbeat.sources.store import KeyedStore
from newsbeat.streaming.changes import start_store_feed
from newsbeat.streaming.runs import StreamRun, read_output
from newsbeat.workspace import literal_table
from tests.builders import (
    make_article,
    timestamp_at,
    make_change_event,
    make_dataframe,
    message,
)
from tests.comparison import values

ROW_SCHEMA = record(_id=STRING, n=INT)


@pytest.fixture
def rows(spark):
    return lambda *pairs: literal_table(spark, pairs, ROW_SCHEMA)


@pytest.fixture
def store(spark, tmp_path):
    return KeyedStore(spark, str(tmp_path / "a store"), ROW_SCHEMA, fold_every=2)


@pytest.fixture
def failing_rows(spark):
    failing_col = F.when(F.col("id") < 3, F.col("id")).otherwise(
        F.raise_error(F.lit("stopped"))
    )
    return spark.range(4, numPartitions=4).select(
        F.lit("x").alias("_id"), failing_col.cast(INT).alias("n")
    )


def test_upsert_replaces_whole_rows_and_records_operation_type(
    store, rows, either_join
):
    assert store.upsert(rows(("a", 2), ("b", 4), (None, 9)), "first")
    assert store.upsert(rows(("b", None), ("c", 0)), "second")
    assert values(store.read()) == [("a", 2), ("b", None), ("c", 0)]
    assert values(store.history(), "commit_no", "_id", "op") == [
        (1, "a", "insert"),
        (1, "b", "insert"),
        (2, "b", "replace"),
        (2, "c", "insert"),
    ]


def test_bulk_upsert_distinguishes_inserts_from_replacements(store, rows, either_join):
    store.upsert(rows(("a", 1), ("gone", 1)), bulk=True)
    store.apply(rows(("gone", None)).withColumn("op", F.lit("delete")))
    assert store.upsert(
        rows(("a", None), ("gone", 2), ("new", 2), (None, 9)), "third", bulk=True
    )
    assert not store.upsert(rows(("a", 3)), "third", bulk=True)
    store.upsert(rows(), bulk=True)
    assert values(store.history().filter("commit_no > 2"), "_id", "n", "op") == [
        ("a", None, "replace"),
        ("gone", 2, "insert"),
        ("new", 2, "insert"),
    ]


@pytest.mark.parametrize("size", [3, 1500])
def test_small_and_large_batches_match_existing_keys_after_compaction(
    spark, store, either_join, monkeypatch, size
):
    def make_batch(start_id, count):
        return spark.range(start_id, start_id + count).selectExpr(
            "string(id) AS _id", "1 AS n"
        )

    monkeypatch.setattr("newsbeat.sources.store.MOST_KEYS_IN_FILTER", 1000)
    store.upsert(make_batch(0, 1000))
    store.upsert(make_batch(1000, 1000))
    store.upsert(make_batch(1998, size))
    op_counts_df = store.history().filter("commit_no = 3").groupBy("op").count()
    assert values(op_counts_df) == [("insert", size - 2), ("replace", 2)]


def test_upsert_reads_few_directories_and_avoids_listing_as_history_grows(
    spark, rows, tmp_path, monkeypatch
):
    def open_store():
        return KeyedStore(spark, str(tmp_path), ROW_SCHEMA, fold_every=3)

    monkeypatch.delattr(files, "partition_values")
    input_dir_counts = []
    for i in range(28):
        open_store().upsert(rows((str(i % 20), i)), f"write-{i}")
        input_dir_counts.append(
            len(
                {path.rsplit("/", 1)[0] for path in open_store().changes().inputFiles()}
            )
        )
    assert (max(input_dir_counts), input_dir_counts[-2:]) == (6, [1, 2])
    assert not any(open_store().upsert(rows(("x", 0)), f"write-{i}") for i in range(28))
    assert sorted(n for _, n in values(open_store().read())) == list(range(8, 28))
    assert open_store().history().filter("op = 'insert'").count() == 20


def test_replayed_and_empty_batches_are_no_ops(store, rows):
    store.upsert(rows(("a", 1)), "first")
    store.upsert(rows(("a", 2)), "second")
    assert not store.upsert(rows(("a", 1)), "first")
    store.upsert(rows(), "third")
    assert (store.last_commit(), values(store.read())) == (2, [("a", 2)])


def test_failed_write_leaves_store_unchanged_and_can_be_retried(
    store, rows, failing_rows
):
    store.upsert(rows(("a", 1)))
    with pytest.raises(Exception, match="stopped"):
        store.upsert(failing_rows, "second")
    assert values(store.read()) == [("a", 1)]
    assert store.upsert(rows(("b", 2)), "second")
    assert values(store.read()) == [("a", 1), ("b", 2)]


def test_restarted_feed_emits_only_new_inserts(spark, store, rows, tmp_path):
    feed_path = str(tmp_path / "feed")
    run = StreamRun.until_caught_up(str(tmp_path / "checkpoint"))
    for batch in ([], [("a", 1), ("b", 1)], [("b", 2), ("c", 2)], [("a", 3)]):
        store.upsert(rows(*batch))
        store.compact()
        start_store_feed(store, feed_path, run).awaitTermination()
    assert values(read_output(spark, feed_path, ROW_SCHEMA)) == [
        ("a", 1),
        ("b", 1),
        ("c", 2),
    ]


@pytest.mark.parametrize("compact", [False, True])
def test_synchronize_writes_only_changes_and_is_idempotent(store, rows, compact):
    synchronize(store, rows(("kept", None), ("changed", 1), ("gone", 1)))
    desired_df = rows(("kept", None), ("changed", 2), ("new", None))
    for _ in range(2):
        synchronize(store, desired_df)
        if compact:
            store.compact()
    assert (store.last_commit(), values(store.read())) == (2, values(desired_df))
    written_df = store.compare_with(1).filter("written")
    assert values(written_df, "_id") == [("changed",), ("gone",), ("new",)]

    store.insert_missing(rows(("gone", 5), ("kept", 5)))
    assert values(store.history().filter("commit_no = 3"), "_id", "op") == [
        ("gone", "insert")
    ]


def test_snapshot_remains_readable_after_failed_replace(
    spark, rows, failing_rows, tmp_path
):
    table = SnapshotTable(spark, str(tmp_path), ROW_SCHEMA)
    assert values(table.read()) == []
    table.replace(rows(("a", 1)))
    with pytest.raises(Exception, match="stopped"):
        table.replace(failing_rows)
    table.replace(table.read().withColumn("n", F.col("n") + 1))
    assert values(table.read()) == [("a", 2)]


def test_append_rejects_path_traversal_in_write_id(spark, rows, tmp_path):
    with pytest.raises(ValueError):
        AppendTable(spark, str(tmp_path), ROW_SCHEMA).append(
            rows(("a", 1)), "../elsewhere"
        )


def test_export_replaces_all_month_partitions(spark, tmp_path):
    export_table = publishing.export_table(spark, str(tmp_path))
    all_articles = [
        make_article("a", "war", pub_date=timestamp_at(1e-6)),
        make_article("b", "war", pub_date=None),
    ]
    for articles in (all_articles, all_articles, all_articles[:1]):
        publishing.export_relevant(
            make_dataframe(spark, articles), Topic(["war"], 1.0), export_table
        )
    assert values(export_table.read(2), "_id", "pub_month") == [
        ("a", "2022-03"),
        ("b", "unknown"),
    ]
    assert values(export_table.read(), "_id", "pub_date") == [("a", timestamp_at(1e-6))]
    assert list(tmp_path.glob("version=*3/pub_month=2022-03/*.json"))


def test_connector_upsert_uses_format_and_options_and_drops_null_keys(
    spark, rows, tmp_path
):
    connectors.Connector("json", {"path": str(tmp_path)}).upsert(
        rows(("a", 1), (None, 2))
    )
    assert values(spark.read.schema(ROW_SCHEMA).json(str(tmp_path))) == [("a", 1)]


def test_connector_repr_omits_credentials():
    # Dummy password for testing.
    uri = "mongodb://user:made-up@db.example"
    assert "made-up" not in repr(connectors.mongodb_collection(uri, "news", "scored"))


def test_kafka_records_are_converted_to_message_schema(spark, monkeypatch):
    messages_df = make_dataframe(spark, [message(7, b"{}", partition=2)], MESSAGE)
    kafka_df = messages_df.toDF("offset", "partition", "timestamp", "value")
    monkeypatch.setattr(
        DataStreamReader, "load", lambda _: kafka_df.withColumn("key", F.lit(""))
    )
    converted_df = connectors.kafka_messages(
        spark, "broker.example:9092", "articles", "earliest", 100
    )
    assert (converted_df.schema, values(converted_df)) == (MESSAGE, values(messages_df))


def test_mongodb_changes_are_converted_to_json_events(spark, monkeypatch):
    change_row = ['{"_data": "82AB"}', "insert", '{"$date": 5}', '{"_id": "a"}', None]
    schema = record(
        **dict.fromkeys(
            ["_id", "operationType", "wallTime", "documentKey", "fullDocument"], STRING
        )
    )
    monkeypatch.setattr(
        DataStreamReader, "load", lambda _: literal_table(spark, [change_row], schema)
    )
    events_df = connectors.mongodb_changes(
        spark, "mongodb://db.example", "news", "scored"
    )
    assert json.loads(events_df.first().event) == {
        "_id": {"_data": "82AB"},
        "operationType": "insert",
        "wallTime": {"$date": 5},
        "documentKey": {"_id": "a"},
    }


def test_kafka_sink_writes_only_value_column(spark, tmp_path):
    kafka_sink = connectors.kafka_topic("broker.example:9092", "articles")
    file_sink = replace(kafka_sink, format="parquet", options={"path": str(tmp_path)})
    publishing.publish_articles(make_dataframe(spark, [make_article()]), file_sink)
    assert spark.read.parquet(str(tmp_path)).dtypes == [("value", "binary")]


def test_repair_upserts_only_missing_or_stale_documents(spark, tmp_path):
    ids = ["missing", "stale", "deleted", "newer"]
    messages_df = make_dataframe(
        spark,
        [message(n, make_article(_id, "war")) for n, _id in enumerate(ids)],
        MESSAGE,
    )
    events = [
        make_change_event(1, "insert", "stale", timestamp_at(-1)),
        make_change_event(2, "delete", "deleted", timestamp_at(-1)),
    ]
    events = make_dataframe(
        spark, [*events, make_change_event(3, "insert", "newer")], CHANGE_EVENT
    )
    collection = KeyedStore(spark, str(tmp_path), SCORED_ARTICLE)
    collection.upsert(
        make_dataframe(spark, [make_article("stale"), make_article("newer")]).select(
            "_id"
        )
    )
    for _ in range(2):
        repairs_df = repair_collection(messages_df, events, collection)
        assert values(repairs_df, "_id", "action") == [
            ("missing", "insert"),
            ("stale", "replace"),
        ]
        stored_scores = values(collection.read(), "_id", "relativity")
        assert stored_scores == [("missing", 0.2), ("newer", None), ("stale", 0.2)]
