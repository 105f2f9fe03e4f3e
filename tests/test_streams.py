"""Each job is stopped after every batch, so these tests also cover resuming from a checkpoint."""

from __future__ import annotations

import json
from datetime import date
from pathlib import Path

import pytest

from newsbeat.functions.times import utc_month_name
from newsbeat.jobs.documents import (
    DOCUMENT_SCHEMA,
    backfill,
    document_store,
    recover_dropped,
)
from newsbeat.jobs.publishing import message_log
from newsbeat.months import MonthRange
from newsbeat.operators.relevance import score_articles
from newsbeat.schemas import (
    ARCHIVE_RESPONSE,
    ARTICLE,
    CHANGE_EVENT,
    LONG,
    MESSAGE,
    POLL_SNAPSHOT,
    STRING,
    WATCHLIST,
    record,
)
from newsbeat.sources.folders import AppendTable
from newsbeat.sources.tables import read_table
from newsbeat.streaming import (
    activity,
    alerts,
    changes,
    latency,
    live,
    scoring,
    subscription,
)
from newsbeat.streaming.dedup import start_redelivery_dedup
from newsbeat.streaming.first_stories import FirstStoryMonitor
from newsbeat.streaming.ingest import start_ingest
from newsbeat.streaming.replay import Backlog, Replay
from newsbeat.streaming.runs import StreamRun, read_output
from newsbeat.workspace import session_settings
from tests.builders import (
    DAY,
    HOUR,
    MicroBatchSource,
    make_article,
    timestamp_at,
    make_change_event,
    make_dataframe,
    message,
    make_poll,
    make_response,
    make_watchlist,
)
from tests.comparison import values


class ReplayingMicroBatchSource(MicroBatchSource):
    """Replays every micro-batch by simulating a crash between its write and its commit."""

    def play(self, start, *batches):
        original_run, queries = self.run, []
        disable_no_data_batches = {
            "spark.sql.streaming.noDataMicroBatches.enabled": "false"
        }
        for rows in batches:
            self.run = original_run.with_settings(disable_no_data_batches)
            super().play(start, rows)
            self.crash_before_commit()
            self.run = original_run
            queries.append(start())
            queries[-1].awaitTermination()
        return queries


@pytest.fixture(params=[MicroBatchSource, ReplayingMicroBatchSource])
def new_feed(request, spark, tmp_path):
    return lambda *schema: request.param(spark, tmp_path / "feed", *schema)


@pytest.fixture
def feed(new_feed):
    return new_feed()


@pytest.fixture
def out(tmp_path):
    return str(tmp_path / "out")


def make_messages_by_event_time(
    *entries: tuple[str | None, float | None]
) -> list[dict]:
    return [
        message(
            offset,
            make_article(
                _id, pub_date=None if seconds is None else timestamp_at(seconds)
            ),
        )
        for offset, (_id, seconds) in enumerate(entries)
    ]


def make_messages_by_arrival_time(*arrival_seconds: float, **fields) -> list[dict]:
    return [
        message(int(seconds * 10), make_article(**fields), timestamp_at(seconds))
        for seconds in arrival_seconds
    ]


EVENT_TIME_BATCHES = [
    make_messages_by_event_time(("a", 0), ("b", 240), ("c", 300.5), ("undated", None)),
    make_messages_by_event_time(
        ("late", 10), ("c", 300.5), ("on the mark", 240.9), ("g", 241)
    ),
    make_messages_by_event_time((None, 600), ("tail", 541)),
]


def test_watermark_merges_duplicates_drops_late_rows_and_buffers_recent_rows(
    spark, feed, out
):
    store = document_store(spark, out)
    feed.play(
        lambda: scoring.start_relevance_stream(feed.stream, store, feed.run),
        *EVENT_TIME_BATCHES,
    )
    expected = {"a": ["Tag"], "b": ["Tag"], "c": ["Tag", "Tag"], "g": ["Tag"]}
    assert values(store.history(), "_id", "keywords") == list(expected.items())
    assert [
        report[1:] for report in values(scoring.read_batch_reports(spark, feed.run))
    ] == [
        (None, 4, 1, 0),
        (timestamp_at(240), 4, 0, 2),
        (timestamp_at(240), 2, 0, 0),
    ]


def test_all_late_rows_are_reported_beyond_progress_retention_limit(
    spark, tmp_path, out, caplog
):
    feed = MicroBatchSource(spark, tmp_path)
    store = document_store(spark, out)
    retention_settings = {"spark.sql.streaming.numRecentProgressUpdates": "1"}
    run = StreamRun(feed.run.checkpoint, settings=retention_settings)
    query = scoring.start_relevance_stream(feed.stream, store, run)
    try:
        for batch in [
            make_messages_by_event_time(("a", 500)),
            make_messages_by_event_time(*[("b", 0)] * 2),
            make_messages_by_event_time(("c", 0)),
        ]:
            feed.add(batch)
            query.processAllAvailable()
            query.processAllAvailable()
    finally:
        query.stop()
    assert [
        late_count for *_, late_count in values(scoring.read_batch_reports(spark, run))
    ] == [0, 2, 1]
    assert "dropped 2 late and 0 undated" in caplog.text


def test_watermark_advances_for_pre_epoch_timestamps(spark, tmp_path, out):
    feed = MicroBatchSource(spark, tmp_path)
    store = document_store(spark, out)
    pre_epoch = -78 * 365 * DAY
    batches = [
        make_messages_by_event_time(("a", pre_epoch), ("b", pre_epoch + DAY)),
        make_messages_by_event_time(("late", pre_epoch), ("c", pre_epoch + 2 * DAY)),
    ]
    feed.play(
        lambda: scoring.start_relevance_stream(feed.stream, store, feed.run), *batches
    )
    assert values(store.read(), "_id", "timestamp") == [
        ("a", timestamp_at(pre_epoch)),
        ("b", timestamp_at(pre_epoch + DAY)),
    ]


def test_score_articles_supports_streaming_input(spark, tmp_path, out):
    feed = MicroBatchSource(spark, tmp_path, ARTICLE)
    scored_df = score_articles(feed.stream.withWatermark("pub_date", "1 minute"))
    batches = [
        [make_article(text="war")],
        [make_article(text="war"), make_article("b", pub_date=timestamp_at(61))],
    ]
    feed.play(lambda: feed.run.to_folder(scored_df, out), *batches)
    assert values(spark.read.parquet(out), "keywords", "relativity") == [
        (["Tag", "Tag"], 0.2)
    ]


def test_first_batch_never_drops_rows_as_late(spark, tmp_path, out):
    feed = MicroBatchSource(spark, tmp_path)
    store = document_store(spark, out)
    old_event_seconds = -170 * 365 * DAY
    feed.add(make_messages_by_event_time(("old", old_event_seconds), ("new", 0)))
    scoring.start_relevance_stream(feed.stream, store, feed.run).awaitTermination()
    assert values(store.read(), "_id", "timestamp") == [
        ("old", timestamp_at(old_event_seconds))
    ]


def test_query_without_restarts_writes_same_documents(spark, tmp_path, out):
    feed = MicroBatchSource(spark, tmp_path)
    store = document_store(spark, out)
    query = scoring.start_relevance_stream(
        feed.stream, store, StreamRun(feed.run.checkpoint)
    )
    try:
        for batch in EVENT_TIME_BATCHES:
            feed.add(batch)
            query.processAllAvailable()
    finally:
        query.stop()
    assert values(store.read(), "_id") == [("a",), ("b",), ("c",), ("g",)]


def test_late_audit_matches_rows_dropped_by_watermark(spark, feed, out):
    table = AppendTable(spark, out, scoring.DROPPED_MESSAGE)
    untagged = message(1, make_article(keywords=[], pub_date=timestamp_at(DAY)))
    batches = [[message(0, None), untagged], *EVENT_TIME_BATCHES]
    feed.play(lambda: scoring.start_late_audit(feed.stream, table, feed.run), *batches)
    assert values(table.read(), "_id", "reason", "watermark") == [
        ("late", "late", timestamp_at(240)),
        ("on the mark", "late", timestamp_at(240)),
        ("undated", "undated", None),
    ]


def test_recovery_upserts_only_missing_or_newer_documents(spark, out):
    store = document_store(spark, out)
    messages_df = make_dataframe(
        spark,
        make_messages_by_event_time(
            ("a", 5), ("b", 5), ("a", 1), ("b", 9), ("c", None)
        ),
        MESSAGE,
    )
    recover_dropped(messages_df, messages_df.filter("msg_offset < 2"), store)
    for _ in range(2):
        recover_dropped(messages_df, messages_df.filter("msg_offset >= 2"), store)
    assert values(store.read(), "_id", "pub_date") == [
        ("a", timestamp_at(5)),
        ("b", timestamp_at(9)),
        ("c", None),
    ]
    assert store.last_commit() == 2


def test_document_sink_upserts_later_batch_regardless_of_pub_date(spark, feed, out):
    store = document_store(spark, out)
    batches = [
        make_messages_by_event_time(("a", 5), ("a", 9), (None, 0)),
        make_messages_by_event_time(("a", None), ("b", 0)),
    ]
    feed.play(
        lambda: scoring.start_document_sink(feed.stream, store, feed.run), *batches
    )
    assert values(store.history(), "_id", "op", "pub_date") == [
        ("a", "insert", timestamp_at(9)),
        ("a", "replace", None),
        ("b", "insert", timestamp_at(0)),
    ]
    assert values(store.read(), "_id", "pub_date") == [
        ("a", None),
        ("b", timestamp_at(0)),
    ]


def test_batch_replay_detection_is_scoped_per_query(spark, tmp_path, out):
    store = document_store(spark, out)
    for name in "ab":
        feed = MicroBatchSource(spark, tmp_path / name)
        feed.add(make_messages_by_event_time((name, 0)))
        scoring.start_document_sink(feed.stream, store, feed.run).awaitTermination()
    assert values(store.read(), "_id") == [("a",), ("b",)]


def test_article_is_forwarded_on_every_poll_within_recency_window(spark, new_feed, out):
    feed = new_feed(POLL_SNAPSHOT)
    log = message_log(spark, out, poll_id=LONG)
    first_batch = [make_poll(1, [make_article()]), make_poll(2, "<html>")]
    second_batch = [
        make_poll(3, [make_article()], timestamp_at(1800)),
        make_poll(4, [make_article()], timestamp_at(1801)),
    ]
    feed.play(
        lambda: live.start_forwarding(feed.stream, log, feed.run),
        first_batch,
        second_batch,
    )
    assert values(log.read(), "poll_id") == [(1,), (3,)]


def test_live_scoring_keeps_latest_poll_regardless_of_arrival_order(
    spark, new_feed, out
):
    feed = new_feed(POLL_SNAPSHOT)
    store = document_store(spark, out)
    newer = make_poll(1, [make_article(text="new")] * 2, timestamp_at(60))
    older = make_poll(2, [make_article(text="old")])
    feed.play(
        lambda: live.start_live_scoring(feed.stream, store, feed.run), [newer], [older]
    )
    assert values(store.read(), "abstract", "keywords") == [("new", ["Tag", "Tag"])]


def test_backfill_does_not_overwrite_live_writes(spark, tmp_path, out):
    feed = MicroBatchSource(spark, tmp_path, POLL_SNAPSHOT)
    store = document_store(spark, out)
    inserts_path = str(tmp_path / "inserts")
    responses_df = make_dataframe(
        spark,
        [make_response(1, [make_article("a"), make_article("b")])],
        ARCHIVE_RESPONSE,
    )
    options = {"responses": responses_df, "polls": feed.stream, "live": True}
    batches = [[make_poll(1, [make_article("b")])], [make_poll(2, [make_article("c")])]]
    feed.play(
        lambda: start_ingest(store, inserts_path, feed.run, **options)["feed"], *batches
    )
    assert store.last_commit() == 3

    backfill(responses_df, MonthRange.parse(), store)
    assert values(store.read(), "_id", "origin") == [
        ("a", "archive"),
        ("b", "live"),
        ("c", "live"),
    ]
    published_inserts = values(
        read_output(spark, inserts_path, DOCUMENT_SCHEMA), "_id", "origin"
    )
    assert published_inserts == [("a", "archive"), ("b", "archive"), ("c", "live")]


@pytest.mark.parametrize(
    "mistake", [{"end_month": "2021-12"}, {"live": True}, {"responses": None}]
)
def test_ingest_validates_arguments_before_writing(spark, tmp_path, out, mistake):
    options = {
        "responses": make_dataframe(
            spark, [make_response(1, [make_article()])], ARCHIVE_RESPONSE
        )
    } | mistake
    with pytest.raises(ValueError):
        start_ingest(document_store(spark, out), out, StreamRun(out), **options)
    assert not list(tmp_path.iterdir())


def test_subscription_resumes_from_checkpoint_instead_of_latest_offset(
    spark, tmp_path, out
):
    feed = MicroBatchSource(spark, tmp_path)

    def start_query():
        subscribed_df = subscription.subscribe(
            feed.stream, feed.table(), feed.run, "latest"
        )
        return subscription.start_text_reader(subscribed_df, out, feed.run)

    existing_messages = [message(5, b"old")]
    new_messages = [
        message(6, b"\xff"),
        message(7, "é".encode()),
        message(1, None, partition=1),
    ]
    feed.play(start_query, existing_messages, new_messages)
    assert values(read_output(spark, out, subscription.RECEIVED_TEXT)) == [
        (0, 6, 1, None),
        (0, 7, 2, "é"),
        (1, 1, None, None),
    ]
    assert subscription.get_offsets_to_skip(feed.table(), "earliest") == {}


def test_redelivery_dedup_keeps_earliest_message(spark, feed, out):
    log = message_log(spark, out, msg_offset=LONG)
    original = b'{"_id": "a"}'
    edited = b'{"_id":  "a"}'
    first_batch = [
        *(message(n, original, timestamp_at(-n)) for n in range(50)),
        message(50, b"{}"),
    ]
    second_batch = [
        message(51, edited, timestamp_at(DAY)),
        message(52, original, timestamp_at(400 * DAY)),
        message(53, None),
    ]
    feed.play(
        lambda: start_redelivery_dedup(feed.stream, log, feed.run),
        first_batch,
        second_batch,
    )
    assert values(log.read()) == [(49, original), (51, edited)]


def test_insert_feed_emits_each_insert_event_once(spark, new_feed, out):
    feed = new_feed(CHANGE_EVENT)
    table = AppendTable(spark, out, changes.CHANGED_DOCUMENT)
    first_batch = [
        make_change_event(3, "insert"),
        make_change_event(3, "insert"),
        make_change_event(2, "delete"),
        make_change_event(5, "INSERT"),
    ]
    second_batch = [
        make_change_event(1, "insert"),
        make_change_event(3, "insert"),
        make_change_event(4, "insert", None),
    ]
    feed.play(
        lambda: changes.start_insert_feed(feed.stream, table, feed.run),
        first_batch,
        second_batch,
    )
    assert values(table.read(), "change_id", "article_id") == [
        (1, "a"),
        (3, "a"),
        (4, None),
    ]


def test_out_of_order_event_does_not_restore_deleted_document(spark, new_feed, out):
    feed = new_feed(CHANGE_EVENT)
    mirror = changes.mirror_store(spark, out)

    def start_query():
        mirror.compact()
        return changes.start_mirror(feed.stream, mirror, feed.run)

    first_batch = [
        make_change_event(5, "delete", "a"),
        make_change_event(6, "replace", "b"),
        make_change_event(7, "delete", "c"),
    ]
    second_batch = [
        make_change_event(1, "insert", "a"),
        make_change_event(9, "update", "b"),
        make_change_event(8, "insert", "c"),
    ]
    feed.play(start_query, first_batch, second_batch)
    assert values(mirror.read(), "article_id", "change_id") == [("b", 6), ("c", 8)]


def test_late_article_updates_only_its_hourly_aggregate(spark, feed, out):
    store = activity.hourly_store(spark, out)
    batches = [
        make_messages_by_event_time(("a", 0), ("b", 90 * DAY)),
        make_messages_by_arrival_time(0, text="russia war"),
    ]
    feed.play(
        lambda: activity.start_hourly_coverage(feed.stream, store, feed.run), *batches
    )
    assert values(store.read()) == [
        (timestamp_at(0), 2, 1, 0.2, 0.4),
        (timestamp_at(90 * DAY), 1, 0, 0.0, 0.0),
    ]
    assert store.history().count() == 3


def test_closed_windows_are_written_and_open_windows_are_readable(spark, feed, out):
    def start_query():
        return activity.start_keyword_windows(feed.stream, out, feed.run)

    feed.play(
        start_query,
        make_messages_by_arrival_time(0, 1),
        make_messages_by_arrival_time(6 * HOUR),
        make_messages_by_arrival_time(9 * DAY, 9 * DAY + 1),
    )
    # The file sink skips replayed batches, so after a crash the watermark advances on the next one.
    feed.add(make_messages_by_arrival_time(9 * DAY + 2))
    start_query().awaitTermination()
    closed_windows = [(timestamp_at(-n * 6 * HOUR), "Tag", 3) for n in (2, 1, 0)]
    open_windows = [
        (timestamp_at(9 * DAY - n * 6 * HOUR), "Tag", 3) for n in (3, 2, 1, 0)
    ]
    assert values(read_output(spark, out, activity.KEYWORD_WINDOW)) == closed_windows
    assert (
        values(activity.read_keyword_windows(spark, out, feed.run))
        == closed_windows + open_windows
    )


def test_gap_of_exactly_one_day_extends_session_across_restarts(spark, feed, out):
    batches = [
        make_messages_by_arrival_time(0)
        + make_messages_by_arrival_time(DAY, keywords=["Other"]),
        make_messages_by_arrival_time(DAY),
        make_messages_by_arrival_time(2 * DAY + 1e-6),
    ]
    feed.play(
        lambda: activity.start_keyword_sessions(feed.stream, out, feed.run), *batches
    )
    assert values(
        activity.read_keyword_sessions(spark, out, feed.run).filter("keyword = 'Tag'")
    ) == [
        ("Tag", timestamp_at(0), timestamp_at(DAY), 2),
        ("Tag", timestamp_at(2 * DAY + 1e-6), timestamp_at(2 * DAY + 1e-6), 1),
    ]


def test_watchlist_alerts_once_on_first_qualifying_message(spark, feed, out):
    watchlists_df = make_dataframe(
        spark,
        [make_watchlist(1, ["gas", "oil"]), make_watchlist(2, ["gas", "oil"], 1)],
        WATCHLIST,
    )
    store = alerts.alert_store(spark, out)
    first_batch = make_messages_by_arrival_time(0) + make_messages_by_arrival_time(
        2, 1, text="gas"
    )
    feed.play(
        lambda: alerts.start_watchlist_alerts(
            feed.stream, watchlists_df, store, feed.run
        ),
        first_batch,
        make_messages_by_arrival_time(3, text="gas oil"),
    )
    emitted_alerts = values(store.history(), *store.schema.names)
    assert emitted_alerts == [
        (1, "a", timestamp_at(1), 0.5),
        (2, "a", timestamp_at(3), 1.0),
    ]


def test_spike_monitor_compares_distinct_article_count_to_trailing_week(
    spark, feed, out
):
    def make_daily_batch(day_offset: int, article_count: int) -> list[dict]:
        duplicated_articles = [
            make_article(f"id{n % article_count}", "war")
            for n in range(2 * article_count)
        ]
        return [
            message(n, article, timestamp_at(day_offset * DAY))
            for n, article in enumerate(duplicated_articles)
        ]

    def make_monitor():
        return alerts.SpikeMonitor(spark, out)

    batches = [
        make_daily_batch(0, 14),
        make_daily_batch(1, 4),
        make_daily_batch(7, 5),
        make_daily_batch(8, 3),
    ]
    feed.play(lambda: make_monitor().start(feed.stream, feed.run), *batches)
    finalized_alerts = [
        ("war", date(2022, 3, 1), 14, 0.0),
        ("war", date(2022, 3, 2), 4, 2.0),
    ]
    assert values(make_monitor().alerts.read()) == finalized_alerts
    assert values(make_monitor().read(feed.run)) == [
        *finalized_alerts,
        ("war", date(2022, 3, 9), 3, 9 / 7),
    ]


def test_latency_join_includes_both_bounds_and_pending_messages(spark, tmp_path, out):
    feed = MicroBatchSource(spark, tmp_path / "m")
    change_feed = MicroBatchSource(spark, tmp_path / "e", CHANGE_EVENT)
    batches = [
        (
            make_messages_by_arrival_time(-HOUR - 0.5, -HOUR, -0.5)
            + make_messages_by_arrival_time(-1, _id="lost"),
            [],
        ),
        (
            make_messages_by_arrival_time(0, 0.5),
            [
                make_change_event(1, "insert"),
                make_change_event(1, "insert"),
                make_change_event(2, "replace"),
            ],
        ),
        (
            make_messages_by_arrival_time(DAY, _id="last"),
            [
                make_change_event(1, "insert"),
                make_change_event(3, "insert", "b", timestamp_at(DAY)),
            ],
        ),
    ]
    for messages, change_events in batches:
        feed.add(messages)
        change_feed.add(change_events)
        latency.start_latency_join(
            feed.stream, change_feed.stream, out, feed.run
        ).awaitTermination()
    assert values(
        latency.read_latencies(spark, out, feed.run), "_id", "latency_seconds"
    ) == [
        ("a", None),
        ("a", None),
        ("a", 0.0),
        ("a", 0.5),
        ("a", 3600.0),
        ("last", None),
        ("lost", None),
    ]


def test_failed_replay_stops_other_queries_and_preserves_source_table(
    spark, hostile_dir
):
    def fail_batch(batch):
        raise RuntimeError("broken sink")

    replay = Replay(spark)
    messages_df = replay.table(hostile_dir, "topic_messages")
    unbounded_run = StreamRun(replay.path("endless"))
    with pytest.raises(Exception, match="broken sink"):
        replay.play(
            lambda run: run.for_each_batch(messages_df, fail_batch),
            lambda run: unbounded_run.to_folder(messages_df, replay.path("copy")),
        )
    assert spark.streams.active == []
    assert read_table(spark, hostile_dir, "topic_messages").count() == 300


@pytest.mark.parametrize("restarts", [False, True])
def test_replay_produces_one_batch_per_month(spark, sample_dir, restarts):
    replay = Replay(spark, restarts=restarts)
    started_runs = []
    months_per_batch = []
    messages_df = replay.table(sample_dir, "topic_messages")

    def record_batch_months(batch):
        months_per_batch.append(
            values(batch.rows.select(utc_month_name("appended_at")).distinct())
        )

    def start_query(run):
        started_runs.append(run)
        return run.for_each_batch(messages_df, record_batch_months)

    replay.play(start_query)
    assert [len(months) for months in months_per_batch] == [1] * 6
    assert months_per_batch == sorted(months_per_batch)
    assert len(started_runs) == (6 if restarts else 1)


def test_backlog_is_read_in_place_in_size_limited_batches(spark, tmp_path):
    for offset in range(3):
        batch_df = make_dataframe(spark, [message(offset, b"{}")], MESSAGE).coalesce(1)
        batch_df.write.mode("append").parquet(str(tmp_path / "topic_messages.parquet"))
    backlog, batch_sizes = Backlog(spark), []
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "1"}):
        messages_df = backlog.table(str(tmp_path), "topic_messages")
    backlog.play(
        lambda run: run.for_each_batch(
            messages_df, lambda b: batch_sizes.append(b.rows.count())
        )
    )
    assert batch_sizes == [1, 1, 1]
    assert not list(Path(backlog.path("")).rglob("*.parquet"))


def test_story_is_new_unless_an_entity_was_mentioned_within_two_days(spark, feed, out):
    def make_person_messages(_id, seconds, *names):
        return make_messages_by_arrival_time(
            seconds, _id=_id, keywords=names, kind="persons"
        )

    first_batch = (
        make_person_messages("a", 0, "Ada")
        + make_person_messages("b", 1, "Ada", "Bo")
        + make_messages_by_arrival_time(2, _id="no names")
    )
    second_batch = (
        make_person_messages("a", 3, "Cy")
        + make_person_messages("c", 2 * DAY + 1, "Bo")
        + make_person_messages("d", 2 * DAY + 2, "Ada", "Cy")
    )
    feed.play(
        lambda: FirstStoryMonitor(spark, out).start(feed.stream, feed.run),
        first_batch,
        second_batch,
    )
    monitor = FirstStoryMonitor(spark, out)
    classified_stories = values(monitor.judged.read(), "_id", "follows_id")
    assert classified_stories == [("a", None), ("b", "a"), ("c", "b"), ("d", None)]
    assert values(monitor.alerts.read(), "_id") == [("a",), ("d",)]


def test_raw_change_events_are_parsed_and_deduplicated(spark, new_feed, out):
    def make_raw_event(resume_token, operation, wall_time):
        fields = {
            "_id": {"_data": resume_token},
            "operationType": operation,
            "wallTime": {"$date": wall_time},
        }
        return {
            "event": json.dumps(
                fields | {"documentKey": {"_id": "a"}, "fullDocument": {}}
            )
        }

    feed = new_feed(record(event=STRING))
    table = AppendTable(spark, out, CHANGE_EVENT)
    base_time_ms = int(timestamp_at(0).timestamp() * 1000)
    first_batch = [
        make_raw_event("7", "insert", base_time_ms),
        make_raw_event("8", "delete", base_time_ms),
        {"event": "junk"},
    ]
    second_batch = [
        first_batch[0],
        make_raw_event(
            "820000000100000002AB", "insert", {"$numberLong": str(base_time_ms)}
        ),
    ]
    second_batch.append(make_raw_event("9", "insert", "2022-03-01T12:00:00Z"))
    feed.play(
        lambda: changes.start_change_ingest(feed.stream, table, feed.run, ["insert"]),
        first_batch,
        second_batch,
    )
    parsed_events = values(
        table.read().filter("full_document IS NOT NULL"), "change_id", "changed_at"
    )
    assert parsed_events == [
        (7, timestamp_at(0)),
        (9, timestamp_at(0)),
        (2**32 + 2, timestamp_at(0)),
    ]


def test_out_of_order_messages_are_logged(spark, tmp_path, out, caplog):
    feed = MicroBatchSource(spark, tmp_path)
    batches = [
        make_messages_by_arrival_time(9 * DAY),
        make_messages_by_arrival_time(9 * DAY + 1),
        make_messages_by_arrival_time(0),
    ]
    feed.play(
        lambda: activity.start_keyword_windows(feed.stream, out, feed.run), *batches
    )
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    assert caplog.text.count("came out of order") == 1


def test_late_mentions_for_closed_daily_window_are_logged(spark, tmp_path, out, caplog):
    feed = MicroBatchSource(spark, tmp_path)
    arrival_seconds = [9 * DAY, 9 * DAY + 1, 0]
    batches = [
        [message(n, make_article(f"id{n}", "war"), timestamp_at(seconds))]
        for n, seconds in enumerate(arrival_seconds)
    ]
    feed.play(
        lambda: alerts.SpikeMonitor(spark, out).start(feed.stream, feed.run), *batches
    )
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    assert caplog.text.count("came out of order") == 1


def test_state_partitions_scale_with_square_root_of_backlog_size(
    spark, tmp_path, monkeypatch
):
    path = tmp_path / "topic_messages.parquet"
    config_key = "spark.sql.shuffle.partitions"
    messages = [message(offset, str(offset**40).encode()) for offset in range(2000)]
    make_dataframe(spark, messages, MESSAGE).write.parquet(str(path))
    total_bytes = sum(file.stat().st_size for file in path.glob("*.parquet"))
    cores = spark.sparkContext.defaultParallelism

    def get_partition_count(tasks_per_core, max_partitions):
        bytes_per_task = total_bytes // (tasks_per_core * cores)
        monkeypatch.setattr("newsbeat.streaming.replay._BYTES_PER_TASK", bytes_per_task)
        backlog = Backlog(spark)
        backlog.table(str(tmp_path), "topic_messages")
        with session_settings(spark, {config_key: str(max_partitions)}):
            return int(backlog._sized_run().settings[config_key])

    assert get_partition_count(1, 1000 * cores) == cores
    assert get_partition_count(25, 1000 * cores) == pytest.approx(5 * cores, rel=0.1)
    assert get_partition_count(25, 10 * cores) == pytest.approx(5 * cores, rel=0.1)
    assert get_partition_count(25, 2 * cores) == 2 * cores
