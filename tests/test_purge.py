"""Tests for purging withdrawn articles. All payloads are synthetic; some are intentionally malformed."""

from __future__ import annotations

import pytest

from newsbeat.jobs import purge
from newsbeat.plans import messages
from newsbeat.schemas import ARCHIVE_RESPONSE
from newsbeat.sources.folders import save_snapshot
from newsbeat.workspace import session_settings, stage_columns
from tests.builders import (
    make_article,
    make_change_event,
    make_dataframe,
    message,
    make_poll,
    make_response,
)
from tests.comparison import values
from tests.hostile import write_tables

GONE = make_article("gone")
KEPT = make_article("kept")
NAMELESS = make_article(None)


@pytest.fixture
def folder(tmp_path):
    docs = [GONE, KEPT, None, NAMELESS, GONE, 7, NAMELESS]
    tables = {
        "collection_changes": [
            make_change_event(1, "delete", "gone"),
            make_change_event(2, "delete", None),
        ]
        * 2,
        "articles": [GONE, KEPT, KEPT, NAMELESS],
        "topic_messages": [
            message(0, GONE),
            message(1, NAMELESS),
            message(2, b'{"_id": "gone"'),
        ],
        "archive_responses": [
            make_response(1, docs),
            make_response(2, [GONE]),
            make_response(3, None),
        ],
        "poll_snapshots": [
            make_poll(1, [KEPT]),
            make_poll(2, [KEPT]),
            make_poll(3, []),
            make_poll(4, "{"),
        ],
    }
    return write_tables(tmp_path, tables)


def test_report_counts_duplicate_and_null_ids_and_skips_malformed_records(
    spark, folder, either_join
):
    assert values(messages.withdrawn_article_purge(spark, folder)) == [
        ("archive_responses", None, 2, 2),
        ("archive_responses", "gone", 3, 0),
        ("archive_responses", "kept", 1, 1),
        ("articles", None, 1, 1),
        ("articles", "gone", 1, 0),
        ("articles", "kept", 2, 2),
        ("poll_snapshots", "kept", 2, 2),
        ("topic_messages", None, 1, 1),
        ("topic_messages", "gone", 1, 0),
    ]


def test_report_does_not_reparse_input_bodies_and_shuffles_once(spark, folder, capsys):
    report_df = messages.withdrawn_article_purge(spark, folder)
    raw_response_files = ("archive_responses.parquet", "poll_snapshots.parquet")
    assert not any(path.endswith(raw_response_files) for path in report_df.inputFiles())
    report_df.explain()
    assert capsys.readouterr().out.count("Exchange") == 1


def test_withdrawn_id_join_avoids_sort_when_broadcast_is_disabled(
    spark, monkeypatch, capsys
):
    def explain_and_stage(df, key):
        df.explain()
        return stage_columns(df, key)

    monkeypatch.setattr(purge, "stage_columns", explain_and_stage)
    responses_df = make_dataframe(
        spark, [make_response(1, [GONE, KEPT])], ARCHIVE_RESPONSE
    )
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        purge.locate_article_copies(
            "archive_responses",
            responses_df,
            make_dataframe(spark, [GONE]).select("_id"),
        )
    plan = capsys.readouterr().out
    assert "Join" in plan
    assert "Sort" not in plan


def test_report_detects_data_loss_on_write(spark, folder, monkeypatch):
    monkeypatch.setattr(
        messages, "save_snapshot", lambda df, path: save_snapshot(df.limit(0), path)
    )
    assert values(
        messages.withdrawn_article_purge(spark, folder).filter("_id = 'kept'")
    ) == [
        ("archive_responses", "kept", 1, 0),
        ("articles", "kept", 2, 0),
        ("poll_snapshots", "kept", 2, 0),
    ]


def test_purge_preserves_responses_with_duplicate_or_null_keys(spark, either_join):
    rows = [make_response(1, [GONE, KEPT])] * 2 + [make_response(None, [KEPT])]
    withdrawn_df = make_dataframe(spark, [GONE, GONE, NAMELESS]).select("_id")
    purged_df = purge.purge(
        "archive_responses", make_dataframe(spark, rows, ARCHIVE_RESPONSE), withdrawn_df
    )
    assert values(purged_df, "fetch_id") == [(None,), (1,), (1,)]
    assert (
        values(purge.extract_article_ids("archive_responses", purged_df))
        == [("kept",)] * 3
    )
