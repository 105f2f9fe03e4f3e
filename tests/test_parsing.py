"""Tests for JSON parsing. The malformed and mistyped payloads are synthetic."""

from __future__ import annotations

import json

from newsbeat.analytics.quality import schema_drift_report
from newsbeat.functions.times import truncate_to_seconds
from newsbeat.jobs import publishing
from newsbeat.operators.parsing import (
    ALL_FIELDS,
    extract_message_articles,
    parse_messages,
)
from newsbeat.operators.polls import classify_recency
from newsbeat.operators.responses import parse_responses, unnest_docs
from newsbeat.schemas import ARCHIVE_RESPONSE, MESSAGE, POLL_SNAPSHOT
from tests.builders import (
    timestamp_at,
    make_dataframe,
    message,
    make_poll,
    make_response,
)
from tests.comparison import collect_records, values

CORRUPT_PAYLOADS = [
    b" ",
    b"null",
    b'"text"',
    b'[{"_id": "a"}]',
    b'{"_id": "a", "abstract": "cut',
    b'{"_id": "a"',
    b'{"_id": "a"} trailing',
    b'{"_id": "a"}, {"_id": "b"}',
    b'{"_id": "a"}]}',
    b"{'_id': 'a'}",
    b'{"_id": "a",}',
    b'{"_id": "a", "n": NaN}',
    b'{"_id": "a", "keywords": [1,,2]}',
    b'{"_id": "a", "abstract": tru, "source": "s"}',
    b'{"_id": "a\xff"}',
]


def messages(spark, payloads):
    return make_dataframe(
        spark, [message(n, payload) for n, payload in enumerate(payloads)], MESSAGE
    )


def test_empty_and_corrupt_payloads_parse_to_null_fields(spark):
    parsed = collect_records(
        parse_messages(messages(spark, [None, b"", *CORRUPT_PAYLOADS]))
    )
    assert [row["status"] for row in parsed] == ["empty"] * 2 + ["corrupt"] * len(
        CORRUPT_PAYLOADS
    )
    assert all(row[field] is None for row in parsed for field in ALL_FIELDS)


def test_type_mismatch_nulls_only_the_affected_field(spark):
    mistyped_fields = [
        ("headline", '{"main": "quoted object"}'),
        ("headline", [1, {"source": "inner"}]),
        ("keywords", "[]"),
        ("keywords", ["plain", {"value": "v"}]),
        ("keywords", {"value": "v"}),
        ("pub_date", ""),
        ("pub_date", 1646136000),
    ]
    payloads = [
        {"_id": "a", field: value, "source": "s"} for field, value in mistyped_fields
    ]
    parsed = collect_records(parse_messages(messages(spark, payloads)))
    for (field, _), row in zip(mistyped_fields, parsed, strict=True):
        assert (row["status"], row["_id"], row[field], row["source"]) == (
            "mistyped",
            "a",
            None,
            "s",
        )


def test_keyword_with_mistyped_rank_is_preserved(spark):
    keywords = [
        {"rank": "1", "value": "a"},
        None,
        {"rank": 1.5, "value": 7},
        {"rank": 4},
    ]
    parsed_df = parse_messages(messages(spark, [{"keywords": keywords}]))
    assert values(parsed_df, "status", "keywords.value", "keywords.rank") == [
        ("mistyped", ["a", None, "7", None], [None, None, None, 4])
    ]


def test_string_fields_coerce_non_string_values(spark):
    payload = {
        "_id": 7,
        "abstract": [True],
        "headline": {"main": {"a": 1}},
        "error": "extra",
    }
    parsed_df = parse_messages(messages(spark, [payload]))
    assert values(parsed_df, "status", "_id", "abstract", "headline.main") == [
        ("ok", "7", "[true]", '{"a":1}')
    ]


def test_articles_round_trip_through_publish_and_parse(spark, hostile_tables, tmp_path):
    log = publishing.message_log(spark, str(tmp_path))
    rows = hostile_tables["articles"]
    publishing.publish_articles(make_dataframe(spark, rows), log)
    expected_df = make_dataframe(spark, rows).withColumn(
        "pub_date", truncate_to_seconds("pub_date")
    )
    assert values(
        extract_message_articles(log.read(), ALL_FIELDS), *ALL_FIELDS
    ) == values(expected_df)


def test_quarantine_preserves_raw_bytes(spark, tmp_path):
    table = publishing.parsed_message_table(spark, str(tmp_path))
    publishing.parse_or_quarantine(
        messages(spark, [None, b"", *CORRUPT_PAYLOADS, {"_id": "a"}]), table
    )
    quarantine_df = spark.read.parquet(f"{table.folder(1)}/destination=quarantine")
    assert values(quarantine_df, "msg_offset", "value") == list(
        enumerate([None, b"", *CORRUPT_PAYLOADS])
    )
    assert values(table.read().filter("destination = 'articles'"), "_id") == [("a",)]


def test_unnest_docs_preserves_json_values(spark):
    doc_lists = [
        [{"a": None, "b": [1.5, "é\n"]}, None],
        ["text", "3", 3, [], True],
        ['{"_id": "a"}'],
    ]
    responses_df = make_dataframe(
        spark,
        [make_response(n, docs) for n, docs in enumerate(doc_lists)],
        ARCHIVE_RESPONSE,
    )
    docs = values(
        unnest_docs(parse_responses(responses_df)), "fetch_id", "doc_index", "doc"
    )
    assert [json.loads(doc) for _, _, doc in docs] == [
        item for items in doc_lists for item in items
    ]


def test_recency_includes_boundary_and_future_dates(spark):
    dates = [
        timestamp_at(-1800),
        timestamp_at(-1801),
        timestamp_at(0),
        timestamp_at(1),
        timestamp_at(-0.5),
        "2022-03-01T12:00:00",
        None,
    ]
    polls_df = make_dataframe(
        spark, [make_poll(1, [{"pub_date": date} for date in dates])], POLL_SNAPSHOT
    )
    classified_df = classify_recency(polls_df).orderBy("doc_index")
    assert [
        (row["verdict"], row["forwarded"]) for row in collect_records(classified_df)
    ] == [
        ("recent", True),
        ("stale", False),
        ("recent", True),
        ("future", True),
        *[("bad_date", False)] * 3,
    ]


def test_schema_drift_reports_raw_json_types_and_uses_last_duplicate_key(spark):
    payload = (
        rb'{"a": 1, "a": "12", "A": -1e400, "b\" c": "{}", "": null, " d": "", '
        rb'"_id": {"x": 1, "x": 2}, "e": [], "f": false, "g": "true"}'
    )
    drift_df = schema_drift_report(messages(spark, [payload, b"{}", *CORRUPT_PAYLOADS]))
    assert dict(values(drift_df, "field", "json_type")) == {
        "a": "string",
        "A": "number",
        'b" c': "string",
        "": "null",
        " d": "string",
        "_id": "object",
        "e": "array",
        "f": "boolean",
        "g": "string",
    }
    assert values(drift_df, "messages", "share") == [(1, 0.5)] * 9
