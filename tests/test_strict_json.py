"""Tests for strict JSON parsing. All payloads are synthetic; most are deliberately malformed."""

from __future__ import annotations

import json
import random
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from newsbeat.jobs.purge import purge
from newsbeat.operators.parsing import parse_messages
from newsbeat.operators.responses import (
    parse_responses,
    extract_response_articles,
    unnest_docs,
)
from newsbeat.schemas import ARCHIVE_RESPONSE, MESSAGE
from newsbeat.workspace import session_settings
from tests.builders import make_article, make_dataframe, message, make_response
from tests.comparison import values

EDGE_CASE_DOCS = r"""[
    {"_id": "a", "n": 1, "n": 2}, "text", "{\"_id\":\"ghost\"}", "\u007b}",
    1e400, "1e400", " x,", "",
    {"_id": "b", "abstract": {"z": 1, "a": 2}, "far": [-2.5E+999, "Infinity"]},
    null, "null", [1, "2"], true
]"""


def parse_payloads(spark, payloads, column):
    rows = [
        message(offset, payload.encode()) for offset, payload in enumerate(payloads)
    ]
    parsed_df = parse_messages(make_dataframe(spark, rows, MESSAGE))
    return [value for _, value in values(parsed_df, "msg_offset", column)]


def is_single_json_object(text):
    try:
        return isinstance(json.loads(text, parse_constant=int), dict)
    except ValueError:
        return False


def test_json_injection_payloads_are_marked_corrupt(spark):
    payloads = [
        '{"_id":"a"}],"x":[1',
        '{"_id":"a"}],"closed":true} junk',
        '1],"values":[{"_id":"z"}',
        '{"_id":"a"},{}]}',
        '{"_id":"a","keywords":1},{}],"x":[1',
        '{"_id":"a","x":[1',
    ]
    assert parse_payloads(spark, payloads, "status") == ["corrupt"] * len(payloads)


def test_readable_flag_matches_strict_parser_on_fuzzed_payloads(spark):
    rng = random.Random(1)
    valid_payload = '{"_id":"a","headline":{"main":"x"},"keywords":[{"rank":1},null],"n":[1.5,true]}'
    fragments = [
        *"{}[],:\"\\ 1e-'\n",
        "",
        '],"x":[',
        "]}",
        "},{",
        "NaN",
        '"error":1,',
        valid_payload,
    ]
    payloads = []
    for _ in range(6000):
        text = valid_payload
        for _ in range(rng.randint(1, 3)):
            pos = rng.choice([0, len(text), rng.randint(0, len(text))])
            text = (
                text[:pos]
                + rng.choice(fragments)
                + text[pos + rng.choice([0, 0, 1, 5]) :]
            )
        payloads.append(text)
    readable = dict(
        zip(payloads, parse_payloads(spark, payloads, "readable"), strict=True)
    )
    assert [
        text for text in readable if readable[text] != is_single_json_object(text)
    ] == []
    assert sum(readable.values()) > 100


def test_parses_common_iso_8601_timestamp_formats(spark):
    valid = [
        "2022-03-01T05:00Z",
        "2022-03-01T05:00+01:00",
        "20220301T050000Z",
        "2022-03-01T05-03",
    ]
    valid += [
        "2022-03-01T05:00:00,5Z",
        "20220301T0530+0530",
        "2022-03-01T05:00:00.000001Z",
    ]
    invalid = [
        "2022-0301T05:00Z",
        "2022-03-01T25:00Z",
        "2022-03-01T05:",
        "20220230",
        "2022-03-01T",
    ]
    payloads = [json.dumps({"pub_date": text}) for text in valid + invalid]
    expected = [*map(datetime.fromisoformat, valid), *[None] * len(invalid)]
    assert parse_payloads(spark, payloads, "pub_date") == expected


def test_unnest_docs_preserves_element_types_and_values(spark):
    responses_df = make_dataframe(
        spark,
        [make_response(1, f'{{"response": {{"docs": {EDGE_CASE_DOCS}}}}}')],
        ARCHIVE_RESPONSE,
    )
    docs = values(unnest_docs(parse_responses(responses_df)), "doc_index", "doc")
    assert [json.loads(doc) for _, doc in docs] == json.loads(EDGE_CASE_DOCS)
    assert values(extract_response_articles(responses_df), "_id", "abstract") == [
        ("a", None),
        ("b", '{"z":1,"a":2}'),
    ]


def test_purge_removes_only_withdrawn_articles_from_response_body(spark):
    body = f'{{"status": "OK", "q\\"": null, "response": {{"docs": {EDGE_CASE_DOCS}, "meta": "{{}}"}}}}'
    rows = [
        make_response(1, body),
        make_response(2, body[:-1]),
        make_response(3, '{ "response": {"docs": [ {} ]}}'),
    ]
    withdrawn_df = make_dataframe(
        spark, [make_article("a"), make_article("ghost")]
    ).select("_id")
    purged_df = purge(
        "archive_responses", make_dataframe(spark, rows, ARCHIVE_RESPONSE), withdrawn_df
    )
    bodies = dict(values(purged_df, "fetch_id", "body"))
    expected = json.loads(body)
    del expected["response"]["docs"][0]
    assert json.loads(bodies[1]) == expected
    assert [bodies[2], bodies[3]] == [rows[1]["body"], rows[2]["body"]]
    assert values(purge("archive_responses", purged_df, withdrawn_df)) == values(
        purged_df
    )


def test_large_response_is_parsed_across_multiple_partitions(spark):
    response_df = make_dataframe(
        spark,
        [make_response(1, [make_article(str(n)) for n in range(2000)])],
        ARCHIVE_RESPONSE,
    )
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "1"}
    ):
        rows_per_partition = values(
            extract_response_articles(response_df)
            .groupBy(F.spark_partition_id())
            .count(),
            "count",
        )
    assert len(rows_per_partition) > 1
    assert max(rows_per_partition)[0] == pytest.approx(
        2000 / len(rows_per_partition), rel=0.6
    )
