"""Tests for tool call linking and validation. All chat messages are synthetic."""

from __future__ import annotations

import json
import random
from functools import cache
from itertools import count, pairwise

from pyspark.sql import functions as F

from newsbeat.llm.json_schema import parse_canonical_json, compile_schema, schema_errors
from newsbeat.llm.tool_calls import MESSAGE_SCHEMA, TOOL_SCHEMA, link_tool_calls
from newsbeat.workspace import stage
from tests.llm.corpora import table, add_conflicting_columns

SCHEMA = {
    "type": "object",
    "required": ["city"],
    "additionalProperties": False,
    "properties": {
        "city": {"type": "string", "minLength": 2},
        "days": {"type": ["integer", "null"], "minimum": 1, "maximum": 7},
        "stops": {
            "maxItems": 2,
            "items": {"properties": {"by": {"enum": ["rail", 1]}}},
        },
    },
}


def make_tool_call(call_id, *deps, name="plan", arguments='{"city": "Oslo"}'):
    return call_id, name, arguments, list(deps)


def run_link_tool_calls(spark, messages):
    tools_df = table(
        spark,
        [("plan", json.dumps(SCHEMA)), ("free", None), (None, None)] * 2,
        TOOL_SCHEMA,
    )
    messages_df = add_conflicting_columns(
        table(spark, messages, MESSAGE_SCHEMA), "json", "errors", "id"
    )
    return link_tool_calls(messages_df, tools_df).orderBy("conv_id", "position")


def evaluate_expression(spark, texts, expression):
    rows = (
        table(spark, enumerate(texts))
        .select("doc_id", expression(F.col("text")))
        .collect()
    )
    return [value for _, value in sorted(rows)]


def test_canonicalizes_equivalent_json_and_returns_null_for_invalid_json(spark):
    equivalent = [
        '{"b": [1.0, "\\u00e9"], "a": {"z": null, "y": 1e2}}',
        '{"a":{"y":100,"z":null},"b":[1,"é"]}',
    ]
    invalid = [
        None,
        "",
        "{",
        "{} x",
        "{},{}",
        "1},1] x",
        '{"a":1,"a":2}',
        "{'a':1}",
        "[1e400]",
    ]
    serialized = evaluate_expression(
        spark, equivalent + invalid, lambda text: F.to_json(parse_canonical_json(text))
    )
    assert serialized == [equivalent[1]] * 2 + [None] * len(invalid)


def test_validates_arguments_at_every_nesting_level(spark):
    cases = {
        '{"city": "Oslo", "days": 7.0, "stops": [{"by": "rail"}, {"by": 1}]}': [],
        '{"city": "Oslo", "days": null}': [],
        "[]": ["$: type"],
        '{"days": "3", "town": null}': [
            "$.city: required",
            "$.days: type",
            "$.town: not allowed",
        ],
        '{"city": "😀", "days": 0.5}': [
            "$.city: minLength",
            "$.days: minimum",
            "$.days: type",
        ],
        '{"city": null, "days": true}': ["$.city: type", "$.days: type"],
        '{"city": "Oslo", "stops": [1, {"by": "1"}, {}]}': [
            "$.stops: maxItems",
            "$.stops[1].by: enum",
        ],
    }
    schema = compile_schema(F.lit(json.dumps(SCHEMA)))
    errors = evaluate_expression(
        spark, cases, lambda text: schema_errors(parse_canonical_json(text), schema)
    )
    assert errors == list(cases.values())


def test_validates_schema_refs_composition_and_other_keywords(spark):
    tree_schema = {
        "properties": {"size": {"type": "integer"}, "parts": {"items": {"$ref": "#"}}}
    }
    nullable_schema = {
        "$defs": {"a/b": {"type": "object", "properties": {"by": {"const": "rail"}}}},
        "items": {"anyOf": [{"$ref": "#/$defs/a~1b"}, {"type": "null"}]},
    }
    one_of_schema = {
        "oneOf": [
            {"multipleOf": 0.1},
            {"not": {"anyOf": [{"maximum": 1}, {"const": 2}]}},
        ]
    }
    tuple_schema = {
        "prefixItems": [{"const": None}, True],
        "items": False,
        "uniqueItems": True,
    }
    range_schema = {"allOf": [{"exclusiveMinimum": 0}, {"exclusiveMaximum": 1}]}
    nested_value = {"size": "x"}
    for _ in range(20):
        nested_value = {"parts": [nested_value]}
    cases = [
        (tree_schema, {"size": 1, "parts": [{"parts": []}]}, []),
        (tree_schema, nested_value, ["$" + ".parts[0]" * 20 + ".size: type"]),
        (
            nullable_schema,
            [None, {"by": "rail"}, {"by": "air"}, 1],
            ["$[2]: anyOf", "$[3]: anyOf"],
        ),
        (nullable_schema, [None, {}] * 10_000, []),
        *((one_of_schema, number, []) for number in (0.3, 1.55, 2)),
        *((one_of_schema, number, ["$: oneOf"]) for number in (0.55, 3)),
        (tuple_schema, [None, 1], []),
        (
            tuple_schema,
            [1, 1.0, 2],
            ["$: uniqueItems", "$[0]: const", "$[2]: not allowed"],
        ),
        (range_schema, 0, ["$: exclusiveMinimum"]),
        (range_schema, 1, ["$: exclusiveMaximum"]),
        (range_schema, "1", []),
        ({"minProperties": 1}, {}, ["$: minProperties"]),
        ({"minProperties": 1, "multipleOf": 2, "uniqueItems": True}, "3", []),
        ({"$ref": "#/$defs/gone"}, 1, ["$: $ref"]),
        ({"allOf": [{"$ref": "#"}] * 2, "type": "string"}, 1, ["$: type"]),
        ({"multipleOf": 0, "pattern": "(", "anyOf": 1, "properties": []}, 1, []),
        (False, 1, ["$: not allowed"]),
    ]
    rows = [(i, *map(json.dumps, case[:2])) for i, case in enumerate(cases)]
    cases_df = table(spark, rows, "number long, schema string, text string")
    compiled_df = stage(cases_df.withColumn("schema", compile_schema(F.col("schema"))))
    errors = schema_errors(parse_canonical_json(F.col("text")), F.col("schema"))
    assert dict(compiled_df.select("number", errors).collect()) == dict(
        enumerate(c[2] for c in cases)
    )


def test_orders_each_call_after_its_dependencies_and_before_its_result(spark, native):
    messages = [
        (1, 0, "user", "Plan a trip", None, None),
        (
            1,
            1,
            "assistant",
            None,
            None,
            [
                make_tool_call("b", "a"),
                make_tool_call("a", arguments='{"days":2,"city":"Rome"}'),
            ],
        ),
        (1, 2, "tool", "second", "b", None),
        (1, 3, "tool", "first", "a", None),
        (1, 4, "assistant", "Done", None, []),
    ]
    rows = native(run_link_tool_calls(spark, messages)).collect()
    assert [(row.position, row.errors) for row in rows] == [
        (position, []) for position in range(6)
    ]
    assert [row.call_id for row in rows] == [None, "a", "a", "b", "b", None]
    assert [json.loads(row.json) for row in rows[:3]] == [
        {"role": "user", "content": "Plan a trip"},
        {
            "role": "assistant",
            "tool_call": {
                "id": "a",
                "name": "plan",
                "arguments": {"city": "Rome", "days": 2},
            },
        },
        {"role": "tool", "content": "first", "name": "plan", "tool_call_id": "a"},
    ]
    for row in rows:
        assert row.json == json.dumps(
            json.loads(row.json), sort_keys=True, separators=(",", ":")
        )


def test_large_conversation_matches_recursive_topological_sort(
    spark, many_tasks, either_join
):
    rng = random.Random(1)
    dependency_order = sorted(
        range(400), key=lambda call_id: call_id + 4 * rng.random()
    )
    deps = {
        call_id: dependency_order[max(i - 2, 0) : i]
        for i, call_id in enumerate(dependency_order)
    }

    @cache
    def sort_key(call_id):
        return max(
            [
                (call_id, 0),
                *((sort_key(dep)[0], sort_key(dep)[1] + 1) for dep in deps[call_id]),
            ]
        )

    expected = [str(call_id) for call_id in sorted(dependency_order, key=sort_key)]
    messages = [
        (1, n, "assistant", None, None, [make_tool_call(str(n), *map(str, deps[n]))])
        for n in deps
    ]
    assert [
        row.call_id for row in run_link_tool_calls(spark, messages).collect()
    ] == expected


def test_long_chains_and_cycles_converge_in_few_iterations(spark, monkeypatch):
    stage_counter = count()

    def stage_with_limit(df):
        assert next(stage_counter) < 40
        return stage(df)

    monkeypatch.setattr("newsbeat.llm.tool_calls.stage", stage_with_limit)
    call_ids = list(range(300))
    reversed_ids = call_ids[::-1]
    shuffled_ids = random.Random(1).sample(call_ids, len(call_ids))
    chains = [reversed_ids, shuffled_ids, call_ids[-1:] + call_ids[:-1]]
    messages = []
    for conv_id, chain in enumerate([*chains, [*call_ids, 0]]):
        deps = {child: str(parent) for parent, child in pairwise(chain)}
        calls = [
            make_tool_call(str(n), deps[n]) if n in deps else make_tool_call(str(n))
            for n in call_ids
        ]
        messages += [
            (conv_id, n, "assistant", None, None, [calls[n]]) for n in call_ids
        ]
    rows = run_link_tool_calls(spark, messages).collect()
    assert [int(row.call_id) for row in rows] == [
        n for order in [*chains, call_ids] for n in order
    ]
    assert all(("cycle" in row.errors) == (row.conv_id == len(chains)) for row in rows)


def test_retains_invalid_and_edge_case_steps_and_reports_errors(spark):
    calls = [
        make_tool_call("a", "b"),
        make_tool_call("b", "a"),
        make_tool_call("c", "a"),
        make_tool_call("d", "gone", None),
        make_tool_call("d"),
        None,
    ]
    calls += [
        make_tool_call(None, name=None),
        make_tool_call("e", arguments="{"),
        make_tool_call("f", name="free", arguments=None),
    ]
    messages = [
        (None, 0, "assistant", None, None, calls),
        (None, None, None, "x" * 10**6, None, None),
    ]
    messages += [(None, 1, "tool", "", call_id, None) for call_id in "abcde"]
    messages += [(None, 2, "tool", None, "e", None), (7, 1, "tool", "", "f", None)]
    rows = run_link_tool_calls(spark, messages * 2).collect()
    assert [(row.call_id, row.errors) for row in rows if row.errors] == [
        ("a", ["cycle"]),
        ("b", ["cycle"]),
        ("c", ["cycle"]),
        ("d", ["unknown_dependency"]),
        ("d", ["duplicate_id"]),
        (None, ["no_result", "unknown_tool"]),
        ("e", ["invalid_json"]),
        ("e", ["duplicate_result"]),
        ("f", ["no_result"]),
        ("f", ["no_call"]),
    ]
    assert [row[:4] for row in rows[-2:]] == [
        (None, 14, "message", None),
        (7, 0, "result", 1),
    ]
    assert run_link_tool_calls(spark, []).collect() == []
