"""Convert conversations with tool calls into linked, ordered and validated canonical JSON steps.

Uses only DataFrame operations and never collects a conversation into a single row or task.
"""

from __future__ import annotations

from collections.abc import Generator
from contextlib import closing
from itertools import chain, repeat

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsbeat.llm.json_schema import parse_canonical_json, compile_schema, schema_errors
from newsbeat.llm.ordering import with_global_index
from newsbeat.operators.distribution import lookup, with_column_no_pushdown
from newsbeat.workspace import release, stage

MESSAGE_SCHEMA = """conv_id long, turn long, role string, text string, tool_call_id string, tool_calls
    array<struct<id: string, name: string, arguments: string, depends_on: array<string>>>"""

TOOL_SCHEMA = "name string, parameters string"

_MAX_TURN = 2**63 - 1
_CALL_KEY = ["chat", "id"]

# Most conversations converge within this many passes, which avoids the cost of pointer jumping.
_SINGLE_HOP_PASSES = 2


def link_tool_calls(messages: DataFrame, tools: DataFrame) -> DataFrame:
    """Return one row per message, tool call and tool result, with its position in training order.

    `messages` follows `MESSAGE_SCHEMA`. A message with role `tool` is the result of the call with
    the matching id in the same conversation. Steps keep their original order, except that a call
    comes after the calls it `depends_on` and is immediately followed by its result. Arguments are
    validated against the JSON Schema in the `parameters` column of `tools`.

    The output has `conv_id`, `position` (zero-based), `kind`, `turn`, `call_id`, `errors` and the
    canonical `json`; extra input columns are ignored. Invalid steps are kept and flagged with
    `duplicate_id` or `duplicate_result` (all but the first occurrence), `no_result`, `no_call`,
    `unknown_tool`, `invalid_json`, `unknown_dependency`, `cycle` (the call is in or depends on a
    cycle), and any errors from `schema_errors`.

    Rows are deduplicated, and ties are broken by content. Null `conv_id` values form one
    conversation, null turns sort last, null ids never match, and null arguments default to `{}`.
    """
    # Wrap conv_id in a struct to make the join key null-safe.
    messages = messages.selectExpr(
        "struct(conv_id) AS chat",
        f"coalesce(turn, {_MAX_TURN}) AS turn",
        "role",
        "text",
        "tool_call_id AS id",
        "array_compact(tool_calls) AS calls",
    )
    calls = stage(
        messages.selectExpr("chat", "turn", "posexplode(calls) AS (slot, call)")
        .distinct()
        .select(
            "chat",
            "turn",
            "slot",
            "call.*",
            F.monotonically_increasing_id().alias("number"),
        )
    )
    results = messages.filter("role = 'tool'").selectExpr(
        "chat", "id", "turn", "text", "struct(turn, xxhash64(text) AS digest) AS result"
    )
    links = _first_call_and_result(calls, results)
    dependency_ids = calls.selectExpr("chat", "number", "explode(depends_on) AS id")
    resolved = lookup(dependency_ids, links, _CALL_KEY, "left")
    dependencies = stage(resolved.selectExpr("number", "owner AS need").distinct())
    calls = _with_topological_order(calls, dependencies)
    call_steps = stage(_call_steps(calls, links, tools))
    steps = (
        _message_steps(messages)
        .union(call_steps)
        .union(_result_steps(results, links, calls))
    )
    steps = steps.withColumn("digest", F.xxhash64("json"))
    ordered = with_global_index(
        steps, ["chat", "order", "kind", "turn", "errors", "digest"], distinct=True
    )
    release(links, dependencies, calls, call_steps)
    chat_offsets = stage(
        ordered.groupBy("chat").agg(
            F.min("place").alias("start"), F.count("*").alias("n")
        )
    )
    return lookup(ordered, chat_offsets, ["chat"], rows_per_key="n").selectExpr(
        "chat.conv_id",
        "place - start AS position",
        "kind",
        f"nullif(turn, {_MAX_TURN}) AS turn",
        "id AS call_id",
        "errors",
        "json",
    )


def _first_call_and_result(calls: DataFrame, results: DataFrame) -> DataFrame:
    """Return the first call's number (`owner`) and the first result (`answer`) per call key."""
    first_call = F.expr(
        "min_by(number, (turn, slot, name, arguments, depends_on)) AS owner"
    )
    first_calls = calls.filter("id IS NOT NULL").groupBy(*_CALL_KEY).agg(first_call)
    first_result = F.min("result").alias("answer")
    first_results = (
        results.filter("id IS NOT NULL").groupBy(*_CALL_KEY).agg(first_result)
    )
    return stage(
        first_calls.join(first_results.hint("shuffle_hash"), _CALL_KEY, "left")
    )


def _with_topological_order(calls: DataFrame, dependencies: DataFrame) -> DataFrame:
    """Add an `order` key that sorts each call after its dependencies, and a `cyclic` flag.

    A call's position (`due`) is its own turn and slot, or one step after its last dependency,
    whichever is later.
    """
    initial_position = (
        "named_struct('cyclic', false, 'turn', turn, 'slot', slot, 'delay', 0)"
    )
    initial_state = calls.selectExpr(
        "number",
        f"{initial_position} AS due",
        "false AS passed_on",
        "array(number) AS path",
    )
    positions = _propagate_delays(stage(initial_state), dependencies)
    unresolved = dependencies.filter("need IS NULL").selectExpr(
        "number", "true AS needs_unknown"
    )
    pos = F.expr(f"if(due.cyclic, {initial_position}, due)")
    ordered = stage(
        calls.join(positions.select("number", "due"), "number")
        .join(unresolved, "number", "left")
        .withColumn(
            "order",
            _sort_key(pos.turn, pos.slot, pos.delay, F.col("turn"), F.col("slot")),
        )
        .withColumn("cyclic", F.col("due.cyclic"))
    )
    release(calls, positions)
    return ordered


def _propagate_delays(positions: DataFrame, dependencies: DataFrame) -> DataFrame:
    """Iteratively update `positions` until every call comes after all of its dependencies.

    Delays propagate along dependency edges and along shortcut edges that double in length on each
    pass. A chain or cycle of n calls takes about log n passes. Calls with multiple dependencies
    take at worst one pass per edge of their longest chain.
    """
    with closing(_pointer_jumps(dependencies)) as jumps:
        shortcuts = chain(repeat(None, _SINGLE_HOP_PASSES), jumps)
        while not (frontier := positions.filter("NOT passed_on")).isEmpty():
            candidates = _candidate_positions(
                dependencies.withColumn("hops", F.lit(1)), frontier
            )
            if (shortcut_edges := next(shortcuts, None)) is not None:
                candidates = candidates.union(
                    _candidate_positions(shortcut_edges, positions)
                )
            latest = F.max(F.struct("due", "passed_on", "path")).alias("latest")
            combined = positions.withColumn("passed_on", F.lit(True)).union(candidates)
            updated = stage(
                combined.groupBy("number").agg(latest).select("number", "latest.*")
            )
            release(positions)
            positions = updated
    return positions


def _candidate_positions(dependencies: DataFrame, positions: DataFrame) -> DataFrame:
    """Return each call's earliest position given a dependency (`need`) `hops` edges upstream.

    Each delay tracks the `path` it propagated along; revisiting a call indicates a cycle.
    """
    is_cyclic = F.expr("due.cyclic OR hops IS NULL OR array_contains(path, number)")
    cycle_marker = F.expr(
        "named_struct('cyclic', true, 'turn', 0L, 'slot', 0, 'delay', 0)"
    )
    delayed = F.col("due").withField("delay", F.expr("due.delay + hops"))
    return lookup(
        dependencies, positions.withColumnRenamed("number", "need"), ["need"]
    ).select(
        "number",
        F.when(is_cyclic, cycle_marker).otherwise(delayed),
        F.lit(False),
        F.array_append("path", F.col("number")),
    )


def _pointer_jumps(dependencies: DataFrame) -> Generator[DataFrame, None, None]:
    """Follow one dependency per call and yield shortcut edges spanning 2, 4, 8, ... `hops`.

    Once the edge count stops shrinking, all remaining chains lead into a cycle. Their edges are
    yielded last, with null `hops`.
    """
    edges = stage(
        dependencies.dropna().groupBy("number").agg(F.max("need").alias("need"))
    )
    hops, edge_count = 1, edges.count()
    try:
        while edge_count and hops:
            doubled = lookup(
                edges.toDF("number", "via"), edges.toDF("via", "need"), ["via"]
            )
            prev_edges, edges = edges, stage(doubled.select("number", "need"))
            release(prev_edges)
            prev_count, edge_count = edge_count, edges.count()
            hops = 2 * hops if edge_count < prev_count else None
            yield edges.withColumn("hops", F.lit(hops).cast("int"))
    finally:
        release(edges)


def _sort_key(*parts: Column) -> Column:
    """Build a step's sort key: its resolved position, then its original position and id."""
    return F.struct(F.array(*parts).cast("array<long>").alias("time"), F.col("id"))


def _message_steps(messages: DataFrame) -> DataFrame:
    """Build message steps, excluding tool results and messages that contain only tool calls."""
    text_messages = messages.filter(
        "NOT role <=> 'tool' AND (text IS NOT NULL OR calls IS NULL OR size(calls) = 0)"
    ).withColumn("id", F.lit(None).cast("string"))
    return _steps(
        text_messages.withColumn("order", _sort_key(F.col("turn"))),
        "message",
        F.array().cast("array<string>"),
        F.expr("struct(text AS content, role)"),
    )


def _call_steps(calls: DataFrame, links: DataFrame, tools: DataFrame) -> DataFrame:
    schemas = tools.groupBy("name").agg(
        compile_schema(F.max("parameters")).alias("schema")
    )
    linked = lookup(
        lookup(calls, links, _CALL_KEY, "left"), stage(schemas), ["name"], "left"
    )
    parsed = with_column_no_pushdown(
        linked, "value", parse_canonical_json(F.coalesce("arguments", F.lit("{}")))
    )
    errors = _error_flags(
        cycle="cyclic",
        duplicate_id="owner != number",
        invalid_json="value IS NULL",
        no_result="answer IS NULL",
        unknown_dependency="needs_unknown",
        unknown_tool="schema IS NULL",
    )
    arg_errors = F.when(
        F.col("value").isNotNull(), schema_errors(F.col("value"), F.col("schema"))
    )
    # Arguments that are not valid JSON are preserved as a string.
    call = "struct(coalesce(value, cast(arguments AS variant)) AS arguments, id, name)"
    return _steps(
        parsed,
        "call",
        F.concat(errors, F.coalesce(arg_errors, F.array())),
        F.expr(f"struct('assistant' AS role, {call} AS tool_call)"),
    )


def _result_steps(results: DataFrame, links: DataFrame, calls: DataFrame) -> DataFrame:
    first_calls = stage(
        links.join(calls.selectExpr("number AS owner", "name", "order"), "owner")
    )
    linked = lookup(results, first_calls, _CALL_KEY, "left")
    return _steps(
        linked.withColumn("order", F.coalesce("order", _sort_key(F.col("turn")))),
        "result",
        _error_flags(duplicate_result="answer != result", no_call="owner IS NULL"),
        F.expr("struct(text AS content, name, 'tool' AS role, id AS tool_call_id)"),
    )


def _error_flags(**conditions: str) -> Column:
    flags = [F.when(F.expr(condition), name) for name, condition in conditions.items()]
    return F.array_compact(F.array(*flags))


def _steps(df: DataFrame, kind: str, errors: Column, content: Column) -> DataFrame:
    """Project `df` to the common step schema. `content` fields must be in alphabetical order."""
    json = F.to_json(content, {"ignoreNullFields": "false"})
    new_columns = {"kind": F.lit(kind), "errors": errors, "json": json}
    return df.withColumns(new_columns).select(
        "chat", "order", "turn", "id", *new_columns
    )
