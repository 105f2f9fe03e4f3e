from __future__ import annotations

import random
from datetime import UTC, datetime

from pyspark.sql import functions as F

from newsbeat.llm import ordering
from newsbeat.llm.url_lists import ACTIONS, classify_captures, build_validity_intervals
from tests.llm.corpora import collect_by_id, table, add_conflicting_columns

ENTRY_SCHEMA = "list_name string, pattern string, action string, dated timestamp, expires timestamp"
CAPTURE_SCHEMA = "page_id long, url string, fetched_at timestamp"


def day_to_timestamp(day):
    return day and datetime(2024, 1, day, tzinfo=UTC)


def apply_url_lists(spark, entries, captures):
    entries = [
        (*entry[:3], day_to_timestamp(entry[3]), day_to_timestamp(entry[4]))
        for entry in entries
    ]
    captures = [
        (page_id, url, day_to_timestamp(day))
        for page_id, (url, day) in enumerate(captures)
    ]
    intervals_df = build_validity_intervals(table(spark, entries, ENTRY_SCHEMA))
    return classify_captures(
        add_conflicting_columns(
            table(spark, captures, CAPTURE_SCHEMA), "entry", "blocked"
        ),
        intervals_df,
    )


def replay(entries, url, as_of_day):
    """Replay the list history and return (is blocked, active matching entry count) for a URL."""
    state = {}
    for list_name, pattern, action, dated, expires in sorted(
        entries,
        key=lambda entry: (entry[3] or 0, ACTIONS.index(entry[2]), entry[4] or 99),
    ):
        if (dated or 0) <= as_of_day:
            state[list_name, pattern] = action, expires or 99
    host, _, path = url.partition("/")
    active_entries = []
    for (_, pattern), (action, expires) in state.items():
        domain, _, prefix = pattern.partition("/")
        is_match = f".{host}".endswith(f".{domain}") and f"{path}/".startswith(
            prefix and f"{prefix}/"
        )
        if is_match and action != "remove" and as_of_day < expires:
            active_entries.append(
                (pattern.count("/"), domain.count("."), action == "block")
            )
    return max(active_entries, default=[False])[-1], len(active_entries)


def test_random_histories_match_replay_without_python_udfs(
    spark, monkeypatch, many_tasks, either_join, native
):
    monkeypatch.setattr(ordering, "BLOCK_ROWS", 4)
    rng = random.Random(1)

    def random_url():
        host = rng.choice(["a.example", "www.a.example", "ba.example", "example"])
        return host + rng.choice(["", "", "/x", "/x/y", "/xy"])

    def random_day():
        return rng.choice([None, *range(1, 12)])

    entries = [
        (
            rng.choice(["one", None]),
            random_url(),
            rng.choice(ACTIONS),
            random_day(),
            rng.choice([None, random_day()]),
        )
        for _ in range(150)
    ]
    captures = [(random_url(), random_day()) for _ in range(300)]
    https_captures = [(f"https://{url}", day) for url, day in captures]
    rows = collect_by_id(
        native(apply_url_lists(spark, entries, https_captures)), "page_id"
    )
    assert [
        (rows[page_id].blocked, rows[page_id].n_active) for page_id in range(300)
    ] == [replay(entries, url, day or 50) for url, day in captures]


def test_builds_validity_intervals_from_entries(spark):
    entries = [("A.example.", "block", 1, None), ("a.example/", "remove", 3, None)]
    entries += [("a.example", "Allow", 5, 7), ("a.example", "block", 9, None)] * 2
    entries += [
        (None, "block", 1, None),
        ("a.example", None, 2, None),
        ("a.example", "?", 2, None),
    ]
    rows = [
        ("list", pattern, action, day_to_timestamp(start), day_to_timestamp(end))
        for pattern, action, start, end in entries
    ]
    day_cols = [
        F.unix_seconds(name) / 86_400 - 19_722 for name in ("valid_from", "valid_to")
    ]
    intervals_df = build_validity_intervals(table(spark, rows, ENTRY_SCHEMA)).select(
        *day_cols, "pattern", "action"
    )
    assert sorted(intervals_df.collect()) == [
        (1, 3, "a.example", "block"),
        (5, 7, "a.example", "allow"),
        (9, None, "a.example", "block"),
    ]


def test_handles_url_edge_cases_and_empty_tables(spark):
    entries = [("list", "bad.example", "block", 2, None)]
    blocked_urls = [
        " HTTP://me@BAD.example.:8080/?q",
        "bad.example",
        f"//x.bad.example{'/a' * 50_000}",
    ]
    allowed_urls = [
        None,
        "",
        ":::",
        "http://bad.example@good.example/",
        "http://good.example/bad.example",
    ]
    classified_df = apply_url_lists(
        spark, entries, [(url, 2) for url in blocked_urls + allowed_urls]
    ).orderBy("page_id")
    assert [row.blocked for row in classified_df.collect()] == [True] * 3 + [False] * 5
    assert apply_url_lists(spark, entries, []).collect() == []
    assert apply_url_lists(spark, [], [("bad.example", 2)]).select(
        "blocked", "entry"
    ).first() == (False, None)
