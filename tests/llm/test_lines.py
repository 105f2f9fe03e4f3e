from __future__ import annotations

import os
import random
from collections import defaultdict

import pytest

from newsbeat.llm import ordering
from newsbeat.llm.lines import remove_repeated_lines
from newsbeat.llm.queries import line_dedup
from newsbeat.llm.suffixes import suffix_array
from tests.llm.corpora import (
    collect_by_id,
    make_corpus,
    read_sample_rows,
    table,
    add_conflicting_columns,
)


def brute_force_line_dedup(texts, min_lines=1, min_chars=50):
    """Match each line to earlier occurrences and remove the longest run if it meets the thresholds."""
    seen_suffixes, results = defaultdict(list), []
    for text in texts:
        lines, removed_indices = text.split("\n"), set()
        for i, line in enumerate(lines):
            runs = [
                os.path.commonprefix([suffix, lines[i:]])
                for suffix in seen_suffixes[line]
            ]
            longest_run = max(runs, key=len, default=[])
            has_word = any(run_line.encode().strip() for run_line in longest_run)
            meets_min_chars = (
                sum(len(run_line) + 1 for run_line in longest_run) >= min_chars
            )
            if len(longest_run) >= min_lines and (has_word or meets_min_chars):
                removed_indices.update(range(i, i + len(longest_run)))
            seen_suffixes[line].append(lines[i:])
        results.append(
            "\n".join(line for i, line in enumerate(lines) if i not in removed_indices)
        )
    return results


@pytest.fixture
def small_blocks(monkeypatch, many_tasks):
    monkeypatch.setattr(ordering, "BLOCK_ROWS", 4)


def test_suffix_array_matches_naive_sort(spark, small_blocks, either_join):
    rng = random.Random(1)
    sequences = [
        rng.choices([-5, 3, 7], [8, 2, 1], k=rng.randint(1, 15)) for _ in range(40)
    ]
    sequences += [sequences[0], [3] * 14, [3] * 11 + [7]]
    # Put two sequences in each document, separated by a gap in positions.
    suffixes = sorted(
        (sequence[offset:], i // 2, i % 2 * 100 + offset)
        for i, sequence in enumerate(sequences)
        for offset in range(len(sequence))
    )
    symbols = [(doc_id, position, suffix[0]) for suffix, doc_id, position in suffixes]
    result = suffix_array(
        table(spark, symbols[::-1], "doc_id long, position int, symbol long")
    )
    assert sorted(
        result.select("place", "doc_id", "position", "remaining", "lcp").collect()
    ) == [
        (
            rank,
            doc_id,
            position,
            len(suffix),
            len(os.path.commonprefix([previous[0], suffix])),
        )
        for rank, (previous, (suffix, doc_id, position)) in enumerate(
            zip([([],), *suffixes], suffixes, strict=False)
        )
    ]


@pytest.mark.parametrize(("min_lines", "min_chars"), [(1, 12), (3, 9)])
@pytest.mark.parametrize(
    "pool",
    [["", "a", "bb", "é😀cc", "a much longer line"], ["", " ", "\t\r", "    ", "a"]],
    ids=["words", "blanks"],
)
def test_random_lines_match_brute_force(
    spark, small_blocks, pool, min_lines, min_chars
):
    rng = random.Random(min_lines)
    texts = [
        "\n".join(rng.choices([*pool, f"only {doc_id}"], k=rng.randrange(9)))
        for doc_id in range(150)
    ]
    rows = collect_by_id(
        remove_repeated_lines(make_corpus(spark, texts), min_lines, min_chars)
    )
    assert [rows[doc_id].clean_text for doc_id in range(150)] == brute_force_line_dedup(
        texts, min_lines, min_chars
    )


def test_sample_matches_brute_force_without_python_udfs(spark, sample_dir, native):
    docs = sorted(read_sample_rows(sample_dir), key=lambda doc: doc["doc_id"])
    rows = collect_by_id(native(line_dedup(spark, sample_dir)))
    assert [rows[doc["doc_id"]].text for doc in docs] == brute_force_line_dedup(
        [doc["text"] for doc in docs]
    )


def test_removes_short_duplicate_lines_and_preserves_paragraph_breaks(spark):
    # The documents and their shared footer are synthetic.
    texts = [
        "one\n\ntwo\nAll rights reserved.\nthree\nOK",
        "four\nAll rights reserved.\nfive\n\nsix",
    ]
    texts += ["OK\nseven\né\neight\né"]
    rows = collect_by_id(remove_repeated_lines(make_corpus(spark, texts)))
    expected = [texts[0], "four\nfive\n\nsix", "seven\né\neight"]
    assert [rows[doc_id].clean_text for doc_id in range(3)] == expected


def test_keeps_first_occurrence_of_repeated_runs_in_long_text(spark):
    lines = [f"line {i}" for i in range(20_000)]
    result = remove_repeated_lines(
        make_corpus(spark, ["\n".join(lines + lines[100:107] * 2)])
    ).first()
    assert result.removed_runs == [(20_000, 20_014)]
    assert result.clean_text == "\n".join(lines)


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    docs = table(
        spark, [(1, "a\nb"), (1, "a\nb"), (2, "b\nc"), (None, "a"), (3, None), (4, "")]
    )
    docs = add_conflicting_columns(docs, "removed_runs", "clean_text", "position")
    rows = collect_by_id(remove_repeated_lines(docs, min_chars=2))
    assert {
        doc_id: (row.clean_text, row.n_lines, row.n_removed_lines)
        for doc_id, row in rows.items()
    } == {
        1: ("a\nb", 2, 0),
        2: ("c", 2, 1),
        None: ("a", 1, 0),
        3: (None, 0, 0),
        4: ("", 1, 0),
    }
    assert rows[2].position == "theirs"
    assert remove_repeated_lines(docs.limit(0)).collect() == []
