from __future__ import annotations

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyarrow.fs import LocalFileSystem

from newsbeat.llm import bwt, repeats
from newsbeat.llm.queries import repeated_substrings
from newsbeat.llm.repeats import remove_repeated_substrings
from tests.llm.corpora import (
    collect_by_id,
    make_corpus,
    replace_random_words,
    generate_text,
    read_sample_rows,
    table,
    add_conflicting_columns,
)


def brute_force_substring_dedup(texts, length):
    """Return the removed spans and remaining bytes for each text."""
    texts = [(text or "").encode() for text in texts]
    counts = Counter(
        text[start : start + length]
        for text in texts
        for start in range(len(text) - length + 1)
    )
    results = []
    for text in texts:
        removed_mask = np.zeros(len(text), bool)
        for start in range(len(text) - length + 1):
            if counts[text[start : start + length]] > 1:
                removed_mask[start : start + length] = True
        spans = np.flatnonzero(
            np.diff(removed_mask, prepend=False, append=False)
        ).reshape(-1, 2)
        results.append(
            (spans.tolist(), np.frombuffer(text, np.uint8)[~removed_mask].tobytes())
        )
    return results


def assert_matches_brute_force(spark, texts, length):
    rows = collect_by_id(remove_repeated_substrings(make_corpus(spark, texts), length))
    for doc_id, (spans, kept_bytes) in enumerate(
        brute_force_substring_dedup(texts, length)
    ):
        assert [list(span) for span in rows[doc_id].removed_spans] == spans
        assert rows[doc_id].kept_bytes == kept_bytes


@given(
    st.lists(
        st.lists(st.sampled_from([0, 97, 255]), max_size=9).map(bytes),
        min_size=1,
        max_size=6,
    ),
    st.sampled_from([2, 255, 300]),
    st.sampled_from([1, 2, 7, 1000]),
)
@settings(deadline=None)
def test_suffix_array_bwt_and_lcp_match_naive_sort(
    tmp_path_factory, strings, max_lcp, block_size
):
    temp_dir = tmp_path_factory.mktemp("suffixes")
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(bwt, "BLOCK_RECORDS", block_size)
        blocks = list(
            bwt.sort_suffixes(strings, max_lcp, LocalFileSystem(), str(temp_dir))
        )
    width = max(map(len, strings)) + 1
    suffixes = sorted(
        (string[offset:], -len(string), i * width + offset, (b"\0" + string)[offset])
        for i, string in enumerate(strings)
        for offset in range(len(string) + 1)
    )
    expected = [
        (
            symbol,
            min(max_lcp, len(os.path.commonprefix([previous[0], suffix]))),
            suffix_id,
        )
        for previous, (suffix, _, suffix_id, symbol) in zip(
            [(b"",), *suffixes], suffixes, strict=False
        )
    ]
    assert np.concatenate(blocks).tolist() == expected
    assert not list(temp_dir.iterdir())


def test_sample_matches_brute_force(spark, data_dir):
    docs = read_sample_rows(f"{data_dir}/sf0.001")
    rows = collect_by_id(repeated_substrings(spark, f"{data_dir}/sf0.001"))
    assert len(rows) == len(docs)
    for doc, (spans, kept_bytes) in zip(
        docs,
        brute_force_substring_dedup([doc["text"] for doc in docs], 200),
        strict=True,
    ):
        size = len(doc["text"].encode())
        expected = (
            size,
            size - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        assert rows[doc["doc_id"]][1:] == expected


def test_handles_length_boundaries_overlaps_and_long_texts(spark):
    passage = generate_text(1, 60)[:200]
    short_passage = generate_text(2, 60)[:199]
    long_text = generate_text(3, 30_000)
    split_text = generate_text(4, 80)[:300]
    texts = [
        f"<{passage}>",
        f"[{passage}]",
        f"<{short_passage}>",
        f"[{short_passage}]",
        None,
        "",
        "x" * 200,
    ]
    texts += [
        "y" * 201,
        "ab" * 101,
        "abc" * 67 + "a",
        "z" * 70_000,
        long_text + "|" + long_text[32_700:33_000],
    ]
    assert_matches_brute_force(
        spark, [*texts, split_text[:150], split_text[150:], split_text], 200
    )


@pytest.mark.parametrize("length", [1, 14])
def test_splitting_skewed_anchors_preserves_matches(
    spark, monkeypatch, many_tasks, length
):
    monkeypatch.setattr(repeats, "MOST_PIECES_PER_ANCHOR", 2)
    monkeypatch.setattr(repeats, "STRINGS_PER_COLLECTION", 50)
    rng = random.Random(length)
    texts = [
        "".join(rng.choices("abé", [6, 3, 1], k=rng.randrange(80))) for _ in range(80)
    ]
    assert_matches_brute_force(spark, [*texts, "q"], length)


def test_clean_text_drops_partial_utf8_characters(spark):
    rows = collect_by_id(
        remove_repeated_substrings(make_corpus(spark, ["1sharedé1", "2sharedè2"]), 5)
    )
    assert (rows[0].kept_bytes, rows[0].clean_text) == (b"1\xa91", "11")


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    docs = table(
        spark,
        [(1, "abcdef"), (1, "abcdef"), (2, "uvwxyz"), (None, "uvwxyz"), (3, None)],
    )
    docs = add_conflicting_columns(docs, "removed_spans", "n_bytes", "start")
    rows = collect_by_id(remove_repeated_substrings(docs, 4))
    assert {doc_id: row.clean_text for doc_id, row in rows.items()} == {
        1: "abcdef",
        2: "uvwxyz",
        None: "uvwxyz",
        3: "",
    }
    assert (rows[1].n_bytes, rows[1].start, rows[1]["odd.name"]) == (
        6,
        "theirs",
        {"a": 1},
    )
    assert remove_repeated_substrings(docs.limit(0)).collect() == []


def test_distinguishes_near_duplicates_that_differ_only_within_anchor(spark):
    text = generate_text(5, 150)
    assert_matches_brute_force(
        spark,
        [replace_random_words(text, seed, 1 + seed % 9) for seed in range(40)],
        200,
    )
