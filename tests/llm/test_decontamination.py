from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from newsbeat.llm import decontamination
from newsbeat.llm.decontamination import find_benchmark_passages
from newsbeat.llm.queries import benchmark_overlap
from newsbeat.llm.winnowing import (
    FingerprintIndex,
    compute_fingerprints,
    tokenize_plain_words,
)
from tests.llm.corpora import (
    collect_by_id,
    make_corpus,
    get_executed_plan,
    generate_text,
    read_sample_rows,
    table,
    add_conflicting_columns,
)

ITEM_SCHEMA = "item_id long, text string"


def words_of(text):
    return tuple(
        re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower())
    )


def brute_force_contamination(texts, items, window):
    """Return each text's (item ID, word position) pairs covered by a matching n-gram."""
    item_ids_by_ngram = defaultdict(set)
    for item_id, item_text in items:
        words = words_of(item_text)
        for start in range(max(len(words) - window + 1, bool(words))):
            item_ids_by_ngram[words[start : start + window]].add(item_id)
    ngram_sizes = {len(ngram) for ngram in item_ids_by_ngram}
    return [
        {
            (item_id, position)
            for size in ngram_sizes
            for start in range(len(words) - size + 1)
            for item_id in item_ids_by_ngram.get(words[start : start + size], ())
            for position in range(start, start + size)
        }
        for words in map(words_of, texts)
    ]


@pytest.fixture(params=["in tasks", "by shuffle"])
def either_size(request, monkeypatch):
    if request.param == "by shuffle":
        monkeypatch.setattr(decontamination, "MOST_BROADCAST_BYTES", -1)
        monkeypatch.setattr(decontamination, "ITEMS_PER_ROW", 2)


TEXTS = st.lists(
    st.lists(st.sampled_from(["a", "A", "b,", "é"]), max_size=25).map(" ".join)
)


@given(TEXTS.filter(bool), TEXTS, st.integers(1, 10))
@settings(deadline=None, max_examples=300)
def test_winnowing_has_no_false_negatives_or_positives(texts, items, window):
    index = FingerprintIndex([item.encode() for item in items], window)
    hits = [set() for _ in texts]
    for text_idx, item_idx, start, stop in index.matches(
        tokenize_plain_words([text.encode() for text in texts])
    ):
        hits[text_idx] |= {(item_idx, position) for position in range(start, stop)}
    assert hits == brute_force_contamination(texts, enumerate(items), window)


def test_fingerprint_density_is_about_two_sevenths():
    words = tokenize_plain_words([generate_text(1, 20_000).encode()])
    positions, _ = compute_fingerprints(words, words.hashes(), 10)
    assert len(positions) / 20_000 == pytest.approx(2 / 7, abs=0.01)


def test_sample_matches_brute_force(spark, sample_dir):
    docs = read_sample_rows(sample_dir)
    items = [
        (item["item_id"], item["text"])
        for item in read_sample_rows(sample_dir, "benchmark")
    ]
    rows = collect_by_id(benchmark_overlap(spark, sample_dir))
    assert any(row.contaminated for row in rows.values())
    for doc, hits in zip(
        docs,
        brute_force_contamination([doc["text"] for doc in docs], items, 10),
        strict=True,
    ):
        item_ids = sorted({str(item_id) for item_id, _ in hits})
        digest = hashlib.sha256(",".join(item_ids).encode()).hexdigest()
        counts = (
            len(words_of(doc["text"])),
            len({position for _, position in hits}),
            len(item_ids),
        )
        assert rows[doc["doc_id"]][1:] == (*counts, digest, bool(hits))


def test_handles_edge_case_items_and_long_texts(spark, either_size):
    rng = random.Random(1)
    items = [(i, generate_text(i, rng.randint(3, 14), 3)) for i in range(12)]
    items += [
        items[0],
        (0, "Lone!"),
        (20, None),
        (21, "..."),
        (None, "no id"),
        (22, generate_text(5, 40)),
    ]
    texts = [generate_text(100 + i, rng.randrange(60), 3) for i in range(40)]
    texts += [
        None,
        "",
        "a LONE word has no-id",
        f"{generate_text(6, 200_000)} {generate_text(5, 40)}",
    ]
    rows = collect_by_id(
        find_benchmark_passages(
            make_corpus(spark, texts), table(spark, items, ITEM_SCHEMA), 6
        )
    )
    for doc_id, hits in enumerate(brute_force_contamination(texts, items, 6)):
        row = rows[doc_id]
        assert {
            (item_id, position)
            for start, stop, item_id in row.passages
            for position in range(start, stop)
        } == hits
        assert row.n_hit == len({position for _, position in hits})
        assert row.n_words == len(words_of(texts[doc_id]))


def test_handles_edge_case_rows_and_conflicting_columns(spark, either_size):
    docs = table(spark, [(1, "x a b"), (1, "x a b"), (None, "a b"), (2, "b a")])
    docs = add_conflicting_columns(docs, "passages", "n_hit", "key")
    items = table(spark, [(7, "A b")], ITEM_SCHEMA)
    result_df = (
        find_benchmark_passages(docs, items)
        .orderBy("doc_id")
        .select("doc_id", "n_hit", "key")
    )
    assert [row[:2] for row in result_df.collect()] == [
        (None, 2),
        (1, 2),
        (1, 2),
        (2, 0),
    ]
    assert find_benchmark_passages(docs.limit(0), items).collect() == []
    assert (
        find_benchmark_passages(docs, items.limit(0)).filter("NOT contaminated").count()
        == 4
    )


def test_small_benchmark_avoids_shuffle(spark):
    result_df = find_benchmark_passages(
        make_corpus(spark, ["a b"]), table(spark, [(1, "a")], ITEM_SCHEMA)
    )
    plan = get_executed_plan(result_df.filter("NOT contaminated"))
    assert "Exchange" not in plan
    assert plan.count("ArrowEvalPython") == 1
