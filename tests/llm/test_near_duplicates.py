from __future__ import annotations

import re
from itertools import combinations

import numpy as np

from newsbeat.llm import near_duplicates, queries
from newsbeat.llm.minhash import CirculantMinHash, intersection_sizes, shingle_sets
from newsbeat.llm.near_duplicates import near_duplicate_groups
from tests.llm.corpora import (
    collect_by_id,
    make_corpus,
    replace_random_words,
    generate_text,
    read_sample_rows,
    table,
    add_conflicting_columns,
)


def brute_force_near_duplicates(texts_by_id, shingle_size):
    """Return the expected rows by document ID, using all-pairs Jaccard similarity."""
    shingles = {}
    for doc_id, text in texts_by_id.items():
        words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
        starts = range(max(len(words) - shingle_size + 1, bool(words)))
        shingles[doc_id] = {
            b" ".join(words[start : start + shingle_size]) for start in starts
        }
    groups = {doc_id: {doc_id} for doc_id in shingles}
    for left_id, right_id in combinations(shingles, 2):
        overlap = len(shingles[left_id] & shingles[right_id])
        if overlap and 100 * overlap >= 80 * (
            len(shingles[left_id]) + len(shingles[right_id]) - overlap
        ):
            merged = groups[left_id] | groups[right_id]
            groups.update(dict.fromkeys(merged, merged))
    return {
        doc_id: (doc_id, len(shingles[doc_id]), min(group), doc_id == min(group))
        for doc_id, group in groups.items()
    }


def assert_matches_brute_force(spark, texts, shingle_size):
    expected = brute_force_near_duplicates(dict(enumerate(texts)), shingle_size)
    assert (
        collect_by_id(near_duplicate_groups(make_corpus(spark, texts), shingle_size))
        == expected
    )
    return expected


def test_signature_is_minimum_under_each_circular_shift():
    hasher = CirculantMinHash.seeded(size=12, seed=1, universe=16)
    elements = np.array([1, 6, 15])
    permutation = hasher.ring[:16]
    assert sorted(permutation) == sorted(hasher.scramble) == list(range(16))
    expected = [
        np.roll(permutation, -shift)[hasher.scramble[elements]].min()
        for shift in range(12)
    ]
    assert hasher.signatures([elements << 32]).tolist() == [expected]


def test_signature_match_rate_approximates_jaccard_similarity():
    text = generate_text(1, 3000)
    shingles = shingle_sets(
        [text.encode(), replace_random_words(text, 1, 150).encode()], 5
    )
    overlap = intersection_sizes(shingles[:1], shingles[1:]).item()
    assert overlap == len(set(shingles[0]) & set(shingles[1]))
    left_sig, right_sig = CirculantMinHash.seeded(size=4000, seed=1).signatures(
        shingles
    )
    assert (
        abs((left_sig == right_sig).mean() - overlap / (2 * len(shingles[0]) - overlap))
        < 0.03
    )


def test_sample_matches_brute_force(spark, sample_dir):
    texts = {doc["doc_id"]: doc["text"] for doc in read_sample_rows(sample_dir)}
    assert collect_by_id(
        queries.near_duplicates(spark, sample_dir)
    ) == brute_force_near_duplicates(texts, 4)


def test_handles_threshold_boundary_transitive_matches_and_extreme_lengths(spark):
    words = generate_text(1, 400).split()
    long_text = generate_text(2, 60_000)
    texts = [" ".join(words[start : start + 100]) for start in range(0, 300, 8)]
    texts += ["a b c d e f g h", "a b c d e f g", "p q r s t u v", "p q r s t u"]
    texts += ["One  Two", "one\ttwo\n", "one", "É", "é", None, "", " ", " "]
    assert_matches_brute_force(
        spark, [*texts, long_text, replace_random_words(long_text, 1, 100)], 4
    )


def test_blockwise_comparison_finds_pairs_missed_by_bucket_representatives(
    spark, monkeypatch, either_join
):
    monkeypatch.setattr(near_duplicates, "SHINGLES_PER_BLOCK", 20_000)
    text = generate_text(3, 120)
    # With the original omitted, few variants meet the similarity threshold, but all share LSH buckets.
    texts = [replace_random_words(text, seed, 2) for seed in range(120)]
    texts += [f"{text} {generate_text(seed + 10, 60)}" for seed in range(40)]
    expected = assert_matches_brute_force(spark, texts, 5)
    assert 45 < sum(is_kept for *_, is_kept in expected.values()) < 155


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    docs = table(
        spark,
        [(5, "a b"), (5, "a b"), (-2, "a b"), (None, "a b"), (3, None), (4, None)],
    )
    docs = add_conflicting_columns(docs, "kept", "component_id", "digest")
    assert collect_by_id(near_duplicate_groups(docs)) == {
        -2: (-2, 1, -2, True),
        5: (5, 1, -2, False),
        None: (None, 1, None, True),
        3: (3, 0, 3, True),
        4: (4, 0, 4, True),
    }
    assert near_duplicate_groups(docs.limit(0)).collect() == []
