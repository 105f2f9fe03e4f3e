from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from newsbeat.llm.quality import assess_quality, fit_language_profiles
from newsbeat.llm.queries import quality_rules
from newsbeat.llm.text_statistics import (
    base_counts,
    class_histograms,
    jensen_shannon_distance,
)
from tests.llm.corpora import (
    collect_by_id,
    read_sample_rows,
    table,
    add_conflicting_columns,
)

DOC_SCHEMA = "doc_id long, text string, lang string"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def plain_counts(text):
    words = re.findall(WORD_PATTERN, text)
    lines = [line for line in text.split("\n") if re.search(WORD_PATTERN, line)]
    trigrams = list(zip(words, words[1:], words[2:], strict=False))
    counts = Counter(trigrams)
    repeated = {
        i + offset
        for i, gram in enumerate(trigrams)
        if counts[gram] > 1
        for offset in range(3)
    }
    num_symbols = len(re.findall("[#*$%&|<>]", text))
    return (
        len(words),
        sum(map(len, words)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )


def generate_text_with_common_words(seed, num_words, common_words=("the", "of", "and")):
    """Generate synthetic text that alternates between common and random words."""
    rng = random.Random(seed)
    rare_words = ("".join(rng.choices("abcdefgh", k=6)) for _ in range(num_words // 2))
    return " ".join(f"{rng.choice(common_words)} {word}" for word in rare_words)


@given(st.lists(st.text("ab #\n\t\x1c\xa0é😀", max_size=40), min_size=1))
def test_counts_match_plain_python(texts):
    counts = base_counts([text.encode() for text in texts])
    assert list(zip(*counts.values(), strict=True)) == list(map(plain_counts, texts))


def test_histograms_and_distances():
    assert class_histograms(["A b\né中 7,。#😀".encode(), b""]).tolist() == [
        [3, 1, 1, 2, 1, 2, 2],
        [0] * 7,
    ]
    distances = jensen_shannon_distance(
        np.array([[4, 0], [0, 3], [1, 1], [0, 0]]), np.array([2, 0])
    )
    assert distances == pytest.approx([0, 1, 0.557923, 1], abs=1e-6)


def test_language_profile_counts_are_exact_after_repartitioning(spark, sample_dir):
    word_counts = Counter()
    for doc in read_sample_rows(sample_dir):
        if doc["lang"] == "de":
            word_counts.update(
                re.findall(rb"[0-9a-z\x80-\xff]+", doc["text"].encode().lower())
            )
    common_counts = {
        word: count
        for word, count in word_counts.items()
        if count >= 0.002 * word_counts.total()
    }
    docs = spark.read.parquet(f"{sample_dir}/documents.parquet").repartition(13)
    profile = fit_language_profiles(docs)["de"]
    assert dict(zip(profile.words, profile.word_counts, strict=False)) == common_counts
    assert profile.word_counts.sum() == word_counts.total()


def test_sample_matches_quality_labels(spark, sample_dir):
    rows = collect_by_id(quality_rules(spark, sample_dir))
    for doc in read_sample_rows(sample_dir):
        counts = plain_counts(doc["text"])
        assert rows[doc["doc_id"]][1:7] == (
            *counts,
            counts[0] < 50 or 2 * counts[4] > counts[0],
        )
    kept_by_label = {0: [], 1: []}
    for label in read_sample_rows(sample_dir, "labels"):
        if not rows[label["doc_id"]].base_failed:
            kept_by_label[label["quality"]].append(rows[label["doc_id"]].kept)
    assert np.mean(kept_by_label[1]) > 0.99
    assert np.mean(kept_by_label[0]) < 0.2
    assert not any(row.kept and row.base_failed for row in rows.values())


def test_word_and_character_class_distances_reject_different_outliers(spark):
    rows = [
        (seed, generate_text_with_common_words(seed, 60 + 20 * seed), "en")
        for seed in range(20)
    ]
    rows += [
        (20, generate_text_with_common_words(20, 300_000), "en"),
        (21, generate_text_with_common_words(21, 400), None),
    ]
    rows += [
        (22, generate_text_with_common_words(22, 400, ["il", "di"]), "rare"),
        (23, generate_text_with_common_words(23, 400, ["il", "di"]), "en"),
    ]
    rows += [
        (24, generate_text_with_common_words(24, 400).replace(" ", " ## "), "en"),
        (25, generate_text_with_common_words(25, 48), "en"),
    ]
    docs = table(spark, rows, DOC_SCHEMA)
    results = collect_by_id(assess_quality(docs, fit_language_profiles(docs)))
    assert {doc_id for doc_id, row in results.items() if not row.kept} == {23, 24, 25}
    assert results[23].word_distance > 0.5 > 0.1 > results[23].class_distance
    assert results[24].class_distance > 0.3 > 0.1 > results[24].word_distance


def test_rejects_noise_but_keeps_non_latin_text_without_language_profile(spark):
    # Synthetic noise, plus synthetic text in Cyrillic (space-delimited) and Han (little whitespace).
    noise = [
        generate_text_with_common_words(1, 100).replace(" ", "### "),
        " ".join(map(str, range(1000, 1100))),
    ]
    cyrillic = generate_text_with_common_words(2, 100).translate(
        {code: code + 975 for code in range(97, 123)}
    )
    han = "\n".join(
        "".join(chr(0x4E00 + n + offset) for offset in range(20)) + "。"
        for n in range(100)
    )
    rows = [
        (doc_id, text, "rare") for doc_id, text in enumerate([*noise, cyrillic, han])
    ]
    docs = table(
        spark, [*rows, (4, generate_text_with_common_words(4, 3000), "en")], DOC_SCHEMA
    )
    for profiles in (fit_language_profiles(docs), {}):
        results = collect_by_id(assess_quality(docs, profiles))
        assert not any(row.base_failed for row in results.values())
        assert {doc_id for doc_id, row in results.items() if not row.kept} == {0, 1}


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    rows = [
        (1, None, None),
        (2, "", "en"),
        *[(None, generate_text_with_common_words(1, 60), "en")] * 2,
    ]
    docs = add_conflicting_columns(table(spark, rows, DOC_SCHEMA), "kept", "n_words")
    assert fit_language_profiles(docs) == fit_language_profiles(docs.limit(0)) == {}
    for profiles in ({}, fit_language_profiles(docs, min_words=1)):
        results = assess_quality(docs, profiles).select(
            "n_words", "base_failed", "kept"
        )
        assert (
            sorted(results.collect())
            == [(0, True, False)] * 2 + [(60, False, True)] * 2
        )
    assert assess_quality(docs.limit(0), {}).collect() == []
