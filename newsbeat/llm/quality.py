"""Quality filters based on the distance of character and word distributions to language profiles."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsbeat.llm.batches import flat_map_texts, map_texts
from newsbeat.llm.frames import with_struct_fields
from newsbeat.llm.text_statistics import (
    CHARACTER_CLASSES,
    base_counts,
    class_histograms,
    jensen_shannon_distance,
)
from newsbeat.llm.winnowing import tokenize_plain_words
from newsbeat.workspace import release, stage

# Classes before this index (whitespace and letters) have script-dependent frequencies.
_FIRST_NEUTRAL_CLASS = CHARACTER_CLASSES.index("digit")

# Approximate distribution of `CHARACTER_CLASSES` in prose, used when there are no profiles.
_GENERIC_PROSE_DISTRIBUTION = np.array([0.16, 0.03, 0.77, 0, 0.01, 0.03, 0])


class LanguageProfile(NamedTuple):
    """Reference distributions for a language. The last `word_counts` bin is out-of-vocabulary."""

    class_shares: np.ndarray
    words: list[bytes]
    word_counts: np.ndarray


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds a document must meet. Distance limits exclude the sampling noise allowance."""

    min_words: int = 50
    max_repeat_percent: int = 50
    max_class_distance: float = 0.2
    max_word_distance: float = 0.28


def fit_language_profiles(
    docs: DataFrame,
    min_word_freq: float = 0.002,
    min_words: int = 2000,
    max_languages: int = 1000,
) -> dict[str, LanguageProfile]:
    """Fit a profile on all documents of each `lang` that has at least `min_words` words.

    A null `lang` is treated as `und`. A word is common if its relative frequency in the language is
    at least `min_word_freq`. Character class frequencies are medians across documents, at a
    precision of 0.001, so that low-quality documents do not skew them.

    To avoid shuffling the full vocabulary, a first pass selects at most 2 / `min_word_freq`
    candidates per language, including every common word, and a second pass counts them exactly.
    Only the `max_languages` largest languages get a profile.
    """
    candidates = _candidate_words(docs, min_word_freq / 2, min_words, max_languages)
    feature_stats = stage(
        flat_map_texts(
            docs,
            partial(_count_features, candidates=candidates),
            "lang string, kind string, item long, thousandths long, n long",
            "text",
            _language_column(),
        )
        .groupBy("lang", "kind", "item")
        .agg(
            F.sum("n").alias("n"),
            F.percentile("thousandths", 0.5, F.col("n")).alias("median"),
        )
    )
    features = defaultdict(list)
    for row in sorted(feature_stats.collect()):
        features[row.lang, row.kind].append(
            row.n if row.kind == "word" else row.median / 1000
        )
    release(feature_stats)

    profiles = {}
    for language, words in sorted(candidates.items()):
        counts = np.array(features[language, "word"])
        common_indices = np.flatnonzero(counts[:-1] >= min_word_freq * counts.sum())
        profiles[language] = LanguageProfile(
            np.array(features[language, "class"]),
            [words[i] for i in common_indices],
            np.append(
                counts[common_indices], counts.sum() - counts[common_indices].sum()
            ),
        )
    return profiles


def assess_quality(
    docs: DataFrame,
    references: Mapping[str, LanguageProfile],
    limits: QualityThresholds | None = None,
) -> DataFrame:
    """Score each row's full `text` against the profile with the closest word distribution.

    Adds the `base_counts` columns, `base_failed` (too short or too repetitive), `closest_lang`,
    the Jensen-Shannon `class_distance` and `word_distance`, and `kept`. Sampling noise inflates
    distances for short texts, so the limits are relaxed by the expected divergence at that length.

    A null text is treated as empty and fails. A document whose `lang` has no profile skips only the
    common-word check. Its `class_distance` is measured to the nearest profile, with whitespace and
    letters merged into one class to avoid penalizing its script. If `references` is empty, all
    documents are compared this way to a generic prose distribution, and `closest_lang` and
    `word_distance` are null.
    """
    schema = """n_words long, word_chars long, n_symbols long, n_dup_lines long,
        n_repeat_words long, base_failed boolean, kept boolean,
        closest_lang string, class_distance double, word_distance double"""
    assess_batch = partial(
        _assess_batch, references=dict(references), limits=limits or QualityThresholds()
    )
    return with_struct_fields(docs, map_texts(assess_batch, schema, "text", "lang"))


def _language_column() -> Column:
    return F.coalesce("lang", F.lit("und")).alias("lang")


def _group_by_language(
    texts: list[bytes], languages: pa.Array
) -> dict[str, list[bytes]]:
    """Group non-empty texts by language."""
    groups = defaultdict(list)
    for text, language in zip(texts, languages.to_pylist(), strict=True):
        if text:
            groups[language].append(text)
    return groups


def _candidate_words(
    docs: DataFrame, epsilon: float, min_words: int, max_languages: int
) -> dict[str, list[bytes]]:
    """Return heavy-hitter candidates per language: words whose frequency may reach 2 * `epsilon`.

    Each batch subtracts `epsilon` times its word total from every count and emits the positive
    residuals. A word with a relative frequency of 2 * `epsilon` is guaranteed a combined residual
    of at least `epsilon` times the language's word total.
    """

    def compute_residual_counts(texts: list[bytes], languages: pa.Array) -> dict:
        rows = []
        for language, language_texts in _group_by_language(texts, languages).items():
            words = tokenize_plain_words(language_texts).values
            distinct, counts = pc.value_counts(words).flatten()
            residuals = counts.to_numpy() - int(epsilon * len(words))
            rows.append((language, None, len(words)))
            rows += [
                (language, distinct[i].as_py(), residuals[i])
                for i in np.flatnonzero(residuals > 0)
            ]
        return _rows_to_columns(rows, "lang", "word", "n")

    batch_counts = flat_map_texts(
        docs,
        compute_residual_counts,
        "lang string, word binary, n long",
        "text",
        _language_column(),
    )
    counts = stage(batch_counts.groupBy("lang", "word").agg(F.sum("n").alias("n")))
    totals = counts.filter(f"word IS NULL AND n >= {max(min_words, 1)}")
    top_languages = totals.orderBy(F.desc("n"), "lang").limit(max_languages)
    rows = (
        counts.join(F.broadcast(top_languages.selectExpr("lang", "n AS total")), "lang")
        .filter(F.col("n") >= F.floor(epsilon * F.col("total")))
        .groupBy("lang")
        .agg(F.collect_list("word"))
        .collect()
    )
    release(counts)
    return {language: sorted(map(bytes, words)) for language, words in rows}


def _count_features(
    texts: list[bytes], languages: pa.Array, candidates: dict[str, list[bytes]]
) -> dict:
    """Emit candidate word counts and per-document character class frequencies for each language."""
    rows = []
    for language, language_texts in _group_by_language(texts, languages).items():
        if language not in candidates:
            continue
        word_indices = _vocabulary_indices(
            tokenize_plain_words(language_texts).values, candidates[language]
        )
        counts = np.bincount(word_indices, minlength=len(candidates[language]) + 1)
        rows += [
            (language, "word", item, None, n) for item, n in enumerate(counts.tolist())
        ]
        histograms = class_histograms(language_texts)
        class_freqs = np.rint(
            1000 * histograms / histograms.sum(axis=1, keepdims=True)
        ).astype(int)
        rows += [
            (language, "class", item, freq, 1)
            for (_, item), freq in np.ndenumerate(class_freqs)
        ]
    return _rows_to_columns(rows, "lang", "kind", "item", "thousandths", "n")


def _rows_to_columns(rows: list[tuple], *names: str) -> dict:
    return {name: [row[i] for row in rows] for i, name in enumerate(names)}


def _vocabulary_indices(words: pa.Array, vocabulary: list[bytes]) -> np.ndarray:
    """Return each word's index in `vocabulary`, or `len(vocabulary)` if it is out of vocabulary."""
    return (
        pc.index_in(words, pa.array(vocabulary, words.type))
        .fill_null(len(vocabulary))
        .to_numpy()
    )


def _assess_batch(
    texts: list[bytes],
    languages: pa.Array,
    references: dict[str, LanguageProfile],
    limits: QualityThresholds,
) -> dict:
    counts = base_counts(texts)
    base_failed = (counts["n_words"] < limits.min_words) | (
        100 * counts["n_repeat_words"] > limits.max_repeat_percent * counts["n_words"]
    )
    result = {**counts, "base_failed": base_failed}
    # For n samples from a k-bin distribution, the expected divergence is (k - 1) / (8 n ln 2) bits.
    sampling_noise = 1 / (8 * np.log(2) * np.maximum(counts["n_words"], 1))
    histograms = class_histograms(texts)
    collapsed = _collapse_script_classes(histograms)
    reference_freqs = [profile.class_shares for profile in references.values()] or [
        _GENERIC_PROSE_DISTRIBUTION
    ]
    collapsed_distance = np.min(
        [
            jensen_shannon_distance(collapsed, _collapse_script_classes(freqs))
            for freqs in reference_freqs
        ],
        axis=0,
    )
    is_prose = (
        collapsed_distance**2
        <= limits.max_class_distance**2 + (collapsed.shape[1] - 1) * sampling_noise
    )
    if not references:
        null_columns = dict.fromkeys(
            ["closest_lang", "word_distance"], [None] * len(texts)
        )
        return (
            result
            | null_columns
            | {"kept": ~base_failed & is_prose, "class_distance": collapsed_distance}
        )

    profile_languages, profiles = zip(*references.items(), strict=True)
    distances = _word_distances(texts, profiles)
    closest = distances.argmin(axis=0)
    class_freqs = np.array([profile.class_shares for profile in profiles])[closest]
    class_distance = jensen_shannon_distance(histograms, class_freqs)
    word_distance = distances.min(axis=0)
    word_bins = np.array([len(profile.word_counts) for profile in profiles])[closest]
    matches_profile = (
        class_distance**2
        <= limits.max_class_distance**2 + (class_freqs.shape[1] - 1) * sampling_noise
    ) & (
        word_distance**2
        <= limits.max_word_distance**2 + (word_bins - 1) * sampling_noise
    )
    missing_profile = np.array(
        [
            language is not None and language not in references
            for language in languages.to_pylist()
        ]
    )
    return result | {
        "kept": ~base_failed & np.where(missing_profile, is_prose, matches_profile),
        "closest_lang": [profile_languages[i] for i in closest],
        "class_distance": np.where(missing_profile, collapsed_distance, class_distance),
        "word_distance": word_distance,
    }


def _collapse_script_classes(histograms: np.ndarray) -> np.ndarray:
    """Merge the whitespace and letter bins of `CHARACTER_CLASSES` counts or frequencies."""
    script_bins, neutral_bins = np.split(histograms, [_FIRST_NEUTRAL_CLASS], axis=-1)
    return np.concatenate(
        [script_bins.sum(axis=-1, keepdims=True), neutral_bins], axis=-1
    )


def _word_distances(
    texts: list[bytes], profiles: tuple[LanguageProfile, ...]
) -> np.ndarray:
    """Return the distance between common-word histograms for each (profile, text) pair."""
    words = tokenize_plain_words(texts)
    text_indices = words.owners()
    encoded = words.values.dictionary_encode()
    token_ids = encoded.indices.to_numpy()
    distances = []
    for profile in profiles:
        n_bins = len(profile.word_counts)
        flat_indices = (
            text_indices * n_bins
            + _vocabulary_indices(encoded.dictionary, profile.words)[token_ids]
        )
        histograms = np.bincount(flat_indices, minlength=len(texts) * n_bins).reshape(
            -1, n_bins
        )
        distances.append(jensen_shannon_distance(histograms, profile.word_counts))
    return np.array(distances)
