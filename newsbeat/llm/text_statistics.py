"""Per-text counts and histograms, computed in batches."""

from __future__ import annotations

import unicodedata

import numpy as np
import pandas as pd

from newsbeat.llm.words import (
    NON_WHITESPACE_PATTERN,
    TokenizedTexts,
    build_translation_table,
    split_words,
)

SYMBOLS = b"#*$%&|<>"

CHARACTER_CLASSES = (
    "space",
    "upper",
    "ascii letter",
    "letter",
    "digit",
    "punctuation",
    "symbol",
)

# ASCII punctuation used in ordinary prose. Other ASCII marks are classified as symbols.
_PROSE_MARKS = ".,;:!?'\"()-"

_WORDS = build_translation_table(NON_WHITESPACE_PATTERN, lower=False)

# Whitespace and UTF-8 continuation bytes.
_UNCOUNTED_BYTES = b" \t\n\v\f\r" + bytes(range(0x80, 0xC0))


def base_counts(texts: list[bytes]) -> dict:
    """Count words, word characters, symbols, duplicate lines and words in repeated trigrams."""
    words = split_words(texts, _WORDS)
    lines_per_text = (
        [line for line in text.split(b"\n") if line.strip()] for text in texts
    )
    return {
        "n_words": words.counts(),
        "word_chars": [len(text.translate(None, _UNCOUNTED_BYTES)) for text in texts],
        "n_symbols": [len(text) - len(text.translate(None, SYMBOLS)) for text in texts],
        "n_dup_lines": [len(lines) - len(set(lines)) for lines in lines_per_text],
        "n_repeat_words": _count_words_in_repeated_ngrams(words, 3),
    }


def _count_words_in_repeated_ngrams(
    words: TokenizedTexts, ngram_size: int
) -> np.ndarray:
    token_ids = words.values.dictionary_encode().indices.to_numpy()
    text_indices = words.owners()
    starts = np.flatnonzero(
        text_indices[: 1 - ngram_size] == text_indices[ngram_size - 1 :]
    )
    # Factorize by text index, then by each token, so equal IDs mean equal n-grams in the same text.
    ngram_ids = text_indices[starts]
    for offset in range(ngram_size):
        ngram_ids, _ = pd.factorize(
            ngram_ids * len(token_ids) + token_ids[starts + offset]
        )
    is_repeated = np.zeros(len(token_ids), bool)
    is_repeated[
        starts[np.bincount(ngram_ids)[ngram_ids] > 1, None] + np.arange(ngram_size)
    ] = True
    return np.bincount(text_indices[is_repeated], minlength=len(words.counts()))


def class_histograms(texts: list[bytes]) -> np.ndarray:
    """Return a histogram of character counts over `CHARACTER_CLASSES` for each text."""
    decoded = [text.decode(errors="replace") for text in texts]
    code_points = np.frombuffer("".join(decoded).encode("utf-32-le"), np.uint32)
    class_lookup = np.bincount(code_points)
    for code_point in np.flatnonzero(class_lookup).tolist():
        class_lookup[code_point] = CHARACTER_CLASSES.index(
            _classify_character(chr(code_point))
        )
    n_classes = len(CHARACTER_CLASSES)
    row_offsets = np.repeat(
        np.arange(len(texts)) * n_classes, [len(text) for text in decoded]
    )
    return np.bincount(
        row_offsets + class_lookup[code_points], minlength=len(texts) * n_classes
    ).reshape(-1, n_classes)


def _classify_character(character: str) -> str:
    category = unicodedata.category(character)
    if character.isspace():
        return "space"
    if category == "Lu":
        return "upper"
    if category[0] in "LM":
        return "ascii letter" if character.isascii() else "letter"
    if category[0] == "N":
        return "digit"
    is_punctuation = (
        character in _PROSE_MARKS if character.isascii() else category[0] == "P"
    )
    return "punctuation" if is_punctuation else "symbol"


def jensen_shannon_distance(
    histograms: np.ndarray, reference: np.ndarray
) -> np.ndarray:
    """Return each row's Jensen-Shannon distance to `reference`, in [0, 1]. All-zero rows get 1."""
    distributions = [
        counts / np.maximum(counts.sum(-1, keepdims=True), 1e-300)
        for counts in (histograms, reference)
    ]
    divergence = (
        _entropy(sum(distributions) / 2) - sum(map(_entropy, distributions)) / 2
    )
    return np.where(histograms.any(axis=-1), np.sqrt(divergence.clip(0, 1)), 1.0)


def _entropy(probabilities: np.ndarray) -> np.ndarray:
    return -(
        probabilities * np.log2(np.where(probabilities > 0, probabilities, 1))
    ).sum(-1)
