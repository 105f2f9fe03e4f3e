"""Word-level winnowing (Schleimer, Wilkerson and Aiken, 2003) with seed-and-extend matching.

In every span of words, the k-gram with the minimum hash is selected as a fingerprint. Two texts
that share a span therefore share a fingerprint at the same offset within that span.
"""

from __future__ import annotations

import numpy as np
import pyarrow.compute as pc

from newsbeat.llm.batches import chunk_by_size, expand_counts, merge_ranges
from newsbeat.llm.words import (
    PLAIN_WORD_PATTERN,
    TokenizedTexts,
    build_translation_table,
    ngram_hashes,
    sliding_minimum,
    split_words,
)

_PLAIN_WORD_TRANSLATION = build_translation_table(PLAIN_WORD_PATTERN, lower=True)

_HITS_PER_BATCH = 1 << 18


def tokenize_plain_words(texts: list[bytes]) -> TokenizedTexts:
    """Split texts into words, dropping ASCII punctuation and lowercasing ASCII letters."""
    return split_words(texts, _PLAIN_WORD_TRANSLATION)


def compute_fingerprints(
    words: TokenizedTexts, hashes: np.ndarray, span: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start positions and hashes of fingerprints that detect any `span`-word match.

    The k-gram size is half the span, rounded up. Ties within a span go to the rightmost k-gram.
    """
    k = (span + 1) // 2
    kgrams = ngram_hashes(hashes, k).view(np.int64)
    minima = sliding_minimum(kgrams, span - k + 1)
    offsets = np.zeros(len(minima), np.int32)
    for offset in range(1, span - k + 1):
        np.maximum(
            offsets,
            (kgrams[offset:][: len(minima)] == minima) * np.int32(offset),
            out=offsets,
        )
    text_ids = words.owners()
    valid_starts = np.flatnonzero(text_ids[: len(minima)] == text_ids[span - 1 :])
    positions = valid_starts + offsets[valid_starts]
    positions = positions[np.diff(positions, prepend=-1) > 0]
    return positions, kgrams[positions]


class FingerprintIndex:
    """Index of benchmark item fingerprints, grouped by span length and sorted by hash.

    An item with fewer than `window` words must match in full, so its span is its length.
    """

    def __init__(self, texts: list[bytes], window: int) -> None:
        self.words = tokenize_plain_words(texts)
        self.owners = self.words.owners()
        self.by_span = {}
        hashes = self.words.hashes()
        spans = np.minimum(self.words.counts(), window)
        for span in np.unique(spans[spans > 0]).tolist():
            positions, fingerprints = compute_fingerprints(self.words, hashes, span)
            span_mask = spans[self.owners[positions]] == span
            order = np.argsort(fingerprints[span_mask])
            self.by_span[span] = (
                positions[span_mask][order],
                fingerprints[span_mask][order],
            )

    def matches(self, words: TokenizedTexts) -> np.ndarray:
        """Return a (text, item, start, stop) row for each maximal word range matching an item."""
        hashes, text_ids = words.hashes(), words.owners()
        # Flatten ranges onto one axis, by item and then by text. A gap between texts prevents
        # ranges from merging across them.
        text_offsets = words.bounds + np.arange(len(words.bounds))
        starts = stops = np.zeros(0, np.int64)
        for span, (item_positions, item_fingerprints) in self.by_span.items():
            positions, fingerprints = compute_fingerprints(words, hashes, span)
            first = np.searchsorted(item_fingerprints, fingerprints)
            is_hit = item_fingerprints.take(first, mode="clip") == fingerprints
            positions = positions[is_hit]
            first = first[is_hit]
            counts = (
                np.searchsorted(item_fingerprints, fingerprints[is_hit], "right")
                - first
            )
            for chunk in chunk_by_size(counts, _HITS_PER_BATCH):
                idx, offset = expand_counts(counts[chunk])
                pos = positions[chunk][idx]
                item_pos = item_positions[first[chunk][idx] + offset]
                text, item = text_ids[pos], self.owners[item_pos]
                max_left = np.minimum(
                    pos - words.bounds[text], item_pos - self.words.bounds[item]
                )
                max_right = np.minimum(
                    words.bounds[text + 1] - pos, self.words.bounds[item + 1] - item_pos
                )
                left = self._agreeing(
                    words, pos - 1, item_pos - 1, -1, np.minimum(max_left, span)
                )
                right = self._agreeing(
                    words, pos, item_pos, 1, np.minimum(max_right, span)
                )
                flat_pos = item * text_offsets[-1] + pos + text
                is_match = left + right >= span
                starts, stops = merge_ranges(
                    np.append(starts, (flat_pos - left)[is_match]),
                    np.append(stops, (flat_pos + right)[is_match]),
                )
        item, start = np.divmod(starts, text_offsets[-1])
        text = np.searchsorted(text_offsets, start, "right") - 1
        start -= text_offsets[text]
        return np.column_stack([text, item, start, start + stops - starts])

    def _agreeing(
        self,
        words: TokenizedTexts,
        pos: np.ndarray,
        item_pos: np.ndarray,
        step: int,
        limits: np.ndarray,
    ) -> np.ndarray:
        """Count consecutive equal words from each position pair, by `step`, up to `limits`."""
        match_lengths = np.zeros(len(pos), np.int64)
        active = np.flatnonzero(limits > 0)
        while len(active):
            offsets = step * match_lengths[active]
            query_words = words.values.take(pos[active] + offsets)
            is_equal = pc.equal(
                query_words, self.words.values.take(item_pos[active] + offsets)
            )
            active = active[is_equal.to_numpy(zero_copy_only=False)]
            match_lengths[active] += 1
            active = active[match_lengths[active] < limits[active]]
        return match_lengths
