"""Shingle sets, circulant MinHash signatures, and exact pairwise set intersection sizes."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from numpy.lib.stride_tricks import sliding_window_view

from newsbeat.llm.words import (
    NON_WHITESPACE_PATTERN,
    build_translation_table,
    combine,
    ngram_hashes,
    split_words,
)

_LOWER_WORDS = build_translation_table(NON_WHITESPACE_PATTERN, lower=True)

_SHINGLE_BATCH_SIZE = 1024


def shingle_sets(texts: list[bytes], size: int) -> list[np.ndarray]:
    """Return each text's distinct shingles of `size` lowercased words, as sorted 64-bit hashes.

    A text with at least one word but fewer than `size` yields a single shingle of all its words.
    """
    words = split_words(texts, _LOWER_WORDS)
    hashes = words.hashes()
    shingles = ngram_hashes(hashes, size)
    sets = []
    for start, count in zip(
        words.bounds.tolist(), words.counts().tolist(), strict=False
    ):
        if count >= size:
            doc_shingles = np.sort(shingles[start : start + count - size + 1])
            doc_shingles = doc_shingles[
                np.append(True, doc_shingles[1:] != doc_shingles[:-1])
            ]
        else:
            doc_shingles = combine(
                ngram_hashes(hashes[start : start + count], count), np.uint64(count)
            )
        sets.append(doc_shingles.view(np.int64))
    return sets


@dataclass(frozen=True)
class CirculantMinHash:
    """C-MinHash (Li and Li, 2022), which derives a full signature from only two permutations.

    The first permutation shuffles the universe. Coordinate k is the minimum of the shuffled set
    under the second permutation, circularly shifted by k positions.
    """

    scramble: np.ndarray
    ring: np.ndarray
    size: int

    @classmethod
    def seeded(cls, size: int, seed: int, universe: int = 1 << 20) -> CirculantMinHash:
        rng = np.random.default_rng(seed)
        initial_perm, circulant_perm = (
            rng.permutation(universe).astype(np.uint32) for _ in range(2)
        )
        return cls(initial_perm, np.resize(circulant_perm, universe + size - 1), size)

    def signatures(self, sets: list[np.ndarray]) -> np.ndarray:
        """Return one signature row per set. An empty set's row is filled with the universe size."""
        universe = len(self.scramble)
        # An element's values under all shifts are contiguous in `ring`.
        shifts = sliding_window_view(self.ring, self.size)
        result = np.full((len(sets), self.size), universe, np.uint32)
        for signature, shingles in zip(result, sets, strict=True):
            elements = self.scramble[(shingles >> 32) % universe]
            for start in range(0, len(elements), _SHINGLE_BATCH_SIZE):
                batch_min = shifts[elements[start : start + _SHINGLE_BATCH_SIZE]].min(
                    axis=0
                )
                np.minimum(signature, batch_min, out=signature)
        return result


def band_keys(signatures: np.ndarray, bands: int) -> np.ndarray:
    """Return an LSH bucket key per signature and band, hashing the band's index and coordinates."""
    keys = np.tile(np.arange(1, bands + 1, dtype=np.uint64), (len(signatures), 1))
    for coordinate in np.moveaxis(signatures.reshape(len(signatures), bands, -1), 2, 0):
        keys = combine(keys, coordinate)
    return keys.view(np.int64)


def intersection_sizes(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """Return the matrix of intersection sizes between every left set and every right set."""
    shared_shingles = pd.Index(
        np.intersect1d(np.concatenate(left), np.concatenate(right))
    )
    sides = []
    for sets in (left, right):
        rows = np.repeat(np.arange(len(sets)), [len(shingles) for shingles in sets])
        sides.append(
            (len(sets), rows, shared_shingles.get_indexer(np.concatenate(sets)))
        )
    total = np.zeros((len(left), len(right)), np.int64)
    for start in range(0, len(shared_shingles), _SHINGLE_BATCH_SIZE):
        width = min(_SHINGLE_BATCH_SIZE, len(shared_shingles) - start)
        matrices = []
        for n_sets, rows, columns in sides:
            in_batch = (columns >= start) & (columns < start + width)
            matrices.append(np.zeros((n_sets, width), np.float32))
            matrices[-1][rows[in_batch], columns[in_batch] - start] = 1
        total += (matrices[0] @ matrices[1].T).astype(np.int64)
    return total
