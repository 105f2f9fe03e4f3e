"""Vectorized tokenization, n-gram hashing and sliding-window minima for batches of texts."""

from __future__ import annotations

import re
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa

from newsbeat.llm.batches import sizes_to_offsets

# Tokens delimited by ASCII whitespace, and tokens made of a-z, digits and non-ASCII characters.
NON_WHITESPACE_PATTERN = r"[^\x20\x09-\x0D]+"
PLAIN_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

# 2**64 divided by the golden ratio: an odd multiplier that mixes bits well.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class TokenizedTexts(NamedTuple):
    """The words of a batch of texts in one flat array. Text i starts at offset `bounds[i]`."""

    values: pa.Array
    bounds: np.ndarray

    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts())

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word that depends only on the word itself."""
        encoded = self.values.dictionary_encode()
        vocabulary = encoded.dictionary.to_numpy(zero_copy_only=False)
        return pd.util.hash_array(vocabulary, categorize=False)[
            encoded.indices.to_numpy()
        ]


def build_translation_table(pattern: str, lower: bool) -> bytes:
    """Build a translation table that maps every byte not matching `pattern` to a space.

    `pattern` must treat all non-ASCII characters alike. If `lower` is set, A-Z is lowercased first.
    """
    table = bytes(range(256)).lower() if lower else bytes(range(256))
    return bytes(
        byte if re.fullmatch(pattern, chr(byte)) else ord(" ") for byte in table
    )


def split_words(texts: list[bytes], translation_table: bytes) -> TokenizedTexts:
    """Split UTF-8 texts into words using a table from `build_translation_table`."""
    joined = b" ".join([b"", *texts, b""]).translate(translation_table)
    in_word = np.frombuffer(joined, np.uint8) != ord(" ")
    boundaries = np.flatnonzero(in_word[1:] != in_word[:-1])
    starts, stops = boundaries[::2], boundaries[1::2]
    buffers = [sizes_to_offsets(stops - starts), joined.translate(None, b" ")]
    values = pa.Array.from_buffers(
        pa.large_binary(), len(starts), [None, *map(pa.py_buffer, buffers)]
    )
    return TokenizedTexts(
        values,
        np.searchsorted(starts, sizes_to_offsets([len(text) + 1 for text in texts])),
    )


def combine(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each ordered (left, right) pair."""
    mixed = left * _HASH_MULTIPLIER
    mixed ^= mixed >> np.uint64(29)
    mixed += right
    mixed *= _HASH_MULTIPLIER
    return mixed


def ngram_hashes(symbols: np.ndarray, size: int) -> np.ndarray:
    """Hash every n-gram of `size` consecutive symbols."""
    return _reduce_windows(symbols.astype(np.uint64, copy=False), size, combine)


def sliding_minimum(values: np.ndarray, size: int) -> np.ndarray:
    """Return the minimum of each sliding window of `size` values."""
    return _reduce_windows(values, size, np.minimum)


def _reduce_windows(values: np.ndarray, size: int, reduce_fn) -> np.ndarray:
    """Reduce sliding windows by doubling their width each pass. The last two halves may overlap."""
    width = 1
    while width < size:
        step = min(width, size - width)
        values = reduce_fn(values[:-step], values[step:])
        width += step
    return values
