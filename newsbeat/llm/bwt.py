"""Build a string collection's Burrows-Wheeler transform (BWT) and longest common prefixes (LCP).

Implements the external-memory algorithm of Bauer, Cox, Rosone and Sciortino (2012). Strings are
read right to left, one column per pass. Each pass streams the sorted suffixes from one file to the
next, inserts one longer suffix per string, and computes the insertion positions for the next pass.
Only one block of records and a few integers per string are held in memory.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
from pyarrow import NativeFile
from pyarrow.fs import FileSystem

from newsbeat.llm.batches import sizes_to_offsets

BLOCK_RECORDS = 1 << 17

_BYTES = np.arange(256, dtype=np.uint8)


class _Insertions(NamedTuple):
    """Suffixes to insert, sorted by `row`, with their LCPs against the rows `above` and `below`."""

    row: np.ndarray
    string: np.ndarray
    above: np.ndarray
    below: np.ndarray


def sort_suffixes(
    strings: Sequence[bytes], max_lcp: int, filesystem: FileSystem, folder: str
) -> Iterator[np.ndarray]:
    """Yield all suffixes of `strings` in sorted order as blocks of records, empty suffixes first.

    Each record holds `suffix`, encoded as string index * (maximum length + 1) + offset; `symbol`,
    the BWT byte preceding the suffix (0 at the start of a string); and `lcp`, the length of the
    prefix shared with the previous record, capped at `max_lcp`. Ties are broken by descending
    string length, then by string index. Temporary files are created in `folder` and deleted after
    use.
    """
    lengths = np.array([len(string) for string in strings])
    width = int(lengths.max()) + 1
    # Longer strings start earlier, so that all finish in the last pass and the files stay small.
    string_ids = np.argsort(-lengths, kind="stable")
    padded = b"".join(b"\0" + strings[i].ljust(width - 1, b"\0") for i in string_ids)
    preceding_symbols = np.frombuffer(padded, np.uint8).reshape(-1, width)
    record_dtype = np.dtype(
        [("symbol", "u1"), ("lcp", np.min_scalar_type(max_lcp)), ("suffix", "u4")]
    )

    path_prefix = f"{folder}/{uuid.uuid4().hex}"
    filesystem.open_output_stream(f"{path_prefix}-{width}").close()
    size = 0
    scanner = _InsertionScanner(_Insertions(*np.zeros((4, 0), np.int64)))
    for offset in reversed(range(width)):
        insertions = scanner.next_insertions(
            np.count_nonzero(lengths >= offset), max_lcp
        )
        records = np.empty(len(insertions.row), record_dtype)
        records["symbol"] = preceding_symbols[insertions.string, offset]
        records["lcp"] = insertions.above
        records["suffix"] = string_ids[insertions.string] * width + offset
        size = size + len(records)
        scanner = _InsertionScanner(insertions)
        with (
            filesystem.open_input_stream(f"{path_prefix}-{offset + 1}") as source,
            filesystem.open_output_stream(f"{path_prefix}-{offset}") as target,
        ):
            for start in range(0, size, BLOCK_RECORDS):
                block = _merge_block(
                    source, insertions, records, start, min(size, start + BLOCK_RECORDS)
                )
                target.write(block.view(np.uint8))
                scanner.read(block, start)
        filesystem.delete_file(f"{path_prefix}-{offset + 1}")

    with filesystem.open_input_stream(f"{path_prefix}-0") as source:
        while block := source.read(BLOCK_RECORDS * record_dtype.itemsize):
            yield np.frombuffer(block, record_dtype)
    filesystem.delete_file(f"{path_prefix}-0")


def _merge_block(
    source: NativeFile,
    insertions: _Insertions,
    records: np.ndarray,
    start: int,
    stop: int,
) -> np.ndarray:
    """Build output rows `start` to `stop` by merging the new `records` with those from `source`."""
    void_dtype = f"V{records.itemsize}"
    in_block = slice(*np.searchsorted(insertions.row, [start, stop]))
    rows = insertions.row[in_block] - start
    is_existing = np.ones(stop - start, bool)
    is_existing[rows] = False
    block = np.empty(stop - start, void_dtype)
    block[is_existing] = np.frombuffer(
        source.read((len(block) - len(rows)) * block.itemsize), void_dtype
    )
    block[rows] = records[in_block].view(void_dtype)
    block = block.view(records.dtype)
    successor_in_block = slice(*np.searchsorted(insertions.row, [start - 1, stop - 1]))
    block["lcp"][insertions.row[successor_in_block] + 1 - start] = insertions.below[
        successor_in_block
    ]
    return block


class _InsertionScanner:
    """Computes the insertion position of each string's next suffix in one pass over the records.

    Prepending the same symbol preserves the relative order of suffixes, so the extended suffix's
    position follows from its symbol's rank (LF mapping). Its LCP with each new neighbour is one
    plus the minimum `lcp` up to the symbol's nearest occurrence on that side. A value of -1 means
    there is no such occurrence.
    """

    def __init__(self, current: _Insertions) -> None:
        self.current = current
        self.symbol = np.zeros(len(current.row), np.uint8)
        self.rank, self.above, self.below = np.full((3, len(current.row)), -1)
        # Per-symbol state: the running count (`seen`), the minimum LCP since its last occurrence
        # (`least`), and the index of the insertion at that occurrence, if any (`waiting`).
        self.seen = np.zeros(256, np.int64)
        self.least, self.waiting = np.full((2, 256), -1)

    def read(self, block: np.ndarray, start: int) -> None:
        symbols = block["symbol"].copy()
        lcp = np.append(block["lcp"], block["lcp"][:1])
        by_symbol = np.argsort(symbols, kind="stable")
        ends = np.searchsorted(symbols, _BYTES, "right", by_symbol)
        counts = np.diff(ends, prepend=0)
        starts = ends - counts
        present = np.flatnonzero(counts)

        # LCP between each symbol's first occurrence in this block and its last in earlier blocks.
        boundary_lcp = self.least.copy()
        first_rows = by_symbol[starts[present]]
        boundary_lcp[present] = np.minimum(
            boundary_lcp[present], _range_minima(lcp, 0 * first_rows, first_rows + 1)[0]
        )
        resolved_symbols = present[self.waiting[present] >= 0]
        self.below[self.waiting[resolved_symbols]] = boundary_lcp[resolved_symbols]
        self.waiting[present] = -1

        in_block = slice(
            *np.searchsorted(self.current.row, [start, start + len(block)])
        )
        rows = self.current.row[in_block] - start
        symbol = self.symbol[in_block] = symbols[rows]
        is_new = np.zeros(len(block), bool)
        is_new[rows] = True
        sorted_pos = np.empty(len(rows), np.int64)
        sorted_pos[np.argsort(symbol, kind="stable")] = np.flatnonzero(
            is_new.take(by_symbol)
        )
        is_first = sorted_pos == starts[symbol]
        is_last = sorted_pos + 1 == ends[symbol]
        prev_rows = by_symbol[sorted_pos - ~is_first]
        next_rows = by_symbol[sorted_pos + ~is_last]
        lcp_above, lcp_below = _range_minima(
            lcp, prev_rows + 1, rows + 1, next_rows + 1
        )
        self.rank[in_block] = self.seen[symbol] + sorted_pos - starts[symbol]
        self.above[in_block] = np.where(is_first, boundary_lcp[symbol], lcp_above)
        self.below[in_block] = np.where(is_last, -1, lcp_below)
        self.waiting[symbol[is_last]] = in_block.start + np.flatnonzero(is_last)

        tail_starts = by_symbol[ends[present] - 1] + 1
        tail_lcp = _range_minima(
            lcp, tail_starts, np.full(len(tail_starts), len(block))
        )[0]
        self.least = np.minimum(self.least, lcp.min())
        self.least[present] = np.where(
            tail_starts < len(block), tail_lcp, np.iinfo(lcp.dtype).max
        )
        self.seen += counts

    def next_insertions(self, num_active: int, max_lcp: int) -> _Insertions:
        """Return an empty suffix for each newly active string, then the extended suffixes."""
        new_strings = np.arange(len(self.symbol), num_active)
        order = np.argsort(self.symbol, kind="stable")
        rows = num_active + sizes_to_offsets(self.seen)[self.symbol] + self.rank
        lcp_above, lcp_below = np.minimum(
            [self.above[order] + 1, self.below[order] + 1], max_lcp
        )
        return _Insertions(
            np.concatenate([new_strings, rows[order]]),
            np.concatenate([new_strings, self.current.string[order]]),
            np.concatenate([0 * new_strings, lcp_above]),
            np.concatenate([0 * new_strings, lcp_below]),
        )


def _range_minima(values: np.ndarray, *bounds: np.ndarray) -> np.ndarray:
    """Return range minima, where entry [k, i] covers `values[bounds[k][i]:bounds[k + 1][i]]`.

    The result for an empty range is undefined.
    """
    minima = np.minimum.reduceat(values, np.column_stack(bounds).ravel())
    return minima.reshape(-1, len(bounds)).T[:-1].astype(np.int64)
