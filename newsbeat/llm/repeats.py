"""Exact substring deduplication: remove long byte strings that occur more than once in the corpus.

Duplicate byte windows are detected from the longest common prefixes (LCP) of a collection's sorted
suffixes, which `bwt` builds column by column. Each column costs one pass over the collection, so
the corpus is partitioned into many small collections of short strings without losing any match:

1. A window's anchor is its minimizer (the minimum hash of the n-grams inside it), so equal windows
   have equal anchors. Consecutive windows with the same anchor form a piece.
2. A piece whose anchor occurs nowhere else cannot match, so its text is not shuffled.
3. Identical pieces are deduplicated and counted, so even a passage found in a third of all
   documents is sorted only once. An anchor's distinct pieces go into the same collection, with
   their shared n-gram replaced by a short tag, which saves one pass per byte removed.
4. Skewed anchors, those with too many distinct pieces, are split using longer n-grams, up to the
   full window length.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import partial, reduce
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from newsbeat import files
from newsbeat.llm.batches import (
    sizes_to_offsets,
    chunk_by_size,
    expand_counts,
    flat_map_texts,
    merge_ranges,
    map_texts,
    utf8,
)
from newsbeat.llm.bwt import sort_suffixes
from newsbeat.llm.frames import (
    left_join_results,
    deduplicate_by_doc_id,
    with_struct_fields,
)
from newsbeat.llm.words import ngram_hashes, sliding_minimum
from newsbeat.operators.distribution import lookup
from newsbeat.workspace import release, shared_folder, stage

MOST_PIECES_PER_ANCHOR = 512
STRINGS_PER_COLLECTION = 4096

# Hash texts in segments small enough to fit in the CPU cache.
_SEGMENT_BYTES = 1 << 15

# This byte never occurs in valid UTF-8.
_MARKER_BYTE = b"\xff"


def remove_repeated_substrings(
    docs: DataFrame, length: int = 200, work_folder: str | None = None
) -> DataFrame:
    """Remove every byte covered by a substring of `length` bytes that occurs more than once.

    All occurrences are removed, including overlapping ones and repeats within a document. Matches
    never cross document boundaries. Adds `n_bytes`, `removed_spans` (maximal half-open byte
    ranges), `kept_bytes`, and `clean_text`, which also drops partial characters at span boundaries.
    A null text is treated as empty. Rows are deduplicated by `doc_id` (see
    `deduplicate_by_doc_id`); rows with a null `doc_id` are excluded from matching and left intact.

    Temporary suffix files are written to `work_folder`, which defaults to the session's shared
    folder. It must be accessible to pyarrow on the executors.
    """
    if length < 1:
        raise ValueError("length must be positive")
    spark = docs.sparkSession
    docs = deduplicate_by_doc_id(docs)
    regions = _find_candidate_regions(
        docs.filter("doc_id IS NOT NULL").select("doc_id", "text"), length
    )
    with files.scratch_folder(spark, work_folder or shared_folder(spark)) as folder:
        files.make_folder(spark, folder)
        unique_ranges = _find_unique_windows(regions, length, folder)

    # Duplicate ranges run from a region start or unique stop to a region stop or unique start.
    edges = (
        regions.select(
            "doc_id", F.array("start", _window_start_bound(length)).alias("edges")
        )
        .union(unique_ranges.select("doc_id", F.array("stop", "start")))
        .groupBy("doc_id")
        .agg(F.collect_list("edges").alias("removed_spans"))
    )
    removal_result = map_texts(
        partial(_remove_spans, length=length),
        "removed_spans array<struct<start: int, stop: int>>, kept_bytes binary, clean_text string",
        F.when(F.col("removed_spans").isNotNull(), F.col("text")),
        "removed_spans",
    )
    return with_struct_fields(
        left_join_results(docs, edges), removal_result
    ).withColumns(
        {
            "n_bytes": F.length(utf8("text")).cast("long"),
            "kept_bytes": F.coalesce("kept_bytes", utf8("text")),
            "clean_text": F.coalesce("clean_text", "text", F.lit("")),
        }
    )


def _gram_sizes(length: int) -> list[int]:
    """Return the n-gram sizes to try. Larger sizes shuffle more pieces but sort less of each."""
    return sorted({max(1, length * 5 // 8), length - length // 12, length})


def _find_candidate_regions(docs: DataFrame, length: int) -> DataFrame:
    """Return maximal regions (`doc_id`, `start`, `piece`) of windows whose anchors repeat."""
    anchors = stage(
        flat_map_texts(
            docs,
            partial(_locate_pieces, length=length, gram=_gram_sizes(length)[0]),
            "doc_id long, start int, stop int, anchor long, echoes boolean",
            "text",
            "doc_id",
        )
    )
    occurrences = F.sum(F.when(F.col("echoes"), 2).otherwise(1)).alias("occurrences")
    repeated_anchors = stage(
        anchors.groupBy("anchor").agg(occurrences).filter("occurrences > 1")
    )
    ranges = stage(
        lookup(
            anchors,
            repeated_anchors.hint("shuffle_hash"),
            ["anchor"],
            "left_semi",
            "occurrences",
        )
        .groupBy("doc_id")
        .agg(F.collect_list(F.array("start", "stop")).alias("ranges"))
    )
    release(anchors, repeated_anchors)
    regions = stage(
        flat_map_texts(
            docs.join(ranges.hint("shuffle_hash"), "doc_id"),
            partial(_extract_regions, length=length),
            "doc_id long, start int, piece binary",
            "text",
            "doc_id",
            "ranges",
        )
    )
    release(ranges)
    return regions


def _find_unique_windows(regions: DataFrame, length: int, folder: str) -> DataFrame:
    """Return the ranges (`doc_id`, `start`, `stop`) of windows that occur once in `regions`."""
    results, staged_dfs = [], []
    pending = regions.withColumn("copies", F.lit(1))
    for gram in _gram_sizes(length):
        pieces = stage(_deduplicate_pieces(pending, length, gram))
        # Once the n-gram spans the full window, each anchor has only one piece.
        is_skewed = (F.col("count") > MOST_PIECES_PER_ANCHOR) & F.lit(gram < length)
        skewed_anchors = stage(pieces.groupBy("anchor").count().filter(is_skewed))
        staged_dfs += [pieces, skewed_anchors]
        unskewed_pieces = lookup(
            pieces, skewed_anchors, ["anchor"], "left_anti", "count"
        )
        results.append(
            stage(_search_anchor_groups(unskewed_pieces, length, gram, folder))
        )
        if skewed_anchors.isEmpty():
            break
        pending = lookup(pieces, skewed_anchors, ["anchor"], "left_semi", "count")
    release(*staged_dfs)
    return reduce(DataFrame.union, results)


def _deduplicate_pieces(regions: DataFrame, length: int, gram: int) -> DataFrame:
    """Count the `copies` of each distinct piece. `doc_id` and `start` are valid only for one copy."""
    pieces = flat_map_texts(
        regions,
        partial(_extract_pieces, length=length, gram=gram),
        "anchor long, piece binary, echoes boolean, copies long, doc_id long, start int",
        "piece",
        "doc_id",
        "start",
        "copies",
    )
    return pieces.groupBy("anchor", "piece", "echoes").agg(
        F.sum("copies").alias("copies"),
        *(F.min(name).alias(name) for name in ("doc_id", "start")),
    )


def _search_anchor_groups(
    pieces: DataFrame, length: int, gram: int, folder: str
) -> DataFrame:
    """Find unique windows by suffix sorting the anchor groups that contain a single-copy piece."""

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        buffers = defaultdict(list)
        for group_index, (_, group) in enumerate(groupby(rows, itemgetter("anchor"))):
            group, window_length = _compress_anchors(
                list(group), length, gram, group_index
            )
            buffers[window_length] += group
            if len(buffers[window_length]) >= STRINGS_PER_COLLECTION:
                yield _find_unique_in_collection(
                    buffers.pop(window_length), window_length, folder
                )
        for window_length, collection in buffers.items():
            yield _find_unique_in_collection(collection, window_length, folder)

    anchor_window = Window.partitionBy("anchor")
    candidates = pieces.withColumns(
        {
            "fewest": F.min("copies").over(anchor_window),
            "has_rival": F.col("echoes") | (F.count("*").over(anchor_window) > 1),
        }
    ).filter("fewest = 1")
    pieces_to_search = candidates.filter("has_rival").select(
        "anchor", "piece", "copies", "doc_id", "start"
    )
    unique_ranges = candidates.filter("NOT has_rival").select(
        "doc_id", "start", _window_start_bound(length)
    )
    schema = "doc_id long, start long, stop long"
    return (
        pieces_to_search.sortWithinPartitions("anchor")
        .mapInArrow(search_partition, schema)
        .union(unique_ranges)
    )


def _window_start_bound(length: int) -> Column:
    """Return the exclusive upper bound of the window start offsets for a `piece`."""
    return F.col("start") + F.length("piece") - (length - 1)


def _compress_anchors(
    group: list[dict], length: int, gram: int, number: int
) -> tuple[list[dict], int]:
    """Replace the anchor n-gram with a short tag; return the pieces and the new window length.

    This preserves window equality as long as each piece contains the n-gram exactly once, inside
    all of its windows, and has no marker byte. Other groups are returned unchanged.
    """
    first_piece = group[0]["piece"]
    window_overlap = first_piece[len(first_piece) - length : length]
    start = (
        ngram_hashes(np.frombuffer(window_overlap, np.uint8), gram)
        .view(np.int64)
        .argmin()
    )
    anchor_gram = window_overlap[start : start + gram]
    tag = _MARKER_BYTE + b"%x" % number

    def is_compressible(piece: bytes) -> bool:
        once_per_window = (
            len(piece) - length
            <= piece.find(anchor_gram)
            == piece.rfind(anchor_gram)
            <= length - gram
        )
        return once_per_window and _MARKER_BYTE not in piece

    if len(tag) >= gram or not all(is_compressible(row["piece"]) for row in group):
        return group, length
    compressed = [
        row | {"piece": row["piece"].replace(anchor_gram, tag)} for row in group
    ]
    return compressed, length - gram + len(tag)


def _find_unique_in_collection(
    collection: list[dict], length: int, folder: str
) -> pa.RecordBatch:
    """Return the ranges of unique windows in a collection.

    A window is a duplicate if its suffix shares `length` bytes with an adjacent sorted suffix.
    """
    table = pa.Table.from_pylist(collection)
    strings = [row["piece"] for row in collection]
    sizes = np.array([len(string) for string in strings])
    window_counts = np.where(table["copies"].to_numpy() == 1, sizes - length + 1, 0)
    is_unique = np.arange(sizes.max() + 1) < window_counts[:, None]
    filesystem, path = FileSystem.from_uri(folder.replace("s3a://", "s3://", 1))
    prev_suffix = 0
    for block in sort_suffixes(strings, length, filesystem, path):
        suffixes = np.append(prev_suffix, block["suffix"])
        match_indices = np.flatnonzero(block["lcp"] == length)
        is_unique.flat[suffixes[np.append(match_indices, match_indices + 1)]] = False
        prev_suffix = suffixes[-1]
    piece_indices, boundaries = np.nonzero(np.diff(is_unique, axis=1, prepend=False))
    boundaries += table["start"].to_numpy()[piece_indices]
    doc_ids = table["doc_id"].to_numpy()[piece_indices[::2]]
    return pa.record_batch(
        {"doc_id": doc_ids, "start": boundaries[::2], "stop": boundaries[1::2]}
    )


def _compute_pieces(texts: list[bytes], length: int, gram: int) -> np.ndarray:
    """Return a (5, n_pieces) array of text index, window start, window stop, anchor and `echoes`.

    `echoes` flags possible repeats within a piece: two of its windows can be equal only if the
    n-gram that starts its last window also starts an earlier one. Piece boundaries depend only on
    the text that contains them.
    """
    grams_per_window = length - gram + 1
    segments = [
        (text_index, offset, text[offset : offset + _SEGMENT_BYTES + length - 1])
        for text_index, text in enumerate(texts)
        for offset in range(0, len(text) - length + 1, _SEGMENT_BYTES)
    ]
    sizes = np.array([len(data) for _, _, data in segments], np.int64)
    results = [np.zeros((5, 0), np.int64)]
    for chunk in chunk_by_size(sizes, _SEGMENT_BYTES):
        text_indices, offsets, data = zip(*segments[chunk], strict=True)
        hashes = ngram_hashes(np.frombuffer(b"".join(data), np.uint8), gram).view(
            np.int64
        )
        anchors = sliding_minimum(hashes, grams_per_window)
        segment_bounds = sizes_to_offsets(sizes[chunk])
        start_limits = segment_bounds[1:] - length + 1
        anchor_changes = np.flatnonzero(anchors[1:] != anchors[:-1]) + 1
        split_points = np.sort(
            np.concatenate([anchor_changes, segment_bounds[:-1], start_limits])
        )
        run_indices, part_indices = expand_counts(
            -(-np.diff(split_points) // grams_per_window)
        )
        starts = split_points[run_indices] + part_indices * grams_per_window
        stops = np.append(starts[1:], len(anchors))
        matches_last = hashes[: len(anchors)] == np.repeat(
            hashes[stops - 1], stops - starts
        )
        matches_last[stops - 1] = False
        may_self_match = np.logical_or.reduceat(matches_last, starts)
        segment_indices = np.searchsorted(segment_bounds, starts, "right") - 1
        shift = (offsets - segment_bounds[:-1])[segment_indices]
        columns = [
            np.take(text_indices, segment_indices),
            starts + shift,
            stops + shift,
            anchors[starts],
            may_self_match,
        ]
        results.append(np.array(columns)[:, starts < start_limits[segment_indices]])
    return np.concatenate(results, axis=1)


def _locate_pieces(
    texts: list[bytes], doc_ids: pa.Array, length: int, gram: int
) -> dict:
    text_indices, start, stop, anchor, may_self_match = _compute_pieces(
        texts, length, gram
    )
    return {
        "doc_id": doc_ids.take(text_indices),
        "start": start,
        "stop": stop,
        "anchor": anchor,
        "echoes": may_self_match > 0,
    }


def _extract_pieces(
    texts: list[bytes],
    doc_ids: pa.Array,
    region_starts: pa.Array,
    copies: pa.Array,
    length: int,
    gram: int,
) -> dict:
    text_indices, start, stop, anchor, may_self_match = _compute_pieces(
        texts, length, gram
    )
    byte_ranges = np.column_stack([text_indices, start, stop + length - 1]).tolist()
    return {
        "anchor": anchor,
        "piece": [texts[i][begin:end] for i, begin, end in byte_ranges],
        "echoes": may_self_match > 0,
        "copies": copies.take(text_indices),
        "doc_id": doc_ids.take(text_indices),
        "start": region_starts.to_numpy()[text_indices] + start,
    }


def _extract_regions(
    texts: list[bytes], doc_ids: pa.Array, ranges: pa.Array, length: int
) -> dict:
    regions = {"doc_id": [], "start": [], "piece": []}
    for text, doc_id, doc_ranges in zip(
        texts, doc_ids.to_pylist(), ranges, strict=True
    ):
        for start, stop in zip(
            *merge_ranges(*_transpose_pairs(doc_ranges)), strict=True
        ):
            regions["doc_id"].append(doc_id)
            regions["start"].append(start)
            regions["piece"].append(text[start : stop + length - 1])
    return regions


def _remove_spans(texts: list[bytes], edges: pa.Array, length: int) -> dict:
    """Return the removed spans and remaining content of each text.

    The content is null for texts with null `edges`, to avoid serializing unchanged text.
    """
    spans = [[]] * len(texts)
    kept_bytes = [None] * len(texts)
    clean_texts = [None] * len(texts)
    for i in np.flatnonzero(edges.is_valid()).tolist():
        begins, ends = np.sort(_transpose_pairs(edges[i]))
        span_starts, span_stops = merge_ranges(
            begins[begins < ends], ends[begins < ends] + length - 1
        )
        spans[i] = list(zip(span_starts.tolist(), span_stops.tolist(), strict=True))
        gaps = zip([0, *span_stops], [*span_starts, None], strict=True)
        parts = [texts[i][start:stop] for start, stop in gaps]
        kept_bytes[i] = b"".join(parts)
        clean_texts[i] = "".join(part.decode(errors="ignore") for part in parts)
    return {"removed_spans": spans, "kept_bytes": kept_bytes, "clean_text": clean_texts}


def _transpose_pairs(pairs: pa.ListScalar) -> np.ndarray:
    """Convert a list of n pairs to an array of shape (2, n)."""
    return pairs.values.flatten().to_numpy().reshape(-1, 2).T
