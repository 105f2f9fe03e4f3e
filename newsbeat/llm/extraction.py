"""Main text extraction that diffs each web page against its nearest URL on the same host.

Content shared by neighbouring pages is treated as the site template. Lines are aligned by longest
common subsequence, and the shared ones are removed. The text of ads, menus and comments varies
between pages, so outside the article (the template region where the pages differ most), lines
match if they occupy the same slot. Lines not found in any neighbour are classified by markup such
as `<article>` and `<nav>`. Inside `<article>`, a line aligned across many pages is removed
regardless of its markup, while a paragraph shared by only a few articles is kept.
"""

from __future__ import annotations

import hashlib
import os
import zlib
from collections import Counter
from collections.abc import Collection, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsbeat.llm.batches import map_texts, utf8
from newsbeat.llm.frames import (
    left_join_results,
    unique_column_name,
    with_struct_fields,
)
from newsbeat.llm.markup import ARTICLE, OUTSIDE, Line, parse_page_lines
from newsbeat.llm.ordering import with_global_index, with_lag_and_lead
from newsbeat.llm.urls import extract_host, extract_path
from newsbeat.operators.distribution import lookup, salted_join
from newsbeat.workspace import release, stage

# A neighbour containing more than this fraction of a page's text is treated as a near-duplicate.
_DUPLICATE_THRESHOLD = 0.8

# An article line belongs to the host template if it is aligned in most of the host's articles (more
# than two), or to a section template if aligned in many articles and in nearly all that contain it.
_MIN_HOST_ARTICLES = 3
_MIN_SECTION_ARTICLES = 10
_MIN_SECTION_SHARE = 0.9

# Sentinel slot for lines marked up as article content, which are compared by text.
_BY_TEXT = -1

# Per line: text hash, slot, and length (zero for lines that cannot be prose).
_OUTLINE_SCHEMA = (
    "content binary, keys array<long>, slots array<long>, sizes array<int>"
)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Replace the `html` of each row (`url`, `html`) with its main `text`, one block per line.

    A host's distinct pages are sorted by path across as many partitions as needed, and compared by
    line hashes only. Null or textless pages yield an empty string. A page with no host, or the only
    page on its host, is extracted from markup alone. Duplicate rows are preserved and get the same
    text, since exact duplicates are never each other's neighbours.
    """
    join_key = unique_column_name(pages, "_page")
    pages = pages.withColumn(
        join_key, F.struct(extract_host("url"), F.unhex(F.md5(utf8("html"))))
    )
    with_url_parts = pages.select(
        join_key,
        "html",
        extract_host("url").alias("host"),
        extract_path("url").alias("path"),
    )
    outline = map_texts(_build_outlines, _OUTLINE_SCHEMA, "html")
    outlines = stage(
        with_struct_fields(with_url_parts.filter("host != ''"), outline).drop("html")
    )
    shared = _find_shared_lines(outlines)
    deletions = stage(
        lookup(
            outlines.select(join_key, "host", "content").distinct(),
            shared,
            ["host", "content"],
        ).select(join_key, F.struct("shared", "template").alias("text"))
    )
    release(outlines, shared)

    # Spark's shuffle codec compresses prose poorly, so deflate the pages before their only shuffle.
    joined = left_join_results(
        with_struct_fields(pages, map_texts(_compress_pages, "html binary", "html")),
        deletions,
        join_key,
    )
    extracted = map_texts(
        _extract_texts, "text string", "html", "text.shared", "text.template"
    )
    return with_struct_fields(joined, extracted).drop(join_key, "html")


def _find_shared_lines(outlines: DataFrame) -> DataFrame:
    """Return the indices of `shared` and `template` lines for each `host` and `content`."""
    deduplicated = (
        outlines.filter("size(keys) > 0")
        .groupBy("host", "content", "keys", "slots", "sizes")
        .agg(F.min("path").alias("path"))
    )
    page = F.struct("host", "path", "keys", "slots", "sizes")
    with_neighbours = with_lag_and_lead(
        with_global_index(deduplicated, ["host", "path", "content"]), page
    )
    neighbours = F.expr("filter(array(before, after), other -> other.host = host)")
    comparison = map_texts(
        _compare_with_neighbours,
        "shared array<int>, votes array<long>",
        "path",
        page,
        neighbours,
    )
    aligned = stage(
        with_struct_fields(with_neighbours, comparison).select(
            "host", "content", "keys", "shared", "votes"
        )
    )
    votes = stage(
        aligned.select("host", F.explode("votes").alias("key"))
        .groupBy("host", "key")
        .agg(F.count("*").alias("votes"))
        .filter(F.col("votes") >= _MIN_HOST_ARTICLES)
    )
    result = stage(
        aligned.select("host", "content", "shared")
        .join(_find_template_lines(aligned, votes), ["host", "content"], "left")
        .filter("size(shared) > 0 OR template IS NOT NULL")
    )
    release(aligned, votes)
    return result


def _find_template_lines(aligned: DataFrame, votes: DataFrame) -> DataFrame:
    """Return the `template` line indices for each `host` and `content`, based on their `votes`."""
    join_keys = ["host", "key"]
    voting_pages = aligned.filter("votes IS NOT NULL")
    article_counts = voting_pages.groupBy("host").agg(F.count("*").alias("articles"))
    doc_frequencies = (
        voting_pages.select("host", F.explode(F.array_distinct("keys")).alias("key"))
        .groupBy(*join_keys)
        .agg(F.count("*").alias("holders"))
    )
    is_host_template = 2 * F.col("votes") > F.col("articles")
    section_threshold = F.greatest(
        F.lit(_MIN_SECTION_ARTICLES), _MIN_SECTION_SHARE * F.col("holders")
    )
    line_stats = votes.join(doc_frequencies, join_keys).join(article_counts, "host")
    template = line_stats.filter(
        is_host_template | (F.col("votes") >= section_threshold)
    ).select(*join_keys)
    lines = aligned.select(
        "host", "content", F.posexplode("keys").alias("number", "key")
    )
    return (
        salted_join(lines, template, join_keys)
        .groupBy("host", "content")
        .agg(F.collect_list("number").alias("template"))
    )


def _build_outlines(pages: list[bytes]) -> dict:
    outlines = {"content": [], "keys": [], "slots": [], "sizes": []}
    for page in pages:
        keys, slots, sizes = [], [], []
        for line in parse_page_lines(page.decode(errors="replace")):
            block = line.block
            is_article_line = (
                block.centrality == ARTICLE or block.tag == "h1"
            ) and not block.furniture
            keys.append(hashlib.sha256(line.text.encode()).digest()[:8])
            slots.append(_BY_TEXT if is_article_line else line.slot)
            sizes.append(0 if line.is_link or block.furniture else len(line.text))
        packed_keys = b"".join(keys)
        content_hash = hashlib.sha256(
            packed_keys + repr((slots, sizes)).encode()
        ).digest()[:16]
        row = content_hash, np.frombuffer(packed_keys, np.int64), slots, sizes
        for column, value in zip(outlines.values(), row, strict=True):
            column.append(value)
    return outlines


def _compare_with_neighbours(
    _: list[bytes], pages: pa.Array, neighbours: pa.Array
) -> dict:
    pairs = list(zip(pages.to_pylist(), neighbours.to_pylist(), strict=True))
    return {
        "shared": [_shared_with_nearest(*pair) for pair in pairs],
        "votes": [_shared_between_articles(*pair) for pair in pairs],
    }


def _shared_between_articles(page: dict, neighbours: list[dict]) -> list[int] | None:
    """Return the line hashes a marked-up article shares with the nearest distinct one, or None.

    Both must have unique prose, or an extended article would match itself and count as template.
    """

    def select_article_lines(outline: dict) -> dict:
        indices = [i for i, slot in enumerate(outline["slots"]) if slot == _BY_TEXT]
        return {
            name: [outline[name][i] for i in indices]
            for name in ("keys", "slots", "sizes")
        }

    def has_unique_prose(outline: dict, other: dict) -> bool:
        return _count_unique_prose(outline, other).total() > (
            1 - _DUPLICATE_THRESHOLD
        ) * sum(outline["sizes"])

    def path_distance(other: dict) -> int:
        return -len(os.path.commonprefix([page["path"], other["path"]]))

    article = select_article_lines(page)
    for other in map(select_article_lines, sorted(neighbours, key=path_distance)):
        if has_unique_prose(article, other) and has_unique_prose(other, article):
            return list(
                {
                    article["keys"][i]
                    for i in longest_common_subsequence(article["keys"], other["keys"])
                }
            )
    return None


def _shared_with_nearest(page: dict, neighbours: list[dict]) -> list[int]:
    """Return line indices shared with the nearest neighbour by path, preferring non-duplicates."""
    if not neighbours:
        return []

    def score_neighbour(other: dict) -> tuple[bool, int]:
        is_distinct = _count_unique_prose(page, other).total() >= (
            1 - _DUPLICATE_THRESHOLD
        ) * sum(page["sizes"])
        return is_distinct, len(os.path.commonprefix([page["path"], other["path"]]))

    nearest = max(neighbours, key=score_neighbour)
    unique_prose = _count_unique_prose(page, nearest)
    for other in neighbours:
        unique_prose += _count_unique_prose(other, page)
    # If all neighbours are duplicates, assume the slot with the most prose is the article.
    weights = unique_prose or _count_unique_prose(page, {"keys": ()})
    article_slot = max(sorted(set(page["slots"])), key=weights.__getitem__)

    def get_alignment_keys(outline: dict) -> list[int]:
        lines = zip(outline["keys"], outline["slots"], strict=True)
        return [
            key if slot in (article_slot, _BY_TEXT) else slot for key, slot in lines
        ]

    shared = longest_common_subsequence(
        get_alignment_keys(page), get_alignment_keys(nearest)
    )
    if article_slot == _BY_TEXT or set(page["slots"]) <= {article_slot, _BY_TEXT}:
        return shared
    return [i for i in shared if page["slots"][i] != article_slot]


def _count_unique_prose(page: dict, other: dict) -> Counter:
    """Count prose characters per slot in the lines of `page` that are missing from `other`."""
    other_keys = set(other["keys"])
    chars_by_slot = Counter()
    for key, slot, size in zip(page["keys"], page["slots"], page["sizes"], strict=True):
        if size and key not in other_keys:
            chars_by_slot[slot] += size
    return chars_by_slot


def _compress_pages(pages: list[bytes]) -> dict:
    return {"html": [zlib.compress(page, 1) for page in pages]}


def _extract_texts(pages: list[bytes], shared: pa.Array, template: pa.Array) -> dict:
    lines = (
        parse_page_lines(zlib.decompress(page).decode(errors="replace"))
        for page in pages
    )
    index_sets = (
        [set(indices or ()) for indices in column.to_pylist()]
        for column in (shared, template)
    )
    return {"text": list(map(main_text, lines, *index_sets))}


def main_text(
    lines: Sequence[Line], shared: Collection[int], template: Collection[int] = ()
) -> str:
    """Return the page text without `shared` lines or lines the markup identifies as non-content.

    Non-content means boilerplate, lines outside the page's article or main element (if any), and
    link-only lines separate from the prose. Within an article element, `template` lines are removed
    first. Other shared lines there are kept if they are plain paragraphs or have the same markup as
    an unshared line.
    """
    candidates = {i: line for i, line in enumerate(lines) if not line.block.furniture}
    centrality = max(
        (line.block.centrality for line in candidates.values()), default=OUTSIDE
    )
    candidates = {
        i: line for i, line in candidates.items() if line.block.centrality == centrality
    }
    if centrality == ARTICLE:
        candidates = {i: line for i, line in candidates.items() if i not in template}
    styles = {i: (line.slot, line.block.name) for i, line in candidates.items()}
    prose_styles = {
        styles[i]
        for i, line in candidates.items()
        if i not in shared and not line.is_link
    }

    def should_keep(i: int, line: Line) -> bool:
        if centrality == ARTICLE:
            return line.is_paragraph or styles[i] in prose_styles
        return i not in shared and styles[i] in prose_styles

    return "\n".join(
        line.text for i, line in candidates.items() if should_keep(i, line)
    )


def longest_common_subsequence(left: Sequence[int], right: Sequence[int]) -> list[int]:
    """Return the indices in `left` of a longest common subsequence (LCS) with `right`."""
    common = set(left) & set(right)
    indices = [i for i, key in enumerate(left) if key in common]
    left, right = [left[i] for i in indices], [key for key in right if key in common]
    prefix_len = len(os.path.commonprefix([left, right]))
    suffix_len = len(
        os.path.commonprefix([left[prefix_len:][::-1], right[prefix_len:][::-1]])
    )
    middle = _hirschberg_align(
        left[prefix_len : len(left) - suffix_len],
        right[prefix_len : len(right) - suffix_len],
    )
    return [
        *indices[:prefix_len],
        *(indices[prefix_len + i] for i in middle),
        *indices[len(left) - suffix_len :],
    ]


def _hirschberg_align(left: list[int], right: list[int]) -> list[int]:
    """Return the LCS indices in `left` using Hirschberg's linear-space algorithm."""
    if left == right or len(left) == 1 and left[0] in right:
        return list(range(len(left)))
    if len(left) <= 1 or not right:
        return []
    mid = len(left) // 2
    totals = (
        _lcs_lengths(left[:mid], right)
        + _lcs_lengths(left[mid:][::-1], right[::-1])[::-1]
    )
    split = int(totals.argmax())
    return _hirschberg_align(left[:mid], right[:split]) + [
        mid + i for i in _hirschberg_align(left[mid:], right[split:])
    ]


def _lcs_lengths(left: list[int], right: list[int]) -> np.ndarray:
    """Return the LCS length of `left` with each prefix of `right`."""
    keys = np.array(right)
    row = np.zeros(len(right) + 1, np.int32)
    for key in left:
        row[1:] = np.maximum.accumulate(np.maximum(row[1:], row[:-1] + (keys == key)))
    return row
