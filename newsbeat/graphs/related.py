"""Find related articles by the Jaccard similarity of their keywords.

Short lists are bucketed by prefix filtering (Xiao et al., 2008): with keywords sorted by ascending
frequency, similar lists must have overlapping prefixes, so every related pair shares a bucket. This
yields too many false positives for long lists, so pairs involving one use MinHash LSH instead.

To avoid self-joining large buckets, articles are compared with progressively larger samples of each
bucket and drop out of the search once they have enough matches. An article that still needs matches
is eventually compared with all its candidates, so sampling never reduces the number it gets.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsbeat.operators.articles import article_tags
from newsbeat.operators.distribution import (
    lookup,
    salted_join,
    top_per_group,
    with_column_no_pushdown,
)
from newsbeat.workspace import release, stage

# Keyword lists up to this length are collected into arrays. Longer ones stay one row per keyword.
MAX_SHORT_LIST_SIZE = 32

# Probability that two lists exactly at the similarity threshold share no LSH band.
_FALSE_NEGATIVE_RATE = 0.001

# Factor by which the sampled fraction of a bucket grows on each pass.
_EXPANSION_FACTOR = 16

# Exclusive upper bound on the values of `_sampling_level`.
_NUM_SAMPLING_LEVELS = 16

# Keeps floating-point error from tightening a bound.
_EPSILON = 1e-9

_PAIR_COLUMNS = ["_id", "related_id"]


def related_articles(
    articles: DataFrame,
    size: int = 5,
    min_similarity: float = 0.5,
    short_list: int = MAX_SHORT_LIST_SIZE,
) -> DataFrame:
    """Return up to `size` related articles per article, with similarity >= `min_similarity`."""
    if not 0 < min_similarity <= 1:
        raise ValueError("min_similarity must be above 0 and at most 1")
    tags = stage(article_tags(articles))
    keyword_counts = (
        tags.groupBy("keyword").agg(F.count("*").alias("uses")).filter("uses > 1")
    )
    keyword_counts = stage(
        keyword_counts.withColumn("number", F.monotonically_increasing_id())
    )
    lengths = tags.groupBy("_id").agg(F.count("*").alias("length"))
    # The surrogate key preserves `_id` order and stores the sampling level in its low bits.
    surrogate_key = (
        F.monotonically_increasing_id() * _NUM_SAMPLING_LEVELS + _sampling_level()
    )
    lengths = stage(lengths.orderBy("_id").withColumn("article", surrogate_key))
    tags = lookup(tags, lengths, ["_id"], rows_per_key="length")
    tags = tags.selectExpr("article AS _id", "length", "keyword")
    shared_tags = stage(lookup(tags, keyword_counts, ["keyword"], rows_per_key="uses"))

    length = F.col("length")
    matches = _match_short_lists(
        shared_tags.filter(length <= short_list), size, min_similarity
    )
    if not shared_tags.filter(length > short_list).isEmpty():
        long_matches = _match_long_lists(shared_tags, size, min_similarity, short_list)
        matches = stage(_select_top_matches(matches.union(long_matches), size))
    for id_col in _PAIR_COLUMNS:
        id_map = lengths.selectExpr(f"article AS {id_col}", "_id AS name")
        matches = (
            lookup(matches, id_map, [id_col], "left")
            .withColumn(id_col, F.col("name"))
            .drop("name")
        )
    return matches.select(*_PAIR_COLUMNS, "similarity")


def _match_short_lists(tags: DataFrame, size: int, threshold: float) -> DataFrame:
    """Match short keyword lists using prefix filtering.

    The bucket key combines both list lengths with two keywords that could be the rarest two shared.
    `room` is the maximum overlap possible given those keywords. Lists short enough to match on one
    shared keyword also get single-keyword buckets. Every entry includes its full list, so keywords
    are encoded as integer ids.
    """
    sorted_keyword_ids = F.sort_array(
        F.collect_list(F.struct("uses", "keyword", "number"))
    )["number"]
    keyword_lists = _with_row_id(
        tags.groupBy("_id", "length").agg(sorted_keyword_ids.alias("keywords"))
    )
    min_length = F.ceil(F.col("length") * threshold - _EPSILON)
    max_length = (
        F.floor(F.col("room") / threshold + _EPSILON) + F.col("room") - F.col("length")
    )

    def build_entries(rows: DataFrame) -> DataFrame:
        return (
            rows.selectExpr("*", "explode(sequence(0, size(keywords) - 1)) AS j")
            .selectExpr("*", "explode(sequence(0, j)) AS i")
            .selectExpr("*", "if(i = j, 1, size(keywords) - j + 1) AS room")
            .filter(min_length <= max_length)
            .withColumn("partner_length", F.explode(F.sequence(min_length, max_length)))
            .selectExpr(
                *keyword_lists.columns,
                "j",
                "i < j AS is_pair",
                "xxhash64(keywords[i], keywords[j], length, partner_length) AS offers",
                "xxhash64(keywords[i], keywords[j], partner_length, length) AS seeks",
            )
        )

    def count_overlap(pairs: DataFrame) -> DataFrame:
        # A pair may share several buckets; deduplicate by keeping the one for its rarest keywords.
        is_canonical_bucket = F.expr(
            "if(is_pair, keywords[j] = get(shared, 1), shared = array(keywords[j]))"
        )
        shared = F.array_intersect("keywords", "related_keywords")
        unique_pairs = with_column_no_pushdown(pairs, "shared", shared).filter(
            is_canonical_bucket
        )
        return unique_pairs.withColumn("common", F.size("shared"))

    return _run_expanding_search(
        keyword_lists, build_entries, count_overlap, size, threshold
    )


def _match_long_lists(
    tags: DataFrame, size: int, threshold: float, short_list: int
) -> DataFrame:
    """Match long keyword lists using MinHash LSH, counting each candidate's overlap with joins.

    Short lists that could match a long one are included, but are never paired with each other.
    """
    # Use the widest band that gives a pair at the threshold at least a 1/16 chance of colliding.
    band_width = max(r for r in range(1, 9) if r == 1 or threshold**r >= 1 / 16)
    num_bands = math.ceil(
        math.log(_FALSE_NEGATIVE_RATE)
        / math.log(max(1 - threshold**band_width, _FALSE_NEGATIVE_RATE))
    )
    tags = tags.filter(F.col("length") > short_list * threshold)
    minhashes = [
        F.min(F.xxhash64("keyword", "band", F.lit(seed))) for seed in range(band_width)
    ]
    signatures = _with_row_id(
        tags.withColumn("band", F.explode(F.sequence(F.lit(1), F.lit(num_bands))))
        .groupBy("_id", "length", "band")
        .agg(
            F.xxhash64("band", *minhashes).alias("signature"),
            F.count("*").alias("shared"),
        )
        .filter(F.col("shared") >= F.col("length") * threshold - _EPSILON)
    )
    keywords = tags.select("_id", "keyword")

    def build_entries(rows: DataFrame) -> DataFrame:
        return (
            rows.withColumn("is_long", F.col("length") > short_list)
            .selectExpr(
                "*",
                "explode(if(is_long, array(true, false), array(true))) AS wants_long",
            )
            .selectExpr(
                "row",
                "_id",
                "length",
                "xxhash64(signature, is_long, wants_long) AS offers",
                "xxhash64(signature, wants_long, is_long) AS seeks",
            )
        )

    def count_overlap(pairs: DataFrame) -> DataFrame:
        length_cols = ["length", "related_length"]
        candidates = pairs.filter(
            F.least(*length_cols) / F.greatest(*length_cols) >= threshold
        )
        left_tags = lookup(
            candidates.select(*_PAIR_COLUMNS, *length_cols).distinct(),
            keywords,
            ["_id"],
        )
        common_tags = lookup(
            left_tags, keywords.toDF("related_id", "keyword"), ["related_id", "keyword"]
        )
        return common_tags.groupBy(*_PAIR_COLUMNS, *length_cols).agg(
            F.count("*").alias("common")
        )

    return _run_expanding_search(
        signatures, build_entries, count_overlap, size, threshold
    )


def _run_expanding_search(
    rows: DataFrame,
    build_entries: Callable[[DataFrame], DataFrame],
    count_overlap: Callable[[DataFrame], DataFrame],
    size: int,
    threshold: float,
) -> DataFrame:
    """Join probe keys (`seeks`) to index keys (`offers`), using a larger sample on each pass."""
    entries, max_bucket_size = _filter_matched_entries(rows, build_entries(rows))
    num_passes = max(1, math.ceil(math.log(max_bucket_size / size, _EXPANSION_FACTOR)))
    pending, matches = entries, None
    for level in reversed(range(num_passes)):
        if matches is not None:
            completed_ids = (
                matches.groupBy("_id")
                .count()
                .filter(F.col("count") >= size)
                .select("_id")
            )
            pending = lookup(entries, completed_ids, ["_id"], "left_anti")
        probes = pending.drop("offers").withColumnRenamed("seeks", "bucket")
        sampled = entries.filter(
            f"least(_id % {_NUM_SAMPLING_LEVELS}, {num_passes - 1}) = {level}"
        ).drop("seeks")
        sampled = sampled.toDF(
            *(f"related_{name.lstrip('_')}" for name in sampled.columns)
        )
        sampled = sampled.withColumnRenamed("related_offers", "bucket")
        # Force a sort-merge join: Spark would broadcast based on file size, but the entries are
        # far larger in memory.
        pairs = salted_join(probes, sampled, ["bucket"], "inner", None, "merge")
        new_matches = (
            count_overlap(pairs.filter("_id != related_id"))
            .selectExpr(
                *_PAIR_COLUMNS,
                "common / (length + related_length - common) AS similarity",
            )
            .filter(F.col("similarity") >= threshold)
        )
        previous = [] if matches is None else [matches]
        matches = stage(
            _select_top_matches(
                reduce(DataFrame.unionByName, previous, new_matches), size
            )
        )
        release(*previous)
    release(entries)
    return matches


def _filter_matched_entries(
    rows: DataFrame, entries: DataFrame
) -> tuple[DataFrame, int]:
    """Return the staged `entries` whose probe key has a match, and the maximum bucket size.

    Most entries have no match and are dropped before the payload columns are joined back.
    Matching entries have swapped probe and index keys, so the smaller one is their grouping key.
    """
    payload_cols = [
        name for name in rows.columns if name in entries.columns and name != "row"
    ]
    entry_keys = entries.drop(*payload_cols).withColumn(
        "meeting", F.least("offers", "seeks")
    )
    bucket_counts = stage(
        entry_keys.groupBy("meeting")
        .agg(
            F.expr("count_if(offers <= seeks) AS one_side"),
            F.expr("count_if(offers >= seeks) AS other_side"),
            F.count("*").alias("members"),
        )
        .filter("members > 1")
    )
    max_bucket_size = (
        bucket_counts.selectExpr("max(greatest(one_side, other_side))").first()[0] or 1
    )
    matched_buckets = bucket_counts.filter("one_side > 0 AND other_side > 0").select(
        "meeting", "members"
    )
    matched = lookup(
        entry_keys, matched_buckets, ["meeting"], "left_semi", rows_per_key="members"
    )
    matched = matched.join(rows.select("row", *payload_cols).hint("merge"), "row")
    matched = stage(matched.drop("row", "meeting", "members"))
    release(bucket_counts)
    return matched, max_bucket_size


def _with_row_id(rows: DataFrame) -> DataFrame:
    return stage(rows.withColumn("row", F.monotonically_increasing_id()))


def _sampling_level() -> Column:
    """Hash `_id` to a level: usually 0, with each higher level `_EXPANSION_FACTOR` times rarer."""
    uniform = (F.pmod(F.xxhash64("_id"), F.lit(2**52)) + 1) / 2**52
    return F.floor(-F.log(float(_EXPANSION_FACTOR), uniform))


def _select_top_matches(pairs: DataFrame, size: int) -> DataFrame:
    order = [F.desc("similarity"), "related_id"]
    return top_per_group(pairs, ["_id"], order, size).drop("place")
