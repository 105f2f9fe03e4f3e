"""Keyword co-occurrence counts, lift and graph construction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsbeat.operators.articles import article_tags
from newsbeat.operators.distribution import lookup, salted_join
from newsbeat.workspace import stage

# Maximum number of keywords paired within a single row.
TILE_SIZE = 256

_PAIR_COLUMNS = ["keyword_a", "keyword_b"]


def count_cooccurrences(tags: DataFrame, tile_size: int = TILE_SIZE) -> DataFrame:
    """Return keyword pairs that co-occur in at least two articles, with the count as `together`.

    `tags` must be a materialized table of distinct (`_id`, `keyword`) rows. Short keyword lists
    are paired within one row and counted before the shuffle. Lists longer than `tile_size` are
    also counted exactly, but without enumerating all their pairs.
    """
    sizes = tags.groupBy("_id").agg(F.count("*").alias("size"))
    long_lists = sizes.filter(F.col("size") > tile_size)
    if long_lists.isEmpty():
        counts = _count_pairs(_pairs_within_rows(tags))
    else:
        long_lists = stage(long_lists)
        short_list_tags = lookup(
            tags, long_lists, ["_id"], "left_anti", rows_per_key="size"
        )
        long_list_tags = stage(lookup(tags, long_lists, ["_id"], rows_per_key="size"))
        counts = _count_with_long_lists(
            _pairs_within_rows(short_list_tags), long_list_tags, tile_size
        )
    return counts.filter("together >= 2")


def _count_pairs(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy(*_PAIR_COLUMNS).agg(F.count("*").alias("together"))


def _pairs_within_rows(tags: DataFrame) -> DataFrame:
    return (
        tags.groupBy("_id")
        .agg(F.sort_array(F.collect_list("keyword")).alias("keywords"))
        .selectExpr("keywords", "posexplode(keywords) AS (i, keyword_a)")
        .selectExpr(
            "keyword_a", "explode(slice(keywords, i + 2, size(keywords))) AS keyword_b"
        )
    )


def _count_with_long_lists(
    pairs: DataFrame, long_list_tags: DataFrame, tile_size: int
) -> DataFrame:
    """Count `pairs` together with the pairs from long keyword lists.

    Each keyword's owner is the longest list containing it, and a list pairs only the keywords it
    does not own. When two articles share a pair, the shorter list owns neither keyword, so every
    shared pair is generated. Only the shorter of its two owners can be missing from its count,
    which a final lookup corrects. The longest list overall therefore generates no pairs.
    """
    list_key = F.struct("size", "_id")
    owners = stage(
        long_list_tags.groupBy("keyword").agg(F.max(list_key).alias("owner"))
    )
    non_owner_tags = lookup(long_list_tags, owners, ["keyword"]).filter(
        list_key != F.col("owner")
    )
    non_owner_tags = stage(non_owner_tags.select("_id", "keyword"))
    counts = stage(
        _count_pairs(pairs.unionByName(_pairs_by_tiles(non_owner_tags, tile_size)))
    )

    for side in "ab":
        side_owners = owners.toDF(f"keyword_{side}", f"owner_{side}")
        counts = lookup(counts, side_owners, [f"keyword_{side}"], "left")
    has_both_owners = F.expr("owner_a IS NOT NULL AND owner_b IS NOT NULL")
    pairs_to_check = counts.filter(has_both_owners).selectExpr(
        *_PAIR_COLUMNS,
        "together",
        "least(owner_a, owner_b)._id AS _id",
        "if(owner_a < owner_b, keyword_b, keyword_a) AS keyword",
    )
    corrected_counts = lookup(
        pairs_to_check, long_list_tags, ["_id", "keyword"], "left"
    ).selectExpr(*_PAIR_COLUMNS, "together + int(size IS NOT NULL) AS together")
    return corrected_counts.unionByName(
        counts.filter(~has_both_owners).select(*_PAIR_COLUMNS, "together")
    )


def _pairs_by_tiles(tags: DataFrame, tile_size: int) -> DataFrame:
    """Pair each keyword with every tile of its article, distributing long lists across tasks."""
    sizes = tags.groupBy("_id").agg(F.count("*").alias("size"))
    tags_with_size = lookup(tags, sizes, ["_id"], rows_per_key="size")
    n_tiles = F.ceil(F.col("size") / tile_size)
    tile_id = F.pmod(F.xxhash64("keyword"), n_tiles).alias("tile")
    tiles = tags_with_size.groupBy("_id", tile_id).agg(
        F.collect_list("keyword").alias("keywords")
    )
    all_tile_ids = F.explode(F.sequence(F.lit(0), n_tiles - 1)).alias("tile")
    replicated_tags = tags_with_size.select(
        "_id", F.col("keyword").alias("keyword_a"), all_tile_ids
    )
    return (
        salted_join(replicated_tags, tiles, ["_id", "tile"])
        .selectExpr("keyword_a", "explode(keywords) AS keyword_b")
        .filter("keyword_a < keyword_b")
    )


def keyword_lift(articles: DataFrame) -> DataFrame:
    """Compute each keyword pair's `lift`: the ratio of observed to expected co-occurrences."""
    tags = stage(article_tags(articles))
    n_articles = tags.select("_id").distinct().count()
    keyword_counts = tags.groupBy("keyword").count()
    pairs = stage(count_cooccurrences(tags))
    for side in "ab":
        pairs = lookup(
            pairs,
            keyword_counts.toDF(f"keyword_{side}", f"articles_{side}"),
            [f"keyword_{side}"],
        )
    lift = F.expr(
        f"double(together) * {n_articles} / (double(articles_a) * articles_b) AS lift"
    )
    return pairs.select(*_PAIR_COLUMNS, "together", "articles_a", "articles_b", lift)


def build_keyword_graph(articles: DataFrame) -> DataFrame:
    """Build and stage a symmetric co-occurrence edge list (`node`, `neighbour`, `weight`)."""
    pairs = count_cooccurrences(stage(article_tags(articles)))
    symmetric_edges_expr = (
        "stack(2, keyword_a, keyword_b, keyword_b, keyword_a) AS (node, neighbour)"
    )
    return stage(pairs.selectExpr(symmetric_edges_expr, "together AS weight"))
