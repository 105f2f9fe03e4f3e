"""Near-duplicate detection with circulant MinHash, LSH banding and exact Jaccard verification.

Buckets are never capped or expanded into all of their pairs:

1. Documents with identical shingle sets are collapsed into one node.
2. Buckets with the same most central member are merged, and each member is verified against that
   centre. This connects nearly all duplicates at a cost linear in the number of members.
3. Buckets that still span several components are resolved exactly. Members with too little overlap
   with all other components combined are pruned. The rest are compared in tiles of bounded size,
   each of which returns only a spanning forest.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from newsbeat.graphs.components import connected_components, relabel_nodes
from newsbeat.llm.batches import flat_map_texts
from newsbeat.llm.frames import deduplicate_by_doc_id
from newsbeat.llm.minhash import (
    CirculantMinHash,
    band_keys,
    intersection_sizes,
    shingle_sets,
)
from newsbeat.operators.distribution import lookup
from newsbeat.workspace import release, stage

# Approximate number of shingles per side of a tile. Each set counts as at least `_MIN_WEIGHT`.
SHINGLES_PER_BLOCK = 250_000
_MIN_WEIGHT = 1000


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold_pct: int = 80,
    bands: int = 36,
    rows_per_band: int = 5,
    seed: int = 0,
) -> DataFrame:
    """Group documents whose shingle sets have at least `threshold_pct` percent Jaccard similarity.

    Returns only `doc_id`, `n_shingles`, `component_id` (the minimum id in the connected component)
    and `kept` (whether the document has that id). Words are split on ASCII whitespace, with A to Z
    lowercased. Every edge is verified on the full sets, stored as 64-bit hashes. With the default
    bands, a pair at exactly 80% similarity is missed with probability 6e-7.

    Documents with null text or no words match nothing. Rows are deduplicated by `doc_id` (see
    `deduplicate_by_doc_id`); rows with a null `doc_id` are kept but belong to no component.
    """
    docs = deduplicate_by_doc_id(docs.select("doc_id", "text"))
    signatures = stage(
        _compute_signatures(docs, shingle_words, bands, rows_per_band, seed)
    )
    distinct_sets = stage(
        signatures.where("digest IS NOT NULL")
        .groupBy("digest")
        .agg(
            F.expr("min(doc_id) AS node"),
            F.expr("count(*) AS n"),
            F.expr("first(keys) AS keys"),
        )
    )
    members = _merge_buckets_by_centre(_bucket_members(distinct_sets))
    candidate_ids = members.selectExpr("node AS doc_id").distinct().hint("shuffle_hash")
    shingles = stage(
        flat_map_texts(
            docs.join(candidate_ids, "doc_id", "left_semi"),
            lambda texts, ids: {
                "node": ids,
                "shingles": shingle_sets(texts, shingle_words),
            },
            "node long, shingles array<long>",
            "text",
            "doc_id",
        )
    )
    labels = connected_components(_links_to_centres(members, shingles, threshold_pct))
    remaining_edges = _remaining_links(
        members.where("is_crowded").drop("is_crowded"), labels, shingles, threshold_pct
    )
    release(members, shingles)
    if not remaining_edges.isEmpty():
        labels = connected_components(remaining_edges.union(labels))

    min_ids = stage(labels.groupBy("label").agg(F.min("node")).toDF("node", "label"))
    canonical_labels = stage(relabel_nodes(labels, "label", min_ids))
    components = relabel_nodes(
        distinct_sets.selectExpr("digest", "n", "node AS component"),
        "component",
        canonical_labels,
    )
    assignments = lookup(
        signatures.drop("keys"), stage(components), ["digest"], "left", "n"
    )
    release(distinct_sets, labels, min_ids, canonical_labels, remaining_edges)
    return assignments.selectExpr(
        "doc_id",
        "n_shingles",
        "coalesce(component, doc_id) AS component_id",
        "coalesce(component = doc_id, true) AS kept",
    )


def _compute_signatures(
    docs: DataFrame, shingle_words: int, bands: int, rows_per_band: int, seed: int
) -> DataFrame:
    """Compute each document's shingle count, band `keys` and set `digest` (null if unmatchable)."""
    # The two permutations take 8 MB regardless of corpus size.
    hasher = CirculantMinHash.seeded(bands * rows_per_band, seed)

    def hash_batch(texts: list[bytes], doc_ids) -> dict:
        sets = shingle_sets(texts, shingle_words)
        return {
            "doc_id": doc_ids,
            "n_shingles": [len(shingles) for shingles in sets],
            "digest": [hashlib.sha256(shingles).digest()[:16] for shingles in sets],
            "keys": list(band_keys(hasher.signatures(sets), bands)),
        }

    schema = "doc_id long, n_shingles long, digest binary, keys array<long>"
    digest_or_null = F.expr("if(n_shingles > 0 AND doc_id IS NOT NULL, digest, NULL)")
    return flat_map_texts(docs, hash_batch, schema, "text", "doc_id").withColumn(
        "digest", digest_or_null
    )


def _bucket_members(distinct_sets: DataFrame) -> DataFrame:
    """Return `bucket`, `node` and the `members` count for buckets with more than one node."""
    entries = distinct_sets.select("node", F.explode("keys").alias("bucket"))
    shared_buckets = stage(
        entries.groupBy("bucket")
        .agg(F.count("*").alias("members"))
        .where("members > 1")
    )
    members = stage(
        lookup(
            entries,
            shared_buckets.hint("shuffle_hash"),
            ["bucket"],
            rows_per_key="members",
        )
    )
    release(shared_buckets)
    return members


def _merge_buckets_by_centre(members: DataFrame) -> DataFrame:
    """Re-key each bucket by its centre, the member whose buckets have the largest total size.

    Among edited copies, the centre is the one closest to the original, so their buckets merge.
    `is_crowded` marks members of any original bucket that had more than two nodes.
    """
    total_bucket_size = F.sum("members").over(Window.partitionBy("node"))
    centres = stage(
        members.withColumn("company", total_bucket_size)
        .groupBy("bucket")
        .agg(
            F.expr("min_by(node, (-company, node)) AS centre"), F.count("*").alias("n")
        )
    )
    merged = stage(
        lookup(members, centres, ["bucket"], rows_per_key="n")
        .groupBy(F.col("centre").alias("bucket"), "node")
        .agg(F.expr("max(members) > 2 AS is_crowded"))
    )
    release(members, centres)
    return merged


def _links_to_centres(
    members: DataFrame, shingles: DataFrame, threshold_pct: int
) -> DataFrame:
    pairs = members.where("node != bucket").selectExpr("node", "bucket AS neighbour")
    pair_shingles = lookup(
        pairs, shingles.toDF("neighbour", "others"), ["neighbour"]
    ).join(shingles, "node")
    overlap = F.size(F.array_intersect("shingles", "others")).cast("long")
    sizes = F.size("shingles").cast("long") + F.size("others")
    return pair_shingles.where(_is_similar(overlap, sizes, threshold_pct)).select(
        "node", "neighbour"
    )


def _is_similar(overlap, sizes, threshold_pct: int):
    """Check the Jaccard threshold, given the intersection size and the sum of both set sizes."""
    return (100 + threshold_pct) * overlap >= threshold_pct * sizes


def _remaining_links(
    members: DataFrame, labels: DataFrame, shingles: DataFrame, threshold_pct: int
) -> DataFrame:
    """Return edges connecting the components in `labels` that have a similar pair in any bucket."""
    labelled = relabel_nodes(
        members.selectExpr("bucket", "node", "node AS part"), "part", labels
    )
    unresolved = stage(_filter_multi_component_keys(stage(labelled), "bucket"))
    # Only shingles that occur in several components can contribute to an overlap between them.
    node_shingles = shingles.join(
        unresolved.select("node", "part").distinct(), "node"
    ).selectExpr(
        "node", "part", "bigint(size(shingles)) AS size", "explode(shingles) AS shingle"
    )
    candidates = stage(
        _filter_multi_component_keys(node_shingles, "shingle")
        .groupBy("node", "size")
        .agg(F.collect_list("shingle").alias("shingles"), F.count("*").alias("shared"))
        .where(f"100 * shared >= {threshold_pct} * size")
    )
    entries = _filter_multi_component_keys(
        stage(unresolved.join(candidates.drop("shingles"), "node")),
        "bucket",
        "min(size) AS smallest",
    )
    can_meet_threshold = _is_similar(
        F.col("shared"), F.expr("size + smallest"), threshold_pct
    )
    tiles = _split_into_tiles(stage(entries.where(can_meet_threshold))).join(
        candidates, "node"
    )
    return stage(
        tiles.groupBy("bucket", "tile_row", "tile_column").applyInPandas(
            lambda tile: _spanning_links(tile, threshold_pct),
            "node long, neighbour long",
        )
    )


def _filter_multi_component_keys(
    rows: DataFrame, key: str, *extra_aggs: str
) -> DataFrame:
    """Keep rows whose `key` occurs with more than one `part`, adding `extra_aggs` per key."""
    aggregates = ["count(*) AS n", "min(part) != max(part) AS mixed", *extra_aggs]
    shared_keys = stage(
        rows.groupBy(key).agg(*map(F.expr, aggregates)).where("mixed").drop("mixed")
    )
    return lookup(rows, shared_keys, [key], rows_per_key="n").drop("n")


def _split_into_tiles(entries: DataFrame) -> DataFrame:
    """Partition each bucket's pairwise comparisons into a grid of tiles.

    Columns cover all members and rows cover only those outside the largest component, so that
    component is never compared with itself.
    """
    grids = (
        entries.groupBy("bucket", "part")
        .agg(
            F.expr(f"sum(greatest(shared, {_MIN_WEIGHT})) AS weight"),
            F.expr("count(*) AS n"),
        )
        .groupBy("bucket")
        .agg(
            F.expr("max_by(part, (weight, part)) AS largest"),
            F.expr(f"ceil((sum(weight) - max(weight)) / {SHINGLES_PER_BLOCK}) AS down"),
            F.expr(f"ceil(sum(weight) / {SHINGLES_PER_BLOCK}) AS across"),
            F.expr("sum(n) AS n"),
        )
        .where("down > 0")
    )
    grid_entries = lookup(entries, stage(grids), ["bucket"], rows_per_key="n")
    member_cols = ["bucket", "node", "part"]
    row_members = grid_entries.where("part != largest").selectExpr(
        *member_cols,
        "true AS outsider",
        "pmod(xxhash64(node), down) AS tile_row",
        "explode(sequence(0, across - 1)) AS tile_column",
    )
    column_members = grid_entries.selectExpr(
        *member_cols,
        "false",
        "explode(sequence(0, down - 1))",
        "pmod(xxhash64(node), across)",
    )
    return row_members.union(column_members)


def _spanning_links(tile: pd.DataFrame, threshold_pct: int) -> pd.DataFrame:
    """Return a spanning forest of a tile's matches, with at most one edge per component."""
    codes, components = pd.factorize(tile["part"])
    root = np.arange(len(components))
    is_row = tile["outsider"].to_numpy()
    if is_row.any() and not is_row.all():
        sets = tile["shingles"].to_numpy()
        sizes = tile["size"].to_numpy()
        overlap = intersection_sizes(list(sets[is_row]), list(sets[~is_row]))
        is_match = _is_similar(
            overlap, np.add.outer(sizes[is_row], sizes[~is_row]), threshold_pct
        )
        left, right = codes[is_row], codes[~is_row]
        for row in np.flatnonzero(is_match.any(axis=1)):
            root[np.isin(root, root[right[is_match[row]]])] = root[left[row]]
    is_merged = root != np.arange(len(components))
    return pd.DataFrame(
        {"node": components[is_merged], "neighbour": components[root[is_merged]]}
    )
