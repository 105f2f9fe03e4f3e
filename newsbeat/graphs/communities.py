"""Keyword community detection using the Louvain method (Blondel et al., 2008).

Nodes move to the neighbouring community with the highest modularity gain. On convergence, each
community is collapsed into one node and the process repeats on the smaller graph. Updates are
synchronous and based on integer sums and hashes, so results are deterministic.
"""

from __future__ import annotations

from contextlib import AbstractContextManager
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsbeat.graphs.components import relabel_nodes
from newsbeat.graphs.cooccurrence import build_keyword_graph
from newsbeat.operators.distribution import lookup
from newsbeat.workspace import get_conf_bytes, release, session_settings, stage

# Skip one in this many nodes per sweep so that neighbours do not swap communities indefinitely.
_SKIP_ONE_IN = 5

_MAX_STALLED_SWEEPS = 3

# Node or edge tables larger than this on disk use a shuffle join instead of a broadcast.
MAX_BROADCAST_BYTES = 512 * 1024


def cluster_keywords(articles: DataFrame) -> DataFrame:
    """Return each linked `keyword`, its `strength` and `community` (the minimum member keyword)."""
    with _limit_broadcast_size(articles.sparkSession):
        members = find_communities(build_keyword_graph(articles))
        min_keyword = F.min("node").alias("community")
        size = F.count("*").alias("n")
        communities = members.groupBy("label").agg(min_keyword, size)
        named_members = lookup(members, communities, ["label"], rows_per_key="n")
        return stage(
            named_members.selectExpr("node AS keyword", "strength", "community")
        )


def find_communities(edges: DataFrame, tolerance: float = 0.05) -> DataFrame:
    """Return each `node` with its `strength` and community `label`.

    `edges` must be materialized and symmetric. Sweeps stop when the estimated gain of all moves
    falls below `tolerance` times the modularity gained so far. The tolerance is relative because
    the first moves in a dense graph yield very small gains.
    """
    with _limit_broadcast_size(edges.sparkSession):
        return stage(_merge_levels(edges, tolerance))


def _limit_broadcast_size(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily cap the auto-broadcast join threshold to protect driver memory.

    Every sweep joins new tables of all nodes, and each broadcast passes through the driver. Edge
    tables repeat node names, so they are also many times larger in memory than on disk.
    """
    conf_key = "spark.sql.autoBroadcastJoinThreshold"
    limit = min(get_conf_bytes(spark, conf_key), MAX_BROADCAST_BYTES)
    return session_settings(spark, {conf_key: str(limit)})


def _merge_levels(edges: DataFrame, tolerance: float) -> DataFrame:
    original_nodes = stage(edges.groupBy("node").agg(F.sum("weight").alias("strength")))
    total_weight = original_nodes.agg(F.sum("strength")).first()[0]
    nodes = original_nodes
    levels = []
    total_gain = 0.0
    while total_weight:
        members, total_gain = _move_nodes(
            edges, nodes, total_weight, total_gain, tolerance
        )
        if members is None:
            break
        levels.append(members.select("node", "label"))
        by_community = members.groupBy(F.col("label").alias("node"))
        nodes = stage(by_community.agg(F.sum("strength").alias("strength")))
        edges = relabel_nodes(
            relabel_nodes(edges, "node", levels[-1]), "neighbour", levels[-1]
        )
        edges = edges.filter("node != neighbour").groupBy("node", "neighbour")
        edges = stage(edges.agg(F.sum("weight").alias("weight")))

    labelled = original_nodes.withColumn("label", F.col("node"))
    for level in levels:
        labelled = relabel_nodes(labelled, "label", level)
    return labelled


def _move_nodes(
    edges: DataFrame,
    nodes: DataFrame,
    total_weight: int,
    prior_gain: float,
    tolerance: float,
) -> tuple[DataFrame | None, float]:
    """Run the local moving phase and return the best assignment and its fit plus `prior_gain`.

    Synchronous moves can lower modularity, so every assignment is scored and the best is kept. It
    is None if none improves on the initial singleton communities. Oscillating moves always show an
    estimated gain, so the loop also stops after `_MAX_STALLED_SWEEPS` sweeps without improvement.
    """
    edges = stage(lookup(edges, nodes, ["node"], rows_per_key="strength"))
    members = nodes.withColumn("label", F.col("node"))
    best_members = None
    best_fit = 0.0
    best_sweep = 0
    staged_moves = []
    for sweep in count():
        moves = stage(
            _find_best_moves(edges, members, total_weight, only_upwards=sweep == 0)
        )
        staged_moves.append(moves)
        sums = moves.selectExpr("sum(own_fit)", "sum(best_fit - own_fit)").first()
        fit, estimated_gain = map(float, sums)
        if fit > best_fit:
            best_members = members
            best_fit = fit
            best_sweep = sweep
            release(*staged_moves[:-2])
        if (
            2 * estimated_gain <= tolerance * (prior_gain + best_fit)
            or sweep - best_sweep >= _MAX_STALLED_SWEEPS
        ):
            break
        is_skipped = F.lit(sweep > 0) & (
            F.pmod(F.xxhash64("node", F.lit(sweep)), _SKIP_ONE_IN) == 0
        )
        label = F.when(is_skipped, F.col("label")).otherwise(F.col("best_label"))
        members = moves.select("node", "strength", label.alias("label"))
    return best_members, prior_gain + best_fit


def _find_best_moves(
    edges: DataFrame, members: DataFrame, total_weight: int, only_upwards: bool
) -> DataFrame:
    """Compute each node's fit in its current community and in its best candidate community.

    Fit is the node's edge weight to the other members minus the expected weight in a random graph.
    Summed over all nodes and divided by `total_weight`, it is the modularity gain over singleton
    communities. While all are singletons, `only_upwards` allows only the lower-strength node of a
    pair to join the other.
    """
    volumes = members.groupBy("label").agg(
        F.sum("strength").alias("volume"), F.count("*").alias("size")
    )
    members_with_volume = lookup(members, volumes, ["label"], rows_per_key="size")
    neighbours = members_with_volume.selectExpr(
        "node AS neighbour", "label", "volume", "strength + 1 AS most_arcs"
    )
    # Zero-weight self-loops ensure that each node's current community is a candidate.
    self_loops = members.selectExpr(
        "node", "node AS neighbour", "0L AS weight", "strength"
    )
    candidates = (
        lookup(
            edges.unionByName(self_loops),
            neighbours,
            ["neighbour"],
            rows_per_key="most_arcs",
        )
        .groupBy("node", "strength", "label", "volume")
        .agg(
            F.sum("weight").alias("weight"),
            F.expr("bool_or(node = neighbour) AS is_own"),
        )
    )
    if only_upwards:
        candidates = candidates.filter("(volume, label) >= (strength, node)")
    expected_weight = (
        f"double(strength) * (volume - if(is_own, strength, 0)) / {total_weight}"
    )
    return (
        candidates.withColumn(
            "fit", F.expr(f"cast(weight - {expected_weight} AS decimal(24, 6))")
        )
        .groupBy("node", "strength")
        .agg(
            F.expr("max(struct(fit, label)) FILTER (WHERE is_own) AS own"),
            F.expr("max(struct(fit, is_own, label)) AS best"),
        )
        .selectExpr(
            "node",
            "strength",
            "own.label",
            "own.fit AS own_fit",
            "best.label AS best_label",
            "best.fit AS best_fit",
        )
    )
