"""Topic affinity scoring on the keyword graph using personalised PageRank."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsbeat.functions.scoring import find_topic_terms
from newsbeat.graphs.cooccurrence import build_keyword_graph
from newsbeat.operators.distribution import ROWS_PER_SLICE, fits_broadcast, lookup
from newsbeat.topic import DEFAULT_TOPIC, Topic
from newsbeat.workspace import release, stage

# Iterations that run as one query and reuse one edge shuffle before the lineage is truncated.
_ITERATIONS_PER_STAGE = 5


def topic_affinity(
    articles: DataFrame,
    topic: Topic = DEFAULT_TOPIC,
    iterations: int = 20,
    damping: float = 0.85,
) -> DataFrame:
    """Compute each linked keyword's `affinity` to the keywords that contain a topic term."""
    is_topic = F.size(find_topic_terms("node", topic)) > 0
    ranks = personalised_pagerank(
        build_keyword_graph(articles), is_topic, iterations, damping
    )
    return ranks.select(
        F.col("node").alias("keyword"),
        is_topic.alias("is_topic"),
        F.col("rank").alias("affinity"),
    )


def personalised_pagerank(
    edges: DataFrame,
    is_seed: Column,
    iterations: int,
    damping: float,
    arcs_per_slice: int = ROWS_PER_SLICE,
) -> DataFrame:
    """Compute each `node`'s `rank` in a random walk that restarts at the seed nodes.

    `edges` must be materialized and symmetric. To avoid skew, the edges of a high-degree node are
    salted into slices and its rank is replicated to each slice.
    """
    nodes = stage(
        edges.groupBy("node").agg(
            F.sum("weight").alias("strength"),
            F.count("*").alias("degree"),
            F.ceil(F.count("*") / arcs_per_slice).alias("slices"),
            is_seed.alias("is_seed"),
        )
    )
    n_seeds = nodes.filter("is_seed").count()
    initial_rank = F.col("is_seed").cast("double") / max(n_seeds, 1)
    restarts = nodes.select(
        "node", ((1 - damping) * initial_rank).alias("rank"), "slices"
    )
    transitions = stage(
        lookup(edges, nodes, ["node"], rows_per_key="degree").select(
            "node",
            F.pmod(F.xxhash64("neighbour"), "slices").alias("slice"),
            "neighbour",
            (damping * F.col("weight") / F.col("strength")).alias("share"),
        )
    )
    can_broadcast = fits_broadcast(transitions)
    ranks = checkpoint = nodes.select("node", initial_rank.alias("rank"), "slices")
    for iteration in range(iterations if n_seeds else 0):
        if iteration and iteration % _ITERATIONS_PER_STAGE == 0:
            ranks = stage(ranks)
            release(checkpoint)
            checkpoint = ranks
        replicated_ranks = ranks.selectExpr(
            "node", "rank", "explode(sequence(0, slices - 1)) AS slice"
        )
        if not can_broadcast:
            # A shuffle hash join avoids sorting the much larger edge table in every iteration.
            replicated_ranks = replicated_ranks.hint("shuffle_hash")
        ranks = (
            replicated_ranks.join(transitions, ["node", "slice"])
            .selectExpr("neighbour AS node", "rank * share AS rank", "0L AS slices")
            .unionByName(restarts)
            .groupBy("node")
            .agg(F.sum("rank").alias("rank"), F.max("slices").alias("slices"))
        )
    return ranks.drop("slices")
