"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020)."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsbeat.operators.distribution import lookup
from newsbeat.workspace import release, stage

# Maximum number of Arrow batches (10,000 edges each by default) that a task buffers at once.
_MAX_BUFFERED_BATCHES = 50

# Smaller partitions would contract too little to justify the task overhead.
EDGES_PER_TASK = 100_000


def relabel_nodes(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    """Replace each node in `column` with its `label` from the materialized `labels`, if any."""
    label_lookup = labels.select(
        F.col("node").alias(column), F.col("label").alias("_label")
    )
    joined = lookup(df, label_lookup, [column], "left")
    return joined.withColumn(column, F.coalesce("_label", column)).select(*df.columns)


def connected_components(edges: DataFrame) -> DataFrame:
    """Assign a component `label` to each `node` in `edges` (`node`, `neighbour`).

    Each node merges into the lowest-hash node reachable within any single edge partition. This
    shrinks every component by at least a constant factor, so even a long chain needs only a
    logarithmic number of contractions, each on a smaller graph. Edges are partitioned by both
    endpoints, so high-degree nodes are spread across all tasks.
    """
    edges = stage(_simplify_edges(edges))
    contractions = []
    while n_edges := edges.count():
        coalesced_edges = edges.coalesce(-(-n_edges // EDGES_PER_TASK))
        labels = _find_merge_targets(coalesced_edges, seed=len(contractions))
        contracted = stage(
            _simplify_edges(
                relabel_nodes(relabel_nodes(edges, "node", labels), "neighbour", labels)
            )
        )
        release(edges)
        edges = contracted
        contractions.append(labels)

    components = contractions.pop() if contractions else edges.toDF("node", "label")
    for labels in reversed(contractions):
        coarser_labels = components
        components = stage(relabel_nodes(labels, "label", components))
        release(labels, coarser_labels)
    return components


def _simplify_edges(edges: DataFrame) -> DataFrame:
    endpoints = [
        "least(node, neighbour) AS node",
        "greatest(node, neighbour) AS neighbour",
    ]
    return edges.where("node != neighbour").selectExpr(*endpoints).distinct()


def _find_merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    """Return each `node` with the `label` of the node it merges into.

    Each task runs union-find: it indexes nodes in hash order, then links higher roots to lower
    ones and compresses paths until no edge in the buffered chunk connects two different roots.
    """

    def find_local_components(
        batches: Iterator[pd.DataFrame],
    ) -> Iterator[pd.DataFrame]:
        while chunk := list(islice(batches, _MAX_BUFFERED_BATCHES)):
            edges_pdf = pd.concat(chunk)
            endpoints = np.concatenate([edges_pdf["node"], edges_pdf["neighbour"]])
            hash_order = np.argsort(
                np.concatenate([edges_pdf["node_hash"], edges_pdf["neighbour_hash"]])
            )
            nodes = pd.Index(list(dict.fromkeys(endpoints[hash_order])))
            left, right = nodes.get_indexer(endpoints).reshape(2, -1)
            root = np.arange(len(nodes))
            while (root[left] != root[right]).any():
                lower_roots, higher_roots = np.sort([root[left], root[right]], axis=0)
                np.minimum.at(root, higher_roots, lower_roots)
                while (root != root[root]).any():
                    root = root[root]
            yield pd.DataFrame({"node": nodes, "label": nodes[root]})

    hash_exprs = [
        f"xxhash64({seed}, {column}) AS {column}_hash" for column in edges.columns
    ]
    return stage(
        edges.selectExpr("*", *hash_exprs)
        .mapInPandas(find_local_components, edges.toDF("node", "label").schema)
        .groupBy("node")
        .agg(F.expr(f"min_by(label, xxhash64({seed}, label)) AS label"))
    )
