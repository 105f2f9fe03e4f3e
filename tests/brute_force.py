"""Pure Python reference implementations of computations that SQL cannot express."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from itertools import combinations

import pyarrow.parquet as pq


def load(folder: str, name: str = "articles") -> list[dict]:
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def article_text(row: dict) -> str:
    parts = [
        row["abstract"],
        row["lead_paragraph"],
        dict(row["headline"] or {}).get("main"),
    ]
    return " ".join(part or "" for part in parts)


def keywords_of(row: dict) -> set[str]:
    return {tag["value"] for tag in row["keywords"] or [] if tag and tag["value"]}


def token_set(text: str) -> set[str]:
    return set(re.findall(r"\S+", text.lower(), re.ASCII))


def words(text: str) -> set[str]:
    return set(re.findall(r"\w+", text.lower(), re.ASCII))


def group_by_article(rows: list[dict], extract_items) -> dict[str, set]:
    items_by_article = defaultdict(set)
    for row in rows:
        if row["_id"] is not None:
            items_by_article[row["_id"]] |= extract_items(row)
    return dict(items_by_article)


def majority_labels(labels: list[dict]) -> dict[str, bool]:
    net_votes = Counter()
    for label in labels:
        if label["relevant"] is not None and label["article_id"] is not None:
            net_votes[label["article_id"]] += 1 if label["relevant"] else -1
    return {_id: votes > 0 for _id, votes in net_votes.items() if votes}


def keyword_cooccurrences(rows: list[dict]) -> dict[tuple[str, str], int]:
    keyword_sets = group_by_article(rows, keywords_of).values()
    counts = Counter(
        pair for keywords in keyword_sets for pair in combinations(sorted(keywords), 2)
    )
    return {pair: count for pair, count in counts.items() if count >= 2}


def weighted_degrees(edges: dict[tuple[str, str], int]) -> Counter:
    degrees = Counter()
    for pair, weight in edges.items():
        degrees.update(dict.fromkeys(pair, weight))
    return degrees


def components(nodes, edges) -> dict:
    """Map each node to the smallest node in its connected component."""
    members = {node: {node} for node in nodes}
    for left, right in edges:
        if members[left] is not members[right]:
            merged = members[left] | members[right]
            members.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in members.items()}


def compute_modularity(
    edges: dict[tuple[str, str], int], community: dict[str, str]
) -> float:
    total_weight = sum(edges.values())
    internal_weight = sum(
        weight for (a, b), weight in edges.items() if community[a] == community[b]
    )
    volumes = Counter()
    for keyword, degree in weighted_degrees(edges).items():
        volumes[community[keyword]] += degree
    return internal_weight / total_weight - sum(
        (volume / (2 * total_weight)) ** 2 for volume in volumes.values()
    )


def area_under_curve(labeled_scores: list[tuple[bool | None, float]]) -> float:
    positives = [score for label, score in labeled_scores if label is True]
    negatives = [score for label, score in labeled_scores if label is False]
    u_statistic = sum(
        (pos > neg) + (pos == neg) / 2 for pos in positives for neg in negatives
    )
    return u_statistic / (len(positives) * len(negatives))
