from __future__ import annotations

import random
from collections import Counter, defaultdict
from datetime import timedelta
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from newsbeat.graphs import affinity, communities, cooccurrence, related, stories
from newsbeat.graphs.components import connected_components
from newsbeat.operators.articles import article_tags
from newsbeat.topic import DEFAULT_TERMS
from newsbeat.workspace import session_settings, stage
from newsbeat.operators.distribution import salted_join
from tests import brute_force
from tests.builders import HOUR, make_article, timestamp_at, make_dataframe
from tests.comparison import values


def make_articles_with_keywords(keyword_lists) -> list[dict]:
    return [
        make_article(f"id{n}", keywords=list(keywords))
        for n, keywords in enumerate(keyword_lists)
    ]


@pytest.fixture(scope="module")
def mixed_lists():
    """Return articles with short and long keyword lists.

    Includes near-duplicate lists, a hot keyword and one very long list.
    """
    rng = random.Random(3)
    vocabulary = [f"k{n}" for n in range(60)]
    keyword_lists = [
        rng.sample(vocabulary[: 3 * size], size)
        for size in [1, 2, 3, 4, 6, 9, 14, 20] * 9
    ]
    keyword_lists += [
        [*keywords[1:], "hot", f"only{n}"]
        for n, keywords in enumerate(keyword_lists[::2])
    ]
    rows = make_articles_with_keywords(
        [*keyword_lists, *[["x", "y", "hot"]] * 120, [None, ""], []]
    )
    return (
        rows
        + [make_article("long", keywords=[keyword]) for keyword in vocabulary]
        + [make_article(None)]
    )


@pytest.fixture
def rows(any_dir):
    return brute_force.load(any_dir)


@pytest.mark.parametrize("tile_size", [1, 5, 20, 1000])
def test_cooccurrence_counts_do_not_truncate_long_lists(
    spark, mixed_lists, either_join, tile_size
):
    edges_df = cooccurrence.count_cooccurrences(
        stage(article_tags(make_dataframe(spark, mixed_lists))), tile_size
    )
    expected = brute_force.keyword_cooccurrences(mixed_lists)
    assert values(edges_df) == sorted(
        (*pair, count) for pair, count in expected.items()
    )


def compute_expected_pagerank(edges, seeds, n_iterations):
    degrees = brute_force.weighted_degrees(edges)
    restart_probs = {node: (node in seeds) / max(len(seeds), 1) for node in degrees}
    ranks = restart_probs
    for _ in range(n_iterations):
        contributions = Counter()
        for (a, b), weight in edges.items():
            contributions[a] += ranks[b] * weight / degrees[b]
            contributions[b] += ranks[a] * weight / degrees[a]
        ranks = {
            node: 0.85 * contributions[node] + 0.15 * restart_probs[node]
            for node in degrees
        }
    return ranks


def test_affinity_matches_reference_pagerank(spark, rows):
    edges = brute_force.keyword_cooccurrences(rows)
    seeds = {
        k
        for pair in edges
        for k in pair
        if brute_force.token_set(k) & set(DEFAULT_TERMS)
    }
    result = values(affinity.topic_affinity(make_dataframe(spark, rows)))
    assert {keyword for keyword, is_topic, _ in result if is_topic} == seeds
    assert {k: value for k, _, value in result} == pytest.approx(
        compute_expected_pagerank(edges, seeds, 20), abs=1e-12
    )


def test_splitting_high_degree_nodes_preserves_pagerank(
    spark, mixed_lists, either_join
):
    edges_df = cooccurrence.build_keyword_graph(make_dataframe(spark, mixed_lists))
    ranks_df = affinity.personalised_pagerank(
        edges_df, F.col("node") == "hot", 6, 0.85, arcs_per_slice=4
    )
    expected = compute_expected_pagerank(
        brute_force.keyword_cooccurrences(mixed_lists), {"hot"}, 6
    )
    assert dict(values(ranks_df)) == pytest.approx(expected, abs=1e-12)


def test_affinity_is_zero_without_topic_keywords(spark):
    result_df = affinity.topic_affinity(
        make_dataframe(spark, make_articles_with_keywords(["ab", "ab", "ac"]))
    )
    assert values(result_df) == [("a", False, 0.0), ("b", False, 0.0)]


def detect_and_check_communities(spark, rows) -> dict[str, str]:
    edges = brute_force.keyword_cooccurrences(rows)
    result = values(communities.cluster_keywords(make_dataframe(spark, rows)))
    community_labels = {keyword: label for keyword, _, label in result}
    component_labels = brute_force.components(community_labels, edges)
    assert [row[:2] for row in result] == sorted(
        brute_force.weighted_degrees(edges).items()
    )
    for keyword, label in community_labels.items():
        assert community_labels[label] == label <= keyword
        assert component_labels[label] == component_labels[keyword]
    return community_labels


def test_sample_communities_have_high_modularity_and_are_deterministic(
    spark, sample_dir
):
    rows = brute_force.load(sample_dir)
    community_labels = detect_and_check_communities(spark, rows)
    assert (
        brute_force.compute_modularity(
            brute_force.keyword_cooccurrences(rows), community_labels
        )
        >= 0.6
    )
    assert (
        detect_and_check_communities(spark, rows[::-1] + rows[:50]) == community_labels
    )


def test_community_detection_handles_edge_case_rows(spark, hostile_tables, either_join):
    assert detect_and_check_communities(spark, hostile_tables["articles"])


@pytest.mark.parametrize(
    "edges",
    [
        [(f"a{n}", f"b{n}") for n in range(2)],
        [(f"n{n}", f"n{(n + 1) % 60}") for n in range(60)],
        [(f"hub{n % 4}", f"leaf{n}") for n in range(40)]
        + [("hub0", "hub1"), ("hub2", "hub3")],
        [
            pair
            for g in "abcdef"
            for pair in combinations(["all", *(g + m for m in "123456")], 2)
        ],
        [
            pair
            for g in "abc"
            for pair in combinations([f"{g}{n}" for n in range(80)], 2)
        ],
    ],
    ids=["pairs", "ring", "stars", "cliques around a hub", "large cliques"],
)
def test_community_detection_recovers_planted_structure(spark, edges):
    rows = make_articles_with_keywords(edges * 2)
    community_labels = detect_and_check_communities(spark, rows)
    assert (
        brute_force.compute_modularity(
            brute_force.keyword_cooccurrences(rows), community_labels
        )
        >= 0.5
    )


@pytest.mark.parametrize("edges_per_batch", ["1", "10000"])
def test_connected_components_of_long_chain_and_star(
    spark, either_join, edges_per_batch
):
    chain_df = spark.range(1, 2000).selectExpr("id AS node", "id - 1 AS neighbour")
    star_df = spark.range(5000, 6000).selectExpr("id AS node", "5000L AS neighbour")
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": edges_per_batch}
    ):
        by_component = connected_components(chain_df.union(star_df)).groupBy("label")
    stats_df = by_component.agg(F.min("node"), F.max("node"), F.count("*")).drop(
        "label"
    )
    assert values(stats_df) == [(0, 1999, 2000), (5000, 5999, 1000)]


def test_threads_match_brute_force_connected_components(spark, rows):
    valid_rows = [row for row in rows if row["_id"] is not None and row["pub_date"]]
    mentions_by_entity = defaultdict(set)
    for row in valid_rows:
        for tag in filter(None, row["keywords"] or []):
            if tag["value"] and tag["name"] in stories.ENTITY_TYPES:
                mentions_by_entity[tag["value"]].add((row["_id"], row["pub_date"]))
    edges = [
        (a, b)
        for mentions in mentions_by_entity.values()
        for (a, a_time), (b, b_time) in combinations(mentions, 2)
        if abs(a_time - b_time) <= timedelta(hours=48)
    ]
    thread_ids = brute_force.components({row["_id"] for row in valid_rows}, edges)
    sizes = Counter(thread_ids.values())
    dates = defaultdict(list)
    for row in valid_rows:
        dates[thread_ids[row["_id"]]].append(row["pub_date"])
    expected = [
        (_id, t, sizes[t], min(dates[t]), max(dates[t]))
        for _id, t in thread_ids.items()
    ]
    assert values(stories.thread_articles(make_dataframe(spark, rows))) == sorted(
        expected
    )


def test_48_hour_thread_gap_is_inclusive(spark, either_join):
    offset_seconds = {"a": 0, "b": 48 * HOUR, "c": 96 * HOUR, "d": 144 * HOUR + 1e-6}
    rows = [
        make_article(_id, pub_date=timestamp_at(offset), kind="persons")
        for _id, offset in offset_seconds.items()
    ]
    threads_df = stories.thread_articles(
        make_dataframe(spark, [*rows, make_article("e")])
    )
    assert dict(values(threads_df, "_id", "thread_id")) == dict(
        zip("abcde", "aaade", strict=True)
    )


def check_related(spark, rows, threshold=0.5, **options):
    keyword_sets = brute_force.group_by_article(rows, brute_force.keywords_of)
    expected = {
        (a, b): similarity
        for a, a_keywords in keyword_sets.items()
        for b, b_keywords in keyword_sets.items()
        if a != b and not a_keywords.isdisjoint(b_keywords)
        if (similarity := len(a_keywords & b_keywords) / len(a_keywords | b_keywords))
        >= threshold
    }
    actual = values(
        related.related_articles(make_dataframe(spark, rows), 5, threshold, **options)
    )
    assert len(set(actual)) == len(actual)
    assert all(expected.get((a, b)) == similarity for a, b, similarity in actual)
    match_counts = Counter(a for a, _ in expected)
    assert Counter(a for a, _, _ in actual) == {
        a: min(5, n) for a, n in match_counts.items()
    }


def test_related_articles_returns_all_matches_up_to_limit(spark, rows):
    check_related(spark, rows)


@pytest.mark.parametrize(
    ("threshold", "short_list"), [(0.5, 32), (0.5, 3), (0.3, 8), (1.0, 8)]
)
def test_related_articles_at_any_threshold_and_length(
    spark, mixed_lists, threshold, short_list
):
    check_related(spark, mixed_lists, threshold, short_list=short_list)


def test_unrelated_long_lists_generate_few_candidate_pairs(spark, monkeypatch):
    rng = random.Random(1)
    vocabulary = [f"k{n}" for n in range(400)]
    candidate_counts = []
    keyword_lists = [rng.sample(vocabulary, length) for length in [20, 40] * 250]
    keyword_lists += [
        keywords[:30] + rng.sample(vocabulary, 4) for keywords in keyword_lists[1:40:2]
    ]

    def spy_join(*args):
        pairs_df = salted_join(*args)
        candidate_counts.append(
            pairs_df.filter("_id != related_id")
            .select("_id", "related_id")
            .distinct()
            .count()
        )
        return pairs_df

    monkeypatch.setattr(related, "salted_join", spy_join)
    check_related(
        spark,
        [
            make_article(str(n), keywords=keywords)
            for n, keywords in enumerate(keyword_lists)
        ],
    )
    assert 40 <= candidate_counts[-1] < 0.005 * len(keyword_lists) ** 2


def test_bucket_entries_are_never_broadcast(spark, monkeypatch, capsys):
    left_row_counts = []

    def spy_join(left_df, right_df, on, *args):
        pairs_df = salted_join(left_df, right_df, on, *args)
        pairs_df.explain()
        left_row_counts.append(left_df.count())
        return pairs_df

    monkeypatch.setattr(related, "salted_join", spy_join)
    # Ring neighbours share one of four keywords, so only the two identical lists are candidates.
    ring = [
        [f"a{n}", f"a{(n + 1) % 20}", f"b{n}", f"b{(n + 2) % 20}"] for n in range(20)
    ]
    check_related(spark, make_articles_with_keywords([*ring, "x", "x"]))
    assert "BroadcastExchange" not in capsys.readouterr().out
    assert left_row_counts[-1] == 2


def test_large_node_tables_are_not_broadcast(spark, monkeypatch):
    endpoint_exprs = [
        "sha2(string(id), 512) AS node",
        "sha2(string(id ^ 1), 512) AS neighbour",
    ]
    edges_df = stage(spark.range(16_000).selectExpr(*endpoint_exprs, "2L AS weight"))
    broadcast_row_counts = [0]

    def spy_broadcast(df, original_broadcast=F.broadcast):
        broadcast_row_counts.append(df.count())
        return original_broadcast(df)

    monkeypatch.setattr(F, "broadcast", spy_broadcast)
    original_threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    sizes_df = communities.find_communities(edges_df).groupBy("label").count()
    assert values(sizes_df, "count") == [(2,)] * 8000
    assert max(broadcast_row_counts) < 8000
    assert spark.conf.get("spark.sql.autoBroadcastJoinThreshold") == original_threshold
