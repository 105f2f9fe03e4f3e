"""Evaluate and tune the relevance score against human verdicts on articles."""

from __future__ import annotations

from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsbeat.functions.scoring import score_to_percent
from newsbeat.operators.articles import filter_with_id, with_flat_fields
from newsbeat.operators.distribution import top_per_group, with_column_no_pushdown
from newsbeat.operators.relevance import get_best_scores, terms_mentioned
from newsbeat.schemas import DOUBLE, LONG, STRING, record
from newsbeat.topic import DEFAULT_TOPIC, Topic
from newsbeat.workspace import literal_table, stage

TERM_WEIGHT_SCHEMA = record(term=STRING, weight=DOUBLE, articles=LONG)


def _compute_vote_margins(verdicts: DataFrame) -> DataFrame:
    """Compute the vote margin (`lead`) per judged `_id`: positive minus negative verdicts."""
    return (
        verdicts.dropna(subset=["article_id", "relevant"])
        .groupBy(F.col("article_id").alias("_id"))
        .agg(F.expr("sum(if(relevant, 1, -1)) AS lead"))
    )


def majority_labels(verdicts: DataFrame) -> DataFrame:
    """Return the majority-vote `label` for each `_id`, excluding ties."""
    return (
        _compute_vote_margins(verdicts)
        .filter("lead != 0")
        .selectExpr("_id", "lead > 0 AS label")
    )


def threshold_curve(
    articles: DataFrame,
    verdicts: DataFrame,
    topic: Topic = DEFAULT_TOPIC,
    step: int = 5,
) -> DataFrame:
    """Compute retained article count, precision and recall at thresholds `step` percent apart.

    Articles are first aggregated into a score histogram of at most 101 rows.
    """
    histogram = (
        get_best_scores(articles, topic)
        .join(majority_labels(verdicts), "_id", "left")
        .groupBy(score_to_percent("relativity").alias("score"))
        .agg(
            F.count("*").alias("articles"),
            F.count_if("label").alias("positives"),
            F.count_if(~F.col("label")).alias("negatives"),
        )
    )
    # Add an empty bin so every threshold appears even when no article has a score.
    empty_bin = articles.sparkSession.range(1).select(
        *(F.lit(0) for _ in histogram.columns)
    )
    return (
        histogram.union(empty_bin)
        .withColumn("threshold_pct", F.explode(F.lit(list(range(0, 101, step)))))
        .groupBy("threshold_pct")
        .agg(
            F.expr("sum(if(score >= threshold_pct, articles, 0)) AS kept"),
            F.expr("sum(if(score >= threshold_pct, positives, 0)) AS true_pos"),
            F.expr("sum(if(score >= threshold_pct, negatives, 0)) AS false_pos"),
            F.expr("sum(if(score < threshold_pct, positives, 0)) AS false_neg"),
        )
        .selectExpr(
            "*",
            "try_divide(true_pos, true_pos + false_pos) AS precision",
            "try_divide(true_pos, true_pos + false_neg) AS recall",
        )
    )


def sample_for_labelling(
    articles: DataFrame,
    verdicts: DataFrame,
    topic: Topic = DEFAULT_TOPIC,
    size: int = 40,
    seed: int = 0,
) -> DataFrame:
    """Sample `size` unjudged articles uniformly from each score band.

    Sampling uses a seeded hash of the id, so it is stable across row order, partitioning and retries.
    """
    band = F.expr("""CASE WHEN relativity = 0 THEN 0
                WHEN relativity < 0.2 THEN 1
                WHEN relativity < 0.4 THEN 2
                WHEN relativity < 0.6 THEN 3
                ELSE 4 END AS band""")
    unjudged = get_best_scores(articles, topic).join(
        _compute_vote_margins(verdicts), "_id", "left_anti"
    )
    candidates = stage(unjudged.select("_id", band, "relativity"))
    band_sizes = candidates.groupBy("band").agg(F.count("*").alias("band_size"))
    sampled = top_per_group(
        candidates, ["band"], [F.xxhash64(F.lit(seed), "_id"), "_id"], size
    )
    return sampled.join(F.broadcast(band_sizes), "band").select(
        "_id", "band", "relativity", "band_size"
    )


def fit_term_weights(
    articles: DataFrame,
    verdicts: DataFrame,
    topic: Topic = DEFAULT_TOPIC,
    penalty: float = 1.0,
) -> DataFrame:
    """Fit a ridge regression of the label on term presence, with an unpenalised intercept.

    A single pass computes feature co-occurrence counts. This small matrix defines the normal
    equations, which are solved exactly on the driver.
    """
    flattened = with_flat_fields(filter_with_id(articles))
    term_features = [
        F.bool_or(F.array_contains("mentioned", term)).alias(f"term_{idx}")
        for idx, term in enumerate(topic.terms)
    ]
    grouped = with_column_no_pushdown(
        flattened, "mentioned", terms_mentioned(topic)
    ).groupBy("_id")
    examples = grouped.agg(*term_features).join(majority_labels(verdicts), "_id")

    flags = [*(f"term_{idx}" for idx in range(len(topic.terms))), "true", "label"]
    index_pairs = list(combinations_with_replacement(range(len(flags)), 2))
    counts = examples.selectExpr(
        *(f"count_if({flags[i]} AND {flags[j]})" for i, j in index_pairs)
    )
    cooccurrence = np.zeros((len(flags), len(flags)))
    for (i, j), count in zip(index_pairs, counts.first(), strict=True):
        cooccurrence[i, j] = cooccurrence[j, i] = count

    gram = cooccurrence[:-1, :-1]
    targets = cooccurrence[:-1, -1]
    regularised = gram + np.diag([penalty] * len(topic.terms) + [0.0])
    observed = gram.diagonal() > 0
    weights = np.zeros(len(observed))
    weights[observed] = np.linalg.solve(
        regularised[np.ix_(observed, observed)], targets[observed]
    )
    weight_rows = zip(
        [*topic.terms, "intercept"], weights, map(int, gram.diagonal()), strict=True
    )
    return literal_table(articles.sparkSession, weight_rows, TERM_WEIGHT_SCHEMA)
