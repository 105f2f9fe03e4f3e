"""Predict sections and keywords from words using weighted association rules.

The model is a table of rules, each mapping a `word` to a `label` with a `weight`. Training is a
count aggregation and inference is a join, so the model scales to any number of words and labels
without having to fit on one machine. Rows exploded by word use numeric article and label IDs,
which keeps the rows in the large shuffles small.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsbeat.models.examples import (
    build_article_examples,
    published_before,
    text_and_keyword_words,
    text_words,
)
from newsbeat.operators.articles import article_tags
from newsbeat.operators.distribution import lookup, top_per_group
from newsbeat.sources.folders import save_snapshot
from newsbeat.workspace import release, stage

# Rules for this word match every article. Real words are never empty, so it cannot collide.
_WILDCARD_WORD = ""

# Weights are fixed-point integers (millionths), so their sums do not depend on row order.
_WEIGHT_SCALE = 1_000_000

# Number of top word counts to broadcast, used to prune word-label pairs before the shuffle.
_COMMON_WORDS = 50_000


def learn_rules(
    documents: DataFrame,
    labels: DataFrame,
    n_fallbacks: int,
    min_support: int = 2,
    min_gain: float = 0.05,
    smoothing: float = 3.0,
) -> DataFrame:
    """Learn rules from stored `documents` (`_id`, distinct `words`) and `labels` (`_id`, `label`).

    A rule's weight is the increase in the label's probability given the word, smoothed towards zero
    for rare words. The `n_fallbacks` most frequent labels also get a zero-weight wildcard rule.
    """
    n_documents = max(documents.count(), 1)
    label_counts = labels.groupBy("label").agg(F.count("*").alias("popularity"))
    label_counts = _with_popularity_rank(label_counts)
    word_counts = (
        documents.select(F.explode("words").alias("word")).groupBy("word").count()
    )
    word_counts = stage(word_counts.filter(F.col("count") >= min_support))
    top_words = F.broadcast(word_counts.orderBy(F.desc("count")).limit(_COMMON_WORDS))
    candidates = label_counts.filter(F.col("popularity") >= min_support)
    encoded_labels = lookup(
        labels, candidates, ["label"], rows_per_key="popularity"
    ).drop("label")
    support = stage(
        lookup(encoded_labels, documents, ["_id"])
        .select("rank", "popularity", F.explode("words").alias("word"))
        # Prune pairs whose label is much rarer than the word, as they cannot reach `min_gain`.
        .join(top_words, "word", "left")
        .filter(F.col("popularity") >= F.coalesce("count", F.lit(0)) * min_gain)
        .groupBy("word", "rank")
        .agg(F.count("*").alias("support"))
        .filter(F.col("support") >= min_support)
    )
    confidence = F.col("support") / (F.col("count") + smoothing)
    gain = confidence - F.col("popularity") / n_documents
    confident_pairs = lookup(support, word_counts, ["word"]).filter(
        confidence >= min_gain
    )
    rules = (
        lookup(stage(confident_pairs), candidates, ["rank"])
        .filter(gain >= min_gain)
        .select(
            "word", "label", F.floor(gain * _WEIGHT_SCALE).alias("weight"), "popularity"
        )
    )
    fallbacks = (
        label_counts.orderBy(F.desc("popularity"), "label")
        .limit(n_fallbacks)
        .drop("rank")
    )
    return rules.unionByName(
        fallbacks.withColumns({"word": F.lit(_WILDCARD_WORD), "weight": F.lit(0)})
    )


def apply_rules(documents: DataFrame, rules: DataFrame, size: int) -> DataFrame:
    """Return the top `size` labels per document by total weight of the matching stored `rules`.

    Each word's rules are packed into one row and exploded only after repartitioning by document,
    which avoids shuffling one row per vote.
    """
    labels = _with_popularity_rank(rules.select("label", "popularity").distinct())
    rules_by_word = stage(
        lookup(rules, labels, ["label", "popularity"])
        .groupBy("word")
        .agg(F.collect_list(F.struct("rank", "weight")).alias("votes"))
        .select("word", "votes.rank", "votes.weight")
    )
    words = documents.select(
        "_id", F.explode(F.array_append("words", _WILDCARD_WORD)).alias("word")
    )
    # Set the partition count explicitly: packed votes look small, so Spark would over-coalesce.
    n_partitions = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    votes = (
        lookup(words, rules_by_word, ["word"])
        .select("_id", "rank", "weight")
        .repartition(n_partitions, "_id")
        .select("_id", F.inline(F.arrays_zip("rank", "weight")))
        .groupBy("_id", "rank")
        .agg(F.sum("weight").alias("weight"))
    )
    top_labels = stage(top_per_group(votes, ["_id"], [F.desc("weight"), "rank"], size))
    release(rules_by_word)
    return lookup(top_labels, labels, ["rank"]).select("_id", "place", "label")


def _with_popularity_rank(labels: DataFrame) -> DataFrame:
    """Add a non-consecutive `rank` to `labels`, most popular first, and stage the result."""
    sorted_labels = labels.orderBy(F.desc("popularity"), "label")
    return stage(sorted_labels.withColumn("rank", F.monotonically_increasing_id()))


def _with_numeric_ids(examples: DataFrame) -> DataFrame:
    """Rename `_id` to `article`, add a numeric surrogate key as `_id`, and stage the result."""
    renamed = examples.withColumnRenamed("_id", "article")
    return stage(renamed.withColumn("_id", F.monotonically_increasing_id()))


def predict_sections(
    articles: DataFrame, cutoff: datetime, model_path: str
) -> DataFrame:
    """Train on articles before `cutoff` that have a section, and predict sections for the rest."""
    examples = _with_numeric_ids(
        build_article_examples(articles).select(
            "_id",
            "known_section",
            F.array_distinct(text_and_keyword_words()).alias("words"),
            (published_before(cutoff) & F.isnotnull("known_section")).alias("teaches"),
        )
    )
    training = examples.filter("teaches")
    inference = examples.filter("NOT teaches")
    labels = training.selectExpr("_id", "known_section AS label")
    rules = save_snapshot(
        learn_rules(training.select("_id", "words"), labels, 1), model_path
    )
    predictions = inference.join(apply_rules(inference, rules, 1), "_id", "left")
    return predictions.selectExpr(
        "article AS _id", "known_section", "label AS predicted_section"
    )


def suggest_keywords(
    articles: DataFrame, cutoff: datetime, model_path: str, size: int = 3
) -> DataFrame:
    """Train on tagged articles before `cutoff`, and suggest keywords for the rest."""
    examples = _with_numeric_ids(
        build_article_examples(articles).select(
            "_id",
            F.array_distinct(text_words()).alias("words"),
            (published_before(cutoff) & F.col("tagged")).alias("teaches"),
        )
    )
    training = examples.filter("teaches")
    inference = examples.filter("NOT teaches")
    article_keywords = articles.selectExpr("_id AS article", "keywords")
    tags = article_tags(
        lookup(article_keywords, training.select("article", "_id"), ["article"])
    )
    labels = stage(tags.withColumnRenamed("keyword", "label"))
    rules = save_snapshot(
        learn_rules(training.select("_id", "words"), labels, size), model_path
    )
    suggestions = apply_rules(inference, rules, size).join(
        inference.hint("merge"), "_id"
    )
    return suggestions.selectExpr("article AS _id", "place", "label AS keyword")
