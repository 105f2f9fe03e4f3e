"""Score articles from the token list of each (article text, keyword) pair.

`relevance.score_articles` computes the same scores without building these lists. They are needed
when a token may span text and keyword, or when the caller supplies a custom scorer.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType

from newsbeat.functions.scoring import rounded_score, term_coverage
from newsbeat.functions.text import cleaned_tokens, join_text
from newsbeat.functions.times import truncate_to_seconds
from newsbeat.operators.articles import (
    TEXT_FIELDS,
    VERSION_KEY,
    article_text,
    explode_keywords,
    filter_scorable,
)
from newsbeat.schemas import STRING
from newsbeat.topic import DEFAULT_TOPIC, Topic

Scorer = Callable[[list[str]], Any]


def build_pair_texts(articles: DataFrame) -> DataFrame:
    """Return one row per keyword, with the article text and keyword joined as lower-case `text`."""
    text = F.lower(join_text(*TEXT_FIELDS, "keyword_value"))
    return explode_keywords(articles).withColumn("text", text)


def score_pairs(articles: DataFrame, topic: Topic = DEFAULT_TOPIC) -> DataFrame:
    """Add each pair's `cleaned` tokens and term `coverage` to the output of `build_pair_texts`."""
    pairs = build_pair_texts(articles).withColumn(
        "cleaned", cleaned_tokens("text", topic.delimiter)
    )
    return pairs.withColumn("coverage", term_coverage("cleaned", topic.terms))


def aggregate_pair_scores(pairs: DataFrame, topic: Topic = DEFAULT_TOPIC) -> DataFrame:
    """Aggregate scored pairs into a pair count and rounded mean score per article version."""
    n_terms = len(topic.terms)
    hits = F.sum(F.round(F.col("coverage") * n_terms).cast("long"))
    return pairs.groupBy(
        *VERSION_KEY, truncate_to_seconds("pub_date").alias("timestamp")
    ).agg(
        F.count("*").alias("n_keywords"),
        rounded_score(hits, F.count("*"), n_terms).alias("relativity"),
    )


def apply_scorer(
    articles: DataFrame, scorer: Scorer, result_type: DataType = STRING
) -> DataFrame:
    """Add `pair_results`: the scorer's result for each pair's cleaned tokens, in keyword order.

    Tokenisation runs in the JVM. The text's tokens are sent to Python in Arrow batches, once per
    row regardless of the number of keywords. No shuffle is required.
    """

    @F.udf(returnType=ArrayType(result_type), useArrow=True)
    def score_pairs_udf(text_tokens, keyword_tokens):
        return [scorer([*text_tokens, *tokens]) for tokens in keyword_tokens]

    per_keyword = F.transform("keyword_values", lambda keyword: cleaned_tokens(keyword))
    results = score_pairs_udf(cleaned_tokens(article_text()), per_keyword)
    return filter_scorable(articles).withColumn("pair_results", results)


def custom_scores(
    articles: DataFrame, scorer: Scorer, result_type: DataType
) -> DataFrame:
    """Return the unrounded mean of a numeric scorer over the keywords of each scorable row."""
    n_keywords = F.size("keyword_values")
    total = F.aggregate("pair_results", F.lit(0.0), lambda acc, result: acc + result)
    mean = (total / n_keywords).alias("custom_score")
    scored = apply_scorer(articles, scorer, result_type)
    return scored.select("_id", "pub_date", n_keywords.alias("n_keywords"), mean)


def term_density(terms: Sequence[str]) -> Scorer:
    """Return a scorer that computes the fraction of tokens in `terms`, counting duplicates."""
    is_term = frozenset(terms).__contains__
    return lambda tokens: sum(map(is_term, tokens)) / len(tokens) if tokens else 0.0
