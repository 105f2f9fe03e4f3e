"""Score articles against multiple watchlists in a single pass over the text."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsbeat.functions.scoring import rounded_score
from newsbeat.functions.text import remove_stop_words
from newsbeat.operators.articles import filter_with_id, with_token_sets
from newsbeat.operators.distribution import (
    fits_broadcast,
    salted_join,
    with_column_no_pushdown,
)
from newsbeat.workspace import stage

# Sentinel join key that matches every article. Real tokens and terms are never empty.
_WILDCARD_TERM = ""

# Up to this many distinct terms, non-matching tokens are filtered out during tokenization.
_MOST_TERMS_INLINE = 10_000


def clean_watchlists(watchlists: DataFrame) -> DataFrame:
    """Lowercase, trim and deduplicate terms, and drop watchlists that have none.

    A null threshold defaults to 0.
    """
    trimmed = F.transform("terms", lambda term: F.trim(F.lower(term)))
    terms = F.array_distinct(F.filter(trimmed, lambda term: term != ""))
    threshold = F.coalesce("threshold", F.lit(0.0))
    return watchlists.select(
        "watchlist_id", terms.alias("terms"), threshold.alias("threshold")
    ).filter("size(terms) > 0")


def watchlist_terms(watchlists: DataFrame) -> DataFrame:
    """Return one row per `watchlist_id` and cleaned `term`."""
    return clean_watchlists(watchlists).select(
        "watchlist_id", F.explode("terms").alias("term")
    )


class WatchlistMatcher:
    """Matches article rows to the watchlists whose score threshold they meet.

    A row is scored only against watchlists that share a term with it and, if `zero_scores` is
    set, against those with a threshold of 0 or less.
    """

    def __init__(self, watchlists: DataFrame, zero_scores: bool = True):
        self._zero_scores = zero_scores
        self._lists = stage(
            clean_watchlists(watchlists).withColumns(
                {"n_terms": F.size("terms"), "terms": remove_stop_words("terms")}
            )
        )
        matches_all = (F.col("threshold") <= 0) & F.lit(zero_scores)
        join_terms = F.when(matches_all, F.lit([_WILDCARD_TERM])).otherwise(
            F.col("terms")
        )
        self._interests = self._lists.select(
            "watchlist_id", F.explode(join_terms).alias("token")
        )
        terms = (
            self._lists.select(F.explode("terms"))
            .distinct()
            .take(_MOST_TERMS_INLINE + 1)
        )
        self._vocabulary = (
            {row[0] for row in terms} if len(terms) <= _MOST_TERMS_INLINE else None
        )

    def match(self, articles: DataFrame, columns: Sequence[str]) -> DataFrame:
        """Return `columns`, `watchlist_id` and `relativity` per match. May contain duplicates."""
        tokenized = with_token_sets(articles, self._vocabulary).select(
            *columns, "text_tokens", "keyword_tokens", "n_keywords"
        )
        score = rounded_score(_term_hits(), F.col("n_keywords"), F.col("n_terms"))
        scored = with_column_no_pushdown(
            self._candidates(tokenized), "relativity", score
        )
        matches = scored.filter("relativity >= threshold")
        if not self._zero_scores:
            matches = matches.filter("relativity > 0")
        return matches.select(*columns, "watchlist_id", "relativity")

    def _candidates(self, articles: DataFrame) -> DataFrame:
        tokens = F.concat(
            "text_tokens", F.array_distinct("keyword_tokens"), F.lit([_WILDCARD_TERM])
        )
        if fits_broadcast(self._lists):
            return (
                articles.withColumn("token", F.explode(tokens))
                .join(F.broadcast(self._interests), "token")
                .join(F.broadcast(self._lists), "watchlist_id")
            )
        # Shuffle each token with a hash of its row's tokens instead of the full row.
        # A hash collision only adds an extra candidate.
        articles = articles.distinct().withColumn("token_set", F.xxhash64(tokens))
        postings = articles.select(
            "token_set", F.explode(tokens).alias("token")
        ).distinct()
        candidates = (
            salted_join(postings, self._interests, ["token"]).drop("token").distinct()
        )
        return salted_join(
            articles,
            salted_join(candidates, self._lists, ["watchlist_id"]),
            ["token_set"],
        )


def _term_hits() -> Column:
    """Count term hits across a row's keywords.

    A term in the text counts once per keyword; other terms count once per keyword containing them.
    """
    return F.expr(
        """n_keywords * size(filter(terms, term -> array_contains(text_tokens, term)))
           + size(filter(keyword_tokens, token -> array_contains(terms, token)))"""
    )


def score_watchlists(articles: DataFrame, watchlists: DataFrame) -> DataFrame:
    """Return the maximum score per watchlist and article, for scores that meet the threshold."""
    matches = WatchlistMatcher(watchlists).match(filter_with_id(articles), ["_id"])
    return matches.groupBy("watchlist_id", "_id").agg(
        F.max("relativity").alias("relativity")
    )
