"""Article relevance scoring.

Each keyword is paired with the article's text. A pair's coverage is the fraction of topic terms
found among its tokens, and the score is the mean coverage over all pairs. Hits are summed as
integers until the final step, so results do not depend on row order.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from newsbeat.functions.binding import bind
from newsbeat.functions.text import WHITESPACE, regex_tokens, stop_words
from newsbeat.schemas import STRINGS
from newsbeat.topic import RELEVANCE_THRESHOLD, Topic

# Up to this many terms, a single regex scan is faster than tokenizing the text.
_MAX_SCAN_TERMS = 16


def find_topic_terms(text: Column | str, topic: Topic) -> Column:
    """Return the distinct topic terms among the tokens of `text`, or an empty array for null.

    Stop words are removed from the terms, which is equivalent to removing them from every text.
    """
    terms = [term for term in topic.terms if term not in stop_words()]
    if topic.delimiter == WHITESPACE:
        terms = [term for term in terms if not re.search(WHITESPACE, term, re.ASCII)]
        if 0 < len(terms) <= _MAX_SCAN_TERMS:
            term_pattern = "|".join(map(re.escape, terms))
            padded = F.lower(F.concat_ws(" ", F.lit(""), text))
            return F.array_distinct(
                F.regexp_extract_all(padded, F.lit(rf"\s({term_pattern})(?!\S)"))
            )
    tokens = regex_tokens(F.coalesce(text, F.lit("")), topic.delimiter)
    return F.array_intersect(tokens, F.lit(terms).cast(STRINGS))


def term_coverage(tokens: Column | str, terms: Sequence[str]) -> Column:
    """Return the fraction of `terms` that occur in `tokens`."""
    return F.size(F.array_intersect(tokens, F.lit(list(terms)))) / len(terms)


def count_term_hits(text_terms: Column, keywords: Column | str, topic: Topic) -> Column:
    """Count the distinct terms in each keyword combined with `text_terms`, and sum the counts."""

    def add_keyword_hits(acc: Column, keyword: Column) -> Column:
        return acc + F.size(F.array_union(text_terms, find_topic_terms(keyword, topic)))

    return F.aggregate(keywords, F.lit(0).cast("long"), add_keyword_hits)


def rounded_score(hits: Column, n_keywords: Column, n_terms: Column | int) -> Column:
    """Return `hits / (n_keywords * n_terms)` with exact half-up rounding to two decimals."""
    max_hits = n_keywords.cast("long") * n_terms
    return (
        F.call_function("div", hits.cast("long") * 200 + max_hits, max_hits * 2) / 100
    )


def relevance(text: Column, keywords: Column | str, topic: Topic) -> Column:
    """Return an article's score, or null if it has no keywords. The text is scanned only once."""
    n_keywords = F.size(keywords)
    hits = bind(
        find_topic_terms(text, topic),
        lambda text_terms: count_term_hits(text_terms, keywords, topic),
    )
    return F.when(n_keywords > 0, rounded_score(hits, n_keywords, len(topic.terms)))


def score_to_percent(score_col: str) -> Column:
    """Convert a rounded score to an integer percentage from 0 to 100."""
    return F.round(F.col(score_col) * 100).cast("long")


def score_summary(
    threshold: float = RELEVANCE_THRESHOLD, count_as: str = "articles"
) -> list[Column]:
    """Return aggregates over `relativity`: the row count, `relevant` count and `mean_score`."""
    return [
        F.count("*").alias(count_as),
        F.count_if(F.col("relativity") >= threshold).alias("relevant"),
        (F.sum(score_to_percent("relativity")) / (F.count("*") * 100)).alias(
            "mean_score"
        ),
    ]
