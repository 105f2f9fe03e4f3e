"""Prepare model inputs: one example per article, and its tokenized text."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsbeat.functions.text import NON_LETTER, cleaned_tokens
from newsbeat.operators.articles import (
    TEXT_FIELDS,
    VERSION_ORDER,
    filter_with_id,
    with_flat_fields,
)


def build_article_examples(articles: DataFrame) -> DataFrame:
    """Return one row per `_id` with its latest text fields and keywords.

    Also includes `first_published`, `known_section` and `tagged`, which is true if any version of
    the article has a non-empty keyword.
    """
    has_keyword = F.coalesce(
        F.exists("keyword_values", lambda value: value != ""), F.lit(False)
    )
    return (
        with_flat_fields(filter_with_id(articles))
        .groupBy("_id")
        .agg(
            F.max(F.struct(*VERSION_ORDER, "keyword_values")).alias("current"),
            F.min("pub_date").alias("first_published"),
            F.min("section_name").alias("known_section"),
            F.bool_or(has_keyword).alias("tagged"),
        )
        .select("_id", "current.*", "first_published", "known_section", "tagged")
    )


def published_before(cutoff: datetime) -> Column:
    """Return a filter for training examples published before `cutoff`, excluding undated ones."""
    return F.coalesce(F.col("first_published") < cutoff, F.lit(False))


def text_words() -> Column:
    """Tokenize the three text fields in order and remove stop words. Supports any script."""
    return cleaned_tokens(F.concat_ws(" ", *TEXT_FIELDS), NON_LETTER)


def text_and_keyword_words() -> Column:
    """Return the `text_words` tokens followed by the keyword tokens."""
    return cleaned_tokens(F.concat_ws(" ", *TEXT_FIELDS, "keyword_values"), NON_LETTER)
