"""Column expressions and transformations on typed articles, shared by the other operators."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsbeat.functions.text import join_text, filter_by_vocabulary, regex_tokens
from newsbeat.operators.distribution import greatest_per_key, with_column_no_pushdown
from newsbeat.schemas import ARTICLE

TEXT_FIELDS = ["abstract", "lead_paragraph", "head_main"]

# Rows that match on these columns are duplicates of the same article version.
VERSION_KEY = ["_id", *TEXT_FIELDS, "pub_date"]

# The version that sorts last by these columns is the article's current version.
VERSION_ORDER = ["pub_date", *TEXT_FIELDS]

# The 11 article fields, with the two nested ones replaced by their `with_flat_fields` columns.
_FLAT_NAMES = {"headline": "head_main", "keywords": "keyword_values"}
FLAT_FIELDS = [_FLAT_NAMES.get(name, name) for name in ARTICLE.names]


def head_main() -> Column:
    """Return the `main` entry of the headline map, or null if it is missing."""
    return F.try_element_at("headline", F.lit("main"))


def keyword_values() -> Column:
    """Return the array of keyword values, preserving order and nulls."""
    return F.col("keywords.value")


def distinct_keywords() -> Column:
    """Return the row's distinct non-empty keyword values."""
    return F.array_distinct(F.filter(keyword_values(), lambda value: value != ""))


def article_text() -> Column:
    """Concatenate the abstract, lead paragraph and `head_main`."""
    return join_text(*TEXT_FIELDS)


def with_flat_fields(articles: DataFrame) -> DataFrame:
    """Add `head_main` and `keyword_values`, the only nested fields used for scoring."""
    return articles.withColumns(
        {"head_main": head_main(), "keyword_values": keyword_values()}
    )


def filter_with_id(articles: DataFrame) -> DataFrame:
    """Keep rows with a non-null `_id`."""
    return articles.filter("_id IS NOT NULL")


def filter_scorable(articles: DataFrame) -> DataFrame:
    """Add the flattened fields and drop rows without keywords, which cannot be scored."""
    return with_flat_fields(articles).filter("size(keyword_values) > 0")


def get_latest_versions(articles: DataFrame) -> DataFrame:
    """Return the publication date and text fields of the latest version of each `_id`."""
    versions = with_flat_fields(filter_with_id(articles)).select(*VERSION_KEY)
    return greatest_per_key(versions, ["_id"], VERSION_ORDER)


def explode_keywords(articles: DataFrame) -> DataFrame:
    """Explode to one row per keyword, adding `keyword_index` and `keyword_value`."""
    return filter_scorable(articles).select(
        "*", F.posexplode("keyword_values").alias("keyword_index", "keyword_value")
    )


def with_token_sets(
    articles: DataFrame, vocabulary: Collection[str] | None = None
) -> DataFrame:
    """Return scorable rows with the columns needed to score them on any terms in `vocabulary`.

    `text_tokens` holds the text's distinct tokens. `keyword_tokens` holds each token not in the
    text, once per keyword that contains it. `n_keywords` is the number of keywords.
    """

    def filter_tokens(name: str) -> Column:
        return (
            F.col(name)
            if vocabulary is None
            else filter_by_vocabulary(name, vocabulary)
        )

    per_keyword = F.transform(
        "keyword_values",
        lambda keyword: F.array_distinct(regex_tokens(join_text(keyword))),
    )
    df = filter_scorable(articles).withColumns(
        {
            "text_tokens": regex_tokens(article_text()),
            "keyword_tokens": F.flatten(per_keyword),
        }
    )
    df = with_column_no_pushdown(
        df, "text_tokens", F.array_distinct(filter_tokens("text_tokens"))
    )
    keyword_only_tokens = F.filter(
        filter_tokens("keyword_tokens"),
        lambda token: ~F.array_contains("text_tokens", token),
    )
    return df.withColumns(
        {
            "keyword_tokens": keyword_only_tokens,
            "n_keywords": F.size("keyword_values").cast("long"),
        }
    )


def article_tags(articles: DataFrame) -> DataFrame:
    """Return the distinct (`_id`, `keyword`) pairs across all rows, excluding empty keywords."""
    tags = filter_with_id(articles).select(
        "_id", F.explode(keyword_values()).alias("keyword")
    )
    return tags.filter("keyword != ''").distinct()
