"""Jobs that score the article table and maintain score stores, exports and indexes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsbeat.analytics import search
from newsbeat.functions.text import NON_WORD
from newsbeat.jobs import publishing
from newsbeat.jobs.documents import synchronize
from newsbeat.operators import pairs
from newsbeat.operators.articles import filter_scorable
from newsbeat.operators.relevance import (
    get_best_scores,
    explain_scores,
    row_score,
    score_articles,
)
from newsbeat.operators.watchlists import score_watchlists
from newsbeat.schemas import DOUBLE, STRING, record
from newsbeat.sources.store import KeyedStore
from newsbeat.sources.tables import read_repartitioned, read_table
from newsbeat.topic import DEFAULT_TERMS, DEFAULT_TOPIC, RELEVANCE_THRESHOLD, Topic
from newsbeat.workspace import new_folder

REVISED_TERMS = ("russia", "ukraine", "sanctions", "refugees", "ceasefire")


def article_relevance(
    spark: SparkSession, folder: str, topic: Topic = DEFAULT_TOPIC
) -> DataFrame:
    """Score every article version and return those that meet the threshold."""
    return score_articles(read_table(spark, folder, "articles"), topic)


def relevance_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Return the article versions that meet `RELEVANCE_THRESHOLD`."""
    return article_relevance(spark, folder, Topic(threshold=RELEVANCE_THRESHOLD))


def keyword_pair_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Explain scores by listing the matched terms for each article-keyword pair."""
    return explain_scores(read_repartitioned(spark, folder, "articles"))


def relevance_regex_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each row's score when tokenizing on whitespace and on non-word characters."""
    return filter_scorable(read_repartitioned(spark, folder, "articles")).select(
        "_id",
        "pub_date",
        row_score().alias("plain_score"),
        row_score(Topic(delimiter=NON_WORD)).alias("regex_score"),
    )


def typed_udf_score(spark: SparkSession, folder: str) -> DataFrame:
    """Score articles with a Python UDF that computes term density instead of term coverage."""
    articles = read_repartitioned(spark, folder, "articles")
    return pairs.custom_scores(articles, pairs.term_density(DEFAULT_TERMS), DOUBLE)


def watchlist_relevance(spark: SparkSession, folder: str) -> DataFrame:
    """Score the archive against each watchlist's terms and threshold."""
    articles = read_repartitioned(spark, folder, "articles")
    return score_watchlists(articles, read_table(spark, folder, "watchlists"))


def ranked_topic_search(spark: SparkSession, folder: str) -> DataFrame:
    """Rank the top 20 articles per watchlist by term frequency and inverse document frequency."""
    articles = read_table(spark, folder, "articles")
    return search.rank_for_watchlists(articles, read_table(spark, folder, "watchlists"))


def relevant_articles_export(spark: SparkSession, folder: str) -> DataFrame:
    """Export the relevant articles as JSON, partitioned by month."""
    export = publishing.export_table(spark, new_folder(spark, "export"))
    articles = read_repartitioned(spark, folder, "articles")
    publishing.export_relevant(articles, Topic(threshold=RELEVANCE_THRESHOLD), export)
    return export.read()


def rescore_after_term_change(spark: SparkSession, folder: str) -> DataFrame:
    """Rescore articles with a revised term list, sync the score store and report the changes."""
    articles = read_repartitioned(spark, folder, "articles")
    store = KeyedStore(
        spark, new_folder(spark, "scores"), record(_id=STRING, relativity=DOUBLE)
    )
    synchronize(
        store, get_best_scores(articles, Topic(DEFAULT_TERMS, 0.2)).drop("pub_date")
    )
    baseline_commit = store.last_commit()
    synchronize(
        store, get_best_scores(articles, Topic(REVISED_TERMS, 0.2)).drop("pub_date")
    )
    return store.compare_with(baseline_commit).select(
        "_id",
        F.col("before.relativity").alias("old_score"),
        F.col("after.relativity").alias("new_score"),
        F.when(F.isnull("before"), "insert")
        .when(F.isnull("after"), "delete")
        .when(F.col("written"), "update")
        .otherwise("keep")
        .alias("action"),
    )


def token_index_build(spark: SparkSession, folder: str) -> DataFrame:
    """Build an inverted index of the archive to avoid rescanning the text for new term lists."""
    articles = read_repartitioned(spark, folder, "articles")
    return search.build_token_index(articles, new_folder(spark, "token-index"))


def token_index_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Score articles against a revised term list using only the token index."""
    return search.score_from_index(
        token_index_build(spark, folder), Topic(REVISED_TERMS)
    )
