"""Jobs that expose the intermediate output of each pipeline step, from raw JSON to score.

Use them to trace an incorrect score or a missing article to the step that caused it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsbeat.functions import text, times, wire
from newsbeat.operators import articles, pairs, parsing, polls, responses
from newsbeat.operators.articles import TEXT_FIELDS, VERSION_KEY
from newsbeat.operators.relevance import (
    explain_scores,
    score_articles,
    compute_version_scores,
)
from newsbeat.sources.tables import read_repartitioned, read_table

_MESSAGE_KEY = ["partition_no", "msg_offset"]
_PAIR_KEY = ["_id", "keyword_index"]


def envelope_unnest(spark: SparkSession, folder: str) -> DataFrame:
    """Explode each valid archive response into one row per raw JSON document."""
    parsed = responses.parse_responses(
        read_repartitioned(spark, folder, "archive_responses")
    )
    return responses.unnest_docs(parsed).selectExpr(
        "fetch_id", "doc_index", "doc AS value"
    )


def timestamp_parse(spark: SparkSession, folder: str) -> DataFrame:
    """Return each polled article's raw date string and strictly parsed timestamp."""
    polled = polls.extract_polled_articles(
        read_repartitioned(spark, folder, "poll_snapshots")
    )
    return polled.select("poll_id", "doc_index", "pub_date_text", "pub_date")


def recency_filter(spark: SparkSession, folder: str) -> DataFrame:
    """List the polled articles that were at most one poll interval old."""
    recent = polls.get_recent_articles(
        read_repartitioned(spark, folder, "poll_snapshots")
    )
    return recent.select("poll_id", "doc_index", "_id", "pub_date", "polled_at")


def json_encode(spark: SparkSession, folder: str) -> DataFrame:
    """Serialize each article as a JSON message payload."""
    df = read_repartitioned(spark, folder, "articles")
    return df.select("_id", wire.encode_article().alias("value"))


def payload_decode(spark: SparkSession, folder: str) -> DataFrame:
    """Decode each message's binary payload to a string."""
    messages = read_table(spark, folder, "topic_messages")
    return messages.select(
        *_MESSAGE_KEY, wire.decode_payload(F.col("value")).alias("text")
    )


def json_parse(spark: SparkSession, folder: str) -> DataFrame:
    """Parse each message against the article schema and report its parse status."""
    parsed = parsing.parse_messages(read_repartitioned(spark, folder, "topic_messages"))
    return parsed.select(*_MESSAGE_KEY, "status", "_id", "pub_date_text", "pub_date")


def article_flatten(spark: SparkSession, folder: str) -> DataFrame:
    """Flatten the article in each parseable message into top-level columns."""
    messages = read_repartitioned(spark, folder, "topic_messages")
    df = articles.with_flat_fields(
        parsing.extract_message_articles(messages, parsing.ALL_FIELDS)
    )
    return df.select(*_MESSAGE_KEY, *articles.FLAT_FIELDS)


def article_project(spark: SparkSession, folder: str) -> DataFrame:
    """Select the six fields used for scoring."""
    df = articles.with_flat_fields(read_table(spark, folder, "articles"))
    return df.select("_id", *TEXT_FIELDS, "keyword_values", "pub_date")


def headline_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Return each row's main headline."""
    return article_project(spark, folder).select("_id", "head_main")


def keyword_value(spark: SparkSession, folder: str) -> DataFrame:
    """Return each row's keyword values."""
    return article_project(spark, folder).select("_id", "keyword_values")


def event_time_seconds(spark: SparkSession, folder: str) -> DataFrame:
    """Return each row's streaming event time: `pub_date` truncated to seconds."""
    df = read_table(spark, folder, "articles")
    return df.select(
        "_id", "pub_date", times.truncate_to_seconds("pub_date").alias("timestamp")
    )


def keyword_explode(spark: SparkSession, folder: str) -> DataFrame:
    """Explode each article row into one row per keyword."""
    df = articles.explode_keywords(read_table(spark, folder, "articles"))
    return df.select(*_PAIR_KEY, "keyword_value")


def text_assemble(spark: SparkSession, folder: str) -> DataFrame:
    """Build the lowercase text used to match terms for each article-keyword pair."""
    return pairs.build_pair_texts(read_repartitioned(spark, folder, "articles")).select(
        *_PAIR_KEY, "text"
    )


def tokenize_whitespace(spark: SparkSession, folder: str) -> DataFrame:
    """Tokenize each article-keyword pair's text on whitespace."""
    tokens = text.whitespace_tokens("text").alias("tokens")
    return text_assemble(spark, folder).select(*_PAIR_KEY, tokens)


def stopword_remove(spark: SparkSession, folder: str) -> DataFrame:
    """Return each pair's scorer input, with empty tokens and stop words removed."""
    return pairs.score_pairs(read_repartitioned(spark, folder, "articles")).select(
        *_PAIR_KEY, "cleaned"
    )


def tokenize_and_remove_stopwords(spark: SparkSession, folder: str) -> DataFrame:
    """Tokenize each row's text on whitespace and return the tokens with and without stop words."""
    df = articles.with_flat_fields(read_repartitioned(spark, folder, "articles"))
    tokenized = df.select(
        "_id", text.whitespace_tokens(articles.article_text()).alias("tokens")
    )
    return tokenized.withColumn("cleaned", text.remove_stop_words("tokens"))


def tokenize_regex(
    spark: SparkSession, folder: str, delimiter: str = text.NON_WORD
) -> DataFrame:
    """Tokenize each row's text on a regex delimiter to strip punctuation from words."""
    df = articles.with_flat_fields(read_repartitioned(spark, folder, "articles"))
    return df.select(
        "_id", text.regex_tokens(articles.article_text(), delimiter).alias("tokens")
    )


def term_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Return the fraction of topic terms found in each article-keyword pair's tokens."""
    return explain_scores(read_repartitioned(spark, folder, "articles")).select(
        *_PAIR_KEY, "coverage"
    )


def article_regroup(spark: SparkSession, folder: str) -> DataFrame:
    """Count article-keyword pairs per article version."""
    return compute_version_scores(read_table(spark, folder, "articles")).drop(
        "relativity"
    )


def keyword_collect(spark: SparkSession, folder: str) -> DataFrame:
    """Collect each article version's keywords across all of its duplicate rows."""
    return score_articles(read_table(spark, folder, "articles")).select(
        *VERSION_KEY, "keywords"
    )


def relevance_mean(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each article version's score as the rounded mean of its pair scores."""
    return compute_version_scores(read_repartitioned(spark, folder, "articles")).select(
        *VERSION_KEY, "relativity"
    )
