"""Score typed articles for relevance to a topic."""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsbeat.functions.binding import bind
from newsbeat.functions.scoring import (
    relevance,
    rounded_score,
    count_term_hits,
    find_topic_terms,
)
from newsbeat.functions.times import truncate_to_seconds
from newsbeat.operators.articles import (
    TEXT_FIELDS,
    VERSION_KEY,
    article_text,
    filter_with_id,
    explode_keywords,
    filter_scorable,
    with_flat_fields,
)
from newsbeat.operators.distribution import find_hot_keys, with_column_no_pushdown
from newsbeat.topic import DEFAULT_TOPIC, Topic

# Versions with more duplicates than this are pre-aggregated into counts before `collect_list`.
MOST_COPIES_GATHERED = 1000

# Drop nulls from each keyword list, sort the lists, repeat each `copies` times, and flatten.
_MERGED_KEYWORDS_SQL = """
    flatten(transform(
        sort_array(transform(listings, l -> struct(array_compact(l.values) AS values, l.copies))),
        l -> flatten(array_repeat(l.values, int(l.copies)))
    ))
"""


def score_articles(
    articles: DataFrame, topic: Topic = DEFAULT_TOPIC, much_copied: Collection[int] = ()
) -> DataFrame:
    """Return one scored row per article version that meets the topic's threshold.

    Duplicates of a version are merged and their keyword lists concatenated. This is lazy and
    builds a plan with one shuffle. For streaming input, set a watermark on `pub_date` first.

    `much_copied` takes keys from `find_hot_version_keys`; these versions are pre-aggregated before
    merging. For input that is expensive to scan twice, such as JSON, use `count_duplicates` and
    `merge_duplicates` directly.
    """
    df = filter_scorable(articles).select(*VERSION_KEY, "keyword_values")
    counts = df.withColumn("copies", F.lit(1))
    if much_copied:
        is_hot = _version_hash().isin(list(much_copied))
        counts = counts.filter(~is_hot).unionByName(count_duplicates(df.filter(is_hot)))
    return merge_duplicates(counts, topic)


def find_hot_version_keys(articles: DataFrame) -> list[int]:
    """Return the keys of heavily duplicated versions. Runs a job that reads only IDs and dates."""
    key_counts = articles.groupBy(_version_hash().alias("key")).count()
    return [row.key for row in find_hot_keys(key_counts, MOST_COPIES_GATHERED)]


def _version_hash() -> Column:
    return F.xxhash64("_id", "pub_date")


def compute_version_scores(
    articles: DataFrame, topic: Topic = DEFAULT_TOPIC
) -> DataFrame:
    """Compute each version's score and `n_keywords` across duplicates, without collecting keywords.

    Only partial sums are shuffled, so heavily duplicated versions need no skew handling.
    """
    hits = bind(
        find_topic_terms(article_text(), topic),
        lambda text_terms: count_term_hits(text_terms, "keyword_values", topic),
    )
    n_keywords = F.sum(F.size("keyword_values"))
    score = rounded_score(F.sum(hits), n_keywords, len(topic.terms))
    versions = filter_scorable(articles).groupBy(
        *VERSION_KEY, truncate_to_seconds("pub_date").alias("timestamp")
    )
    return versions.agg(n_keywords.alias("n_keywords"), score.alias("relativity"))


def count_duplicates(df: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Deduplicate scorable rows by version and keywords, recording the row count in `copies`.

    Partial aggregation runs before the shuffle, so even an article sent a billion times costs
    only one row per task, and one row of streaming state.
    """
    return df.groupBy(*within, *VERSION_KEY, "keyword_values").agg(
        F.count("*").alias("copies")
    )


def merge_duplicates(
    counts: DataFrame, topic: Topic = DEFAULT_TOPIC, within: Sequence[str] = ()
) -> DataFrame:
    """Merge each version's keyword lists, weighted by their `copies`, and score the version."""
    versions = counts.groupBy(*within, *VERSION_KEY).agg(
        F.sum(F.size("keyword_values") * F.col("copies")).alias("n_keywords"),
        F.expr("collect_list(struct(keyword_values AS values, copies)) AS listings"),
    )

    def count_total_hits(text_terms: Column) -> Column:
        def add_hits(acc: Column, entry: Column) -> Column:
            return acc + entry["copies"] * count_term_hits(
                text_terms, entry["values"], topic
            )

        return F.aggregate("listings", F.lit(0).cast("long"), add_hits)

    hits = bind(find_topic_terms(article_text(), topic), count_total_hits)
    scored = versions.select(
        *within,
        *VERSION_KEY,
        truncate_to_seconds("pub_date").alias("timestamp"),
        F.expr(_MERGED_KEYWORDS_SQL).alias("keywords"),
        rounded_score(hits, F.col("n_keywords"), len(topic.terms)).alias("relativity"),
    )
    # Filtering recomputes the score, so skip it when every row would pass.
    return filter_relevant(scored, topic.threshold) if topic.threshold > 0 else scored


def filter_relevant(scored: DataFrame, threshold: float) -> DataFrame:
    """Keep rows whose rounded score is at least `threshold`."""
    return scored.filter(F.col("relativity") >= threshold)


def row_score(topic: Topic = DEFAULT_TOPIC) -> Column:
    """Return the relevance score of a flattened row, or null if it has no keywords."""
    return relevance(article_text(), "keyword_values", topic)


def score_rows(articles: DataFrame, topic: Topic = DEFAULT_TOPIC) -> DataFrame:
    """Add the flattened fields and a per-row `relativity` score, null for rows without keywords.

    Rows are not merged, filtered or shuffled, so this suits streams and tables without duplicates.
    """
    return with_column_no_pushdown(
        with_flat_fields(articles), "relativity", row_score(topic)
    )


def get_best_scores(articles: DataFrame, topic: Topic = DEFAULT_TOPIC) -> DataFrame:
    """Return the highest score and earliest `pub_date` of each `_id` that meets the threshold."""
    best_scores = (
        score_rows(filter_with_id(articles), topic)
        .groupBy("_id")
        .agg(
            F.min("pub_date").alias("pub_date"), F.max("relativity").alias("relativity")
        )
    )
    return filter_relevant(best_scores, topic.threshold)


def terms_mentioned(topic: Topic = DEFAULT_TOPIC) -> Column:
    """Return the topic terms found in a flattened row's text or any of its keywords."""
    return find_topic_terms(F.concat_ws(" ", *TEXT_FIELDS, "keyword_values"), topic)


def explain_scores(articles: DataFrame, topic: Topic = DEFAULT_TOPIC) -> DataFrame:
    """Return one row per (article row, keyword) pair, with its matched terms and coverage."""
    df = filter_scorable(articles).withColumn(
        "in_text", find_topic_terms(article_text(), topic)
    )
    pair_terms = F.concat("in_text", find_topic_terms("keyword_value", topic))
    pairs = explode_keywords(df).select(
        "_id",
        "head_main",
        "keyword_index",
        "keyword_value",
        F.array_intersect(F.lit(list(topic.terms)), pair_terms).alias("matched_terms"),
    )
    return pairs.withColumn("coverage", F.size("matched_terms") / len(topic.terms))
