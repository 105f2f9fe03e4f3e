"""Reports on coverage, data quality, the term list and the keyword graph."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from newsbeat.analytics import coverage, evaluation, quality, sketches, vocabulary
from newsbeat.graphs.affinity import topic_affinity
from newsbeat.graphs.communities import cluster_keywords
from newsbeat.graphs.cooccurrence import keyword_lift
from newsbeat.graphs.related import related_articles
from newsbeat.graphs.stories import thread_articles
from newsbeat.sources.folders import save_snapshot
from newsbeat.sources.tables import read_repartitioned, read_table
from newsbeat.workspace import new_folder


def top_articles_per_day(spark: SparkSession, folder: str) -> DataFrame:
    """List each day's five most relevant articles."""
    return coverage.daily_digest(read_repartitioned(spark, folder, "articles"))


def daily_relevance_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Report daily topic coverage with a seven-day trend."""
    return coverage.daily_trend(read_repartitioned(spark, folder, "articles"))


def section_month_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise topic coverage by section and month, with totals."""
    return coverage.section_rollup(read_repartitioned(spark, folder, "articles"))


def keyword_relevance_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Report each keyword's frequency, usage dates and article relevance."""
    return coverage.keyword_profiles(read_repartitioned(spark, folder, "articles"))


def trending_keywords(spark: SparkSession, folder: str) -> DataFrame:
    """List each week's ten fastest-rising keywords."""
    return coverage.rising_keywords(read_table(spark, folder, "articles"))


def source_completeness(spark: SparkSession, folder: str) -> DataFrame:
    """Count incomplete and duplicate rows by publisher and material type."""
    return quality.completeness_report(read_table(spark, folder, "articles"))


def approx_distinct_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Store sketches per section and month, and estimate distinct article and keyword counts."""
    monthly = sketches.monthly_sketches(read_table(spark, folder, "articles"))
    return sketches.estimate_distinct(
        save_snapshot(monthly, new_folder(spark, "sketches"))
    )


def term_hit_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    """Report each term's matches by field, and how often punctuation prevents a match."""
    return vocabulary.term_locations(read_repartitioned(spark, folder, "articles"))


def related_term_suggestions(spark: SparkSession, folder: str) -> DataFrame:
    """Suggest the 50 most distinctive words in articles that already match the topic."""
    return vocabulary.find_distinctive_words(
        read_repartitioned(spark, folder, "articles")
    )


def term_list_bootstrap(spark: SparkSession, folder: str) -> DataFrame:
    """Iteratively expand the term list using the articles it matches."""
    return vocabulary.expand_topic_terms(read_repartitioned(spark, folder, "articles"))


def approx_frequent_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Find each month's most frequent tokens, as candidates for terms or stop words."""
    return vocabulary.frequent_tokens(read_repartitioned(spark, folder, "articles"))


def threshold_precision_recall(spark: SparkSession, folder: str) -> DataFrame:
    """Compute precision and recall at each threshold to guide threshold selection."""
    labels = read_table(spark, folder, "relevance_labels")
    return evaluation.threshold_curve(
        read_repartitioned(spark, folder, "articles"), labels
    )


def review_sample(
    spark: SparkSession, folder: str, size: int = 40, seed: int = 0
) -> DataFrame:
    """Draw a reproducible sample of unlabelled articles, stratified by score band."""
    articles = read_repartitioned(spark, folder, "articles")
    labels = read_table(spark, folder, "relevance_labels")
    return evaluation.sample_for_labelling(articles, labels, size=size, seed=seed)


def term_weight_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Fit term weights to the relevance labels."""
    labels = read_table(spark, folder, "relevance_labels")
    return evaluation.fit_term_weights(
        read_repartitioned(spark, folder, "articles"), labels
    )


def keyword_cooccurrence(spark: SparkSession, folder: str) -> DataFrame:
    """Find co-occurring keywords and compute their lift."""
    return keyword_lift(read_table(spark, folder, "articles"))


def topic_keyword_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Propagate relevance from the topic's seed keywords through the co-occurrence graph."""
    return topic_affinity(read_table(spark, folder, "articles"))


def keyword_communities(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster co-occurring keywords into communities (news beats)."""
    return cluster_keywords(read_table(spark, folder, "articles"))


def story_threads(spark: SparkSession, folder: str) -> DataFrame:
    """Link articles about the same people or organisations into story threads."""
    return thread_articles(read_table(spark, folder, "articles"))


def approx_related_articles(spark: SparkSession, folder: str) -> DataFrame:
    """Recommend up to five related articles per article, based on shared keywords."""
    return related_articles(read_table(spark, folder, "articles"))
