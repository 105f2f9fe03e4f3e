"""Topic coverage reports by day, section and keyword."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from newsbeat.functions.scoring import score_summary
from newsbeat.functions.times import utc_date, utc_month, utc_week
from newsbeat.operators.articles import article_tags, filter_with_id, with_flat_fields
from newsbeat.operators.distribution import greatest_per_key, lookup, top_per_group
from newsbeat.operators.relevance import (
    get_best_scores,
    filter_relevant,
    row_score,
    score_rows,
)
from newsbeat.topic import DEFAULT_TOPIC, RELEVANCE_THRESHOLD, Topic
from newsbeat.workspace import stage


def daily_digest(
    articles: DataFrame, topic: Topic = DEFAULT_TOPIC, top_n: int = 5
) -> DataFrame:
    """Return each day's top articles scoring above 0, with ties ordered by `pub_date`, then id."""
    candidates = _score_with_pub_day(articles, topic).filter("relativity > 0")
    ranked = top_per_group(
        candidates, ["pub_day"], [F.desc("relativity"), "pub_date", "_id"], top_n
    )
    return ranked.select("pub_day", "place", "_id", "pub_date", "relativity")


def daily_trend(
    articles: DataFrame,
    topic: Topic = DEFAULT_TOPIC,
    min_relevance: float = RELEVANCE_THRESHOLD,
) -> DataFrame:
    """Compute daily score summaries and the trailing 7-day share of relevant articles."""
    daily = (
        _score_with_pub_day(articles, topic)
        .groupBy("pub_day")
        .agg(*score_summary(min_relevance))
    )
    # Explode each day into the seven trailing periods it falls in to avoid an unpartitioned window.
    exploded = daily.withColumn("age", F.explode(F.lit(list(range(7)))))
    same_day_aggs = [
        F.max(F.when(F.col("age") == 0, F.col(name))).alias(name)
        for name in ("articles", "relevant", "mean_score")
    ]
    return (
        exploded.groupBy(F.date_add("pub_day", "age").alias("pub_day"))
        .agg(*same_day_aggs, (F.sum("relevant") / F.sum("articles")).alias("share_7d"))
        .filter("articles IS NOT NULL")
    )


def _score_with_pub_day(articles: DataFrame, topic: Topic) -> DataFrame:
    dated = get_best_scores(articles, topic).filter("pub_date IS NOT NULL")
    return dated.withColumn("pub_day", utc_date("pub_date"))


def section_rollup(
    articles: DataFrame,
    topic: Topic = DEFAULT_TOPIC,
    min_relevance: float = RELEVANCE_THRESHOLD,
) -> DataFrame:
    """Roll up each article's latest score into summaries at month, section and total `grain`."""
    order_by = ["pub_date", "relativity", "section_name"]
    scored = score_rows(filter_with_id(articles), topic).filter(
        "relativity IS NOT NULL"
    )
    grain = F.get(F.lit(["month", "section", "total"]), F.bit_count(F.grouping_id()))
    return (
        greatest_per_key(scored.select("_id", *order_by), ["_id"], order_by)
        .withColumn("pub_month", utc_month("pub_date"))
        .rollup("section_name", "pub_month")
        .agg(grain.alias("grain"), *score_summary(min_relevance))
        .select(
            "grain", "section_name", "pub_month", "articles", "relevant", "mean_score"
        )
    )


def keyword_profiles(
    articles: DataFrame,
    topic: Topic = DEFAULT_TOPIC,
    min_relevance: float = RELEVANCE_THRESHOLD,
) -> DataFrame:
    """Compute the score summary and publication date range of each keyword's articles."""
    aggs = F.min("pub_date").alias("pub_date"), F.max("relativity").alias("relativity")
    scored = with_flat_fields(articles).withColumn("relativity", row_score(topic))
    return (
        filter_relevant(_explode_keywords_with_aggs(scored, *aggs), topic.threshold)
        .groupBy("keyword")
        .agg(
            *score_summary(min_relevance),
            F.min("pub_date").alias("first_date"),
            F.max("pub_date").alias("last_date"),
        )
    )


def rising_keywords(
    articles: DataFrame, top_n: int = 10, prior_weeks: int = 4, min_articles: int = 2
) -> DataFrame:
    """Return each week's top keywords by `growth` relative to the preceding weeks.

    Growth is the week's article count / (prior weekly mean + 1). The add-one smoothing avoids
    division by zero when a keyword first appears.
    """
    first_week = utc_week(F.min("pub_date")).alias("week_start")
    weekly = (
        _explode_keywords_with_aggs(with_flat_fields(articles), first_week)
        .filter("week_start IS NOT NULL")
        .groupBy("keyword", "week_start")
        .agg(F.count("*").alias("articles"))
    )
    # Each window partition has one row per week, regardless of the keyword's article count.
    keyword_window = Window.partitionBy("keyword").orderBy(F.unix_date("week_start"))
    prior_count = F.sum("articles").over(
        keyword_window.rangeBetween(-7 * prior_weeks, -1)
    )
    growth = prior_weeks * F.col("articles") / (F.col("prior_articles") + prior_weeks)
    candidates = (
        weekly.withColumn("prior_articles", F.coalesce(prior_count, F.lit(0)))
        .filter(F.col("articles") >= min_articles)
        .withColumn("growth", growth)
    )
    order_by = [F.desc("growth"), F.desc("articles"), "keyword"]
    return top_per_group(candidates, ["week_start"], order_by, top_n).select(
        "week_start", "place", "keyword", "articles", "prior_articles", "growth"
    )


def _explode_keywords_with_aggs(df: DataFrame, *aggs: Column) -> DataFrame:
    """Return each article's distinct keywords, joined with `aggs` computed over all its rows."""
    n_tags = F.sum(F.array_size("keyword_values")).alias("n_tags")
    article_stats = stage(filter_with_id(df).groupBy("_id").agg(n_tags, *aggs))
    return lookup(article_tags(df), article_stats, ["_id"], rows_per_key="n_tags")
