"""Topic vocabulary analytics: term occurrences, term expansion and token frequencies."""

from __future__ import annotations

from dataclasses import replace
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsbeat.functions.scoring import find_topic_terms
from newsbeat.functions.text import NON_WORD, is_stop_word, regex_tokens
from newsbeat.functions.times import utc_month
from newsbeat.operators.articles import article_text, filter_with_id, with_flat_fields
from newsbeat.operators.word_sets import WordSets
from newsbeat.schemas import INT, LONG, STRING, record
from newsbeat.topic import DEFAULT_TOPIC, Topic
from newsbeat.workspace import literal_table, stage

ADDED_WORD_SCHEMA = record(
    word=STRING, round_no=INT, found_articles=LONG, all_articles=LONG
)


def term_locations(articles: DataFrame, topic: Topic = DEFAULT_TOPIC) -> DataFrame:
    """Count, per term and field, the articles where it is `matched` or `hidden` by punctuation."""
    fields = {
        "abstract": F.col("abstract"),
        "lead_paragraph": F.col("lead_paragraph"),
        "headline": F.col("head_main"),
        "keywords": F.concat_ws(" ", "keyword_values"),
    }
    texts = (
        with_flat_fields(filter_with_id(articles))
        .select("_id", *(text.alias(name) for name, text in fields.items()))
        .unpivot("_id", list(fields), "field", "text")
        .withColumn("as_token", find_topic_terms("text", topic))
    )
    word_matches = find_topic_terms("text", replace(topic, delimiter=NON_WORD))
    counts = (
        texts.withColumn("term", F.explode(F.array_union("as_token", word_matches)))
        .groupBy("term", "field", "_id")
        .agg(F.expr("bool_or(array_contains(as_token, term)) AS is_match"))
        .groupBy("term", "field")
        .agg(
            F.expr("count_if(is_match) AS matched"),
            F.expr("count_if(NOT is_match) AS hidden"),
        )
    )
    term_field_pairs = literal_table(
        articles.sparkSession,
        product(topic.terms, fields),
        record(term=STRING, field=STRING),
    )
    return term_field_pairs.join(counts, ["term", "field"], "left").fillna(0)


def find_distinctive_words(
    articles: DataFrame,
    topic: Topic = DEFAULT_TOPIC,
    top_n: int = 50,
    min_terms: int = 2,
    min_articles: int = 3,
) -> DataFrame:
    """Rank words by their share of on-topic articles minus their share of off-topic articles.

    An article is on topic if its text contains at least `min_terms` terms.
    """
    word_sets = WordSets(articles)
    n_on_topic = word_sets.count_articles_with(topic.terms, min_terms)
    n_off_topic = max(word_sets.n_articles - n_on_topic, 1)
    on_topic_words = word_sets.words_of_articles_with(topic.terms, min_terms)
    on_topic_counts = _count_words(on_topic_words, "on_topic", min_articles)
    # Rank by the integer numerator over a common denominator, so equal gaps tie exactly.
    gap_numerator = F.expr(f"""cast(on_topic AS decimal(19, 0)) * {n_off_topic}
            - cast(off_topic AS decimal(19, 0)) * {n_on_topic}""")
    top_words = (
        on_topic_counts.filter(~F.col("word").isin(*topic.terms))
        .join(_count_words(word_sets.all_words(), "all_articles", min_articles), "word")
        .withColumn("off_topic", F.col("all_articles") - F.col("on_topic"))
        .select((-gap_numerator).alias("shortfall"), "word", "on_topic", "off_topic")
        .orderBy("shortfall", "word")
        .limit(top_n)
    )
    ranking = top_words.agg(
        F.sort_array(F.collect_list(F.struct("*"))).alias("ranking")
    )
    return ranking.select(F.posexplode("ranking")).select(
        (F.col("pos") + 1).alias("place"),
        "col.word",
        "col.on_topic",
        "col.off_topic",
        (
            F.col("col.on_topic") / max(n_on_topic, 1)
            - F.col("col.off_topic") / n_off_topic
        ).alias("gap"),
    )


def expand_topic_terms(
    articles: DataFrame,
    topic: Topic = DEFAULT_TOPIC,
    steps: int = 5,
    words_per_step: int = 5,
    min_terms: int = 2,
    min_articles: int = 3,
    min_share: float = 0.5,
) -> DataFrame:
    """Iteratively add words that occur mostly in articles matching the current terms.

    The text is tokenized once. Each step scans the staged words and collects only the newly added
    terms to the driver for use in the next step.
    """
    word_sets = WordSets(articles)
    totals = stage(_count_words(word_sets.all_words(), "all_articles", min_articles))
    terms, added_rows = list(topic.terms), []
    found_articles = F.col("found_articles")
    for step in range(1, steps + 1):
        on_topic_words = word_sets.words_of_articles_with(terms, min_terms)
        candidates = (
            _count_words(on_topic_words, "found_articles", min_articles)
            .filter(~F.col("word").isin(*terms))
            .join(totals, "word")
            .filter(found_articles >= F.col("all_articles") * min_share)
        )
        top_words = candidates.orderBy(found_articles.desc(), "word").take(
            words_per_step
        )
        if not top_words:
            break
        terms += [row.word for row in top_words]
        added_rows += [
            (row.word, step, row.found_articles, row.all_articles) for row in top_words
        ]
    return literal_table(articles.sparkSession, added_rows, ADDED_WORD_SCHEMA)


def _count_words(words: DataFrame, count_as: str, min_count: int) -> DataFrame:
    """Count rows per word, excluding stop words and words with fewer than `min_count` rows."""
    counts = words.filter(~is_stop_word(F.col("word"))).groupBy("word").count()
    return counts.filter(F.col("count") >= min_count).withColumnRenamed(
        "count", count_as
    )


def frequent_tokens(articles: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Return the cleaned tokens that account for at least `min_share` of each month's tokens.

    Map-side aggregation makes the shuffle scale with the vocabulary rather than the text. A sketch
    would save little, so `approx_count` is an exact count.
    """
    tokens = (
        with_flat_fields(articles.filter("pub_date IS NOT NULL"))
        .withColumn("pub_month", utc_month("pub_date"))
        .select("pub_month", F.explode(regex_tokens(article_text())).alias("token"))
        .filter(~is_stop_word(F.col("token")))
    )
    counts = stage(
        tokens.groupBy("pub_month", "token").agg(F.count("*").alias("approx_count"))
    )
    monthly_totals = counts.groupBy("pub_month").agg(
        F.sum("approx_count").alias("month_tokens")
    )
    # Safe to broadcast: there is one row per month, regardless of archive size.
    counts_with_totals = counts.join(F.broadcast(monthly_totals), "pub_month")
    return counts_with_totals.filter(
        F.col("approx_count") / F.col("month_tokens") >= min_share
    )
