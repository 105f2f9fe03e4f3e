"""Distinct words per article, aggregated across all of its rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsbeat.functions.text import NON_WORD, regex_tokens
from newsbeat.operators.articles import article_text, filter_with_id, with_flat_fields
from newsbeat.operators.distribution import lookup
from newsbeat.workspace import stage

# Maximum number of rows per article whose text is aggregated into a single row.
MAX_COLLECTED_ROWS = 100


class WordSets:
    """Each article's distinct words without punctuation, tokenized once and staged.

    Words are normally stored as one array per article, so per-article queries need no shuffle.
    Skewed articles, with more than `max_rows` rows, are instead stored as one row per word and
    distributed across partitions.
    """

    def __init__(self, articles: DataFrame, max_rows: int = MAX_COLLECTED_ROWS):
        texts = with_flat_fields(filter_with_id(articles)).select(
            "_id", article_text().alias("text")
        )
        row_counts = texts.groupBy("_id").agg(F.count("*").alias("n_rows"))
        self.n_articles, largest_row_count = row_counts.agg(
            F.count("*"), F.max("n_rows")
        ).first()
        words = F.array_distinct(regex_tokens("text", NON_WORD))

        self._scattered = None
        if self.n_articles and largest_row_count > max_rows:
            skewed_ids = stage(row_counts.filter(F.col("n_rows") > max_rows))
            skewed_texts = lookup(texts, skewed_ids, ["_id"], "left_semi", "n_rows")
            skewed_words = skewed_texts.select("_id", F.explode(words).alias("word"))
            self._scattered = stage(skewed_words.distinct())
            texts = lookup(texts, skewed_ids, ["_id"], "left_anti", "n_rows")
        merged_texts = texts.groupBy("_id").agg(
            F.concat_ws(" ", F.collect_set("text")).alias("text")
        )
        self._gathered = stage(merged_texts.select(words.alias("words")))

    def all_words(self) -> DataFrame:
        """Return one row per article and `word`."""
        words = self._gathered.select(F.explode("words").alias("word"))
        return (
            words
            if self._scattered is None
            else words.union(self._scattered.select("word"))
        )

    def words_of_articles_with(self, terms: Sequence[str], min_terms: int) -> DataFrame:
        """Return one row per `word` of each article containing at least `min_terms` of `terms`."""
        words = self._gathered_with(terms, min_terms).select(
            F.explode("words").alias("word")
        )
        if self._scattered is None:
            return words
        matched_ids = self._scattered_with(terms, min_terms)
        return words.union(
            lookup(self._scattered, matched_ids, ["_id"], "left_semi").select("word")
        )

    def count_articles_with(self, terms: Sequence[str], min_terms: int) -> int:
        """Count the articles containing at least `min_terms` of `terms`."""
        n_skewed = (
            0
            if self._scattered is None
            else self._scattered_with(terms, min_terms).count()
        )
        return n_skewed + self._gathered_with(terms, min_terms).count()

    def _gathered_with(self, terms: Sequence[str], min_terms: int) -> DataFrame:
        match_count = F.size(F.array_intersect("words", F.lit(list(terms))))
        return self._gathered.filter(match_count >= min_terms)

    def _scattered_with(self, terms: Sequence[str], min_terms: int) -> DataFrame:
        match_counts = (
            self._scattered.filter(F.col("word").isin(*terms)).groupBy("_id").count()
        )
        return match_counts.filter(F.col("count") >= min_terms).select("_id")
