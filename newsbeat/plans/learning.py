"""Jobs that train models on the archive and run inference."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from newsbeat.models import embeddings, relevance, tagging, themes
from newsbeat.sources.tables import read_table
from newsbeat.streaming.replay import Backlog
from newsbeat.streaming.runs import read_output
from newsbeat.workspace import new_folder

TRAINING_CUTOFF = datetime(2022, 3, 1, tzinfo=timezone.utc)


def relevance_classifier(
    spark: SparkSession, folder: str, cutoff: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Train a relevance classifier on labelled articles before `cutoff` and score newer ones."""
    articles = read_table(spark, folder, "articles")
    labels = read_table(spark, folder, "relevance_labels")
    return relevance.classify_newer_articles(
        articles, labels, cutoff, new_folder(spark, "model")
    )


def stream_model_scoring(spark: SparkSession, folder: str) -> DataFrame:
    """Train and save a relevance classifier on all labels, then score the message stream."""
    backlog = Backlog(spark)
    model_path = backlog.path("model")
    scores_path = backlog.path("scores")
    articles = read_table(spark, folder, "articles")
    labels = read_table(spark, folder, "relevance_labels")
    relevance.fit_relevance(
        relevance.build_labelled_examples(articles, labels), model_path
    )
    messages = backlog.table(folder, "topic_messages")
    backlog.play(
        lambda run: relevance.start_model_scoring(
            messages, model_path, scores_path, run
        )
    )
    return read_output(spark, scores_path, relevance.SCORED_MESSAGE)


def section_classifier(
    spark: SparkSession, folder: str, cutoff: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Predict the section for newer articles and for those with no section."""
    articles = read_table(spark, folder, "articles")
    return tagging.predict_sections(articles, cutoff, new_folder(spark, "model"))


def keyword_suggestion(
    spark: SparkSession, folder: str, cutoff: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Suggest three keywords for newer articles and for those with no keywords."""
    articles = read_table(spark, folder, "articles")
    return tagging.suggest_keywords(articles, cutoff, new_folder(spark, "model"))


def topic_discovery(spark: SparkSession, folder: str) -> DataFrame:
    """Fit a topic model and return each article's topic distribution and each topic's top words."""
    return themes.discover_themes(read_table(spark, folder, "articles"))


def term_embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Suggest synonyms for each watchlist term from its nearest neighbours in embedding space."""
    vectors = embeddings.train_word_vectors(read_table(spark, folder, "articles"))
    return embeddings.find_nearest_words(
        vectors, read_table(spark, folder, "watchlists")
    )
