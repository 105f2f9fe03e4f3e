"""Topic relevance classifier: naive Bayes over hashed word features, trained on verdicts.

Training sums integer counts in a single pass, so the model does not depend on row order.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.ml.classification import NaiveBayes, NaiveBayesModel
from pyspark.ml.feature import HashingTF, Normalizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from newsbeat import files
from newsbeat.analytics.evaluation import majority_labels
from newsbeat.models.examples import (
    build_article_examples,
    published_before,
    text_and_keyword_words,
)
from newsbeat.operators.articles import with_flat_fields
from newsbeat.operators.parsing import extract_message_articles
from newsbeat.schemas import DOUBLE, INT, LONG, STRING, record
from newsbeat.streaming.runs import StreamRun
from newsbeat.workspace import stage

# Feature hashing keeps the model size fixed regardless of vocabulary size.
N_FEATURES = 2**16

SCORED_MESSAGE = record(
    partition_no=INT, msg_offset=LONG, _id=STRING, probability=DOUBLE
)


def build_labelled_examples(articles: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Return one example per article with its majority `label`, which is null if unlabelled."""
    return build_article_examples(articles).join(
        majority_labels(verdicts), "_id", "left"
    )


def fit_relevance(examples: DataFrame, path: str, n_features: int = N_FEATURES) -> None:
    """Train on the labelled examples and save the model to `path`, which must not already exist.

    If either class is missing, saves a constant model that always predicts 0.5.
    """
    spark = examples.sparkSession
    if files.exists(spark, path):
        raise FileExistsError(f"a saved model is never replaced: {path}")
    labelled = _with_word_vector(examples.filter("label IS NOT NULL"), n_features)
    training = stage(
        labelled.selectExpr("word_vector AS features", "double(label) AS label")
    )
    min_label, max_label = training.agg(F.min("label"), F.max("label")).first()
    if min_label != max_label:
        NaiveBayes().fit(training).save(f"{path}/classifier")
    files.write_text_atomic(
        spark, f"{path}/kind", "constant" if min_label == max_label else "naive-bayes"
    )


def predict_relevance(df: DataFrame, path: str, keep_cols: Sequence[str]) -> DataFrame:
    """Score flattened articles (batch or streaming), returning `keep_cols` and `probability`."""
    model_type = files.read_text_file(df.sparkSession, f"{path}/kind")
    if model_type is None:
        raise FileNotFoundError(f"no complete model is saved at {path}")
    if model_type == "constant":
        return df.select(*keep_cols, F.lit(0.5).alias("probability"))
    model = NaiveBayesModel.load(f"{path}/classifier")
    # Scale to unit length, otherwise probabilities for long texts saturate at exactly 0 or 1.
    normalizer = Normalizer(inputCol="word_vector", outputCol="features")
    predictions = model.transform(
        normalizer.transform(_with_word_vector(df, model.numFeatures))
    )
    return predictions.select(
        *keep_cols, vector_to_array("probability")[1].alias("probability")
    )


def _with_word_vector(df: DataFrame, n_features: int) -> DataFrame:
    hashing_tf = HashingTF(numFeatures=n_features, binary=True)
    hashing_tf.setParams(inputCol="words", outputCol="word_vector")
    return hashing_tf.transform(df.withColumn("words", text_and_keyword_words()))


def classify_newer_articles(
    articles: DataFrame, verdicts: DataFrame, cutoff: datetime, model_path: str
) -> DataFrame:
    """Train and save a model on articles before `cutoff`, then score those on or after it."""
    examples = stage(build_labelled_examples(articles, verdicts).drop("known_section"))
    fit_relevance(examples.filter(published_before(cutoff)), model_path)
    newer_examples = examples.filter(F.col("first_published") >= cutoff)
    return predict_relevance(newer_examples, model_path, ["_id", "label"])


def start_model_scoring(
    messages: DataFrame, model_path: str, output_path: str, run: StreamRun
) -> StreamingQuery:
    """Start a stream that appends the saved model's probability for each article message."""
    articles = with_flat_fields(extract_message_articles(messages))
    scored = predict_relevance(
        articles, model_path, ["partition_no", "msg_offset", "_id"]
    )
    return run.to_folder(scored, output_path)
