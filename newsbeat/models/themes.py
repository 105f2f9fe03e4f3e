"""Discover themes in the archive with unsupervised clustering.

Themes are the spherical k-means centroids of TF-IDF vectors (Dhillon and Modha, 2001); on texts as
short as news abstracts they are much more coherent than LDA topics. Each article is then modelled
as the mixture of themes that best explains its words.

Feature hashing covers every word without collecting a vocabulary to the driver. The top words of a
theme are computed by aggregating over its articles.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import ElementwiseProduct, HashingTF
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsbeat.models.examples import text_words
from newsbeat.operators.articles import get_latest_versions
from newsbeat.operators.distribution import lookup, top_per_group
from newsbeat.schemas import DOUBLE, INT, STRING, STRINGS, record
from newsbeat.workspace import literal_table, release, stage

THEME_SHARE = record(_id=STRING, theme=INT, share=DOUBLE)

_EM_ITERATIONS = 10

# Rare words are down-weighted: a word found in this many other articles gets half its weight.
_HALF_WEIGHT_COUNT = 10

# EM holds one value per word and theme in memory, so limit the number of documents per batch.
_DOCUMENTS_PER_BATCH = 500


def discover_themes(
    articles: DataFrame,
    n_themes: int = 30,
    words_per_theme: int = 10,
    dimensions: int = 1 << 15,
    iterations: int = 15,
    seed: int = 0,
) -> DataFrame:
    """Return each article's themes, with their `share` of the article and their top words.

    A theme is included if its share is at least the uniform share, so every article has one. The
    model size is `n_themes` by `dimensions`, independent of archive and vocabulary size.
    """
    texts = get_latest_versions(articles).select("_id", text_words().alias("words"))
    documents = _with_features(stage(texts), dimensions)
    # Cosine distance is undefined for zero vectors.
    nonzero = documents.filter(F.array_max(F.unwrap_udt("features")["values"]) > 0)
    if nonzero.isEmpty():
        return literal_table(
            articles.sparkSession, [], record(THEME_SHARE, theme_words=STRINGS)
        )

    kmeans = KMeans(k=n_themes, distanceMeasure="cosine", maxIter=iterations, seed=seed)
    mixtures = stage(
        _estimate_theme_shares(
            documents, np.array(kmeans.fit(nonzero).clusterCenters())
        )
    )
    theme_words = stage(_top_theme_words(documents, mixtures, words_per_theme))
    release(documents)
    article_themes = mixtures.join(F.broadcast(theme_words), "theme", "left")
    return article_themes.select(*THEME_SHARE.names, "theme_words")


def _with_features(texts: DataFrame, dimensions: int) -> DataFrame:
    """Add hashed TF-IDF `features`, down-weighting both very common and very rare words."""
    hasher = HashingTF(
        inputCol="words", outputCol="present", numFeatures=dimensions, binary=True
    )
    hashed = hasher.transform(texts)
    buckets = hashed.select(F.explode(F.unwrap_udt("present")["indices"]).alias("slot"))
    counts = buckets.groupBy("slot").count().toArrow()
    doc_freq = np.bincount(
        counts["slot"].to_numpy(), counts["count"].to_numpy(), dimensions
    )
    n_others = np.maximum(doc_freq - 1, 0)
    weights = (
        np.log((texts.count() + 1) / (doc_freq + 1)) ** 2
        * n_others
        / (n_others + _HALF_WEIGHT_COUNT)
    )
    scaler = ElementwiseProduct(
        scalingVec=weights, inputCol="present", outputCol="features"
    )
    documents = stage(scaler.transform(hashed).drop("present"))
    release(texts)
    return documents


def _estimate_theme_shares(documents: DataFrame, centroids: np.ndarray) -> DataFrame:
    """Estimate each document's theme shares by expectation maximisation (EM).

    A document with no words gets a uniform mixture.
    """
    n_themes = len(centroids)
    n_iterations = _EM_ITERATIONS
    size = _DOCUMENTS_PER_BATCH
    word_probs = (centroids / centroids.sum(axis=1, keepdims=True)).T.astype(
        np.float32
    ) + 1e-9

    def estimate_shares(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            source.slice(i, size)
            for source in batches
            for i in range(0, len(source), size)
        )
        for batch in chunks:
            doc_indices = pc.list_parent_indices(batch["indices"]).to_numpy()
            rows, starts = np.unique(doc_indices, return_index=True)
            likelihood = word_probs[pc.list_flatten(batch["indices"]).to_numpy()]
            weights = (
                pc.list_flatten(batch["values"]).to_numpy().astype(np.float32)[:, None]
                + 1e-9
            )
            shares = np.full((len(batch), n_themes), 1 / n_themes, np.float32)
            for _ in range(n_iterations if len(rows) else 0):
                posterior = likelihood * shares[doc_indices]
                posterior *= weights / posterior.sum(axis=1, keepdims=True)
                shares[rows] = np.add.reduceat(posterior, starts) / np.add.reduceat(
                    weights, starts
                )
            mask = shares >= np.minimum(1 / n_themes, shares.max(axis=1, keepdims=True))
            row, theme = np.nonzero(mask)
            columns = [
                batch["_id"].take(row),
                theme.astype(np.int32),
                shares[mask].astype(float),
            ]
            yield pa.record_batch(columns, ["_id", "theme", "share"])

    vector = F.unwrap_udt("features")
    sparse = documents.select(
        "_id", *(vector[name].alias(name) for name in ("indices", "values"))
    )
    return sparse.mapInArrow(estimate_shares, THEME_SHARE)


def _top_theme_words(
    documents: DataFrame, mixtures: DataFrame, n_words: int
) -> DataFrame:
    """Return the words that contribute most to each theme's KL divergence from the archive."""
    shares = documents.select("_id", F.array_distinct("words").alias("words")).join(
        mixtures, "_id"
    )
    weights = stage(
        shares.selectExpr("theme", "try_divide(share, size(words)) AS share", "words")
        .selectExpr("theme", "share", "explode(words) AS word")
        .groupBy("theme", "word")
        .agg(F.sum("share").alias("weight"))
    )
    word_totals = weights.groupBy("word").agg(F.sum("weight").alias("of_word"))
    theme_totals = weights.groupBy("theme").agg(F.sum("weight").alias("of_theme"))
    total_weight = weights.agg(F.sum("weight")).first()[0]
    scored = lookup(weights, word_totals, ["word"]).join(
        F.broadcast(theme_totals), "theme"
    )
    divergence = F.col("weight") * F.log(
        F.expr("weight / of_word / of_theme") * total_weight
    )
    top_words = top_per_group(
        scored, ["theme"], [F.desc(F.round(divergence, 6)), "word"], n_words
    )
    sorted_words = F.sort_array(F.collect_list(F.struct("place", "word")))["word"]
    return top_words.groupBy("theme").agg(sorted_words.alias("theme_words"))
