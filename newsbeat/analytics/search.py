"""Archive search: BM25 ranking per watchlist and an inverted index for scoring any term list."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from newsbeat.functions.scoring import rounded_score
from newsbeat.functions.text import NON_WORD, fingerprint, is_stop_word, regex_tokens
from newsbeat.operators.articles import (
    VERSION_KEY,
    VERSION_ORDER,
    article_text,
    get_latest_versions,
    filter_with_id,
    filter_scorable,
    with_token_sets,
)
from newsbeat.operators.distribution import (
    greatest_per_key,
    lookup,
    salted_join,
    top_per_group,
    with_column_no_pushdown,
)
from newsbeat.operators.relevance import filter_relevant
from newsbeat.operators.watchlists import watchlist_terms
from newsbeat.schemas import LONG, record
from newsbeat.sources.folders import save_snapshot
from newsbeat.topic import Topic
from newsbeat.workspace import stage

# Marks one sentinel row per article among its token rows. Real tokens are never empty.
_ARTICLE_SENTINEL_TOKEN = ""

# Approximate size of the postings a task buffers in memory while building posting lists.
_CHUNK_BYTES = 32 * 1024 * 1024

# Longer posting lists are split across rows, since Spark reads thousands of rows per batch.
_NUMBERS_PER_ROW = 1024


def rank_for_watchlists(
    articles: DataFrame,
    watchlists: DataFrame,
    top_n: int = 20,
    k1: float = 1.2,
    b: float = 0.75,
) -> DataFrame:
    """Return each watchlist's top articles, ranked by Okapi BM25 on their latest versions.

    The text is scanned once, and only terms that appear in a watchlist are kept.
    """
    terms = stage(watchlist_terms(watchlists))
    query_terms = terms.select(
        F.explode(F.array("term", F.lit(_ARTICLE_SENTINEL_TOKEN))).alias("term")
    )
    occurrences = (
        get_latest_versions(articles)
        .select("_id", regex_tokens(article_text(), NON_WORD).alias("words"))
        .withColumn("length", F.size("words"))
        .select(
            "_id",
            "length",
            F.explode(F.array_append("words", _ARTICLE_SENTINEL_TOKEN)).alias("term"),
        )
    )
    term_counts = stage(
        lookup(occurrences, query_terms.distinct(), ["term"], "left_semi")
        .groupBy("_id", "length", "term")
        .agg(F.count("*").alias("frequency"))
    )
    is_sentinel = F.col("term") == _ARTICLE_SENTINEL_TOKEN
    n_articles, mean_length = (
        term_counts.filter(is_sentinel).agg(F.count("*"), F.avg("length")).first()
    )

    postings = term_counts.filter(~is_sentinel)
    doc_freq = F.count("*")
    idf = F.log(1 + (n_articles - doc_freq + 0.5) / (doc_freq + 0.5))
    term_stats = postings.groupBy("term").agg(
        doc_freq.alias("holders"), idf.alias("rarity")
    )
    term_freq = F.col("frequency")
    length_norm = k1 * (1 - b + b * F.col("length") / (mean_length or 1.0))
    weight = F.col("rarity") * (k1 + 1) * term_freq / (term_freq + length_norm)
    weighted = lookup(postings, term_stats, ["term"], rows_per_key="holders")
    scores = (
        lookup(weighted.select("_id", "term", weight.alias("weight")), terms, ["term"])
        .groupBy("watchlist_id", "_id")
        .agg(F.sum("weight").alias("score"))
    )
    ranked = top_per_group(
        scores, ["watchlist_id"], [F.round("score", 6).desc(), "_id"], top_n
    )
    return ranked.select("watchlist_id", "place", "_id", "score")


def token_postings(articles: DataFrame) -> DataFrame:
    """Build posting lists of the `numbers` of the articles whose latest version contains each token.

    Articles in the same list have the same number of `hits` among their keyword pairs. A token in
    the text matches every pair, which is encoded as null, so only the few keyword-only tokens need
    to be counted across duplicate records.

    Each article also gets a sentinel row (empty token) with its `number`, `_id` and `n_keywords`.
    """
    articles = filter_with_id(articles)
    version_hash = fingerprint(*VERSION_KEY)
    is_sentinel = F.col("token") == _ARTICLE_SENTINEL_TOKEN

    versions = filter_scorable(articles).select(*VERSION_KEY)
    latest = greatest_per_key(
        versions, ["_id"], VERSION_ORDER, count_as="n_rows"
    ).withColumns({"number": F.monotonically_increasing_id(), "version": version_hash})
    metadata_cols = ["_id", "version", "n_rows"]
    text_tokens = _explode_tokens(
        latest, F.array_distinct(regex_tokens(article_text()))
    ).select(
        "token",
        "number",
        *(F.when(is_sentinel, F.col(name)).alias(name) for name in metadata_cols),
    )
    text_postings = stage(_build_posting_lists(text_tokens))
    id_mapping = text_postings.filter(is_sentinel).select(
        F.explode("numbers").alias("number"), *metadata_cols
    )

    tokenized = with_column_no_pushdown(
        with_token_sets(articles), "version", version_hash
    )
    # An article's row count is an upper bound on the row count of any of its versions.
    latest_records = salted_join(
        tokenized.select("version", "keyword_tokens", "n_keywords"),
        id_mapping.drop("_id"),
        ["version"],
        rows_per_key="n_rows",
        strategy="merge",
    )
    hits = F.sum(F.when(is_sentinel, F.col("n_keywords")).otherwise(1)).alias("hits")
    hit_counts = (
        _explode_tokens(latest_records, "keyword_tokens")
        .groupBy("token", "number")
        .agg(hits)
    )
    keyword_postings = stage(_build_posting_lists(hit_counts))

    keyword_counts = keyword_postings.filter(is_sentinel).selectExpr(
        "token", "explode(numbers) AS number", "hits AS n_keywords"
    )
    metadata = id_mapping.select("number", "_id").join(
        keyword_counts.hint("merge"), "number"
    )
    postings = keyword_postings.unionByName(
        text_postings.drop(*metadata_cols), allowMissingColumns=True
    )
    return postings.filter(~is_sentinel).unionByName(metadata, allowMissingColumns=True)


def _explode_tokens(df: DataFrame, tokens: Column | str) -> DataFrame:
    """Explode each row into one row per `token`, excluding stop words, plus a sentinel row."""
    exploded = df.withColumn(
        "token", F.explode(F.array_append(tokens, _ARTICLE_SENTINEL_TOKEN))
    )
    return exploded.filter(~is_stop_word(F.col("token")))


def _build_posting_lists(postings: DataFrame) -> DataFrame:
    """Merge rows that differ only in `number` into lists of `numbers`, without a shuffle.

    Each task aggregates one chunk at a time, so a key may produce multiple lists. `collect_list`
    would first sort the whole partition and spill it to disk.
    """
    key_schema = postings.drop("number").schema
    chunk_bytes = _CHUNK_BYTES

    def merge_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for first_batch in batches:
            chunk, n_bytes = [first_batch], first_batch.nbytes
            while n_bytes < chunk_bytes and (batch := next(batches, None)) is not None:
                chunk.append(batch)
                n_bytes += batch.nbytes
            grouped = pa.Table.from_batches(chunk).group_by(
                key_schema.names, use_threads=False
            )
            posting_lists = grouped.aggregate([("number", "list")])
            yield from posting_lists.select(
                [*key_schema.names, "number_list"]
            ).to_batches()

    merged = postings.mapInArrow(
        merge_batches, record(key_schema, number_list=ArrayType(LONG))
    )
    slice_starts = F.sequence(F.lit(1), F.size("number_list"), F.lit(_NUMBERS_PER_ROW))
    return merged.withColumn("start", F.explode(slice_starts)).select(
        *key_schema.names,
        F.slice("number_list", "start", _NUMBERS_PER_ROW).alias("numbers"),
    )


def build_token_index(articles: DataFrame, path: str) -> DataFrame:
    """Write the postings sorted by token, and read them back.

    Sorting lets a lookup read only the row groups containing its token or the article metadata.
    The range partitioning key includes the article number, so a very common token is spread over
    several files and tasks.
    """
    order_by = ["token", F.coalesce("number", F.col("numbers")[0])]
    partitioned = token_postings(articles).repartitionByRange(*order_by)
    return resolve_postings(
        save_snapshot(partitioned.sortWithinPartitions(*order_by), path)
    )


def resolve_postings(index: DataFrame) -> DataFrame:
    """Return the `token`, `_id`, `hits` and `n_keywords` of each posting in a stored `index`."""
    postings = index.select("token", F.explode("numbers").alias("number"), "hits")
    metadata = index.filter(F.col("token") == _ARTICLE_SENTINEL_TOKEN).select(
        "number", "_id", "n_keywords"
    )
    hits = F.coalesce("hits", "n_keywords").alias("hits")
    # Force a sort-merge join: postings are so compact on disk that Spark would broadcast millions.
    return postings.join(metadata.hint("merge"), "number").select(
        "token", "_id", hits, "n_keywords"
    )


def score_from_index(index: DataFrame, topic: Topic) -> DataFrame:
    """Compute `relativity` for articles matching at least one term, without reading any text."""
    score = rounded_score(F.sum("hits"), F.max("n_keywords"), len(topic.terms))
    postings = index.filter(F.col("token").isin(list(topic.terms)))
    return filter_relevant(
        postings.groupBy("_id").agg(score.alias("relativity")), topic.threshold
    )
