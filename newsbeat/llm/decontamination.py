"""Benchmark contamination detection in training documents, using winnowing fingerprints."""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from newsbeat.llm.batches import flat_map_texts, map_texts, utf8
from newsbeat.llm.frames import (
    left_join_results,
    unique_column_name,
    with_struct_fields,
)
from newsbeat.llm.winnowing import (
    FingerprintIndex,
    compute_fingerprints,
    tokenize_plain_words,
)
from newsbeat.operators.distribution import salted_join
from newsbeat.workspace import stage

# Benchmarks up to this size are broadcast to every task, which avoids shuffling the corpus.
MOST_BROADCAST_BYTES = 16 << 20

ITEMS_PER_ROW = 256

_BYTES_PER_ITEM = 64


def find_benchmark_passages(
    docs: DataFrame, benchmark: DataFrame, window: int = 10
) -> DataFrame:
    """Flag every occurrence of `window` consecutive words of a benchmark item (`item_id`, `text`).

    Shorter items must match in full, and items with no words never match. Words are runs of
    digits, letters and non-ASCII characters, with A-Z lowercased. Winnowing guarantees no false
    negatives, and each fingerprint match is extended by comparing the actual words.

    Adds `n_words`, `passages` (sorted half-open word ranges matched by each item), `n_hit` (number
    of words in any passage) and `contaminated`. A null text has no words. Each row is evaluated on
    its own text, regardless of its id. Items are deduplicated, and a null `item_id` is preserved.
    """
    if window < 1:
        raise ValueError("window must be positive")
    items = benchmark.select("item_id", utf8("text").alias("item")).distinct()
    id_type = items.schema["item_id"].dataType.simpleString()
    passages_schema = (
        f"passages array<struct<start: int, stop: int, item_id: {id_type}>>"
    )
    estimated_bytes = (
        items.agg(F.sum(F.length("item") + _BYTES_PER_ITEM)).first()[0] or 0
    )
    match_fn = (
        _match_by_broadcast
        if estimated_bytes <= MOST_BROADCAST_BYTES
        else _match_by_shuffle
    )
    return (
        match_fn(docs, items, window, passages_schema)
        .withColumn("passages", F.sort_array(F.coalesce("passages", F.array())))
        .withColumn("n_hit", _covered_length(F.col("passages")))
        .withColumn("contaminated", F.size("passages") > 0)
    )


def _match_by_broadcast(
    docs: DataFrame, items: DataFrame, window: int, passages: str
) -> DataFrame:
    rows = items.collect()
    index = FingerprintIndex([bytes(row.item) for row in rows], window)
    search = partial(
        _find_passages, index=index, item_ids=[row.item_id for row in rows]
    )
    return with_struct_fields(
        docs, map_texts(search, f"n_words long, {passages}", "text")
    )


def _match_by_shuffle(
    docs: DataFrame, items: DataFrame, window: int, passages: str
) -> DataFrame:
    """Join on fingerprints, then verify each text against its candidates in bounded batches."""

    def fingerprint_items(texts: list[bytes], item_numbers: pa.Array) -> dict:
        index = FingerprintIndex(texts, window)
        return _build_fingerprint_table(index.by_span, index.owners, item_numbers)

    def fingerprint_docs(texts: list[bytes], digests: pa.Array) -> dict:
        words = tokenize_plain_words(texts)
        hashes = words.hashes()
        by_span = {span: compute_fingerprints(words, hashes, span) for span in spans}
        return _build_fingerprint_table(by_span, words.owners(), digests)

    def verify_candidates(texts: list[bytes], candidates: pa.Array) -> dict:
        matches = []
        for text, batch in zip(texts, candidates.to_pylist(), strict=True):
            index = FingerprintIndex([row["item"] for row in batch], window)
            matches += _find_passages([text], index, [row["item_id"] for row in batch])[
                "passages"
            ]
        return {"passages": matches}

    items = stage(items.withColumn("number", F.monotonically_increasing_id()))
    item_fingerprints = stage(
        flat_map_texts(
            items, fingerprint_items, "span int, print long, key long", "item", "number"
        )
    )
    spans = [row.span for row in item_fingerprints.select("span").distinct().collect()]
    digest = F.unhex(F.md5(utf8("text")))
    texts = stage(docs.select(digest.alias("key"), "text").dropDuplicates(["key"]))
    doc_fingerprints = flat_map_texts(
        texts, fingerprint_docs, "span int, print long, key binary", "text", "key"
    )
    pairs = salted_join(
        doc_fingerprints,
        item_fingerprints.withColumnRenamed("key", "number"),
        ["span", "print"],
    )
    row_number = F.row_number().over(Window.partitionBy("key").orderBy("number"))
    candidates = (
        pairs.select("key", "number")
        .distinct()
        .withColumn("part", F.floor(row_number / ITEMS_PER_ROW))
        .join(items, "number")
        .groupBy("key", "part")
        .agg(F.collect_list(F.struct("item_id", "item")).alias("items"))
    )
    verified = with_struct_fields(
        candidates.join(texts, "key"),
        map_texts(verify_candidates, passages, "text", "items"),
    )
    join_key = unique_column_name(docs, "_digest")
    matches = verified.groupBy(F.col("key").alias(join_key)).agg(
        F.flatten(F.collect_list("passages")).alias("passages")
    )
    word_counts = map_texts(
        lambda texts: {"n_words": tokenize_plain_words(texts).counts()},
        "n_words long",
        "text",
    )
    return left_join_results(
        with_struct_fields(docs, word_counts).withColumn(join_key, digest),
        stage(matches),
        join_key,
    ).drop(join_key)


def _find_passages(texts: list[bytes], index: FingerprintIndex, item_ids: list) -> dict:
    words = tokenize_plain_words(texts)
    passages = [[] for _ in texts]
    for text_idx, item_idx, start, stop in index.matches(words).tolist():
        passages[text_idx].append((start, stop, item_ids[item_idx]))
    return {"n_words": words.counts(), "passages": passages}


def _build_fingerprint_table(
    by_span: dict, text_indices: np.ndarray, keys: pa.Array
) -> dict:
    chunks = [
        [np.full(len(positions), span), positions, fingerprints]
        for span, (positions, fingerprints) in by_span.items()
    ]
    spans, positions, fingerprints = np.concatenate(
        [np.zeros((3, 0), np.int64), *chunks], axis=1
    )
    return {
        "span": spans,
        "print": fingerprints,
        "key": keys.take(text_indices[positions]),
    }


def _covered_length(passages: Column) -> Column:
    """Return the length of the union of the ranges, which must be sorted by start position."""

    def merge_range(acc: Column, passage: Column) -> Column:
        max_stop = F.greatest(acc.reached, passage.stop)
        added_length = max_stop - F.greatest(acc.reached, passage.start)
        return F.struct(
            (acc.total + added_length).alias("total"), max_stop.alias("reached")
        )

    return F.aggregate(
        passages, F.expr("struct(0L AS total, 0 AS reached)"), merge_range
    ).total
