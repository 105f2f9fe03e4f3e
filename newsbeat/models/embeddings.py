"""Word embeddings trained on the archive, used to find words similar to watchlist terms.

Each word is represented by its positive pointwise mutual information (PPMI) with its context words
(Levy and Goldberg, 2014), reduced to a fixed number of dimensions by seeded, signed feature
hashing. Training needs only counts and joins, so the model is a table with one row per word that
scales to any vocabulary size and is independent of the cluster configuration.

Word pairs far outnumber words, so they are never materialised as individual rows. Words are
partitioned into blocks by their 64-bit hash, and the pairs between two blocks (a tile of the
co-occurrence matrix) are shuffled as arrays.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce
from itertools import pairwise
from math import isqrt

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsbeat.models.examples import text_words
from newsbeat.operators.articles import get_latest_versions
from newsbeat.operators.distribution import (
    lookup,
    top_per_group,
    with_column_no_pushdown,
)
from newsbeat.operators.watchlists import watchlist_terms
from newsbeat.schemas import DOUBLE, STRING, record
from newsbeat.workspace import release, stage

_NEIGHBOUR = record(term=STRING, neighbour=STRING, similarity=DOUBLE)
_TILE = "low int, high int, lows array<long>, highs array<long>, counts array<long>"
_VECTOR_PART = (
    "key long, block int, slots array<int>, values array<double>, squares double"
)

# Approximate number of words over which a task pre-aggregates pair counts before emitting them.
WORDS_PER_CHUNK = 500_000

# Target number of co-occurrences per tile, used to choose the number of blocks.
PAIRS_PER_TILE = 2_000_000

# Approximate number of terms broadcast for each pass over the vocabulary.
TERMS_PER_PASS = 2000

# Context distribution smoothing exponent, which reduces PMI's bias towards rare contexts.
_SMOOTHING = 0.75


def train_word_vectors(
    articles: DataFrame, dimensions: int = 1024, window: int = 5, seed: int = 0
) -> DataFrame:
    """Train a sparse unit vector (`slots`, `values`) for each `word` with a context in `window`.

    `contexts` counts the word's co-occurrences, indicating how much data supports its vector.
    """
    texts = stage(get_latest_versions(articles).select(text_words().alias("words")))
    context_count = f"least(at, {window}) + least(length - 1 - at, {window})"
    vocab = stage(
        texts.selectExpr("size(words) AS length", "posexplode(words) AS (at, word)")
        .groupBy("word")
        .agg(F.sum(F.expr(context_count)).alias("contexts"))
        .where("contexts > 0")
        .withColumn("key", F.xxhash64(F.lit(seed), "word"))
    )
    smoothed_total, n_pairs = vocab.agg(
        F.sum(F.pow("contexts", _SMOOTHING)), F.sum("contexts")
    ).first()
    parallelism = articles.sparkSession.sparkContext.defaultParallelism
    blocks = min(
        dimensions, isqrt(max(8 * parallelism, (n_pairs or 0) // PAIRS_PER_TILE)) + 1
    )

    keys = F.transform("words", lambda word: F.xxhash64(F.lit(seed), word))
    count_fn = partial(
        _count_pairs, window=window, dimensions=dimensions, blocks=blocks
    )
    pair_counts = texts.select(keys.alias("keys")).mapInArrow(count_fn, _TILE)
    tile_words = (
        vocab.groupBy(
            F.expr(f"int(pmod(key, {dimensions}) * {blocks} div {dimensions}) AS block")
        )
        .agg(F.expr("collect_list(struct(key, contexts)) AS words"))
        .selectExpr("*", f"explode(sequence(0, {blocks - 1})) AS other")
        .selectExpr(
            "least(block, other) AS low", "greatest(block, other) AS high", "words"
        )
    )
    tiles = pair_counts.groupBy("low", "high").cogroup(
        tile_words.groupBy("low", "high")
    )
    partial_vectors = tiles.applyInArrow(
        lambda pairs, words: _compute_partial_vectors(
            pairs, words, smoothed_total, dimensions, blocks
        ),
        _VECTOR_PART,
    )
    norm = (
        "greatest(sqrt(aggregate(parts.squares, 0D, (sum, part) -> sum + part)), 1e-9)"
    )
    parts_by_key = partial_vectors.groupBy("key").agg(
        F.expr(
            "sort_array(collect_list(struct(block, slots, values, squares))) AS parts"
        )
    )
    vectors = stage(
        with_column_no_pushdown(parts_by_key, "norm", F.expr(norm))
        .join(vocab.hint("shuffle_hash"), "key")
        .selectExpr(
            "word",
            "contexts",
            "flatten(parts.slots) AS slots",
            "transform(flatten(parts.values), value -> float(value / norm)) AS values",
        )
    )
    release(texts, vocab)
    return vectors


def _count_pairs(
    batches: Iterator[pa.RecordBatch], window: int, dimensions: int, blocks: int
) -> Iterator[pa.RecordBatch]:
    """Yield co-occurrence `counts` of unordered key pairs, with one row per text chunk and tile."""
    for texts in _chunk_texts(batches):
        codes, keys = pd.factorize(texts.flatten().to_numpy())
        slot_order = np.argsort(keys % dimensions)
        codes = np.argsort(slot_order)[codes]
        keys = keys[slot_order]
        text_ids = np.repeat(np.arange(len(texts)), texts.value_lengths().to_numpy())
        cells = [np.empty(0, np.int64)]
        for distance in range(1, window + 1):
            left, right = codes[:-distance], codes[distance:]
            cell = np.minimum(left, right) * len(keys) + np.maximum(left, right)
            cells.append(cell[text_ids[:-distance] == text_ids[distance:]])
        cells, counts = np.unique(np.concatenate(cells), return_counts=True)
        lows, highs = np.divmod(cells, len(keys))
        block = keys % dimensions * blocks // dimensions
        tile = (block[lows] * blocks + block[highs]).astype(np.int32)
        order = np.argsort(tile, kind="stable")
        tiles, *lists = _runs(
            tile[order], keys[lows[order]], keys[highs[order]], counts[order]
        )
        yield pa.record_batch(
            [*np.divmod(tiles, blocks), *lists],
            names=["low", "high", "lows", "highs", "counts"],
        )


def _chunk_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.ListArray]:
    """Yield chunks of about `WORDS_PER_CHUNK` words, without splitting any text."""
    for batch in batches:
        texts = batch["keys"]
        _, starts = np.unique(
            texts.offsets.to_numpy()[:-1] // WORDS_PER_CHUNK, return_index=True
        )
        for start, end in pairwise([*starts, len(texts)]):
            yield texts[start:end]


def _compute_partial_vectors(
    pairs: pa.Table,
    words: pa.Table,
    smoothed_total: float,
    dimensions: int,
    blocks: int,
) -> pa.Table:
    """For each word in a tile, compute the slice of its vector in the other block's slots."""

    def flatten_column(table: pa.Table, name: str) -> pa.Array:
        return table[name].combine_chunks().flatten()

    keys, marginals = (
        field.to_numpy() for field in flatten_column(words, "words").flatten()
    )
    slot_order = np.lexsort((keys, keys % dimensions))
    keys = keys[slot_order]
    marginals = marginals[slot_order]
    slots = keys % dimensions
    vocab_keys = pa.array(keys)
    lows, highs = (
        pc.index_in(flatten_column(pairs, side), vocab_keys).to_numpy().astype(np.int64)
        for side in ("lows", "highs")
    )
    cells, counts = _sum_by_group(
        lows * len(keys) + highs, flatten_column(pairs, "counts").to_numpy()
    )
    lows, highs = np.divmod(cells, len(keys))
    cells, counts = _sum_by_group(
        np.append(cells, highs * len(keys) + lows), np.tile(counts, 2)
    )
    word, context = np.divmod(cells, len(keys))

    pmi = np.log(
        counts * smoothed_total / marginals[word] / (marginals**_SMOOTHING)[context]
    )
    is_positive = pmi > 0
    word = word[is_positive]
    context = context[is_positive]
    signed_ppmi = np.sign(keys[context]) * pmi[is_positive]
    cells, values = _sum_by_group(word * dimensions + slots[context], signed_ppmi)
    word, slot = np.divmod(cells, dimensions)
    word_ids, slot_lists, value_lists = _runs(word, slot.astype(np.int32), values)
    first_slots = slot[slot_lists.offsets.to_numpy()[:-1]]
    return pa.table(
        {
            "key": keys[word_ids],
            "block": (first_slots * blocks // dimensions).astype(np.int32),
            "slots": slot_lists,
            "values": value_lists,
            "squares": _sum_by_group(word, values * values)[1],
        }
    )


def _sum_by_group(
    groups: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct `groups` and the sum of `values` for each."""
    unique_groups, inverse = np.unique(groups, return_inverse=True)
    return unique_groups, np.bincount(inverse, values).astype(np.float64)


def _runs(groups: np.ndarray, *columns: np.ndarray) -> tuple:
    """Return the distinct values of pre-sorted `groups`, then each column as one list per group."""
    starts = np.flatnonzero(np.diff(groups, prepend=-1))
    offsets = pa.array(np.append(starts, len(groups)), pa.int32())
    return groups[starts], *(
        pa.ListArray.from_arrays(offsets, column) for column in columns
    )


def find_nearest_words(
    vectors: DataFrame, watchlists: DataFrame, size: int = 5
) -> DataFrame:
    """Return the top `size` words by cosine similarity for each watchlist term that has a vector.

    The terms are counted and broadcast in blocks of bounded size. Each task multiplies a block by
    its partition of the word vectors and emits only its top candidates.
    """
    terms = watchlist_terms(watchlists)
    queries = stage(vectors.join(terms.selectExpr("term AS word"), "word", "left_semi"))
    n_passes = queries.count() // TERMS_PER_PASS + 1
    block = F.pmod(F.xxhash64("word"), F.lit(n_passes))
    neighbours = [
        _top_k_neighbours(vectors, queries.where(block == i).toPandas(), size)
        for i in range(n_passes)
    ]
    release(queries)
    return lookup(terms, reduce(DataFrame.union, neighbours), ["term"]).select(
        "watchlist_id", "term", "place", "neighbour", "similarity"
    )


def _top_k_neighbours(vectors: DataFrame, terms: pd.DataFrame, size: int) -> DataFrame:
    def to_dense(pdf: pd.DataFrame, slots: pd.Index) -> np.ndarray:
        """Build a dense matrix over `slots`, with a final catch-all column for all other slots."""
        matrix = np.zeros((len(pdf), len(slots) + 1), np.float32)
        row_indices = np.repeat(np.arange(len(pdf)), pdf["slots"].map(len))
        col_indices = slots.get_indexer(np.concatenate(pdf["slots"].tolist()))
        matrix[row_indices, col_indices] = np.concatenate(pdf["values"].tolist())
        return matrix

    def top_k_per_batch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        if terms.empty:
            return
        slots = pd.Index(np.unique(np.concatenate(terms["slots"].tolist())))
        queries = to_dense(terms, slots)[:, :-1]
        for batch in batches:
            similarities = (queries @ to_dense(batch, slots)[:, :-1].T).round(5)
            k = min(size + 1, len(batch))
            threshold = np.partition(similarities, -k, axis=1)[:, -k, None]
            term_idx, word_idx = np.nonzero(
                (similarities >= threshold) & (similarities > 0)
            )
            yield pd.DataFrame(
                {
                    "term": terms["word"].to_numpy()[term_idx],
                    "neighbour": batch["word"].to_numpy()[word_idx],
                    "similarity": similarities[term_idx, word_idx],
                }
            )

    candidates = vectors.mapInPandas(top_k_per_batch, _NEIGHBOUR).where(
        "term != neighbour"
    )
    return stage(
        top_per_group(candidates, ["term"], [F.desc("similarity"), "neighbour"], size)
    )
