"""Weighted source mixing that samples whole documents to fill each source's word budget."""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from newsbeat.llm.batches import map_texts
from newsbeat.llm.frames import left_join_results, deduplicate_by_doc_id
from newsbeat.llm.knapsack import fit_budget
from newsbeat.llm.ordering import with_global_index
from newsbeat.llm.words import (
    NON_WHITESPACE_PATTERN,
    build_translation_table,
    split_words,
)
from newsbeat.workspace import stage

# Number of salt buckets per source and document length, so no task ranks a whole group.
SLICES = 512

_WORDS = build_translation_table(NON_WHITESPACE_PATTERN, lower=False)


def assign_cyclic_weights(docs: DataFrame, pattern: Sequence[float]) -> DataFrame:
    """Assign each `source` a `weight` by cycling `pattern` in code point order, nulls last."""
    sources = with_global_index(
        docs.select("source").distinct(), [F.asc_nulls_last("source")]
    )
    weights = F.lit([float(weight) for weight in pattern])
    return sources.select(
        "source", weights[F.col("place") % len(pattern)].alias("weight")
    )


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    scale: float = 1.0,
    max_copies: int = 2,
    seed: int = 0,
) -> DataFrame:
    """Compute each document's copy count for a mix of `scale` times the corpus word count.

    The total is allocated to sources by their `weight` in `weights`. Each target is capped at
    `max_copies` times the source size, and the excess is redistributed. A source is repeated in
    full as many times as its target allows. To fill the remainder, documents are counted by length,
    `fit_budget` sets a quota per length, and a seeded ordering selects the documents. The result is
    deterministic regardless of partitioning.

    Returns `doc_id`, `source`, `size` (words delimited by ASCII whitespace), `source_size`,
    `target` (per source), `copies` and `taken` (in words). A null source is treated like any other.
    Sources without a positive weight and documents without words get no copies. Rows are
    deduplicated by `doc_id` (see `deduplicate_by_doc_id`); rows with a null `doc_id` are dropped
    because a plan cannot reference them.
    """
    docs = deduplicate_by_doc_id(docs.select("doc_id", "source", "text")).filter(
        "doc_id IS NOT NULL"
    )
    word_counts = map_texts(
        lambda texts: {"n": split_words(texts, _WORDS).counts()}, "n long", "text"
    )
    # Wrap the source in a struct to make the join key null-safe.
    join_key = F.struct("source").alias("key")
    doc_sizes = stage(docs.select("doc_id", join_key, word_counts.n.alias("size")))
    histogram = stage(doc_sizes.groupBy("key", "size").count())
    sources = (
        histogram.groupBy("key")
        .agg(F.expr("sum(size * count) AS source_size"))
        .join(
            weights.groupBy(join_key).agg(F.max("weight").alias("weight")),
            "key",
            "left",
        )
        .withColumn("weight", F.greatest(F.col("weight").cast("double"), F.lit(0.0)))
    )
    quotas = _compute_quotas(
        histogram, _compute_targets(stage(sources), scale, max_copies), seed
    )

    sample_hash = F.xxhash64(F.lit(seed), "doc_id")
    slice_keys = ["key", "size", "slice"]
    salted = doc_sizes.withColumn("slice", F.pmod(sample_hash, F.lit(SLICES)))
    running_count = F.sum("count").over(
        Window.partitionBy("key", "size").orderBy("slice")
    )
    slice_offsets = (
        salted.groupBy(*slice_keys)
        .count()
        .withColumn("earlier", running_count - F.col("count"))
    )
    rank_in_slice = F.row_number().over(
        Window.partitionBy(*slice_keys).orderBy(sample_hash, "doc_id")
    )
    extra_copy = (F.col("earlier") + rank_in_slice <= F.col("quota")).cast("int")
    return (
        salted.join(slice_offsets.join(quotas, ["key", "size"]), slice_keys)
        .withColumn(
            "copies",
            F.when(F.col("size") > 0, F.col("passes") + extra_copy).otherwise(0),
        )
        .select("doc_id", "key.source", "size", "source_size", "target", "copies")
        .withColumn("taken", F.col("copies") * F.col("size"))
    )


def apply_mix(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Replicate each document by its copy count in `plan`, adding a 1-based `copy` index."""
    planned = left_join_results(
        deduplicate_by_doc_id(docs),
        plan.filter("copies > 0").selectExpr("doc_id", "copies copy"),
    )
    return planned.filter("copy > 0").withColumn(
        "copy", F.expr("explode(sequence(1, copy))")
    )


def _compute_targets(sources: DataFrame, scale: float, max_copies: int) -> DataFrame:
    """Compute word targets by water-filling: uncapped sources absorb the excess of capped ones."""
    cap = F.col("source_size") * float(max_copies)
    words_per_weight = 0.0
    while True:
        is_capped = F.col("weight") * words_per_weight >= cap
        total_words, capped_words, uncapped_weight = sources.agg(
            F.sum("source_size") * scale,
            F.sum(F.when(is_capped, cap).otherwise(0)),
            F.sum(F.when(~is_capped, F.col("weight").cast("decimal(38, 15)"))).cast(
                "double"
            ),
        ).first()
        if (
            not uncapped_weight
            or (total_words - capped_words) / uncapped_weight <= words_per_weight
        ):
            return sources.withColumn(
                "target", F.least(cap, F.col("weight") * words_per_weight)
            )
        words_per_weight = (total_words - capped_words) / uncapped_weight


def _compute_quotas(histogram: DataFrame, targets: DataFrame, seed: int) -> DataFrame:
    """Compute full `passes` and the `quota` of documents given an extra copy, per source and size.

    Each task handles one source's distinct sizes: at most sqrt(2n) + 1 for a source of n words.
    """

    def fit_source_quotas(size_counts: pa.Table) -> pa.Table:
        size_counts = size_counts.sort_by("size")
        lengths = size_counts["size"].to_numpy()
        quota = size_counts["quota"].to_numpy().copy()
        budget = size_counts["budget"][0].as_py()
        quota[lengths > 0] = fit_budget(
            lengths[lengths > 0], quota[lengths > 0], budget, seed
        )
        return size_counts.set_column(
            size_counts.column_names.index("quota"), size_counts.field("quota"), [quota]
        )

    budgets = targets.selectExpr(
        "key",
        "source_size",
        "target",
        "int(bigint(round(target)) div greatest(source_size, 1)) AS passes",
        "bigint(round(target)) % greatest(source_size, 1) AS budget",
    )
    available = histogram.withColumnRenamed("count", "quota").join(budgets, "key")
    return stage(
        available.groupBy("key").applyInArrow(fit_source_quotas, available.schema)
    )
