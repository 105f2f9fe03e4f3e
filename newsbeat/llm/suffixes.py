"""Generalized suffix array and LCP array construction using distributed prefix doubling.

Uses only DataFrame operations. Each window partition is limited to one document or one block of
the sort order.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from newsbeat.llm.ordering import with_global_index, with_sparse_rank, with_lag_and_lead
from newsbeat.operators.distribution import lookup
from newsbeat.workspace import release, stage


def suffix_array(symbols: DataFrame) -> DataFrame:
    """Sort all suffixes of the sequences in `symbols` (`doc_id`, `position`, `symbol` long).

    A sequence is a maximal run of consecutive positions in a document. Each row represents the
    suffix starting at its position. Preserves the input columns and adds `remaining` (suffix
    length), `place` (zero-based sort index, with ties broken by document and position) and `lcp`
    (length of the longest common prefix with the previous suffix). The result is staged.
    """
    doc_window = Window.partitionBy("doc_id").orderBy("position")
    sequence_window = Window.partitionBy("doc_id", "sequence")
    current = stage(
        symbols.withColumn(
            "sequence", F.col("position") - F.row_number().over(doc_window)
        )
        .withColumn(
            "remaining", F.max("position").over(sequence_window) - F.col("position") + 1
        )
        .withColumns({"ranks": F.array("symbol"), "tied": F.lit(True)})
        .transform(_with_lookahead_ranks, 1)
    )
    levels, prefix_length = [current], 1
    while not current.filter("tied").isEmpty():
        current = _prefix_doubling_step(current.filter("needed"), prefix_length)
        levels.append(current)
        prefix_length *= 2

    resolved = reduce(DataFrame.unionByName, [df.filter("NOT needed") for df in levels])
    suffixes = resolved.select(*symbols.columns, "remaining", "ranks")
    indexed_suffixes = with_global_index(suffixes, ["ranks", "doc_id", "position"])
    release(*levels)
    return _with_lcp(indexed_suffixes)


def _with_lookahead_ranks(suffixes: DataFrame, offset: int) -> DataFrame:
    """Add the ranks of the suffix `offset` symbols ahead and flag sequences that still have ties."""
    sequence_window = Window.partitionBy("doc_id", "sequence").orderBy("position")
    unbounded_window = sequence_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    lookahead_ranks = F.coalesce(
        F.lead("ranks", offset).over(sequence_window), F.array()
    )
    return suffixes.withColumns(
        {"ahead": lookahead_ranks, "needed": F.max("tied").over(unbounded_window)}
    )


def _prefix_doubling_step(suffixes: DataFrame, prefix_length: int) -> DataFrame:
    """Rank the tied suffixes by their first 2 * `prefix_length` symbols.

    `ranks` holds a suffix's rank at prefix lengths 1, 2, 4, ... and stops growing once its ties are
    resolved. These arrays sort in suffix order, so resolved suffixes need no new rank. Rank pairs
    are deduplicated before sorting, so a frequent pair is sorted only once.
    """
    tied = (
        suffixes.filter("tied")
        .drop("tied")
        .withColumn("rank", F.element_at("ranks", -1))
    )
    key_columns = ["rank", "ahead"]
    still_tied = (F.count("*") > 1) & (F.max("remaining") > 2 * prefix_length)
    pairs = tied.groupBy(*key_columns).agg(
        F.count("*").alias("copies"), still_tied.alias("tied")
    )
    pair_ranks = with_sparse_rank(pairs, key_columns, "name")
    joined = lookup(tied, pair_ranks, key_columns, rows_per_key="copies")
    reranked = joined.withColumn("ranks", F.array_append("ranks", F.col("name")))
    combined = suffixes.filter("NOT tied").union(reranked.select(*suffixes.columns))
    result = stage(_with_lookahead_ranks(combined, 2 * prefix_length))
    release(pair_ranks)
    return result


def _with_lcp(indexed_suffixes: DataFrame) -> DataFrame:
    """Add `lcp`, using ranks to bound it within a factor of two and symbols for the exact value.

    If two adjacent suffixes are each one symbol shorter than another adjacent pair, both pairs have
    the same first mismatch. Only the remaining (irreducible) pairs are compared, and their LCP
    values sum to O(n log n) (Kärkkäinen, Manzini and Puglisi, 2009).
    """
    paired = with_lag_and_lead(
        indexed_suffixes, F.struct("doc_id", "position", "remaining", "ranks")
    )
    mismatch_level = F.expr(
        "array_position(zip_with(ranks, before.ranks, (a, b) -> a <=> b), false)"
    )
    lcp_bounds = paired.withColumn("level", mismatch_level.cast("int")).selectExpr(
        *(name for name in indexed_suffixes.columns if name != "ranks"),
        "before.doc_id AS other_doc",
        "before.position - position AS shift",
        """CASE WHEN level = 0 THEN remaining WHEN level > 1 THEN shiftleft(1, level - 2)
           ELSE 0 END AS low""",
        """CASE WHEN level = 0 THEN remaining
           WHEN level > 1 THEN least(shiftleft(1, level - 1) - 1, remaining, before.remaining)
           ELSE 0 END AS high""",
    )
    doc_window = Window.partitionBy("doc_id").orderBy("position")
    alignment = F.expr("struct(other_doc, shift, position + remaining AS stop)")
    is_reducible = (
        F.lag(F.when(F.col("low") > 0, alignment))
        .over(doc_window)
        .eqNullSafe(alignment)
    )
    lcp_bounds = stage(lcp_bounds.withColumn("continues", is_reducible))

    positions_to_compare = lcp_bounds.filter("low < high AND NOT continues").withColumn(
        "at", F.expr("explode(sequence(position + low, position + high - 1))")
    )
    symbols = lcp_bounds.selectExpr("doc_id", "position AS at", "symbol AS own")
    other_symbols = symbols.toDF("other_doc", "other_at", "other")
    first_mismatches = (
        positions_to_compare.selectExpr(
            "doc_id", "position", "at", "other_doc", "at + shift AS other_at"
        )
        .join(symbols, ["doc_id", "at"])
        .join(other_symbols, ["other_doc", "other_at"])
        .filter("own != other")
        .groupBy("doc_id", "position")
        .agg(F.min("at").alias("parting"))
    )
    mismatch_position = F.expr(
        "if(continues, NULL, coalesce(parting, position + high))"
    )
    result = stage(
        lcp_bounds.join(first_mismatches, ["doc_id", "position"], "left")
        .withColumn(
            "lcp",
            F.last(mismatch_position, ignorenulls=True).over(doc_window)
            - F.col("position"),
        )
        .drop("other_doc", "shift", "low", "high", "continues", "parting")
    )
    release(lcp_bounds)
    return result
