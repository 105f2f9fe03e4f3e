"""Deduplication of repeated runs of lines, using only DataFrame operations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from newsbeat.functions.binding import bind
from newsbeat.llm.frames import left_join_results, deduplicate_by_doc_id
from newsbeat.llm.ordering import forward_fill
from newsbeat.llm.suffixes import suffix_array
from newsbeat.llm.words import NON_WHITESPACE_PATTERN
from newsbeat.operators.distribution import lookup
from newsbeat.workspace import release, stage


def remove_repeated_lines(
    docs: DataFrame, min_lines: int = 1, min_chars: int = 50
) -> DataFrame:
    """Remove every run of lines that has an earlier occurrence, by `doc_id` and then line number.

    A run of at least `min_lines` lines qualifies if it contains a word, however short or rare it
    is. A run of only ASCII whitespace also needs `min_chars` characters, counting one line break
    per line, which preserves the blank line between two unique paragraphs. The first occurrence of
    any line is also kept. Lines are split on \\n and compared exactly. Runs never span documents.

    Adds `removed_runs` (maximal half-open ranges of line numbers), `n_lines`, `n_removed_lines` and
    `clean_text`. A null text has no lines and stays null. Rows are deduplicated by `doc_id` (see
    `deduplicate_by_doc_id`); rows with a null `doc_id` are never matched and keep all their lines.
    """
    if min(min_lines, min_chars) < 1:
        raise ValueError("min_lines and min_chars must be positive")
    docs = deduplicate_by_doc_id(docs)
    # A run qualifies once its total weight reaches `min_chars`; one non-blank line is enough.
    weight = F.when(F.col("line").rlike(NON_WHITESPACE_PATTERN), min_chars).otherwise(
        F.length("line") + 1
    )
    lines = stage(
        docs.filter("doc_id IS NOT NULL")
        .select("doc_id", F.posexplode(F.split("text", "\n")).alias("position", "line"))
        .withColumn("weight", weight)
        .selectExpr("doc_id", "position", "unhex(md5(line)) AS digest", "weight")
    )
    # A unique line cannot be part of a repeated run, so it needs no id and ends a sequence.
    repeated = lines.groupBy("digest").count().filter("count > 1")
    line_ids = stage(repeated.withColumn("symbol", F.monotonically_increasing_id()))
    symbols = lookup(lines, line_ids, ["digest"], rows_per_key="count").drop(
        "digest", "count"
    )
    suffixes = suffix_array(symbols)
    release(lines, line_ids)
    probes = stage(_build_lcp_probes(suffixes, min_lines, min_chars))
    runs = stage(_merge_removed_runs(_find_later_occurrences(probes, suffixes.count())))
    release(suffixes, probes)

    n_removed = F.aggregate(
        "removed_runs", F.lit(0), lambda acc, run: acc + run.stop - run.start
    )
    n_lines = F.size(F.split("text", "\n"))
    is_unchanged = F.col("removed_runs").isNull()
    return left_join_results(docs, runs).withColumns(
        {
            "removed_runs": F.coalesce("removed_runs", F.array()),
            "n_lines": F.when(F.col("text").isNotNull(), n_lines)
            .otherwise(0)
            .cast("long"),
            "n_removed_lines": F.coalesce(n_removed, F.lit(0)).cast("long"),
            "clean_text": F.when(is_unchanged, F.col("text")).otherwise(
                _remove_line_runs(F.col("text"), F.col("removed_runs"))
            ),
        }
    )


def _build_lcp_probes(suffixes: DataFrame, min_lines: int, min_chars: int) -> DataFrame:
    """Return one row per suffix and `depth` at which to check its LCP (common prefix) interval.

    Each probe is a qualifying run that would no longer qualify without its first or its last line.
    Together the probes cover every qualifying run, with at most two per line.
    """
    sequence_window = Window.partitionBy(
        "doc_id", F.col("position") + F.col("remaining")
    )
    line_window = sequence_window.orderBy("position")
    lookahead_window = sequence_window.orderBy("offset").rangeBetween(0, min_chars - 1)
    meets_min_chars = F.sum("weight").over(lookahead_window) >= min_chars
    min_depth = F.greatest(F.count("*").over(lookahead_window), F.lit(min_lines))
    next_min_depth = F.coalesce(F.lead("shortest").over(line_window), "remaining")
    return (
        suffixes.withColumn(
            "offset", F.sum("weight").over(line_window) - F.col("weight")
        )
        .withColumn("shortest", F.when(meets_min_chars, min_depth).cast("int"))
        .withColumn(
            "longest", F.least(F.greatest("shortest", next_min_depth), "remaining")
        )
        .filter("shortest <= remaining")
        .withColumn("depth", F.explode(F.sequence("shortest", "longest")))
        .select("doc_id", "position", "place", "lcp", "depth")
    )


def _find_later_occurrences(probes: DataFrame, n_suffixes: int) -> DataFrame:
    """Return all but the earliest suffix of each interval. Intervals start at `lcp` < `depth`."""
    interval_start = F.when(F.col("lcp") < F.col("depth"), F.col("place"))
    first_occurrences = (
        forward_fill(
            probes.withColumn("interval", interval_start),
            "depth",
            "interval",
            n_suffixes,
        )
        .groupBy("depth", "interval")
        .agg(F.min(F.struct("doc_id", "position")).alias("first"))
        .select("depth", "first.*")
    )
    return probes.join(first_occurrences, first_occurrences.columns, "left_anti")


def _merge_removed_runs(duplicates: DataFrame) -> DataFrame:
    """Merge each document's overlapping and adjacent duplicate ranges into `removed_runs`."""
    doc_window = Window.partitionBy("doc_id").orderBy("start", "stop")
    prev_max_stop = F.max("stop").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        duplicates.selectExpr("doc_id", "position AS start", "position + depth AS stop")
        .withColumn("opens", F.col("start") > prev_max_stop)
        .withColumn("run", F.count_if("opens").over(doc_window))
        .groupBy("doc_id", "run")
        .agg(F.min("start").alias("start"), F.max("stop").alias("stop"))
        .groupBy("doc_id")
        .agg(
            F.sort_array(F.collect_list(F.struct("start", "stop"))).alias(
                "removed_runs"
            )
        )
    )


def _remove_line_runs(text: Column, runs: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        starts = F.array_prepend(runs.stop, 0)
        stops = F.array_append(runs.start, F.size(lines))
        segments = F.zip_with(
            starts, stops, lambda start, stop: F.slice(lines, start + 1, stop - start)
        )
        return F.array_join(F.flatten(segments), "\n")

    return bind(F.split(text, "\n"), join_remaining_lines)
