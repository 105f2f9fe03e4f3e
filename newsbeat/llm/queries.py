"""Predefined queries that run the corpus operators on the tables in a folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from newsbeat.llm.decontamination import find_benchmark_passages
from newsbeat.llm.extraction import extract_main_text
from newsbeat.llm.frames import read_corpus
from newsbeat.llm.language import fit_language_model, identify_language
from newsbeat.llm.lines import remove_repeated_lines
from newsbeat.llm.mixing import plan_mix, assign_cyclic_weights
from newsbeat.llm.near_duplicates import near_duplicate_groups
from newsbeat.llm.quality import assess_quality, fit_language_profiles
from newsbeat.llm.repeats import remove_repeated_substrings

SOURCE_WEIGHTS = (5, 2, 1)
MIX_SCALE = 1.5


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Plan a data mix 1.5 times the corpus size, with source weights cycling through 5, 2, 1."""
    docs = read_corpus(spark, folder, "documents")
    plan = plan_mix(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS), MIX_SCALE)
    return plan.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Assess document quality using text statistics and language profiles fitted on the corpus."""
    docs = read_corpus(spark, folder, "documents").select("doc_id", "text", "lang")
    return assess_quality(docs, fit_language_profiles(docs)).drop("text", "lang")


def line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Remove runs of lines that already occur earlier in the corpus from each document."""
    cleaned = remove_repeated_lines(read_corpus(spark, folder, "documents"))
    return cleaned.selectExpr(
        "doc_id",
        "clean_text AS text",
        "n_lines",
        "n_removed_lines",
        "size(removed_runs) AS n_runs",
    )


def page_text(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of each web page."""
    extracted = extract_main_text(read_corpus(spark, folder, "pages"))
    return extracted.selectExpr(
        "page_id", "url", "text", "bigint(length(text)) AS n_chars"
    )


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's benchmark contamination and summarize the matching items."""
    benchmark = spark.read.parquet(f"{folder}/benchmark.parquet")
    matches = find_benchmark_passages(
        read_corpus(spark, folder, "documents"), benchmark
    )
    item_ids = F.sort_array(
        F.array_distinct(F.col("passages.item_id").cast("array<string>"))
    )
    return matches.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size(item_ids).cast("long").alias("n_items"),
        F.sha2(F.array_join(item_ids, ","), 256).alias("items_sha256"),
        "contaminated",
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster documents by four-word shingles (Jaccard >= 0.8) and mark one per cluster as kept."""
    return near_duplicate_groups(
        read_corpus(spark, folder, "documents"), shingle_words=4
    )


def repeated_substrings(spark: SparkSession, folder: str) -> DataFrame:
    """Report per-document statistics for the removal of all repeated 200-byte substrings."""
    removed_bytes = F.aggregate(
        "removed_spans", F.lit(0), lambda acc, span: acc + span.stop - span.start
    )
    return remove_repeated_substrings(read_corpus(spark, folder, "documents")).select(
        "doc_id",
        "n_bytes",
        removed_bytes.cast("long").alias("n_removed"),
        F.size("removed_spans").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def language_id(spark: SparkSession, folder: str) -> DataFrame:
    """Train a language classifier on two thirds of the documents and predict on all of them."""
    docs = read_corpus(spark, folder, "documents")
    predictions = identify_language(
        docs, fit_language_model(docs.filter(~_is_held_out()))
    )
    return predictions.select(
        "doc_id", _is_held_out().alias("held_out"), "lang_pred", "score"
    )


def _is_held_out() -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % 3).eqNullSafe(1)
