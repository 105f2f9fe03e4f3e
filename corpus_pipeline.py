"""Build a training mix from raw documents in five stages based on `newsbeat.llm`.

Each stage takes a SparkSession, the previous stage's output, and the input table directory. Stages
preserve all input columns regardless of name, and return empty output for empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsbeat.llm.decontamination import find_benchmark_passages
from newsbeat.llm.frames import deduplicate_by_doc_id, read_corpus
from newsbeat.llm.language import UNDETERMINED, fit_language_model, identify_language
from newsbeat.llm.lines import remove_repeated_lines
from newsbeat.llm.mixing import apply_mix, plan_mix, assign_cyclic_weights
from newsbeat.llm.near_duplicates import near_duplicate_groups
from newsbeat.llm.queries import MIX_SCALE, SOURCE_WEIGHTS
from newsbeat.llm.words import NON_WHITESPACE_PATTERN
from newsbeat.workspace import release, stage

MIN_LANGUAGE_SCORE = 0.5


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain no letters or whose top language probability is below 0.5.

    The model is trained on documents with a `lang` label. If none is labelled, all are dropped.
    """
    predictions = identify_language(_pack_rows(docs), fit_language_model(docs))
    is_known = (F.col("lang_pred") != UNDETERMINED) & (
        F.col("score") >= MIN_LANGUAGE_SCORE
    )
    return predictions.filter(is_known).select("row.*")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate line sequences, keeping the first, and drop documents this leaves without words.

    `n_chars` is updated to match the cleaned text. Rows are deduplicated by `doc_id`.
    """
    is_unchanged = F.col("n_removed_lines") == 0
    cleaned = remove_repeated_lines(_pack_rows(docs, hollow=True))
    n_chars = F.when(is_unchanged, F.col("row.n_chars")).otherwise(
        F.length("clean_text")
    )
    row = (
        F.col("row")
        .withField("text", F.col("clean_text"))
        .withField("n_chars", n_chars)
    )
    filtered = cleaned.filter(
        is_unchanged | F.col("clean_text").rlike(NON_WHITESPACE_PATTERN)
    )
    return filtered.select(row.alias("row")).select("row.*")


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest `doc_id` in each near-duplicate group (80% overlap of 5-word shingles).

    Documents with no words or no id are kept. Rows are deduplicated by `doc_id`.
    """
    duplicates = near_duplicate_groups(docs).filter("NOT kept").select("doc_id")
    docs = deduplicate_by_doc_id(docs)
    duplicates = stage(duplicates).hint("shuffle_hash")
    return docs.join(duplicates, docs["doc_id"] == duplicates["doc_id"], "left_anti")


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a whole benchmark item or ten consecutive words from one."""
    benchmark = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    flagged = find_benchmark_passages(_pack_rows(docs), benchmark)
    return flagged.filter("NOT contaminated").select("row.*")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample to match the source weights, emitting each document up to twice with a `copy` index.

    Documents with no words or no id are excluded.
    """
    return apply_mix(
        docs,
        stage(plan_mix(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS), MIX_SCALE)),
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", drop_repeated_lines),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("source_mix", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to `<sf_dir>/documents.parquet`, writing and rereading each one's result."""
    docs = read_corpus(spark, sf_dir, "documents")
    for _, transform in STAGES:
        previous_docs = docs
        docs = stage(transform(spark, docs, sf_dir))
        release(previous_docs)
    return docs


def _pack_rows(docs: DataFrame, hollow: bool = False) -> DataFrame:
    """Select `doc_id`, `text` and a `row` struct that protects input columns from name collisions.

    If `hollow` is set, the text in the struct is blanked to avoid shuffling it twice.
    """
    row = F.struct("*").withField("text", F.lit("")) if hollow else F.struct("*")
    return docs.select("doc_id", "text", row.alias("row"))
