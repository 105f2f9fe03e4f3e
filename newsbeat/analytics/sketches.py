"""Approximate distinct counts per section from stored, mergeable monthly HyperLogLog sketches."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsbeat.functions.times import utc_month_name
from newsbeat.operators.articles import keyword_values

# 2^14 registers: at most 16 KiB per sketch, with a standard error of 0.8%.
REGISTER_BITS = 14


def monthly_sketches(
    articles: DataFrame, register_bits: int = REGISTER_BITS
) -> DataFrame:
    """Compute the exact row count and HLL sketches of ids and keywords per section and month."""
    exploded = (
        articles.dropna(subset=["section_name", "pub_date"])
        .withColumn("month", utc_month_name("pub_date"))
        .select("section_name", "month", "_id", F.posexplode_outer(keyword_values()))
    )
    is_first = F.coalesce("pos", F.lit(0)) == 0
    # Ids are hashed first because a sketch ignores empty strings.
    id_hash = F.when(is_first & F.isnotnull("_id"), F.xxhash64("_id"))
    return exploded.groupBy("section_name", "month").agg(
        F.count_if(is_first).alias("n_rows"),
        F.hll_sketch_agg(id_hash, register_bits).alias("articles"),
        F.hll_sketch_agg(F.nullif("col", F.lit("")), register_bits).alias("keywords"),
    )


def estimate_distinct(sketches: DataFrame) -> DataFrame:
    """Estimate distinct counts per section for each month in `sketches` and for `all` combined.

    Filter the sketches by `month` first to get any other range.
    """

    def estimate_cardinality(col_name: str) -> Column:
        return F.hll_sketch_estimate(F.hll_union_agg(col_name)).alias(
            f"approx_{col_name}"
        )

    return (
        sketches.withColumn("period", F.explode(F.array("month", F.lit("all"))))
        .groupBy("section_name", "period")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            estimate_cardinality("articles"),
            estimate_cardinality("keywords"),
        )
    )
