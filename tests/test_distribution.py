"""Tests for work distribution: salting, size checks, shared staging and query plans."""

from __future__ import annotations

from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from newsbeat import MonthRange, files
from newsbeat.jobs import archive
from newsbeat.operators import distribution
from newsbeat.operators.relevance import (
    find_hot_version_keys,
    score_articles,
    score_rows,
)
from newsbeat.plans.catalog import JOBS
from newsbeat.sources.tables import read_table
from newsbeat.workspace import session_settings, shared_folder, stage, staging_scope
from tests.builders import make_article, make_dataframe
from tests.comparison import values

NO_BROADCAST_NO_AQE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.enabled": "false",
}


@pytest.fixture
def skewed(spark):
    key_expr = "CASE WHEN id % 3 = 0 THEN 0 WHEN id % 100 != 1 THEN id END AS key"
    return spark.range(3000).selectExpr("id", key_expr)


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        with session_settings(
            df.sparkSession, {"spark.sql.maxMetadataStringLength": "2000"}
        ):
            df.explain()
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("rows_per_key", [None, "n"])
def test_salted_join_matches_unsalted_join(skewed, monkeypatch, how, rows_per_key):
    monkeypatch.setattr(distribution, "ROWS_PER_SLICE", 10)
    lookup_df = skewed.filter("key % 2 = 0").groupBy("key").agg(F.count("*").alias("n"))
    salted_df = distribution.salted_join(skewed, lookup_df, ["key"], how, rows_per_key)
    assert values(salted_df) == values(skewed.join(lookup_df, "key", how))


def test_hot_key_is_distributed_evenly_across_partitions(spark, skewed, monkeypatch):
    monkeypatch.setattr(distribution, "ROWS_PER_SLICE", 10)
    with session_settings(spark, NO_BROADCAST_NO_AQE_CONF):
        keys_df = stage(skewed.select("key").distinct())
        joined_df = distribution.lookup(skewed, keys_df, ["key"], "left")
        partition_sizes = values(
            joined_df.groupBy(F.spark_partition_id()).count(), "count"
        )
    assert max(partition_sizes)[0] < 1.3 * 3000 / 8


def test_duplicate_hot_key_rows_are_distributed_across_partitions(spark, monkeypatch):
    monkeypatch.setattr(distribution, "ROWS_PER_SLICE", 10)
    duplicates_df = spark.range(3000, numPartitions=30).selectExpr("0 AS key")
    with session_settings(spark, NO_BROADCAST_NO_AQE_CONF):
        joined_df = distribution.salted_join(
            duplicates_df, stage(duplicates_df.distinct()), ["key"]
        )
        assert joined_df.select(F.spark_partition_id()).distinct().count() >= 6


def test_broadcast_requires_known_size_below_threshold(spark, skewed):
    assert not distribution.fits_broadcast(skewed)
    staged_df = stage(skewed)
    assert distribution.fits_broadcast(staged_df)
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1KB"}):
        assert not distribution.fits_broadcast(staged_df)


@pytest.mark.parametrize("limit_pushed_up_to", ["1000", "1"])
def test_top_per_group_with_and_without_window_group_limit(
    spark, skewed, limit_pushed_up_to
):
    conf = {"spark.sql.optimizer.windowGroupLimitThreshold": limit_pushed_up_to}
    with session_settings(spark, conf):
        top_df = distribution.top_per_group(skewed, ["key"], [F.desc("id")], 2)
        assert values(top_df.filter("key < 3")) == [
            (2, 2, 1),
            (2994, 0, 2),
            (2997, 0, 1),
        ]


@pytest.mark.parametrize(("row_group_size", "shuffled"), [(10_000, True), (10, False)])
def test_repartitions_only_tables_with_too_few_row_groups(
    spark, tmp_path, plan_of, row_group_size, shuffled
):
    pq.write_table(
        pa.table({"n": range(10_000)}), tmp_path / "t.parquet", row_group_size
    )
    df = distribution.repartition_if_needed(
        spark.read.parquet(str(tmp_path)), bytes_per_task=100
    )
    assert ("Exchange" in plan_of(df)) == shuffled


def test_stage_writes_to_checkpoint_dir(spark, skewed):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert all(checkpoint_dir in path for path in stage(skewed).inputFiles())


def test_staging_scope_cleans_up_only_its_own_tables(spark, skewed):
    unscoped_df = stage(skewed)
    with staging_scope(spark):
        scoped_df = stage(unscoped_df)
        assert scoped_df.count() == 3000
    assert not any(files.exists(spark, path) for path in scoped_df.inputFiles())
    assert unscoped_df.count() == stage(unscoped_df).count() == 3000


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_streaming_job_preserves_session_conf(spark, hostile_dir):
    original_conf = spark.conf.getAll
    JOBS["stream_keyword_sessions"](spark, hostile_dir)
    assert spark.conf.getAll == original_conf


def test_scoring_prunes_columns_and_avoids_python_udfs_and_explode(
    spark, sample_dir, plan_of
):
    plan = plan_of(JOBS["article_relevance"](spark, sample_dir))
    assert not any(
        fragment in plan for fragment in ("Python", "Generate", "web_url", "rank")
    )
    assert plan.count("Exchange") == 1


@pytest.mark.parametrize("copies", [1000, 1001])
def test_only_hot_version_keys_are_preaggregated(spark, plan_of, copies):
    articles_df = make_dataframe(spark, [make_article()] * copies + [make_article("b")])
    scored_df = score_articles(
        articles_df, much_copied=find_hot_version_keys(articles_df)
    )
    assert ("partial_count" in plan_of(scored_df)) == (copies > 1000)
    assert values(scored_df) == values(score_articles(articles_df))


def test_building_scoring_plan_triggers_no_spark_jobs(spark, sample_dir):
    context = spark.sparkContext
    context.setLocalProperty("spark.jobGroup.id", "planning")
    try:
        JOBS["article_relevance"](spark, sample_dir)
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    spark.range(1).collect()
    assert context.statusTracker().getJobIdsForGroup("planning") == []


@pytest.mark.parametrize("name", ["relevance_mean", "article_regroup"])
def test_means_and_counts_do_not_explode_keywords(spark, sample_dir, plan_of, name):
    assert "Generate" not in plan_of(JOBS[name](spark, sample_dir))


def test_score_rows_avoids_shuffle_and_reevaluation_in_filter(
    spark, sample_dir, plan_of
):
    scored_df = score_rows(read_table(spark, sample_dir, "articles")).filter(
        "relativity > 0.5"
    )
    plan = plan_of(scored_df)
    assert "Exchange" not in plan
    assert plan.count("aggregate(") == 1


def test_messages_are_parsed_in_single_plan_node(spark, sample_dir, plan_of):
    plan = plan_of(JOBS["ingest_loss_funnel"](spark, sample_dir))
    assert sum("from_json" in line for line in plan.splitlines()) == 1


@pytest.mark.parametrize(
    "name", ["top_articles_per_day", "trending_keywords", "review_sample"]
)
def test_rankings_apply_window_group_limit_before_shuffle(
    spark, sample_dir, plan_of, name
):
    lines = plan_of(JOBS[name](spark, sample_dir)).splitlines()
    assert any("WindowGroupLimit" in line and "Partial" in line for line in lines)


def test_index_lookup_pushes_down_token_filter(spark, hostile_dir, plan_of):
    assert "PushedFilters: [In(token" in plan_of(
        JOBS["token_index_lookup"](spark, hostile_dir)
    )


def test_month_range_prunes_landing_partitions(spark, hostile_dir, tmp_path, plan_of):
    archive.land_responses(
        read_table(spark, hostile_dir, "archive_responses"), str(tmp_path)
    )
    january_df = archive.read_landed(
        spark, str(tmp_path), MonthRange.parse("2022-01", "2022-01")
    )
    assert (
        "archive_month"
        in plan_of(january_df).split("PartitionFilters:")[1].split("Pushed")[0]
    )


def test_index_lookup_prunes_id_column_from_postings_scan(spark, hostile_dir, plan_of):
    lines = plan_of(JOBS["token_index_lookup"](spark, hostile_dir)).splitlines()
    (scan,) = [line for line in lines if "In(token" in line]
    assert "_id" not in scan.split("ReadSchema:")[1]
