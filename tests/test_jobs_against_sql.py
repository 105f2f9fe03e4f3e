"""Test that built-in jobs match their reference SQL and handle empty or null input."""

from __future__ import annotations

import pytest

from newsbeat.plans import sql
from newsbeat.plans.catalog import JOBS
from tests import builders
from tests.comparison import assert_same_table, run_sql
from tests.hostile import write_tables

STATEMENTS = sql.load_statements()

SKEW_HANDLING_JOBS = [
    "article_relevance",
    "article_revision_history",
    "document_sink",
    "keyword_cooccurrence",
    "keyword_relevance_profile",
    "ranked_topic_search",
    "related_term_suggestions",
    "stream_watchlist_alerts",
    "token_index_build",
    "trending_keywords",
    "watchlist_relevance",
]

# Reports that return a fixed number of rows regardless of the input.
EMPTY_INPUT_ROW_COUNTS = {
    "archive_fault_isolation": 7,
    "term_hit_breakdown": 20,
    "term_weight_fit": 6,
    "threshold_precision_recall": 21,
}


@pytest.fixture(scope="module")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(scope="module")
def null_dir(tmp_path_factory):
    tables = {
        "articles": [
            {},
            {"_id": "a"},
            {"_id": "b", "keywords": [None], "pub_date": builders.BASE_TIME},
        ],
        "topic_messages": [builders.message(0, None), builders.message(1, {})],
        "archive_responses": [
            builders.make_response(0, None),
            builders.make_response(1, [None]),
        ],
        "poll_snapshots": [builders.make_poll(0, None), builders.make_poll(1, [{}])],
        "collection_changes": [builders.make_change_event(0, "update", None)],
        "relevance_labels": [{"label_id": 0}],
        "watchlists": [{"watchlist_id": 0}],
    }
    return write_tables(tmp_path_factory.mktemp("nulls"), tables)


@pytest.mark.parametrize("name", STATEMENTS)
def test_job_matches_reference_sql(spark, any_dir, name):
    assert_same_table(
        JOBS[name](spark, any_dir).toArrow(), run_sql(STATEMENTS[name], any_dir)
    )


@pytest.mark.parametrize("either_join", ["salted"], indirect=True)
@pytest.mark.parametrize("name", SKEW_HANDLING_JOBS)
def test_job_matches_reference_sql_with_salted_joins(
    spark, hostile_dir, either_join, name
):
    actual = JOBS[name](spark, hostile_dir).toArrow()
    assert_same_table(actual, run_sql(STATEMENTS[name], hostile_dir))


@pytest.mark.parametrize("name", JOBS)
def test_job_handles_empty_tables(spark, empty_dir, name):
    assert len(JOBS[name](spark, empty_dir).collect()) == EMPTY_INPUT_ROW_COUNTS.get(
        name, 0
    )


@pytest.mark.parametrize("name", JOBS)
def test_job_handles_null_values(spark, null_dir, name):
    actual = JOBS[name](spark, null_dir).toArrow()
    if name in STATEMENTS:
        assert_same_table(actual, run_sql(STATEMENTS[name], null_dir))
