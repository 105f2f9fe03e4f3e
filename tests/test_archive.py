from __future__ import annotations

import io
from datetime import datetime, timezone

import pytest

from newsbeat import MonthRange, Topic
from newsbeat.jobs import archive, publishing
from newsbeat.jobs.documents import backfill, document_store
from newsbeat.operators.responses import summarise_month_health, response_outcomes
from newsbeat.plans import sql
from newsbeat.plans.archive import archive_refetch_merge
from newsbeat.schemas import ARCHIVE_RESPONSE, POLL_SNAPSHOT
from newsbeat.sources.archive_service import ArchiveService, fetch_months, http_service
from newsbeat.sources.folders import AppendTable
from newsbeat.streaming.live import start_polling
from newsbeat.streaming.runs import StreamRun
from newsbeat.streaming.scoring import start_relevance_stream
from tests.builders import (
    make_article,
    timestamp_at,
    body,
    make_dataframe,
    make_response,
)
from tests.comparison import assert_same_table, collect_records, run_sql, values

# Dummy key for tests.
ACCESS_KEY = "not-a-real-key"

MONTHS = MonthRange.parse("2021-11", "2022-03")


@pytest.fixture
def responses(spark):
    rows = [
        make_response(
            1,
            [
                make_article("a", "war"),
                None,
                make_article("b", pub_date=timestamp_at(600)),
            ],
            "2021-12",
        ),
        make_response(2, '{"fault": 1}', "2022-01"),
        make_response(3, '{"response": {"docs": [{"_id": "cut"}', "2022-02"),
        make_response(4, None, "2022-02"),
        make_response(5, [], "2022-03"),
        make_response(6, [make_article("later")], "2022-04"),
    ]
    return make_dataframe(spark, rows, ARCHIVE_RESPONSE)


def test_month_health_reports_status_for_every_month(responses):
    outcomes_df = response_outcomes(responses.filter(MONTHS.contains()))
    assert values(summarise_month_health(outcomes_df, MONTHS)) == [
        (2021, 11, "missing", 0, 0),
        (2021, 12, "ok", 1, 3),
        (2022, 1, "no_docs", 1, 0),
        (2022, 2, "corrupt", 1, 0),
        (2022, 2, "missing", 1, 0),
        (2022, 3, "ok", 1, 0),
    ]


def test_requests_use_key_and_timeout_and_failures_do_not_leak_key(spark, tmp_path):
    key = ACCESS_KEY

    def fake_urlopen(request, timeout):
        endpoint, query = request.full_url.split("?")
        if "2021/12" in endpoint:
            raise OSError(f"cannot reach {request.full_url}")
        authorised = query == f"api-key={key}" and request.get_header("Api-key") == key
        return io.BytesIO(f"{endpoint}\n{timeout} {authorised} é".encode())

    months = MonthRange.parse("2021-12", "2022-01")
    fetched_df = fetch_months(
        spark, http_service("https://archive.example/", fake_urlopen), months, key
    )
    archive.land_responses(fetched_df, str(tmp_path))

    landed_df = archive.read_landed(spark, str(tmp_path))
    assert values(landed_df, "archive_month", "body", "failure") == [
        (1, "https://archive.example/2022/1.json\n360 True é", None),
        (12, None, "OSError"),
    ]
    assert key not in str(collect_records(landed_df))
    assert (tmp_path / "archive_year=2022" / "archive_month=1").is_dir()
    report_df = archive.landing_report(
        spark, str(tmp_path), MonthRange.parse("2021-11", "2022-01")
    )
    assert values(report_df, "request_path", "landed", "n_bytes") == [
        ("2021/11.json", False, None),
        ("2021/12.json", False, None),
        ("2022/1.json", True, 47),
    ]


def test_fetches_each_page_of_a_month_once(spark):
    service = ArchiveService(lambda path, page, key, timeout: [(page, path)], pages=3)
    fetched_df = fetch_months(
        spark, service, MonthRange.parse("2022-01", "2022-01"), ACCESS_KEY
    )
    assert values(fetched_df, "fetch_id", "body") == [
        (page, "2022/1.json") for page in range(3)
    ]


def test_refetches_current_month(spark, tmp_path):
    empty_body = body([])
    service = ArchiveService(lambda path, page, key, timeout: [(1, empty_body)])
    current_month = MonthRange.parse().last
    months = MonthRange(current_month - 1, current_month)
    for expected_counts in ([1, 1], [1, 2]):
        usable_counts = archive.land_missing_months(
            spark, service, months, "", str(tmp_path)
        )
        assert sorted(usable_counts.values()) == expected_counts


def test_poll_just_after_month_boundary_fetches_both_months(spark, tmp_path):
    def fetch(path, page, key, timeout):
        if path == "2022/3.json":
            raise TimeoutError
        yield 1, path

    now = datetime(2022, 3, 1, 0, 10, tzinfo=timezone.utc)
    snapshots = AppendTable(spark, str(tmp_path / "polls"), POLL_SNAPSHOT)
    run = StreamRun(str(tmp_path / "checkpoint"), {"once": True})
    query = start_polling(
        ArchiveService(fetch), ACCESS_KEY, snapshots, run, now=lambda: now
    )
    query.awaitTermination()
    landed_df = snapshots.read().filter("poll_id IS NOT NULL")
    assert values(landed_df, "archive_month", "polled_at", "body") == [
        (2, now, "2022/2.json"),
        (3, now, None),
    ]


def test_rebuilding_a_month_adds_new_rows_and_preserves_other_partitions(
    spark, responses, tmp_path
):
    landing_path = str(tmp_path / "landing")
    table_path = str(tmp_path / "table")
    archive.land_responses(responses, landing_path)
    archive.build_article_table(spark, landing_path, table_path)
    april_partition = tmp_path / "table" / "archive_year=2022" / "archive_month=4"
    april_files = sorted(april_partition.iterdir())

    refetched = [
        make_response(7, [make_article("c")], "2021-12"),
        make_response(8, [make_article("d")], "2022-04"),
    ]
    archive.land_responses(
        make_dataframe(spark, refetched, ARCHIVE_RESPONSE), landing_path
    )
    archive.build_article_table(
        spark, landing_path, table_path, MonthRange.parse("2021-12", "2021-12")
    )

    assert sorted(april_partition.iterdir()) == april_files
    assert values(
        archive.read_article_table(spark, table_path), "fetch_id", "doc_index", "_id"
    ) == [
        (1, 0, "a"),
        (1, 2, "b"),
        (6, 0, "later"),
        (7, 0, "c"),
    ]


def test_backfill_reports_failures_and_is_idempotent(spark, responses, tmp_path):
    store = document_store(spark, str(tmp_path))
    for _ in range(2):
        assert backfill(responses, MONTHS, store) == {
            "missing": 1,
            "corrupt": 1,
            "no_docs": 1,
        }
        assert values(store.read(), "_id", "relativity") == [("a", 0.2), ("b", 0.0)]
    assert store.history().filter("op = 'insert'").count() == 2


def test_backfill_into_large_store_reports_failures(
    spark, responses, tmp_path, either_join
):
    store = document_store(spark, str(tmp_path))
    backfill(responses, MONTHS, store, Topic(threshold=0.1))
    assert values(store.read(), "_id") == [("a",)]
    assert backfill(responses, MONTHS, store) == {
        "missing": 1,
        "corrupt": 1,
        "no_docs": 1,
    }


def test_backfill_reports_failures_when_no_response_is_valid(
    spark, responses, tmp_path
):
    february = MonthRange.parse("2022-02", "2022-02")
    store = document_store(spark, str(tmp_path))
    assert backfill(responses, february, store) == {"missing": 1, "corrupt": 1}


def test_scoring_stream_consumes_published_archive(spark, responses, tmp_path):
    log = publishing.message_log(spark, str(tmp_path / "log"))
    for _ in range(2):
        publishing.publish_archive(responses, MONTHS, log, write_id="winter")
    store = document_store(spark, str(tmp_path / "store"))
    run = StreamRun.until_caught_up(str(tmp_path / "checkpoint"))
    start_relevance_stream(log.stream(), store, run).awaitTermination()
    assert values(store.read(), "_id", "keywords") == [("a", ["Tag"])]


def test_upsert_responses_is_idempotent(spark, responses, tmp_path):
    store = archive.article_store(spark, str(tmp_path))
    existing_rows = [
        make_article("a", "old", source="Wire"),
        make_article("b", pub_date=timestamp_at(600)),
        make_article("z"),
    ]
    archive.load_articles(make_dataframe(spark, existing_rows), store)
    archive.upsert_responses(responses, store)
    merged_rows = values(store.read())
    assert values(archive.merge_report(store, 1), "_id", "action") == [
        ("a", "updated"),
        ("b", "unchanged"),
        ("later", "inserted"),
        ("z", "kept"),
    ]
    assert store.read().filter("source IS NOT NULL").isEmpty()
    archive.upsert_responses(responses, store)
    assert values(store.read()) == merged_rows


def test_full_archive_merge_does_not_persist_or_count(
    spark, hostile_dir, either_join, monkeypatch
):
    for method in ("persist", "count"):
        monkeypatch.setattr(type(spark.range(0)), method, None)
    expected = run_sql(sql.load_statements()["archive_refetch_merge"], hostile_dir)
    assert_same_table(archive_refetch_merge(spark, hostile_dir).toArrow(), expected)


def test_merge_report_prunes_unused_columns(spark, tmp_path, capsys):
    store = archive.article_store(spark, str(tmp_path))
    archive.load_articles(make_dataframe(spark, [make_article()]), store)
    archive.merge_report(store, 1).explain("formatted")
    (read_schema,) = [
        line for line in capsys.readouterr().out.splitlines() if "ReadSchema" in line
    ]
    assert "lead_paragraph" in read_schema
    assert not any(
        name in read_schema for name in ("keywords", "web_url", "section_name")
    )


def test_merge_report_is_null_safe_and_ignores_untracked_fields(spark, tmp_path):
    blank = make_article("blank", None, None, None)
    titled = make_article("titled", headline={"main": "Old", "kicker": "Old"})
    existing_rows = [
        blank,
        blank,
        titled,
        titled | {"_id": "retagged"},
        make_article("emptied"),
        make_article(None),
    ]
    fetched_rows = [
        blank,
        make_article("titled", headline={"main": "New", "kicker": "Old"}),
        make_article(
            "retagged", keywords=["New"], headline={"main": "Old", "kicker": "New"}
        ),
        make_article("emptied"),
        make_article("emptied", None),
        make_article(None),
    ]
    store = archive.article_store(spark, str(tmp_path))
    archive.load_articles(make_dataframe(spark, existing_rows), store)
    archive.upsert_responses(
        make_dataframe(spark, [make_response(1, fetched_rows)], ARCHIVE_RESPONSE), store
    )
    assert values(
        archive.merge_report(store, 1), "_id", "abstract", "head_main", "action"
    ) == [
        ("blank", None, None, "unchanged"),
        ("emptied", None, None, "updated"),
        ("retagged", "", "Old", "unchanged"),
        ("titled", "", "New", "updated"),
    ]
