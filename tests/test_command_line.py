from __future__ import annotations

import json
from dataclasses import replace
from datetime import UTC, datetime
from pathlib import Path

import pytest

from newsbeat.__main__ import main
from newsbeat.jobs.documents import DOCUMENT_SCHEMA, document_store
from newsbeat.plans.catalog import JOBS
from newsbeat.schemas import MESSAGE, SCORED_ARTICLE, STRING, record
from newsbeat.sources import connectors
from newsbeat.sources.archive_service import ArchiveService
from newsbeat.streaming.runs import StreamRun, read_output
from tests.builders import MicroBatchSource, make_article, timestamp_at, body, message
from tests.comparison import values


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr("newsbeat.__main__.build_session", lambda: spark)


def test_list_prints_every_job_with_description(capsys):
    main(["list"])
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(JOBS)
    assert all(line.endswith(".") for line in lines)


def test_readme_documents_every_job():
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    assert [name for name in JOBS if f"| `{name}` |" not in readme] == []


def test_run_writes_job_output(spark, hostile_dir, tmp_path):
    output_path = str(tmp_path / "result")
    main(["run", "article_relevance", "--tables", hostile_dir, "--output", output_path])
    expected_df = JOBS["article_relevance"](spark, hostile_dir)
    assert values(spark.read.parquet(output_path)) == values(expected_df)


def test_ingest_retries_only_failed_months(spark, tmp_path, monkeypatch):
    key_file = tmp_path / "key"
    output_dir = str(tmp_path / "news")
    # Dummy access key.
    key_file.write_text("not-a-real-key\n")
    cli_args = ["--service", "https://archive.example", "--key-file", str(key_file)]
    cli_args += [
        "--folder",
        output_dir,
        "--start",
        "2021-12",
        "--end",
        "2022-01",
        "--terms",
        "gas",
    ]

    def run_ingest(responses: dict[str, str]) -> list[tuple]:
        service = ArchiveService(
            lambda path, page, key, timeout: [(len(responses), responses[path])]
        )
        monkeypatch.setattr("newsbeat.__main__.http_service", lambda url: service)
        main(["ingest", *cli_args])
        return values(
            read_output(spark, f"{output_dir}/inserts", DOCUMENT_SCHEMA),
            "_id",
            "relativity",
        )

    assert run_ingest({"2021/12.json": body([make_article("a", "gas")])}) == [
        ("a", 1.0)
    ]
    all_responses = {
        "2021/12.json": body([make_article("unasked")]),
        "2022/1.json": body([make_article("b")]),
    }
    assert (
        run_ingest(all_responses)
        == run_ingest(all_responses)
        == [("a", 1.0), ("b", 0.0)]
    )
    assert document_store(spark, f"{output_dir}/documents").last_commit() == 2


def test_follow_writes_scored_messages_to_store(spark, tmp_path, monkeypatch):
    source = MicroBatchSource(spark, tmp_path)
    output_dir = str(tmp_path / "news")
    source.add(
        [
            message(0, make_article("a", "war")),
            message(1, make_article("b", pub_date=timestamp_at(60))),
        ]
    )
    monkeypatch.setattr("newsbeat.__main__.kafka_messages", lambda *args: source.stream)
    monkeypatch.setattr("newsbeat.__main__.StreamRun", StreamRun.until_caught_up)
    main(
        [
            "follow",
            "--servers",
            "broker.example:9092",
            "--kafka-topic",
            "t",
            "--folder",
            output_dir,
        ]
    )
    stored_df = document_store(spark, f"{output_dir}/documents").read()
    assert values(stored_df, "_id", "relativity") == [("a", 0.2)]


@pytest.fixture
def service_options(tmp_path, monkeypatch):
    """Return CLI arguments for a stub service with one article per month, dated an hour apart."""
    responses = {
        f"{year}/{month}.json": body(
            [
                make_article(
                    f"{year}/{month}", pub_date=timestamp_at(3600 * (12 * year + month))
                )
            ]
        )
        for year in range(datetime.now(UTC).year - 1, datetime.now(UTC).year + 2)
        for month in range(1, 13)
    }
    service = ArchiveService(lambda path, page, key, timeout: [(1, responses[path])])
    monkeypatch.setattr("newsbeat.__main__.http_service", lambda url: service)
    # Dummy secret, used as both the access key and the connection string.
    (tmp_path / "secret").write_text("not-a-real-secret")
    cli_args = [
        "--service",
        "https://archive.example",
        "--key-file",
        str(tmp_path / "secret"),
    ]
    return [
        *cli_args,
        "--folder",
        str(tmp_path),
        "--start",
        f"{datetime.now(UTC).year - 1}-12",
    ]


def test_ingest_restart_rescores_only_current_month(spark, tmp_path, service_options):
    for _ in range(2):
        main(["ingest", *service_options])
    rescored_df = (
        document_store(spark, str(tmp_path / "documents"))
        .history()
        .filter("commit_no > 1")
    )
    assert values(rescored_df, "_id") == [
        (f"{datetime.now(UTC).year}/{datetime.now(UTC).month}",)
    ]


def test_publish_and_relay_send_articles_to_mongodb_via_kafka(
    spark, tmp_path, monkeypatch, service_options
):
    def redirect_to_parquet(connector_factory, name):
        options = {"path": str(tmp_path / name)}
        return lambda *args: replace(
            connector_factory(*args), format="parquet", options=options
        )

    for name in ("kafka_topic", "mongodb_collection"):
        monkeypatch.setattr(
            f"newsbeat.__main__.{name}",
            redirect_to_parquet(getattr(connectors, name), name),
        )
    cli_args = [
        *service_options,
        "--servers",
        "broker.example:9092",
        "--kafka-topic",
        "t",
    ]
    main(["publish", *cli_args])
    n_published = spark.read.parquet(str(tmp_path / "kafka_topic")).count()

    message_stream = spark.readStream.schema(MESSAGE).parquet(
        str(tmp_path / "kafka_topic")
    )
    monkeypatch.setattr(
        "newsbeat.__main__.kafka_messages", lambda *args: message_stream
    )
    cli_args += ["--collection", "news.scored", "--uri-file", str(tmp_path / "secret")]
    main(["relay", *cli_args, "--no-archive", "--max-per-batch", "100"])
    documents_df = spark.read.parquet(str(tmp_path / "mongodb_collection"))
    assert documents_df.columns == SCORED_ARTICLE.names
    assert documents_df.count() == n_published - 1 > 0


def test_watch_copies_change_stream(spark, tmp_path, monkeypatch, service_options):
    source = MicroBatchSource(spark, tmp_path, record(event=STRING))
    source.add(
        [{"event": json.dumps({"_id": {"_data": "1"}, "operationType": "drop"})}]
    )
    monkeypatch.setattr(
        "newsbeat.__main__.mongodb_changes", lambda *args: source.stream
    )
    monkeypatch.setattr("newsbeat.__main__.StreamRun", StreamRun.until_caught_up)
    cli_args = ["watch", "--folder", str(tmp_path), "--collection", "news.scored"]
    with pytest.raises(SystemExit):
        main(cli_args)
    main([*cli_args, "--uri-file", str(tmp_path / "secret")])
    changes_df = spark.read.parquet(str(tmp_path / "changes"))
    assert values(changes_df, "change_id", "operation_type") == [(1, "drop")]
