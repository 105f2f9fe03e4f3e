"""Find news articles relevant to a topic."""

from __future__ import annotations

from argparse import ArgumentParser, BooleanOptionalAction, Namespace
from collections.abc import Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from newsbeat.jobs.documents import DocumentSink, document_store
from newsbeat.months import DEFAULT_START, MonthRange
from newsbeat.plans.catalog import JOBS
from newsbeat.schemas import CHANGE_EVENT
from newsbeat.session import build_session
from newsbeat.sources.archive_service import http_service
from newsbeat.sources.connectors import (
    kafka_messages,
    kafka_topic,
    mongodb_changes,
    mongodb_collection,
)
from newsbeat.sources.folders import AppendTable
from newsbeat.streaming.changes import start_change_ingest
from newsbeat.streaming.ingest import Queries, ServiceIntake
from newsbeat.streaming.runs import StreamRun
from newsbeat.streaming.scoring import start_relevance_stream
from newsbeat.topic import DEFAULT_TERMS, Topic
from newsbeat.workspace import staging_scope


def list_jobs(options: Namespace) -> None:
    """List the built-in jobs and their descriptions."""
    print("\n".join(f"{name:32}{job.__doc__}" for name, job in JOBS.items()))


def run_job(options: Namespace) -> None:
    """Run a built-in job on a directory of input tables."""
    spark = build_session()
    with staging_scope(spark):
        result = JOBS[options.job](spark, options.tables)
        if options.output:
            result.write.parquet(options.output)
        else:
            result.show()


def ingest(options: Namespace) -> None:
    """Score and store articles from the archive service by backfill, live polling or both."""
    spark, run = build_session(), _run(options)
    _await_queries(
        spark,
        run,
        _build_ingestion(spark, options).start_into_store(run, _build_topic(options)),
    )


def publish(options: Namespace) -> None:
    """Publish raw articles from the archive service to a Kafka topic."""
    spark = build_session()
    run = _run(options).part(f"to-{options.kafka_topic}")
    kafka_sink = kafka_topic(options.servers, options.kafka_topic)
    _await_queries(
        spark, run, _build_ingestion(spark, options).start_into_log(kafka_sink, run)
    )


def follow(options: Namespace) -> None:
    """Score messages from a Kafka topic and write them to a store or collection until stopped."""
    spark = build_session()
    run = StreamRun(f"{options.folder}/checkpoints/{options.kafka_topic}-messages")
    messages = _read_messages(spark, options, options.starting_offsets)
    start_relevance_stream(
        messages, _build_sink(spark, options), run, _build_topic(options)
    ).awaitTermination()


def relay(options: Namespace) -> None:
    """Run `publish` and `follow` together, scoring the Kafka topic from its earliest offset."""
    spark = build_session()
    run = _run(options).part(f"to-{options.kafka_topic}")
    queries = _build_ingestion(spark, options).start_into_log(
        kafka_topic(options.servers, options.kafka_topic),
        run,
        messages=_read_messages(spark, options, "earliest"),
        collection=_build_sink(spark, options),
        topic=_build_topic(options),
    )
    _await_queries(spark, run, queries)


def watch(options: Namespace) -> None:
    """Append a collection's change stream to the `changes` table until stopped."""
    spark = build_session()
    start_change_ingest(
        mongodb_changes(spark, *_read_collection_config(options)),
        AppendTable(spark, f"{options.folder}/changes", CHANGE_EVENT),
        StreamRun(f"{options.folder}/checkpoints/{options.collection}-changes"),
        options.operations,
    ).awaitTermination()


def _build_topic(options: Namespace) -> Topic:
    return Topic(options.terms, options.threshold)


def _run(options: Namespace) -> StreamRun:
    checkpoint = f"{options.folder}/checkpoints"
    return (
        StreamRun(checkpoint) if options.live else StreamRun.until_caught_up(checkpoint)
    )


def _build_ingestion(spark: SparkSession, options: Namespace) -> ServiceIntake:
    months = MonthRange.parse(options.start, options.end) if options.archive else None
    service = http_service(options.service)
    api_key = options.key_file.read_text().strip()
    return ServiceIntake(spark, service, api_key, options.folder, months, options.live)


def _read_messages(
    spark: SparkSession, options: Namespace, starting_offsets: str
) -> DataFrame:
    return kafka_messages(
        spark,
        options.servers,
        options.kafka_topic,
        starting_offsets,
        options.max_per_batch,
    )


def _read_collection_config(options: Namespace) -> list[str]:
    return [options.uri_file.read_text().strip(), *options.collection.split(".", 1)]


def _build_sink(spark: SparkSession, options: Namespace) -> DocumentSink:
    if options.collection:
        return mongodb_collection(*_read_collection_config(options))
    return document_store(spark, f"{options.folder}/documents")


def _await_queries(spark: SparkSession, run: StreamRun, queries: Queries) -> None:
    """Wait for all queries to finish or, if they run indefinitely, for any one to terminate."""
    if not run.trigger:
        spark.streams.awaitAnyTermination()
        return
    for query in queries.values():
        query.awaitTermination()


def build_parser() -> ArgumentParser:
    state, service, kafka, scoring, database = (
        ArgumentParser(add_help=False) for _ in range(5)
    )
    state.add_argument(
        "--folder", required=True, help="where results and progress live"
    )

    service.add_argument(
        "--service", required=True, help="the archive service's base URL"
    )
    service.add_argument(
        "--key-file", required=True, type=Path, help="a file with the access key"
    )
    service.add_argument(
        "--start", default=DEFAULT_START, help="the first month, as YYYY-MM"
    )
    service.add_argument("--end", help="the last month (default: the current one)")
    service.add_argument("--archive", action=BooleanOptionalAction, default=True)
    service.add_argument("--live", action=BooleanOptionalAction, default=False)

    kafka.add_argument("--servers", required=True, help="the Kafka bootstrap servers")
    kafka.add_argument("--kafka-topic", required=True)
    kafka.add_argument(
        "--max-per-batch", type=int, help="the most messages to read at a time"
    )

    scoring.add_argument(
        "--terms", nargs="+", default=DEFAULT_TERMS, help="the topic's words"
    )
    scoring.add_argument(
        "--threshold", type=float, default=0.0, help="the least score to keep"
    )

    database.add_argument(
        "--collection", help="a MongoDB collection, as DATABASE.COLLECTION"
    )
    database.add_argument(
        "--uri-file", type=Path, help="a file with its connection string"
    )

    parser = ArgumentParser(prog="newsbeat", description=__doc__)
    commands = parser.add_subparsers(required=True)

    def add_command(name: str, action, *parents: ArgumentParser) -> ArgumentParser:
        command = commands.add_parser(name, help=action.__doc__, parents=parents)
        command.set_defaults(action=action)
        return command

    add_command("list", list_jobs)

    command = add_command("run", run_job)
    command.add_argument("job", choices=JOBS, metavar="job")
    command.add_argument("--tables", required=True, help="the folder of input tables")
    command.add_argument(
        "--output", help="a new folder for the result (default: show some rows)"
    )

    add_command("ingest", ingest, state, service, scoring)
    add_command("publish", publish, state, service, kafka)
    add_command("relay", relay, state, service, kafka, scoring, database)

    command = add_command("follow", follow, state, kafka, scoring, database)
    command.add_argument(
        "--starting-offsets", default="latest", help="used on the first run only"
    )

    command = add_command("watch", watch, state, database)
    command.add_argument(
        "--operations", nargs="+", help="such as insert (default: all)"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    parser = build_parser()
    options = parser.parse_args(argv)
    collection = getattr(options, "collection", None) or ""
    if (collection or options.action is watch) and not (
        "." in collection and options.uri_file
    ):
        parser.error(
            "a collection needs --collection DATABASE.COLLECTION and --uri-file"
        )
    options.action(options)


if __name__ == "__main__":
    main()
