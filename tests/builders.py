"""Test data builders. All articles, names and malformed messages are synthetic."""

from __future__ import annotations

import json
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from newsbeat import schemas
from newsbeat.streaming.runs import StreamRun

BASE_TIME = datetime(2022, 3, 1, 12, tzinfo=timezone.utc)
HOUR, DAY = 3600, 86400


def timestamp_at(seconds: float) -> datetime:
    return BASE_TIME + timedelta(seconds=seconds)


def make_article(
    _id="a", text="", keywords=("Tag",), pub_date=BASE_TIME, kind="subject", **overrides
) -> dict:
    tags = keywords and [
        {"name": kind, "value": value, "rank": rank, "major": "N"}
        for rank, value in enumerate(keywords, 1)
    ]
    base_fields = {"_id": _id, "abstract": text, "keywords": tags, "pub_date": pub_date}
    return dict.fromkeys(schemas.ARTICLE.names) | base_fields | overrides


def to_json(value, **options) -> str:
    return json.dumps(value, default=datetime.isoformat, **options)


def message(offset: int, payload, appended_at=BASE_TIME, partition=0) -> dict:
    value = to_json(payload).encode() if isinstance(payload, dict) else payload
    return {
        "msg_offset": offset,
        "partition_no": partition,
        "appended_at": appended_at,
        "value": value,
    }


def body(docs) -> str | None:
    return to_json({"response": {"docs": docs}}) if isinstance(docs, list) else docs


def make_response(fetch_id: int, docs, month="2022-01", fetched_at=BASE_TIME) -> dict:
    year, month = map(int, month.split("-"))
    return {
        "fetch_id": fetch_id,
        "archive_year": year,
        "archive_month": month,
        "fetched_at": fetched_at,
        "body": body(docs),
    }


def make_poll(poll_id: int, docs, polled_at=BASE_TIME) -> dict:
    return {
        "poll_id": poll_id,
        "archive_year": polled_at.year,
        "archive_month": polled_at.month,
        "polled_at": polled_at,
        "body": body(docs),
    }


def make_change_event(
    change_id: int, operation: str, article_id="a", changed_at=BASE_TIME, headline=None
) -> dict:
    document = {"head_main": headline, "pub_date": BASE_TIME, "keywords": ["Tag", None]}
    return {
        "change_id": change_id,
        "operation_type": operation,
        "changed_at": changed_at,
        "article_id": article_id,
        "full_document": document if operation in ("insert", "replace") else None,
    }


def make_label_rows(*labels: tuple[str | None, bool | None]) -> list[dict]:
    return [
        {"label_id": label_id, "article_id": _id, "relevant": relevant}
        for label_id, (_id, relevant) in enumerate(labels)
    ]


def make_watchlist(watchlist_id: int, terms, threshold=None) -> dict:
    return {"watchlist_id": watchlist_id, "terms": terms, "threshold": threshold}


def make_arrow_table(rows: list[dict], schema) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def make_dataframe(spark, rows: list[dict], schema=schemas.ARTICLE):
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


class MicroBatchSource:
    """A streaming file source that tests populate one micro-batch at a time."""

    def __init__(self, spark, folder: Path, schema=schemas.MESSAGE):
        self._schema = schema
        self._input = folder / "input"
        self._input.mkdir(parents=True)
        self._batches = 0
        self.stream = spark.readStream.schema(schema).parquet(str(self._input))
        self.run = StreamRun.until_caught_up(str(folder / "checkpoint"))

    def table(self):
        return self.stream.sparkSession.read.schema(self._schema).parquet(
            str(self._input)
        )

    def add(self, rows: list[dict]) -> None:
        self._batches += 1
        temp_path = self._input.parent / "draft.parquet"
        pq.write_table(make_arrow_table(rows, self._schema), temp_path)
        temp_path.rename(self._input / f"{self._batches}.parquet")

    def play(self, start_query, *batches: list[dict]) -> list:
        """Add each batch in turn, restarting the query and running it to completion each time."""
        queries = []
        for rows in batches:
            self.add(rows)
            queries.append(start_query())
            queries[-1].awaitTermination()
        return queries

    def crash_before_commit(self) -> None:
        """Delete the latest commit file to simulate a crash right after writing the last batch."""
        commits_dir = Path(self.run.checkpoint) / "commits"
        last_batch_id = max(
            int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
        )
        (commits_dir / str(last_batch_id)).unlink()
        (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)
