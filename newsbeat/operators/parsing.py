"""Parse JSON text into typed articles. Malformed input is flagged and never fails a job."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsbeat.functions.times import parse_iso_time
from newsbeat.functions.wire import decode_payload, parse_object
from newsbeat.operators.distribution import with_column_no_pushdown
from newsbeat.schemas import ARTICLE, STRING, record

ALL_FIELDS = tuple(ARTICLE.names)
SCORING_FIELDS = (
    "_id",
    "abstract",
    "lead_paragraph",
    "headline",
    "keywords",
    "pub_date",
)

# Columns that sort messages in the order they were sent.
MESSAGE_ORDER = ["appended_at", "partition_no", "msg_offset"]


def parse_articles(
    df: DataFrame, text: Column, fields: Sequence[str] = ALL_FIELDS
) -> DataFrame:
    """Parse the article `fields` from each row's JSON `text` into columns, skipping other fields.

    `status` is `corrupt`, with all fields null, unless the text is a single well-formed object. It
    is `mistyped` if a requested field was set to null by a type mismatch, and `ok` otherwise.
    `pub_date_text` holds the raw date string.
    """
    field_types = {name: ARTICLE[name].dataType for name in fields} | {
        "pub_date": STRING
    }
    parsed = with_column_no_pushdown(
        df, "_parsed", parse_object(text, record(**field_types))
    )
    date_text = F.col("_parsed.value.pub_date")
    with_date = parsed.withColumns(
        {"pub_date_text": date_text, "_date": parse_iso_time(date_text)}
    )
    status = F.expr("""CASE WHEN _parsed IS NULL THEN 'corrupt'
                WHEN _parsed.mistyped OR (pub_date_text IS NOT NULL AND _date IS NULL)
                THEN 'mistyped'
                ELSE 'ok' END""")
    columns = {
        name: F.col("_date" if name == "pub_date" else f"_parsed.value.{name}")
        for name in fields
    }
    return with_date.withColumns(
        {"readable": F.col("_parsed").isNotNull(), "status": status, **columns}
    ).drop("_parsed", "_date")


def parse_messages(
    messages: DataFrame, fields: Sequence[str] = ALL_FIELDS
) -> DataFrame:
    """Run `parse_articles` on each message's `value`. Null or empty payloads get status `empty`."""
    parsed = parse_articles(messages, decode_payload(F.col("value")), fields)
    return parsed.withColumn("status", F.expr("if(length(value) > 0, status, 'empty')"))


def extract_message_articles(
    messages: DataFrame, fields: Sequence[str] = SCORING_FIELDS
) -> DataFrame:
    """Return the messages that contain a parseable article, with its `fields` added as columns."""
    return (
        parse_messages(messages, fields)
        .filter("readable")
        .select(*messages.columns, *fields)
    )
