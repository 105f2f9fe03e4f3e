"""Explicit schemas. Nothing is inferred from data, and every field is nullable."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

STRING = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
BINARY = BinaryType()
DATE = DateType()
TIMESTAMP = TimestampType()
STRINGS = ArrayType(STRING)


def record(*base_schemas: StructType, **fields: DataType) -> StructType:
    """Build a struct type from the fields of `base_schemas`, followed by `fields`."""
    base_fields = [field for schema in base_schemas for field in schema]
    return StructType(
        base_fields + [StructField(name, dtype) for name, dtype in fields.items()]
    )


ARTICLE = record(
    _id=STRING,
    abstract=STRING,
    web_url=STRING,
    lead_paragraph=STRING,
    source=STRING,
    headline=MapType(STRING, STRING),
    keywords=ArrayType(record(name=STRING, value=STRING, rank=INT, major=STRING)),
    pub_date=TIMESTAMP,
    section_name=STRING,
    subsection_name=STRING,
    type_of_material=STRING,
)

SCORED_ARTICLE = record(
    _id=STRING,
    abstract=STRING,
    lead_paragraph=STRING,
    head_main=STRING,
    pub_date=TIMESTAMP,
    timestamp=TIMESTAMP,
    keywords=STRINGS,
    relativity=DOUBLE,
)

MESSAGE = record(msg_offset=LONG, partition_no=INT, appended_at=TIMESTAMP, value=BINARY)

ARCHIVE_RESPONSE = record(
    fetch_id=LONG,
    archive_year=INT,
    archive_month=INT,
    fetched_at=TIMESTAMP,
    body=STRING,
)

POLL_SNAPSHOT = record(
    poll_id=LONG, archive_year=INT, archive_month=INT, polled_at=TIMESTAMP, body=STRING
)

CHANGE_EVENT = record(
    change_id=LONG,
    operation_type=STRING,
    changed_at=TIMESTAMP,
    article_id=STRING,
    full_document=record(head_main=STRING, pub_date=TIMESTAMP, keywords=STRINGS),
)

VERDICT = record(
    label_id=LONG,
    article_id=STRING,
    reviewer_id=LONG,
    relevant=BOOLEAN,
    judged_at=TIMESTAMP,
)

WATCHLIST = record(watchlist_id=LONG, title=STRING, terms=STRINGS, threshold=DOUBLE)
