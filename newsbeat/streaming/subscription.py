"""Read a file-based message log from a given start position."""

from __future__ import annotations

import json
from collections.abc import Mapping
from datetime import datetime
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from newsbeat.functions.wire import decode_payload
from newsbeat.schemas import INT, LONG, STRING, record
from newsbeat.streaming.runs import StreamRun

StartPosition = Literal["earliest", "latest"] | datetime | Mapping[int, int]

RECEIVED_TEXT = record(partition_no=INT, msg_offset=LONG, n_bytes=INT, text=STRING)


def get_offsets_to_skip(
    log_df: DataFrame, start_position: StartPosition
) -> dict[int, int]:
    """Return the last offset to skip in each partition of `log_df`.

    A timestamp resolves to the latest offsets appended before it; a mapping is used as is.
    """
    if isinstance(start_position, Mapping):
        return dict(start_position)
    if start_position == "earliest":
        return {}
    if isinstance(start_position, datetime):
        log_df = log_df.filter(F.col("appended_at") < start_position)
    elif start_position != "latest":
        raise ValueError(f"unknown start position {start_position!r}")
    return dict(log_df.groupBy("partition_no").agg(F.max("msg_offset")).collect())


def subscribe(
    messages: DataFrame,
    log_df: DataFrame,
    run: StreamRun,
    start_position: StartPosition = "latest",
) -> DataFrame:
    """Return the `messages` stream from `start_position`; `log_df` is a batch view of the same log.

    Offsets are resolved on the run's first start and saved with its checkpoint, so a restart
    does not skip messages that arrived in the meantime.
    """
    offsets_json = run.fixed_at_first_start(
        messages.sparkSession,
        "start-position",
        lambda: json.dumps(get_offsets_to_skip(log_df, start_position)),
    )
    offsets = F.from_json(F.lit(offsets_json), "map<string, bigint>")
    last_skipped_offset = F.try_element_at(
        offsets, F.col("partition_no").cast("string")
    )
    return messages.filter(
        last_skipped_offset.isNull() | (F.col("msg_offset") > last_skipped_offset)
    )


def start_text_reader(messages: DataFrame, path: str, run: StreamRun) -> StreamingQuery:
    """Decode each message and append it to `path`; `text` is null for invalid UTF-8."""
    decoded_df = messages.select(
        "partition_no",
        "msg_offset",
        F.octet_length("value").alias("n_bytes"),
        decode_payload(F.col("value")).alias("text"),
    )
    return run.to_folder(decoded_df, path)
