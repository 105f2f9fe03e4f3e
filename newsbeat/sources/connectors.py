"""Sources and sinks for Kafka and document databases, using their Spark connectors.

A `Connector` can be used wherever a job writes to a message log or upserts into a store. The
connector's jar must be on the classpath.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsbeat.schemas import SCORED_ARTICLE, STRING, record

# Kafka producer limits in bytes. The buffer holds three maximum-size requests.
MAX_REQUEST_BYTES = 20 * 1024 * 1024
BUFFER_BYTES = 3 * MAX_REQUEST_BYTES


@dataclass(frozen=True)
class Connector:
    """A generic Spark batch sink. `columns` selects the columns to write."""

    format: str
    options: Mapping[str, str] = field(repr=False)
    columns: Sequence[str] = ("*",)

    def append(self, rows: DataFrame, write_id: str | None = None) -> bool:
        """Append `rows`. Write ids are not tracked, so a replayed batch is written again."""
        writer = rows.select(*self.columns).write.format(self.format)
        writer.options(**self.options).mode("append").save()
        return True

    def upsert(self, rows: DataFrame, write_id: str | None = None) -> bool:
        """Write documents to a sink that upserts by `_id`, which makes replays idempotent."""
        return self.append(rows.dropna(subset=["_id"]), write_id)


def kafka_topic(servers: str, topic: str) -> Connector:
    """Create a sink that writes messages without keys to a Kafka topic."""
    options = {
        "kafka.bootstrap.servers": servers,
        "kafka.max.request.size": str(MAX_REQUEST_BYTES),
        "kafka.buffer.memory": str(BUFFER_BYTES),
        "topic": topic,
    }
    return Connector("kafka", options, columns=("value",))


def mongodb_collection(uri: str, database: str, collection: str) -> Connector:
    """Create a sink that upserts scored articles into a MongoDB collection by `_id`."""
    options = {
        "connection.uri": uri,
        "database": database,
        "collection": collection,
        "operationType": "replace",
    }
    return Connector("mongodb", options, columns=SCORED_ARTICLE.names)


def mongodb_changes(
    spark: SparkSession, uri: str, database: str, collection: str
) -> DataFrame:
    """Read a MongoDB collection's change stream, with each `event` as extended JSON."""
    # The connector returns nested fields as JSON text when they are declared as strings.
    json_fields = ["_id", "wallTime", "documentKey", "fullDocument"]
    schema = record(**dict.fromkeys(["operationType", *json_fields], STRING))
    options = {"connection.uri": uri, "database": database, "collection": collection}
    events = spark.readStream.format("mongodb").schema(schema).options(**options).load()
    parsed_columns = [F.try_parse_json(name).alias(name) for name in json_fields]
    return events.select(
        F.to_json(F.struct("operationType", *parsed_columns)).alias("event")
    )


def kafka_messages(
    spark: SparkSession,
    servers: str,
    topic: str,
    starting_offsets: str = "latest",
    max_per_batch: int | None = None,
) -> DataFrame:
    """Read a Kafka topic as a stream. `starting_offsets` applies to a job's first run only."""
    reader = spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers)
    reader = reader.options(subscribe=topic, startingOffsets=starting_offsets)
    reader = reader.option("minPartitions", spark.sparkContext.defaultParallelism)
    if max_per_batch is not None:
        reader = reader.option("maxOffsetsPerTrigger", max_per_batch)
    return reader.load().selectExpr(
        "offset AS msg_offset",
        "partition AS partition_no",
        "timestamp AS appended_at",
        "value",
    )
