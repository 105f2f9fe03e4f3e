"""Data quality reports on completeness, data loss, latency, schema drift and reconciliation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import MapType

from newsbeat.functions.text import fingerprint
from newsbeat.functions.times import (
    DAY,
    HOUR,
    time_bucket_index,
    seconds_between,
    utc_date,
    utc_month,
)
from newsbeat.functions.wire import decode_payload, parse_object
from newsbeat.operators.articles import (
    VERSION_ORDER,
    head_main,
    filter_with_id,
    with_flat_fields,
)
from newsbeat.operators.distribution import (
    greatest_per_key,
    lookup,
    with_column_no_pushdown,
)
from newsbeat.operators.parsing import (
    MESSAGE_ORDER,
    SCORING_FIELDS,
    extract_message_articles,
    parse_messages,
)
from newsbeat.operators.relevance import score_rows
from newsbeat.operators.responses import FETCH_ORDER, extract_response_articles
from newsbeat.schemas import ARTICLE, STRING
from newsbeat.topic import DEFAULT_TOPIC, Topic
from newsbeat.workspace import stage

# Watermark delays to compare, in seconds.
CANDIDATE_WATERMARK_DELAYS = (60, 600, HOUR, 6 * HOUR, DAY, 7 * DAY)


def completeness_report(articles: DataFrame) -> DataFrame:
    """Count incomplete and duplicate rows that affect scoring, by source and material type."""
    count_exprs = [
        "count(*) AS n_rows",
        "count_if(_id IS NULL) AS no_id",
        "count_if(pub_date IS NULL) AS no_date",
        "count_if(keyword_values IS NULL OR size(keyword_values) = 0) AS no_keywords",
        "count_if(abstract IS NULL OR lead_paragraph IS NULL OR head_main IS NULL) AS null_text",
        "count_if(exists(keyword_values, value -> value IS NULL)) AS null_keyword",
        "count(_id) - count(DISTINCT _id) AS extra_copies",
    ]
    grouped = with_flat_fields(articles).groupBy("source", "type_of_material")
    return grouped.agg(*map(F.expr, count_exprs))


def loss_funnel(messages: DataFrame, topic: Topic = DEFAULT_TOPIC) -> DataFrame:
    """Count messages by arrival day and first matching `outcome`. Every message is counted."""
    outcome = F.expr("""CASE WHEN NOT readable THEN 'unreadable'
                WHEN relativity IS NULL THEN 'no_keywords'
                WHEN pub_date IS NULL THEN 'no_date'
                WHEN _id IS NULL THEN 'no_id'
                WHEN relativity = 0 THEN 'zero_score'
                ELSE 'scored' END AS outcome""")
    return (
        score_rows(parse_messages(messages, SCORING_FIELDS), topic)
        .groupBy(utc_date("appended_at").alias("arrival_day"), outcome)
        .agg(F.count("*").alias("messages"), F.count_distinct("_id").alias("articles"))
    )


def arrival_lags(messages: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Compute per-source quantiles of the lag from publication to arrival in the log, in seconds.

    Quantiles are approximated from mergeable summaries with a rank error of about `1 / accuracy`.
    """
    lag = seconds_between("pub_date", "appended_at")
    return (
        extract_message_articles(messages, ["source", "pub_date"])
        .select("source", lag.alias("lag"))
        .filter("lag IS NOT NULL")
        .groupBy("source")
        .agg(
            F.count("*").alias("messages"),
            F.expr("count_if(lag > 60) AS over_minute"),
            F.percentile_approx("lag", [0.5, 0.9, 0.99], accuracy).alias("q"),
        )
        .selectExpr("* EXCEPT (q)", "q[0] AS p50", "q[1] AS p90", "q[2] AS p99")
    )


def evaluate_watermark_delays(
    messages: DataFrame,
    delays: Sequence[int] = CANDIDATE_WATERMARK_DELAYS,
    batch_seconds: int = HOUR,
) -> DataFrame:
    """Count the dated, scorable messages that each watermark delay would have dropped as `late`.

    Assumes one micro-batch per `batch_seconds` of arrival time. The running maximum event time is
    computed over one row per batch rather than over individual messages.
    """
    events = stage(
        extract_message_articles(messages, ["keywords", "pub_date"])
        .filter("size(keywords) > 0 AND pub_date IS NOT NULL")
        .select(
            time_bucket_index("appended_at", batch_seconds).alias("batch"),
            F.unix_seconds("pub_date").alias("event_time"),
        )
    )
    delay_window = Window.partitionBy("delay_seconds").orderBy("batch")
    prior_max_time = F.max("newest").over(
        delay_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    watermarks = stage(
        events.groupBy("batch")
        .agg(F.max("event_time").alias("newest"))
        .withColumn("delay_seconds", F.explode(F.lit(list(delays))))
        .withColumn("watermark", prior_max_time - F.col("delay_seconds"))
    )
    late_count = F.count_if(F.col("event_time") <= F.col("watermark"))
    return (
        lookup(events, watermarks, ["batch"])
        .groupBy("delay_seconds")
        .agg(F.count("*").alias("messages"), late_count.alias("late"))
        .withColumn("late_share", F.col("late") / F.col("messages"))
    )


def schema_drift_report(messages: DataFrame) -> DataFrame:
    """Count occurrences of each top-level field and JSON type by arrival month.

    Messages are parsed once and aggregated by schema (`shape`), which has low cardinality, before
    the fields are exploded.
    """
    schemas = with_column_no_pushdown(
        messages, "shape", _infer_field_types(decode_payload(F.col("value")))
    )
    schemas = stage(
        schemas.filter("shape IS NOT NULL")
        .groupBy(utc_month("appended_at").alias("arrival_month"), "shape")
        .agg(F.count("*").alias("messages"), F.min("appended_at").alias("first_seen"))
    )
    # There is only one row per month, so the totals are always small enough to broadcast.
    monthly_totals = schemas.groupBy("arrival_month").agg(
        F.sum("messages").alias("total")
    )
    deduped_fields = F.expr(
        """filter(shape, (entry, i) ->
                  NOT array_contains(slice(shape.field, i + 2, size(shape)), entry.field))"""
    )
    return (
        schemas.select(
            "arrival_month", "messages", "first_seen", F.inline(deduped_fields)
        )
        .groupBy("arrival_month", "field", "json_type")
        .agg(
            F.sum("messages").alias("messages"), F.min("first_seen").alias("first_seen")
        )
        .join(F.broadcast(monthly_totals), "arrival_month")
        .select(
            "arrival_month",
            "field",
            "json_type",
            "messages",
            (F.col("messages") / F.col("total")).alias("share"),
            "first_seen",
            F.col("field").isin(ARTICLE.names).alias("declared"),
        )
    )


def _infer_field_types(json_text: Column) -> Column:
    """Return each top-level `field` and its `json_type`, or null if the text is not a JSON object.

    Parsed as strings, "12" and 12 are indistinguishable. Inserting a space after every quote does
    not affect JSON validity, and gives string values, and only those, a leading space.
    """

    def describe_field(entry: Column) -> Column:
        first_char = F.left(entry["value"], F.lit(1))
        json_type = (
            F.when(first_char.isNull(), "null")
            .when(first_char == " ", "string")
            .when(first_char == "{", "object")
            .when(first_char == "[", "array")
            .when(first_char.isin("t", "f"), "boolean")
            .otherwise("number")
        )
        name = F.replace(F.substr(entry["key"], F.lit(2)), F.lit('" '), F.lit('"'))
        return F.struct(name.alias("field"), json_type.alias("json_type"))

    padded_json = F.replace(json_text, F.lit('"'), F.lit('" '))
    fields = parse_object(padded_json, MapType(STRING, STRING))["value"]
    return F.transform(F.map_entries(fields), describe_field)


def reconcile(responses: DataFrame, messages: DataFrame) -> DataFrame:
    """Count each article's records in the archive and the log, and compare the latest from each.

    Both sides are reduced to one digest per article before the join, so no text is shuffled.
    """
    fields = [name for name in SCORING_FIELDS if name != "keywords"]
    archive_df = _get_latest_digests(
        extract_response_articles(responses, fields), FETCH_ORDER, "archive"
    )
    log_df = _get_latest_digests(
        extract_message_articles(messages, fields), MESSAGE_ORDER, "topic"
    )
    return archive_df.join(log_df, "_id", "full").selectExpr(
        "_id",
        "coalesce(archive_copies, 0) AS archive_copies",
        "coalesce(topic_copies, 0) AS topic_copies",
        """CASE WHEN topic IS NULL THEN 'archive_only'
                WHEN archive IS NULL THEN 'topic_only'
                WHEN archive = topic THEN 'same'
                ELSE 'differs' END AS status""",
    )


def _get_latest_digests(
    articles: DataFrame, order_by: Sequence[str], side: str
) -> DataFrame:
    digest = fingerprint(*VERSION_ORDER).alias(side)
    hashed = (
        filter_with_id(articles)
        .withColumn("head_main", head_main())
        .select("_id", *order_by, digest)
    )
    return greatest_per_key(hashed, ["_id"], order_by, count_as=f"{side}_copies").drop(
        *order_by
    )
