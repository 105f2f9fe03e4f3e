"""Parse archive API responses, which list their articles under `response.docs`."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsbeat.functions.binding import bind
from newsbeat.functions.wire import (
    STRICT_JSON_OPTIONS,
    extract_json_literals,
    parse_object,
    replace_member,
)
from newsbeat.months import MONTH_COLUMNS, MonthRange
from newsbeat.operators.distribution import with_column_no_pushdown
from newsbeat.operators.parsing import SCORING_FIELDS, parse_articles
from newsbeat.schemas import STRINGS, record

# Sort columns that put duplicates of an article in fetch order.
FETCH_ORDER = ["fetched_at", "fetch_id", "doc_index"]

# Declaring the elements as strings preserves their JSON, including fields not in the schema.
_ENVELOPE = record(response=record(docs=STRINGS))


def parse_responses(responses: DataFrame) -> DataFrame:
    """Replace `body` with a `docs` array of JSON strings and a parse `status`.

    The status is `missing` if the body is null, `corrupt` if it is not a single well-formed JSON
    object, `no_docs` if there is no array at `response.docs`, and `ok` otherwise.
    """
    body = F.col("body")

    def unpack_envelope(envelope: Column) -> Column:
        docs = envelope["value"]["response"]["docs"]
        status = (
            F.when(body.isNull(), "missing")
            .when(envelope.isNull(), "corrupt")
            .when(docs.isNull(), "no_docs")
            .otherwise("ok")
        )
        return F.struct(
            status.alias("status"), _preserve_raw_docs(docs, body).alias("docs")
        )

    parsed = with_column_no_pushdown(
        responses, "_opened", bind(parse_object(body, _ENVELOPE), unpack_envelope)
    )
    return parsed.select("*", "_opened.*").drop("body", "_opened")


def _preserve_raw_docs(docs: Column, body: Column) -> Column:
    """Reparse `docs` with `extract_json_literals` if the first parse may have been lossy.

    This applies when an element may be a JSON string or contain a number that overflows a double.
    """

    def parse_docs(text: Column, prefix: str) -> Column:
        schema = record(**{f"{prefix}response": record(**{f"{prefix}docs": STRINGS})})
        return F.from_json(text, schema, STRICT_JSON_OPTIONS)[f"{prefix}response"][
            f"{prefix}docs"
        ]

    has_ambiguous_doc = F.exists(
        docs, lambda doc: ~doc.startswith("{") | doc.contains("Infinity")
    )
    needs_reparse = has_ambiguous_doc | body.contains('"{') | body.contains(r'"\u007')
    return F.when(
        docs.isNotNull() & needs_reparse, extract_json_literals(body, parse_docs)
    ).otherwise(docs)


def remove_docs(body: Column, indices: Column) -> Column:
    """Remove the docs at `indices` from a valid response body, preserving all other values."""

    def filter_docs(docs: Column) -> Column:
        elements = extract_json_literals(
            docs, lambda text, _: F.from_json(text, STRINGS, STRICT_JSON_OPTIONS)
        )
        remaining = F.filter(
            elements, lambda _, index: ~F.array_contains(indices, index)
        )
        return F.concat(F.lit("["), F.array_join(remaining, ","), F.lit("]"))

    return replace_member(
        body, "response", lambda response: replace_member(response, "docs", filter_docs)
    )


def unnest_docs(parsed_responses: DataFrame) -> DataFrame:
    """Explode `docs` into one row per element, with its `doc_index` and JSON string as `doc`."""
    exploded = parsed_responses.select(
        "*", F.posexplode("docs").alias("doc_index", "doc")
    )
    return exploded.drop("docs", "status").fillna({"doc": "null"})


def parse_doc_articles(
    docs: DataFrame, fields: Sequence[str] = SCORING_FIELDS, rebalance: bool = True
) -> DataFrame:
    """Parse article `fields` from exploded docs, dropping docs that are not JSON objects.

    One response may contain a whole month, so batch input is rebalanced before parsing to avoid
    skew. Disable `rebalance` when the shuffle would cost as much as the per-row processing.
    """
    if rebalance and not docs.isStreaming:
        docs = docs.hint("rebalance")
    return (
        parse_articles(docs, F.col("doc"), fields)
        .filter("readable")
        .drop("readable", "status")
    )


def extract_response_articles(
    responses: DataFrame, fields: Sequence[str] = SCORING_FIELDS, rebalance: bool = True
) -> DataFrame:
    """Return one row per article in each valid response, with the response's metadata columns."""
    return parse_doc_articles(
        unnest_docs(parse_responses(responses)), fields, rebalance
    )


def response_outcomes(responses: DataFrame) -> DataFrame:
    """Return each response's parse `status` and number of `docs`."""
    doc_count = F.coalesce(F.array_size("docs"), F.lit(0)).alias("docs")
    return parse_responses(responses).select(
        "fetch_id", *MONTH_COLUMNS, "status", doc_count
    )


def summarise_month_health(outcomes: DataFrame, months: MonthRange) -> DataFrame:
    """Count responses and documents by month and status. Months with no response are `missing`."""
    counts = outcomes.groupBy(*MONTH_COLUMNS, "status").agg(
        F.count("*").alias("responses"), F.sum("docs").alias("docs")
    )
    all_months = months.table(outcomes.sparkSession).join(counts, MONTH_COLUMNS, "left")
    return all_months.fillna({"status": "missing", "responses": 0, "docs": 0})
