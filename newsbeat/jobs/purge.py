"""Purge deleted articles from all landed tables so that a replay cannot restore them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsbeat.operators.change_log import get_latest_state_events
from newsbeat.operators.distribution import lookup
from newsbeat.operators.parsing import extract_message_articles, parse_messages
from newsbeat.operators.responses import extract_response_articles, remove_docs
from newsbeat.workspace import stage, stage_columns

LANDED_TABLES = ("articles", "topic_messages", "archive_responses", "poll_snapshots")

_RESPONSE_KEYS = {"archive_responses": "fetch_id", "poll_snapshots": "poll_id"}


def find_deleted_ids(events: DataFrame) -> DataFrame:
    """Return a staged table of each `_id` deleted from the collection and not written since."""
    deleted = get_latest_state_events(events).filter("operation_type = 'delete'")
    return stage(deleted.selectExpr("article_id AS _id"))


def extract_article_ids(name: str, table: DataFrame) -> DataFrame:
    """Return the `_id` of every article copy in one of the `LANDED_TABLES`."""
    if name in _RESPONSE_KEYS:
        table = extract_response_articles(table, ["_id"], rebalance=False)
    elif name == "topic_messages":
        table = extract_message_articles(table, ["_id"])
    return table.select("_id")


def locate_article_copies(
    name: str, table: DataFrame, deleted_ids: DataFrame
) -> tuple[DataFrame, DataFrame | None]:
    """Return the `extract_article_ids` result and, for responses, the indices of deleted docs.

    Both come from a single parse of the bodies. `deleted_ids` must be unique by `_id`, as returned
    by `find_deleted_ids`.
    """
    if name not in _RESPONSE_KEYS:
        return extract_article_ids(name, table), None
    key = _RESPONSE_KEYS[name]
    docs = extract_response_articles(table, ["_id"], rebalance=False).select(
        key, "doc_index", "_id"
    )
    # If there are too many ids to broadcast, a shuffle hash join avoids sorting the docs.
    delete_flags = deleted_ids.selectExpr("_id", "true AS withdrawn").hint(
        "shuffle_hash"
    )
    flagged_docs = lookup(docs, delete_flags, ["_id"], "left")
    deleted_indices = F.collect_list(F.when(F.col("withdrawn"), F.col("doc_index")))
    per_response = flagged_docs.groupBy(key).agg(
        # The struct preserves null ids, which `collect_list` would drop.
        F.collect_list(F.struct("_id")).alias("copies"),
        F.when(F.size(deleted_indices) > 0, deleted_indices).alias("places"),
    )
    staged = stage_columns(per_response, key)
    return staged["copies"].select(F.inline("copies")), staged["places"]


def purge(
    name: str,
    table: DataFrame,
    deleted_ids: DataFrame,
    deleted_indices: DataFrame | None = None,
) -> DataFrame:
    """Return one of the `LANDED_TABLES` without any copies of the articles in `deleted_ids`.

    Only bodies containing a deleted article are rewritten. Unparseable values and null ids are
    preserved. Pass `deleted_indices` from `locate_article_copies` to avoid rescanning the bodies.
    """
    if name not in _RESPONSE_KEYS:
        with_ids = parse_messages(table, ["_id"]) if name == "topic_messages" else table
        return lookup(with_ids, deleted_ids, ["_id"], "left_anti").select(
            *table.columns
        )
    if deleted_indices is None:
        _, deleted_indices = locate_article_copies(name, table, deleted_ids)
    # The join key is unique per response, so the table need not be scanned for hot keys.
    deleted_indices = deleted_indices.withColumn("responses", F.lit(1))
    joined = lookup(
        table, deleted_indices, [_RESPONSE_KEYS[name]], "left", rows_per_key="responses"
    )
    body = F.col("body")
    purged_body = F.when(F.isnull("places"), body).otherwise(
        remove_docs(body, F.col("places"))
    )
    return joined.withColumn("body", purged_body).select(*table.columns)
