"""Compact older events in a collection's change log."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsbeat.operators.distribution import greatest_per_key


def determines_document_state() -> Column:
    """Return whether an event fully determines its document's state. Updates carry no document."""
    return F.expr(
        "article_id IS NOT NULL AND operation_type IN ('insert', 'replace', 'delete')"
    )


def get_latest_state_events(events: DataFrame) -> DataFrame:
    """Return the latest insert, replace or delete event for each document."""
    return greatest_per_key(
        events.filter(determines_document_state()), ["article_id"], ["change_id"]
    )


def compact_changes(events: DataFrame, keep_from: datetime) -> DataFrame:
    """Return a compacted, deduplicated log that replays to the same documents.

    The cutoff is the first event at or after `keep_from`. All events from the cutoff on are
    retained. Before it, only the latest insert or replace of each non-deleted document is retained.
    """
    cutoff_id = (
        events.filter(F.col("changed_at") >= keep_from)
        .agg(F.min("change_id"))
        .first()[0]
    )
    is_before_cutoff = (
        F.lit(True) if cutoff_id is None else F.col("change_id") < cutoff_id
    )
    compacted = get_latest_state_events(events.filter(is_before_cutoff))
    recent = events.filter(~is_before_cutoff).distinct()
    return recent.unionByName(compacted.filter("operation_type != 'delete'"))
