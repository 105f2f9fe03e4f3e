"""Point-in-time classification of captures against URL blocklists and allowlists.

Uses only DataFrame operations. Captures and list changes are merged into one range-partitioned
timeline to avoid skew: neither a host with a third of the captures nor a pattern with a long
history lands in a single task. Each capture is joined to at most one interval per list and pattern.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsbeat.llm.frames import left_join_results, unique_column_name
from newsbeat.llm.ordering import forward_fill, with_global_index, with_lag_and_lead
from newsbeat.llm.urls import extract_host, extract_path
from newsbeat.operators.distribution import lookup
from newsbeat.workspace import stage

# In ascending precedence, to break ties between entries with the same pattern and timestamp.
ACTIONS = ["remove", "allow", "block"]


def build_validity_intervals(entries: DataFrame) -> DataFrame:
    """Convert list entries (`list_name`, `pattern`, `action`, `dated`, `expires`) to intervals.

    An entry is valid over [`valid_from`, `valid_to`). It ends at the next entry for the same list
    and pattern or at its expiry, whichever is earlier. A null start or end is unbounded. A pattern
    is a domain with an optional path, and is normalised like a URL. Entries are deduplicated, and
    those with no host or with an action outside `ACTIONS` are dropped.
    """
    precedence = F.array_position(F.lit(ACTIONS), F.lower("action"))
    pattern = F.concat_ws("/", extract_host("pattern"), _path_segments("pattern"))
    changes = (
        entries.filter((extract_host("pattern") != "") & (precedence > 0))
        .groupBy(
            F.struct(pattern.alias("pattern"), "list_name").alias("listing"), "dated"
        )
        .agg(
            F.max(
                F.struct(
                    precedence,
                    F.isnull("expires"),
                    "expires",
                    F.lower("action").alias("action"),
                )
            ).alias("entry")
        )
    )
    next_change_at = F.when(
        F.col("after.listing") == F.col("listing"), F.col("after.dated")
    )
    return (
        with_lag_and_lead(
            with_global_index(changes, ["listing", "dated"]),
            F.struct("listing", "dated"),
        )
        .withColumn("valid_to", F.least(next_change_at, "entry.expires"))
        .selectExpr("listing.*", "entry.action", "dated AS valid_from", "valid_to")
        .filter("action != 'remove' AND coalesce(valid_from < valid_to, true)")
    )


def classify_captures(captures: DataFrame, intervals: DataFrame) -> DataFrame:
    """Classify each capture (`url`, `fetched_at`) with an as-of join against `intervals`.

    `intervals` comes from `build_validity_intervals`. A pattern matches its domain and path,
    including subdomains and subpaths. The most specific active entry wins, ranked by path and then
    by domain; a block wins ties. Adds `blocked`, `n_active` and the winning `entry` (null if none).

    A null or unparseable URL matches nothing. A capture with no timestamp is treated as fetched
    after all changes. Duplicate rows are preserved and get the same verdict.
    """
    intervals = stage(
        intervals.select("pattern", "list_name", "action", "valid_from", "valid_to")
    )
    listings = stage(intervals.select("pattern", "list_name").distinct())
    capture = F.struct("url", "fetched_at")
    candidates = _with_candidate_patterns(
        captures.select(capture.alias("capture")).distinct(), listings
    )
    listing = F.struct("pattern", "list_name").alias("listing")
    capture_events = lookup(candidates, listings, ["pattern"]).select(
        listing,
        F.isnull("capture.fetched_at").alias("at_end"),
        F.col("capture.fetched_at").alias("at"),
        "capture",
    )
    interval_events = intervals.select(
        listing,
        F.lit(False).alias("at_end"),
        F.expr("valid_from AS at"),
        F.expr("struct(*) entry"),
    )
    # Interval rows have a null capture, so they sort before captures with the same timestamp.
    timeline = with_global_index(
        capture_events.unionByName(interval_events, allowMissingColumns=True),
        ["listing", "at_end", "at", "capture"],
    )
    active = forward_fill(timeline, "listing", "entry", timeline.count()).filter(
        """capture IS NOT NULL AND entry IS NOT NULL
        AND (entry.valid_to IS NULL OR at < entry.valid_to)"""
    )

    rank = F.struct(
        F.size(_path_segments("entry.pattern")),
        F.size(_host_labels("entry.pattern")),
        F.col("entry.action") == "block",
        "entry.list_name",
    )
    join_key = unique_column_name(captures, "_capture")
    verdicts = active.groupBy(F.col("capture").alias(join_key)).agg(
        F.count("*").alias("n_active"), F.max_by("entry", rank).alias("entry")
    )
    return (
        left_join_results(
            captures.withColumn(join_key, capture), stage(verdicts), join_key
        )
        .withColumn("n_active", F.coalesce("n_active", F.lit(0)))
        .withColumn("blocked", F.col("entry.action").eqNullSafe("block"))
        .drop(join_key)
    )


def _host_labels(url: str) -> Column:
    return F.split(extract_host(url), r"\.")


def _path_segments(url: str) -> Column:
    return F.array_remove(F.split(extract_path(url), "/"), "")


def _with_candidate_patterns(captures: DataFrame, listings: DataFrame) -> DataFrame:
    """Explode each capture into every `pattern` that could match, up to the max listed depth."""
    depths = [
        F.max(F.size(split_fn("pattern")))
        for split_fn in (_host_labels, _path_segments)
    ]
    max_labels, max_segments = (depth or 0 for depth in listings.agg(*depths).first())
    domains = f"""transform(sequence(1, greatest(1, least(size(labels), {max_labels}))),
        n -> array_join(slice(labels, -n, n), '.'))"""
    paths = f"""transform(sequence(0, least(size(segments), {max_segments})),
        n -> slice(segments, 1, n))"""
    return (
        captures.filter("capture.url IS NOT NULL")
        .withColumns(
            {
                "labels": _host_labels("capture.url"),
                "segments": _path_segments("capture.url"),
            }
        )
        .selectExpr("capture", f"{paths} AS paths", f"explode({domains}) AS domain")
        .selectExpr("capture", "domain", "explode(paths) AS path")
        .selectExpr("capture", "concat_ws('/', domain, path) AS pattern")
    )
