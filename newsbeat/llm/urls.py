"""Column expressions that extract URL components without failing on malformed input."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Matches an optional scheme and userinfo, the host (group 1), an optional port and the path (2).
_URL_PATTERN = (
    r"^\s*(?:(?:[a-zA-Z][a-zA-Z0-9+.-]*:)?//)?(?:[^/?#]*@)?"
    r"(\[[^\]]*\]|[^/?#:\s]*)(?::\d*)?([^?#\s]*)"
)


def extract_host(url: Column | str) -> Column:
    """Return the lowercase host without userinfo, port or trailing dot; empty if there is none."""
    return F.regexp_replace(F.lower(F.regexp_extract(url, _URL_PATTERN, 1)), r"\.$", "")


def extract_path(url: Column | str) -> Column:
    """Return the raw path, without the query string or fragment."""
    return F.regexp_extract(url, _URL_PATTERN, 2)
