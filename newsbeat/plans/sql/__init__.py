"""Independent DuckDB reference queries for the jobs, over views named after the input tables."""

from __future__ import annotations

from importlib import resources

_SHARED_VIEWS_FILE = "_shared_views.sql"


def load_statements() -> dict[str, str]:
    """Load a self-contained SQL statement for each job that has one, keyed by job name."""
    entries = sorted(resources.files(__name__).iterdir(), key=lambda entry: entry.name)
    return {
        entry.name.removesuffix(".sql"): with_shared_views(
            entry.read_text(encoding="utf-8")
        )
        for entry in entries
        if entry.name.endswith(".sql") and entry.name != _SHARED_VIEWS_FILE
    }


def with_shared_views(query: str) -> str:
    """Prefix `query` with the shared views that parse and score the input tables."""
    shared_sql = (resources.files(__name__) / _SHARED_VIEWS_FILE).read_text(
        encoding="utf-8"
    )
    return f"{shared_sql}\nSELECT * FROM (\n{query})"
