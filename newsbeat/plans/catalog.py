"""Registry of predefined jobs, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from newsbeat.plans import archive, learning, messages, reports, scoring, steps, streams

Job = Callable[[SparkSession, str], DataFrame]

JOBS: dict[str, Job] = {
    name: function
    for module in (scoring, archive, messages, streams, reports, learning, steps)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
