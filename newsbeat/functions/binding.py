"""Let bindings for reusing an intermediate value within a column expression."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` only once per row.

    Spark would otherwise re-evaluate it in each conditional branch and for each array element that
    references it.
    """
    return F.transform(F.array(value), func)[0]
