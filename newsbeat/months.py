"""Ranges of archive months."""

from __future__ import annotations

import re
from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

MONTH_COLUMNS = ["archive_year", "archive_month"]
DEFAULT_START = "2022-01"


@dataclass(frozen=True)
class MonthRange:
    """An inclusive range of calendar months, each indexed as `year * 12 + month - 1`."""

    first: int
    last: int

    def __post_init__(self) -> None:
        if self.first > self.last:
            raise ValueError(f"the month range {self} ends before it starts")

    @classmethod
    def parse(cls, start: str = DEFAULT_START, end: str | None = None) -> MonthRange:
        """Parse a range from two `YYYY-MM` strings. `end` defaults to the current UTC month."""
        last = (
            _month_index(datetime.now(timezone.utc))
            if end is None
            else _parse_month(end)
        )
        return cls(_parse_month(start), last)

    @classmethod
    def covering(cls, start: datetime, end: datetime) -> MonthRange:
        """Return the range of UTC months that overlap the period from `start` to `end`."""
        return cls(_month_index(start), _month_index(end))

    def contains(self) -> Column:
        """Return a filter on `archive_year` and `archive_month` that allows partition pruning."""
        month_index = (
            F.col("archive_year").cast("long") * 12 + F.col("archive_month") - 1
        )
        return month_index.between(self.first, self.last)

    def table(self, spark: SparkSession) -> DataFrame:
        """Return one row per month, with columns `archive_year` and `archive_month`."""
        return spark.range(self.first, self.last + 1, numPartitions=1).selectExpr(
            "int(id div 12) AS archive_year", "int(id % 12 + 1) AS archive_month"
        )

    def __len__(self) -> int:
        return self.last - self.first + 1

    def __str__(self) -> str:
        return "..".join(
            f"{n // 12:04d}-{n % 12 + 1:02d}" for n in (self.first, self.last)
        )


def _parse_month(text: str) -> int:
    match = re.fullmatch(r"(?!0000)([0-9]{4})-(0?[1-9]|1[0-2])", text)
    if not match:
        raise ValueError(f"expected a month as YYYY-MM, got {text!r}")
    return int(match[1]) * 12 + int(match[2]) - 1


def _month_index(timestamp: datetime) -> int:
    utc = timestamp.astimezone(timezone.utc)
    return utc.year * 12 + utc.month - 1
