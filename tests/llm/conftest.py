from __future__ import annotations

import re

import pytest
from pyspark.sql import DataFrameWriter

from newsbeat.workspace import session_settings
from tests.llm.corpora import get_executed_plan


@pytest.fixture
def many_tasks(spark):
    """Keep small shuffles in multiple partitions to exercise partition boundaries."""
    settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.shuffle.partitions": "3",
    }
    with session_settings(spark, settings):
        yield


@pytest.fixture
def native(monkeypatch):
    """Reject Python operators and cross joins in Parquet writes; return the check for results."""
    original_write = DataFrameWriter.parquet

    def assert_native_plan(df):
        forbidden_operators = (
            "EvalPython|InPandas|InArrow|ExistingRDD|Cartesian|NestedLoop"
        )
        assert not re.search(forbidden_operators, get_executed_plan(df))
        return df

    def checked_write(writer, *args, **options):
        assert_native_plan(writer._df)
        original_write(writer, *args, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", checked_write)
    return assert_native_plan
