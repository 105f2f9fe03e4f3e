from __future__ import annotations

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from newsbeat.llm import queries, sql
from tests.comparison import assert_same_table
from tests.llm.corpora import read_sample_rows


@pytest.fixture(scope="module")
def folder(data_dir, tmp_path_factory):
    """Write the sample tables with synthetic edge-case texts appended and return the directory."""
    edge_cases = [
        None,
        "",
        " \t",
        "\n" * 120,
        "One TWO",
        "one two",
        "Éa b",
        "éa b",
        "a a a a a\n" * 12,
    ]
    output_dir = tmp_path_factory.mktemp("corpus")
    for name, id_col in [("documents", "doc_id"), ("benchmark", "item_id")]:
        rows = read_sample_rows(f"{data_dir}/sf0.01", name)
        id_type = type(rows[0][id_col])
        rows += [
            {id_col: id_type(-i), "text": text} for i, text in enumerate(edge_cases, 1)
        ]
        pq.write_table(pa.Table.from_pylist(rows), output_dir / f"{name}.parquet")
    return str(output_dir)


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        pytest.param(queries.line_dedup, sql.LINE_DEDUP, id="lines"),
        pytest.param(queries.benchmark_overlap, sql.BENCHMARK_OVERLAP, id="benchmark"),
        pytest.param(
            queries.near_duplicates, sql.NEAR_DUPLICATES, id="near_duplicates"
        ),
    ],
)
def test_query_matches_reference_sql(spark, folder, query, statement):
    with duckdb.connect() as conn:
        for name in ("documents", "benchmark"):
            conn.execute(f"CREATE VIEW {name} AS FROM '{folder}/{name}.parquet'")
        expected = conn.sql(statement).to_arrow_table()
    assert_same_table(query(spark, folder).toArrow(), expected)
