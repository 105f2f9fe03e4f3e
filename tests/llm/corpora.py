"""Small synthetic corpora for tests."""

from __future__ import annotations

import random

import pyarrow.parquet as pq
from pyspark.sql.types import StructType

from newsbeat.workspace import literal_table


def table(spark, rows, schema_ddl="doc_id long, text string"):
    return literal_table(spark, rows, StructType.fromDDL(schema_ddl))


def make_corpus(spark, texts):
    return table(spark, enumerate(texts))


def add_conflicting_columns(df, *names):
    """Add columns that collide with operator columns, plus an unorderable map with a dotted name."""
    conflicting_exprs = [
        f"'theirs' AS {name}" for name in [*names, "_fields", "_key", "place", "count"]
    ]
    return df.selectExpr("*", *conflicting_exprs, "map('a', 1) AS `odd.name`")


def collect_by_id(df, id_col="doc_id"):
    rows = df.collect()
    rows_by_id = {row[id_col]: row for row in rows}
    assert len(rows_by_id) == len(rows)
    return rows_by_id


def read_sample_rows(data_dir, table_name="documents"):
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def generate_text(seed, num_words, vocab_size=100_000):
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocab_size)}" for _ in range(num_words))


def replace_random_words(text, seed, num_edits):
    """Replace `num_edits` random words in `text` with unique tokens."""
    words = text.split(" ")
    for position in random.Random(seed).sample(range(len(words)), num_edits):
        words[position] = f"edit{seed}x{position}"
    return " ".join(words)


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()
