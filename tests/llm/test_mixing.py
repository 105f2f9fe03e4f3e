from __future__ import annotations

from collections import Counter
from itertools import cycle, product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from newsbeat.llm import mixing
from newsbeat.llm.knapsack import fit_budget
from newsbeat.llm.mixing import apply_mix, plan_mix, assign_cyclic_weights
from newsbeat.llm.queries import source_mix
from tests.llm.corpora import (
    collect_by_id,
    read_sample_rows,
    table,
    add_conflicting_columns,
)

DOC_SCHEMA = "doc_id long, source string, text string"
WEIGHT_SCHEMA = "source string, weight double"


def compute_expected_targets(sizes, weights, total):
    capped = {}
    while True:
        uncapped = [source for source in sizes if source not in capped]
        scale = (total - sum(capped.values())) / sum(
            weights[source] for source in uncapped
        )
        over_cap = [
            source for source in uncapped if scale * weights[source] > 2 * sizes[source]
        ]
        if not over_cap:
            return capped | {source: scale * weights[source] for source in uncapped}
        capped |= {source: 2 * sizes[source] for source in over_cap}


@given(
    st.dictionaries(st.integers(1, 40), st.integers(1, 6), min_size=1, max_size=4),
    st.data(),
)
@settings(deadline=None, max_examples=300)
def test_fit_budget_minimizes_distance_to_budget(histogram, data):
    lengths, counts = np.array(list(histogram.items())).T
    budget = data.draw(st.integers(0, int(lengths @ counts)))
    selected_counts = fit_budget(lengths, counts, budget)
    feasible_totals = (
        np.array(list(product(*(range(count + 1) for count in counts)))) @ lengths
    )
    assert ((selected_counts >= 0) & (selected_counts <= counts)).all()
    assert (
        abs(selected_counts @ lengths - budget)
        == np.abs(feasible_totals - budget).min()
    )


def test_fit_budget_meets_large_budget_exactly_and_preserves_length_distribution():
    lengths = np.arange(1, 20_001)
    counts = 10**10 // (lengths + 100)
    budget = int(lengths @ counts) // 3 + 7
    selected_counts = fit_budget(lengths, counts, budget)
    assert selected_counts @ lengths == budget
    assert np.abs(selected_counts / counts - 1 / 3).max() < 0.01


def test_sample_meets_per_source_targets(spark, sample_dir):
    docs = read_sample_rows(sample_dir)
    rows = collect_by_id(source_mix(spark, sample_dir))
    sizes, selected_sizes = Counter(), Counter()
    for doc in docs:
        sizes[doc["source"]] += len(doc["text"].encode().split())
    weights = dict(zip(sorted(sizes), cycle([5, 2, 1])))
    targets = compute_expected_targets(sizes, weights, 1.5 * sizes.total())
    for doc in docs:
        row = rows[doc["doc_id"]]
        size = len(doc["text"].encode().split())
        assert row[1:4] == (
            size,
            sizes[doc["source"]],
            pytest.approx(targets[doc["source"]]),
        )
        assert row.taken in (0, size, 2 * size)
        selected_sizes[doc["source"]] += row.taken
    assert selected_sizes == pytest.approx(targets, abs=0.5)


def test_tie_breaking_depends_on_seed_not_partitioning(spark, monkeypatch, many_tasks):
    monkeypatch.setattr(mixing, "SLICES", 7)
    docs = table(
        spark, [(doc_id, "hot", "two words") for doc_id in range(300)], DOC_SCHEMA
    )
    weights = table(spark, [("hot", 1.0)], WEIGHT_SCHEMA)

    def get_selected_ids(df, seed):
        return set(
            collect_by_id(plan_mix(df, weights, 0.25, seed=seed).filter("copies = 1"))
        )

    baseline_ids = get_selected_ids(docs, 1)
    assert len(baseline_ids) == 75
    assert (
        baseline_ids
        == get_selected_ids(docs.repartition(5), 1)
        != get_selected_ids(docs, 2)
    )


def test_cyclic_weights_follow_code_point_order_with_nulls_last(spark, many_tasks):
    sources = ["b", None, "😀", "B", "￿", "a", "a"]
    weights = assign_cyclic_weights(
        table(spark, zip(sources), "source string"), [5, 2, 1]
    )
    assert dict(weights.collect()) == {"B": 5, "a": 2, "b": 1, "￿": 5, "😀": 2, None: 1}


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    rows = [
        (1, None, "a b"),
        (1, None, "a b"),
        (2, "blank", None),
        (3, None, ""),
        (None, "x", "a"),
    ]
    rows += [(4, "long", "a " * 300_000), (5, "unweighted", "a b c")]
    docs = add_conflicting_columns(
        table(spark, rows, DOC_SCHEMA), "size", "copy", "key"
    )
    weights = table(
        spark,
        [(None, 1.0), ("blank", 9.0), ("long", 1.0), ("long", None)],
        WEIGHT_SCHEMA,
    )
    plan = plan_mix(docs, weights, scale=3)
    assert collect_by_id(plan.select("doc_id", "target", "copies")) == {
        1: (1, 4, 2),
        2: (2, 0, 0),
        3: (3, 4, 0),
        4: (4, 600_000, 2),
        5: (5, 0, 0),
    }
    mixed = apply_mix(docs, plan).select("doc_id", "copy", "size")
    assert sorted(mixed.collect()) == list(product([1, 4], [1, 2], ["theirs"]))
    assert (
        plan_mix(docs.limit(0), assign_cyclic_weights(docs.limit(0), [1])).collect()
        == []
    )
