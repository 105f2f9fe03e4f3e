from __future__ import annotations

import random
import zlib

import numpy as np
import pytest

from newsbeat.llm.gru import PADDING, BidirectionalGRU
from newsbeat.llm.language import fit_language_model, identify_language
from newsbeat.llm.queries import language_id
from tests.llm.corpora import (
    collect_by_id,
    make_corpus,
    read_sample_rows,
    table,
    add_conflicting_columns,
)

DOC_SCHEMA = "doc_id long, text string, lang string"

# Two synthetic languages share an alphabet, so only character order distinguishes them.
SYLLABLES = {"up": ["abc", "bcd", "cda"], "down": ["cba", "dcb", "adc"]}


def generate_language_text(language, num_words, seed=0):
    return " ".join(random.Random(seed).choices(SYLLABLES[language], k=num_words))


@pytest.fixture(scope="module")
def examples(spark):
    rows = [
        (seed, generate_language_text(lang, 30, seed), lang)
        for seed in range(20)
        for lang in SYLLABLES
    ]
    return table(
        spark,
        [*rows, rows[0], (None, "abc", "up"), (1, None, "x"), (2, "abc", None)],
        DOC_SCHEMA,
    )


@pytest.fixture(scope="module")
def model(examples):
    return fit_language_model(examples, steps=120)


def test_backpropagation_matches_finite_differences():
    rng = np.random.default_rng(1)
    network = BidirectionalGRU(
        *(3 * weights.astype(float) for weights in BidirectionalGRU.initial(3, 2, rng))
    )
    network.inputs[0] += 6
    windows = np.array([[1, 2, 1, 3], [2, 3, PADDING, PADDING]])
    labels = np.array([0, 1])

    def compute_loss():
        return -np.log(network.probabilities(windows)[labels, :, [0, 1]])[
            windows != PADDING
        ].mean()

    for weights, gradients in zip(
        network, network.gradient(windows, labels), strict=True
    ):
        for index in np.ndindex(
            weights[:, :, :5].shape if weights.ndim == 4 else weights.shape
        ):
            base_loss = compute_loss()
            weights[index] += 1e-7
            assert (compute_loss() - base_loss) / 1e-7 == pytest.approx(
                gradients[index], abs=1e-6
            )
            weights[index] -= 1e-7


def test_padding_does_not_affect_probabilities():
    network = BidirectionalGRU.initial(4, 3, np.random.default_rng(1))
    padded = network.probabilities(np.array([[5, 6, 7, PADDING, PADDING]]))
    assert padded[:, :3] == pytest.approx(network.probabilities(np.array([[5, 6, 7]])))


def test_identifies_language_of_held_out_documents(spark, sample_dir):
    docs = read_sample_rows(sample_dir)
    rows = collect_by_id(language_id(spark, sample_dir))
    held_out = [doc for doc in docs if zlib.crc32(str(doc["doc_id"]).encode()) % 3 == 1]
    assert {doc["doc_id"] for doc in held_out} == {
        doc_id for doc_id in rows if rows[doc_id].held_out
    }
    assert (
        np.mean([rows[doc["doc_id"]].lang_pred == doc["lang"] for doc in held_out])
        > 0.97
    )
    assert len(rows) == len(docs)
    assert all(0 <= row.score <= 1 for row in rows.values())


def test_pools_predictions_over_full_text(spark, model):
    texts = [
        generate_language_text("up", 20),
        generate_language_text("down", 20),
        f"{generate_language_text('up', 20_000)} {generate_language_text('down', 60_000)}",
    ]
    rows = collect_by_id(identify_language(make_corpus(spark, texts), model))
    assert [rows[doc_id].lang_pred for doc_id in range(3)] == ["up", "down", "down"]
    assert rows[2].score == pytest.approx(0.75, abs=0.03)


def test_model_is_independent_of_partitioning(examples):
    baseline_model, repartitioned_model = (
        fit_language_model(df, docs_per_language=7, steps=3)
        for df in (examples, examples.repartition(5))
    )
    assert baseline_model.languages == repartitioned_model.languages == ("down", "up")
    assert all(map(np.array_equal, baseline_model.network, repartitioned_model.network))


def test_handles_edge_case_rows_and_conflicting_columns(spark, model):
    rows = [
        (1, None),
        (2, ""),
        (3, "12 😀 ?"),
        (4, "日本"),
        (None, "abc bcd"),
        (None, "abc bcd"),
    ]
    docs = add_conflicting_columns(table(spark, rows), "score", "lang_pred", "lang")
    result = (
        identify_language(docs, model)
        .orderBy("doc_id")
        .select("lang_pred", "score")
        .collect()
    )
    assert [row.lang_pred for row in result[:2]] == ["up", "up"]
    assert result[2:5] == [("und", 0)] * 3
    assert result[5].lang_pred in SYLLABLES
    assert identify_language(docs.limit(0), model).collect() == []
    untrained_predictions = identify_language(docs, fit_language_model(docs.limit(0)))
    assert (
        untrained_predictions.select("lang_pred", "score").collect() == [("und", 0)] * 6
    )
