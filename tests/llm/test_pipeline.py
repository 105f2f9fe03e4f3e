from __future__ import annotations

import pytest

import corpus_pipeline
from tests.llm.corpora import (
    collect_by_id,
    replace_random_words,
    generate_text,
    read_sample_rows,
    table,
    add_conflicting_columns,
)

DOC_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def run_stages(spark, docs, input_dir, output_dir):
    """Run the stages in order, materializing each as Parquet, and return the input and all outputs."""
    results = [docs]
    for name, run_stage in corpus_pipeline.STAGES:
        run_stage(spark, results[-1], input_dir).write.parquet(str(output_dir / name))
        results.append(spark.read.parquet(str(output_dir / name)))
    return results


def test_each_stage_removes_expected_documents(spark, sample_dir, tmp_path):
    benchmark_text = read_sample_rows(sample_dir, "benchmark")[0]["text"]
    footer = generate_text(100, 20)
    texts = [
        f"{generate_text(0, 200)}\n{footer}",
        f"{generate_text(1, 200)}\n{footer}",
        generate_text(2, 50_000),
    ]
    texts += [
        None,
        "",
        "1 2 3",
        texts[2],
        replace_random_words(texts[2], 1, 5),
        f"{generate_text(3, 200)} {benchmark_text}",
    ]
    rows = [
        (doc_id, text, "w", "a", len(text or "")) for doc_id, text in enumerate(texts)
    ]
    rows += [
        rows[0],
        (9, generate_text(4, 200), None, None, None),
        (None, generate_text(5, 200), "w", "a", 1),
    ]
    docs = add_conflicting_columns(
        table(spark, rows, DOC_SCHEMA), "score", "kept", "row", "clean_text", "passages"
    )

    results = run_stages(spark, docs, sample_dir, tmp_path)
    ids = [
        {row.doc_id for row in result.select("doc_id").collect()} for result in results
    ]
    assert [before - after for before, after in zip(ids, ids[1:], strict=False)] == [
        {3, 4, 5},
        {6},
        {7},
        {8},
        {None},
    ]
    assert all(result.dtypes == docs.dtypes for result in results[:-1])
    clean_rows = collect_by_id(results[-2])
    assert (clean_rows[0].text, clean_rows[0].score) == (texts[0], "theirs")
    assert (clean_rows[1].text, clean_rows[1].n_chars) == (
        generate_text(1, 200),
        len(generate_text(1, 200)),
    )
    assert results[-1].filter("doc_id = 9").count() == 2


def test_empty_corpus_produces_empty_output(spark, sample_dir, tmp_path):
    results = run_stages(spark, table(spark, [], DOC_SCHEMA), sample_dir, tmp_path)
    assert all(result.isEmpty() for result in results)


def test_pipeline_upsamples_word_count_by_50_percent(spark, data_dir):
    mixed = corpus_pipeline.run(spark, f"{data_dir}/sf0.001").collect()
    assert len({(row.doc_id, row.copy) for row in mixed}) == len(mixed)
    assert {row.copy for row in mixed} == {1, 2}
    first_copies = [row.text for row in mixed if row.copy == 1]
    assert len(set(first_copies)) == len(first_copies)
    total_words = sum(len(row.text.split()) for row in mixed)
    assert total_words / sum(
        len(text.split()) for text in first_copies
    ) == pytest.approx(1.5, abs=0.15)
