from __future__ import annotations

from collections import Counter, defaultdict

import numpy as np
import pytest

from newsbeat.analytics import evaluation, sketches, vocabulary
from newsbeat.analytics.revisions import revision_history
from newsbeat.functions.text import stop_words
from newsbeat.operators.change_log import compact_changes
from newsbeat.operators.word_sets import WordSets
from newsbeat.plans import messages, reports, steps
from newsbeat.schemas import CHANGE_EVENT, MESSAGE, VERDICT
from newsbeat.topic import DEFAULT_TERMS
from tests import brute_force
from tests.builders import (
    DAY,
    make_article,
    timestamp_at,
    make_dataframe,
    message,
    make_label_rows,
)
from tests.comparison import collect_records, values


def get_article_words(rows):
    return brute_force.group_by_article(
        rows, lambda row: brute_force.words(brute_force.article_text(row))
    )


@pytest.mark.parametrize("most_rows", [0, 5, 1000])
def test_word_sets_match_brute_force_at_any_row_limit(
    spark, hostile_tables, either_join, most_rows
):
    rows = hostile_tables["articles"]
    expected_sets = list(get_article_words(rows).values())
    matching_sets = [words for words in expected_sets if {"war", "vote"} <= words]
    word_sets = WordSets(make_dataframe(spark, rows), most_rows)
    assert word_sets.n_articles == len(expected_sets)
    assert word_sets.count_articles_with(["war", "vote"], 2) == len(matching_sets)
    assert values(word_sets.all_words()) == sorted(
        (word,) for words in expected_sets for word in words
    )
    assert values(word_sets.words_of_articles_with(["war", "vote"], 2)) == sorted(
        (word,) for words in matching_sets for word in words
    )


def test_term_expansion_matches_brute_force(spark, any_dir):
    rows = brute_force.load(any_dir)
    word_sets = [words - stop_words() for words in get_article_words(rows).values()]
    doc_freq = Counter(word for words in word_sets for word in words)
    terms, expected = set(DEFAULT_TERMS), []
    for step in range(1, 6):
        matching_sets = [words for words in word_sets if len(words & terms) >= 2]
        candidate_freq = Counter(
            word for words in matching_sets for word in words - terms
        )
        ranked = sorted(
            (-n, word)
            for word, n in candidate_freq.items()
            if n >= 3 and 2 * n >= doc_freq[word]
        )
        expected += [(word, step, -n, doc_freq[word]) for n, word in ranked[:5]]
        terms |= {word for _, word in ranked[:5]}
    assert (
        values(vocabulary.expand_topic_terms(make_dataframe(spark, rows)))
        == sorted(expected)
        != []
    )


def test_term_weights_match_numpy_least_squares(spark, any_dir):
    def extract_tokens(row):
        parts = [brute_force.article_text(row), *brute_force.keywords_of(row)]
        return brute_force.token_set(" ".join(parts))

    tokens = brute_force.group_by_article(brute_force.load(any_dir), extract_tokens)
    labels = brute_force.majority_labels(brute_force.load(any_dir, "relevance_labels"))
    ids = sorted(tokens.keys() & labels.keys())
    features = np.array(
        [[term in tokens[_id] for term in DEFAULT_TERMS] + [1] for _id in ids]
    )
    targets = [labels[_id] for _id in ids] + [0] * 5
    weights = np.linalg.lstsq(np.vstack([features, np.eye(5, 6)]), targets)[0]

    fitted = collect_records(reports.term_weight_fit(spark, any_dir))
    assert [row["term"] for row in fitted] == [*DEFAULT_TERMS, "intercept"]
    assert [row["articles"] for row in fitted] == list(features.sum(axis=0))
    assert [row["weight"] for row in fitted] == pytest.approx(weights, abs=1e-9)
    assert all(row["weight"] == 0 for row in fitted if row["articles"] == 0)


def test_labelling_sample_is_deterministic_unbiased_and_excludes_labelled_articles(
    spark,
):
    rows = [make_article(f"zero{n:03}") for n in range(200)] + [
        make_article("low", keywords=["war", "x"]),
        make_article("edge", "war"),
        make_article("edge", ""),
        make_article("mid", "war nato"),
        make_article("top", "war nato russia"),
        make_article("tied", "war"),
        make_article("untagged", "war", []),
        make_article(None, "war"),
    ]
    labels_df = make_dataframe(
        spark, make_label_rows(("tied", True), ("tied", False), ("top", None)), VERDICT
    )

    def draw_sample(rows, **options):
        return values(
            evaluation.sample_for_labelling(
                make_dataframe(spark, rows), labels_df, **options
            )
        )

    sample = draw_sample(rows)
    assert sample[:4] == [
        ("edge", 2, 0.2, 1),
        ("low", 1, 0.1, 1),
        ("mid", 3, 0.4, 1),
        ("top", 4, 0.6, 1),
    ]
    assert [row[1:] for row in sample[4:]] == [(0, 0.0, 200)] * 40
    assert 8 <= sum(_id < "zero100" for _id, *_ in sample[4:]) <= 32
    assert draw_sample(rows[::-1] * 2) == sample != draw_sample(rows, seed=1)
    assert len(draw_sample(rows, size=3)) == 7


def test_distinct_estimates_are_close_to_exact_counts(spark, any_dir):
    groups = defaultdict(list)
    for row in brute_force.load(any_dir):
        if row["section_name"] is not None and row["pub_date"]:
            for period in (f"{row['pub_date']:%Y-%m}", "all"):
                groups[row["section_name"], period].append(row)
    estimates = values(reports.approx_distinct_coverage(spark, any_dir))
    assert [row[:2] for row in estimates] == sorted(groups)
    for section, period, n_rows, approx_articles, approx_keywords in estimates:
        rows = groups[section, period]
        exact_articles = len({row["_id"] for row in rows} - {None})
        exact_keywords = len(set().union(*map(brute_force.keywords_of, rows)))
        assert n_rows == len(rows)
        assert [approx_articles, approx_keywords] == pytest.approx(
            [exact_articles, exact_keywords], rel=0.05
        )


def test_sketches_stay_small_and_merge_without_double_counting(spark):
    rows = [
        make_article(pub_date=timestamp_at(days * DAY), section_name="World")
        for days in (0, 40)
    ]
    template_df = make_dataframe(spark, rows).drop("_id")
    articles_df = template_df.selectExpr(
        "*", "explode(sequence(1, 200000)::array<string>) AS _id"
    )
    sketches_df = sketches.monthly_sketches(articles_df)
    assert all(len(row["articles"]) < 17_000 for row in collect_records(sketches_df))
    overall = collect_records(
        sketches.estimate_distinct(sketches_df).filter("period = 'all'")
    )[0]
    assert overall["n_rows"] == 400_000
    assert overall["approx_articles"] == pytest.approx(200_000, rel=0.05)


def test_lag_quantile_rank_error_is_within_half_a_percent(spark, any_dir):
    message_rows = brute_force.load(any_dir, "topic_messages")
    arrival_times = {
        (row["partition_no"], row["msg_offset"]): row["appended_at"]
        for row in message_rows
    }
    lags = defaultdict(list)
    for row in collect_records(
        steps.article_flatten(spark, any_dir).filter("pub_date IS NOT NULL")
    ):
        lag = arrival_times[row["partition_no"], row["msg_offset"]] - row["pub_date"]
        lags[row["source"]].append(lag.total_seconds())

    result = values(messages.approx_arrival_lag_quantiles(spark, any_dir))
    assert len(result) == len(lags)
    for source, count, n_over_minute, *quantiles in result:
        exact_lags = np.array(lags[source])
        assert (count, n_over_minute) == (len(exact_lags), (exact_lags > 60).sum())
        for probability, estimate in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            assert (
                (exact_lags < estimate).mean() - 0.005
                <= probability
                <= (exact_lags <= estimate).mean() + 0.005
            )


@pytest.mark.parametrize("n_blocks", [1, 3, 5, 12])
def test_revision_history_is_independent_of_block_boundaries(spark, n_blocks):
    message_rows = [
        message(n, make_article(text=text), timestamp_at(n))
        for n, text in enumerate("aaabbaaaac")
    ]
    message_rows += [
        message(20, make_article("b", keywords=None)),
        message(21, make_article("b", keywords=[])),
    ]
    history_df = revision_history(
        make_dataframe(spark, message_rows, MESSAGE), n_blocks=n_blocks
    )
    assert values(
        history_df, "_id", "version_no", "valid_from", "valid_to", "relativity"
    ) == [
        ("a", 1, timestamp_at(0), timestamp_at(3), 0.0),
        ("a", 2, timestamp_at(3), timestamp_at(5), 0.0),
        ("a", 3, timestamp_at(5), timestamp_at(9), 0.0),
        ("a", 4, timestamp_at(9), None, 0.0),
        ("b", 1, timestamp_at(0), None, None),
    ]


@pytest.mark.parametrize("days", [-400, -55, 400])
def test_log_compaction_preserves_replayed_state(spark, hostile_tables, days):
    def replay_events(events):
        state = {}
        for event in sorted(events, key=lambda event: event["change_id"]):
            if event["article_id"] is not None and event["operation_type"] != "update":
                state[event["article_id"]] = event["full_document"]
        return {_id: document for _id, document in state.items() if document}

    events = hostile_tables["collection_changes"]
    compacted = collect_records(
        compact_changes(
            make_dataframe(spark, events, CHANGE_EVENT), timestamp_at(days * DAY)
        )
    )
    assert len(compacted) == len({event["change_id"] for event in compacted})
    assert replay_events(compacted) == replay_events(events)
