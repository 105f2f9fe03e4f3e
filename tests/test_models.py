from __future__ import annotations

import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from newsbeat.models import embeddings, relevance, tagging, themes
from newsbeat.operators.articles import with_flat_fields
from newsbeat.operators.parsing import extract_message_articles
from newsbeat.plans import learning
from newsbeat.schemas import VERDICT, WATCHLIST
from newsbeat.sources.tables import read_table
from newsbeat.workspace import new_folder
from tests import brute_force
from tests.builders import (
    DAY,
    BASE_TIME,
    make_article,
    timestamp_at,
    make_dataframe,
    make_label_rows,
    make_watchlist,
)
from tests.comparison import collect_records, values

TOPIC_VOCABULARIES = {
    topic: [f"{topic}{n}" for n in range(8)] for topic in ("sea", "sky", "soil")
}


@pytest.fixture(scope="module")
def planted():
    """Return synthetic single-topic articles, alternately dated before and after BASE_TIME."""
    rng = random.Random(5)
    rows = [
        make_article(
            f"{topic}-{n}",
            " ".join(rng.choices(words, k=12)),
            [topic.title()],
            timestamp_at(DAY if n % 2 else -DAY),
            section_name=topic,
        )
        for topic, words in TOPIC_VOCABULARIES.items()
        for n in range(60)
    ]
    return [
        *rows,
        make_article("blank-0", None, None, None),
        make_article(None, "sea1"),
    ]


def get_topic_from_id(_id: str) -> str:
    return _id.split("-")[0]


def test_relevance_classifier_meets_min_holdout_auc(spark, sample_dir):
    scored = values(
        learning.relevance_classifier(spark, sample_dir), "label", "probability"
    )
    assert all(0 <= probability <= 1 for _, probability in scored)
    assert brute_force.area_under_curve(scored) >= 0.85


def test_holdout_labels_do_not_leak_into_predictions(spark, planted):
    def predict_probabilities(rows, labelled_rows):
        labels = make_label_rows(
            *((row["_id"], row["section_name"] == "sea") for row in labelled_rows)
        )
        scored_df = relevance.classify_newer_articles(
            make_dataframe(spark, rows),
            make_dataframe(spark, labels, VERDICT),
            BASE_TIME,
            new_folder(spark, "model"),
        )
        return dict(values(scored_df, "_id", "probability"))

    train_rows = [row for row in planted if row["pub_date"] == timestamp_at(-DAY)]
    expected = predict_probabilities(planted, train_rows)
    assert len(expected) == 90
    assert all(
        (p > 0.5) == (get_topic_from_id(_id) == "sea") for _id, p in expected.items()
    )
    assert predict_probabilities(planted[::-1], planted) == expected
    assert set(predict_probabilities(planted, train_rows[:5]).values()) == {0.5}


def test_stream_scoring_matches_batch_scoring(spark, any_dir, tmp_path):
    model_path = str(tmp_path / "model")
    tables = [
        read_table(spark, any_dir, name) for name in ("articles", "relevance_labels")
    ]
    examples_df = relevance.build_labelled_examples(*tables)
    relevance.fit_relevance(examples_df, model_path)
    articles_df = with_flat_fields(
        extract_message_articles(read_table(spark, any_dir, "topic_messages"))
    )
    batch_scores_df = relevance.predict_relevance(
        articles_df, model_path, ["partition_no", "msg_offset", "_id"]
    )
    assert values(learning.stream_model_scoring(spark, any_dir)) == values(
        batch_scores_df
    )
    with pytest.raises(FileExistsError):
        relevance.fit_relevance(examples_df, model_path)


def test_stream_scoring_meets_min_auc(spark, sample_dir):
    labels = brute_force.majority_labels(
        brute_force.load(sample_dir, "relevance_labels")
    )
    scored = values(
        learning.stream_model_scoring(spark, sample_dir), "_id", "probability"
    )
    assert (
        brute_force.area_under_curve([(labels.get(_id), p) for _id, p in scored])
        >= 0.85
    )


def test_section_classifier_meets_min_holdout_accuracy(spark, sample_dir):
    labelled_rows = values(
        learning.section_classifier(spark, sample_dir).dropna(subset="known_section")
    )
    assert (
        np.mean([actual == predicted for _, actual, predicted in labelled_rows]) >= 0.7
    )


def test_section_classifier_ignores_holdout_labels_and_handles_blank_articles(
    spark, planted, tmp_path
):
    masked_rows = [
        r | {"section_name": "secret"} if r["pub_date"] == timestamp_at(DAY) else r
        for r in planted
    ]
    predictions_df = tagging.predict_sections(
        make_dataframe(spark, masked_rows), BASE_TIME, str(tmp_path)
    )
    sections = dict(values(predictions_df, "_id", "predicted_section"))
    assert sections.pop("blank-0") in TOPIC_VOCABULARIES
    assert sections == {
        r["_id"]: r["section_name"]
        for r in planted
        if r["pub_date"] == timestamp_at(DAY)
    }


def test_predicted_section_is_null_without_training_data(spark, planted, tmp_path):
    predictions_df = tagging.predict_sections(
        make_dataframe(spark, planted), timestamp_at(-9 * DAY), str(tmp_path)
    )
    assert values(predictions_df, "predicted_section") == [(None,)] * 181


def test_keyword_suggestions_outperform_most_frequent_baseline(spark, sample_dir):
    keywords_by_id = brute_force.group_by_article(
        brute_force.load(sample_dir), brute_force.keywords_of
    )
    suggestions = values(learning.keyword_suggestion(spark, sample_dir))
    holdout_ids = {_id for _id, _, _ in suggestions}
    train_counts = Counter(
        keyword
        for _id in keywords_by_id.keys() - holdout_ids
        for keyword in keywords_by_id[_id]
    )
    baseline = sum(
        keyword in keywords_by_id[_id]
        for _id in holdout_ids
        for keyword, _ in train_counts.most_common(3)
    )
    assert len({(_id, keyword) for _id, _, keyword in suggestions}) == 3 * len(
        holdout_ids
    )
    assert all(keyword in train_counts for _, _, keyword in suggestions)
    assert (
        sum(keyword in keywords_by_id[_id] for _id, _, keyword in suggestions)
        >= 2 * baseline
    )


def test_holdout_keywords_do_not_leak_into_suggestions(
    spark, planted, either_join, tmp_path
):
    def get_suggestions(rows):
        return values(
            tagging.suggest_keywords(
                make_dataframe(spark, rows), BASE_TIME, str(tmp_path), size=5
            )
        )

    suggestions = get_suggestions(planted)
    assert Counter(rank for _, rank, _ in suggestions) == {1: 91, 2: 91, 3: 91}
    top_keywords = {
        _id: keyword
        for _id, rank, keyword in suggestions
        if rank == 1 and _id != "blank-0"
    }
    assert all(
        keyword == get_topic_from_id(_id).title()
        for _id, keyword in top_keywords.items()
    )
    masked_rows = [
        r | {"keywords": None} if r["pub_date"] == timestamp_at(DAY) else r
        for r in planted
    ]
    assert get_suggestions(masked_rows) == suggestions


def get_dominant_themes(theme_shares_df) -> dict[str, int]:
    return {
        _id: theme for _, _id, theme in values(theme_shares_df, "share", "_id", "theme")
    }


def test_themes_separate_synthetic_topics(spark, planted):
    theme_shares_df = themes.discover_themes(make_dataframe(spark, planted), 6, 8)
    theme_words = dict(
        values(theme_shares_df.select("theme", "theme_words").distinct())
    )
    theme_by_id = get_dominant_themes(theme_shares_df)
    assert theme_by_id.pop("blank-0") in theme_words
    assert len(theme_by_id) == 180
    assert all(
        theme_words[theme][0] in TOPIC_VOCABULARIES[get_topic_from_id(_id)]
        for _id, theme in theme_by_id.items()
    )


def test_sample_themes_meet_min_section_purity(spark, sample_dir):
    section_by_id = {
        row["_id"]: row["section_name"] for row in brute_force.load(sample_dir)
    }
    theme_by_id = get_dominant_themes(learning.topic_discovery(spark, sample_dir))
    assert theme_by_id.keys() == section_by_id.keys() - {None}
    section_counts_by_theme = defaultdict(Counter)
    for _id, theme in theme_by_id.items():
        section_counts_by_theme[theme][section_by_id[_id]] += 1
    assert (
        sum(max(counts.values()) for counts in section_counts_by_theme.values())
        / len(theme_by_id)
        >= 0.4
    )


def test_nearest_neighbours_share_topic_and_match_brute_force(spark, planted):
    vectors_df = embeddings.train_word_vectors(make_dataframe(spark, planted))
    watchlists = [
        make_watchlist(1, ["SEA1", "sky2", "unseen"]),
        make_watchlist(2, ["sea1"]),
        make_watchlist(3, None),
    ]
    neighbours_df = embeddings.find_nearest_words(
        vectors_df.repartition(3), make_dataframe(spark, watchlists, WATCHLIST), 3
    )

    vectors = {
        row["word"]: np.bincount(row["slots"], row["values"], 1024)
        for row in collect_records(vectors_df)
    }
    expected = []
    for watchlist_id, term in [(1, "sea1"), (1, "sky2"), (2, "sea1")]:
        ranked = sorted(
            (-vectors[term] @ vectors[word], word) for word in vectors.keys() - {term}
        )
        expected += [
            (watchlist_id, term, rank, word)
            for rank, (_, word) in enumerate(ranked[:3], 1)
        ]
    assert values(neighbours_df.drop("similarity")) == expected
    assert all(term[:3] == word[:3] for _, term, _, word in expected)


@pytest.fixture(scope="module")
def wide_vocabulary():
    """Return articles with 12,000 words occurring ten times each, plus a small topic of rarer words."""
    rng, rows = random.Random(1), []
    for section in range(4):
        words = [f"common{section}x{n}" for n in range(3000)]
        for repetition in range(10):
            rng.shuffle(words)
            rows += [
                make_article(f"{section}-{repetition}-{n}", " ".join(words[n::2]))
                for n in range(2)
            ]
    rows += [
        make_article(f"sea-{n}", " ".join(rng.sample(TOPIC_VOCABULARIES["sea"], 6)))
        for n in range(9)
    ]
    return [*rows, make_article("sea-once", "sea1 sea2 kraken sea3 sea4")]


def test_discovers_theme_of_low_frequency_words(spark, wide_vocabulary):
    theme_shares_df = themes.discover_themes(
        make_dataframe(spark, wide_vocabulary), 8, 5
    )
    theme_words = dict(
        values(theme_shares_df.select("theme", "theme_words").distinct())
    )
    assert set(theme_words[get_dominant_themes(theme_shares_df)["sea-0"]]) <= set(
        TOPIC_VOCABULARIES["sea"]
    )


def test_finds_neighbours_for_single_occurrence_term(
    spark, wide_vocabulary, monkeypatch
):
    monkeypatch.setattr(embeddings, "TERMS_PER_PASS", 2)
    vectors_df = embeddings.train_word_vectors(
        make_dataframe(spark, wide_vocabulary), window=2
    )
    neighbours_df = embeddings.find_nearest_words(
        vectors_df,
        make_dataframe(spark, [make_watchlist(1, ["kraken", "sea1"])], WATCHLIST),
        3,
    )
    assert vectors_df.count() == 12_009
    assert Counter(term for (term,) in values(neighbours_df, "term")) == {
        "kraken": 3,
        "sea1": 3,
    }
    assert {word for (word,) in values(neighbours_df, "neighbour")} <= {
        *TOPIC_VOCABULARIES["sea"],
        "kraken",
    }


def test_word_vectors_are_independent_of_partitioning(spark, planted):
    single_partition_df, multi_partition_df = (
        embeddings.train_word_vectors(make_dataframe(spark, planted).repartition(n))
        for n in (1, 7)
    )
    assert values(single_partition_df) == values(multi_partition_df)


def compute_expected_word_vectors(
    texts, dimensions, window, word_hashes
) -> dict[str, np.ndarray]:
    pair_counts = Counter()
    marginal_counts = Counter()
    for words in texts:
        for position, word in enumerate(words):
            for context in words[position + 1 : position + 1 + window]:
                pair_counts.update([(word, context), (context, word)])
                marginal_counts.update([word, context])
    smoothed_total = sum(count**0.75 for count in marginal_counts.values())
    vectors = defaultdict(lambda: np.zeros(dimensions))
    for (word, context), count in pair_counts.items():
        if (
            pmi := np.log(
                count
                * smoothed_total
                / marginal_counts[word]
                / marginal_counts[context] ** 0.75
            )
        ) > 0:
            vectors[word][word_hashes[context] % dimensions] += (
                np.sign(word_hashes[context]) * pmi
            )
    return {
        word: vector / max(np.linalg.norm(vector), 1e-9)
        for word, vector in vectors.items()
    }


@pytest.mark.parametrize(("dimensions", "n_words"), [(4, 60), (1024, 60), (1024, 3)])
def test_word_vectors_count_all_cooccurrences_without_staging_pair_rows(
    spark, monkeypatch, dimensions, n_words
):
    rng = random.Random(2)
    vocabulary = [f"w{n}" for n in range(n_words)]
    staged_row_counts = []
    texts = [rng.choices(vocabulary, k=length) for length in [0, 1, 2, 9, 80] * 4] + [
        ["alone"]
    ]

    def stage_spy(df, stage=embeddings.stage):
        staged_df = stage(df)
        staged_row_counts.append(staged_df.count())
        return staged_df

    monkeypatch.setattr(embeddings, "stage", stage_spy)
    articles_df = make_dataframe(
        spark, [make_article(str(n), " ".join(words)) for n, words in enumerate(texts)]
    )
    actual = collect_records(
        embeddings.train_word_vectors(articles_df, dimensions, window=3)
    )
    words_df = spark.createDataFrame([(word,) for word in vocabulary], "word string")
    word_hashes = dict(values(words_df.selectExpr("word", "xxhash64(0, word) AS key")))
    expected = compute_expected_word_vectors(texts, dimensions, 3, word_hashes)
    assert sorted(row["word"] for row in actual) == sorted(expected)
    for row in actual:
        vector = np.bincount(row["slots"], row["values"], dimensions)
        assert vector == pytest.approx(expected[row["word"]], abs=1e-6)
        assert list(row["slots"]) == sorted(set(row["slots"]))
    assert max(staged_row_counts) <= max(len(texts), n_words)


@pytest.mark.parametrize("texts", [[], [None, ""], ["alone", None]])
def test_texts_with_fewer_than_two_words_produce_no_vectors(spark, texts):
    articles_df = make_dataframe(
        spark, [make_article(str(n), text) for n, text in enumerate(texts)]
    )
    assert embeddings.train_word_vectors(articles_df).isEmpty()


def test_word_joins_have_no_string_columns_except_join_key(
    spark, planted, either_join, tmp_path, monkeypatch
):
    string_columns = set()

    def lookup_spy(df, lookup_df, on, *args, lookup=tagging.lookup, **kwargs):
        if on == ["word"]:
            string_columns.update(
                name for name, dtype in df.dtypes + lookup_df.dtypes if "str" in dtype
            )
        return lookup(df, lookup_df, on, *args, **kwargs)

    monkeypatch.setattr(tagging, "lookup", lookup_spy)
    assert (
        tagging.suggest_keywords(
            make_dataframe(spark, planted), BASE_TIME, str(tmp_path)
        ).count()
        == 3 * 91
    )
    assert string_columns == {"word"}


def test_apply_rules_breaks_ties_by_popularity_then_label(spark):
    rules = [("x", "d", 2, 1), ("y", "d", 2, 1)]
    rules += [("x", "c", 3, 9), ("x", "b", 3, 2), ("y", "a", 3, 2)]
    rules = spark.createDataFrame(
        rules, "word string, label string, weight long, popularity long"
    )
    documents_df = spark.createDataFrame(
        [("one", ["x", "y"])], "_id string, words array<string>"
    )
    expected = [("one", rank, label) for rank, label in enumerate("dcab", 1)]
    assert values(tagging.apply_rules(documents_df, rules, 4)) == expected
