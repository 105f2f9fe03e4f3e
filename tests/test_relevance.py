from __future__ import annotations

import pytest

from newsbeat import Topic
from newsbeat.analytics.search import build_token_index, score_from_index
from newsbeat.functions.text import NON_WORD
from newsbeat.jobs.documents import as_documents
from newsbeat.operators import pairs
from newsbeat.operators.articles import VERSION_KEY
from newsbeat.operators.relevance import score_articles
from newsbeat.operators.watchlists import score_watchlists
from newsbeat.schemas import INT, WATCHLIST
from newsbeat.workspace import session_settings
from tests.builders import make_article, make_dataframe, make_watchlist
from tests.comparison import collect_records, values

TOPICS = [
    Topic(),
    Topic(delimiter=NON_WORD),
    Topic(["WAR,", "the", "nato talks", "café", "back\\slash", "{brace", "📉"]),
    Topic(["war", "the", *(f"term{n}" for n in range(30))]),
    Topic(["the", "of"]),
]


def make_article_with_text_fields(_id, abstract, lead, headline, keywords):
    return make_article(
        _id, abstract, keywords, lead_paragraph=lead, headline={"main": headline}
    )


@pytest.fixture(scope="module")
def hostile_articles(spark, hostile_tables):
    return make_dataframe(spark, hostile_tables["articles"])


def test_scores_match_worked_examples(spark):
    rows = [
        make_article_with_text_fields(
            "both",
            "Russia and Ukraine",
            "The war continues",
            "NATO responds",
            ["Putin", "Sea"],
        ),
        make_article_with_text_fields(
            "punctuated",
            "Russia, again.",
            "Putin's war.",
            "Postwar Ukraine?",
            ["Putin, V"],
        ),
        make_article_with_text_fields(
            "repeats", "war war WAR", "War", "war", ["War Crimes"]
        ),
        make_article_with_text_fields(
            "averaged",
            "Markets rose",
            "Stocks gained",
            "Rally",
            ["Russia", "Ukraine", "Oil"],
        ),
        make_article_with_text_fields("empty list", "Russia", "war", "NATO", []),
        make_article_with_text_fields("no list", "Russia", "war", "NATO", None),
        make_article_with_text_fields(
            "null text", None, "The war continues", "Update", ["NATO"]
        ),
        make_article_with_text_fields(
            "half up", "Russia and Ukraine", "", "", ["NATO", *"bcdefgh"]
        ),
        make_article_with_text_fields(
            "null keyword", "Russia", "x", "y", [None, "NATO"]
        ),
    ]
    assert dict(
        values(score_articles(make_dataframe(spark, rows)), "_id", "relativity")
    ) == {
        "both": 0.9,
        "punctuated": 0.0,
        "repeats": 0.2,
        "averaged": 0.13,
        "null text": 0.4,
        "half up": 0.43,
        "null keyword": 0.3,
    }


def test_duplicate_articles_merge_keyword_lists_in_ascending_order(spark):
    keyword_lists = [["b", "War"], ["a", None, "z"], ["b", "War"]]
    rows = [make_article(None, None, keywords, None) for keywords in keyword_lists]
    merged = values(
        score_articles(make_dataframe(spark, rows)), "keywords", "relativity"
    )
    assert merged == [(["a", "z", "b", "War", "b", "War"], 0.06)]


def test_threshold_applies_to_rounded_score(spark):
    articles_df = make_dataframe(
        spark, [make_article("a", "Russia Ukraine", ["NATO", *"bcdefgh"])]
    )
    assert score_articles(articles_df, Topic(threshold=0.43)).count() == 1
    assert score_articles(articles_df, Topic(threshold=0.44)).count() == 0


def test_stop_words_and_phrases_count_as_terms_but_never_match(spark):
    articles_df = make_dataframe(spark, [make_article("a", "the price war")])
    scored_df = score_articles(articles_df, Topic(["The", "price war", "WAR", "p.ice"]))
    assert values(scored_df, "relativity") == [(0.25,)]


@pytest.mark.parametrize("terms", [[], ["war", ""], ["war", "WAR"], "war"])
def test_invalid_term_lists_are_rejected(terms):
    with pytest.raises((ValueError, TypeError)):
        Topic(terms)


def test_duplicating_rows_doubles_keywords_and_preserves_scores(hostile_articles):
    baseline_df = score_articles(hostile_articles)
    duplicated_df = score_articles(
        hostile_articles.union(hostile_articles).repartition(5)
    )
    assert values(
        duplicated_df.selectExpr(*VERSION_KEY, "relativity", "size(keywords)")
    ) == values(
        baseline_df.selectExpr(*VERSION_KEY, "relativity", "2 * size(keywords)")
    )


@pytest.mark.parametrize("topic", TOPICS)
def test_article_scores_match_aggregated_pair_scores(hostile_articles, topic):
    expected_df = pairs.aggregate_pair_scores(
        pairs.score_pairs(hostile_articles, topic), topic
    )
    columns = [*VERSION_KEY, "timestamp", "relativity"]
    assert values(score_articles(hostile_articles, topic), *columns) == values(
        expected_df, *columns
    )


def test_index_scoring_matches_direct_scoring(hostile_articles, tmp_path):
    topic = TOPICS[2]
    index_df = build_token_index(hostile_articles, str(tmp_path))
    documents_df = as_documents(score_articles(hostile_articles, topic), "archive")
    expected_df = documents_df.filter("relativity > 0")
    assert (
        values(score_from_index(index_df, topic))
        == values(expected_df, "_id", "relativity")
        != []
    )


def test_custom_scorer_receives_cleaned_pair_tokens_and_supports_any_return_type(spark):
    articles_df = make_dataframe(
        spark,
        [make_article("a", "The  War,", ["of NATO", None]), make_article("b", "x", [])],
    )
    results_df = pairs.apply_scorer(articles_df, "|".join)
    assert values(results_df, "pair_results") == [(["war,|nato", "war,"],)]
    assert (
        collect_records(pairs.custom_scores(articles_df, len, INT))[0]["custom_score"]
        == 1.5
    )


@pytest.mark.parametrize("most_terms_inline", [1, 10_000])
def test_watchlists_use_their_own_terms(
    spark, either_join, monkeypatch, most_terms_inline
):
    monkeypatch.setattr(
        "newsbeat.operators.watchlists._MOST_TERMS_INLINE", most_terms_inline
    )
    rows = [make_article("a", "the gas", ["Grain", "x"]), make_article("a")]
    rows += [make_article("b"), make_article(None, "gas")]
    watchlists = [
        make_watchlist(1, [" GAS", "gas", "grain", "the", "price war", "", None], 0.38),
        make_watchlist(2, ["unseen"]),
        make_watchlist(3, ["gas", "grain"], 0.76),
        make_watchlist(4, [" "]),
    ]
    scores_df = score_watchlists(
        make_dataframe(spark, rows), make_dataframe(spark, watchlists, WATCHLIST)
    )
    assert values(scores_df) == [(1, "a", 0.38), (2, "a", 0.0), (2, "b", 0.0)]


def test_index_stores_each_id_once_regardless_of_token_count(
    spark, either_join, tmp_path
):
    rows = [make_article("a", "war in kyiv", ["NATO war", None])] * 4 + [
        make_article("b", "the", ["of"])
    ]
    index_df = build_token_index(make_dataframe(spark, rows), str(tmp_path))
    assert values(index_df) == [
        ("kyiv", "a", 8, 8),
        ("nato", "a", 4, 8),
        ("war", "a", 8, 8),
    ]
    assert spark.read.parquet(*index_df.inputFiles()).filter("_id = 'a'").count() == 1


def test_index_groups_postings_by_token(spark, tmp_path):
    words = [f"word{n}" for n in range(20)]
    rows = [make_article(f"a{n}", " ".join(words[:10]), words[10:]) for n in range(200)]
    index_df = build_token_index(make_dataframe(spark, rows), str(tmp_path))
    hit_counts = dict.fromkeys(words[:10], 10) | dict.fromkeys(words[10:], 1)
    expected = [
        (word, row["_id"], hit_counts[word], 10) for row in rows for word in words
    ]
    assert sorted(values(index_df)) == sorted(expected)
    assert spark.read.parquet(*index_df.inputFiles()).count() < len(expected) / 10


@pytest.mark.parametrize("chunk_bytes", [1, 1_000_000])
def test_index_preserves_all_postings_when_posting_lists_are_split(
    spark, either_join, monkeypatch, tmp_path, chunk_bytes
):
    monkeypatch.setattr("newsbeat.analytics.search._CHUNK_BYTES", chunk_bytes)
    monkeypatch.setattr("newsbeat.analytics.search._NUMBERS_PER_ROW", 2)
    rows = [make_article(f"a{n}", "war", ["NATO", "the"]) for n in range(31)]
    expected = [("war", row["_id"], 2, 2) for row in rows]
    expected += [("nato", row["_id"], 1, 2) for row in rows]
    rows += [make_article("b", "war", ["NATO", "gas"])] * 4 + [
        make_article("b", "war", ["gas war"])
    ]
    rows += [
        make_article("b", "draft", ["old"]),
        make_article("c", "war", []),
        make_article(None, "war"),
    ]
    expected += [("war", "b", 9, 9), ("nato", "b", 4, 9), ("gas", "b", 5, 9)]
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        index_df = build_token_index(make_dataframe(spark, rows), str(tmp_path))
    assert sorted(values(index_df)) == sorted(expected)
    stored_df = spark.read.parquet(*index_df.inputFiles())
    assert values(stored_df.selectExpr("max(size(numbers)) AS longest")) == [(2,)]


def test_index_is_empty_when_articles_have_no_keywords(spark, tmp_path):
    index_df = build_token_index(
        make_dataframe(spark, [make_article("a", "war", [])]), str(tmp_path)
    )
    assert values(index_df) == values(score_from_index(index_df, Topic())) == []
