from __future__ import annotations

from datetime import date, datetime, timedelta, timezone

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.ml.feature import RegexTokenizer, StopWordsRemover, Tokenizer
from pyspark.sql import functions as F

from newsbeat import MonthRange
from newsbeat.functions import text, times
from newsbeat.schemas import STRING, STRINGS, TIMESTAMP, record
from tests.builders import BASE_TIME, timestamp_at, make_dataframe
from tests.comparison import collect_records, values

TEXTS = st.lists(
    st.lists(st.sampled_from([*"aB,_éΣİ😀 \t\n\x0b\x0c\r\xa0", "The"]), max_size=8).map(
        "".join
    ),
    min_size=30,
    max_size=60,
)


def apply(spark, column_fn, inputs, data_type=STRING):
    df = make_dataframe(spark, [{"x": value} for value in inputs], record(x=data_type))
    return [
        row["y"] for row in collect_records(df.select(column_fn(F.col("x")).alias("y")))
    ]


def test_whitespace_tokens_keep_inner_empty_tokens_and_punctuation(spark):
    cases = {
        "A  b ": ["a", "", "b"],
        " a": ["", "a"],
        "": [""],
        "  ": [],
        "a,\tb\x0bc\xa0d": ["a,", "b", "c\xa0d"],
        None: None,
    }
    assert apply(spark, text.whitespace_tokens, cases) == list(cases.values())


def test_remove_stop_words_ignores_case_and_preserves_order_and_duplicates(spark):
    tokens = [["The", "x", "x", "", "the,"]]
    assert apply(spark, text.remove_stop_words, tokens, STRINGS) == [
        ["x", "x", "", "the,"]
    ]
    assert len(text.stop_words()) == 181


@settings(max_examples=8, deadline=None, database=None)
@given(TEXTS)
@example(["aΣ_a"])
def test_tokenizers_match_unicode_lowercasing_and_spark_ml_splitting(spark, texts):
    rows = [{"x": value, "lower": value.lower()} for value in texts]
    df = make_dataframe(spark, rows, record(x=STRING, lower=STRING))
    for transformer in (
        Tokenizer(inputCol="lower", outputCol="plain"),
        RegexTokenizer(inputCol="lower", outputCol="runs"),
        RegexTokenizer(inputCol="lower", outputCol="words", pattern=text.NON_WORD),
        StopWordsRemover(inputCol="runs", outputCol="cleaned"),
    ):
        df = transformer.transform(df)
    actual_df = df.select(
        text.whitespace_tokens("x").alias("plain"),
        text.regex_tokens("x").alias("runs"),
        text.regex_tokens("x", text.NON_WORD).alias("words"),
        text.cleaned_tokens("x").alias("cleaned"),
    )
    assert collect_records(actual_df) == collect_records(df.drop("x", "lower"))


@pytest.mark.parametrize("words", [[], ["it's", "\\", "${x}", "é", "')"]])
def test_filter_by_vocabulary_does_not_require_escaping(spark, words):
    filtered_tokens = apply(
        spark,
        lambda _: text.filter_by_vocabulary("x", words),
        [["other", *words]],
        STRINGS,
    )
    assert filtered_tokens == [words]


def test_fingerprint_distinguishes_null_from_empty_and_has_microsecond_precision(spark):
    arrays = [None, [], [None], [""], ["null"]]
    assert len(set(apply(spark, text.fingerprint, arrays, STRINGS))) == 5
    assert (
        len(
            set(
                apply(
                    spark,
                    text.fingerprint,
                    [BASE_TIME, timestamp_at(1e-6), None],
                    TIMESTAMP,
                )
            )
        )
        == 3
    )


def test_strict_and_lenient_time_parsing(spark):
    cases = {
        "2022-03-01T12:00:00+0000": (BASE_TIME, BASE_TIME),
        "2022-03-01T12:00:00Z": (BASE_TIME, BASE_TIME),
        "2022-03-01T07:00:00-05:00": (BASE_TIME, BASE_TIME),
        "2022-03-01T17:30:00+0530": (BASE_TIME, BASE_TIME),
        "2022-03-01T12:00:00.250Z": (None, timestamp_at(0.25)),
        "2022-03-01T12:00:00": (None, BASE_TIME),
        "2022-03-01": (None, timestamp_at(-12 * 3600)),
        "2022-02-30T12:00:00Z": (None, None),
        "2022-03-01T25:00:00Z": (None, None),
        "2022-03-01T12:00:00Z\n": (None, None),
        "2022": (None, None),
        "now": (None, None),
        "": (None, None),
        None: (None, None),
    }
    strict = apply(spark, times.parse_offset_time, cases)
    lenient = apply(spark, times.parse_iso_time, cases)
    assert list(zip(strict, lenient, strict=True)) == list(cases.values())


def test_parses_iso_week_and_ordinal_dates(spark):
    year_starts = [BASE_TIME.replace(year=year, month=1) for year in range(2014, 2027)]
    days = [
        BASE_TIME,
        *(day + timedelta(offset) for day in year_starts for offset in range(-4, 5)),
    ]
    formats = ["%G-W%V-%uT12:00Z", "%GW%V%uT1300+01", "%Y-%jT12", "%Y%jT120000,0Z"]
    cases = {day.strftime(fmt): day for day in days for fmt in formats}
    cases |= dict.fromkeys(["2022-060", "2022W092"], timestamp_at(-12 * 3600))
    cases |= dict.fromkeys(["2022-000", "2022-366", "2022-060x", "2022-060T25"])
    cases |= dict.fromkeys(
        ["2022-W00-7", "2022-W53-1", "2022-W09-8", "2022-W092", "2022-W09"]
    )
    assert apply(spark, times.parse_iso_time, cases) == list(cases.values())


def test_calendar_buckets_are_utc_even_before_the_epoch(spark):
    timestamps = [
        timestamp_at(-12 * 3600),
        datetime(1969, 12, 31, 23, 59, 59, 500000, timezone.utc),
    ]
    expected = {
        times.utc_date: [date(2022, 3, 1), date(1969, 12, 31)],
        times.utc_week: [date(2022, 2, 28), date(1969, 12, 29)],
        times.utc_month_name: ["2022-03", "1969-12"],
    }
    for bucket_fn, buckets in expected.items():
        assert apply(spark, bucket_fn, timestamps, TIMESTAMP) == buckets


def test_month_range_crosses_years(spark):
    months = MonthRange.parse("2021-11", "2022-2")
    assert values(months.table(spark)) == [(2021, 11), (2021, 12), (2022, 1), (2022, 2)]
    assert str(months) == "2021-11..2022-02"


def test_month_range_ends_with_the_current_month_by_default():
    assert str(MonthRange.parse()) == f"2022-01..{datetime.now(timezone.utc):%Y-%m}"


@pytest.mark.parametrize(
    "start", ["2022-13", "2022-00", "2022", "22-01", "2022-01-01", "2023-01"]
)
def test_month_range_rejects_malformed_or_reversed_months(start):
    with pytest.raises(ValueError):
        MonthRange.parse(start, "2022-12")
