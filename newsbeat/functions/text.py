"""Text concatenation, tokenization and cleaning.

The tokenizers split like Spark ML's, but use built-in expressions and accept nulls. Lowercasing
follows Unicode rules, which differ from Spark ML's for some Greek final sigmas.
"""

from __future__ import annotations

from collections.abc import Collection
from functools import cache

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import Column
from pyspark.sql import functions as F

# Delimiter patterns. Both character classes are ASCII-only in Java, so a non-breaking space is
# not whitespace and an accented letter is not a word character.
WHITESPACE = r"\s+"
NON_WORD = r"\W+"

# Splits on anything except Unicode letters, marks, digits and underscores.
NON_LETTER = r"[^\p{L}\p{M}\p{N}_]+"

_WHITESPACE_CHARACTERS = " \t\n\x0b\x0c\r"


@cache
def stop_words() -> frozenset[str]:
    """Return Spark's default English stop words. Requires an active SparkSession."""
    return frozenset(StopWordsRemover.loadDefaultStopWords("english"))


def join_text(*parts: Column | str) -> Column:
    """Concatenate `parts` with single spaces, treating nulls as empty strings."""
    return F.concat_ws(" ", *(F.coalesce(part, F.lit("")) for part in parts))


def whitespace_tokens(text: Column | str) -> Column:
    """Lowercase and split on each whitespace character, dropping only trailing empty tokens."""
    trimmed = F.rtrim(text, F.lit(_WHITESPACE_CHARACTERS))
    is_blank = (trimmed == "") & (F.octet_length(text) > 0)
    return F.when(is_blank, F.array()).otherwise(F.split(F.lower(trimmed), r"\s"))


def regex_tokens(text: Column | str, delimiter: str = WHITESPACE) -> Column:
    """Lowercase, split on the `delimiter` pattern and drop empty tokens."""
    return F.array_remove(F.split(F.lower(text), delimiter), "")


def is_stop_word(token: Column) -> Column:
    """Return whether a lowercase token is a stop word."""
    return token.isin(*_stop_word_literals())


@cache
def _stop_word_literals() -> tuple[Column, ...]:
    return tuple(F.lit(word) for word in sorted(stop_words()))


def remove_stop_words(tokens: Column | str) -> Column:
    """Remove stop words case-insensitively, preserving token order and duplicates."""
    return F.filter(tokens, lambda token: ~is_stop_word(F.lower(token)))


def cleaned_tokens(text: Column | str, delimiter: str = WHITESPACE) -> Column:
    """Tokenize `text`, dropping empty tokens and stop words. Null text yields an empty array."""
    return F.filter(
        regex_tokens(join_text(text), delimiter), lambda token: ~is_stop_word(token)
    )


def filter_by_vocabulary(tokens: str, vocabulary: Collection[str]) -> Column:
    """Filter the `tokens` array column to entries in `vocabulary`, using a hash lookup.

    The vocabulary may contain thousands of words, so it is sent to the JVM in a single expression.
    Words are hex-encoded to avoid escaping.
    """
    literals = ", ".join(
        f"string(X'{word.encode().hex()}')" for word in sorted(vocabulary)
    )
    return F.expr(f"filter({tokens}, token -> token IN ({literals or 'NULL'}))")


def fingerprint(*values: Column | str) -> Column:
    """Return a SHA-256 digest to use in place of large values in comparisons and shuffles.

    Null and empty values hash differently, and timestamps keep microsecond precision.
    """
    json_options = {
        "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
        "timeZone": "UTC",
    }
    return F.unhex(F.sha2(F.to_json(F.struct(*values), json_options), 256))
