"""Topic configuration for article relevance scoring."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from newsbeat.functions.text import WHITESPACE

# Terms of the default topic.
DEFAULT_TERMS = ("russia", "putin", "nato", "war", "ukraine")

# Minimum score for an article to count as relevant in reports.
RELEVANCE_THRESHOLD = 0.4


@dataclass(frozen=True)
class Topic:
    """The terms to match, the minimum score to keep, and the token delimiter pattern.

    Terms match whole tokens, ignoring case. Stop words and phrases count towards the number of
    terms but never match.
    """

    terms: Sequence[str] = DEFAULT_TERMS
    threshold: float = 0.0
    delimiter: str = WHITESPACE

    def __post_init__(self) -> None:
        if isinstance(self.terms, str):
            raise TypeError("terms must be a sequence of words, not one string")
        terms = tuple(term.lower() for term in self.terms)
        if not terms or not all(terms):
            raise ValueError(
                "a topic needs at least one term, and no term may be empty"
            )
        if len(set(terms)) < len(terms):
            raise ValueError(f"a topic may not repeat a term: {terms}")
        object.__setattr__(self, "terms", terms)


DEFAULT_TOPIC = Topic()
