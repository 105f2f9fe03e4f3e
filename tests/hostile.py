"""Generate edge-case input tables with ties, nulls, duplicates, hot keys and boundary values.

All data is synthetic, including the deliberately malformed JSON.
"""

from __future__ import annotations

import random
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow.parquet as pq

from newsbeat.sources.tables import TABLES
from tests import builders

WORDS = [
    *["russia", "Putin", "NATO", "war", "WAR", "Ukraine", "sanctions", "refugees"],
    *["war,", "postwar", "Russia-Ukraine", "nato talks", "the", "The", "of", "the,"],
    *[
        "café",
        "CAFÉ",
        "Вельмора",
        "📉",
        'quo"te',
        "back\\slash",
        "{brace",
        "x_1",
        "harbour",
        "vote",
    ],
]
WORD_SEPARATORS = [" ", " ", " ", "  ", "\t", "\n", "\x0b", "\r\n"]
KEYWORDS = [
    *[
        "Ukraine",
        "Ukraine",
        "Ukraine",
        "UKRAINE",
        " Ukraine ",
        "War Crimes",
        "NATO war NATO",
    ],
    *["Harbours", "Votes", "Émile", "￥", "😀", "The", "", None],
]
BASE_DATES = [
    datetime(*date, tzinfo=timezone.utc)
    for date in [(2021, 12, 30), (2022, 1, 1), (2022, 1, 2), (2022, 1, 9), (2022, 3, 1)]
]
OFFSET_SECONDS = [0, 0, 0, -0.5, 0.25, -1, 59, 60, 61, -1800, -1801, 3600, 3601, 21600]
MALFORMED_PAYLOADS = [
    None,
    "",
    " ",
    "null",
    "[1, 2]",
    "plain text",
    '{"_id": "a1", "abstract": "cut',
    "{}",
]
FAILED_RESPONSE_BODIES = [
    *MALFORMED_PAYLOADS,
    '{"fault": 1}',
    '{"response": {"docs": null}}',
    '{"response": {"docs": []}} x',
]


class EdgeCaseGenerator:
    def __init__(self, seed: int):
        self.random = random.Random(seed)
        self.pick = self.random.choice
        self.texts = [None, "", " \t", *(self._text() for _ in range(12))]
        self.pool = [self._article() for _ in range(90)]

    def _text(self) -> str:
        return "".join(
            self.pick(WORDS) + self.pick(WORD_SEPARATORS)
            for _ in range(self.pick([1, 3, 8]))
        )

    def _id(self) -> str | None:
        return self.pick(
            ["hot"] * 14 + [None, "", "é", "Z"] + [f"a{n}" for n in range(24)]
        )

    def _time(self) -> datetime:
        return self.pick(BASE_DATES) + timedelta(seconds=self.pick(OFFSET_SECONDS))

    def _keywords(self) -> list | None:
        values = [self.pick(KEYWORDS) for _ in range(self.pick([0, 1, 2, 3, 4, 8]))]
        tags = builders.make_article(
            keywords=values, kind=self.pick(["subject", "persons"])
        )["keywords"]
        return self.pick([tags] * 8 + [None, [None, *tags]])

    def _article(self) -> dict:
        headline = {"main": self.pick(self.texts), "kicker": "war"}
        return builders.make_article(self._id(), self.pick(self.texts)) | {
            "lead_paragraph": self.pick(self.texts),
            "headline": self.pick([headline] * 5 + [None, {"kicker": None}]),
            "keywords": self._keywords(),
            "pub_date": self.pick([self._time()] * 9 + [None]),
            "web_url": self.pick(
                [None, "https://news.example/1", "https://news.example/2"]
            ),
            "source": self.pick([None, "Wire", "wire"]),
            "section_name": self.pick([None, "World", "World", "WORLD", "Arts"]),
            "type_of_material": self.pick([None, "News"]),
        }

    def copy(self) -> dict:
        overrides = [
            {},
            {},
            {},
            {"keywords": self._keywords()},
            {"abstract": self.pick(self.texts)},
        ]
        return self.pick(self.pool) | self.pick(overrides)

    def wire_copy(self) -> dict:
        doc = self.copy()
        if pub_date := doc["pub_date"]:
            local_time = pub_date.astimezone(timezone(timedelta(hours=5, minutes=30)))
            naive_iso = pub_date.replace(tzinfo=None).isoformat()
            date_strings = [naive_iso + "+0000"] * 3 + [
                naive_iso + "Z",
                naive_iso,
                local_time.isoformat(),
                "last Tuesday",
            ]
            doc["pub_date"] = self.pick(date_strings)
        schema_mismatches = [
            {"headline": "war"},
            {"keywords": "[]"},
            {"keywords": [{"value": "War", "rank": "1"}, {"value": 7, "rank": 2}]},
            {"abstract": 12, "word_count": "12"},
            {"word_count": 12.5, "has_audio": True, "byline": {"by": [None]}},
        ]
        return doc | self.pick([{}] * 15 + schema_mismatches)

    def body(self) -> str | None:
        if self.random.random() < 0.25:
            return self.pick(FAILED_RESPONSE_BODIES)
        docs = [self.wire_copy() for _ in range(self.pick([0, 2, 9]))]
        docs += docs[:1] + self.pick(
            [[], [], [None], ["text", 3, [1]], ['{"_id": "quoted"}']]
        )
        envelope = {"response": {"docs": docs}}
        return builders.to_json(
            envelope, indent=self.pick([None, 1]), ensure_ascii=False
        )

    def messages(self) -> list[dict]:
        payloads = [builders.to_json(self.wire_copy()).encode() for _ in range(150)]
        payloads += [text and text.encode() for text in MALFORMED_PAYLOADS] + [
            b'{"_id": "\xff"}'
        ]
        return [
            builders.message(
                offset, self.pick(payloads), self._time(), self.pick([0, 1, 2])
            )
            for offset in range(300)
        ]

    def changes(self) -> list[dict]:
        operations = ["insert", "insert", "replace", "update", "delete"]
        timestamps = sorted(self._time().replace(microsecond=0) for _ in range(120))
        events = [
            builders.make_change_event(
                change_id,
                self.pick(operations),
                self._id(),
                changed_at,
                self.pick(self.texts),
            )
            for change_id, changed_at in enumerate(timestamps)
        ]
        return events + self.random.choices(events, k=40)

    def tables(self) -> dict[str, list[dict]]:
        months = ["2021-09", "2021-12", "2022-01", "2022-01", "2022-03", "2022-04"]
        terms = [*WORDS, " vote ", "war crimes", "", None]
        return {
            "articles": [self.copy() for _ in range(240)],
            "topic_messages": self.messages(),
            "archive_responses": [
                builders.make_response(n, self.body(), self.pick(months), self._time())
                for n in range(60)
            ],
            "poll_snapshots": [
                builders.make_poll(n, self.body(), self._time()) for n in range(40)
            ],
            "collection_changes": self.changes(),
            "relevance_labels": builders.make_label_rows(
                *((self._id(), self.pick([True, False, None])) for _ in range(70))
            ),
            "watchlists": [
                builders.make_watchlist(
                    n,
                    self.random.choices(terms, k=n % 6) or None,
                    self.pick([None, 0, 0.25, 0.5]),
                )
                for n in range(20)
            ],
        }


def write_tables(output_dir: Path, tables: dict[str, list[dict]]) -> str:
    """Write all input tables to `output_dir`; any missing from `tables` are written empty."""
    for name, schema in TABLES.items():
        table = builders.make_arrow_table(tables.get(name, []), schema)
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)
