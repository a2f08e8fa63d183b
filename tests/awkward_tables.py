"""Small input tables covering edge cases: nulls, duplicates, ties, hot keys, unusual IDs and boundary values.

All data is synthetic, and the malformed JSON and invalid bytes are intentional.
"""

from __future__ import annotations

import json
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from lexlake.sources.tables import SCHEMAS
from tests.support import DATA_DIR

LONG_WORD = "donaudampfschifffahrtsgesellschaft"
WORDS = [
    *(
        "sea",
        "sea",
        "sea",
        "Sea",
        "SEA",
        "seas",
        "whale",
        "whales",
        "wale",
        "a",
        "b",
        "ab",
        "ba",
        "42",
    ),
    *(
        "license",
        "anti",
        "harbour",
        "habrour",
        "café",
        "cafe\u0301",
        "море",
        "моря",
        "クジラ",
        "𝒳y",
        "ｱa",
    ),
    *("title", "AND", LONG_WORD, "x" + LONG_WORD, LONG_WORD[:-1]),
]
SEPARATORS = [" ", " ", " ", ", ", "-", "_", "\n", "\u00a0", " 🐋 "]
INDEX_IDS = [
    "hot",
    "hot",
    "hot",
    "hot",
    "Hot",
    "007",
    "7",
    "",
    "a b%20=é",
    "f00d",
    None,
]
PATHS = [
    "meta.json",
    "meta.json",
    ".managed.json",
    "META.JSON",
    "meta.json ",
    "notes/é.bin",
    "",
    "s1.terms",
]
FILE_PATHS = [
    *(
        f"{segment}.{extension}"
        for segment in ("s1", "s2")
        for extension in ("terms", "postings", "positions", "store")
    ),
    *(
        ".store",
        "s1.terms/below",
        "../out",
        "a//b",
        "./c",
        ".hidden",
        "_tmp/up 1%.gz",
        "meta.json",
        "x.store\n",
    ),
]
# The jobs' cutoff timestamps, plus an hour skipped by daylight saving time in the test time zone.
ANCHOR_TIMESTAMPS = [datetime(2025, 3, day) for day in (2, 8, 15, 22, 27)] + [
    datetime(2025, 3, 9, 2)
]


def write_edge_case_tables(output_dir: Path, seed: int = 1) -> str:
    generator = _EdgeCaseTableGenerator(seed)
    return _write(output_dir, {name: getattr(generator, name)() for name in SCHEMAS})


def write_empty_tables(output_dir: Path) -> str:
    return _write(output_dir, {name: [] for name in SCHEMAS})


def _write(output_dir: Path, tables: dict[str, list[tuple]]) -> str:
    for name, rows in tables.items():
        schema = pq.read_schema(DATA_DIR / "sf0.001" / f"{name}.parquet")
        table = pa.Table.from_pylist(
            [dict(zip(schema.names, row, strict=True)) for row in rows], schema
        )
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)


class _EdgeCaseTableGenerator:
    """Generates random edge-case rows, with one method per input table."""

    def __init__(self, seed: int):
        self.random = random.Random(seed)
        self.pick = self.random.choice
        self.requests: list[tuple] = []

    def maybe(self, value):
        return None if self.random.random() < 0.07 else value

    def time(self) -> datetime:
        minutes = self.pick([0, 0, 5, 10, 30, 35, 60, 65, -5, -30, -60])
        return self.pick(ANCHOR_TIMESTAMPS) + timedelta(
            minutes=minutes, microseconds=self.pick([0, 0, 0, 1, -1])
        )

    def text(self, max_words: int) -> str | None:
        n_words = self.random.randint(0, max_words)
        return self.maybe(
            "".join(self.pick(WORDS) + self.pick(SEPARATORS) for _ in range(n_words))
        )

    def doc_id(self) -> int | None:
        return self.maybe(
            self.pick(
                [1, 1, self.random.randint(-70, 70), self.random.randint(0, 20), 2**62]
            )
        )

    def ids(self, count: int) -> list[int]:
        return self.random.sample(range(-5, count - 5), count)

    def with_repeats(self, rows: list[tuple]) -> list[tuple]:
        rows = (
            rows
            + self.random.choices(rows, k=len(rows) // 8)
            + [rows[0]] * (len(rows) // 4)
        )
        return self.random.sample(rows, len(rows))

    def content(self) -> bytes:
        return self.pick(
            [b"", b"\xff\x00", b"same", self.random.randbytes(self.pick([5, 40_000]))]
        )

    def doc_feed(self) -> list[tuple]:
        categories = [
            None,
            "",
            "/",
            "/a",
            "/a/",
            "/a/b",
            "/A/b",
            "/ab",
            "a//b/ c",
            "/a/b/c",
        ]
        dates = [
            None,
            datetime(1969, 12, 31),
            datetime(2024, 2, 29),
            *ANCHOR_TIMESTAMPS,
        ]
        attrs = [
            None,
            "",
            "{}",
            '{"tier": "x", "pages": 3, "tags": ["a"]}',
            '{"pages": "3"}',
            '{"tier": ',
        ]
        return self.with_repeats(
            [
                (
                    *(
                        seq,
                        self.pick(INDEX_IDS),
                        self.doc_id(),
                        self.maybe(self.random.randint(0, 60)),
                    ),
                    *(
                        self.pick(["add"] * 6 + ["delete", "ADD"]),
                        self.time(),
                        self.text(3),
                        self.text(14),
                    ),
                    *(self.pick(categories), self.pick(dates), self.pick(attrs)),
                )
                for seq in self.ids(600)
            ]
        )

    def commit_log(self) -> list[tuple]:
        return self.with_repeats(
            [
                (
                    *(
                        commit_id,
                        self.pick(INDEX_IDS) or "hot",
                        self.pick([1, 2, 3, None]),
                    ),
                    *(self.time(), self.maybe(self.time())),
                )
                for commit_id in self.ids(60)
            ]
        )

    def search_requests(self) -> list[tuple]:
        self.requests = self.with_repeats(
            [
                (
                    *(
                        query_id,
                        self.pick([*INDEX_IDS, "unknown"]),
                        self.pick([1, 1, 1, 2, 3, None]),
                    ),
                    self.pick(
                        [
                            self.text(3),
                            self.text(1),
                            self.text(1),
                            "whael",
                            "zzzzzz",
                            "мор",
                            "q",
                            "𝒳",
                        ]
                    ),
                    *(self.time(), self.maybe(self.time()), self.time()),
                )
                for query_id in self.ids(300)
            ]
        )
        return self.requests

    def saved_searches(self) -> list[tuple]:
        def generate_clause() -> str:
            sign = self.pick(["", "", "+", "-", "+-"])
            field = self.pick(["", "", "title:", "body:", "Title:"])
            return sign + field + self.pick([*WORDS, "", "sea-whale"])

        patterns = [
            None,
            "",
            " sea",
            *"* ? ?? s* *S *e*a* w?ale* a** se. мор? [ ?y ^*".split(),
        ]
        plain_text_kinds = (
            "terms",
            "report",
            "alert",
            "global",
            "filtered",
            "phrase",
            "fuzzy",
        )
        texts_by_kind = {
            kind: [self.text(3) for _ in range(16)] + ["sea sea"]
            for kind in plain_text_kinds
        } | {
            "wildcard": patterns,
            "prefix": ["s", "old WHA", "sea", "", "м", "zz", "𝒳", LONG_WORD[:25]],
            "boolean": [
                " ".join(generate_clause() for _ in range(self.random.randint(1, 4)))
                for _ in range(30)
            ],
            "expression": [
                "NOT sea",
                '(a OR "sea sea") AND NOT title:b',
                "a AND",
                None,
            ],
        }
        field_lists = [
            None,
            None,
            [],
            ["title"],
            ["body", "body"],
            ["Title", None, "body"],
        ]
        slops = [None, -1, 0, 2, 2**31 - 1]

        def generate_filters() -> dict | None:
            category = self.pick([None, "", "/a", "/a/b"])
            since, until = (
                self.pick([None, None, timestamp])
                for timestamp in (ANCHOR_TIMESTAMPS[1], ANCHOR_TIMESTAMPS[3])
            )
            return self.maybe(
                {"category": category, "published_from": since, "published_to": until}
            )

        searches = [
            (kind, text) for kind, texts in texts_by_kind.items() for text in texts
        ]
        return [
            (
                search_id,
                self.pick(INDEX_IDS),
                kind,
                text,
                self.pick(field_lists),
                self.pick(slops),
                generate_filters(),
            )
            for search_id, (kind, text) in enumerate(searches)
        ]

    def doc_fetches(self) -> list[tuple]:
        def generate_fetch(fetch_id: int) -> tuple:
            query_id, index_id, _, _, requested_at, *_ = self.pick(self.requests)
            delay = timedelta(
                minutes=self.pick([0, 1, 10]), microseconds=self.pick([0, 0, 1, -1])
            )
            query_key = self.maybe(self.pick([query_id] * 9 + [999])), self.pick(
                [index_id] * 5 + INDEX_IDS[-2:]
            )
            return fetch_id, *query_key, self.doc_id(), requested_at + delay

        return self.with_repeats(
            [generate_fetch(fetch_id) for fetch_id in self.ids(300)]
        )

    def relevance_labels(self) -> list[tuple]:
        return [
            (
                label_id,
                self.pick([7, 999, *self.ids(60)[:4]]),
                self.doc_id() or 0,
                self.pick([None, -1, 0, 1, 2, 3]),
            )
            for label_id in range(600)
        ]

    def index_directories(self) -> list[tuple]:
        return [
            (index_id,)
            for index_id in (
                "hot",
                "007",
                "",
                "a b%20=é",
                "f00d",
                *(f"m{n}" for n in range(12)),
            )
        ]

    def catalog_id(self) -> str | None:
        return self.pick([self.pick(INDEX_IDS), f"m{self.random.randint(0, 14)}"])

    def index_files(self) -> list[tuple]:
        keys = sorted(
            {(self.catalog_id() or "gone", self.pick(FILE_PATHS)) for _ in range(120)}
        )
        return self.with_repeats(
            [(*key, self.pick([False, False, True])) for key in keys]
        )

    def index_metadata(self) -> list[tuple]:
        def make_manifest(*segments) -> bytes:
            return json.dumps({"segments": segments}).encode()

        segment = {"segment_id": "s1", "max_doc": 10, "deleted_docs": 3}
        edge_case_manifests = [
            *(
                make_manifest(),
                make_manifest(segment, segment),
                make_manifest({"segment_id": "", "max_doc": "4", "deleted_docs": 1.0}),
            ),
            *(
                make_manifest({"segment_id": 1}),
                make_manifest(segment, None),
                make_manifest(segment)[:-2],
                make_manifest(segment) + b" x",
            ),
            *(
                b"",
                b'{"segments": {}}',
                b'{"segments": [], "note": "\xff"}',
                b"[" + make_manifest(segment) + b"]",
            ),
        ]
        entries = {
            (self.catalog_id() or "gone", self.pick(PATHS[2:])): self.content()
            for _ in range(60)
        }
        entries |= {
            (f"m{i}", "meta.json"): content
            for i, content in enumerate(edge_case_manifests)
        }
        entries |= {
            (index_id, "meta.json"): make_manifest(segment)
            for index_id in ("hot", "Hot", "007")
        }
        managed_files = {
            "hot": b'["s1.terms", "s9.store", "x"]',
            "007": b"[]",
            "": b'["a", 1]',
            "f00d": b"[], []",
        }
        entries |= {
            (index_id, ".managed.json"): content
            for index_id, content in managed_files.items()
        }
        return self.with_repeats([(*key, content) for key, content in entries.items()])

    def catalog_calls(self) -> list[tuple]:
        ops = ["write"] * 16 + ["open", "open", "open", "purge", "drop", "sync"]
        return self.with_repeats(
            [
                (
                    *(seq, self.pick(ops), self.catalog_id()),
                    *(
                        self.maybe(self.pick(PATHS)),
                        self.maybe(self.content()),
                        self.time(),
                    ),
                )
                for seq in self.ids(300)
            ]
        )

    def store_objects(self) -> list[tuple]:
        keys = {f"idx-{self.catalog_id()}/{self.pick(FILE_PATHS)}" for _ in range(250)}
        keys |= {"idx-hot/", "idx-hot", "IDX-hot/s1.terms", "tmp/idx-hot/s1.terms"}
        contents = [
            self.random.randbytes(self.pick([0, 10, 1024, 16_384, 40_000, 40_000]))
            for _ in keys
        ]
        return [
            (
                key,
                self.random.random() < 0.9,
                len(content) + self.pick([0, 0, 0, 9]),
                self.maybe(self.time()),
                content,
            )
            for key, content in zip(sorted(keys), contents)
        ]

    def read_requests(self) -> list[tuple]:
        def generate_byte_range() -> tuple[int | None, int | None]:
            start = self.pick(
                [-1, 0, 0, 10, 1023, 1024, 16_384, *self.random.sample(range(10**5), 4)]
            )
            length = self.pick([-1, 0, 1, 1, 10, 10, 1014, 1024, 16_384, 40_000])
            return self.maybe(start), self.maybe(
                2**50 if self.random.random() < 0.01 else start + length
            )

        return self.with_repeats(
            [
                (
                    *(
                        request_id,
                        self.pick(["range"] * 4 + ["exists", "read"]),
                        self.pick(INDEX_IDS),
                    ),
                    self.maybe(
                        self.pick(["s2.store", self.pick(FILE_PATHS), self.pick(PATHS)])
                    ),
                    *(*generate_byte_range(), self.time()),
                )
                for request_id in self.ids(700)
            ]
        )

    def articles(self) -> list[tuple]:
        return [
            (doc_id, self.pick(INDEX_IDS), self.text(3), self.text(14))
            for doc_id in self.ids(150)
        ]

    def article_searches(self) -> list[tuple]:
        searches = (
            (
                self.pick(INDEX_IDS),
                self.text(3),
                self.text(1),
                self.doc_id(),
                self.time(),
            )
            for _ in range(90)
        )
        return self.with_repeats(
            [(query_id, *search) for query_id, search in enumerate(searches)]
        )

    def index_languages(self) -> list[tuple]:
        return [
            ("hot", "en", ["a", None, "seas"]),
            ("007", "ru", None),
            ("7", None, ["b"]),
            ("", "xx", []),
        ]

    def stem_rules(self) -> list[tuple]:
        english_rules = [
            (2, "e", "", 4),
            (1, "s", "", 3),
            (1, "les", "le", 1),
            (1, "as", "as", 9),
            (3, "our", "or", 2),
        ]
        return self.with_repeats(
            [("ru", 1, "я", "е", 3), *(("en", *rule) for rule in english_rules)]
        )

    def documents(self) -> list[tuple]:
        return [
            (doc_id, self.text(12), self.pick(["en", "en", "EN", None]), "web", 0)
            for doc_id in range(120)
        ]

    def labels(self) -> list[tuple]:
        return [
            (doc_id, self.pick([0, 1, None]), self.pick([0, 0, 1, None]))
            for doc_id in range(0, 130, 2)
        ]

    def pages(self) -> list[tuple]:
        urls = [
            None,
            "",
            "http://example.org/a b",
            "https://example.org/é?x=1#top",
            "http://example.org/\r\nX: y",
        ]
        return [(page_id, self.pick(urls), self.text(2)) for page_id in self.ids(60)]
