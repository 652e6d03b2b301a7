"""A small crawl dataset covering the edge cases the schemas allow.

All data is synthetic, including the corrupted payloads. URLs and timestamps have low cardinality
so that records, batches and failure updates frequently conflict.
"""

import json
import random
from datetime import datetime, timedelta

from tests.datasets import BACKUP_STRUCTS

MAX_LENGTH_URL = "https://long.test/" + "🌿" * 2030
TOO_LONG_URL = MAX_LENGTH_URL + "x"
EDGE_CASE_URLS = [
    "",
    " https://a.test/1",
    "https://a.test/1 ",
    "HTTP://A.Test:80/1",
    "https://a.test?q",
    "https://a.test#",
    "https://Ü.test/é",
    "https:///nowhere",
    "httpſ://a.test/",
    "mailto:nobody@a.test",
    "../up",
    "[1]",
    "1.50",
    "https://～.test/",
    "https://🌿.test/",
    MAX_LENGTH_URL,
]
WORDS = "fox Fox foxes fix ox dog DOG red red red İstanbul Straße ΟΔΟΣ 42 ½ 𝒳y キツネ the the the the"
SEPARATORS = [" ", " ", " ", ", ", "_", "'", "́", "🌿", "\t", ".\n "]
METADATA = [
    None,
    '{"lang": "en", "type": "article"}',
    '{"type": "feed", "lang": "EN"}',
    '{"lang": " de", "more": {"lang": 7}}',
    '{"more": {"lang": "fr"}}',
    '{"lang": "7"}',
    '{"lang": 7}',
    '{"lang": ""}',
    '{"lang": null}',
    '{"lang": ["en"]}',
    '{"lang": 1, "lang": "nl"}',
    '[{"lang": "en"}]',
    '"en"',
    "null",
]
MALFORMED_METADATA = [
    '{"lang": "en"',
    '{"lang": "en"} x',
    "{'lang': 'en'}",
    '{"lang": [{}, [x0]], "lang": "en"}',
    "",
]
EDGE_CASE_PAYLOADS = [
    None,
    "",
    " [ ] ",
    "null",
    '{"url": "u", "content": "bare object"}',
    '[{"url": "u", "content": "cut off',
    '[{"url": "u", "content": "x"}] trailing',
    '[{"url": "u", "content": "x"}],[]',
    '[{"url": "u", "content": "x"}]]',
    '[{"url": "u", "content": "x"},]',
    "[{'url': 'u', 'content': 'x'}]",
    '[{"url": "u", "content": NaN}]',
    '[{"url": "u", "content": "raw\ttab"}]',
    '[7, null, "{\\"url\\": \\"u\\", \\"content\\": \\"x\\"}", [{"url": "u"}]]',
    '[{"URL": "u", "content": "x"}]',
    '[{"url": "u", "content": "x", "links": null}]',
    '[{"url": "u", "content": "x", "links": "[\\"a\\"]"}]',
    '[{"url": "u", "links": {"a": ["b"]}, "content": "after the links"}]',
    '[{"url": "u", "content": "x", "links": ""}]',
    '[{"url": "u", "content": "x", "links": [null]}]',
    '[{"url": "u", "content": "x"}, {"url": "u", "links": 0}]',
    '[{"url": "u", "content": "x"}, {"url": "u", "redirect_type": "moved"}]',
    '[{"url": "u", "content": "x"}, {"url": "alias", "canonical_url": "u"}]',
    '[{"url": "alias", "canonical_url": "u"}, {"url": "u", "content": "x"}]',
    '[{"url": "first", "url": "last", "content": "", "metadata": {"a": 1, "links": 2.50}}]',
    '[{"url": "huge", "content": "", "metadata": [1e400]}]',
    '[{"url": 1.50, "title": {"a":  [1, "]"]}, "content": true, "icon": -0, "description": 1E2,'
    ' "links": [1.50, "1.50", {"b": 2}, false]}]',
    '[\n {\n  "url" : "\\u0075", "content" : "\\ud83c\\udf3f \\"x\\" \\\\",'
    ' "title": "[pdf] 1.50"\n }\n]',
    *(
        f'[{{"url": "u", "old_url": "o", "content": "x", "redirect_type": {value}}}]'
        for value in (
            '"+301"',
            '"-007"',
            '" 301"',
            '"301\\n"',
            '""',
            "301.0",
            "2147483648",
            "true",
        )
    ),
]
SEARCH_QUERIES = [
    None,
    "",
    "  ?! ",
    '"',
    '""',
    "fox",
    "FOX fox dog",
    "dog fox",
    "the",
    "the ½",
    "red the 42",
    "rare the",
    "stanbul i",
    "strasse straße οδος",
    '"red red"',
    ' "the, the_the" ',
    '"fox"',
    '"red the fox"',
    '"the unheard"',
    '\t"red red"',
    "+fox -dog",
    "+fox +red the",
    "+unheard the",
    "+fox -fox",
    "the -red-dog",
    "the -unheard",
    "red\t-dog",
    "-the",
    "+ - fox",
    "fax foxe oxx og 𝒳z zzzzz x",
]
# Daylight saving time starts on this date in the test time zone, skipping 02:00 to 03:00.
START = datetime(2024, 3, 10)


class EdgeCaseCrawlGenerator:
    """Generates all test tables from a random seed."""

    def __init__(self, seed):
        self.random = random.Random(seed)
        regular_urls = [
            f"https://{name}.test/{n}" for name in "abc" for n in range(1, 16)
        ]
        self.addresses = regular_urls + EDGE_CASE_URLS
        self.random.shuffle(self.addresses)
        self.ids = [-5, 0, 2**40, *self.random.sample(range(1, 400), 47)]

    def tables(self):
        store = self.store()
        return store | {
            "crawl_batches": self.batches(),
            "staged_pages": self.staged_pages(store),
            "failure_updates": self.failure_updates(),
            "id_changes": self.id_changes(),
            "url_requests": self.url_requests(),
            "search_queries": self.search_queries(),
            "backup_rows": self.backup_rows(store),
        }

    def maybe(self, value, probability=0.5):
        return value if self.random.random() < probability else None

    def address(self):
        """Return a random URL, skewed toward a small set of stored and unknown URLs."""
        return self.random.choice(
            self.random.choice([self.addresses[43:55]] * 3 + [self.addresses])
        )

    def time(self):
        return START + timedelta(
            minutes=30 * self.random.randrange(24),
            microseconds=self.random.choice([0, 0, 0, 1]),
        )

    def past(self):
        return datetime(2024, 3, 1) - timedelta(
            days=self.random.choice([-20, 1, 7, 8, 8, 30])
        )

    def text(self, max_words):
        words = self.random.choices(WORDS.split(), k=self.random.randint(0, max_words))
        return "".join(self.random.choice(SEPARATORS) + word for word in words)

    def content(self):
        return {
            "title": self.maybe(self.text(3), 0.8),
            "description": self.maybe(self.text(5)),
            "content": self.random.choice(
                ["the red fox.", self.text(30), self.text(30) + "!"]
            ),
            "icon": self.random.choice([None, "", "/icon", "/icon", MAX_LENGTH_URL]),
            "metadata": self.random.choice(METADATA),
        }

    def store(self):
        choice = self.random.choice
        sample = self.random.sample
        urls = [
            {
                "id": url_id,
                "url": url,
                "failed_tries": choice([0, 0, 0, 0, 1, 4, 5]),
                "last_crawled_at": self.maybe(self.past(), 0.6),
                "queued": choice([False, False, False, True]),
                "created_at": self.past(),
                "canonical_url_id": self.maybe(
                    choice([url_id, *sample(self.ids, 3)]), 0.25
                ),
            }
            for url_id, url in zip(self.ids, self.addresses)
        ]
        linked_ids = sample(self.ids, 38)
        links = {(choice(linked_ids), choice(linked_ids)) for _ in range(45)}
        links |= {(choice(linked_ids[:12]), choice(linked_ids[:12])) for _ in range(60)}
        redirects = [
            {
                "source_url_id": source,
                "destination_url_id": choice([source, *self.ids[38:]]),
                "redirect_type": choice([301, 301, 308, 302, 0]),
                "created_at": self.past(),
            }
            for source in sample(self.ids[32:], 11)
        ]
        pages = [
            {"url_id": url_id, "created_at": self.past(), **self.content()}
            for url_id in sample(self.ids, 32)
        ]
        for page, metadata in zip(pages, METADATA + MALFORMED_METADATA):
            page["metadata"] = metadata
        pages[-1]["title"] = "rare"
        return {
            "crawl_urls": urls,
            "crawl_links": [
                {"source_url_id": a, "destination_url_id": b} for a, b in links
            ],
            "crawl_redirects": redirects,
            "crawl_pages": pages,
            "crawl_ranks": [
                {"url_id": url_id, "rank": choice([0.001, 0.02, self.random.random()])}
                for url_id in sample(self.ids, 35)
            ],
        }

    def record(self, fault_probability):
        record = self.content() | {
            "url": self.address(),
            "old_url": self.maybe(self.address(), 0.7),
            "redirect_type": self.maybe(self.random.choice([301, 302, 0]), 0.8),
            "canonical_url": self.maybe(self.address(), 0.3),
            "links": self.maybe(
                [self.address() for _ in range(self.random.randrange(4))], 0.8
            ),
        }
        faults = [
            ("url", None),
            ("content", None),
            ("links", [None]),
            ("links", [TOO_LONG_URL]),
        ]
        faults += [
            (key, TOO_LONG_URL) for key in ("url", "old_url", "canonical_url", "icon")
        ]
        while self.maybe(True, fault_probability):
            record.update([self.random.choice(faults)])
        return record

    def payload(self):
        records = [self.record(0.04) for _ in range(self.random.randint(1, 4))]
        json_records = [{k: v for k, v in r.items() if v is not None} for r in records]
        for record in json_records:
            if "metadata" in record:
                record["metadata"] = json.loads(record["metadata"])
        return json.dumps(json_records, ensure_ascii=self.random.random() < 0.5)

    def arrival(self, rows):
        """Duplicate some rows and shuffle to simulate out-of-order, at-least-once delivery."""
        rows = rows + self.random.sample(rows, len(rows) // 8)
        return self.random.sample(rows, len(rows))

    def batches(self):
        payloads = EDGE_CASE_PAYLOADS + [self.payload() for _ in range(45)]
        crawlers = ["one", "two", "", "unknown", None]
        return self.arrival(
            [
                {
                    "batch_id": index - 50,
                    "crawler": self.random.choice(crawlers),
                    "received_at": self.time(),
                    "payload": payload,
                }
                for index, payload in enumerate(payloads)
            ]
        )

    def staged_pages(self, store):
        url_by_id = dict(zip(self.ids, self.addresses))
        refetched = [
            page | {"url": url_by_id[page["url_id"]]}
            for page in store["crawl_pages"][:6]
        ]
        refetched[0]["icon"] = "/new-icon"
        records = refetched + [self.record(0.2) for _ in range(70)]
        return self.random.sample(
            [r | {"seq": 3 * n - 9} for n, r in enumerate(records)], 76
        )

    def failure_updates(self):
        return self.arrival(
            [
                {
                    "update_id": index - 20,
                    "url": self.maybe(self.address(), 0.95),
                    "failed_tries": self.random.choice(
                        [None, -1, 0, 1, 1, 2, 2, 3, 3, 4, 5, 9]
                    ),
                    "reported_at": self.time(),
                }
                for index in range(150)
            ]
        )

    def id_changes(self):
        first, second, *other_ids = self.random.sample(self.ids, 30)
        pairs = [
            (first, second),
            (second, first),
            (None, 1000),
            (first, None),
            (999, 1001),
        ]
        pairs += [
            (old, self.random.choice([old, *range(1000, 1050), 2**41]))
            for old in other_ids
        ]
        pairs.append((other_ids[0], 2000))
        return self.arrival([{"id": old, "new_id": new} for old, new in pairs])

    def url_requests(self):
        actions = ["backlinks", "outlinks", "delete", "trust", "Delete", None]
        return [
            {
                "request_id": request_id,
                "action": self.random.choice(actions),
                "url": self.maybe(self.random.choice(self.addresses), 0.9),
            }
            for request_id in range(70)
        ]

    def search_queries(self):
        return [
            {
                "query_id": query_id,
                "query": query,
                "asked_at": datetime(2024, 3, self.random.randint(1, 3), 23, 30),
                "chosen_url_id": self.maybe(self.random.choice(self.ids), 0.8),
            }
            for query_id, query in enumerate(SEARCH_QUERIES * 2)
        ]

    def backup_rows(self, store):
        rows = [
            {struct: row}
            for struct, table in BACKUP_STRUCTS.items()
            for row in store[table]
        ]
        corrupted = []
        for row in self.random.sample(rows, 90):
            ((struct, fields),) = row.items()
            column = self.random.choice(list(fields))
            too_long_or_null = TOO_LONG_URL if column in ("url", "icon") else None
            value = self.random.choice(
                [
                    too_long_or_null,
                    self.random.choice(store[BACKUP_STRUCTS[struct]])[column],
                ]
            )
            corrupted.append({struct: fields | {column: value}})
        dangling = rows[0]["url_row"] | {
            "id": 500,
            "url": "lost alias",
            "canonical_url_id": 501,
        }
        edge_cases = [{}, rows[0] | rows[-1], {"url_row": {}}, {"url_row": dangling}]
        sampled = self.random.sample(rows, len(rows) * 4 // 5)
        return [
            row | {"row_id": n}
            for n, row in enumerate(self.arrival(sampled + corrupted + edge_cases))
        ]
