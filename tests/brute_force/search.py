"""Brute-force reference search that scores every matching page for every query."""

import math
import unicodedata
from collections import Counter, defaultdict
from functools import cache
from itertools import groupby

from tests.brute_force.ranks import pagerank
from tests.brute_force.records import DECODER
from tests.brute_force.store import ReferenceStore, loaded, requested

FIELDS = ("title", "description", "content")


@cache
def _is_token_char(character):
    return unicodedata.category(character)[0] in "LN"


@cache
def tokens(text):
    return tuple(
        "".join(run)
        for is_token, run in groupby((text or "").lower(), _is_token_char)
        if is_token
    )


class ReferenceIndex:
    def __init__(self, pages):
        self.page_count = len(pages)
        self.postings = defaultdict(dict)
        self.mean_length = Counter()
        for url_id, page in pages.items():
            for field in FIELDS:
                words = tokens(page[field])
                self.mean_length[field] += len(words) / len(pages)
                for term, count in Counter(words).items():
                    self.postings[field, term][url_id] = count, len(words)

    @classmethod
    def of(cls, tables):
        return cls(ReferenceStore(tables).pages)

    def idf(self, postings):
        return math.log(
            1 + (self.page_count - len(postings) + 0.5) / (len(postings) + 0.5)
        )

    def holding(self, term):
        return {
            url_id
            for field in FIELDS
            for url_id in self.postings.get((field, term), ())
        }

    def scores(self, terms):
        scores = Counter()
        for field in FIELDS:
            for term in set(terms):
                postings = self.postings.get((field, term), {})
                for url_id, (count, length) in postings.items():
                    norm = 1.2 * (0.25 + 0.75 * length / self.mean_length[field])
                    scores[url_id] += self.idf(postings) * count * 2.2 / (count + norm)
        return scores

    def dictionary(self):
        for (field, term), postings in self.postings.items():
            occurrences = sum(count for count, _ in postings.values())
            yield field, term, len(postings), occurrences, self.idf(
                postings
            ), self.mean_length[field]


def best(scores, k=10):
    """Return (position, page, score) for the top ``k`` pages."""
    ranked = sorted(scores, key=lambda page: (-round(scores[page], 9), page))
    return [
        (position, page, scores[page]) for position, page in enumerate(ranked[:k], 1)
    ]


def boost_by_rank(scores, ranks, url_count):
    return {
        p: score + math.log(1 + url_count * ranks.get(p, 0))
        for p, score in scores.items()
    }


def build_search_index(tables):
    postings = ReferenceIndex.of(tables).postings
    return [
        (*key, url_id, *counts)
        for key in postings
        for url_id, counts in postings[key].items()
    ]


def index_term_statistics(tables):
    return ReferenceIndex.of(tables).dictionary()


def stream_index_upkeep(tables):
    return [
        row[:4]
        for row in ReferenceIndex(
            ReferenceStore(tables).ingest(tables).pages
        ).dictionary()
    ]


def update_search_index(tables):
    store = loaded(tables)
    deleted_urls = requested(tables, "delete")
    pages = {
        key: page
        for key, page in store.pages.items()
        if store.address(key) not in deleted_urls
    }
    old, new = (
        {
            (url_id, *key): n
            for key, postings in index.postings.items()
            for url_id, (n, _) in postings.items()
        }
        for index in (ReferenceIndex.of(tables), ReferenceIndex(pages))
    )
    for key in old.keys() | new.keys():
        if old.get(key) != new.get(key):
            yield store.address(key[0]), *key[1:], old.get(key, 0), new.get(key, 0)


def search_bm25(tables, k=10):
    index = ReferenceIndex.of(tables)
    for search in tables["search_queries"]:
        for hit in best(index.scores(tokens(search["query"])), k):
            yield search["query_id"], *hit


def search_with_rank(tables):
    store = ReferenceStore(tables)
    index = ReferenceIndex.of(tables)
    for search in tables["search_queries"]:
        text_scores = index.scores(tokens(search["query"]))
        for position, url_id, score in best(
            boost_by_rank(text_scores, store.ranks, len(store.urls))
        ):
            yield search["query_id"], position, url_id, store.address(
                url_id
            ), text_scores[url_id], score


def crawl_to_search_results(tables):
    store = ReferenceStore(tables).ingest(tables).evict(tables)
    index, (ranks, _) = ReferenceIndex(store.pages), pagerank(store)
    for search in tables["search_queries"]:
        scores = boost_by_rank(
            index.scores(tokens(search["query"])), ranks, len(store.urls)
        )
        for hit in best(
            {store.address(url_id): score for url_id, score in scores.items()}
        ):
            yield search["query_id"], *hit


def search_required_terms(tables):
    index = ReferenceIndex.of(tables)
    for search in tables["search_queries"]:
        terms_by_operator = defaultdict(list)
        for clause in (search["query"] or "").split(" "):
            terms_by_operator[
                clause[0] if clause.startswith(("+", "-")) else ""
            ] += tokens(clause)
        scores = index.scores(terms_by_operator["+"] + terms_by_operator[""])
        matches = set(scores).intersection(*map(index.holding, terms_by_operator["+"]))
        matches = matches.difference(*map(index.holding, terms_by_operator["-"]))
        for hit in best({url_id: scores[url_id] for url_id in matches}):
            yield search["query_id"], *hit


def search_phrases(tables):
    pages = ReferenceStore(tables).pages
    index = ReferenceIndex.of(tables)
    for search in tables["search_queries"]:
        text, phrase = (search["query"] or "").strip(" "), tokens(search["query"])
        if phrase and text[0] == text[-1] == '"':
            counts = Counter(
                url_id
                for url_id in index.holding(phrase[0]) & index.holding(phrase[-1])
                for words in (tokens(pages[url_id][field]) for field in FIELDS)
                for start in range(len(words))
                if words[start : start + len(phrase)] == phrase
            )
            yield from ((search["query_id"], *hit) for hit in best(counts))


def snippet(content, terms):
    words = tokens(content)
    match = next(
        (position for position, word in enumerate(words) if word in terms), None
    )
    if match is None:
        return None
    spans = _token_offsets(content)
    return content[
        spans[max(match - 5, 0)][0] : spans[min(match + 5, len(words) - 1)][-1] + 1
    ]


@cache
def _token_offsets(content):
    """Return each token's character offsets in the original ``content``."""
    lowered = [
        (char, offset)
        for offset, original in enumerate(content)
        for char in original.lower()
    ]
    runs = groupby(lowered, lambda entry: _is_token_char(entry[0]))
    return [[offset for _, offset in run] for is_token, run in runs if is_token]


def search_snippets(tables):
    store = ReferenceStore(tables)
    query_terms = {
        search["query_id"]: tokens(search["query"])
        for search in tables["search_queries"]
    }
    for query_id, position, url_id, _ in search_bm25(tables):
        page = store.pages[url_id]
        snippet_text = snippet(page["content"], query_terms[query_id])
        yield query_id, position, store.address(url_id), page["title"], page[
            "icon"
        ], snippet_text


def extract_language(metadata):
    try:
        value = DECODER.decode(metadata or "")
    except ValueError:
        return "unknown"
    language = value.get("lang") if isinstance(value, dict) else None
    return language.lower() if isinstance(language, str) else "unknown"


def search_language_facets(tables):
    index = ReferenceIndex.of(tables)
    languages = {
        page["url_id"]: extract_language(page["metadata"])
        for page in tables["crawl_pages"]
    }
    for search in tables["search_queries"]:
        matches = set().union(*map(index.holding, tokens(search["query"])))
        for facet in Counter(languages[url_id] for url_id in matches).items():
            yield search["query_id"], *facet


def suggest_spellings(tables):
    doc_freqs = Counter(
        term
        for page in tables["crawl_pages"]
        for term in {term for field in FIELDS for term in tokens(page[field])}
    )
    alphabet = {"", *"".join(doc_freqs)}
    query_counts = Counter(
        t for row in tables["search_queries"] for t in set(tokens(row["query"]))
    )
    for term in query_counts.keys() - doc_freqs.keys():
        edits = {
            term[:position] + char + term[position + num_deleted :]
            for position in range(len(term) + 1)
            for char in alphabet
            for num_deleted in (0, 1)
        }
        suggestion = min(
            edits & doc_freqs.keys(),
            key=lambda word: (-doc_freqs[word], word),
            default=None,
        )
        yield term, query_counts[term], suggestion, doc_freqs.get(suggestion)


def evaluate_search(tables):
    for ranker, search in (("text", search_bm25), ("text_and_rank", search_with_rank)):
        positions = {(row[0], row[2]): row[1] for row in search(tables)}
        positions_by_day = defaultdict(list)
        for row in tables["search_queries"]:
            if row["chosen_url_id"] is not None:
                position = positions.get((row["query_id"], row["chosen_url_id"]))
                positions_by_day[row["asked_at"].date()].append(position)
        for day, day_positions in positions_by_day.items():
            hits = [position for position in day_positions if position]
            mean_reciprocal_rank = sum(1 / position for position in hits) / len(
                day_positions
            )
            yield ranker, day, len(day_positions), len(hits), hits.count(
                1
            ), mean_reciprocal_rank
