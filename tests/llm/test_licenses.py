import random
import re

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from crawlweave.llm.license_templates import TEMPLATES
from crawlweave.llm.licenses import LicenseScanner, scan_licenses
from crawlweave.llm.queries import license_scan
from crawlweave.llm.suffix_automaton import SuffixAutomaton
from tests.llm.samples import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    make_df,
    random_text,
    read_parquet_rows,
)

PHRASES = {
    b"under the mit license": "mit",
    b"apache license version 2": "apache-2",
    b"cc by nc": "cc-by-nc",
}
SCANNER = LicenseScanner(TEMPLATES, 0.8)


def reference_scan(text):
    words = re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )
    matches = [
        (label, start)
        for start in range(len(words))
        for phrase, label in PHRASES.items()
        if words[start : start + phrase.count(b" ") + 1] == phrase.split()
    ]
    return len(words), matches


def scan(text):
    return SCANNER.scan(pa.array([text]))[0].as_py()


@given(st.lists(st.text("abc", max_size=12), max_size=5), st.text("abcd", max_size=30))
def test_matching_statistics_and_occurrences_match_brute_force(sequences, text):
    automaton = SuffixAutomaton(sequences)
    for end, (state, length) in enumerate(automaton.matching_statistics(text), 1):
        expected = {
            (sequence_index, stop): size
            for sequence_index, sequence in enumerate(sequences)
            for stop in range(1, len(sequence) + 1)
            for size in range(1, stop + 1)
            if text[:end].endswith(sequence[stop - size : stop])
        }
        assert length == max(expected.values(), default=0)
        assert automaton.occurrences(state, length, 1) == expected


@pytest.mark.parametrize("template", TEMPLATES, ids=lambda template: template.label)
def test_distinguishes_each_template_from_similar_licenses(template):
    result = scan(
        f"{random_text(random.Random(1), 30)}\n{template.text.upper()} and so on"
    )
    assert {span["label"] for span in result["spans"]} == {template.label}
    assert result["spans"][0]["start"] == 30 and result["score"] == 1


def test_chains_matches_across_edits_but_not_large_gaps_or_reordering():
    words = max((t.text for t in TEMPLATES if t.label == "mit"), key=len).split()
    edited_words = [*words[:20], "by", "Example", "Corp", *words[21:50], *words[54:]]
    (span,) = scan(" ".join(edited_words))["spans"]
    assert span["label"] == "mit" and 0.9 < span["coverage"] < 1

    prefix = " ".join(words[:45])
    suffix = " ".join(words[45:])
    for text in (f"{prefix} {'filler ' * 40} {suffix}", f"{suffix} {prefix}"):
        assert scan(text)["spans"] == [] and 0.4 < scan(text)["score"] < 0.6


def test_base_spans_match_reference_scan_on_edge_case_texts(spark):
    rng = random.Random(2)
    fragments = (
        "cc by|CC-BY|nc|NCé|under the|MIT license|apache_license|version 2".split("|")
    )
    texts = [
        rng.choice(" \n/").join(rng.choices(fragments, k=rng.randrange(9)))
        for _ in range(2000)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "cc by nc " * 5000,
        f"{'word ' * 500_000}cc by nc",
    ]
    documents_df = make_df(
        spark, [(None, t, "own") for t in texts], f"{DOCUMENTS_SCHEMA}, licenses string"
    )
    for _, text, result in scan_licenses(documents_df).collect():
        assert (
            result.n_words,
            [span[:2] for span in result.spans if span.base],
        ) == reference_scan(text)


def test_empty_input_returns_no_rows(spark):
    assert scan_licenses(make_df(spark, [])).collect() == []


def test_corpus_scan_matches_reference_scan(spark, corpus_dir):
    rows_by_id = {row.doc_id: row for row in license_scan(spark, corpus_dir).collect()}
    for document in read_parquet_rows(corpus_dir, "documents"):
        word_count, matches = reference_scan(document["text"])
        starts = [start for _, start in matches] or [None]
        labels = {label for label, _ in matches}
        row = rows_by_id[document["doc_id"]]
        assert row[1:6] == (
            word_count,
            len(matches),
            starts[0],
            starts[-1],
            ",".join(sorted(labels)),
        )
        assert labels <= set(row.labels.split(","))
        assert ("gpl-3" in row.labels) == (
            "General Public License, version 3" in document["text"]
        )
