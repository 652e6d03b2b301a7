"""Licence detection using a word-level generalised suffix automaton built from licence templates.

Each text is streamed through the automaton, which reports the longest template match ending at each
word. Sufficiently long matches are chained in both text and template order, so a licence is still
detected after name changes and small edits. No shuffle is required.
"""

from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import groupby, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_type

from crawlweave.llm.license_templates import TEMPLATES, Template
from crawlweave.llm.suffix_automaton import SuffixAutomaton
from crawlweave.llm.words import Words
from crawlweave.llm.workers import make_arrow_udf

# Minimum match length and maximum gap between chained matches, both in words.
MIN_MATCH = 3
MAX_GAP = 12
# Templates with fewer words are treated as licence names and must match exactly.
MIN_INEXACT = 12
# Limit on the total template word count, because the automaton is broadcast to every executor.
MAX_TEMPLATE_WORDS = 200_000

_SPAN_TYPE = pa.struct(
    {"label": pa.string(), "start": pa.int64(), "end": pa.int64()}
    | {"coverage": pa.float64(), "base": pa.bool_()}
)
_SCAN_RESULT_TYPE = pa.struct(
    {"n_words": pa.int64(), "score": pa.float64(), "spans": pa.list_(_SPAN_TYPE)}
)


def scan_licenses(
    documents: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    min_coverage: float = 0.8,
) -> DataFrame:
    """Scan each ``text`` in full and add or replace the ``licenses`` struct column.

    A word is a run of ASCII letters, digits and non-ASCII characters, with A-Z lower-cased. All
    rows are preserved, and a null text has no words. The struct contains:

    * ``n_words``: the word count;
    * ``spans``, sorted by position: the ``label``, the ``start`` and exclusive ``end`` word
      offsets, and the template ``coverage``, which is at least ``min_coverage``. Every occurrence
      of a ``base`` template is reported. When other spans overlap, the one that best matches its
      template is kept, with ties broken by template order;
    * ``score``: the highest coverage, including chains below ``min_coverage``; 0 if there are none.
    """
    spark = documents.sparkSession
    scanner = spark.sparkContext.broadcast(LicenseScanner(templates, min_coverage))
    result_type = from_arrow_type(_SCAN_RESULT_TYPE).simpleString()
    scan_udf = make_arrow_udf(
        spark, lambda texts: scanner.value.scan(texts), result_type
    )
    return documents.withColumn("licenses", scan_udf("text"))


class _MatchChain(NamedTuple):
    """Chained matches of one template, from word ``start`` to ``end``, with ``covered`` matched words."""

    end: int
    template_end: int
    start: int
    covered: int


class LicenseScanner:
    """Scans texts for licences using a suffix automaton built from the given templates."""

    def __init__(self, templates: Sequence[Template], min_coverage: float):
        words = _tokenize(
            pa.array([template.text for template in templates], pa.string())
        )
        if (words.counts < MIN_MATCH).any() or len(words.words) > MAX_TEMPLATE_WORDS:
            raise ValueError(
                f"Templates need {MIN_MATCH} words each and may have {MAX_TEMPLATE_WORDS} in all."
            )
        encoded = words.words.dictionary_encode()
        symbols = encoded.indices.to_pylist()
        self._automaton = SuffixAutomaton(
            [symbols[a:b] for a, b in pairwise(words.offsets)]
        )
        self._alphabet = encoded.dictionary
        self._sizes = words.counts.tolist()
        self._templates = templates
        self._min_coverage = min_coverage

    def scan(self, texts: pa.Array) -> pa.Array:
        words = _tokenize(texts)
        results = [
            {"n_words": count, "score": 0.0, "spans": []}
            for count in words.counts.tolist()
        ]
        for text_idx, runs in groupby(self._known_runs(words), lambda run: run[0]):
            matches = defaultdict(dict)
            for _, offset, symbols in runs:
                self._add_matches(matches, offset, symbols)
            results[text_idx] |= self._judge(matches)
        return pa.array(results, _SCAN_RESULT_TYPE)

    def _known_runs(self, words: Words) -> Iterator[tuple[int, int, list[int]]]:
        """Yield (text index, word offset, symbols) per run of ``MIN_MATCH`` or more vocabulary words.

        Out-of-vocabulary words are skipped because they would only reset the automaton to its root.
        """
        symbols = pc.index_in(words.words, self._alphabet).fill_null(-1).to_numpy()
        known_positions = np.flatnonzero(symbols >= 0)
        text_indices = words.offsets.searchsorted(known_positions, side="right") - 1
        starts = np.flatnonzero(
            np.diff(known_positions + text_indices, prepend=-2) != 1
        )
        lengths = np.diff(starts, append=len(known_positions))
        for start, length in zip(
            starts[lengths >= MIN_MATCH], lengths[lengths >= MIN_MATCH]
        ):
            text_idx = int(text_indices[start])
            pos = known_positions[start]
            yield text_idx, int(pos - words.offsets[text_idx]), symbols[
                pos : pos + length
            ].tolist()

    def _add_matches(self, matches: dict, offset: int, symbols: list[int]) -> None:
        """Record the maximal matches per template; an extended match overwrites its prefix."""
        for end, stats in enumerate(
            self._automaton.matching_statistics(symbols), offset + 1
        ):
            for (template_idx, template_end), length in self._automaton.occurrences(
                *stats, MIN_MATCH
            ).items():
                start = end - length
                matches[template_idx][start, template_end - length] = _MatchChain(
                    end, template_end, start, length
                )

    def _judge(self, matches: dict) -> dict:
        score, spans, candidates = 0.0, [], []
        for template_idx, template_matches in matches.items():
            template, size = self._templates[template_idx], self._sizes[template_idx]
            if template.base or size < MIN_INEXACT:
                chains = [
                    match
                    for match in template_matches.values()
                    if match.covered == size
                ]
            else:
                chains = _chain_matches(sorted(template_matches.values()))
            for end, _, start, covered in chains:
                score = max(score, covered / size)
                span = (template.label, start, end, covered / size, template.base)
                if template.base:
                    spans.append(span)
                elif covered / size >= self._min_coverage:
                    candidates.append((size - 2 * covered, template_idx, span))

        occupied = set()
        for *_, span in sorted(candidates):
            if occupied.isdisjoint(positions := range(*span[1:3])):
                occupied.update(positions)
                spans.append(span)
        return {"score": score, "spans": sorted(spans, key=lambda span: span[1:3])}


def _chain_matches(matches: list[_MatchChain]) -> list[_MatchChain]:
    """Return the highest-coverage chain ending at each match. ``matches`` must be sorted by end."""
    chains = []
    for match in matches:
        best = match
        for previous in chains[bisect_left(chains, (match.start - MAX_GAP,)) :]:
            advance = min(
                match.end - previous.end, match.template_end - previous.template_end
            )
            covered = previous.covered + min(advance, match.covered)
            if advance > 0 and covered > best.covered:
                best = match._replace(start=previous.start, covered=covered)
        chains.append(best)
    return chains


def _tokenize(texts: pa.Array) -> Words:
    return Words.between_punctuation(pc.ascii_lower(texts))
