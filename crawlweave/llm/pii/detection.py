"""Train the PII span classifier and apply it to detect or redact personal data."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crawlweave.functions.arrays import let, prefix_scan
from crawlweave.llm.pii import boosting
from crawlweave.llm.pii.candidates import FEATURES, GENERATORS, candidate_spans
from crawlweave.llm.pii.rules import base_spans

# PII kinds in output order, with the base (rule-based) kinds first.
KINDS = [generator.kind for generator in GENERATORS]

_KIND_NAMES = f"array({', '.join(map(repr, KINDS))})"
_TEXT_BINDINGS = {"body": "coalesce(text, '')", "has_digit": "body RLIKE '[0-9]'"}


@dataclass(frozen=True)
class PiiModel:
    """Boosted ``trees`` with Platt scaling parameters and a probability threshold per PII kind."""

    trees: list[boosting.Tree]
    slope: float
    offset: float
    thresholds: list[float]

    def probability(self, features: str) -> str:
        """Build SQL for the calibrated probability that a candidate is PII."""
        trees_sql = ", ".join(boosting.to_sql(tree, features) for tree in self.trees)
        margin = f"aggregate(array({trees_sql}), 0D, (sum, leaf) -> sum + leaf)"
        return f"1 / (1 + exp(-({self.slope!r}D * {margin} + {self.offset!r}D)))"


def train_pii_model(
    annotated: DataFrame, precision: float = 0.95, max_examples: int = 100_000
) -> PiiModel:
    """Train on rows of ``text`` and all its ground-truth ``spans`` (``kind``, ``start``, ``end``).

    A candidate is positive if it covers a ground-truth span of the same kind. Spark labels the
    candidates, samples at most ``max_examples`` by hash, and counts them per distinct feature
    vector; the trees are fitted to those counts. A quarter of the texts are held out to calibrate
    the probabilities and find the lowest threshold at which each kind reaches ``precision``. A kind
    that never reaches it, for example because it has no examples, is never predicted.
    """
    counts = (
        annotated.selectExpr(
            "xxhash64(text) AS draw",
            "spans",
            f"explode({let(candidate_spans(*_TEXT_BINDINGS), **_TEXT_BINDINGS)}) AS candidate",
        )
        .selectExpr(
            "xxhash64(draw, candidate) AS place",
            "pmod(draw, 4) = 0 AS set_aside",
            "candidate.features",
            f"""exists(spans, span -> span.kind = {_KIND_NAMES}[candidate.features[0]]
                AND candidate.start <= span.start AND span.end <= candidate.end) AS is_right""",
        )
        .orderBy("place")
        .limit(max_examples)
        .groupBy("set_aside", "features")
        .agg(F.count_if("is_right"), F.count("*"))
        .collect()
    )
    rows = sorted(
        [is_holdout, positives, total, *features]
        for is_holdout, features, positives, total in counts
    )
    table = np.array(rows, np.int64).reshape(-1, 3 + len(FEATURES))
    train = table[table[:, 0] == 0]
    holdout = table[table[:, 0] == 1]

    trees = boosting.fit_boosted_trees(train[:, 3:], train[:, 1], train[:, 2])
    margins = sum(boosting.predict(tree, holdout[:, 3:]) for tree in trees)
    slope, offset = boosting.platt_scaling(margins, holdout[:, 1], holdout[:, 2])
    probs = boosting.sigmoid(slope * margins + offset)
    kind_masks = (holdout[:, 3] == index for index in range(len(KINDS)))
    thresholds = [
        boosting.threshold_for_precision(probs[m], *holdout[m, 1:3].T, precision)
        for m in kind_masks
    ]
    return PiiModel(trees, slope, offset, thresholds)


def find_pii(documents: DataFrame, model: PiiModel) -> DataFrame:
    """Add or replace a ``spans`` column with the PII detected in each document's full ``text``.

    Each span has a ``kind``, a ``start`` and exclusive ``end`` in code points, a ``probability``,
    and a ``base`` flag set if a strict rule matched it. Spans are ordered by ``KINDS``, then by
    start. Base spans are always kept; predicted spans are dropped if contained in another span.
    All rows are preserved, and a null text has no spans.
    """
    return documents.withColumn(
        "spans", F.expr(let(_pii_spans_sql(model), **_TEXT_BINDINGS))
    )


def redact_pii(documents: DataFrame, model: PiiModel) -> DataFrame:
    """Replace each PII span in ``text`` with a placeholder for its kind, such as ``[EMAIL]``.

    Overlapping spans are merged into one placeholder with the first span's kind. Everything else
    is unchanged, and a null text stays null.
    """

    # UTF-32 uses four bytes per code point, so slicing does not scan the preceding text.
    def substring_sql(start: str, end: str) -> str:
        byte_slice = f"substr(wide, 4 * {start} + 1, 4 * ({end} - {start}))"
        return f"decode(X'0000FEFF' || {byte_slice}, 'UTF-32')"

    segments = f"""transform(ordered, (span, i) -> if(i > 0 AND span.start < covered[i], '',
        {substring_sql("covered[i]", "span.start")} || '[' || upper(span.kind) || ']'))"""
    rewritten = let(
        f"concat_ws('', {segments}) || {substring_sql('array_max(covered)', 'char_length(body)')}",
        wide="encode(body, 'UTF-32')",
        ordered="sort_array(transform(found, span -> (span.start, span.end, span.kind)))",
        ends="array_prepend(ordered.end, 0)",
        covered=prefix_scan("ends", "greatest({}, {})"),
    )
    redacted = let(
        f"if(size(found) = 0, text, {rewritten})",
        **_TEXT_BINDINGS,
        found=_pii_spans_sql(model),
    )
    return documents.withColumn("text", F.expr(redacted))


def _pii_spans_sql(model: PiiModel) -> str:
    """Build SQL that combines base and predicted spans, dropping nested predictions.

    When sorted by start and then by descending length, a span is contained in another unless it
    ends after all preceding spans.
    """

    def sortable_span_sql(kind: str, is_base: str, probability: str) -> str:
        return f"""named_struct('start', span.start, 'negated_end', -span.end, 'added', NOT {is_base},
            'doubt', 1 - {probability}, 'kind', int({kind}))"""

    base_span = sortable_span_sql(
        f"array_position({_KIND_NAMES}, span.kind) - 1", "true", "1D"
    )
    scored_span = sortable_span_sql(
        "span.features[0]", "false", model.probability("span.features")
    )
    thresholds = ", ".join(f"{threshold!r}D" for threshold in model.thresholds)
    return let(
        f"""transform(listed, span -> named_struct('kind', {_KIND_NAMES}[span.kind],
            'start', span.start, 'end', -span.negated_end,
            'probability', 1 - span.doubt, 'base', NOT span.added))""",
        pooled=f"""sort_array(concat(
            transform({base_spans(*_TEXT_BINDINGS)}, span -> {base_span}),
            filter(transform({candidate_spans(*_TEXT_BINDINGS)}, span -> {scored_span}),
                span -> 1 - span.doubt >= array({thresholds})[span.kind])))""",
        ends="transform(pooled, span -> -span.negated_end)",
        covered=prefix_scan("ends", "greatest({}, {})"),
        listed="""sort_array(transform(
            filter(pooled, (span, i) ->
                NOT span.added OR ends[i] > coalesce(get(covered, i - 1), 0)),
            span -> (span.kind, span.start, span.negated_end, span.doubt, span.added)))""",
    )
