"""Inverted index and BM25 weights for page titles, descriptions and content."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crawlweave.functions.text import tokens
from crawlweave.plans.frames import (
    repartition_by_row_count,
    ensure_parallelism,
    union_all,
)
from crawlweave.plans.lineage import materialize_measured
from crawlweave.plans.sieve import only
from crawlweave.plans.skew import lookup_join
from crawlweave.schemas import TEXT_FIELDS

# BM25's term saturation and length normalisation (Robertson and Zaragoza).
K1 = 1.2
B = 0.75
# Maximum number of terms to push down as a filter on sorted postings; larger sets use a join.
_MAX_FILTER_TERMS = 100


@dataclass(frozen=True, eq=False)
class SearchIndex:
    """The postings and statistics needed to serve queries. Does not include the pages.

    Attributes:
        postings: ``field``, ``term``, ``url_id``, ``tf`` and ``field_length``.
        terms: Document frequency (``df``) and total ``occurrences`` per ``field`` and ``term``.
        page_count: Total number of pages, including those with no tokens.
        mean_lengths: Each field's mean number of tokens over all pages.
        places: Term positions from ``build_term_positions``, required for phrase queries.
        sorted_by_term: Whether the files are sorted by term, which enables data skipping.
    """

    postings: DataFrame
    terms: DataFrame
    page_count: int
    mean_lengths: dict[str, float]
    places: DataFrame | None = None
    sorted_by_term: bool = False

    def total_length(self, field: str) -> int:
        """Return the field's total token count across all pages."""
        return round(self.mean_lengths[field] * self.page_count)

    def term_statistics(self) -> DataFrame:
        """Return ``terms`` with their ``idf`` and their field's mean length, ``avgdl``."""
        map_entries = ", ".join(
            f"'{field}', {mean}D" for field, mean in self.mean_lengths.items()
        )
        return self.terms.selectExpr(
            "*",
            f"ln(1 + ({self.page_count} - df + 0.5D) / (df + 0.5D)) AS idf",
            f"map({map_entries})[field] AS avgdl",
        )

    def postings_of(self, terms: DataFrame) -> DataFrame:
        """Return the postings for each ``term`` in ``terms``."""
        return self._rows_of(self.postings, terms)

    def places_of(self, terms: DataFrame) -> DataFrame:
        """Return the positions of each ``term`` in ``terms``."""
        if self.places is None:
            raise ValueError("Phrases need an index that was built with places.")
        return self._rows_of(self.places, terms)

    def _rows_of(self, table: DataFrame, terms: DataFrame) -> DataFrame:
        query_terms = terms.select("term").distinct()
        if (
            self.sorted_by_term
            and len(term_rows := query_terms.take(_MAX_FILTER_TERMS + 1))
            <= _MAX_FILTER_TERMS
        ):
            return table.filter(F.col("term").isin([row.term for row in term_rows]))
        return lookup_join(table, query_terms, "term", "semi")

    def weights(self, terms: DataFrame) -> DataFrame:
        """Compute each given term's BM25 ``weight`` per ``url_id``, with a per-field breakdown.

        ``demand`` is the number of rows in ``terms`` that contain the term.
        """
        term_counts = terms.groupBy("term").agg(F.count("*").alias("demand"))
        term_stats, metrics = materialize_measured(
            self.term_statistics().join(term_counts, "term"), postings=F.sum("df")
        )
        bm25_sql = f"idf * tf * {K1 + 1}D / (tf + {K1}D * ({1 - B}D + {B}D * field_length / avgdl))"
        field_weights = [
            total.alias(field) for field, total in sum_per_field("weight").items()
        ]
        weighted = lookup_join(
            self.postings_of(terms), term_stats, ["field", "term"]
        ).withColumn("weight", F.expr(bm25_sql))
        return (
            repartition_by_row_count(weighted, metrics["postings"], "term", "url_id")
            .groupBy("term", "demand", "url_id")
            .agg(F.sum("weight").alias("weight"), *field_weights)
        )


def sum_per_field(value_sql: str) -> dict[str, Column]:
    """Return one aggregate per text field that sums ``value_sql`` over that field's rows."""
    return {
        name: F.expr(f"sum(IF(field = '{name}', {value_sql}, 0))")
        for name in TEXT_FIELDS
    }


def tokenize_fields(pages: DataFrame, num_partitions: int | None = None) -> DataFrame:
    """Return the ``tokens`` for each ``url_id`` and non-null ``field``.

    If ``num_partitions`` is set, the pages are first hash partitioned by ``url_id``.
    """
    texts = pages.select("url_id", *TEXT_FIELDS)
    texts = (
        texts.repartition(num_partitions, "url_id")
        if num_partitions
        else ensure_parallelism(texts, "url_id")
    )
    stack_args = ", ".join(f"'{name}', {name}" for name in TEXT_FIELDS)
    fields = texts.selectExpr(
        "url_id", f"stack({len(TEXT_FIELDS)}, {stack_args}) AS (field, text)"
    )
    return fields.dropna(subset="text").select(
        "url_id", "field", tokens("text").alias("tokens")
    )


def build_vocabulary(pages: DataFrame) -> DataFrame:
    """Return each ``term`` with the number of ``pages`` that contain it in any field."""
    terms = F.explode(F.array_distinct(tokens(F.concat_ws(" ", *TEXT_FIELDS)))).alias(
        "term"
    )
    return (
        ensure_parallelism(pages, "url_id")
        .select(terms)
        .groupBy("term")
        .agg(F.count("*").alias("pages"))
    )


def build_term_positions(
    pages: DataFrame, num_partitions: int | None = None
) -> DataFrame:
    """Return each ``term`` with its field position (``place``) and next term (``following``)."""
    positions = tokenize_fields(pages, num_partitions).selectExpr(
        "*", "posexplode_outer(tokens) AS (place, term)"
    )
    return positions.filter("place < size(tokens)").selectExpr(
        "term", "get(tokens, place + 1) AS following", "url_id", "field", "place"
    )


def build_postings(pages: DataFrame, num_partitions: int | None = None) -> DataFrame:
    """Return one row per field, term and page, with the term's ``tf`` and the ``field_length``."""
    return _compute_term_frequencies(pages, num_partitions).drop("run")


def build_partial_index(pages: DataFrame, terms: DataFrame) -> SearchIndex:
    """Build an index restricted to ``terms`` that gives the same scores as the full index.

    This is a cheap way to run a single set of queries against pages with no stored index.
    """
    query_terms = terms.select("term").distinct().withColumn("wanted", F.lit(True))
    # Also keep the first posting of each page field so that field lengths can be summed.
    term_freqs = lookup_join(
        _compute_term_frequencies(pages), query_terms, "term", "left"
    ).filter("wanted OR run = 0")
    term_freqs, total_lengths = materialize_measured(
        term_freqs, **sum_per_field("IF(run = 0, field_length, 0)")
    )
    postings = term_freqs.filter("wanted").drop("wanted", "run")
    return SearchIndex(
        postings,
        count_terms(postings),
        **compute_index_stats(pages.count(), total_lengths),
    )


def build_lazy_index(pages: DataFrame) -> SearchIndex:
    """Build an index that materializes only ``terms``; postings are computed lazily on read."""
    postings = build_postings(pages)
    terms, total_lengths = materialize_measured(
        count_terms(postings), **sum_per_field("occurrences")
    )
    stats = compute_index_stats(pages.count(), total_lengths)
    return SearchIndex(postings, terms, **stats, places=build_term_positions(pages))


def compute_index_stats(page_count: int, total_lengths: dict[str, int | None]) -> dict:
    """Return an index's ``page_count`` and ``mean_lengths``, given each field's total length."""
    mean_lengths = {
        field: (length or 0) / max(page_count, 1)
        for field, length in total_lengths.items()
    }
    return {"page_count": page_count, "mean_lengths": mean_lengths}


def count_terms(postings: DataFrame) -> DataFrame:
    """Aggregate postings into an index's ``terms`` table."""
    return postings.groupBy("field", "term").agg(
        F.count("*").alias("df"), F.sum("tf").alias("occurrences")
    )


def compute_term_deltas(added: DataFrame, removed: DataFrame) -> DataFrame:
    """Compute the net change in ``df`` and ``occurrences`` from added and removed postings."""
    signed_counts = [
        postings.selectExpr(
            "field", "term", f"{sign}1L AS df", f"{sign}tf AS occurrences"
        )
        for sign, postings in (("+", added), ("-", removed))
    ]
    return _sum_term_counts(signed_counts).filter("df != 0 OR occurrences != 0")


def apply_term_deltas(terms: DataFrame, deltas: DataFrame) -> DataFrame:
    """Apply any number of ``compute_term_deltas`` results, re-aggregating only changed terms."""
    changed, unchanged = (
        terms.join(deltas, ["field", "term"], how) for how in ("semi", "anti")
    )
    return unchanged.unionByName(_sum_term_counts([changed, deltas]).filter("df > 0"))


def _sum_term_counts(counts: list[DataFrame]) -> DataFrame:
    return (
        union_all(counts)
        .groupBy("field", "term")
        .agg(F.sum("df").alias("df"), F.sum("occurrences").alias("occurrences"))
    )


def diff_postings(old: SearchIndex, new: SearchIndex, url_ids: DataFrame) -> DataFrame:
    """Return the given pages' changed postings, with ``old_tf`` and ``new_tf`` (0 if absent).

    The partition count scales with the number of given pages and the mean page length.
    """
    postings = [
        old.postings.selectExpr(
            "url_id", "field", "term", "tf AS old_tf", "0L AS new_tf"
        ),
        new.postings.selectExpr(
            "url_id", "field", "term", "0L AS old_tf", "tf AS new_tf"
        ),
    ]
    estimated_rows = url_ids.count() * sum(
        [*old.mean_lengths.values(), *new.mean_lengths.values()]
    )
    return (
        repartition_by_row_count(
            only(union_all(postings), url_ids, "url_id"),
            estimated_rows,
            "url_id",
            "field",
            "term",
        )
        .groupBy("url_id", "field", "term")
        .agg(F.sum("old_tf").alias("old_tf"), F.sum("new_tf").alias("new_tf"))
        .filter("old_tf != new_tf")
    )


def _compute_term_frequencies(
    pages: DataFrame, num_partitions: int | None = None
) -> DataFrame:
    """Build postings by run-length encoding each field's sorted tokens, avoiding a shuffle."""
    run_starts = "filter(sequence(0, size(sorted)), i -> NOT get(sorted, i - 1) <=> get(sorted, i))"
    return (
        tokenize_fields(pages, num_partitions)
        .selectExpr("url_id", "field", "sort_array(tokens) AS sorted")
        .selectExpr("*", f"{run_starts} AS starts")
        # With an inner explode the optimizer would tokenize again just to check for empty arrays.
        .selectExpr("*", "posexplode_outer(starts) AS (run, start)")
        .filter("start < size(sorted)")
        .selectExpr(
            "field",
            "sorted[start] AS term",
            "url_id",
            "bigint(starts[run + 1] - start) AS tf",
            "bigint(size(sorted)) AS field_length",
            "run",
        )
    )
