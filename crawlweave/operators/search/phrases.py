"""Exact phrase search."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crawlweave.operators.search.index import SearchIndex
from crawlweave.plans.frames import repartition_by_row_count
from crawlweave.plans.lineage import materialize, materialize_measured
from crawlweave.plans.ordering import top_k_per_group
from crawlweave.plans.skew import lookup_join, many_to_many_join


def search_phrases(index: SearchIndex, searches: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` pages by ``occurrences`` for each phrase in ``searches``.

    Occurrences may overlap but never span fields. Each phrase is split into bigrams, which are far
    more selective than single terms. Only the rarest bigram is used to find candidate matches; the
    others are verified by looking them up at their expected positions.
    """
    phrases = searches.select("search", "phrase").distinct().filter("size(phrase) > 0")
    query_ngrams = phrases.selectExpr(
        "*", "explode(sequence(0, greatest(size(phrase) - 2, 0))) AS shift"
    ).selectExpr(
        "search",
        "shift",
        "concat_ws(' ', slice(phrase, shift + 1, 2)) AS gram",
        "greatest(size(phrase) - 1, 1) AS grams",
    )
    term_positions = index.places_of(phrases.selectExpr("explode(phrase) AS term"))
    page_ngrams = term_positions.selectExpr(
        "url_id", "field", "place", "stack(2, term, term || ' ' || following) AS gram"
    )
    ngram_hits = materialize(
        lookup_join(page_ngrams, query_ngrams.select("gram").distinct(), "gram", "semi")
    )

    ngram_counts = lookup_join(
        query_ngrams, ngram_hits.groupBy("gram").count(), "gram", "left"
    ).fillna({"count": 0})
    rarest_ngrams, metrics = materialize_measured(
        top_k_per_group(ngram_counts, ["search"], ["count", "shift"], 1),
        expected=F.expr("sum(count * grams)"),
    )
    candidate_starts = many_to_many_join(ngram_hits, rarest_ngrams, "gram").selectExpr(
        "search", "url_id", "field", "place - shift AS start"
    )
    expected_ngrams = lookup_join(candidate_starts, query_ngrams, "search").withColumn(
        "place", F.expr("start + shift")
    )
    matched_ngrams = lookup_join(
        expected_ngrams, ngram_hits, ["url_id", "field", "place", "gram"]
    )
    occurrences = (
        repartition_by_row_count(
            matched_ngrams, metrics["expected"], "search", "url_id"
        )
        .groupBy("search", "url_id", "field", "start", "grams")
        .count()
        .filter("count = grams")
        .groupBy("search", "url_id")
        .agg(F.count("*").alias("occurrences"))
    )
    return top_k_per_group(
        occurrences, ["search"], [F.desc("occurrences"), "url_id"], k
    )
