"""Search result presentation: snippets, facet counts and spelling suggestions."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crawlweave.functions import json_text
from crawlweave.functions.text import token_spans, tokens, strip_separator
from crawlweave.operators.search.index import SearchIndex
from crawlweave.operators.search.searches import (
    fingerprint,
    search_terms,
    searched_terms,
)
from crawlweave.plans.frames import repartition_by_row_count
from crawlweave.plans.lineage import materialize, materialize_measured
from crawlweave.plans.sieve import prefilter_by_keys
from crawlweave.plans.skew import lookup_join, many_to_many_join

UNKNOWN_LANGUAGE = "unknown"
# Approximate maximum number of hits per group when joining a page's hits to its text.
GROUP_HITS = 1024


def with_snippets(
    hits: DataFrame, searches: DataFrame, pages: DataFrame, context: int = 5
) -> DataFrame:
    """Add the page's ``title``, ``icon`` and a content ``snippet`` to each hit.

    The snippet is the original text within ``context`` tokens of the first matching token, or null
    if only another field matches. Pages are tokenized after the join, once per group of hits, so
    only the raw text of the result pages is shuffled.
    """
    hits = materialize(
        hits.join(searches.select("search", "terms").distinct(), "search")
    )
    group_counts = hits.groupBy("url_id").agg(
        F.expr(f"ceil(count(*) / {GROUP_HITS}) AS _groups")
    )
    hit_groups = (
        lookup_join(
            hits, materialize(group_counts.filter("_groups > 1")), "url_id", "left"
        )
        .groupBy("url_id", F.expr("pmod(xxhash64(search), _groups) AS _group"))
        .agg(F.collect_list(F.struct(*hits.drop("url_id").columns)).alias("hits"))
    )
    tokenized_pages = lookup_join(
        hit_groups, prefilter_by_keys(pages, hits, "url_id"), "url_id"
    ).select(
        "url_id",
        "hits",
        "title",
        "icon",
        tokens("content").alias("tokens"),
        token_spans("content").alias("spans"),
    )
    first_match_expr = (
        "array_min(transform(terms, term -> nullif(array_position(tokens, term), 0)))"
    )
    passages = (
        tokenized_pages.selectExpr("* EXCEPT (hits)", "inline(hits)")
        .withColumn("match", F.expr(f"int({first_match_expr})"))
        .withColumn("first", F.expr(f"greatest(match - {context}, 1)"))
        .withColumn(
            "passage", F.expr(f"slice(spans, first, match + {context} - first + 1)")
        )
    )
    snippet = F.concat(
        F.expr("array_join(slice(passage, 1, size(passage) - 1), '')"),
        strip_separator(F.element_at("passage", -1)),
    )
    return passages.select(
        *hits.drop("terms").columns, "title", "icon", snippet.alias("snippet")
    )


def with_language(pages: DataFrame) -> DataFrame:
    """Add a lowercase ``lang`` column from the metadata's ``lang`` key, defaulting to 'unknown'."""
    language = F.lower(json_text.string_field("metadata", "lang"))
    return pages.withColumn("lang", F.coalesce(language, F.lit(UNKNOWN_LANGUAGE)))


def compute_language_facets(
    index: SearchIndex, pages: DataFrame, searches: DataFrame
) -> DataFrame:
    """Count the ``pages`` that contain any search term, per ``search`` and ``lang``.

    Each search's terms are bucketed into frequency tiers, and each tier counts only the pages not
    matched by a more frequent tier. Searches with the same leading tiers share that work, so the
    postings of common terms are processed once instead of once per search. Only the metadata is
    read from the pages.
    """
    query_terms = search_terms(searches).select("search", "term")
    postings = index.postings_of(query_terms).select("term", "url_id").distinct()
    postings = materialize(
        lookup_join(postings, with_language(pages).select("url_id", "lang"), "url_id")
    )

    preceding_window = Window.partitionBy("search").orderBy(F.desc("magnitude"))
    preceding_window = preceding_window.rowsBetween(Window.unboundedPreceding, -1)
    tiers = materialize(
        lookup_join(query_terms, postings.groupBy("term").count(), "term")
        .groupBy("search", F.floor(F.log2("count")).alias("magnitude"))
        .agg(F.sort_array(F.collect_list("term")).alias("terms"))
        .withColumn(
            "commoner", F.flatten(F.collect_list("terms").over(preceding_window))
        )
        .withColumn("tier", fingerprint("terms", "commoner"))
    )
    tier_terms = tiers.selectExpr(
        "tier", "commoner", "explode(terms) AS term"
    ).distinct()
    probes = many_to_many_join(postings, tier_terms, "term").withColumn(
        "term", F.explode_outer("commoner")
    )
    already_counted = postings.selectExpr("term", "url_id", "true AS counted")
    tier_counts = (
        lookup_join(probes, already_counted, ["term", "url_id"], "left")
        .groupBy("tier", "lang", "url_id")
        .agg(F.max("counted").alias("counted"))
        .filter("counted IS NULL")
        .groupBy("tier", "lang")
        .count()
    )
    return (
        lookup_join(tiers, tier_counts, "tier")
        .groupBy("search", "lang")
        .agg(F.sum("count").alias("pages"))
    )


def suggest_spellings(index: SearchIndex, queries: DataFrame) -> DataFrame:
    """Suggest an indexed term at edit distance 1 for each query ``term`` missing from the index.

    The ``suggestion`` is the candidate found on the most ``pages``, with ties broken by code point
    order. Terms are joined on hashed single-wildcard patterns, so they are only compared directly
    in the last step. Patterns are generated only if the other side has a term of similar length.
    """
    term_columns = ("*", "length(term) AS length", "unhex(sha2(term, 224)) AS key")
    dictionary = (
        index.terms.groupBy("term")
        .agg(F.sum("df").alias("df"))
        .selectExpr(*term_columns)
    )
    query_terms = searched_terms(queries).join(
        dictionary.select("term", "length"), "term", "left"
    )
    unknown_terms = materialize(
        query_terms.filter("length IS NULL").drop("length").selectExpr(*term_columns)
    )

    prefix = "substr(term, 1, i - 1)"
    suffix_from_i = "substr(term, i)"
    suffix_after_i = "substr(term, i + 1)"
    substitution_expr = f"{prefix} || IF(i > length, '', '*') || {suffix_after_i}"
    edit_exprs = f"{substitution_expr}, {prefix} || '*' || {suffix_from_i}, {prefix} || {suffix_after_i}"
    query_patterns = materialize(
        _build_edit_patterns(unknown_terms, dictionary, edit_exprs).drop("symbol")
    )
    index_patterns = _build_edit_patterns(dictionary, unknown_terms, substitution_expr)
    index_patterns = materialize(
        lookup_join(
            index_patterns,
            query_patterns.select("pattern").distinct(),
            "pattern",
            "semi",
        )
    )

    candidates = dictionary.join(index_patterns.select("key").distinct(), "key").select(
        "term", "df"
    )
    candidates, metrics = materialize_measured(candidates, postings=F.sum("df"))
    postings = repartition_by_row_count(
        index.postings_of(candidates), metrics["postings"], "term", "url_id"
    )
    suggestions = postings.groupBy("term").agg(
        F.count_distinct("url_id").alias("pages")
    )
    suggestions = materialize(
        suggestions.selectExpr("term AS suggestion", "pages", term_columns[-1])
    )
    # Terms that share a pattern differ only in the character at the wildcard position.
    best_per_pattern = index_patterns.join(
        suggestions.drop("suggestion"), "key"
    ).groupBy("pattern")
    best_per_pattern = best_per_pattern.agg(
        F.expr("min((-pages, symbol, key)).key AS word")
    )
    pairs = (
        lookup_join(query_patterns, best_per_pattern, "pattern")
        .select("key", "word")
        .distinct()
        .join(unknown_terms, "key")
    )
    best_suggestions = (
        lookup_join(pairs, suggestions.withColumnRenamed("key", "word"), "word")
        .filter("levenshtein(term, suggestion, 1) = 1")
        .groupBy("key")
        .agg(F.expr("min(struct(-pages, suggestion, pages)) AS best"))
    )
    return unknown_terms.join(best_suggestions, "key", "left").select(
        "term", "searches", "best.suggestion", "best.pages"
    )


def _build_edit_patterns(
    terms: DataFrame, other_terms: DataFrame, pattern_exprs: str
) -> DataFrame:
    """Generate each term's hashed ``pattern``s and ``symbol`` for ``i`` from 1 to length + 1."""
    lengths = other_terms.selectExpr(
        "explode(sequence(length - 1, length + 1)) AS length"
    ).distinct()
    return (
        lookup_join(terms, lengths, "length", "semi")
        .selectExpr("*", "explode(sequence(1, length + 1)) AS i")
        .selectExpr(
            "key", "substr(term, i, 1) AS symbol", f"array({pattern_exprs}) AS patterns"
        )
        .selectExpr(
            "key", "symbol", "explode(transform(patterns, p -> xxhash64(p))) AS pattern"
        )
    )
