"""Find related pages by co-citation (shared inbound sources). Exact for any source out-degree.

Enumerating the page pairs of each source is linear only while sources are small. A sitemap with a
million links yields half a trillion pairs, yet contributes equally to all of them. Pages are
therefore grouped by *signature* (the ``kind`` column), the set of large sources that link to them,
and shared large sources are counted per pair of signatures:

* Page pairs that share a small source are enumerated from it, and the number of large sources
  shared by their signatures is added to their count.
* All other page pairs from two signatures have the same shared count, so the best partners within a
  signature are those with the fewest sources. Only these are scored; no others can be in the top k.
* Most signatures are *narrow*: they have few large sources, stored as an array. A cheap first pass
  finds a lower bound on their top-k similarity, so prefix filtering only has to probe their
  smallest sources, and each task emits only the top few partners for each.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crawlweave.plans.frames import union_all
from crawlweave.plans.lineage import materialize
from crawlweave.plans.ordering import top_k_per_group
from crawlweave.plans.skew import lookup_join, many_to_many_join

# A source with more links than this is large.
SMALL_SOURCE_LINKS = 128
# A signature with more large sources than this is wide.
NARROW_KIND_SOURCES = 64
# Two pages are related if they share at least this many sources.
MIN_SHARED_SOURCES = 2


def related_pages(edges: DataFrame, k: int = 5) -> DataFrame:
    """Find the top ``k`` partners of each destination ``id`` by Jaccard ``similarity``.

    Returns ``id``, ``position``, ``partner``, ``shared`` and ``similarity``. Ties are broken by
    ``partner``.

    Args:
        edges: Distinct edges without self-loops.
        k: The maximum number of partners per page.
    """
    citations = materialize(edges.selectExpr("source", "destination AS id"))
    out_degrees = citations.groupBy("source").agg(F.count("*").alias("size"))
    large_sources = out_degrees.filter(f"size > {SMALL_SOURCE_LINKS}")
    citations = lookup_join(citations, large_sources, "source", "left")
    pages = materialize(_build_page_signatures(citations))

    representatives = pages.dropna(subset="kind").groupBy("kind", "largest", "wide")
    representatives = representatives.agg(F.min("id").alias("id"))
    signature_sources = materialize(
        lookup_join(citations.filter("size IS NOT NULL"), representatives, "id").drop(
            "id"
        )
    )
    signature_pairs = materialize(_find_wide_signature_pairs(signature_sources))
    sorted_sources = F.expr("sort_array(collect_list((size, source))).source AS large")
    narrow_signatures = materialize(
        signature_sources.filter("NOT wide").groupBy("kind").agg(sorted_sources)
    )

    pages = pages.drop("wide")
    candidates = union_all(
        [
            _find_small_source_candidates(
                citations, pages, signature_sources, signature_pairs, narrow_signatures
            ),
            _find_wide_signature_candidates(
                pages, signature_sources, signature_pairs, k
            ),
            _find_narrow_signature_candidates(
                lookup_join(pages.drop("largest"), narrow_signatures, "kind"), k
            ),
        ]
    )
    # Deduplicate with max: if a pair is found twice, only the small-source row has the full count.
    scored = (
        candidates.groupBy("id", "partner", "sources", "partner_sources")
        .agg(F.max("shared").alias("shared"))
        .withColumn(
            "similarity", F.expr("shared / (sources + partner_sources - shared)")
        )
    )
    top_partners = top_k_per_group(scored, ["id"], [F.desc("similarity"), "partner"], k)
    return top_partners.select("id", "position", "partner", "shared", "similarity")


def _build_page_signatures(citations: DataFrame) -> DataFrame:
    """Return the in-degree (``sources``), signature (``kind``) and ``largest`` source of each page.

    The signature is a 128-bit fingerprint of the set of large sources, or null if there are none.
    Pages with too few sources to have a partner are dropped.
    """
    hash_exprs = [
        f"bit_xor(IF(size IS NULL, NULL, xxhash64({seed}, source)))" for seed in (1, 2)
    ]
    return (
        citations.groupBy("id")
        .agg(
            F.count("*").alias("sources"),
            F.expr(f"hex({hash_exprs[0]}) || ':' || hex({hash_exprs[1]}) AS kind"),
            F.expr("max(IF(size IS NULL, NULL, struct(size, source))) AS largest"),
            F.expr(f"count(size) > {NARROW_KIND_SOURCES} AS wide"),
        )
        .filter(f"sources >= {MIN_SHARED_SOURCES}")
    )


def _prefix_partner_columns(rows: DataFrame, *exclude: str) -> DataFrame:
    renames = {name: f"partner_{name}" for name in rows.columns if name not in exclude}
    return rows.withColumnsRenamed(renames).withColumnRenamed("partner_id", "partner")


def _find_wide_signature_pairs(signature_sources: DataFrame) -> DataFrame:
    """Count ``shared`` sources for each ordered signature pair with at least one wide side.

    Each side's largest source is excluded, so the very largest sources are never expanded into
    pairs. No qualifying pair is missed, because the smaller of two shared sources always remains.
    """
    members = signature_sources.filter("source != largest.source").drop("size")
    return (
        many_to_many_join(
            members.filter("wide"), _prefix_partner_columns(members, "source"), "source"
        )
        .groupBy("kind", "largest", "partner_kind", "partner_largest", "partner_wide")
        .agg(F.count("*").alias("shared"))
        .selectExpr(
            """stack(2, kind, largest, partner_kind, partner_largest, false,
                partner_kind, partner_largest, kind, largest, partner_wide)
            AS (kind, largest, partner_kind, partner_largest, repeated)""",
            "shared",
        )
        .filter("NOT repeated")
        .drop("repeated")
    )


def _finalize_shared_counts(
    pairs: DataFrame, signature_sources: DataFrame
) -> DataFrame:
    """Add any shared largest source to ``shared`` and drop pairs below ``MIN_SHARED_SOURCES``.

    Only the smaller of the two sides' largest sources can be shared, so one lookup is enough.
    """
    lookup_key = """
        IF(largest <= partner_largest,
           struct(partner_kind AS kind, largest.source AS source),
           struct(kind AS kind, partner_largest.source AS source))"""
    memberships = signature_sources.selectExpr(
        "struct(kind, source) AS question", "1 AS holds"
    )
    joined = lookup_join(
        pairs.withColumn("question", F.expr(lookup_key)),
        memberships,
        "question",
        "left",
    )
    totals = joined.withColumn("shared", F.expr("shared + coalesce(holds, 0)"))
    return totals.filter(f"shared >= {MIN_SHARED_SOURCES}")


def _find_small_source_candidates(
    citations: DataFrame,
    pages: DataFrame,
    signature_sources: DataFrame,
    signature_pairs: DataFrame,
    narrow_signatures: DataFrame,
) -> DataFrame:
    outlinks = (
        citations.filter("size IS NULL")
        .groupBy("source")
        .agg(F.collect_list("id").alias("ids"))
    )
    pairs = (
        outlinks.selectExpr("ids", "explode(ids) AS id")
        .selectExpr("id", "explode(ids) AS partner")
        .filter("id < partner")
        .groupBy("id", "partner")
        .agg(F.count("*").alias("shared_small"))
    )
    pairs = lookup_join(
        lookup_join(pairs, pages, "id"), _prefix_partner_columns(pages), "partner"
    ).filter(
        f"shared_small >= {MIN_SHARED_SOURCES} OR (kind IS NOT NULL AND partner_kind IS NOT NULL)"
    )
    join_keys = ["kind", "partner_kind"]
    pairs = lookup_join(
        pairs, signature_pairs.select(*join_keys, "shared"), join_keys, "left"
    )
    non_largest = narrow_signatures.selectExpr(
        "kind", "slice(large, 1, size(large) - 1) AS lesser"
    )
    pairs = lookup_join(
        lookup_join(pairs, non_largest, "kind", "left"),
        _prefix_partner_columns(non_largest),
        join_keys[1],
        "left",
    )
    overlap_expr = "array_size(array_intersect(lesser, partner_lesser))"
    pairs = pairs.withColumn(
        "shared", F.expr(f"shared_small + coalesce(shared, {overlap_expr}, 0)")
    )
    return _finalize_shared_counts(pairs, signature_sources).selectExpr(
        """stack(2, id, partner, sources, partner_sources, partner, id, partner_sources, sources)
           AS (id, partner, sources, partner_sources)""",
        "shared",
    )


def _find_wide_signature_candidates(
    pages: DataFrame, signature_sources: DataFrame, signature_pairs: DataFrame, k: int
) -> DataFrame:
    """Pair each page with its signature's top partners, taking ``k + 1`` to allow for a self-match."""
    pages = pages.dropna(subset="kind").drop("largest")
    least_cited = top_k_per_group(pages, ["kind"], ["sources", "id"], k + 1).drop(
        "position"
    )
    partners = lookup_join(
        _finalize_shared_counts(signature_pairs, signature_sources),
        _prefix_partner_columns(least_cited),
        "partner_kind",
    )
    partners = top_k_per_group(
        partners, ["kind", "shared"], ["partner_sources", "partner"], k + 1
    )
    candidates = lookup_join(
        pages, partners.select("kind", "partner", "partner_sources", "shared"), "kind"
    )
    return candidates.filter("id != partner").drop("kind")


def _find_narrow_signature_candidates(pages: DataFrame, k: int) -> DataFrame:
    """Pair each page with its top ``k + 1`` partners, counting only shared ``large`` sources.

    Pages with the same signature and in-degree form a ``profile``, which is searched only once.
    """
    pages = pages.filter(f"size(large) >= {MIN_SHARED_SOURCES}")
    profiles = materialize(
        pages.groupBy("kind", "sources", "large").agg(F.expr("min(id) profile"))
    )
    least_cited = top_k_per_group(pages, ["kind"], ["sources", "id"], k + 1)
    inverted_index = materialize(
        _prefix_partner_columns(
            _explode_prefix_sources(
                least_cited["id", "sources", "large"], MIN_SHARED_SOURCES
            ),
            "source",
        )
    )

    def select_top_partners(pairs: DataFrame) -> DataFrame:
        def jaccard_expr(shared: str) -> str:
            return f"{shared} / (sources + partner_sources - {shared})"

        # Count a pair only at its smallest shared source; all other shared sources sort after it.
        scored = (
            pairs.filter(f"{jaccard_expr('least(onward, partner_onward)')} >= floor")
            .withColumn("common", F.array_intersect("large", "partner_large"))
            .filter(f"get(common, 0) = source AND size(common) >= {MIN_SHARED_SOURCES}")
            .withColumn("shared", F.size("common").cast("bigint"))
            .withColumn("similarity", F.expr(jaccard_expr("shared")))
            .filter("similarity >= floor")
            .select("profile", "partner", "partner_sources", "shared", "similarity")
        )
        return top_k_per_group(
            scored, ["profile"], [F.desc("similarity"), "partner"], k + 1
        )

    sample = top_k_per_group(
        inverted_index, ["source"], ["partner_sources", "partner"], SMALL_SOURCE_LINKS
    )
    initial_probes = profiles.selectExpr(
        "*", "large[0] AS source", "size(large) AS onward", "0 AS floor"
    )
    lower_bounds = select_top_partners(
        lookup_join(initial_probes, sample, "source")
    ).filter(f"position = {k + 1}")
    probes = profiles.join(
        lower_bounds.selectExpr("profile", "similarity AS floor"), "profile", "left"
    )
    min_shared = f"greatest({MIN_SHARED_SOURCES}, int(ceil(floor * sources - 1e-9)))"
    probes = materialize(
        _explode_prefix_sources(probes.drop("kind").fillna({"floor": 0}), min_shared)
    )
    matches = select_top_partners(
        many_to_many_join(probes, inverted_index, "source")
    ).join(profiles.drop("large"), "profile")
    candidates = lookup_join(pages, matches, ["kind", "sources"]).filter(
        "id != partner"
    )
    return candidates.select("id", "partner", "sources", "partner_sources", "shared")


def _explode_prefix_sources(rows: DataFrame, min_shared: int | str) -> DataFrame:
    """Emit one row per ``source`` that could be the smallest of ``min_shared`` shared sources.

    ``onward`` is the length of the suffix of ``large`` that starts at that source.
    """
    exploded = rows.selectExpr("*", "posexplode(large) AS (place, source)")
    with_suffix_length = exploded.withColumn(
        "onward", F.expr("size(large) - place")
    ).drop("place")
    return with_suffix_length.filter(f"onward >= {min_shared}")
