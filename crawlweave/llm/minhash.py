"""Near-duplicate detection using an inverted-index join on MinHash signature coordinates.

Every distinct shingle set is indexed under each coordinate-value pair of its signature, called a
token here. Two sets that reach the match threshold must collide several times within their
prefixes (their rarest tokens), so boilerplate shared by many texts adds no cost.

A posting list may still hold a third of the corpus and is never expanded into pairs. Instead:

1. Each candidate is assigned an anchor: the set with the highest total token frequency in its
   prefix posting lists. Sets with the same anchor are joined in blocks of bounded size, and the
   anchor is replicated to each block.
2. Posting lists that still span several components are resolved by cross-block comparisons. Two
   blocks of the same component are never compared, so a group of duplicates takes linear time.

Within a task, collisions are counted by prefix and skip merging, and pairs above the threshold
are verified against their full shingle sets.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from crawlweave.llm.clusters import connected_components
from crawlweave.llm.rows import broadcast_if_small, unpack_rows
from crawlweave.llm.signatures import SimilarityConfig, spanning_links
from crawlweave.llm.words import extend_hashes
from crawlweave.llm.workers import make_arrow_udf, to_list_array, iter_slices
from crawlweave.plans.frames import union_all
from crawlweave.plans.lineage import (
    materialize,
    materialize_measured,
    new_scratch_path,
    scratch_scope,
    write_table,
)
from crawlweave.plans.skew import lookup_join

# Target block size, counting each text's bytes plus a fixed overhead for its signature.
BLOCK_BYTES = 4 << 20
_SIGNATURE_BYTES = 2048


def near_duplicate_groups(
    documents: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return ``doc_id``, ``text_hash``, ``n_shingles``, ``component_id`` and ``kept`` per document.

    ``component_id`` is the smallest id in the connected component, and that document is kept. There
    are no false positive links; see ``SimilarityConfig`` for the false negative rate. Only
    ``doc_id`` and ``text`` are read. Null texts and texts without words are never linked. Rows that
    share an id form one node with the links of all their texts, and are distinguished by
    ``text_hash``. A row with a null id is never linked, has a null component and is kept.
    """
    spark = documents.sparkSession
    texts = documents.selectExpr(
        "bigint(doc_id) AS doc_id", "xxhash64(text) AS text_hash", "text"
    )
    result_path = new_scratch_path(spark, "groups")
    with scratch_scope(spark):
        sketches = materialize(_sketch_texts(texts, similarity))
        valid_sketches = sketches.filter("doc_id IS NOT NULL AND n_shingles > 0")
        sets = materialize(
            valid_sketches.groupBy("digest")
            .agg(F.expr("min(struct(doc_id, text_hash, couples)) AS first"))
            .selectExpr("digest", "first.*", "monotonically_increasing_id() AS key")
        )
        exact_links = lookup_join(
            valid_sketches.selectExpr("digest", "doc_id AS source"),
            sets.selectExpr("digest", "doc_id AS destination"),
            "digest",
        ).drop("digest")

        candidates = _find_candidate_sets(texts, sets, similarity)
        assignments = _assign_blocks(
            _assign_anchors(candidates, similarity), block_bytes
        )
        intra_links = materialize(
            _confirmed_links(
                _intra_block_comparisons(assignments), candidates, similarity
            )
        )
        comparisons = _cross_block_comparisons(
            assignments, connected_components(intra_links), similarity, block_bytes
        )
        cross_links = _confirmed_links(comparisons, candidates, similarity)

        components = connected_components(
            union_all([exact_links, intra_links, cross_links])
        )
        groups = lookup_join(
            sketches, components.withColumnRenamed("id", "doc_id"), "doc_id", "left"
        )
        return write_table(
            groups.selectExpr(
                "doc_id",
                "text_hash",
                "n_shingles",
                "coalesce(component_id, doc_id) AS component_id",
                "coalesce(component_id = doc_id, true) AS kept",
            ),
            result_path,
        )


def drop_near_duplicates(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one row per group from ``near_duplicate_groups``, with its columns unchanged.

    Rows that share a kept id are deduplicated to one. All rows with a null id are kept.
    """
    id_counts = (
        near_duplicate_groups(documents, similarity)
        .filter("doc_id IS NOT NULL")
        .groupBy("doc_id", "kept")
        .count()
    )
    duplicate_ids, metrics = materialize_measured(
        id_counts.filter("NOT kept OR count > 1"), ids=F.count("*")
    )
    rows = documents.select("doc_id", F.struct("*").alias("row"))
    unaffected = lookup_join(
        rows, broadcast_if_small(duplicate_ids, metrics["ids"]), "doc_id", "anti"
    )
    repeated = lookup_join(
        rows,
        broadcast_if_small(duplicate_ids.filter("kept"), metrics["ids"]),
        "doc_id",
        "semi",
    )
    deduplicated = repeated.groupBy("doc_id").agg(
        F.expr("min_by(row, to_json(row)) AS row")
    )
    return unpack_rows(unaffected.unionByName(deduplicated))


def _sketch_texts(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Compute each text's shingle count, shingle set ``digest`` and token pair hashes (``couples``)."""

    def sketch_batch(batch: pa.Array) -> pa.Array:
        sets = similarity.shingle_sets(batch)
        tokens = similarity.signatures(sets).view(np.uint64)
        columns = {
            "n_shingles": pa.array(map(len, sets), pa.int64()),
            "digest": pa.array(map(xxh3_128_digest, sets), pa.binary()),
            "couples": to_list_array(
                extend_hashes(tokens[:, :-1:2], tokens[:, 1::2]).view(np.int64)
            ),
        }
        return pa.record_batch(columns).to_struct_array()

    result_type = "n_shingles long, digest binary, couples array<long>"
    sketch_col = make_arrow_udf(texts.sparkSession, sketch_batch, result_type)("text")
    return texts.withColumn("sketch", sketch_col).select(
        "doc_id", "text_hash", "sketch.*"
    )


def _find_candidate_sets(
    texts: DataFrame, sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return one ``text`` and the ``signature`` for each set that could reach the match threshold.

    A token pair unique to one set is a mismatch against every other set. Pairs are used because in
    a large corpus most single tokens collide by chance, but few pairs do.
    """
    pruned_keys = (
        sets.select("key", F.explode("couples").alias("couple"))
        .groupBy("couple")
        .agg(F.min("key").alias("key"), F.count("*").alias("holders"))
        .filter("holders = 1")
        .groupBy("key")
        .count()
        .filter(f"count > {similarity.max_mismatches}")
    )
    candidates, metrics = materialize_measured(
        sets.select("key", "doc_id", "text_hash").join(pruned_keys, "key", "anti"),
        sets=F.count("*"),
    )

    def compute_signatures(batch: pa.Array) -> pa.Array:
        return to_list_array(similarity.signatures(similarity.shingle_sets(batch)))

    return materialize(
        lookup_join(
            texts,
            broadcast_if_small(candidates, metrics["sets"]),
            ["doc_id", "text_hash"],
        )
        .select("key", "doc_id", "text")
        .distinct()
        .withColumn("bytes", F.octet_length("text").cast("long") + _SIGNATURE_BYTES)
        .withColumn(
            "signature",
            make_arrow_udf(texts.sparkSession, compute_signatures, "array<long>")(
                "text"
            ),
        )
    )


def _assign_anchors(suspects: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return the sets with enough shared tokens in their ``prefix``, each with its ``anchor`` key.

    The anchor is used as the provisional ``component`` until links are computed.
    """
    postings = suspects.select("key", F.explode("signature").alias("token"))
    shared_tokens = postings.groupBy("token").count().filter("count > 1")
    # A set's unshared tokens are its rarest, so they fill the first positions of its prefix.
    prefix_length_sql = (
        f"{similarity.prefix_length} - ({similarity.coordinates} - size(lists))"
    )
    candidates = materialize(
        lookup_join(postings, shared_tokens, "token")
        .groupBy("key")
        .agg(
            F.expr("collect_list((count, token)) AS lists"),
            F.expr("sum(count) AS typicality"),
        )
        .filter(f"size(lists) >= {similarity.min_matches}")
        .selectExpr(
            "key",
            "typicality",
            f"slice(sort_array(lists).token, 1, {prefix_length_sql}) AS prefix",
        )
        .join(suspects.select("key", "doc_id", "bytes"), "key")
    )
    prefix_postings = candidates.select(
        "key", "typicality", F.explode("prefix").alias("token")
    )
    token_anchors = prefix_postings.groupBy("token").agg(
        F.expr("max((typicality, key)) AS leader")
    )
    anchor_col = F.expr("max(leader).key AS anchor")
    anchors = (
        lookup_join(prefix_postings, token_anchors, "token")
        .groupBy("key")
        .agg(anchor_col)
    )
    return candidates.join(anchors, "key").selectExpr(
        "* EXCEPT (typicality)", "anchor component"
    )


def _assign_blocks(sets: DataFrame, block_bytes: int) -> DataFrame:
    """Assign a ``block`` by hash-partitioning each anchor's sets into about ``block_bytes`` each.

    Sets outside the anchor's largest ``component`` are flagged ``stray`` and get separate blocks.
    """
    sets = materialize(sets)
    anchor_sizes = (
        sets.groupBy("anchor", "component")
        .agg(F.sum("bytes").alias("size"))
        .groupBy("anchor")
        .agg(F.expr("max((size, component)) AS largest"), F.sum("size").alias("total"))
    )
    n_blocks_sql = (
        f"ceil(if(stray, total - largest.size, largest.size) / {block_bytes})"
    )
    return materialize(
        lookup_join(sets, anchor_sizes, "anchor")
        .withColumn("stray", F.expr("component != largest.component"))
        .withColumn(
            "block",
            F.expr(f"xxhash64(anchor, stray, pmod(xxhash64(key), {n_blocks_sql}))"),
        )
        .drop("largest", "total")
    )


def _intra_block_comparisons(assignments: DataFrame) -> DataFrame:
    """Build one comparison group (``meeting``) per block, containing its sets and their anchor."""
    return (
        assignments.selectExpr("block AS meeting", "explode(array(key, anchor)) AS key")
        .distinct()
        .selectExpr("meeting", "key", "key AS component", "key AS lot")
    )


def _cross_block_comparisons(
    assignments: DataFrame,
    components: DataFrame,
    similarity: SimilarityConfig,
    block_bytes: int,
) -> DataFrame:
    """Build comparison groups for all prefix-colliding pairs not yet compared or connected."""
    labelled = lookup_join(
        assignments, components.withColumnRenamed("id", "doc_id"), "doc_id", "left"
    )
    updates = {
        "component": F.coalesce("component_id", "doc_id"),
        "first_block": F.col("block"),
    }
    members = _assign_blocks(
        labelled.withColumns(updates).drop("component_id"), block_bytes
    )
    threshold_sql = f">= {similarity.prefix_matches}"
    pair_sides = (
        _find_colliding_blocks(members)
        .filter(f"size(tokens) {threshold_sql}")
        .selectExpr(
            "low",
            "high",
            "tokens",
            "explode(array_distinct(array(low, high))) AS block",
        )
    )
    return (
        lookup_join(pair_sides, members, "block")
        .filter(f"size(array_intersect(tokens, prefix)) {threshold_sql}")
        .selectExpr(
            "xxhash64(low, high) AS meeting",
            "key",
            "component",
            "if(low = high, first_block, block) AS lot",
        )
    )


def _find_colliding_blocks(members: DataFrame) -> DataFrame:
    """For each block pair, collect the ``tokens`` shared by sets not yet connected or compared.

    Within each posting list, only blocks outside its most frequent component probe for matches.
    """
    postings = materialize(
        members.withColumn("token", F.explode("prefix"))
        .groupBy("token", "block", F.expr("if(stray, NULL, component) AS component"))
        .agg(
            F.expr(
                "if(min(first_block) = max(first_block), min(first_block), NULL) AS met_in"
            )
        )
    )
    top_components = postings.groupBy("token").agg(
        F.mode("component", deterministic=True).alias("largest")
    )
    probes = lookup_join(postings, top_components, "token").filter(
        "(component = largest) IS NOT TRUE"
    )
    partners = postings.selectExpr(
        "token", "struct(block, component, met_in) AS partner"
    )
    pair_keys = (
        "least(block, partner.block) AS low",
        "greatest(block, partner.block) AS high",
    )
    return (
        lookup_join(partners, probes, "token")
        .filter(
            "(component = partner.component OR met_in = partner.met_in) IS NOT TRUE"
        )
        .groupBy(*map(F.expr, pair_keys))
        .agg(F.collect_set("token").alias("tokens"))
    )


def _confirmed_links(
    meetings: DataFrame, suspects: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Run the inverted-index join within each comparison group and return the verified links."""

    def join_sets(group: pa.Table) -> pa.Table:
        texts = group["text"].combine_chunks()
        sets = [
            shingles
            for batch in iter_slices(texts)
            for shingles in similarity.shingle_sets(batch)
        ]
        ids, components, subgroups = (
            group[n].to_numpy() for n in ("doc_id", "component", "lot")
        )
        links = np.array(
            list(spanning_links(sets, components, subgroups, similarity)), np.int64
        )
        return pa.table(list(ids[links.reshape(-1, 2).T]), ["source", "destination"])

    return (
        lookup_join(meetings, suspects.select("key", "doc_id", "text"), "key")
        .groupBy("meeting")
        .applyInArrow(join_sets, "source long, destination long")
    )
