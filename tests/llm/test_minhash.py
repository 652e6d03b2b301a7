import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from crawlweave.llm import minhash
from crawlweave.llm.minhash import drop_near_duplicates, near_duplicate_groups
from crawlweave.llm.queries import text_duplicates
from crawlweave.llm.signatures import PostingLists, SimilarityConfig
from tests.llm.brute_force import shingles, label_components
from tests.llm.samples import EDGE_CASE_TEXTS, make_df, random_text, read_parquet_rows


def expected_groups(rows, similarity):
    shingle_sets = [
        (doc_id, shingles(text, similarity.shingle_words)) for doc_id, text in rows
    ]
    postings = defaultdict(list)
    for row_index, (doc_id, doc_shingles) in enumerate(shingle_sets):
        for shingle in doc_shingles if doc_id is not None else ():
            postings[shingle].append(row_index)
    overlaps = Counter(
        pair for indices in postings.values() for pair in combinations(indices, 2)
    )
    components = label_components(
        (shingle_sets[a][0], shingle_sets[b][0])
        for (a, b), overlap in overlaps.items()
        if 100 * overlap
        >= similarity.percent
        * (len(shingle_sets[a][1]) + len(shingle_sets[b][1]) - overlap)
    )
    return Counter(
        (
            doc_id,
            len(doc_shingles),
            components.get(doc_id, doc_id),
            components.get(doc_id, doc_id) == doc_id,
        )
        for doc_id, doc_shingles in shingle_sets
    )


def apply_random_edits(rng, text, num_edits):
    words = text.split()
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"x{rng.randrange(10**6)}"
    return " ".join(words)


def make_edge_case_rows(seed):
    """Generate near-threshold duplicate clusters, a transitive chain, boilerplate and edge cases."""
    rng = random.Random(seed)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "ONE",
        "two words",
        "Two\x0bWORDS",
        "words two",
        "É",
        "é",
    ]
    for num_variants, word_count in [(150, 110), (40, 60), (6, 400), (2, 30_000)]:
        cluster = [random_text(rng, word_count)]
        for _ in range(num_variants):
            cluster.append(
                apply_random_edits(rng, rng.choice(cluster), rng.randrange(5))
            )
        texts += cluster
    chain_words = random_text(rng, 400).split()
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 6)]
    boilerplate = random_text(rng, 60)
    texts += [
        f"{boilerplate} {random_text(rng, rng.randrange(1, 40))}" for _ in range(80)
    ]
    rows = list(zip(rng.sample(range(-(10**12), 10**12), len(texts)), texts))
    return [
        *rows,
        *rows[20:23],
        (None, texts[20]),
        (None, texts[20]),
        (rows[30][0], texts[-1]),
    ]


@pytest.mark.parametrize(
    "similarity, block_bytes",
    [(SimilarityConfig(3, 85), 30_000), (SimilarityConfig(), 1 << 22)],
)
def test_groups_match_all_pairs_comparison(spark, similarity, block_bytes):
    rows = make_edge_case_rows(similarity.percent)
    groups_df = near_duplicate_groups(
        make_df(spark, rows), similarity, block_bytes
    ).drop("text_hash")
    assert Counter(groups_df.collect()) == expected_groups(rows, similarity)


def test_corpus_groups_match_all_pairs_comparison(spark, corpus_dir):
    rows = [
        (row["doc_id"], row["text"])
        for row in read_parquet_rows(corpus_dir, "documents")
    ]
    actual = Counter(text_duplicates(spark, corpus_dir).collect())
    assert actual == expected_groups(rows, SimilarityConfig(3, 85))


def test_prefix_and_skip_merging_find_exactly_the_pairs_meeting_match_threshold():
    rng = random.Random(2)
    similarity = SimilarityConfig(3, 85)
    base_text = random_text(rng, 100)
    shingle_sets = similarity.shingle_sets(
        pa.array([apply_random_edits(rng, base_text, i % 7) for i in range(200)])
    )
    signatures = similarity.signatures(shingle_sets)
    postings = PostingLists(signatures, similarity)
    for probe in range(1, len(shingle_sets)):
        collisions = postings.merge_prefix(probe)
        candidates = np.flatnonzero(collisions >= similarity.prefix_matches)
        match_counts = (signatures[:probe] == signatures[probe]).sum(axis=1)
        actual = postings.skip_rest(probe, candidates, collisions[candidates])
        assert (
            sorted(actual)
            == np.flatnonzero(match_counts >= similarity.min_matches).tolist()
        )


def test_signature_match_counts_fit_binomial_model_used_for_miss_probability():
    similarity = SimilarityConfig(1, 80)
    words = np.char.add("w", np.arange(200_000).astype(str)).reshape(2000, 100)
    left, right = (
        similarity.signatures(
            similarity.shingle_sets(pa.array(map(" ".join, word_slice)))
        )
        for word_slice in (words[:, :90], words[:, 10:])
    )
    match_counts = (left == right).sum(axis=1)
    assert match_counts.mean() == pytest.approx(128 * 0.8, rel=0.01)
    assert match_counts.var() < 1.1 * 128 * 0.8 * 0.2
    assert match_counts.min() >= similarity.min_matches


def test_large_duplicate_cluster_needs_about_one_small_verification_group_per_text(
    spark, monkeypatch
):
    group_sizes = []
    original_confirmed_links = minhash._confirmed_links

    def record_group_sizes(candidates_df, *args):
        group_sizes.extend(
            row[1] for row in candidates_df.groupBy("meeting").count().collect()
        )
        return original_confirmed_links(candidates_df, *args)

    monkeypatch.setattr(minhash, "_confirmed_links", record_group_sizes)
    rng = random.Random(4)
    base_text = random_text(rng, 150)
    rows = [(doc_id, apply_random_edits(rng, base_text, 1)) for doc_id in range(3000)]
    groups_df = near_duplicate_groups(make_df(spark, rows), block_bytes=150_000)
    assert {row.component_id for row in groups_df.collect()} == {0}
    assert max(group_sizes) < 100 and sum(group_sizes) < 1.1 * len(rows)


def test_keeps_one_row_per_group_and_preserves_columns(spark):
    words = random_text(random.Random(6), 24).split()
    # Sharing 16 of 20 shingles is exactly at the threshold; 15 of 20 is below it.
    full_text = " ".join(words)
    at_threshold = " ".join(words[:20])
    below_threshold = " ".join(words[5:])
    retained_rows = [
        (1, full_text),
        (3, below_threshold),
        (4, None),
        (5, ""),
        (6, ""),
        (None, full_text),
        (None, full_text),
    ]
    rows = [
        (*row, "own", "own", 7)
        for row in [*retained_rows, (1, full_text), (2, at_threshold), (4, None)]
    ]
    documents_df = make_df(
        spark, rows, "doc_id long, text string, kept string, row string, count int"
    )
    deduplicated_df = drop_near_duplicates(documents_df)
    assert deduplicated_df.columns == documents_df.columns
    assert Counter(deduplicated_df.collect()) == Counter(rows[: len(retained_rows)])


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(make_df(spark, [])).collect() == []
