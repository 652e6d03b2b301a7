import random

import numpy as np

from crawlweave.llm.impact_search import ShardSearcher, build_impact_index, search_top_k
from crawlweave.plans.frames import union_all
from tests.llm.samples import make_df

VECTORS_SCHEMA = "vec_id long, vector array<long>"


def brute_force_top_k(rows, queries, k):
    def deduplicate_valid(pairs):
        non_null_pairs = [
            (key, v) for key, v in pairs if None not in (key, v) and None not in v
        ]
        return dict(sorted(non_null_pairs, reverse=True)).items()

    def clamped_dot(left, right):
        return max(min(sum(x * y for x, y in zip(left, right)), 2**63 - 1), -(2**63))

    for query_id, query in deduplicate_valid(queries):
        scored = sorted(
            (-clamped_dot(query, v), key)
            for key, v in deduplicate_valid(rows)
            if key != query_id
        )
        yield from (
            (query_id, rank, key, -s) for rank, (s, key) in enumerate(scored[:k], 1)
        )


def test_results_match_brute_force_on_ties_and_edge_case_vectors(spark):
    rng = random.Random(1)
    vectors = [
        [rng.randint(-bound, bound) for _ in range(12)] for bound in [1, 40, 5000] * 200
    ]
    vectors += [vectors[1]] * 300 + [
        [-abs(x) for x in vector] for vector in vectors[:60]
    ]
    vectors += [
        None,
        [],
        [0] * 12,
        [1, None],
        [7],
        [3] * 30,
        [0] * 12 + [2**62, -(2**63)],
    ] * 2
    rows = list(zip(rng.sample(range(-5000, 5000), len(vectors)), vectors))
    rows += [rows[0], (rows[1][0], [-99] * 12), (None, [9] * 12)]
    queries = rows[::9] + rows[-20:] + [(10**6, [1] * 12)]
    vectors_df = make_df(
        spark,
        [(*row, -1, -1) for row in rows],
        f"{VECTORS_SCHEMA}, slot int, score int",
    )
    hits_df = search_top_k(
        build_impact_index(vectors_df, 200),
        make_df(spark, queries, VECTORS_SCHEMA),
        5,
        50,
    )
    assert sorted(hits_df.collect()) == sorted(brute_force_top_k(rows, queries, 5))


def test_returns_all_rows_when_fewer_than_k(spark):
    rows = [(1, [2]), (2, [-3]), (3, [0])]
    vectors_df = make_df(spark, rows, VECTORS_SCHEMA)
    hits_df = search_top_k(build_impact_index(vectors_df), vectors_df, 5)
    assert sorted(hits_df.collect()) == sorted(brute_force_top_k(rows, rows, 5))


def test_empty_index_returns_no_hits(spark):
    index = build_impact_index(make_df(spark, [], VECTORS_SCHEMA))
    assert (
        search_top_k(index, make_df(spark, [(1, [1])], VECTORS_SCHEMA), 5).collect()
        == []
    )


def test_search_terminates_early_with_exact_results_on_skewed_impacts(spark):
    matrix = (np.random.default_rng(2).pareto(1.5, (4000, 16)) * 10 + 1).astype(int)
    rows = list(enumerate(matrix.tolist()))
    index = build_impact_index(make_df(spark, rows, VECTORS_SCHEMA))
    searcher = ShardSearcher(union_all([index.rows, index.segments]).toArrow())
    for query in rows[:20]:
        expected = [hit[2:] for hit in brute_force_top_k(rows, [query], 5)]
        assert searcher.top_k(query[0], np.array(query[1]), 5) == expected
    assert searcher.postings_read < 0.6 * 20 * matrix.size
    assert searcher.rows_rescored < 0.05 * 20 * len(rows)
