"""Tests for graph algorithms on topologies common in large crawls: hubs, sitemaps, long chains."""

import random
import re
from itertools import pairwise, permutations

import pytest

from crawlweave import CrawlState
from crawlweave.operators.graph import (
    cocitation,
    communities,
    components,
    shortcuts,
    traversal,
)
from crawlweave.operators.graph import pagerank as pagerank_module
from crawlweave.operators.graph.pagerank import (
    RankSettings,
    pagerank,
    find_rank_dropouts,
)
from crawlweave.plans import propagation
from crawlweave.queries import links, ranks
from tests.brute_force import graph
from tests.brute_force import ranks as plain_ranks
from tests.comparison import assert_same_rows, get_physical_plan

THIRD = 1 / 3


def make_edges_df(spark, edges):
    return spark.createDataFrame(list(edges), "source bigint, destination bigint")


def make_crawl_state(spark, url_count, edges):
    urls_df = spark.range(1, url_count + 1).selectExpr(
        "id", "bigint(NULL) AS canonical_url_id"
    )
    links_df = make_edges_df(spark, edges).toDF("source_url_id", "destination_url_id")
    return CrawlState.of(spark, urls=urls_df, links=links_df)


@pytest.mark.parametrize(
    "url_count, edges, settings, iterations, delta, expected",
    [
        pytest.param(
            3,
            [(1, 2), (2, 3)],
            {},
            1,
            0,
            {2: THIRD, 3: THIRD},
            id="a chain stops early",
        ),
        pytest.param(
            3, [(1, 3), (2, 3)], {}, 2, None, {}, id="without a cycle all drop out"
        ),
        pytest.param(2, [(1, 1)], {}, 1, 0, {1: 0.5}, id="a self-loop keeps its URL"),
        pytest.param(
            2, [], {"max_iterations": 0}, 0, 1, {1: 0.5, 2: 0.5}, id="no steps allowed"
        ),
        pytest.param(
            2, [], {"epsilon": 1.5}, 0, 1, {1: 0.5, 2: 0.5}, id="no steps needed"
        ),
        pytest.param(0, [], {}, 0, 1, {}, id="no URLs"),
        pytest.param(
            5,
            [(1, 2), (2, 3), (3, 2), (3, 4)],
            {},
            19,
            5.97235e-5,
            {2: 0.066950442, 3: 0.086900306, 4: 0.066950442},
            id="dead ends lose mass",
        ),
    ],
)
def test_pagerank_matches_known_values(
    spark, url_count, edges, settings, iterations, delta, expected
):
    ranking = pagerank(
        make_crawl_state(spark, url_count, edges), RankSettings(**settings)
    )
    assert ranking.iterations == iterations
    assert ranking.delta == pytest.approx(delta, abs=1e-10)
    assert dict(ranking.ranks.collect()) == pytest.approx(expected, abs=1e-9)


def test_rank_dropouts_stop_at_iteration_limit(spark):
    chain_state = make_crawl_state(spark, 8, pairwise(range(1, 9)))
    assert_same_rows(
        find_rank_dropouts(chain_state, steps=4).collect(),
        [(n, n) for n in range(1, 5)],
    )


@pytest.mark.parametrize(
    "run, brute_force",
    [
        (ranks.pagerank_warm_start, plain_ranks.pagerank_warm_start),
        (ranks.host_rank, plain_ranks.host_rank),
        (ranks.hubs_and_authorities, plain_ranks.hubs_and_authorities),
        (ranks.rank_dropouts, plain_ranks.rank_dropouts),
        (links.crawl_depth, graph.crawl_depth),
        (links.strong_components, graph.strong_components),
    ],
)
def test_hub_edge_splitting_preserves_results(
    spark, awkward, monkeypatch, run, brute_force
):
    monkeypatch.setattr(propagation, "HUB_DEGREE", 2)
    assert_same_rows(run(spark, awkward.path).collect(), brute_force(awkward))


def test_supporters_propagate_through_hubs(spark, monkeypatch):
    monkeypatch.setattr(propagation, "HUB_DEGREE", 2)
    edges = [(1, 2), (2, 3), (3, 4), *((4, leaf) for leaf in range(5, 12))]
    expected = [(2, 1, 1), (3, 1, 2), *((node, 1, 3) for node in range(4, 12))]
    assert_same_rows(
        traversal.supporters(make_edges_df(spark, edges)).collect(), expected
    )


def test_pagerank_is_unaffected_by_cache_eviction(spark, monkeypatch):
    checkpoint = pagerank_module.checkpoint_measured

    def unpersist_and_checkpoint(df, **aggregates):
        for cached_rdd in spark.sparkContext._jsc.getPersistentRDDs().values():
            cached_rdd.unpersist(True)
        return checkpoint(df, **aggregates)

    state = make_crawl_state(spark, 5, [(1, 2), (2, 3), (3, 2), (3, 4)])
    settings = RankSettings(max_iterations=4)
    expected = pagerank(state, settings).ranks.collect()
    monkeypatch.setattr(
        pagerank_module, "checkpoint_measured", unpersist_and_checkpoint
    )
    assert_same_rows(pagerank(state, settings).ranks.collect(), expected)


def test_connected_components_contracts_long_chain_in_few_levels(spark, monkeypatch):
    levels = []
    materialize = components.materialize_measured

    def materialize_spy(df, **aggregates):
        levels.append(df)
        return materialize(df, **aggregates)

    monkeypatch.setattr(components, "materialize_measured", materialize_spy)
    chain_df = spark.range(1, 2000).selectExpr("id AS source", "id + 1 AS destination")
    actual_df = (
        components.connected_components(spark.range(2001), chain_df)
        .drop("id")
        .distinct()
    )
    assert_same_rows(actual_df.collect(), [(0, 1), (1, 2000)])
    assert len(levels) < 25


def test_scc_handles_highest_degree_node_outside_core(spark):
    star = [(n, 50) for n in range(51, 56)] + [(50, n) for n in range(56, 61)]
    cycles = [
        (10, 11),
        (11, 12),
        (12, 10),
        (20, 21),
        (21, 22),
        (22, 20),
        (30, 31),
        (31, 30),
    ]
    edges = star + cycles + [(60, 20), (22, 10), (12, 30), (31, 31)]
    actual_df = components.strongly_connected_components(
        spark.range(62), make_edges_df(spark, edges)
    )
    assert_same_rows(actual_df.collect(), graph.circuits(range(62), edges))


@pytest.fixture
def steps_taken(monkeypatch):
    """Record one entry per superstep, with shortcuts enabled after the first three."""
    calls, exchange = [], propagation.Graph.exchange

    def exchange_spy(*args, **kwargs):
        calls.append(args)
        return exchange(*args, **kwargs)

    monkeypatch.setattr(propagation.Graph, "exchange", exchange_spy)
    monkeypatch.setattr(shortcuts, "PATIENCE", 3)
    return calls


def test_link_depths_on_long_chains_converge_in_few_supersteps(spark, steps_taken):
    bidirectional_chain = [*pairwise(range(601)), *pairwise(range(600, -1, -1))]
    edges = bidirectional_chain + [(300, 1000), *pairwise(range(1000, 1400))]
    actual_df = traversal.compute_link_depths(
        make_edges_df(spark, edges), spark.range(0, 601, 600)
    )
    expected = [(n, min(n, 600 - n), 0 if n <= 300 else 600) for n in range(601)]
    assert_same_rows(
        actual_df.collect(), expected + [(n, n - 699, 0) for n in range(1000, 1400)]
    )
    assert len(steps_taken) < 40


def test_scc_finds_long_cycle_in_few_supersteps(spark, steps_taken):
    edges = [*pairwise(range(500)), (499, 0), (7, 500), (501, 7)]
    actual_df = components.strongly_connected_components(
        spark.range(502), make_edges_df(spark, edges)
    )
    assert_same_rows(actual_df.collect(), graph.circuits(range(502), edges))
    assert len(steps_taken) < 40


def test_follow_redirects_handles_long_chains_and_cycles(spark):
    hops = [*pairwise(range(70)), *pairwise([100, 101, 102, 103, 104, 102]), (200, 200)]
    rows = [
        {
            "source_url_id": src,
            "destination_url_id": dst,
            "redirect_type": 302 if src == 30 else 308,
        }
        for src, dst in hops
    ]
    actual_df = traversal.follow_redirects(spark.createDataFrame(rows))
    assert_same_rows(
        actual_df.collect(), graph.follow_redirect_chains({"crawl_redirects": rows})
    )


@pytest.mark.parametrize(
    "small_source_links, narrow_sources", [(2, 5), (9, 3), (9, 64)]
)
def test_related_pages_are_exact_with_high_degree_sources(
    spark, monkeypatch, small_source_links, narrow_sources
):
    monkeypatch.setattr(cocitation, "NARROW_KIND_SOURCES", narrow_sources)
    monkeypatch.setattr(cocitation, "SMALL_SOURCE_LINKS", small_source_links)
    rng = random.Random(small_source_links)
    degrees = [80, 80, 70, 40, 20, 20, 12] + [rng.randint(1, 6) for _ in range(50)]
    edges = [
        (-n, page)
        for n, degree in enumerate(degrees, 1)
        for page in rng.sample(range(90), degree)
    ]
    assert_same_rows(
        cocitation.related_pages(make_edges_df(spark, edges)).collect(),
        graph.top_cocitations(edges),
    )


def test_overlapping_high_degree_sources_do_not_materialize_or_shuffle_all_pairs(
    spark, monkeypatch
):
    """Nearly every page has a unique set of sources, and nearly all one million pairs qualify."""
    rng = random.Random(1)
    materialized_dfs = []
    materialize = cocitation.materialize

    def materialize_spy(df):
        materialized_dfs.append(materialize(df))
        return materialized_dfs[-1]

    monkeypatch.setattr(cocitation, "materialize", materialize_spy)
    edges = [(-n, page) for n in range(1, 21) for page in rng.sample(range(1000), 500)]
    related_df = cocitation.related_pages(make_edges_df(spark, edges))
    assert_same_rows(related_df.collect(), graph.top_cocitations(edges))
    assert max(df.count() for df in materialized_dfs) <= len(edges)
    partial_limit_pattern = (
        r"Exchange hashpartitioning\(profile.*\n.*WindowGroupLimit.*Partial"
    )
    assert re.search(partial_limit_pattern, get_physical_plan(related_df))


def test_sitemaps_are_not_expanded_into_pairs(spark):
    """Two sources with 100,000 links each would produce ten billion qualifying pairs."""
    edges_df = spark.range(100_000).selectExpr(
        "explode(array(-1L, -2L)) AS source", "id AS destination"
    )
    partner_counts_df = (
        cocitation.related_pages(edges_df)
        .filter("id > 4")
        .groupBy("position", "partner")
        .count()
    )
    assert_same_rows(
        partner_counts_df.collect(), [(n + 1, n, 99_995) for n in range(5)]
    )


def test_detects_planted_communities_that_share_a_hub(spark):
    cliques = [range(start, start + 8) for start in (10, 20, 30)]
    edges = [pair for clique in cliques for pair in permutations(clique, 2)]
    edges += [(member, 99) for clique in cliques for member in clique] + [
        (10, 20),
        (21, 31),
    ]
    actual_df = communities.link_communities(make_edges_df(spark, edges)).filter(
        "id != 99"
    )
    expected = [(member, clique[0]) for clique in cliques for member in clique]
    assert_same_rows(actual_df["id", "community_id"].collect(), expected)


def test_cycle_forms_one_community_regardless_of_other_components(spark):
    cycle_df = spark.range(200).selectExpr(
        "id AS source", "(id + 1) % 200 AS destination"
    )
    pairs_df = spark.range(1000, 121_000, 2).selectExpr(
        "id AS source", "id + 1 AS destination"
    )
    actual_df = communities.link_communities(cycle_df.union(pairs_df)).filter(
        "id < 200"
    )
    assert actual_df["community_id", "community_size"].distinct().collect() == [
        (0, 200)
    ]
