"""Test that approximate queries match exact results within their error tolerances."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest
from crawlweave.queries import links, ranks
from tests.brute_force.graph import ResolvedGraph, group_by_key, find_reachable
from tests.brute_force.records import accepted_batches
from tests.brute_force.store import ReferenceStore


def fraction_within_tolerance(pairs, rel_tol, abs_tol):
    is_close = [
        abs(estimate - exact) <= max(rel_tol * exact, abs_tol)
        for estimate, exact in pairs
    ]
    return sum(is_close) / len(is_close) if is_close else 1


@pytest.mark.parametrize("query", [links.approx_referring_hosts])
def test_referring_hosts(query, result, dataset):
    graph = ResolvedGraph.of(dataset)
    external_sources = group_by_key(
        (b, a) for a, b in graph.edges if graph.host(a) not in (None, graph.host(b))
    )
    assert sorted(row[:2] for row in result.rows) == sorted(
        (k, len(v)) for k, v in external_sources.items()
    )
    pairs = [
        (r.referring_hosts, len(set(map(graph.host, external_sources[r.url_id]))))
        for r in result.rows
    ]
    assert fraction_within_tolerance(pairs, 0.05, 1) >= 0.99
    assert fraction_within_tolerance(pairs, 0.2, 2) == 1


@pytest.mark.parametrize("query", [links.approx_supporters])
def test_supporters(query, result, dataset):
    sources = ResolvedGraph.of(dataset, self_loops=False).sources
    assert sorted(row[:2] for row in result.rows) == sorted(
        (k, len(v)) for k, v in sources.items()
    )
    pairs = [
        (row.supporters, len(find_reachable([row.url_id], sources, 3)) - 1)
        for row in result.rows
    ]
    assert fraction_within_tolerance(pairs, 0.2, 2) >= 0.95
    assert fraction_within_tolerance(pairs, 0.5, 5) == 1
    assert all(row.supporters >= row.direct for row in result.rows)


@pytest.mark.parametrize("query", [links.approx_hot_link_targets])
def test_hot_link_targets(query, result, dataset):
    records = (
        record for batch in accepted_batches(dataset) for record in batch["records"]
    )
    counts = Counter(link for record in records for link in record["links"] or [])
    total = counts.total()
    assert {url for url in counts if counts[url] >= 0.002 * total} <= {
        r.url for r in result.rows
    }
    for row in result.rows:
        assert counts[row.url] >= 0.001 * total
        assert abs(row.mentions - counts[row.url]) <= 0.001 * total
        assert row.total == total


@pytest.mark.parametrize("query", [ranks.approx_rank_percentiles])
def test_rank_percentiles(query, result, dataset):
    store = ReferenceStore(dataset)
    groups = defaultdict(list)
    for url_id in sorted(store.ranks, key=store.ranks.get):
        groups[url_id in store.pages].append(store.ranks[url_id])
    expected_keys = [
        (group, percent) for group in groups for percent in (10, 25, 50, 75, 90, 95, 99)
    ]
    assert sorted(row[:2] for row in result.rows) == sorted(expected_keys)
    for row in result.rows:
        values = groups[row.has_page]
        target_position = len(values) * row.percent / 100
        tolerance = 0.001 * len(values) + 1
        assert row.urls == len(values)
        assert row.rank in values
        assert bisect_left(values, row.rank) + 1 <= target_position + tolerance
        assert bisect_right(values, row.rank) >= target_position - tolerance


@pytest.mark.parametrize("query", [links.link_communities])
def test_community_statistics_match_assignments(query, result, dataset):
    graph = ResolvedGraph.of(dataset, self_loops=False)
    assignments = {row.url_id: row.community_id for row in result.rows}
    members = group_by_key(
        (community_id, url_id) for url_id, community_id in assignments.items()
    )
    internal_edges = Counter(
        assignments[a] for a, b in graph.edges if assignments[a] == assignments[b]
    )
    volumes = Counter(assignments[node] for edge in graph.edges for node in edge)
    assert sorted(row.url_id for row in result.rows) == sorted(graph.store.urls)
    for row in result.rows:
        community_id = row.community_id
        assert community_id in members[community_id] and community_id <= row.url_id
        assert (row.community_size, row.internal_edges) == (
            len(members[community_id]),
            internal_edges[community_id],
        )
        assert row.internal_share == pytest.approx(
            2 * internal_edges[community_id] / max(volumes[community_id], 1)
        )


def test_crawl_communities_have_high_modularity(spark, datasets):
    dataset = datasets["sf0.01"]
    edges = ResolvedGraph.of(dataset, self_loops=False).edges
    assignments = {
        r.url_id: r.community_id
        for r in links.link_communities(spark, dataset.path).collect()
    }
    internal_fraction = sum(assignments[a] == assignments[b] for a, b in edges) / len(
        edges
    )
    volumes = Counter(assignments[node] for edge in edges for node in edge).values()
    assert (
        internal_fraction - sum((volume / 2 / len(edges)) ** 2 for volume in volumes)
        > 0.5
    )
