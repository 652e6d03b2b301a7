"""Reference implementations of the ranking queries, using dictionaries."""

from bisect import bisect_right
from collections import Counter, defaultdict

from tests.brute_force.graph import ResolvedGraph, host
from tests.brute_force.store import ReferenceStore, loaded


def _inflow(web, ranks):
    inflow = defaultdict(float)
    for source, rank in ranks.items():
        for target in web.targets.get(source, ()):
            inflow[target] += rank / len(web.targets[source])
    return inflow


def pagerank(store, damping=0.85, epsilon=1e-4, limit=100, known=None):
    """Run PageRank and return the final ranks and one report row per iteration."""
    graph = ResolvedGraph(store)
    count = len(store.urls)
    ranks, steps = {url: (known or {}).get(url, 1 / count) for url in store.urls}, []
    while ranks and len(steps) < limit and (not steps or steps[-1][-1] >= epsilon):
        new_ranks = {
            url: (1 - damping) / count + damping * x
            for url, x in _inflow(graph, ranks).items()
        }
        delta = (
            sum(abs(new_ranks[url] - ranks[url]) for url in new_ranks)
            if new_ranks
            else None
        )
        ranks = new_ranks
        steps.append((len(steps) + 1, len(ranks), float(sum(ranks.values())), delta))
    return ranks, steps


def random_walk_with_restart(weights, seeds):
    """Rank nodes by a random walk with restart, using edge weights ``weights[source, target]``."""
    out_weights = Counter()
    for (source, _), weight in weights.items():
        out_weights[source] += weight
    ranks = {seed: 1 / len(seeds) for seed in seeds}
    for _ in range(100):
        dangling_mass = sum(
            rank for node, rank in ranks.items() if node not in out_weights
        )
        new_ranks = Counter(
            {seed: (0.15 + 0.85 * dangling_mass) / len(seeds) for seed in seeds}
        )
        for (source, target), weight in weights.items():
            new_ranks[target] += (
                0.85 * ranks.get(source, 0) * weight / out_weights[source]
            )
        delta, ranks = (
            sum(abs(new_ranks[node] - ranks.get(node, 0)) for node in new_ranks),
            new_ranks,
        )
        if delta < 1e-4:
            break
    return [(node, rank) for node, rank in ranks.items() if rank > 0]


def refresh_page_ranks(tables):
    return pagerank(ReferenceStore(tables))[0].items()


def evict_then_rerank(tables):
    return pagerank(ReferenceStore(tables).evict(tables))[0].items()


def run_crawl_service(tables):
    store = ReferenceStore(tables).ingest(tables)
    return [(store.address(url), rank) for url, rank in pagerank(store)[0].items()]


def crawl_to_top_ranked(tables):
    store = loaded(tables)
    ranks, _ = pagerank(store)
    ranking = sorted(
        ranks, key=lambda url: (-float(f"{ranks[url]:.8e}"), store.address(url))
    )
    for position, url in enumerate(ranking[:20], 1):
        yield position, store.address(url), store.pages.get(url, {}).get(
            "title"
        ), ranks[url]


def pagerank_init(tables):
    return pagerank(ReferenceStore(tables), limit=0)[0].items()


def pagerank_step(tables):
    return pagerank(ReferenceStore(tables), limit=1)[0].items()


def rank_delta(tables):
    store = ReferenceStore(tables)
    new_ranks, _ = pagerank(store, limit=1, known=store.ranks)
    deltas = [
        abs(new_ranks[url] - store.ranks[url])
        for url in new_ranks.keys() & store.ranks.keys()
    ]
    return [(sum(deltas) if deltas else None,)]


def pagerank_report(tables):
    return pagerank(ReferenceStore(tables))[1]


def pagerank_warm_start(tables):
    store = ReferenceStore(tables)
    ranks, steps = pagerank(store, known=store.ranks)
    return [(url, rank, len(steps)) for url, rank in ranks.items()]


def pagerank_parameter_sweep(tables):
    settings = {
        "low": (0.5, 1e-6, 100),
        "high": (0.95, 1e-3, 100),
        "capped": (0.85, 1e-4, 3),
    }
    for name, params in settings.items():
        ranks, steps = pagerank(ReferenceStore(tables), *params)
        yield from ((name, url, rank, len(steps)) for url, rank in ranks.items())


def rank_movers(tables):
    store = ReferenceStore(tables)
    old_ranks = store.ranks
    new_ranks = pagerank(store)[0]
    old_total = sum(old_ranks.values())
    new_total = sum(new_ranks.values())
    for url in old_ranks.keys() | new_ranks.keys():
        if url in old_ranks and url in new_ranks:
            ratio = (new_ranks[url] / new_total) / (old_ranks[url] / old_total)
            status = "rose" if ratio > 2 else "fell" if ratio < 0.5 else "steady"
        else:
            status = "entered" if url in new_ranks else "dropped"
        yield url, old_ranks.get(url), new_ranks.get(url), status


def rank_dropouts(tables):
    graph = ResolvedGraph.of(tables)
    ranked = set(graph.store.urls)
    for step in range(1, 101):
        next_ranked = {target for source in ranked for target in graph.targets[source]}
        yield from (
            (url, step, url in graph.store.pages) for url in ranked - next_ranked
        )
        ranked = next_ranked


def pagerank_mass_conserving(tables):
    graph = ResolvedGraph.of(tables)
    return random_walk_with_restart(dict.fromkeys(graph.edges, 1), graph.store.urls)


def trust_rank(tables):
    graph = ResolvedGraph.of(tables)
    return random_walk_with_restart(
        dict.fromkeys(graph.edges, 1), graph.trusted(tables)
    )


def host_rank(tables):
    graph = ResolvedGraph.of(tables)
    weights = {pair: len(edges) for pair, edges in graph.host_edges().items()}
    return random_walk_with_restart(
        weights, {host(url) for url in graph.store.ids} - {None}
    )


def hubs_and_authorities(tables):
    graph = ResolvedGraph.of(tables, self_loops=False)

    def propagate_scores(neighbors, scores):
        sums = {
            url: sum(scores[neighbor] for neighbor in neighbors[url]) for url in scores
        }
        total = sum(sums.values())
        return {url: value / total for url, value in sums.items()}

    hubs = {node: 1.0 for edge in graph.edges for node in edge}
    for _ in range(10):
        authorities = propagate_scores(graph.sources, hubs)
        hubs = propagate_scores(graph.targets, authorities)
    return [(url, hubs[url], authorities[url]) for url in hubs]


def top_ranked(tables):
    store = ReferenceStore(tables)
    ranking = sorted(store.ranks.items(), key=lambda entry: (-entry[1], entry[0]))
    for position, (url, rank) in enumerate(ranking[:100], 1):
        yield position, url, store.address(url), store.pages.get(url, {}).get(
            "title"
        ), rank


def rank_positions(tables):
    store = ReferenceStore(tables)
    all_ranks = sorted(store.ranks.values())
    by_host = defaultdict(list)
    for url in sorted(store.ranks, key=store.ranks.get):
        by_host[host(store.address(url))].append(store.ranks[url])
    for url, rank in store.ranks.items():
        hostname = host(store.address(url))
        positions = [
            len(ranks) - bisect_right(ranks, rank) + 1
            for ranks in (all_ranks, by_host[hostname])
        ]
        percentile = 100 * bisect_right(all_ranks, rank) / len(all_ranks)
        yield url, hostname, positions[0], (
            positions[1] if hostname else None
        ), percentile
