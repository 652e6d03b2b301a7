"""Reference implementations of the link graph queries, using sets and dictionaries."""

import re
from collections import Counter, defaultdict
from datetime import datetime, timedelta

from tests.brute_force.store import ReferenceStore, requested


def host(address):
    match = re.match(r"https?://([^/?#:]+)", address, re.IGNORECASE | re.ASCII)
    return match and match[1].lower()


def group_by_key(pairs):
    groups = defaultdict(set)
    for key, value in pairs:
        groups[key].add(value)
    return groups


def find_reachable(start_nodes, neighbors, limit=None):
    visited = frontier = set(start_nodes)
    hops = 0
    while frontier and hops != limit:
        frontier = {
            neighbor for node in frontier for neighbor in neighbors.get(node, ())
        } - visited
        visited, hops = visited | frontier, hops + 1
    return visited


def connected_components(nodes, edges):
    neighbors = group_by_key([*edges, *((b, a) for a, b in edges)])
    visited = set()
    for node in nodes:
        if node not in visited:
            component = find_reachable([node], neighbors)
            visited |= component
            yield component


class ResolvedGraph:
    """The link graph of a ``ReferenceStore``, with redirects and canonical URLs resolved."""

    def __init__(self, store, self_loops=True):
        self.store = store
        pairs = {
            (self.as_source(a), self.as_destination(b)) for a, b in store.link_pairs()
        }
        self.edges = {(a, b) for a, b in pairs if self_loops or a != b}
        self.targets = group_by_key(self.edges)
        self.sources = group_by_key((b, a) for a, b in self.edges)

    @classmethod
    def of(cls, tables, self_loops=True):
        return cls(ReferenceStore(tables), self_loops)

    def as_source(self, url_id):
        canonical_id = self.store.urls[url_id]["canonical_url_id"]
        return url_id if canonical_id is None else canonical_id

    def landing(self, url_id):
        return self.store.redirects.get(url_id, {}).get("destination_url_id", url_id)

    def as_destination(self, url_id):
        return self.as_source(self.landing(url_id))

    def host(self, url_id):
        return host(self.store.address(url_id))

    def trusted(self, tables):
        trusted_urls = requested(tables, "trust") & self.store.ids.keys()
        return {self.as_destination(self.store.ids[url]) for url in trusted_urls}

    def host_edges(self):
        pairs = (((self.host(a), self.host(b)), (a, b)) for a, b in self.edges)
        return group_by_key(
            (hosts, edge)
            for hosts, edge in pairs
            if all(hosts) and hosts[0] != hosts[1]
        )


def resolve_urls(tables):
    graph = ResolvedGraph.of(tables)
    return [
        (url, graph.as_source(url), graph.as_destination(url))
        for url in graph.store.urls
    ]


def resolved_links(tables):
    return ResolvedGraph.of(tables).edges


def outgoing_links(tables):
    return [
        (source, len(targets))
        for source, targets in ResolvedGraph.of(tables).targets.items()
    ]


def link_neighbors(tables):
    backlink_requests = requested(tables, "backlinks")
    outlink_requests = requested(tables, "outlinks")
    links = ReferenceStore(tables).listed_links()
    rows = [("backlinks", dst, src) for src, dst in links if dst in backlink_requests]
    return rows + [
        ("outlinks", src, dst) for src, dst in links if src in outlink_requests
    ]


def canonical_aliases(tables):
    rows = ReferenceStore(tables).profiles()
    pairs = [
        (r["url"], r["canonical_url"])
        for r in rows
        if r["canonical_url"] not in (None, r["url"])
    ]
    counts = Counter(canonical for _, canonical in pairs)
    return [(alias, canonical, counts[canonical]) for alias, canonical in pairs]


def broken_links(tables):
    graph = ResolvedGraph.of(tables)
    store = graph.store
    for source, targets in store.links.items():
        destinations = [store.urls[graph.landing(target)] for target in targets]
        failing = [
            (-r["failed_tries"], r["id"], r["url"])
            for r in destinations
            if r["failed_tries"] > 0
        ]
        redirect_count = len(targets & store.redirects.keys())
        if failing or redirect_count:
            worst_url = min(failing)[2] if failing else None
            yield source, store.address(source), len(targets), len(
                failing
            ), redirect_count, worst_url


def orphan_pages(tables):
    graph = ResolvedGraph.of(tables, self_loops=False)
    for url_id in graph.store.pages:
        if graph.as_destination(url_id) == url_id and not graph.sources[url_id]:
            yield url_id, graph.store.address(url_id), len(graph.targets[url_id])


def stale_alias_pages(tables):
    graph = ResolvedGraph.of(tables)
    pages = graph.store.pages
    for url_id, page in pages.items():
        target_id = graph.as_destination(url_id)
        if target_id != url_id:
            same_content = (
                pages[target_id]["content"] == page["content"]
                if target_id in pages
                else None
            )
            yield url_id, target_id, (
                "redirect" if url_id in graph.store.redirects else "canonical"
            ), same_content


def alias_groups(tables):
    graph = ResolvedGraph.of(tables)
    store = graph.store
    edges = [
        (url, resolve(url))
        for url in store.urls
        for resolve in (graph.as_source, graph.landing)
    ]
    for group in connected_components(store.urls, edges):
        if len(group) > 1:
            rank = sum(store.ranks.get(member, 0.0) for member in group)
            totals = (
                min(group),
                len(group),
                sum(member in store.pages for member in group),
                rank,
            )
            yield from ((member, *totals) for member in group)


def follow_redirect_chains(tables):
    redirects = {row["source_url_id"]: row for row in tables["crawl_redirects"]}
    for source in redirects:
        current_id, hop_types = source, {}
        while current_id in redirects and current_id not in hop_types:
            hop_types[current_id] = redirects[current_id]["redirect_type"]
            current_id = redirects[current_id]["destination_url_id"]
        if current_id in hop_types:
            yield source, None, None, None, True
        else:
            yield source, current_id, len(hop_types), set(hop_types.values()) <= {
                301,
                308,
            }, False


def host_link_graph(tables):
    host_edges = dict(ResolvedGraph.of(tables).host_edges())
    for (a, b), edges in host_edges.items():
        endpoint_counts = [len(set(endpoints)) for endpoints in zip(*edges)]
        yield a, b, len(edges), *endpoint_counts, len(host_edges.get((b, a), ()))


def top_cocitations(edges, k=5):
    targets = group_by_key(edges)
    sources = group_by_key((b, a) for a, b in edges)
    for page, citing in sources.items():
        counts = Counter(
            other for source in citing for other in targets[source] if other != page
        )
        candidates = [
            (-count / (len(citing) + len(sources[other]) - count), other, count)
            for other, count in counts.items()
            if count >= 2
        ]
        for position, (neg_jaccard, other, count) in enumerate(
            sorted(candidates)[:k], 1
        ):
            yield page, position, other, count, -neg_jaccard


def related_pages(tables):
    graph = ResolvedGraph.of(tables, self_loops=False)
    return top_cocitations([(a, b) for a, b in graph.edges if b in graph.store.pages])


def link_farm_density(tables):
    graph = ResolvedGraph.of(tables, self_loops=False)
    adjacency = {
        url: graph.targets[url] | graph.sources[url] for url in graph.store.urls
    }
    for url, neighbors in adjacency.items():
        if neighbors:
            triangles = (
                sum(len(neighbors & adjacency[neighbor]) for neighbor in neighbors) // 2
            )
            density = triangles / max(len(neighbors) * (len(neighbors) - 1) / 2, 1)
            yield url, len(neighbors), len(
                graph.targets[url] & graph.sources[url]
            ), triangles, density


def link_components(tables):
    graph = ResolvedGraph.of(tables)
    for component in connected_components(graph.store.urls, graph.edges):
        label = min(component)
        yield from ((member, label, len(component)) for member in component)


def circuits(nodes, edges):
    targets = group_by_key(edges)
    sources = group_by_key((b, a) for a, b in edges)
    components, pending = [], [set(nodes)]
    while pending:
        if subset := pending.pop():
            pivot = min(
                subset, key=lambda node: -len(targets[node]) * len(sources[node])
            )
            forward = find_reachable(
                [pivot], {node: targets[node] & subset for node in subset}
            )
            backward = find_reachable(
                [pivot], {node: sources[node] & subset for node in subset}
            )
            components.append(forward & backward)
            for rest in (
                forward - backward,
                backward - forward,
                subset - forward - backward,
            ):
                pending += connected_components(
                    rest, [(a, b) for a in rest for b in targets[a] & rest]
                )
    core = min(
        components, key=lambda members: (-len(members), min(members)), default=set()
    )
    regions = dict.fromkeys(find_reachable(core, targets), "out")
    regions |= dict.fromkeys(find_reachable(core, sources), "in") | dict.fromkeys(
        core, "core"
    )
    for members in components:
        label = min(members)
        yield from (
            (node, label, len(members), regions.get(node, "other")) for node in members
        )


def strong_components(tables):
    graph = ResolvedGraph.of(tables)
    return circuits(graph.store.urls, graph.edges)


def crawl_depth(tables):
    graph = ResolvedGraph.of(tables)
    frontier, visited, depth = {seed: seed for seed in graph.trusted(tables)}, set(), 0
    while frontier:
        yield from ((url, depth, seed) for url, seed in frontier.items())
        visited |= frontier.keys()
        seeds_by_url = group_by_key(
            (dst, seed) for url, seed in frontier.items() for dst in graph.targets[url]
        )
        frontier = {
            url: min(seeds) for url, seeds in seeds_by_url.items() if url not in visited
        }
        depth += 1


def _group_by_host(rows):
    rows_by_host = defaultdict(list)
    for row in rows:
        rows_by_host[host(row["url"]) or ""].append(row)
    return rows_by_host.items()


def _fetchable_urls(store):
    return (
        r
        for r in store.profiles()
        if host(r["url"]) and not r["queued"] and r["failed_tries"] < 5
    )


def crawl_frontier(tables):
    uncrawled = (
        row
        for row in _fetchable_urls(ReferenceStore(tables))
        if row["last_crawled_at"] is None
    )
    for hostname, rows in _group_by_host(uncrawled):
        rows.sort(key=lambda row: (-row["in_links"], row["created_at"], row["id"]))
        for position, row in enumerate(rows[:10], 1):
            yield hostname, position, row["id"], row["url"], row["in_links"]


def recrawl_schedule(tables):
    store = ReferenceStore(tables)
    now = datetime(2024, 3, 1)
    non_redirects = (
        row for row in _fetchable_urls(store) if row["id"] not in store.redirects
    )
    stale = (
        r
        for r in non_redirects
        if now - (r["last_crawled_at"] or now) > timedelta(days=7)
    )
    for hostname, rows in _group_by_host(stale):
        rows.sort(
            key=lambda r: (-store.ranks.get(r["id"], 0), r["last_crawled_at"], r["id"])
        )
        yield from (
            (row["id"], hostname, now + timedelta(seconds=n))
            for n, row in enumerate(rows)
        )


def host_crawl_summary(tables):
    store = ReferenceStore(tables)
    for hostname, rows in _group_by_host(store.profiles()):
        crawl_times = [row["last_crawled_at"] for row in rows if row["last_crawled_at"]]
        yield (
            hostname,
            len(rows),
            len(crawl_times),
            sum(row["queued"] for row in rows),
            sum(row["failed_tries"] > 0 for row in rows),
            sum(row["has_page"] for row in rows),
            sum(row["id"] in store.redirects for row in rows),
            sum(row["canonical_url_id"] not in (None, row["id"]) for row in rows),
            sum(store.ranks.get(row["id"], 0.0) for row in rows),
            max(crawl_times, default=None),
        )
