"""DuckDB SQL equivalents of the ``links`` queries, run on views named after the tables."""


def host(url_expr: str) -> str:
    return f"nullif(lower(regexp_extract({url_expr}, '^[Hh][Tt][Tt][Pp][Ss]?://([^/?#:]+)', 1)), '')"


def graph_ctes(prefix: str = "crawl") -> str:
    """Build the ``resolved`` and ``edges`` CTEs from the tables with the given prefix."""
    return f"""
    resolved AS (
        SELECT u.id, u.url, {host("u.url")} AS host,
               coalesce(u.canonical_url_id, u.id) AS as_source,
               coalesce(target.canonical_url_id, target.id, u.canonical_url_id, u.id) AS as_target,
               target.id IS NOT NULL AS redirected
        FROM {prefix}_urls u
        LEFT JOIN {prefix}_redirects r ON r.source_url_id = u.id
        LEFT JOIN {prefix}_urls target ON target.id = r.destination_url_id),
    edges AS (
        SELECT DISTINCT s.as_source AS a, t.as_target AS b
        FROM {prefix}_links
        JOIN resolved s ON s.id = source_url_id JOIN resolved t ON t.id = destination_url_id)"""


def _component_labels_cte(pairs: str) -> str:
    """Build the ``labels`` CTE: the lowest ID in each URL's component of undirected ``pairs``."""
    return f"""
    ties AS (SELECT a, b FROM {pairs} UNION SELECT b, a FROM {pairs}),
    lowered(step, id, label, changed) AS (
        SELECT 0, id, id, true FROM crawl_urls
        UNION ALL
        SELECT own.step + 1, own.id, least(own.label, min(other.label)),
               bool_or(min(other.label) < own.label) OVER ()
        FROM lowered own LEFT JOIN ties ON a = own.id LEFT JOIN lowered other ON other.id = b
        WHERE own.changed GROUP BY own.step, own.id, own.label),
    labels AS (SELECT id, min(label) AS label FROM lowered GROUP BY id)"""


TRUSTED_CTE = """
    trusted AS (
        SELECT DISTINCT as_target AS id FROM resolved JOIN url_requests USING (url)
        WHERE action = 'trust')"""

RESOLVE_URLS = f"""
    WITH {graph_ctes()}
    SELECT id AS url_id, as_source AS as_source_id, as_target AS as_destination_id FROM resolved"""

RESOLVED_LINKS = (
    f"WITH {graph_ctes()} SELECT a AS source_url_id, b AS destination_url_id FROM edges"
)

OUTGOING_LINKS = f"""
    WITH {graph_ctes()} SELECT a AS source_url_id, count(*) AS outbound_count FROM edges GROUP BY a"""

LINK_NEIGHBORS = """
    WITH asked AS (SELECT DISTINCT action, url FROM url_requests),
    named AS (
        SELECT s.url AS origin, t.url AS target FROM crawl_links
        JOIN crawl_urls s ON s.id = source_url_id JOIN crawl_urls t ON t.id = destination_url_id)
    SELECT action, url, origin AS neighbor_url FROM asked JOIN named ON target = url
    WHERE action = 'backlinks'
    UNION ALL
    SELECT action, url, target FROM asked JOIN named ON origin = url WHERE action = 'outlinks'"""

BROKEN_LINKS = """
    SELECT l.source_url_id, s.url, count(*) AS links,
           count(t.id) AS failing_links, count(r.source_url_id) AS redirected_links,
           first(t.url ORDER BY t.failed_tries DESC NULLS LAST, t.id) AS worst_url
    FROM crawl_links l
    JOIN crawl_urls s ON s.id = l.source_url_id
    LEFT JOIN crawl_redirects r ON r.source_url_id = l.destination_url_id
    LEFT JOIN crawl_urls t
        ON t.id = coalesce(r.destination_url_id, l.destination_url_id) AND t.failed_tries > 0
    GROUP BY 1, 2 HAVING failing_links + redirected_links > 0"""

ORPHAN_PAGES = f"""
    WITH {graph_ctes()}
    SELECT url_id, url, (SELECT count(*) FROM edges WHERE a = url_id AND b <> a) AS out_edges
    FROM crawl_pages JOIN resolved ON id = url_id
    WHERE as_target = id AND id NOT IN (SELECT b FROM edges WHERE a <> b)"""

CANONICAL_ALIASES = """
    SELECT a.url AS alias_url, c.url AS canonical_url,
           count(*) OVER (PARTITION BY c.id) AS alias_count
    FROM crawl_urls a JOIN crawl_urls c ON c.id = a.canonical_url_id AND c.id <> a.id"""

STALE_ALIAS_PAGES = f"""
    WITH {graph_ctes()}
    SELECT own.url_id, as_target AS resolved_url_id,
           if(redirected, 'redirect', 'canonical') AS cause,
           own.content = other.content AS same_content
    FROM crawl_pages own JOIN resolved ON id = own.url_id AND as_target <> id
    LEFT JOIN crawl_pages other ON other.url_id = as_target"""

ALIAS_GROUPS = f"""
    WITH RECURSIVE aliases AS (
        SELECT id AS a, canonical_url_id AS b FROM crawl_urls WHERE canonical_url_id IS NOT NULL
        UNION SELECT source_url_id, destination_url_id FROM crawl_redirects),
    {_component_labels_cte("aliases")}
    SELECT id AS url_id, label AS group_id, count(*) OVER members AS group_size,
           count(p.url_id) OVER members AS group_pages,
           coalesce(sum(rank) OVER members, 0) AS group_rank
    FROM labels LEFT JOIN crawl_pages p ON p.url_id = id LEFT JOIN crawl_ranks r ON r.url_id = id
    WINDOW members AS (PARTITION BY label) QUALIFY group_size > 1"""

REDIRECT_CHAINS = """
    WITH RECURSIVE walks(origin, place, visited, permanent) AS (
        SELECT source_url_id, destination_url_id, [source_url_id], redirect_type IN (301, 308)
        FROM crawl_redirects
        UNION ALL
        SELECT origin, destination_url_id, list_append(visited, place),
               permanent AND redirect_type IN (301, 308)
        FROM walks JOIN crawl_redirects ON source_url_id = place
        WHERE NOT list_contains(visited, place)),
    ended AS (SELECT * FROM walks WHERE place NOT IN (SELECT source_url_id FROM crawl_redirects))
    SELECT source_url_id, place AS final_url_id, len(visited)::INT AS hops, permanent,
           origin IS NULL AS loops
    FROM crawl_redirects LEFT JOIN ended ON origin = source_url_id"""

HOST_LINK_GRAPH = f"""
    WITH {graph_ctes()},
    pairs AS (
        SELECT s.host AS source_host, t.host AS destination_host, count(*) AS edges,
               count(DISTINCT a) AS source_urls, count(DISTINCT b) AS destination_urls
        FROM edges JOIN resolved s ON s.id = a JOIN resolved t ON t.id = b
        WHERE s.host <> t.host GROUP BY 1, 2)
    SELECT there.*, coalesce(back.edges, 0) AS edges_back
    FROM pairs there LEFT JOIN pairs back
        ON back.source_host = there.destination_host
       AND back.destination_host = there.source_host"""

RELATED_PAGES = f"""
    WITH {graph_ctes()},
    cited AS (
        SELECT a, b, count(*) OVER (PARTITION BY b) AS sources
        FROM edges JOIN crawl_pages ON url_id = b WHERE a <> b),
    pairs AS (
        SELECT x.b AS url_id, y.b AS related_url_id, count(*) AS shared,
               shared / (x.sources + y.sources - shared) AS similarity
        FROM cited x JOIN cited y ON x.a = y.a AND x.b <> y.b
        GROUP BY x.b, y.b, x.sources, y.sources HAVING shared >= 2)
    SELECT url_id,
           (row_number() OVER (PARTITION BY url_id ORDER BY similarity DESC, related_url_id))::INT
               AS position,
           related_url_id, shared, similarity
    FROM pairs QUALIFY position <= 5"""

LINK_FARM_DENSITY = f"""
    WITH {graph_ctes()},
    ties AS (
        SELECT a, b, count(*) = 2 AS both_ways
        FROM (SELECT a, b FROM edges UNION ALL SELECT b, a FROM edges) WHERE a <> b GROUP BY a, b),
    corners AS (
        SELECT unnest([x.a, x.b, y.b]) AS corner
        FROM ties x JOIN ties y ON y.a = x.b JOIN ties z ON z.a = x.a AND z.b = y.b
        WHERE x.a < x.b AND y.a < y.b),
    counted AS (SELECT corner AS a, count(*) AS found FROM corners GROUP BY corner)
    SELECT a AS url_id, count(*) AS neighbors, count(*) FILTER (both_ways) AS mutual,
           coalesce(max(found), 0) AS triangles,
           if(neighbors < 2, 0, 2 * triangles / (neighbors * (neighbors - 1))) AS density
    FROM ties LEFT JOIN counted USING (a) GROUP BY a"""

LINK_COMPONENTS = f"""
    WITH RECURSIVE {graph_ctes()}, {_component_labels_cte("edges")}
    SELECT id AS url_id, label AS component_id, count(*) OVER (PARTITION BY label) AS component_size
    FROM labels"""

CRAWL_DEPTH = f"""
    WITH RECURSIVE {graph_ctes()}, {TRUSTED_CTE},
    reached(url_id, depth, start_url_id) USING KEY (url_id) AS (
        SELECT id, 0, id FROM trusted
        UNION ALL
        SELECT b, min(depth) + 1, min(start_url_id) FROM reached JOIN edges ON a = url_id
        WHERE b NOT IN (SELECT url_id FROM recurring.reached) GROUP BY b)
    SELECT * FROM reached"""
