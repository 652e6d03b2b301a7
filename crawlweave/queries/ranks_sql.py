"""DuckDB SQL equivalents of the ``ranks`` queries, run on views named after the tables."""

from crawlweave.queries.links_sql import TRUSTED_CTE, graph_ctes, host
from crawlweave.queries.staged_sql import LOADED_STORE
from crawlweave.queries.upkeep_sql import URLS_TO_EVICT, after_deletion_ctes

_UNIFORM_RANK = "1 / (SELECT count(*) FROM resolved)"
_PUBLISHED_RANK = (
    f"coalesce((SELECT rank FROM crawl_ranks WHERE url_id = id), {_UNIFORM_RANK})"
)


def _pagerank_ctes(
    damping: float = 0.85,
    epsilon: float = 1e-4,
    limit: int = 100,
    start: str = _UNIFORM_RANK,
) -> str:
    """Build the PageRank CTEs: ``steps`` (ranks per iteration) and ``final`` (final ranks)."""
    rank_expr = f"(1 - {damping}::DOUBLE) * {_UNIFORM_RANK} + {damping} * sum(sender.rank / out_degree)"
    return f"""
    spread AS (SELECT a, b, count(*) OVER (PARTITION BY a) AS out_degree FROM edges),
    steps(iteration, id, rank, delta) AS (
        SELECT 0, id, {start}, 1::DOUBLE FROM resolved
        UNION ALL
        SELECT own.iteration + 1, own.id, {rank_expr}, sum(abs({rank_expr} - own.rank)) OVER ()
        FROM steps sender JOIN spread ON a = sender.id JOIN steps own ON own.id = b
        WHERE own.delta >= {epsilon} AND own.iteration < {limit}
        GROUP BY own.iteration, own.id, own.rank),
    final AS (
        SELECT id AS url_id, rank, iteration AS iterations FROM steps
        WHERE delta < {epsilon} OR iteration = {limit})"""


def _random_walk_ctes(nodes_sql: str, seeds_sql: str, edges_sql: str) -> str:
    """Build the ``walk`` CTE: random walk with restart ranks over ``edges_sql`` (a, b, weight)."""
    return f"""
    shares AS (SELECT a, b, weight / sum(weight) OVER (PARTITION BY a) AS share FROM ({edges_sql})),
    nodes AS (
        SELECT id, (id IN ({seeds_sql}))::INT / (SELECT count(*) FROM ({seeds_sql})) AS restart,
               id NOT IN (SELECT a FROM shares) AS dead_end
        FROM ({nodes_sql}) WHERE EXISTS ({seeds_sql})),
    steps(iteration, id, restart, dead_end, rank, delta) AS (
        SELECT 0, *, restart, 1::DOUBLE FROM nodes
        UNION ALL
        SELECT iteration + 1, id, restart, dead_end, next_rank, sum(abs(next_rank - rank)) OVER ()
        FROM (
            SELECT own.*, 0.85 * coalesce(inflow, 0)
                   + restart * (0.15 + 0.85 * sum(if(dead_end, rank, 0)) OVER ()) AS next_rank
            FROM steps own LEFT JOIN (
                SELECT b, sum(rank * share) AS inflow FROM steps JOIN shares ON a = id GROUP BY b
            ) ON b = own.id
            WHERE delta >= 0.0001 AND iteration < 100)),
    walk AS (SELECT id, rank FROM steps WHERE (delta < 0.0001 OR iteration = 100) AND rank > 0)"""


def _hits_iteration_ctes(number: int) -> str:
    normalized_score = "sum(score) / sum(sum(score)) OVER () AS score"
    return f"""
    authorities_{number} AS MATERIALIZED (
        SELECT b AS id, {normalized_score} FROM proper JOIN hubs_{number - 1} ON id = a GROUP BY b),
    hubs_{number} AS MATERIALIZED (
        SELECT a AS id, {normalized_score} FROM proper JOIN authorities_{number} ON id = b GROUP BY a)"""


_WITH_GRAPH = f"WITH RECURSIVE {graph_ctes()}"
_SWEEP_SETTINGS = {"low": (0.5, 1e-6), "high": (0.95, 1e-3), "capped": (0.85, 1e-4, 3)}
_ALL_URLS = "SELECT id FROM resolved"
_ALL_HOSTS = "SELECT DISTINCT host AS id FROM resolved WHERE host IS NOT NULL"
_LINK_WEIGHTS = "SELECT a, b, 1 AS weight FROM edges"
_HOST_WEIGHTS = """
    SELECT s.host AS a, t.host AS b, count(*) AS weight
    FROM edges e JOIN resolved s ON s.id = e.a JOIN resolved t ON t.id = e.b
    WHERE s.host <> t.host GROUP BY s.host, t.host"""

PAGE_RANKS = f"{_WITH_GRAPH}, {_pagerank_ctes()} SELECT url_id, rank FROM final"

RANKS_AFTER_EVICTION = f"""
    WITH RECURSIVE {after_deletion_ctes(URLS_TO_EVICT)}, {graph_ctes("left")}, {_pagerank_ctes()}
    SELECT url_id, rank FROM final"""

TOP_RANKED_AFTER_LOAD = f"""
    WITH RECURSIVE {LOADED_STORE}, {graph_ctes("loaded")}, {_pagerank_ctes()}
    SELECT (row_number() OVER (ORDER BY printf('%.8e', rank)::DOUBLE DESC, url_id))::INT
               AS position,
           url_id AS url, title, rank
    FROM final LEFT JOIN loaded_pages ON loaded_pages.url = url_id QUALIFY position <= 20"""

INITIAL_RANKS = "SELECT id AS url_id, 1 / count(*) OVER () AS rank FROM crawl_urls"

RANKS_AFTER_ONE_STEP = (
    f"{_WITH_GRAPH}, {_pagerank_ctes(limit=1)} SELECT url_id, rank FROM final"
)

RANK_DELTA = f"""
    {_WITH_GRAPH}, {_pagerank_ctes(limit=1, start=_PUBLISHED_RANK)}
    SELECT sum(abs(final.rank - crawl_ranks.rank)) AS delta
    FROM final JOIN crawl_ranks USING (url_id)"""

CONVERGENCE = f"""
    {_WITH_GRAPH}, {_pagerank_ctes()}
    SELECT iteration, count(*) AS ranked_urls, sum(rank) AS rank_sum, max(delta) AS delta
    FROM steps WHERE iteration > 0 GROUP BY iteration
    UNION ALL
    SELECT max(iteration) + 1, 0, 0, NULL FROM steps
    HAVING count(*) > 0 AND NOT EXISTS (FROM final)"""

WARM_STARTED_RANKS = (
    f"{_WITH_GRAPH}, {_pagerank_ctes(start=_PUBLISHED_RANK)} SELECT * FROM final"
)

RANKS_PER_SETTING = " UNION ALL ".join(
    f"({_WITH_GRAPH}, {_pagerank_ctes(*setting)} SELECT '{name}' AS setting, * FROM final)"
    for name, setting in _SWEEP_SETTINGS.items()
)

RANK_MOVERS = f"""
    {_WITH_GRAPH}, {_pagerank_ctes()},
    compared AS (
        SELECT url_id, p.rank AS old_rank, f.rank AS new_rank,
               (f.rank / sum(f.rank) OVER ()) / (p.rank / sum(p.rank) OVER ()) AS ratio
        FROM crawl_ranks p FULL JOIN final f USING (url_id))
    SELECT url_id, old_rank, new_rank,
           CASE WHEN old_rank IS NULL THEN 'entered' WHEN new_rank IS NULL THEN 'dropped'
                WHEN ratio > 2 THEN 'rose' WHEN ratio < 0.5 THEN 'fell' ELSE 'steady' END AS status
    FROM compared"""

RANK_DROPOUTS = f"""
    {_WITH_GRAPH},
    ranked(step, id) AS (
        SELECT 0, id FROM resolved
        UNION ALL SELECT DISTINCT step + 1, b FROM ranked JOIN edges ON a = id WHERE step < 100)
    SELECT id AS url_id, max(step) + 1 AS dropped_at_step,
           id IN (SELECT url_id FROM crawl_pages) AS has_page
    FROM ranked GROUP BY id HAVING max(step) < 100"""

CONSERVED_RANKS = f"""
    {_WITH_GRAPH}, {_random_walk_ctes(_ALL_URLS, _ALL_URLS, _LINK_WEIGHTS)} SELECT id AS url_id, rank FROM walk"""

TRUST_RANKS = f"""
    {_WITH_GRAPH}, {TRUSTED_CTE}, {_random_walk_ctes(_ALL_URLS, "SELECT id FROM trusted", _LINK_WEIGHTS)}
    SELECT id AS url_id, rank AS trust FROM walk"""

HOST_RANKS = f"""
    {_WITH_GRAPH}, {_random_walk_ctes(_ALL_HOSTS, _ALL_HOSTS, _HOST_WEIGHTS)} SELECT id AS host, rank FROM walk"""

HUBS_AND_AUTHORITIES = f"""
    {_WITH_GRAPH}, proper AS (SELECT * FROM edges WHERE a <> b),
    hubs_0 AS (SELECT id, 1::DOUBLE AS score FROM resolved),
    {", ".join(map(_hits_iteration_ctes, range(1, 11)))}
    SELECT id AS url_id, coalesce(h.score, 0) AS hub, coalesce(a.score, 0) AS authority
    FROM hubs_10 h FULL JOIN authorities_10 a USING (id)"""

TOP_RANKED = """
    SELECT (row_number() OVER (ORDER BY rank DESC, url_id))::INT AS position,
           url_id, url, title, rank
    FROM crawl_ranks LEFT JOIN crawl_pages USING (url_id) JOIN crawl_urls ON id = url_id
    QUALIFY position <= 100"""

RANK_POSITIONS = f"""
    SELECT url_id, host, rank() OVER (ORDER BY rank DESC) AS position,
           if(host IS NULL, NULL, rank() OVER (PARTITION BY host ORDER BY rank DESC))
               AS host_position,
           100 * cume_dist() OVER (ORDER BY rank) AS percentile
    FROM crawl_ranks JOIN (SELECT id, {host("url")} AS host FROM crawl_urls) ON id = url_id"""
