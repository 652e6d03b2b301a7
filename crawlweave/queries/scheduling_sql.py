"""DuckDB SQL equivalents of the ``scheduling`` queries, run on views named after the tables."""

from crawlweave.queries.links_sql import host

_WITH_HOSTS = f"WITH hosted AS (SELECT *, {host('url')} AS host FROM crawl_urls)"
_FETCHABLE_FILTER = "host IS NOT NULL AND NOT queued AND failed_tries < 5"

FETCH_LIST = f"""
    {_WITH_HOSTS},
    candidates AS (
        SELECT *, (SELECT count(*) FROM crawl_links WHERE destination_url_id = id) AS in_links
        FROM hosted WHERE {_FETCHABLE_FILTER} AND last_crawled_at IS NULL)
    SELECT host,
           (row_number() OVER (PARTITION BY host ORDER BY in_links DESC, created_at, id))::INT
               AS position,
           id AS url_id, url, in_links
    FROM candidates QUALIFY position <= 10"""

RECRAWL_SCHEDULE = f"""
    {_WITH_HOSTS}
    SELECT id AS url_id, host, TIMESTAMP '2024-03-01' + to_seconds(row_number() OVER (
               PARTITION BY host ORDER BY rank DESC NULLS LAST, last_crawled_at, id) - 1)
               AS fetch_at
    FROM hosted LEFT JOIN crawl_ranks ON url_id = id
    WHERE {_FETCHABLE_FILTER} AND last_crawled_at < TIMESTAMP '2024-03-01' - INTERVAL 7 DAY
      AND id NOT IN (SELECT source_url_id FROM crawl_redirects)"""

HOST_SUMMARY = f"""
    {_WITH_HOSTS}
    SELECT coalesce(host, '') AS host, count(*) AS urls, count(last_crawled_at) AS crawled,
           count(*) FILTER (queued) AS queued, count(*) FILTER (failed_tries > 0) AS failing,
           count(p.url_id) AS pages, count(source_url_id) AS redirects,
           count(*) FILTER (canonical_url_id <> id) AS aliases, coalesce(sum(rank), 0) AS rank_sum,
           max(last_crawled_at) AS last_crawled_at
    FROM hosted LEFT JOIN crawl_pages p ON p.url_id = id LEFT JOIN crawl_ranks r ON r.url_id = id
    LEFT JOIN crawl_redirects ON source_url_id = id GROUP BY 1"""
