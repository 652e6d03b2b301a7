"""DuckDB SQL equivalents of the ``streams`` queries, run against views named after the tables."""

from crawlweave.queries.batches_sql import VALIDATED_BATCHES
from crawlweave.queries.links_sql import host
from crawlweave.queries.search_sql import words

FINAL_PAGES = f"""
    WITH {VALIDATED_BATCHES},
    versions AS (
        SELECT url, title, description, content, icon, metadata, p.created_at, NULL AS batch_id
        FROM crawl_pages p JOIN crawl_urls ON id = url_id
        UNION ALL
        SELECT page_url, title, description, content, icon, metadata, received_at, batch_id
        FROM accepted WHERE writes_page)
    SELECT * EXCLUDE (created_at, batch_id), first(v.created_at) OVER in_time AS created_at
    FROM versions v
    WINDOW in_time AS (PARTITION BY url ORDER BY batch_id IS NOT NULL, v.created_at, batch_id)
    QUALIFY lead(url) OVER in_time IS NULL"""

FINAL_DICTIONARY = f"""
    SELECT field, term, count(DISTINCT url) AS df, count(*) AS occurrences
    FROM {words(f"({FINAL_PAGES})", "url")} GROUP BY ALL"""

EVICTION_LOG = """
    SELECT id AS url_id, url, reported_at AS evicted_at, update_id,
           (SELECT count(*) FROM crawl_links WHERE source_url_id = id)
           + (SELECT count(*) FROM crawl_links
              WHERE destination_url_id = id AND source_url_id <> id)
               AS links_lost,
           id IN (SELECT url_id FROM crawl_pages) AS had_page
    FROM failure_updates f JOIN crawl_urls USING (url) WHERE f.failed_tries >= 5
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY reported_at, update_id) = 1"""

HOURLY_THROUGHPUT = f"""
    WITH {VALIDATED_BATCHES}
    SELECT date_trunc('hour', received_at) AS hour_start, coalesce(crawler, 'unknown') AS crawler,
           count(*) AS batches,
           count(*) FILTER (batch_id IN (SELECT batch_id FROM faults)) AS rejected_batches,
           coalesce(sum(len(elements)), 0)::BIGINT AS records,
           coalesce(sum(urls), 0)::BIGINT AS kept_records
    FROM batches
    LEFT JOIN (SELECT batch_id, count(*) AS urls FROM accepted GROUP BY ALL) USING (batch_id)
    GROUP BY 1, 2"""

DISCOVERED_URLS = f"""
    WITH {VALIDATED_BATCHES},
    mentions AS (
        SELECT received_at, batch_id, unnest(addresses) AS url,
               generate_subscripts(addresses, 1) > 3 AS linked
        FROM accepted)
    SELECT url, min(received_at) AS first_seen_at,
           first(batch_id ORDER BY received_at, batch_id) AS batch_id,
           bool_and(linked) AS only_linked
    FROM mentions ANTI JOIN crawl_urls USING (url) WHERE url IS NOT NULL GROUP BY url"""

CONTENT_CHANGES = f"""
    WITH {VALIDATED_BATCHES}
    SELECT url, count(*) AS fetches, count(*) FILTER (content <> earlier) AS changes,
           max(received_at) AS last_fetched_at,
           max(received_at) FILTER (content <> earlier) AS last_changed_at
    FROM (SELECT url, received_at, coalesce('+' || content, '') AS content,
                 lag(coalesce('+' || content, ''))
                     OVER (PARTITION BY url ORDER BY received_at, batch_id) AS earlier
          FROM accepted)
    GROUP BY url"""

HOST_OUTAGES = f"""
    WITH failures AS (
        SELECT DISTINCT *, {host("url")} AS host FROM failure_updates WHERE failed_tries > 0),
    gaps AS (
        SELECT *,
               reported_at - lag(reported_at) OVER (PARTITION BY host ORDER BY reported_at) AS gap
        FROM failures WHERE host IS NOT NULL),
    bursts AS (
        SELECT *, count(*) FILTER (gap > INTERVAL 30 MINUTE)
                      OVER (PARTITION BY host ORDER BY reported_at) AS burst
        FROM gaps)
    SELECT host, min(reported_at) AS started_at, max(reported_at) AS ended_at,
           count(*) AS failures, count(DISTINCT url) AS urls
    FROM bursts GROUP BY host, burst HAVING urls >= 3"""

FAILURE_RECOVERIES = f"""
    WITH {VALIDATED_BATCHES}
    SELECT f.*, min(received_at) AS recovered_at
    FROM failure_updates f LEFT JOIN accepted a
        ON a.url = f.url AND received_at > reported_at
       AND received_at <= reported_at + INTERVAL 6 HOUR
    WHERE f.url IS NOT NULL AND failed_tries > 0 GROUP BY ALL"""
