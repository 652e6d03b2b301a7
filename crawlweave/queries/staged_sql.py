"""DuckDB SQL equivalents of the ``staged`` queries, run against views named after the tables.

The ``loaded_*`` CTEs represent the store after the load and use the URL itself as the ID.
"""

_NOW = "TIMESTAMP '2024-03-03'"
_REFERENCED_URLS = "list_concat([url, old_url, canonical_url], links)"
_VALIDATION_RULES = {
    "null_url": "url IS NULL OR list_count(links) < len(links)",
    "url_too_long": f"list_max([length(address) FOR address IN {_REFERENCED_URLS}]) > 2048",
    "icon_too_long": "length(icon) > 2048",
}
_FIRST_ERROR_CASES = " ".join(
    f"WHEN {condition} THEN '{rule}'" for rule, condition in _VALIDATION_RULES.items()
)
_CONTENT_COLUMNS = "title, description, content, icon, metadata"


def _crawl_status_sql(url_columns: str) -> str:
    return f"""
        SELECT url, if(stamped, 0, failed_tries)::SMALLINT AS failed_tries,
               queued AND NOT stamped AS queued,
               if(stamped, {_NOW}, last_crawled_at) AS last_crawled_at, created_at
        FROM (SELECT *, (url IN (SELECT unnest([{url_columns}]) FROM kept)) IS TRUE AS stamped
              FROM registered)"""


LOADED_STORE = f"""
    judged AS (
        SELECT *, coalesce(canonical_url, url) AS page_url,
               CASE {_FIRST_ERROR_CASES} WHEN content IS NULL THEN 'null_content' END AS fault
        FROM staged_pages),
    kept AS (
        SELECT * FROM judged WHERE fault IS NULL QUALIFY seq = min(seq) OVER (PARTITION BY url)),
    page_writes AS (SELECT * FROM kept QUALIFY seq = min(seq) OVER (PARTITION BY page_url)),
    unseen AS (
        SELECT * FROM (SELECT unnest({_REFERENCED_URLS}) AS url FROM kept) WHERE url IS NOT NULL
        EXCEPT SELECT url FROM crawl_urls),
    registered AS (
        SELECT url, failed_tries, queued, last_crawled_at, created_at FROM crawl_urls
        UNION ALL SELECT url, 0, false, NULL, {_NOW} FROM unseen),
    loaded_urls AS (
        SELECT r.url AS id, r.url, if(k.seq IS NULL, c.url, k.canonical_url) AS canonical_url_id
        FROM registered r LEFT JOIN kept k ON k.url = r.url LEFT JOIN crawl_urls u ON u.url = r.url
        LEFT JOIN crawl_urls c ON c.id = u.canonical_url_id),
    stored_links AS (
        SELECT s.url AS source_url, t.url AS destination_url FROM crawl_links
        JOIN crawl_urls s ON s.id = source_url_id JOIN crawl_urls t ON t.id = destination_url_id),
    found_links AS (SELECT DISTINCT url AS source_url, unnest(links) AS destination_url FROM kept),
    loaded_links(source_url_id, destination_url_id) AS (
        SELECT * FROM stored_links WHERE source_url NOT IN (SELECT url FROM kept)
        UNION ALL SELECT * FROM found_links),
    stored_redirects AS (
        SELECT s.url AS source_url, t.url AS destination_url, redirect_type, r.created_at
        FROM crawl_redirects r
        JOIN crawl_urls s ON s.id = source_url_id JOIN crawl_urls t ON t.id = destination_url_id),
    redirect_writes AS (
        SELECT * FROM kept WHERE redirect_type IS NOT NULL AND old_url <> url
        QUALIFY seq = min(seq) OVER (PARTITION BY old_url)),
    written_redirects AS (
        SELECT coalesce(w.old_url, s.source_url) AS source_url,
               coalesce(w.url, s.destination_url) AS destination_url,
               coalesce(w.redirect_type, s.redirect_type) AS redirect_type,
               coalesce(s.created_at, {_NOW}) AS created_at
        FROM stored_redirects s FULL JOIN redirect_writes w ON w.old_url = s.source_url),
    loaded_redirects(source_url_id, destination_url_id, redirect_type, created_at) AS (
        SELECT * FROM written_redirects
        WHERE source_url NOT IN (SELECT url FROM kept WHERE redirect_type IS NULL)),
    stored_pages AS (
        SELECT url, {_CONTENT_COLUMNS}, p.created_at FROM crawl_pages p JOIN crawl_urls ON id = url_id),
    loaded_pages AS (
        SELECT * FROM stored_pages WHERE url NOT IN (SELECT page_url FROM page_writes)
        UNION ALL
        SELECT page_url, {_CONTENT_COLUMNS},
               coalesce((SELECT created_at FROM stored_pages s WHERE s.url = page_url), {_NOW})
        FROM page_writes)"""

_ENDPOINT_COLUMNS = "source_url_id AS source_url, destination_url_id AS destination_url"

LOAD_OUTCOMES = f"""
    WITH {LOADED_STORE}
    SELECT j.seq,
           coalesce(j.fault, CASE WHEN k.seq IS NULL THEN 'duplicate'
                                  WHEN w.seq IS NULL THEN 'page_taken'
                                  ELSE 'merged' END) AS outcome,
           if(k.seq IS NULL, NULL, (SELECT count(*) FROM loaded_links WHERE source_url_id = k.url))
               AS stored_links,
           r.created_at AS url_created_at
    FROM judged j LEFT JOIN kept k ON k.seq = j.seq LEFT JOIN page_writes w ON w.seq = j.seq
    LEFT JOIN registered r ON r.url = k.url"""

LOADED_ROWS = f"""
    WITH {LOADED_STORE}
    SELECT 'urls' AS table_name, url, canonical_url_id AS other_url, created_at
    FROM loaded_urls JOIN registered USING (url)
    UNION ALL SELECT 'links', *, NULL FROM loaded_links
    UNION ALL SELECT 'redirects', * EXCLUDE (redirect_type) FROM loaded_redirects
    UNION ALL SELECT 'pages', url, NULL, created_at FROM loaded_pages"""

_FIRST_PER_URL = (
    "SELECT * FROM staged_pages QUALIFY seq = min(seq) OVER (PARTITION BY url)"
)

FIRST_RECORDS = (
    f"SELECT * EXCLUDE (links), len(links)::INT AS link_count FROM ({_FIRST_PER_URL})"
)

RECORD_VALIDATION_ERRORS = f"""
    WITH firsts AS ({_FIRST_PER_URL})
    SELECT seq, 'null_content' AS rule FROM firsts
    QUALIFY seq = min(seq) OVER (PARTITION BY coalesce(canonical_url, url)) AND content IS NULL
    """ + " ".join(
    f"UNION ALL SELECT seq, '{r}' FROM firsts WHERE {c}"
    for r, c in _VALIDATION_RULES.items()
)

UNSEEN_URLS = f"WITH {LOADED_STORE} SELECT * FROM unseen"

STATUS_AFTER_FETCHES = f"""
    WITH {LOADED_STORE} {_crawl_status_sql("url")} WHERE stamped OR url IN (SELECT url FROM crawl_urls)"""

STATUS_AFTER_LOAD = (
    f"WITH {LOADED_STORE} {_crawl_status_sql('url, old_url, canonical_url')}"
)

CANONICALS = f"WITH {LOADED_STORE} SELECT url, canonical_url_id AS canonical_url FROM loaded_urls"

WRITTEN_REDIRECTS = f"WITH {LOADED_STORE} SELECT * FROM written_redirects"

UNCLEARED_REDIRECTS = f"""
    WITH {LOADED_STORE}
    SELECT * FROM crawl_redirects WHERE source_url_id NOT IN (
        SELECT id FROM kept JOIN crawl_urls USING (url) WHERE kept.redirect_type IS NULL)"""

MERGED_REDIRECTS = f"""
    WITH {LOADED_STORE} SELECT {_ENDPOINT_COLUMNS}, redirect_type, created_at FROM loaded_redirects"""

EXTRACTED_LINKS = f"WITH {LOADED_STORE} SELECT * FROM found_links"

MERGED_LINKS = f"WITH {LOADED_STORE} SELECT {_ENDPOINT_COLUMNS} FROM loaded_links"

WRITTEN_PAGES = (
    f"WITH {LOADED_STORE} SELECT page_url AS url, {_CONTENT_COLUMNS} FROM page_writes"
)

MERGED_PAGES = f"WITH {LOADED_STORE} SELECT * FROM loaded_pages"

LINK_CHANGES = f"""
    WITH {LOADED_STORE}
    SELECT *, 'removed' AS change FROM (FROM stored_links EXCEPT FROM loaded_links)
    UNION ALL SELECT *, 'added' FROM (FROM loaded_links EXCEPT FROM stored_links)"""

PAGE_CHANGES = f"""
    WITH {LOADED_STORE}
    SELECT page_url AS url, seq,
           CASE WHEN s.url IS NULL THEN 'new'
                WHEN [s.title, s.description, s.content]
                     IS DISTINCT FROM [w.title, w.description, w.content] THEN 'text'
                WHEN [s.icon, s.metadata] IS DISTINCT FROM [w.icon, w.metadata] THEN 'other'
                ELSE 'same' END AS change,
           w.url <> page_url AS by_alias
    FROM page_writes w LEFT JOIN stored_pages s ON s.url = page_url"""
