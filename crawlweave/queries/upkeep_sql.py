"""DuckDB SQL equivalents of the ``upkeep`` queries, run against views named after the tables."""

from crawlweave.schemas import BACKUP_COLUMNS, STORE_TABLES

URLS_TO_EVICT = "SELECT url FROM failure_updates WHERE failed_tries >= 5"


def after_deletion_ctes(deleted_urls_sql: str) -> str:
    """Build the post-deletion CTEs ``left_urls``, ``left_links`` and ``left_redirects``."""
    endpoints_exist = (
        "source_url_id NOT IN (FROM gone) AND destination_url_id NOT IN (FROM gone)"
    )
    return f"""
    gone AS (SELECT id FROM crawl_urls WHERE url IN ({deleted_urls_sql})),
    left_urls AS (
        SELECT * REPLACE (if(canonical_url_id IN (FROM gone), NULL, canonical_url_id)
                          AS canonical_url_id)
        FROM crawl_urls WHERE id NOT IN (FROM gone)),
    left_links AS (SELECT * FROM crawl_links WHERE {endpoints_exist}),
    left_redirects AS (SELECT * FROM crawl_redirects WHERE {endpoints_exist})"""


_HAS_PAGE_AND_RANK = """
    u.id IN (SELECT url_id FROM crawl_pages) AS has_page,
    u.id IN (SELECT url_id FROM crawl_ranks) AS has_rank"""


def _link_counts_sql(links_table: str) -> str:
    return f"""
    (SELECT count(*) FROM {links_table} WHERE source_url_id = u.id) AS out_links,
    (SELECT count(*) FROM {links_table} WHERE destination_url_id = u.id) AS in_links"""


def _remaining_urls_sql(deleted_urls_sql: str, failed_tries_expr: str) -> str:
    return f"""
    WITH {after_deletion_ctes(deleted_urls_sql)}
    SELECT id, {failed_tries_expr} AS failed_tries, canonical_url_id,
           (SELECT destination_url_id FROM left_redirects WHERE source_url_id = id)
               AS redirect_to_id,
           {_link_counts_sql("left_links")}, {_HAS_PAGE_AND_RANK}
    FROM left_urls u"""


def _integrity_checks_sql(store_name: str, tables: dict[str, str]) -> list[str]:
    checks = {}
    for name, spec in STORE_TABLES.items():
        count_sql = f"SELECT count(*) FROM {tables[name]} WHERE"
        checks[name, "not_null"] = (
            f"{count_sql} {' OR '.join(f'{c} IS NULL' for c in spec.required)}"
        )
        unique_keys = {"primary_key": spec.key} | (
            {"unique_url": ("url",)} if name == "urls" else {}
        )
        for rule, key in unique_keys.items():
            checks[name, rule] = f"""
                SELECT count(*) - count(DISTINCT ({", ".join(key)})) FROM {tables[name]}
                WHERE {" AND ".join(f"{column} IS NOT NULL" for column in key)}"""
        if spec.address:
            checks[name, "too_long"] = f"{count_sql} length({spec.address}) > 2048"
        for column in spec.url_ids:
            url_ids_sql = f"SELECT id FROM {tables['urls']} WHERE id IS NOT NULL"
            checks[name, column] = (
                f"{count_sql} {column} IS NOT NULL AND {column} NOT IN ({url_ids_sql})"
            )
    return [
        f"""SELECT '{store_name}' AS store, '{name}' AS table_name, '{rule}' AS rule,
                   ({sql}) AS violations""" for (name, rule), sql in checks.items()
    ]


STORE_SIZES = " UNION ALL ".join(
    f"""SELECT 'reopened' AS stage, '{name}' AS table_name, count(*) AS row_count,
               max({spec.key[0]}) AS max_url_id FROM crawl_{name}
        UNION ALL SELECT 'new', '{name}', 0, NULL"""
    for name, spec in STORE_TABLES.items()
)

URLS_AFTER_EVICTION = _remaining_urls_sql(
    URLS_TO_EVICT,
    """coalesce((SELECT last(f.failed_tries ORDER BY reported_at, update_id) FROM failure_updates f
                 WHERE f.url = u.url AND f.failed_tries IS NOT NULL), failed_tries)""",
)

URLS_AFTER_DELETION = _remaining_urls_sql(
    "SELECT url FROM url_requests WHERE action = 'delete'", "failed_tries"
)

URLS_AFTER_REKEYING = f"""
    WITH taken AS (
        SELECT DISTINCT id, new_id FROM id_changes JOIN crawl_urls USING (id) WHERE id <> new_id),
    pinned AS (
        SELECT unnest([source_url_id, destination_url_id]) FROM crawl_redirects
        UNION SELECT canonical_url_id FROM crawl_urls),
    judged AS (
        SELECT *, CASE WHEN count(*) OVER (PARTITION BY id) > 1
                         OR count(*) OVER (PARTITION BY new_id) > 1 THEN 'conflict'
                       WHEN new_id IN (SELECT id FROM crawl_urls) THEN 'id_in_use'
                       WHEN id IN (FROM pinned) THEN 'referenced'
                       ELSE 'applied' END AS status
        FROM taken),
    renumbered AS (
        SELECT DISTINCT id, url, if(status = 'applied', new_id, id) AS final_id, status
        FROM crawl_urls LEFT JOIN judged USING (id))
    SELECT url, final_id AS id, coalesce(status, 'untouched') AS status,
           {_link_counts_sql("crawl_links")},
           (SELECT max(t.final_id) FROM crawl_links JOIN renumbered t ON t.id = destination_url_id
            WHERE source_url_id = u.id) AS max_destination_id,
           {_HAS_PAGE_AND_RANK}
    FROM renumbered u"""

UNREFERENCED_URLS = """
    SELECT id, url, created_at, id IN (SELECT url_id FROM crawl_ranks) AS had_rank
    FROM crawl_urls
    WHERE last_crawled_at IS NULL AND NOT queued AND id NOT IN (
        SELECT url_id FROM crawl_pages
        UNION SELECT unnest([source_url_id, destination_url_id]) FROM crawl_links
        UNION SELECT unnest([source_url_id, destination_url_id]) FROM crawl_redirects
        UNION SELECT canonical_url_id FROM crawl_urls WHERE canonical_url_id <> id)"""

VIOLATIONS = " UNION ALL ".join(
    _integrity_checks_sql("live", {name: f"crawl_{name}" for name in STORE_TABLES})
    + _integrity_checks_sql(
        "backup",
        {
            name: f"(SELECT {column}.* FROM backup_rows WHERE {column} IS NOT NULL)"
            for name, column in BACKUP_COLUMNS.items()
        },
    )
)
