"""DuckDB reference SQL for the ``batches`` queries, run against views named after the tables."""

_STRING_FIELDS = (
    "url",
    "old_url",
    "canonical_url",
    "title",
    "description",
    "content",
    "icon",
)

VALIDATED_BATCHES = f"""
    batches AS (
        SELECT *, CASE WHEN json_valid(payload) AND regexp_matches(payload, '^\\s*\\[')
                       THEN json_extract(payload, '$[*]') END AS elements
        FROM (SELECT DISTINCT * FROM crawl_batches)),
    records AS (
        SELECT batch_id, received_at, (place - 1)::INT AS position,
               {", ".join(f"json_extract_string(element, '$.{key}') AS {key}" for key in _STRING_FIELDS)},
               coalesce(canonical_url, url) AS page_url,
               json_extract_string(element, '$.redirect_type') AS type_text,
               try_cast(regexp_extract(type_text, '^[+-]?[0-9]+$') AS INT) AS redirect_type,
               json_type(element, '$.links') AS links_type,
               if(links_type = 'ARRAY', json_extract_string(element, '$.links[*]'), NULL) AS links,
               list_concat([url, old_url, canonical_url], links) AS addresses,
               json_extract(element, '$.metadata')::VARCHAR AS metadata
        FROM (SELECT batch_id, received_at, unnest(elements) AS element,
                     generate_subscripts(elements, 1) AS place FROM batches)),
    firsts AS (
        SELECT *, count(*) OVER same_url - 1 AS dropped,
               (redirect_type IS NOT NULL AND old_url <> url) IS TRUE AS redirects
        FROM records WINDOW same_url AS (PARTITION BY batch_id, url)
        QUALIFY position = min(position) OVER same_url),
    kept AS (
        SELECT *, position = min(position) OVER (PARTITION BY batch_id, page_url) AS writes_page,
               position = min(position) OVER (PARTITION BY batch_id, old_url, redirects)
                   AND redirects AS writes_redirect
        FROM firsts),
    faults AS (
        SELECT batch_id, -1 AS position, 'not_an_array' AS rule FROM batches
        WHERE payload IS NOT NULL AND elements IS NULL
        UNION ALL SELECT batch_id, position, 'bad_redirect_type' FROM records
        WHERE type_text IS NOT NULL AND redirect_type IS NULL
        UNION ALL SELECT batch_id, position, 'null_url' FROM kept
        WHERE url IS NULL OR list_count(links) < len(links)
        UNION ALL SELECT batch_id, position, 'url_too_long' FROM kept
        WHERE list_max([length(address) FOR address IN addresses]) > 2048
        UNION ALL SELECT batch_id, position, 'icon_too_long' FROM kept WHERE length(icon) > 2048
        UNION ALL SELECT batch_id, position, 'links_not_array' FROM kept WHERE links_type <> 'ARRAY'
        UNION ALL SELECT batch_id, position, 'null_content' FROM kept
        WHERE writes_page AND content IS NULL),
    accepted AS (SELECT * FROM kept WHERE batch_id NOT IN (SELECT batch_id FROM faults))"""

BATCH_RECORDS = f"""
    WITH {VALIDATED_BATCHES}
    SELECT batch_id, position, {", ".join(_STRING_FIELDS)}, redirect_type, len(links)::INT AS link_count,
           metadata
    FROM records"""

BATCH_VALIDATION_ERRORS = f"WITH {VALIDATED_BATCHES} SELECT * FROM faults"

ACCEPTED_RECORDS = f"""
    WITH {VALIDATED_BATCHES}
    SELECT batch_id, url, position, received_at, page_url, dropped, writes_page, writes_redirect
    FROM accepted"""
