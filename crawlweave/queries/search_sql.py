"""The results of the ``search`` queries in DuckDB's SQL, over views named after the tables.

DuckDB lower-cases letter by letter, so these do not hold for a final sigma or a dotted capital I.
"""

from crawlweave.queries.staged_sql import LOADED_STORE


def _tokenize_sql(text: str) -> str:
    return rf"regexp_extract_all(lower({text}), '[\p{{L}}\p{{N}}]+')"


def words(pages: str, key: str) -> str:
    """A subquery with one row per ``key``, ``field`` and ``term`` at each ``place``."""
    return f"""(
        SELECT {key}, field, len(tokens) AS field_length, unnest(tokens) AS term,
               generate_subscripts(tokens, 1) AS place
        FROM (SELECT {key}, unnest(['title', 'description', 'content']) AS field,
                     {_tokenize_sql("unnest([title, description, content])")} AS tokens FROM {pages}))"""


def _top_results_sql(rows: str, score: str) -> str:
    return f"""(
        SELECT *, (row_number() OVER (PARTITION BY query_id ORDER BY round({score}, 9) DESC, url_id)
                  )::INT AS position
        FROM {rows} QUALIFY position <= 10)"""


_WITH_INDEX = f"""
    WITH words AS {words("crawl_pages", "url_id")},
    postings AS (SELECT field, term, url_id, count(*) AS tf, field_length FROM words GROUP BY ALL),
    terms AS (
        SELECT field, term, df, occurrences, ln(1 + (pages - df + 0.5) / (df + 0.5)) AS idf,
               sum(occurrences) OVER (PARTITION BY field) / pages AS avgdl
        FROM (SELECT field, term, count(*) AS df, sum(tf)::BIGINT AS occurrences,
                     (SELECT count(*) FROM crawl_pages) AS pages FROM postings GROUP BY 1, 2)),
    weights AS (
        SELECT term, url_id,
               sum(idf * tf * 2.2 / (tf + 1.2 * (0.25 + 0.75 * field_length / avgdl))) AS weight
        FROM postings JOIN terms USING (field, term) GROUP BY ALL),
    asked AS (SELECT DISTINCT query_id, unnest({_tokenize_sql("query")}) AS term FROM search_queries),
    matches AS (
        SELECT query_id, url_id, sum(weight) AS text_score,
               text_score + ln(1 + (SELECT count(*) FROM crawl_urls) * coalesce(max(rank), 0))
                   AS score
        FROM asked JOIN weights USING (term) LEFT JOIN crawl_ranks USING (url_id) GROUP BY 1, 2),
    by_text AS {_top_results_sql("matches", "text_score")},
    by_text_and_rank AS {_top_results_sql("matches", "score")}"""

POSTINGS = f"{_WITH_INDEX} SELECT * FROM postings"

TERM_STATISTICS = f"{_WITH_INDEX} SELECT * FROM terms"

POSTING_CHANGES = f"""
    WITH {LOADED_STORE},
    remaining AS (
        SELECT * FROM loaded_pages
        ANTI JOIN (FROM url_requests WHERE action = 'delete') USING (url))
    SELECT url, field, term, count(*) FILTER (is_old) AS old_tf, count(*) - old_tf AS new_tf
    FROM (SELECT *, true AS is_old FROM {words("stored_pages", "url")}
          UNION ALL SELECT *, false FROM {words("remaining", "url")})
    GROUP BY url, field, term HAVING old_tf <> new_tf"""

TOP_BY_TEXT = (
    f"{_WITH_INDEX} SELECT query_id, position, url_id, text_score AS score FROM by_text"
)

TOP_BY_TEXT_AND_RANK = f"""
    {_WITH_INDEX}
    SELECT query_id, position, url_id, url, text_score, score
    FROM by_text_and_rank JOIN crawl_urls ON id = url_id"""

TOP_BY_BOOLEAN_QUERY = f"""
    {_WITH_INDEX},
    pieces AS (SELECT query_id, unnest(string_split(query, ' ')) AS piece FROM search_queries),
    signed AS (
        SELECT query_id, term, bool_or(sign = '+') AS demanded, bool_or(sign = '-') AS barred,
               count_if(demanded) OVER (PARTITION BY query_id) AS demands
        FROM (SELECT query_id, piece[1] AS sign, unnest({_tokenize_sql("piece")}) AS term FROM pieces)
        GROUP BY query_id, term),
    qualified AS (
        SELECT query_id, url_id, sum(weight) AS score FROM signed JOIN weights USING (term)
        GROUP BY 1, 2 HAVING count_if(demanded) = max(demands) AND NOT bool_or(barred))
    SELECT query_id, position, url_id, score FROM {_top_results_sql("qualified", "score")}"""

TOP_BY_PHRASE = f"""
    {_WITH_INDEX},
    phrases AS (
        SELECT query_id, len(tokens) AS size, unnest(tokens) AS term,
               generate_subscripts(tokens, 1) AS shift
        FROM (SELECT query_id, {_tokenize_sql("query")} AS tokens FROM search_queries
              WHERE trim(query, ' ') LIKE '"%"')),
    found AS (
        SELECT query_id, url_id FROM phrases JOIN words USING (term)
        GROUP BY query_id, url_id, field, place - shift HAVING count(*) = max(size)),
    counted AS (SELECT query_id, url_id, count(*) AS occurrences FROM found GROUP BY ALL)
    SELECT query_id, position, url_id, occurrences FROM {_top_results_sql("counted", "occurrences")}"""

SNIPPETS = rf"""
    {_WITH_INDEX},
    first_matches AS (
        SELECT query_id, url_id, min(place) AS hit
        FROM by_text JOIN asked USING (query_id) JOIN words USING (url_id, term)
        WHERE field = 'content' GROUP BY ALL),
    spanned AS (
        SELECT *, regexp_extract_all(content, '[\p{{L}}\p{{N}}]+[^\p{{L}}\p{{N}}]*') AS spans
        FROM crawl_pages)
    SELECT query_id, position, url, title, icon,
           regexp_replace(array_to_string(spans[greatest(hit - 5, 1):hit + 5], ''),
                          '[^\p{{L}}\p{{N}}]+$', '') AS snippet
    FROM by_text LEFT JOIN first_matches USING (query_id, url_id) JOIN spanned USING (url_id)
    JOIN crawl_urls ON id = url_id"""

LANGUAGE_FACETS = f"""
    {_WITH_INDEX},
    languages AS (
        SELECT url_id, if(json_type(parsed, '$.lang') = 'VARCHAR',
                          lower(json_extract_string(parsed, '$.lang')), 'unknown') AS lang
        FROM (SELECT url_id, try_cast(metadata AS JSON) AS parsed FROM crawl_pages))
    SELECT query_id, lang, count(*) AS pages
    FROM matches JOIN languages USING (url_id) GROUP BY ALL"""

SPELLING_SUGGESTIONS = f"""
    {_WITH_INDEX},
    known AS (SELECT term AS word, count(DISTINCT url_id) AS pages FROM words GROUP BY term),
    missing AS (
        SELECT term, count(*) AS searches FROM asked ANTI JOIN known ON word = term GROUP BY term),
    letters AS (SELECT unnest(string_split(word, '')) AS letter FROM known UNION SELECT ''),
    edits AS (
        SELECT term, searches, left(term, place) || letter || substr(term, place + rest) AS word
        FROM missing, range(length(term) + 1) places(place), range(1, 3) rests(rest), letters)
    SELECT term, searches, known.word AS suggestion, pages FROM edits LEFT JOIN known USING (word)
    QUALIFY row_number() OVER (PARTITION BY term ORDER BY pages DESC NULLS LAST, known.word) = 1"""

SEARCH_QUALITY = f"{_WITH_INDEX} " + " UNION ALL ".join(
    f"""SELECT '{ranker}' AS ranker, asked_at::DATE AS day, count(*) AS searches,
               count(position) AS found, count(*) FILTER (position = 1) AS found_first,
               avg(coalesce(1 / position, 0)) AS mean_reciprocal_rank
        FROM search_queries q
        LEFT JOIN by_{ranker} hit ON hit.query_id = q.query_id AND url_id = chosen_url_id
        WHERE chosen_url_id IS NOT NULL GROUP BY day"""
    for ranker in ("text", "text_and_rank")
)
