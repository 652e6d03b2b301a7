"""Brute-force (all-pairs) DuckDB SQL reference versions of the vector queries. For tests only."""

_VALID_VECTORS = """
    SELECT vec_id, CAST(embedding AS DOUBLE[]) AS vector FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)"""

NEAREST_VECTORS = f"""
WITH whole AS (
    SELECT vec_id, list_transform(vector, lambda x: floor(256 * x)) AS vector FROM ({_VALID_VECTORS})
), scored AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_dot_product(q.vector, c.vector)::BIGINT AS score
    FROM whole q JOIN whole c ON q.vec_id != c.vec_id
    WHERE q.vec_id % 50 = 0
)
SELECT query_id,
    CAST(row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id) AS INTEGER) AS rank,
    vec_id, score
FROM scored QUALIFY rank <= 5"""

EMBEDDING_DUPLICATES = f"""
WITH RECURSIVE directed AS (
    SELECT * FROM ({_VALID_VECTORS}) WHERE list_dot_product(vector, vector) > 0
), links AS (
    SELECT a.vec_id, b.vec_id AS other
    FROM directed a JOIN directed b
        ON a.vec_id != b.vec_id AND list_cosine_similarity(a.vector, b.vector) >= 0.95
), reached(vec_id, other) AS (
    SELECT vec_id, vec_id FROM embeddings
    UNION
    SELECT reached.vec_id, links.other FROM reached JOIN links ON reached.other = links.vec_id
)
SELECT vec_id, (SELECT count(*) FROM links WHERE links.vec_id = reached.vec_id) AS n_links,
    min(other) AS component_id, min(other) = vec_id AS kept
FROM reached GROUP BY vec_id"""
