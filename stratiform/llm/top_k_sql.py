"""DuckDB reference SQL for ``top_k``, using brute-force scoring of every candidate."""

NEAREST_EMBEDDINGS = """
WITH vectors AS (
    SELECT vec_id, [floor(256 * value::DOUBLE) FOR value IN embedding] AS vector
    FROM embeddings
    WHERE len([value FOR value IN embedding IF isfinite(value)]) = len(embedding)
), scored AS (
    SELECT asked.vec_id AS query_id, stored.vec_id, list_inner_product(asked.vector, stored.vector)::BIGINT AS score
    FROM vectors AS asked JOIN vectors AS stored ON stored.vec_id <> asked.vec_id
    WHERE asked.vec_id % 50 = 0
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INTEGER AS rank, vec_id, score
FROM scored QUALIFY rank <= 5
"""
