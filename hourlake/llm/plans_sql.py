"""Reference queries for the text plans that can be expressed in DuckDB SQL."""

NEAREST_EMBEDDINGS = """
WITH usable AS (
    SELECT vec_id, embedding FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
), components AS (
    SELECT vec_id, generate_subscripts(embedding, 1) AS dimension,
           floor(256 * unnest(embedding)::DOUBLE)::BIGINT AS weight
    FROM usable
), scores AS (
    SELECT query.vec_id AS query_id, other.vec_id, sum(query.weight * other.weight)::BIGINT AS score
    FROM components query JOIN components other USING (dimension)
    WHERE query.vec_id % 50 = 0 AND other.vec_id <> query.vec_id
    GROUP BY ALL
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank,
       vec_id, score
FROM scores QUALIFY rank <= 5
"""
