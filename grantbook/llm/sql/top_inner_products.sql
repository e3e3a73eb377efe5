WITH vectors AS (
    SELECT vec_id, [CAST(floor(1024 * CAST(x AS DOUBLE)) AS BIGINT) FOR x IN embedding] AS parts
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scored AS (
    SELECT asked.vec_id AS query_id, other.vec_id,
           CAST(coalesce(list_sum([two[1] * two[2] FOR two IN list_zip(asked.parts, other.parts)]), 0) AS BIGINT) AS score
    FROM (SELECT DISTINCT * FROM vectors WHERE vec_id % 100 = 0) AS asked
    JOIN vectors AS other ON other.vec_id != asked.vec_id
)
SELECT query_id, CAST(row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id) AS INTEGER) AS rank,
       vec_id, score
FROM scored
QUALIFY rank <= 10
