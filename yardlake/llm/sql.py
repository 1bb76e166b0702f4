"""DuckDB reference queries for the results expressible in SQL, written for clarity over speed."""

NEAREST_EMBEDDINGS = """
WITH vectors AS (
    SELECT vec_id, [floor(256 * x::DOUBLE) FOR x IN embedding] AS vector
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scores AS (
    SELECT asked.vec_id AS query_id, other.vec_id,
        list_dot_product(asked.vector, other.vector)::BIGINT AS score
    FROM vectors AS asked JOIN vectors AS other ON asked.vec_id != other.vec_id
    WHERE asked.vec_id % 50 = 0
)
SELECT query_id,
    (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INTEGER AS rank,
    vec_id, score
FROM scores
QUALIFY rank <= 5
"""

UNIGRAM_LIKELIHOODS = r"""
WITH tokens AS (
    SELECT doc_id, held_out, unnest(regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') || ['']) AS token
    FROM documents JOIN folds USING (doc_id)
), counts AS (
    SELECT token, count(*) AS c FROM tokens WHERE NOT held_out GROUP BY token
)
SELECT doc_id, held_out, count(*) AS n_tokens, count(c) AS n_known,
    (SELECT coalesce(sum(c), 0) FROM counts)::BIGINT AS train_tokens,
    fsum(log10((coalesce(c, 0) + 1) / (SELECT coalesce(sum(c), 0) + count(*) + 1 FROM counts)))
        AS base_score
FROM tokens LEFT JOIN counts USING (token)
GROUP BY doc_id, held_out
"""
