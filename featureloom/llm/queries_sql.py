"""DuckDB reference implementations of the corpus queries that can be expressed in SQL."""

TOP_INNER_PRODUCTS = """
WITH usable AS MATERIALIZED (
    SELECT vec_id, embedding FROM embeddings
    WHERE vec_id IS NOT NULL
        AND len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
),
vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)) AS vector FROM usable
),
scores AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_dot_product(q.vector, c.vector)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id <> c.vec_id
    WHERE q.vec_id % 50 = 0
)
SELECT query_id,
    row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank,
    vec_id, score
FROM scores QUALIFY rank <= 5
"""

SHINGLE_CLUSTERS = r"""
WITH RECURSIVE numbered AS MATERIALIZED (
    SELECT row_number() OVER () AS place, doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
),
placed_words AS (
    SELECT place, len(words) AS n_words, unnest(words) AS word, generate_subscripts(words, 1) AS n
    FROM numbered
),
shingles AS MATERIALIZED (
    SELECT DISTINCT place, concat_ws(
        ' ', word, lead(word, 1) OVER text, lead(word, 2) OVER text, lead(word, 3) OVER text
    ) AS shingle
    FROM placed_words
    WINDOW text AS (PARTITION BY place ORDER BY n)
    QUALIFY n <= greatest(n_words - 3, 1)
),
sizes AS MATERIALIZED (
    SELECT place, doc_id, count(shingle) AS n_shingles
    FROM numbered LEFT JOIN shingles USING (place) GROUP BY ALL
),
meetings AS (
    SELECT a.place AS one, b.place AS other, count(*) AS n_shared
    FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL
),
links AS MATERIALIZED (
    SELECT one, other FROM meetings JOIN sizes a ON one = a.place JOIN sizes b ON other = b.place
    WHERE 100 * n_shared >= 85 * (a.n_shingles + b.n_shingles - n_shared)
),
reached(place, reached_id) AS (
    SELECT place, doc_id FROM sizes
    UNION
    SELECT other, reached_id FROM reached JOIN links ON place = one
)
SELECT doc_id, n_shingles, min(reached_id) AS component_id
FROM sizes JOIN reached USING (place) GROUP BY place, doc_id, n_shingles
"""
