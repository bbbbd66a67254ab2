"""DuckDB reference queries for the similarity jobs, computed exactly without hashing."""

from featureloom.jobs.inputs_sql import is_finite_list_sql
from featureloom.jobs.text_sql import word_pairs


def _valid_points_sql(table: str) -> str:
    return f"(SELECT * FROM {table} WHERE {is_finite_list_sql('features', 8)})"


def _members(sets_query: str) -> str:
    """Build a subquery exploding (id, members) into distinct non-null members with the set size."""
    return f"""(
        SELECT *, count(*) OVER (PARTITION BY id) AS size
        FROM (SELECT DISTINCT id, unnest(members) AS member FROM ({sets_query}) sets(id, members))
        WHERE member IS NOT NULL)"""


def _jaccard_join_sql(left_query: str, right_query: str) -> str:
    union_size = "(a.size + b.size - count(*))"
    return f"""
    SELECT a.id AS id_a, b.id AS id_b, 1 - count(*) / {union_size} AS distance
    FROM {_members(left_query)} a JOIN {_members(right_query)} b USING (member)
    GROUP BY a.id, b.id, a.size, b.size HAVING 5 * count(*) > 2 * {union_size}"""


def _two_nearest_sql(distances_query: str, id_col: str) -> str:
    return f"""
    SELECT *, (row_number() OVER (ORDER BY distance, {id_col}))::INT AS neighbor_rank
    FROM ({distances_query}) QUALIFY neighbor_rank <= 2"""


def _two_nearest_per_query_sql(pairs_query: str) -> str:
    return f"""
    SELECT id_b, id_a, distance,
           (row_number() OVER (PARTITION BY id_b ORDER BY distance, id_a))::INT AS neighbor_rank
    FROM ({pairs_query}) QUALIFY neighbor_rank <= 2"""


SIMILAR_POINT_PAIRS = f"""
WITH a AS MATERIALIZED {_valid_points_sql("points_a")}, b AS MATERIALIZED {_valid_points_sql("points_b")}
SELECT a.point_id AS id_a, b.point_id AS id_b, list_distance(a.features, b.features) AS distance
FROM a JOIN b ON a.features[1] BETWEEN b.features[1] - 1.5 AND b.features[1] + 1.5
WHERE distance < 1.5"""

NEAREST_POINTS = _two_nearest_per_query_sql(SIMILAR_POINT_PAIRS)

NEAREST_TO_QUERY_POINT = _two_nearest_sql(
    f"""SELECT point_id, sqrt(list_sum(list_transform(
                   features, lambda v, axis: pow(v - (axis = 1)::INT, 2)))) AS distance
        FROM {_valid_points_sql("points_a")}""",
    "point_id",
)

SIMILAR_SET_PAIRS = _jaccard_join_sql("FROM sets_a", "FROM sets_b")

NEAREST_SETS = _two_nearest_per_query_sql(SIMILAR_SET_PAIRS)

NEAREST_TO_QUERY_SET = _two_nearest_sql(
    f"""SELECT id AS set_id, 1 - count(*) / (size + 2 - count(*)) AS distance
        FROM {_members("FROM sets_a")} WHERE member IN (1, 3) GROUP BY id, size""",
    "set_id",
)

_BIGRAM_SETS = rf"""
SELECT sample_id, {word_pairs("words")}
FROM (SELECT *, regexp_extract_all(lower(text), '[^\t-\r ]+') AS words FROM text_samples)"""

_TEXT_PAIRS = _jaccard_join_sql(
    f"{_BIGRAM_SETS} WHERE label IS NOT NULL", f"{_BIGRAM_SETS} WHERE label IS NULL"
)

SIMILAR_TEXT_PAIRS = f"""
SELECT id_b AS unlabelled_id, id_a AS labelled_id, label, distance
FROM ({_TEXT_PAIRS}) JOIN text_samples ON id_a = sample_id"""
