"""DuckDB reference queries for the statistics jobs."""

from featureloom.jobs.inputs_sql import (
    TEMPERATURE_AND_POWER,
    VECTOR_ENTRIES,
    REGEX_WORDS,
    is_finite_list_sql,
)


def _mean_rank_sql(value_col: str, partition_col: str) -> str:
    tie_count = f"count(*) OVER (PARTITION BY {partition_col}, {value_col})"
    return f"rank() OVER (PARTITION BY {partition_col} ORDER BY {value_col}) + ({tie_count} - 1) / 2"


def _pearson_sql(x: str, y: str) -> str:
    is_constant = f"min({x}) = max({x}) OR min({y}) = max({y})"
    return f"CASE WHEN {is_constant} THEN 'NaN'::DOUBLE ELSE corr({x}, {y}) END"


def _correlation_matrix_sql(value_expr: str) -> str:
    return f"""
    WITH entries AS (SELECT vector_id, slot, {value_expr} AS v FROM ({VECTOR_ENTRIES}) WHERE width = 12)
    SELECT a.slot AS slot_a, b.slot AS slot_b,
           CASE WHEN a.slot = b.slot THEN 1 ELSE {_pearson_sql("a.v", "b.v")} END AS correlation
    FROM entries a JOIN entries b USING (vector_id)
    GROUP BY a.slot, b.slot HAVING count(*) > 1"""


def _chi_square_sql(observations_query: str) -> str:
    """Build a query that runs a chi-square test per feature on (feature, value, label) rows.

    The p-value is 1 minus the series expansion of the regularized lower incomplete gamma function.
    """
    return f"""
    WITH seen AS ({observations_query}),
    cells AS (SELECT feature, value, label, count(*) AS observed FROM seen GROUP BY ALL),
    by_value AS (SELECT feature, value, count(*) AS n_value FROM seen GROUP BY ALL),
    by_label AS (SELECT feature, label, count(*) AS n_label FROM seen GROUP BY ALL),
    sizes AS (SELECT feature, count(*) AS n_rows FROM seen GROUP BY ALL),
    tests AS (
        SELECT feature, n_rows, (count(DISTINCT value) - 1) * (count(DISTINCT label) - 1) AS dof,
               sum(pow(coalesce(observed, 0) - expected, 2) / expected) AS statistic
        FROM (
            SELECT *, n_value * n_label / n_rows AS expected
            FROM by_value JOIN by_label USING (feature) JOIN sizes USING (feature)
        ) LEFT JOIN cells USING (feature, value, label)
        GROUP BY feature, n_rows
    ),
    tails AS (
        SELECT *, CASE
            WHEN statistic = 0 THEN 1
            WHEN statistic > 2 * dof + 200 THEN 0
            ELSE 1 - list_sum(list_transform(range(dof + 500), lambda k: exp(
                (dof / 2 + k) * ln(statistic / 2) - statistic / 2 - lgamma(dof / 2 + k + 1))))
            END AS tail
        FROM tests
    )
    SELECT feature, n_rows, statistic, dof, IF(tail < 1e-9, 0, tail) AS p_value FROM tails"""


PEARSON_MATRIX = _correlation_matrix_sql("value")

SPEARMAN_MATRIX = _correlation_matrix_sql(_mean_rank_sql("value", "slot"))

STATION_CORRELATIONS = f"""
SELECT station_id, count(*) AS n_rows, {_pearson_sql("x", "y")} AS pearson,
       {_pearson_sql("rank_x", "rank_y")} AS spearman
FROM (
    SELECT *, {_mean_rank_sql("x", "station_id")} AS rank_x, {_mean_rank_sql("y", "station_id")} AS rank_y
    FROM ({TEMPERATURE_AND_POWER})
) GROUP BY station_id"""

_SIGNALS = f"""
SELECT impression_id, clicked AS label, unnest(range(8))::INT AS feature, unnest(signals) AS value
FROM impressions WHERE clicked IN (0, 1) AND {is_finite_list_sql("signals", 8)}"""

SIGNAL_TESTS = f"SELECT feature AS slot, statistic, dof, p_value FROM ({_chi_square_sql(_SIGNALS)})"

STRONGEST_SIGNAL = f"""
SELECT impression_id, label AS clicked, feature AS slot, value FROM ({_SIGNALS})
WHERE feature = (
    SELECT slot FROM ({SIGNAL_TESTS}) ORDER BY p_value, statistic DESC, slot LIMIT 1)"""

_BINS = """
SELECT feature, label,
       (reading >= edge_low)::INT + (reading >= edge_high AND edge_high > edge_low)::INT AS value
FROM measured JOIN edges USING (feature)"""

BINNED_SENSOR_TESTS = f"""
WITH measured AS (
    SELECT feature, reading, time_of_day AS label
    FROM sensor_readings UNPIVOT (reading FOR feature IN (temperature, solarpower, rawdata, pk))
    WHERE isfinite(reading) AND time_of_day IS NOT NULL
),
edges AS (
    SELECT feature,
           list(reading ORDER BY reading)[ceil(count(*) / 3)::BIGINT] AS edge_low,
           list(reading ORDER BY reading)[ceil(2 * count(*) / 3)::BIGINT] AS edge_high
    FROM measured GROUP BY feature
)
SELECT feature, n_rows, edge_low, edge_high, statistic, dof, p_value
FROM ({_chi_square_sql(_BINS)}) JOIN edges USING (feature)"""

DISCRIMINATIVE_TERMS = f"""
WITH samples AS (SELECT * FROM text_samples WHERE text IS NOT NULL AND label IN (0, 1)),
terms AS (
    SELECT term, sum(label) AS a, sum(1 - label) AS b,
           (SELECT sum(label) FROM samples) - sum(label) AS c,
           (SELECT sum(1 - label) FROM samples) - sum(1 - label) AS d
    FROM (SELECT label, unnest(list_distinct({REGEX_WORDS})) AS term FROM samples)
    GROUP BY term
)
SELECT term, a::BIGINT AS n_positive, b::BIGINT AS n_negative,
       coalesce((a + b + c + d) * pow(a * d - b * c, 2)
                / nullif((a + b) * (c + d) * (a + c) * (b + d), 0), 0) AS statistic
FROM terms ORDER BY statistic DESC, term LIMIT 50"""
