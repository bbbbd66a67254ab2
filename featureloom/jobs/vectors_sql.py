"""DuckDB reference queries for the vector jobs."""

from featureloom.jobs.inputs_sql import VECTOR_ENTRIES, is_finite_list_sql

_FINITE_USERS = f"""
SELECT impression_id, user_features[1] AS x, user_features[2] AS y, user_features[3] AS z
FROM impressions WHERE {is_finite_list_sql("user_features", 3)}"""

_SIZED_USERS = """
SELECT *, user_features[1] AS v0, user_features[2] AS v1, user_features[3] AS v2 FROM impressions
WHERE len(user_features) = 3 AND NOT (isnan(v0) OR isnan(v1) OR isnan(v2))"""

# DCT coefficient at index ``slot`` for the list ``x``.
_DCT_COEFFICIENT = """sqrt(IF(slot = 0, 1, 2) / len(x)) * list_sum(
    list_transform(x, lambda v, j: v * cos(pi() * slot * (2 * j - 1) / (2 * len(x)))))"""

NONZERO_ENTRIES = f"SELECT * FROM ({VECTOR_ENTRIES}) WHERE value != 0"

FIRST_ENTRIES = f"SELECT vector_id, value FROM ({VECTOR_ENTRIES}) WHERE slot = 0"

SECOND_ENTRIES = f"SELECT vector_id, value FROM ({VECTOR_ENTRIES}) WHERE slot = 1"

NORMALIZED_ENTRIES = f"""
SELECT vector_id, slot,
       IF(value = 0, 0, value / sum(abs(value)) OVER vector) AS l1_value,
       IF(value = 0, 0, value / max(abs(value)) OVER vector) AS linf_value
FROM ({VECTOR_ENTRIES}) WINDOW vector AS (PARTITION BY vector_id)"""

DCT_COEFFICIENTS = f"""
SELECT vector_id, slot, {_DCT_COEFFICIENT} AS coefficient
FROM (
    SELECT vector_id, list(value ORDER BY slot) AS x, unnest(list(slot)) AS slot
    FROM ({VECTOR_ENTRIES}) GROUP BY vector_id
)"""

MIN_MAX_SCALED_ENTRIES = f"""
SELECT vector_id, slot, IF(low = high, 0.5, (value - low) / (high - low)) AS scaled
FROM (
    SELECT *, min(value) OVER of_slot AS low, max(value) OVER of_slot AS high
    FROM ({VECTOR_ENTRIES}) WHERE width = 12 WINDOW of_slot AS (PARTITION BY slot)
)"""

MAX_ABS_SCALED_ENTRIES = f"""
SELECT vector_id, slot, value / max(abs(value)) OVER (PARTITION BY slot) AS scaled
FROM ({VECTOR_ENTRIES}) WHERE width = 12 AND value != 0"""

WEIGHTED_USER_FEATURES = f"""
SELECT impression_id, 0 * x AS v0, 1 * y AS v1, 2 * z AS v2 FROM ({_FINITE_USERS})"""

_MONOMIALS = ", ".join(
    f"pow(x, {i}) * pow(y, {j}) * pow(z, {k})"
    for k in range(4)
    for j in range(4)
    for i in range(4)
    if 1 <= i + j + k <= 3
)

POLYNOMIAL_USER_FEATURES = f"""
SELECT impression_id, unnest(range(19))::INT AS slot, unnest([{_MONOMIALS}]) AS value
FROM ({_FINITE_USERS})"""

SIZED_USER_FEATURES = f"SELECT impression_id, v0, v1, v2 FROM ({_SIZED_USERS})"

ASSEMBLED_IMPRESSIONS = f"""
SELECT impression_id, hour_of_day::DOUBLE AS f0, mobile AS f1, v0 AS f2, v1 AS f3, v2 AS f4, clicked
FROM ({_SIZED_USERS}) WHERE hour_of_day IS NOT NULL AND NOT isnan(mobile)"""

ASSEMBLED_READINGS = """
SELECT reading_id, temperature AS f0, solarpower AS f1, rawdata AS f2, pk AS f3
FROM sensor_readings WHERE isfinite(f0) AND isfinite(f1) AND isfinite(f2) AND isfinite(f3)"""

DAILY_SPECTRA = f"""
WITH hours AS (
    SELECT station_id, measured_at::DATE AS measured_on, hour(measured_at) AS hour,
           avg(solarpower) AS power
    FROM sensor_readings WHERE measured_at IS NOT NULL AND isfinite(solarpower) GROUP BY ALL
)
SELECT station_id, measured_on, slot, {_DCT_COEFFICIENT} AS coefficient
FROM (
    SELECT station_id, measured_on, list(power ORDER BY hour) AS x, unnest(range(24))::INT AS slot
    FROM hours GROUP BY station_id, measured_on HAVING count(*) = 24
)"""
