"""DuckDB reference queries that compute the final output of the streaming jobs in one batch."""

from featureloom.jobs.inputs_sql import TEMPERATURE_AND_POWER, prediction_sql
from featureloom.jobs.loggers_sql import LOGGER_RECORDS
from featureloom.jobs.regression_sql import FLEET_MODELS
from featureloom.jobs.similarity_sql import SIMILAR_POINT_PAIRS

_PREDICTION = prediction_sql("lines", 0, "temperature")

COMPLETE_LOGGER_RECORDS = f"""
SELECT * FROM ({LOGGER_RECORDS})
WHERE time IS NOT NULL
  AND NOT (isnan(temperature) OR isnan(solarpower) OR isnan(rawdata) OR isnan(pk))"""

SCORED_READINGS = f"""
WITH lines AS ({FLEET_MODELS})
SELECT reading_id, station_id, temperature, {_PREDICTION} AS prediction
FROM sensor_readings WHERE isfinite(temperature) AND EXISTS (FROM lines)"""

DAILY_ERRORS = f"""
WITH lines AS ({FLEET_MODELS})
SELECT measured_on, count(*) AS n_rows, sqrt(avg(error * error)) AS rmse
FROM (
    SELECT measured_at::DATE AS measured_on, solarpower - {_PREDICTION} AS error
    FROM ({TEMPERATURE_AND_POWER}) WHERE measured_at IS NOT NULL
) GROUP BY measured_on"""

FINAL_MODELS = FLEET_MODELS

LATEST_PREDICTIONS = f"""
WITH lines AS ({FLEET_MODELS})
SELECT *, {_PREDICTION} AS prediction
FROM (
    SELECT DISTINCT ON (reading_id) * FROM (
        SELECT reading_id, received_at, IF(isfinite(temperature), temperature, NULL) AS temperature
        FROM sensor_readings
    ) ORDER BY reading_id, received_at DESC, temperature DESC NULLS LAST
) WHERE EXISTS (FROM lines)"""

MATCHED_POINTS = f"SELECT id_b, id_a, distance FROM ({SIMILAR_POINT_PAIRS})"
