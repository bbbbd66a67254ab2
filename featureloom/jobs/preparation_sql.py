"""DuckDB reference queries for the preparation jobs."""

from featureloom.jobs.inputs_sql import train_test_split_sql

VECTOR_WIDTHS = "SELECT vector_id, features.width AS width, label FROM feature_vectors"

FEATURE_AND_LABEL = """
SELECT reading_id, temperature AS feature, solarpower AS label FROM sensor_readings"""

COMPLETE_READINGS = """
SELECT reading_id, station_id, measured_at, received_at, sensor_model, temperature, solarpower,
       rawdata, time_of_day, pk
FROM sensor_readings
WHERE COLUMNS(*) IS NOT NULL
  AND NOT (isnan(temperature) OR isnan(solarpower) OR isnan(rawdata) OR isnan(pk))"""

SUMS_AND_PRODUCTS = """
SELECT reading_id, temperature AS v1, solarpower AS v2, v1 + v2 AS v3, v1 * v2 AS v4
FROM sensor_readings"""

SPLIT_READINGS = f"""
SELECT reading_id, station_id, {train_test_split_sql("reading_id")} AS split FROM sensor_readings"""

SPLIT_SIZES = f"SELECT split, count(*) AS n_rows FROM ({SPLIT_READINGS}) GROUP BY split"

MEAN_IMPUTED_READINGS = """
SELECT reading_id, temperature, solarpower,
       CASE WHEN NOT isnan(temperature) THEN temperature
            ELSE avg(temperature) FILTER (isfinite(temperature)) OVER () END AS out_temperature,
       CASE WHEN NOT isnan(solarpower) THEN solarpower
            ELSE avg(solarpower) FILTER (isfinite(solarpower)) OVER () END AS out_solarpower
FROM sensor_readings"""

DAYLIGHT_FLAGS = """
SELECT reading_id, solarpower,
       coalesce(solarpower > 0.5 AND NOT isnan(solarpower), false)::DOUBLE AS binarized
FROM sensor_readings"""

POWER_BUCKETS = """
SELECT reading_id, solarpower,
       CASE WHEN isnan(solarpower) THEN 4
            WHEN solarpower >= 0.5 THEN 3
            WHEN solarpower >= 0 THEN 2
            WHEN solarpower >= -0.5 THEN 1
            WHEN solarpower IS NOT NULL THEN 0 END AS bucket
FROM sensor_readings"""
