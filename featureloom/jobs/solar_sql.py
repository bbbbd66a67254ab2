"""DuckDB reference queries for the solar export jobs."""

from featureloom.jobs.inputs_sql import CSV_FIELDS, prediction_sql, ridge_regression_sql

_RECORDS = f"""
SELECT {CSV_FIELDS} AS fields FROM solar_csv_lines WHERE line_no > 1 AND trim(raw_line) != ''"""

CLEAN_EXPORTS = f"""
SELECT * FROM (
    SELECT TRY_CAST(regexp_extract(fields[1], '^[+-]?[0-9]+$') AS BIGINT) AS station_no,
           TRY_CAST(regexp_extract(fields[2], '^[+-]?[0-9]+$') AS BIGINT) AS epoch_ms,
           TRY_CAST(fields[3] AS DOUBLE) AS temp,
           TRY_CAST(fields[4] AS DOUBLE) AS solarpower,
           TRY_CAST(fields[5] AS DOUBLE) AS raw_adc_count,
           fields[6] AS sky_note
    FROM ({_RECORDS}) WHERE list_count(fields[1:6]) = 6
) WHERE isfinite(temp) AND isfinite(solarpower)"""

EXPORT_MODELS = f"""
SELECT * EXCLUDE (grp)
FROM ({ridge_regression_sql(f"SELECT temp AS x, solarpower AS y FROM ({CLEAN_EXPORTS})")})"""

SCORED_EXPORTS = f"""
WITH lines AS ({EXPORT_MODELS})
SELECT station_no, epoch_ms, temp AS temperature, solarpower AS label,
       {prediction_sql("lines", 0, "temp")} AS prediction_plain,
       {prediction_sql("lines", 100, "temp")} AS prediction_ridge
FROM ({CLEAN_EXPORTS})"""

MEANS_BY_DEGREE = f"""
SELECT floor(temperature)::BIGINT AS degree, count(*) AS n_rows,
       avg(temperature) AS mean_temperature, avg(label) AS mean_solarpower,
       avg(prediction_plain) AS mean_plain, avg(prediction_ridge) AS mean_ridge
FROM ({SCORED_EXPORTS}) GROUP BY degree"""

INFERRED_COLUMNS = rf"""
WITH names AS (
    SELECT unnest(range(len(fields))) AS pos, unnest(fields) AS column_name
    FROM (SELECT DISTINCT {CSV_FIELDS} AS fields FROM solar_csv_lines WHERE line_no = 1)
),
cells AS (
    SELECT pos, fields[pos + 1] AS field, regexp_full_match(field, '[+-]?\d+') AS is_whole
    FROM (SELECT fields, unnest(range(6)) AS pos FROM ({_RECORDS}))
)
SELECT names.pos::INT AS pos, column_name,
       CASE WHEN count(field) = 0 THEN 'string'
            WHEN bool_and(is_whole) AND count(TRY_CAST(field AS INT)) = count(field) THEN 'int'
            WHEN bool_and(is_whole) THEN 'bigint'
            WHEN bool_and(regexp_full_match(field, 'NaN|[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?'))
                THEN 'double'
            ELSE 'string' END AS data_type,
       count(field) AS n_filled, count(cells.pos) - count(field) AS n_null
FROM names LEFT JOIN cells ON names.pos = cells.pos GROUP BY names.pos, column_name"""

SANITIZED_COLUMNS = f"""
SELECT * REPLACE (replace(column_name, ' ', '_') AS column_name) FROM ({INFERRED_COLUMNS})"""
