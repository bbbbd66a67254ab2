"""DuckDB reference queries for the logger file jobs."""

from featureloom.jobs.inputs_sql import CSV_FIELDS

_NUMBER_PATTERN = r"'^ *(NaN|[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?) *$'"

_PARSED_LINES = f"""
SELECT file_id, trim(raw_line) = '' AS is_blank, {CSV_FIELDS} AS fields,
       list_select(fields, [1, 2, 3, 5]) AS numeric_fields,
       list_transform(
           numeric_fields, lambda f: TRY_CAST(regexp_extract(f, {_NUMBER_PATTERN}, 1) AS DOUBLE)
       ) AS numbers
FROM sensor_csv_lines"""

LOGGER_RECORDS = f"""
SELECT numbers[1] AS temperature, numbers[2] AS solarpower, numbers[3] AS rawdata,
       fields[4] AS time, numbers[4] AS pk
FROM ({_PARSED_LINES}) WHERE NOT is_blank"""

PERIOD_COUNTS = f"SELECT time, count(*) AS n_rows FROM ({LOGGER_RECORDS}) GROUP BY time"

PARSE_ERRORS_BY_FILE = f"""
SELECT file_id, count(*) AS n_lines,
       count(*) FILTER (status = 'blank') AS n_blank,
       count(*) FILTER (status = 'wrong_width') AS n_wrong_width,
       count(*) FILTER (status = 'unparsable') AS n_unparsable,
       count(*) FILTER (status = 'incomplete') AS n_incomplete,
       count(*) FILTER (status = 'complete') AS n_complete
FROM (
    SELECT file_id,
           CASE WHEN is_blank THEN 'blank'
                WHEN len(fields) != 5 THEN 'wrong_width'
                WHEN list_count(numbers) < list_count(numeric_fields) THEN 'unparsable'
                WHEN list_count(fields) < 5 OR isnan(list_max(numbers)) THEN 'incomplete'
                ELSE 'complete' END AS status
    FROM ({_PARSED_LINES})
) GROUP BY file_id"""
