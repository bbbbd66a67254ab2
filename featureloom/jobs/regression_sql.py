"""DuckDB reference queries for the regression jobs."""

from featureloom.jobs.inputs_sql import TEMPERATURE_AND_POWER, ridge_regression_sql

STATION_MODELS = f"""
SELECT grp AS station_id, * EXCLUDE (grp)
FROM ({ridge_regression_sql(TEMPERATURE_AND_POWER, "station_id")})"""

FLEET_MODELS = (
    f"SELECT * EXCLUDE (grp) FROM ({ridge_regression_sql(TEMPERATURE_AND_POWER)})"
)

FLEET_ERRORS = f"SELECT reg_param, n_rows, rmse FROM ({FLEET_MODELS})"

STATION_ERRORS = f"""
SELECT station_id, reg_param, count(*) AS n_rows, avg(y - intercept - slope * x) AS mean_residual,
       sqrt(avg(pow(y - intercept - slope * x, 2))) AS rmse
FROM (SELECT *, unnest([0, 100]::DOUBLE[]) AS reg_param FROM ({TEMPERATURE_AND_POWER}))
JOIN ({FLEET_MODELS}) USING (reg_param)
GROUP BY station_id, reg_param"""
