"""DuckDB SQL fragments shared across the jobs' reference queries."""

# Splits ``raw_line`` into a list of fields, stripping enclosing quotes; empty fields become null.
CSV_FIELDS = """list_transform(
    regexp_extract_all(raw_line || ',', '("[^"]*"|[^,]*),', 1),
    lambda field: nullif(trim(field, '"'), ''))"""

# Expressions that tokenize ``text``.
WORDS = r"regexp_extract_all(text, '[^\t-\r ]+')"
REGEX_WORDS = "regexp_extract_all(lower(text), '[a-z0-9_]+')"

LABELLED_READINGS = """
SELECT * FROM sensor_readings
WHERE time_of_day IS NOT NULL
  AND isfinite(temperature) AND isfinite(solarpower) AND isfinite(rawdata) AND isfinite(pk)"""

TEMPERATURE_AND_POWER = """
SELECT *, temperature AS x, solarpower AS y FROM sensor_readings
WHERE isfinite(temperature) AND isfinite(solarpower)"""

# Explodes each valid vector into one row per slot, including zeros.
VECTOR_ENTRIES = """
SELECT vector_id, width, slot::INT AS slot,
       CASE WHEN slots IS NULL THEN vals[slot + 1]
            ELSE coalesce(vals[list_position(slots, slot)], 0) END AS value
FROM (
    SELECT *, unnest(range(width)) AS slot
    FROM (SELECT vector_id, features.* FROM feature_vectors)
    WHERE width >= 1
      AND len(vals) = coalesce(len(slots), width)
      AND len(list_filter(vals, lambda v: isfinite(v))) = len(vals)
      AND (slots IS NULL OR len(slots) = len(list_filter(
          slots, lambda s, i: s >= 0 AND s < width AND (i = 1 OR s > slots[i - 1]))))
)"""


def is_finite_list_sql(column: str, width: int) -> str:
    """Build a predicate that checks a list has exactly ``width`` elements, all finite."""
    finite_values = f"list_filter({column}, lambda v: isfinite(v))"
    return f"(len({column}) = {width} AND len({finite_values}) = {width})"


def train_test_split_sql(key: str) -> str:
    """Build an expression that assigns a row to the train or test split by hashing ``key``."""
    hash_fraction = f"('0x' || left(md5('100:' || {key}), 8))::BIGINT / 4294967296"
    return f"CASE WHEN {hash_fraction} < 0.7 THEN 'train' ELSE 'test' END"


def frequency_index_sql(table: str, column: str) -> str:
    """Build a query that indexes a column's non-null values by descending frequency.

    Each row holds a ``category``, its index ``number`` and the number of categories ``k``.
    """
    return f"""
    SELECT {column} AS category, count(*) OVER () AS k,
           row_number() OVER (ORDER BY count(*) DESC, {column}) - 1 AS number
    FROM {table} WHERE {column} IS NOT NULL GROUP BY {column}"""


def ridge_regression_sql(source_query: str, group_key: str = "0") -> str:
    """Build a query that fits OLS and ridge regressions of ``y`` on ``x`` per group (``grp``)."""
    return f"""
    WITH examples AS (SELECT {group_key} AS grp, x, y FROM ({source_query})),
    slopes AS (
        SELECT grp, reg_param, count(*) AS n_rows, avg(x) AS mean_x, avg(y) AS mean_y,
               CASE WHEN min(x) = max(x) OR min(y) = max(y) THEN 0
                    ELSE regr_slope(y, x) / (1 + reg_param / stddev_pop(y)) END AS slope
        FROM (SELECT *, unnest([0, 100]::DOUBLE[]) AS reg_param FROM examples)
        GROUP BY grp, reg_param
    )
    SELECT grp, reg_param, n_rows, slope, mean_y - slope * mean_x AS intercept,
           sqrt(avg(pow(y - mean_y - slope * (x - mean_x), 2))) AS rmse
    FROM slopes JOIN examples USING (grp)
    GROUP BY grp, reg_param, n_rows, slope, mean_x, mean_y"""


def prediction_sql(models_table: str, reg_param: int, x: str) -> str:
    """Build an expression scoring ``x`` with a ``ridge_regression_sql`` fit in ``models_table``."""
    from_clause = f"FROM {models_table} WHERE reg_param = {reg_param}"
    return f"((SELECT intercept {from_clause}) + (SELECT slope {from_clause}) * {x})"
