"""DuckDB reference queries for the encoding jobs."""

from featureloom.jobs.inputs_sql import (
    LABELLED_READINGS,
    frequency_index_sql,
    train_test_split_sql,
)

PUBLISHER_INDICES = f"""
SELECT impression_id, publisher, number AS publisher_index
FROM impressions LEFT JOIN ({frequency_index_sql("impressions", "publisher")}) ON publisher = category"""

COUNTRY_INDICES = f"""
SELECT impression_id, number::INT AS country_index, country AS original_country
FROM impressions LEFT JOIN ({frequency_index_sql("impressions", "country")}) ON country = category"""

ONE_HOT_SLOTS = """
SELECT *, nullif(category, width) AS hot_slot FROM (
    SELECT *, max(category) OVER (PARTITION BY column_name) AS width FROM (
        SELECT impression_id, unnest(['hour_of_day', 'mobile']) AS column_name,
               unnest([hour_of_day::INT, mobile::INT]) AS category
        FROM impressions
        WHERE hour_of_day BETWEEN 0 AND 2147483646
          AND isfinite(mobile) AND mobile BETWEEN 0 AND 2147483646 AND mobile = floor(mobile)
    )
)"""

READING_FEATURES = f"""
WITH kept AS ({LABELLED_READINGS} AND sensor_model IS NOT NULL)
SELECT * FROM (
    SELECT reading_id, periods.number::INT AS label, (models.k + 3)::INT AS width,
           unnest([models.number] || range(models.k - 1, models.k + 3))::INT AS slot,
           unnest([(models.number < models.k - 1)::DOUBLE, temperature, solarpower, rawdata, pk])
               AS value
    FROM kept
    JOIN ({frequency_index_sql("kept", "sensor_model")}) models ON sensor_model = models.category
    JOIN ({frequency_index_sql("kept", "time_of_day")}) periods ON time_of_day = periods.category
) WHERE value != 0"""

COUNTRY_AND_HOUR_FEATURES = f"""
WITH kept AS (
    SELECT * FROM impressions
    WHERE isfinite(clicked) AND country IS NOT NULL AND hour_of_day IS NOT NULL
),
numbered AS (SELECT * FROM kept JOIN ({frequency_index_sql("kept", "country")}) ON country = category)
SELECT impression_id, clicked AS label, k::INT AS width, (k - 1)::INT AS slot,
       hour_of_day::DOUBLE AS value
FROM numbered
UNION ALL
SELECT impression_id, clicked, k::INT, number::INT, 1 FROM numbered WHERE number < k - 1"""

HELD_OUT_ENCODING = f"""
WITH parts AS (SELECT *, {train_test_split_sql("impression_id")} AS split FROM impressions),
training AS (SELECT * FROM parts WHERE split = 'train'),
bids AS (SELECT bid FROM training WHERE isfinite(bid))
SELECT impression_id, bid_filled,
       IF(low = high, 0.5, (bid_filled - low) / (high - low)) AS bid_scaled,
       coalesce(number, (SELECT count(DISTINCT publisher) FROM training)) AS publisher_index
FROM (
    SELECT *, IF(isfinite(bid), bid, (SELECT avg(bid) FROM bids)) AS bid_filled,
           (SELECT min(bid) FROM bids) AS low, (SELECT max(bid) FROM bids) AS high
    FROM parts WHERE split = 'test'
) LEFT JOIN ({frequency_index_sql("training", "publisher")}) ON publisher = category"""
