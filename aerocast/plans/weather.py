"""Jobs that build and check the keyed daily weather table."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerocast.operators import quality as Q
from aerocast.operators import readings as R
from aerocast.plans.defaults import RUN_DATE
from aerocast.plans.feeds import WEATHER_JSON_EXPLODE_SQL
from aerocast.plans.sql_common import SERIES_CTE, WEATHER_CTE
from aerocast.session import join_path, work_dir
from aerocast.sources import weather as W
from aerocast.sources.feeds import WEATHER_MEASURES, weather_forecasts
from aerocast.sources.sinks import keyed_upsert, write_table
from aerocast.sources.tables import read_table


def _blocks(spark, data_dir):
    return read_table(spark, data_dir, "weather_blocks")


def weather_interval_explode(spark: SparkSession, data_dir: str) -> DataFrame:
    return W.weather_interval_explode(_blocks(spark, data_dir))


def usable_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    return W.usable_batches(_blocks(spark, data_dir))


def weather_ingest_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Landed weather blocks to the keyed daily weather table.

    Range rules are evaluated before the write and stored beside the table; the
    daily rows are upserted by (sensor, date), so a rerun leaves the table unchanged.
    """
    out = out_dir or work_dir(spark, "weather_ingest")
    daily = W.daily_weather_from_blocks(_blocks(spark, data_dir))
    write_table(Q.weather_rules(daily), join_path(out, "validation"))
    stored = keyed_upsert(daily, join_path(out, "weather"), ["sensor_id", "date"])
    return stored.select("sensor_id", "date", *WEATHER_MEASURES)


def keyed_upsert_weather(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Apply fetched weather rows to the keyed table so the newest fetch of each key wins.

    Rows are applied in two batches split at the median fetch time, older first; the
    newest-wins rule makes the result independent of order and idempotent.
    """
    out = out_dir or work_dir(spark, "weather_keyed")
    rows = read_table(spark, data_dir, "weather_days").select("sensor_id", "date", *WEATHER_MEASURES, "fetched_at")
    cut = rows.agg(F.percentile_approx("fetched_at", 0.5)).first()[0]
    older = rows.where(F.col("fetched_at") <= F.lit(cut)) if cut is not None else rows
    newer = rows.where(F.col("fetched_at") > F.lit(cut)) if cut is not None else rows.limit(0)
    keyed_upsert(older, out, ["sensor_id", "date"], prefer=Q.TIE_ORDER)
    stored = keyed_upsert(newer, out, ["sensor_id", "date"], prefer=Q.TIE_ORDER)
    return stored.select("sensor_id", "date", *WEATHER_MEASURES, "fetched_at")


def weather_forecast_error(spark: SparkSession, data_dir: str, as_of: dt.date = RUN_DATE) -> DataFrame:
    """Error of the weather feed's forecasts, the models' only input for days to come, against the
    weather recorded up to `as_of`; later rows of the weather table are forecasts themselves."""
    recorded = Q.latest_fetch(read_table(spark, data_dir, "weather_days").where(F.col("date") <= F.lit(as_of)))
    return Q.weather_forecast_error(weather_forecasts(read_table(spark, data_dir, "feed_payloads")), Q.in_range(recorded))


def weather_coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sensor, the days of its reading span that have no weather from the archive
    blocks (complete days) or the feed fetches: days a training row would lack weather."""
    series = R.daily_series(read_table(spark, data_dir, "station_readings"))
    from_blocks = W.daily_weather_from_blocks(_blocks(spark, data_dir)).select("sensor_id", "date")
    fetched = read_table(spark, data_dir, "weather_days").select("sensor_id", "date")
    return Q.weather_coverage(series, from_blocks.unionByName(fetched))


def conform_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.conform_schema(read_table(spark, data_dir, "weather_days"))


def validation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.validation_report(read_table(spark, data_dir, "station_readings"), read_table(spark, data_dir, "weather_days"))


# Reference SQL (DuckDB) of the jobs above, used by the tests.

# In-range, complete steps of every block.
STEPS_CTE = """
b AS (
    SELECT *, least(CAST(ceil((end_s - start_s) / interval_s) AS BIGINT),
                    greatest(len(coalesce(temperature_2m_mean, [])), len(coalesce(precipitation_sum, [])),
                             len(coalesce(wind_speed_10m_max, [])), len(coalesce(wind_direction_10m_dominant, [])))) AS n
    FROM weather_blocks
),
steps AS (
    SELECT block_id, sensor_id, CAST(to_timestamp(start_s + i * interval_s) AT TIME ZONE 'UTC' AS TIMESTAMP) AS ts,
           temperature_2m_mean[i + 1] AS temperature_2m_mean, precipitation_sum[i + 1] AS precipitation_sum,
           wind_speed_10m_max[i + 1] AS wind_speed_10m_max, wind_direction_10m_dominant[i + 1] AS wind_direction_10m_dominant
    FROM (SELECT *, unnest(range(0, greatest(n, 0))) AS i FROM b)
),
complete AS (
    SELECT * FROM steps WHERE temperature_2m_mean IS NOT NULL AND precipitation_sum IS NOT NULL
      AND wind_speed_10m_max IS NOT NULL AND wind_direction_10m_dominant IS NOT NULL
)"""

WEATHER_INTERVAL_EXPLODE_SQL = "WITH" + STEPS_CTE + "\nSELECT * FROM complete"

USABLE_BATCHES_SQL = "WITH" + STEPS_CTE + """
SELECT s.block_id, any_value(s.sensor_id) AS sensor_id,
       CAST(count(*) FILTER (WHERE s.temperature_2m_mean IS NOT NULL AND s.precipitation_sum IS NOT NULL
           AND s.wind_speed_10m_max IS NOT NULL AND s.wind_direction_10m_dominant IS NOT NULL) AS INTEGER) AS usable_days
FROM steps s GROUP BY s.block_id
HAVING count(s.temperature_2m_mean) > 0"""

WEATHER_INGEST_SQL = "WITH" + STEPS_CTE + """
SELECT sensor_id, CAST(ts AS DATE) AS date,
       arg_max(temperature_2m_mean, block_id) AS temperature_2m_mean, arg_max(precipitation_sum, block_id) AS precipitation_sum,
       arg_max(wind_speed_10m_max, block_id) AS wind_speed_10m_max,
       arg_max(wind_direction_10m_dominant, block_id) AS wind_direction_10m_dominant
FROM complete GROUP BY sensor_id, CAST(ts AS DATE)"""

KEYED_UPSERT_SQL = "WITH" + WEATHER_CTE + "\nSELECT * FROM weather"

WEATHER_FORECAST_ERROR_SQL = "WITH" + WEATHER_CTE + ", forecast AS (" + WEATHER_JSON_EXPLODE_SQL + """),
pairs AS (
    SELECT f.date - p.day AS lead, f.temperature_2m_mean AS t, f.precipitation_sum AS r, f.wind_speed_10m_max AS s, f.wind_direction_10m_dominant AS d,
           CASE WHEN w.temperature_2m_mean BETWEEN -80 AND 60 THEN w.temperature_2m_mean END AS wt,
           CASE WHEN w.precipitation_sum >= -0.1 THEN w.precipitation_sum END AS wr,
           CASE WHEN w.wind_speed_10m_max >= 0 THEN w.wind_speed_10m_max END AS ws, w.wind_direction_10m_dominant AS wd
    FROM forecast f JOIN feed_payloads p USING (payload_id) JOIN weather w ON w.sensor_id = f.sensor_id AND w.date = f.date
    WHERE w.date <= DATE '2024-12-31'
),
e AS (
    SELECT lead, 'temperature_2m_mean' AS measure, t - wt AS e FROM pairs
    UNION ALL SELECT lead, 'precipitation_sum', r - wr FROM pairs
    UNION ALL SELECT lead, 'wind_speed_10m_max', s - ws FROM pairs
    UNION ALL SELECT lead, 'wind_direction_10m_dominant', least(abs(d - wd), 360 - abs(d - wd)) FROM pairs
)
SELECT measure, CAST(lead AS INTEGER) AS lead, count(*) AS n, avg(abs(e)) AS mae, avg(e * e) AS mse
FROM e WHERE e IS NOT NULL AND NOT isnan(e) GROUP BY ALL"""

CONFORM_SCHEMA_SQL = """
SELECT sensor_id, date,
       CASE WHEN isnan(temperature_2m_mean) THEN NULL ELSE temperature_2m_mean END AS temperature_2m_mean,
       CASE WHEN isnan(precipitation_sum) THEN NULL ELSE precipitation_sum END AS precipitation_sum,
       CASE WHEN isnan(wind_speed_10m_max) THEN NULL ELSE wind_speed_10m_max END AS wind_speed_10m_max,
       CASE WHEN isnan(wind_direction_10m_dominant) THEN NULL ELSE wind_direction_10m_dominant END AS wind_direction_10m_dominant
FROM weather_days"""

VALIDATION_REPORT_SQL = """
WITH r AS (
    SELECT min(CASE WHEN isnan(pm25) THEN NULL ELSE pm25 END) AS pmin,
           count(*) FILTER (WHERE pm25 < 0 AND NOT isnan(pm25)) AS neg, count(*) AS n
    FROM station_readings
),
w AS (
    SELECT count(*) FILTER (WHERE temperature_2m_mean < -80 OR temperature_2m_mean > 60) AS t_u,
           count(*) FILTER (WHERE precipitation_sum < -0.1) AS p_u,
           count(*) FILTER (WHERE wind_speed_10m_max < 0) AS w_u, count(*) AS n
    FROM weather_days
),
k AS (SELECT coalesce(sum(c) FILTER (WHERE c > 1), 0) AS dup FROM (SELECT count(*) AS c FROM weather_days GROUP BY sensor_id, date))
SELECT 'readings_pm25_min' AS rule, pmin AS observed, neg AS unexpected_count, neg = 0 AS success FROM r
UNION ALL SELECT 'readings_row_count', n, CASE WHEN n >= 1 THEN 0 ELSE 1 END, n >= 1 FROM r
UNION ALL SELECT 'weather_temperature_range', NULL, t_u, t_u = 0 FROM w
UNION ALL SELECT 'weather_precipitation_min', NULL, p_u, p_u = 0 FROM w
UNION ALL SELECT 'weather_wind_speed_min', NULL, w_u, w_u = 0 FROM w
UNION ALL SELECT 'weather_unique_key', NULL, dup, dup = 0 FROM k
UNION ALL SELECT 'weather_row_count', n, CASE WHEN n >= 1 THEN 0 ELSE 1 END, n >= 1 FROM w"""

WEATHER_COVERAGE_GAPS_SQL = "WITH" + SERIES_CTE + "," + STEPS_CTE + """,
have AS (
    SELECT DISTINCT sensor_id, CAST(ts AS DATE) AS date FROM complete
    UNION SELECT DISTINCT sensor_id, date FROM weather_days
),
span AS (SELECT sensor_id, min(date) AS lo, max(date) AS hi FROM series GROUP BY sensor_id),
days AS (SELECT sensor_id, CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS date FROM span)
SELECT d.sensor_id, count(*) AS span_days, count(h.sensor_id) AS weather_days,
       count(*) - count(h.sensor_id) AS missing_days,
       min(d.date) FILTER (WHERE h.sensor_id IS NULL) AS first_missing
FROM days d LEFT JOIN have h ON h.sensor_id = d.sensor_id AND h.date = d.date
GROUP BY d.sensor_id"""
