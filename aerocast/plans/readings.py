"""Jobs over raw readings: daily statistics, the daily series and reading checks."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerocast.operators import readings as R
from aerocast.plans.defaults import HIGH_WATER_CUTOFF, REFRESH_NOW, RUN_DATE
from aerocast.plans.sql_common import SERIES_CTE, VALID_READINGS_CTE
from aerocast.session import join_path, work_dir
from aerocast.sources.sinks import with_month, write_rejects, write_table
from aerocast.sources.tables import read_table


def _readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "station_readings")


def daily_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily count, min, max, quartiles and sample deviation of PM2.5 per sensor."""
    return R.daily_rollup(_readings(spark, data_dir))


def readings_rollup_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Roll raw readings up to the month-partitioned daily statistics table.

    Invalid readings are kept apart with their reason; returns the stored table.
    """
    out = out_dir or work_dir(spark, "readings_rollup")
    readings = _readings(spark, data_dir)
    sites = read_table(spark, data_dir, "sensor_sites")
    q = R.readings_quarantine(readings, sites)
    # Unknown sensors stay in the daily table; only value faults are rejected here.
    write_rejects(q.where(F.col("reason").isNotNull() & (F.col("reason") != "unknown_sensor")), join_path(out, "rejects"))
    daily = R.daily_rollup(readings).select(
        "sensor_id",
        "date",
        F.col("min").alias("pm25_min"),
        F.col("max").alias("pm25_max"),
        F.col("median").alias("pm25_median"),
        F.col("q1").alias("pm25_q1"),
        F.col("q3").alias("pm25_q3"),
        F.col("stdev").alias("pm25_stdev"),
        F.col("count").alias("n"),
    )
    stored = write_table(with_month(daily), join_path(out, "daily"), partition_by=["month"])
    return stored.drop("month")


def daily_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.daily_series(_readings(spark, data_dir))


def approx_daily_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch-based daily median and 95th percentile per sensor."""
    return R.approx_daily_quantiles(_readings(spark, data_dir))


def approx_active_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct reporting sensors per day."""
    return R.approx_active_sensors(_readings(spark, data_dir))


def readings_quarantine(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Classify every distinct reading; rejected readings are written apart by reason."""
    q = R.readings_quarantine(_readings(spark, data_dir), read_table(spark, data_dir, "sensor_sites"))
    stored = write_table(q, out_dir or work_dir(spark, "readings_quarantine"), partition_by=["reason"])
    return stored.select("reading_id", "sensor_id", "reason", "copies")


def coverage_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.coverage_summary(_readings(spark, data_dir))


def sensor_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sensor, silences of more than six hours between valid readings."""
    return R.sensor_outages(_readings(spark, data_dir))


def late_arrival_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sensor-days whose median changes once readings more than a day late arrive."""
    return R.late_arrival_repair(_readings(spark, data_dir))


def recent_known_readings(spark: SparkSession, data_dir: str, as_of: dt.date = RUN_DATE) -> DataFrame:
    return R.recent_known_readings(_readings(spark, data_dir), read_table(spark, data_dir, "sensor_sites"), as_of)


def sensors_due_refresh(spark: SparkSession, data_dir: str, now: dt.datetime = REFRESH_NOW) -> DataFrame:
    return R.sensors_due_refresh(read_table(spark, data_dir, "sensor_sites"), _readings(spark, data_dir), now)


def rows_after_high_water(spark: SparkSession, data_dir: str, cutoff: dt.datetime = HIGH_WATER_CUTOFF) -> DataFrame:
    return R.rows_after_high_water(_readings(spark, data_dir), cutoff)


def new_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registered sensors with no readings yet: the backfill's work list."""
    return R.new_sensors(read_table(spark, data_dir, "sensor_sites"), _readings(spark, data_dir))


# Reference SQL (DuckDB) of the jobs above, used by the tests.

DAILY_ROLLUP_SQL = "WITH" + VALID_READINGS_CTE + """
SELECT sensor_id, date, count(*) AS count, min(pm25) AS min, max(pm25) AS max,
       quantile_cont(pm25, 0.25) AS q1, quantile_cont(pm25, 0.5) AS median,
       quantile_cont(pm25, 0.75) AS q3, stddev_samp(pm25) AS stdev
FROM valid GROUP BY sensor_id, date"""

READINGS_ROLLUP_SQL = "WITH" + VALID_READINGS_CTE + """
SELECT sensor_id, date, min(pm25) AS pm25_min, max(pm25) AS pm25_max,
       quantile_cont(pm25, 0.5) AS pm25_median, quantile_cont(pm25, 0.25) AS pm25_q1,
       quantile_cont(pm25, 0.75) AS pm25_q3, stddev_samp(pm25) AS pm25_stdev, count(*) AS n
FROM valid GROUP BY sensor_id, date"""

READINGS_QUARANTINE_SQL = """
WITH ids AS (
    SELECT reading_id, any_value(sensor_id) AS sensor_id, any_value(pm25) AS pm25, count(*) AS copies
    FROM station_readings GROUP BY reading_id
)
SELECT reading_id, sensor_id,
       CASE WHEN pm25 IS NULL OR isnan(pm25) THEN 'null_value'
            WHEN pm25 < 0 THEN 'negative_value'
            WHEN pm25 = 999.9 THEN 'fault_code'
            WHEN sensor_id NOT IN (SELECT sensor_id FROM sensor_sites) THEN 'unknown_sensor'
       END AS reason, copies
FROM ids"""

COVERAGE_SUMMARY_SQL = "WITH" + VALID_READINGS_CTE + """
SELECT (SELECT count(*) FROM station_readings) AS rows, count(*) AS valid_rows,
       count(DISTINCT sensor_id) AS sensors, count(DISTINCT date) AS days,
       min(date) AS first_day, max(date) AS last_day
FROM valid"""

SENSOR_OUTAGES_SQL = "WITH" + VALID_READINGS_CTE + """,
times AS (SELECT DISTINCT sensor_id, measured_at FROM valid),
gaps AS (
    SELECT sensor_id, measured_at AS gap_start,
           lead(measured_at) OVER (PARTITION BY sensor_id ORDER BY measured_at) AS gap_end
    FROM times
)
SELECT sensor_id, gap_start, gap_end, epoch_us(gap_end - gap_start) / 3.6e9 AS hours
FROM gaps WHERE gap_end IS NOT NULL AND epoch_us(gap_end - gap_start) / 3.6e9 > 6"""

LATE_ARRIVAL_REPAIR_SQL = "WITH" + VALID_READINGS_CTE + """,
agg AS (
    SELECT sensor_id, date,
           quantile_cont(pm25, 0.5) FILTER (WHERE received_at < CAST(date + 2 AS TIMESTAMP)) AS on_time,
           quantile_cont(pm25, 0.5) AS final,
           count(*) FILTER (WHERE received_at >= CAST(date + 2 AS TIMESTAMP)) AS late_rows
    FROM valid GROUP BY sensor_id, date
)
SELECT * FROM agg WHERE on_time IS NULL OR on_time <> final"""

RECENT_KNOWN_READINGS_SQL = "WITH" + VALID_READINGS_CTE + """
SELECT reading_id, sensor_id, measured_at, pm25 FROM valid
WHERE date BETWEEN DATE '2024-12-27' AND DATE '2024-12-31'
  AND sensor_id IN (SELECT sensor_id FROM sensor_sites)"""

SENSORS_DUE_REFRESH_SQL = """
WITH last AS (SELECT sensor_id, max(received_at) AS last_received FROM station_readings GROUP BY sensor_id)
SELECT s.sensor_id, l.last_received FROM sensor_sites s LEFT JOIN last l USING (sensor_id)
WHERE l.last_received IS NULL OR l.last_received <= TIMESTAMP '2025-01-01 00:00:00' - INTERVAL 60 MINUTE"""

ROWS_AFTER_HIGH_WATER_SQL = "WITH" + VALID_READINGS_CTE + """,
marks AS (
    SELECT sensor_id, max(measured_at) AS mark FROM valid
    WHERE received_at < TIMESTAMP '2024-12-24 00:00:00' GROUP BY sensor_id
)
SELECT v.reading_id, v.sensor_id, v.measured_at, v.pm25
FROM valid v LEFT JOIN marks m USING (sensor_id)
WHERE v.received_at >= TIMESTAMP '2024-12-24 00:00:00' AND (m.mark IS NULL OR v.measured_at > m.mark)"""

NEW_SENSORS_SQL = """
SELECT sensor_id, file_name FROM sensor_sites
WHERE sensor_id NOT IN (SELECT DISTINCT sensor_id FROM station_readings WHERE sensor_id IS NOT NULL)"""

DAILY_SERIES_SQL = "WITH" + SERIES_CTE + "\nSELECT * FROM series"
