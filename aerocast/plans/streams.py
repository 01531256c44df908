"""Streaming jobs over the landed tables, each run to completion with an available-now trigger."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aerocast.plans.sql_common import LAGGED_CTE, WEATHER_CTE
from aerocast.session import join_path, work_dir
from aerocast.streaming import jobs as S


def _source(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return S.stream_table(spark, join_path(data_dir, f"{table}.parquet"))


def stream_dedup_readings(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Raw readings ingested from a stream, each distinct reading once."""
    out = out_dir or work_dir(spark, "stream_readings")
    return S.stream_dedup_readings(_source(spark, data_dir, "station_readings"), out).drop("day")


def stream_hourly_windows(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Hourly windows of valid readings per sensor, maintained from a stream."""
    out = out_dir or work_dir(spark, "stream_hourly")
    return S.stream_hourly_windows(_source(spark, data_dir, "station_readings"), out)


def stream_weather_upsert(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The weather feed applied as a stream to the keyed weather table."""
    out = out_dir or work_dir(spark, "stream_weather")
    return S.stream_weather_upsert(_source(spark, data_dir, "weather_days"), out)


def stream_features_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Daily values with lags and rolling means, kept current from a stream of readings."""
    out = out_dir or work_dir(spark, "stream_features")
    return S.stream_features(_source(spark, data_dir, "station_readings"), out)


# Reference SQL (DuckDB) of the jobs above, used by the tests.

STREAM_DEDUP_READINGS_SQL = """
SELECT DISTINCT reading_id, sensor_id, measured_at, received_at, pm25, pm10, humidity, status FROM station_readings"""

STREAM_HOURLY_WINDOWS_SQL = """
WITH valid AS (
    SELECT DISTINCT reading_id, sensor_id, measured_at, pm25 FROM station_readings
    WHERE pm25 IS NOT NULL AND NOT isnan(pm25) AND pm25 >= 0 AND pm25 <> 999.9
)
SELECT sensor_id, date_trunc('hour', measured_at) AS window_start, count(*) AS n, avg(pm25) AS mean_pm25, max(pm25) AS max_pm25
FROM valid GROUP BY ALL"""

STREAM_WEATHER_UPSERT_SQL = "WITH" + WEATHER_CTE + "\nSELECT * FROM weather"

STREAM_FEATURES_SQL = "WITH" + LAGGED_CTE + "\nSELECT * FROM lagged"
