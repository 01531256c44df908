"""Jobs that derive the daily feature table from raw readings and sensor positions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerocast.operators import features as FE
from aerocast.operators import readings as R
from aerocast.plans.sql_common import EDGES_CTE, FEATURES_CTE, LAGGED_CTE, SERIES_CTE
from aerocast.session import join_path, work_dir
from aerocast.sources.sinks import with_month, write_rejects, write_table
from aerocast.sources.tables import read_table


def _series(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.daily_series(read_table(spark, data_dir, "station_readings"))


def _edges(spark: SparkSession, data_dir: str) -> DataFrame:
    return FE.nearest_sensors(read_table(spark, data_dir, "sensor_sites"))


def lag_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Previous one to three daily values of each sensor, counted in rows."""
    return FE.lag_features(_series(spark, data_dir)).select(
        "sensor_id", "date", "pm25", "pm25_lag_1d", "pm25_lag_2d", "pm25_lag_3d"
    )


def rolling_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean of each sensor's previous three daily values."""
    return FE.rolling_mean(_series(spark, data_dir)).select("sensor_id", "date", "pm25_rolling_3d")


def calendar_lag_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lags and rolling mean over calendar days rather than rows."""
    return FE.calendar_lag_features(_series(spark, data_dir))


def nearest_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three nearest other located sensors of each located sensor."""
    return _edges(spark, data_dir)


def nearby_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Neighbour mean of the previous daily value, for every located sensor's series row."""
    sites = read_table(spark, data_dir, "sensor_sites")
    located = sites.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull()).select("sensor_id")
    f = FE.lag_features(_series(spark, data_dir), lags=(1,))
    f = FE.with_nearby_average(f, FE.nearest_sensors(sites))
    return f.join(located, "sensor_id", "left_semi").select("sensor_id", "date", "pm25_nearby_avg")


def build_features(spark: SparkSession, data_dir: str) -> DataFrame:
    # Kept, because a sensor's own features and those of its neighbours both read the daily values.
    return FE.air_quality_features(_series(spark, data_dir).persist(), _edges(spark, data_dir))


def air_quality_features(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Build the daily feature table and store it partitioned by month; returns the stored rows."""
    out = out_dir or work_dir(spark, "air_quality")
    stored = write_table(with_month(build_features(spark, data_dir)), out, partition_by=["month"])
    return stored.select("sensor_id", "date", "pm25", *FE.ENGINEERED)


def complete_feature_rows(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Feature rows with every feature present; the others are written apart with a reason."""
    kept, dropped = FE.complete_feature_rows(build_features(spark, data_dir))
    write_rejects(dropped, join_path(out_dir or work_dir(spark, "complete_feature_rows"), "dropped"))
    return kept


def feature_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return FE.feature_null_profile(build_features(spark, data_dir))


# Reference SQL (DuckDB) of the jobs above, used by the tests.

LAG_FEATURES_SQL = "WITH" + LAGGED_CTE + """
SELECT sensor_id, date, pm25, pm25_lag_1d, pm25_lag_2d, pm25_lag_3d FROM lagged"""

ROLLING_MEAN_SQL = "WITH" + LAGGED_CTE + """
SELECT sensor_id, date, pm25_rolling_3d FROM lagged"""

CALENDAR_LAG_FEATURES_SQL = "WITH" + SERIES_CTE + """
SELECT s.sensor_id, s.date, l1.pm25 AS pm25_lag_1d, l2.pm25 AS pm25_lag_2d, l3.pm25 AS pm25_lag_3d,
       (SELECT avg(r.pm25) FROM series r
         WHERE r.sensor_id = s.sensor_id AND r.date BETWEEN s.date - 3 AND s.date - 1) AS pm25_rolling_3d
FROM series s
LEFT JOIN series l1 ON l1.sensor_id = s.sensor_id AND l1.date = s.date - 1
LEFT JOIN series l2 ON l2.sensor_id = s.sensor_id AND l2.date = s.date - 2
LEFT JOIN series l3 ON l3.sensor_id = s.sensor_id AND l3.date = s.date - 3"""

NEAREST_SENSORS_SQL = "WITH" + EDGES_CTE + """
SELECT sensor_id, neighbor_id, rank, distance_km FROM edges"""

NEARBY_AVERAGE_SQL = "WITH" + FEATURES_CTE + """
SELECT sensor_id, date, pm25_nearby_avg FROM features
WHERE sensor_id IN (SELECT sensor_id FROM located)"""

AIR_QUALITY_FEATURES_SQL = "WITH" + FEATURES_CTE + "\nSELECT * FROM features"

COMPLETE_FEATURE_ROWS_SQL = "WITH" + FEATURES_CTE + """
SELECT * FROM features
WHERE pm25 IS NOT NULL AND pm25_lag_1d IS NOT NULL AND pm25_lag_2d IS NOT NULL
  AND pm25_lag_3d IS NOT NULL AND pm25_rolling_3d IS NOT NULL AND pm25_nearby_avg IS NOT NULL"""

FEATURE_NULL_PROFILE_SQL = "WITH" + FEATURES_CTE + """,
have AS (SELECT * FROM features WHERE pm25 IS NOT NULL)
SELECT date, feature, count(*) AS rows, count(*) FILTER (WHERE v IS NULL) AS nulls
FROM (
    SELECT date, 'pm25_lag_1d' AS feature, pm25_lag_1d AS v FROM have
    UNION ALL SELECT date, 'pm25_lag_2d', pm25_lag_2d FROM have
    UNION ALL SELECT date, 'pm25_lag_3d', pm25_lag_3d FROM have
    UNION ALL SELECT date, 'pm25_rolling_3d', pm25_rolling_3d FROM have
    UNION ALL SELECT date, 'pm25_nearby_avg', pm25_nearby_avg FROM have
) GROUP BY date, feature"""
