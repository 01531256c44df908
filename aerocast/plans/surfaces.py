"""Map-surface jobs: interpolated daily surfaces over a regular grid and their colour levels."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerocast.operators import forecast as FC
from aerocast.operators import readings as R
from aerocast.operators import spatial as SP
from aerocast.operators.stations import located_sensors
from aerocast.plans.defaults import RUN_DATE
from aerocast.plans.sql_common import LATEST_ISSUE_CTE, LOCATED_CTE, SERIES_CTE
from aerocast.plans.stations import GEOCODE_CTE
from aerocast.session import work_dir
from aerocast.sources.sinks import by_folder, write_table
from aerocast.sources.tables import read_table

# Grid of the daily surfaces (40 x 40 over the configured box) and of the run-date map.
DAILY_GRID = SP.Grid(n=40)
MAP_GRID = SP.Grid(n=800)


def daily_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """(date, longitude, latitude, value): each located sensor's daily value."""
    series = R.daily_series(read_table(spark, data_dir, "station_readings"))
    sites = read_table(spark, data_dir, "sensor_sites").where(
        F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
    )
    return series.join(sites.select("sensor_id", "latitude", "longitude"), "sensor_id").select(
        "date", "longitude", "latitude", F.col("pm25").alias("value")
    )


def surface_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Daily 40 x 40 surfaces (degree distances), stored partitioned by day."""
    cells = SP.idw_surface(daily_points(spark, data_dir), DAILY_GRID)
    return write_table(by_folder(cells, "date"), out_dir or work_dir(spark, "surfaces"), partition_by=["date"]).select(
        "date", "ix", "iy", "longitude", "latitude", "value"
    )


def surface_validation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each sensor's daily value beside the one that the map shows there without it: how far the map
    can be trusted between sensors."""
    series = R.daily_series(read_table(spark, data_dir, "station_readings"))
    locations = located_sensors(read_table(spark, data_dir, "sensor_sites"), read_table(spark, data_dir, "place_names"))
    points = series.join(locations, "sensor_id").select("sensor_id", "date", "longitude", "latitude", F.col("pm25").alias("value"))
    return SP.leave_one_out(points)


def haversine_idw_surface(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily 40 x 40 surfaces with great-circle distances."""
    return SP.idw_surface(daily_points(spark, data_dir), DAILY_GRID, metric="haversine")


def idw_surface(spark: SparkSession, data_dir: str, as_of: dt.date = RUN_DATE) -> DataFrame:
    """The run date's 800 x 800 surface."""
    pts = daily_points(spark, data_dir).where(F.col("date") == F.lit(as_of))
    return SP.idw_surface(pts, MAP_GRID).select("ix", "iy", "longitude", "latitude", "value")


def forecast_surface_job(spark: SparkSession, data_dir: str, as_of: dt.date = RUN_DATE, grid: SP.Grid = MAP_GRID,
                         out_dir: str | None = None) -> DataFrame:
    """Surfaces of the run date and its six forecast days from the stored forecasts, partitioned by
    day. Fails when no day has a point."""
    points = FC.week_points(
        FC.latest_issue(read_table(spark, data_dir, "stored_forecasts")),
        R.daily_series(read_table(spark, data_dir, "station_readings").where(F.to_date("measured_at") == F.lit(as_of))),
        located_sensors(read_table(spark, data_dir, "sensor_sites"), read_table(spark, data_dir, "place_names")),
        as_of,
    )
    cells = SP.idw_surface(points, grid).withColumn("lead", F.datediff("date", F.lit(as_of)))
    stored = write_table(cells, out_dir or work_dir(spark, "forecast_surfaces"), partition_by=["date"])
    if stored.isEmpty():
        raise ValueError(f"no forecast surface for the week from {as_of}")
    return stored.select("date", "lead", "ix", "iy", "longitude", "latitude", "value")


def surface_color_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    return SP.surface_color_scale(SP.idw_surface(daily_points(spark, data_dir), DAILY_GRID))


def data_grid(sites: DataFrame, n: int = MAP_GRID.n) -> SP.Grid:
    """An n x n grid over the located sensors' padded extent (the one-row bounds)."""
    b = SP.grid_bounds(sites).first()
    if b is None or b["lon_min"] is None:
        return SP.Grid(n=n)
    return SP.Grid(n=n, lon_min=b["lon_min"], lon_max=b["lon_max"], lat_min=b["lat_min"], lat_max=b["lat_max"])


def grid_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every cell of the 800 x 800 map grid spanning the located sensors."""
    return SP.grid_points(spark, data_grid(read_table(spark, data_dir, "sensor_sites")))


def grid_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    return SP.grid_bounds(read_table(spark, data_dir, "sensor_sites"))


# Reference SQL (DuckDB) of the jobs above, used by the tests.

def _grid_sql(n: int) -> str:
    lo_lon, hi_lon, lo_lat, hi_lat = SP.DEFAULT_BOX
    return f"""
grid AS (
    SELECT CAST(i % {n} AS INTEGER) AS ix, CAST(i // {n} AS INTEGER) AS iy,
           {lo_lon} + (i % {n}) * ({hi_lon} - ({lo_lon})) / {n - 1}.0 AS longitude,
           {lo_lat} + (i // {n}) * ({hi_lat} - {lo_lat}) / {n - 1}.0 AS latitude
    FROM range(0, {n * n}) t(i)
)"""


POINTS_CTE = SERIES_CTE + """,
pts AS (
    SELECT s.date, c.longitude AS plon, c.latitude AS plat, s.pm25 AS v
    FROM series s JOIN sensor_sites c USING (sensor_id)
    WHERE c.latitude IS NOT NULL AND c.longitude IS NOT NULL
)"""

_DEG_D = "CASE WHEN sqrt(pow(g.longitude - p.plon, 2) + pow(g.latitude - p.plat, 2)) = 0 THEN 1e-10 ELSE sqrt(pow(g.longitude - p.plon, 2) + pow(g.latitude - p.plat, 2)) END"

SURFACE_SQL = "WITH" + POINTS_CTE + "," + _grid_sql(40) + f"""
SELECT p.date, g.ix, g.iy, any_value(g.longitude) AS longitude, any_value(g.latitude) AS latitude,
       sum(p.v / pow({_DEG_D}, 2)) / sum(1 / pow({_DEG_D}, 2)) AS value
FROM pts p, grid g GROUP BY p.date, g.ix, g.iy"""

_HAV = ("2 * 6371.0 * asin(least(sqrt(pow(sin((radians(p.plat) - radians(g.latitude)) / 2), 2) + cos(radians(g.latitude)) "
        "* cos(radians(p.plat)) * pow(sin((radians(p.plon) - radians(g.longitude)) / 2), 2)), 1.0))")
_HAV_D = f"CASE WHEN {_HAV} = 0 THEN 1e-10 ELSE {_HAV} END"

HAVERSINE_SURFACE_SQL = "WITH" + POINTS_CTE + "," + _grid_sql(40) + f"""
SELECT p.date, g.ix, g.iy, any_value(g.longitude) AS longitude, any_value(g.latitude) AS latitude,
       sum(p.v / pow({_HAV_D}, 2)) / sum(1 / pow({_HAV_D}, 2)) AS value
FROM pts p, grid g GROUP BY p.date, g.ix, g.iy"""

IDW_SURFACE_SQL = "WITH" + POINTS_CTE + "," + _grid_sql(800) + f"""
SELECT g.ix, g.iy, any_value(g.longitude) AS longitude, any_value(g.latitude) AS latitude,
       sum(p.v / pow({_DEG_D}, 2)) / sum(1 / pow({_DEG_D}, 2)) AS value
FROM (SELECT * FROM pts WHERE date = DATE '2024-12-31') p, grid g GROUP BY g.ix, g.iy"""

def forecast_surface_sql(n: int) -> str:
    """The week's surfaces on an n x n grid."""
    return "WITH" + SERIES_CTE + "," + GEOCODE_CTE + "," + LOCATED_CTE + "," + LATEST_ISSUE_CTE + "," + _grid_sql(n) + f""",
week AS (SELECT * FROM issued WHERE days_before_forecast_day BETWEEN 0 AND 6 AND date = DATE '2024-12-31' + days_before_forecast_day),
today AS (SELECT * FROM series WHERE date = DATE '2024-12-31'),
p AS (
    SELECT date, longitude AS plon, latitude AS plat, coalesce(t.pm25, w.predicted_pm25) AS v
    FROM week w FULL JOIN today t USING (sensor_id, date) JOIN located_all USING (sensor_id)
    WHERE coalesce(t.pm25, w.predicted_pm25) IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL
)
SELECT p.date, CAST(p.date - DATE '2024-12-31' AS INTEGER) AS lead, g.ix, g.iy, any_value(g.longitude) AS longitude,
       any_value(g.latitude) AS latitude, sum(p.v / pow({_DEG_D}, 2)) / sum(1 / pow({_DEG_D}, 2)) AS value
FROM p, grid g GROUP BY p.date, g.ix, g.iy"""


SURFACE_VALIDATION_SQL = "WITH" + SERIES_CTE + "," + GEOCODE_CTE + "," + LOCATED_CTE + """,
p AS (
    SELECT sensor_id, date, pm25 AS v, longitude, latitude FROM series JOIN located_all USING (sensor_id)
    WHERE longitude IS NOT NULL AND latitude IS NOT NULL
),
w AS (
    SELECT a.sensor_id, a.date, b.v, 1 / pow(CASE WHEN a.longitude = b.longitude AND a.latitude = b.latitude THEN 1e-10
        ELSE sqrt(pow(a.longitude - b.longitude, 2) + pow(a.latitude - b.latitude, 2)) END, 2) AS w
    FROM p a JOIN p b ON a.date = b.date AND a.sensor_id <> b.sensor_id
),
e AS (SELECT sensor_id, date, sum(v * w) / sum(w) AS estimated FROM w GROUP BY ALL)
SELECT sensor_id, date, v AS observed, estimated FROM p LEFT JOIN e USING (sensor_id, date)"""

FORECAST_SURFACE_SQL = forecast_surface_sql(800)

SURFACE_COLOR_SCALE_SQL = "WITH surf AS (" + SURFACE_SQL.replace("WITH", "WITH", 1) + """),
d AS (SELECT date, greatest(0, min(value)) AS lo, greatest(max(value), 500) AS hi FROM surf GROUP BY date)
SELECT s.date, s.ix, s.iy, CAST(least(greatest(floor(512 * (s.value - d.lo) / (d.hi - d.lo)), 0), 511) AS INTEGER) AS level
FROM surf s JOIN d USING (date)"""

GRID_BOUNDS_SQL = """
SELECT min(longitude) - 0.1 * (max(longitude) - min(longitude)) AS lon_min,
       max(longitude) + 0.1 * (max(longitude) - min(longitude)) AS lon_max,
       min(latitude) - 0.1 * (max(latitude) - min(latitude)) AS lat_min,
       max(latitude) + 0.1 * (max(latitude) - min(latitude)) AS lat_max
FROM sensor_sites WHERE latitude IS NOT NULL AND longitude IS NOT NULL"""

GRID_POINTS_SQL = "WITH b AS (" + GRID_BOUNDS_SQL + """)
SELECT CAST(g.range % 800 AS INTEGER) AS ix, CAST(g.range // 800 AS INTEGER) AS iy,
       b.lon_min + (g.range % 800) * ((b.lon_max - b.lon_min) / 799) AS longitude,
       b.lat_min + (g.range // 800) * ((b.lat_max - b.lat_min) / 799) AS latitude
FROM range(640000) g JOIN b ON true"""
