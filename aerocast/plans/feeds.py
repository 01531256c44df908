"""Jobs over landed feed responses: readings, feed URLs, event times and merged history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerocast.operators import stations as ST
from aerocast.plans.stations import LINES_CTE
from aerocast.session import join_path, work_dir
from aerocast.sources import feeds as FD
from aerocast.sources.sinks import keyed_upsert, write_rejects
from aerocast.sources.station_files import station_csv_scan
from aerocast.sources.tables import read_table


def _payloads(spark, data_dir):
    return read_table(spark, data_dir, "feed_payloads")


def feed_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return FD.feed_readings(_payloads(spark, data_dir))


def station_marks(history: DataFrame) -> DataFrame:
    """High-water mark per sensor: midnight of the latest valid day in its station file."""
    return station_csv_scan(history).groupBy("sensor_id").agg(F.max("date").cast("timestamp_ntz").alias("mark"))


def feed_timed_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    marks = station_marks(read_table(spark, data_dir, "station_history"))
    return FD.feed_timed_readings(_payloads(spark, data_dir), marks)


def feed_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    return FD.feed_resolution(_payloads(spark, data_dir))


def normalize_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    return FD.normalize_event_time(_payloads(spark, data_dir))


def weather_json_explode(spark: SparkSession, data_dir: str) -> DataFrame:
    return FD.weather_json_explode(_payloads(spark, data_dir))


def merge_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored daily history plus new feed values; a stored row wins a key clash."""
    stored = ST.dedup_keep_first(read_table(spark, data_dir, "station_history")).where(F.col("pm25").isNotNull())
    new = FD.feed_readings(_payloads(spark, data_dir)).where((F.col("status") == "ok") & F.col("pm25").isNotNull())
    both = stored.select("sensor_id", "date", F.lit(0).alias("_p"), "pm25", F.lit("stored").alias("origin")).unionByName(
        new.select("sensor_id", F.col("day").alias("date"), F.lit(1).alias("_p"), "pm25", F.lit("feed").alias("origin"))
    )
    best = both.groupBy("sensor_id", "date").agg(F.min(F.struct("_p", "pm25", "origin")).alias("_b"))
    return best.select("sensor_id", "date", F.col("_b.pm25").alias("pm25"), F.col("_b.origin").alias("origin"))


def feed_ingest_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Turn each sensor-day's usable station-feed response into a timed reading.

    Rejected sensor-days are written apart with their reason; accepted readings are
    upserted by (sensor, day) into the feed readings table, which is returned.
    """
    out = out_dir or work_dir(spark, "feed_ingest")
    accepted, rejected = FD.feed_ingest(_payloads(spark, data_dir))
    write_rejects(rejected, join_path(out, "rejects"))
    stored = keyed_upsert(accepted, join_path(out, "feed_readings"), ["sensor_id", "day"], date_col="day")
    return stored.select("sensor_id", "day", "attempt", "measured_at", "pm25")


# Reference SQL (DuckDB) of the jobs above, used by the tests.

# Parsed station-feed responses.
RESPONSES_CTE = r"""
resp AS (
    SELECT payload_id, sensor_id, day, attempt, url, payload,
           json_valid(payload) AS valid_json,
           CASE WHEN json_valid(payload) THEN json_extract_string(payload, '$.status') END AS status_text,
           CASE WHEN json_valid(payload) THEN json_type(payload, '$.data') = 'OBJECT' END AS data_is_object,
           CASE WHEN json_valid(payload) THEN json_type(payload, '$.data') = 'VARCHAR'
                AND json_extract_string(payload, '$.data') = 'Unknown station' END AS unknown_station,
           CASE WHEN json_valid(payload) THEN TRY_CAST(json_extract_string(payload, '$.data.iaqi.pm25.v') AS DOUBLE) END AS pm25_value,
           CASE WHEN json_valid(payload) THEN coalesce(json_type(payload, '$.data.iaqi.pm25.v') IN ('UBIGINT', 'BIGINT', 'DOUBLE'), false) ELSE false END AS pm25_is_number,
           CASE WHEN json_valid(payload) THEN json_extract_string(payload, '$.data.time.s') END AS time_text
    FROM feed_payloads WHERE feed = 'station'
),
timed AS (
    SELECT *, TRY_CAST(replace(nullif(regexp_extract(trim(time_text), '^(\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2})', 1), ''), 'T', ' ') AS TIMESTAMP) AS measured_at
    FROM resp
)"""

FEED_READINGS_CTE = RESPONSES_CTE + """,
usable AS (
    SELECT sensor_id, day, attempt, status_text = 'ok' AND coalesce(data_is_object, false) AS ok, pm25_value,
           row_number() OVER (PARTITION BY sensor_id, day ORDER BY attempt) AS rn
    FROM resp WHERE valid_json AND NOT coalesce(unknown_station, false)
),
keys AS (SELECT DISTINCT sensor_id, day FROM resp),
feed AS (
    SELECT k.sensor_id, k.day, u.attempt,
           CASE WHEN u.attempt IS NULL THEN 'unknown_station' WHEN u.ok THEN 'ok' ELSE 'failed' END AS status,
           CASE WHEN u.ok THEN u.pm25_value END AS pm25
    FROM keys k LEFT JOIN usable u ON u.sensor_id = k.sensor_id AND u.day = k.day AND u.rn = 1
)"""

FEED_READINGS_SQL = "WITH" + FEED_READINGS_CTE + "\nSELECT * FROM feed"

FEED_TIMED_READINGS_SQL = "WITH" + RESPONSES_CTE + "," + LINES_CTE + """,
marks AS (SELECT sensor_id, CAST(max(date) AS TIMESTAMP) AS mark FROM scan GROUP BY sensor_id)
SELECT DISTINCT t.sensor_id, t.measured_at, t.pm25_value AS pm25
FROM timed t LEFT JOIN marks m USING (sensor_id)
WHERE t.status_text = 'ok' AND t.data_is_object AND t.pm25_is_number AND t.measured_at IS NOT NULL
  AND (m.mark IS NULL OR t.measured_at > m.mark)"""

FEED_RESOLUTION_SQL = "WITH" + RESPONSES_CTE + """,
geo AS (
    SELECT *, CASE WHEN valid_json AND json_type(payload, '$.data.city.geo') = 'ARRAY'
                     AND json_array_length(payload, '$.data.city.geo') = 2
                     AND json_type(payload, '$.data.city.geo[0]') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
                     AND json_type(payload, '$.data.city.geo[1]') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
                   THEN true ELSE false END AS has_geo
    FROM resp
),
best AS (
    SELECT * FROM (
        SELECT sensor_id, url, CAST(json_extract(payload, '$.data.city.geo[0]') AS DOUBLE) AS latitude,
               CAST(json_extract(payload, '$.data.city.geo[1]') AS DOUBLE) AS longitude,
               row_number() OVER (PARTITION BY sensor_id ORDER BY attempt, day, url) AS rn
        FROM geo WHERE status_text = 'ok' AND data_is_object AND has_geo
    ) WHERE rn = 1
),
sensors AS (SELECT sensor_id, bool_and(coalesce(unknown_station, false)) AS all_unknown FROM resp GROUP BY sensor_id)
SELECT s.sensor_id, b.url AS feed_url, b.latitude, b.longitude,
       CASE WHEN b.url IS NOT NULL THEN NULL WHEN s.all_unknown THEN 'unknown_station' ELSE 'no_geo' END AS reason
FROM sensors s LEFT JOIN best b USING (sensor_id)"""

NORMALIZE_EVENT_TIME_SQL = "WITH" + RESPONSES_CTE + """
SELECT payload_id, measured_at, CAST(measured_at AS DATE) AS day FROM timed WHERE data_is_object"""

WEATHER_JSON_EXPLODE_SQL = r"""
WITH w AS (
    SELECT payload_id, sensor_id,
           from_json(payload, '{"daily": {"time": ["VARCHAR"], "temperature_2m_mean": ["DOUBLE"],
               "precipitation_sum": ["DOUBLE"], "wind_speed_10m_max": ["DOUBLE"],
               "wind_direction_10m_dominant": ["DOUBLE"]}}') AS j
    FROM feed_payloads WHERE feed = 'weather' AND json_valid(payload)
),
e AS (
    SELECT payload_id, sensor_id, j, unnest(generate_series(1, len(j.daily.time))) AS i FROM w
    WHERE j.daily.time IS NOT NULL
)
SELECT payload_id, sensor_id,
       CASE WHEN regexp_matches(trim(j.daily.time[i]), '^\d{4}-\d{2}-\d{2}$') THEN TRY_CAST(trim(j.daily.time[i]) AS DATE) END AS date,
       j.daily.temperature_2m_mean[i] AS temperature_2m_mean, j.daily.precipitation_sum[i] AS precipitation_sum,
       j.daily.wind_speed_10m_max[i] AS wind_speed_10m_max, j.daily.wind_direction_10m_dominant[i] AS wind_direction_10m_dominant
FROM e
WHERE CASE WHEN regexp_matches(trim(j.daily.time[i]), '^\d{4}-\d{2}-\d{2}$') THEN TRY_CAST(trim(j.daily.time[i]) AS DATE) END IS NOT NULL"""

MERGE_HISTORY_SQL = "WITH" + LINES_CTE + "," + FEED_READINGS_CTE + """,
stored AS (
    SELECT sensor_id, date, arg_min(median, line_no) AS pm25 FROM lines WHERE date IS NOT NULL GROUP BY ALL
),
s AS (SELECT sensor_id, date, pm25, 'stored' AS origin FROM stored WHERE pm25 IS NOT NULL),
n AS (SELECT sensor_id, day AS date, pm25, 'feed' AS origin FROM feed WHERE status = 'ok' AND pm25 IS NOT NULL)
SELECT * FROM s
UNION ALL SELECT * FROM n WHERE NOT EXISTS (SELECT 1 FROM s WHERE s.sensor_id = n.sensor_id AND s.date = n.date)"""

FEED_INGEST_SQL = "WITH" + RESPONSES_CTE + """,
usable AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY sensor_id, day ORDER BY attempt) AS rn FROM timed
        WHERE valid_json AND NOT coalesce(unknown_station, false)
    ) WHERE rn = 1
)
SELECT sensor_id, day, attempt, measured_at, pm25_value AS pm25 FROM usable
WHERE status_text = 'ok' AND data_is_object AND pm25_is_number"""
