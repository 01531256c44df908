"""SQL fragments shared by the reference queries that test the jobs in DuckDB.

Each job module keeps the full reference SQL of its queries beside the code as
`*_SQL` constants, built from these fragments; tests run them over the same tables.
"""

# Valid readings, one row per reading id, with their measurement day.
VALID_READINGS_CTE = """
valid AS (
    SELECT DISTINCT reading_id, sensor_id, measured_at, received_at, pm25,
           CAST(measured_at AS DATE) AS date
    FROM station_readings
    WHERE pm25 IS NOT NULL AND NOT isnan(pm25) AND pm25 >= 0 AND pm25 <> 999.9
)"""

# Daily series: the median valid reading per sensor and day.
SERIES_CTE = VALID_READINGS_CTE + """,
series AS (
    SELECT sensor_id, date, quantile_cont(pm25, 0.5) AS pm25
    FROM valid GROUP BY sensor_id, date
)"""

# Row-counted lags and the rolling mean over the daily series.
LAGGED_CTE = SERIES_CTE + """,
lagged AS (
    SELECT sensor_id, date, pm25,
           lag(pm25, 1) OVER w AS pm25_lag_1d,
           lag(pm25, 2) OVER w AS pm25_lag_2d,
           lag(pm25, 3) OVER w AS pm25_lag_3d,
           avg(pm25) OVER (w ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING) AS pm25_rolling_3d
    FROM series
    WINDOW w AS (PARTITION BY sensor_id ORDER BY date)
)"""

# Three nearest other located sensors, by brute force over all pairs.
EDGES_CTE = """
located AS (
    SELECT sensor_id, latitude, longitude FROM sensor_sites
    WHERE latitude IS NOT NULL AND longitude IS NOT NULL
),
pairs AS (
    SELECT a.sensor_id, b.sensor_id AS neighbor_id,
           2 * 6371.0 * asin(least(sqrt(
               pow(sin((radians(b.latitude) - radians(a.latitude)) / 2), 2)
               + cos(radians(a.latitude)) * cos(radians(b.latitude))
                 * pow(sin((radians(b.longitude) - radians(a.longitude)) / 2), 2)), 1.0)) AS distance_km
    FROM located a JOIN located b ON a.sensor_id <> b.sensor_id
),
edges AS (
    SELECT * FROM (
        SELECT sensor_id, neighbor_id, distance_km,
               CAST(row_number() OVER (PARTITION BY sensor_id ORDER BY distance_km, neighbor_id) AS INTEGER) AS rank
        FROM pairs
    ) WHERE rank <= 3
)"""

# The full daily feature table.
FEATURES_CTE = LAGGED_CTE + "," + EDGES_CTE + """,
nearby AS (
    SELECT e.sensor_id, l.date, avg(l.pm25_lag_1d) AS pm25_nearby_avg
    FROM edges e JOIN lagged l ON l.sensor_id = e.neighbor_id
    WHERE l.pm25_lag_1d IS NOT NULL
    GROUP BY e.sensor_id, l.date
),
features AS (
    SELECT l.sensor_id, l.date, l.pm25, l.pm25_lag_1d, l.pm25_lag_2d, l.pm25_lag_3d,
           l.pm25_rolling_3d, n.pm25_nearby_avg
    FROM lagged l LEFT JOIN nearby n ON n.sensor_id = l.sensor_id AND n.date = l.date
)"""

# Latest fetch per weather key; ties go to the larger measures, nulls last.
WEATHER_CTE = """
weather AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT sensor_id, date, temperature_2m_mean, precipitation_sum, wind_speed_10m_max,
               wind_direction_10m_dominant, fetched_at,
               row_number() OVER (PARTITION BY sensor_id, date ORDER BY fetched_at DESC,
                   temperature_2m_mean DESC NULLS LAST, precipitation_sum DESC NULLS LAST,
                   wind_speed_10m_max DESC NULLS LAST, wind_direction_10m_dominant DESC NULLS LAST) AS rn
        FROM weather_days
    ) WHERE rn = 1
)"""

# Stored forecasts as last issued; NaN predictions are null.
LATEST_ISSUE_CTE = """
issued AS (
    SELECT sensor_id, date, days_before_forecast_day,
           CASE WHEN isnan(predicted_pm25) THEN NULL ELSE predicted_pm25 END AS predicted_pm25
    FROM stored_forecasts
    QUALIFY row_number() OVER (PARTITION BY sensor_id, date, days_before_forecast_day ORDER BY issued_at DESC) = 1
)"""

# Coordinates of every sensor, its own or its place name's; follows the gazetteer fragment.
LOCATED_CTE = """
located_all AS (
    SELECT h.sensor_id, h.street, h.city,
           CASE WHEN s.latitude IS NULL OR s.longitude IS NULL THEN g.latitude ELSE s.latitude END AS latitude,
           CASE WHEN s.latitude IS NULL OR s.longitude IS NULL THEN g.longitude ELSE s.longitude END AS longitude
    FROM header h JOIN sensor_sites s USING (sensor_id) LEFT JOIN geo g USING (sensor_id)
)"""
