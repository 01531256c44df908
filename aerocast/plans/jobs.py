"""The four end-to-end jobs of a sensor network: backfill, daily refresh, training, inference.

Each job reads the landed tables, writes its keyed tables below one folder and
returns its main table. The tables of a deployment live under `tables_dir`; the
query entry points take a fresh folder below `spark.checkpoint.dir` when none is
given, so the first call of a job does the first load.

Layout below `tables_dir`:

* `air_quality/` keyed (sensor_id, date), month partitions; `weather/` the same.
* `quarantine/lines`, `quarantine/sensors`: what the backfill did not load, by reason.
* `ingest/report`: sensors loaded, skipped and failed per run.
* `validation/<table>`: expectation results checked before each write.
* `models/`: the model registry; `training_data/`: numbered training snapshots.
* `predictions/` keyed (sensor_id, date, days_before_forecast_day); `hindcast/`,
  `surfaces/`, `export/`: the inference job's products.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerocast.operators import backfill as BF
from aerocast.operators import features as FE
from aerocast.operators import forecast as FC
from aerocast.operators import quality as Q
from aerocast.operators import spatial as SP
from aerocast.operators import training as T
from aerocast.plans.defaults import RUN_DATE
from aerocast.plans.stations import GEOCODE_CTE, LINES_CTE
from aerocast.session import join_path, work_dir
from aerocast.sources import feeds as FD
from aerocast.sources import weather as W
from aerocast.sources.feeds import WEATHER_MEASURES
from aerocast.sources.sinks import append_version, keyed_upsert, read_if_exists, write_rejects, write_table
from aerocast.sources.tables import read_table

# Weather rules whose failure stops a write; range rules are reported beside the table.
BLOCKING_WEATHER_RULES = ["weather_unique_key"]
# A run with nothing new to load is not a failure.
EMPTY_OK = ("air_quality_row_count",)
# Grid of the inference job's surfaces, one for each day of the week ahead.
SURFACE_GRID = SP.Grid(n=800)
# Days of stored history the daily job revisits up to its run date.
REFRESH_DAYS = 8


def _tables(spark: SparkSession, tables_dir: str | None, name: str) -> str:
    return tables_dir or work_dir(spark, name)


def _rule_values(report: DataFrame) -> dict[str, tuple]:
    """The handful of rule rows of a report, by rule name."""
    return {r["rule"]: (r["observed"], r["unexpected_count"], r["success"]) for r in report.collect()}


def _check(report: DataFrame, path: str, blocking: list[str] | None = None, skip: tuple = ()) -> dict[str, tuple]:
    """Append a rule report to its history, then fail when a blocking rule (all but `skip`
    when None) failed."""
    stamped = report.withColumn("run_at", F.current_timestamp()).checkpoint(eager=True)
    stamped.write.mode("append").parquet(path)
    rules = _rule_values(stamped)
    failed = [k for k, (_, _, ok) in rules.items()
              if not ok and k not in skip and (blocking is None or k in blocking)]
    if failed:
        raise ValueError(f"expectation rules failed: {failed}")
    return rules


# Backfill ----------------------------------------------------------------------


def run_backfill(sites: DataFrame, history: DataFrame, blocks: DataFrame, places: DataFrame, tables: str) -> DataFrame:
    """Load every station file not stored yet into the air-quality and weather tables.

    Sensors already in the air-quality table are skipped. New sensors' neighbour
    means also see the stored sensors' lag values. Returns the stored air-quality table.
    """
    spark = sites.sparkSession
    aq_path, wx_path = join_path(tables, "air_quality"), join_path(tables, "weather")
    stored = read_if_exists(spark, aq_path)
    # Per-sensor and read several times (outcomes, neighbours, attributes): stored once.
    locations = write_table(BF.sensor_locations(sites, places), join_path(tables, "ingest", "locations_run"))
    daily = BF.station_daily_values(history)
    stored_ids = stored.select("sensor_id").distinct() if stored is not None else None
    outcomes = write_table(BF.sensor_outcomes(locations, daily, stored_ids), join_path(tables, "ingest", "sensors_run"))
    report = BF.outcome_report(outcomes).withColumn("run_at", F.current_timestamp())
    write_table(report, join_path(tables, "ingest", "report"), mode="append")
    write_rejects(outcomes.where(F.col("status") == "failed"), join_path(tables, "quarantine", "sensors"))
    write_rejects(BF.line_quarantine(history), join_path(tables, "quarantine", "lines"))

    new_ids = outcomes.where(F.col("status") == "loaded").select("sensor_id")
    usable = outcomes.where(F.col("status").isin("loaded", "skipped")).select("sensor_id")
    neighbours = locations.join(usable, "sensor_id", "left_semi")
    lags = stored.select("sensor_id", "date", "pm25_lag_1d") if stored is not None else None
    rows = BF.air_quality_rows(daily.join(new_ids, "sensor_id", "left_semi"), neighbours, lags)
    # Staged once in the shared checkpoint folder: the rules and the write read the same rows.
    rows = rows.checkpoint(eager=True)
    # Archive rows carry no fetch time, so any later feed fetch of the same day wins over them.
    weather = (
        W.daily_weather_from_blocks(blocks)
        .join(new_ids, "sensor_id", "left_semi")
        .withColumn("fetched_at", F.lit(None).cast("timestamp_ntz"))
        .checkpoint(eager=True)
    )

    aq_rules = _check(BF.air_quality_rules(rows), join_path(tables, "validation", "air_quality"), skip=EMPTY_OK)
    if aq_rules["air_quality_row_count"][0] == 0:
        # Nothing new: the stored tables stay as they are.
        return stored.select(*BF.AIR_QUALITY_COLUMNS) if stored is not None else rows
    _check(Q.weather_rules(weather), join_path(tables, "validation", "weather"), BLOCKING_WEATHER_RULES)
    # A key that comes twice fails the rules above.
    keyed_upsert(weather, wx_path, ["sensor_id", "date"], prefer=Q.TIE_ORDER, unique=True)
    return keyed_upsert(rows, aq_path, ["sensor_id", "date"], unique=True).select(*BF.AIR_QUALITY_COLUMNS)


def backfill_job(spark: SparkSession, data_dir: str, tables_dir: str | None = None) -> DataFrame:
    """First load of every sensor's station file with lag, rolling and neighbour features,
    plus its weather from the landed weather blocks."""
    tables = _tables(spark, tables_dir, "tables")
    return run_backfill(
        read_table(spark, data_dir, "sensor_sites"),
        read_table(spark, data_dir, "station_history"),
        read_table(spark, data_dir, "weather_blocks"),
        read_table(spark, data_dir, "place_names"),
        tables,
    )


# Training ----------------------------------------------------------------------


def run_training(air_quality: DataFrame, weather_days: DataFrame, tables: str) -> DataFrame:
    """Search a model per sensor and feature set, keep each sensor's best by test R²,
    register the winners, store lead-0 scored history and freeze the training rows.

    Returns the winners with the registered version.
    """
    spark = air_quality.sparkSession
    weather = Q.latest_fetch(weather_days)
    labelled = air_quality.where(F.col("pm25").isNotNull()).select("sensor_id", "date", "pm25", *FE.ENGINEERED)
    joined = T.feature_view_join(labelled, weather)
    split = T.train_test_split(joined).checkpoint(eager=True)
    version, _ = append_version(
        T.feature_sets(split).select("feature_set", "sensor_id", "date", "features", "label", "split"),
        join_path(tables, "training_data"),
        "dataset_version",
        ["feature_set"],
    )
    winners = T.best_model_per_sensor(T.best_restart(T.train_sensor_models(split))).checkpoint(eager=True)

    registry_path = join_path(tables, "models")
    registered = T.register_models(winners, read_if_exists(spark, registry_path), version)
    registered = write_table(registered, join_path(tables, "models_run", str(version)))
    registered.write.mode("append").parquet(registry_path)

    scored = T.score(joined, winners).join(joined.select("sensor_id", "date", *FE.ENGINEERED), ["sensor_id", "date"])
    lead0 = scored.select(
        "sensor_id",
        "date",
        F.lit(0).alias("days_before_forecast_day"),
        "predicted_pm25",
        *[F.col(c).alias(f"predicted_{c}") for c in FC.PREDICTED],
        F.lit("history").alias("origin"),
    )
    keyed_upsert(lead0, join_path(tables, "predictions"), ["sensor_id", "date", "days_before_forecast_day"])
    return registered


def training_job(spark: SparkSession, data_dir: str, tables_dir: str | None = None) -> DataFrame:
    """Train, select and register one model per sensor on the backfilled air-quality rows."""
    tables = _tables(spark, tables_dir, "tables")
    aq = read_if_exists(spark, join_path(tables, "air_quality"))
    if aq is None:
        aq = backfill_job(spark, data_dir, tables)
    winners = run_training(aq, read_table(spark, data_dir, "weather_days"), tables)
    return winners.select("sensor_id", "feature_set", "r2", "mse", "train_size", "test_size")


# Daily refresh -----------------------------------------------------------------


def run_daily_refresh(stored: DataFrame, locations: DataFrame, payloads: DataFrame, weather_days: DataFrame,
                      as_of: dt.date, tables: str, days: int = REFRESH_DAYS) -> DataFrame:
    """Fill missing sensor-days of the last `days` days from station-feed responses,
    recompute the features of the window and upsert both keyed tables.

    Feed readings count on the day of their own measurement time; failed responses
    are stored apart with their reason.

    Lags count rows, so each sensor's last three stored rows before the window are
    carried in, wherever they lie; rows before the window never change. New rows
    missing any engineered feature are kept out of the table and stored apart.
    Returns the window's refreshed rows.
    """
    start = as_of - dt.timedelta(days=days - 1)
    series = stored.select("sensor_id", "date", "pm25")
    window = series.where(F.col("date").between(F.lit(start), F.lit(as_of)))
    before = series.where(F.col("date") < F.lit(start))
    last3 = FE.last_rows(before, 3)
    accepted, rejected = FD.feed_ingest(payloads)
    write_rejects(rejected.withColumn("run_date", F.lit(as_of)), join_path(tables, "quarantine", "feed_responses"))
    feed = (
        FD.feed_daily_values(accepted)
        .where(F.col("date").between(F.lit(start), F.lit(as_of)))
        .join(locations.select("sensor_id"), "sensor_id", "left_semi")
    )
    # A stored value wins over a feed value for the same sensor-day.
    fills = feed.join(window, ["sensor_id", "date"], "left_anti")
    frame = last3.unionByName(window).unionByName(fills)
    rows = BF.air_quality_rows(frame, locations).where(F.col("date") >= F.lit(start))
    kept, dropped = FE.complete_feature_rows(rows)
    # Stored rows are refreshed even where a feature is now missing, so none keeps old lags.
    stored_days = window.select("sensor_id", "date")
    refreshed = dropped.drop("reason").join(stored_days, ["sensor_id", "date"], "left_semi")
    dropped = dropped.join(stored_days, ["sensor_id", "date"], "left_anti")
    kept = kept.unionByName(refreshed).checkpoint(eager=True)
    write_rejects(dropped.withColumn("run_date", F.lit(as_of)), join_path(tables, "quarantine", "incomplete_rows"))

    weather = Q.latest_fetch(
        weather_days.where(F.col("date").between(F.lit(start), F.lit(as_of + dt.timedelta(days=6))))
    ).checkpoint(eager=True)
    _check(Q.weather_rules(weather), join_path(tables, "validation", "weather_refresh"), BLOCKING_WEATHER_RULES)
    keyed_upsert(weather, join_path(tables, "weather"), ["sensor_id", "date"], prefer=Q.TIE_ORDER)
    rules = _check(BF.air_quality_rules(kept), join_path(tables, "validation", "air_quality_refresh"), skip=EMPTY_OK)
    if rules["air_quality_row_count"][0] == 0:
        return kept
    table = keyed_upsert(kept, join_path(tables, "air_quality"), ["sensor_id", "date"])
    return table.where(F.col("date").between(F.lit(start), F.lit(as_of))).select(*BF.AIR_QUALITY_COLUMNS)


def stored_locations(air_quality: DataFrame) -> DataFrame:
    """One location row per stored sensor (location columns are constant per sensor)."""
    return air_quality.groupBy("sensor_id").agg(*[F.any_value(c).alias(c) for c in BF.LOCATION_COLUMNS])


def daily_feature_job(spark: SparkSession, data_dir: str, as_of: dt.date = RUN_DATE,
                      tables_dir: str | None = None) -> DataFrame:
    """Daily refresh of the recent week from feed payloads and the latest weather fetches."""
    tables = _tables(spark, tables_dir, "tables")
    aq = read_if_exists(spark, join_path(tables, "air_quality"))
    if aq is None:
        aq = backfill_job(spark, data_dir, tables)
    return run_daily_refresh(
        aq,
        stored_locations(aq),
        read_table(spark, data_dir, "feed_payloads"),
        read_table(spark, data_dir, "weather_days"),
        as_of,
        tables,
    )


# Inference ---------------------------------------------------------------------


def run_inference(air_quality: DataFrame, weather_days: DataFrame, models: DataFrame, as_of: dt.date,
                  tables: str) -> DataFrame:
    """Forecast the next seven days of every sensor, store them, hindcast the stored
    day-ahead forecasts, interpolate each day's values onto the map grid and export JSON.

    Returns the located forecasts.
    """
    locations = stored_locations(air_quality).checkpoint(eager=True)
    series = air_quality.select("sensor_id", "date", "pm25")
    edges = FE.nearest_sensors(locations.select("sensor_id", "latitude", "longitude")).checkpoint(eager=True)
    spine = FC.inference_spine(Q.latest_fetch(weather_days), series, as_of)
    forecasts = FC.forecast_recursive(spine, edges, models)
    pred_path = join_path(tables, "predictions")
    stored = keyed_upsert(
        forecasts.withColumn("origin", F.lit("forecast")), pred_path, ["sensor_id", "date", "days_before_forecast_day"]
    )
    day_ahead = stored.where(F.col("days_before_forecast_day") == 1).select("sensor_id", "date", "predicted_pm25")
    write_table(FC.hindcast_join(day_ahead, series), join_path(tables, "hindcast"), mode="overwrite")
    points = FC.week_points(forecasts, series, locations, as_of)
    write_table(SP.idw_surface(points, SURFACE_GRID), join_path(tables, "surfaces"), partition_by=["date"])
    located = FC.forecast_with_locations(forecasts, locations)
    located = write_table(located, join_path(tables, "forecasts_located"))
    FC.forecast_json_records(located).write.mode("overwrite").json(join_path(tables, "export"))
    return located


def inference_job(spark: SparkSession, data_dir: str, as_of: dt.date = RUN_DATE,
                  tables_dir: str | None = None) -> DataFrame:
    """Daily seven-day forecast per sensor with hindcasts, map surfaces and a JSON export."""
    tables = _tables(spark, tables_dir, "tables")
    aq = read_if_exists(spark, join_path(tables, "air_quality"))
    if aq is None:
        aq = backfill_job(spark, data_dir, tables)
    registry = read_if_exists(spark, join_path(tables, "models"))
    if registry is None:
        run_training(aq, read_table(spark, data_dir, "weather_days"), tables)
        registry = spark.read.parquet(join_path(tables, "models"))
    models = T.latest_model_version(registry)
    return run_inference(aq, read_table(spark, data_dir, "weather_days"), models, as_of, tables).select(
        "sensor_id", "date", "days_before_forecast_day", "predicted_pm25",
        *[f"predicted_{c}" for c in FC.PREDICTED], "latitude", "longitude", "city", "street",
    )


# Reference SQL (DuckDB) of the backfill's air-quality table, used by the tests.

BACKFILL_AIR_QUALITY_SQL = "WITH" + LINES_CTE + "," + GEOCODE_CTE + """,
kept_lines AS (
    SELECT sensor_id, date, arg_min(median, line_no) AS pm25
    FROM lines WHERE date IS NOT NULL AND median IS NOT NULL AND median >= 0
    GROUP BY sensor_id, date
),
loc AS (
    SELECT h.sensor_id, h.street, h.city, h.country,
           CASE WHEN h.latitude IS NOT NULL AND h.longitude IS NOT NULL THEN h.latitude ELSE g.latitude END AS latitude,
           CASE WHEN h.latitude IS NOT NULL AND h.longitude IS NOT NULL THEN h.longitude ELSE g.longitude END AS longitude
    FROM header h LEFT JOIN geo g USING (sensor_id)
    WHERE h.status = 'ok'
),
kept AS (
    SELECT * FROM loc
    WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND sensor_id IN (SELECT sensor_id FROM kept_lines)
),
bf_lagged AS (
    SELECT sensor_id, date, pm25,
           lag(pm25, 1) OVER w AS pm25_lag_1d,
           lag(pm25, 2) OVER w AS pm25_lag_2d,
           lag(pm25, 3) OVER w AS pm25_lag_3d,
           avg(pm25) OVER (w ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING) AS pm25_rolling_3d
    FROM kept_lines WHERE sensor_id IN (SELECT sensor_id FROM kept)
    WINDOW w AS (PARTITION BY sensor_id ORDER BY date)
),
bf_pairs AS (
    SELECT a.sensor_id, b.sensor_id AS neighbor_id,
           2 * 6371.0 * asin(least(sqrt(
               pow(sin((radians(b.latitude) - radians(a.latitude)) / 2), 2)
               + cos(radians(a.latitude)) * cos(radians(b.latitude))
                 * pow(sin((radians(b.longitude) - radians(a.longitude)) / 2), 2)), 1.0)) AS distance_km
    FROM kept a JOIN kept b ON a.sensor_id <> b.sensor_id
),
bf_edges AS (
    SELECT * FROM (
        SELECT sensor_id, neighbor_id,
               row_number() OVER (PARTITION BY sensor_id ORDER BY distance_km, neighbor_id) AS rank
        FROM bf_pairs
    ) WHERE rank <= 3
),
bf_nearby AS (
    SELECT e.sensor_id, l.date, avg(l.pm25_lag_1d) AS pm25_nearby_avg
    FROM bf_edges e JOIN bf_lagged l ON l.sensor_id = e.neighbor_id
    WHERE l.pm25_lag_1d IS NOT NULL
    GROUP BY e.sensor_id, l.date
)
SELECT l.sensor_id, l.date, l.pm25, l.pm25_lag_1d, l.pm25_lag_2d, l.pm25_lag_3d, l.pm25_rolling_3d,
       n.pm25_nearby_avg, k.city, k.street, k.country, k.latitude, k.longitude
FROM bf_lagged l
JOIN kept k USING (sensor_id)
LEFT JOIN bf_nearby n ON n.sensor_id = l.sensor_id AND n.date = l.date"""
