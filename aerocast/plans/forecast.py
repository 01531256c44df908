"""Forecast jobs: the inference spine, week-ahead forecasts, hindcasts and map tables."""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerocast.functions.expressions import is_valid_pm25
from aerocast.operators import features as FE
from aerocast.operators import forecast as FC
from aerocast.operators import quality as Q
from aerocast.operators import readings as R
from aerocast.operators import reports as RP
from aerocast.operators import training as T
from aerocast.operators.stations import located_sensors
from aerocast.plans.defaults import RUN_DATE
from aerocast.plans.sql_common import LATEST_ISSUE_CTE, LOCATED_CTE, SERIES_CTE, WEATHER_CTE
from aerocast.plans.stations import GEOCODE_CTE
from aerocast.session import spread_with_input, work_dir
from aerocast.sources.tables import date_range, read_table


class Context:
    """Inputs of the jobs that train models and forecast, each built when it is first used."""

    def __init__(self, spark: SparkSession, data_dir: str, as_of: dt.date):
        self.spark, self.data_dir, self.as_of = spark, data_dir, as_of
        self.weather = Q.latest_fetch(read_table(spark, data_dir, "weather_days"))

    @cached_property
    def series(self) -> DataFrame:
        return R.daily_series(read_table(self.spark, self.data_dir, "station_readings")).persist()

    @cached_property
    def edges(self) -> DataFrame:
        return FE.nearest_sensors(read_table(self.spark, self.data_dir, "sensor_sites")).persist()

    @cached_property
    def features(self) -> DataFrame:
        return FE.air_quality_features(self.series, self.edges)

    @cached_property
    def models(self) -> DataFrame:
        """Each sensor's winning model, trained on its labelled history."""
        split = T.train_test_split(T.feature_view_join(self.features, self.weather))
        return T.best_model_per_sensor(T.best_restart(T.train_sensor_models(split))).checkpoint(eager=True)

    def spine(self) -> DataFrame:
        return FC.inference_spine(self.weather, self.series, self.as_of)

    def forecasts(self, recursive: bool = True) -> DataFrame:
        if recursive:
            return FC.forecast_recursive(self.spine(), self.edges, self.models)
        return FC.forecast_direct(self.spine(), self.features, self.edges, self.models)


def _locations(spark: SparkSession, data_dir: str) -> DataFrame:
    return located_sensors(read_table(spark, data_dir, "sensor_sites"), read_table(spark, data_dir, "place_names"))


def _stored_run(spark: SparkSession, data_dir: str, as_of: dt.date) -> DataFrame:
    return FC.run_of(read_table(spark, data_dir, "stored_forecasts"), as_of)


def _observed_days(spark: SparkSession, data_dir: str, first: dt.date, last: dt.date) -> DataFrame:
    """Daily values of the days from `first` to `last`; only their readings are read."""
    return R.daily_series(date_range(read_table(spark, data_dir, "station_readings"), first, last, "measured_at"))


def _last_observed_day(spark: SparkSession, data_dir: str, as_of: dt.date) -> DataFrame:
    """Daily values of the last day up to `as_of` that has any."""
    readings = read_table(spark, data_dir, "station_readings").where(is_valid_pm25("pm25"))
    day = date_range(readings, None, as_of, "measured_at").agg(F.max("measured_at")).first()[0]
    return _observed_days(spark, data_dir, *[day.date() if day else as_of] * 2)


def inference_spine(spark: SparkSession, data_dir: str, as_of: dt.date = RUN_DATE) -> DataFrame:
    week = dt.timedelta(days=7)
    weather = Q.latest_fetch(date_range(read_table(spark, data_dir, "weather_days"), as_of - week, as_of + week))
    return FC.inference_spine(weather, _observed_days(spark, data_dir, as_of - week, as_of + week), as_of)


def forecast_direct(spark: SparkSession, data_dir: str, as_of: dt.date = RUN_DATE) -> DataFrame:
    """Leads 0-6 scored on stored features, with features recomputed from the filled series."""
    return Context(spark, data_dir, as_of).forecasts(recursive=False)


def forecast_recursive(spark: SparkSession, data_dir: str, as_of: dt.date = RUN_DATE) -> DataFrame:
    """Leads 0-6 with each day's features built from earlier observations and predictions."""
    return Context(spark, data_dir, as_of).forecasts(recursive=True)


def backtest_job(spark: SparkSession, data_dir: str, last: dt.date = RUN_DATE - dt.timedelta(days=6), weeks: int = 12) -> DataFrame:
    """Forecasts of the `weeks` weeks up to the one that starts on `last`, each made by models that knew
    only the days before it, beside what was observed."""
    ctx = Context(spark, data_dir, last)
    joined = T.feature_view_join(ctx.features, ctx.weather).checkpoint(eager=True)
    origins = [last - dt.timedelta(weeks=k) for k in range(weeks)]
    made = FC.backtest(joined, ctx.weather, ctx.edges, origins)
    observed = ctx.series.select("sensor_id", "date", F.col("pm25").alias("observed"))
    return made.join(observed, ["sensor_id", "date"], "left").select("sensor_id", "origin", "date", "lead", "predicted_pm25", "observed")


def day_ahead_persistence(series: DataFrame) -> DataFrame:
    """Day-ahead forecasts issued from the series: tomorrow equals today."""
    return series.select("sensor_id", F.date_add("date", 1).alias("date"), F.col("pm25").alias("predicted_pm25"))


def persistence_by_lead(spark: SparkSession, data_dir: str) -> DataFrame:
    """Naive-forecast error per sensor for leads of one to six days ahead."""
    return FC.persistence_by_lead(R.daily_series(read_table(spark, data_dir, "station_readings")))


def hindcast_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Day-ahead forecasts against the next day's observation, for every sensor-day."""
    series = R.daily_series(read_table(spark, data_dir, "station_readings"))
    return FC.hindcast_join(day_ahead_persistence(series), series)


def monitoring_rows(spark: SparkSession, data_dir: str, as_of: dt.date = RUN_DATE) -> DataFrame:
    """The last 18 months of history scored by each sensor's winner, as lead-0 rows."""
    ctx = Context(spark, data_dir, as_of)
    joined = T.feature_view_join(ctx.features, ctx.weather)
    scored = T.score(joined.where(F.col("pm25").isNotNull()), ctx.models).join(
        joined.select("sensor_id", "date", F.col("pm25").alias("label"), *FE.ENGINEERED), ["sensor_id", "date"]
    )
    return FC.monitoring_rows(scored, ctx.models, as_of)


def forecast_with_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored forecast, as last issued, with its sensor's coordinates, city and street."""
    return FC.forecast_with_locations(FC.latest_issue(read_table(spark, data_dir, "stored_forecasts")), _locations(spark, data_dir))


def forecast_error_by_lead(spark: SparkSession, data_dir: str) -> DataFrame:
    """Error of the stored forecasts per lead day, for each sensor and the whole network."""
    series = R.daily_series(read_table(spark, data_dir, "station_readings"))
    # Few forecasts are repeats, so the removal of repeats holds nearly every row.
    stored = spread_with_input(read_table(spark, data_dir, "stored_forecasts"), "sensor_id", "date")
    return FC.error_by_lead(FC.latest_issue(stored), series)


def forecast_json_export(spark: SparkSession, data_dir: str, as_of: dt.date = RUN_DATE, out_dir: str | None = None) -> DataFrame:
    """Write the run's located forecasts as JSON records (one per line) with text dates; returns the records."""
    located = FC.forecast_with_locations(_stored_run(spark, data_dir, as_of), _locations(spark, data_dir))
    records, path = FC.forecast_json_records(located), out_dir or work_dir(spark, "forecast_json")
    records.write.mode("overwrite").json(path)
    return spark.read.schema(records.schema).json(path)


def surface_inputs(spark: SparkSession, data_dir: str, as_of: dt.date = RUN_DATE) -> DataFrame:
    """Map points of the run date: observations, or forecasts where there are none."""
    today = _observed_days(spark, data_dir, as_of, as_of)
    return FC.surface_inputs(_stored_run(spark, data_dir, as_of), today, _locations(spark, data_dir), as_of)


def horizon_calendar(spark: SparkSession, data_dir: str, as_of: dt.date = RUN_DATE) -> DataFrame:
    """The date that each lead of the run's forecasts stands for, counted from the last observed day."""
    return FC.horizon_calendar(_stored_run(spark, data_dir, as_of), _last_observed_day(spark, data_dir, as_of), as_of)


def value_for_horizon(spark: SparkSession, data_dir: str, as_of: dt.date = RUN_DATE) -> DataFrame:
    """Each sensor's observation on day 0 and the run's forecast for every later day."""
    observed, run = _last_observed_day(spark, data_dir, as_of), _stored_run(spark, data_dir, as_of)
    return FC.value_for_horizon(run, observed, FC.horizon_calendar(run, observed, as_of))


def sensor_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sensor: its stored day-ahead forecasts and whole daily history as one nested row."""
    series = R.daily_series(read_table(spark, data_dir, "station_readings"))
    ahead = read_table(spark, data_dir, "stored_forecasts").where(F.col("days_before_forecast_day") == 1)
    return RP.sensor_documents(series, FC.latest_issue(ahead))


def forecast_report(spark: SparkSession, data_dir: str, as_of: dt.date = RUN_DATE) -> DataFrame:
    """The run's observations and forecasts as a table for readers."""
    return FC.forecast_report(value_for_horizon(spark, data_dir, as_of), _locations(spark, data_dir))


# Reference SQL (DuckDB) of the jobs above, used by the tests.

INFERENCE_SPINE_SQL = "WITH" + SERIES_CTE + "," + WEATHER_CTE + """
SELECT w.sensor_id, w.date, CAST(w.date - DATE '2024-12-31' AS INTEGER) AS lead, s.pm25,
       w.temperature_2m_mean, w.precipitation_sum, w.wind_speed_10m_max, w.wind_direction_10m_dominant
FROM weather w LEFT JOIN series s USING (sensor_id, date)
WHERE w.date BETWEEN DATE '2024-12-24' AND DATE '2025-01-07'"""

FORECAST_WITH_LOCATIONS_SQL = "WITH" + GEOCODE_CTE + "," + LOCATED_CTE + "," + LATEST_ISSUE_CTE + """
SELECT f.*, l.latitude, l.longitude, l.city, l.street FROM issued f LEFT JOIN located_all l USING (sensor_id)"""

FORECAST_ERROR_BY_LEAD_SQL = "WITH" + SERIES_CTE + "," + LATEST_ISSUE_CTE + """,
e AS (
    SELECT i.sensor_id, i.days_before_forecast_day AS lead, i.predicted_pm25 - s.pm25 AS e
    FROM issued i JOIN series s USING (sensor_id, date)
    WHERE i.predicted_pm25 IS NOT NULL AND i.days_before_forecast_day BETWEEN 0 AND 6
)
SELECT sensor_id, lead, count(*) AS n, avg(abs(e)) AS mae, avg(e * e) AS mse FROM e GROUP BY sensor_id, lead
UNION ALL SELECT NULL, lead, count(*), avg(abs(e)), avg(e * e) FROM e GROUP BY lead"""

HINDCAST_JOIN_SQL = "WITH" + SERIES_CTE + """,
fc AS (SELECT sensor_id, date + 1 AS date, pm25 AS predicted_pm25 FROM series),
j AS (SELECT f.sensor_id, CAST(f.date AS DATE) AS date, f.predicted_pm25, s.pm25 FROM fc f LEFT JOIN series s USING (sensor_id, date)),
m AS (SELECT sensor_id, count(pm25) AS matched FROM j GROUP BY sensor_id)
SELECT j.sensor_id, j.date, j.predicted_pm25, j.pm25, j.pm25 - j.predicted_pm25 AS error
FROM j JOIN m USING (sensor_id) WHERE j.pm25 IS NOT NULL OR m.matched = 0"""

PERSISTENCE_BY_LEAD_SQL = "WITH" + SERIES_CTE + """,
issued AS (SELECT sensor_id, date AS d0, pm25 AS p, unnest(range(1, 7)) AS lead FROM series)
SELECT i.sensor_id, CAST(i.lead AS INTEGER) AS lead, count(*) AS pairs, avg(abs(s.pm25 - i.p)) AS mae,
       avg((s.pm25 - i.p) * (s.pm25 - i.p)) AS mse
FROM issued i JOIN series s ON s.sensor_id = i.sensor_id AND s.date = i.d0 + CAST(i.lead AS INTEGER)
WHERE i.p IS NOT NULL AND s.pm25 IS NOT NULL
GROUP BY i.sensor_id, i.lead"""
