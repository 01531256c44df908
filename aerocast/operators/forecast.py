"""Week-ahead forecasts per sensor, hindcasts and the tables the map reads.

The inference spine has one row per weather row in a window around the run date, so
future days exist with a null reading and a day without weather gets no forecast.
Two forecasts are offered:

* `forecast_direct` scores the stored features of each spine day once, fills missing
  readings with the predictions, then reports features recomputed from the filled
  series (`predicted_*`).
* `forecast_recursive` advances all sensors one day at a time: each day's lags,
  rolling mean and neighbour mean come from earlier observations and predictions,
  neighbours' included, before that day is scored. Observations always win.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerocast.functions.expressions import aqi_band
from aerocast.operators import features as FE
from aerocast.operators import training as T
from aerocast.sources.feeds import WEATHER_MEASURES
from aerocast.sources.tables import date_range

PREDICTED = ["pm25_rolling_3d", "pm25_lag_1d", "pm25_lag_2d", "pm25_lag_3d", "pm25_nearby_avg"]


def inference_spine(weather: DataFrame, series: DataFrame, as_of: dt.date, back: int = 7, ahead: int = 7) -> DataFrame:
    """Weather rows in [as_of - back, as_of + ahead] left-joined to the daily series."""
    lo, hi = as_of - dt.timedelta(days=back), as_of + dt.timedelta(days=ahead)
    w = weather.where(F.col("date").between(F.lit(lo), F.lit(hi)))
    s = series.where(F.col("date").between(F.lit(lo), F.lit(hi))).select("sensor_id", "date", "pm25")
    return w.join(s, ["sensor_id", "date"], "left").select(
        "sensor_id",
        "date",
        F.datediff("date", F.lit(as_of)).alias("lead"),
        "pm25",
        *WEATHER_MEASURES,
    )


def _features_of(rows: DataFrame, edges: DataFrame, value: str = "pm25") -> DataFrame:
    """Lags, rolling mean and neighbour mean of `value` over the rows present (spine order)."""
    f = FE.lag_and_rolling(rows.select("sensor_id", "date", "lead", value, *WEATHER_MEASURES), column=value)
    if value != "pm25":
        f = f.select(*[F.col(c).alias(c.replace(value, "pm25")) for c in f.columns])
    return FE.with_nearby_average(f, edges)


def forecast_direct(spine: DataFrame, stored: DataFrame, edges: DataFrame, models: DataFrame, leads=range(0, 7)) -> DataFrame:
    """Score stored features of each spine day, fill missing values, recompute features.

    `stored` is the feature table (sensor_id, date, engineered columns); days without a
    stored row have null features. Returns aq_predictions rows.
    """
    lead_lo, lead_hi = min(leads), max(leads)
    eng = stored.select("sensor_id", "date", *FE.ENGINEERED)
    rows = spine.join(eng, ["sensor_id", "date"], "left")
    targets = rows.where(F.col("lead").between(lead_lo, lead_hi))
    pred = T.score(targets, models)
    filled = spine.join(pred, ["sensor_id", "date"], "left").withColumn("filled", F.coalesce("pm25", "predicted_pm25"))
    feats = _features_of(filled.drop("pm25").withColumnRenamed("filled", "pm25"), edges)
    out = feats.join(pred, ["sensor_id", "date"]).where(F.col("lead").between(lead_lo, lead_hi))
    return out.select(
        "sensor_id",
        "date",
        F.col("lead").cast("int").alias("days_before_forecast_day"),
        "predicted_pm25",
        *[F.col(c).alias(f"predicted_{c}") for c in PREDICTED],
    )


def forecast_recursive(spine: DataFrame, edges: DataFrame, models: DataFrame, leads=range(0, 7)) -> DataFrame:
    """Advance all sensors together, one lead at a time, feeding predictions forward.

    Each round computes features on the current filled spine (observations, then
    earlier predictions), scores the day of that lead for every sensor, and writes the
    predictions back where no observation exists. The spine is a two-week window, so
    a round's windows hold about fifteen rows per sensor; each round's state is
    checkpointed to the shared checkpoint folder to keep the plan short.
    """
    scored_cols = ["predicted_pm25", *[f"predicted_{c}" for c in PREDICTED]]
    state = spine.select("*", *[F.lit(None).cast("double").alias(c) for c in scored_cols])
    state = state.withColumn("value", F.col("pm25")).checkpoint(eager=True)
    for lead in leads:
        feats = _features_of(state.drop(*scored_cols[1:]), edges, value="value")
        day = feats.where(F.col("lead") == lead)
        pred = T.score(day, models).withColumnRenamed("predicted_pm25", "_p")
        upd = day.join(pred, ["sensor_id", "date"]).select(
            "sensor_id",
            "date",
            F.col("_p").alias("_predicted_pm25"),
            *[F.col(c).alias(f"_predicted_{c}") for c in PREDICTED],
        )
        # One stored state per round: the scored day's prediction and the features it was
        # scored on, so the next round and the final rows read the same values.
        state = (
            state.join(upd, ["sensor_id", "date"], "left")
            .select(
                *[c for c in state.columns if c not in scored_cols and c != "value"],
                *[F.coalesce(F.col(f"_{c}"), F.col(c)).alias(c) for c in scored_cols],
            )
            .withColumn("value", F.coalesce("pm25", "predicted_pm25"))
            .checkpoint(eager=True)
        )
    lo, hi = min(leads), max(leads)
    return state.where(F.col("lead").between(lo, hi) & F.col("predicted_pm25").isNotNull()).select(
        "sensor_id",
        "date",
        F.col("lead").cast("int").alias("days_before_forecast_day"),
        *scored_cols,
    )


def backtest(joined: DataFrame, weather: DataFrame, edges: DataFrame, origins: list[dt.date], days: int = 7) -> DataFrame:
    """Forecasts of the `days` from each of `origins` on, as they would have been made on that day.

    Args:
        joined: each sensor-day's value, engineered features and weather.
        weather: one row per sensor and day; a day without one gets no forecast.
        edges: each sensor's neighbours.

    Per origin, models are trained on earlier rows alone, and values from the origin on are hidden
    from the features, those of neighbours included. The weather of the forecast days stands in for
    its forecast. All origins advance together: a sensor as of one origin is a series of its own,
    numbered sensor_id * len(origins) + place of the origin, so ids must stay below 2**63 / len(origins).
    Returns sensor_id, origin, date, lead and predicted_pm25.
    """
    n, starts = len(origins), F.array(*[F.lit(o) for o in origins])
    series_id = lambda sensor, place: (F.col(sensor) * n + place).alias(sensor)

    models = T.best_model_per_sensor(T.models_as_of(joined, origins), "origin")
    place = F.array_position(starts, F.col("origin")) - 1
    models = models.select(series_id("sensor_id", place), "base_score", "feature_names", "nodes").checkpoint(eager=True)

    near = F.filter(F.sequence(F.lit(0), F.lit(n - 1)), lambda k: F.datediff("date", F.get(starts, k)).between(-days, days - 1))
    windows = weather.select("sensor_id", "date", *WEATHER_MEASURES, F.explode(near).alias("place")).withColumn("origin", F.get(starts, F.col("place")))
    spine = windows.join(joined.select("sensor_id", "date", "pm25"), ["sensor_id", "date"], "left").select(
        series_id("sensor_id", F.col("place")), "date", F.datediff("date", "origin").alias("lead"),
        F.when(F.col("date") < F.col("origin"), F.col("pm25")).alias("pm25"), *WEATHER_MEASURES,
    )
    pairs = edges.select("sensor_id", "neighbor_id", F.explode(F.sequence(F.lit(0), F.lit(n - 1))).alias("place"))
    pairs = pairs.select(series_id("sensor_id", F.col("place")), series_id("neighbor_id", F.col("place")))
    made = forecast_recursive(spine, pairs, models, range(days)).withColumn("place", F.pmod("sensor_id", F.lit(n)).cast("int"))
    return made.select(
        F.expr(f"(sensor_id - place) div {n}").alias("sensor_id"), F.get(starts, F.col("place")).alias("origin"), "date",
        F.col("days_before_forecast_day").alias("lead"), "predicted_pm25",
    )


def hindcast_join(forecasts: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Day-ahead forecasts with their outcomes; a sensor with no outcome at all keeps its rows.

    forecasts: (sensor_id, date, predicted_pm25); outcomes: (sensor_id, date, pm25).
    """
    j = forecasts.join(outcomes.select("sensor_id", "date", "pm25"), ["sensor_id", "date"], "left")
    matched = j.groupBy("sensor_id").agg(F.count("pm25").alias("_m"))
    return (
        j.join(matched, "sensor_id")
        .where(F.col("pm25").isNotNull() | (F.col("_m") == 0))
        .select("sensor_id", "date", "predicted_pm25", "pm25", (F.col("pm25") - F.col("predicted_pm25")).alias("error"))
    )


def persistence_by_lead(series: DataFrame, leads: int = 6) -> DataFrame:
    """Per sensor and lead L (1..`leads` days): error of the naive forecast that the value
    of day d holds on day d + L, over calendar days where both values exist.

    The reference point a week-ahead model must beat at each horizon. Each daily row is
    repeated once per lead and joined to the same sensor's row L days later, so the work
    is `leads` times the daily series and no window spans a sensor's history.
    """
    issued = series.select(
        "sensor_id", F.explode(F.sequence(F.lit(1), F.lit(leads))).alias("lead"),
        F.col("date").alias("_from"), F.col("pm25").alias("_p"),
    ).withColumn("date", F.date_add("_from", F.col("lead")))
    pairs = issued.join(series.select("sensor_id", "date", "pm25"), ["sensor_id", "date"]).where(
        F.col("_p").isNotNull() & F.col("pm25").isNotNull()
    )
    err = F.col("pm25") - F.col("_p")
    return pairs.groupBy("sensor_id", F.col("lead").cast("int").alias("lead")).agg(
        F.count(F.lit(1)).alias("pairs"),
        F.avg(F.abs(err)).alias("mae"),
        F.avg(err * err).alias("mse"),
    )


def latest_issue(stored: DataFrame) -> DataFrame:
    """One forecast per sensor, date and lead: the one issued last. A NaN prediction is null."""
    key = ["sensor_id", "date", "days_before_forecast_day"]
    value = F.when(~F.isnan("predicted_pm25"), F.col("predicted_pm25")).alias("predicted_pm25")
    last = stored.groupBy(*key).agg(F.max(F.struct("issued_at", value)).alias("_last"))
    return last.select(*key, "_last.predicted_pm25")


def run_of(stored: DataFrame, as_of: dt.date, days: int = 7) -> DataFrame:
    """The forecasts that the run of `as_of` stored for that day and the ones after it, as last issued."""
    week = date_range(stored, as_of, as_of + dt.timedelta(days=days - 1))
    return latest_issue(week.where(F.col("days_before_forecast_day") == F.datediff("date", F.lit(as_of))))


def error_by_lead(forecasts: DataFrame, series: DataFrame) -> DataFrame:
    """Forecast error per lead of 0 to 6 days, for each sensor and, with a null sensor_id, the network."""
    issued = forecasts.where(F.col("days_before_forecast_day").between(0, 6) & F.col("predicted_pm25").isNotNull())
    error = F.col("predicted_pm25") - F.col("pm25")
    pairs = issued.join(series.where(F.col("pm25").isNotNull()), ["sensor_id", "date"]).select(
        "sensor_id", F.col("days_before_forecast_day").cast("int").alias("lead"), error.alias("_e")
    )
    totals = pairs.rollup("lead", "sensor_id").agg(
        F.count(F.lit(1)).alias("n"), F.avg(F.abs("_e")).alias("mae"), F.avg(F.col("_e") * F.col("_e")).alias("mse")
    )
    return totals.where(F.col("lead").isNotNull()).select("sensor_id", "lead", "n", "mae", "mse")


def week_points(forecasts: DataFrame, observations: DataFrame, locations: DataFrame, as_of: dt.date) -> DataFrame:
    """Map points of `as_of` and the six days after it: the forecast of that day issued on `as_of`,
    on day 0 the observation where there is one."""
    lead = F.col("days_before_forecast_day")
    issued = forecasts.where(lead.between(0, 6) & (F.col("date") == F.date_add(F.lit(as_of), lead.cast("int"))))
    today = observations.where(F.col("date") == F.lit(as_of)).select("sensor_id", "date", "pm25")
    both = issued.select("sensor_id", "date", "predicted_pm25").join(today, ["sensor_id", "date"], "full")
    return both.join(locations.select("sensor_id", "latitude", "longitude"), "sensor_id").select(
        "date", "longitude", "latitude", F.coalesce("pm25", "predicted_pm25").alias("value")
    )


def monitoring_rows(scored: DataFrame, winners: DataFrame, as_of: dt.date, months: int = 18) -> DataFrame:
    """Lead-0 monitoring rows: the last `months` of scored history, with the winning set's features."""
    start = F.add_months(F.lit(as_of), -months)
    s = scored.where(F.col("date") >= start)
    names = winners.select("sensor_id", "feature_names")
    j = s.join(names, "sensor_id")
    return j.select(
        "sensor_id",
        "date",
        F.lit(0).alias("days_before_forecast_day"),
        "predicted_pm25",
        F.col("label").alias("pm25"),
        *[
            F.when(F.array_contains("feature_names", F.lit(c)), F.col(c)).alias(f"predicted_{c}")
            for c in PREDICTED
        ],
    )


def forecast_with_locations(forecasts: DataFrame, locations: DataFrame) -> DataFrame:
    """Attach coordinates, city and street. Raises ValueError, before any row is returned, when a
    sensor of the forecasts has no coordinates."""
    located = locations.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    lost = forecasts.select("sensor_id").join(located, "sensor_id", "left_anti").first()
    if lost:
        raise ValueError(f"forecast rows without coordinates for sensor {lost['sensor_id']}")
    return forecasts.join(located.select("sensor_id", "latitude", "longitude", "city", "street"), "sensor_id")


def forecast_json_records(located: DataFrame) -> DataFrame:
    """Located forecasts as flat records with dates as text."""
    return located.select(
        *[F.date_format(c, "yyyy-MM-dd").alias(c) if c == "date" else F.col(c) for c in located.columns]
    )


def surface_inputs(forecasts: DataFrame, observations: DataFrame, locations: DataFrame, as_of: dt.date) -> DataFrame:
    """Day-0 map points: the observation where present, otherwise the forecast."""
    day0 = forecasts.where(F.col("days_before_forecast_day") == 0).select("sensor_id", "date", "predicted_pm25")
    obs = observations.where(F.col("date") == F.lit(as_of)).select("sensor_id", "date", "pm25")
    both = day0.join(obs, ["sensor_id", "date"], "full")
    return both.join(locations.select("sensor_id", "latitude", "longitude"), "sensor_id").select(
        "sensor_id",
        "date",
        "longitude",
        "latitude",
        F.coalesce("pm25", "predicted_pm25").alias("value"),
        F.col("pm25").isNotNull().alias("is_observed"),
    )


def horizon_calendar(forecasts: DataFrame, observations: DataFrame, today: dt.date) -> DataFrame:
    """Lead -> calendar date: day 0 is the latest observed day (else today), lead n is day 0 + n."""
    base = observations.agg(F.max("date")).first()[0] or today
    leads = forecasts.select(F.col("days_before_forecast_day").cast("int").alias("lead")).distinct().where(F.col("lead") >= 1)
    rows = leads.unionByName(forecasts.sparkSession.range(1).select(F.lit(0).cast("int").alias("lead")))
    return rows.select("lead", F.date_add(F.lit(base), F.col("lead")).alias("date"))


def value_for_horizon(forecasts: DataFrame, observations: DataFrame, calendar: DataFrame) -> DataFrame:
    """Per sensor and forecast day: the observation on day 0, else the first prediction with that lead."""
    base = calendar.where(F.col("lead") == 0).select("date")
    obs = observations.join(base, "date", "left_semi").select("sensor_id", F.lit(0).alias("lead"), F.col("pm25").alias("value"))
    pred = forecasts.where(F.col("days_before_forecast_day") >= 1).groupBy(
        "sensor_id", F.col("days_before_forecast_day").cast("int").alias("lead")
    ).agg(F.min_by("predicted_pm25", "date").alias("value"))
    vals = obs.unionByName(pred).withColumn("value", F.when(~F.isnan("value"), F.col("value")))
    return vals.join(calendar, "lead").select("sensor_id", "lead", "date", "value")


def forecast_report(values: DataFrame, names: DataFrame) -> DataFrame:
    """Reader-facing table: renamed headers, two decimals, Observed or Forecast labels."""
    label = F.when(F.col("lead") == 0, F.lit("Observed")).otherwise(F.lit("Forecast"))
    place = F.coalesce(
        F.nullif(F.concat_ws(", ", F.nullif(F.col("street"), F.lit("")), F.nullif(F.col("city"), F.lit(""))), F.lit("")),
        F.col("sensor_id").cast("string"),
    )
    return values.join(names.select("sensor_id", "street", "city"), "sensor_id", "left").select(
        place.alias("Sensor"),
        F.date_format("date", "EEE, MMM d").alias("Day"),
        label.alias("Kind"),
        F.col("lead").cast("int").alias("Days ahead"),
        F.round("value", 2).alias("PM2.5"),
        aqi_band("value").alias("Air quality"),
    )
