"""Jobs that say how far forecasts, the map and the weather feed can be trusted."""

import datetime as dt
import math
import os
import random

import pytest
from pyspark.sql import functions as F

from aerocast.operators import forecast as FC
from aerocast.operators import quality as Q
from aerocast.operators import spatial as SP
from aerocast.operators import training as T
from aerocast.plans import surfaces as PU
from aerocast.plans import weather as PW
from aerocast.sources.feeds import WEATHER_MEASURES
from compare import assert_same_rows, duck

DAY = dt.date(2024, 3, 1)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize(
    "job,sql,key",
    [(PU.surface_validation_job, PU.SURFACE_VALIDATION_SQL, ["sensor_id", "date"]),
     (PW.weather_forecast_error, PW.WEATHER_FORECAST_ERROR_SQL, ["measure", "lead"])],
    ids=["surface_validation_job", "weather_forecast_error"],
)
def test_matches_reference_sql(spark, data_root, folder, job, sql, key):
    d = os.path.join(data_root, folder)
    assert_same_rows(job(spark, d), duck(d, sql), key)


def test_estimates_leave_the_own_point_out_in_blocks_of_any_size(spark):
    rng = random.Random(2)
    spots = [(rng.uniform(0, 9), rng.uniform(50, 59)) for _ in range(12)] * 2  # every place is shared
    rows = [(i, DAY, x, y, float(rng.randrange(90))) for i, (x, y) in enumerate(spots)] + [(99, dt.date(2024, 3, 2), 1.0, 2.0, 5.0), (98, DAY, None, 2.0, 5.0)]
    points = spark.createDataFrame(rows, "sensor_id bigint, date date, longitude double, latitude double, value double")
    expected = {99: None}
    for i, _, x, y, _ in rows[:24]:
        w = {j: (math.hypot(x - a, y - b) or 1e-10) ** -2 for j, _, a, b, _ in rows[:24] if j != i}
        expected[i] = sum(rows[j][4] * v for j, v in w.items()) / sum(w.values())
    for size in (1024, 5):
        got = {r.sensor_id: r.estimated for r in SP.leave_one_out(points, block_points=size).collect()}
        assert got.keys() == expected.keys() and got[99] is None
        assert all(got[i] == pytest.approx(expected[i]) for i in range(24))


def test_estimates_follow_sensors_that_move_pause_or_repeat(spark):
    rng = random.Random(3)
    rows = [(i, DAY + dt.timedelta(days=k), float(i + (i == 3 and k > 4)), 50.0 + i % 4, float(rng.randrange(90)))
            for i in range(9) for k in range(12) if (i + k) % 5]
    rows += [r for r in rows if r[0] == 4] + [(None, DAY, 1.0, 2.0, 3.0), (8, DAY, 1.0, 2.0, None)]
    rows += [(1, dt.date(1969, 12, 30), 0.0, 1.0, 5.0), (2, dt.date(1969, 12, 30), 3.0, 5.0, 7.0)]
    points = spark.createDataFrame(rows, "sensor_id bigint, date date, longitude double, latitude double, value double")
    expected, kept = {}, [r for r in rows if None not in r]
    for i, day, x, y, v in kept:
        w = [((math.hypot(x - a, y - b) or 1e-10) ** -2, u) for j, d, a, b, u in kept if d == day and j != i]
        expected[i, day] = (v, pytest.approx(sum(a * u for a, u in w) / sum(a for a, _ in w)))
    for size in (4096, 3):
        got = {(r.sensor_id, r.date): (r.observed, r.estimated) for r in SP.leave_one_out(points, block_points=size).collect()}
        assert got == expected


def test_points_of_the_map_check_are_worked_out_once_and_dealt_without_copies(spark, monkeypatch):
    worked_out, dealt, spread = spark.sparkContext.accumulator(0), [], SP.spread_by

    def count(batches):
        for b in batches:
            worked_out.add(len(b))
            yield b

    monkeypatch.setattr(SP, "spread_by", lambda df, *keys: dealt.append(df) or spread(df, *keys))
    points = spark.range(3000).select(F.col("id").alias("sensor_id"), F.lit(DAY).alias("date"), (F.col("id") % 60).cast("double").alias("longitude"),
                                      (F.col("id") / 60).alias("latitude"), F.lit(4.0).alias("value"))
    estimates = SP.leave_one_out(points.mapInPandas(count, points.schema))
    assert {r.estimated for r in estimates.collect()} == {4.0}
    assert worked_out.value == 3000
    assert dealt[0].count() == 3000


def test_wind_error_is_the_smaller_angle(spark):
    measures = ", ".join(f"{m} double" for m in WEATHER_MEASURES)
    forecast = spark.createDataFrame([(1, DAY, DAY, 1.0, None, float("nan"), 350.0), (1, DAY, DAY, 3.0, 1.0, 1.0, 20.0)], f"sensor_id bigint, date date, day date, {measures}")
    record = spark.createDataFrame([(1, DAY, 2.0, 1.0, 1.0, 10.0)], f"sensor_id bigint, date date, {measures}")
    got = {r.measure: (r.lead, r.n, r.mae, r.mse) for r in Q.weather_forecast_error(forecast, record).collect()}
    assert got == {"temperature_2m_mean": (0, 2, 1.0, 1.0), "precipitation_sum": (0, 1, 0.0, 0.0), "wind_speed_10m_max": (0, 1, 0.0, 0.0),
                   "wind_direction_10m_dominant": (0, 2, 15.0, 250.0)}


def test_later_readings_change_no_forecast(spark):
    rng = random.Random(4)
    origins = [DAY + dt.timedelta(days=47), DAY + dt.timedelta(days=33)]
    rows = [(s, DAY + dt.timedelta(days=k), rng.uniform(1, 9), *[rng.uniform(0, 9) for _ in T.ALL_FEATURES]) for s in (7, 8, 9) for k in range(50)]
    joined = spark.createDataFrame(rows, "sensor_id bigint, date date, pm25 double, " + ", ".join(f"{c} double" for c in T.ALL_FEATURES))
    edges = spark.createDataFrame([(7, 8), (8, 9), (9, 7)], "sensor_id bigint, neighbor_id bigint")
    weather = joined.select("sensor_id", "date", *WEATHER_MEASURES)
    changed = joined
    for c in ["pm25", *T.ALL_FEATURES[4:]]:
        changed = changed.withColumn(c, F.when(F.col("date") < F.lit(origins[1]), F.col(c)).otherwise(500.0))
    first, second = ({(r.sensor_id, r.origin, r.date): (r.lead, r.predicted_pm25) for r in FC.backtest(j, weather, edges, origins, days=2).collect()} for j in (joined, changed))
    assert set(first) == {(s, o, o + dt.timedelta(days=k)) for s in (7, 8, 9) for o in origins for k in (0, 1)}
    assert all(lead == (day - origin).days for (_, origin, day), (lead, _) in first.items())
    assert {key[1] for key in first if second[key] != first[key]} == {origins[0]}


def test_first_reason_to_skip_a_sensor_counts(spark):
    days = lambda s, n, first: [(s, first + dt.timedelta(days=k)) for k in range(n)]
    rows = days(1, 9, DAY) + days(2, 10, dt.date(2022, 1, 1)) + days(3, 10, DAY) + days(4, 10, DAY)
    ids = lambda *s: spark.createDataFrame([(i,) for i in s], "sensor_id bigint")
    skipped = T.skipped_sensors(spark.createDataFrame(rows, "sensor_id bigint, date date"), ids(1, 4, 5), ids(1, 2, 4), dt.date(2023, 6, 30))
    assert {tuple(r) for r in skipped.collect()} == {(1, "few_rows"), (2, "no_recent_rows"), (3, "no_location"), (5, "few_rows")}
