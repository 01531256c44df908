"""Forecast jobs: reference SQL for the spine and hindcast, properties for the forecasts."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from aerocast.operators import forecast as FC
from aerocast.operators.spatial import Grid
from aerocast.plans import forecast as PC
from aerocast.sources.sinks import with_month, write_table
from aerocast.sources.tables import date_range
from compare import assert_same_rows, duck


@pytest.mark.parametrize(
    "job,sql,key",
    [(PC.inference_spine, PC.INFERENCE_SPINE_SQL, ["sensor_id", "date"]),
     (PC.hindcast_join, PC.HINDCAST_JOIN_SQL, ["sensor_id", "date"]),
     (PC.persistence_by_lead, PC.PERSISTENCE_BY_LEAD_SQL, ["sensor_id", "lead"])],
    ids=["inference_spine", "hindcast_join", "persistence_by_lead"],
)
def test_matches_reference_sql(spark, sf001, job, sql, key):
    assert_same_rows(job(spark, sf001), duck(sf001, sql), key)


def test_recursive_forecast_covers_each_lead_once(spark, sf0001):
    ctx = PC.Context(spark, sf0001, dt.date(2024, 12, 31))
    fc = ctx.forecasts(recursive=True)
    rows = fc.collect()
    assert rows, "no forecasts"
    keys = {(r["sensor_id"], r["days_before_forecast_day"]) for r in rows}
    assert len(keys) == len(rows)
    assert {r["days_before_forecast_day"] for r in rows} <= set(range(7))
    # A forecast day's lag 1 is the previous day's observation or prediction.
    by = {(r["sensor_id"], r["date"]): r for r in rows}
    spine = {(r["sensor_id"], r["date"]): r["pm25"] for r in ctx.spine().collect()}
    for (sid, d), r in by.items():
        prev = (sid, d - dt.timedelta(days=1))
        if prev in spine and prev in by and spine[prev] is None:
            assert r["predicted_pm25_lag_1d"] == pytest.approx(by[prev]["predicted_pm25"])


def test_hindcast_keeps_sensors_without_outcomes(spark):
    fc = spark.createDataFrame([(1, dt.date(2024, 1, 2), 5.0), (1, dt.date(2024, 1, 3), 6.0), (2, dt.date(2024, 1, 2), 7.0)],
                               "sensor_id bigint, date date, predicted_pm25 double")
    obs = spark.createDataFrame([(1, dt.date(2024, 1, 2), 4.0)], "sensor_id bigint, date date, pm25 double")
    got = sorted((r["sensor_id"], r["date"], r["pm25"]) for r in FC.hindcast_join(fc, obs).collect())
    assert got == [(1, dt.date(2024, 1, 2), 4.0), (2, dt.date(2024, 1, 2), None)]


def test_unlocated_forecast_fails(spark):
    fc = spark.createDataFrame([(1, dt.date(2024, 1, 2), 5.0)], "sensor_id bigint, date date, predicted_pm25 double")
    loc = spark.createDataFrame([(1, None, None, "c", "s")], "sensor_id bigint, latitude double, longitude double, city string, street string")
    with pytest.raises(ValueError):
        FC.forecast_with_locations(fc, loc).count()


@pytest.fixture(scope="module")
def landed(spark, tmp_path_factory):
    """Tables made up for the tests: two sensors, the run of 31 December and an earlier one."""
    folder = str(tmp_path_factory.mktemp("landed"))
    last, ts = dt.date(2024, 12, 31), dt.datetime(2024, 12, 30, 8)
    tables = {
        "sensor_sites": ([(1, "1.csv", "# Sensor Main St, Bonn, Germany (net/1)", "# https://x/station/@1/", 50.0, 7.0), (2, "2.csv", "# Sensor Kiel, Germany (net/2)", "# https://x/station/@2/", None, None)],
                         "sensor_id long, file_name string, header_line string, url_line string, latitude double, longitude double"),
        "place_names": ([("Kiel, Germany", 54.0, 10.0)], "name string, latitude double, longitude double"),
        "station_readings": ([(1, 1, ts, ts, 4.0, "ok"), (2, 1, ts, ts, 8.0, "ok"), (3, 1, ts - dt.timedelta(days=1), ts, 3.0, "ok"), (4, 2, ts - dt.timedelta(days=1), ts, 5.0, "ok"),
                              (5, 2, ts + dt.timedelta(days=1), ts, -1.0, "ok")],
                             "reading_id long, sensor_id long, measured_at timestamp_ntz, received_at timestamp_ntz, pm25 double, status string"),
        "stored_forecasts": ([(s, last + dt.timedelta(days=k - back), k, 10.0 * s + k + back / 4, ts + dt.timedelta(days=1 - back)) for s in (1, 2) for k in range(3) for back in (0, 1)]
                             + [(1, last, 0, 99.0, ts)],
                             "sensor_id long, date date, days_before_forecast_day int, predicted_pm25 double, issued_at timestamp_ntz"),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


def test_reports_read_the_stored_run(spark, landed):
    day = lambda k: dt.date(2024, 12, 30) + dt.timedelta(days=k)
    table = lambda job: {tuple(r) for r in job(spark, landed).collect()}
    # The last observed day is the 30th, so leads count from there.
    assert table(PC.horizon_calendar) == {(k, day(k)) for k in range(3)}
    assert table(PC.value_for_horizon) == {(1, 0, day(0), 6.0), (1, 1, day(1), 11.0), (1, 2, day(2), 12.0), (2, 1, day(1), 21.0), (2, 2, day(2), 22.0)}
    assert table(PC.surface_inputs) == {(1, day(1), 7.0, 50.0, 10.0, False), (2, day(1), 10.0, 54.0, 20.0, False)}
    report = {(r["Sensor"], r["Days ahead"]): tuple(r)[1:] for r in PC.forecast_report(spark, landed).collect()}
    assert len(report) == 5 and report["Main St, Bonn", 0] == ("Mon, Dec 30", "Observed", 0, 6.0, "Good")
    assert report["Main St, Bonn", 2] == ("Wed, Jan 1", "Forecast", 2, 12.0, "Good")
    export = {(r.sensor_id, r.days_before_forecast_day): (r.date, r.predicted_pm25, r.latitude) for r in PC.forecast_json_export(spark, landed).collect()}
    assert len(export) == 6 and export[2, 1] == ("2025-01-01", 21.0, 54.0)
    documents = {r.sensor_id: r for r in PC.sensor_documents(spark, landed).collect()}
    assert [tuple(x) for x in documents[1].history] == [(day(-1), 3.0), (day(0), 6.0)]
    assert [tuple(x) for x in documents[1].predictions] == [(day(1), 11.25), (day(2), 11.0)]


def test_reports_train_no_model(spark, landed):
    for job in (PC.value_for_horizon, PC.surface_inputs, PC.forecast_report, PC.sensor_documents):
        assert "InPandas" not in job(spark, landed)._jdf.queryExecution().toString()


def test_date_ranges_skip_months(spark, scratch):
    rows = [(dt.date(2024, m, d), m) for m in (1, 2, 3) for d in (1, 28)]
    path = os.path.join(scratch, "months")
    table = write_table(with_month(spark.createDataFrame(rows, "date date, v int")), path, partition_by=["month"])
    found = date_range(table, dt.date(2024, 1, 28), dt.date(2024, 2, 1))
    assert sorted(r.date for r in found.collect()) == [dt.date(2024, 1, 28), dt.date(2024, 2, 1)]
    assert "month#" in found._jdf.queryExecution().toString().split("PartitionFilters: [")[1].split("]")[0]
