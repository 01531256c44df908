"""Single rules on rows made up for the tests."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from aerocast.functions.expressions import parse_decimal, parse_station_date
from aerocast.operators import readings as R
from aerocast.operators.forecast import forecast_with_locations
from aerocast.sources.feeds import feed_readings
from aerocast.sources.sinks import keyed_upsert


def test_tabs_around_station_fields_are_ignored(spark):
    df = spark.createDataFrame([("\t2024-01-02\r", "\t3.5 \n")], "d string, v string")
    assert df.select(parse_station_date("d"), parse_decimal("v")).first() == (dt.date(2024, 1, 2), 3.5)


def test_payload_without_status_is_not_accepted(spark):
    row = (1, 7, "station", dt.date(2024, 1, 2), 1, "u", '{"data": {"iaqi": {"pm25": {"v": 9}}}}')
    payloads = spark.createDataFrame([row], "payload_id long, sensor_id long, feed string, day date, attempt int, url string, payload string")
    assert feed_readings(payloads).select("status", "pm25").first() == ("failed", None)


def test_empty_first_load_gives_an_empty_table(spark, scratch):
    empty = spark.createDataFrame([], "sensor_id long, date date, v double")
    assert keyed_upsert(empty, f"{scratch}/t", ["sensor_id", "date"]).count() == 0


def test_outages_do_not_depend_on_the_session_zone(spark):
    """The gap spans the night on which clocks in Berlin change."""
    rows = [(1, 5, dt.datetime(2024, 3, 31, 0, 30), 1.0), (2, 5, dt.datetime(2024, 3, 31, 7, 0), 2.0)]
    readings = spark.createDataFrame(rows, "reading_id long, sensor_id long, measured_at timestamp_ntz, pm25 double")
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Europe/Berlin")
    try:
        assert [r.hours for r in R.sensor_outages(readings, 6).select(F.col("hours")).collect()] == [6.5]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_forecast_without_a_location_fails(spark):
    forecasts = spark.createDataFrame([(1, 2.0), (2, 3.0)], "sensor_id long, predicted_pm25 double")
    places = spark.createDataFrame([(1, 50.0, 8.0, "c", "s")], "sensor_id long, latitude double, longitude double, city string, street string")
    assert forecast_with_locations(forecasts.where("sensor_id = 1"), places).count() == 1
    with pytest.raises(Exception, match="without coordinates for sensor 2"):
        forecast_with_locations(forecasts, places).collect()


def test_white_space_alone_is_no_value_to_check(spark):
    from aerocast.operators.stations import type_check_report
    from aerocast.sources.station_files import CSV_FIELDS

    rows = spark.createDataFrame([["\t"] * len(CSV_FIELDS), [" \t"] * len(CSV_FIELDS)], ", ".join(f"`{c}` string" for c in CSV_FIELDS))
    assert {(r.checked, r.bad, r.success) for r in type_check_report(rows).collect()} == {(0, 0, True)}
