"""Feed and weather jobs against their reference SQL on the sf0.01 and odd tables."""

import os

import pytest

from aerocast.plans import feeds as PD
from aerocast.plans import weather as PW
from compare import assert_same_rows, duck

CASES = [
    ("feed_readings", PD.feed_readings, PD.FEED_READINGS_SQL, ["sensor_id", "day"]),
    ("feed_timed_readings", PD.feed_timed_readings, PD.FEED_TIMED_READINGS_SQL, ["sensor_id", "measured_at", "pm25"]),
    ("feed_resolution", PD.feed_resolution, PD.FEED_RESOLUTION_SQL, ["sensor_id"]),
    ("normalize_event_time", PD.normalize_event_time, PD.NORMALIZE_EVENT_TIME_SQL, ["payload_id"]),
    ("weather_json_explode", PD.weather_json_explode, PD.WEATHER_JSON_EXPLODE_SQL, ["payload_id", "date"]),
    ("merge_history", PD.merge_history, PD.MERGE_HISTORY_SQL, ["sensor_id", "date"]),
    ("feed_ingest_job", PD.feed_ingest_job, PD.FEED_INGEST_SQL, ["sensor_id", "day"]),
    ("weather_interval_explode", PW.weather_interval_explode, PW.WEATHER_INTERVAL_EXPLODE_SQL, ["block_id", "ts"]),
    ("usable_batches", PW.usable_batches, PW.USABLE_BATCHES_SQL, ["block_id"]),
    ("weather_ingest_job", PW.weather_ingest_job, PW.WEATHER_INGEST_SQL, ["sensor_id", "date"]),
    ("keyed_upsert", PW.keyed_upsert_weather, PW.KEYED_UPSERT_SQL, ["sensor_id", "date"]),
    ("conform_schema", PW.conform_schema, PW.CONFORM_SCHEMA_SQL, None),
    ("validation_report", PW.validation_report, PW.VALIDATION_REPORT_SQL, ["rule"]),
    ("weather_coverage_gaps", PW.weather_coverage_gaps, PW.WEATHER_COVERAGE_GAPS_SQL, ["sensor_id"]),
]


@pytest.mark.parametrize("name,job,sql,key", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, sf001, name, job, sql, key):
    assert_same_rows(job(spark, sf001), duck(sf001, sql), key)


@pytest.mark.parametrize("name,job,sql,key", CASES, ids=[c[0] for c in CASES])
def test_odd_tables(spark, data_root, name, job, sql, key):
    odd = os.path.join(data_root, "odd")
    assert_same_rows(job(spark, odd), duck(odd, sql), key)
