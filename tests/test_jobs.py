"""End-to-end jobs: backfill against reference SQL, reruns, the daily refresh against a
full recompute, the training quality bar and registry versions, and forecast shape."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F
from aerocast.operators import training as T
from aerocast.plans import jobs as PJ
from aerocast.sources import feeds as FD
from compare import assert_same_rows, duck

KEY = ["sensor_id", "date"]


@pytest.fixture(scope="module")
def loaded(spark, sf0001):
    """Tables of one full run of the four jobs at the smallest scale."""
    import tempfile

    tables = tempfile.mkdtemp(prefix="aerocast-test-jobs-")
    aq = PJ.backfill_job(spark, sf0001, tables)
    return tables, aq


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_backfill_matches_reference_sql(spark, data_root, scratch, folder):
    d = os.path.join(data_root, folder)
    got = PJ.backfill_job(spark, d, scratch)
    assert_same_rows(got, duck(d, PJ.BACKFILL_AIR_QUALITY_SQL), KEY)


def test_backfill_rerun_skips_stored_sensors(spark, sf0001, loaded):
    tables, first = loaded
    before = first.count()
    again = PJ.backfill_job(spark, sf0001, tables)
    assert_same_rows(again, duck(sf0001, PJ.BACKFILL_AIR_QUALITY_SQL), KEY)
    assert again.count() == before
    report = spark.read.parquet(os.path.join(tables, "ingest", "report"))
    statuses = {r["status"] for r in report.collect()}
    assert "skipped" in statuses and "loaded" in statuses


def test_backfill_quarantines_lines_with_reasons(spark, sf0001, loaded):
    tables, _ = loaded
    lines = spark.read.parquet(os.path.join(tables, "quarantine", "lines"))
    reasons = {r["reason"] for r in lines.select("reason").distinct().collect()}
    assert reasons <= {"bad_date", "bad_median", "negative_median", "duplicate_day"}
    assert lines.count() > 0
    validation = spark.read.parquet(os.path.join(tables, "validation", "air_quality"))
    rules = validation.collect()
    assert all(r["success"] for r in rules if r["rule"] != "air_quality_row_count")
    assert any(r["success"] for r in rules if r["rule"] == "air_quality_row_count")


def test_training_job_beats_mean_and_registers_versions(spark, sf001, scratch):
    tables = os.path.join(scratch, "tables")
    winners = PJ.training_job(spark, sf001, tables)
    assert winners.columns == ["sensor_id", "feature_set", "r2", "mse", "train_size", "test_size"]
    assert winners.count() == winners.select("sensor_id").distinct().count() > 0
    frozen = spark.read.parquet(os.path.join(tables, "training_data")).where(F.col("dataset_version") == 1)
    baseline = T.mean_baseline_mse(frozen)
    both = winners.join(baseline, ["sensor_id", "feature_set"])
    model_mse, mean_mse = both.agg(F.median("mse"), F.median("mean_mse")).first()
    assert model_mse < mean_mse
    PJ.run_training(spark.read.parquet(os.path.join(tables, "air_quality")),
                    spark.read.parquet(os.path.join(sf001, "weather_days.parquet")), tables)
    registry = spark.read.parquet(os.path.join(tables, "models"))
    assert {r["version"] for r in registry.select("version").distinct().collect()} == {1, 2}
    versions = spark.read.parquet(os.path.join(tables, "training_data")).select("dataset_version").distinct()
    assert {r[0] for r in versions.collect()} == {1, 2}
    lead0 = spark.read.parquet(os.path.join(tables, "predictions"))
    assert lead0.where(F.col("days_before_forecast_day") != 0).count() == 0
    assert lead0.count() == lead0.select(*KEY).distinct().count() > 0


def test_inference_job_forecasts_a_week_of_located_rows(spark, sf0001, loaded):
    tables, aq = loaded
    fc = PJ.inference_job(spark, sf0001, tables_dir=tables)
    leads = {r[0] for r in fc.select("days_before_forecast_day").distinct().collect()}
    assert leads <= set(range(7)) and len(leads) == 7
    assert fc.where(F.col("latitude").isNull() | F.col("longitude").isNull()).count() == 0
    assert fc.count() == fc.select("sensor_id", "date", "days_before_forecast_day").distinct().count()
    assert fc.select("sensor_id").distinct().join(aq.select("sensor_id").distinct(), "sensor_id", "left_anti").count() == 0
    surfaces = spark.read.parquet(os.path.join(tables, "surfaces"))
    assert surfaces.select("date").distinct().count() == 7 and surfaces.count() == 7 * 800 * 800
    export = spark.read.json(os.path.join(tables, "export"))
    assert export.count() == fc.count()


def test_feed_daily_values_use_the_reading_time(spark):
    # Made-up accepted feed readings: a stale one, two on one day, one without a time.
    rows = [
        (1, dt.date(2024, 12, 30), dt.datetime(2024, 12, 27, 8, 0), 10.0),
        (1, dt.date(2024, 12, 30), dt.datetime(2024, 12, 30, 8, 0), 20.0),
        (1, dt.date(2024, 12, 31), dt.datetime(2024, 12, 30, 20, 0), 30.0),
        (2, dt.date(2024, 12, 31), None, 5.0),
        (2, dt.date(2024, 12, 30), dt.datetime(2024, 12, 30, 9, 0), float("nan")),
    ]
    acc = spark.createDataFrame(rows, "sensor_id bigint, day date, measured_at timestamp_ntz, pm25 double")
    got = {(r["sensor_id"], r["date"]): r["pm25"] for r in FD.feed_daily_values(acc).collect()}
    assert got == {(1, dt.date(2024, 12, 27)): 10.0, (1, dt.date(2024, 12, 30)): 25.0, (2, dt.date(2024, 12, 31)): 5.0}
