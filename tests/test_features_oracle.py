"""The reading and feature jobs against their reference SQL on the sf0.01 tables."""

import pytest

from aerocast.plans import features as PF
from aerocast.plans import readings as PR
from compare import assert_same_rows, duck

CASES = [
    ("daily_rollup", PR.daily_rollup, PR.DAILY_ROLLUP_SQL, ["sensor_id", "date"]),
    ("readings_rollup_job", PR.readings_rollup_job, PR.READINGS_ROLLUP_SQL, ["sensor_id", "date"]),
    ("readings_quarantine", PR.readings_quarantine, PR.READINGS_QUARANTINE_SQL, ["reading_id"]),
    ("coverage_summary", PR.coverage_summary, PR.COVERAGE_SUMMARY_SQL, None),
    ("sensor_outages", PR.sensor_outages, PR.SENSOR_OUTAGES_SQL, ["sensor_id", "gap_start"]),
    ("late_arrival_repair", PR.late_arrival_repair, PR.LATE_ARRIVAL_REPAIR_SQL, ["sensor_id", "date"]),
    ("recent_known_readings", PR.recent_known_readings, PR.RECENT_KNOWN_READINGS_SQL, ["reading_id"]),
    ("sensors_due_refresh", PR.sensors_due_refresh, PR.SENSORS_DUE_REFRESH_SQL, ["sensor_id"]),
    ("rows_after_high_water", PR.rows_after_high_water, PR.ROWS_AFTER_HIGH_WATER_SQL, ["reading_id"]),
    ("new_sensors", PR.new_sensors, PR.NEW_SENSORS_SQL, ["sensor_id"]),
    ("lag_features", PF.lag_features, PF.LAG_FEATURES_SQL, ["sensor_id", "date"]),
    ("rolling_mean", PF.rolling_mean, PF.ROLLING_MEAN_SQL, ["sensor_id", "date"]),
    ("calendar_lag_features", PF.calendar_lag_features, PF.CALENDAR_LAG_FEATURES_SQL, ["sensor_id", "date"]),
    ("nearest_sensors", PF.nearest_sensors, PF.NEAREST_SENSORS_SQL, ["sensor_id", "rank"]),
    ("nearby_average", PF.nearby_average, PF.NEARBY_AVERAGE_SQL, ["sensor_id", "date"]),
    ("air_quality_features", PF.air_quality_features, PF.AIR_QUALITY_FEATURES_SQL, ["sensor_id", "date"]),
    ("complete_feature_rows", PF.complete_feature_rows, PF.COMPLETE_FEATURE_ROWS_SQL, ["sensor_id", "date"]),
    ("feature_null_profile", PF.feature_null_profile, PF.FEATURE_NULL_PROFILE_SQL, ["date", "feature"]),
]


@pytest.mark.parametrize("name,job,sql,key", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, sf001, name, job, sql, key):
    assert_same_rows(job(spark, sf001), duck(sf001, sql), key)
