"""Training jobs: reference SQL for the deterministic steps, properties for the model search."""

import numpy as np
import pytest
from aerocast.operators import training as T


def test_best_model_is_highest_r2_with_set_order_ties(spark):
    rows = [("lagged_1d", 1, 0.5), ("baseline", 1, 0.5), ("complete", 1, 0.4), ("rolling", 2, 0.1), ("nearby", 2, 0.3)]
    df = spark.createDataFrame(rows, "feature_set string, sensor_id bigint, r2 double")
    got = {r["sensor_id"]: r["feature_set"] for r in T.best_model_per_sensor(df).collect()}
    assert got == {1: "baseline", 2: "nearby"}
