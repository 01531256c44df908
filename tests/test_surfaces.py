"""Map surfaces: what a task holds while it interpolates."""

import datetime as dt
import tracemalloc

import numpy as np
import pandas as pd
import pytest

from aerocast.operators import spatial as SP


@pytest.mark.parametrize("metric", ["degrees", "haversine"])
def test_memory_of_a_tile_does_not_grow_with_its_points(metric):
    rng, peaks = np.random.default_rng(3), []
    kernel = SP._tile_kernel(SP.Grid(n=64), tiles=1, power=2.0, metric=metric, chunk=4096)
    for n in (400, 4000):
        points = pd.DataFrame({"date": dt.date(2024, 3, 1), "longitude": rng.uniform(0, 9, n), "latitude": rng.uniform(50, 59, n), "value": 7.0, "_tile": 0})
        tracemalloc.start()
        cells = kernel(points)
        peaks.append(tracemalloc.get_traced_memory()[1])
        tracemalloc.stop()
        assert len(cells) == 64 * 64 and (cells["num"] / cells["den"]).to_numpy() == pytest.approx(7.0)
    assert peaks[1] < 1.5 * peaks[0]
