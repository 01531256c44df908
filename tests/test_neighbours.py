"""Cell-based nearest-neighbour search against brute force, including the rounds that
grow the cell, shared coordinates, the poles and the date line."""

import math

import pytest

from aerocast.operators import features as FE

# Made-up positions: a shared point, near-duplicates, both poles, both sides of the
# date line, a lone far sensor and one without coordinates.
SITES = [
    (1, 59.33, 18.06), (2, 59.33, 18.06), (3, 59.33, 18.06), (4, 59.33, 18.06), (5, 59.3301, 18.0601),
    (6, 89.99, 0.0), (7, 89.99, 120.0), (8, -89.99, 45.0), (9, -89.5, -135.0),
    (10, 10.0, 179.99), (11, 10.0, -179.99), (12, 10.5, 179.5), (13, -45.0, 170.0),
    (14, 0.0, 0.0), (15, 48.85, 2.35), (16, 51.5, -0.12), (17, None, None), (18, 40.7, -74.0),
]


def _haversine(a, b):
    la1, lo1, la2, lo2 = map(math.radians, (a[0], a[1], b[0], b[1]))
    h = math.sin((la2 - la1) / 2) ** 2 + math.cos(la1) * math.cos(la2) * math.sin((lo2 - lo1) / 2) ** 2
    return 2 * 6371.0 * math.asin(min(math.sqrt(h), 1.0))


# Made-up crowd: 49 sensors a few hundred metres apart around one city.
CROWD = [(100 + i * 7 + j, 57.70 + i * 0.003, 11.97 + j * 0.005) for i in range(7) for j in range(7)]


def _brute(k, sites=SITES):
    located = [(s, (la, lo)) for s, la, lo in sites if la is not None]
    out = {}
    for s, p in located:
        cand = sorted((_haversine(p, q), t) for t, q in located if t != s)[:k]
        out[s] = [(t, d) for d, t in cand]
    return out


@pytest.mark.parametrize("side,crowd,per_cube", [(None, False, 256), (1e-6, False, 256), (0.01, False, 256),
                                                 (None, True, 4), (None, True, 256)])
def test_cell_search_equals_brute_force(spark, side, crowd, per_cube):
    rows = SITES + CROWD if crowd else SITES
    sites = spark.createDataFrame(rows, "sensor_id bigint, latitude double, longitude double")
    got = FE.nearest_sensors(sites, k=3, initial_side=side, max_per_cube=per_cube).collect()
    by = {}
    for r in sorted(got, key=lambda r: (r["sensor_id"], r["rank"])):
        by.setdefault(r["sensor_id"], []).append((r["neighbor_id"], r["distance_km"]))
    want = _brute(3, rows)
    assert set(by) == set(want)
    for s, pairs in want.items():
        assert [t for t, _ in by[s]] == [t for t, _ in pairs], s
        assert [d for _, d in by[s]] == pytest.approx([d for _, d in pairs], abs=1e-6)
