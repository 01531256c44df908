"""Report and surface jobs against their reference SQL."""

import os

import pytest
from aerocast.plans import surfaces as PU
from compare import assert_same_rows, duck


def test_idw_map_surface(spark, sf0001):
    assert_same_rows(PU.idw_surface(spark, sf0001), duck(sf0001, PU.IDW_SURFACE_SQL), ["ix", "iy"])
