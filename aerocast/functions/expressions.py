"""Column expressions shared by the operators.

Everything here builds a JVM-side Spark expression, so it stays inside
whole-stage code generation; nothing in this module runs Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Readings equal to this value are a sensor fault code, not a measurement.
FAULT_CODE = 999.9

# Mean Earth radius in kilometres used by the great-circle distance.
EARTH_RADIUS_KM = 6371.0

# Text forms a station-file date may take; anything else does not parse.
STATION_DATE_PATTERN = r"^(\d{4}-\d{2}-\d{2})(T00:00:00\.000Z)?$"

# A plain decimal number ("n/a", "NaN" and "inf" are not numbers here).
DECIMAL_PATTERN = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"

# A plain integer.
INTEGER_PATTERN = r"^[+-]?\d+$"

# Air-quality bands: upper bound (exclusive) and label, lowest first.
AQI_BANDS = [
    (50.0, "Good"),
    (100.0, "Moderate"),
    (150.0, "Unhealthy for Some"),
    (200.0, "Unhealthy"),
    (300.0, "Very Unhealthy"),
]
AQI_TOP_BAND = "Hazardous"


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_valid_pm25(c: str | Column = "pm25") -> Column:
    """True for a usable PM2.5 value: present, a number, not negative, not the fault code."""
    v = col_of(c)
    return v.isNotNull() & ~F.isnan(v) & (v >= 0) & (v != F.lit(FAULT_CODE))


def nan_to_null(c: str | Column) -> Column:
    v = col_of(c)
    return F.when(~F.isnan(v), v)


def haversine_term(lat1, lon1, lat2, lon2) -> Column:
    """sin²(Δlat/2) + cos(lat1)·cos(lat2)·sin²(Δlon/2) for angles in degrees.

    The term equals (chord / 2)² on the unit sphere, so callers can use it both
    for the great-circle distance and for exact chord-distance bounds.
    """
    p1, p2 = F.radians(col_of(lat1)), F.radians(col_of(lat2))
    dlat = p2 - p1
    dlon = F.radians(col_of(lon2)) - F.radians(col_of(lon1))
    return F.pow(F.sin(dlat / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlon / 2), 2)


def haversine_km(lat1, lon1, lat2, lon2) -> Column:
    """Great-circle distance in kilometres; the asin argument is clamped to 1."""
    a = haversine_term(lat1, lon1, lat2, lon2)
    return 2 * EARTH_RADIUS_KM * F.asin(F.least(F.sqrt(a), F.lit(1.0)))


def trimmed(c: str | Column) -> Column:
    """Text without surrounding white space, tabs and line ends included."""
    return F.trim(col_of(c), F.lit(" \t\n\x0b\f\r"))


def parse_station_date(c: str | Column) -> Column:
    """Date of a station-file line: 'YYYY-MM-DDT00:00:00.000Z' or 'YYYY-MM-DD', else null."""
    t = trimmed(c)
    return F.when(
        t.rlike(STATION_DATE_PATTERN),
        F.try_to_date(F.regexp_extract(t, STATION_DATE_PATTERN, 1), "yyyy-MM-dd"),
    )


def parse_decimal(c: str | Column) -> Column:
    """Decimal number from text, null when empty or not a number."""
    t = trimmed(c)
    return F.when(t.rlike(DECIMAL_PATTERN), t.try_cast("double"))


def parse_integer(c: str | Column) -> Column:
    t = trimmed(c)
    return F.when(t.rlike(INTEGER_PATTERN), t.try_cast("bigint"))


def sensor_id_from_file(c: str | Column) -> Column:
    """Sensor number of a station file named '<digits>.csv'."""
    return F.regexp_extract(col_of(c), r"(\d+)\.csv$", 1).try_cast("bigint")


def aqi_band(c: str | Column) -> Column:
    """Half-open air-quality band of a value; null stays null."""
    v = col_of(c)
    expr = None
    for upper, label in AQI_BANDS:
        expr = F.when(v < upper, F.lit(label)) if expr is None else expr.when(v < upper, F.lit(label))
    return F.when(v.isNull(), F.lit(None).cast("string")).otherwise(expr.otherwise(F.lit(AQI_TOP_BAND)))


def parse_wall_clock(c: str | Column) -> Column:
    """'YYYY-MM-DD HH:MM:SS' text as a zone-less timestamp; extra zone text is ignored."""
    t = trimmed(c)
    head = F.regexp_extract(t, r"^(\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2})", 1)
    return F.when(head != "", F.regexp_replace(head, "T", " ").try_cast("timestamp_ntz"))
