"""aerocast: Spark-native data work for networks of geolocated air-quality sensors.

Operators take and return DataFrames; the `plans` package wires them to the
stored tables and the `streaming` package keeps tables current from streams.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
