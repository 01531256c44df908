"""Station files: the daily CSV history of each sensor and its two header lines.

A station file is three comment lines (location, feed URL, a title), a CSV header
and one line per day. Landed files arrive as `station_history` rows (one per data
line, fields as text) and `sensor_sites` rows (the header lines). `read_station_files`
produces the same two shapes from a folder of raw files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerocast.functions.expressions import (
    trimmed,
    parse_decimal,
    parse_integer,
    parse_station_date,
    sensor_id_from_file,
)

NUMERIC_FIELDS = ["min", "max", "median", "q1", "q3", "stdev"]
CSV_FIELDS = ["date", "min", "max", "median", "q1", "q3", "stdev", "count"]
HEADER_PREFIX = "# Sensor "


def parsed_lines(history: DataFrame) -> DataFrame:
    """Every data line with its sensor number and typed fields (null where a field does not parse)."""
    return history.select(
        "file_name",
        sensor_id_from_file("file_name").alias("sensor_id"),
        F.col("line_no").cast("int").alias("line_no"),
        parse_station_date("date").alias("date"),
        *[parse_decimal(c).alias(c) for c in NUMERIC_FIELDS],
        parse_integer("count").alias("count"),
    )


def station_csv_scan(history: DataFrame) -> DataFrame:
    """Typed daily rows: one per line whose date and median both parse."""
    return (
        parsed_lines(history)
        .where(F.col("date").isNotNull() & F.col("median").isNotNull())
        .select("sensor_id", "line_no", "date", *NUMERIC_FIELDS, "count")
    )


def station_header_parse(sites: DataFrame) -> DataFrame:
    """Street, city, country and feed id from a station's header lines.

    The location is the first line after the literal '# Sensor ' prefix, up to the
    first '(' and split on commas. Three parts are street, city, country; two parts
    are street and country (the city is the street); any other count is rejected.
    """
    line = F.col("header_line")
    body = F.when(line.startswith(HEADER_PREFIX), F.substring(line, len(HEADER_PREFIX) + 1, 1 << 30)).otherwise(line)
    location = F.substring_index(body, "(", 1)
    parts = F.transform(F.split(location, ","), lambda p: F.trim(p))
    n = F.size(parts)
    ok = (n == 3) | (n == 2)
    street = F.when(ok, parts[0])
    city = F.when(n == 3, parts[1]).when(n == 2, parts[0])
    country = F.when(n == 3, parts[2]).when(n == 2, parts[1])
    parsed_id = F.regexp_extract(F.col("url_line"), r"@([^/]*)", 1).try_cast("bigint")
    return sites.select(
        "sensor_id",
        street.alias("street"),
        city.alias("city"),
        country.alias("country"),
        parsed_id.alias("parsed_id"),
        F.when(ok, F.lit("ok")).otherwise(F.lit("rejected")).alias("status"),
    )


def read_station_files(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """Read a folder of raw station CSV files into (sites, history) shaped as the landed tables.

    Each file is read whole (a station file holds one line per day, so its size is
    bounded by its time span) and split into numbered lines; the header lines give
    the site row, the data lines the history rows.
    """
    raw = (
        spark.read.option("wholetext", True)
        .option("pathGlobFilter", "*.csv")
        .text(folder)
        .select(F.element_at(F.split(F.col("_metadata.file_path"), "/"), -1).alias("file_name"), "value")
    )
    lines = raw.select("file_name", F.posexplode(F.split("value", "\r?\n")).alias("pos", "text")).select(
        "file_name", (F.col("pos") + 1).cast("int").alias("line_no"), "text"
    )
    sites = lines.groupBy("file_name").agg(
        F.max(F.when(F.col("line_no") == 1, F.col("text"))).alias("header_line"),
        F.max(F.when(F.col("line_no") == 2, F.col("text"))).alias("url_line"),
    ).select(sensor_id_from_file("file_name").alias("sensor_id"), "file_name", "header_line", "url_line")
    data = lines.where((F.col("line_no") >= 5) & (trimmed("text") != ""))
    fields = F.split("text", ",")
    history = data.select(
        "file_name", "line_no", *[F.coalesce(F.get(fields, i), F.lit("")).alias(c) for i, c in enumerate(CSV_FIELDS)]
    )
    return sites, history
