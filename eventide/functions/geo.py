"""Grid, box and trip geometry of the city, as native Column expressions.

The grid covers the city with 250 columns of 0.0014 degrees of longitude and
400 rows of 0.00125 degrees of latitude, numbered from the north-west corner
(-74.05, 41.0). Coordinates are stored as floats and widened exactly to
double before any arithmetic.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# City bounding box and grid constants: west/east longitude, south/north
# latitude, cell width and height in degrees, and the cells of a grid row and column.
LON_WEST, LON_EAST = -74.05, -73.7
LAT_SOUTH, LAT_NORTH = 40.5, 41.0
CELL_DEG_LON, CELL_DEG_LAT = 0.0014, 0.00125
GRID_COLUMNS, GRID_ROWS = 250, 400
# Kilometres per degree used by the distance metric.
KM_PER_DEGREE = 110.25


def _c(x: Column | str) -> Column:
    return (F.col(x) if isinstance(x, str) else x).cast("double")


def _float_bounds(low: float, high: float) -> tuple[float, float]:
    """The float range whose values, widened to double, lie in ``[low, high]``."""
    lo = np.float32(low)
    if float(lo) < low:
        lo = np.nextafter(lo, np.float32(np.inf))
    hi = np.float32(high)
    if float(hi) > high:
        hi = np.nextafter(hi, np.float32(-np.inf))
    return float(lo), float(hi)


LON_FLOAT_RANGE = _float_bounds(LON_WEST, LON_EAST)
LAT_FLOAT_RANGE = _float_bounds(LAT_SOUTH, LAT_NORTH)


def _within(x: Column | str, bounds: tuple[float, float], float_range: tuple[float, float], is_float: bool) -> Column:
    if is_float:
        col = F.col(x) if isinstance(x, str) else x
        return (col >= F.lit(float_range[0]).cast("float")) & (col <= F.lit(float_range[1]).cast("float"))
    return _c(x).between(*bounds)


def in_city(lon: Column | str, lat: Column | str, floats: bool = True) -> Column:
    """The point lies in the city box, bounds included, comparing values widened to double.

    For float columns the test is stated on the float values themselves
    (with the float bounds equivalent to the double bounds), so Parquet scans
    can skip row groups. Null is not true, so filters drop it; 0.0 lies outside.
    """
    return _within(lon, (LON_WEST, LON_EAST), LON_FLOAT_RANGE, floats) & _within(
        lat, (LAT_SOUTH, LAT_NORTH), LAT_FLOAT_RANGE, floats
    )


def ride_in_city(prefix: str = "") -> Column:
    """Both the pickup and the drop-off of a ride lie in the city box."""
    return in_city(f"{prefix}start_lon", f"{prefix}start_lat") & in_city(f"{prefix}end_lon", f"{prefix}end_lat")


def cell_x(lon: Column | str) -> Column:
    return F.floor((F.lit(74.05) - F.abs(_c(lon))) / F.lit(CELL_DEG_LON))


def cell_y(lat: Column | str) -> Column:
    return F.floor((F.lit(41.0) - _c(lat)) / F.lit(CELL_DEG_LAT))


def cell_id(lon: Column | str, lat: Column | str) -> Column:
    """Grid cell number ``x + 250 y``; no bounds check, points outside give whatever the formula yields."""
    return (cell_x(lon) + F.lit(GRID_COLUMNS) * cell_y(lat)).cast("int")


def event_cell() -> Column:
    """Cell of a ride event: the pickup for START, the drop-off for END."""
    return F.when(F.col("is_start"), cell_id("start_lon", "start_lat")).otherwise(cell_id("end_lon", "end_lat"))


def cell_center_lon(cell: Column | str) -> Column:
    x = F.pmod(_c(cell).cast("long"), F.lit(GRID_COLUMNS)).cast("double")
    return (-(F.lit(74.05) - F.lit(CELL_DEG_LON) * x - F.lit(CELL_DEG_LON / 2))).cast("float")


def cell_center_lat(cell: Column | str) -> Column:
    y = F.floor(_c(cell) / F.lit(GRID_COLUMNS)).cast("double")
    return (F.lit(41.0) - F.lit(CELL_DEG_LAT) * y - F.lit(CELL_DEG_LAT / 2)).cast("float")


def distance_km(lon1, lat1, lon2, lat2) -> Column:
    """Planar trip distance; ``cos`` receives the latitude in degrees as if radians, a kept quirk."""
    dlat = _c(lat1) - _c(lat2)
    dlon = (_c(lon1) - _c(lon2)) * F.cos(_c(lat2))
    return F.lit(KM_PER_DEGREE) * F.sqrt(dlat * dlat + dlon * dlon)


def direction_deg(lon1, lat1, lon2, lat2) -> Column:
    """Heading in whole degrees shifted into -1..359, truncated toward zero."""
    ang = F.degrees(F.atan2(_c(lat2) - _c(lat1), (_c(lon2) - _c(lon1)) * F.cos(_c(lat1))))
    return ang.cast("int") + F.lit(179)


def sector_of(direction: Column) -> Column:
    """45-degree sector, integer division truncating toward zero."""
    return (direction / F.lit(45)).cast("int")


def event_time() -> Column:
    """A ride event's own time: start for START, end for END."""
    return F.when(F.col("is_start"), F.col("start_time")).otherwise(F.col("end_time"))


def register_sql_functions(spark: SparkSession) -> None:
    """SQL functions over ride views: ``isInNYC``, ``toCellId`` and struct-valued ``toCoords``.

    They are SQL-bodied temporary functions, so they expand into native
    expressions inside whole-stage code generation.
    """
    spark.sql(
        "CREATE OR REPLACE TEMPORARY FUNCTION isInNYC(lon DOUBLE, lat DOUBLE) RETURNS BOOLEAN RETURN "
        f"coalesce(lon BETWEEN {LON_WEST} AND {LON_EAST} AND lat BETWEEN {LAT_SOUTH} AND {LAT_NORTH}, false)"
    )
    spark.sql(
        "CREATE OR REPLACE TEMPORARY FUNCTION toCellId(lon DOUBLE, lat DOUBLE) RETURNS INT RETURN "
        f"CAST(floor((74.05 - abs(lon)) / {CELL_DEG_LON}) + {GRID_COLUMNS} * floor((41.0 - lat) / {CELL_DEG_LAT}) AS INT)"
    )
    spark.sql(
        "CREATE OR REPLACE TEMPORARY FUNCTION toCoords(cell INT) RETURNS STRUCT<lon: FLOAT, lat: FLOAT> RETURN "
        f"named_struct('lon', CAST(-(74.05 - {CELL_DEG_LON} * CAST(pmod(cell, {GRID_COLUMNS}) AS DOUBLE) - {CELL_DEG_LON / 2}) AS FLOAT), "
        f"'lat', CAST(41.0 - {CELL_DEG_LAT} * CAST(floor(cell / {GRID_COLUMNS}) AS DOUBLE) - {CELL_DEG_LAT / 2} AS FLOAT))"
    )
