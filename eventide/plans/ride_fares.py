"""Rides joined with their fares: pairing, reconciliation and the SQL view join."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions import geo
from eventide.operators.dedupe import first_per_key
from eventide.plans.fares import one_fare_per_ride
from eventide.sources.tables import read_table


def one_start_per_ride(rides: DataFrame) -> DataFrame:
    """START events, the earliest landed per ride (copies are equal)."""
    starts = rides.filter("is_start").select("ride_id", "taxi_id", "driver_id", "start_time", "arrived_at")
    return first_per_key(starts, ["ride_id"], [F.col("arrived_at")])


def pair_rides_fares(rides: DataFrame, fares: DataFrame) -> DataFrame:
    """Each ride's START with its fare, one row per ride id present on both sides."""
    r = one_start_per_ride(rides).drop("arrived_at")
    f = one_fare_per_ride(fares, ["payment_type", "tip", "tolls", "total_fare"])
    return r.join(f, "ride_id").select(
        "ride_id", "taxi_id", "driver_id", "start_time", "payment_type", "tip", "tolls", "total_fare"
    )


def rides_with_fares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair each ride's START event with its fare by ride id."""
    return pair_rides_fares(read_table(spark, data_dir, "taxi_rides"), read_table(spark, data_dir, "taxi_fares"))


def reconcile(rides: DataFrame, fares: DataFrame) -> DataFrame:
    """Matched pairs, rides without a fare and fares without a ride, one row per ride id."""
    r = one_start_per_ride(rides).select("ride_id", F.col("start_time").alias("r_start"), F.lit(True).alias("has_r"))
    f = one_fare_per_ride(fares, ["start_time", "total_fare"]).select(
        "ride_id", F.col("start_time").alias("f_start"), "total_fare", F.lit(True).alias("has_f")
    )
    j = r.join(f, "ride_id", "full_outer")
    status = (
        F.when(F.col("has_r") & F.col("has_f"), "matched")
        .when(F.col("has_r"), "ride_only")
        .otherwise("fare_only")
    )
    return j.select(
        "ride_id",
        status.alias("status"),
        F.coalesce("r_start", "f_start").alias("start_time"),
        F.when(F.col("has_f"), F.col("total_fare")).alias("total_fare"),
    )


def reconcile_rides_fares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match ride starts with fares and report matched pairs, rides without a fare and fares without a ride."""
    return reconcile(read_table(spark, data_dir, "taxi_rides"), read_table(spark, data_dir, "taxi_fares"))


def register_taxi_views(spark: SparkSession, rides: DataFrame | None = None, fares: DataFrame | None = None,
                        delay: str | None = None) -> None:
    """Expose rides as ``TaxiRides`` and fares as ``TaxiFares`` with an ``eventTime`` column.

    The raw start and end times stay on the views as well, since SQL over
    them (durations, windows) needs both. With ``delay`` on a stream the
    event time carries a watermark.
    """
    if rides is not None:
        view = rides.withColumn("eventTime", geo.event_time())
        if delay and view.isStreaming:
            view = view.withWatermark("eventTime", delay)
        view.createOrReplaceTempView("TaxiRides")
    if fares is not None:
        view = fares.withColumn("eventTime", F.col("start_time"))
        if delay and view.isStreaming:
            view = view.withWatermark("eventTime", delay)
        view.createOrReplaceTempView("TaxiFares")


# Driver and fare of each city ride event, joined in SQL over the registered views.
CITY_FARES_SPARK_SQL = """
SELECT r.ride_id, r.driver_id, f.total_fare
FROM TaxiRides r JOIN TaxiFares f ON r.ride_id = f.ride_id
WHERE isInNYC(r.start_lon, r.start_lat) AND isInNYC(r.end_lon, r.end_lat)
"""


def city_fares_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """SQL join of the registered ride and fare views returning each city ride event's driver and total fare."""
    register_taxi_views(spark, read_table(spark, data_dir, "taxi_rides"), read_table(spark, data_dir, "taxi_fares"))
    geo.register_sql_functions(spark)
    return spark.sql(CITY_FARES_SPARK_SQL)


# ---------------------------------------------------------------- DuckDB statements
_START_DEDUP = "(SELECT DISTINCT ON (ride_id) * FROM taxi_rides WHERE is_start ORDER BY ride_id, arrived_at)"
_FARE_DEDUP = (
    "(SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY ride_id ORDER BY arrived_at, coalesce(tip, 0)) AS rn "
    "FROM taxi_fares) WHERE rn = 1)"
)

RIDES_WITH_FARES_SQL = f"""
SELECT r.ride_id, r.taxi_id, r.driver_id, r.start_time, f.payment_type, f.tip, f.tolls, f.total_fare
FROM {_START_DEDUP} r JOIN {_FARE_DEDUP} f USING (ride_id)
"""

RECONCILE_RIDES_FARES_SQL = f"""
SELECT coalesce(r.ride_id, f.ride_id) AS ride_id,
       CASE WHEN r.ride_id IS NOT NULL AND f.ride_id IS NOT NULL THEN 'matched'
            WHEN r.ride_id IS NOT NULL THEN 'ride_only' ELSE 'fare_only' END AS status,
       coalesce(r.start_time, f.start_time) AS start_time, f.total_fare
FROM {_START_DEDUP} r FULL OUTER JOIN {_FARE_DEDUP} f ON r.ride_id = f.ride_id
"""

CITY_FARES_SQL = """
SELECT r.ride_id, r.driver_id, f.total_fare FROM taxi_rides r JOIN taxi_fares f ON r.ride_id = f.ride_id
WHERE CAST(r.start_lon AS DOUBLE) BETWEEN -74.05 AND -73.7 AND CAST(r.start_lat AS DOUBLE) BETWEEN 40.5 AND 41.0
  AND CAST(r.end_lon AS DOUBLE) BETWEEN -74.05 AND -73.7 AND CAST(r.end_lat AS DOUBLE) BETWEEN 40.5 AND 41.0
"""
