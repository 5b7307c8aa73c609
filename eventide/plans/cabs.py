"""Cab assignment log jobs, and the people-to-location join."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.sources.tables import read_table

CAB_COLUMNS = ["cab_id", "plate", "cab_type", "driver", "ongoing", "pickup", "destination", "passengers"]


def plain_int(text: Column) -> Column:
    """The text as an int when it is a plain integer (optional sign, digits only), else null."""
    return F.when(text.rlike("^[+-]?[0-9]+$"), text.try_cast("int"))


def normalize(cabs: DataFrame) -> DataFrame:
    """Typed cab rows: ongoing when the flag equals 'yes' ignoring case; passengers 0 unless ongoing."""
    ongoing = F.coalesce(F.lower(F.col("ongoing")) == "yes", F.lit(False))
    return cabs.select(
        "cab_id", "plate", "cab_type", "driver", ongoing.alias("ongoing"), "pickup", "destination",
        F.when(ongoing, plain_int(F.col("passengers"))).otherwise(F.lit(0)).alias("passengers"),
    )


def normalize_cab_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed cab assignment log."""
    return normalize(read_table(spark, data_dir, "cab_trips"))


def avg_passengers_per_pickup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean passengers per pickup place, parsing every row's count without the ongoing guard."""
    cabs = read_table(spark, data_dir, "cab_trips").select("pickup", plain_int(F.col("passengers")).alias("p"))
    return cabs.filter(F.col("p").isNotNull()).groupBy("pickup").agg(
        F.count(F.lit(1)).alias("trips"), F.avg("p").alias("avg_passengers")
    )


def avg_passengers_per_driver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passengers per trip for each driver, idle rows counting as trips with zero passengers."""
    cabs = normalize(read_table(spark, data_dir, "cab_trips")).filter(F.col("passengers").isNotNull())
    return cabs.groupBy("driver").agg(
        F.count(F.lit(1)).alias("trips"),
        (F.sum("passengers").cast("double") / F.count(F.lit(1))).alias("avg_passengers"),
    )


def destination_totals(cabs: DataFrame) -> DataFrame:
    ongoing = normalize(cabs).filter(F.col("ongoing") & F.col("passengers").isNotNull())
    return ongoing.groupBy("destination").agg(F.sum("passengers").cast("long").alias("passengers"))


def passengers_per_destination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total passengers of ongoing trips per destination."""
    return destination_totals(read_table(spark, data_dir, "cab_trips"))


def top_destination(spark: SparkSession, data_dir: str) -> DataFrame:
    """The destination with the most passengers on ongoing trips; ties go to the smallest name."""
    totals = destination_totals(read_table(spark, data_dir, "cab_trips"))
    best = totals.agg(F.min(F.struct((-F.col("passengers")).alias("neg"), F.col("destination"))).alias("b"))
    return best.filter(F.col("b").isNotNull()).select(
        F.col("b.destination").alias("destination"), (-F.col("b.neg")).alias("passengers")
    )


def person_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """People (customers) joined to their location (nation) by id."""
    people = read_table(spark, data_dir, "customer").select(
        F.col("c_custkey").alias("id"), F.col("c_name").alias("name"), "c_nationkey"
    )
    places = read_table(spark, data_dir, "nation").select(F.col("n_nationkey"), F.col("n_name").alias("location"))
    return people.join(places, people["c_nationkey"] == places["n_nationkey"]).select(
        F.col("id").cast("long").alias("id"), "name", "location"
    )


# ---------------------------------------------------------------- DuckDB statements
_NORM_SQL = """
(SELECT *, coalesce(lower(ongoing) = 'yes', false) AS on_,
        CASE WHEN coalesce(lower(ongoing) = 'yes', false)
             THEN CASE WHEN regexp_matches(passengers, '^[+-]?[0-9]+$') THEN TRY_CAST(passengers AS INTEGER) END
             ELSE 0 END AS p
 FROM cab_trips)
"""

NORMALIZE_CAB_TRIPS_SQL = f"""
SELECT cab_id, plate, cab_type, driver, on_ AS ongoing, pickup, destination, p AS passengers FROM {_NORM_SQL}
"""

AVG_PASSENGERS_PER_PICKUP_SQL = """
SELECT pickup, count(*) AS trips, avg(p) AS avg_passengers FROM (
  SELECT pickup, CASE WHEN regexp_matches(passengers, '^[+-]?[0-9]+$') THEN TRY_CAST(passengers AS INTEGER) END AS p
  FROM cab_trips) WHERE p IS NOT NULL GROUP BY pickup
"""

AVG_PASSENGERS_PER_DRIVER_SQL = f"""
SELECT driver, count(*) AS trips, CAST(sum(p) AS DOUBLE) / count(*) AS avg_passengers
FROM {_NORM_SQL} WHERE p IS NOT NULL GROUP BY driver
"""

PASSENGERS_PER_DESTINATION_SQL = f"""
SELECT destination, CAST(sum(p) AS BIGINT) AS passengers FROM {_NORM_SQL} WHERE on_ AND p IS NOT NULL GROUP BY destination
"""

TOP_DESTINATION_SQL = f"""
SELECT destination, passengers FROM ({PASSENGERS_PER_DESTINATION_SQL})
ORDER BY passengers DESC, destination LIMIT 1
"""

PERSON_LOCATIONS_SQL = """
SELECT CAST(c_custkey AS BIGINT) AS id, c_name AS name, n_name AS location
FROM customer JOIN nation ON c_nationkey = n_nationkey
"""
