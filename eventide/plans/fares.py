"""Fare jobs: hourly tips, the hourly top earner and running fare totals per driver."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators.dedupe import first_per_key
from eventide.operators.scan import TARGET_ROWS, prefix_scan, spread_time
from eventide.sources.tables import read_table

FARE_COLUMNS = ["ride_id", "taxi_id", "driver_id", "start_time", "payment_type", "tip", "tolls", "total_fare", "arrived_at"]


def one_fare_per_ride(fares: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Drop redelivered fares: per ride the earliest landed row, then the smallest tip (null as 0).

    ``columns`` limits the carried columns, so the scan reads only those.
    """
    keep = columns if columns is not None else [c for c in FARE_COLUMNS if c in fares.columns]
    order = [F.col("arrived_at"), F.coalesce(F.col("tip"), F.lit(0))]
    return first_per_key(fares, ["ride_id"], order, keep=[c for c in keep if c != "ride_id"])


def hourly_tips_of(fares: DataFrame) -> DataFrame:
    """Exact tip sum per driver and UTC hour of the ride's start; a null tip is 0."""
    return (
        one_fare_per_ride(fares, ["driver_id", "start_time", "tip"])
        .groupBy(F.window("start_time", "1 hour").alias("w"), "driver_id")
        .agg(F.sum(F.coalesce(F.col("tip"), F.lit(0))).cast("decimal(12,2)").alias("tips"))
        .select(F.col("w.end").alias("window_end"), "driver_id", "tips")
    )


def top_driver_per_window(tips: DataFrame) -> DataFrame:
    """The driver with the greatest tips in each window; the smallest driver id wins a tie.

    ``max`` over ``(tips, -driver_id)`` is a partial aggregation per window.
    """
    best = tips.groupBy("window_end").agg(
        F.max(F.struct(F.col("tips"), (-F.col("driver_id")).alias("neg"), F.col("driver_id"))).alias("b")
    )
    return best.select("window_end", F.col("b.driver_id").alias("driver_id"), F.col("b.tips").alias("tips"))


def hourly_tips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total tips per driver per hour of ride start time."""
    return hourly_tips_of(read_table(spark, data_dir, "taxi_fares"))


def hourly_top_driver(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each hour, the driver who earned the most tips."""
    return top_driver_per_window(hourly_tips_of(read_table(spark, data_dir, "taxi_fares")))


def running_fares(fares: DataFrame, target_rows: int = TARGET_ROWS) -> DataFrame:
    """Running count, sum and mean of fares per driver after each ride, in start-time order."""
    one = one_fare_per_ride(fares, ["driver_id", "start_time", "total_fare"])
    scanned = prefix_scan(
        one,
        ["driver_id"],
        [F.col("start_time"), F.col("ride_id")],
        spread_time("start_time", target_rows),
        {"cnt": ("count", F.lit(1)), "total": ("sum", F.col("total_fare").cast("decimal(22,2)"))},
        frame="rows",
    )
    return scanned.select(
        "driver_id",
        "ride_id",
        F.col("cnt").cast("long").alias("cnt"),
        F.col("total").cast("decimal(22,2)").alias("total"),
        (F.col("total").cast("double") / F.col("cnt")).alias("mean"),
    )


def running_aggregate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running count, sum and mean of fares per driver after each ride."""
    return running_fares(read_table(spark, data_dir, "taxi_fares"))


# DuckDB statements stating the same results over the landed tables.
FARE_DEDUP_SQL = """
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY ride_id ORDER BY arrived_at, coalesce(tip, 0)) AS rn
        FROM taxi_fares) WHERE rn = 1
"""

HOURLY_TIPS_SQL = f"""
SELECT to_timestamp((epoch_us(start_time) // 3600000000 + 1) * 3600) AS window_end, driver_id,
       CAST(sum(coalesce(tip, 0)) AS DECIMAL(12,2)) AS tips
FROM ({FARE_DEDUP_SQL}) GROUP BY 1, 2
"""

HOURLY_TOP_DRIVER_SQL = f"""
SELECT window_end, driver_id, tips FROM (
    SELECT *, row_number() OVER (PARTITION BY window_end ORDER BY tips DESC, driver_id) AS r
    FROM ({HOURLY_TIPS_SQL})) WHERE r = 1
"""

RUNNING_AGGREGATE_SQL = f"""
SELECT driver_id, ride_id,
       count(*) OVER w AS cnt,
       CAST(sum(total_fare) OVER w AS DECIMAL(22,2)) AS total,
       CAST(sum(total_fare) OVER w AS DOUBLE) / count(*) OVER w AS mean
FROM ({FARE_DEDUP_SQL})
WINDOW w AS (PARTITION BY driver_id ORDER BY start_time, ride_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""
