"""Sensor jobs: windows, late data, gates, per-sensor blocks and inactivity, and time-series export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.text import shortest_text
from eventide.operators import loops
from eventide.operators.chains import greedy_chain
from eventide.operators.joins import interval_join
from eventide.operators.scan import prefix_scan, spread_time
from eventide.operators.late import arrival_watermark, tag_late
from eventide.operators.sequence import full_blocks, quiet_points
from eventide.operators.windows import cumulative_ticks
from eventide.session import ensure_context_checkpoint
from eventide.sinks.files import write_points
from eventide.sources.tables import read_table


def readings_of(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "sensor_readings")


def sensor_min_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lowest and highest temperature per sensor in tumbling five-second windows."""
    return (
        readings_of(spark, data_dir)
        .groupBy("sensor_id", F.window("ts", "5 seconds").alias("w"))
        .agg(F.min("temperature").alias("min_temp"), F.max("temperature").alias("max_temp"))
        .select("sensor_id", F.col("w.end").alias("window_end"), "min_temp", "max_temp")
    )


def global_window_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unkeyed temperature sum in tumbling five-second windows, with both window bounds.

    The sum is partial per task before the window's single final row.
    """
    return (
        readings_of(spark, data_dir)
        .groupBy(F.window("ts", "5 seconds").alias("w"))
        .agg(F.sum("temperature").alias("total"))
        .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "total")
    )


def early_window_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """30-second counts per sensor with a cumulative early result per event-time second."""
    return cumulative_ticks(readings_of(spark, data_dir), ["sensor_id"], "ts", 30, 1)


def count_on_inactivity(spark: SparkSession, data_dir: str, timeout_seconds: int = 60) -> DataFrame:
    """A sensor's cumulative reading count each time it goes quiet for the timeout."""
    return quiet_points(readings_of(spark, data_dir).select("sensor_id", "ts"), ["sensor_id"], "ts", timeout_seconds)


def block_values(readings: DataFrame) -> DataFrame:
    """One value per reading instant: ``round(temperature * 10)``, null temperatures dropped."""
    return (
        readings.dropDuplicates(["sensor_id", "ts"])
        .filter(F.col("temperature").isNotNull())
        .select("sensor_id", "ts", F.round(F.col("temperature") * 10).cast("long").alias("value"))
    )


def sum_every_n(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Sum of each full block of ``n`` consecutive readings per sensor."""
    return full_blocks(block_values(readings_of(spark, data_dir)), ["sensor_id"], "ts", "value", n)


def collect_every_n(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Sum and ordered listing of each full block of ``n`` readings per sensor."""
    return full_blocks(block_values(readings_of(spark, data_dir)), ["sensor_id"], "ts", "value", n, with_listing=True)


def gate(readings: DataFrame, switches: DataFrame) -> DataFrame:
    """Readings that fall while a switch has opened their sensor: ``[s, s + duration)``."""
    opened = switches.select(
        "sensor_id",
        F.col("ts").alias("open_from"),
        F.timestamp_micros(F.unix_micros("ts") + F.col("duration_ms") * 1000).alias("open_until"),
    )
    return interval_join(readings, opened, ["sensor_id"], "ts", "open_from", "open_until", how="left_semi")


def gate_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pass a sensor reading only while a switch event has opened that sensor's gate."""
    passed = gate(readings_of(spark, data_dir), read_table(spark, data_dir, "sensor_switches"))
    return passed.select("sensor_id", "ts", "temperature")


def split_late(readings: DataFrame, delay_seconds: float = 0) -> DataFrame:
    """Every reading tagged ``is_late`` against the watermark of earlier arrivals."""
    return tag_late(readings.select("sensor_id", "ts", "arrived_at"), "arrived_at", "ts", delay_seconds)


def split_late_rows(spark: SparkSession, data_dir: str, delay_seconds: float = 0) -> DataFrame:
    """Tag each sensor reading as on time or late against the watermark of earlier arrivals."""
    return split_late(readings_of(spark, data_dir), delay_seconds)


def write_late_split(tagged: DataFrame, on_time_path: str, late_path: str) -> None:
    """Write the tagged rows, and the late ones again to a side table."""
    tagged.write.mode("errorifexists").parquet(on_time_path)
    tagged.filter("is_late").write.mode("errorifexists").parquet(late_path)


def late_report(readings: DataFrame) -> DataFrame:
    """On-time counts per sensor and event second, late counts per arrival second.

    A reading is late when its one-second event window has ended at or before
    the watermark it met on landing.
    """
    marked = arrival_watermark(readings.select("sensor_id", "ts", "arrived_at"), "arrived_at", "ts", 0, out="wm")
    ev_start = F.timestamp_micros(F.floor(F.unix_micros("ts") / 1_000_000) * 1_000_000)
    late = F.coalesce(ev_start + F.expr("INTERVAL 1 SECOND") <= F.col("wm"), F.lit(False))
    tagged = marked.select("sensor_id", ev_start.alias("ev_start"), "arrived_at", late.alias("late"))
    on_time = (
        tagged.filter(~F.col("late")).groupBy("sensor_id", "ev_start").agg(F.count(F.lit(1)).alias("cnt"))
        .select(F.lit("on_time").alias("kind"), "sensor_id", F.col("ev_start").alias("window_start"), "cnt")
    )
    arr_start = F.timestamp_micros(F.floor(F.unix_micros("arrived_at") / 1_000_000) * 1_000_000)
    late_rows = (
        tagged.filter("late").groupBy(arr_start.alias("window_start")).agg(F.count(F.lit(1)).alias("cnt"))
        .select(F.lit("late").alias("kind"), F.lit(None).cast("string").alias("sensor_id"), "window_start", "cnt")
    )
    return on_time.unionByName(late_rows)


def late_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """On-time reading counts per sensor and event second, plus late-row counts per arrival second."""
    return late_report(readings_of(spark, data_dir))


def rising_alerts(readings: DataFrame, hold_seconds: float = 1.0) -> DataFrame:
    """Alerts for temperatures that keep rising for ``hold`` without a fall.

    Per sensor, in time order: a rise over the previous reading arms a timer
    if none is armed, a fall disarms it, an equal value changes nothing. The
    timer fires ``hold`` after arming unless a fall comes at or before that
    moment; firing alerts and disarms, and only a rise after it re-arms.
    Falls cut the readings into runs; within a run the armings form a greedy
    chain (first rise, then the first rise after each firing).
    """
    hold_us = int(round(hold_seconds * 1_000_000))
    rows = readings.dropDuplicates(["sensor_id", "ts"]).filter(F.col("temperature").isNotNull()).select(
        "sensor_id", "ts", "temperature"
    )
    bucket = spread_time("ts")
    prev = prefix_scan(
        rows, ["sensor_id"], [F.col("ts")], bucket,
        {"__prev": ("max", F.struct(F.col("ts"), F.col("temperature")))}, include_current=False,
    ).withColumn("__prev_t", F.col("__prev.temperature"))
    kinds = prev.withColumn(
        "kind",
        F.when(F.col("__prev_t").isNull(), "first")
        .when(F.col("temperature") > F.col("__prev_t"), "rise")
        .when(F.col("temperature") < F.col("__prev_t"), "fall")
        .otherwise("equal"),
    )
    ensure_context_checkpoint(readings.sparkSession)
    runs = prefix_scan(
        kinds, ["sensor_id"], [F.col("ts")], bucket,
        {"run": ("sum", F.when(F.col("kind") == "fall", 1).otherwise(0))},
    ).select("sensor_id", "ts", "kind", "run").checkpoint(eager=True)
    falls = runs.filter(F.col("kind") == "fall").select(
        "sensor_id", (F.col("run") - 1).alias("run"), F.col("ts").alias("run_end")
    )
    rises = runs.filter(F.col("kind") == "rise").select("sensor_id", "run", "ts")
    armed = greedy_chain(rises, ["sensor_id", "run"], "ts", hold_us)
    fire = F.timestamp_micros(F.unix_micros("ts") + F.lit(hold_us))
    alerts = armed.join(falls, ["sensor_id", "run"], "left").filter(
        F.col("run_end").isNull() | (F.col("run_end") > fire)
    )
    return alerts.select("sensor_id", F.col("ts").alias("armed_at"), fire.alias("alert_time"))


def rising_temperature_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert when a sensor's temperature keeps rising for one second without a fall."""
    return rising_alerts(readings_of(spark, data_dir))


def iterate_until(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed values back through an increment step until they reach ten, counting steps."""
    start = (
        readings_of(spark, data_dir)
        .dropDuplicates(["sensor_id", "ts"])
        .filter(F.col("temperature").isNotNull())
        .select("sensor_id", "ts", (F.floor("temperature") % 11).cast("long").alias("v"))
    )
    final = loops.iterate_until(start, "v", lambda v: v + 1, lambda v: v >= 10)
    return final.select("sensor_id", "ts", F.col("v").alias("final_value"), F.col("steps").cast("int").alias("steps"))


def timeseries_points(readings: DataFrame, measurement: str = "temperature", field: str = "value") -> DataFrame:
    """Line-protocol points: ``measurement,key=<id> field=<value> <epoch millis>``."""
    rows = readings.filter(F.col("temperature").isNotNull())
    point = F.concat(
        F.lit(f"{measurement},key="), F.col("sensor_id"), F.lit(f" {field}="),
        shortest_text("temperature", "double"), F.lit(" "), F.unix_millis("ts").cast("string"),
    )
    return rows.select("sensor_id", "ts", point.alias("point"))


def export_timeseries_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sensor readings rendered as time-series line-protocol points with millisecond time."""
    return timeseries_points(readings_of(spark, data_dir))


def write_timeseries_points(points: DataFrame, target: str, batch_points: int = 2000) -> None:
    """Write points in batches to the configured target (not a default location)."""
    write_points(points, target, "point", batch_points)


# ---------------------------------------------------------------- DuckDB statements
SENSOR_MIN_MAX_SQL = """
SELECT sensor_id, make_timestamp((epoch_us(ts) // 5000000 + 1) * 5000000) AS window_end,
       min(temperature) AS min_temp, max(temperature) AS max_temp
FROM sensor_readings GROUP BY 1, 2
"""

GLOBAL_WINDOW_SUM_SQL = """
SELECT make_timestamp(epoch_us(ts) // 5000000 * 5000000) AS window_start,
       make_timestamp((epoch_us(ts) // 5000000 + 1) * 5000000) AS window_end, sum(temperature) AS total
FROM sensor_readings GROUP BY 1, 2
"""

EARLY_WINDOW_COUNTS_SQL = """
SELECT sensor_id, window_end, eval_time,
       sum(n) OVER (PARTITION BY sensor_id, window_end ORDER BY eval_time) AS cnt
FROM (SELECT sensor_id, make_timestamp((epoch_us(ts) // 30000000 + 1) * 30000000) AS window_end,
             make_timestamp((epoch_us(ts) // 1000000 + 1) * 1000000) AS eval_time, count(*) AS n
      FROM sensor_readings GROUP BY 1, 2, 3)
"""

COUNT_ON_INACTIVITY_SQL = """
WITH c AS (SELECT sensor_id, ts, count(*) OVER (PARTITION BY sensor_id ORDER BY ts
                                                RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cnt
           FROM sensor_readings),
d AS (SELECT DISTINCT sensor_id, ts, cnt FROM c),
n AS (SELECT *, lead(ts) OVER (PARTITION BY sensor_id ORDER BY ts) AS nxt FROM d)
SELECT sensor_id, ts, cnt FROM n WHERE nxt IS NULL OR nxt > ts + INTERVAL 60 SECONDS
"""

_BLOCKS_SQL = """
SELECT sensor_id, ts, value, (row_number() OVER (PARTITION BY sensor_id ORDER BY ts) - 1) // 10 AS block FROM (
  SELECT DISTINCT ON (sensor_id, ts) sensor_id, ts, CAST(round(temperature * 10) AS BIGINT) AS value
  FROM sensor_readings WHERE temperature IS NOT NULL)
"""

SUM_EVERY_N_SQL = f"""
SELECT sensor_id, block, sum(value) AS total FROM ({_BLOCKS_SQL}) GROUP BY 1, 2 HAVING count(*) = 10
"""

COLLECT_EVERY_N_SQL = f"""
SELECT sensor_id, block, sum(value) AS total, string_agg(' ' || value, '' ORDER BY ts) AS listing
FROM ({_BLOCKS_SQL}) GROUP BY 1, 2 HAVING count(*) = 10
"""

GATE_READINGS_SQL = """
SELECT r.sensor_id, r.ts, r.temperature FROM sensor_readings r
WHERE EXISTS (SELECT 1 FROM sensor_switches s WHERE s.sensor_id = r.sensor_id AND s.ts <= r.ts
              AND r.ts < s.ts + to_milliseconds(s.duration_ms))
"""

_WATERMARK_SQL = """
WITH a AS (SELECT arrived_at, max(ts) AS m FROM sensor_readings GROUP BY arrived_at),
w AS (SELECT arrived_at, max(m) OVER (ORDER BY arrived_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS wm FROM a)
"""

SPLIT_LATE_ROWS_SQL = f"""
{_WATERMARK_SQL}
SELECT r.sensor_id, r.ts, r.arrived_at, coalesce(r.ts <= w.wm, false) AS is_late
FROM sensor_readings r JOIN w USING (arrived_at)
"""

LATE_DATA_REPORT_SQL = f"""
{_WATERMARK_SQL},
t AS (SELECT r.sensor_id, epoch_us(r.ts) // 1000000 * 1000000 AS ev, epoch_us(r.arrived_at) // 1000000 * 1000000 AS av,
             coalesce(make_timestamp(epoch_us(r.ts) // 1000000 * 1000000 + 1000000) <= w.wm, false) AS late
      FROM sensor_readings r JOIN w USING (arrived_at))
SELECT 'on_time' AS kind, sensor_id, make_timestamp(ev) AS window_start, count(*) AS cnt FROM t WHERE NOT late GROUP BY 2, 3
UNION ALL
SELECT 'late', NULL, make_timestamp(av), count(*) FROM t WHERE late GROUP BY 3
"""

ITERATE_UNTIL_SQL = """
SELECT sensor_id, ts, CAST(greatest(v, 10) AS BIGINT) AS final_value, CAST(greatest(10 - v, 0) AS INTEGER) AS steps
FROM (SELECT DISTINCT ON (sensor_id, ts) sensor_id, ts, CAST(floor(temperature) AS BIGINT) % 11 AS v
      FROM sensor_readings WHERE temperature IS NOT NULL)
"""

EXPORT_TIMESERIES_POINTS_SQL = """
SELECT sensor_id, ts, 'temperature,key=' || sensor_id || ' value=' || CAST(temperature AS VARCHAR) || ' '
       || CAST(epoch_ms(ts) AS VARCHAR) AS point
FROM sensor_readings WHERE temperature IS NOT NULL
"""
