"""Continuous forms of the ride and sensor jobs on Structured Streaming.

Every job reads an append-only source, declares event time with a tolerated
disorder, and writes to a file sink whose checkpoint records source offsets
and operator state: a restarted job resumes where it stopped, and the sink's
commit log keeps each output row exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from eventide.functions import geo
from eventide.sources import topic

RIDE_SCHEMA = T.StructType([
    T.StructField("ride_id", T.LongType()),
    T.StructField("is_start", T.BooleanType()),
    T.StructField("start_time", T.TimestampType()),
    T.StructField("end_time", T.TimestampType()),
    T.StructField("start_lon", T.FloatType()),
    T.StructField("start_lat", T.FloatType()),
    T.StructField("end_lon", T.FloatType()),
    T.StructField("end_lat", T.FloatType()),
    T.StructField("passenger_cnt", T.ShortType()),
    T.StructField("taxi_id", T.LongType()),
    T.StructField("driver_id", T.LongType()),
    T.StructField("arrived_at", T.TimestampType()),
])

TOPIC_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("key", T.StringType()),
    T.StructField("value", T.StringType()),
    T.StructField("landed_at", T.TimestampType()),
])


def parquet_stream(spark: SparkSession, path: str, schema: T.StructType, files_per_batch: int = 1) -> DataFrame:
    """New Parquet files in ``path`` as an unbounded table, oldest first."""
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .option("latestFirst", "false")
        .parquet(path)
    )


def kafka_stream(spark: SparkSession, options: dict[str, str]) -> DataFrame:
    """A Kafka topic read from the earliest offset, shaped like the landing table (needs the connector jar)."""
    raw = spark.readStream.format("kafka").option("startingOffsets", "earliest").options(**options).load()
    return raw.select(
        F.col("topic"), F.col("partition"), F.col("offset"), F.col("key").cast("string").alias("key"),
        F.col("value").cast("string").alias("value"), F.col("timestamp").alias("landed_at"),
    )


def sensor_line_stream(spark: SparkSession, landing_dir: str, files_per_batch: int = 1) -> DataFrame:
    """Lines ``sensor_id,epoch_millis,temperature`` dropped into a folder, as typed readings."""
    lines = spark.readStream.option("maxFilesPerTrigger", files_per_batch).text(landing_dir)
    parts = F.split(F.col("value"), ",", -1)
    temp = F.get(parts, 2)
    return lines.filter(F.size(parts) == 3).select(
        F.get(parts, 0).alias("sensor_id"),
        F.timestamp_millis(F.get(parts, 1).try_cast("bigint")).alias("ts"),
        F.when(temp == "", F.lit(None).cast("double")).otherwise(temp.try_cast("double")).alias("temperature"),
    )


def long_ride_alerts_stream(rides: DataFrame, limit_minutes: int = 120, delay: str = "3 hours",
                            lookback: str = "1 day") -> DataFrame:
    """Alerts for city rides with no END within the limit, as a left outer stream-stream join.

    A START is emitted (with a null END side) once the watermark shows that no
    END within ``limit`` can still arrive. ``delay`` must cover the feed's
    worst lateness, else late events are dropped; ``lookback`` bounds how far
    before its START an END is still accepted, which bounds the join state.
    """
    city = rides.filter(geo.ride_in_city())
    starts = (
        city.filter("is_start")
        .select("ride_id", "taxi_id", "driver_id", "start_time")
        .withWatermark("start_time", delay)
        .dropDuplicatesWithinWatermark(["ride_id"])
    )
    ends = (
        city.filter(~F.col("is_start"))
        .select(F.col("ride_id").alias("e_ride_id"), F.col("end_time").alias("e_end"))
        .withWatermark("e_end", delay)
    )
    cond = F.expr(
        f"e_ride_id = ride_id AND e_end <= start_time + INTERVAL {limit_minutes} MINUTES "
        f"AND e_end >= start_time - INTERVAL {lookback}"
    )
    joined = starts.join(ends, cond, "leftOuter")
    return joined.filter(F.col("e_ride_id").isNull()).select("ride_id", "taxi_id", "driver_id", "start_time")


def start_file_sink(df: DataFrame, sink_path: str, checkpoint_path: str, fmt: str = "parquet",
                    available_now: bool = True, name: str | None = None) -> StreamingQuery:
    """Append a stream to files; the checkpoint makes restarts resume and the sink exactly once."""
    writer = df.writeStream.format(fmt).outputMode("append").option("checkpointLocation", checkpoint_path)
    if name:
        writer = writer.queryName(name)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="5 seconds")
    return writer.start(sink_path)


def run_until_done(df: DataFrame, sink_path: str, checkpoint_path: str, fmt: str = "parquet") -> None:
    """Process everything currently available, then stop."""
    query = start_file_sink(df, sink_path, checkpoint_path, fmt)
    query.awaitTermination()
    if query.exception():
        raise query.exception()


def reconcile_stream(rides: DataFrame, fares: DataFrame, delay: str = "3 hours", tolerance: str = "0 seconds") -> DataFrame:
    """Ride starts matched with fares as a full outer stream-stream join.

    A pair is emitted when both sides have arrived; a START without a fare
    (``ride_only``) or a fare without a START (``fare_only``) is emitted once
    the watermark passes its time plus ``tolerance``, the wait for the other
    side. Both sides carry the ride's start time, so ``tolerance`` may be 0;
    ``delay`` must cover the feeds' lateness. Repeated deliveries are dropped
    within the watermark.
    """
    starts = (
        rides.filter("is_start")
        .select(F.col("ride_id").alias("r_id"), F.col("start_time").alias("r_start"))
        .withWatermark("r_start", delay)
        .dropDuplicatesWithinWatermark(["r_id"])
    )
    paid = (
        fares.select(F.col("ride_id").alias("f_id"), F.col("start_time").alias("f_start"), "total_fare")
        .withWatermark("f_start", delay)
        .dropDuplicatesWithinWatermark(["f_id"])
    )
    cond = F.expr(
        f"r_id = f_id AND f_start >= r_start - INTERVAL {tolerance} AND f_start <= r_start + INTERVAL {tolerance}"
    )
    joined = starts.join(paid, cond, "fullOuter")
    status = (
        F.when(F.col("r_id").isNotNull() & F.col("f_id").isNotNull(), "matched")
        .when(F.col("r_id").isNotNull(), "ride_only")
        .otherwise("fare_only")
    )
    return joined.select(
        F.coalesce("r_id", "f_id").alias("ride_id"), status.alias("status"),
        F.coalesce("r_start", "f_start").alias("start_time"), "total_fare",
    )


def hourly_tips_stream(fares: DataFrame, delay: str = "3 hours") -> DataFrame:
    """Tip sums per driver and hour of ride start, emitted once each hour has closed.

    Redelivered fares (same ride id) are dropped within the watermark; the
    first delivery counts. The ``window`` column is kept for chaining.
    """
    one = fares.withWatermark("start_time", delay).dropDuplicatesWithinWatermark(["ride_id"])
    return one.groupBy(F.window("start_time", "1 hour").alias("window"), "driver_id").agg(
        F.sum(F.coalesce(F.col("tip"), F.lit(0))).cast("decimal(12,2)").alias("tips")
    )


def hourly_top_driver_stream(fares: DataFrame, delay: str = "3 hours") -> DataFrame:
    """The top-tipped driver per hour, chained on the hourly sums (smallest driver id on a tie)."""
    tips = hourly_tips_stream(fares, delay)
    best = tips.groupBy(F.window(F.col("window"), "1 hour").alias("hour")).agg(
        F.max(F.struct(F.col("tips"), (-F.col("driver_id")).alias("neg"), F.col("driver_id"))).alias("b")
    )
    return best.select(F.col("hour.end").alias("window_end"), F.col("b.driver_id").alias("driver_id"),
                       F.col("b.tips").alias("tips"))


def sensor_min_max_stream(readings: DataFrame, delay: str = "2 minutes") -> DataFrame:
    """Lowest and highest temperature per sensor in five-second windows, emitted when each window closes."""
    return (
        readings.withWatermark("ts", delay)
        .groupBy("sensor_id", F.window("ts", "5 seconds").alias("w"))
        .agg(F.min("temperature").alias("min_temp"), F.max("temperature").alias("max_temp"))
        .select("sensor_id", F.col("w.end").alias("window_end"), "min_temp", "max_temp")
    )


def global_window_sum_stream(readings: DataFrame, delay: str = "2 minutes") -> DataFrame:
    """Unkeyed temperature sums in five-second windows with both bounds, emitted when each window closes."""
    return (
        readings.withWatermark("ts", delay)
        .groupBy(F.window("ts", "5 seconds").alias("w"))
        .agg(F.sum("temperature").alias("total"))
        .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "total")
    )


def invoices_per_store_stream(messages: DataFrame, delay: str = "1 hour") -> DataFrame:
    """Invoices per store in five-minute event-time windows, decoded from the invoice topic."""
    inv = (
        topic.decode_invoices(messages.filter(F.col("topic") == "invoices"))
        .filter(F.col("problem").isNull())
        .withWatermark("created_time", delay)
        .dropDuplicatesWithinWatermark(["partition", "offset"])
    )
    return (
        inv.groupBy("store_id", F.window("created_time", "5 minutes").alias("w"))
        .agg(F.count(F.lit(1)).alias("cnt"))
        .select("store_id", F.col("w.start").alias("window_start"), "cnt")
    )


def tweets_per_language_stream(messages: DataFrame, delay: str = "10 seconds") -> DataFrame:
    """Tweets per language per one-second window of ingestion (landing) time."""
    tweets = topic.decode_tweets(
        messages.filter(F.col("topic") == "tweets")
        .withWatermark("landed_at", delay)
        .dropDuplicatesWithinWatermark(["partition", "offset"])
    ).filter(F.col("problem").isNull())
    return (
        tweets.groupBy("lang", F.window("landed_at", "1 second").alias("w"))
        .agg(F.count(F.lit(1)).alias("cnt"))
        .select("lang", "cnt", F.col("w.end").alias("window_end"))
    )
