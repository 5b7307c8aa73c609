"""Continuous jobs: the stream's final output equals the batch job, also across a stop and restart."""

import datetime as dt
import os

from pyspark.sql import functions as F

from eventide.plans import rides
from eventide.streaming import jobs

T0 = dt.datetime(2024, 3, 4, 0, 0, 0)
EPOCH = dt.datetime(1970, 1, 1)


def ts(seconds: float) -> dt.datetime:
    return T0 + dt.timedelta(seconds=seconds)


def _rides(spark):
    rows = []
    for rid in range(1, 41):
        start = rid * 600
        minutes = [30, 119, 120, 121, 200, None][rid % 6]
        lat = 40.75 if rid % 7 else 42.0  # every seventh ride leaves the city box
        rows.append((rid, True, ts(start), EPOCH, -73.98, lat, -73.97, 40.76, 1, rid % 5, rid % 5, ts(start + (rid % 3) * 60)))
        if minutes is not None:
            end = start + minutes * 60
            # Some ENDs land before their START, some land late.
            arrive = end - 3600 if rid % 4 == 0 else end + (rid % 5) * 300
            rows.append((rid, False, ts(start), ts(end), -73.98, lat, -73.97, 40.76, 1, rid % 5, rid % 5, ts(arrive)))
    rows.append(rows[0])
    return spark.createDataFrame(rows, jobs.RIDE_SCHEMA)


def _land(df, folder, slots, chosen):
    """Write the chosen arrival-ordered slices of the rows as separate files."""
    lo = df.agg(F.min("arrived_at")).collect()[0][0]
    hi = df.agg(F.max("arrived_at")).collect()[0][0]
    span = (hi - lo).total_seconds() / slots + 1
    for i in chosen:
        part = df.filter(
            (F.unix_seconds("arrived_at") - int(lo.timestamp()) >= i * span)
            & (F.unix_seconds("arrived_at") - int(lo.timestamp()) < (i + 1) * span)
        )
        part.coalesce(1).write.parquet(os.path.join(folder, f"part-{i:03d}"))


def _flush(spark):
    # Far-future START and END inside the city so the watermark passes every real ride.
    far = dt.datetime(2100, 1, 1)
    return spark.createDataFrame(
        [(-1, True, far, EPOCH, -73.9, 40.7, -73.9, 40.7, 1, 0, 0, far),
         (-2, False, far, far, -73.9, 40.7, -73.9, 40.7, 1, 0, 0, far)],
        jobs.RIDE_SCHEMA,
    )


def test_long_ride_alerts_stream_equals_batch_after_restart(spark, tmp_path):
    data = _rides(spark)
    landing, sink, ckpt = (str(tmp_path / p) for p in ("landing", "sink", "ckpt"))
    _land(data, landing, 6, range(0, 3))
    stream = jobs.long_ride_alerts_stream(jobs.parquet_stream(spark, os.path.join(landing, "*"), jobs.RIDE_SCHEMA))
    jobs.run_until_done(stream, sink, ckpt)
    first = spark.read.parquet(sink).count()
    _land(data, landing, 6, range(3, 6))
    _flush(spark).coalesce(1).write.parquet(os.path.join(landing, "part-999"))
    stream = jobs.long_ride_alerts_stream(jobs.parquet_stream(spark, os.path.join(landing, "*"), jobs.RIDE_SCHEMA))
    jobs.run_until_done(stream, sink, ckpt)
    got = sorted(spark.read.parquet(sink).collect())
    want = sorted(rides.long_ride_alert_rows(data).collect())
    assert got == want
    assert first <= len(want)


def test_line_stream_resumes_without_rereading(spark, tmp_path):
    landing, sink, ckpt = (str(tmp_path / p) for p in ("landing", "sink", "ckpt"))
    os.makedirs(landing)
    lines = [f"s{i % 3},{1709510400000 + i * 250},{'' if i % 10 == 0 else 20 + i / 10}" for i in range(60)]
    for k in range(2):
        with open(os.path.join(landing, f"f{k}.txt"), "w") as fh:
            fh.write("\n".join(lines[k * 20:(k + 1) * 20]) + "\n")
    jobs.run_until_done(jobs.sensor_line_stream(spark, landing), sink, ckpt)
    assert spark.read.parquet(sink).count() == 40
    with open(os.path.join(landing, "f2.txt"), "w") as fh:
        fh.write("\n".join(lines[40:]) + "\n")
    jobs.run_until_done(jobs.sensor_line_stream(spark, landing), sink, ckpt)
    out = spark.read.parquet(sink)
    assert out.count() == 60
    assert out.filter(F.col("temperature").isNull()).count() == 6
    assert out.select("sensor_id", "ts").distinct().count() == 60


FARE_SCHEMA = (
    "ride_id long, taxi_id long, driver_id long, start_time timestamp, payment_type string, tip decimal(12,2), "
    "tolls decimal(12,2), total_fare decimal(12,2), arrived_at timestamp"
)


def test_reconcile_stream_equals_batch(spark, tmp_path):
    from decimal import Decimal

    from eventide.plans import ride_fares

    rides_df = _rides(spark)
    fare_rows = []
    for rid in range(1, 41):
        if rid % 9 == 0:
            continue  # rides without a fare
        fare_rows.append((rid, rid % 5, rid % 5, ts(rid * 600), "CRD", Decimal("1.00"), Decimal("0.00"),
                          Decimal(f"{rid}.50"), ts(rid * 600 + 90)))
    fare_rows.append((999, 1, 1, ts(5000), "CSH", None, Decimal("0.00"), Decimal("3.00"), ts(5100)))  # no ride
    fare_rows.append(fare_rows[0][:-1] + (ts(99999),))  # a late redelivery
    fares_df = spark.createDataFrame(fare_rows, FARE_SCHEMA)
    base = str(tmp_path)
    _land(rides_df, base + "/rides", 3, range(3))
    _land(fares_df, base + "/fares", 3, range(3))
    far = dt.datetime(2100, 1, 1)
    _flush(spark).coalesce(1).write.parquet(base + "/rides/part-999")
    spark.createDataFrame([(-3, 0, 0, far, "CRD", None, Decimal("0"), Decimal("0"), far)], FARE_SCHEMA).coalesce(1) \
        .write.parquet(base + "/fares/part-999")
    fare_schema = spark.createDataFrame([], FARE_SCHEMA).schema
    stream = jobs.reconcile_stream(
        jobs.parquet_stream(spark, base + "/rides/*", jobs.RIDE_SCHEMA),
        jobs.parquet_stream(spark, base + "/fares/*", fare_schema),
    )
    jobs.run_until_done(stream, base + "/sink", base + "/ckpt")
    got = sorted(r for r in spark.read.parquet(base + "/sink").collect() if r.ride_id >= 0)
    want = sorted(ride_fares.reconcile(rides_df, fares_df).collect())
    assert got == want


def test_hourly_tips_and_top_driver_stream_equal_batch(spark, tmp_path):
    from decimal import Decimal

    from eventide.plans import fares as fare_jobs

    rows = []
    for rid in range(1, 120):
        start = rid * 97
        tip = None if rid % 11 == 0 else Decimal(f"{rid % 7}.{rid % 10}0")
        rows.append((rid, rid % 4, rid % 4, ts(start), "CRD", tip, Decimal("0.00"), Decimal("9.00"), ts(start + 30)))
    rows.append(rows[5][:-1] + (ts(5 * 97 + 400),))  # a redelivered fare, landing later
    fares_df = spark.createDataFrame(rows, FARE_SCHEMA)
    base = str(tmp_path)
    _land(fares_df, base + "/fares", 4, range(4))
    far = dt.datetime(2100, 1, 1)
    spark.createDataFrame([(-1, 0, 0, far, "CRD", None, Decimal("0"), Decimal("0"), far)], FARE_SCHEMA).coalesce(1) \
        .write.parquet(base + "/fares/part-999")
    schema = spark.createDataFrame([], FARE_SCHEMA).schema
    tips = jobs.hourly_tips_stream(jobs.parquet_stream(spark, base + "/fares/*", schema)).select(
        F.col("window.end").alias("window_end"), "driver_id", "tips")
    jobs.run_until_done(tips, base + "/tips", base + "/ckpt1")
    top = jobs.hourly_top_driver_stream(jobs.parquet_stream(spark, base + "/fares/*", schema))
    jobs.run_until_done(top, base + "/top", base + "/ckpt2")
    assert sorted(spark.read.parquet(base + "/tips").collect()) == sorted(fare_jobs.hourly_tips_of(fares_df).collect())
    assert sorted(spark.read.parquet(base + "/top").collect()) == sorted(
        fare_jobs.top_driver_per_window(fare_jobs.hourly_tips_of(fares_df)).collect())


def test_sensor_windows_stream_equal_batch(spark, tmp_path):
    rows = []
    for i in range(400):
        t = i * 0.37
        temp = None if i % 29 == 0 else 40.0 + (i % 13) / 10
        # Some readings land up to a minute late, inside the tolerated disorder.
        rows.append((f"s{i % 3}", ts(t), temp, ts(t + (60 if i % 17 == 0 else 0.5))))
    schema = "sensor_id string, ts timestamp, temperature double, arrived_at timestamp"
    df = spark.createDataFrame(rows, schema)
    base = str(tmp_path)
    _land(df, base + "/r", 5, range(5))
    far = dt.datetime(2100, 1, 1)
    spark.createDataFrame([("flush", far, None, far)], schema).coalesce(1).write.parquet(base + "/r/part-999")
    src_schema = spark.createDataFrame([], schema).schema
    mm = jobs.sensor_min_max_stream(jobs.parquet_stream(spark, base + "/r/*", src_schema))
    jobs.run_until_done(mm, base + "/mm", base + "/c1")
    gs = jobs.global_window_sum_stream(jobs.parquet_stream(spark, base + "/r/*", src_schema))
    jobs.run_until_done(gs, base + "/gs", base + "/c2")
    batch_mm = (df.groupBy("sensor_id", F.window("ts", "5 seconds").alias("w"))
                .agg(F.min("temperature").alias("min_temp"), F.max("temperature").alias("max_temp"))
                .select("sensor_id", F.col("w.end").alias("window_end"), "min_temp", "max_temp"))
    assert sorted(spark.read.parquet(base + "/mm").collect()) == sorted(batch_mm.collect())
    batch_gs = (df.groupBy(F.window("ts", "5 seconds").alias("w")).agg(F.sum("temperature").alias("total"))
                .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "total"))
    got_gs = sorted((r.window_start, r.window_end, round(r.total, 6) if r.total is not None else None)
                    for r in spark.read.parquet(base + "/gs").collect())
    want_gs = sorted((r.window_start, r.window_end, round(r.total, 6) if r.total is not None else None)
                     for r in batch_gs.collect())
    assert got_gs == want_gs


def test_topic_report_streams(spark, data_root, tmp_path):
    from eventide.plans import feeds
    from eventide.sources.tables import read_table

    data = os.path.join(data_root, "sf0.001")
    landing = read_table(spark, data, "topic_messages").withColumnRenamed("landed_at", "arrived_at")
    base = str(tmp_path)
    _land(landing, base + "/m", 4, range(4))
    far = dt.datetime(2100, 1, 1)
    spark.createDataFrame(
        [("tweets", 0, -1, None, "{}", far), ("invoices", 0, -1, None,
         '{"InvoiceNumber": 1, "CreatedTime": "4102444800000", "StoreID": "x", "TotalAmount": 1}', far)],
        jobs.TOPIC_SCHEMA,
    ).withColumnRenamed("landed_at", "arrived_at").coalesce(1).write.parquet(base + "/m/part-999")
    src = jobs.parquet_stream(spark, base + "/m/*", landing.schema).withColumnRenamed("arrived_at", "landed_at")
    jobs.run_until_done(jobs.tweets_per_language_stream(src), base + "/tw", base + "/c1")
    got = sorted(spark.read.parquet(base + "/tw").collect())
    assert got == sorted(feeds.tweets_per_language(spark, data).collect())
    src = jobs.parquet_stream(spark, base + "/m/*", landing.schema).withColumnRenamed("arrived_at", "landed_at")
    jobs.run_until_done(jobs.invoices_per_store_stream(src), base + "/inv", base + "/c2")
    streamed = {(r.store_id, r.window_start): r.cnt for r in spark.read.parquet(base + "/inv").collect()}
    batch = {(r.store_id, r.window_start): r.cnt for r in feeds.invoices_per_store(spark, data).collect()}
    # Invoices landing more than an hour behind the watermark are dropped by the stream, never added.
    assert streamed and all(k in batch and v <= batch[k] for k, v in streamed.items())
