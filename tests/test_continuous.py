"""Continuous jobs keep their results across restarts, and these don't depend on how the input is cut."""

import datetime as dt
import os
import random

import numpy as np
import pytest
from eventide.sources.tables import read_table
from eventide.streaming import alarms, driving_log, enrichment, forecasts, jobs, keyed_table
from tests.oracle import  rows_of_spark

T0 = dt.datetime(2024, 3, 4)


def ts(seconds: float) -> dt.datetime:
    return T0 + dt.timedelta(seconds=seconds)


def _follow(spark, folder, schema):
    return spark.readStream.schema(schema).parquet(folder)


def _files(folder):
    return {os.path.join(root, name) for root, _, names in os.walk(folder) for name in names if name.endswith(".parquet")}


def test_a_batch_written_twice_changes_nothing(spark, tmp_path):
    from pyspark.sql import functions as F

    table = str(tmp_path / "table")
    for rows in ([("a", 1), ("b", 5)], [("a", 3), ("b", 2), (None, 1)], [("a", 3), ("b", 2), (None, 1)]):
        keyed_table.upsert(spark.createDataFrame(rows, "k string, v long"), table, ["k"], [F.col("v")], buckets=2)
    keyed_table.upsert(spark.createDataFrame([], "k string, v long"), table, ["k"], [F.col("v")], buckets=2)
    assert sorted(keyed_table.read_keyed_table(spark, table).collect(), key=str) == sorted([("a", 3), ("b", 5), (None, 1)], key=str)


TRADES = "trade_id long, ts timestamp, customer_id long, info string, arrived_at timestamp"
VERSIONS = "customer_id long, ts timestamp, info string, arrived_at timestamp"


def _run_enrichment(spark, folder, batches):
    """Feed (trades, versions) batch by batch, a restart between any two."""
    for trades, versions in batches:
        spark.createDataFrame(trades, TRADES).write.mode("append").parquet(folder + "/t")
        spark.createDataFrame(versions, VERSIONS).write.mode("append").parquet(folder + "/v")
        schemas = [spark.createDataFrame([], s).schema for s in (TRADES, VERSIONS)]
        stream = enrichment.enrich(_follow(spark, folder + "/t", schemas[0]), _follow(spark, folder + "/v", schemas[1]))
        jobs.run_until_done(stream, folder + "/out", folder + "/checkpoint")
    return spark.read.parquet(folder + "/out"), enrichment.current(spark, folder + "/out")


def test_trades_are_corrected_when_better_versions_land(spark, tmp_path):
    big = (1 << 60) + 1
    trade = (big, ts(100), 5, "BUY", ts(101))
    log, now = _run_enrichment(spark, str(tmp_path), [
        ([trade], [(5, ts(10), "v10", ts(20))]),
        ([trade], [(5, ts(50), "v50", ts(200)), (5, ts(500), "v500", ts(201)), (6, ts(60), "other", ts(201))]),
        ([(2, ts(40), 5, None, ts(300))], [(5, ts(30), None, ts(300))]),
    ])
    assert [(r.first_customer_info, r.customer_info) for r in log.where(f"trade_id = {big}").orderBy("revision").collect()] == [
        ("v10", "v10"), ("v10", "v50")]
    assert sorted(now.collect()) == [
        (2, ts(40), 5, None, ts(500), "v500", ts(30), None), (big, ts(100), 5, "BUY", ts(10), "v10", ts(50), "v50")]


def test_enrichment_is_the_same_however_the_input_is_cut(spark, tmp_path):
    pick = random.Random(5)
    trades = [(i, ts(pick.randrange(20000)), pick.randrange(3), f"t{i}", ts(pick.randrange(20000))) for i in range(120)]
    versions = [(pick.randrange(3), ts(pick.randrange(20000)), pick.choice(["a", "b", None]), ts(pick.randrange(20000))) for _ in range(40)]
    whole = _run_enrichment(spark, str(tmp_path / "whole"), [(trades, versions)])[1]
    # Versions that land long after later trades, in any order.
    cut = _run_enrichment(spark, str(tmp_path / "cut"), [(trades[:50], versions[30:]), (trades[50:], versions[:10]), ([], versions[10:30])])[1]
    assert rows_of_spark(whole) == rows_of_spark(cut)


def test_many_customers_share_a_key_of_the_state(spark, tmp_path):
    trades = [(i, ts(100), i, "BUY", ts(101)) for i in range(700)]
    versions = [(i, ts(i % 90), f"v{i}", ts(50)) for i in range(700)]
    now = _run_enrichment(spark, str(tmp_path), [(trades, versions)])[1]
    assert {(r.trade_id, r.first_customer_info, r.customer_info) for r in now.collect()} == {(i, f"v{i}", f"v{i}") for i in range(700)}
    keys = spark.read.format("statestore").option("stateVarName", "latest").load(str(tmp_path / "checkpoint"))
    assert 0 < keys.count() <= enrichment.SHARES


def test_many_models_share_a_key_of_the_state(spark, tmp_path):
    # Two rides of ten and twenty minutes to each of 350 cells, then a start.
    rows = [(i * 3 + k, k == 2, ts(0), ts(600 * (k + 1)), -73.98, 40.75, -73.9, 40.55 + i * 0.00125 / 2, 1, 1, 1, ts(k)) for i in range(700) for k in range(3)]
    out = _cut_runs(spark, str(tmp_path), rows, jobs.RIDE_SCHEMA, [range(len(rows))], forecasts.forecast)
    assert {r.predicted for r in forecasts.forecasts(spark, out).collect()} <= {14, 15}
    keys = spark.read.format("statestore").option("stateVarName", "learnt").load(str(tmp_path / "checkpoint"))
    assert 0 < keys.count() <= forecasts.SHARES


def test_forecasts_go_on_after_a_restart(spark, tmp_path):
    def ride(ride_id, start, minutes, arrived, is_start):
        # One destination and heading for all.
        return (ride_id, is_start, ts(start), ts(start + minutes * 60) if not is_start else dt.datetime(1970, 1, 1),
                -73.98, 40.75, -73.9, 40.75, 1, 1, 1, ts(arrived))

    events = [ride(1, 0, 10, 100, False), ride(2, 0, 21, 200, False), ride(3, 300, 0, 200, True), ride(4, 300, 0, 201, True),
              ride(1, 0, 10, 100, False), ride(4, 300, 40, 900, False), ride(5, 900, 0, 901, True), ride(6, 900, 0, 50, True)]
    results = []
    for cuts in ([8], [2, 3, 8]):
        base, done = str(tmp_path / str(len(cuts))), 0
        order = sorted(events, key=lambda e: e[-1])
        for cut in cuts:
            spark.createDataFrame(order[done:cut], jobs.RIDE_SCHEMA).write.mode("append").parquet(base + "/in")
            jobs.run_until_done(forecasts.forecast(_follow(spark, base + "/in", jobs.RIDE_SCHEMA)), base + "/out", base + "/checkpoint")
            done = cut
        results.append(sorted((r.ride_id, r.predicted, r.actual) for r in forecasts.forecasts(spark, base + "/out").collect()))
    # Ride 3 starts in the instant in which ride 2's end arrives, so it knows of one ride only.
    assert results[0] == results[1] == [(3, -1, None), (4, 15, 40.0), (5, 23, None), (6, -1, None)]


def _cut_runs(spark, folder, rows, schema, parts, start):
    """Feed rows in parts, a restart between any two, and return the folder written."""
    kind = spark.createDataFrame([], schema).schema
    for part in parts:
        spark.createDataFrame([rows[i] for i in part], schema).write.mode("append").parquet(folder + "/in")
        jobs.run_until_done(start(_follow(spark, folder + "/in", kind)), folder + "/out", folder + "/checkpoint")
    return folder + "/out"


def test_late_events_join_and_split_log_entries(spark, tmp_path):
    schema = "car_id string, event_id string, ts timestamp, speed float, throttle float"
    # Around a full hour: moving, a stop and a reading between two sessions come last.
    rows = [("c", f"e{i}", ts(3580 + i * 10), 50.0 + i, float(i)) for i in range(5)]
    rows += [("c", "f0", ts(3650), 40.0, 1.0), ("c", "stop", ts(3601), 0.0, 1.0), ("c", "link", ts(3635), 41.0, 1.0), ("c", "end", ts(3651), None, 1.0)]
    out = _cut_runs(spark, str(tmp_path), rows, schema, [range(6), [6, 7, 0], [8]], driving_log.pieces)
    got = sorted((r.kind, r.first_event, r.length, r.max_speed) for r in driving_log.entries(spark, out).collect())
    assert got == [("segment", "e0", 3, 52), ("segment", "e3", 4, 54), ("session", "e0", 9, 54)]


def test_alarms_equal_a_plain_watch_of_all_readings(spark, tmp_path):
    pick = random.Random(2)
    times = sorted(pick.sample(range(0, 3 * 3600 * 1000, 100), 1500))
    rows = [(f"s{i % 2}", ts(t / 1000), pick.choice([None, float("nan"), 1.0, 1.5, 2.0, 2.0 + i / 100]), T0) for i, t in enumerate(times)]
    # A slow rise over the full hour, whose alarms depend on the hour before.
    rows += [("slow", ts(3590 + i * 0.4), 1.0 + i, T0) for i in range(60)]
    order = list(range(len(rows)))
    pick.shuffle(order)
    schema = "sensor_id string, ts timestamp, temperature double, arrived_at timestamp"
    out = _cut_runs(spark, str(tmp_path), rows, schema, [order[:500], order[500:900], order[800:]], alarms.watch_sensors)
    want = []
    for sensor in ("s0", "s1", "slow"):
        readings = sorted(((r[1] - T0) // dt.timedelta(microseconds=1), r[2]) for r in rows if r[0] == sensor)
        want += [("silent", sensor, ts(a[0] / 1e6)) for a, b in zip(readings, [*readings[1:], (1 << 60, 0)]) if b[0] - a[0] > 60_000_000]
        known = [(t, x) for t, x in readings if x is not None and x == x]
        i = 1
        while i < len(known):
            if known[i][1] <= known[i - 1][1]:
                i += 1
                continue
            start, j = known[i][0], i + 1
            while j < len(known) and known[j][0] <= start + 1_000_000 and known[j][1] >= known[j - 1][1]:
                j += 1
            if j == len(known) or known[j][0] > start + 1_000_000:
                want.append(("rising", sensor, ts(start / 1e6)))
            i = j
    got = alarms.alarms(spark, out)
    assert sorted((r.kind, r.sensor_id, r.since) for r in got.collect()) == sorted(want)
    assert alarms.alarms(spark, out, ts(3600)).count() == sum(since + dt.timedelta(seconds=1 if kind == "rising" else 60) <= ts(3600) for kind, _, since in want)
