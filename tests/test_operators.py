"""Operators on small hand-built rows, including hot keys, ties and nulls, against brute-force answers."""

import datetime as dt
import random

from pyspark.sql import Window
from pyspark.sql import functions as F
from eventide.operators.ordering import global_sequence
from eventide.operators.scan import prefix_scan, spread_time, time_bucket
from eventide.operators.windows import trailing_count

T0 = dt.datetime(2024, 3, 4, 0, 0, 0)


def ts(seconds: float) -> dt.datetime:
    return T0 + dt.timedelta(seconds=seconds)


def _random_rows(n=600, seed=7):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        # One key holds about half of all rows; values repeat and some are null.
        key = "hot" if rnd.random() < 0.5 else f"k{rnd.randint(0, 5)}"
        value = None if rnd.random() < 0.05 else rnd.randint(-20, 20)
        rows.append((key, i, ts(rnd.randint(0, 20_000)), value))
    return rows


def test_prefix_scan_matches_single_window(spark):
    df = spark.createDataFrame(_random_rows(), "k string, id long, t timestamp, v int")
    order = [F.col("t"), F.col("id")]
    aggs = {"s": ("sum", F.col("v")), "c": ("count", F.lit(1)), "mx": ("max", F.col("v")), "mn": ("min", F.col("v"))}
    got = prefix_scan(df, ["k"], order, time_bucket("t", 600), aggs).select("id", "s", "c", "mx", "mn")
    w = Window.partitionBy("k").orderBy("t", "id").rowsBetween(Window.unboundedPreceding, 0)
    want = df.select("id", F.sum("v").over(w).alias("s"), F.count(F.lit(1)).over(w).alias("c"),
                     F.max("v").over(w).alias("mx"), F.min("v").over(w).alias("mn"))
    assert sorted(got.collect()) == sorted(want.collect())


def test_prefix_scan_adaptive_buckets_split_hot_key(spark):
    df = spark.createDataFrame(_random_rows(), "k string, id long, t timestamp, v int")
    order = [F.col("t"), F.col("id")]
    aggs = {"s": ("sum", F.col("v")), "c": ("count", F.lit(1)), "mn": ("min", F.col("v"))}
    # At most about 13 rows per bucket: the hot key is cut into many buckets, small keys keep one.
    got = prefix_scan(df, ["k"], order, spread_time("t", 13), aggs, include_current=False).select("id", "s", "c", "mn")
    w = Window.partitionBy("k").orderBy("t", "id").rowsBetween(Window.unboundedPreceding, -1)
    want = df.select("id", F.sum("v").over(w).alias("s"), F.count(F.lit(1)).over(w).alias("c"),
                     F.min("v").over(w).alias("mn"))
    got_rows = {r.id: (r.s, r.c or 0, r.mn) for r in got.collect()}
    assert got_rows == {r.id: (r.s, r.c, r.mn) for r in want.collect()}


def test_prefix_scan_null_keys_form_one_group(spark):
    rows = [(None, i, T0 + dt.timedelta(seconds=i), 1) for i in range(5)] + [("a", 9, T0, 1)]
    df = spark.createDataFrame(rows, "k string, id long, t timestamp, v int")
    got = prefix_scan(df, ["k"], [F.col("t"), F.col("id")], spread_time("t", 2), {"c": ("count", F.lit(1))})
    assert sorted((r.id, r.c) for r in got.collect()) == [(0, 1), (1, 2), (2, 3), (3, 4), (4, 5), (9, 1)]


def test_prefix_scan_exclusive_and_reverse_range(spark):
    df = spark.createDataFrame(_random_rows(300, 3), "k string, id long, t timestamp, v int")
    us = F.unix_micros("t")
    got = prefix_scan(df, ["k"], [us], spread_time("t", 11), {"nxt": ("min", us)}, frame="range",
                      include_current=False, reverse=True).select("id", "nxt")
    w = Window.partitionBy("k").orderBy(us).rangeBetween(1, Window.unboundedFollowing)
    want = df.select("id", F.min(us).over(w).alias("nxt"))
    assert sorted(got.collect()) == sorted(want.collect())


def test_global_sequence_is_consecutive(spark):
    df = spark.createDataFrame(_random_rows(500, 11), "k string, id long, t timestamp, v int").repartition(7)
    got = global_sequence(df, [F.col("t"), F.col("id")]).orderBy("seq").collect()
    assert [r.seq for r in got] == list(range(1, 501))
    keys = [(r.t, r.id) for r in got]
    assert keys == sorted(keys)


def test_trailing_count_against_brute_force(spark):
    rnd = random.Random(5)
    times = sorted(rnd.randint(0, 4000) for _ in range(200))
    df = spark.createDataFrame([(i, ts(t)) for i, t in enumerate(times)], "id long, t timestamp")
    got = {r.id: r.cnt for r in trailing_count(df, [], "t", 600, id_col="id", target_rows=7).collect()}
    want = {i: sum(1 for u in times if t - 600 <= u <= t) for i, t in enumerate(times)}
    assert got == want
