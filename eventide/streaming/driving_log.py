"""Driving sessions and moving segments of cars, kept current however late telemetry lands.

A car's events are kept by the hour. When events land, only their hours are cut anew: into pieces of sessions (no
gap above 15 seconds) and pieces of moving runs between stops. A late event can so lengthen, join or split entries.
:func:`entries` puts the last pieces of all hours together; entries that were replaced are gone then. A busy car
spreads over as many keys as it has hours.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from eventide.operators.scan import prefix_scan, spread_time
from eventide.plans.cars import driving_style
from eventide.streaming.replay import use_large_state

HOUR_US = 3600 * 1_000_000
GAP_US = 15 * 1_000_000
# More than an hour's events of a car.
MOST_PIECES = 1 << 24

_PIECE = ("car_id string, hour long, revision long, kind string, piece long, first_event string, first_us long, last_us long, length long, "
          "max_speed double, mean double, squares double, stop_before boolean, stop_after boolean")


def cut(ids: list[str], ts: np.ndarray, speed: np.ndarray, throttle: np.ndarray) -> list[tuple]:
    """Pieces of an hour's events, which are in order; columns from ``kind`` on.

    ``squares`` is the sum of squared distances from the piece's mean throttle. An hour that only has stops gives one
    empty segment piece, so that no run passes over it.
    """
    out = []

    def add(kind: str, piece: int, a: int, b: int, before: bool, after: bool) -> None:
        part = throttle[a:b].astype(np.float64)
        mean = float(part.mean())
        out.append((kind, piece, ids[a], int(ts[a]), int(ts[b - 1]), b - a, float(speed[a:b].max()), mean, float(((part - mean) ** 2).sum()), before, after))

    edges = [0, *(np.flatnonzero(np.diff(ts) > GAP_US) + 1).tolist(), len(ts)]
    for i, (a, b) in enumerate(zip(edges, edges[1:])):
        add("session", i, a, b, False, False)
    moving = np.concatenate(([False], speed != 0, [False]))
    starts, ends = np.flatnonzero(moving[1:] & ~moving[:-1]), np.flatnonzero(~moving[1:] & moving[:-1])
    for i, (a, b) in enumerate(zip(starts.tolist(), ends.tolist())):
        add("segment", i, a, b, a > 0, b < len(ts))
    if not len(starts):
        out.append(("segment", 0, None, int(ts[0]), int(ts[-1]), 0, 0.0, 0.0, 0.0, True, True))
    return out


class _Hour(StatefulProcessor):
    def init(self, handle: StatefulProcessorHandle) -> None:
        self._events = handle.getValueState("events", "id array<string>, ts array<long>, speed array<float>, throttle array<float>")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        kept = self._events.get()
        known = pd.DataFrame(dict(zip(("event_id", "ts_us", "speed", "throttle"), kept or ([], [], [], []))))
        events = pd.concat([known, *rows] if kept else list(rows)).drop_duplicates("event_id")
        if len(events) == len(known):
            return
        events = events.sort_values(["ts_us", "event_id"])
        columns = events["event_id"].tolist(), events["ts_us"].to_numpy(np.int64), events["speed"].to_numpy(np.float32), events["throttle"].to_numpy(np.float32)
        self._events.update((columns[0], *(c.tolist() for c in columns[1:])))
        yield pd.DataFrame([(key[0], key[1], len(events), *piece) for piece in cut(*columns)], columns=[c.split()[0] for c in _PIECE.split(", ")])

    def close(self) -> None:
        pass


def pieces(events: DataFrame) -> DataFrame:
    """New pieces of each hour that events of the stream fall into; repeated events change nothing, a null speed is a stop."""
    use_large_state(events.sparkSession)
    rows = events.select("car_id", F.floor(F.unix_micros("ts") / HOUR_US).alias("hour"), "event_id", F.unix_micros("ts").alias("ts_us"),
                         F.coalesce("speed", F.lit(0.0)).cast("float").alias("speed"), "throttle")
    return rows.groupBy("car_id", "hour").transformWithStateInPandas(_Hour(), _PIECE, "append", "none")


def entries(spark: SparkSession, path: str) -> DataFrame:
    """The log as it stands: ``session`` and ``segment`` rows. A car's last segment counts once a stop has ended it."""
    rows = spark.read.parquet(path)
    last = rows.groupBy("car_id", "hour").agg(F.max("revision").alias("revision"))
    rows = rows.join(last, ["car_id", "hour", "revision"])
    # The place of a piece in time, and whether a stop follows it, in one number: a running maximum then finds the piece before.
    place = (F.col("hour") * MOST_PIECES + F.col("piece")) * 2 + F.col("stop_after").cast("int")
    rows = rows.withColumn("place", place).withColumn("at", F.timestamp_micros("first_us"))
    keys, order = ["car_id", "kind"], [F.col("place")]
    seen = prefix_scan(rows, keys, order, spread_time("at"), {"ahead": ("max", F.col("place")), "until": ("max", F.col("last_us"))}, include_current=False)
    fresh = F.col("ahead").isNull() | F.when(F.col("kind") == "session", F.col("first_us") - F.col("until") > GAP_US).otherwise(
        F.col("stop_before") | (F.col("ahead") % 2 == 1))
    runs = prefix_scan(seen.withColumn("fresh", fresh), keys, order, spread_time("at"), {"run": ("max", F.when(F.col("fresh"), F.col("place")))})

    found = runs.groupBy("car_id", "kind", "run").agg(
        F.min_by("first_event", "place").alias("first_event"), F.timestamp_micros(F.min("first_us")).alias("start_time"),
        F.sum("length").alias("length"), F.max("max_speed").cast("int").alias("max_speed"), F.max("place").alias("end"),
        F.collect_list(F.struct("length", "mean", "squares")).alias("parts")).where("length > 0")
    ends = rows.groupBy("car_id", "kind").agg(F.max("place").alias("latest"))
    ended = (F.col("kind") == "session") | (F.col("end") % 2 == 1) | (F.col("end") < F.col("latest"))
    zero = F.lit(0.0)
    mean = F.aggregate("parts", zero, lambda total, p: total + p["length"] * p["mean"]) / F.col("length")
    squares = F.aggregate("parts", zero, lambda total, p: total + p["squares"] + p["length"] * F.pow(p["mean"] - F.col("average"), F.lit(2.0)))
    log = found.join(ends, keys).where(ended).withColumn("average", mean).withColumn("erraticness", F.sqrt(squares / F.col("length")))
    return log.select("kind", "first_event", "car_id", "start_time", "length", "max_speed", "erraticness", driving_style("erraticness").alias("label"))
