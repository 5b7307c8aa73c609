"""Alarms of sensors whose temperature keeps rising for a second, or that have gone silent for a minute.

Readings may land late and then add or withdraw alarms. A sensor's readings are kept by the hour, with what the next
hour must know: the last temperature, a running watch and the last reading's time. When readings land, their hours are
gone over again, and later hours only as long as they are told something new.

An alarm is in the log as soon as the reading that leads to it has landed, with the time at which it is due; so
:func:`alarms` raises it on time, whether or not the sensor is heard of again.
"""

from __future__ import annotations

import datetime as dt
import math
from bisect import bisect_left
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from eventide.streaming.replay import use_large_state

HOUR_US = 3600 * 1_000_000
RISING_US, SILENT_US = 1_000_000, 60 * 1_000_000

_ROW = "sensor_id string, hour long, revision long, kind string, since_us long, pending boolean"


def watch(readings: list[tuple], told: tuple) -> tuple[list[tuple], tuple]:
    """Alarms (kind, start, still pending) that an hour's readings settle, and what the next hour must know.

    ``readings`` are (time, temperature) in order, ``told`` is (last temperature, start of the running watch, last time).
    """
    last, started, before = told
    found = []
    for ts, temperature in readings:
        if before is not None and ts - before > SILENT_US:
            found.append(("silent", before, False))
        before = ts
        if temperature is None or math.isnan(temperature):
            continue
        # A reading at the very time at which a watch ends still comes first.
        if started is not None and ts > started + RISING_US:
            found.append(("rising", started, False))
            started = None
        if last is not None and temperature > last and started is None:
            started = ts
        elif last is not None and temperature < last:
            started = None
        last = temperature
    found.append(("silent", before, True))
    if started is not None:
        found.append(("rising", started, True))
    return found, (last, started, before)


class _Sensor(StatefulProcessor):
    def init(self, handle: StatefulProcessorHandle) -> None:
        self._hours = handle.getMapState(
            "hours", "hour long", "ts array<long>, temperature array<double>, revision long, last double, started long, before long")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        hours = sorted(hour for hour, in self._hours.keys())
        for part in rows:
            part = part.drop_duplicates("ts_us")
            landed = {int(hour): dict(zip(group["ts_us"].tolist(), group["temperature"].tolist())) for hour, group in part.groupby(part["ts_us"] // HOUR_US)}
            out = []
            hours = sorted({*hours, *landed})
            due = sorted(landed)
            while due:
                hour = due.pop(0)
                place = bisect_left(hours, hour)
                told = tuple(self._hours.getValue((hours[place - 1],))[3:]) if place else (None, None, None)
                ts, temperature, revision, *passed_on = self._hours.getValue((hour,)) if self._hours.containsKey((hour,)) else ([], [], 0, *told)
                readings = sorted({**landed.get(hour, {}), **dict(zip(ts, temperature))}.items())
                found, tell = watch(readings, told)
                self._hours.updateValue((hour,), ([t for t, _ in readings], [x for _, x in readings], revision + 1, *tell))
                out += [(key[0], hour, revision + 1, *alarm) for alarm in found]
                if tell != tuple(passed_on) and place + 1 < len(hours) and hours[place + 1] not in due[:1]:
                    due.insert(0, hours[place + 1])
            yield pd.DataFrame(out, columns=[c.split()[0] for c in _ROW.split(", ")])

    def close(self) -> None:
        pass


def watch_sensors(readings: DataFrame) -> DataFrame:
    """The alarms of each hour of a sensor that landed readings change. Repeated readings change nothing.

    All readings of one sensor in one batch are one task's work, an hour of them in memory at a time.
    """
    use_large_state(readings.sparkSession)
    rows = readings.select("sensor_id", F.unix_micros("ts").alias("ts_us"), "temperature")
    return rows.groupBy("sensor_id").transformWithStateInPandas(_Sensor(), _ROW, "append", "none")


def alarms(spark: SparkSession, path: str, now: dt.datetime | None = None) -> DataFrame:
    """The alarms raised by ``now`` and not withdrawn; without it, all that will be raised if nothing more lands."""
    rows = spark.read.parquet(path)
    newest = rows.groupBy("sensor_id", "hour").agg(F.max("revision").alias("revision"))
    latest = newest.groupBy("sensor_id").agg(F.max("hour").alias("latest"))
    log = rows.join(newest, ["sensor_id", "hour", "revision"]).join(latest, "sensor_id")
    # What an hour leaves pending is settled in the next one, if there is any.
    log = log.where(~F.col("pending") | (F.col("hour") == F.col("latest")))
    wait = F.when(F.col("kind") == "rising", RISING_US).otherwise(SILENT_US)
    raised = log.select("kind", "sensor_id", F.timestamp_micros("since_us").alias("since"), F.timestamp_micros(F.col("since_us") + wait).alias("raised_at"))
    return raised if now is None else raised.where(F.col("raised_at") <= F.lit(now))
