"""Standing predicates, expiring nearest-taxi queries and route walks against brute-force answers."""

import datetime as dt
import math
import random

import pytest

from eventide.plans import rides

T0 = dt.datetime(2024, 3, 4, 0, 0, 0)
EPOCH = dt.datetime(1970, 1, 1)
SCHEMA = (
    "ride_id long, is_start boolean, start_time timestamp, end_time timestamp, start_lon float, start_lat float, "
    "end_lon float, end_lat float, passenger_cnt short, taxi_id long, driver_id long, arrived_at timestamp"
)


def ts(seconds: float) -> dt.datetime:
    return T0 + dt.timedelta(seconds=seconds)


def _feed(seed=2, n=160):
    rnd = random.Random(seed)
    rows = []
    for rid in range(1, n + 1):
        start = rnd.randint(0, 40_000)
        taxi = rnd.choice([1, 1, 1, 2, 3, 4])  # taxi 1 is busy
        lon, lat = rnd.uniform(-74.0, -73.8), rnd.uniform(40.6, 40.9)
        elon, elat = rnd.uniform(-74.0, -73.8), rnd.uniform(40.6, 40.9)
        pax = rnd.randint(1, 4)
        rows.append((rid, True, ts(start), EPOCH, lon, lat, elon, elat, pax, taxi, taxi, ts(start)))
        if rnd.random() < 0.85:
            end = start + rnd.randint(60, 3000)
            rows.append((rid, False, ts(start), ts(end), lon, lat, elon, elat, pax, taxi, taxi, ts(end)))
    rows += rows[:3]
    return rows


def _f32(x):
    import numpy as np

    return float(np.float32(x))


def test_route_walks_are_connected(spark, tmp_path):
    df = spark.createDataFrame(_feed(seed=6, n=80), SCHEMA)
    folder = str(tmp_path)
    df.write.parquet(folder + "/taxi_rides.parquet")
    walks = rides.route_cells(spark, folder).collect()
    by = {}
    for r in walks:
        by.setdefault(r.ride_id, []).append((r.step, r.cell))
    assert by
    for steps in by.values():
        steps.sort()
        assert [s for s, _ in steps] == list(range(len(steps)))
        xs = [c % 250 for _, c in steps]
        assert xs == sorted(xs)  # west to east
        for (_, a), (_, b) in zip(steps, steps[1:]):
            ax, ay, bx, by_ = a % 250, a // 250, b % 250, b // 250
            assert abs(ax - bx) + abs(ay - by_) == 1


def test_route_walks_keep_the_part_on_the_grid(spark, tmp_path):
    """A walk that begins or ends outside equals the part on the grid of a walk taken step by step."""
    import random

    pick, rows = random.Random(3), []
    for ride_id in range(60):
        lon = [pick.uniform(-74.3, -73.5) for _ in range(2)]
        lat = [pick.uniform(40.3, 41.2) if ride_id % 5 else 40.75 for _ in range(2)]
        rows.append((ride_id, False, T0, T0, lon[0], lat[0], lon[1], lat[1], 1, 1, 1, T0))
    rows.append((99, False, T0, T0, 0.0, 0.0, -73.9, 40.7, 1, 1, 1, T0))
    folder = str(tmp_path)
    spark.createDataFrame(rows, SCHEMA).write.parquet(folder + "/taxi_rides.parquet")
    got = {}
    for r in sorted(rides.route_cells(spark, folder).collect()):
        got.setdefault(r.ride_id, []).append(r.cell)
    want = {}
    for ride_id, *_, slon, slat, elon, elat, _, _, _, _ in rows[:-1]:
        (x, y), (right, last) = sorted(
            [(math.floor((74.05 - abs(_f32(a))) / 0.0014), math.floor((41.0 - _f32(b)) / 0.00125)) for a, b in ((slon, slat), (elon, elat))],
            key=lambda point: point[0])
        total = right - x + abs(last - y)
        for i in range(total + 1):
            east = (2 * i * (right - x) + total) // (2 * total)
            at = x + east, y + (i - east) * (1 if last > y else -1)
            if 0 <= at[0] < 250 and 0 <= at[1] < 400:
                want.setdefault(ride_id, []).append(at[0] + 250 * at[1])
    assert got == want and len(got) > 30
