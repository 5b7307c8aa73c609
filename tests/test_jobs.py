"""Job semantics on small hand-built inputs: boundaries, ties, odd rows and round trips."""

import datetime as dt

from pyspark.sql import functions as F

from eventide.functions import geo
from eventide.plans import cars, exports, rides, sensors, trades
from eventide.sources import mbox

T0 = dt.datetime(2024, 3, 4, 0, 0, 0)
RIDE_SCHEMA = (
    "ride_id long, is_start boolean, start_time timestamp, end_time timestamp, start_lon float, start_lat float, "
    "end_lon float, end_lat float, passenger_cnt short, taxi_id long, driver_id long, arrived_at timestamp"
)
EPOCH = dt.datetime(1970, 1, 1)


def ts(seconds: float) -> dt.datetime:
    return T0 + dt.timedelta(seconds=seconds)


def ride(rid, start, minutes=None, arrive=0.0, lon=-73.98, lat=40.75, taxi=1, pax=1):
    """A START row, and an END row when ``minutes`` is given."""
    rows = [(rid, True, ts(start), EPOCH, lon, lat, lon + 0.01, lat + 0.01, pax, taxi, taxi, ts(start + arrive))]
    if minutes is not None:
        end = start + minutes * 60
        rows.append((rid, False, ts(start), ts(end), lon, lat, lon + 0.01, lat + 0.01, pax, taxi, taxi, ts(end + arrive)))
    return rows


def test_grid_cells_of_known_points(spark):
    pts = [(-74.0, 41.0), (-73.7781, 40.6413), (-73.977664, 40.761484)]
    df = spark.createDataFrame(pts, "lon float, lat float")
    assert [r.c for r in df.select(geo.cell_id("lon", "lat").alias("c")).collect()] == [35, 71694, 47551]


def test_city_box_edges(spark):
    # Float values of the box edges widen to doubles just outside the box.
    df = spark.createDataFrame([(-74.05, 40.7), (-73.7, 40.7), (-73.9, 40.5), (0.0, 0.0), (None, 40.7)],
                               "lon float, lat float")
    got = [r.ok for r in df.select(geo.in_city("lon", "lat").alias("ok")).collect()]
    assert got == [False, False, True, False, None]
    assert df.filter(geo.in_city("lon", "lat")).count() == 1


def test_long_ride_alert_boundaries(spark):
    rows = ride(1, 0, 119) + ride(2, 0, 120) + ride(3, 0, 121) + ride(4, 0) + ride(4, 0)
    df = spark.createDataFrame(rows, RIDE_SCHEMA)
    got = sorted(r.ride_id for r in rides.long_ride_alert_rows(df).collect())
    assert got == [3, 4]


def test_latest_event_tie_prefers_end_then_smaller_ride(spark):
    rows = ride(7, 0, 10, taxi=9) + ride(5, 600, taxi=9) + ride(6, 600, taxi=9)
    got = rides.latest_events(spark.createDataFrame(rows, RIDE_SCHEMA)).collect()[0]
    # The END of ride 7 and the STARTs of 5 and 6 all happen at 600 s: the END wins.
    assert (got.ride_id, got.is_start) == (7, False)


CAR_SCHEMA = "car_id string, event_id string, ts timestamp, speed float, throttle float, arrived_at timestamp"


def test_sessions_split_only_beyond_gap(spark):
    rows = [("c", f"e{i}", ts(t), 10.0, 1.0, ts(t)) for i, t in enumerate((0, 15, 31))]
    got = cars.sessions(spark.createDataFrame(rows, CAR_SCHEMA)).orderBy("start_time").collect()
    assert [r.length for r in got] == [2, 1]


def test_segments_and_pattern(spark):
    speeds = [5, 0, 10, 20, 0, 0, 7]
    rows = [("c", f"e{i}", ts(i), float(s), float(i), ts(i)) for i, s in enumerate(speeds)]
    df = spark.createDataFrame(rows, CAR_SCHEMA)
    plain = cars.segments(df, need_leading_stop=False).orderBy("start_time").collect()
    assert [(r.length, r.max_speed) for r in plain] == [(1, 5), (2, 20)]
    pattern = cars.segments(df, need_leading_stop=True).collect()
    assert [(r.length, r.max_speed) for r in pattern] == [(2, 20)]


def test_rule_pairs_neighbours_and_waiting(spark):
    speeds = [0, 0, 50, 10, 12, 0, 15, 60]
    rows = [("c", f"e{i}", ts(i), float(s), 0.0, ts(i)) for i, s in enumerate(speeds)]
    got = sorted((r.rule, r.first_event, r.second_event) for r in cars.rule_pairs(spark.createDataFrame(rows, CAR_SCHEMA)).collect())
    assert got == [
        ("slow,slow", "e3", "e4"), ("slow,slow", "e4", "e6"),
        ("stop,fast", "e0", "e2"), ("stop,fast", "e1", "e2"), ("stop,fast", "e5", "e7"),
    ]


def test_release_in_order_drops_behind_watermark(spark):
    # Arrival order: t=100, t=200, then t=150 (behind 200 - 30), then t=175 (not behind).
    rows = [("c", "a", ts(100), 1.0, 0.0, ts(1)), ("c", "b", ts(200), 1.0, 0.0, ts(2)),
            ("c", "d", ts(150), 1.0, 0.0, ts(3)), ("c", "e", ts(175), 1.0, 0.0, ts(4))]
    got = cars.release_in_order(spark.createDataFrame(rows, CAR_SCHEMA)).orderBy("seq").collect()
    assert [(r.seq, r.event_id) for r in got] == [(1, "a"), (2, "e"), (3, "b")]


def test_gate_extends_never_shortens(spark):
    readings = spark.createDataFrame([("s", ts(x), float(x)) for x in (0.5, 1, 1.5, 2.5, 3.5, 5)] + [("s", ts(1), 1.0)],
                                     "sensor_id string, ts timestamp, temperature double")
    switches = spark.createDataFrame([("s", ts(1), 2000), ("s", ts(1.5), 500), ("x", ts(0), 60000)],
                                     "sensor_id string, ts timestamp, duration_ms long")
    got = sorted(r.temperature for r in sensors.gate(readings, switches).collect())
    assert got == [1.0, 1.0, 1.5, 2.5]


def test_late_split_uses_earlier_arrivals_only(spark):
    rows = [("s", ts(10), ts(1)), ("s", ts(5), ts(2)), ("s", ts(10), ts(3)), ("s", ts(11), ts(3)), ("t", ts(9), ts(4))]
    df = spark.createDataFrame(rows, "sensor_id string, ts timestamp, arrived_at timestamp")
    got = [r.is_late for r in sensors.split_late(df).orderBy("arrived_at", "ts").collect()]
    assert got == [False, True, True, False, True]


def test_equal_mails_parse_alike_wherever_they_stand(spark):
    # Made up for the test: a mail whose body ends with a blank line, twice.
    mail = "From dev-return-1\nSubject: one\n\nbody\n\n"
    df = spark.createDataFrame([("a.mbox", 0, mail + mail)], "archive string, chunk int, content string")
    assert [r.mail for r in mbox.split_mails(df).collect()] == [mail, mail]
    assert [r.body for r in mbox.parse_mails(mbox.split_mails(df)).collect()] == ["\nbody\n"] * 2


def test_mbox_parsing(spark):
    # Made-up archive text for the test, with odd headers, soft breaks and an incomplete mail.
    content = (
        "From dev-return-1-x@lists.example.org Thu Mar  7 10:11:12 2024\n"
        "MESSAGE-ID: <m1@x>\nfrom: Ann <ann@x>\nSubject: first\nsubject: second\n"
        " folded part\nContent-Type: text/plain\n\nline one=\n continues\nlast\n"
        "From dev-return-2-x@lists.example.org Fri Mar 15 01:02:03 2024\n"
        "From: Bob <bob@x>\nSubject: no id\n\nbody\n"
        "From dev-return-3-x@lists.example.org Sat Mar 16 01:02:03 2024\n"
        "Message-ID: <m3@x>\nFrom: Cy <cy@x>\nSubject: a #|# b\n\nbody\n"
        "From dev-return-4-x@lists.example.org Sat Mar 16 01:02:03 2024\n"
        "Message-ID: <m4@x>\nFrom: Di <di@x>\nSubject: empty\n\n\n\n"
    )
    df = spark.createDataFrame([("a.mbox", 0, content)], "archive string, chunk int, content string")
    got = mbox.mails_from_archive(df).collect()
    # The last mail of the archive has empty lines only behind its headers.
    assert len(got) == 1
    m = got[0]
    assert (m.message_id, m.ts, m.sender, m.subject, m.reply_to) == (
        "<m1@x>", "2024-03-07-10:11:12", "Ann <ann@x>", "second", "null")
    assert m.body == "\nline one continues\nlast\n"


def test_mail_records_round_trip(spark, tmp_path):
    # Made-up records; one body holds a field separator and spans lines.
    rows = [("<1>", "2024-01-01-00:00:00", "A <a@x>", "s1", "b1\nline #|# two", "null"),
            ("<2>", "2024-01-02-00:00:00", "b@x", "s2", "", "<1>"),
            ("<2>", "2024-01-02-00:00:00", "b@x", "s2", "", "<1>")]
    df = spark.createDataFrame(rows, ",".join(f"{c} string" for c in mbox.MAIL_COLUMNS))
    path = str(tmp_path / "records")
    text = F.concat_ws("#|#", *mbox.MAIL_COLUMNS)
    df.select(text.alias("value")).write.option("lineSep", "##//##").text(path)
    back = exports.read_mail_records(spark, path)
    assert sorted(back.collect()) == sorted(df.collect())
    masked = exports.read_mail_records(spark, path, mask=[True, False, False, False, True, False])
    assert masked.columns == ["message_id", "body"]


def test_asof_revisions_correct_later(spark):
    trades_df = spark.createDataFrame([(1, ts(100), 5, "BUY", ts(100))],
                                      "trade_id long, ts timestamp, customer_id long, info string, arrived_at timestamp")
    versions = spark.createDataFrame(
        [(5, ts(10), "v10", ts(20)), (5, ts(50), "v50", ts(200)), (5, ts(30), "v30", ts(300)), (5, ts(150), "v150", ts(50))],
        "customer_id long, ts timestamp, info string, arrived_at timestamp",
    )
    got = trades.asof_revisions(trades_df, versions).orderBy("revision").collect()
    assert [(r.revision, r.customer_info) for r in got] == [(0, "v10"), (1, "v50")]


def _rising_brute_force(rows, hold=1.0):
    out = []
    by = {}
    for sid, t, temp in sorted(set(rows), key=lambda r: (r[0], r[1])):
        by.setdefault(sid, []).append((t, temp))
    for sid, seq in by.items():
        prev, armed = None, None
        for t, temp in seq:
            if armed is not None and t > armed + hold:
                out.append((sid, armed))
                armed = None
            if prev is not None:
                if temp > prev and armed is None:
                    armed = t
                elif temp < prev:
                    armed = None
            prev = temp
        if armed is not None:
            out.append((sid, armed))
    return sorted(out)


def test_rising_alerts_against_sequential_fold(spark):
    import random

    rnd = random.Random(3)
    rows = []
    for sid in ("a", "b"):
        t, temp = 0.0, 50.0
        for _ in range(400):
            t += rnd.choice([0.1, 0.2, 0.3, 0.5, 1.0, 1.5])
            temp = round(temp + rnd.choice([0.1, 0.1, 0.0, -0.1, 0.2]), 1)
            rows.append((sid, round(t, 1), temp))
    rows += rows[:5]
    df = spark.createDataFrame([(s, ts(t), v) for s, t, v in rows], "sensor_id string, ts timestamp, temperature double")
    got = sorted((r.sensor_id, round((r.armed_at - T0).total_seconds(), 1)) for r in sensors.rising_alerts(df).collect())
    assert got == _rising_brute_force(rows) and len(got) > 10
