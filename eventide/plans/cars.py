"""Connected-car jobs: sessions and segments, in-order release, speed minima and rule pairs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators.late import arrival_watermark
from eventide.operators.scan import TARGET_ROWS, add_bucket, prefix_scan, spread_time
from eventide.operators.sequence import new_minima, next_match, running_position, segment_runs
from eventide.sources.tables import read_table

SUMMARY_COLUMNS = ["car_id", "start_time", "length", "max_speed", "erraticness", "label"]


def events_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Car events, one per event id (rows sharing an event id are copies)."""
    return read_table(spark, data_dir, "car_events").dropDuplicates(["event_id"])


def _order() -> list[Column]:
    return [F.col("ts"), F.col("event_id")]


def summarize(grouped_rows: DataFrame, keys: list[str]) -> DataFrame:
    """Segment summary: first time, length, top speed (truncated; null as 0), throttle spread and its label."""
    out = grouped_rows.groupBy(*keys).agg(
        F.min("ts").alias("start_time"),
        F.count(F.lit(1)).alias("length"),
        F.max(F.coalesce(F.col("speed"), F.lit(0.0))).cast("int").alias("max_speed"),
        F.stddev_pop(F.col("throttle").cast("double")).alias("erraticness"),
    )
    return out.withColumn("label", driving_style("erraticness")).select(*SUMMARY_COLUMNS)


def driving_style(erraticness: str) -> Column:
    return F.when(F.col(erraticness) < 2.5, "calm").when(F.col(erraticness) < 5, "busy").otherwise("crazy")


def sessions(events: DataFrame, gap_seconds: int = 15, target_rows: int = TARGET_ROWS) -> DataFrame:
    """Driving sessions: a new one starts where the gap to the previous event exceeds ``gap``.

    Both steps (previous time, then the session's first time) are running
    maxima on the bucketed prefix scan, so a busy car is not one task.
    """
    t_us = F.unix_micros("ts")
    placed = add_bucket(events, ["car_id"], spread_time("ts", target_rows), "__bucket")
    bucket = F.col("__bucket")
    prev = prefix_scan(placed, ["car_id"], _order(), bucket, {"__prev": ("max", t_us)}, include_current=False)
    starts = prev.withColumn(
        "__new", F.col("__prev").isNull() | (t_us - F.col("__prev") > F.lit(gap_seconds * 1_000_000))
    )
    tagged = prefix_scan(starts, ["car_id"], _order(), bucket, {"__session": ("max", F.when(F.col("__new"), t_us))})
    return summarize(tagged, ["car_id", "__session"])


def driving_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each car's driving sessions, split wherever events are more than 15 seconds apart."""
    return sessions(events_of(spark, data_dir))


def segments(events: DataFrame, need_leading_stop: bool) -> DataFrame:
    """Moving runs between stops (speed 0, null read as 0); the unfinished last run is never emitted."""
    stopped = F.coalesce(F.col("speed"), F.lit(0.0)) == 0
    runs = segment_runs(events, ["car_id"], _order(), "ts", stopped)
    moving = runs.filter(~stopped & (F.col("run_id") < F.col("breaks_total")))
    if need_leading_stop:
        moving = moving.filter(F.col("run_id") > 0)
    return summarize(moving, ["car_id", "run_id"])


def driving_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each car's moving runs cut at stops, the run before the first stop included."""
    return segments(events_of(spark, data_dir), need_leading_stop=False)


def driving_segments_pattern(spark: SparkSession, data_dir: str) -> DataFrame:
    """Moving runs with a stop on both sides (stop, moving+, stop)."""
    return segments(events_of(spark, data_dir), need_leading_stop=True)


def release_in_order(events: DataFrame, delay_seconds: int = 30) -> DataFrame:
    """Drop events landing at or behind their car's watermark, number the rest by time."""
    marked = arrival_watermark(
        events.select("car_id", "event_id", "ts", "arrived_at"), "arrived_at", "ts", delay_seconds, keys=["car_id"],
        out="__wm",
    )
    kept = marked.filter(F.col("__wm").isNull() | (F.col("ts") > F.col("__wm")))
    return running_position(kept, ["car_id"], _order(), "ts", "seq").select("car_id", "seq", "event_id", "ts")


def car_event_sort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Release each car's events in time order, dropping events that land after the car moved past them."""
    return release_in_order(events_of(spark, data_dir))


def speed_minima(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per car, the first event and each event strictly slower than all earlier ones."""
    ev = events_of(spark, data_dir).filter(F.col("speed").isNotNull()).select("car_id", "event_id", "ts", "speed")
    return new_minima(ev, ["car_id"], _order(), "ts", "speed")


def shape_of() -> Column:
    """Item shape of a car event: stop (0 or missing speed), slow (below 30) or fast."""
    return F.when(F.col("speed").isNull() | (F.col("speed") == 0), "stop").when(F.col("speed") < 30, "slow").otherwise("fast")


# Rule pairs matched per car: (first-kind shape, second-kind shape).
RULES = (("stop", "fast"), ("slow", "slow"))


def rule_pairs(events: DataFrame, rules=RULES) -> DataFrame:
    """Per car and rule ``(a, b)``: each ``a`` item pairs with the first ``b`` item after it.

    An item of shape ``b`` pairs with every ``a`` waiting since the previous
    clear and clears them, so each waiting ``a`` meets exactly the next ``b``.
    """
    items = events.select("car_id", "event_id", "ts", shape_of().alias("shape"))
    key = F.struct(F.col("ts"), F.col("event_id"))
    out = None
    for first, second in rules:
        found = next_match(items, ["car_id"], key, "ts", F.col("shape") == second, "__next")
        pairs = found.filter((F.col("shape") == first) & F.col("__next").isNotNull()).select(
            "car_id", F.lit(f"{first},{second}").alias("rule"), F.col("event_id").alias("first_event"),
            F.col("__next.event_id").alias("second_event"),
        )
        out = pairs if out is None else out.unionByName(pairs)
    return out


def match_rule_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per car and rule, pair each second-kind event with every waiting first-kind event."""
    return rule_pairs(events_of(spark, data_dir))


# ---------------------------------------------------------------- DuckDB statements
_EVENTS_SQL = "(SELECT DISTINCT ON (event_id) * FROM car_events)"

_SUMMARY_SQL = """
SELECT car_id, min(ts) AS start_time, count(*) AS length, CAST(trunc(max(coalesce(speed, 0))) AS INTEGER) AS max_speed,
       stddev_pop(CAST(throttle AS DOUBLE)) AS erraticness,
       CASE WHEN stddev_pop(CAST(throttle AS DOUBLE)) < 2.5 THEN 'calm'
            WHEN stddev_pop(CAST(throttle AS DOUBLE)) < 5 THEN 'busy' ELSE 'crazy' END AS label
"""

DRIVING_SESSIONS_SQL = f"""
WITH p AS (SELECT *, lag(ts) OVER (PARTITION BY car_id ORDER BY ts, event_id) AS prev FROM {_EVENTS_SQL}),
s AS (SELECT *, sum(CASE WHEN prev IS NULL OR ts - prev > INTERVAL 15 SECONDS THEN 1 ELSE 0 END)
               OVER (PARTITION BY car_id ORDER BY ts, event_id ROWS UNBOUNDED PRECEDING) AS sid FROM p)
{_SUMMARY_SQL} FROM s GROUP BY car_id, sid
"""

_RUNS_SQL = f"""
WITH r AS (SELECT *, coalesce(speed, 0) = 0 AS stopped,
                  sum(CASE WHEN coalesce(speed, 0) = 0 THEN 1 ELSE 0 END)
                      OVER (PARTITION BY car_id ORDER BY ts, event_id ROWS UNBOUNDED PRECEDING) AS run_id,
                  sum(CASE WHEN coalesce(speed, 0) = 0 THEN 1 ELSE 0 END) OVER (PARTITION BY car_id) AS total
           FROM {_EVENTS_SQL})
"""

DRIVING_SEGMENTS_SQL = f"{_RUNS_SQL} {_SUMMARY_SQL} FROM r WHERE NOT stopped AND run_id < total GROUP BY car_id, run_id"

DRIVING_SEGMENTS_PATTERN_SQL = (
    f"{_RUNS_SQL} {_SUMMARY_SQL} FROM r WHERE NOT stopped AND run_id < total AND run_id > 0 GROUP BY car_id, run_id"
)

CAR_EVENT_SORT_SQL = f"""
WITH a AS (SELECT car_id, arrived_at, max(ts) AS m FROM {_EVENTS_SQL} GROUP BY 1, 2),
w AS (SELECT car_id, arrived_at,
             max(m) OVER (PARTITION BY car_id ORDER BY arrived_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
               - INTERVAL 30 SECONDS AS wm FROM a),
k AS (SELECT e.* FROM {_EVENTS_SQL} e JOIN w USING (car_id, arrived_at) WHERE w.wm IS NULL OR e.ts > w.wm)
SELECT car_id, row_number() OVER (PARTITION BY car_id ORDER BY ts, event_id) AS seq, event_id, ts FROM k
"""

NEW_MINIMA_SQL = f"""
SELECT car_id, event_id, ts, speed FROM (
  SELECT *, min(speed) OVER (PARTITION BY car_id ORDER BY ts, event_id
                             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev
  FROM {_EVENTS_SQL} WHERE speed IS NOT NULL)
WHERE prev IS NULL OR speed < prev
"""

MATCH_RULE_PAIRS_SQL = f"""
WITH i AS (SELECT car_id, event_id, ts,
                  CASE WHEN speed IS NULL OR speed = 0 THEN 'stop' WHEN speed < 30 THEN 'slow' ELSE 'fast' END AS shape
           FROM {_EVENTS_SQL}),
r AS (SELECT * FROM (VALUES ('stop', 'fast'), ('slow', 'slow')) t(a, b)),
x AS (SELECT i.*, r.a, r.b,
             first_value(CASE WHEN i.shape = r.b THEN i.event_id END IGNORE NULLS)
               OVER (PARTITION BY r.a, r.b, i.car_id ORDER BY i.ts, i.event_id
                     ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS nxt
      FROM i, r)
SELECT car_id, a || ',' || b AS rule, event_id AS first_event, nxt AS second_event FROM x WHERE shape = a AND nxt IS NOT NULL
"""
