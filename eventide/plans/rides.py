"""Taxi ride jobs: cleansing, grid cells, trip geometry, hourly counts and per-taxi state."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions import geo
from eventide.operators.dedupe import distinct_on
from eventide.operators.ordering import global_sequence
from eventide.operators.scan import TARGET_ROWS, prefix_scan, spread
from eventide.operators.windows import trailing_count
from eventide.sources.tables import read_table

RIDE_COLUMNS = [
    "ride_id", "is_start", "start_time", "end_time", "start_lon", "start_lat", "end_lon", "end_lat",
    "passenger_cnt", "taxi_id", "driver_id", "arrived_at",
]


def rides_of(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "taxi_rides")


def unique_events(rides: DataFrame) -> DataFrame:
    """One row per ride event: rows equal in ``(ride_id, is_start)`` are copies."""
    return distinct_on(rides, ["ride_id", "is_start"])


def with_event_time(rides: DataFrame) -> DataFrame:
    return rides.withColumn("event_time", geo.event_time())


def cleanse_rides(rides: DataFrame) -> DataFrame:
    """Rides whose pickup and drop-off both lie in the city box."""
    return rides.filter(geo.ride_in_city())


def end_rows(rides: DataFrame) -> DataFrame:
    """END events, one per ride."""
    return rides.filter(~F.col("is_start")).dropDuplicates(["ride_id"])


def ride_cleansing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep only ride events whose pickup and drop-off both lie inside the city box."""
    return cleanse_rides(rides_of(spark, data_dir)).select(*RIDE_COLUMNS)


def write_cleansed_rides(rides: DataFrame, path: str) -> None:
    """Write the cleansed ride table as Parquet."""
    cleanse_rides(rides).select(*RIDE_COLUMNS).write.mode("errorifexists").parquet(path)


def assign_grid_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every ride event with the grid cell of its pickup (START) or drop-off (END)."""
    return rides_of(spark, data_dir).select("ride_id", "is_start", geo.event_cell().alias("cell"))


def locate_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Centre point of each distinct grid cell holding a city pickup."""
    cells = (
        rides_of(spark, data_dir)
        .filter(geo.in_city("start_lon", "start_lat"))
        .select(geo.cell_id("start_lon", "start_lat").alias("cell"))
        .distinct()
    )
    return cells.select("cell", geo.cell_center_lon("cell").alias("lon"), geo.cell_center_lat("cell").alias("lat"))


def trip_geometry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distance, direction and 45-degree sector of each finished ride's straight trip."""
    ends = end_rows(rides_of(spark, data_dir))
    direction = geo.direction_deg("start_lon", "start_lat", "end_lon", "end_lat")
    return ends.select(
        "ride_id",
        geo.distance_km("start_lon", "start_lat", "end_lon", "end_lat").alias("km"),
        direction.alias("direction"),
        geo.sector_of(direction).alias("sector"),
    )


def ride_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Signed duration of each finished ride in milliseconds."""
    ends = end_rows(rides_of(spark, data_dir))
    return ends.select("ride_id", (F.unix_millis("end_time") - F.unix_millis("start_time")).alias("duration_ms"))


def _minutes() -> F.Column:
    return (F.unix_micros("end_time") - F.unix_micros("start_time")).cast("double") / F.lit(60_000_000.0)


def avg_duration_by_passengers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean ride duration in minutes per passenger count (null is its own group)."""
    ends = end_rows(rides_of(spark, data_dir))
    return ends.groupBy("passenger_cnt").agg(
        F.count(F.lit(1)).alias("rides"), F.avg(_minutes()).alias("avg_minutes")
    )


def trailing_arrivals(spark: SparkSession, data_dir: str, cell: int = 50801, span_seconds: int = 600) -> DataFrame:
    """For each arrival in ``cell``, the arrivals there in the preceding ten minutes, itself included."""
    ends = end_rows(rides_of(spark, data_dir))
    in_cell = ends.filter(geo.cell_id("end_lon", "end_lat") == F.lit(cell)).select("ride_id", "end_time")
    counted = trailing_count(in_cell, [], "end_time", span_seconds, id_col="ride_id")
    return counted.select(
        "ride_id", F.lit(str(cell)).alias("cell"), F.col("end_time").alias("event_time"), "cnt"
    )


def rides_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly numbers of departures and arrivals, on each event's own time."""
    events = with_event_time(unique_events(rides_of(spark, data_dir)))
    return (
        events.groupBy(F.window("event_time", "1 hour").alias("w"), "is_start")
        .agg(F.count(F.lit(1)).alias("cnt"))
        .select(F.col("w.start").alias("window_start"), "is_start", "cnt")
    )


def ride_count_per_driver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ride events per driver, repeats included; a finished ride counts twice."""
    return rides_of(spark, data_dir).groupBy("driver_id").agg(F.count(F.lit(1)).alias("cnt"))


def sort_by_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every ride event numbered in event-time order (START first on ties, then ride id, then landing)."""
    events = with_event_time(rides_of(spark, data_dir)).select("ride_id", "is_start", "event_time", "arrived_at")
    numbered = global_sequence(
        events, [F.col("event_time"), F.col("is_start").desc(), F.col("ride_id"), F.col("arrived_at")]
    )
    return numbered.select("seq", "ride_id", "is_start", "event_time")


def latest_events(rides: DataFrame) -> DataFrame:
    """Each taxi's most recent event: greatest event time, END over START on a tie, then smallest ride id.

    A ``max`` of a struct, so the hot taxi is reduced map-side before the shuffle.
    """
    ev = with_event_time(rides)
    packed = F.struct(
        F.col("event_time"), (~F.col("is_start")).alias("is_end"), (-F.col("ride_id")).alias("neg_ride"),
        "ride_id", "is_start", "driver_id", "start_lon", "start_lat", "end_lon", "end_lat",
    )
    best = ev.groupBy("taxi_id").agg(F.max(packed).alias("b"))
    return best.select(
        "taxi_id", "b.ride_id", "b.is_start", "b.event_time", "b.driver_id",
        "b.start_lon", "b.start_lat", "b.end_lon", "b.end_lat",
    )


def latest_event_per_taxi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each taxi's most recent ride event."""
    return latest_events(rides_of(spark, data_dir))


def long_ride_alert_rows(rides: DataFrame, limit_minutes: int = 120) -> DataFrame:
    """City rides whose START has no END within the limit (an END exactly at the limit is on time)."""
    city = cleanse_rides(rides)
    starts = city.filter("is_start").dropDuplicates(["ride_id"]).select("ride_id", "taxi_id", "driver_id", "start_time")
    ends = city.filter(~F.col("is_start")).select("ride_id", F.col("end_time").alias("__end"))
    on_time = (starts["ride_id"] == ends["ride_id"]) & (
        F.col("__end") <= starts["start_time"] + F.expr(f"INTERVAL {limit_minutes} MINUTES")
    )
    return starts.join(ends, on_time, "left_anti")


def long_ride_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every city ride whose START has no END within two hours of event time."""
    return long_ride_alert_rows(rides_of(spark, data_dir))


def long_ride_alerts_pattern(spark: SparkSession, data_dir: str, within_minutes: int = 120) -> DataFrame:
    """START directly followed by END within the limit is matched, any other START timed out."""
    events = unique_events(rides_of(spark, data_dir))
    starts = events.filter("is_start").select("ride_id", "start_time")
    ends = events.filter(~F.col("is_start")).select("ride_id", F.col("end_time").alias("e_end"))
    joined = starts.join(ends, "ride_id", "left")
    ok = (
        F.col("e_end").isNotNull()
        & (F.col("e_end") >= F.col("start_time"))
        & (F.col("e_end") <= F.col("start_time") + F.expr(f"INTERVAL {within_minutes} MINUTES"))
    )
    return joined.select(
        "ride_id",
        F.when(ok, "matched").otherwise("timed_out").alias("status"),
        "start_time",
        F.when(ok, F.col("e_end")).alias("end_time"),
    )


def travel_features(rides: DataFrame) -> DataFrame:
    """Destination cell, sector (heading from drop-off back to pickup), km and minutes of each ride row."""
    direction = geo.direction_deg("end_lon", "end_lat", "start_lon", "start_lat")
    return rides.select(
        "*",
        geo.cell_id("end_lon", "end_lat").alias("cell"),
        geo.sector_of(direction).alias("sector"),
        geo.distance_km("start_lon", "start_lat", "end_lon", "end_lat").alias("km"),
        _minutes().alias("minutes"),
    )


def travel_time_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minutes-per-km slope through the origin per destination cell and sector, from finished city rides."""
    ends = travel_features(end_rows(cleanse_rides(rides_of(spark, data_dir))))
    agg = ends.groupBy("cell", "sector").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.col("km") * F.col("minutes")).alias("sxy"),
        F.sum(F.col("km") * F.col("km")).alias("sxx"),
    )
    return agg.select("cell", "sector", "n", F.when(F.col("sxx") != 0, F.col("sxy") / F.col("sxx")).alias("slope"))


def travel_time_prediction(spark: SparkSession, data_dir: str, target_rows: int = TARGET_ROWS) -> DataFrame:
    """Predict each city START's minutes from the ENDs of its cell and sector finished before it.

    The model state ``(n, sxx, sxy)`` is a running sum over ENDs ordered by
    time, ENDs at the same instant first, evaluated at each START.
    """
    rows = travel_features(unique_events(cleanse_rides(rides_of(spark, data_dir))))
    t = F.unix_micros(geo.event_time())
    order_val = t * 2 + F.when(F.col("is_start"), 1).otherwise(0)
    is_end = ~F.col("is_start")
    scanned = prefix_scan(
        rows.select("ride_id", "is_start", "cell", "sector", "km", "minutes", "start_time", "end_time",
                    order_val.alias("__k")),
        ["cell", "sector"],
        [F.col("__k")],
        spread("__k", target_rows),
        {
            "n": ("sum", F.when(is_end, 1).otherwise(0)),
            "sxx": ("sum", F.when(is_end, F.col("km") * F.col("km")).otherwise(0.0)),
            "sxy": ("sum", F.when(is_end, F.col("km") * F.col("minutes")).otherwise(0.0)),
        },
        frame="range",
    )
    starts = scanned.filter("is_start")
    defined = (F.col("n") >= 2) & (F.col("sxx") != 0)
    return starts.select(
        "ride_id",
        F.when(defined, (F.col("km") * F.col("sxy") / F.col("sxx")).cast("int")).otherwise(-1).alias("minutes"),
    )


def route_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grid cells on each finished trip's straight path, walked west to east, one step per cell.

    The walk from the western end ``(x0, y0)`` to the eastern end takes
    ``dx + |dy|`` unit steps; after ``i`` steps it has made
    ``round(i * dx / (dx + |dy|))`` steps east and the rest north or south,
    which keeps every visited cell next to the ideal line. A trip that begins
    or ends outside the city gives the part of its walk that lies on the grid,
    numbered from 0, so no trip has more than 650 steps. Trips with a missing
    coordinate (0.0) have no path.
    """
    ends = end_rows(rides_of(spark, data_dir)).where("start_lon != 0 and start_lat != 0 and end_lon != 0 and end_lat != 0")
    sx, sy = geo.cell_x("start_lon").cast("long"), geo.cell_y("start_lat").cast("long")
    ex, ey = geo.cell_x("end_lon").cast("long"), geo.cell_y("end_lat").cast("long")
    west_first = sx <= ex
    pts = ends.select(
        "ride_id",
        F.when(west_first, sx).otherwise(ex).alias("x0"),
        F.when(west_first, sy).otherwise(ey).alias("y0"),
        F.when(west_first, ex - sx).otherwise(sx - ex).alias("dx"),
        F.when(west_first, ey - sy).otherwise(sy - ey).alias("dy"),
    )
    total = F.col("dx") + F.abs(F.col("dy"))
    x0, y0, dx, dy = (F.col(c) for c in ("x0", "y0", "dx", "dy"))
    # Steps at which the walk is within the columns (from 0 to `right`) and within the rows of the grid.
    right, bottom = geo.GRID_COLUMNS - 1, geo.GRID_ROWS - 1
    in_columns = (F.when(dx > 0, F.ceil((-2 * x0 - 1) * total / (2 * dx))).when(x0 >= 0, 0),
                  F.when(dx > 0, F.ceil((2 * (right - x0) + 1) * total / (2 * dx)) - 1).when(x0 <= right, total))
    near, far = F.when(dy > 0, -y0).otherwise(y0 - bottom), F.when(dy > 0, bottom - y0).otherwise(y0)
    in_rows = (F.when(dy != 0, F.floor((2 * near - 1) * total / (2 * F.abs(dy))) + 1).when(y0 >= 0, 0),
               F.when(dy != 0, F.floor((2 * far + 1) * total / (2 * F.abs(dy)))).when(y0 <= bottom, total))
    # A walk that never meets a column or row of the grid has a null bound and drops out.
    bounds = pts.withColumn("enter", in_columns[0]).withColumn("leave", in_columns[1]).withColumn("enter_row", in_rows[0]).withColumn(
        "leave_row", in_rows[1]).dropna()
    first = F.greatest(F.lit(0), "enter", "enter_row")
    last = F.least(total, "leave", "leave_row")
    walked = bounds.where(first <= last).select("ride_id", "x0", "y0", "dx", "dy", F.posexplode(F.sequence(first, last)).alias("step", "i"))
    east = F.when(total == 0, 0).otherwise(F.floor((F.col("i") * F.col("dx") * 2 + total) / (total * 2)))
    north_south = (F.col("i") - east) * F.signum(F.col("dy")).cast("int")
    return walked.select(
        "ride_id",
        F.col("step").cast("int").alias("step"),
        ((F.col("x0") + east) + F.lit(geo.GRID_COLUMNS) * (F.col("y0") + north_south)).cast("int").alias("cell"),
    )


# ---------------------------------------------------------------- DuckDB statements
CITY_SQL = (
    "CAST(start_lon AS DOUBLE) BETWEEN -74.05 AND -73.7 AND CAST(start_lat AS DOUBLE) BETWEEN 40.5 AND 41.0 "
    "AND CAST(end_lon AS DOUBLE) BETWEEN -74.05 AND -73.7 AND CAST(end_lat AS DOUBLE) BETWEEN 40.5 AND 41.0"
)


def _cell_sql(lon: str, lat: str) -> str:
    return (
        f"CAST(floor((74.05::DOUBLE - abs(CAST({lon} AS DOUBLE))) / 0.0014::DOUBLE) "
        f"+ 250 * floor((41.0::DOUBLE - CAST({lat} AS DOUBLE)) / 0.00125::DOUBLE) AS INTEGER)"
    )


def _km_sql(lon1: str, lat1: str, lon2: str, lat2: str) -> str:
    return (
        f"110.25::DOUBLE * sqrt(pow(CAST({lat1} AS DOUBLE) - CAST({lat2} AS DOUBLE), 2) + "
        f"pow((CAST({lon1} AS DOUBLE) - CAST({lon2} AS DOUBLE)) * cos(CAST({lat2} AS DOUBLE)), 2))"
    )


def _dir_sql(lon1: str, lat1: str, lon2: str, lat2: str) -> str:
    return (
        f"CAST(trunc(degrees(atan2(CAST({lat2} AS DOUBLE) - CAST({lat1} AS DOUBLE), "
        f"(CAST({lon2} AS DOUBLE) - CAST({lon1} AS DOUBLE)) * cos(CAST({lat1} AS DOUBLE))))) AS INTEGER) + 179"
    )


EVENT_CELL_SQL = f"CASE WHEN is_start THEN {_cell_sql('start_lon', 'start_lat')} ELSE {_cell_sql('end_lon', 'end_lat')} END"
EVENT_TIME_SQL = "CASE WHEN is_start THEN start_time ELSE end_time END"
ENDS_SQL = "(SELECT DISTINCT ON (ride_id) * FROM taxi_rides WHERE NOT is_start)"

RIDE_CLEANSING_SQL = f"SELECT * FROM taxi_rides WHERE {CITY_SQL}"

ASSIGN_GRID_CELLS_SQL = f"SELECT ride_id, is_start, {EVENT_CELL_SQL} AS cell FROM taxi_rides"

LOCATE_CELLS_SQL = f"""
SELECT cell,
       CAST(-(74.05::DOUBLE - 0.0014::DOUBLE * (cell % 250) - 0.0007::DOUBLE) AS FLOAT) AS lon,
       CAST(41.0::DOUBLE - 0.00125::DOUBLE * (cell // 250) - 0.000625::DOUBLE AS FLOAT) AS lat
FROM (SELECT DISTINCT {_cell_sql('start_lon', 'start_lat')} AS cell FROM taxi_rides
      WHERE CAST(start_lon AS DOUBLE) BETWEEN -74.05 AND -73.7 AND CAST(start_lat AS DOUBLE) BETWEEN 40.5 AND 41.0)
"""

TRIP_GEOMETRY_SQL = f"""
SELECT ride_id, km, direction, CAST(trunc(direction / 45.0) AS INTEGER) AS sector FROM (
  SELECT ride_id, {_km_sql('start_lon', 'start_lat', 'end_lon', 'end_lat')} AS km,
         {_dir_sql('start_lon', 'start_lat', 'end_lon', 'end_lat')} AS direction
  FROM {ENDS_SQL})
"""

RIDE_DURATIONS_SQL = f"SELECT ride_id, epoch_ms(end_time) - epoch_ms(start_time) AS duration_ms FROM {ENDS_SQL}"

MINUTES_SQL = "CAST(epoch_us(end_time) - epoch_us(start_time) AS DOUBLE) / 60000000.0::DOUBLE"

AVG_DURATION_BY_PASSENGERS_SQL = f"""
SELECT passenger_cnt, count(*) AS rides, avg({MINUTES_SQL}) AS avg_minutes FROM {ENDS_SQL} GROUP BY passenger_cnt
"""

TRAILING_ARRIVALS_SQL = f"""
SELECT ride_id, '50801' AS cell, end_time AS event_time,
       count(*) OVER (ORDER BY end_time RANGE BETWEEN INTERVAL 10 MINUTES PRECEDING AND CURRENT ROW) AS cnt
FROM {ENDS_SQL} WHERE {_cell_sql('end_lon', 'end_lat')} = 50801
"""

RIDES_PER_HOUR_SQL = f"""
SELECT to_timestamp(epoch_us(et) // 3600000000 * 3600) AS window_start, is_start, count(*) AS cnt
FROM (SELECT DISTINCT ON (ride_id, is_start) *, {EVENT_TIME_SQL} AS et FROM taxi_rides) GROUP BY 1, 2
"""

RIDE_COUNT_PER_DRIVER_SQL = "SELECT driver_id, count(*) AS cnt FROM taxi_rides GROUP BY driver_id"

SORT_BY_EVENT_TIME_SQL = f"""
SELECT row_number() OVER (ORDER BY et, is_start DESC, ride_id, arrived_at) AS seq, ride_id, is_start, et AS event_time
FROM (SELECT *, {EVENT_TIME_SQL} AS et FROM taxi_rides)
"""

LATEST_EVENT_PER_TAXI_SQL = f"""
SELECT taxi_id, ride_id, is_start, et AS event_time, driver_id, start_lon, start_lat, end_lon, end_lat FROM (
  SELECT *, {EVENT_TIME_SQL} AS et,
         row_number() OVER (PARTITION BY taxi_id ORDER BY {EVENT_TIME_SQL} DESC, is_start ASC, ride_id ASC) AS r
  FROM taxi_rides) WHERE r = 1
"""

LONG_RIDE_ALERTS_SQL = f"""
WITH city AS (SELECT * FROM taxi_rides WHERE {CITY_SQL})
SELECT DISTINCT s.ride_id, s.taxi_id, s.driver_id, s.start_time FROM city s
WHERE s.is_start AND NOT EXISTS (
  SELECT 1 FROM city e WHERE NOT e.is_start AND e.ride_id = s.ride_id AND e.end_time <= s.start_time + INTERVAL 2 HOURS)
"""

LONG_RIDE_ALERTS_PATTERN_SQL = """
WITH s AS (SELECT DISTINCT ride_id, start_time FROM taxi_rides WHERE is_start),
     e AS (SELECT DISTINCT ride_id, end_time FROM taxi_rides WHERE NOT is_start)
SELECT s.ride_id,
       CASE WHEN e.end_time >= s.start_time AND e.end_time <= s.start_time + INTERVAL 120 MINUTES
            THEN 'matched' ELSE 'timed_out' END AS status,
       s.start_time,
       CASE WHEN e.end_time >= s.start_time AND e.end_time <= s.start_time + INTERVAL 120 MINUTES
            THEN e.end_time END AS end_time
FROM s LEFT JOIN e USING (ride_id)
"""

FEATURES_SQL = f"""
SELECT *, {_cell_sql('end_lon', 'end_lat')} AS cell,
       CAST(trunc(({_dir_sql('end_lon', 'end_lat', 'start_lon', 'start_lat')}) / 45.0) AS INTEGER) AS sector,
       {_km_sql('start_lon', 'start_lat', 'end_lon', 'end_lat')} AS km, {MINUTES_SQL} AS minutes
"""

TRAVEL_TIME_MODEL_SQL = f"""
SELECT cell, sector, count(*) AS n,
       CASE WHEN sum(km * km) <> 0 THEN sum(km * minutes) / sum(km * km) END AS slope
FROM ({FEATURES_SQL} FROM (SELECT DISTINCT ON (ride_id) * FROM taxi_rides WHERE NOT is_start AND {CITY_SQL}))
GROUP BY cell, sector
"""

TRAVEL_TIME_PREDICTION_SQL = f"""
WITH f AS ({FEATURES_SQL}, {EVENT_TIME_SQL} AS et
           FROM (SELECT DISTINCT ON (ride_id, is_start) * FROM taxi_rides WHERE {CITY_SQL})),
s AS (SELECT * FROM f WHERE is_start), e AS (SELECT * FROM f WHERE NOT is_start),
m AS (SELECT s.ride_id, s.km, count(e.ride_id) AS n, sum(e.km * e.km) AS sxx, sum(e.km * e.minutes) AS sxy
      FROM s LEFT JOIN e ON e.cell = s.cell AND e.sector = s.sector AND e.et <= s.et
      GROUP BY s.ride_id, s.km)
SELECT ride_id, CASE WHEN n >= 2 AND sxx <> 0 THEN CAST(trunc(km * sxy / sxx) AS INTEGER) ELSE -1 END AS minutes FROM m
"""
