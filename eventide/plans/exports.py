"""Ingest and export jobs around the delimited mail records and the ride topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventide.functions.text import shortest_text
from eventide.plans.rides import cleanse_rides
from eventide.sinks.files import publish_lines
from eventide.sources import delimited, mbox
from eventide.sources.tables import read_table

EDGE_SCHEMA = T.StructType([
    T.StructField("src", T.StringType()),
    T.StructField("dst", T.StringType()),
    T.StructField("weight", T.DoubleType()),
])
CAB_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in (
    "cab_id", "plate", "cab_type", "driver", "ongoing", "pickup", "destination", "passengers")])


def ingest_mbox(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mails extracted from raw mailbox archive pieces, six fields each, incomplete mails dropped."""
    return mbox.mails_from_archive(read_table(spark, data_dir, "mail_archive"))


def write_mail_records(mails: DataFrame, path: str, rejects_path: str | None = None) -> None:
    """Write mail records with ``#|#`` between fields and ``##//##`` after each record."""
    rendered = delimited.render_records(mails, mbox.MAIL_COLUMNS, mbox.FIELD_SEP, mbox.RECORD_SEP)
    delimited.write_records(rendered, path, mbox.RECORD_SEP, rejects_path)


def read_mail_records(spark: SparkSession, path: str, mask=None) -> DataFrame:
    """Read mail records back; ``mask`` (six booleans) selects columns.

    The body is the free-text field: a field separator inside it is kept.
    """
    return delimited.read_records(
        spark, path, mbox.MAIL_COLUMNS, mbox.FIELD_SEP, mbox.RECORD_SEP, mask, free_field="body"
    )


def export_delimited(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mail records as delimited record texts; rows holding a separator are refused."""
    mails = read_table(spark, data_dir, "mail_records")
    rendered = delimited.render_records(mails, mbox.MAIL_COLUMNS, mbox.FIELD_SEP, mbox.RECORD_SEP)
    return rendered.filter(~F.col("refused")).select("message_id", "record")


def ride_line(rides: DataFrame) -> DataFrame:
    """Ride events as 11-field lines in the layout the ride reader expects (END lines put the end time first)."""
    fmt = "yyyy-MM-dd HH:mm:ss"
    start = F.date_format("start_time", fmt)
    end = F.date_format("end_time", fmt)
    value = F.concat_ws(
        ",",
        F.col("ride_id").cast("string"),
        F.when(F.col("is_start"), "START").otherwise("END"),
        F.when(F.col("is_start"), start).otherwise(end),
        F.when(F.col("is_start"), end).otherwise(start),
        shortest_text("start_lon", "float"), shortest_text("start_lat", "float"),
        shortest_text("end_lon", "float"), shortest_text("end_lat", "float"),
        F.coalesce(F.col("passenger_cnt").cast("string"), F.lit("")),
        F.col("taxi_id").cast("string"), F.col("driver_id").cast("string"),
    )
    return rides.select("ride_id", "is_start", value.alias("value"), "arrived_at")


def export_rides_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleansed rides as ride-topic messages in the reader's layout."""
    return ride_line(cleanse_rides(read_table(spark, data_dir, "taxi_rides"))).select("ride_id", "is_start", "value")


def publish_rides(lines: DataFrame, target: str, kafka_options: dict[str, str] | None = None) -> None:
    """Publish ride lines in landing order keyed by ride id (Kafka needs the connector on the classpath)."""
    publish_lines(lines, target, "ride_id", ["arrived_at", "ride_id", "is_start"], kafka_options)


# ---------------------------------------------------------------- DuckDB statements
EXPORT_DELIMITED_SQL = """
SELECT message_id, concat_ws('#|#', message_id, ts, sender, subject, body, reply_to) || '##//##' AS record
FROM mail_records
WHERE NOT (contains(message_id, '#|#') OR contains(ts, '#|#') OR contains(sender, '#|#') OR contains(subject, '#|#')
        OR contains(body, '#|#') OR contains(reply_to, '#|#') OR contains(message_id, '##//##') OR contains(ts, '##//##')
        OR contains(sender, '##//##') OR contains(subject, '##//##') OR contains(body, '##//##')
        OR contains(reply_to, '##//##'))
"""
