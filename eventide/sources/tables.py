"""Access to the landed Parquet tables of the mobility and community feed."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from eventide.session import ensure_utc

TABLES = (
    "taxi_rides",
    "taxi_fares",
    "car_events",
    "sensor_readings",
    "sensor_switches",
    "trades",
    "customer_versions",
    "mail_records",
    "mail_archive",
    "topic_messages",
    "cab_trips",
    "link_weights",
    "customer",
    "nation",
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one landed table; Catalyst prunes columns and pushes filters into the scan.

    The session is pinned to UTC first, the clock of every time in the feed.
    """
    ensure_utc(spark)
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def stored_table(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at ``path``, or None if nothing was written there yet."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as missing:
        if missing.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise
