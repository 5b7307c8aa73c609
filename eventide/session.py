"""Session settings the library relies on, and access to the shared checkpoint folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job assumes: one UTC clock, adaptive execution (runtime
# coalescing, skew-join splitting and size-checked broadcast conversion) and
# Arrow for the few pandas-backed steps.
SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def build_session(
    master: str | None = None,
    app_name: str = "eventide",
    shuffle_partitions: int | None = None,
    checkpoint_dir: str | None = None,
    extra: dict[str, str] | None = None,
) -> SparkSession:
    """Create or fetch a session with the library defaults.

    On a cluster leave ``master`` and ``checkpoint_dir`` unset: the cluster
    supplies both. ``checkpoint_dir`` is only applied when the session has no
    ``spark.checkpoint.dir`` of its own (local runs and tests).
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in SESSION_DEFAULTS.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    if checkpoint_dir and not checkpoint_root(spark, required=False):
        spark.conf.set("spark.checkpoint.dir", checkpoint_dir)
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark


def ensure_utc(spark: SparkSession) -> None:
    """Run the session on the UTC clock the feed's times are written in.

    Parsing and formatting of time text (ride lines, mail stamps, month names)
    follow the session time zone, so jobs pin it to UTC.
    """
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def checkpoint_root(spark: SparkSession, required: bool = True) -> str | None:
    """The shared folder named by ``spark.checkpoint.dir`` (or the context's checkpoint dir).

    When neither is set and the session runs in local mode, the machine's own
    disk is the only storage there is, so a fresh folder is created and
    recorded as the session's checkpoint folder. On a cluster an unset folder
    is an error: lineage can only be cut in storage every executor reaches.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root and required:
        if spark.sparkContext.master.startswith("local"):
            root = tempfile.mkdtemp(prefix="eventide-checkpoints-")
            spark.conf.set("spark.checkpoint.dir", root)
        else:
            raise RuntimeError(
                "spark.checkpoint.dir is not set; jobs that cut lineage or write "
                "intermediate tables need a shared folder"
            )
    return root


def ensure_context_checkpoint(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint()`` usable, pointing it at the shared folder."""
    root = checkpoint_root(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root


def scratch_path(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder name under the shared checkpoint folder for one run's outputs."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/{label}-{uuid.uuid4().hex[:12]}"


def written(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` as Parquet below ``spark.checkpoint.dir`` and read it back.

    Cuts the lineage, survives lost executors, and tells the planner the table's
    true size, from which it decides whether a join may broadcast it. The job's
    shuffle files go as soon as the table is there, since nothing reads them again.
    """
    spark = df.sparkSession
    path = scratch_path(spark, label)
    before = spark.conf.get(SHUFFLE_CLEANUP)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before)
    return spark.read.schema(df.schema).parquet(path)
