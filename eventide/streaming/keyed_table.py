"""A table with one row per key that a stream keeps up to date.

Keys are dealt over buckets by hash, and a batch rewrites only the buckets it touches. Each bucket has two
sides: a batch writes the side that is not in use, with a higher version, and readers take the side with the
highest one. So a job that dies while it writes never spoils the rows in use, and a batch that is run again
ends in the same table, since of all rows seen for a key the greatest stays.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventide.operators.dedupe import first_per_key
from eventide.sources.tables import stored_table

BUCKETS = 64


def _sides(stored: DataFrame) -> DataFrame:
    """The side in use of each bucket, from the version column alone."""
    newest = F.max(F.struct("version", "side"))
    return stored.groupBy("bucket").agg(newest.alias("newest")).select("bucket", "newest.side", "newest.version")


def read_keyed_table(spark: SparkSession, path: str) -> DataFrame | None:
    """The rows in use, or None if nothing was written yet."""
    stored = stored_table(spark, path)
    if stored is None:
        return None
    return stored.join(_sides(stored), ["bucket", "side", "version"]).drop("bucket", "side", "version")


def upsert(batch: DataFrame, path: str, keys: Sequence[str], order: Sequence[Column], buckets: int = BUCKETS) -> None:
    """Put rows into the table at ``path``; the row with the greatest ``order`` stays for each key.

    ``buckets`` must stay the same for a table: choose it so that one bucket suits one task. Repeated rows change
    nothing, and neither does the order in which rows come. The table's folder belongs to this function.
    """
    spark = batch.sparkSession
    bucket = F.pmod(F.xxhash64(*keys), F.lit(buckets)).cast("int")
    rows = first_per_key(batch, keys, order, batch.columns, largest=True).select(*batch.columns).withColumn("bucket", bucket)
    stored, used = stored_table(spark, path), {}
    # At most as many rows as the table has buckets come to the driver here.
    touched = [r[0] for r in rows.select("bucket").distinct().collect()]
    if stored is not None:
        old = stored.where(F.col("bucket").isin(touched))
        used = {r["bucket"]: (r["side"], r["version"]) for r in _sides(old).collect()}
        in_use = (F.col("bucket") * 2 + F.col("side")).isin([b * 2 + side for b, (side, _) in used.items()])
        both = old.where(in_use).select(*rows.columns).unionByName(rows)
        rows = first_per_key(both, [*keys, "bucket"], order, rows.columns, largest=True)
    if not touched:
        return
    target = F.create_map(*[F.lit(x) for b in touched for x in (b, 1 - used.get(b, (1, 0))[0])])
    version = F.create_map(*[F.lit(x) for b in touched for x in (b, used.get(b, (1, 0))[1] + 1)])
    placed = rows.select(*batch.columns, version[F.col("bucket")].cast("long").alias("version"), "bucket", target[F.col("bucket")].alias("side"))
    placed.repartition("bucket").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("bucket", "side").parquet(path)


def keep_newest(rows: DataFrame, path: str, checkpoint_path: str, keys: Sequence[str], order: Sequence[Column],
                buckets: int = BUCKETS, available_now: bool = True) -> StreamingQuery:
    """Keep the table at ``path`` current with a stream: each micro-batch is an :func:`upsert`."""
    writer = rows.writeStream.foreachBatch(lambda batch, _: upsert(batch, path, keys, order, buckets)).option(
        "checkpointLocation", checkpoint_path)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="5 seconds")
    return writer.start()
