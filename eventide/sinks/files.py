"""Writers for outputs whose consumers are an index, a time-series store or a topic.

Without a connector on the classpath, each writer produces files a bulk
loader can replay: records are keyed or batched so that re-running a failed
write overwrites instead of duplicating.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def write_bulk_documents(docs: DataFrame, path: str, id_col: str, batch_rows: int = 1000) -> None:
    """Bulk-index files: per document an action line naming its id and a source line with the other fields.

    Files hold at most ``batch_rows`` documents; the stable id makes a replayed batch an overwrite.
    """
    fields = [c for c in docs.columns if c != id_col]
    action = F.to_json(F.struct(F.struct(F.col(id_col).alias("_id")).alias("index")))
    source = F.to_json(F.struct(*fields))
    (
        docs.select(F.concat_ws("\n", action, source).alias("value"))
        .write.mode("errorifexists")
        .option("maxRecordsPerFile", batch_rows)
        .text(path)
    )


def write_points(points: DataFrame, target: str, column: str = "point", batch_points: int = 2000) -> None:
    """Append line-protocol points to the configured target folder in batches of at most ``batch_points``."""
    points.select(column).write.mode("append").option("maxRecordsPerFile", batch_points).text(target)


def publish_lines(lines: DataFrame, target: str, key: str, order: list[str],
                  kafka_options: dict[str, str] | None = None) -> None:
    """Publish ``value`` lines keyed by ``key`` in ``order``: to Kafka when options are given, else as text files."""
    ordered = lines.orderBy(*order)
    if kafka_options:
        (ordered.select(F.col(key).cast("string").alias("key"), "value")
         .write.format("kafka").options(**kafka_options).save())
    else:
        ordered.select("value").write.mode("errorifexists").text(target)
