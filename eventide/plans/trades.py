"""Trade enrichment with slowly changing customer data: as-of, latest-value, blocking and changelogs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.operators.joins import asof_lookup
from eventide.operators.scan import spread
from eventide.operators.sequence import changelog_counts
from eventide.sources.tables import read_table



def trades_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trades, one per trade id (rows sharing a trade id are copies)."""
    return read_table(spark, data_dir, "trades").dropDuplicates(["trade_id"])


def versions_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer versions with exact repeats counted once."""
    return read_table(spark, data_dir, "customer_versions").distinct()


def _bucket():
    return spread("__asof_k")


def enrich_asof(trades: DataFrame, versions: DataFrame) -> DataFrame:
    """Each trade with the customer version valid at its event time (greatest version time at or before it).

    Versions sharing a time are ranked by latest arrival, then greatest info.
    The lookup is a running maximum over trades and versions merged in time
    order per customer, spread over time buckets.
    """
    found = asof_lookup(
        trades.select("trade_id", "ts", "customer_id", "info"),
        versions,
        ["customer_id"],
        F.unix_micros(F.col("ts")),
        F.unix_micros(F.col("ts")),
        F.struct(F.col("ts").alias("vts"), F.col("arrived_at").alias("varr"), F.col("info").alias("vinfo")),
        "__v",
        _bucket(),
    )
    return found.select(
        "trade_id", "ts", "customer_id", "info",
        F.col("__v.vts").alias("version_ts"), F.col("__v.vinfo").alias("customer_info"),
    )


def asof_join_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each trade with the customer version valid at the trade's event time."""
    return enrich_asof(trades_of(spark, data_dir), versions_of(spark, data_dir))


def enrich_latest_arrived(trades: DataFrame, versions: DataFrame) -> DataFrame:
    """Each trade with the version of its customer that arrived last strictly before the trade did."""
    found = asof_lookup(
        trades.select("trade_id", "customer_id", "arrived_at"),
        versions,
        ["customer_id"],
        F.unix_micros(F.col("arrived_at")),
        F.unix_micros(F.col("arrived_at")),
        F.struct(F.col("arrived_at").alias("varr"), F.col("ts").alias("vts"), F.col("info").alias("vinfo")),
        "__v",
        _bucket(),
        strict=True,
    )
    return found.select(
        "trade_id", "customer_id", F.col("__v.vts").alias("version_ts"), F.col("__v.vinfo").alias("customer_info")
    )


def latest_value_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each trade, on arrival, to the customer version that had arrived last before it."""
    return enrich_latest_arrived(trades_of(spark, data_dir), versions_of(spark, data_dir))


def suppress(trades: DataFrame, control: DataFrame, key: str = "customer_id", order: str = "arrived_at") -> DataFrame:
    """Trades whose key had not appeared on the control stream before them; blocks are permanent.

    The control side is reduced to its first appearance per key (a partial
    aggregation) before the join.
    """
    first_block = control.groupBy(key).agg(F.min(order).alias("__blocked_from"))
    joined = trades.join(first_block, key, "left")
    return joined.filter(F.col("__blocked_from").isNull() | (F.col("__blocked_from") >= F.col(order))).drop(
        "__blocked_from"
    )


def suppress_blocked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pass trades unless their customer has already appeared on the blocking stream (bronze tier versions)."""
    control = read_table(spark, data_dir, "customer_versions").filter(F.col("info").contains("tier=bronze"))
    return suppress(trades_of(spark, data_dir), control).select("trade_id", "customer_id", "info")


def count_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Continuous trade count per customer as a changelog of retractions and additions."""
    return changelog_counts(
        trades_of(spark, data_dir), "customer_id", [F.col("arrived_at"), F.col("trade_id")], "arrived_at", "trade_id"
    )


def label_parity(df: DataFrame, col: str = "trade_id") -> DataFrame:
    return df.select(col, F.when(F.col(col) % 2 == 0, "even").otherwise("odd").alias("label"))


def route_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label trades even or odd by id."""
    return label_parity(read_table(spark, data_dir, "trades"))


def write_routes(labelled: DataFrame, path: str) -> None:
    """Write each label to its own folder (``label=even``, ``label=odd``)."""
    labelled.write.mode("errorifexists").partitionBy("label").parquet(path)


def asof_revisions(trades: DataFrame, versions: DataFrame) -> DataFrame:
    """A provisional as-of match per trade at its arrival, then a correction per better version arriving later.

    Revision 0 is the best version (greatest time at or before the trade)
    among those that arrived before the trade, possibly none. Each version
    arriving afterwards that beats the best so far yields revision 1, 2, ...
    stamped with that version's arrival. A customer's versions are few, so
    each trade meets only its own customer's versions.
    """
    t = trades.select("trade_id", "customer_id", F.col("ts").alias("t_ts"), F.col("arrived_at").alias("t_arr"))
    v = versions.select("customer_id", F.col("ts").alias("v_ts"), F.col("arrived_at").alias("v_arr"),
                        F.col("info").alias("v_info"))
    pairs = t.join(v, "customer_id").filter(F.col("v_ts") <= F.col("t_ts"))
    rank = F.struct(F.col("v_ts"), F.col("v_arr"), F.col("v_info"))
    early = pairs.filter(F.col("v_arr") < F.col("t_arr")).groupBy("trade_id").agg(F.max(rank).alias("best"))
    provisional = t.join(early, "trade_id", "left").select(
        "trade_id", "customer_id", F.lit(0).alias("revision"), F.col("best.v_ts").alias("version_ts"),
        F.col("best.v_info").alias("customer_info"), F.col("t_arr").alias("emitted_at"),
        F.col("best").alias("__best0"),
    )
    late = pairs.filter(F.col("v_arr") >= F.col("t_arr")).join(
        provisional.select("trade_id", "__best0"), "trade_id"
    )
    w = Window.partitionBy("trade_id").orderBy("v_arr", "v_ts", "v_info").rowsBetween(Window.unboundedPreceding, -1)
    late = late.withColumn("__prior", F.max(rank).over(w))
    better = late.filter(
        (F.col("__best0").isNull() | (rank > F.col("__best0"))) & (F.col("__prior").isNull() | (rank > F.col("__prior")))
    )
    w2 = Window.partitionBy("trade_id").orderBy("v_arr", "v_ts", "v_info")
    corrections = better.select(
        "trade_id", "customer_id", F.row_number().over(w2).alias("revision"), F.col("v_ts").alias("version_ts"),
        F.col("v_info").alias("customer_info"), F.col("v_arr").alias("emitted_at"),
    )
    return provisional.drop("__best0").unionByName(corrections)


def asof_join_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Provisional as-of matches per trade and corrections as better customer versions arrive."""
    return asof_revisions(trades_of(spark, data_dir), versions_of(spark, data_dir))


# ---------------------------------------------------------------- DuckDB statements
_TRADES_SQL = "(SELECT DISTINCT ON (trade_id) * FROM trades)"
_VERSIONS_SQL = "(SELECT DISTINCT * FROM customer_versions)"

ASOF_JOIN_TRADES_SQL = f"""
SELECT trade_id, ts, customer_id, info, version_ts, customer_info FROM (
  SELECT t.trade_id, t.ts, t.customer_id, t.info, v.ts AS version_ts, v.info AS customer_info,
         row_number() OVER (PARTITION BY t.trade_id ORDER BY v.ts DESC NULLS LAST, v.arrived_at DESC, v.info DESC) AS r
  FROM {_TRADES_SQL} t LEFT JOIN {_VERSIONS_SQL} v ON v.customer_id = t.customer_id AND v.ts <= t.ts)
WHERE r = 1
"""

LATEST_VALUE_JOIN_SQL = f"""
SELECT trade_id, customer_id, version_ts, customer_info FROM (
  SELECT t.trade_id, t.customer_id, v.ts AS version_ts, v.info AS customer_info,
         row_number() OVER (PARTITION BY t.trade_id ORDER BY v.arrived_at DESC NULLS LAST, v.ts DESC, v.info DESC) AS r
  FROM {_TRADES_SQL} t LEFT JOIN {_VERSIONS_SQL} v ON v.customer_id = t.customer_id AND v.arrived_at < t.arrived_at)
WHERE r = 1
"""

SUPPRESS_BLOCKED_SQL = f"""
SELECT trade_id, customer_id, info FROM {_TRADES_SQL} t
WHERE NOT EXISTS (SELECT 1 FROM customer_versions c WHERE c.customer_id = t.customer_id
                  AND c.info LIKE '%tier=bronze%' AND c.arrived_at < t.arrived_at)
"""

COUNT_CHANGELOG_SQL = f"""
WITH k AS (SELECT trade_id, customer_id,
                  row_number() OVER (PARTITION BY customer_id ORDER BY arrived_at, trade_id) AS k FROM {_TRADES_SQL})
SELECT trade_id, true AS is_add, customer_id, k AS cnt FROM k
UNION ALL
SELECT trade_id, false, customer_id, k - 1 FROM k WHERE k > 1
"""

ROUTE_ROWS_SQL = "SELECT trade_id, CASE WHEN trade_id % 2 = 0 THEN 'even' ELSE 'odd' END AS label FROM trades"
