"""Event-time windows beyond Spark's built-in ``window`` and ``session_window``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.operators.scan import TARGET_ROWS, prefix_scan, spread


def tumbling(ts: str, size: str) -> Column:
    """Epoch-aligned tumbling window struct ``<start, end>`` of ``size``."""
    return F.window(F.col(ts), size)


def trailing_count(
    df: DataFrame,
    keys: Sequence[str],
    ts: str,
    span_seconds: int,
    id_col: str,
    out: str = "cnt",
    target_rows: int = TARGET_ROWS,
) -> DataFrame:
    """For each row, the number of rows of its key with time in ``[t - span, t]`` (peers included).

    Computed as ``C(t) - C(t - span)⁻`` where ``C`` counts rows at or before a
    time, using the bucketed prefix scan over the rows plus one probe row per
    input row at ``t - span``. No key's rows ever sit in a single task.
    ``id_col`` must identify rows uniquely.
    """
    rid = id_col
    base = df
    t_us = F.unix_micros(F.col(ts))
    rows = base.select(*keys, rid, (t_us * 2 + 1).alias("__k"), F.lit(1).alias("__w"), F.lit(True).alias("__is_row"))
    probes = base.select(
        *keys, rid, ((t_us - F.lit(span_seconds * 1_000_000)) * 2).alias("__k"), F.lit(0).alias("__w"),
        F.lit(False).alias("__is_row"),
    )
    both = rows.unionByName(probes)
    scanned = prefix_scan(
        both,
        keys,
        [F.col("__k")],
        spread("__k", target_rows),
        {"__c": ("sum", F.col("__w"))},
        frame="range",
    )
    upto = scanned.filter("__is_row").select(rid, F.col("__c").alias("__upto"))
    before = scanned.filter(~F.col("__is_row")).select(rid, F.coalesce(F.col("__c"), F.lit(0)).alias("__before"))
    return (
        base.join(upto, rid).join(before, rid)
        .withColumn(out, (F.col("__upto") - F.col("__before")).cast("long"))
        .drop("__upto", "__before")
    )


def cumulative_ticks(
    df: DataFrame,
    keys: Sequence[str],
    ts: str,
    size_seconds: int,
    tick_seconds: int = 1,
) -> DataFrame:
    """Early results of a tumbling count: one row per non-empty tick of each window.

    ``cnt`` is the window's cumulative count up to the end of that tick;
    the last tick of a window carries its final count. Rows are first counted
    per tick (a partial aggregation), then summed over the ticks of the window,
    whose number is bounded by ``size / tick``.
    """
    from pyspark.sql import Window

    win = F.window(F.col(ts), f"{size_seconds} seconds")
    tick_end = F.timestamp_micros(
        (F.floor(F.unix_micros(F.col(ts)) / F.lit(tick_seconds * 1_000_000)) + 1) * F.lit(tick_seconds * 1_000_000)
    )
    per_tick = df.groupBy(*keys, win.alias("w"), tick_end.alias("eval_time")).agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy(*keys, "w").orderBy("eval_time").rowsBetween(Window.unboundedPreceding, 0)
    return per_tick.select(
        *keys,
        F.col("w.end").alias("window_end"),
        "eval_time",
        F.sum("n").over(w).cast("long").alias("cnt"),
    )
