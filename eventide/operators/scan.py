"""Skew-safe running aggregates.

A running aggregate per key (``count().over(partitionBy(key).orderBy(t))``)
puts every row of a key into one task. One taxi, customer or sensor may hold
a large share of all rows, so this module splits each key's ordered sequence
into buckets that follow the order (usually slices of event time):

1. inside each ``(key, bucket)`` the running aggregate is a window over that
   slice only;
2. a small table of per-``(key, bucket)`` totals gets its own running
   aggregate over earlier buckets (one row per bucket, so it stays small);
3. the two are joined back on ``(key, bucket)`` and combined.

Only associative aggregates qualify: ``sum``, ``count``, ``max`` and ``min``
(``max``/``min`` of a struct give "latest value" lookups such as as-of joins).
The totals side is small, so adaptive execution broadcasts it when its
measured size allows and shuffles it otherwise.

Bucket widths adapt per key (:func:`spread`): a first aggregation counts each
key's rows and value range, then a key gets ``ceil(rows / target_rows)``
equal-width buckets over its range. A sparse key is a single bucket (one
totals row), a hot key is cut into as many buckets as its size needs.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_BUCKET = "__scan_bucket"

# Rows a key may put into one bucket before its range is cut further.
TARGET_ROWS = 1_000_000


@dataclass(frozen=True)
class Spread:
    """Adaptive buckets over ``value`` (integral, never decreasing along the scan order).

    ``max_keys`` states a known bound on the number of distinct keys (such as
    the cells of a fixed grid); within the broadcast limit the per-key
    statistics are then broadcast without counting them first.
    """

    value: Column
    target_rows: int = TARGET_ROWS
    max_keys: int | None = None


def spread(value: Column | str, target_rows: int = TARGET_ROWS, max_keys: int | None = None) -> Spread:
    """Buckets of at most about ``target_rows`` rows per key over an integral order value (e.g. epoch micros)."""
    col = F.col(value) if isinstance(value, str) else value
    return Spread(col.cast("long"), target_rows, max_keys)


def spread_time(ts: Column | str, target_rows: int = TARGET_ROWS) -> Spread:
    """Adaptive buckets over a timestamp column."""
    col = F.col(ts) if isinstance(ts, str) else ts
    return Spread(F.unix_micros(col), target_rows)


def _join_on(left: DataFrame, right: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Inner equi-join on ``cols`` that also pairs null keys, keeping one copy of each key column."""
    renamed = right.select(*[F.col(c).alias(f"__r_{c}") if c in cols else F.col(c) for c in right.columns])
    cond = None
    for c in cols:
        part = F.col(c).eqNullSafe(F.col(f"__r_{c}"))
        cond = part if cond is None else cond & part
    return left.join(renamed, cond, "inner").drop(*[f"__r_{c}" for c in cols])


# Per-key statistics up to this many rows are broadcast to the scan; beyond it they are joined by key.
BROADCAST_KEY_ROWS = 500_000


def add_bucket(df: DataFrame, keys: Sequence[str], spec: Spread, name: str = "__scan_in") -> DataFrame:
    """Add the adaptive bucket column ``name`` (see :class:`Spread`) so several scans can share it.

    The per-key statistics are one row per key. Without keys they are a single
    row; with a stated key bound they are broadcast directly; otherwise their
    row count is checked: within ``BROADCAST_KEY_ROWS`` they are broadcast, so
    the data is not shuffled for this step, and beyond it they are joined by key.
    """
    staged = df.withColumn("__scan_val", spec.value)
    stats = staged.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("__scan_n"),
        F.min("__scan_val").alias("__scan_lo"),
        F.max("__scan_val").alias("__scan_hi"),
    )
    pieces = F.ceil(F.col("__scan_n") / F.lit(spec.target_rows)).cast("long")
    stats = stats.select(
        *keys, "__scan_lo",
        (F.floor((F.col("__scan_hi") - F.col("__scan_lo")) / pieces) + 1).cast("long").alias("__scan_width"),
    )
    if not keys:
        side = F.broadcast(stats)  # a single row
    elif spec.max_keys is not None and spec.max_keys <= BROADCAST_KEY_ROWS:
        side = F.broadcast(stats)  # bounded by the stated key count
    else:
        stats = stats.persist()
        side = F.broadcast(stats) if stats.count() <= BROADCAST_KEY_ROWS else stats
    joined = staged.crossJoin(side) if not keys else _join_on(staged, side, keys)
    bucket = F.floor((F.col("__scan_val") - F.col("__scan_lo")) / F.col("__scan_width")).cast("long")
    return joined.withColumn(name, bucket).drop("__scan_val", "__scan_lo", "__scan_width")


_WITHIN = {
    "sum": F.sum,
    "count": F.count,
    "max": F.max,
    "min": F.min,
}
# How per-bucket partial results combine across buckets.
_ACROSS = {
    "sum": F.sum,
    "count": F.sum,
    "max": F.max,
    "min": F.min,
}


def _combine(kind: str, prev: Column, within: Column) -> Column:
    if kind in ("sum", "count"):
        if kind == "count":
            return F.coalesce(prev, F.lit(0)) + F.coalesce(within, F.lit(0))
        return F.when(prev.isNull(), within).when(within.isNull(), prev).otherwise(prev + within)
    if kind == "max":
        return F.when(prev.isNull(), within).when(within.isNull(), prev).otherwise(F.greatest(prev, within))
    return F.when(prev.isNull(), within).when(within.isNull(), prev).otherwise(F.least(prev, within))


def time_bucket(ts: Column | str, seconds: int) -> Column:
    """Bucket number of a timestamp: whole ``seconds``-long slices since the epoch."""
    col = F.col(ts) if isinstance(ts, str) else ts
    return F.floor(F.unix_micros(col) / F.lit(seconds * 1_000_000)).cast("long")


def prefix_scan(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    bucket: Column | Spread,
    aggs: dict[str, tuple[str, Column]],
    frame: str = "rows",
    include_current: bool = True,
    reverse: bool = False,
) -> DataFrame:
    """Add running aggregates per key, computed bucket by bucket.

    ``order`` lists ascending sort expressions; ``bucket`` (a fixed bucket
    expression, or a :class:`Spread` for adaptive widths) must never decrease
    along that order. ``aggs`` maps output names to ``(kind, value)`` with kind
    one of ``sum``, ``count``, ``max``, ``min``.

    ``frame="rows"`` aggregates the rows up to the current one in sort order
    (the current one excluded with ``include_current=False``). ``frame="range"``
    needs a single integral ``order`` expression and aggregates rows whose order
    value is at most (or, excluding, strictly below) the current one, so peers
    are included or excluded together. ``reverse=True`` aggregates the current
    and following rows instead (suffix scan).
    """
    if frame not in ("rows", "range"):
        raise ValueError("frame must be 'rows' or 'range'")
    if frame == "range" and len(order) != 1:
        raise ValueError("a range frame needs exactly one integral order expression")
    for kind, _ in aggs.values():
        if kind not in _WITHIN:
            raise ValueError(f"unsupported running aggregate {kind!r}")

    if isinstance(bucket, Spread):
        df = add_bucket(df, keys, bucket)
        bucket = F.col("__scan_in")
    sort_cols = [o.desc() if reverse else o.asc() for o in order]
    bucket_col = -bucket if reverse else bucket
    if frame == "range" and reverse:
        sort_cols = [(-order[0]).asc()]

    names = list(aggs)
    values = {name: F.col(f"__scan_v{i}") for i, name in enumerate(names)}
    staged = df.withColumn(_BUCKET, bucket_col)
    for i, name in enumerate(names):
        staged = staged.withColumn(f"__scan_v{i}", aggs[name][1])

    upper = 0 if include_current else -1
    w_in = Window.partitionBy(*keys, _BUCKET).orderBy(*sort_cols)
    w_in = (
        w_in.rowsBetween(Window.unboundedPreceding, upper)
        if frame == "rows"
        else w_in.rangeBetween(Window.unboundedPreceding, upper)
    )
    for i, name in enumerate(names):
        kind = aggs[name][0]
        staged = staged.withColumn(f"__scan_w{i}", _WITHIN[kind](values[name]).over(w_in))

    totals = staged.groupBy(*keys, _BUCKET).agg(
        *[_WITHIN[aggs[name][0]](values[name]).alias(f"__scan_t{i}") for i, name in enumerate(names)]
    )
    w_b = Window.partitionBy(*keys).orderBy(F.col(_BUCKET).asc()).rowsBetween(Window.unboundedPreceding, -1)
    prev = totals.select(
        *keys,
        _BUCKET,
        *[_ACROSS[aggs[name][0]](F.col(f"__scan_t{i}")).over(w_b).alias(f"__scan_p{i}") for i, name in enumerate(names)],
    )
    joined = _join_on(staged, prev, [*keys, _BUCKET])
    out = joined
    for i, name in enumerate(names):
        kind = aggs[name][0]
        out = out.withColumn(name, _combine(kind, F.col(f"__scan_p{i}"), F.col(f"__scan_w{i}")))
    drop = [_BUCKET, "__scan_in"] + [c for c in out.columns if c.startswith("__scan_v") or c.startswith("__scan_w")
                                      or c.startswith("__scan_t") or c.startswith("__scan_p")]
    return out.drop(*drop)
