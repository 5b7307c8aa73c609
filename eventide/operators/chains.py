"""Greedy chains ("arm, then re-arm only after the timer has fired") without a per-key fold.

Given candidate rows per group (for example the rises of one sensor between
two falls), a timer armed at a candidate's time fires ``hold`` later and the
next arming is the first candidate strictly after that. The chain is
head -> next(head) -> next(next(head)) -> ..., where ``next`` is found with an
as-of lookup. Chain membership is computed by pointer doubling: jump tables
``J_{k+1} = J_k o J_k`` and a marked set that grows by ``J_k`` of itself, so
``log2(chain length)`` rounds of equi-joins replace a sequential scan, and no
group ever has to sit in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.operators.scan import TARGET_ROWS, prefix_scan, spread
from eventide.session import ensure_context_checkpoint


def next_after(
    df: DataFrame, keys: Sequence[str], ts: str, hold_us: int, target_rows: int = TARGET_ROWS
) -> DataFrame:
    """Adds ``next_us``: time of the first row of the same key strictly after ``ts + hold``."""
    t = F.unix_micros(F.col(ts))
    rows = df.select(*keys, (t * 2).alias("__k"), t.alias("__t"), F.lit(True).alias("__row"))
    probes = df.select(*keys, ((t + F.lit(hold_us)) * 2 + 1).alias("__k"), t.alias("__t"), F.lit(False).alias("__row"))
    scanned = prefix_scan(
        rows.unionByName(probes), list(keys), [F.col("__k")],
        spread("__k", target_rows),
        {"next_us": ("min", F.when(F.col("__row"), F.col("__t")))}, frame="range", reverse=True,
    )
    found = scanned.filter(~F.col("__row")).select(
        *[F.col(k).alias(f"__f_{k}") for k in keys], F.col("__t").alias("__src"), "next_us"
    )
    cond = F.unix_micros(F.col(ts)) == F.col("__src")
    for k in keys:
        cond = cond & F.col(k).eqNullSafe(F.col(f"__f_{k}"))
    return df.join(found, cond, "left").drop("__src", *[f"__f_{k}" for k in keys])


def greedy_chain(df: DataFrame, keys: Sequence[str], ts: str, hold_us: int) -> DataFrame:
    """Rows of ``df`` on each key's chain: the first row, then repeatedly the first row after ``t + hold``.

    ``df`` must hold one row per ``(keys, ts)``. Every round's tables are
    written as reliable checkpoints in the session's checkpoint folder, so
    the plans stay small and a lost executor only repeats one round.
    """
    ensure_context_checkpoint(df.sparkSession)
    node = F.unix_micros(F.col(ts))
    df = df.checkpoint(eager=True)
    jumps = next_after(df, keys, ts, hold_us).select(*keys, node.alias("src"), F.col("next_us").alias("dst"))
    jumps = jumps.checkpoint(eager=True)
    marked = df.groupBy(*keys).agg(F.min(node).alias("src")).checkpoint(eager=True)
    longest = df.groupBy(*keys).count().agg(F.max("count")).first()[0] or 0
    rounds = 0
    while (1 << rounds) < longest:
        step = marked.join(jumps, [*keys, "src"]).filter(F.col("dst").isNotNull()).select(*keys, F.col("dst").alias("src"))
        marked = marked.unionByName(step).distinct().checkpoint(eager=True)
        jumps = (
            jumps.alias("a")
            .join(jumps.alias("b"), [*[F.col(f"a.{k}") == F.col(f"b.{k}") for k in keys], F.col("a.dst") == F.col("b.src")], "left")
            .select(*[F.col(f"a.{k}") for k in keys], F.col("a.src").alias("src"), F.col("b.dst").alias("dst"))
            .checkpoint(eager=True)
        )
        rounds += 1
    chosen = marked.select(*[F.col(k).alias(f"__c_{k}") for k in keys], F.col("src").alias("__chosen"))
    cond = node == F.col("__chosen")
    for k in keys:
        cond = cond & F.col(k).eqNullSafe(F.col(f"__c_{k}"))
    return df.join(chosen, cond, "left_semi")
