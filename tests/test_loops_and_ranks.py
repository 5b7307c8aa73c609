"""Step-until-done loops and rank propagation against plain Python."""

import os

from pyspark.sql import functions as F

from eventide.operators.loops import iterate_until
from eventide.plans import graph
from eventide.sources.mbox import mails_from_archive
from eventide.sources.tables import read_table


def test_a_step_without_a_closed_formula(spark):
    """Halve even numbers, triple odd ones and add one: the way to 1 can only be found by going it."""
    rows = spark.range(0, 20000).withColumn("n", F.when(F.col("id") > 0, F.col("id")))

    def step(n):
        return F.when(n % 2 == 0, F.floor(n / 2)).otherwise(3 * n + 1)

    got = {r.id: (r.n, r.steps) for r in iterate_until(rows, "n", step, lambda n: n == 1, first_steps=16).collect()}
    want = {0: (None, 0)}
    for start in range(1, 20000):
        n, steps = start, 0
        while n != 1:
            n, steps = n // 2 if n % 2 == 0 else 3 * n + 1, steps + 1
        want[start] = (1, steps)
    assert got == want


def test_a_state_of_several_values_and_an_empty_table(spark):
    def grow(s):
        return F.struct((s["a"] + s["b"]).alias("a"), s["a"].alias("b"))

    rows = spark.createDataFrame([(1, (1, 0)), (2, (50, 1))], "id int, s struct<a: long, b: long>")
    got = sorted(iterate_until(rows, "s", grow, lambda s: s["a"] > 40).select("id", "s.a", "s.b", "steps").collect())
    assert got == [(1, 55, 34, 9), (2, 50, 1, 0)]
    assert iterate_until(rows.limit(0), "s", grow, lambda s: s["a"] > 40).count() == 0


def _ranks(edges, iterations):
    total, ids = {}, {v for s, d, _ in edges for v in (s, d)}
    for s, _, w in edges:
        total[s] = total.get(s, 0) + w
    ranks = dict.fromkeys(ids, 1.0)
    for _ in range(iterations):
        loose = sum(r for v, r in ranks.items() if not total.get(v))
        new = {v: 0.15 / len(ids) + 0.85 * loose / len(ids) for v in ids}
        for s, d, w in edges:
            if total[s]:
                new[d] += 0.85 * ranks[s] * w / total[s]
        ranks = new
    return ranks


def test_a_large_source_spreads_over_blocks(spark):
    edges = [("hub", f"v{i}", 1.0 + i % 3) for i in range(90)] + [(f"v{i}", f"v{i // 2}", 1.0) for i in range(60)] + [("v1", "hub", 0.0), ("v70", "hub", 2.0)]
    df = spark.createDataFrame(edges, "src string, dst string, weight double")
    got = {r.id: r["rank"] for r in graph.pagerank(df, 6, block_edges=10).collect()}
    want = _ranks(edges, 6)
    assert got.keys() == want.keys() and all(abs(got[v] - want[v]) < 1e-9 for v in want)
