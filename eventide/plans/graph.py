"""Weighted link graph: transition probabilities and damped rank propagation."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.session import ensure_context_checkpoint
from eventide.sources.delimited import write_delimited
from eventide.sources.tables import read_table

DAMPING = 0.85
# Edges of one source that are kept together; a source with more spreads over as many blocks as it needs.
BLOCK_EDGES = 200_000


def transition_probabilities(edges: DataFrame) -> DataFrame:
    """Edge weights summed per ``(src, dst)`` and divided by the source's total outgoing weight.

    Totals are a grouped aggregate joined back (not a window over ``src``),
    so a vertex with a huge fan-out is summed map-side and its join
    partition can be split by adaptive execution. A zero total gives null.
    """
    summed = edges.groupBy("src", "dst").agg(F.sum("weight").alias("w"))
    totals = summed.groupBy("src").agg(F.sum("w").alias("__total"))
    return summed.join(totals, "src").select(
        "src", "dst", F.when(F.col("__total") != 0, F.col("w") / F.col("__total")).alias("p")
    )


def transition_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalise each edge weight by its source's total outgoing weight."""
    return transition_probabilities(read_table(spark, data_dir, "link_weights"))


def pagerank(edges: DataFrame, iterations: int = 10, damping: float = DAMPING, checkpoint_every: int = 4,
             block_edges: int = BLOCK_EDGES) -> DataFrame:
    """Damped rank propagation along normalised edge weights, every rank starting at 1.0.

    ``r'(v) = (1 - d)/N + d * (sum_u r(u) p(u, v) + D/N)`` where ``D`` is the
    rank held by vertices without positive outgoing weight, spread evenly.
    The edge table is hash-partitioned by source and block once and kept, so
    each step only moves the rank table: a rank goes to each block of its
    source's edges, of which only a source with many edges has several, and the
    contributions plus one zero row per vertex are summed per destination (a
    partial aggregation, so a hub destination is cheap). Lineage is cut with a
    reliable checkpoint in the session's checkpoint folder.
    """
    spark = edges.sparkSession
    ensure_context_checkpoint(spark)
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    weighed = transition_probabilities(edges).filter(F.col("p").isNotNull() & (F.col("p") > 0))
    out_blocks = weighed.groupBy("src").agg(F.ceil(F.count("*") / block_edges).cast("int").alias("blocks"))
    probs = (
        weighed.join(out_blocks, "src")
        .select("src", "dst", "p", F.pmod(F.xxhash64("dst"), F.col("blocks")).cast("int").alias("block"))
        .repartition(parts, "src", "block")
        .persist(StorageLevel.MEMORY_AND_DISK)
    )
    ids = edges.select(F.col("src").alias("id")).union(edges.select(F.col("dst").alias("id"))).distinct()
    # A vertex without outgoing weight has no block.
    vertices = (
        ids.join(out_blocks.withColumnRenamed("src", "id"), "id", "left")
        .select("id", F.coalesce("blocks", F.lit(0)).alias("blocks"))
        .persist(StorageLevel.MEMORY_AND_DISK)
    )
    n = vertices.count()
    base = vertices.select("id", "blocks", F.lit(0.0).alias("c"))
    ranks = vertices.select("id", "blocks", F.lit(1.0).alias("rank"))
    kept = []
    for step in range(1, iterations + 1):
        # Rank held by vertices without outgoing weight: one number per step.
        dangling = ranks.filter("blocks = 0").agg(F.sum("rank")).first()[0] or 0.0
        sent = ranks.filter("blocks > 0").select(
            F.col("id").alias("src"), "rank", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"))
        flows = probs.join(sent, ["src", "block"]).select(
            F.col("dst").alias("id"), F.lit(None).cast("int").alias("blocks"), (F.col("rank") * F.col("p")).alias("c")
        )
        summed = base.unionByName(flows).groupBy("id").agg(F.sum("c").alias("__in"), F.max("blocks").alias("blocks"))
        ranks = summed.select(
            "id", "blocks",
            (F.lit((1 - damping) / n) + F.lit(damping) * (F.col("__in") + F.lit(dangling / n))).alias("rank"),
        )
        if step == iterations:
            break
        if step % checkpoint_every == 0:
            ranks = ranks.checkpoint(eager=True)
        else:
            ranks = ranks.persist(StorageLevel.MEMORY_AND_DISK)
            kept.append(ranks)
    # Earlier steps are no longer needed; the latest stays cached for the returned ranks.
    for df in kept[:-1]:
        df.unpersist()
    return ranks.select("id", "rank")


def write_ranks(ranks: DataFrame, path: str) -> None:
    """Write ranks as ``id<TAB>rank`` lines, ranks in their shortest round-trip text."""
    write_delimited(ranks.select("id", "rank"), path, "\t")


def weighted_pagerank(spark: SparkSession, data_dir: str, iterations: int = 10) -> DataFrame:
    """Rank vertices of the weighted link graph by damped iterative rank propagation."""
    return pagerank(read_table(spark, data_dir, "link_weights"), iterations)


# ---------------------------------------------------------------- DuckDB statements
TRANSITION_WEIGHTS_SQL = """
WITH s AS (SELECT src, dst, sum(weight) AS w FROM link_weights GROUP BY 1, 2)
SELECT src, dst, CASE WHEN sum(w) OVER (PARTITION BY src) <> 0 THEN w / sum(w) OVER (PARTITION BY src) END AS p FROM s
"""


def pagerank_sql(iterations: int = 10) -> str:
    """The rank iteration unrolled into one DuckDB statement."""
    parts = [
        "p AS (SELECT src, dst, p FROM (" + TRANSITION_WEIGHTS_SQL + ") WHERE p > 0)",
        "v AS (SELECT id, id IN (SELECT src FROM p) AS has_out FROM "
        "(SELECT src AS id FROM link_weights UNION SELECT dst FROM link_weights))",
        "n AS (SELECT CAST(count(*) AS DOUBLE) AS n FROM v)",
        "r0 AS (SELECT id, 1.0::DOUBLE AS rank FROM v)",
    ]
    for i in range(1, iterations + 1):
        prev = f"r{i - 1}"
        parts.append(
            f"r{i} AS (SELECT v.id, 0.15 / n.n + 0.85 * (coalesce(c.s, 0) + "
            f"(SELECT coalesce(sum(rank), 0) FROM {prev} JOIN v USING (id) WHERE NOT v.has_out) / n.n) AS rank "
            f"FROM v CROSS JOIN n LEFT JOIN (SELECT p.dst AS id, sum({prev}.rank * p.p) AS s FROM p "
            f"JOIN {prev} ON p.src = {prev}.id GROUP BY p.dst) c ON c.id = v.id)"
        )
    return "WITH " + ",\n".join(parts) + f"\nSELECT id, rank FROM r{iterations}"


WEIGHTED_PAGERANK_SQL = pagerank_sql(10)
