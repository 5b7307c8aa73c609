"""Near-duplicate texts by MinHash bands and odd sketches, confirmed on full shingle sets.

Documents with equal shingle sets become one. The others share a band of MinHash samples
with their near copies. Each is first compared with one document of its bucket, another one in
each band. An odd sketch - the parities of the samples' hashes - turns most false
candidates away: the fewer bits two sketches differ in, the more samples they share.

Documents that still lie in different components beside one hub, a document with many links,
are told apart by what sets each off from the shingles most of them have. Few differences
prove two documents similar; the others must share some, and then one of the first few
in any fixed order. Copies changed in different places share none, however many there are.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.llm.components import components
from eventide.llm.tables import slices
from eventide.llm.text import mix, shingle_sets
from eventide.session import written

BANDS, ROWS = 20, 4
SKETCH_BITS = 256
# Bits two odd sketches may differ in; pairs at 0.8 similarity pass it with a miss rate below 1 in 100,000.
MOST_ODD = 80

_FACTORS = np.random.default_rng(11).integers(1, 1 << 32, (BANDS * ROWS, 2), dtype=np.uint64).astype(np.uint32) | np.uint32(1)


def _signatures(sets: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Band keys and odd sketches of non-empty sets."""
    low = (sets >> np.uint64(32)).astype(np.uint32)
    samples = np.stack([np.minimum.reduceat(low * a + b, starts) for a, b in _FACTORS]).astype(np.uint64)
    samples = mix(samples + (np.arange(len(samples), dtype=np.uint64) << np.uint64(40))[:, None])
    bands = samples.reshape(BANDS, ROWS, -1)
    keys = bands[:, 0]
    for row in range(1, ROWS):
        keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + bands[:, row])
    bit = samples % np.uint64(SKETCH_BITS)
    sketch = np.stack([np.bitwise_xor.reduce(np.where(bit >> np.uint64(6) == w, np.uint64(1) << (bit & np.uint64(63)), np.uint64(0)), axis=0)
                       for w in range(SKETCH_BITS // 64)])
    return keys.T.view(np.int64), sketch.T.view(np.int64)


def _listed(values: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(np.arange(0, values.size + 1, values.shape[1], dtype=np.int32), values.ravel())


def _sketched(rows: DataFrame, size: int) -> DataFrame:
    def run(batches):
        for part in slices(batches, "text"):
            sets, ends = shingle_sets(part.column("text"), size)
            n = np.diff(ends)
            full = np.flatnonzero(n)
            if not len(full):
                continue
            bands, sketch = _signatures(sets, ends[full])
            total = [np.add.reduceat(x, ends[full]).view(np.int64) for x in (sets, mix(sets))]
            yield pa.RecordBatch.from_arrays(
                [part.column("id").take(pa.array(full)), pa.array(n[full]), *map(pa.array, total), _listed(bands), _listed(sketch)],
                ["id", "n", "sum1", "sum2", "bands", "sketch"])

    return rows.mapInArrow(run, "id long, n long, sum1 long, sum2 long, bands array<long>, sketch array<long>")


def _sets(rows: DataFrame, size: int) -> DataFrame:
    def run(batches):
        for part in slices(batches, "text"):
            sets, ends = shingle_sets(part.column("text"), size)
            yield pa.RecordBatch.from_arrays(
                [part.column("id"), pa.ListArray.from_arrays(ends.astype(np.int32), sets.view(np.int64))], ["id", "shingles"])

    return rows.mapInArrow(run, "id long, shingles array<long>")


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs whose full shingle sets reach the similarity."""
    both = pairs.join(sets.toDF("a", "x"), "a").join(sets.toDF("b", "y"), "b")
    shared = F.size(F.array_intersect("x", "y"))
    return both.where(100 * shared >= percent * (F.size("x") + F.size("y") - shared)).select("a", "b")


def _beside_hubs(members: DataFrame, sets: DataFrame, percent: int) -> tuple[DataFrame, DataFrame]:
    """Links ``a``, ``b`` that are certain, and pairs to confirm, among the ``members`` (``hub``, ``id``, ``part``) of each hub.

    With d differences from the common shingles and n shingles, a document's excess is
    (100 + percent) * d - (100 - percent) * n. Two documents are similar if and only if they share at
    least (sum of their excesses) / (2 * (100 + percent)) differences. The centre has the least
    excess; a document whose excess does not outweigh the centre's is similar to it.
    """
    whole = 2 * (100 + percent)
    own = members.join(sets.toDF("id", "x"), "id")
    sizes = members.groupBy("hub").agg(F.count("*").alias("m"))
    common = own.select("hub", F.explode("x").alias("mark")).groupBy("hub", "mark").count().join(sizes, "hub").where(
        "2 * count > m").groupBy("hub").agg(F.collect_list("mark").alias("y"))
    # As a table of its own, so that the join with a hub of very many members can be split.
    common = written(common, "common-shingles")
    apart = own.join(common, "hub", "left").withColumn("y", F.coalesce("y", F.array().cast("array<long>"))).select(
        "hub", "id", "part", F.size("x").alias("n"),
        F.concat(F.array_sort(F.array_except("x", "y")), F.array_sort(F.array_except("y", "x"))).alias("marks"))
    apart = apart.withColumn("d", F.size("marks")).withColumn("excess", (100 + percent) * F.col("d") - (100 - percent) * F.col("n"))
    apart = written(apart, "differences")
    centres = apart.groupBy("hub").agg(F.min(F.struct("excess", "id", "part")).alias("centre"))
    apart = apart.join(centres, "hub").withColumn("near", F.col("excess") + F.col("centre.excess") <= 0)
    certain = apart.where("near and id != centre.id").select(F.col("id").alias("a"), F.col("centre.id").alias("b"))

    # One of two documents to compare is not near the centre, which bounds from below what they share.
    least = F.when(F.col("near"), F.floor((F.col("excess") - F.col("centre.excess")) / whole) + 1).otherwise(
        F.ceil((F.col("excess") + F.col("centre.excess")) / whole))
    marks = apart.withColumn("marks", F.slice("marks", F.lit(1), F.greatest(F.lit(0), F.col("d") - least + 1).cast("int"))).select(
        "hub", "id", "d", "excess", F.when(F.col("near"), F.col("centre.part")).otherwise(F.col("part")).alias("part"),
        F.posexplode("marks").alias("place", "mark"))
    marks = written(marks, "first-differences")

    # Within a mark, all but the largest component meet the rest.
    parts = marks.groupBy("hub", "mark", "part").count()
    mixed = parts.groupBy("hub", "mark").agg(F.max(F.struct("count", "part"))["part"].alias("top"), F.count("*").alias("parts")).where("parts > 1")
    mixed = written(marks.join(mixed.drop("parts"), ["hub", "mark"]), "shared-differences")
    few = mixed.where("part != top").select("hub", "mark", F.struct("id", "part", "d", "excess", "place").alias("p"))
    left = F.least(F.col("d") - F.col("place"), F.col("p.d") - F.col("p.place"))
    return certain, mixed.join(few, ["hub", "mark"]).where(
        (F.col("part") != F.col("p.part")) & (whole * left >= F.col("excess") + F.col("p.excess"))
    ).select(F.least("id", "p.id").alias("a"), F.greatest("id", "p.id").alias("b")).distinct()


def near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``n_shingles``, ``component_id`` and ``kept`` for every document.

    Documents are linked if the Jaccard similarity of their sets of ``size``-word shingles is
    at least ``percent`` / 100; a component is named by its smallest key, whose document is kept.
    A null or wordless text has no shingles and is linked with nothing. Repeated rows of
    one key are one document, given once per row. A null key is kept and linked with nothing.
    """
    rows = docs.select(F.col(key).cast("long").alias("id"), F.col(text).cast("string").alias("text"))
    known = rows.where("id is not null")
    sketched = written(_sketched(known, size), "sketches")

    def sets_of(wanted: DataFrame) -> DataFrame:
        return _sets(known.join(wanted.distinct(), "id", "left_semi").dropDuplicates(["id"]), size)

    same = ["n", "sum1", "sum2"]
    first = sketched.groupBy(*same).agg(F.min("id").alias("first"))
    classes = written(sketched.join(first, same).select("id", "n", "first"), "classes")
    single = sketched.join(classes.where("id = first").select("id").distinct(), "id", "left_semi").dropDuplicates(["id"])
    banded = written(single.select("id", "n", "sketch", F.posexplode("bands").alias("band", "bucket")), "bands")
    picked = F.min_by(F.struct("id", "n", "sketch"), F.xxhash64("band", "id"))
    buckets = banded.groupBy("band", "bucket").agg(picked.alias("p"), F.count("*").alias("m")).where("m > 1")
    odd = sum((F.bit_count(F.col("sketch")[w].bitwiseXOR(F.col("p.sketch")[w])) for w in range(SKETCH_BITS // 64)), F.lit(0))
    alike = (odd <= MOST_ODD) & (100 * F.least("n", "p.n") >= percent * F.greatest("n", "p.n"))
    stars = banded.join(buckets, ["band", "bucket"]).where((F.col("id") != F.col("p.id")) & alike)
    pairs = written(stars.select(F.least("id", "p.id").alias("a"), F.greatest("id", "p.id").alias("b")).distinct(), "pairs")
    sets = written(sets_of(pairs.select(F.explode(F.array("a", "b")).alias("id"))), "shingles")
    links = written(_confirmed(pairs, sets, percent), "links")
    found = written(components(links), "components")

    # Buckets whose documents are not one component yet, by their hubs.
    degrees = links.select(F.explode(F.array("a", "b")).alias("id")).groupBy("id").agg(F.count("*").alias("degree"))
    placed = written(single.select("id").join(found, "id", "left").join(degrees, "id", "left").select(
        "id", F.coalesce("component_id", "id").alias("part"), F.coalesce("degree", F.lit(0)).alias("degree")), "placed")
    crowded = written(banded.select("band", "bucket", "id").join(buckets.where("m > 2").select("band", "bucket"), ["band", "bucket"]).join(placed, "id"), "crowded")
    hubs = crowded.groupBy("band", "bucket").agg(
        F.max(F.struct("degree", "id", "part")).alias("hub"), F.min("part").alias("low"), F.max("part").alias("high")).where("low != high")
    members = written(crowded.join(hubs, ["band", "bucket"]).select(F.col("hub.id").alias("hub"), "id", "part").distinct(), "members")
    if not members.isEmpty():
        sets = written(sets_of(members.select("id")), "member-shingles")
        certain, more = _beside_hubs(members, sets, percent)
        more = written(more, "more-pairs")
        found = written(components(links.union(certain).union(_confirmed(more, sets, percent))), "components")

    named = classes.join(found.withColumnRenamed("id", "first"), "first", "left").select(
        "id", "n", F.coalesce("component_id", "first").alias("component_id")).dropDuplicates(["id"])
    return rows.select("id").join(named, "id", "left").select(
        F.col("id").alias(key), F.coalesce("n", F.lit(0)).cast("long").alias("n_shingles"),
        F.coalesce("component_id", "id").alias("component_id"),
        (F.coalesce("component_id", "id").eqNullSafe(F.col("id"))).alias("kept"))
