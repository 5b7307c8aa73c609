"""Pairs of close vectors by spherical-cap filters of a structured random product code.

A filter is a direction made of one random code word per half of the space. A vector belongs to the filters
closest to it; these are found from the best code words of its halves, without trying every
direction. There are more filters the more vectors there are, so that each holds about equally many.
Vectors that share a filter are compared by the signs of 64 projections, then in full.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.llm.components import components
from eventide.session import written

# Filters of a vector, and the share of all filters that they are, for up to FEW vectors of a label.
CLOSEST = 40
SHARE = 0.003
FEW = 1000
# Close vectors share fewer of many filters; so many more of them keep the number shared, at cosine 0.93 over 20.
NARROWING = 0.1
BITS = 64


@lru_cache
def _code(size: int, words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rotation, and code words of both halves."""
    rng = np.random.default_rng(size)
    rotation = np.linalg.qr(rng.normal(size=(size, size)))[0]
    left, right = (rng.normal(size=(words, n)) for n in (size // 2, size - size // 2))
    return rotation, left / np.linalg.norm(left, axis=1, keepdims=True), right / np.linalg.norm(right, axis=1, keepdims=True)


@lru_cache
def _projections(size: int) -> np.ndarray:
    wide = max(size, BITS)
    return np.linalg.qr(np.random.default_rng(size + 1).normal(size=(wide, wide)))[0][:size, :BITS]


def _best(scores: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and values of the ``n`` greatest scores of each row, greatest first."""
    places = np.argpartition(-scores, n - 1, axis=1)[:, :n]
    values = np.take_along_axis(scores, places, 1)
    order = np.argsort(-values, axis=1)
    return np.take_along_axis(places, order, 1), np.take_along_axis(values, order, 1)


def filters(vectors: np.ndarray, rows: int = FEW) -> np.ndarray:
    """Numbers of the filters closest to each non-zero vector, if ``rows`` vectors are to be compared."""
    size = vectors.shape[1]
    if size < 4:
        # A half of one dimension has two directions only.
        return np.zeros((len(vectors), 1), np.int64)
    narrower = max(1.0, rows / FEW)
    closest = round(CLOSEST * narrower ** NARROWING)
    words = round((closest * narrower / SHARE) ** 0.5)
    rotation, left, right = _code(size, words)
    x = vectors / np.linalg.norm(vectors, axis=1, keepdims=True) @ rotation
    (i, a), (j, b) = _best(x[:, :size // 2] @ left.T, closest), _best(x[:, size // 2:] @ right.T, closest)
    # Before the sum of the p-th and the q-th best come p * q - 1 others that are no smaller.
    p, q = np.nonzero(np.outer(np.arange(1, closest + 1), np.arange(1, closest + 1)) <= closest)
    top = _best(a[:, p] + b[:, q], closest)[0]
    return np.take_along_axis(i, p[top], 1) * words + np.take_along_axis(j, q[top], 1)


def signs(vectors: np.ndarray) -> np.ndarray:
    """On which side of 64 planes each vector lies, as the bits of a number."""
    return np.packbits(vectors @ _projections(vectors.shape[1]) > 0, axis=1).view(np.int64)[:, 0]


def most_apart(cosine: float) -> int:
    """Planes that may part two vectors of this cosine; more do with a chance below one in a million."""
    share = np.arccos(np.clip(cosine, -1, 1)) / np.pi
    return int(np.ceil(BITS * share + 5.5 * np.sqrt(BITS * share * (1 - share))))


def close_vectors(table: DataFrame, cosine: float = 0.93, key: str = "vec_id", vector: str = "embedding", label: str = "label") -> DataFrame:
    """``key``, ``n_links``, ``component_id`` and ``kept`` for every vector.

    Vectors of one label are linked if their cosine in double precision is at least ``cosine``. A
    null label or a vector that is null, zero, or holds null or non-finite parts links with nothing.
    Equal vectors are compared once; each of their rows counts as a link of the others.
    """
    rows = table.select(F.col(key).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("v"), F.col(label).alias("label"))
    sound = F.col("label").isNotNull() & F.col("id").isNotNull() & F.exists("v", lambda x: x != 0) & F.forall(
        "v", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    classes = written(rows.where(sound).groupBy("label", "v").agg(F.min("id").alias("first"), F.count("*").alias("m")), "vectors")
    rows_of_label = classes.groupBy("label").count().agg(F.max("count")).first()[0] or 0

    def run(batches):
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                sizes = part.column("v").value_lengths().to_numpy()
                for size in np.unique(sizes):
                    same = part.filter(pa.array(sizes == size))
                    vectors = same.column("v").flatten().to_numpy().reshape(-1, size)
                    # Very large and very small parts must not overflow.
                    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
                    found = filters(vectors, rows_of_label)
                    row = pa.array(np.repeat(np.arange(len(found)), found.shape[1]))
                    yield pa.RecordBatch.from_arrays(
                        [same.column("first").take(row), same.column("label").take(row), pa.array(found.ravel().astype(np.int32)),
                         pa.array(signs(vectors)).take(row)], ["first", "label", "filter", "signs"])

    kind = classes.schema["label"].dataType.simpleString()
    capped = written(classes.mapInArrow(run, f"first long, label {kind}, filter int, signs long"), "filters")
    x, y = capped.alias("x"), capped.alias("y")
    near = written(x.join(y, (F.col("x.label") == F.col("y.label")) & (F.col("x.filter") == F.col("y.filter"))).where(
        (F.col("x.first") < F.col("y.first")) & (F.bit_count(F.col("x.signs").bitwiseXOR(F.col("y.signs"))) <= most_apart(cosine))
    ).select(F.col("x.first").alias("a"), F.col("y.first").alias("b")).distinct(), "near-pairs")

    def dot(one: str, two: str) -> Column:
        return F.aggregate(F.zip_with(one, two, lambda p, q: p * q), F.lit(0.0), lambda s, p: s + p)

    one = classes.select(F.col("first").alias("a"), "v", F.sqrt(dot("v", "v")).alias("norm"))
    pairs = written(near.join(one, "a").join(one.toDF("b", "v2", "norm2"), "b").where(
        (F.size("v") == F.size("v2")) & (dot("v", "v2") >= cosine * F.col("norm") * F.col("norm2"))).select("a", "b"), "close-pairs")
    found = components(pairs)
    weight = classes.select(F.col("first").alias("b"), "m")
    links = pairs.union(pairs.select("b", "a")).join(weight, "b").groupBy(F.col("a").alias("first")).agg(F.sum("m").alias("others"))
    named = classes.join(links, "first", "left").join(found.withColumnRenamed("id", "first"), "first", "left").select(
        "label", "v", (F.col("m") - 1 + F.coalesce("others", F.lit(0))).alias("links"), F.coalesce("component_id", "first").alias("component"))
    out = rows.where(sound).join(named, ["label", "v"]).select("id", "links", "component").union(
        rows.where(~F.coalesce(sound, F.lit(False))).select("id", F.lit(0).cast("long"), "id"))
    return out.select(F.col("id").alias(key), F.col("links").alias("n_links"), F.col("component").alias("component_id"),
                      F.col("component").eqNullSafe(F.col("id")).alias("kept"))
