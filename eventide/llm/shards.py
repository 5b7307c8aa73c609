"""Token-id shards with a minimal perfect hash index for keyed access.

A shard table is Parquet with a row per shard. Its ``payload`` cell is nothing but the
token ids of consecutive documents, little-endian; its ``index`` cell maps each document
key to its place there: a minimal perfect hash gives every key a slot of its own, and
the slot holds a fingerprint of the key, to turn away keys that aren't there, and its row.
Shards follow each other in ascending key order, so their key ranges prune a look-up to the
shards that can hold a key.
"""

from __future__ import annotations

import io

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.llm.tables import slices
from eventide.llm.text import mix
from eventide.llm.tokens import encoder

# A shard is closed once it holds this many ids; a document is never split.
SHARD_IDS = 4 << 20
SHARD_SCHEMA = "shard long, first_key long, last_key long, n_ids long, payload binary, index binary"


class PerfectHash:
    """A slot from 0 to n - 1 for each of n distinct keys, by levels of bitmaps.

    A key takes the bit it hashes to if no other key does; the others go to the next level.
    """

    def __init__(self, levels: list[np.ndarray]):
        self.levels = levels
        self.ranks, before = [], 0
        for taken in levels:
            self.ranks.append(before + np.cumsum(taken) - 1)
            before = int(self.ranks[-1][-1]) + 1

    @classmethod
    def of(cls, keys: np.ndarray) -> PerfectHash:
        levels = []
        while len(keys):
            place = cls._place(keys, len(levels), int(1.5 * len(keys)) + 8)
            taken = np.bincount(place, minlength=int(1.5 * len(keys)) + 8) == 1
            levels.append(taken)
            keys = keys[~taken[place]]
        return cls(levels)

    @staticmethod
    def _place(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        return (mix(keys.astype(np.uint64) + np.uint64((level + 1) * 0x9E3779B97F4A7C15 % (1 << 64))) % np.uint64(size)).astype(np.int64)

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Slot of each key; a key that was not indexed gets any slot or -1."""
        found = np.full(len(keys), -1)
        for level, (taken, rank) in enumerate(zip(self.levels, self.ranks)):
            left = np.flatnonzero(found < 0)
            place = self._place(keys[left], level, len(taken))
            found[left] = np.where(taken[place], rank[place], -1)
        return found


class ShardIndex:
    """Where the documents of a shard lie: rows in payload order, null keys first."""

    def __init__(self, keys: np.ndarray, n_null: int, starts: np.ndarray, hashing: PerfectHash, prints: np.ndarray, rows: np.ndarray):
        self.keys, self.n_null, self.starts = keys, n_null, starts
        self.hashing, self.prints, self.rows = hashing, prints, rows

    @staticmethod
    def _print(keys: np.ndarray) -> np.ndarray:
        return (mix(keys.astype(np.uint64) ^ np.uint64(0x5851F42D4C957F2D)) >> np.uint64(40)).astype(np.uint32)

    @classmethod
    def of(cls, keys: list[int | None], sizes: list[int]) -> ShardIndex:
        n_null = sum(k is None for k in keys)
        known = np.array(keys[n_null:], np.int64)
        distinct, first = np.unique(known, return_index=True)
        hashing = PerfectHash.of(distinct)
        slots = hashing.slots(distinct)
        prints, rows = np.empty(len(distinct), np.uint32), np.empty(len(distinct), np.uint32)
        prints[slots], rows[slots] = cls._print(distinct), first + n_null
        return cls(known, n_null, np.concatenate(([0], np.cumsum(sizes))), hashing, prints, rows)

    def dump(self) -> bytes:
        out = io.BytesIO()
        levels = {f"level{i}": np.packbits(x) for i, x in enumerate(self.hashing.levels)}
        np.savez(out, keys=self.keys, n_null=self.n_null, starts=self.starts, prints=self.prints, rows=self.rows,
                 widths=np.array([len(x) for x in self.hashing.levels], np.int64), **levels)
        return out.getvalue()

    @classmethod
    def load(cls, data: bytes) -> ShardIndex:
        x = np.load(io.BytesIO(data))
        levels = [np.unpackbits(x[f"level{i}"], count=int(n)).astype(bool) for i, n in enumerate(x["widths"])]
        return cls(x["keys"], int(x["n_null"]), x["starts"], PerfectHash(levels), x["prints"], x["rows"])

    def find(self, keys: np.ndarray) -> np.ndarray:
        """First row of each key, -1 for a key that the shard doesn't hold."""
        if not len(self.rows):
            return np.full(len(keys), -1)
        slots = self.hashing.slots(keys)
        rows = np.where(slots >= 0, self.rows[slots].astype(np.int64), -1)
        return np.where((slots >= 0) & (self.prints[slots] == self._print(keys)) & (self.keys[rows - self.n_null] == keys), rows, -1)


def write_shards(docs: DataFrame, path: str, vocabulary: str, end_id: int, key: str = "doc_id", text: str = "text") -> None:
    """Tokenize whole texts and write them as shards in ascending order of ``key``.

    ``end_id`` follows each document. A null text is empty; rows with a null key come first and
    can only be read in sequence; repeated keys lie side by side. Other columns are not
    read. ``path`` must not exist.
    """
    rows = docs.select(F.col(key).cast("long").alias("key"), F.col(text).cast("string").alias("text"))
    ordered = rows.repartitionByRange("key").sortWithinPartitions("key", "text")
    dtype = "<u2" if max(end_id, vocabulary_size(vocabulary) - 1) < 1 << 16 else "<u4"

    def run(batches):
        encode, end = encoder(vocabulary, dtype).encode, np.array([end_id], dtype).tobytes()
        width, shard = len(end), TaskContext.get().partitionId() << 32
        keys, payload, held = [], [], 0

        def closed():
            sizes = [len(x) // width for x in payload]
            known = [k for k in keys if k is not None] or [None]
            row = [shard, known[0], known[-1], sum(sizes), b"".join(payload), ShardIndex.of(keys, sizes).dump()]
            return pa.RecordBatch.from_arrays(
                [pa.array([v], t) for v, t in zip(row, [*[pa.int64()] * 4, pa.binary(), pa.binary()])],
                ["shard", "first_key", "last_key", "n_ids", "payload", "index"],
            )

        for part in slices(batches, "text"):
            for k, t in zip(part.column("key").to_pylist(), part.column("text").to_pylist()):
                if held >= SHARD_IDS and k != keys[-1]:
                    yield closed()
                    keys, payload, held, shard = [], [], 0, shard + 1
                keys.append(k)
                payload.append(encode(t) + end)
                held += len(payload[-1]) // width
        if keys:
            yield closed()

    ordered.mapInArrow(run, SHARD_SCHEMA).withColumn("id_bytes", F.lit(int(dtype[-1]))).write.parquet(path)


def vocabulary_size(vocabulary: str) -> int:
    """Ids from 0 up that a vocabulary file can give."""
    return encoder(vocabulary).library.get_vocab_size()


def _rows(shards: DataFrame, keys: list[int] | None) -> DataFrame:
    wanted = None if keys is None else np.unique(np.array(keys, np.int64))

    def run(batches):
        for batch in batches:
            for shard, payload, index, width in zip(*(batch.column(c).to_pylist() for c in ("shard", "payload", "index", "id_bytes"))):
                index, ids = ShardIndex.load(index), np.frombuffer(payload, f"<u{width}")
                distinct = np.unique(index.keys) if wanted is None else wanted
                first = index.find(distinct)
                distinct, first = distinct[first >= 0], first[first >= 0]
                repeats = np.searchsorted(index.keys, distinct, "right") - np.searchsorted(index.keys, distinct)
                rows = [(None, r) for r in range(index.n_null if wanted is None else 0)]
                rows += [(k, r) for k, f, n in zip(distinct.tolist(), first.tolist(), repeats.tolist()) for r in range(f, f + n)]
                for i in range(0, len(rows), 1000):
                    some = rows[i:i + 1000]
                    starts = [int(index.starts[r]) for _, r in some]
                    found = [ids[s:index.starts[r + 1]].astype("<u4").tobytes() for s, (_, r) in zip(starts, some)]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([shard] * len(some), pa.int64()), pa.array([k for k, _ in some], pa.int64()),
                         pa.array(starts, pa.int64()), pa.array(found, pa.binary())],
                        ["shard", "key", "start", "ids"],
                    )

    return shards.select("shard", "payload", "index", "id_bytes").mapInArrow(run, "shard long, key long, start long, ids binary")


def read_shards(spark: SparkSession, path: str) -> DataFrame:
    """Every document of the shards at ``path``: ``key``, ``start`` (ids before it in the whole table) and ``ids``."""
    shards = spark.read.parquet(path)
    before = shards.select("shard", F.coalesce(
        F.sum("n_ids").over(Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("before"))
    return _rows(shards, None).join(before, "shard").select("key", (F.col("start") + F.col("before")).alias("start"), "ids")


def look_up(spark: SparkSession, path: str, keys: list[int]) -> DataFrame:
    """``key`` and ``ids`` of the documents with the given keys; unknown keys give no row."""
    if not keys:
        return spark.createDataFrame([], "key long, ids binary")
    near = F.lit(False)
    for k in set(keys):
        near |= F.lit(k).between(F.col("first_key"), F.col("last_key"))
    return _rows(spark.read.parquet(path).where(near), keys).select("key", "ids")
