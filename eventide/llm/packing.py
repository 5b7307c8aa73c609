"""Packing of documents into training windows, each filled with texts that share rare words.

Documents that a task reads together form a shard with a BM25 inverted index over
their token ids. A seed document opens a window; the best-matching unused documents
fill it. The last one is cut where the window ends, and its rest stays available.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.llm.tables import slices
from eventide.llm.tokens import encoder

# Token ids of a shard, and the rarest tokens of a seed that query its index.
SHARD_IDS = 4 << 20
QUERY_TERMS = 16
K1, B = 1.2, 0.75
PIECE_SCHEMA = "key long, start long, ids binary, doc_tokens long, sequence_id long, offset long"


class Neighbours:
    """BM25 postings of a shard's documents by token id."""

    def __init__(self, docs: list[np.ndarray]):
        # A document at a time and in place, as a task holds little more than its shard's ids.
        sizes = np.array([len(d) for d in docs])
        own = [np.unique(d, return_counts=True) for d in docs]
        term = np.concatenate([t for t, _ in own])
        order = np.argsort(term, kind="stable").astype(np.int32)
        term = term[order]
        counts = np.concatenate([c.astype(np.int32) for _, c in own])[order]
        self.doc = np.repeat(np.arange(len(docs), dtype=np.int32), [len(t) for t, _ in own])[order]
        del own, order
        self.df = np.bincount(term)
        self.first = np.append(0, np.cumsum(self.df))
        self.weight = np.log(1 + (len(docs) - self.df + 0.5) / (self.df + 0.5))[term]
        self.weight *= counts
        self.weight *= K1 + 1
        length = (K1 * (1 - B + B * sizes / sizes.mean()))[self.doc]
        length += counts
        self.weight /= length

    def ranked(self, doc: np.ndarray, unused: np.ndarray) -> np.ndarray:
        """Unused documents that share a rare token with ``doc``, best first."""
        terms = np.unique(doc)
        shared = terms[self.df[terms] > 1]
        if len(shared) > QUERY_TERMS:
            shared = shared[np.argpartition(self.df[shared], QUERY_TERMS)[:QUERY_TERMS]]
        places = [np.arange(self.first[t], self.first[t + 1]) for t in shared.tolist()]
        if not places:
            return np.zeros(0, np.int64)
        places = np.concatenate(places)
        places = places[unused[self.doc[places]]]
        found, which = np.unique(self.doc[places], return_inverse=True)
        return found[np.argsort(-np.bincount(which, self.weight[places], len(found)), kind="stable")]


def pack_shard(docs: list[np.ndarray], window: int) -> list[tuple[int, int, int, int, int]]:
    """Pieces (document, start, length, sequence, offset) that cover each id of the documents once.

    All sequences are full but those of the last documents left, whose lengths are
    powers of two and so need no padding either.
    """
    pieces, sequence = [], 0
    starts, sizes = [0] * len(docs), [len(d) for d in docs]
    for i, size in enumerate(sizes):
        for start in range(0, size - window + 1, window):
            pieces.append((i, start, window, sequence, 0))
            sequence += 1
            starts[i] = start + window
    open_docs = [i for i, size in enumerate(sizes) if starts[i] < size]
    unused = np.zeros(len(docs), bool)
    unused[open_docs] = True
    left = sum(sizes[i] - starts[i] for i in open_docs)
    index = Neighbours(docs) if len(open_docs) > 1 else None
    seeds = iter(open_docs)
    room, offset, queue = min(window, 1 << max(left, 1).bit_length() - 1), 0, iter(())
    while left:
        doc = next((int(i) for i in queue if unused[i]), None)
        if doc is None:
            doc = next((i for i in seeds if unused[i]), None)
            if doc is None:
                seeds = iter(open_docs)
                continue
            if index:
                unused[doc] = False
                queue = iter(index.ranked(docs[doc], unused))
        length = min(room - offset, sizes[doc] - starts[doc])
        pieces.append((doc, starts[doc], length, sequence, offset))
        starts[doc] += length
        unused[doc] = starts[doc] < sizes[doc]
        offset, left = offset + length, left - length
        if offset == room:
            sequence, offset, queue = sequence + 1, 0, iter((doc,))
            room = min(window, 1 << max(left, 1).bit_length() - 1)
    return pieces


def pack(docs: DataFrame, vocabulary: str, end_id: int, window: int = 2048, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Cut whole documents into pieces and place these in sequences of at most ``window`` ids.

    A document is its token ids and ``end_id``. Returns a row per piece: ``key``, ``start`` (ids of the
    document before it), ``ids`` (little-endian unsigned 32-bit), ``doc_tokens``, ``sequence_id`` and
    ``offset`` in the sequence. Every id lies in one piece and every sequence is full or as
    long as a power of two. A null or empty text is its end id alone; null and repeated
    keys are packed as rows of their own; other columns are not read.
    """
    if window < 1 or window & (window - 1):
        raise ValueError("window must be a power of two")
    rows = docs.select(F.col(key).cast("long").alias("key"), F.col(text).cast("string").alias("text"))

    def run(batches):
        encode, end = encoder(vocabulary).encode, np.array([end_id], "<u2").tobytes()
        sequence = TaskContext.get().partitionId() << 36
        keys, ids, held = [], [], 0

        def packed():
            nonlocal sequence
            found = sorted(pack_shard(ids, window), key=lambda p: p[3:])
            for i in range(0, len(found), 2000):
                doc, start, length, at, offset = zip(*found[i:i + 2000])
                cut = [ids[d][s:s + n].astype("<u4").tobytes() for d, s, n in zip(doc, start, length)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([keys[d] for d in doc], pa.int64()), pa.array(start, pa.int64()), pa.array(cut, pa.binary()),
                     pa.array([len(ids[d]) for d in doc], pa.int64()), pa.array([sequence + s for s in at], pa.int64()),
                     pa.array(offset, pa.int64())],
                    ["key", "start", "ids", "doc_tokens", "sequence_id", "offset"],
                )
            sequence += found[-1][3] + 1

        for part in slices(batches, "text"):
            for k, t in zip(part.column("key").to_pylist(), part.column("text").to_pylist()):
                keys.append(k)
                ids.append(np.frombuffer(encode(t) + end, "<u2"))
                held += len(ids[-1])
                if held >= SHARD_IDS:
                    yield from packed()
                    keys, ids, held = [], [], 0
        if keys:
            yield from packed()

    return rows.mapInArrow(run, PIECE_SCHEMA).withColumnRenamed("key", key)
