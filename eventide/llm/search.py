"""The best documents for each search item, by integer BM25 over all documents.

Documents are indexed in blocks, with posting lists of the terms that items ask for. Every term has an
owner, one of a few successive stages, rare terms first. A bundle of items travels through these stages
with its scores so far for one block's documents; each stage cogroups it with the posting lists it owns
and adds their contributions. A document that can no longer be among the best of its block leaves on the
way, which never changes the result. In the end the best of all blocks are compared.

Terms are told apart by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventide.llm.tables import slices
from eventide.llm.text import buffer, word_hashes
from eventide.session import written

# Items in a bundle and documents in a block: a stage holds one score for each pair of them.
BUNDLE, BLOCK_DOCUMENTS = 256, 8192
# Postings that end a block early.
BLOCK_POSTINGS = 1 << 21
# Shares of all documents at which a term belongs to the next stage.
OWNERS = (0.01, 0.1)
# Leading bits of a term's hash that tell whether any item may ask for it: 1 MB sent to each task, whatever the number of items.
FILTER_BITS = 20

TERM_BYTE = np.full(256, 0x20, np.uint8)
for _first, _last in ((0x30, 0x39), (0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF)):
    TERM_BYTE[_first:_last + 1] = np.arange(_first, _last + 1)


def terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all terms (runs of letters, digits and non-ASCII characters, A-Z as a-z), and each row's bounds in them."""
    data, offsets = buffer(texts)
    hashes, starts = word_hashes(TERM_BYTE[data], offsets)
    return hashes.view(np.int64), np.searchsorted(starts, offsets)


def _asked(items: DataFrame, item: str, text: str) -> DataFrame:
    """Each item's distinct terms, with the item's bundle and its place there."""
    rows = items.select(F.col(item).alias("item"), F.col(text).cast("string").alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            found, bounds = terms(part.column("text"))
            row = np.repeat(np.arange(part.num_rows), np.diff(bounds))
            yield pa.RecordBatch.from_arrays([part.column("item").take(pa.array(row)), pa.array(found)], ["item", "term"])

    kind = rows.schema["item"].dataType.simpleString()
    found = written(rows.mapInArrow(run, f"item {kind}, term long").distinct(), "item-terms")
    names = found.select("item").distinct()
    # Items are numbered within shards of some thousands, so that no task numbers them all.
    shard = F.pmod(F.xxhash64("item"), F.lit(names.count() // (64 * BUNDLE) + 1))
    number = F.row_number().over(Window.partitionBy("shard").orderBy("item")) - 1
    placed = names.withColumn("shard", shard).withColumn("number", number).select(
        F.col("item").alias("name"), (F.col("shard") * (1 << 20) + F.floor(F.col("number") / BUNDLE)).alias("bundle"),
        (F.col("number") % BUNDLE).alias("place"))
    return written(found.join(placed, found["item"].eqNullSafe(placed["name"])).select("bundle", "place", "item", "term"), "asked-terms")


def _filter(asked: DataFrame) -> np.ndarray:
    wanted = np.zeros(1 << FILTER_BITS, bool)
    wanted[[r[0] for r in asked.select(F.shiftrightunsigned("term", 64 - FILTER_BITS)).distinct().toLocalIterator()]] = True
    return wanted


def _index(docs: DataFrame, key: str, text: str, wanted: np.ndarray) -> DataFrame:
    """Posting lists by block and term; a row without term holds the keys and lengths of its block's documents,
    and counts those with any term."""
    kind = docs.schema[key].dataType.simpleString()
    rows = docs.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text"), F.spark_partition_id().cast("long").alias("part"))

    def block(number: int, pieces: list) -> pa.RecordBatch:
        keys, sizes, term, doc, count = zip(*pieces)
        before = np.cumsum([0, *map(len, keys)])
        term, count = np.concatenate(term), np.concatenate(count)
        doc = np.concatenate([d + b for d, b in zip(doc, before)]).astype(np.uint16)
        order = np.argsort(term, kind="stable")
        term, doc, count = term[order], doc[order], count[order]
        cuts = np.flatnonzero(np.diff(term, prepend=term[:1] - 1, append=term[-1:] + 1)) if len(term) else np.zeros(1, np.int64)
        spans = list(zip(cuts[:-1].tolist(), cuts[1:].tolist()))
        keys = pa.concat_arrays(keys)
        return pa.RecordBatch.from_arrays([
            pa.array([number] * (len(spans) + 1)),
            pa.array([None, *(int(term[a]) for a, _ in spans)], pa.int64()),
            pa.array([b"", *(doc[a:b].tobytes() for a, b in spans)]),
            pa.array([np.concatenate(sizes).tobytes(), *(count[a:b].tobytes() for a, b in spans)]),
            pa.array([np.count_nonzero(np.concatenate(sizes)), *(b - a for a, b in spans)]),
            pa.array([sum(int(n.sum()) for n in sizes)] + [0] * len(spans)),
            pa.ListArray.from_arrays(pa.array([0] + [len(keys)] * (len(spans) + 1), pa.int32()), keys),
        ], ["block", "term", "docs", "counts", "df", "length", "keys"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, pieces = None, []
        for part in slices(batches, "text"):
            number = part.column("part")[0].as_py() << 32 if number is None else number
            for start in range(0, part.num_rows, BLOCK_DOCUMENTS):
                piece = part.slice(start, BLOCK_DOCUMENTS)
                if sum(len(p[0]) for p in pieces) + piece.num_rows > BLOCK_DOCUMENTS or sum(len(p[2]) for p in pieces) > BLOCK_POSTINGS:
                    yield block(number, pieces)
                    number, pieces = number + 1, []
                found, bounds = terms(piece.column("text"))
                doc = np.repeat(np.arange(piece.num_rows), np.diff(bounds))
                asked = wanted[found.view(np.uint64) >> np.uint64(64 - FILTER_BITS)]
                found, doc = found[asked], doc[asked]
                order = np.lexsort((doc, found))
                found, doc = found[order], doc[order]
                new = np.flatnonzero(np.append(True, (found[1:] != found[:-1]) | (doc[1:] != doc[:-1]))[:len(found)])
                pieces.append((piece.column("key"), np.diff(bounds), found[new], doc[new], np.diff(np.append(new, len(found)))))
        if pieces:
            yield block(number, pieces)

    return written(rows.mapInArrow(run, f"block long, term long, docs binary, counts binary, df long, length long, keys array<{kind}>"), "postings")


def _stage(owner: int, best: int, documents: int, length: int):
    """Add the contributions of one owner's terms to a bundle's scores for one block."""
    def run(carried: pa.Table, lists: pa.Table) -> pa.Table:
        if not carried.num_rows:
            return carried
        row = {name: carried[name][0].as_py() for name in ("sizes", "at", "scores", "rest")}
        norms = np.array([10 + 90 * n * documents // length for n in np.frombuffer(row["sizes"], np.int64).tolist()], np.int64)
        scores = np.zeros((BUNDLE, len(norms)), np.int64)
        scores.reshape(-1)[np.frombuffer(row["at"], np.int32)] = np.frombuffer(row["scores"], np.int64)
        for places, weight, docs, counts in zip(*(lists[c].to_pylist() for c in ("places", "weight", "docs", "counts"))):
            at, tf = np.frombuffer(docs, np.uint16), np.frombuffer(counts, np.int64)
            scores[np.ix_(places, at)] += weight * (1000000000 * tf // (1000 * tf + 8 * norms[at]))
        if len(norms) > best:
            # Later stages add less than a million times their terms' weights.
            rest = np.zeros(BUNDLE, np.int64)
            for later in row["rest"] or []:
                if later["owner"] > owner:
                    rest[later["place"]] += 1000000 * later["weight"]
            least = np.partition(scores, -best, axis=1)[:, -best]
            scores[scores < (least - rest)[:, None]] = 0
        at = np.flatnonzero(scores)
        for name, value in (("at", at.astype(np.int32)), ("scores", scores.reshape(-1)[at])):
            carried = carried.set_column(carried.schema.get_field_index(name), name, pa.array([value.tobytes()]))
        return carried
    return run


def _best(best: int):
    """The highest scores of each place in a bundle, equal ones by ascending key."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                keys = batch.column("keys").slice(i, 1).flatten()
                at, scores = (np.frombuffer(batch.column(c)[i].as_py(), t) for c, t in (("at", np.int32), ("scores", np.int64)))
                place, doc = np.divmod(at, max(1, len(keys)))
                order = np.lexsort((pc.rank(keys).to_numpy()[doc], -scores, place))
                place, doc, scores = place[order], doc[order], scores[order]
                top = np.arange(len(place)) - np.searchsorted(place, place) < best
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.full(top.sum(), batch.column("bundle")[i].as_py(), np.int64)), pa.array(place[top], pa.int32()),
                    keys.take(pa.array(doc[top])), pa.array(scores[top])], ["bundle", "place", "key", "score"])
    return run


def search(docs: DataFrame, items: DataFrame, best: int = 10, key: str = "doc_id", item: str = "item_id", text: str = "text") -> DataFrame:
    """``item``, ``rank`` (from 1), ``key`` and ``score`` of each item's ``best`` documents that share a term with it.

    A null or empty text has no term: such an item gets no row, such a document is never found. Rows of one item key
    are one item with all their terms; each row of ``docs`` is a document of its own, also if its key is repeated or
    null (nulls come last among equal scores). Other columns are not read. Empty tables give an empty result.
    """
    asked = _asked(items, item, text)
    index = _index(docs, key, text, _filter(asked))
    blocks, postings = index.where("term is null"), index.where("term is not null")
    total = blocks.agg(F.coalesce(F.sum("df"), F.lit(0)), F.coalesce(F.sum("length"), F.lit(0))).first()
    documents, length = total[0], max(1, total[1])

    df = postings.groupBy("term").agg(F.sum("df").alias("df"))
    weight = F.floor(1000 * F.log((F.lit(2.0) * documents + 2) / (2 * F.col("df") + 1))).cast("long")
    owner = sum(((F.col("df") >= share * documents).cast("int") for share in OWNERS), F.lit(0))
    weighed = written(asked.join(df.select("term", weight.alias("weight"), owner.alias("owner")), "term"), "term-owners")
    owned = weighed.groupBy("term", "bundle", "weight", "owner").agg(F.collect_list("place").alias("places"))
    rest = weighed.groupBy("bundle", "place", "owner").agg(F.sum("weight").alias("weight")).groupBy("bundle").agg(
        F.collect_list(F.struct("place", "owner", "weight")).alias("rest"))

    # Every bundle meets every block once: the items are the stated queries, and a bundle is one row.
    carried = blocks.crossJoin(rest).select(
        F.col("block").alias("block"), F.col("bundle").alias("bundle"), F.col("counts").alias("sizes"), "keys", "rest", F.lit(b"").alias("at"), F.lit(b"").alias("scores"))
    for number in range(len(OWNERS) + 1):
        lists = postings.join(owned.where(F.col("owner") == number), "term").select(
            F.col("block").alias("block"), F.col("bundle").alias("bundle"), "places", "weight", "docs", "counts")
        carried = carried.groupBy("block", "bundle").cogroup(lists.groupBy("block", "bundle")).applyInArrow(
            _stage(number, best, documents, length), carried.schema)
    kind = docs.schema[key].dataType.simpleString()
    found = carried.mapInArrow(_best(best), f"bundle long, place int, key {kind}, score long")
    order = Window.partitionBy("bundle", "place").orderBy(F.desc("score"), F.asc_nulls_last("key"))
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)
    names = asked.select("bundle", "place", "item").distinct()
    return ranked.join(names, ["bundle", "place"]).select(F.col("item").alias(item), "rank", F.col("key").alias(key), "score")
