"""Code length of texts by prediction by partial matching over bytes.

Every byte of a text, and its end, is predicted from the bytes before it, across words and lines. The counts
after the longest context are blended with the prediction of the next shorter one, down to none; a context's
weight for the shorter one is the number of different symbols seen after it. Contexts are counted over all
training texts. Each block of texts asks for its distinct contexts once; the questions of all blocks are dealt
into shares by the last bytes of the context, so that a share can price its longer contexts alone. Questions and
prices travel as compressed arrays, a few bytes for each context; prices come back in the order of the questions.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventide.llm.tables import slices
from eventide.llm.text import buffer, word_hashes
from eventide.session import written

# Bytes of context. A symbol, a byte or the end of a text, takes BITS bits of an item.
ORDER = 6
BITS = 9
END = 256
# Contexts up to this length are priced in tables, longer ones in the share of their last SHORT bytes.
SHORT = 4
# Text that asks together, and text for each share of the contexts.
BLOCK_BYTES = 12 << 20
SHARE_BYTES = 16 << 20
# Symbols handled at once inside a task.
WINDOW = 1 << 20
# Prices are whole multiples of 1 / SCALE, so their sums are exact.
SCALE = 1 << 32
ASKED = "block long, share long, size long, items binary, n binary"
PRICED = "block long, share long, size long, price binary, total long, kinds long"


def _packed(numbers: np.ndarray) -> bytes:
    """64-bit numbers, compressed with bytes of equal weight side by side."""
    return pa.compress(np.ascontiguousarray(numbers.view(np.uint8).reshape(-1, 8).T), codec="zstd", asbytes=True)


def _unpacked(rows: pa.Table, column: str) -> list[np.ndarray]:
    """The numbers in each row, ``size`` of them."""
    found = (pa.decompress(x.as_buffer(), 8 * n, codec="zstd") for x, n in zip(rows.column(column), rows.column("size").to_pylist()))
    return [np.ascontiguousarray(np.frombuffer(x, np.uint8).reshape(8, -1).T).view(np.int64).ravel() for x in found]


def _events(texts: pa.Array) -> Iterator[np.ndarray]:
    """Each symbol with its context as one number, in text order, some at a time.

    A symbol stands in the lowest bits, the one before it in the next; before a text there are ends only.
    """
    data, offsets = buffer(texts)
    ends = offsets + ORDER * np.arange(len(offsets))
    symbols, wanted = np.full(len(data) + ORDER * len(offsets), END, np.uint16), np.ones(len(data) + ORDER * len(offsets), bool)
    for k in range(ORDER):
        wanted[ends + k] = False
    symbols[wanted] = data
    wanted[ends[1:]] = True
    for a in range(ORDER, len(symbols), WINDOW):
        b = min(a + WINDOW, len(symbols))
        items = symbols[a:b].astype(np.int64)
        for k in range(1, ORDER + 1):
            items |= symbols[a - k:b - k].astype(np.int64) << BITS * k
        yield items[wanted[a:b]]


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Each token, a lower-cased word or the end of a text, as a negative number, and the row it lies in."""
    data, offsets = buffer(texts)
    words, starts = word_hashes(data, offsets)
    tokens = (np.append(words, np.zeros(len(texts), np.uint64)) | np.uint64(1 << 63)).view(np.int64)
    return tokens, np.append(np.searchsorted(offsets[:-1], starts, "right") - 1, np.arange(len(texts)))


def _merged(items: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct items in ascending order and the sum of ``n`` of each."""
    if not len(items):
        return items, n
    order = np.argsort(items)
    items = items[order]
    first = np.flatnonzero(np.concatenate(([True], items[1:] != items[:-1])))
    return items[first], np.add.reduceat(n[order], first)


def _distinct(rows: pa.RecordBatch | pa.Table, parts: Callable[[pa.Array], Iterable[np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct items of the texts, which ``parts`` takes from them, and how often each comes in training texts."""
    found = []
    for chosen, weight in ((rows.column("training"), 1), (pc.invert(rows.column("training")), 0)):
        for items in parts(pa.Table.from_arrays([rows.column("text")], ["text"]).filter(chosen).column("text").combine_chunks()):
            items = np.sort(items)
            first = np.flatnonzero(np.diff(items, prepend=~items[:1]))
            found.append((items[first], np.diff(first, append=len(items)) * weight))
    return _merged(*map(np.concatenate, zip(*found)))


def _questions(rows: pa.Table, shares: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct tokens and events of a block by share, ascending in each, how often they come in training, and the bounds of the shares."""
    items, n = _distinct(rows, lambda texts: chain([_tokens(texts)[0]], _events(texts)))
    share = np.where(items < 0, (items & 0xFFFFFFFF) % shares, _share(items >> BITS & ((1 << BITS * SHORT) - 1), shares))
    order = np.argsort(share, kind="stable")
    return items[order], n[order], np.searchsorted(share[order], np.arange(shares + 1))


def _values(known: np.ndarray, value: np.ndarray, items: np.ndarray) -> np.ndarray:
    """The value of each item, all of which are among the ascending known ones."""
    order = np.argsort(items)
    found = np.empty(len(items), value.dtype)
    found[order] = value[np.searchsorted(known, items[order])]
    return found


def _summed(parts: Iterable[np.ndarray], bounds: np.ndarray) -> np.ndarray:
    """Sums between ascending bounds of whole numbers that come in parts."""
    upto, start, total = np.zeros(len(bounds), np.int64), 0, 0
    for part in parts:
        sums = np.cumsum(np.append(total, part))
        a, b = np.searchsorted(bounds, start), np.searchsorted(bounds, start + len(part), "right")
        upto[a:b] = sums[bounds[a:b] - start]
        start, total = start + len(part), sums[-1]
    return np.diff(upto)


def _share(context, shares: int):
    """The share of a context of SHORT bytes: an array's, or a column's."""
    product = context * 0x5851F43
    return F.shiftright(product, 20) % shares if isinstance(context, Column) else (product >> 20) % shares


def _blended(items: np.ndarray, n: np.ndarray, shorter: np.ndarray) -> np.ndarray:
    """Probabilities of sorted items after their contexts, given those after the next shorter ones."""
    context = items >> BITS
    first = np.flatnonzero(np.concatenate(([True], context[1:] != context[:-1])))
    size = np.diff(np.append(first, len(items)))
    total, kinds = (np.repeat(np.add.reduceat(x, first), size) for x in (n, (n > 0).astype(np.int64)))
    return np.where(total > 0, (n + kinds * shorter) / np.maximum(total + kinds, 1), shorter)


def _prices(items: np.ndarray, n: np.ndarray, known: np.ndarray, p: np.ndarray) -> np.ndarray:
    """-log10 of the probability of sorted events, given ``p`` of the ``known`` ones with SHORT bytes of context."""
    levels = [(items, n, None)]
    for k in range(ORDER, SHORT, -1):
        shorter, place = np.unique(levels[-1][0] & ((1 << BITS * k) - 1), return_inverse=True)
        levels.append((shorter, np.bincount(place, levels[-1][1], len(shorter)).astype(np.int64), place))
    order = np.argsort(known)
    value = p[order][np.searchsorted(known[order], levels[-1][0])]
    for (longer, times, _), (_, _, place) in zip(levels[-2::-1], levels[:0:-1]):
        value = _blended(longer, times, value[place])
    return np.rint(-np.log10(value) * SCALE).astype(np.int64)


def probabilities(events: DataFrame, order: int = ORDER) -> DataFrame:
    """``item`` and ``p``, its last symbol's probability after the ``order`` others, for events counted ``n`` times in training, or never."""
    levels = [events]
    for k in range(order, 0, -1):
        shorter = F.col("item").bitwiseAND((1 << BITS * k) - 1).alias("item")
        levels.append(written(levels[-1].groupBy(shorter).agg(F.sum("n").alias("n")), f"contexts-{k - 1}"))
    # A context has at most END + 1 rows.
    same = Window.partitionBy(F.shiftright("item", BITS))
    p = None
    for k, level in enumerate(reversed(levels)):
        counted = level.select("item", "n", F.sum("n").over(same).alias("total"), F.count_if(F.col("n") > 0).over(same).alias("kinds"))
        if p is None:
            counted = counted.withColumn("shorter", F.lit(1 / (END + 1)))
        else:
            counted = counted.withColumn("part", F.col("item").bitwiseAND((1 << BITS * k) - 1)).join(p.toDF("part", "shorter"), "part")
        blended = (F.col("n") + F.col("kinds") * F.col("shorter")) / (F.col("total") + F.col("kinds"))
        p = written(counted.select("item", F.when(F.col("total") > 0, blended).otherwise(F.col("shorter")).alias("p")), f"probabilities-{k}")
    return p


def score(docs: DataFrame, training: Column, key: str = "doc_id", text: str = "text") -> DataFrame:
    """log10 probability of every whole text under a model of the texts where ``training`` holds.

    Returns ``key``, ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score`` (add-one token frequencies) and
    ``score`` for each row. Tokens are lower-cased words and one end per text; a null text is its end alone.
    """
    rows = docs.select(F.col(key).alias("key"), F.coalesce(training, F.lit(False)).alias("training"), F.col(text).cast("string").alias("text"))
    kind = rows.schema["key"].dataType.simpleString()
    size = rows.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    shares = 1 + size // SHARE_BYTES
    blocks = rows.withColumn("block", F.pmod(F.xxhash64("key", "text"), F.lit(1 + size // BLOCK_BYTES)))

    def shortened(batches):
        for part in slices(batches, "text", BLOCK_BYTES):
            items, n = _distinct(part, lambda texts: (x & ((1 << BITS * (SHORT + 1)) - 1) for x in _events(texts)))
            yield pa.RecordBatch.from_arrays([pa.array(items), pa.array(n)], ["item", "n"])

    def counted(texts: pa.Table) -> pa.Table:
        items, n, cuts = _questions(texts, shares)
        # Every block asks every share, if only for its number of tokens.
        parts = [slice(a, b) for a, b in zip(cuts[:-1], cuts[1:])]
        return pa.table({
            "block": pa.array([texts.column("block")[0].as_py()] * shares, pa.int64()), "share": np.arange(shares), "size": np.diff(cuts),
            "items": [_packed(np.diff(items[x], prepend=0)) for x in parts], "n": [_packed(n[x]) for x in parts]})

    def priced(questions: pa.Table, short: pa.Table) -> pa.Table:
        asked = [np.cumsum(x) for x in _unpacked(questions, "items")]
        items, n = _merged(np.concatenate(asked), np.concatenate(_unpacked(questions, "n")))
        tokens = np.searchsorted(items, 0)
        value = n.copy()
        if tokens < len(items):
            value[tokens:] = _prices(items[tokens:], n[tokens:], *(short.column(x).to_numpy() for x in ("item", "p")))
        return pa.table({
            **{x: questions.column(x) for x in ("block", "share", "size")},
            "price": pa.array([_packed(value[np.searchsorted(items, x)]) for x in asked], pa.binary()),
            "total": np.full(len(asked), n[:tokens].sum()), "kinds": np.full(len(asked), np.count_nonzero(n[:tokens]))})

    def scored(texts: pa.Table, prices: pa.Table) -> pa.Table:
        total, distinct = (sum(prices.column(x).to_pylist()) for x in ("total", "kinds"))
        items = _questions(texts, shares)[0]
        order = np.argsort(items)
        items, value = items[order], np.concatenate(_unpacked(prices.sort_by("share"), "price"))[order]
        whole = texts.column("text").combine_chunks()
        tokens, row = _tokens(whole)
        n = _values(items, value, tokens)
        cost = _summed((_values(items, value, x) for x in _events(whole)), buffer(whole)[1] + np.arange(len(whole) + 1))
        return pa.table({
            key: texts.column("key"), "n_tokens": np.bincount(row, minlength=len(whole)), "n_known": np.bincount(row, n > 0, len(whole)).astype(np.int64),
            "train_tokens": np.full(len(whole), total), "base_score": np.bincount(row, np.log10((n + 1) / (total + distinct + 1)), len(whole)),
            "score": -cost / SCALE})

    events = rows.select("training", "text").mapInArrow(shortened, "item long, n long").groupBy("item").agg(F.sum("n").alias("n"))
    short = probabilities(written(events, f"contexts-{SHORT}"), SHORT).withColumn("share", _share(F.shiftright("item", BITS), shares))
    # Both steps on whole texts take the same columns, so that the texts are shuffled once.
    texts = blocks.groupBy("block")
    prices = texts.applyInArrow(counted, ASKED).groupBy("share").cogroup(short.groupBy("share")).applyInArrow(priced, PRICED)
    return texts.cogroup(prices.groupBy("block")).applyInArrow(
        scored, f"`{key}` {kind}, n_tokens long, n_known long, train_tokens long, base_score double, score double")
