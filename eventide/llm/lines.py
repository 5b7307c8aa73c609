"""Removal of lines that repeat an earlier line, by an exact set-similarity join.

A line is the set of its words, rarest first. Two sets as similar as asked for share a word
among the first few of each (the prefix), lie close in size, and meet early enough in both for
the rest to suffice. Each word also flips one of 128 bits of its line's bitmap; two bitmaps never differ in more
bits than the lines do in words. Pairs that pass are compared in full. Rarity is counted over all
lines in a table of fixed size; any common order keeps the join exact. Lines that one likely earlier line
settles stay out of the join, so large groups of near copies cost no more than other lines.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.llm.tables import slices
from eventide.llm.text import buffer, mix, word_hashes
from eventide.session import written

# Slots of the word counts, 4 bytes each: what the driver holds and sends out, whatever the input.
SLOTS = 1 << 20
LINE_FIELDS = "id long, line long, n long, sum1 long, sum2 long, low long, high long, prefix array<long>, places array<int>"


def _line_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word hashes, the line each lies in, counted over the slice, and each row's first line."""
    data, offsets = buffer(texts)
    words, starts = word_hashes(data, offsets)
    breaks = np.flatnonzero(data == 10)
    # Every row has a line more than it has line breaks, an empty one too.
    first = np.arange(len(texts)) + np.searchsorted(breaks, offsets[:-1])
    return words, np.searchsorted(offsets[:-1], starts, "right") - 1 + np.searchsorted(breaks, starts), first


def _counted(rows: DataFrame) -> np.ndarray:
    def run(batches):
        total = np.zeros(SLOTS, np.int64)
        for part in slices(batches, "text"):
            total += np.bincount(_line_words(part.column("text"))[0].astype(np.int64) & (SLOTS - 1), minlength=SLOTS)
        slot = np.flatnonzero(total)
        for i in range(0, len(slot), 1 << 16):
            yield pa.RecordBatch.from_arrays([pa.array(slot[i:i + (1 << 16)]), pa.array(total[slot[i:i + (1 << 16)]])], ["slot", "n"])

    found = rows.mapInArrow(run, "slot long, n long").groupBy("slot").agg(F.least(F.sum("n"), F.lit((1 << 32) - 1)).alias("n")).toArrow()
    counts = np.zeros(SLOTS, np.uint32)
    counts[found.column("slot").to_numpy()] = found.column("n").to_numpy()
    return counts


def _sets(part: pa.RecordBatch, counts: np.ndarray):
    """Distinct words of the slice's lines, rarest first, with line numbers: words, ends, row and line of each set."""
    words, line, first = _line_words(part.column("text"))
    rarity = counts[(words & np.uint64(SLOTS - 1)).astype(np.int64)]
    order = np.lexsort((words, rarity, line))
    words, line = words[order], line[order]
    new = np.ones(len(words), bool)
    new[1:] = (words[1:] != words[:-1]) | (line[1:] != line[:-1])
    words, line = words[new], line[new]
    begins = np.flatnonzero(np.concatenate(([True], line[1:] != line[:-1]))) if len(line) else np.zeros(0, np.int64)
    row = np.searchsorted(first, line[begins], "right") - 1
    return words, np.append(begins, len(words)), row, line[begins] - first[row]


def _sketched(rows: DataFrame, counts: np.ndarray, percent: int, least: int) -> DataFrame:
    shared = rows.sparkSession.sparkContext.broadcast(counts)

    def run(batches):
        for part in slices(batches, "text"):
            words, ends, row, number = _sets(part, shared.value)
            size = np.diff(ends)
            if not len(size):
                continue
            sums = [np.add.reduceat(x, ends[:-1]).view(np.int64) for x in (words, mix(words))]
            bit, upper = np.uint64(1) << (words >> np.uint64(57) & np.uint64(63)), words >> np.uint64(63)
            low, high = (np.bitwise_xor.reduceat(bit * half, ends[:-1]).view(np.int64) for half in (upper ^ np.uint64(1), upper))
            place = np.arange(len(words)) - np.repeat(ends[:-1], size)
            inside = place <= np.repeat(size - -(-percent * size // 100), size)
            # A word counted once is in no other line.
            inside &= shared.value[(words & np.uint64(SLOTS - 1)).astype(np.int64)] > 1
            bounds = pa.array(np.concatenate(([0], np.cumsum(inside)))[ends].astype(np.int32))
            out = pa.RecordBatch.from_arrays(
                [part.column("id").take(pa.array(row)), pa.array(number), pa.array(size), *map(pa.array, sums), pa.array(low), pa.array(high),
                 pa.ListArray.from_arrays(bounds, words[inside].view(np.int64)), pa.ListArray.from_arrays(bounds, place[inside].astype(np.int32))],
                ["id", "line", "n", "sum1", "sum2", "low", "high", "prefix", "places"])
            yield out.filter(pa.array(size >= least))

    return rows.mapInArrow(run, LINE_FIELDS)


def _full(rows: DataFrame, wanted: DataFrame, counts: np.ndarray) -> DataFrame:
    """Whole word sets of the wanted lines (``id``, ``line``)."""
    shared = rows.sparkSession.sparkContext.broadcast(counts)
    chosen = rows.join(wanted.groupBy("id").agg(F.collect_set("line").alias("lines")), "id")

    def run(batches):
        for part in slices(batches, "text"):
            words, ends, row, number = _sets(part, shared.value)
            lines = [set(x) for x in part.column("lines").to_pylist()]
            keep = [i for i, (r, n) in enumerate(zip(row.tolist(), number.tolist())) if n in lines[r]]
            sets = [words[ends[i]:ends[i + 1]].view(np.int64) for i in keep]
            yield pa.RecordBatch.from_arrays(
                [part.column("id").take(pa.array(row[keep])), pa.array(number[keep]), pa.array(sets, pa.list_(pa.int64()))], ["id", "line", "words"])

    return chosen.select("id", "text", "lines").mapInArrow(run, "id long, line long, words array<long>").dropDuplicates(["id", "line"])


def repeated_lines(docs: DataFrame, percent: int = 80, least: int = 1, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``id`` and ``line`` (from 0) of each line whose word set is similar to that of an earlier line.

    Lines are ordered by document key and place. Two match if the Jaccard similarity of their
    words is at least ``percent`` / 100. Lines of fewer than ``least`` distinct words never match.
    """
    rows = docs.select(F.col(key).cast("long").alias("id"), F.col(text).cast("string").alias("text")).where("id is not null")
    counts = _counted(rows)
    same, at = ["n", "sum1", "sum2"], F.struct("id", "line")
    lines = written(_sketched(rows, counts, percent, least), "lines")
    firsts = written(lines.groupBy(*same).agg(F.min(F.struct("id", "line", "low", "high", "prefix", "places")).alias("first")).select(
        *same, "first.*"), "first-lines")
    # A set of few words is similar to none but its equals, which are grouped already.
    longer = firsts.where(percent * (F.col("n") + 1) <= 100 * F.col("n"))
    # Similar sets share at least percent / (100 + percent) of the sum of their sizes, and differ in the rest.
    apart = sum(F.bit_count(F.col(f"x.{half}").bitwiseXOR(F.col(f"y.{half}"))) for half in ("low", "high"))
    both = F.col("x.n") + F.col("y.n")
    alike = ((100 + percent) * apart <= (100 - percent) * both) & (100 * F.least("x.n", "y.n") >= percent * F.greatest("x.n", "y.n"))
    earlier = (F.col("x.id") < F.col("y.id")) | ((F.col("x.id") == F.col("y.id")) & (F.col("x.line") < F.col("y.line")))
    pair = [F.struct("x.id", "x.line").alias("at"), F.struct("y.id", "y.line").alias("at2")]

    def repeated(pairs: DataFrame) -> DataFrame:
        """The later lines (``at2``) of those pairs whose whole sets are similar."""
        wanted = pairs.select("at.*").union(pairs.select("at2.*")).distinct()
        sets = written(_full(rows, wanted, counts).select(at.alias("at"), "words"), "line-sets")
        full = pairs.join(sets, "at").join(sets.toDF("at2", "words2"), "at2")
        common = F.size(F.array_intersect("words", "words2"))
        return written(full.where(100 * common >= percent * (F.size("words") + F.size("words2") - common)).select("at2").distinct(), "similar-lines")

    # One earlier match is enough. Near copies share most pairs of rare words that follow each other, so also the pairs of
    # least hash, and most are settled by the first line with such a pair. A large group is never compared each with each.
    two = F.transform(F.slice("prefix", 1, F.greatest(F.size("prefix") - 1, F.lit(0))), lambda word, i: F.xxhash64(word, F.get("prefix", i + 1)))
    keyed = longer.select("id", "line", "n", "low", "high", F.explode(F.slice(F.array_sort(two), 1, 2)).alias("two"))
    heads = keyed.groupBy("two").agg(F.min(F.struct("id", "line", "n", "low", "high")).alias("head")).select("two", "head.*")
    closest = written(heads.alias("x").join(keyed.alias("y"), "two").where(alike & earlier).select(*pair, apart.alias("apart")).groupBy("at2").agg(
        F.min(F.struct("apart", "at"))["at"].alias("at")), "closest-lines")
    settled = repeated(closest)

    # All others meet every earlier line with a rare word of theirs. Bitmaps are compared where the words meet, so that
    # pairs of unlike lines are never shuffled.
    told = longer.join(settled.select("at2.*", F.lit(True).alias("done")), ["id", "line"], "left")
    words = told.select("id", "line", "n", "low", "high", "done", F.explode(F.arrays_zip("prefix", "places")).alias("w")).select(
        "id", "line", "n", "low", "high", F.col("w.prefix").alias("word"), (F.col("w.places") * 2 + F.when(F.col("done"), 1).otherwise(0)).alias("mark"))
    x, y = words.alias("x"), words.alias("y")
    # A word's place and whether its line is settled are one number, so that both sides are the same table, shuffled once.
    # A condition on one side alone would filter that side first and part them.
    place, place2 = F.shiftright("x.mark", 1), F.shiftright("y.mark", 1)
    unsettled = F.when(F.col("y.mark") % 2 == 1, F.col("x.mark") < 0).otherwise(earlier)
    pairs = written(x.join(y, F.col("x.word") == F.col("y.word")).where(
        alike & unsettled & ((100 + percent) * F.least(F.col("x.n") - place, F.col("y.n") - place2) >= percent * both)
    ).select(*pair).distinct(), "line-pairs")
    later = settled.union(repeated(pairs)).select("at2.*")
    near = firsts.join(later, ["id", "line"]).select(*same, F.lit(True).alias("near"))
    marked = lines.select("id", "line", *same).join(firsts.select(*same, at.alias("first")), same).join(near, same, "left")
    return marked.where(F.col("near") | (at != F.col("first"))).select("id", "line").distinct()


def without_repeated_lines(docs: DataFrame, percent: int = 80, least: int = 1, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with repeated lines taken out of ``text``, and ``removed_lines``, their number.

    The first of similar lines stays. A text that loses all its lines is empty. Null texts and
    rows with a null key stay as they are; repeated rows of one key lose the same lines.
    """
    gone = written(repeated_lines(docs, percent, least, key, text).groupBy("id").agg(F.collect_set("line").alias("_gone")), "repeated-lines")
    joined = docs.drop("removed_lines").join(gone.withColumnRenamed("id", "_id"), F.col(key) == F.col("_id"), "left")
    rest = F.array_join(F.filter(F.split(text, "\n"), lambda x, i: ~F.array_contains("_gone", i.cast("long"))), "\n")
    return joined.withColumn(text, F.when(F.col("_gone").isNull(), F.col(text)).otherwise(rest)).withColumn(
        "removed_lines", F.coalesce(F.size("_gone"), F.lit(0))).drop("_gone", "_id")
