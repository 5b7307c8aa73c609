"""Cheapest repair of conversations whose turns are blank, repeated, cut off or out of order.

A sound conversation is an optional system turn and then pairs of a user's and an assistant's turn. The
cheapest edits are a shortest path through the four states in which such a conversation can be. Turns lie in
order in pieces of bounded length, so a very long conversation spreads over many tasks:

1. Every piece works out from its end what each state would still cost at its start. Where another piece follows,
   it first supposes equal costs there.
2. Pieces take their successor's costs and go over their turns again, until the old and the new costs differ
   only by a constant: from there on nothing changes. This is repeated until no piece gets other costs.
3. With these costs each piece traces its edits from every state it may start in, and the true states follow
   from piece to piece.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventide.session import written

# A piece holds at most 2 ** PIECE_BITS turns.
PIECE_BITS = 16
DELETE, RENAME, INSERT, CUT_OFF = 2, 1, 5, 5

# States: nothing yet, after the system turn, after a user's turn, after an assistant's turn. A code is a turn's
# initial (s, u, a or another) plus 4 if it is cut off, or 8 if it must go.
_KEPT = ({0: 1}, {0: 2, 1: 2, 3: 2}, {2: 3}, {})
_NEXT = (2, 2, 3, 2)
_ROLE = ("user", "user", "assistant", "user")
_FOLLOW = {(0, 1), (1, 2), (2, 1)}
END = (0, 2 * INSERT, INSERT, 0)


def _choices(code: int, after: tuple, state: int) -> list[tuple]:
    """Cost to the end, edit, state after it and own cost of what can be done with a turn, in the order of the edits' letters."""
    found = [(DELETE + after[state], "D", state, DELETE)]
    if code < 8:
        cut_off = CUT_OFF * (code >= 4)
        if state in _KEPT[code % 4]:
            to = _KEPT[code % 4][state]
            found.append((cut_off + after[to], "K", to, cut_off))
        found.append((RENAME + cut_off + after[_NEXT[state]], "R", _NEXT[state], RENAME + cut_off))
    return found


@lru_cache(1 << 16)
def _before(code: int, after: tuple) -> tuple:
    """Costs to the end from each state before a turn, given those after it."""
    costs = [min(_choices(code, after, state))[0] for state in range(4)]
    for _ in range(3):
        costs = [min(cost, INSERT + costs[_NEXT[state]]) for state, cost in enumerate(costs)]
    return tuple(costs)


@lru_cache(1 << 16)
def _level(costs: tuple) -> tuple:
    return tuple(cost - min(costs) for cost in costs)


@lru_cache(1 << 16)
def _edits(code: int, after: tuple, state: int) -> tuple[tuple, int, int]:
    """Edits (letter and new role) up to and with a turn, the state after them and their cost; the least letters of the cheapest."""
    costs, steps, paid = _before(code, after), (), 0
    while True:
        options = [c for c in _choices(code, after, state) if c[0] == costs[state]]
        if options and options[0][1] == "D" or INSERT + costs[_NEXT[state]] != costs[state]:
            _, letter, to, cost = options[0]
            return (*steps, (letter, _ROLE[state] if letter == "R" else None)), to, paid + cost
        steps, state, paid = (*steps, ("I", _ROLE[state])), _NEXT[state], paid + INSERT


def first_costs(codes: bytes, after: tuple, old: tuple | None = None, known: tuple | None = None) -> tuple:
    """Costs at a piece's start from those at its end, up to a constant.

    If ``known`` is the answer for the costs ``old``, turns are gone over only until both differ by a constant.
    """
    for code in reversed(codes):
        if old is not None:
            if after == old:
                return known
            old = _level(_before(code, old))
        after = _level(_before(code, after))
    return known if after == old else after


def trace(codes: bytes, after: tuple, state: int, last: bool) -> tuple[list[tuple], int, int]:
    """Edits of each turn, with those before it (and after the last one), the state after them and their cost."""
    costs = []
    for code in reversed(codes):
        costs.append(after)
        after = _level(_before(code, after))
    out, paid = [], 0
    for code in codes:
        steps, state, cost = _edits(code, costs.pop(), state)
        out.append(steps)
        paid += cost
    while last and END[state]:
        out[-1] += (("I", _ROLE[state]),)
        state, paid = _NEXT[state], paid + INSERT
    return out, state, paid


def _by_row(df: DataFrame, schema: str, run) -> DataFrame:
    """Rows that ``run`` makes of each row's values, in batches."""
    names = [part.split()[0] for part in schema.split(", ")]

    def batches(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in source:
            for start in range(0, batch.num_rows, 512):
                rows = [out for row in zip(*(c.to_pylist() for c in batch.slice(start, 512).columns)) for out in run(*row)]
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(list(c), type=kinds[n]) for n, c in zip(names, zip(*rows))], names)

    kinds = {f.name: f.type for f in df.sparkSession.createDataFrame([], schema).toArrow().schema}
    return df.mapInArrow(batches, schema)


def _ordered(turns: DataFrame, conversation: str, turn: str, role: str, text: str) -> DataFrame:
    """Turns numbered by conversation and turn; a long conversation spreads over several partitions."""
    rows = turns.select(
        F.col(conversation).alias("conv"), F.col(turn).alias("turn"), F.coalesce(F.col(role).cast("string"), F.lit(" ")).alias("role"),
        F.coalesce(F.col(text).cast("string"), F.lit(" ")).alias("text")).withColumn("digest", F.unhex(F.md5("text")))
    order = ["conv", "turn", "role", "digest"]
    return written(rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("at", F.monotonically_increasing_id()), "turns")


def _faults(ordered: DataFrame) -> DataFrame:
    """The first fault of each turn (blank, duplicate, truncated or null) and its initial, without texts."""
    last = F.substring(F.rtrim("text", F.lit(" \t\n\x0b\f\r")), -1, 1)
    slim = ordered.select("conv", "turn", "role", "digest", "at", last.alias("last"))
    again = slim.groupBy("conv", "role", "digest").agg(F.min("at").alias("first"), F.count("*").alias("n")).where("n > 1").select(
        F.col("conv").alias("c"), F.col("role").alias("r"), F.col("digest").alias("d"), "first")
    same = F.col("conv").eqNullSafe(F.col("c")) & (F.col("role") == F.col("r")) & (F.col("digest") == F.col("d"))
    fault = F.when(F.col("last") == "", "blank").when(F.col("at") > F.col("first"), "duplicate").when(
        ~F.col("last").isin(".", "!", "?"), "truncated")
    return written(slim.join(again, same, "left").select(
        "conv", "turn", "at", fault.alias("fault"), F.substring("role", 1, 1).alias("initial")), "turn-faults")


def _matched(df: DataFrame, more: DataFrame) -> DataFrame:
    """Join on the conversation, also a null one, and on the piece if both have it."""
    keys = [name for name in ("conv", "piece") if name in df.columns and name in more.columns]
    more = more.withColumnsRenamed({name: f"their_{name}" for name in keys})
    return df.join(more, [F.col(name).eqNullSafe(F.col(f"their_{name}")) for name in keys]).drop(*[f"their_{name}" for name in keys])


def _hashes(repaired: DataFrame, kind: str) -> DataFrame:
    """SHA-256 of each conversation's repaired turns, taken turn by turn; a hash has to see them in order."""
    rows = repaired.select("conv", "at", "slot", F.when(F.col("edit") != "D", F.concat_ws(":", "role", "text")).alias("line"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out, current, digest = [], (), None
        for batch in batches:
            for conv, line in zip(batch.column("conv").to_pylist(), batch.column("line").to_pylist()):
                if current != (conv,):
                    out += [(current[0], digest.hexdigest())] if current else []
                    current, digest, before = (conv,), hashlib.sha256(), b""
                if line is not None:
                    digest.update(before + line.encode())
                    before = b"\n"
            yield pa.RecordBatch.from_arrays([pa.array([c for c, _ in out], batch.column("conv").type), pa.array([h for _, h in out], pa.string())], names)
            out = []
        if current:
            yield pa.RecordBatch.from_arrays([pa.array([current[0]], batch.column("conv").type), pa.array([digest.hexdigest()])], names)

    names = ["conv", "repaired_sha256"]
    return rows.repartition("conv").sortWithinPartitions("conv", "at", "slot").mapInArrow(run, f"conv {kind}, repaired_sha256 string")


def _neighbour(value: str | Column, back: bool) -> Column:
    order = Window.partitionBy("conv").orderBy("piece")
    return (F.lead if back else F.lag)(value).over(order)


def _costs_after(pieces: DataFrame) -> DataFrame:
    """For each piece the costs after it, once no piece gets other ones."""
    schema = f"conv {pieces.schema['conv'].dataType.simpleString()}, piece long, after array<int>, first array<int>"
    ends = pieces.select("conv", "piece", "codes", F.when(F.col("last"), F.array(*map(F.lit, END))).otherwise(F.array(*[F.lit(0)] * 4)))
    state = written(_by_row(ends, schema, lambda conv, piece, codes, after: [(conv, piece, after, first_costs(codes, tuple(after)))]), "piece-costs")
    while True:
        given = state.withColumn("new", F.coalesce(_neighbour("first", True), "after"))
        moved = written(given, "given-costs")
        if moved.where("new != after").isEmpty():
            return state.select("conv", "piece", "after")
        change = _matched(moved.where("new != after"), pieces.select("conv", "piece", "codes"))
        mended = _by_row(change.select("conv", "piece", "codes", "new", "after", "first"), schema, lambda conv, piece, codes, new, old, first: [
            (conv, piece, new, first_costs(codes, tuple(new), tuple(old), tuple(first)))])
        state = written(moved.where("new = after").select("conv", "piece", "after", "first").unionByName(mended), "piece-costs")


def _start_states(pieces: DataFrame) -> DataFrame:
    """The state in which each piece starts, from the states in which it ends for every start."""
    schema = f"conv {pieces.schema['conv'].dataType.simpleString()}, piece long, ends array<int>"
    ends = _by_row(pieces.select("conv", "piece", "codes", "after"), schema, lambda conv, piece, codes, after: [
        (conv, piece, [trace(codes, tuple(after), state, False)[1] for state in range(4)])])
    state = written(ends.withColumn("start", F.lit(0)), "piece-starts")
    while True:
        moved = written(state.withColumn("new", F.coalesce(_neighbour(F.get("ends", F.col("start")), False), F.lit(0))), "given-starts")
        if moved.where("new != start").isEmpty():
            return state.select("conv", "piece", "start")
        state = moved.select("conv", "piece", "ends", F.col("new").alias("start"))


def repair(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> tuple[DataFrame, DataFrame]:
    """The edited turns of all conversations, and one row about each conversation.

    Turns count in their order, those without a number first, equal numbers by role and text. A null role or text is
    one space; the turns without a conversation are one conversation. Only the first letter of a role counts. Blank turns
    and repeats of an earlier role and text are deleted; deleting costs 2, another role 1, an inserted turn without text 5,
    keeping a turn that ends without ``.``, ``!`` or ``?`` 5. Among the cheapest edits those with the least letters win.

    Turns: ``conversation``, ``at`` and ``slot`` (their order), ``edit`` (K keep, R other role, D delete, I insert), ``role``, ``text``.
    Conversations: ``conversation``, ``gaps`` (numbers missing between the first and the last), ``blank``, ``duplicate``,
    ``truncated``, ``illegal`` (neighbours that cannot follow each other), ``cost``, ``audit`` (the edits' letters) and
    ``repaired_sha256`` of the repaired turns as ``role:text`` lines. Both are empty for an empty table.
    """
    ordered = _ordered(turns, conversation, turn, role, text)
    kind = ordered.schema["conv"].dataType.simpleString()
    faults = _faults(ordered)
    code = F.coalesce(F.when(F.col("fault") == "truncated", 4).when(F.col("fault").isNotNull(), 8), F.lit(0)) + F.coalesce(
        F.when(F.col("initial") == "s", 0).when(F.col("initial") == "u", 1).when(F.col("initial") == "a", 2), F.lit(3))
    codes = F.unhex(F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("at", code.alias("code")))), lambda c: F.lpad(F.hex(c["code"]), 2, "0")), ""))
    pieces = faults.groupBy("conv", F.shiftright("at", PIECE_BITS).alias("piece")).agg(F.min("at").alias("at"), codes.alias("codes"))
    pieces = written(pieces, "pieces")
    ends = pieces.select("conv", "piece").withColumn("last", _neighbour("piece", True).isNull())
    pieces = written(_matched(pieces, ends), "pieces")
    pieces = written(_matched(pieces, _costs_after(pieces)), "pieces")
    pieces = written(_matched(pieces, _start_states(pieces)), "pieces")

    def edits(conv, at, codes, after, start, last):
        for i, steps in enumerate(trace(codes, tuple(after), start, last)[0]):
            for slot, (letter, name) in enumerate(steps):
                yield conv, at + i, slot, letter, name

    def summary(conv, piece, codes, after, start, last):
        steps, _, cost = trace(codes, tuple(after), start, last)
        illegal = sum((a % 4, b % 4) not in _FOLLOW for a, b in zip(codes, codes[1:]))
        yield conv, piece, cost, illegal, codes[0] % 4, codes[-1] % 4, "".join(letter for turn in steps for letter, _ in turn)

    given = ["codes", "after", "start", "last"]
    found = _by_row(pieces.select("conv", "at", *given), f"conv {kind}, at long, slot int, edit string, name string", edits)
    own = ordered.select(F.col("at").alias("own"), F.col("role").alias("old"), "text")
    repaired = written(found.join(own, (F.col("at") == F.col("own")) & (F.col("edit") != "I"), "left").select(
        "conv", "at", "slot", "edit", F.coalesce("name", "old").alias("role"), F.coalesce("text", F.lit("")).alias("text")), "repaired")

    parts = _by_row(pieces.select("conv", "piece", *given), f"conv {kind}, piece long, cost long, illegal long, head int, tail int, audit string", summary)
    ahead = _neighbour("tail", False)
    broken = ahead.isNotNull() & ~(F.concat(ahead, "head").isin([f"{a}{b}" for a, b in sorted(_FOLLOW)]))
    costs = written(parts, "piece-edits").withColumn("broken", broken.cast("long")).groupBy("conv").agg(
        F.sum("cost").alias("cost"), F.sum(F.col("illegal") + F.col("broken")).alias("illegal"),
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("piece", "audit"))), lambda p: p["audit"]), "").alias("audit"))
    numbers = faults.groupBy("conv", "turn").agg(*[F.count_if(F.col("fault") == name).alias(name) for name in ("blank", "duplicate", "truncated")])
    counts = numbers.groupBy("conv").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count("turn"), F.lit(0)).cast("long").alias("gaps"),
        *[F.sum(name).alias(name) for name in ("blank", "duplicate", "truncated")])
    about = _matched(_matched(counts, costs), _hashes(repaired, kind))
    return (repaired.withColumnRenamed("conv", conversation), about.select(
        F.col("conv").alias(conversation), "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired_sha256"))
