"""Repaired conversations against a search of all edits in plain Python."""

import hashlib
import heapq
import random
import re

import pytest

from eventide.llm import dialogues


def cheapest(turns):
    """Least cost, then least letters, over all edits; a turn is (role, must go, cut off)."""
    follow = {("", "s"): "s", ("", "u"): "u", ("s", "u"): "u", ("u", "a"): "ua", ("ua", "u"): "u"}
    heap, done = [(0, "", 0, "", ())], set()
    while heap:
        cost, letters, i, roles, out = heapq.heappop(heap)
        if i == len(turns) and roles in ("", "ua"):
            return cost, letters, out
        if (i, roles) in done:
            continue
        done.add((i, roles))

        def go(extra, letter, j, role, name):
            after = follow.get((roles, role)) if role else roles
            if after is not None:
                heapq.heappush(heap, (cost + extra, letters + letter, j, after, out + name))

        for name in ("user", "assistant"):
            go(5, "I", i, name[0], ((None, name),))
        if i < len(turns):
            role, gone, cut = turns[i]
            go(2, "D", i + 1, "", ())
            if not gone:
                go(5 * cut, "K", i + 1, role[:1] or "?", ((i, role),))
                for name in ("user", "assistant"):
                    go(1 + 5 * cut, "R", i + 1, name[0], ((i, name),))
    raise AssertionError


def plain(rows):
    """One row about each conversation of (conversation, turn, role, text)."""
    found = {}
    for conv, turn, role, text in rows:
        found.setdefault(conv, []).append((turn is not None, turn, " " if role is None else role, " " if text is None else text))
    out = {}
    for conv, turns in found.items():
        turns.sort(key=lambda t: (t[0], t[1] or 0, t[2], hashlib.md5(t[3].encode()).digest()))
        seen, kinds, coded = set(), [], []
        for _, _, role, text in turns:
            solid = re.findall(r"[^\x20\x09-\x0D]", text)
            fault = "blank" if not solid else "duplicate" if (role, text) in seen else "truncated" if solid[-1] not in ".!?" else None
            seen.add((role, text))
            kinds.append(fault)
            coded.append((role, fault in ("blank", "duplicate"), fault == "truncated"))
        cost, letters, left = cheapest(coded)
        numbers = {t[1] for t in turns if t[0]}
        text = "\n".join(f"{role}:{'' if i is None else turns[i][3]}" for i, role in left)
        illegal = sum(a[2][:1] + b[2][:1] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))
        out[conv] = (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0, kinds.count("blank"), kinds.count("duplicate"),
                     kinds.count("truncated"), illegal, cost, letters, hashlib.sha256(text.encode()).hexdigest())
    return out


def made_up(count, longest, seed):
    # Made up for the test: random turns with every fault, nulls and roles that do not belong there.
    pick = random.Random(seed)
    texts = ["Yes.", "No!", "why", "", " \n", None, "Ok?  ", "cut of", "Fine. "] + [f"text {i}." for i in range(40)]
    return [(conv, pick.choice([None, i, i, i, i + 1]), pick.choice(["user", "assistant", "user", "assistant", "system", "tool", None, ""]), pick.choice(texts))
            for conv in [None, *range(count)] for i in range(pick.randint(1, longest))]


@pytest.mark.parametrize("bits, count, longest", [(16, 150, 9), (2, 40, 60)])
def test_equals_all_edits(spark, monkeypatch, bits, count, longest):
    monkeypatch.setattr(dialogues, "PIECE_BITS", bits)
    rows = made_up(count, longest, bits)
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").selectExpr("*", "1 as at", "2 as conv", "3 as piece")
    edited, about = dialogues.repair(table)
    assert {r[0]: tuple(r[1:]) for r in about.collect()} == plain(rows)
    kept = edited.where("edit != 'I'")
    assert kept.count() == len(rows) and kept.select("at").distinct().count() == len(rows)


def test_costs_are_known_without_going_over_all_turns():
    codes = bytes(random.Random(1).choices(range(12), k=500))
    right = dialogues.first_costs(codes, dialogues.END)
    guess = dialogues.first_costs(codes, (0, 0, 0, 0))
    assert dialogues.first_costs(codes, dialogues.END, (0, 0, 0, 0), guess) == right


def test_empty_table(spark):
    edited, about = dialogues.repair(spark.createDataFrame([], "conv_id string, turn int, role string, text string"))
    assert edited.count() == about.count() == 0
