"""Ranked search against every document scored for every item in plain Python."""

import math
import re
from collections import Counter

import pytest

from eventide.llm import search

_TERM = re.compile("[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def plain(docs, items, best=10):
    def terms(text):
        return _TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))

    counts = [(key, Counter(terms(text))) for key, text in docs]
    total = sum(1 for _, c in counts if c)
    length = sum(sum(c.values()) for _, c in counts)
    df = Counter(t for _, c in counts for t in c)
    asked = {}
    for item, text in items:
        asked.setdefault(item, set()).update(terms(text))
    out = []
    for item, wanted in asked.items():
        scores = []
        for key, c in counts:
            m = 10 + 90 * sum(c.values()) * total // length if c else 0
            score = sum(math.floor(1000 * math.log((2.0 * total + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m))
                        for t in wanted if t in c)
            if score > 0:
                scores.append((-score, key is None, key))
        out += [(item, rank + 1, key, -score) for rank, (score, _, key) in enumerate(sorted(scores)[:best])]
    return sorted(out, key=str)


def test_equals_plain_scores_of_all_documents(spark, sf_dir):
    docs = [(r.doc_id, r.text) for r in spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text").collect()]
    items = [(r.item_id, r.text) for r in spark.read.parquet(f"{sf_dir}/benchmark.parquet").collect()]
    found = search.search(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    assert sorted(map(tuple, found.collect()), key=str) == plain(docs, items)


@pytest.mark.parametrize("documents, bundle", [(2, 2), (8192, 256)])
def test_odd_rows_in_many_blocks_and_bundles(spark, monkeypatch, documents, bundle):
    monkeypatch.setattr(search, "BLOCK_DOCUMENTS", documents)
    monkeypatch.setattr(search, "BUNDLE", bundle)
    # Made up for the test: nulls, blanks, repeated rows and keys, equal scores, marks inside words.
    docs = [(1, "red fox"), (2, "Red, FOX!"), (2, "red fox"), (3, None), (4, ""), (5, "fox_red den2 " * 50), (6, "über ärger"), (7, "blue"),
            (None, "red fox"), (8, "blue " * 2000), (9, "-- .."), *((i, "green grass") for i in range(20, 40))]
    items = [(1, "red fox"), (1, "blue"), (2, None), (3, ""), (4, "ÜBER über Über den2"), (None, "grass"), (5, "unknown words"), (6, "green")]
    rows = spark.createDataFrame(docs, "doc_id int, text string").selectExpr("*", "0 as term", "0 as block", "0 as score")
    found = search.search(rows, spark.createDataFrame(items, "item_id long, text string"), best=3).collect()
    assert sorted(map(tuple, found), key=str) == plain(docs, items, best=3)


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert search.search(docs.where("false"), items).count() == 0
    assert search.search(docs, items.where("false")).count() == 0
    assert search.search(docs.where("false"), items.where("false")).count() == 0
