"""Near-duplicate documents against all pairs compared in plain Python."""

import re

from eventide.llm import minhash


def shingles(text, size):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def test_components_equal_all_pairs(spark, sf_dir):
    docs = [(r.doc_id, r.text) for r in spark.read.parquet(f"{sf_dir}/documents.parquet").collect()]
    long = next(t for _, t in docs if len(t.split()) > 300).split()
    # Made up for the test: chains of ever more edited copies, short texts, nulls and blanks.
    docs += [(5000 + i, " ".join(["x%d" % k for k in range(3 * i)] + long[3 * i:300])) for i in range(12)]
    docs += [(6000, None), (6001, ""), (6002, " \n"), (6003, "Ab c"), (6004, "aB  C"), (6005, "c ab"), (6006, "ab")]
    for size, percent in ((3, 85), (5, 80)):
        sets = {i: shingles(t, size) for i, t in docs}
        parent = {i: i for i in sets}

        def top(i):
            while parent[i] != i:
                i = parent[i]
            return i

        ids = sorted(i for i in sets if sets[i])
        for k, a in enumerate(ids):
            for b in ids[k + 1:]:
                x, y = len(sets[a]), len(sets[b])
                if 100 * min(x, y) >= percent * max(x, y):
                    shared = len(sets[a] & sets[b])
                    if 100 * shared >= percent * (x + y - shared):
                        low, high = sorted((top(a), top(b)))
                        parent[high] = low
        table = spark.createDataFrame(docs, "doc_id long, text string")
        rows = minhash.near_duplicates(table, size, percent).collect()
        assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in rows} == {i: (len(s), top(i), top(i) == i) for i, s in sets.items()}
        assert len(rows) == len(docs)
    assert minhash.near_duplicates(table.where("false")).count() == 0
    twice = table.where("doc_id < 5").union(table.where("doc_id < 5")).union(spark.createDataFrame([(None, "a b")], table.schema))
    assert minhash.near_duplicates(twice).where("kept").count() == 11
