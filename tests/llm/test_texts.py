"""Language, quality, tokenization, shards and packing against plain Python versions, odd rows included."""

import re
import tracemalloc
import zlib
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from eventide.llm import bpe, languages, packing, quality, queries, shards
from eventide.llm.tokens import vocabulary
from eventide.session import scratch_path

# Texts made up for the tests: empty, null, blank, repeated, long and with special token names.
ODD = [None, "", "  ", "\n\n", "a", "a b  c \n d", "Ünï cödé, 中文 <|endoftext|> x", "x " * 5000, "y" * 3000, "one two\none two\n" * 9,
       "The cat, the dog. ### $$ | < >", "tab\there\x0bvt\xa0nbsp", "The cat, the dog. ### $$ | < >"]


@pytest.fixture(scope="module")
def odd(spark):
    rows = [(i, t, "noise") for i, t in enumerate(ODD)] + [(3, "again", None), (None, "no key", None)]
    return spark.createDataFrame(rows, "doc_id long, text string, ids string")


def library_ids(name, text):
    return Tokenizer.from_str(vocabulary(name)).encode(text or "", add_special_tokens=False).ids


def test_encoding_equals_the_library_and_decodes_back(odd):
    words = vocabulary("byte_bpe_50k.json")
    rows = bpe.decode(bpe.encode(odd, words), words).collect()
    texts = Counter((r.doc_id, t or "") for r in odd.collect() for t in [r.text])
    assert Counter((r.doc_id, r.text) for r in rows) == texts
    for r in rows:
        assert np.frombuffer(r.ids, "<u4").tolist() == library_ids("byte_bpe_50k.json", r.text)


def test_shards_read_back_in_order_and_by_key(spark, odd):
    path = scratch_path(spark, "test-shards")
    shards.write_shards(odd, path, vocabulary("byte_bpe_50k.json"), 0)
    rows = shards.read_shards(spark, path).orderBy("start").collect()
    assert [r.key for r in rows] == sorted([r.doc_id for r in odd.collect()], key=lambda k: (k is not None, k))
    at, texts = 0, {r.doc_id: r.text for r in odd.collect() if r.doc_id != 3}
    for r in rows:
        ids = np.frombuffer(r.ids, "<u4").tolist()
        assert r.start == at
        at += len(ids)
        if r.key != 3:
            assert ids == library_ids("byte_bpe_50k.json", texts[r.key]) + [0]
    assert sorted(r.key for r in shards.look_up(spark, path, [3, 5, 99]).collect()) == [3, 3, 5]


def test_an_index_takes_little_more_memory_than_its_ids():
    # Made up for the test: a million ids, most of them frequent ones.
    rng = np.random.default_rng(1)
    docs = [rng.zipf(1.3, 500).clip(0, 40_000).astype("<u2") for _ in range(2000)]
    tracemalloc.start()
    index = packing.Neighbours(docs)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 16 * 1_000_000
    held = index.doc[index.first[7]:index.first[8]].tolist()
    assert held == [i for i, d in enumerate(docs) if 7 in d] and index.df[7] == len(held)


def test_packing_covers_every_id_once_without_padding(odd):
    pieces = packing.pack(odd.where("doc_id is not null and doc_id != 3"), vocabulary("word_bpe_49k.json"), 1, window=64).collect()
    texts = {r.doc_id: r.text for r in odd.collect()}
    docs, sequences = {}, {}
    for p in pieces:
        ids = np.frombuffer(p.ids, "<u4").tolist()
        docs.setdefault(p.doc_id, []).append((p.start, ids))
        sequences.setdefault(p.sequence_id, []).append((p.offset, len(ids)))
    for doc, found in docs.items():
        assert sum((ids for _, ids in sorted(found)), []) == library_ids("word_bpe_49k.json", texts[doc]) + [1]
    for found in sequences.values():
        lengths = [n for _, n in sorted(found)]
        assert [o for o, _ in sorted(found)] == [sum(lengths[:i]) for i in range(len(lengths))]
        assert sum(lengths) in {1 << i for i in range(7)}


def counted(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    often, covered, seen, repeats = Counter(windows), set(), set(), 0
    for i, w in enumerate(windows):
        if often[w] > 1:
            covered |= set(range(i, i + 5))
    for line in (text or "").split("\n"):
        if re.search(r"[^\x20\x09-\x0D]", line):
            repeats += line in seen
            seen.add(line)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), repeats, len(covered)


def test_quality_counts_equal_plain_counts(spark, odd, sf_dir):
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    for table in (odd.where("doc_id is not null and doc_id != 3"), docs):
        texts = {r.doc_id: r.text for r in table.collect()}
        for r in quality.judge(table).collect():
            assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == counted(texts[r.doc_id])
            assert r.base_failed == (r.n_words < 10 or 100 * r.n_repeat_words > 20 * r.n_words)
            assert not (r.base_failed and r.kept)


def test_quality_verdict_follows_labels(spark, sf_dir):
    labels = {r.doc_id: r.quality for r in spark.read.parquet(f"{sf_dir}/labels.parquet").collect()}
    found = [(labels[r.doc_id], r.kept) for r in queries.quality_rules(spark, sf_dir).collect() if r.doc_id in labels and not r.base_failed]
    assert np.mean([bool(q) == k for q, k in found]) > 0.98


def test_language_on_held_out_texts(spark, sf_dir, odd):
    docs = {r.doc_id: r.lang for r in spark.read.parquet(f"{sf_dir}/documents.parquet").collect()}
    rows = queries.language_id(spark, sf_dir).collect()
    assert len(rows) == len(docs)
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 4 == 2) and 0 <= r.score <= 1 for r in rows)
    assert np.mean([r.lang_pred == docs[r.doc_id] for r in rows if r.held_out]) > 0.97
    model = languages.fit(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    found = {r.doc_id: r for r in languages.identify(odd, model).collect()}
    assert found[0].lang_pred == found[1].lang_pred == "und" and found[1].rejected


def test_texts_in_no_learned_language_are_rejected(spark, sf_dir):
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text", "lang")
    # Made up for the test: texts of random Latin letters.
    letters = np.random.default_rng(7).choice(list("abcdefghijklmnopqrstuvwxyz     "), (100, 900))
    noise = spark.createDataFrame([(-1 - i, "".join(x), "none") for i, x in enumerate(letters.tolist())], docs.schema)
    table = docs.union(noise)
    langs = {r.doc_id: r.lang for r in table.collect()}
    for left_out in ("de", "fr"):
        model = languages.fit(docs.where(docs.lang != left_out))
        found = [(langs[r.doc_id], r.rejected) for r in languages.identify(table, model).collect()]
        assert np.mean([rejected for lang, rejected in found if lang == left_out]) > 0.95
        assert all(rejected for lang, rejected in found if lang == "none")
        assert np.mean([rejected for lang, rejected in found if lang not in (left_out, "none")]) < 0.01


def test_empty_tables(spark, odd):
    none, words = odd.where("false"), vocabulary("byte_bpe_50k.json")
    assert bpe.encode(none, words).count() == packing.pack(none, vocabulary("word_bpe_49k.json"), 1).count() == 0
    assert quality.judge(none).count() == languages.identify(odd, languages.fit(none.withColumn("lang", none.ids))).where("not rejected").count() == 0
    path = scratch_path(spark, "test-none")
    shards.write_shards(none, path, words, 0)
    assert shards.read_shards(spark, path).count() == 0
