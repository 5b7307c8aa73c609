"""Page text, close vectors and text scores on small rows that the tests make up."""

import math
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
from eventide.llm import caps, compression, pages
from pyspark.sql import functions as F


def test_article_without_furniture(spark):
    page = ("<title>T</title><nav><p>menu</p></nav><div class='cookie notice'>ok</div><article><h1>A &amp; B</h1><p>one<br>two <b>x</b><p>three"
            "<div class=comments><p>nice</p></div></article><footer>f</footer><script>'</p>'</script>")
    rows = [(1, "http://a/1", page), (2, None, None), (3, "x", ""), (4, "http://a/2", "<p>plain &lt; text")]
    found = pages.main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r.page_id: r.text for r in found} == {1: "A & B\none two x\nthree", 2: "", 3: "", 4: "plain < text"}


def test_template_of_a_host_chooses_the_text(spark):
    # Made up for the test: six pages of each host, the first with articles, the second without any such element.
    rows = [(i, f"http://a/{i}", f"<nav>menu</nav><article><h1>Title {i}</h1><p>Read in five minutes</p><p class='market-share'>Text {i} of the article</p></article>"
             f"<div class=extra>and {i}</div>") for i in range(6)]
    rows += [(i, f"http://b/{i}", f"<div class=top>on {i}</div><div class=story><h2>Title {i}</h2><em>Thanks for reading</em><p>Text {i} of a longer story</div>"
              f"<div class=end>{i} x</div>") for i in range(6, 12)]
    found = {r.page_id: r.text for r in pages.main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found == {i: f"Title {i}\nText {i} of the article" if i < 6 else f"Title {i}\nText {i} of a longer story" for i in range(12)}


def test_names_inside_an_article_hide_whole_names_only(spark):
    page = ("<article><header class='entry-header'><h1>Head</h1></header><p id='notice-period'>one<p class=related-work>two<p class='x share'>button"
            "<p>three <span class=share>tweet</span> four</p><p class=notice>cookies</p></article>")
    assert pages.page_text(page, set(), None) == "Head\none\ntwo\nthree\nfour"


def test_close_vectors_with_odd_rows(spark):
    a, b = [1.0] * 8, [1.0] * 7 + [0.9]
    rows = [(1, a, 1), (2, a, 1), (3, b, 1), (4, a, 2), (5, None, 1), (6, [0.0] * 8, 1), (7, a, None), (8, [float("nan")] * 8, 1), (9, [-1.0] * 8, 1)]
    found = caps.close_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")).collect()
    assert {r.vec_id: (r.n_links, r.component_id) for r in found} == {
        1: (2, 1), 2: (2, 1), 3: (2, 1), 4: (0, 4), 5: (0, 5), 6: (0, 6), 7: (0, 7), 8: (0, 8), 9: (0, 9)}


def test_filters_stay_small_and_find_close_vectors():
    # Made up for the test: random vectors, and partners at a cosine of 0.95.
    rng = np.random.default_rng(3)
    x, z = (v / np.linalg.norm(v, axis=1, keepdims=True) for v in rng.normal(size=(2, 2000, 64)))
    z -= (z * x).sum(axis=1, keepdims=True) * x
    y = 0.95 * x + math.sqrt(1 - 0.95 ** 2) * z / np.linalg.norm(z, axis=1, keepdims=True)
    for rows in (1000, 100_000):
        one, two = caps.filters(x, rows), caps.filters(y, rows)
        assert np.mean([len(np.intersect1d(a, b)) > 0 for a, b in zip(one, two)]) > 0.998
        held = np.unique(one, return_counts=True)[1]
        # Pairs to compare among ``rows`` vectors, for each of them.
        assert (held * (held - 1)).sum() / len(x) ** 2 * rows < 400
    apart = np.bitwise_count((caps.signs(x) ^ caps.signs(y)).view(np.uint64))
    assert apart.max() <= caps.most_apart(0.95) < 30


def test_close_vectors_equal_those_of_all_pairs(spark):
    # Made up for the test: 60 groups of vectors around a centre each, in two labels.
    rng = np.random.default_rng(4)
    vectors = (np.repeat(rng.normal(size=(60, 32)), 10, axis=0) + 0.22 * rng.normal(size=(600, 32))).astype(np.float32).astype(float)
    label = np.arange(600) % 2
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    linked = (unit @ unit.T >= 0.93) & (label[:, None] == label) & ~np.eye(600, dtype=bool)
    rows = [(i, v.tolist(), int(k)) for i, (v, k) in enumerate(zip(vectors, label))]
    found = {r.vec_id: r.n_links for r in caps.close_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")).collect()}
    links = linked.sum(axis=1)
    assert all(found[i] <= links[i] for i in range(600)) and sum(found.values()) >= 0.99 * links.sum() > 1000


def test_token_counts_and_byte_probabilities(spark):
    rows = [(1, "a b a"), (2, "B c"), (3, None)]
    found = {r.doc_id: r for r in compression.score(spark.createDataFrame(rows, "doc_id long, text string"), F.col("doc_id") == 1).collect()}
    assert [(found[i].n_tokens, found[i].n_known, found[i].train_tokens) for i in (1, 2, 3)] == [(4, 4, 4), (3, 2, 4), (1, 1, 4)]
    assert math.isclose(found[2].base_score, 2 * math.log10(2 / 8) + math.log10(1 / 8))
    after = spark.createDataFrame([(97 << compression.BITS | s, {98: 3, compression.END: 2}.get(s, 0)) for s in range(257)], "item long, n long")
    assert math.isclose(sum(r.p for r in compression.probabilities(after).collect()), 1)


def plain_score(text, training):
    """log10 probability of the text's bytes by contexts counted in plain Python."""
    def events(text):
        symbols = [256] * compression.ORDER + [*(text or "").encode(), 256]
        return [tuple(symbols[i - compression.ORDER:i + 1]) for i in range(compression.ORDER, len(symbols))]

    after, cost = defaultdict(Counter), 0.0
    for event in (e for t in training for e in events(t)):
        for k in range(compression.ORDER + 1):
            after[event[k:-1]][event[-1]] += 1
    for event in events(text):
        p = 1 / 257
        for k in range(compression.ORDER, -1, -1):
            if seen := after.get(event[k:-1]):
                p = (seen[event[-1]] + len(seen) * p) / (sum(seen.values()) + len(seen))
        cost += math.log10(p)
    return cost


def test_bytes_are_priced_after_those_before_them_across_words(spark):
    # Made up for the test: the last two texts have the same words, and no line of the training texts.
    texts = ["the old mill by the river", "", None, "by the river ran\nan old Mill wheel", "é 中", "new: the old mill by the river", "river the by mill old the new:"]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r for r in compression.score(table, F.col("doc_id") < 4).collect()}
    assert all(math.isclose(found[i].score, plain_score(t, texts[:4])) for i, t in enumerate(texts))
    assert found[5].score > found[6].score + 3 and math.isclose(found[5].base_score, found[6].base_score)


def test_a_known_line_costs_less_than_its_tokens(spark):
    # Made up for the test: 40 training lines, one of them twice; the last two texts are scored only.
    lines = [" ".join(f"w{i * 7 % 31}x{k}" for k in range(9)) for i in range(40)]
    rows = [(i, line) for i, line in enumerate([*lines, lines[0], lines[3] + "\n", " ".join(reversed(lines[3].split()))])]
    found = {r.doc_id: r for r in compression.score(spark.createDataFrame(rows, "doc_id long, text string"), F.col("doc_id") < 41).collect()}
    assert found[41].base_score < found[41].score < 0
    assert found[42].score < found[41].score and math.isclose(found[42].base_score, found[41].base_score)


def test_scores_do_not_depend_on_blocks_and_shares(spark, monkeypatch):
    # Made up for the test: texts of many blocks, some longer than a window of symbols.
    texts = [None, "", *(" ".join(f"w{i * k % 13}" for k in range(1, 3 + i * 5 % 31)) for i in range(40))]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").cache()
    whole = {r.doc_id: r for r in compression.score(table, F.col("doc_id") < 30).collect()}
    for name in ("BLOCK_BYTES", "SHARE_BYTES"):
        monkeypatch.setattr(compression, name, 700)
    parts = {r.doc_id: r for r in compression.score(table, F.col("doc_id") < 30).collect()}
    assert len(parts) == len(texts) and parts == whole
    assert all(math.isclose(parts[i].score, plain_score(texts[i], texts[:30])) for i in (0, 1, 17, 41))


def test_a_context_costs_a_few_bytes_on_its_way():
    # Made up for the test.
    text = " ".join(f"{i * 7919 % 1000} and {i * 31 % 97}" for i in range(20000))
    items = np.unique(np.concatenate(list(compression._events(pa.array([text])))))
    assert len(compression._packed(np.diff(items, prepend=0))) < 3 * len(items)
