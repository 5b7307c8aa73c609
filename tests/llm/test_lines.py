"""Line removal against all pairs of lines compared in plain Python, and the whole pipeline."""

import re

import corpus_pipeline
from eventide.llm import lines


def plain(docs, percent=80, least=1):
    seen, left = [], {}
    for key, text in sorted(docs):
        kept = []
        for line in (text or "").split("\n"):
            words = set(re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), line)))
            match = len(words) >= least and any(
                100 * len(words & s) >= percent * len(words | s) for s in seen if 100 * min(len(s), len(words)) >= percent * max(len(s), len(words)))
            if len(words) >= least:
                seen.append(words)
            if not match:
                kept.append(line)
        left[key] = "\n".join(kept) if text is not None else None
    return left


def test_lines_equal_all_pairs(spark, sf_dir):
    docs = [(r.doc_id, r.text) for r in spark.read.parquet(f"{sf_dir}/documents.parquet").limit(250).collect()]
    # Made up for the test: reordered, cased and edited lines, blanks and nulls.
    docs += [(9001, "a b c d e\nE D c b a\nb c d e\na b\na b\n\n\nq b c d e"), (9002, None), (9003, ""), (9004, "a b c d e f g\nnew words only here")]
    table = spark.createDataFrame(docs, "doc_id long, text string")
    rows = lines.without_repeated_lines(table).collect()
    assert {r.doc_id: r.text for r in rows} == plain(docs)
    assert lines.without_repeated_lines(table.where("false")).count() == 0


def test_line_numbers_behind_rows_without_a_last_line(spark):
    # Made up for the test: one line repeated behind a null text, an empty one and one that ends in a line break.
    again = "first of its kind\nthe line that comes again\nlast of {} others here"
    texts = ["the line that comes again", None, again.format("seven"), "", again.format("nine") + "\n", "\n", again.format("two")]
    docs = list(enumerate(texts))
    table = spark.createDataFrame(docs, "doc_id long, text string").coalesce(1)
    assert {r.doc_id: r.text for r in lines.without_repeated_lines(table).collect()} == plain(docs)


def test_copies_of_short_lines_go(spark):
    # Made up for the test: lines of one and two words, and blank ones, which stay.
    docs = [(1, "Home\n\nread more\nmore\nhome"), (2, "more READ\n\nread less\nHome\n ")]
    found = lines.without_repeated_lines(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    assert {r.doc_id: r.text for r in found} == {1: "Home\n\nread more\nmore", 2: "\nread less\n "} == plain(docs)


def test_similar_lines_leave_no_shuffle_files_of_their_joins(spark, shuffle_files):
    # Made up for the test: lines of twelve words that differ in one.
    docs = spark.createDataFrame([(i, f"one two three four five six seven eight nine ten eleven {i}") for i in range(20)], "doc_id long, text string")
    before = shuffle_files()
    left = lines.without_repeated_lines(docs)
    # Only the word counts, a table of fixed size, may still be there.
    assert len({name.split("_")[1] for name in shuffle_files() - before}) <= 1
    assert left.where("removed_lines = 0").count() == 1


def test_near_copies_are_not_compared_each_with_each(spark, monkeypatch):
    # Made up for the test: 300 lines of twenty words that differ in one.
    texts = [" ".join(f"other{i}" if k == i % 20 else f"word{k}" for k in range(20)) for i in range(300)]
    compared, write = [], lines.written

    def counted(df, label):
        table = write(df, label)
        if "at2" in table.columns and "at" in table.columns:
            compared.append(table.count())
        return table

    monkeypatch.setattr(lines, "written", counted)
    found = lines.without_repeated_lines(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert {r.doc_id: r.text for r in found.collect()} == plain(list(enumerate(texts)))
    assert 0 < sum(compared) < 10 * len(texts)


def test_pipeline_packs_what_the_stages_leave(spark, data_root):
    table, counts = f"{data_root}/sf0.001", []
    docs = spark.read.parquet(f"{table}/documents.parquet")
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = spark.createDataFrame(stage(spark, docs, table).collect(), docs.schema)
        assert docs.columns == columns
        counts.append(docs.count())
    assert 0 < counts[3] <= counts[2] <= counts[1] < counts[0]
    packed = corpus_pipeline.run(spark, table)
    assert {r.doc_id for r in packed.collect()} == {r.doc_id for r in docs.collect()}
