"""Quality rules as a cascade that stops at the first failure, cheapest rejections first.

Everything is a native column expression. Each rule's cost and share of rejections
are measured on a sample; rules run by rejections per cost.
"""

from __future__ import annotations

import time
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SAMPLE_ROWS = 2000
WORD_END = r"[ \t\n\x0B\f\r]+"
SHINGLE = 5


@dataclass(frozen=True)
class Rule:
    """``fails`` is a condition over ``text`` and the measures of ``measured``."""

    name: str
    fails: Column


def rules() -> list[Rule]:
    """The standing rules: marks, capitals, shouting, tables and repeated lines instead of prose."""
    text, words = F.col("text"), F.col("n_words")
    return [
        Rule("symbols", F.col("n_symbols") > 0.1 * words),
        Rule("exclamations", F.regexp_count(text, F.lit("!")) > 0.3 * words),
        Rule("capitals", F.regexp_count(text, F.lit(r"\p{Lu}")) > 0.4 * F.col("word_chars")),
        Rule("repeated lines", (F.col("n_dup_lines") > 2) & (F.col("n_dup_lines") > 0.3 * F.size(F.split(text, "\n")))),
    ]


def measured(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with the counts that rules use; a null or empty text has none of anything."""
    whole = F.coalesce(F.col(text).cast("string"), F.lit(""))
    words = docs.withColumn("text", whole).withColumn(
        "_words", F.filter(F.split("text", WORD_END), lambda w: w != ""))
    n = F.size("_words")
    windows = F.when(n >= SHINGLE, F.transform(
        F.sequence(F.lit(0), n - SHINGLE), lambda i: F.xxhash64(*[F.get("_words", i + k) for k in range(SHINGLE)])))
    lines = F.filter(F.split("text", "\n"), lambda x: x.rlike(r"[^ \t\n\x0B\f\r]"))
    marked = words.withColumn("_windows", F.coalesce(windows, F.array().cast("array<bigint>"))).withColumn("_lines", lines)
    distinct = F.size(F.array_distinct("_windows"))
    # Windows found twice lie side by side once sorted; a map tells whether a window is one of them.
    ordered = marked.withColumn("_sorted", F.when(distinct < F.size("_windows"), F.sort_array("_windows")))
    twice = ordered.withColumn("_twice", F.when(F.col("_sorted").isNotNull(), F.map_from_arrays(
        *[F.array_distinct(F.filter("_sorted", lambda x, i: x == F.get("_sorted", i + 1)))] * 2)))
    starts = twice.withColumn("_starts", F.when(F.col("_twice").isNotNull(), F.filter(
        F.transform("_windows", lambda x, i: F.when(F.col("_twice")[x].isNotNull(), i)), lambda i: i.isNotNull())))
    covered = F.aggregate(
        F.transform("_starts", lambda p, i: F.least(F.lit(SHINGLE), F.coalesce(F.get("_starts", i + 1) - p, F.lit(SHINGLE)))),
        F.lit(0), lambda a, b: a + b)
    return starts.withColumns({
        "n_words": n.cast("long"),
        "word_chars": F.length(F.regexp_replace("text", WORD_END, "")).cast("long"),
        "n_symbols": F.regexp_count("text", F.lit(r"[#*$%&|<>]")).cast("long"),
        "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
        "n_repeat_words": F.coalesce(covered, F.lit(0)).cast("long"),
    }).drop("_words", "_windows", "_lines", "_sorted", "_twice", "_starts")


def ordered_rules(docs: DataFrame, found: list[Rule]) -> list[Rule]:
    """Rules by rejections per second on a sample of ``docs``."""
    sample = measured(docs.limit(SAMPLE_ROWS)).cache()
    total = max(1, sample.count())
    worth = {}
    for rule in found:
        began = time.perf_counter()
        failed = sample.where(rule.fails).count()
        worth[rule.name] = failed / total / (time.perf_counter() - began)
    sample.unpersist()
    return sorted(found, key=lambda r: -worth[r.name])


def judge(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, the measures, ``base_failed``, ``failed_rule`` (null if none) and ``kept`` for every row.

    Texts of under ten words, null ones included, and texts with over a fifth of their words in
    repeated passages fail the base rule. The others pass the cascade. Only ``key`` and ``text`` are read.
    """
    measures = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    texts = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    # A generator keeps filters on the verdict above it; pushed below, they would repeat every nested measure many times.
    rows = measured(texts).select("key", "text", F.inline(F.array(F.struct(*measures))))
    base = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    verdict = F.when(base, F.lit("base"))
    for rule in ordered_rules(texts, rules()):
        verdict = verdict.when(rule.fails, F.lit(rule.name))
    return rows.withColumns({"base_failed": base, "failed_rule": verdict}).select(
        F.col("key").alias(key), *measures, "base_failed", "failed_rule", F.col("failed_rule").isNull().alias("kept"))
