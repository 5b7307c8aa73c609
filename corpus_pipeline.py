"""From raw documents to packed training sequences, in stages written as Parquet."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm import languages, lines, minhash, quality, queries
from eventide.session import written
from eventide.sources.tables import read_table


def _only(docs: DataFrame, chosen: DataFrame) -> DataFrame:
    """The documents whose key is chosen; one with a null key goes."""
    return docs.join(chosen.select("doc_id").distinct(), "doc_id", "left_semi").select(docs.columns)


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that are in none of the learned languages."""
    return _only(docs, languages.identify(docs, languages.fit(docs)).where("not rejected"))


def good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule."""
    return _only(docs, quality.judge(docs).where("kept"))


def new_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take out lines that repeat an earlier one, and documents that had no others."""
    left = lines.without_repeated_lines(docs).where(F.col("text").rlike(r"\S"))
    return left.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return _only(docs, minhash.near_duplicates(docs).where("kept"))


def packed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack what is left into training sequences."""
    return queries.pack_documents(docs)


STAGES = [
    ("language", known_language),
    ("quality", good_quality),
    ("lines", new_lines),
    ("near duplicates", one_of_each),
    ("packing", packed),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``data_dir``."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
