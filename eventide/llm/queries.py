"""The corpus operators applied to whole tables, a function of ``(spark, data_dir)`` each."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm import bpe, caps, compression, languages, lines, minhash, packing, pages, quality, search, shards
from eventide.llm.tokens import vocabulary
from eventide.session import scratch_path, written
from eventide.sources.tables import read_table


def held_out(parts: int) -> Column:
    """Rows kept from training: checksum of the document id modulo ``parts`` is 2."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % parts == 2, F.lit(False))


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from the labelled ones that are not held out."""
    docs = read_table(spark, data_dir, "documents")
    found = languages.identify(docs, languages.fit(docs.where(~held_out(4))))
    return found.select("doc_id", held_out(4).alias("held_out"), "lang_pred", "score", "rejected")


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and verdict of the quality rules for every document."""
    return quality.judge(read_table(spark, data_dir, "documents"))


def token_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every document to indexed token shards and report what reading them back gives."""
    path = scratch_path(spark, "shards")
    shards.write_shards(read_table(spark, data_dir, "documents"), path, vocabulary("byte_bpe_50k.json"), end_id=0)
    return shards.read_shards(spark, path).select(
        F.col("key").alias("doc_id"), "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pieces of all documents in training sequences of at most 2048 tokens."""
    return pack_documents(read_table(spark, data_dir, "documents"))


def pack_documents(docs: DataFrame) -> DataFrame:
    """Digest of each piece: its place in its document and in its sequence, and its ids' checksum."""
    return packing.pack(docs, vocabulary("word_bpe_49k.json"), end_id=1).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("length"), F.crc32("ids").alias("ids_crc32"),
        "doc_tokens", "sequence_id", "offset")


def encoded_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    words = vocabulary("byte_bpe_50k.json")
    # Written in between, so that a core has one Python worker at a time and not one for each direction.
    ids = written(bpe.encode(read_table(spark, data_dir, "documents"), words), "token-ids")
    return bpe.decode(ids, words).select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Components of documents that share at least 85% of their three-word shingles."""
    return minhash.near_duplicates(read_table(spark, data_dir, "documents"), size=3, percent=85)


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines that repeat an earlier one."""
    return lines.without_repeated_lines(read_table(spark, data_dir, "documents")).select("doc_id", "removed_lines", "text")


def close_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and components of embeddings of equal label with a cosine of at least 0.93."""
    return caps.close_vectors(read_table(spark, data_dir, "embeddings"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every web page."""
    return pages.main_text(read_table(spark, data_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def text_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """log10 probability of every document under a model of those that are not held out."""
    return compression.score(read_table(spark, data_dir, "documents"), ~held_out(7)).withColumn("held_out", held_out(7))


def ranked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that answer each benchmark item best."""
    return search.search(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
