"""Corpus jobs over a folder of Parquet tables: (spark, folder) -> DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.llm import bpe, exact_dedup, licenses, near_dedup, neighbours, packing, substring_dedup, suffix_dedup, toxicity, warc
from adpulse.llm.tokens import tokenizer_json
from adpulse.sources.tables import read_table


def tokenizer(name: str) -> str:
    """A tokenizer file of the folder that TOKENIZER_DIR names."""
    return tokenizer_json(os.path.join(os.environ["TOKENIZER_DIR"], name))


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents equal but for white space, and which one stays."""
    return exact_dedup.exact_groups(read_table(spark, folder, "documents"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Documents packed into training sequences of 2048 tokens, by piece."""
    pieces = packing.pack(read_table(spark, folder, "documents"), tokenizer("word_bpe_49k.json"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of each document's token ids and of the text decoded from them."""
    return bpe.round_trip_digests(read_table(spark, folder, "documents"), tokenizer("byte_bpe_50k.json"))


TOXIC_FROM = 0.7


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from the labels outside the held-out third."""
    labels = read_table(spark, folder, "labels").where(~toxicity.held_out())
    scores = toxicity.score(read_table(spark, folder, "documents"), labels)
    return scores.select("doc_id", toxicity.held_out().alias("held_out"), "score",
                         (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents linked by shingle sets that are at least 85 % alike."""
    return near_dedup.near_duplicates(read_table(spark, folder, "documents"), 85)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Writes the web pages to archives and lists the records read back."""
    return warc.archive_round_trip(read_table(spark, folder, "pages"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector."""
    vectors = read_table(spark, folder, "embeddings")
    return neighbours.nearest(vectors, vectors.where(F.col("vec_id") % 20 == 0))


def repeated_word_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without word sequences seen earlier."""
    return substring_dedup.remove_repeats(read_table(spark, folder, "documents")).select(
        "doc_id", F.col("n_tokens").alias("n_words"), "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def repeated_byte_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without byte sequences that repeat."""
    return suffix_dedup.remove_repeats(read_table(spark, folder, "documents")).select(
        "doc_id", F.col("n_tokens").alias("n_bytes"), "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Licences that each document names, and where."""
    return licenses.summary(licenses.scan(read_table(spark, folder, "documents")))
