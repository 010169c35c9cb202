"""Cleans a document corpus and packs it into training sequences.

Each stage takes the documents that the stage before it kept, applies one
operator of ``adpulse.llm`` to all of them, and is written to a table before
the next one starts, so a lost executor repeats one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.llm import exact_dedup, near_dedup, packing, queries, suffix_dedup, toxicity
from adpulse.sources.scratch import stored
from adpulse.sources.tables import read_table


def without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    return docs.join(dropped.select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    labels = read_table(spark, sf_dir, "labels").where(~toxicity.held_out())
    return without(docs, toxicity.score(docs, labels).where(F.col("score") >= queries.TOXIC_FROM))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return exact_dedup.distinct_texts(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return without(docs, near_dedup.near_duplicates(docs).where(~F.col("kept")))


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Takes repeated passages out of the texts; a character that a cut splits
    goes too. n_chars, where there is one, is counted anew."""
    cut = suffix_dedup.remove_repeats(docs, tuple(docs.columns))
    # Split characters turn into replacement characters. Those that were there
    # before step aside meanwhile, as a code point that no text may hold.
    aside = F.replace(F.col("kept").cast("string"), F.lit("\uFFFD"), F.lit("\uFDD0"))
    left = F.translate(F.make_valid_utf8(aside), "\uFDD0\uFFFD", "\uFFFD")
    text = F.when(F.col("n_removed") > 0, left).otherwise(F.col("carried.text"))
    changed = {"text": text, "n_chars": F.coalesce(F.length(text), F.lit(0)).cast("long")}
    return cut.select(*(changed[c].cast(docs.schema[c].dataType).alias(c) if c in changed else F.col(f"carried.`{c}`") for c in docs.columns))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return packing.pack(docs, queries.tokenizer("word_bpe_49k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("exact dedup", drop_exact_copies),
    ("near dedup", drop_near_copies),
    ("suffix dedup", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table ``documents``; returns the packed pieces."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
