"""Exact dedup against a persistent index of text digests.

The index is a Parquet table bucketed and sorted by digest. A new batch is
reduced to one candidate per digest, anti-joined with the index by a sort-merge
join that does not shuffle the index, and what is left is appended.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.config import run_folder
from adpulse.sources.scratch import stored

WHITE_SPACE = r"[\x20\x09-\x0D]+"


def digest(text: Column) -> Column:
    """SHA-256 of a text without ASCII white space. A null text counts as empty."""
    return F.sha2(F.regexp_replace(F.coalesce(text, F.lit("")), WHITE_SPACE, "").cast("binary"), 256)


def digests(docs: DataFrame) -> DataFrame:
    """doc_id, n_chars (code points of the whole text) and text_sha256."""
    return docs.select("doc_id", F.length(F.coalesce("text", F.lit(""))).cast("long").alias("n_chars"),
                       digest(F.col("text")).alias("text_sha256"))


class DigestIndex:
    """Digests of all texts kept so far, with the document kept for each.

    ``path`` is a folder that outlives the session; opening it again needs the
    same number of ``buckets``.
    """

    def __init__(self, spark: SparkSession, path: str, buckets: int):
        self.spark, self.buckets = spark, buckets
        self.table = f"text_digests_{uuid.uuid4().hex}"
        spark.sql(f"CREATE TABLE {self.table} (text_sha256 STRING, keep_id BIGINT) USING parquet "
                  f"CLUSTERED BY (text_sha256) SORTED BY (text_sha256) INTO {buckets} BUCKETS LOCATION '{path}'")

    def read(self) -> DataFrame:
        return self.spark.table(self.table)

    def add(self, docs: DataFrame) -> DataFrame:
        """Adds a batch and returns its decisions, one row per row of ``docs``:
        doc_id, keep_id, group_size (rows of this batch with the same text),
        kept, text_sha256.

        A text already in the index keeps the document chosen then. Among new
        equal texts the one with the most code points stays, then the smallest
        doc_id. Null texts equal empty ones; rows that repeat a doc_id are
        counted each; an empty table gives no rows; other columns are ignored.
        """
        rows = stored(digests(docs), "text-digests")
        best = rows.groupBy("text_sha256").agg(
            F.min(F.struct((-F.col("n_chars")).alias("order"), "doc_id")).alias("best"),
            F.count(F.lit(1)).alias("group_size"))
        new = (best.select("text_sha256", F.col("best.doc_id").alias("keep_id"))
               .join(self.read().hint("merge"), "text_sha256", "left_anti"))
        (new.repartition(self.buckets, "text_sha256").sortWithinPartitions("text_sha256")
         .write.format("parquet").mode("append").bucketBy(self.buckets, "text_sha256")
         .sortBy("text_sha256").saveAsTable(self.table))
        chosen = best.select("text_sha256", "group_size").join(self.read(), "text_sha256")
        return rows.join(chosen, "text_sha256").select(
            "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
            "text_sha256")


def exact_groups(docs: DataFrame) -> DataFrame:
    """Decisions for one corpus, with an index of its own."""
    spark = docs.sparkSession
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return DigestIndex(spark, run_folder(spark, "digest-index"), buckets).add(docs)


def distinct_texts(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that stay, whole: one for each text.

    Rows are told apart by doc_id and text, so a doc_id that also has another
    text keeps that one. Of rows that repeat both, the one with the most code
    points stays. Only those are gathered by text; all others stay in place.
    """
    marks = exact_groups(docs).groupBy("doc_id", "text_sha256", "kept").agg(F.count(F.lit(1)).alias("n"))
    marked = stored(marks.where("NOT kept OR n > 1"), "text-copies")
    repeated = stored(marked.where("kept"), "text-copies")

    def same(other: DataFrame) -> Column:
        return docs["doc_id"].eqNullSafe(other["doc_id"]) & (digest(docs["text"]) == other["text_sha256"])

    rows = docs.join(repeated, same(repeated), "left_semi").select(F.struct("*").alias("row"))
    text = F.col("row.text")
    one = rows.groupBy("row.doc_id", digest(text)).agg(F.min_by("row", F.struct(-F.length(F.coalesce(text, F.lit(""))), text)).alias("row"))
    return docs.join(marked, same(marked), "left_anti").union(one.select("row.*"))
