"""Comparing a published topic with what its sources say it should hold."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PAIR_KEYS = ["impId", "impTimestamp", "timestamp"]
RANGES = 4096  # of impId hashes; their digests are broadcast
MISSING, REPEATED, UNEXPECTED = "missing", "repeated", "unexpected"


def _range() -> Column:
    return F.pmod(F.xxhash64("impId"), F.lit(RANGES))


def _digests(rows: DataFrame, name: str) -> DataFrame:
    total = F.sum(F.xxhash64(*PAIR_KEYS).cast("decimal(20,0)"))
    return rows.groupBy(_range().alias("range")).agg(F.struct(F.count(F.lit(1)), total).alias(name))


def audit_joined(imps: DataFrame, clicks: DataFrame, published: DataFrame) -> DataFrame:
    """Joined clicks that were not published exactly once: impId, impTimestamp,
    timestamp, status (missing, repeated or unexpected) and how often published.

    ``imps`` and ``clicks`` are the decoded source records, every pair of one
    impId is expected once; ``published`` holds the joined clicks that were
    written. Rows without an impId or a time are not compared. The ids are first
    compared as ranges, by the digest of all their pairs. Only ranges that differ
    are shuffled and matched row by row, so an audit that finds little costs
    little more than reading the topics.
    """
    def expected(side: Column) -> DataFrame:
        i, c = (x.filter(F.col("impId").isNotNull() & F.col("timestamp").isNotNull() & side).select("impId", "timestamp").distinct()
                for x in (imps, clicks))
        return i.withColumnRenamed("timestamp", "impTimestamp").join(c, "impId")

    written = published.select(*PAIR_KEYS).dropna()
    digests = _digests(expected(F.lit(True)), "due").join(_digests(written, "found"), "range", "full_outer")
    differing = [r.range for r in digests.filter(~F.col("due").eqNullSafe(F.col("found"))).select("range").collect()]  # RANGES at most
    differs = F.lit(True) if len(differing) == RANGES else _range().isin(differing)
    both = (expected(differs).withColumns({"due": F.lit(1), "published": F.lit(0)})
            .unionByName(written.filter(differs).withColumns({"due": F.lit(0), "published": F.lit(1)})))
    found = both.groupBy(*PAIR_KEYS).agg(F.max("due").alias("due"), F.sum("published").alias("published"))
    status = (F.when(F.col("due") == 0, UNEXPECTED).when(F.col("published") == 0, MISSING)
              .when(F.col("published") > 1, REPEATED))
    return found.select(*PAIR_KEYS, status.alias("status"), "published").filter(F.col("status").isNotNull())
