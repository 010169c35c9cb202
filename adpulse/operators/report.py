"""The stored per-ad window report: cleaning, merging, auditing, rolling up."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adpulse.functions.timefmt import utc_day
from adpulse.operators.counts import flatten_window
from adpulse.sources.versioned import VersionedTable

REPORT_COLUMNS = ["window_start", "window_end", "adId", "count", "time"]


def stored_counts(report: DataFrame) -> DataFrame:
    """The stored report, one row per (window_start, adId): a key a restart
    appended twice keeps its largest count. The window may be a struct or, as
    the report job writes it, two columns."""
    flat = flatten_window(report) if "window" in report.columns else report
    g = flat.groupBy("window_start", "adId").agg(
        F.max_by(F.struct("count", "window_end"), "count").alias("_m"))
    return g.select("window_start", F.col("_m.window_end").alias("window_end"), "adId",
                    F.col("_m.count").alias("count"), F.lit("").alias("time"))


def _same_key(left: DataFrame, right: DataFrame):
    return (left["window_start"] == right["window_start"]) & left["adId"].eqNullSafe(right["adId"])


def upsert(stored: DataFrame, fresh: DataFrame) -> DataFrame:
    """Fresh rows replace stored rows of the same (window_start, adId);
    stored keys without a fresh row stay. ``stored`` must already hold one
    row per key (see ``stored_counts``)."""
    s = stored.alias("s")
    n = fresh.alias("n")
    j = s.join(n, _same_key(s, n), "full_outer")
    has_new = F.col("n.window_start").isNotNull()

    def pick(c: str):
        return F.when(has_new, F.col(f"n.{c}")).otherwise(F.col(f"s.{c}")).alias(c)

    return j.select(pick("window_start"), pick("window_end"), pick("adId"), pick("count"),
                    F.lit("").alias("time"))


def merge_into(table: VersionedTable, fresh: DataFrame) -> DataFrame:
    """Replaces the stored report by itself with the ``fresh`` counts merged
    in, partitioned by the window's UTC date."""
    merged = upsert(stored_counts(table.read()), fresh)
    return table.replace(merged.withColumn("window_date", utc_day(F.col("window_start"))), "window_date")


def audit(stored: DataFrame, recomputed: DataFrame) -> DataFrame:
    """Stored against recomputed counts over the time both cover: window
    starts from the first recomputed to the last stored one."""
    lo = recomputed.select(F.min("window_start")).scalar()
    hi = stored.select(F.max("window_start")).scalar()
    s = stored.select("window_start", "adId", F.col("count").alias("stored_count")).alias("s")
    r = recomputed.select("window_start", "adId", F.col("count").alias("recomputed_count")).alias("r")
    j = s.join(r, _same_key(s, r), "full_outer").select(
        F.coalesce(F.col("s.window_start"), F.col("r.window_start")).alias("window_start"),
        F.when(F.col("s.window_start").isNotNull(), F.col("s.adId")).otherwise(F.col("r.adId")).alias("adId"),
        "stored_count", "recomputed_count")
    out = j.filter((F.col("window_start") >= lo) & (F.col("window_start") <= hi))
    diff = F.coalesce("recomputed_count", F.lit(0)) - F.coalesce("stored_count", F.lit(0))
    return out.select("window_start", "adId", "stored_count", "recomputed_count", diff.alias("diff"))


def daily_totals(stored: DataFrame) -> DataFrame:
    """Per (UTC day of window start, adId): clicks and windows with a row."""
    return stored.withColumn("day", utc_day(F.col("window_start"))).groupBy("day", "adId").agg(
        F.sum("count").alias("clicks"), F.count(F.lit(1)).alias("windows"))
