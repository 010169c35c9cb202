"""Counting: deliveries, fan-out, per-ad window counts and daily reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adpulse.functions.timefmt import utc_day


def deliveries(df: DataFrame, time_col: str = "timestamp") -> DataFrame:
    """How often each (impId, time) was delivered; null equals null."""
    return df.groupBy("impId", time_col).agg(F.count(F.lit(1)).alias("count"))


def join_fanout(joined: DataFrame) -> DataFrame:
    """Joined rows per (impId, adId, click time); above 1 is fan-out."""
    return joined.groupBy("impId", "adId", "timestamp").agg(F.count(F.lit(1)).alias("count"))


def _impressions_per_ad(imps: DataFrame) -> DataFrame:
    return imps.groupBy("impId", "adId").agg(F.count(F.lit(1)).alias("_imps"))


def fanout_of(imps: DataFrame, clicks: DataFrame) -> DataFrame:
    """``join_fanout`` of the unbounded join on impId, without building its
    pairs. ``clicks`` holds one row per (impId, timestamp). Batch only."""
    return clicks.select("impId", "timestamp").join(_impressions_per_ad(imps), "impId").select(
        "impId", "adId", "timestamp", F.col("_imps").alias("count"))


def joined_per_ad_window(imps: DataFrame, clicks: DataFrame, window: str = "2 minutes") -> DataFrame:
    """``per_ad_window`` over the click times of the unbounded join on impId:
    each side is counted per impId first, and the counts are multiplied, so an
    impId with many events on both sides costs no pairs. Batch only."""
    per_window = clicks.groupBy("impId", F.window("timestamp", window).alias("window")).agg(
        F.count(F.lit(1)).alias("_clicks"))
    joined = per_window.join(_impressions_per_ad(imps), "impId")
    return joined.groupBy("window", "adId").agg(F.sum(F.col("_clicks") * F.col("_imps")).alias("count"))


def flatten_window(df: DataFrame, window_col: str = "window") -> DataFrame:
    """Replaces a ``window`` struct by ``window_start`` and ``window_end``."""
    others = [c for c in df.columns if c != window_col]
    return df.select(F.col(f"{window_col}.start").alias("window_start"),
                     F.col(f"{window_col}.end").alias("window_end"), *others)


def per_ad_window(df: DataFrame, time_col: str = "timestamp", window: str = "2 minutes",
                  count_name: str = "count", key: str = "adId") -> DataFrame:
    """Rows per (tumbling event-time window, key). Windows are epoch-aligned
    and half-open; rows with a null time are dropped; empty windows give no
    row. Works on a stream with a watermark on ``time_col``."""
    grouped = df.groupBy(F.window(F.col(time_col), window).alias("window"), F.col(key))
    return grouped.agg(F.count(F.lit(1)).alias(count_name))


def with_time_label(df: DataFrame, label: str = "") -> DataFrame:
    """Adds the constant ``time`` column of the stored report."""
    return df.withColumn("time", F.lit(label))


def total_per_ad(df: DataFrame) -> DataFrame:
    return df.groupBy("adId").agg(F.count(F.lit(1)).alias("count"))


def by_day(df: DataFrame, time_col: str) -> DataFrame:
    return df.withColumn("day", utc_day(F.col(time_col)))


def top_n_per_day(counts: DataFrame, n: int = 10, value: str = "clicks", key: str = "adId",
                  buckets: int = 64) -> DataFrame:
    """Ranks keys per day by ``value`` descending, ties to the smaller key
    (UTF-8 bytes); keeps ranks 1..n. ``counts`` holds one row per (day, key).

    Two stages, so no task ranks all of a day's keys: the top n within each
    (day, hash bucket of key), then the final ranking over those few
    candidates. Exact, because a day's top n are each in their bucket's top n.
    """
    order = [F.col(value).desc(), F.col(key).asc()]
    bucket = F.pmod(F.xxhash64(key), F.lit(buckets))
    first = (counts.withColumn("_b", bucket)
             .withColumn("_r", F.row_number().over(Window.partitionBy("day", "_b").orderBy(*order)))
             .filter(F.col("_r") <= n).drop("_b", "_r"))
    ranked = first.withColumn("rank", F.row_number().over(Window.partitionBy("day").orderBy(*order)))
    return ranked.filter(F.col("rank") <= n).select("day", F.col("rank").cast("int").alias("rank"), key, value)


def ratio(num: str, den: str):
    """num / den as a double; null when the denominator is 0."""
    return F.when(F.col(den) != 0, F.col(num).cast("double") / F.col(den))
