"""How long a click takes from being sent to being counted."""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

TARGET_MS = 500


def start_timed_counts(valid: DataFrame, path: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Counts a stream of valid clicks (adId, sent) per ad, and keeps when they
    were sent and when their count could first be read.

    A micro-batch adds its counts to ``path/counts``; an ad's count is their
    sum. The time is taken once they are written, and logged in ``path/shown``.
    A retried batch overwrites its own, and takes the time anew.
    """
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        per_ad = batch.groupBy("adId", F.unix_millis("sent").alias("sent_ms")).agg(F.count(F.lit(1)).alias("clicks"))
        per_ad.write.mode("overwrite").parquet(f"{path}/counts/batch={batch_id}")
        shown = batch.sparkSession.createDataFrame([(time.time_ns() // 1_000_000,)], "shown_ms long")
        shown.coalesce(1).write.mode("overwrite").parquet(f"{path}/shown/batch={batch_id}")

    w = valid.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    return (w.trigger(**trigger) if trigger else w).start()


def latency_report(spark: SparkSession, path: str, target_ms: int = TARGET_MS) -> DataFrame:
    """Per ad: clicks counted so far, the share shown within ``target_ms`` of
    being sent, and quantiles of the delay in milliseconds."""
    counts = spark.read.schema("adId string, sent_ms long, clicks long, batch long").parquet(f"{path}/counts")
    shown = spark.read.schema("shown_ms long, batch long").parquet(f"{path}/shown")
    delay = F.col("shown_ms") - F.col("sent_ms")
    each = counts.join(shown, "batch").select("adId", "clicks", delay.alias("delay"))
    quantile = lambda q: F.percentile_approx("delay", q, 10_000).alias(f"p{round(100 * q)}_ms")
    on_time = F.sum(F.when(F.col("delay") <= target_ms, F.col("clicks")).otherwise(0))
    return each.groupBy("adId").agg(F.sum("clicks").alias("clicks"), (on_time / F.sum("clicks")).alias("on_time_share"),
                                    quantile(0.5), quantile(0.99), F.max("delay").alias("max_ms"))
