"""Live click budgets: which ads have had their clicks for the day."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adpulse.functions.timefmt import utc_day
from adpulse.streaming.jobs import latest_revisions

AD_DAY = ["day", "adId"]
SCHEMA = "adId string, clicks bigint, earliest array<timestamp>, batch bigint, day date"


def _known(spark: SparkSession, path: str) -> DataFrame:
    try:
        return spark.read.schema(SCHEMA).parquet(path)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], SCHEMA)


def start_budgets(clicks: DataFrame, budget: int, path: str, checkpoint: str, trigger: dict | None = None):
    """Follows ``clicks`` (adId, timestamp; each click once) against a budget
    of clicks per ad and UTC day.

    Each micro-batch appends the new state of the ads it touched to the
    changelog at ``path``: the day's clicks so far and the earliest ``budget``
    click times, so a late click moves the moment the budget was reached. A
    retried micro-batch builds on earlier ones only and replaces its own
    output. It reads the changes of the days it has clicks for, not of others.
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        new = batch.where("adId IS NOT NULL").select(utc_day(F.col("timestamp")).alias("day"), "adId", "timestamp").persist()
        days = [r.day for r in new.select("day").distinct().collect()]
        if not days:  # only the watermark moved: no ad has changed
            new.unpersist()
            return
        before = _known(spark, path).where(F.col("day").isin(days) & (F.col("batch") < batch_id))
        before = latest_revisions(before.withColumnRenamed("batch", "batch_id"), AD_DAY).join(
            new.select(*AD_DAY).distinct(), AD_DAY, "left_semi")
        counts = (new.groupBy(*AD_DAY).agg(F.count(F.lit(1)).alias("clicks")).union(before.select(*AD_DAY, "clicks"))
                  .groupBy(*AD_DAY).agg(F.sum("clicks").alias("clicks")))
        # The rank limit is applied before the shuffle too: a busy ad sends few rows.
        times = new.union(before.select(*AD_DAY, F.explode("earliest")))
        rank = F.row_number().over(Window.partitionBy(*AD_DAY).orderBy("timestamp"))
        earliest = (times.withColumn("n", rank).where(F.col("n") <= budget)
                    .groupBy(*AD_DAY).agg(F.sort_array(F.collect_list("timestamp")).alias("earliest")))
        counts.join(earliest, AD_DAY).write.mode("overwrite").partitionBy("day").parquet(f"{path}/batch={batch_id}")
        new.unpersist()

    w = clicks.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    return (w.trigger(**trigger) if trigger else w).start()


def spent_budgets(spark: SparkSession, path: str, budget: int) -> DataFrame:
    """Ads whose budget for a day is used up, as known now: when it was
    reached, the day's clicks, and how many came on top."""
    now = latest_revisions(_known(spark, path).withColumnRenamed("batch", "batch_id"), AD_DAY)
    return now.where(F.col("clicks") >= budget).select(
        *AD_DAY, F.col("earliest")[budget - 1].alias("reached_at"), "clicks", (F.col("clicks") - budget).alias("over"))
