"""Click budgets over several micro-batches. Ads and times are invented."""

import os
import tempfile

from pyspark.sql import functions as F

from adpulse.streaming.budgets import spent_budgets, start_budgets

DAY = 1_704_067_200  # 2024-01-01T00:00:00Z


def test_late_clicks_move_the_moment_back_and_retries_count_once(spark):
    root = tempfile.mkdtemp(prefix="adpulse-budgets-")

    def arrive(*clicks):
        df = spark.createDataFrame(clicks, "adId string, s long").select("adId", F.timestamp_seconds(F.col("s") + DAY).alias("timestamp"))
        df.coalesce(1).write.mode("append").parquet(f"{root}/in")
        stream = spark.readStream.schema(df.schema).parquet(f"{root}/in")
        start_budgets(stream, 3, f"{root}/out", f"{root}/checkpoint", {"availableNow": True}).awaitTermination()
        return sorted((r.adId, r.day.isoformat(), int(r.at) - DAY, r.clicks, r.over) for r in
                      spent_budgets(spark, f"{root}/out", 3).withColumn("at", F.unix_seconds("reached_at")).collect())

    assert arrive((None, 4)) == [] and not os.path.exists(f"{root}/out")  # nothing is written for no ad
    assert arrive(("a", 10), ("a", 20), ("b", 5), (None, 1), (None, 2), (None, 3)) == []
    assert arrive(("a", 40), ("b", 86_400), ("b", 86_401)) == [("a", "2024-01-01", 40, 3, 0)]
    late = [("a", "2024-01-01", 20, 5, 2), ("b", "2024-01-02", 86_402, 3, 0)]
    assert arrive(("a", 15), ("a", 50), ("b", 86_402)) == late

    # The same micro-batch once more, as after a failure before its commit.
    newest = max(int(n) for n in os.listdir(f"{root}/checkpoint/commits") if n.isdigit())
    for name in (f"{newest}", f".{newest}.crc"):
        os.remove(f"{root}/checkpoint/commits/{name}")
    stream = spark.readStream.schema("adId string, timestamp timestamp").parquet(f"{root}/in")
    start_budgets(stream, 3, f"{root}/out", f"{root}/checkpoint", {"availableNow": True}).awaitTermination()
    assert spent_budgets(spark, f"{root}/out", 3).where("adId = 'a'").first().clicks == 5
