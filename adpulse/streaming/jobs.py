"""The streaming jobs.

* enrichment (``enriched_clicks``): decode impressions and clicks, exact
  dedup under a watermark on each input, join on impId (unbounded, or
  bounded by the impression validity window so join state is evicted),
  encode and publish keyed by adId;
* reporting (``window_report``): decode joined clicks, count per ad per
  two-minute window of click time under a watermark, append closed windows
  to Parquet partitioned by the window's UTC date, with a live update-mode
  view;
* valid clicks (``adpulse.streaming.policy_state``) feeding the same report
  and a live running total per ad;
* delivery counts (``live_deliveries``) of impressions and clicks, before any
  deduplication;
* landing (``start_landing``): validate, append decoded rows, quarantine the
  rest.

Each job only calls ``withWatermark`` on its own inputs, so operators can be
composed without redefining a watermark.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adpulse.config import DEFAULT_POLICY, Policy, Topics
from adpulse.functions.timefmt import utc_day
from adpulse.operators import counts, decode, encode
from adpulse.schemas import IMPRESSION_ATTRS, OK, PAIR_COLUMNS, RecordSchema

PUBLISHED_COLUMNS = ["impId", "impTimestamp", "timestamp", "key", "value"]


def deduplicated_impressions(imp_messages: DataFrame, lateness: str) -> DataFrame:
    imps = decode.decode_impressions(imp_messages).withColumnRenamed("timestamp", "impTimestamp")
    return imps.withWatermark("impTimestamp", lateness).dropDuplicates(["impId", "impTimestamp"])


def deduplicated_clicks(click_messages: DataFrame, lateness: str) -> DataFrame:
    clicks = decode.decode_clicks(click_messages)
    return clicks.withWatermark("timestamp", lateness).dropDuplicates(["impId", "timestamp"])


def enriched_clicks(imp_messages: DataFrame, click_messages: DataFrame, policy: Policy = DEFAULT_POLICY,
                    bounded: bool = False, click_lateness: str | None = None) -> DataFrame:
    """Joined clicks of two message streams, encoded for the joined topic.

    ``bounded`` keeps only clicks in ``[impTimestamp, impTimestamp + W)``,
    which lets Spark evict join state; unbounded join state grows forever.
    """
    imps = deduplicated_impressions(imp_messages, policy.input_lateness)
    clicks = deduplicated_clicks(click_messages, click_lateness or policy.input_lateness)
    i, c = imps.alias("i"), clicks.alias("c")
    cond = F.col("i.impId") == F.col("c.impId")
    if bounded:
        w = int(policy.imp_valid_seconds * 1000)
        cond = cond & (F.col("c.timestamp") >= F.col("i.impTimestamp")) & (
            F.col("c.timestamp") < F.col("i.impTimestamp") + F.expr(f"INTERVAL {w} MILLISECONDS"))
    joined = i.join(c, cond, "inner").select(
        F.col("i.impId").alias("impId"), *[F.col(f"i.{a}") for a in IMPRESSION_ATTRS],
        F.col("i.impTimestamp").alias("impTimestamp"), F.col("c.clickUrl").alias("clickUrl"),
        F.col("c.timestamp").alias("timestamp"))
    return encode.encode_joined(joined.select(*PAIR_COLUMNS), "iso").select(*PUBLISHED_COLUMNS)


def join_fanout_live(imp_messages: DataFrame, click_messages: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Per click, how many impressions it joined, final once the watermark on
    click time (the report lateness) has passed it. Append mode."""
    imps = deduplicated_impressions(imp_messages, policy.input_lateness)
    clicks = deduplicated_clicks(click_messages, policy.report_lateness)
    joined = imps.join(clicks, "impId", "inner")
    return joined.groupBy("impId", "adId", "timestamp").agg(F.count(F.lit(1)).alias("count"))


def approx_dedup(imp_messages: DataFrame, click_messages: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Low-latency dedup: the first impression and the first click of an
    impId to arrive are emitted at once; repeats are suppressed while the
    watermark keeps the key's state (one window plus the lateness).
    Approximates the policy windows: it keeps the first to arrive, not the
    earliest in event time, and forgets a key once the watermark passes."""
    w = f"{int(policy.imp_valid_seconds * 1000)} milliseconds"
    imps = (decode.decode_impressions(imp_messages).withWatermark("timestamp", w)
            .dropDuplicatesWithinWatermark(["impId"]))
    w = f"{int(policy.click_dedup_seconds * 1000)} milliseconds"
    clicks = (decode.decode_clicks(click_messages).withWatermark("timestamp", w)
              .dropDuplicatesWithinWatermark(["impId"]))
    i = imps.select(F.lit("impression").alias("kind"), "impId", *IMPRESSION_ATTRS,
                    F.lit(None).cast("string").alias("clickUrl"), "timestamp")
    c = clicks.select(F.lit("click").alias("kind"), "impId",
                      *[F.lit(None).cast("string").alias(a) for a in IMPRESSION_ATTRS], "clickUrl", "timestamp")
    return i.unionByName(c)


def window_report(joined_messages: DataFrame, policy: Policy = DEFAULT_POLICY,
                  drop_republished: bool = False) -> DataFrame:
    """Joined clicks per ad per report window, under the report watermark.
    Columns: window_start, window_end, adId, count, time, window_date.

    ``drop_republished`` removes joined clicks an at-least-once writer
    published twice (same impId, impTimestamp and click time) before
    counting; the dedup state is evicted by the same watermark.
    """
    j = decode.decode_joined(joined_messages).filter(F.col("timestamp").isNotNull())
    j = j.withWatermark("timestamp", policy.report_lateness)
    if drop_republished:
        j = j.dropDuplicates(["impId", "impTimestamp", "timestamp"])
    out = counts.with_time_label(counts.flatten_window(counts.per_ad_window(j, "timestamp", policy.report_window)))
    return out.withColumn("window_date", utc_day(F.col("window_start")))


def start_report(report: DataFrame, path: str, checkpoint: str, trigger: dict | None = None,
                 partition_by: tuple[str, ...] = ("window_date",)):
    """Appends closed windows to a Parquet table. Partitioning by the
    window's UTC date gives one folder per day rather than 720 folders of
    two-minute windows, and still prunes by time."""
    w = (report.writeStream.outputMode("append").format("parquet").option("checkpointLocation", checkpoint)
         .partitionBy(*partition_by))
    if trigger:
        w = w.trigger(**trigger)
    return w.start(path)


def start_live(df: DataFrame, name: str, checkpoint: str, sink: str = "console", trigger: dict | None = None,
               path: str | None = None):
    """Update-mode view of changing counts.

    ``sink`` is ``console``, ``memory`` (tests only: the driver keeps every
    revision) or ``table``: each micro-batch's changed rows are written to
    ``path`` under their batch id, a changelog whose latest revision per key
    ``latest_revisions`` reads back. A retried batch overwrites its own
    folder, so the changelog holds each batch once.
    """
    w = df.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
    if sink == "table":
        if path is None:
            raise ValueError("the table sink needs a path")

        def write_batch(batch: DataFrame, batch_id: int) -> None:
            batch.withColumn("batch_id", F.lit(batch_id).cast("bigint")).write.mode("overwrite").parquet(
                f"{path}/batch={batch_id}")

        w = w.foreachBatch(write_batch)
    else:
        w = w.format(sink)
        if sink == "memory":
            w = w.queryName(name)
    if trigger:
        w = w.trigger(**trigger)
    return w.start()


def latest_revisions(changelog: DataFrame, keys: list[str]) -> DataFrame:
    """The newest revision of each key in a live changelog table."""
    others = [c for c in changelog.columns if c not in (*keys, "batch_id", "batch")]
    g = changelog.groupBy(*keys).agg(F.max_by(F.struct(*others), "batch_id").alias("_r"))
    return g.select(*keys, *[F.col("_r")[c].alias(c) for c in others])


def published_once(joined_messages: DataFrame, retry_window: str = "1 hour") -> DataFrame:
    """Joined clicks as they are published, each once; rows without impId
    (control records) are not clicks.

    An at-least-once writer that retries publishes a click again soon after, so
    each click is remembered for ``retry_window`` of broker time. Records
    arrive in that order, so none is late however old its click is."""
    arrived = joined_messages.withColumnRenamed("timestamp", "arrived").withWatermark("arrived", retry_window)
    j = decode.decode_joined(arrived, keep=["arrived"]).filter(F.col("impId").isNotNull())
    return j.dropDuplicatesWithinWatermark(["impId", "impTimestamp", "timestamp"])


def live_totals(joined_messages: DataFrame, retry_window: str = "1 hour") -> DataFrame:
    """Running count of joined clicks per ad, retried publications left out."""
    return published_once(joined_messages, retry_window).groupBy("adId").agg(F.count(F.lit(1)).alias("count"))


def live_deliveries(imp_messages: DataFrame, click_messages: DataFrame) -> DataFrame:
    """How often each impression and each click was delivered so far, by topic,
    impId and event time (null equals null), to see redeliveries as they come.
    Update mode emits the groups that changed. No group is ever final, so all
    are kept: start it inside ``adpulse.streaming.state.disk_state``."""
    sides = [decode.decode_impressions(imp_messages).select(F.lit(Topics.IMPRESSION).alias("topic"), "impId", "timestamp"),
             decode.decode_clicks(click_messages).select(F.lit(Topics.CLICK).alias("topic"), "impId", "timestamp")]
    return decode.union_all(sides).groupBy("topic", "impId", "timestamp").agg(F.count(F.lit(1)).alias("count"))


def start_landing(messages: DataFrame, schema: RecordSchema, table_path: str, quarantine_path: str,
                  checkpoint: str, trigger: dict | None = None):
    """Validates each record; appends valid decoded rows (with partition and
    offset) to ``table_path`` and invalid records (partition, offset, key, raw
    value, status) to ``quarantine_path``.

    Rows repeated at one (partition, offset) are copies of one record: they are
    dropped within a micro-batch, and against what earlier ones have written,
    however late they come. Of those, only micro-batches whose offsets overlap
    are read, so landing does not slow down as the table grows. Each micro-batch
    is written under its batch id with overwrite, so a retried batch replaces its
    own output (exactly once).
    """
    checked = decode.validate(messages.withColumn("raw", F.col("value")), schema,
                              keep=["partition", "offset", "key", "raw"])
    ranges = f"{checkpoint}/landed-offsets"

    def overlapping(now: DataFrame, batch_id: int) -> list[int]:
        before = now.sparkSession.read.schema("partition int, low bigint, high bigint, batch bigint").parquet(ranges)
        b, n = before.where(F.col("batch") < batch_id).alias("b"), now.alias("n")
        met = b.join(n, F.expr("b.partition = n.partition AND b.low <= n.high AND n.low <= b.high"))
        return [r.batch for r in met.select("b.batch").distinct().collect()]

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch = new = batch.dropDuplicates(["partition", "offset"]).persist()
        now = batch.groupBy("partition").agg(F.min("offset").alias("low"), F.max("offset").alias("high"))
        now.coalesce(1).write.mode("overwrite").parquet(f"{ranges}/batch={batch_id}")
        earlier = overlapping(now, batch_id) if batch_id else []
        for path in (table_path, quarantine_path) if earlier else ():
            landed = batch.sparkSession.read.schema("partition int, offset bigint, batch bigint").parquet(path)
            new = new.join(landed.where(F.col("batch").isin(earlier)).drop("batch"), ["partition", "offset"], "left_anti")
        ok = new.filter(F.col("status") == OK).select("partition", "offset", *schema.names)
        bad = new.filter(F.col("status") != OK).select("partition", "offset", "key", F.col("raw").alias("value"), "status")
        ok.write.mode("overwrite").parquet(f"{table_path}/batch={batch_id}")
        bad.write.mode("overwrite").parquet(f"{quarantine_path}/batch={batch_id}")
        batch.unpersist()

    w = checked.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    if trigger:
        w = w.trigger(**trigger)
    return w.start()
