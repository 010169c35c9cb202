"""Batch jobs over the topic logs of one folder.

Each job decodes the raw logs it needs, so it reads only the ``value`` column
(and envelope columns where it needs them) from Parquet. On a large landing,
run the ``ingest_*`` jobs of ``adpulse.plans.streams`` once and point the
analyses at the landed tables instead of reparsing JSON.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adpulse.config import DEFAULT_POLICY, Policy
from adpulse.functions.timefmt import utc_day
from adpulse.operators import attribution, bursts, counts, decode, dedup, encode, policies, rings
from adpulse.schemas import CLICK, IMPRESSION, PAIR_COLUMNS
from adpulse.sources import tables


# -- decoding -----------------------------------------------------------------

def decode_impressions(spark: SparkSession, folder: str) -> DataFrame:
    """Every impression record decoded into the seven impression columns."""
    return decode.decode_impressions(tables.impression_messages(spark, folder))


def decode_clicks(spark: SparkSession, folder: str) -> DataFrame:
    """Every click record decoded into impId, clickUrl, timestamp."""
    return decode.decode_clicks(tables.click_messages(spark, folder))


def decode_joined_clicks(spark: SparkSession, folder: str) -> DataFrame:
    """Every joined-click record, either payload format, in nine columns."""
    return decode.decode_joined(tables.joined_click_messages(spark, folder))


def _decoded_joined_complete(spark: SparkSession, folder: str) -> DataFrame:
    j = decode_joined_clicks(spark, folder)
    return j.filter(F.col("impId").isNotNull() & F.col("impTimestamp").isNotNull()
                    & F.col("timestamp").isNotNull())


def encode_joined_clicks(spark: SparkSession, folder: str) -> DataFrame:
    """Joined clicks re-keyed by adId, ISO times, null fields left out."""
    return encode.encode_joined(_decoded_joined_complete(spark, folder), "iso").select("key", "value")


def encode_joined_clicks_millis(spark: SparkSession, folder: str) -> DataFrame:
    """Joined clicks re-keyed by adId, epoch-millisecond times, nulls written."""
    return encode.encode_joined(_decoded_joined_complete(spark, folder), "millis").select("key", "value")


def encode_impression_events(spark: SparkSession, folder: str) -> DataFrame:
    """Decoded impressions back into impression-topic records."""
    imps = decode_impressions(spark, folder).filter(F.col("impId").isNotNull())
    return encode.encode_events(imps, IMPRESSION)


def encode_click_events(spark: SparkSession, folder: str) -> DataFrame:
    """Decoded clicks back into click-topic records."""
    clicks = decode_clicks(spark, folder).filter(F.col("impId").isNotNull())
    return encode.encode_events(clicks, CLICK)


# -- exact dedup and the unbounded join, in batch ------------------------------

def dedup_impressions_exact(spark: SparkSession, folder: str) -> DataFrame:
    """One impression per distinct (impId, timestamp)."""
    return dedup.drop_redeliveries(decode_impressions(spark, folder), deterministic=True)


def dedup_clicks_exact(spark: SparkSession, folder: str) -> DataFrame:
    """One click per distinct (impId, timestamp)."""
    return dedup.drop_redeliveries(decode_clicks(spark, folder), deterministic=True)


def join_clicks_exact(spark: SparkSession, folder: str) -> DataFrame:
    """Every deduplicated click with every deduplicated impression of its impId."""
    return attribution.join_clicks(dedup_impressions_exact(spark, folder), dedup_clicks_exact(spark, folder))


def clicks_per_ad_window(spark: SparkSession, folder: str) -> DataFrame:
    """Joined clicks per ad per two-minute window of click time."""
    out = counts.joined_per_ad_window(dedup_impressions_exact(spark, folder), dedup_clicks_exact(spark, folder),
                                      DEFAULT_POLICY.report_window)
    return counts.flatten_window(out)


def impression_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Deliveries of each (impId, timestamp) before any dedup."""
    return counts.deliveries(decode_impressions(spark, folder))


def click_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Deliveries of each (impId, click time) before any dedup."""
    return counts.deliveries(decode_clicks(spark, folder))


def join_fanout(spark: SparkSession, folder: str) -> DataFrame:
    """Impressions each click joined, per (impId, adId, click time)."""
    return counts.fanout_of(dedup_impressions_exact(spark, folder), dedup_clicks_exact(spark, folder))


# -- the validity rules --------------------------------------------------------

def valid_impressions(spark: SparkSession, folder: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """One impression per impId per impValidWindow."""
    return dedup.valid_impressions(decode_impressions(spark, folder), policy)


def dedup_clicks_policy(spark: SparkSession, folder: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """One click per impId per clickDedupWindow."""
    return dedup.dedup_clicks(decode_clicks(spark, folder), policy)


def attribute_clicks_interval(spark: SparkSession, folder: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Exactly deduplicated clicks within impValidWindow after their impression."""
    return attribution.attribute_clicks(dedup_impressions_exact(spark, folder), dedup_clicks_exact(spark, folder),
                                        policy.imp_valid_seconds)


def valid_clicks(spark: SparkSession, folder: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Valid clicks with their valid impression's fields."""
    return attribution.valid_clicks(decode_impressions(spark, folder), decode_clicks(spark, folder), policy)


def _outcomes(spark: SparkSession, folder: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    return attribution.click_outcomes(decode_impressions(spark, folder), decode_clicks(spark, folder), policy)


def rejected_clicks(spark: SparkSession, folder: str) -> DataFrame:
    """Every click pair that does not count, with the first reason that applies."""
    out = _outcomes(spark, folder).filter(F.col("outcome") != attribution.VALID)
    return out.select("impId", "timestamp", F.col("outcome").alias("reason"), "rows")


def click_outcomes_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct click pairs per UTC day and outcome."""
    out = _outcomes(spark, folder).withColumn("day", utc_day(F.col("timestamp")))
    return out.groupBy("day", "outcome").agg(F.count(F.lit(1)).alias("clicks"))


def orphan_clicks(spark: SparkSession, folder: str) -> DataFrame:
    """Click pairs naming an impression never seen."""
    return attribution.orphan_clicks(decode_impressions(spark, folder), decode_clicks(spark, folder))


# -- the published joined-click topic -----------------------------------------

def dedup_joined_clicks(spark: SparkSession, folder: str) -> DataFrame:
    """One joined click per (impId, impTimestamp, timestamp)."""
    return dedup.dedup_joined(decode_joined_clicks(spark, folder)).select(*PAIR_COLUMNS)


def joined_clicks_per_ad_window(spark: SparkSession, folder: str) -> DataFrame:
    """Published joined clicks per ad per two-minute window, every window."""
    j = decode_joined_clicks(spark, folder).filter(F.col("timestamp").isNotNull())
    out = counts.flatten_window(counts.per_ad_window(j, "timestamp", DEFAULT_POLICY.report_window))
    return counts.with_time_label(out)


def total_clicks_per_ad(spark: SparkSession, folder: str) -> DataFrame:
    """Published clicks per ad after removing writer redeliveries."""
    return counts.total_per_ad(dedup_joined_clicks(spark, folder))


def joined_click_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Per ad: published joined clicks the validity rules would reject."""
    j = dedup_joined_clicks(spark, folder)
    imp_times = (j.groupBy("impId", "timestamp").agg(F.count(F.lit(1)).alias("_n"))
                 .filter(F.col("_n") > 1).select("impId", "timestamp", F.lit(True).alias("_fan")))
    x = j.join(imp_times, ["impId", "timestamp"], "left")
    expired = F.unix_micros("timestamp") >= F.unix_micros("impTimestamp") + 60_000_000
    return x.groupBy("adId").agg(
        F.count(F.lit(1)).alias("clicks"),
        F.count(F.when(F.col("timestamp") < F.col("impTimestamp"), 1)).alias("before"),
        F.count(F.when(expired, 1)).alias("expired"),
        F.count(F.when(F.col("_fan"), 1)).alias("fanout"))


# -- reports over valid impressions and clicks ---------------------------------

def impressions_per_ad_window(spark: SparkSession, folder: str) -> DataFrame:
    """Valid impressions per ad per two-minute window of impression time."""
    out = counts.per_ad_window(valid_impressions(spark, folder), "timestamp", DEFAULT_POLICY.report_window,
                               count_name="impressions")
    return counts.flatten_window(out)


def valid_clicks_per_ad_window(spark: SparkSession, folder: str) -> DataFrame:
    """Valid clicks per ad per two-minute window of click time."""
    out = counts.per_ad_window(valid_clicks(spark, folder), "timestamp", DEFAULT_POLICY.report_window)
    return counts.flatten_window(out)


def _valid_sides(spark: SparkSession, folder: str, policy: Policy = DEFAULT_POLICY):
    """Valid impressions and valid clicks from one valid-impression plan."""
    vimps = valid_impressions(spark, folder, policy)
    kept = dedup.dedup_clicks(decode_clicks(spark, folder), policy)
    return vimps, attribution.attribute_clicks(vimps, kept, policy.imp_valid_seconds)


def ctr_per_ad_window(spark: SparkSession, folder: str) -> DataFrame:
    """Valid clicks over valid impressions per ad per two-minute window."""
    vimps, vclicks = _valid_sides(spark, folder)
    window = DEFAULT_POLICY.report_window
    imps = counts.flatten_window(counts.per_ad_window(vimps, "timestamp", window, count_name="impressions"))
    clicks = counts.flatten_window(counts.per_ad_window(vclicks, "timestamp", window, count_name="clicks"))
    i, c = imps.alias("i"), clicks.alias("c")
    j = i.join(c, (F.col("i.window_start") == F.col("c.window_start")) & F.col("i.adId").eqNullSafe(F.col("c.adId")),
               "full_outer")
    side = F.col("i.window_start").isNotNull()
    out = j.select(
        F.coalesce("i.window_start", "c.window_start").alias("window_start"),
        F.coalesce("i.window_end", "c.window_end").alias("window_end"),
        F.when(side, F.col("i.adId")).otherwise(F.col("c.adId")).alias("adId"),
        F.coalesce("i.impressions", F.lit(0)).alias("impressions"),
        F.coalesce("c.clicks", F.lit(0)).alias("clicks"))
    return out.withColumn("ctr", counts.ratio("clicks", "impressions"))


def ctr_by_exposure(spark: SparkSession, folder: str) -> DataFrame:
    """Click-through rate per ad by how often the user had seen the ad: the
    n-th valid impression of an ad for a user has exposure n. Shows after how
    many impressions an ad is no longer worth showing. Impressions without a
    user or an ad are left out."""
    vimps, vclicks = _valid_sides(spark, folder)
    seen = Window.partitionBy("userId", "adId").orderBy("timestamp", "impId")
    shown = (vimps.filter(F.col("userId").isNotNull() & F.col("adId").isNotNull())
             .select("impId", "timestamp", "adId", F.row_number().over(seen).cast("long").alias("exposure")))
    clicked = vclicks.select("impId", F.col("impTimestamp").alias("timestamp"), F.lit(1).alias("clicked")).distinct()
    per = shown.join(clicked, ["impId", "timestamp"], "left").groupBy("adId", "exposure").agg(
        F.count(F.lit(1)).alias("impressions"), F.count("clicked").alias("clicks"))
    return per.withColumn("ctr", counts.ratio("clicks", "impressions"))


def inventory_daily_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Per placement and UTC day: valid impressions, valid clicks, CTR."""
    vimps, vclicks = _valid_sides(spark, folder)
    imps = (vimps.withColumn("day", utc_day(F.col("timestamp")))
            .groupBy("day", "inventoryId").agg(F.count(F.lit(1)).alias("impressions")))
    clicks = (vclicks.withColumn("day", utc_day(F.col("timestamp")))
              .groupBy("day", "inventoryId").agg(F.count(F.lit(1)).alias("clicks")))
    i, c = imps.alias("i"), clicks.alias("c")
    j = i.join(c, (F.col("i.day") == F.col("c.day")) & F.col("i.inventoryId").eqNullSafe(F.col("c.inventoryId")),
               "full_outer")
    side = F.col("i.day").isNotNull()
    out = j.select(
        F.coalesce("i.day", "c.day").alias("day"),
        F.when(side, F.col("i.inventoryId")).otherwise(F.col("c.inventoryId")).alias("inventoryId"),
        F.coalesce("i.impressions", F.lit(0)).alias("impressions"),
        F.coalesce("c.clicks", F.lit(0)).alias("clicks"))
    return out.withColumn("ctr", counts.ratio("clicks", "impressions"))


def unique_clickers_per_ad_day(spark: SparkSession, folder: str) -> DataFrame:
    """Exact distinct users with a valid click, per ad and UTC day."""
    v = valid_clicks(spark, folder).withColumn("day", utc_day(F.col("timestamp")))
    return v.groupBy("day", "adId").agg(F.count_distinct("userId").alias("users"),
                                        F.count(F.lit(1)).alias("clicks"))


def approx_unique_clickers_per_ad_day(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct users with a valid click, per ad and UTC day.

    HyperLogLog++ with 1% relative standard deviation; its sketch state is
    fixed-size per group, so hot ads cost no more than cold ones."""
    v = valid_clicks(spark, folder).withColumn("day", utc_day(F.col("timestamp")))
    return v.groupBy("day", "adId").agg(F.count(F.lit(1)).alias("clicks"),
                                        F.approx_count_distinct("userId", 0.01).alias("users_estimate"))


def click_delay_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate p50, p90, p99 of impression-to-click delay per ad."""
    v = valid_clicks(spark, folder)
    delay = F.unix_millis("timestamp") - F.unix_millis("impTimestamp")
    q = v.withColumn("_d", delay).groupBy("adId").agg(
        F.count(F.lit(1)).alias("clicks"),
        F.percentile_approx("_d", [0.5, 0.9, 0.99], 10_000).alias("_q"))
    return q.select("adId", "clicks", F.col("_q")[0].alias("p50_ms"), F.col("_q")[1].alias("p90_ms"),
                    F.col("_q")[2].alias("p99_ms"))


def compare_policies(spark: SparkSession, folder: str, current: tuple[int, int] = (60, 60),
                     candidates: list[tuple[int, int]] | None = None) -> DataFrame:
    """Valid clicks per ad if the validity windows were changed, against the
    current ones. By default both windows are tried with 30, 60 and 300 s."""
    every = [(a, b) for a in (30, 60, 300) for b in (30, 60, 300)]
    return policies.compare_policies(decode_impressions(spark, folder), decode_clicks(spark, folder), candidates or every, current)


def hourly_valid_clicks_per_ad(spark: SparkSession, folder: str) -> DataFrame:
    """Valid clicks per ad and hour for billing: the first report's count, the
    final one, and the correction that late records make due."""
    imps, clicks = (decoder(read(spark, folder).withColumnRenamed("timestamp", "arrived"), keep=["arrived"])
                    for decoder, read in ((decode.decode_impressions, tables.impression_messages),
                                          (decode.decode_clicks, tables.click_messages)))
    return policies.hourly_corrections(imps, clicks)


def click_bursts_per_device(spark: SparkSession, folder: str) -> DataFrame:
    """Devices and users that click one ad on five impressions or more within
    ten seconds: a sign of fraud that deduplication per impression cannot see."""
    return bursts.click_bursts(tables.read_table(spark, folder, tables.LANDED_JOINED_CLICKS))


def click_rings(spark: SparkSession, folder: str) -> DataFrame:
    """Users and devices tied together by shared use, with two users or more:
    click farms rotate both to stay below limits for either."""
    return rings.click_rings(tables.read_table(spark, folder, tables.LANDED_JOINED_CLICKS))


def top_ads_by_valid_clicks(spark: SparkSession, folder: str) -> DataFrame:
    """The ten ads with the most valid clicks per UTC day."""
    v = valid_clicks(spark, folder).filter(F.col("adId").isNotNull())
    per = v.withColumn("day", utc_day(F.col("timestamp"))).groupBy("day", "adId").agg(
        F.count(F.lit(1)).alias("clicks"))
    return counts.top_n_per_day(per, 10)


def impression_repeat_share(spark: SparkSession, folder: str) -> DataFrame:
    """Per placement and UTC day: share of impressions the impValidWindow rule drops."""
    pairs = dedup.impression_pairs(decode_impressions(spark, folder))
    flagged = dedup.keep_spaced(pairs, "impId", "timestamp", DEFAULT_POLICY.imp_valid_seconds, flag_col="_kept")
    g = flagged.withColumn("day", utc_day(F.col("timestamp"))).groupBy("day", "inventoryId").agg(
        F.count(F.lit(1)).alias("seen"), F.count(F.when(F.col("_kept"), 1)).alias("kept"))
    return g.withColumn("repeat_share", (F.col("seen") - F.col("kept")) / F.col("seen"))

