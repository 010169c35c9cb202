"""Audits of the topic logs, the offset log and the stored report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.config import ENRICH_QUERY, Topics
from adpulse.operators import decode, offsets, quality, reconcile, report
from adpulse.plans.batch import joined_clicks_per_ad_window
from adpulse.schemas import IMPRESSION
from adpulse.sources import tables


def decode_topic_status(spark: SparkSession, folder: str, fail_on_malformed: bool = False) -> DataFrame:
    """Validation status of every record of the three logs, by its topic."""
    st = decode.topic_status(tables.all_messages(spark, folder), fail_on_malformed)
    return decode.distinct_records(st.select("topic", "partition", "offset", "status"))


def quarantined_records(spark: SparkSession, folder: str) -> DataFrame:
    """Records of the three logs that fail validation, one per record, with
    the raw value and the reason, for inspection and replay after a fix."""
    msgs = tables.all_messages(spark, folder)
    st = decode.topic_status(msgs.withColumn("raw", F.col("value")), keep_extra=["raw"])
    return decode.distinct_records(st.filter(F.col("status") != "ok").select(
        "topic", "partition", "offset", F.col("raw").alias("value"), "status"))


def field_null_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Per topic and schema field: valid records lacking a value."""
    return quality.field_null_rates(tables.topic_logs(spark, folder))


def quarantine_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Invalid records per topic, status and broker hour."""
    return quality.quarantine_counts(tables.all_messages(spark, folder))


def late_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    """Broker delay after event time per topic and broker hour."""
    return quality.late_arrivals(tables.topic_logs(spark, folder))


def redelivery_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Repeated rows and repeated payloads per topic."""
    return quality.redelivery_rate(tables.all_messages(spark, folder))


def ingested_impressions(spark: SparkSession, folder: str) -> DataFrame:
    """Valid impression records, one per (partition, offset)."""
    v = decode.validate(tables.impression_messages(spark, folder), IMPRESSION)
    return decode.distinct_records(v.filter(F.col("status") == "ok")).drop("status")


def conflicting_redeliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Impressions repeated with the same impId and time but other fields."""
    return quality.conflicting_redeliveries(ingested_impressions(spark, folder))


def offset_ranges(spark: SparkSession, folder: str) -> DataFrame:
    """Offsets and broker times present per topic partition."""
    return quality.offset_ranges(tables.all_messages(spark, folder))


def consumer_lag(spark: SparkSession, folder: str) -> DataFrame:
    """Committed offset and pending records per stopped query and partition."""
    return offsets.consumer_lag(tables.read_table(spark, folder, tables.OFFSET_COMMITS),
                                tables.all_messages(spark, folder))


def replay_micro_batch(spark: SparkSession, folder: str, query_name: str = ENRICH_QUERY,
                       batch_id: int | None = None) -> DataFrame:
    """Records one committed micro-batch read (default: the enrichment
    query's last batch)."""
    return offsets.replay_batch(tables.read_table(spark, folder, tables.OFFSET_COMMITS),
                                tables.all_messages(spark, folder), query_name, batch_id)


def joined_format_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Joined-click records per partition and payload format."""
    return quality.joined_formats(tables.joined_click_messages(spark, folder))


def stored_report(spark: SparkSession, folder: str) -> DataFrame:
    """The stored window report, one row per (window_start, adId)."""
    return report.stored_counts(tables.read_table(spark, folder, tables.AD_WINDOW_COUNTS))


def audit_window_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Stored against recomputed per-ad window counts where both cover."""
    return report.audit(stored_report(spark, folder), joined_clicks_per_ad_window(spark, folder))


def audit_enrichment(spark: SparkSession, folder: str) -> DataFrame:
    """Joined clicks never published, published more than once, or without a
    source."""
    published = quality.ok_records(tables.joined_click_messages(spark, folder), Topics.JOINED_CLICK)
    return reconcile.audit_joined(decode.decode_impressions(tables.impression_messages(spark, folder)),
                                  decode.decode_clicks(tables.click_messages(spark, folder)), published)


def daily_ad_totals(spark: SparkSession, folder: str) -> DataFrame:
    """The stored report rolled up to clicks per ad and UTC day."""
    return report.daily_totals(stored_report(spark, folder))


def watermark_drops(spark: SparkSession, folder: str) -> DataFrame:
    """Joined clicks the per-ad report drops as later than its 120 s
    watermark, replaying the topic in two-minute micro-batches of arrival."""
    return quality.watermark_drops(tables.joined_click_messages(spark, folder))
