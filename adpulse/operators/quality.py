"""Data-quality profiles of the topic logs: validation outcomes, null rates,
lateness, redeliveries and payload formats."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adpulse.config import Topics
from adpulse.functions.payload import FIELDS_COL, parse_once, validation_status, with_payload_fields
from adpulse.functions.timefmt import utc_hour
from adpulse.operators.decode import distinct_records, topic_status, validate
from adpulse.schemas import BY_TOPIC, IMPRESSION_ATTRS, JOINED_CLICK, OK


def ok_records(messages: DataFrame, topic: str) -> DataFrame:
    """Valid records of one topic, one per (partition, offset), with the
    schema's typed fields and the broker ``broker_time``."""
    schema = BY_TOPIC[topic]
    x = messages.filter(F.col("topic") == topic).withColumnRenamed("timestamp", "broker_time")
    checked = validate(x, schema, keep=["topic", "partition", "offset", "broker_time"])
    return distinct_records(checked.filter(F.col("status") == OK))


def field_null_rates(logs: dict[str, DataFrame]) -> DataFrame:
    """Per topic and schema field: ok records, those lacking the field, share.
    ``logs`` names the log that holds each topic, so each is read once."""
    out = None
    for topic, messages in logs.items():
        schema = BY_TOPIC[topic]
        recs = ok_records(messages, topic)
        agg = recs.agg(F.count(F.lit(1)).alias("records"),
                       *[F.count(F.when(F.col(n).isNull(), 1)).alias(n) for n in schema.names])
        stacked = agg.select(
            F.lit(topic).alias("topic"), "records",
            F.explode(F.array(*[F.struct(F.lit(n).alias("field"), F.col(n).alias("null_records"))
                                for n in schema.names])).alias("_f"))
        part = stacked.select("topic", F.col("_f.field").alias("field"), "records",
                              F.col("_f.null_records").alias("null_records"))
        out = part if out is None else out.unionByName(part)
    return out.withColumn("null_share", F.when(F.col("records") > 0,
                                               F.col("null_records") / F.col("records")))


def quarantine_counts(messages: DataFrame) -> DataFrame:
    """Per (topic, status, broker hour): records that failed validation and
    their share of all records of that topic and hour."""
    status = distinct_records(topic_status(messages))
    per = (status.withColumn("hour", utc_hour(F.col("timestamp")))
           .groupBy("topic", "hour", "status").agg(F.count(F.lit(1)).alias("records")))
    total = F.sum("records").over(Window.partitionBy("topic", "hour"))
    return (per.withColumn("share", F.col("records") / total)
            .filter(F.col("status") != OK)
            .select("topic", "status", "hour", "records", "share"))


def late_arrivals(logs: dict[str, DataFrame]) -> DataFrame:
    """Per (topic, broker hour): delay from payload time to broker time.
    ``logs`` names the log that holds each topic, so each is read once."""
    out = None
    for topic, messages in logs.items():
        recs = ok_records(messages, topic)
        delay = F.unix_millis("broker_time") - F.unix_millis("timestamp")
        part = recs.select("topic", utc_hour(F.col("broker_time")).alias("hour"), delay.alias("delay_ms"))
        out = part if out is None else out.unionByName(part)
    return out.groupBy("topic", "hour").agg(
        F.count(F.lit(1)).alias("records"),
        F.count(F.when(F.col("delay_ms") > 60_000, 1)).alias("late_60s"),
        F.count(F.when(F.col("delay_ms") > 120_000, 1)).alias("late_120s"),
        F.count(F.when(F.col("delay_ms") < 0, 1)).alias("early"),
        F.max("delay_ms").alias("max_delay_ms"))


def redelivery_rate(messages: DataFrame) -> DataFrame:
    """Per topic: rows, records, repeated rows, distinct payloads (byte for
    byte), redeliveries and tombstones."""
    rows = messages.groupBy("topic").agg(F.count(F.lit(1)).alias("rows"))
    recs = distinct_records(messages.select("topic", "partition", "offset", "value"))
    per = recs.groupBy("topic").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_distinct("value").alias("payloads"),
        F.count(F.when(F.col("value").isNull(), 1)).alias("tombstones"))
    out = rows.join(per, "topic")
    redelivered = F.col("records") - F.col("tombstones") - F.col("payloads")
    return out.select("topic", "rows", "records", (F.col("rows") - F.col("records")).alias("repeated_rows"),
                      "payloads", redelivered.alias("redelivered"), "tombstones",
                      (redelivered / F.col("records")).alias("redelivered_share"))


def conflicting_redeliveries(ingested_imps: DataFrame) -> DataFrame:
    """(impId, timestamp) pairs whose rows carry different impression fields."""
    g = ingested_imps.groupBy("impId", "timestamp").agg(
        F.count_distinct(F.struct(*IMPRESSION_ATTRS)).alias("variants"),
        F.count(F.lit(1)).alias("rows"))
    return g.filter(F.col("variants") >= 2)


def offset_ranges(messages: DataFrame) -> DataFrame:
    """Per topic partition: rows, distinct offsets, offset and time bounds."""
    return messages.groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("offset").alias("records"),
        F.min("offset").alias("min_offset"), F.max("offset").alias("max_offset"),
        F.min("timestamp").alias("first_time"), F.max("timestamp").alias("last_time"))


def joined_formats(joined_messages: DataFrame) -> DataFrame:
    """Per (partition, format): records of the joined-click topic by payload
    format - iso, millis or mixed for valid records, else their status."""
    parsed = with_payload_fields(joined_messages.select(
        "topic", "partition", "offset", F.col("value").alias("_value")), "_value")
    f = F.col(FIELDS_COL)
    jt = [F.schema_of_variant(f[n]) for n in ("impTimestamp", "timestamp")]
    status = F.when(F.col("topic") == Topics.JOINED_CLICK,
                    validation_status(F.col("_value"), f, JOINED_CLICK))
    for topic, schema in BY_TOPIC.items():
        if topic != Topics.JOINED_CLICK:
            status = status.when(F.col("topic") == topic, validation_status(F.col("_value"), f, schema))
    status = status.otherwise(F.lit("unknown_topic"))
    fmt = (F.when(F.col("_s") != OK, F.col("_s"))
           .when((F.col("_t0") == "STRING") & (F.col("_t1") == "STRING"), F.lit("iso"))
           .when((F.col("_t0") == "BIGINT") & (F.col("_t1") == "BIGINT"), F.lit("millis"))
           .otherwise(F.lit("mixed")))
    x = parse_once(parsed, ["topic", "partition", "offset"], [status.alias("_s"), jt[0].alias("_t0"), jt[1].alias("_t1")])
    recs = distinct_records(x.select("topic", "partition", "offset", fmt.alias("format")))
    return recs.groupBy("partition", "format").agg(F.count(F.lit(1)).alias("records"))


def watermark_drops(joined_messages: DataFrame, trigger_seconds: int = 120, lateness_seconds: int = 120,
                    window_seconds: int = 120) -> DataFrame:
    """Rows a streaming per-ad report would drop as too late.

    Spark drops late rows without a side output, so they are derived from
    the log: records arrive in micro-batches of ``trigger_seconds`` of broker
    time. Spark filters a batch's input with the watermark of the batch
    before it, that is the largest click time of all batches up to two
    before, minus ``lateness_seconds``; a row is dropped if its report window
    (``window_seconds`` wide) had ended by then. A late row whose window is
    still open is counted.
    """
    from adpulse.schemas import JOINED_CLICK
    trig = trigger_seconds * 1_000_000
    recs = validate(joined_messages.withColumnRenamed("timestamp", "broker_time"), JOINED_CLICK,
                    keep=["topic", "partition", "offset", "broker_time"])
    recs = distinct_records(recs.filter(F.col("timestamp").isNotNull()))
    recs = recs.withColumn("batch", F.floor(F.unix_micros("broker_time") / trig))
    per_batch = recs.groupBy("batch").agg(F.max(F.unix_micros("timestamp")).alias("_max"))
    earlier = Window.orderBy("batch").rowsBetween(Window.unboundedPreceding, -2)
    marks = per_batch.select("batch", (F.max("_max").over(earlier) - lateness_seconds * 1_000_000).alias("_wm"))
    width = window_seconds * 1_000_000
    window_end = (F.floor(F.unix_micros("timestamp") / width) + 1) * width
    out = recs.join(marks, "batch").filter(window_end <= F.col("_wm"))
    return out.select("partition", "offset", "broker_time", "adId", "timestamp",
                      F.timestamp_micros("_wm").alias("watermark"),
                      ((F.col("_wm") - F.unix_micros("timestamp")) / 1000).cast("bigint").alias("behind_ms"))
