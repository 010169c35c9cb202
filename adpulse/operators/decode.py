"""Decoding and validating topic payloads.

``decode_*`` keep every record and null out fields that are absent, JSON
null or wrongly typed, as a consumer that reads the stream does.
``validate`` labels each record with a status for landing and quarantine.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adpulse.config import Topics
from adpulse.functions.payload import (FIELDS_COL, PLAIN_COL, decoded_fields, parse_once,
                                       plain_fields, typed_fields, validation_status,
                                       with_field_types, with_payload_fields)
from adpulse.schemas import (BY_TOPIC, CLICK, IMPRESSION, JOINED_CLICK,
                             JOINED_COLUMNS, UNKNOWN_TOPIC, RecordSchema)

ENVELOPE = ["key", "value", "topic", "partition", "offset"]


def _decode(messages: DataFrame, schema: RecordSchema, keep: list[str]) -> DataFrame:
    kept = [F.col(c) for c in keep]
    seen = messages.select(*kept, F.col("value").alias("_value"), plain_fields(F.col("value"), schema).alias(PLAIN_COL))
    others = seen.withColumn("_value", F.when(F.col(PLAIN_COL).isNull(), F.col("_value")))
    return parse_once(with_payload_fields(others, "_value", schema), keep, decoded_fields(schema))


def decode_impressions(messages: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """impId, requestId, adId, userId, deviceId, inventoryId, timestamp."""
    return _decode(messages, IMPRESSION, keep or [])


def decode_clicks(messages: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """impId, clickUrl, timestamp (the click time)."""
    return _decode(messages, CLICK, keep or [])


def decode_joined(messages: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """The nine joined-click columns; both payload formats decode alike."""
    out = _decode(messages, JOINED_CLICK, keep or [])
    return out.select(*(keep or []), *JOINED_COLUMNS)


def validate(messages: DataFrame, schema: RecordSchema, keep: list[str] | None = None) -> DataFrame:
    """Envelope columns in ``keep``, the schema's typed fields and ``status``."""
    keep = keep if keep is not None else ["partition", "offset"]
    kept = [F.col(c) for c in keep]
    parsed = with_payload_fields(messages.select(*kept, F.col("value").alias("_value")), "_value")
    parsed = with_field_types(parsed, schema)
    return parse_once(parsed, keep, [*typed_fields(schema, typed=True),
                                     validation_status(F.col("_value"), F.col(FIELDS_COL), schema,
                                                       typed=True).alias("status")])


def topic_status(messages: DataFrame, fail_on_malformed: bool = False,
                 keep_extra: list[str] | None = None) -> DataFrame:
    """Status of each record of a mixed log, the schema chosen by its topic.

    Adds ``status`` to (topic, partition, offset, timestamp) and any
    ``keep_extra`` columns. With ``fail_on_malformed`` the job raises on the
    first malformed record.
    """
    envelope = ["topic", "partition", "offset", "timestamp", *(keep_extra or [])]
    parsed = with_payload_fields(messages.select(*envelope, F.col("value").alias("_value")), "_value")
    status: Column = F.lit(UNKNOWN_TOPIC)
    for topic in reversed(Topics.ALL):
        schema = BY_TOPIC[topic]
        status = F.when(F.col("topic") == topic,
                        validation_status(F.col("_value"), F.col(FIELDS_COL), schema)).otherwise(status)
    out = parse_once(parsed, envelope, [status.alias("status")])
    if fail_on_malformed:
        out = out.withColumn(
            "status",
            F.when(F.col("status") == "malformed",
                   F.raise_error(F.concat(F.lit("malformed record at "), F.col("topic"), F.lit("/"),
                                          F.col("partition").cast("string"), F.lit("@"),
                                          F.col("offset").cast("string"))).cast("string"))
            .otherwise(F.col("status")))
    return out


def distinct_records(df: DataFrame) -> DataFrame:
    """One row per record. Rows repeated at the same (topic, partition,
    offset) are exact copies of one record, so every column derived from a
    row is equal across its copies and ``distinct`` over the projected
    columns keeps one per record - a hash aggregate on narrow columns,
    with map-side combining of the copies."""
    return df.distinct()


def union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)
