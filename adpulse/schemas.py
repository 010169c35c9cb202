"""Record layouts of the three topics and of the message envelope.

A field kind is one of:

* ``string``  - a JSON string
* ``millis``  - a JSON integer of epoch milliseconds
* ``instant`` - a JSON integer of epoch milliseconds, or an ISO-8601 string
  with a zone designator (the two writers of the joined-click topic)
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

from adpulse.config import Topics


@dataclass(frozen=True)
class RecordSchema:
    topic: str
    fields: tuple[tuple[str, str], ...]
    required: tuple[str, ...]

    @property
    def names(self) -> list[str]:
        return [name for name, _ in self.fields]

    def spark_type(self) -> T.StructType:
        return T.StructType([
            T.StructField(name, T.StringType() if kind == "string" else T.TimestampType())
            for name, kind in self.fields
        ])


IMPRESSION = RecordSchema(
    topic=Topics.IMPRESSION,
    fields=(("impId", "string"), ("requestId", "string"), ("adId", "string"),
            ("userId", "string"), ("deviceId", "string"), ("inventoryId", "string"),
            ("timestamp", "millis")),
    required=("impId", "timestamp"),
)

CLICK = RecordSchema(
    topic=Topics.CLICK,
    fields=(("impId", "string"), ("clickUrl", "string"), ("timestamp", "millis")),
    required=("impId", "timestamp"),
)

# Field order of the joined-click JSON the enrichment job writes.
JOINED_CLICK = RecordSchema(
    topic=Topics.JOINED_CLICK,
    fields=(("impId", "string"), ("requestId", "string"), ("adId", "string"),
            ("userId", "string"), ("deviceId", "string"), ("inventoryId", "string"),
            ("impTimestamp", "instant"), ("clickUrl", "string"), ("timestamp", "instant")),
    required=("impId", "impTimestamp", "timestamp"),
)

BY_TOPIC = {s.topic: s for s in (IMPRESSION, CLICK, JOINED_CLICK)}

# Column order of a decoded joined click (click fields before the two times).
JOINED_COLUMNS = ["impId", "requestId", "adId", "userId", "deviceId", "inventoryId",
                  "clickUrl", "impTimestamp", "timestamp"]

# Column order of a joined click produced by attribution.
PAIR_COLUMNS = ["impId", "requestId", "adId", "userId", "deviceId", "inventoryId",
                "impTimestamp", "clickUrl", "timestamp"]

IMPRESSION_ATTRS = ["requestId", "adId", "userId", "deviceId", "inventoryId"]

MESSAGE_SCHEMA = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])

# Validation outcomes, in order of precedence.
NULL_PAYLOAD = "null_payload"
MALFORMED = "malformed"
MISSING_REQUIRED = "missing_required"
UNKNOWN_TOPIC = "unknown_topic"
OK = "ok"
