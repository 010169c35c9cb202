"""Building small message tables for tests."""

from __future__ import annotations

import json
import os
import tempfile

from pyspark.sql import functions as F

from adpulse.config import Topics
from adpulse.schemas import MESSAGE_SCHEMA

T0_MS = 1_704_067_200_000  # 2024-01-01T00:00:00Z


def message(topic: str, value, key=None, offset=0, partition=0, broker_ms=T0_MS):
    if isinstance(value, dict):
        value = json.dumps(value)
    raw = value.encode() if isinstance(value, str) else value
    return (key.encode() if key else None, raw, topic, partition, offset, broker_ms, 0)


def to_df(spark, rows):
    df = spark.createDataFrame([(*r[:5], None, r[6]) for r in rows], MESSAGE_SCHEMA)
    ms = spark.createDataFrame([(r[4], r[3], r[2], r[5]) for r in rows], "o bigint, p int, t string, b bigint")
    return (df.drop("timestamp").join(ms, (F.col("offset") == F.col("o")) & (F.col("partition") == F.col("p"))
                                      & (F.col("topic") == F.col("t")))
            .withColumn("timestamp", F.timestamp_millis("b")).select(*MESSAGE_SCHEMA.fieldNames()))


def write_folder(spark, tables: dict[str, list]) -> str:
    """Writes message tables (name -> rows of ``message``) to a new folder."""
    folder = tempfile.mkdtemp(prefix="adpulse-fixture-")
    for name, rows in tables.items():
        to_df(spark, rows).coalesce(1).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


def imp(imp_id, seconds, ad, offset, **extra):
    return message(Topics.IMPRESSION, {"impId": imp_id, "adId": ad, "timestamp": T0_MS + int(round(seconds * 1000)),
                                       **extra}, key=imp_id, offset=offset)


def click(imp_id, seconds, offset, url=None):
    return message(Topics.CLICK, {"impId": imp_id, "clickUrl": url or f"u-{imp_id}",
                                  "timestamp": T0_MS + int(round(seconds * 1000))}, key=imp_id, offset=offset)
