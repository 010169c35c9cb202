"""Topic transports: where the streaming jobs read and publish records.

A transport carries records of ``(topic, key, value)`` plus consumer
columns. ``KafkaTransport`` uses Spark's Kafka source and sink (the
``spark-sql-kafka`` package must be on the classpath). ``FileTransport``
keeps one folder of Parquet files per topic and is read with Spark's file
source, so the same jobs run on a shared filesystem or object store, replay
a landing, and run in tests without a broker.
"""

from __future__ import annotations

import json
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from adpulse.operators.offsets import mark_processed
from adpulse.schemas import MESSAGE_SCHEMA


def _writer(df: DataFrame, checkpoint: str, trigger: dict | None) -> DataStreamWriter:
    w = df.writeStream.outputMode("append").option("checkpointLocation", checkpoint)
    if trigger:
        w = w.trigger(**trigger)
    return w


def as_records(df: DataFrame, topic: str) -> DataFrame:
    """Shapes ``key`` and ``value`` columns as a topic's records."""
    return df.select(F.lit(topic).alias("topic"), F.col("key").cast("binary").alias("key"),
                     F.col("value").cast("binary").alias("value"))


@dataclass
class FileTransport:
    """Topics as Parquet folders under ``root``: ``root/<topic>/``."""

    root: str

    def path(self, topic: str) -> str:
        return f"{self.root.rstrip('/')}/{topic}"

    def read_stream(self, spark: SparkSession, topic: str, max_files_per_trigger: int | None = None) -> DataFrame:
        r = spark.readStream.schema(MESSAGE_SCHEMA)
        if max_files_per_trigger:
            r = r.option("maxFilesPerTrigger", max_files_per_trigger)
        return r.parquet(self.path(topic))

    def read(self, spark: SparkSession, topic: str) -> DataFrame:
        return spark.read.schema(MESSAGE_SCHEMA).parquet(self.path(topic))

    def read_stream_from(self, spark: SparkSession, topic: str, stops: DataFrame) -> DataFrame:
        """The topic's records at or above the offsets of ``stops`` (topic,
        partition, stop_offset); a partition without one is read whole."""
        return mark_processed(self.read_stream(spark, topic), stops).filter(~F.col("processed"))

    def read_until(self, spark: SparkSession, topic: str, stops: DataFrame) -> DataFrame:
        """The topic's records below the offsets of ``stops``."""
        return mark_processed(self.read(spark, topic), stops).filter("processed")

    def publish(self, records: DataFrame, topic: str, checkpoint: str, trigger: dict | None = None):
        """Appends ``(key, value)`` rows of a stream to a topic, exactly once
        per checkpoint (the file sink commits each batch atomically)."""
        out = as_records(records, topic).select(
            "key", "value", "topic", F.lit(None).cast("int").alias("partition"),
            F.lit(None).cast("bigint").alias("offset"), F.current_timestamp().alias("timestamp"),
            F.lit(0).alias("timestampType"))
        return _writer(out, checkpoint, trigger).format("parquet").start(self.path(topic))

    def append(self, messages: DataFrame, topic: str) -> None:
        """Batch append of message rows (all consumer columns) to a topic."""
        messages.select(*MESSAGE_SCHEMA.fieldNames()).write.mode("append").parquet(self.path(topic))


@dataclass
class KafkaTransport:
    """Topics on Kafka brokers."""

    bootstrap_servers: str
    options: dict = field(default_factory=dict)

    def read_stream(self, spark: SparkSession, topic: str, starting_offsets: dict | str | None = None,
                    max_offsets_per_trigger: int | None = None) -> DataFrame:
        r = (spark.readStream.format("kafka").option("kafka.bootstrap.servers", self.bootstrap_servers)
             .option("subscribe", topic))
        if starting_offsets is not None:
            r = r.option("startingOffsets", starting_offsets if isinstance(starting_offsets, str)
                         else json.dumps(starting_offsets))
        if max_offsets_per_trigger:
            r = r.option("maxOffsetsPerTrigger", max_offsets_per_trigger)
        for k, v in self.options.items():
            r = r.option(k, v)
        return r.load()

    def read_stream_from(self, spark: SparkSession, topic: str, stops: DataFrame) -> DataFrame:
        """See ``FileTransport``. Kafka wants an offset for every partition."""
        return self.read_stream(spark, topic, starting_offsets(stops.filter(F.col("topic") == topic)))

    def read_until(self, spark: SparkSession, topic: str, stops: DataFrame) -> DataFrame:
        ends = starting_offsets(stops.filter(F.col("topic") == topic))
        r = (spark.read.format("kafka").option("kafka.bootstrap.servers", self.bootstrap_servers)
             .option("subscribe", topic).option("endingOffsets", json.dumps(ends)))
        for k, v in self.options.items():
            r = r.option(k, v)
        return r.load()

    def publish(self, records: DataFrame, topic: str, checkpoint: str, trigger: dict | None = None):
        """At-least-once publication; a retried batch may be written twice."""
        w = _writer(as_records(records, topic).select("key", "value"), checkpoint, trigger).format("kafka")
        w = w.option("kafka.bootstrap.servers", self.bootstrap_servers).option("topic", topic)
        for k, v in self.options.items():
            w = w.option(k, v)
        return w.start()


def starting_offsets(stops: DataFrame) -> dict:
    """Kafka ``startingOffsets`` JSON from (topic, partition, stop_offset)
    rows; one row per topic partition, so the result is small."""
    out: dict = {}
    for r in stops.collect():
        out.setdefault(r["topic"], {})[str(r["partition"])] = int(r["stop_offset"])
    return out


def table_stream(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """A message table of a folder read as a stream of its files, whether the
    table is one file or a folder of them (a pattern makes Spark accept both)."""
    return spark.readStream.schema(MESSAGE_SCHEMA).parquet(f"{folder.rstrip('/')}/{table}.parque[t]")
