"""Batch access to the message tables of a folder.

A folder holds one Parquet table per topic log (``impression_messages``,
``click_messages``, ``joined_click_messages``) with the usual consumer
columns, plus the stored report (``ad_window_counts``) and the offset log of
the streaming jobs (``offset_commits``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adpulse.config import Topics

IMPRESSION_MESSAGES = "impression_messages"
CLICK_MESSAGES = "click_messages"
JOINED_CLICK_MESSAGES = "joined_click_messages"
AD_WINDOW_COUNTS = "ad_window_counts"
OFFSET_COMMITS = "offset_commits"
LANDED_JOINED_CLICKS = "landed_joined_clicks"

MESSAGE_TABLES = (IMPRESSION_MESSAGES, CLICK_MESSAGES, JOINED_CLICK_MESSAGES)


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def impression_messages(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, IMPRESSION_MESSAGES)


def click_messages(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, CLICK_MESSAGES)


def joined_click_messages(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, JOINED_CLICK_MESSAGES)


def topic_logs(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """Each topic's log under the topic's name."""
    return {topic: read_table(spark, folder, name) for topic, name in zip(Topics.ALL, MESSAGE_TABLES)}


def all_messages(spark: SparkSession, folder: str) -> DataFrame:
    """The three topic logs as one mixed log."""
    out = None
    for name in MESSAGE_TABLES:
        df = read_table(spark, folder, name).select(
            "key", "value", "topic", "partition", "offset", "timestamp", "timestampType")
        out = df if out is None else out.unionByName(df)
    return out
