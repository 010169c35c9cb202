"""Intermediate tables in the folder shared by the cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame

from adpulse.config import run_folder


def stored(df: DataFrame, job: str) -> DataFrame:
    """Writes ``df`` once to the shared folder and reads it back, so that later
    stages neither compute it again nor depend on the executors that did."""
    path = run_folder(df.sparkSession, job)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
