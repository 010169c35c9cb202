"""Streams of stored tables, landing and strict payloads."""

import os
import tempfile

import pytest
from helpers import T0_MS, message, to_df
from pyspark.sql import functions as F

from adpulse.config import Topics
from adpulse.functions.payload import payload_fields
from adpulse.plans import streams


def clicks(n, start=0, hours=0):
    return [message(Topics.CLICK, {"impId": f"i{k}", "timestamp": T0_MS}, offset=k, broker_ms=T0_MS + hours * 3_600_000)
            for k in range(start, start + n)]


def test_landing_reads_every_file_and_keeps_late_partitions(spark):
    folder = tempfile.mkdtemp(prefix="adpulse-fixture-")
    table = os.path.join(folder, "click_messages.parquet")
    # The second file lags by a day and repeats one record of the first.
    for rows in (clicks(4, hours=24), clicks(4, start=3)):
        to_df(spark, rows).coalesce(1).write.mode("append").parquet(table)
    assert sorted(r.offset for r in streams.ingest_clicks(spark, folder).select("offset").collect()) == list(range(7))


@pytest.mark.parametrize("text", ['{"a":1} x', '{"a":1}{"a":1}', '{"a":1}}', '{"a":1}] x', "[]", ""])
def test_text_after_the_object_is_malformed(spark, text):
    row = spark.createDataFrame([(text,), ('{"a":1} ',)], "v string").select(payload_fields(F.col("v").cast("binary")).isNull().alias("bad"))
    assert [r.bad for r in row.collect()] == [True, False]


def test_landing_over_several_batches(spark):
    """Five files, one a micro-batch: copies of earlier records land once."""
    from adpulse.schemas import CLICK
    from adpulse.sources.transport import FileTransport
    from adpulse.streaming import jobs
    from adpulse.streaming.replay import await_all
    root = tempfile.mkdtemp(prefix="adpulse-land-")
    inbox = FileTransport(f"{root}/in")
    for rows in (clicks(4), clicks(4, start=4), clicks(2, start=3), clicks(3, start=20), clicks(30)):
        to_df(spark, rows).coalesce(1).write.mode("append").parquet(inbox.path(Topics.CLICK))
    source = inbox.read_stream(spark, Topics.CLICK, max_files_per_trigger=1)
    await_all([jobs.start_landing(source, CLICK, f"{root}/table", f"{root}/bad", f"{root}/ck", {"availableNow": True})])
    assert sorted(r.offset for r in spark.read.parquet(f"{root}/table").collect()) == list(range(30))
