"""Running streaming jobs to completion over a finite input.

A finite replay ends with no later event to move the watermark, so append
outputs would hold back their last windows and the policy state would keep
its last events buffered. ``end_of_input`` writes a control record dated
far in the future: it carries no impId (so it is never an impression, click
or joined click), but it advances the watermark past every real event, so
the jobs flush everything once the input has ended. A control record's own
report window never closes, so it is never written.
"""

from __future__ import annotations

import json

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from adpulse.schemas import MESSAGE_SCHEMA

# 2262-04-01T00:00:00Z in epoch milliseconds, close to the last time that pandas can hold.
END_OF_INPUT_MS = 9_222_422_400_000


def end_of_input(spark: SparkSession, path: str, topic: str) -> None:
    """Appends one control record for ``topic`` to the Parquet folder ``path``."""
    payload = {"timestamp": END_OF_INPUT_MS}
    if topic == "joined-click-event":
        payload["impTimestamp"] = END_OF_INPUT_MS
    row = [(None, json.dumps(payload).encode(), topic, 0, -1, None, 0)]
    df = spark.createDataFrame(row, MESSAGE_SCHEMA).withColumn(
        "timestamp", F.timestamp_millis(F.lit(END_OF_INPUT_MS)))
    df.coalesce(1).write.mode("append").parquet(path)


def await_all(queries) -> None:
    """Waits for ``availableNow`` queries to finish, however long they take;
    re-raises a failure."""
    for q in queries:
        q.awaitTermination()
        if q.exception() is not None:
            raise q.exception()


def rows_dropped_by_watermark(query) -> int:
    """Late rows the query's stateful operators dropped, over its recent
    progress reports (Spark keeps no side output of them; see
    ``adpulse.operators.quality.watermark_drops`` for which rows they are)."""
    return sum(int(op.get("numRowsDroppedByWatermark", 0) or 0)
               for p in query.recentProgress for op in p.get("stateOperators", []))
