"""Resuming the enrichment job from an offset log.

A checkpoint can be lost while the offsets it committed are still known. The
job then starts again at those offsets, with its deduplication and join state
filled from the records below them, and publishes just the pairs that the
stopped run had not. From there on it lives from its new checkpoint.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from adpulse.operators import dedup, encode
from adpulse.schemas import IMPRESSION_ATTRS, PAIR_COLUMNS
from adpulse.streaming.state import packed, rows_of, unpacked

# A checkpoint finds its state by block, so a job keeps their number for life.
BLOCKS = 1 << 13
MERGE_AT = 16
NO_TIME = -(1 << 63)
SIDES = to_arrow_schema(T.StructType([T.StructField("impId", T.StringType()), T.StructField("is_click", T.BooleanType()),
                                      T.StructField("t_us", T.LongType())]
                                     + [T.StructField(c, T.StringType()) for c in (*IMPRESSION_ATTRS, "clickUrl")]))
PAIR_SCHEMA = T.StructType([T.StructField("impId", T.StringType()), T.StructField("imp_us", T.LongType()),
                            T.StructField("click_us", T.LongType())]
                           + [T.StructField(c, T.StringType()) for c in (*IMPRESSION_ATTRS, "clickUrl")])


def _table(frame: pd.DataFrame) -> pa.Table:
    return pa.Table.from_pandas(frame[SIDES.names], SIDES, preserve_index=False)


class NewPairs(StatefulProcessor):
    """The distinct impressions and clicks, by time, of a block of impIds. A new
    one is paired with all of the other side of its impId; one seen before is a
    redelivery. Ids share the calls to the state, which cost more than pairing."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.seen = handle.getListState("seen", "events binary")

    def handleInitialState(self, key, initialState, timerValues) -> None:
        if len(initialState):
            self.seen.appendValue(packed(_table(initialState)))

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        new = pa.concat_tables(map(_table, rows))
        parts = [unpacked(entry) for entry in self.seen.get()]
        sides = defaultdict(lambda: ({}, {}))  # by impId: impressions and clicks by time
        for part in parts:
            for imp_id, is_click, t_us, *values in rows_of(part.filter(pc.is_in(part["impId"], value_set=pc.unique(new["impId"])))):
                sides[imp_id][is_click][t_us] = values
        pairs, added = [], []
        for n, (imp_id, is_click, t_us, *values) in enumerate(rows_of(new)):
            own, others = sides[imp_id][is_click], sides[imp_id][not is_click]
            if t_us in own:
                continue
            own[t_us] = values
            added.append(n)
            pairs += [(imp_id, other_us, t_us, *other[:-1], values[-1]) if is_click
                      else (imp_id, t_us, other_us, *values[:-1], other[-1]) for other_us, other in others.items()]
        if added:
            if len(parts) < MERGE_AT:
                self.seen.appendValue(packed(new.take(added)))
            else:
                self.seen.put([packed(pa.concat_tables([*parts, new.take(added)]))])
        if pairs:
            yield pd.DataFrame(pairs, columns=PAIR_SCHEMA.names, dtype=object)

    def close(self) -> None:
        pass


def _sides(imps: DataFrame, clicks: DataFrame) -> DataFrame:
    # Pandas would turn a column of times with a null into inexact numbers.
    t = F.coalesce(F.unix_micros("timestamp"), F.lit(NO_TIME)).alias("t_us")
    i = imps.select("impId", F.lit(False).alias("is_click"), t, *IMPRESSION_ATTRS,
                    F.lit(None).cast("string").alias("clickUrl"))
    c = clicks.select("impId", F.lit(True).alias("is_click"), t,
                      *[F.lit(None).cast("string").alias(a) for a in IMPRESSION_ATTRS], "clickUrl")
    block = F.pmod(F.xxhash64("impId"), F.lit(BLOCKS))
    return i.unionByName(c).filter(F.col("impId").isNotNull()).withColumn("block", block)


def resumed_enrichment(imps: DataFrame, clicks: DataFrame, past_imps: DataFrame, past_clicks: DataFrame) -> DataFrame:
    """Joined clicks, encoded for the joined topic, of which at least one side
    is new.

    ``imps`` and ``clicks`` are streams of the decoded records from the
    committed offsets on, ``past_imps`` and ``past_clicks`` the decoded records
    below them. Nothing counts as late, and like the unbounded join this keeps
    every id: start it inside ``adpulse.streaming.state.disk_state``.
    """
    past = _sides(dedup.drop_redeliveries(past_imps), dedup.drop_redeliveries(past_clicks))
    pairs = _sides(imps, clicks).groupBy("block").transformWithStateInPandas(
        NewPairs(), PAIR_SCHEMA, "append", "none", initialState=past.groupBy("block"))
    time = lambda micros: F.timestamp_micros(F.nullif(micros, F.lit(NO_TIME)))
    joined = pairs.withColumns({"impTimestamp": time(F.col("imp_us")), "timestamp": time(F.col("click_us"))})
    return encode.encode_joined(joined.select(*PAIR_COLUMNS), "iso").select("impId", "impTimestamp", "timestamp", "key", "value")
