"""The policy rule for ids with very many events, split across tasks.

``keep_spaced`` scans each id's times in order. For an id holding a large
share of all rows that scan would run in one task, so such ids take this
path instead:

1. the id's timeline is cut into chunks sized so that each holds about
   ``target_events`` times (and at least 64 windows W);
2. per chunk (a Pandas function on one (id, chunk) group): for every time
   t, ``next(t)`` is the first time >= t + W (a vectorised search); the rule
   restricted to the chunk is the path t -> next(t) -> ... from its entry,
   and ``exit(t)`` is the last time on that path. Only the first W of a
   chunk depends on what earlier chunks kept, so the chunk reports just its
   entry candidates with their exits;
3. per id, over those small summaries, the last kept time is carried from
   chunk to chunk, which fixes each chunk's entry;
4. per chunk, the path from its entry is marked kept.

All three passes group by (id, chunk) or by id over the summaries, so no
task holds more than one chunk of a hot id.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

SUMMARY = T.StructType([T.StructField("_k", T.StringType()), T.StructField("_c", T.LongType()),
                        T.StructField("cand", T.LongType()), T.StructField("exit", T.LongType())])
ENTRY = T.StructType([T.StructField("_k", T.StringType()), T.StructField("_c", T.LongType()),
                      T.StructField("entry", T.LongType())])
MARKED = T.StructType([T.StructField("_k", T.StringType()), T.StructField("_t", T.LongType()),
                       T.StructField("_kept", T.BooleanType())])


def _paths(t: np.ndarray, w: int) -> tuple[np.ndarray, np.ndarray]:
    """next index (or -1) and exit time for each of the ascending times t."""
    nxt = np.searchsorted(t, t + w, side="left")
    nxt[nxt >= len(t)] = -1
    exit_t = t.copy()
    for i in range(len(t) - 1, -1, -1):
        if nxt[i] >= 0:
            exit_t[i] = exit_t[nxt[i]]
    return nxt, exit_t


def _summaries(w: int):
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        t = np.sort(pdf["_t"].to_numpy(dtype="int64"))
        _, exit_t = _paths(t, w)
        last = np.searchsorted(t, t[0] + w, side="left")
        n = min(last + 1, len(t))
        return pd.DataFrame({"_k": pdf["_k"].iloc[0], "_c": pdf["_c"].iloc[0], "cand": t[:n], "exit": exit_t[:n]})
    return run


def _entries(w: int):
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        carry, out = None, []
        for chunk, g in pdf.sort_values(["_c", "cand"]).groupby("_c", sort=True):
            cand, ex = g["cand"].to_numpy(), g["exit"].to_numpy()
            i = 0 if carry is None else int(np.searchsorted(cand, carry + w, side="left"))
            if i < len(cand):
                out.append((chunk, int(cand[i])))
                carry = int(ex[i])
        return pd.DataFrame({"_k": pdf["_k"].iloc[0], "_c": [c for c, _ in out], "entry": [e for _, e in out]})
    return run


def _marks(w: int):
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        t = np.sort(pdf["_t"].to_numpy(dtype="int64"))
        kept = np.zeros(len(t), dtype=bool)
        entry = pdf["entry"].iloc[0]
        if not pd.isna(entry):
            nxt, _ = _paths(t, w)
            i = int(np.searchsorted(t, int(entry)))
            while i >= 0:
                kept[i] = True
                i = int(nxt[i])
        return pd.DataFrame({"_k": pdf["_k"].iloc[0], "_t": t, "_kept": kept})
    return run


def keep_spaced_split(times: DataFrame, stats: DataFrame, w_micros: int,
                      target_events: int = 1_000_000) -> DataFrame:
    """(_k, _t, _kept) for distinct (_k string id, _t epoch micros) of hot
    ids. ``stats`` holds (_k, n, lo, hi) per hot id."""
    # In doubles: micros times events overflow a long beyond some hundred days.
    share = F.lit(float(target_events)) / F.col("n")
    width = F.greatest(F.lit(64 * w_micros), F.ceil((F.col("hi") - F.col("lo") + 1) * share).cast("long"))
    sized = stats.select("_k", "lo", width.alias("_w"))
    chunked = times.join(sized, "_k").withColumn(
        "_c", F.floor((F.col("_t") - F.col("lo")) / F.col("_w")).cast("long")).select("_k", "_c", "_t")
    summary = chunked.groupBy("_k", "_c").applyInPandas(_summaries(w_micros), SUMMARY)
    entries = summary.groupBy("_k").applyInPandas(_entries(w_micros), ENTRY)
    with_entry = chunked.join(entries, ["_k", "_c"], "left")
    return with_entry.groupBy("_k", "_c").applyInPandas(_marks(w_micros), MARKED)
