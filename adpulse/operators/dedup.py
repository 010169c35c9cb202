"""Removing redeliveries and applying the policy dedup windows.

Two families:

* exact dedup (``drop_redeliveries``): one row per (id, event time), as a
  redelivering producer or an at-least-once writer requires;
* policy dedup (``keep_spaced``, ``valid_impressions``, ``dedup_clicks``):
  per id keep the earliest time, then the next time at least W after the
  last kept one, and so on. Windows are half-open ``[t, t + W)``.

The policy rule is a left-to-right scan per id. It is computed without
collecting an id's whole history: a window pass splits each id's sorted
times into clusters at gaps of at least W (a gap that long always starts a
new kept time), and the scan runs only inside each cluster, over a sorted
array, in a JVM higher-order function.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adpulse.config import DEFAULT_POLICY, Policy
from adpulse.functions.timefmt import seconds_to_micros
from adpulse.schemas import IMPRESSION_ATTRS


def drop_redeliveries(df: DataFrame, time_col: str = "timestamp", id_col: str = "impId",
                      deterministic: bool = False) -> DataFrame:
    """One row per distinct (id, time); nulls form groups of their own.

    By default which row of a group survives is arbitrary, as with
    ``dropDuplicates`` (the only form a stream supports; call
    ``withWatermark`` on ``time_col`` first so that state is evicted). With
    ``deterministic`` (batch) the row with the smallest other columns, in
    column order, strings by UTF-8 bytes and null first, survives; this is a
    partial-then-final aggregate, just like ``dropDuplicates``.
    """
    if not deterministic:
        return df.dropDuplicates([id_col, time_col])
    others = [c for c in df.columns if c not in (id_col, time_col)]
    if not others:
        return df.select(id_col, time_col).distinct()
    agg = df.groupBy(id_col, time_col).agg(F.min(F.struct(*others)).alias("_r"))
    return agg.select(*[F.col(c) if c in (id_col, time_col) else F.col("_r")[c].alias(c) for c in df.columns])


def _kept_times(times: Column, window_micros: int) -> Column:
    """Greedy scan over an ascending array of structs whose first field is
    ``_t`` (epoch micros): the structs kept by the policy rule."""
    first = F.element_at(times, 1)
    init = F.struct(first["_t"].alias("last"), F.slice(times, 1, 1).alias("kept"))

    def step(acc: Column, x: Column) -> Column:
        return (F.when(x["_t"] >= acc["last"] + F.lit(window_micros),
                       F.struct(x["_t"].alias("last"), F.concat(acc["kept"], F.array(x)).alias("kept")))
                .otherwise(acc))

    rest = F.slice(times, 2, F.greatest(F.size(times) - 1, F.lit(0)))
    return F.aggregate(rest, init, step)["kept"]


# Ids with more distinct times than this take the linear, split path of
# ``adpulse.operators.hot_keys``. The scan of the others copies the kept times
# at each step, which is quick only for short histories. Both give the same rows.
HOT_KEY_EVENTS = 2_000


def keep_spaced(pairs: DataFrame, key: str, time_col: str, window_seconds: float,
                flag_col: str | None = None, hot_threshold: int | None = HOT_KEY_EVENTS) -> DataFrame:
    """Applies the policy rule to ``pairs``: distinct (key, time) rows with
    non-null key and time, plus any payload columns.

    Returns the kept rows, or with ``flag_col`` every row and a boolean
    telling whether it was kept. Keys with more than ``hot_threshold``
    distinct times are split across tasks (``None`` disables the split).
    Batch only.
    """
    if hot_threshold is not None:
        return _keep_spaced_with_hot_keys(pairs, key, time_col, window_seconds, flag_col, hot_threshold)
    return _keep_spaced_scan(pairs, key, time_col, window_seconds, flag_col)


def _clusters(pairs: DataFrame, key: str, time_col: str, w_micros: int) -> DataFrame:
    """(key, _cluster, _rows): each key's times cut at gaps of at least W, the
    rows of a cluster sorted by time."""
    payload = [c for c in pairs.columns if c not in (key, time_col)]
    w = Window.partitionBy(key).orderBy(time_col)
    clustered = (pairs
                 .withColumn("_t", F.unix_micros(F.col(time_col)))
                 .withColumn("_gap", F.col("_t") - F.unix_micros(F.lag(time_col).over(w)))
                 .withColumn("_start", F.when(F.col("_gap").isNull() | (F.col("_gap") >= w_micros), F.col("_t")))
                 .withColumn("_cluster", F.max("_start").over(w.rowsBetween(Window.unboundedPreceding, 0))))
    row = F.struct(F.col("_t"), F.col(time_col), *[F.col(c) for c in payload])
    return clustered.groupBy(key, "_cluster").agg(F.array_sort(F.collect_list(row)).alias("_rows"))


def _keep_spaced_scan(pairs: DataFrame, key: str, time_col: str, window_seconds: float,
                      flag_col: str | None) -> DataFrame:
    w_micros = seconds_to_micros(window_seconds)
    payload = [c for c in pairs.columns if c not in (key, time_col)]
    grouped = _clusters(pairs, key, time_col, w_micros)
    if flag_col is None:
        kept = grouped.select(key, F.explode(_kept_times(F.col("_rows"), w_micros)).alias("_r"))
        return kept.select(key, *[F.col("_r")[c].alias(c) for c in [time_col, *payload]])
    marked = grouped.select(key, "_rows", _kept_times(F.col("_rows"), w_micros)["_t"].alias("_kept"))
    flagged = marked.select(key, "_kept", F.explode("_rows").alias("_r"))
    return flagged.select(key, *[F.col("_r")[c].alias(c) for c in [time_col, *payload]],
                          F.array_contains("_kept", F.col("_r")["_t"]).alias(flag_col))


def spacing_flags(pairs: DataFrame, key: str, time_col: str, windows: list[float],
                  hot_threshold: int = HOT_KEY_EVENTS) -> DataFrame:
    """``pairs`` (see ``keep_spaced``) with ``kept``: an array that tells for
    each of ``windows`` whether the policy rule keeps the row.

    Each key's times are sorted and gathered once, cut at the widest window,
    and every window is followed over them. Batch only.
    """
    from adpulse.operators.hot_keys import keep_spaced_split
    widths = [seconds_to_micros(w) for w in windows]
    t = F.unix_micros(F.col(time_col))
    stats = (pairs.groupBy(F.col(key).alias("_k")).agg(F.count(F.lit(1)).alias("n"), F.min(t).alias("lo"), F.max(t).alias("hi"))
             .filter(F.col("n") > hot_threshold))
    is_hot = F.col(key) == F.col("_k")
    marked = _clusters(pairs.join(stats, is_hot, "left_anti"), key, time_col, max(widths))
    for n, w in enumerate(widths):
        marked = marked.withColumn(f"_kept{n}", _kept_times(F.col("_rows"), w)["_t"])
    flags = [F.array_contains(F.col(f"_kept{n}"), F.col("_r._t")) for n in range(len(widths))]
    marked = marked.withColumn("_r", F.explode("_rows"))
    rest = [c for c in pairs.columns if c != key]
    normal = marked.select(key, *[F.col("_r")[c].alias(c) for c in rest], F.array(*flags).alias("kept"))
    hot = pairs.join(stats, is_hot, "left_semi").withColumn("_t", t)
    times = hot.select(F.col(key).alias("_k"), "_t")
    for n, w in enumerate(widths):
        marks = keep_spaced_split(times, stats, w).toDF("_k", "_m", f"_kept{n}")
        hot = hot.join(marks, is_hot & (F.col("_t") == F.col("_m"))).drop("_k", "_m")
    flags = F.array(*[F.col(f"_kept{n}") for n in range(len(widths))])
    return normal.unionByName(hot.select(key, *rest, flags.alias("kept")))


def _keep_spaced_with_hot_keys(pairs: DataFrame, key: str, time_col: str, window_seconds: float,
                               flag_col: str | None, hot_threshold: int) -> DataFrame:
    from adpulse.operators.hot_keys import keep_spaced_split
    w_micros = seconds_to_micros(window_seconds)
    t = F.unix_micros(F.col(time_col))
    # Partial aggregation makes this count skew-proof. At most
    # rows / hot_threshold ids can be hot; adaptive execution measures the
    # list once it is computed and broadcasts it when it is small.
    stats = (pairs.groupBy(key).agg(F.count(F.lit(1)).alias("n"), F.min(t).alias("lo"), F.max(t).alias("hi"))
             .filter(F.col("n") > hot_threshold))
    hot = stats.select(F.col(key).alias("_hk"))
    # Semi and anti joins: when no id is hot, adaptive execution sees an
    # empty build side and removes the split path from the running plan.
    on = pairs[key] == hot["_hk"]
    normal = _keep_spaced_scan(pairs.join(hot, on, "left_anti"), key, time_col, window_seconds, flag_col)
    hot_rows = pairs.join(hot, on, "left_semi").withColumn("_t", t)
    marks = keep_spaced_split(hot_rows.select(F.col(key).alias("_k"), "_t"),
                              stats.select(F.col(key).alias("_k"), "n", "lo", "hi"), w_micros)
    joined = hot_rows.join(marks, (hot_rows[key] == marks["_k"]) & (hot_rows["_t"] == marks["_t"]))
    cols = [F.col(c) for c in pairs.columns if c != "_t"]
    if flag_col is None:
        return normal.unionByName(joined.filter("_kept").select(*cols))
    return normal.unionByName(joined.select(*cols, F.col("_kept").alias(flag_col)))


def impression_pairs(imps: DataFrame) -> DataFrame:
    """Distinct (impId, timestamp) of impressions with both set; where rows of
    a pair differ, the smallest (requestId, adId, userId, deviceId,
    inventoryId) wins, strings by UTF-8 bytes, null first. The aggregate
    shuffles on (impId, timestamp), so a hot impId is spread over tasks."""
    x = imps.filter(F.col("impId").isNotNull() & F.col("timestamp").isNotNull())
    agg = x.groupBy("impId", "timestamp").agg(F.min(F.struct(*IMPRESSION_ATTRS)).alias("_a"))
    return agg.select("impId", *[F.col("_a")[c].alias(c) for c in IMPRESSION_ATTRS], "timestamp")


def click_pairs(clicks: DataFrame, with_rows: bool = False) -> DataFrame:
    """Distinct (impId, timestamp) of clicks with both set; the smallest
    clickUrl wins, null first. ``rows`` counts the input rows of a pair."""
    x = clicks.filter(F.col("impId").isNotNull() & F.col("timestamp").isNotNull())
    aggs = [F.min(F.struct("clickUrl")).alias("_a")]
    if with_rows:
        aggs.append(F.count(F.lit(1)).alias("rows"))
    agg = x.groupBy("impId", "timestamp").agg(*aggs)
    return agg.select("impId", F.col("_a")["clickUrl"].alias("clickUrl"), "timestamp",
                      *(["rows"] if with_rows else []))


def valid_impressions(imps: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Impressions that count: one per impId per ``imp_valid_seconds``."""
    pairs = impression_pairs(imps)
    kept = keep_spaced(pairs, "impId", "timestamp", policy.imp_valid_seconds)
    return kept.select("impId", *IMPRESSION_ATTRS, "timestamp")


def dedup_clicks(clicks: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Clicks that count for dedup: one per impId per ``click_dedup_seconds``."""
    kept = keep_spaced(click_pairs(clicks), "impId", "timestamp", policy.click_dedup_seconds)
    return kept.select("impId", "clickUrl", "timestamp")


def dedup_joined(joined: DataFrame) -> DataFrame:
    """Joined clicks published twice by an at-least-once writer collapse to
    one row per (impId, impTimestamp, timestamp); the smallest row survives.
    Batch only (a stream uses ``dropDuplicates`` under a watermark)."""
    x = joined.filter(F.col("impId").isNotNull() & F.col("impTimestamp").isNotNull()
                      & F.col("timestamp").isNotNull())
    keys = ["impId", "impTimestamp", "timestamp"]
    others = [c for c in x.columns if c not in keys]
    agg = x.groupBy(*keys).agg(F.min(F.struct(*others)).alias("_r"))
    return agg.select(*[F.col(c) if c in keys else F.col("_r")[c].alias(c) for c in x.columns])
