"""What-if counts of valid clicks: under other validity windows, and as known at
an earlier moment."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adpulse.config import DEFAULT_POLICY, Policy
from adpulse.functions.timefmt import MICROS_PER_HOUR, seconds_to_micros, utc_hour
from adpulse.operators.attribution import valid_clicks
from adpulse.operators.dedup import click_pairs, impression_pairs, spacing_flags
from adpulse.sources.scratch import stored


def compare_policies(imps: DataFrame, clicks: DataFrame, candidates: list[tuple[int, int]],
                     current: tuple[int, int] = (60, 60)) -> DataFrame:
    """Valid clicks per ad under each candidate (impression window, click window)
    in seconds, and how many that is more than under the ``current`` one.

    Every ad with a valid click under any of them has a row per candidate. The
    events are gathered once per impId for all windows, and joined once, within
    the widest one: under any policy at most one valid impression holds a click.
    """
    policies = list(dict.fromkeys([*candidates, current]))
    imp_windows, click_windows = (sorted({p[i] for p in policies}) for i in (0, 1))
    w = seconds_to_micros(max(imp_windows))
    i = spacing_flags(impression_pairs(imps).select("impId", "adId", "timestamp"), "impId", "timestamp", imp_windows)
    c = spacing_flags(click_pairs(clicks).select("impId", "timestamp"), "impId", "timestamp", click_windows)
    it, ct = F.unix_micros("timestamp").alias("it"), F.unix_micros("timestamp")
    shown = (i.filter(F.exists("kept", lambda k: k)).select("impId", "adId", it, F.col("kept").alias("valid"))
             .withColumn("stretch", F.floor(F.col("it") / w)))
    clicked = (c.filter(F.exists("kept", lambda k: k)).select("impId", ct.alias("ct"), "kept")
               .withColumn("stretch", F.explode(F.array(F.floor(F.col("ct") / w) - 1, F.floor(F.col("ct") / w)))))
    age = F.col("ct") - F.col("it")
    near = shown.join(clicked, ["impId", "stretch"]).filter((age >= 0) & (age < w))

    def counts(policy: tuple[int, int]) -> Column:
        held = F.col("valid")[imp_windows.index(policy[0])] & (age < seconds_to_micros(policy[0]))
        return F.count_if(held & F.col("kept")[click_windows.index(policy[1])])

    per_ad = near.groupBy("adId").agg(*[counts(p).alias(f"n{k}") for k, p in enumerate(policies)])
    per_ad = per_ad.filter(F.greatest(*[F.col(f"n{k}") for k in range(len(policies))], F.lit(0)) > 0)
    now = F.col(f"n{policies.index(current)}")
    rows = [F.struct(F.lit(a).alias("imp_valid_s"), F.lit(b).alias("click_dedup_s"), "adId",
                     F.col(f"n{policies.index((a, b))}").alias("clicks"), (F.col(f"n{policies.index((a, b))}") - now).alias("change"))
            for a, b in dict.fromkeys(candidates)]
    return per_ad.select(F.inline(F.array(*rows)))


def hourly_corrections(imps: DataFrame, clicks: DataFrame, policy: Policy = DEFAULT_POLICY,
                       closes_after: float = 120) -> DataFrame:
    """Valid clicks per ad and UTC hour: as first reported, ``closes_after``
    seconds after the hour's end, and as known now. Columns: hour, adId,
    first_clicks, clicks, correction.

    ``imps`` and ``clicks`` also hold ``arrived``, a record's broker time. The
    rules are applied once to everything. They are applied again, to what had
    arrived by then, only where an hour's report lacked a record: an impId's
    events fall apart at gaps wider than both windows, and only the parts with a
    late record are looked at again, for the hours in which they have clicks.
    Each step reads the records again, so they are decoded once and stored.
    """
    gap = seconds_to_micros(max(policy.imp_valid_seconds, policy.click_dedup_seconds))
    grace = seconds_to_micros(closes_after)
    t, arrived = F.unix_micros("timestamp"), F.unix_micros("arrived")
    hour_of = lambda micros: F.floor(micros / MICROS_PER_HOUR)
    closes = (hour_of(F.col("_t")) + 1) * MICROS_PER_HOUR + grace
    sides = [stored(side.filter(F.col("impId").isNotNull() & F.col("timestamp").isNotNull()), "hourly_corrections")
             .withColumns({"_t": t, "_a": arrived}) for side in (imps, clicks)]
    times = [side.select("impId", "_t", "_a", F.lit(is_click).alias("_click")) for side, is_click in zip(sides, (False, True), strict=True)]
    events = times[0].unionByName(times[1])
    late_ids = events.filter(F.col("_a") > closes).select("impId").distinct()
    order = Window.partitionBy("impId").orderBy("_t")
    starts = F.when(F.coalesce(F.col("_t") - F.lag("_t").over(order) >= gap, F.lit(True)), F.col("_t"))
    parts = (events.join(late_ids, "impId", "left_semi").withColumn("_start", starts)
             .withColumn("_part", F.max("_start").over(order.rowsBetween(Window.unboundedPreceding, 0))))
    ends = parts.groupBy("impId", "_part").agg(F.max("_t").alias("_end"))
    # How late the latest record of each hour came, and which later reports still lacked it.
    late = (parts.filter(F.col("_a") > closes).groupBy("impId", "_part", hour_of(F.col("_t")).alias("_from")).agg(F.max("_a").alias("_a"))
            .withColumn("_until", F.ceil((F.col("_a") - grace) / MICROS_PER_HOUR) - 2))
    hours = parts.filter("_click").select("impId", "_part", hour_of(F.col("_t")).alias("_hour")).distinct()
    again = stored(hours.join(late, ["impId", "_part"]).filter("_hour BETWEEN _from AND _until").select("impId", "_part", "_hour")
                   .distinct().join(ends, ["impId", "_part"]), "hourly_corrections")

    def as_known_then(side: DataFrame) -> DataFrame:
        """The records each of those reports had, under an id of its own."""
        end = (F.col("_hour") + 1) * MICROS_PER_HOUR
        seen = side.join(again, "impId").filter(
            (F.col("_t") >= F.col("_part")) & (F.col("_t") <= F.col("_end")) & (F.col("_t") < end) & (F.col("_a") <= end + grace))
        own_id = F.concat_ws(" ", F.col("_hour").cast("string"), F.col("_part").cast("string"), "impId")
        return seen.withColumn("impId", own_id)

    now = valid_clicks(*sides, policy).withColumn("_t", t).withColumn("_hour", hour_of(F.col("_t")))
    marks = again.withColumn("_changed", F.lit(True))
    is_part = (now.impId == marks.impId) & (now._hour == marks._hour) & (now._t >= marks._part) & (now._t <= marks._end)
    unchanged = F.col("_changed").isNull().cast("long")
    known_now = now.join(marks, is_part, "left").select(
        utc_hour(now.timestamp).alias("hour"), now.adId, unchanged.alias("first_clicks"), F.lit(1).cast("long").alias("clicks"))
    then = valid_clicks(*map(as_known_then, sides), policy).filter(
        F.substring_index("impId", " ", 1).cast("long") == hour_of(t))
    known_then = then.select(utc_hour(F.col("timestamp")).alias("hour"), "adId", F.lit(1).cast("long").alias("first_clicks"),
                             F.lit(0).cast("long").alias("clicks"))
    totals = known_now.unionByName(known_then).groupBy("hour", "adId").agg(
        F.sum("first_clicks").alias("first_clicks"), F.sum("clicks").alias("clicks"))
    return totals.withColumn("correction", F.col("clicks") - F.col("first_clicks"))
