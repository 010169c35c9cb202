"""Bursts: many impressions clicked within seconds by one device or user."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adpulse.functions.timefmt import seconds_to_micros

NO_DEVICE = "00000000-0000-0000-0000-000000000000"
ACTOR = ["actor_type", "actor_id", "adId"]


def _actors(joined: DataFrame) -> DataFrame:
    """Each click once for its device and once for its user, where known."""
    device = F.struct(F.lit("device").alias("actor_type"), F.nullif("deviceId", F.lit(NO_DEVICE)).alias("actor_id"))
    user = F.struct(F.lit("user").alias("actor_type"), F.col("userId").alias("actor_id"))
    return (joined.filter(F.col("impId").isNotNull() & F.col("timestamp").isNotNull())
            .select("impId", "adId", F.unix_micros("timestamp").alias("t"), F.inline(F.array(device, user)))
            .filter(F.col("actor_id").isNotNull()).distinct())


def click_bursts(joined: DataFrame, seconds: float = 10, least: int = 5, stretch_seconds: float = 300) -> DataFrame:
    """Actors (devices and users) that click at least ``least`` different
    impressions of one ad within ``seconds``.

    Every click time t opens the interval [t, t + seconds). Columns: actor_type,
    actor_id, adId, peak (most impressions in one interval), impressions (those
    clicked within any burst) and first_burst.

    How many different impressions an interval holds is a running sum: a click
    at u, whose impression was last clicked at p, is the first of its impression
    in just the intervals that open after max(p, u - seconds) and up to u. An
    actor's time is cut into stretches, so that one with a large share of all
    clicks is spread over tasks; a stretch also reads the ``seconds`` after it,
    where its last intervals end.
    """
    span, width = seconds_to_micros(seconds), seconds_to_micros(stretch_seconds)
    clicks = _actors(joined)
    own = F.floor(F.col("t") / width)
    part = [*ACTOR, "stretch"]
    # A click belongs to the stretch of its time, and to the one before if an interval of that one may reach it.
    cut = (clicks.withColumn("stretch", F.explode(F.array_distinct(F.array(own, F.floor((F.col("t") - span) / width)))))
           .repartition(*part))
    opened = F.col("t") >= F.col("stretch") * width
    ends = F.col("t") < (F.col("stretch") + 1) * width
    before = F.lag("t").over(Window.partitionBy(*part, "impId").orderBy("t"))
    first = cut.withColumn("after", F.greatest(before, F.col("t") - span))
    # At one time: intervals open before anything changes, hence the order of the steps.
    steps = first.select(*part, "impId", "t", F.inline(F.array(
        F.struct(F.col("t").alias("at"), F.lit(0).alias("step"), F.lit(0).alias("change"), (opened & ends).alias("opens")),
        F.struct(F.col("after").alias("at"), F.lit(1).alias("step"), F.lit(1).alias("change"), F.lit(False).alias("opens")),
        F.struct(F.col("t").alias("at"), F.lit(1).alias("step"), F.lit(-1).alias("change"), F.lit(False).alias("opens")))))
    order = Window.partitionBy(*part).orderBy("at", "step")
    held = steps.withColumn("held", F.sum("change").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    bursts = held.withColumn("burst", F.when(F.col("opens") & (F.col("held") >= least), F.col("at")))
    # ``range`` so that every click at the time of a burst's opening sees it.
    latest = F.max("burst").over(order.rangeBetween(Window.unboundedPreceding, Window.currentRow))
    seen = (bursts.withColumn("latest", latest).filter("step = 0 AND latest > t - %d" % span)
            .groupBy(*ACTOR, "impId").agg(F.max(F.when(F.col("burst").isNotNull(), F.col("held"))).alias("peak"), F.min("burst").alias("burst")))
    return seen.groupBy(*ACTOR).agg(F.max("peak").alias("peak"), F.count(F.lit(1)).alias("impressions"),
                                    F.timestamp_micros(F.min("burst")).alias("first_burst"))
