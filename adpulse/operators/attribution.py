"""Attributing clicks to impressions.

* ``join_clicks``: the unbounded equi-join on impId (every impression with
  every click of the same impId, no time condition);
* ``attribute_clicks``: the interval join ``impTimestamp <= timestamp <
  impTimestamp + W``. In batch the join key is extended with a time bucket of
  width W, so even an impId with a huge number of events only pairs rows
  that are less than 2W apart;
* ``valid_clicks`` / ``click_outcomes``: the full validity rules.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adpulse.config import DEFAULT_POLICY, Policy
from adpulse.functions.timefmt import seconds_to_micros
from adpulse.operators.dedup import click_pairs, keep_spaced, valid_impressions
from adpulse.schemas import IMPRESSION_ATTRS, PAIR_COLUMNS

NO_IMPRESSION = "no_impression"
SUPPRESSED = "suppressed"
OUTSIDE_WINDOW = "outside_window"
VALID = "valid"


def _as_impression_side(imps: DataFrame) -> DataFrame:
    return imps.select("impId", *IMPRESSION_ATTRS, F.col("timestamp").alias("impTimestamp"))


def join_clicks(imps: DataFrame, clicks: DataFrame) -> DataFrame:
    """Every impression paired with every click of exactly the same impId."""
    joined = _as_impression_side(imps).join(clicks.select("impId", "clickUrl", "timestamp"), "impId", "inner")
    return joined.select(*PAIR_COLUMNS)


def attribute_clicks(imps: DataFrame, clicks: DataFrame, window_seconds: float) -> DataFrame:
    """Pairs where the click lies in ``[impTimestamp, impTimestamp + W)``.

    Batch only; see ``adpulse.streaming`` for the streaming form.
    """
    w = seconds_to_micros(window_seconds)
    imp_side = (_as_impression_side(imps)
                .filter(F.col("impTimestamp").isNotNull())
                .withColumn("_it", F.unix_micros("impTimestamp"))
                .withColumn("_b", F.floor(F.col("_it") / w)))
    # A click at c can only match an impression in (c - W, c]: its bucket or
    # the one before.
    click_side = (clicks.select("impId", "clickUrl", "timestamp")
                  .filter(F.col("timestamp").isNotNull())
                  .withColumn("_ct", F.unix_micros("timestamp"))
                  .withColumn("_b", F.explode(F.array(F.floor(F.col("_ct") / w) - 1,
                                                      F.floor(F.col("_ct") / w)))))
    joined = imp_side.join(click_side, ["impId", "_b"], "inner").filter(
        (F.col("_it") <= F.col("_ct")) & (F.col("_ct") < F.col("_it") + F.lit(w)))
    return joined.select(*PAIR_COLUMNS)


def valid_clicks(imps: DataFrame, clicks: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Clicks kept by the click dedup window and attributed to a valid
    impression at most ``imp_valid_seconds`` older. Dedup first, then join:
    a suppressed click never counts."""
    from adpulse.operators.dedup import dedup_clicks
    return attribute_clicks(valid_impressions(imps, policy), dedup_clicks(clicks, policy),
                            policy.imp_valid_seconds)


def click_outcomes(imps: DataFrame, clicks: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Every distinct (impId, timestamp) click pair with its outcome.

    Columns: impId, timestamp, clickUrl, rows (input rows of the pair),
    outcome (valid, no_impression, suppressed, outside_window) and, for valid
    clicks, the attributed impression's fields and impTimestamp.
    """
    pairs = click_pairs(clicks, with_rows=True)
    flagged = keep_spaced(pairs, "impId", "timestamp", policy.click_dedup_seconds, flag_col="_kept")
    vimps = valid_impressions(imps, policy)
    kept = flagged.filter("_kept").select("impId", "clickUrl", "timestamp")
    matched = (attribute_clicks(vimps, kept, policy.imp_valid_seconds)
               .select("impId", "timestamp", "impTimestamp", *IMPRESSION_ATTRS)
               .withColumn("_matched", F.lit(True)))
    known = vimps.select("impId").distinct().withColumn("_known", F.lit(True))
    out = (flagged.join(matched, ["impId", "timestamp"], "left")
           .join(known, "impId", "left"))
    outcome = (F.when(F.col("_matched"), F.lit(VALID))
               .when(F.col("_known").isNull(), F.lit(NO_IMPRESSION))
               .when(~F.col("_kept"), F.lit(SUPPRESSED))
               .otherwise(F.lit(OUTSIDE_WINDOW)))
    return out.select("impId", "timestamp", "clickUrl", "rows", outcome.alias("outcome"),
                      "impTimestamp", *IMPRESSION_ATTRS)


def orphan_clicks(imps: DataFrame, clicks: DataFrame) -> DataFrame:
    """Click pairs whose impId matches no impression at all, whatever its
    time. ``rows`` counts the input rows of a pair."""
    known = imps.filter(F.col("impId").isNotNull()).select("impId").distinct()
    pairs = click_pairs(clicks, with_rows=True)
    return pairs.join(known, "impId", "left_anti").select("impId", "timestamp", "clickUrl", "rows")
