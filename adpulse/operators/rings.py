"""Rings of users and devices tied together by shared use."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adpulse.operators.bursts import NO_DEVICE
from adpulse.operators.components import connected_components
from adpulse.sources.scratch import stored

# First letter of a node's name. A ring's smallest node is thereby a user.
KINDS = {"1": "user", "2": "device"}


def click_rings(joined: DataFrame) -> DataFrame:
    """Every user and device of a ring: ids connected by clicks that name both
    a user and a device, directly or over others, with two users or more.

    Click farms rotate users and devices to stay below limits for either; the
    ring they form shows. Null ids and the all-zero device link nothing.
    ``clicks`` counts an id's distinct (impId, timestamp), also those of rows
    that link nothing. Repeated rows change nothing. A device shared by very
    many users costs no more than its links: ids are never gathered in a task.
    """
    device = F.when(F.col("deviceId") != NO_DEVICE, F.concat(F.lit("2"), "deviceId"))
    named = joined.select(F.concat(F.lit("1"), "userId").alias("user"), device.alias("device"), "impId", "timestamp")
    links = named.where("user IS NOT NULL AND device IS NOT NULL").select(F.col("user").alias("a"), F.col("device").alias("b"))
    rings = stored(connected_components(links), "click-rings")
    is_user = F.startswith("node", F.lit("1"))
    sizes = rings.groupBy("component").agg(F.count_if(is_user).alias("ring_users"), F.count_if(~is_user).alias("ring_devices"))
    clicks = (named.select(F.explode(F.array("user", "device")).alias("node"), "impId", "timestamp")
              .where("node IS NOT NULL").distinct().groupBy("node").agg(F.count(F.lit(1)).alias("clicks")))
    out = rings.join(sizes.where("ring_users >= 2"), "component").join(clicks, "node")
    kind = F.when(is_user, KINDS["1"]).otherwise(KINDS["2"])
    return out.select(kind.alias("id_type"), F.expr("substr(node, 2)").alias("id"),
                      F.expr("substr(component, 2)").alias("ring_id"), "ring_users", "ring_devices", "clicks")
