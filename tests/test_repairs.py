"""Repairing quarantined records, erasing users, finding rings.

Ids, payloads and damaged records in these cases are invented for the test."""

import os
import tempfile

from helpers import click, imp, message, to_df

from adpulse.config import Topics
from adpulse.operators import decode, erasure, rings
from adpulse.schemas import CLICK, IMPRESSION, JOINED_CLICK

ISO = "2024-01-01T00:00:00Z"


def rejected(spark, schema, payloads, key="from-key"):
    rows = [message(schema.topic, p, key=key, offset=n) for n, p in enumerate(payloads)]
    return decode.validate(to_df(spark, rows), schema, keep=["partition", "offset", "key", "value"]).select(
        "partition", "offset", "key", "value", "status")


def stores(spark):
    imps = [imp("A", 0, "ad", 1, userId="u1"), imp("b", 0, "ad", 2, userId="u2"),
            message(Topics.IMPRESSION, '{"userId":"u1","cut', key="c", offset=3), imp("d", 0, "ad", 4, userId="u11")]
    clicks = [click(" a ", 1, 1), click(" a ", 1, 1), click("b", 1, 2), click("c", 1, 3), click("d", 1, 4),
              message(Topics.CLICK, None, offset=5)]
    joined = [message(Topics.JOINED_CLICK, {"impId": "a", "impTimestamp": 0, "timestamp": 1}, key="c", offset=1),
              message(Topics.JOINED_CLICK, {"impId": "e", "impTimestamp": 0, "timestamp": 1}, key="c", offset=2),
              message(Topics.JOINED_CLICK, {"impId": "z", "impTimestamp": 0, "timestamp": 1}, key="c", offset=3)]
    landed = spark.createDataFrame([("e", "u1"), ("f", "u2"), ("f", "u2"), (None, None)], "impId string, userId string")
    return {"impression_messages": to_df(spark, imps), "click_messages": to_df(spark, clicks),
            "joined_click_messages": to_df(spark, joined), "landed_joined_clicks": landed}


def test_erases_a_user_with_the_clicks_that_name_no_user(spark):
    before = stores(spark)
    erased = erasure.Erasure(before, ["u1", "nobody"])
    found = {(r.userId, r.source): r.records for r in erased.found().collect()}
    assert {s: n for (u, s), n in found.items() if u == "u1"} == {
        "impression_messages": 2, "click_messages": 2, "joined_click_messages": 2, "landed_joined_clicks": 1}
    assert len(found) == 8 and not any(n for (u, _), n in found.items() if u == "nobody")
    left = {name: erased.remaining(name) for name in before}
    assert {name: rows.columns for name, rows in left.items()} == {name: rows.columns for name, rows in before.items()}
    assert sorted(r.offset for r in left["click_messages"].collect()) == [2, 4, 5]
    assert left["landed_joined_clicks"].count() == 3
    assert not any(r.records for r in erasure.Erasure(left, ["u1"]).found().collect())
    assert erasure.Erasure(before, []).found().count() == 0


def test_erased_tables_lack_exactly_the_counted_rows(spark, data_dir):
    folder = os.path.join(data_dir, "odd")
    before = {"landed_joined_clicks": spark.read.parquet(f"{folder}/landed_joined_clicks.parquet")}
    user = erasure.busiest_user(before["landed_joined_clicks"]).first().userId
    erased = erasure.Erasure(before, [user])
    left = erased.remaining("landed_joined_clicks")
    assert left.exceptAll(before["landed_joined_clicks"]).count() == 0
    assert before["landed_joined_clicks"].count() - left.count() == erased.found().first().records > 0


def test_rings_join_ids_over_any_distance(spark):
    none = "00000000-0000-0000-0000-000000000000"
    rows = [("u3", "d1"), ("u2", "d1"), ("u2", "d2"), ("u1", "d2"), ("u1", "d2"), ("u9", "d9"), ("u8", none), ("u7", none),
            ("u6", None), (None, "d1"), ("d1", "u6")]
    clicks = spark.createDataFrame([(u, d, f"i{u}{d}", 1) for u, d in rows], "userId string, deviceId string, impId string, timestamp int")
    got = {(r.id_type, r.id): (r.ring_id, r.ring_users, r.ring_devices, r.clicks) for r in rings.click_rings(clicks).collect()}
    assert got == {("user", "u1"): ("u1", 3, 2, 1), ("user", "u2"): ("u1", 3, 2, 2), ("user", "u3"): ("u1", 3, 2, 1),
                   ("device", "d1"): ("u1", 3, 2, 3), ("device", "d2"): ("u1", 3, 2, 2)}
    assert rings.click_rings(clicks.limit(0)).count() == 0
