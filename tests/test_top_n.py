"""Two-stage top-n per day against a plain sort."""

import datetime as dt
import random

from adpulse.operators.counts import top_n_per_day


def test_top_n_with_ties(spark):
    rng = random.Random(7)
    days = [dt.date(2026, 5, 4), dt.date(2026, 5, 5)]
    # Made-up ad ids with few distinct counts, so ties are common.
    rows = [(d, f"ad_{i:04d}", rng.randint(1, 6)) for d in days for i in range(800)]
    got = top_n_per_day(spark.createDataFrame(rows, "day date, adId string, clicks long"), 10, buckets=4).collect()
    want = []
    for d in days:
        ranked = sorted((r for r in rows if r[0] == d), key=lambda r: (-r[2], r[1]))[:10]
        want += [(d, k + 1, r[1], r[2]) for k, r in enumerate(ranked)]
    assert sorted(tuple(r) for r in got) == sorted(want)
