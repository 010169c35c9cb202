"""Results do not depend on the session time zone."""

from pyspark.sql import functions as F

from adpulse.plans import audits, batch


def _as_micros(df):
    cols = [F.unix_micros(c).alias(c) if t == "timestamp" else
            (F.unix_date(c).alias(c) if t == "date" else F.col(c)) for c, t in df.dtypes]
    return df.select(*cols)


def test_days_and_windows_ignore_session_zone(spark, sf001):
    jobs = [audits.daily_ad_totals, batch.clicks_per_ad_window, audits.late_arrivals, batch.encode_joined_clicks]
    before = [_as_micros(j(spark, sf001)).collect() for j in jobs]
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        after = [_as_micros(j(spark, sf001)).collect() for j in jobs]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    for b, a in zip(before, after):
        assert sorted(map(tuple, b), key=str) == sorted(map(tuple, a), key=str)
