"""Each batch job equals its DuckDB statement on the sf0.01 and odd tables."""

import os

import pytest

from adpulse.plans import audits, batch, duckdb_sql, streams
from compare import diff, duck_connection

BATCH_JOBS = [n for n in duckdb_sql.BY_JOB if hasattr(batch, n) or hasattr(audits, n)]
STREAM_JOBS = ["report_clicks_per_ad", "count_valid_clicks", "live_valid_clicks_per_ad", "upsert_window_counts",
               "ingest_impressions", "ingest_clicks", "ingest_joined_clicks", "erase_user_data", "recover_quarantined",
               "click_budgets"]


def job(name):
    return getattr(batch, name, None) or getattr(audits, name, None) or getattr(streams, name)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_dir):
    return os.path.join(data_dir, request.param)


@pytest.fixture(scope="module")
def con(folder):
    return duck_connection(folder)


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_batch_job(spark, folder, con, name):
    only_spark, only_duck = diff(job(name)(spark, folder), con, duckdb_sql.BY_JOB[name])
    assert not only_spark and not only_duck, (list(only_spark)[:3], list(only_duck)[:3])


@pytest.mark.parametrize("name", STREAM_JOBS)
def test_stream_job(spark, sf01, name):
    con = duck_connection(sf01)
    only_spark, only_duck = diff(job(name)(spark, sf01), con, duckdb_sql.BY_JOB[name])
    assert not only_spark and not only_duck, (list(only_spark)[:3], list(only_duck)[:3])
