"""Streaming jobs run over the message tables of a folder.

Each function reads the tables as streams (a file source per table), runs
the job with ``trigger(availableNow=True)`` into a new run folder under the
session's shared checkpoint folder (``spark.checkpoint.dir``), waits for it
to finish, and returns what the job wrote, read back as a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.config import DEFAULT_POLICY, ENRICH_QUERY, REPORT_QUERY, Policy, Topics, run_folder
from adpulse.operators import decode, encode, erasure, offsets, recovery, report
from adpulse.plans.batch import joined_clicks_per_ad_window
from adpulse.schemas import CLICK, IMPRESSION, JOINED_CLICK, RecordSchema
from adpulse.sources import tables
from adpulse.sources.transport import FileTransport, table_stream
from adpulse.sources.versioned import VersionedTable
from adpulse.streaming import jobs
from adpulse.streaming.budgets import spent_budgets, start_budgets
from adpulse.streaming.enrichment_state import resumed_enrichment
from adpulse.streaming.policy_state import valid_clicks_stream
from adpulse.streaming.replay import await_all, end_of_input
from adpulse.streaming.state import disk_state

ONCE = {"availableNow": True}


def _published(spark: SparkSession, transport: FileTransport, topic: str) -> DataFrame:
    """Records a job published, decoded back: impId, impTimestamp, timestamp,
    key and value as strings."""
    recs = transport.read(spark, topic).filter(F.col("value").isNotNull())
    dec = decode.decode_joined(recs, keep=["key", "value"])
    return dec.select("impId", "impTimestamp", "timestamp", F.col("key").cast("string").alias("key"),
                      F.col("value").cast("string").alias("value"))


def _enrich(spark: SparkSession, folder: str, job: str, bounded: bool, policy: Policy) -> DataFrame:
    root = run_folder(spark, job)
    out = FileTransport(f"{root}/topics")
    imps = table_stream(spark, folder, tables.IMPRESSION_MESSAGES)
    clicks = table_stream(spark, folder, tables.CLICK_MESSAGES)
    joined = jobs.enriched_clicks(imps, clicks, policy, bounded=bounded)
    q = out.publish(joined.select("key", "value"), Topics.JOINED_CLICK, f"{root}/checkpoint", ONCE)
    await_all([q])
    return _published(spark, out, Topics.JOINED_CLICK)


def enrich_clicks(spark: SparkSession, folder: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """The enrichment job: exact dedup, unbounded join on impId, published
    keyed by adId with ISO times."""
    return _enrich(spark, folder, "enrich_clicks", False, policy)


def enrich_clicks_bounded(spark: SparkSession, folder: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """The enrichment job with the join bounded by the impression validity
    window, so its state is evicted."""
    return _enrich(spark, folder, "enrich_clicks_bounded", True, policy)


def _valid_click_stage(spark: SparkSession, folder: str, root: str, policy: Policy) -> FileTransport:
    """Publishes the valid clicks of the folder's topics to the joined topic
    of a transport under ``root``; returns that transport."""
    out = FileTransport(f"{root}/topics")
    marker = FileTransport(f"{root}/control")
    end_of_input(spark, marker.path(Topics.IMPRESSION), Topics.IMPRESSION)
    imps = table_stream(spark, folder, tables.IMPRESSION_MESSAGES).unionByName(
        marker.read_stream(spark, Topics.IMPRESSION))
    clicks = table_stream(spark, folder, tables.CLICK_MESSAGES)
    valid = valid_clicks_stream(decode.decode_impressions(imps), decode.decode_clicks(clicks),
                                policy.input_lateness, policy)
    enc = encode.encode_joined(valid, "iso")
    with disk_state(spark):
        q = out.publish(enc.select("key", "value"), Topics.JOINED_CLICK, f"{root}/checkpoint/valid", ONCE)
    await_all([q])
    return out


def enrich_valid_clicks(spark: SparkSession, folder: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Valid clicks under the validity rules, decided exactly in event time
    with bounded state, published keyed by adId."""
    root = run_folder(spark, "enrich_valid_clicks")
    out = _valid_click_stage(spark, folder, root, policy)
    return _published(spark, out, Topics.JOINED_CLICK)


def _count_stage(spark: SparkSession, topic_in: FileTransport, root: str, policy: Policy):
    """Window report and live running total over a joined-click topic."""
    control = FileTransport(f"{root}/control")
    end_of_input(spark, control.path(Topics.JOINED_CLICK), Topics.JOINED_CLICK)

    def joined() -> DataFrame:
        return topic_in.read_stream(spark, Topics.JOINED_CLICK).unionByName(
            control.read_stream(spark, Topics.JOINED_CLICK))

    rep = jobs.start_report(jobs.window_report(joined(), policy), f"{root}/report", f"{root}/checkpoint/report", ONCE)
    live = jobs.start_live(jobs.live_totals(topic_in.read_stream(spark, Topics.JOINED_CLICK)), "valid_clicks_per_ad_live",
                           f"{root}/checkpoint/live", "table", ONCE, f"{root}/live")
    await_all([rep, live])
    return f"{root}/report", f"{root}/live"


def count_valid_clicks(spark: SparkSession, folder: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """End-to-end validity rules: valid clicks published, then counted per ad
    per two-minute window into a partitioned Parquet table."""
    root = run_folder(spark, "count_valid_clicks")
    topic = _valid_click_stage(spark, folder, root, policy)
    path, _ = _count_stage(spark, topic, root, policy)
    return spark.read.parquet(path).select("window_start", "window_end", "adId", "count")


def live_valid_clicks_per_ad(spark: SparkSession, folder: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Running total of valid clicks per ad; the latest revision of each."""
    root = run_folder(spark, "live_valid_clicks_per_ad")
    topic = _valid_click_stage(spark, folder, root, policy)
    _, live = _count_stage(spark, topic, root, policy)
    return jobs.latest_revisions(spark.read.parquet(live), ["adId"]).select("adId", "count")


def click_budgets(spark: SparkSession, folder: str, budget: int = 20, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Ads that have used up their budget of valid clicks for a UTC day,
    reported as soon as the click that does so is counted."""
    root = run_folder(spark, "click_budgets")
    topic = _valid_click_stage(spark, folder, root, policy)
    clicks = jobs.published_once(topic.read_stream(spark, Topics.JOINED_CLICK))
    await_all([start_budgets(clicks, budget, f"{root}/budgets", f"{root}/checkpoint/budgets", ONCE)])
    return spent_budgets(spark, f"{root}/budgets", budget)


def report_clicks_per_ad(spark: SparkSession, folder: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """The reporting job over the joined-click topic: closed windows appended
    to a Parquet table, plus a live update-mode view."""
    root = run_folder(spark, "report_clicks_per_ad")
    rep = jobs.start_report(jobs.window_report(table_stream(spark, folder, tables.JOINED_CLICK_MESSAGES), policy),
                            f"{root}/report", f"{root}/checkpoint/report", ONCE)
    live = jobs.start_live(jobs.window_report(table_stream(spark, folder, tables.JOINED_CLICK_MESSAGES), policy),
                           "window_counts_live", f"{root}/checkpoint/live", "table", ONCE, f"{root}/live")
    await_all([rep, live])
    return spark.read.parquet(f"{root}/report").select("window_start", "window_end", "adId", "count", "time")


def resume_report(spark: SparkSession, folder: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Restarts the report after a stop at its committed offsets and returns
    only what the restarted run appended.

    The records the stopped run had processed (below the stop points in the
    offset log) are delivered first and the run stops; the rest arrive
    later and the job restarts from the same checkpoint, which restores the
    window state and the watermark."""
    root = run_folder(spark, "resume_report")
    stops = offsets.stop_points(tables.read_table(spark, folder, tables.OFFSET_COMMITS), REPORT_QUERY)
    marked = offsets.mark_processed(tables.joined_click_messages(spark, folder), stops)
    inbox = FileTransport(f"{root}/topics")
    stream_out, ck = f"{root}/report", f"{root}/checkpoint/report"

    def run() -> None:
        src = inbox.read_stream(spark, Topics.JOINED_CLICK)
        await_all([jobs.start_report(jobs.window_report(src, policy), stream_out, ck, ONCE)])

    inbox.append(marked.filter("processed"), Topics.JOINED_CLICK)
    run()
    # Files the stopped run wrote, kept as a table so the restart's output
    # can be told apart without listing files on the driver.
    written = f"{root}/written_before_stop"
    (spark.read.schema(_REPORT_SCHEMA).parquet(stream_out).select(F.input_file_name().alias("_file")).distinct()
     .write.parquet(written))
    inbox.append(marked.filter(~F.col("processed")), Topics.JOINED_CLICK)
    run()
    out = spark.read.schema(_REPORT_SCHEMA).parquet(stream_out).withColumn("_file", F.input_file_name())
    out = out.join(spark.read.parquet(written), "_file", "left_anti")
    return out.select("window_start", "window_end", "adId", "count", "time")


_REPORT_SCHEMA = "window_start timestamp, window_end timestamp, adId string, count bigint, time string, window_date date"


def resume_enrichment(spark: SparkSession, folder: str) -> DataFrame:
    """Restarts the enrichment job at the offsets its checkpoint had committed
    and returns what the restarted run published: the joined clicks that the
    stopped run had not."""
    root = run_folder(spark, "resume_enrichment")
    stops = offsets.stop_points(tables.read_table(spark, folder, tables.OFFSET_COMMITS), ENRICH_QUERY)
    logs = {tables.IMPRESSION_MESSAGES: decode.decode_impressions, tables.CLICK_MESSAGES: decode.decode_clicks}
    new = [decoder(offsets.mark_processed(table_stream(spark, folder, t), stops).filter(~F.col("processed")))
           for t, decoder in logs.items()]
    past = [decoder(offsets.mark_processed(tables.read_table(spark, folder, t), stops).filter("processed"))
            for t, decoder in logs.items()]
    out = FileTransport(f"{root}/topics")
    with disk_state(spark):
        q = out.publish(resumed_enrichment(*new, *past).select("key", "value"), Topics.JOINED_CLICK,
                        f"{root}/checkpoint", ONCE)
    await_all([q])
    return _published(spark, out, Topics.JOINED_CLICK)


def live_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Deliveries of each impression and click, counted as they arrive; the
    latest count of each."""
    root = run_folder(spark, "live_deliveries")
    counts = jobs.live_deliveries(table_stream(spark, folder, tables.IMPRESSION_MESSAGES),
                                  table_stream(spark, folder, tables.CLICK_MESSAGES))
    with disk_state(spark):
        q = jobs.start_live(counts, "deliveries_live", f"{root}/checkpoint", "table", ONCE, f"{root}/live")
    await_all([q])
    return jobs.latest_revisions(spark.read.parquet(f"{root}/live"), ["topic", "impId", "timestamp"])


def upsert_window_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Merges recomputed window counts into the stored report, in place. The
    report of the folder is first taken over into a table that can be replaced."""
    table = VersionedTable(spark, f"{run_folder(spark, 'upsert_window_counts')}/report")
    table.replace(tables.read_table(spark, folder, tables.AD_WINDOW_COUNTS))
    return report.merge_into(table, joined_clicks_per_ad_window(spark, folder)).select(*report.REPORT_COLUMNS)


def join_fanout_stream(spark: SparkSession, folder: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Live join fan-out per click, emitted once final."""
    root = run_folder(spark, "join_fanout_stream")
    df = jobs.join_fanout_live(table_stream(spark, folder, tables.IMPRESSION_MESSAGES),
                               table_stream(spark, folder, tables.CLICK_MESSAGES), policy)
    q = (df.writeStream.outputMode("append").format("parquet").option("checkpointLocation", f"{root}/checkpoint")
         .trigger(availableNow=True).start(f"{root}/out"))
    await_all([q])
    return spark.read.parquet(f"{root}/out")


def approx_dedup_stream(spark: SparkSession, folder: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """First-arrival dedup of impressions and clicks, emitted at once."""
    root = run_folder(spark, "approx_dedup_stream")
    df = jobs.approx_dedup(table_stream(spark, folder, tables.IMPRESSION_MESSAGES),
                           table_stream(spark, folder, tables.CLICK_MESSAGES), policy)
    q = (df.writeStream.outputMode("append").format("parquet").option("checkpointLocation", f"{root}/checkpoint")
         .trigger(availableNow=True).start(f"{root}/out"))
    await_all([q])
    return spark.read.parquet(f"{root}/out")


def _land(spark: SparkSession, folder: str, table: str, schema: RecordSchema, root: str) -> None:
    q = jobs.start_landing(table_stream(spark, folder, table), schema, f"{root}/table", f"{root}/quarantine",
                           f"{root}/checkpoint", trigger=ONCE)
    await_all([q])


def _landing(spark: SparkSession, folder: str, table: str, schema: RecordSchema, job: str) -> DataFrame:
    root = run_folder(spark, job)
    _land(spark, folder, table, schema, root)
    cols = ["partition", "offset", *schema.names]
    if schema is JOINED_CLICK:
        cols = ["partition", "offset", "impId", "requestId", "adId", "userId", "deviceId", "inventoryId",
                "clickUrl", "impTimestamp", "timestamp"]
    return spark.read.parquet(f"{root}/table").select(*cols)


def ingest_impressions(spark: SparkSession, folder: str) -> DataFrame:
    """Lands the impression topic: valid rows to a table, the rest to quarantine."""
    return _landing(spark, folder, tables.IMPRESSION_MESSAGES, IMPRESSION, "ingest_impressions")


def ingest_clicks(spark: SparkSession, folder: str) -> DataFrame:
    """Lands the click topic: valid rows to a table, the rest to quarantine."""
    return _landing(spark, folder, tables.CLICK_MESSAGES, CLICK, "ingest_clicks")


def ingest_joined_clicks(spark: SparkSession, folder: str) -> DataFrame:
    """Lands the joined-click topic in either format, with quarantine."""
    return _landing(spark, folder, tables.JOINED_CLICK_MESSAGES, JOINED_CLICK, "ingest_joined_clicks")


def recover_quarantined(spark: SparkSession, folder: str) -> DataFrame:
    """Lands the three topics, then repairs what went to quarantine where its
    meaning is certain; returns the records landed late by that."""
    root = run_folder(spark, "recover_quarantined")
    found = []
    for table, schema in zip(tables.MESSAGE_TABLES, (IMPRESSION, CLICK, JOINED_CLICK)):
        place = f"{root}/{schema.topic}"
        _land(spark, folder, table, schema, place)
        held = VersionedTable(spark, f"{place}/open-quarantine")
        held.replace(spark.read.parquet(f"{place}/quarantine").drop("batch"))
        found.append(recovery.land_recovered(held, f"{place}/table", schema))
    names = [f.name for f in JOINED_CLICK.spark_type()]
    kinds = {f.name: f.dataType for f in JOINED_CLICK.spark_type()}
    return decode.union_all([rows.select(
        F.lit(schema.topic).alias("topic"), "partition", "offset",
        *[F.col(c) if c in schema.names else F.lit(None).cast(kinds[c]).alias(c) for c in names])
        for rows, schema in zip(found, (IMPRESSION, CLICK, JOINED_CLICK))])


def erase_user_data(spark: SparkSession, folder: str, users: list[str] | None = None) -> DataFrame:
    """Writes the folder's tables anew without anything about ``users`` and
    returns how many records of each went. By default the busiest user of the
    impressions, of the joined clicks and of the landed ones is erased."""
    stores = {t: tables.read_table(spark, folder, t) for t in (*tables.MESSAGE_TABLES, tables.LANDED_JOINED_CLICKS)}
    if users is None:
        rows = [decode.decode_impressions(stores[tables.IMPRESSION_MESSAGES]), decode.decode_joined(stores[tables.JOINED_CLICK_MESSAGES]),
                stores[tables.LANDED_JOINED_CLICKS]]
        users = sorted({r.userId for side in rows for r in erasure.busiest_user(side).collect()})
    root = run_folder(spark, "erase_user_data")
    erased = erasure.Erasure(stores, users)
    for name in stores:
        erased.remaining(name).write.parquet(tables.table_path(root, name))
    return erased.found()
