"""Long-running deployments of the three streaming jobs.

``run_enrichment`` publishes joined clicks, ``run_reporting`` turns the
joined-click topic into the per-ad window table with a live view, and
``run_valid_clicks`` applies the validity rules, publishes the valid clicks
and reports them. Each takes a ``StreamConfig`` naming the transports (Kafka
or Parquet folders), the shared folder for checkpoints and tables, triggers
and policy, and returns the started queries.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from adpulse.config import DEFAULT_POLICY, Policy, Topics
from adpulse.operators import decode, encode
from adpulse.streaming import jobs
from adpulse.streaming.enrichment_state import resumed_enrichment
from adpulse.streaming.latency import start_timed_counts
from adpulse.streaming.policy_state import valid_clicks_stream
from adpulse.streaming.state import disk_state


@dataclass
class StreamConfig:
    """Where a deployment reads, writes and keeps its state.

    source / sink: transports with ``read_stream`` and ``publish``.
    root: shared folder for checkpoints (``<root>/checkpoint/<job>``), the
        report table (``<root>/report``) and live changelogs (``<root>/live``).
    live_sink: ``table`` (changelog under the root), ``console`` or ``memory``.
    """

    source: object
    sink: object
    root: str
    policy: Policy = DEFAULT_POLICY
    enrich_trigger: dict = field(default_factory=lambda: {"processingTime": "5 seconds"})
    report_trigger: dict = field(default_factory=lambda: {"processingTime": "2 minutes"})
    live_sink: str = "table"
    valid_topic: str = Topics.JOINED_CLICK

    def checkpoint(self, job: str) -> str:
        return f"{self.root.rstrip('/')}/checkpoint/{job}"

    def live_path(self, view: str) -> str:
        """Changelog table of a live view (``live_sink="table"``)."""
        return f"{self.root.rstrip('/')}/live/{view}"


def run_enrichment(spark: SparkSession, cfg: StreamConfig, bounded: bool = True) -> StreamingQuery:
    """Impressions and clicks to the joined-click topic. ``bounded`` (the
    default for long runs) evicts join state after the validity window."""
    joined = jobs.enriched_clicks(cfg.source.read_stream(spark, Topics.IMPRESSION),
                                  cfg.source.read_stream(spark, Topics.CLICK), cfg.policy, bounded=bounded)
    return cfg.sink.publish(joined.select("key", "value"), Topics.JOINED_CLICK, cfg.checkpoint("enrich"),
                            cfg.enrich_trigger)


def resume_enrichment(spark: SparkSession, cfg: StreamConfig, stops: DataFrame) -> StreamingQuery:
    """Enrichment after its checkpoint was lost: starts at the committed offsets
    ``stops`` (topic, partition, stop_offset), with the state those records had
    left behind, and publishes only what the stopped run had not. Run again with
    the same config, it goes on from its own checkpoint."""
    new = [cfg.source.read_stream_from(spark, t, stops) for t in (Topics.IMPRESSION, Topics.CLICK)]
    past = [cfg.source.read_until(spark, t, stops) for t in (Topics.IMPRESSION, Topics.CLICK)]
    joined = resumed_enrichment(decode.decode_impressions(new[0]), decode.decode_clicks(new[1]),
                                decode.decode_impressions(past[0]), decode.decode_clicks(past[1]))
    with disk_state(spark):
        return cfg.sink.publish(joined.select("key", "value"), Topics.JOINED_CLICK, cfg.checkpoint("enrich-resumed"),
                                cfg.enrich_trigger)


def run_timed_counts(spark: SparkSession, cfg: StreamConfig) -> StreamingQuery:
    """Counts valid clicks per ad and measures how long each took from its broker
    time to the count; ``adpulse.streaming.latency.latency_report`` reads
    ``<root>/latency``. The rules decide a click once no earlier event can still
    arrive, so the delay holds the input lateness of the policy."""
    clicks = cfg.source.read_stream(spark, Topics.CLICK).withColumnRenamed("timestamp", "sent")
    valid = valid_clicks_stream(decode.decode_impressions(cfg.source.read_stream(spark, Topics.IMPRESSION)),
                                decode.decode_clicks(clicks, keep=["sent"]), cfg.policy.input_lateness, cfg.policy)
    with disk_state(spark):
        return start_timed_counts(valid, f"{cfg.root.rstrip('/')}/latency", cfg.checkpoint("latency"), cfg.enrich_trigger)


def watch_deliveries(spark: SparkSession, cfg: StreamConfig) -> StreamingQuery:
    """Live count of how often each impression and each click was delivered."""
    counts = jobs.live_deliveries(cfg.source.read_stream(spark, Topics.IMPRESSION),
                                  cfg.source.read_stream(spark, Topics.CLICK))
    with disk_state(spark):
        return jobs.start_live(counts, "deliveries_live", cfg.checkpoint("deliveries"), cfg.live_sink,
                               cfg.enrich_trigger, cfg.live_path("deliveries"))


def run_reporting(spark: SparkSession, cfg: StreamConfig, topic: str = Topics.JOINED_CLICK,
                  live: bool = True, drop_republished: bool = False) -> list[StreamingQuery]:
    """Joined clicks to the partitioned window table, plus a live view."""
    src = cfg.sink.read_stream(spark, topic)
    out = [jobs.start_report(jobs.window_report(src, cfg.policy, drop_republished), f"{cfg.root.rstrip('/')}/report",
                             cfg.checkpoint("report"), cfg.report_trigger)]
    if live:
        out.append(jobs.start_live(jobs.window_report(cfg.sink.read_stream(spark, topic), cfg.policy),
                                   "window_counts_live", cfg.checkpoint("report-live"), cfg.live_sink,
                                   cfg.enrich_trigger, cfg.live_path("window_counts")))
    return out


def run_valid_clicks(spark: SparkSession, cfg: StreamConfig) -> list[StreamingQuery]:
    """The validity rules end to end: valid clicks published to
    ``cfg.valid_topic``, then counted per window and as a live running total
    per ad, each stage with its own checkpoint."""
    imps = decode.decode_impressions(cfg.source.read_stream(spark, Topics.IMPRESSION))
    clicks = decode.decode_clicks(cfg.source.read_stream(spark, Topics.CLICK))
    valid = encode.encode_joined(valid_clicks_stream(imps, clicks, cfg.policy.input_lateness, cfg.policy), "iso")
    with disk_state(spark):
        publish = cfg.sink.publish(valid.select("key", "value"), cfg.valid_topic, cfg.checkpoint("valid"),
                                   cfg.enrich_trigger)
    # A valid click occurs once per (impId, click time); drop copies a retried
    # at-least-once publication may have written.
    report = run_reporting(spark, cfg, cfg.valid_topic, live=False, drop_republished=True)
    totals = jobs.start_live(jobs.live_totals(cfg.sink.read_stream(spark, cfg.valid_topic)),
                             "valid_clicks_per_ad_live", cfg.checkpoint("valid-live"), cfg.live_sink,
                             cfg.enrich_trigger, cfg.live_path("valid_clicks_per_ad"))
    return [publish, *report, totals]
