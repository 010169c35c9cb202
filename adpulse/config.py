"""Topic names, policy windows and locations of durable job state."""

from __future__ import annotations

import tempfile
import uuid
from dataclasses import dataclass

from pyspark.sql import SparkSession


class Topics:
    """Names of the three message topics."""

    IMPRESSION = "impression-event"
    CLICK = "click-event"
    JOINED_CLICK = "joined-click-event"
    ALL = (IMPRESSION, CLICK, JOINED_CLICK)


@dataclass(frozen=True)
class Policy:
    """Validity rules for impressions and clicks.

    imp_valid_seconds: only one impression per impId counts within this window,
        and a click needs an impression no older than this.
    click_dedup_seconds: only one click per impId counts within this window.
    report_window: width of the tumbling report window.
    input_lateness / report_lateness: watermark delays of the streaming jobs.
    """

    imp_valid_seconds: float = 60.0
    click_dedup_seconds: float = 60.0
    report_window: str = "2 minutes"
    input_lateness: str = "60 seconds"
    report_lateness: str = "120 seconds"


DEFAULT_POLICY = Policy()

# Names of the streaming queries whose offsets are logged in the commit table.
ENRICH_QUERY = "enrich-joined-click"
REPORT_QUERY = "report-click-count-by-ad"


def state_root(spark: SparkSession) -> str:
    """Shared folder for checkpoints and intermediate tables.

    Uses ``spark.checkpoint.dir`` (or the context's checkpoint directory).
    Only a local-mode session without either falls back to a fresh local
    temporary folder; on a cluster a shared folder must be configured.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder shared by all executors")
        root = tempfile.mkdtemp(prefix="adpulse-")
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A new folder under the shared state root for one run of ``job``."""
    return f"{state_root(spark)}/adpulse/{job}/{uuid.uuid4().hex}"
