"""Session settings and the shared working folder.

The jobs write their results (warehouse tables, quarantine, clean data, exports)
under a folder that every executor can reach. It is taken from the session:
``spark.starmart.workdir`` when set, otherwise the checkpoint folder named by
``spark.checkpoint.dir`` / ``SparkContext.setCheckpointDir``. Each job run gets a
fresh sub-folder, so nothing is ever overwritten or cleared.
"""

from __future__ import annotations

import datetime as dt
import tempfile
import uuid

from pyspark.sql import SparkSession

WORKDIR_CONF = "spark.starmart.workdir"
AS_OF_CONF = "spark.starmart.asOf"

# Run date of the landed sales data, used when a job is given no explicit date and
# the session sets no ``spark.starmart.asOf``.
DEFAULT_AS_OF = dt.date(2026, 2, 9)

RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "starmart", **conf: str) -> SparkSession:
    """Create or get a session with the settings the jobs are designed for."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint folder, registering ``spark.checkpoint.dir`` with the context when only the setting is present."""
    configured = spark.sparkContext.getCheckpointDir()
    if configured:
        return configured
    from_conf = spark.conf.get("spark.checkpoint.dir", None)
    if not from_conf and spark.sparkContext.master.startswith("local"):
        # Local mode runs on one machine, so a private folder there is shared by all tasks.
        from_conf = tempfile.mkdtemp(prefix="starmart-checkpoints-")
    if not from_conf:
        raise RuntimeError(
            "No checkpoint folder: set spark.checkpoint.dir (a folder shared by all executors) "
            "or call SparkContext.setCheckpointDir before running the jobs."
        )
    spark.sparkContext.setCheckpointDir(from_conf)
    return spark.sparkContext.getCheckpointDir() or from_conf


def workdir(spark: SparkSession) -> str:
    """Shared base folder for job outputs."""
    base = spark.conf.get(WORKDIR_CONF, None)
    if base:
        return base.rstrip("/")
    return ensure_checkpoint_dir(spark).rstrip("/")


def lasting_dir(spark: SparkSession) -> str:
    """Shared folder for what later sessions go on with: the working folder, else the configured checkpoint folder."""
    base = spark.conf.get(WORKDIR_CONF, None) or spark.conf.get("spark.checkpoint.dir", None)
    return (base or ensure_checkpoint_dir(spark)).rstrip("/")


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh, never reused folder for one job run."""
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{workdir(spark)}/starmart-runs/{label}-{stamp}-{uuid.uuid4().hex[:8]}"


def as_of_date(spark: SparkSession, as_of: dt.date | None = None) -> dt.date:
    """The run date: explicit argument, else ``spark.starmart.asOf``, else the default."""
    if as_of is not None:
        return as_of
    configured = spark.conf.get(AS_OF_CONF, None)
    if configured:
        return dt.date.fromisoformat(configured)
    return DEFAULT_AS_OF
