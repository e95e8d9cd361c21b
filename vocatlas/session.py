"""Spark session helpers."""

from __future__ import annotations

import tempfile

from pyspark import SparkConf
from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # A task may hold this many quantile sketches before it sorts its rows instead.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "4096",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def get_session(master: str | None = None, app_name: str = "vocatlas",
                conf: dict[str, str] | None = None) -> SparkSession:
    """Return the active session untouched, or build one with the library defaults.

    Defaults only fill settings that spark-submit or spark-defaults left
    unset; ``conf`` holds the caller's explicit choices and always applies.
    """
    active = SparkSession.getActiveSession()
    if active is not None:
        return active
    submitted = SparkConf()  # what spark-submit or spark-defaults already set
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in DEFAULT_CONF.items():
        if not submitted.contains(key):
            builder = builder.config(key, value)
    for key, value in (conf or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


SKETCH_LIMIT_KEY = "spark.sql.objectHashAggregate.sortBased.fallbackThreshold"


def hold_sketches(spark: SparkSession) -> None:
    """Let a task hold as many quantile sketches as the library's own sessions do, whoever made this one.

    Beyond Spark's own limit of 128 a task sorts its rows instead.  A higher limit is left as it is.
    """
    if int(spark.conf.get(SKETCH_LIMIT_KEY)) < int(DEFAULT_CONF[SKETCH_LIMIT_KEY]):
        spark.conf.set(SKETCH_LIMIT_KEY, DEFAULT_CONF[SKETCH_LIMIT_KEY])


LOCAL_CHECKPOINT_KEY = "vocatlas.localCheckpointDir"


def checkpoint_dir(spark: SparkSession) -> str:
    """Shared checkpoint folder of the session.

    The cluster names it in ``spark.checkpoint.dir``.  Only a local-mode
    session without that setting gets a fresh folder of its own; on a
    cluster a folder on one machine's disk would not be shared by the
    executors, so the setting is required there.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        spark.sparkContext.setCheckpointDir(configured)
        return configured
    # spark.checkpoint.dir cannot be changed on a running session, so the
    # folder picked for a local run is remembered under a key of our own.
    chosen = spark.conf.get(LOCAL_CHECKPOINT_KEY, None)
    if chosen:
        return chosen
    if not spark.sparkContext.master.startswith("local"):
        raise ValueError("spark.checkpoint.dir must name a folder on shared storage")
    local = tempfile.mkdtemp(prefix="vocatlas-ckpt-")
    spark.sparkContext.setCheckpointDir(local)
    spark.conf.set(LOCAL_CHECKPOINT_KEY, local)
    return local
