"""Session conventions shared by every job.

All times in the store are UTC, so jobs pin the session time zone before
building plans. Jobs that write take their output folder from the cluster's
shared checkpoint folder (``spark.checkpoint.dir``) unless the caller names
one; that folder is visible to every executor, unlike a machine-local one.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

STORE_ROOT_CONF = "tidemark.store.root"


def use_utc(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC; dates of timestamps are UTC dates."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def shared_folder(spark: SparkSession) -> str:
    """The shared folder named by the session for checkpoints and work tables."""
    root = spark.conf.get(STORE_ROOT_CONF, None) or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "No shared folder: set spark.checkpoint.dir (or tidemark.store.root) "
            "to a location every executor can read and write."
        )
    return root.rstrip("/")


def new_run_folder(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder under the shared folder for one run of a job."""
    return f"{shared_folder(spark)}/tidemark/{label}-{uuid.uuid4().hex[:12]}"
