"""Session helpers: UTC time, tuned defaults and a shared workspace for outputs.

Every job pins the session time zone to UTC because bronze stamps are UTC
without a zone. Outputs that a job must write (silver, gold, checkpoints)
go below the shared folder the cluster names in ``spark.checkpoint.dir``; a
fresh sub-folder is taken per run so that runs never clobber each other.
"""

from __future__ import annotations

import logging
import os
import tempfile
import uuid

from pyspark.sql import SparkSession

log = logging.getLogger("brewline")


def pin_utc(spark: SparkSession) -> None:
    """Interpret and print all timestamps in UTC."""
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the cluster.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint dir). Only
    when neither is set and Spark runs in local mode is a local folder taken
    and registered, so that tests and single-machine runs work; on a cluster
    an unset folder is an error, since a machine-local path would not survive
    the loss of an executor.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    root = tempfile.mkdtemp(prefix="brewline-ckpt-")
    spark.sparkContext.setCheckpointDir(root)
    log.warning("spark.checkpoint.dir unset; using local folder %s", root)
    return root


def workspace(spark: SparkSession, name: str) -> str:
    """A new, empty folder for one run of job ``name`` below the checkpoint root."""
    base = checkpoint_root(spark)
    path = f"{base}/brewline/{name}/{uuid.uuid4().hex}"
    if path.startswith("/") or path.startswith("file:"):
        os.makedirs(path.removeprefix("file:"), exist_ok=True)
    return path


def table_path(data_dir: str, table: str) -> str:
    """Location of a named input table inside a data folder."""
    return f"{data_dir.rstrip('/')}/{table}.parquet"


def stream_path(data_dir: str, table: str) -> str:
    """Path for a file stream over one input table.

    A file stream source reads a folder or a glob. Landed tables are folders
    of immutable files; a table stored as a single file is matched by a glob
    whose last character class names exactly that file.
    """
    return f"{data_dir.rstrip('/')}/{table}.parque[t]"
