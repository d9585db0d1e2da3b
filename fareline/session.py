"""Session helpers: UTC pinning and shared scratch locations.

Every job pins the session time zone to UTC because dates, hours and minutes of
trip timestamps drive filters and features.  Jobs that write intermediate
tables or streaming checkpoints put them below the folder the cluster names in
``spark.checkpoint.dir`` (a shared file system on a cluster).  Only a local
session without that setting gets a fresh temporary folder.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

UTC = "UTC"


def use_utc(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC and return the session."""
    spark.conf.set("spark.sql.session.timeZone", UTC)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the cluster.

    Reads ``spark.checkpoint.dir`` from the session (or the directory set with
    ``SparkContext.setCheckpointDir``).  When neither is set and the session
    runs in local mode, a new temporary folder is created and registered; a
    cluster session without the setting is an error, since a machine-local
    folder would not survive the loss of an executor.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if base:
        return base.rstrip("/")
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder "
            "(HDFS, object store) before running fareline jobs on a cluster")
    base = tempfile.mkdtemp(prefix="fareline-")
    spark.conf.set("spark.checkpoint.dir", base)
    spark.sparkContext.setCheckpointDir(base)
    return base


def scratch_path(spark: SparkSession, job: str) -> str:
    """A new, unique folder for one run of ``job`` below the checkpoint root."""
    return f"{checkpoint_root(spark)}/fareline/{job}/{uuid.uuid4().hex}"


def table_path(data_dir: str, name: str) -> str:
    """Path of table ``name`` in a data folder that holds ``<name>.parquet``."""
    return os.path.join(data_dir, f"{name}.parquet")
