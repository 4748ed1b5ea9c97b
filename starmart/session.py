"""Where jobs write their intermediate and output tables.

Jobs that write (staging copies, round trips, refresh targets) place their
files under the shared folder the cluster names in ``spark.checkpoint.dir``,
read from the session, never under a machine-local temporary folder. Only a
local-mode session without that setting gets a private folder, as tests do.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, set on the context if only configured."""
    sc = spark.sparkContext
    base = sc.getCheckpointDir()
    if base:
        return base.rstrip("/")
    conf = sc.getConf().get("spark.checkpoint.dir", None)
    if not conf:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; jobs that write need a shared folder"
            )
        conf = tempfile.mkdtemp(prefix="starmart-")
    sc.setCheckpointDir(conf)
    return sc.getCheckpointDir().rstrip("/")


def new_work_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder URI for one run of ``job`` under the shared folder."""
    return f"{shared_dir(spark)}/starmart/{job}-{uuid.uuid4().hex[:12]}"


def local_path(uri: str) -> str:
    """Filesystem path of a ``file:`` URI (other schemes are returned unchanged)."""
    if uri.startswith("file://"):
        return uri[len("file://"):]
    if uri.startswith("file:"):
        return uri[len("file:"):]
    return uri


def table_path(root: str, name: str) -> str:
    """Location of input table ``name`` under an input root: ``<root>/<name>.parquet``."""
    return os.path.join(root, f"{name}.parquet") if "://" not in root else f"{root.rstrip('/')}/{name}.parquet"
