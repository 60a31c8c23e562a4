"""Where jobs write: the shared folder named by ``spark.checkpoint.dir``.

Every table, snapshot, export and streaming checkpoint this library writes lives under that folder,
so that executors on any machine can read it and lost executors can recompute from it. Nothing falls
back to a machine-local temporary folder; callers that have no cluster setting (tests, notebooks) set
``spark.checkpoint.dir`` themselves before calling.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

PACKAGE_FOLDER = "tradeflow"


def shared_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, without a trailing slash."""
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        try:
            folder = spark.sparkContext.getCheckpointDir()
        except Exception:
            folder = None
    if not folder:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    return folder.rstrip("/")


def new_folder(spark: SparkSession, kind: str) -> str:
    """A fresh, never used folder under the shared root for one run of one job."""
    return f"{shared_root(spark)}/{PACKAGE_FOLDER}/{kind}/{uuid.uuid4().hex}"


def table_path(tables_dir: str, name: str) -> str:
    """Path of one Parquet table inside a folder of tables."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"
