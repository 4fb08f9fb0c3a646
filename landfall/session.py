"""Session helpers: where jobs keep state, and how the source tables are loaded."""

from __future__ import annotations

import os
import re
import tempfile
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

SOURCE_TABLES = (
    "visit_hours",
    "store_master",
    "member_roster",
    "kv_puts",
    "landing_objects",
    "job_runs",
    "mapping_rules",
)


def shared_root(spark: SparkSession) -> str:
    """Shared folder for job state and intermediate tables.

    On a cluster this is the folder named by ``spark.checkpoint.dir``, which every executor can
    reach. Only a session that runs in one process may name none; it gets a private folder. On a
    cluster that would be a different disk on each machine, so there it is an error.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        root = tempfile.mkdtemp(prefix="landfall-")
        spark.conf.set("spark.checkpoint.dir", root)
        spark.sparkContext.setCheckpointDir(root)
    elif spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, unique folder under the shared root for one run of one job."""
    path = os.path.join(shared_root(spark), "landfall", f"{label}-{uuid.uuid4().hex[:12]}")
    return path


def checkpointed(frame: DataFrame) -> DataFrame:
    """The frame, computed once and kept in the shared folder, so that later steps start from there."""
    shared_root(frame.sparkSession)
    return frame.checkpoint()


def read_log(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """A dataset that jobs append to; without rows as long as none has."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def load_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one source table stored as ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")
